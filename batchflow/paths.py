"""Path helpers: overlap checks for the overwrite guard and per-run scratch folders."""

from __future__ import annotations

import glob as _glob
import posixpath
import tempfile
import uuid
from urllib.parse import urlparse

from pyspark.sql import SparkSession


def _qualify(path: str) -> tuple[str, str]:
    """Split a path into (scheme+authority, normalised absolute path)."""
    parsed = urlparse(path)
    if parsed.scheme and len(parsed.scheme) > 1:
        scheme = parsed.scheme.lower()
        root = f"{scheme}://{parsed.netloc}"
        p = parsed.path or "/"
        if scheme == "file":
            root = "file://"
    else:
        root = "file://"
        p = posixpath.abspath(path)
    return root, posixpath.normpath(p).rstrip("/") or "/"


def on_default_store(path: str, default_fs: str) -> str:
    """``path`` with the cluster's default file system in front if it names none.

    ``/data/x`` and ``hdfs://namenode/data/x`` are one folder where
    ``hdfs://namenode`` is the default.
    """
    if "://" in path or path.startswith("file:") or default_fs.startswith("file:"):
        return path
    return default_fs.rstrip("/") + posixpath.abspath(path)


def _expand(path: str) -> list[str]:
    root, p = _qualify(path)
    if root == "file://" and any(ch in p for ch in "*?["):
        found = _glob.glob(p)
        # A glob prefix still names the folder it searches.
        prefix = p.split("*")[0].split("?")[0].split("[")[0]
        return [posixpath.normpath(x) for x in found] + [posixpath.dirname(prefix) or "/"]
    return [p]


def overlaps(target: str, source: str) -> bool:
    """True when ``target`` equals, contains or lies inside ``source`` (globs expanded)."""
    t_root, t = _qualify(target)
    s_root, _ = _qualify(source)
    if t_root != s_root:
        return False
    for s in _expand(source):
        if t == s or s.startswith(t + "/") or t.startswith(s + "/"):
            return True
    return False


def work_root(spark: SparkSession) -> str:
    """The shared folder for scratch output and streaming checkpoints.

    It is the cluster's ``spark.checkpoint.dir`` (or the context's checkpoint
    folder); every executor must see it.  Only a local-mode session without
    one gets a new private folder on this machine; a cluster session without
    one is an error, since a machine-local folder is invisible to executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="batchflow-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the work root for one run of one job."""
    return f"{work_root(spark)}/batchflow/{label}-{uuid.uuid4().hex[:12]}"
