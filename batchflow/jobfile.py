"""Build jobs from mappings or YAML job files.

The file layout: ``sources``, ``processors``
and ``sinks`` lists, and an optional ``spark`` list (or ``settings`` map) of
engine settings.  Accepted keys, with clearer synonyms:

* source: ``type`` (``hdfs`` or ``file``), ``path``, ``format``, ``columns``,
  ``options``, ``schema``, ``outputDf``, ``outputAlias``
* processor: ``type: sql`` with ``text``; ``type: dataframe`` (or ``code``) with
  Python ``text`` or ``function: "module:name"`` and ``inputDf``
* sink: ``type`` (``hdfs`` or ``file``), ``persiteDf`` (or ``inputDf``),
  ``target``, ``format``, ``options``, ``partitionby`` (or ``partitionBy``),
  ``disabled``, ``mode``, ``ifMissing``
* any source or processor: ``persist: true`` keeps its frame while the sinks run

Placeholders such as ``${students_csv}`` are replaced from ``variables`` before
parsing, so one job file serves many environments.  Job files may hold Python
code and are trusted input.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from typing import Any

import yaml

from batchflow.spec import CodeStep, Job, JobError, Sink, Source, SqlStep, is_disabled, option_map, split_names


def _first(d: Mapping[str, Any], *keys: str, default: Any = None) -> Any:
    for k in keys:
        if k in d and d[k] is not None:
            return d[k]
    return default


def _settings(doc: Mapping[str, Any]) -> dict[str, str]:
    raw = _first(doc, "settings", "spark")
    return option_map(raw)


def job_from_dict(doc: Mapping[str, Any], name: str = "job") -> Job:
    """Build a :class:`Job` from a parsed job document; errors name the field."""
    if not isinstance(doc, Mapping):
        raise JobError(f"{name}: a job must be a map with sources, processors and sinks")
    sources, processors, sinks = [], [], []
    for i, s in enumerate(doc.get("sources") or []):
        kind = str(s.get("type", "file")).lower()
        if kind not in ("hdfs", "file"):
            raise JobError(f"{name}: sources[{i}]: unknown type {kind!r}")
        sources.append(Source(
            path=str(_first(s, "path", default="")),
            format=str(_first(s, "format", default="")),
            columns=split_names(_first(s, "columns", default="*")),
            options=option_map(s.get("options")),
            schema=s.get("schema"),
            output_df=_first(s, "outputDf", "output_df"),
            output_alias=_first(s, "outputAlias", "output_alias"),
            persist=is_disabled(s.get("persist")),
        ))
    for i, p in enumerate(doc.get("processors") or []):
        kind = str(p.get("type", "")).lower()
        out_df = _first(p, "outputDf", "output_df")
        alias = _first(p, "outputAlias", "output_alias")
        scope = str(_first(p, "aliasScope", "alias_scope", default="global"))
        if kind == "sql":
            processors.append(SqlStep(text=str(_first(p, "text", default="")), output_df=out_df,
                                      output_alias=alias, alias_scope=scope, persist=is_disabled(p.get("persist"))))
        elif kind in ("dataframe", "code"):
            processors.append(CodeStep(
                inputs=split_names(_first(p, "inputDf", "inputs", default=())),
                text=_first(p, "text"), function=_first(p, "function"),
                output_df=out_df, output_alias=alias, alias_scope=scope,
                if_missing=str(_first(p, "ifMissing", "if_missing", default="fail")),
                persist=is_disabled(p.get("persist")),
            ))
        else:
            raise JobError(f"{name}: processors[{i}]: unknown type {kind!r}")
    for i, k in enumerate(doc.get("sinks") or []):
        kind = str(k.get("type", "file")).lower()
        if kind not in ("hdfs", "file"):
            raise JobError(f"{name}: sinks[{i}]: unknown type {kind!r}")
        sinks.append(Sink(
            frame=str(_first(k, "persiteDf", "inputDf", "frame", default="")),
            target=str(_first(k, "target", default="")),
            format=str(_first(k, "format", default="")),
            options=option_map(k.get("options")),
            partition_by=split_names(_first(k, "partitionby", "partitionBy", "partition_by")),
            disabled=is_disabled(k.get("disabled")),
            mode=str(_first(k, "mode", default="overwrite")).lower(),
            if_missing=str(_first(k, "ifMissing", "if_missing", default="fail")),
        ))
    return Job(sources=tuple(sources), processors=tuple(processors), sinks=tuple(sinks),
               settings=_settings(doc), name=name)


def load_job(path: str, variables: Mapping[str, str] | None = None) -> Job:
    """Read a YAML job file, substitute ``${name}`` placeholders and build the job."""
    try:
        with open(path, encoding="utf-8") as fh:
            text = fh.read()
    except OSError as exc:
        raise JobError(f"{path}: cannot read job file: {exc}") from exc
    return job_from_yaml(text, variables, name=path)


_PLACEHOLDER = re.compile(r"\$\{([A-Za-z_][A-Za-z0-9_]*)\}")


def fill_placeholders(text: str, variables: Mapping[str, str] | None, name: str = "job") -> str:
    """Replace each ``${name}`` with its value; any other ``$`` (as in a regex) is left alone."""
    values = dict(variables or {})

    def repl(m: re.Match) -> str:
        if m.group(1) not in values:
            raise JobError(f"{name}: no value for placeholder {m.group(0)}")
        return str(values[m.group(1)])
    return _PLACEHOLDER.sub(repl, text)


def job_from_yaml(text: str, variables: Mapping[str, str] | None = None, name: str = "job") -> Job:
    """Build a job from YAML text after filling its placeholders."""
    text = fill_placeholders(text, variables, name)
    try:
        doc = yaml.safe_load(text)
    except yaml.YAMLError as exc:
        raise JobError(f"{name}: not valid YAML: {exc}") from exc
    return job_from_dict(doc, name=name)
