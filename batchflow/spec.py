"""Job description: sources, processors and sinks as frozen dataclasses.

A job is three ordered lists of steps plus optional engine settings.  Steps
pass lazy DataFrames to each other by *frame name*; sources and processors may
also publish a SQL *view* name.  Jobs are built in Python or loaded from a
mapping (for example a parsed YAML file, see :mod:`batchflow.jobfile`).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any, Union

from pyspark.sql.types import StructType


class JobError(ValueError):
    """A job description is invalid, or a step failed; the message names the step."""


def split_names(value: Union[str, Sequence[str], None]) -> tuple[str, ...]:
    """Turn ``"a, b"`` or ``["a", "b"]`` into ``("a", "b")``; blanks are dropped."""
    if value is None:
        return ()
    if isinstance(value, str):
        parts = value.split(",")
    else:
        parts = [str(v) for v in value]
    return tuple(p.strip() for p in parts if p.strip())


def option_map(value: Union[Mapping[str, Any], Sequence[Mapping[str, Any]], None]) -> dict[str, str]:
    """Normalise reader/writer options.

    Accepts a mapping or a list of one-or-more-entry mappings; later keys win.
    Scalars become strings (``True`` becomes ``"true"``) so YAML values need no quoting.
    """
    if value is None:
        return {}
    items: list[tuple[Any, Any]] = []
    if isinstance(value, Mapping):
        items.extend(value.items())
    else:
        for entry in value:
            if not isinstance(entry, Mapping):
                raise JobError(f"options must be maps, got {entry!r}")
            items.extend(entry.items())
    out: dict[str, str] = {}
    for k, v in items:
        if isinstance(v, bool):
            v = "true" if v else "false"
        out[str(k)] = "" if v is None else str(v)
    return out


def is_disabled(value: Any) -> bool:
    """A sink is disabled by ``true`` or ``yes`` in any case; anything else writes."""
    if isinstance(value, bool):
        return value
    if value is None:
        return False
    return str(value).strip().lower() in ("true", "yes")


@dataclass(frozen=True)
class Source:
    """Read one path (or glob, or directory tree) with a named format.

    A connector whose ``options`` say what to read, such as ``jdbc``, needs no path.
    ``columns`` keeps and orders columns; ``"*"`` or empty keeps all.  Struct
    fields may be named with a dotted path.  ``output_df`` names the frame,
    ``output_alias`` publishes a session view.  ``persist`` (on any step)
    keeps the frame in memory and on local disk while the job's sinks run, so
    several sinks reading it compute it once; Spark recomputes lost blocks.
    """

    path: str = ""
    format: str = "parquet"
    columns: tuple[str, ...] = ()
    options: Mapping[str, str] = field(default_factory=dict)
    schema: Union[str, StructType, None] = None
    output_df: str | None = None
    output_alias: str | None = None
    persist: bool = False

    @property
    def name(self) -> str:
        return self.output_df or self.output_alias or self.path


@dataclass(frozen=True)
class SqlStep:
    """Run one SQL statement over views and catalog tables.

    Queries stay lazy; DDL and DML run at once.  ``output_alias`` publishes a
    *global* temporary view (read as ``global_temp.name``) unless
    ``alias_scope`` is ``"session"``.
    """

    text: str
    output_df: str | None = None
    output_alias: str | None = None
    alias_scope: str = "global"
    persist: bool = False

    @property
    def name(self) -> str:
        return self.output_df or self.output_alias or "sql"


@dataclass(frozen=True)
class CodeStep:
    """Run user code over named frames and return a DataFrame.

    Exactly one of ``fn`` (a callable), ``function`` (``"module:name"``) or
    ``text`` (Python source whose last expression is the result) is given.
    A callable receives the ``inputs`` frames positionally and, if it declares
    them, ``spark`` and ``dfs`` (all frames so far) by keyword.  Job files are
    trusted code.
    """

    inputs: tuple[str, ...] = ()
    fn: Callable[..., Any] | None = None
    function: str | None = None
    text: str | None = None
    output_df: str | None = None
    output_alias: str | None = None
    alias_scope: str = "global"
    if_missing: str = "fail"
    persist: bool = False

    @property
    def name(self) -> str:
        return self.output_df or self.output_alias or "code"


@dataclass(frozen=True)
class Sink:
    """Write a named frame as a directory of part files.

    The default (and the usual choice) is ``overwrite``: a rerun
    replaces the whole target.  ``partition_by`` partitions by every listed
    column, in order.  A disabled sink issues no action and leaves the target
    alone.  An unknown frame fails the job before any write unless
    ``if_missing`` is ``"skip"``.  ``one_file_per_partition`` first groups
    rows by the partition columns, so each folder gets one file: right for
    small outputs such as reports.  With ``rows_per_file``, a folder with more
    rows is written by several tasks, a file each; the frame is then computed
    twice, so pass a stored one.
    """

    frame: str
    target: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    partition_by: tuple[str, ...] = ()
    disabled: bool = False
    mode: str = "overwrite"
    if_missing: str = "fail"
    one_file_per_partition: bool = False
    rows_per_file: int | None = None


Processor = Union[SqlStep, CodeStep]


@dataclass(frozen=True)
class Job:
    """Sources, then processors, then sinks, each run in listed order."""

    sources: tuple[Source, ...] = ()
    processors: tuple[Processor, ...] = ()
    sinks: tuple[Sink, ...] = ()
    settings: Mapping[str, str] = field(default_factory=dict)
    name: str = "job"


def validate(job: Job) -> None:
    """Check a whole job before any data is read.

    Every processor input and sink frame must be produced by an earlier step
    (unless the step opts out with ``if_missing``); formats and targets must be
    given; no overwrite target may equal, contain or lie inside a source path.
    """
    from batchflow.paths import overlaps

    known: set[str] = set()
    for s in job.sources:
        if not s.format or not (s.path or s.options):
            raise JobError(f"source {s.name!r}: a format and a path, or options that say what to read, are required")
        if s.output_df:
            known.add(s.output_df)
    for p in job.processors:
        if isinstance(p, CodeStep):
            given = sum(x is not None for x in (p.fn, p.function, p.text))
            if given != 1:
                raise JobError(f"code step {p.name!r}: give exactly one of fn, function or text")
            missing = [n for n in p.inputs if n not in known]
            if missing and p.if_missing != "empty":
                raise JobError(f"code step {p.name!r}: unknown input frame(s) {missing}")
        elif isinstance(p, SqlStep):
            if not p.text or not p.text.strip():
                raise JobError("sql step: text is required")
        else:
            raise JobError(f"unknown processor {p!r}")
        if p.output_df:
            known.add(p.output_df)
    for k in job.sinks:
        if not k.target or not k.format:
            raise JobError(f"sink of {k.frame!r}: target and format are required")
        if k.frame not in known and k.if_missing != "skip":
            raise JobError(f"sink of {k.frame!r}: unknown frame")
        if k.mode not in ("overwrite", "append", "error", "errorifexists", "ignore"):
            raise JobError(f"sink of {k.frame!r}: unknown mode {k.mode!r}")
        if not k.disabled and k.mode == "overwrite":
            for s in job.sources:
                if s.path and overlaps(k.target, s.path):
                    raise JobError(
                        f"sink of {k.frame!r}: target {k.target!r} overlaps source path {s.path!r};"
                        " overwriting it would delete the input"
                    )
