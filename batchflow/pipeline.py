"""Run a job: sources, then processors, then sinks, in listed order.

Everything before the sinks only composes lazy DataFrames, so Catalyst
optimizes across steps (filters and column pruning reach the scans) and steps
that no sink needs never run.  Each sink is one write action.  The first
failure stops the job; sinks that already finished keep their output.
"""

from __future__ import annotations

import ast
import contextlib
import importlib
import inspect
import logging
from collections.abc import Iterator, Mapping

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchflow.sinks.files import refuse_lost_inputs, write
from batchflow.sources.files import load
from batchflow.spec import CodeStep, Job, JobError, SqlStep, validate

log = logging.getLogger(__name__)

# Settings a running session cannot change; a job naming them gets a warning.
_STATIC_PREFIXES = ("spark.master", "spark.app.name", "spark.driver.", "spark.executor.",
                    "spark.dynamicAllocation.", "spark.shuffle.service.")


@contextlib.contextmanager
def engine_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply run-time Spark settings for the duration of a block, then restore them."""
    saved: dict[str, str | None] = {}
    try:
        for key, value in (settings or {}).items():
            if key.startswith(_STATIC_PREFIXES) or not key.startswith("spark."):
                log.warning("setting %s cannot change in a running session; ignored", key)
                continue
            saved[key] = spark.conf.get(key, None)
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, old in saved.items():
            if old is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, old)


def _publish(spark: SparkSession, frames: dict[str, DataFrame], df, output_df, output_alias,
             scope: str) -> None:
    if df is None:
        return
    if output_df:
        frames[output_df] = df
    if output_alias:
        if scope == "session":
            df.createOrReplaceTempView(output_alias)
        else:
            df.createOrReplaceGlobalTempView(output_alias)


def _resolve_function(ref: str):
    module, _, name = ref.partition(":")
    if not module or not name:
        raise JobError(f"function must look like 'module:name', got {ref!r}")
    obj = importlib.import_module(module)
    for part in name.split("."):
        obj = getattr(obj, part)
    return obj


def _run_text(text: str, namespace: dict) -> DataFrame:
    """Execute Python source and return the value of its last expression."""
    tree = ast.parse(text, mode="exec")
    if not tree.body or not isinstance(tree.body[-1], ast.Expr):
        raise JobError("code text must end with an expression that gives a DataFrame")
    last = ast.Expression(tree.body.pop().value)
    exec(compile(tree, "<code step>", "exec"), namespace)
    return eval(compile(last, "<code step>", "eval"), namespace)


def _run_code(spark: SparkSession, step: CodeStep, frames: dict[str, DataFrame]) -> DataFrame:
    inputs = []
    for name in step.inputs:
        if name in frames:
            inputs.append(frames[name])
        else:
            inputs.append(spark.createDataFrame([], T.StructType([])))
    if step.text is not None:
        namespace = {"spark": spark, "dfs": dict(frames), "F": F, "T": T, "Window": Window}
        namespace.update(dict(zip(step.inputs, inputs)))
        return _run_text(step.text, namespace)
    fn = step.fn if step.fn is not None else _resolve_function(step.function)
    kwargs = {}
    try:
        params = inspect.signature(fn).parameters
    except (TypeError, ValueError):
        params = {}
    if "spark" in params:
        kwargs["spark"] = spark
    if "dfs" in params:
        kwargs["dfs"] = dict(frames)
    return fn(*inputs, **kwargs)


@contextlib.contextmanager
def _released(kept: list[DataFrame]) -> Iterator[None]:
    """Unpersist the frames a job kept once its sinks have run (or failed)."""
    try:
        yield
    finally:
        for df in kept:
            df.unpersist()


def run(spark: SparkSession, job: Job) -> dict[str, DataFrame]:
    """Validate and run ``job``; return the named frames (lazy DataFrames).

    Job-level settings apply while the steps are analyzed and the sinks write,
    and are restored afterwards.
    """
    validate(job)
    frames: dict[str, DataFrame] = {}
    kept: list[DataFrame] = []
    with engine_settings(spark, job.settings), _released(kept):
        for source in job.sources:
            try:
                df = load(spark, source)
            except Exception as exc:
                raise JobError(f"{job.name}: source {source.name!r} failed: {exc}") from exc
            if source.persist:
                df = df.persist(StorageLevel.MEMORY_AND_DISK)
                kept.append(df)
            if source.output_df:
                frames[source.output_df] = df
            if source.output_alias:
                df.createOrReplaceTempView(source.output_alias)
        for step in job.processors:
            try:
                if isinstance(step, SqlStep):
                    df = spark.sql(step.text)
                else:
                    df = _run_code(spark, step, frames)
                    if not isinstance(df, DataFrame):
                        raise JobError(f"code step returned {type(df).__name__}, not a DataFrame")
            except JobError:
                raise
            except Exception as exc:
                raise JobError(f"{job.name}: step {step.name!r} failed: {exc}") from exc
            if step.persist:
                df = df.persist(StorageLevel.MEMORY_AND_DISK)
                kept.append(df)
            _publish(spark, frames, df, step.output_df, step.output_alias, step.alias_scope)
        active = [s for s in job.sinks if not s.disabled and s.frame in frames]
        refuse_lost_inputs([frames[s.frame] for s in active], active)
        for sink in job.sinks:
            if sink.disabled:
                log.info("sink of %s is disabled; target left alone", sink.frame)
                continue
            if sink.frame not in frames:
                log.warning("sink of %s: unknown frame; skipped", sink.frame)
                continue
            try:
                write(frames[sink.frame], sink)
            except JobError:
                raise
            except Exception as exc:
                raise JobError(f"{job.name}: sink of {sink.frame!r} to {sink.target!r} failed: {exc}") from exc
    return frames
