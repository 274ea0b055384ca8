"""File sinks.

Each sink is one Spark write action.  Spark's commit protocol makes each sink
atomic for readers: files appear in the target only when the write job
commits, so a failed run leaves no partial part files visible and a rerun in
``overwrite`` mode replaces the whole target.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from batchflow.operators.joins import broadcast_if_small
from batchflow.paths import on_default_store, overlaps
from batchflow.sources.files import read_paths
from batchflow.spec import JobError, Sink


def refuse_lost_inputs(frames: Collection[DataFrame], sinks: Collection[Sink]) -> None:
    """Raise an error if a sink would overwrite what any of the ``frames`` still has to read.

    Call it before the first sink writes: a sink can delete the input of
    another one that runs after it.
    """
    inputs = set().union(*map(read_paths, frames)) if any(s.mode == "overwrite" for s in sinks) else set()
    for sink in sinks:
        if sink.mode != "overwrite" or not inputs:
            continue
        default_fs = next(iter(frames)).sparkSession.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS", "file:///")
        target = on_default_store(sink.target, default_fs)
        lost = sorted(p for p in inputs if overlaps(target, p))
        if lost:
            raise JobError(f"sink of {sink.frame!r}: target {sink.target!r} holds files that this job reads ({lost[0]});"
                           " overwriting it would delete the input")


def _by_folder(df: DataFrame, sink: Sink) -> DataFrame:
    """``df`` with the rows of each partition folder in one task, or in one per ``rows_per_file`` rows."""
    # An explicit task count: adaptive execution would otherwise fold a small
    # result into one task that writes every folder in turn.
    spark = df.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    if not sink.rows_per_file:
        return df.repartition(tasks, *sink.partition_by)
    keys = list(sink.partition_by)
    large = df.groupBy(*keys).count().where(F.col("count") > sink.rows_per_file)
    large = broadcast_if_small(large.select(*[F.col(k).alias(f"_{i}") for i, k in enumerate(keys)], F.ceil(F.col("count") / sink.rows_per_file).alias("_files")))
    same = F.lit(True)
    for i, key in enumerate(keys):
        same = same & df[key].eqNullSafe(large[f"_{i}"])
    spread = F.xxhash64(*[df[f.name] for f in df.schema.fields if not isinstance(f.dataType, MapType)])  # alike in every attempt of a task
    part = F.coalesce(F.pmod(spread, F.col("_files")), F.lit(0))
    return df.join(large, same, "left").select(*[df[c] for c in df.columns], part.alias("_part")).repartition(tasks, *keys, "_part").drop("_part")


def write(df: DataFrame, sink: Sink) -> None:
    """Write ``df`` as the sink describes."""
    if sink.one_file_per_partition and sink.partition_by:
        df = _by_folder(df, sink)
    writer = df.write.format(sink.format).mode(sink.mode)
    if sink.partition_by:
        writer = writer.partitionBy(*sink.partition_by)
    if sink.options:
        writer = writer.options(**dict(sink.options))
    writer.save(sink.target)
