"""Exactly-once micro-batch output with ``foreachBatch``.

Each micro-batch writes one folder ``<root>/batch_id=<n>`` in overwrite mode.
Structured Streaming replays a batch with the same id and the same input
after a failure, so a replay rewrites the same folder with the same rows:
the output is exactly-once without a transaction log.

A keyed table kept this way is merge-on-read: readers take, per key, the
row of the latest batch (or the best row by an ordering column).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from batchflow.operators import latest_per_key

BATCH_COLUMN = "batch_id"


def batch_path(root: str, batch_id: int) -> str:
    return f"{root}/{BATCH_COLUMN}={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def delete_batch(spark: SparkSession, root: str, batch_id: int) -> None:
    """Delete one micro-batch's folder."""
    path = spark._jvm.org.apache.hadoop.fs.Path(batch_path(root, batch_id))
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def read_batches(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    """All batch folders under ``root`` with their ``batch_id``; None before the first batch."""
    try:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(root)
    except AnalysisException:
        return None


def write_batch_by(df: DataFrame, root: str, batch_id: int, partition: str) -> None:
    """Write one micro-batch under ``<root>/<partition>=<value>/batch_id=<n>``.

    Dynamic partition overwrite replaces only this batch's folders, so a
    replay rewrites them, and readers can list just the ``partition`` values
    they need instead of every batch ever written.
    """
    (df.withColumn(BATCH_COLUMN, F.lit(batch_id)).write.partitionBy(partition, BATCH_COLUMN)
     .mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(root))


def read_partitions(spark: SparkSession, root: str, partition: str, values: Sequence[str],
                    schema=None) -> DataFrame | None:
    """Rows under the listed ``partition`` values only (a glob, so only those folders are listed)."""
    if not values:
        return None
    pattern = f"{root}/{partition}={{{','.join(values)}}}"
    reader = spark.read.option("basePath", root)
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.parquet(pattern)
    except AnalysisException:
        return None


def read_rows(spark: SparkSession, root: str, drop: Sequence[str] = ()) -> DataFrame:
    """Every row written to the log, without the batch column (and any ``drop`` columns)."""
    return spark.read.parquet(root).drop(BATCH_COLUMN, *drop)


def read_latest(spark: SparkSession, root: str, keys: Sequence[str], order: Sequence[str] = ()) -> DataFrame:
    """The current table: one row per key.

    The latest batch wins, or with ``order`` the greatest values of it; a later
    batch with equal values then changes nothing.
    """
    log = spark.read.parquet(root)
    if order:
        log = log.withColumn(BATCH_COLUMN, -F.col(BATCH_COLUMN))
    return latest_per_key(log, keys, [*order, BATCH_COLUMN]).drop(BATCH_COLUMN)


def read_last_batch(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the newest batch only (for outputs that restate the whole table each batch)."""
    log = spark.read.parquet(root)
    last = log.agg(F.max(BATCH_COLUMN).alias("_last"))
    return log.join(F.broadcast(last), log[BATCH_COLUMN] == last["_last"]).drop(BATCH_COLUMN, "_last")
