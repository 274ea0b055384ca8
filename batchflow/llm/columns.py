"""Column names for intermediate results, and reading of tables with long texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Bytes of rows that go to a Python worker at a time.
BATCH_BYTES = 2 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of long texts or vectors.

    From then on, the session hands rows to Python in batches of limited size.
    Spark's own limit counts rows, ten thousand of which can be a gigabyte of text.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return spark.read.parquet(f"{folder}/{name}.parquet")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
