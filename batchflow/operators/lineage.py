"""Cutting long lineage in iterative jobs.

An iterative job (graph search, repeated joins) grows its plan each round.
Writing the intermediate result to the shared work folder and reading it
back gives a short plan and a restart point that survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchflow.paths import fresh_dir


def cut_lineage(spark: SparkSession, df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and return the re-read frame."""
    path = fresh_dir(spark, label)
    df.write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    stored.stored_at = path
    return stored


def drop_stored(spark: SparkSession, df: DataFrame) -> None:
    """Delete the files that ``cut_lineage`` wrote for ``df``, the frame it returned, once nothing reads them any more."""
    path = spark._jvm.org.apache.hadoop.fs.Path(df.stored_at)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
