"""Write-then-read helpers for jobs whose output is a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchflow.pipeline import run
from batchflow.spec import Job, Source

# Read partition values as they were written (text), never re-typed.
NO_PARTITION_INFERENCE = {"spark.sql.sources.partitionColumnTypeInference.enabled": "false"}

# CSV options that keep text as written: outer spaces, quotes, delimiters and
# microsecond timestamps survive a write and a read.
CSV_TEXT_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def read_back(spark: SparkSession, path: str, fmt: str = "parquet", schema=None, options=None,
              settings=None, name: str = "read_back") -> DataFrame:
    """Load a written folder as a one-source job and return its frame.

    Folder listing runs as one Spark task per core rather than one per folder,
    which matters for outputs with thousands of partition folders.
    """
    conf = dict(NO_PARTITION_INFERENCE if settings is None else settings)
    conf.setdefault("spark.sql.sources.parallelPartitionDiscovery.parallelism",
                    str(spark.sparkContext.defaultParallelism))
    job = Job(sources=(Source(path=path, format=fmt, schema=schema, options=dict(options or {}),
                              output_df=name),), settings=conf, name=name)
    return run(spark, job)[name]
