"""Streaming upsert of exam results: regrades replace earlier grades.

Each micro-batch keeps, per ``score_id``, its latest ``graded_at`` row with
the score typed, and stores it in a folder of its own.  The table is read by taking
the latest ``graded_at`` per result across the folders, so the
answer is the same whatever the batch boundaries or arrival order, and a
replayed batch rewrites the same folder.  Every few batches the folder holds
the whole table merged with the batch, and those before it are deleted once
the stream has moved on, so the table stays about as large as its results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from batchflow.operators import cut_lineage, latest_per_key
from batchflow.plans.common import current_results
from batchflow.streaming.batch_log import BATCH_COLUMN, delete_batch, read_batches, read_latest, write_batch

SCORE_SCHEMA = ("score_id bigint, student_id bigint, class string, subject string, term string, score string, "
                "max_score int, taken_at timestamp_ntz, graded_at timestamp_ntz, grader string, comment string")
UPSERT_COLUMNS = ("score_id", "student_id", "subject", "term", "graded_at", "points", "pct")


def upsert_results(target: str, merge_every: int = 4):
    """A ``foreachBatch`` function merging raw results into the target.

    A batch may be replayed until the next one starts, so only then are the
    folders deleted that a merged one replaces, and of those only the ones that
    this function wrote.
    """
    written: set[int] = set()

    def process(batch: DataFrame, batch_id: int) -> None:
        spark, merged = batch.sparkSession, batch_id - batch_id % merge_every - 1  # the last merged batch before this one
        for old in sorted(b for b in written if b < merged):
            delete_batch(spark, target, old)
            written.discard(old)
        rows = current_results(batch, UPSERT_COLUMNS)
        if (batch_id + 1) % merge_every == 0:
            table = read_batches(spark, target)
            if table is not None:
                earlier = table.where(F.col(BATCH_COLUMN) < batch_id).withColumn(BATCH_COLUMN, -F.col(BATCH_COLUMN))
                both = earlier.select(*UPSERT_COLUMNS, BATCH_COLUMN).union(rows.withColumn(BATCH_COLUMN, F.lit(-batch_id)))
                rows = cut_lineage(spark, latest_per_key(both, ["score_id"], ["graded_at", BATCH_COLUMN]).drop(BATCH_COLUMN), "merged")
        write_batch(rows, target, batch_id)
        written.add(batch_id)
    return process


def start_results_upsert(spark: SparkSession, source: str, target: str, checkpoint: str,
                         files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Stream result files from ``source`` into the keyed target."""
    stream = (spark.readStream.schema(SCORE_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
              .option("recursiveFileLookup", "true").parquet(source))
    w = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(upsert_results(target))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="0 seconds")
    return w.start()


def read_results_table(spark: SparkSession, target: str) -> DataFrame:
    """The target as a table: each result's latest grade."""
    return read_latest(spark, target, ["score_id"], ["graded_at"]).select(*UPSERT_COLUMNS)
