"""Mix sources to target weights by systematic sampling.

Every document of a source is expected to appear ``target / source size``
times in the mix.  The expected copies are summed along the source, one offset
drawn from the seed is added, and a document is emitted once for each whole
number its stretch crosses.  That gives each document its expected copies
rounded down or up, never further off.  Documents are lined up by size, so for
any offset the words taken differ from the target by about one large document
at most; of a few offsets drawn, the one that comes nearest is used.

All work is DataFrame expressions, and no source is ever sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchflow.llm.columns import free_name
from batchflow.llm.running import running_total
from batchflow.operators import broadcast_if_small, cut_lineage

# A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

# Expected copies are whole multiples of 1 / ONE: integer sums agree between reruns.
ONE = 1 << 24

# Offsets drawn for each source; the one that meets the target best is used.
DRAWS = 32

# Parts that the documents of one source and size class are summed in.
PARTS = 64


def word_count(text: str | Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.regexp_count(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), F.lit(WORD)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, cap: float = 2.0) -> DataFrame:
    """Share words among sources by weight.

    ``sizes`` has one row per source: ``source`` and ``source_size``.  Sources
    in code-point order, null last, take the ``weights`` in turn and share
    ``share`` times all words.  No target exceeds ``cap`` times its source:
    what a full source can't take goes to the others by weight.  The common
    level of words per weight that this leads to is the greatest of the levels
    left over as the sources fill up, so one ordered pass finds it.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    s = sizes.withColumn("_weight", F.element_at(cycle, (F.row_number().over(by_name) - 1) % len(weights) + 1))
    s = s.withColumn("_most", F.col("source_size") * F.lit(float(cap)))
    fills = Window.orderBy(F.col("_most") / F.col("_weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    full = F.coalesce(F.sum("_most").over(fills.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("_weight").over(fills.rowsBetween(0, Window.unboundedFollowing))
    s = s.withColumn("_level", (F.sum("source_size").over(everything) * F.lit(float(share)) - full) / open_weight)
    level = F.max("_level").over(everything)
    return s.withColumn("target", F.least(F.col("_most"), F.col("_weight") * level)).select("source", "source_size", "target")


def mix_sources(spark: SparkSession, docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                cap: float = 2.0, seed: int = 17) -> DataFrame:
    """Decide how often each document appears in the mix.

    ``docs`` has ``doc_id``, ``source`` and ``text``; other columns are left
    alone.  Returns one row per input row: doc_id, size (words), source_size,
    target (both of its source), copies and taken (words taken, repeats
    counted).  Null and empty texts have size 0 and add nothing; null sources
    form one source; repeated rows count as documents of their own; an empty
    table gives no rows.  The same input and seed give the same mix.
    """
    rows = docs.select("doc_id", "source", word_count("text").alias("size"))
    rows = cut_lineage(spark, rows.withColumn("_class", -F.floor(4 * F.log2(F.col("size") + 1)))
                       .withColumn("_part", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(PARTS))), "sizes")
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, cap)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = cut_lineage(spark, targets.withColumn("_expected", F.round(rate * ONE).cast("long")), "targets")
    placed = running_total(rows.withColumn("_one", F.lit(1)), "source", ["_class", "_part"], ["size", "doc_id"], "_one", "_rank")
    named = targets.withColumnRenamed("source", "_source")
    placed = cut_lineage(spark, placed.join(broadcast_if_small(named), placed["source"].eqNullSafe(named["_source"]))
                         .select("doc_id", "source", "size", "source_size", "target", "_rank", "_expected"), "placed")

    def copies(offset: Column) -> Column:
        start = F.col("_rank") * F.col("_expected") + offset
        return F.shiftright(start + F.col("_expected"), 24) - F.shiftright(start, 24)

    drawn = [F.pmod(F.xxhash64(F.lit(seed), F.lit(k), F.col("source")), F.lit(ONE)) for k in range(DRAWS)]
    taken = placed.groupBy("source").agg(*[F.sum(copies(o) * F.col("size")).alias(f"_{k}") for k, o in enumerate(drawn)], F.first("target").alias("_target"))
    nearest = F.array_min(F.array(*[F.struct(F.abs(F.col(f"_{k}") - F.col("_target")), o) for k, o in enumerate(drawn)]))
    offsets = broadcast_if_small(cut_lineage(spark, taken.select(F.col("source").alias("_source"), nearest["col2"].alias("_offset")), "offsets"))
    return (placed.join(offsets, placed["source"].eqNullSafe(offsets["_source"])).withColumn("copies", copies(F.col("_offset")))
            .select("doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")))


def mixed_documents(spark: SparkSession, docs: DataFrame, **policy) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as ``mix_sources`` decides, with all its columns.

    A doc_id may repeat or be null.  Rows with the same doc_id, source and text
    each appear as often as the one of them with most copies.
    """
    key, rows = "doc_id", docs
    if docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").limit(1).count():
        key = free_name(docs, "row_key")
        rows = docs.withColumn(key, F.xxhash64(F.col("doc_id").isNull(), "doc_id", F.col("source").isNull(), "source", "text"))
    decided = mix_sources(spark, rows.select(F.col(key).alias("doc_id"), "source", "text"), **policy)
    decided = decided.groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").alias("_copies")).where("_copies > 0")
    kept = rows.join(decided, rows[key] == decided["_id"])
    copy = F.explode(F.sequence(F.lit(1), decided["_copies"].cast("int"))).alias(free_name(docs, "copy"))
    return kept.select(*[rows[c] for c in docs.columns], copy).select(*docs.columns)
