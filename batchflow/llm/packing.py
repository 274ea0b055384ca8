"""Pack token sequences of fixed length with little padding.

A document longer than a sequence fills whole sequences first.  What is left of
each document is an item shorter than a sequence.  The histogram of item
lengths, at most one number per length, goes to a cutting-stock linear program
(``cutting_stock``), whose patterns say which lengths share a sequence.
Documents are ranked within their length class, and arithmetic on the rank
gives each its sequence.  Items left over from rounding, a few per pattern, are
put end to end and cut where a sequence is full.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchflow.llm.byte_bpe import ByteBpe
from batchflow.llm.cutting_stock import bin_patterns
from batchflow.llm.running import running_total
from batchflow.operators import broadcast_if_small, cut_lineage

# Lengths are rounded up to so many steps for the linear program: multiples of 16 for sequences of 2048.
UNITS = 128

# Parts that the items of one length class are ranked in.
PARTS = 64


def place_items(spark: SparkSession, items: DataFrame, capacity: int = 2048) -> DataFrame:
    """Cut and place items: one row per piece with item, start, length, sequence_id and offset.

    ``items`` has ``item`` (unique) and ``n`` (its length; null and less than 1
    count as nothing and get no piece) and is read several times, so pass a
    stored frame.  Every unit of an item is in one piece; the pieces of a
    sequence follow each other without a gap from offset 0.
    """
    unit = -(-capacity // UNITS)
    part = F.pmod(F.xxhash64("item"), F.lit(PARTS)).alias("part")
    items = items.where("n > 0").select("item", F.col("n").cast("long").alias("n"), part)
    whole = items.where(F.col("n") >= capacity).select("item", "part", F.expr(f"n div {capacity}").alias("times"), F.lit(0).alias("all"))
    whole = running_total(whole, "all", ["part"], ["item"], "times", "sequence")
    whole = whole.select("item", F.explode(F.sequence(F.lit(0), F.col("times") - 1)).alias("i"), "sequence").select(
        "item", (F.col("i") * capacity).alias("start"), F.lit(capacity).cast("long").alias("length"),
        (F.col("sequence") + F.col("i")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))

    rest = items.withColumn("length", F.col("n") % capacity).where("length > 0").select(
        "item", "part", (F.col("n") - F.col("length")).alias("start"), "length", F.ceil(F.col("length") / unit).cast("int").alias("size"))
    counts = {r["size"]: r["count"] for r in rest.groupBy("size").count().collect()}
    following = items.agg(F.coalesce(F.sum(F.expr(f"n div {capacity}")), F.lit(0))).first()[0]
    slots, taken = [], dict.fromkeys(counts, 0)
    for times, pattern in bin_patterns(counts, capacity // unit):
        for size, each in pattern.items():
            slots.append((size, taken[size], taken[size] + times * each, each, following))
            taken[size] += times * each
        following += times
    slots = spark.createDataFrame(slots, "_size int, _from long, _to long, _each long, _first long")

    ranked = running_total(rest.withColumn("one", F.lit(1)), "size", ["part"], ["item"], "one", "rank")
    ranked = ranked.join(F.broadcast(slots), (F.col("size") == F.col("_size")) & (F.col("rank") >= F.col("_from")) & (F.col("rank") < F.col("_to")), "left")
    ranked = cut_lineage(spark, ranked.withColumn("sequence_id", F.col("_first") + F.expr("(rank - _from) div _each")), "ranked")
    earlier = Window.partitionBy("sequence_id").orderBy(F.col("length").desc(), "item").rowsBetween(Window.unboundedPreceding, -1)
    shared = ranked.where("sequence_id is not null").select("item", "start", "length", "sequence_id", F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("offset"))

    left = ranked.where("sequence_id is null").select("item", "part", "start", "length", F.lit(0).alias("all"))
    left = running_total(left, "all", ["part"], ["item"], "length", "at").withColumn("end", F.col("at") + F.col("length"))
    left = left.withColumn("k", F.explode(F.sequence(F.expr(f"at div {capacity}"), F.expr(f"(end - 1) div {capacity}"))))
    begin = F.greatest("at", F.col("k") * capacity)
    left = left.select("item", (F.col("start") + begin - F.col("at")).alias("start"),
                       (F.least("end", (F.col("k") + 1) * capacity) - begin).alias("length"),
                       (F.col("k") + following).alias("sequence_id"), (begin % capacity).alias("offset"))
    return whole.unionByName(shared).unionByName(left)


def _encoded(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Tokens of each document, and the checksum of each stretch of ``capacity`` ids and of the rest."""
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = ByteBpe(tokenizer)
        for batch in batches:
            ids = (np.append(encoder.encode(t), np.uint32(end_id)).astype("<u4") for t in batch["text"])
            rows = [(len(x), [zlib.crc32(x[i:i + capacity].tobytes()) for i in range(0, len(x), capacity)]) for x in ids]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text_key": batch["text_key"], "n": [n for n, _ in rows], "checks": [c for _, c in rows]})

    return docs.mapInPandas(encode, "doc_id long, text_key long, n long, checks array<long>")


def _cut_checks(cuts: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Checksums of pieces cut at other places: encodes their documents again."""
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = ByteBpe(tokenizer)
        for batch in batches:
            ids = (np.append(encoder.encode(t), np.uint32(end_id)).astype("<u4") for t in batch["text"])
            checks = [zlib.crc32(x[a:a + n].tobytes()) for x, a, n in zip(ids, batch["start"], batch["length"])]
            yield batch.drop(columns="text").assign(ids_crc32=checks)

    return cuts.mapInPandas(encode, "item long, start long, length long, ids_crc32 long")


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Encode ``docs`` (doc_id, text), end each with ``end_id`` and pack them into sequences of at most ``capacity`` ids.

    Returns one row per piece: doc_id, start (ids of the document before it),
    length, ids_crc32 (of its little-endian unsigned 32-bit ids), doc_tokens,
    sequence_id, offset (in the sequence) and item, which tells rows that share
    a doc_id apart.  Null and empty texts are the end id alone; repeated rows
    are packed as often as they occur.  Texts are encoded once, but for the
    few documents that are cut to fill the last sequences.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_key"))
    encoded = cut_lineage(spark, _encoded(texts, tokenizer, end_id, capacity).withColumn("item", F.monotonically_increasing_id()), "encoded")
    pieces = cut_lineage(spark, place_items(spark, encoded, capacity), "pieces")
    known = (F.col("start") % capacity == 0) & ((F.col("length") == capacity) | (F.col("start") + F.col("length") == F.col("n")))
    check = F.when(known, F.element_at("checks", F.expr(f"start div {capacity} + 1").cast("int")))
    pieces = cut_lineage(spark, pieces.join(encoded, "item").select("item", "doc_id", "text_key", "start", "length", "n", "sequence_id", "offset", check.alias("check")), "checked")
    cut = pieces.where("check is null").select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "item", "start", "length")
    again = texts.join(broadcast_if_small(cut), texts["doc_id"].eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")))
    again = _cut_checks(again.select("item", "start", "length", "text"), tokenizer, end_id).distinct()
    pieces = pieces.join(again, ["item", "start", "length"], "left")
    return pieces.select("doc_id", "start", "length", F.coalesce("check", "ids_crc32").alias("ids_crc32"), F.col("n").alias("doc_tokens"),
                         "sequence_id", "offset", "item")


def sequence_ids(docs: DataFrame, pieces: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1, pad_id: int = 0) -> DataFrame:
    """The packed sequences themselves: sequence_id and ids, padded to ``capacity`` unless their length is a power of two.

    ``docs`` has one row per doc_id.
    """
    def slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = ByteBpe(tokenizer)
        for batch in batches:
            ids = (np.append(encoder.encode(t), np.uint32(end_id)) for t in batch["text"])
            yield batch[["sequence_id", "offset"]].assign(ids=[x[a:a + n].tolist() for x, a, n in zip(ids, batch["start"], batch["length"])])

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    parts = texts.join(pieces.select("doc_id", "sequence_id", "offset", "start", "length"), "doc_id")
    parts = parts.mapInPandas(slices, "sequence_id long, offset long, ids array<int>")
    ids = F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("offset", "ids"))), lambda x: x["ids"]))
    packed = parts.groupBy("sequence_id").agg(ids.alias("ids"))
    missing = F.when(F.bit_count(F.size("ids")) == 1, 0).otherwise(capacity - F.size("ids"))
    return packed.select("sequence_id", F.concat("ids", F.array_repeat(F.lit(pad_id), missing)).alias("ids"))
