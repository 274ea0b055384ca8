"""Link texts whose sets of word n-grams are similar (Jaccard), exactly.

Every text becomes the set of its hashed n-grams.  With all n-grams ordered
from rare to common, two similar sets share one among their first few, so an
inverted index of those finds every pair.  Two relations between sets keep
that from comparing all with all:

* Index lists are ordered by position.  A set whose n-gram stands so far back
  that even the list's foremost set can't reach the overlap with it skips the
  list.
* Answers are derived from those of similar sets.  Equal sets are one set.  In
  each list the foremost set is compared with the others first; sets that turn
  out linked, directly or through others, need no comparison among themselves.
  So a group of thousands of near copies costs one comparison for each, and
  only pairs that are still apart are compared one by one.

Before any two sets are compared, 512 parities of each tell how much they differ
at least; that alone rules out nearly all pairs that aren't similar.

How common an n-gram is comes from counts over all texts, in a table of fixed
size that hashed n-grams share.  It only decides the order, so sharing costs no
exactness.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchflow.llm.columns import free_name
from batchflow.operators import broadcast_if_small, connected_components, cut_lineage
from batchflow.operators.lineage import drop_stored

# The table of n-gram counts: 2 ** 22 of them, found by the highest bits of an n-gram and sent in slices.
PLACE_BITS, SLICES = 22, 64

# Words of 64 bits in which a set's parities are kept.
PARITY_WORDS = 8

# Words whose hashes are remembered in a task: some ten megabytes.
REMEMBERED = 50_000


class Shingler(dict):
    """Sets of hashed word n-grams of texts; remembers hashes of words."""

    def __init__(self, words: int):
        super().__init__()
        self.words = words
        self.factors = np.random.default_rng(3).integers(1 << 62, size=max(words, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        found = self[word] = xxhash.xxh64_intdigest(word)
        return found

    def of(self, text: str | None) -> np.ndarray:
        """Distinct n-grams in ascending order; a text of fewer words is one n-gram, a text without words none.

        Words are runs of anything but ASCII white space, A-Z in lower case.
        """
        words = (text or "").encode("utf-8", "replace").lower().split()
        if not words:
            return np.zeros(0, np.uint64)
        hashes = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        width = min(self.words, len(words))
        grams = np.full(len(words) - width + 1, width, np.uint64)
        for i in range(width):
            grams = (grams ^ hashes[i:len(words) - width + 1 + i]) * self.factors[i]
            grams ^= grams >> np.uint64(29)
        return np.unique(grams)


def _places(grams: np.ndarray) -> np.ndarray:
    """Where n-grams are counted."""
    return (grams >> np.uint64(64 - PLACE_BITS)).astype(np.int64)


def _parities(grams: np.ndarray) -> np.ndarray:
    """For each value of the lowest bits, whether an odd number of n-grams has it.

    Each n-gram that only one of two sets has changes one parity, so two sets
    differ by at least as many n-grams as their parities do.
    """
    size = 64 * PARITY_WORDS
    odd = np.bincount((grams & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _packed(counts: np.ndarray) -> bytes:
    """Counts as they travel: mostly small numbers, which shrink to a few bits each."""
    return zlib.compress(np.minimum(counts, 2 ** 32 - 1).astype("<u4").tobytes(), 1)


def _gram_counts(texts: DataFrame, words: int) -> np.ndarray:
    """In how many texts n-grams occur, added up over those that share a place in the table."""
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        shingler, counts = Shingler(words), np.zeros(1 << PLACE_BITS, np.uint32)
        for batch in batches:
            for text in batch["text"]:
                np.add.at(counts, _places(shingler.of(text)), np.uint32(1))
        yield pd.DataFrame({"slice": range(SLICES), "counts": [_packed(c) for c in np.split(counts, SLICES)]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, counts in zip(batch["slice"], batch["counts"]):
                sums[number] = sums.get(number, 0) + np.frombuffer(zlib.decompress(counts), "<u4").astype(np.int64)
        yield pd.DataFrame({"slice": list(sums), "counts": [_packed(c) for c in sums.values()]})

    schema = "slice int, counts binary"
    slices = texts.mapInPandas(count, schema).repartition("slice").mapInPandas(add, schema).toPandas().sort_values("slice")
    return np.frombuffer(b"".join(map(zlib.decompress, slices["counts"])) or bytes(4 << PLACE_BITS), "<u4")


def _set_id(grams: np.ndarray) -> int:
    """One number for equal sets."""
    return int.from_bytes(hashlib.blake2b(grams.tobytes(), digest_size=8).digest(), "little", signed=True)


def _similar(spark: SparkSession, pairs: DataFrame, texts: DataFrame, owners: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b: set ids) whose sets are similar, by their whole n-gram sets."""
    pairs = cut_lineage(spark, pairs.distinct(), "pairs")
    asked = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()
    needed = broadcast_if_small(cut_lineage(spark, asked.join(owners, "set_id").select(F.col("owner").alias("_owner")), "needed"))

    def rebuild(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler(words)
        for batch in batches:
            sets = [shingler.of(t) for t in batch["text"]]
            yield pd.DataFrame({"set_id": [_set_id(s) for s in sets], "grams": [s.tobytes() for s in sets]})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            linked = []
            for x, y in zip(batch["x"], batch["y"]):
                both = len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), assume_unique=True))
                linked.append(100 * both >= percent * ((len(x) + len(y)) // 8 - both))
            yield batch.loc[linked, ["a", "b"]]

    sets = texts.join(needed, texts["doc_id"] == F.col("_owner")).select("text").mapInPandas(rebuild, "set_id long, grams binary")
    sets = sets.dropDuplicates(["set_id"])  # both joins read this one shuffle
    sides = pairs.join(sets.select(F.col("set_id").alias("a"), F.col("grams").alias("x")), "a")
    sides = sides.join(sets.select(F.col("set_id").alias("b"), F.col("grams").alias("y")), "b")
    return cut_lineage(spark, sides.mapInPandas(compare, "a long, b long"), "links")


def shared_lists(sets: DataFrame, percent: int) -> DataFrame:
    """The inverted index of the fronts of ``sets`` (set_id, n, front), as far as it can lead to similar sets.

    Lists of one set lead nowhere; of the rest, sets are skipped whose n-gram
    stands too far back for the foremost set.  Nearly all lists are of one set,
    and together they are the largest data here, so they are shuffled only once,
    for counting and filtering alike.
    """
    same = Window.partitionBy("gram")
    lists = sets.select("set_id", "n", F.posexplode("front").alias("at", "gram"))
    lists = lists.withColumn("first", F.min("at").over(same)).withColumn("sets", F.count("*").over(same))
    reach = (F.col("at") + F.col("first")) * percent <= F.col("n") * (100 - percent)
    return lists.where((F.col("sets") > 1) & reach).select("gram", "set_id", "n", "at")


def link_texts(spark: SparkSession, docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by similar n-gram sets: doc_id, n_shingles and component_id.

    Two documents link when their sets of ``words``-word n-grams have an
    intersection of at least ``percent`` % of their union.  ``component_id`` is
    the smallest doc_id reachable by links.  ``docs`` has doc_id and text; one
    row per input row.  Null texts and texts without words have no n-grams and
    link with nothing; repeated rows link with each other.  A text whose rows
    all lack a doc_id links with its exact copies only; ``drop_similar`` takes
    such texts too.
    """
    texts = docs.select("doc_id", "text")
    common = spark.sparkContext.broadcast(_gram_counts(texts, words))

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler(words)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                grams = shingler.of(text)
                first = len(grams) - -(-percent * len(grams) // 100) + 1
                order = np.lexsort((grams, common.value[_places(grams)]))[:first]
                rows.append((doc_id, len(grams), _set_id(grams), _parities(grams).tolist(), grams[order].view(np.int64).tolist()))
            yield pd.DataFrame(rows, columns=["doc_id", "n", "set_id", "parity", "front"])

    indexed = texts.mapInPandas(index, "doc_id long, n int, set_id long, parity array<long>, front array<long>")
    indexed = cut_lineage(spark, indexed.withColumn("row", F.monotonically_increasing_id()), "indexed")
    entries = cut_lineage(spark, indexed.select("doc_id", "n", F.when(F.col("n") > 0, F.col("set_id")).alias("set_id")), "entries")
    filled = indexed.where("n > 0")
    owners = cut_lineage(spark, filled.groupBy("set_id").agg(F.min("doc_id").alias("owner"), F.min("row").alias("row")), "owners")
    # Leaving out the copies, which are mostly few, spares a shuffle of all fronts.
    copies = broadcast_if_small(cut_lineage(spark, filled.select("row").join(owners, "row", "left_anti"), "copies"))
    owned = filled.join(copies, "row", "left_anti")
    parities = cut_lineage(spark, owned.select("set_id", "parity"), "parities")
    lists = cut_lineage(spark, shared_lists(owned, percent), "lists")
    drop_stored(spark, indexed)  # the fronts take most of the space, and only the lists needed them

    def fits(a: str, b: str):
        """Sizes and positions of two list entries allow enough overlap."""
        n, m, i, j = (F.col(f"{s}.{c}") for c in ("n", "at") for s in (a, b))
        return (F.least(n, m) * 100 >= F.greatest(n, m) * percent) & ((i + j) * (100 + percent) <= (n + m) * (100 - percent))

    def alike(p: Column, q: Column, sizes: Column):
        """Parities of two sets of so many n-grams together allow enough overlap."""
        return sum(F.bit_count(p[w].bitwiseXOR(q[w])) for w in range(PARITY_WORDS)) * (100 + percent) <= sizes * (100 - percent)

    links = spark.createDataFrame([], "a long, b long")
    groups = spark.createDataFrame([], "id long, component long")
    for _ in range(2):
        heads = lists.groupBy("gram").agg(F.min(F.struct("at", "n", "set_id")).alias("head"), F.count("*").alias("sets"))
        met = lists.alias("own").join(heads, "gram").where(F.col("own.set_id") != F.col("head.set_id"))
        pairs = met.where(fits("own", "head")).select(F.least("own.set_id", "head.set_id").alias("a"), F.greatest("own.set_id", "head.set_id").alias("b"),
                                                      (F.col("own.n") + F.col("head.n")).alias("sizes")).distinct()
        pairs = pairs.join(parities.select(F.col("set_id").alias("a"), F.col("parity").alias("p")), "a")
        pairs = pairs.join(parities.select(F.col("set_id").alias("b"), F.col("parity").alias("q")), "b").where(alike(F.col("p"), F.col("q"), F.col("sizes")))
        links = links.union(_similar(spark, pairs.select("a", "b"), texts, owners, words, percent))
        edges = links.select(F.col("a").alias("src"), F.col("b").alias("dst"))
        groups = connected_components(spark, edges.select(F.col("src").alias("id")).union(edges.select("dst")), edges)
        # The foremost set is done with; go on with lists of several others that aren't all linked.
        rest = met.where("sets > 2").select("gram", "own.set_id", "own.n", "own.at").join(groups.withColumnRenamed("id", "set_id"), "set_id", "left")
        rest = rest.withColumn("group", F.coalesce("component", "set_id")).drop("component")
        apart = rest.groupBy("gram").agg(F.min("group").alias("_low"), F.max("group").alias("_high")).where("_low <> _high").select("gram")
        lists = cut_lineage(spark, rest.join(apart, "gram"), "lists")
        lists, grouped = lists.drop("group"), lists
    grouped = grouped.join(parities, "set_id")
    pairs = grouped.alias("x").join(grouped.alias("y"), (F.col("x.gram") == F.col("y.gram")) & (F.col("x.set_id") < F.col("y.set_id"))
                                    & (F.col("x.group") != F.col("y.group")) & fits("x", "y")
                                    & alike(F.col("x.parity"), F.col("y.parity"), F.col("x.n") + F.col("y.n")))
    more = _similar(spark, pairs.select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b")), texts, owners, words, percent)
    if more.limit(1).count():
        edges = links.union(more).select(F.col("a").alias("src"), F.col("b").alias("dst"))
        groups = connected_components(spark, edges.select(F.col("src").alias("id")).union(edges.select("dst")), edges)

    named = owners.join(groups.withColumnRenamed("id", "set_id"), "set_id", "left").withColumn("group", F.coalesce("component", "set_id"))
    least = named.groupBy("group").agg(F.min("owner").alias("component_id"))
    named = named.join(least, "group").select("set_id", "component_id")
    linked = entries.join(named, "set_id", "left")
    return linked.select("doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_similar(spark: SparkSession, docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of similar ones: that with the smallest doc_id.

    Documents without words stay.  A doc_id may be null or repeat: only the
    texts decide what is similar.
    """
    if docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").limit(1).count():
        return _drop_similar_rows(spark, docs, words, percent)
    linked = cut_lineage(spark, link_texts(spark, docs, words, percent), "linked")
    gone = linked.where("component_id <> doc_id").select(F.col("doc_id").alias("_gone"))
    gone = broadcast_if_small(cut_lineage(spark, gone, "gone"))
    return docs.join(gone, docs["doc_id"] == gone["_gone"], "left_anti")


def _drop_similar_rows(spark: SparkSession, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``drop_similar`` where doc_id doesn't tell rows apart: a hash of doc_id and text takes its place."""
    row = free_name(docs, "_row")
    rows = docs.withColumn(row, F.xxhash64(F.col("doc_id").isNull(), "doc_id", "text"))
    filled = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    texts = rows.where(filled).groupBy(F.col(row).alias("_row")).agg(F.min("doc_id").alias("_id"), F.min("text").alias("text"))
    texts = cut_lineage(spark, texts, "texts")
    linked = link_texts(spark, texts.select(F.col("_row").alias("doc_id"), "text"), words, percent)
    linked = linked.select(F.col("doc_id").alias("_row"), "component_id").join(texts.select("_row", "_id"), "_row")
    first = linked.groupBy("component_id").agg(F.min(F.struct(F.col("_id").isNull(), "_id", "_row")).alias("first"))
    first = cut_lineage(spark, first.select(F.col("first._row").alias("_row")), "first")
    kept = rows.where(filled).join(first.withColumnRenamed("_row", row), row, "left_semi").dropDuplicates([row])
    return kept.select(*docs.columns).union(rows.where(~filled).select(*docs.columns))
