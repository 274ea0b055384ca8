"""Near-duplicate vectors by cross-polytope hashing.

A vector is turned by fast Hadamard rotations, and the axis it then lies
closest to, with its sign, is its hash; a bucket is a few such hashes in a row.
Each vector also probes the buckets next best for it.  Pairs that meet in a
bucket are checked by bit sketches, then by their exact cosine.

Many copies of one vector never become pairs.  Each vector joins the *ball* of
the first vector found within half the largest linked angle, so all members of
a ball are linked, whatever its size; balls of few members are dissolved.  What
meets in a bucket is compared by centres and radii first.  Where those leave it
open, and in buckets crowded with vectors of no ball, blocks of vectors are
multiplied inside a task, which returns counts and groups, never pairs.  Every
count of links is therefore exact for the vectors that met.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchflow.llm.vectors import matrix, usable_vectors
from batchflow.operators import connected_components, cut_lineage

# Sketches have two words of 64 bits.  Vectors at an angle differ in a share angle / pi of the bits, give or take.
SKETCH = 128
# Balls of fewer members are dissolved.
CORE = 64
# Vectors on either side of a comparison inside one task; buckets with more loose vectors than that are compared so.
BLOCK = 1024


def rotate(rows: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Pseudo-random rotation: for each row of ``signs``, flip signs, then apply the fast Hadamard transform."""
    width = signs.shape[1]
    x = np.zeros((len(rows), width))
    x[:, :rows.shape[1]] = rows
    for flips in signs:
        x = x * flips
        step = 1
        while step < width:
            pairs = x.reshape(len(x), -1, 2, step)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), width)
            step *= 2
        x = x / math.sqrt(width)
    return x


def polytope_buckets(rows: np.ndarray, tables: int, hashes: int, seed: int = 5) -> np.ndarray:
    """Buckets by row, table and probe: the vector's own bucket, then one for each hash taken at its second-best axis."""
    width = 1 << max(rows.shape[1] - 1, 1).bit_length()
    random = np.random.default_rng(seed)
    found = np.zeros((len(rows), tables, hashes + 1), dtype=np.int64)
    for table in range(tables):
        first, second = [], []
        for _ in range(hashes):
            x = rotate(rows, random.choice([-1.0, 1.0], size=(3, width)))
            two = np.argpartition(-np.abs(x), 1, axis=1)[:, :2]
            size = np.take_along_axis(np.abs(x), two, axis=1)
            two = np.where(size[:, :1] >= size[:, 1:], two, two[:, ::-1])
            vertex = 2 * two + (np.take_along_axis(x, two, axis=1) > 0)
            first.append(vertex[:, 0])
            second.append(vertex[:, 1])
        for probe in range(hashes + 1):
            bucket = np.full(len(rows), table, dtype=np.int64)
            for h in range(hashes):
                bucket = bucket * (2 * width) + (second[h] if h == probe - 1 else first[h])
            found[:, table, probe] = bucket
    return found


def meeting_chance(dim: int, cosine: float, hashes: int, pairs: int = 20_000, seed: int = 8) -> float:
    """Chance that two vectors at ``cosine`` meet in one table with so many hashes per bucket, from made-up pairs.

    They meet if all hashes agree, or if all but one do and that one is the second-best axis of the other vector.
    """
    random = np.random.default_rng(seed)
    x, y = random.standard_normal((2, pairs, dim))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    y -= (x * y).sum(axis=1, keepdims=True) * x
    y /= np.maximum(np.linalg.norm(y, axis=1, keepdims=True), 1e-300)
    a, b = (polytope_buckets(v, 1, 1)[:, 0] for v in (x, cosine * x + math.sqrt(1 - cosine * cosine) * y))
    same = a[:, 0] == b[:, 0]
    agree, probed = same.mean(), (~same & ((a[:, 1] == b[:, 0]) | (a[:, 0] == b[:, 1]))).mean()
    return float(agree ** hashes + hashes * agree ** (hashes - 1) * probed)


def enough_tables(dim: int, cosine: float, hashes: int, tables: int) -> int:
    """Tables that miss a pair at ``cosine`` no more often than ``tables`` do with two hashes per bucket."""
    if hashes <= 2:
        return tables
    two, more = (meeting_chance(dim, cosine, h) for h in (2, hashes))
    return tables if more >= two else math.ceil(tables * math.log1p(-min(two, 1 - 1e-9)) / math.log1p(-more))


def sketches(rows: np.ndarray, seed: int = 6) -> np.ndarray:
    """Two words of sign bits per row."""
    planes = np.random.default_rng(seed).standard_normal((rows.shape[1], SKETCH))
    return np.packbits(rows @ planes > 0, axis=1).view("<i8")


def cosines(a: Column, b: Column) -> Column:
    """Cosine of two vectors in double precision."""
    def cosine(x: pd.Series, y: pd.Series) -> pd.Series:
        p, q = matrix(x), matrix(y)
        return pd.Series((p * q).sum(axis=1) / np.sqrt((p * p).sum(axis=1) * (q * q).sum(axis=1)))

    return F.pandas_udf(cosine, "double")(a, b)


def _alike(a: str, b: str, angle: Column) -> Column:
    """Sketches ``a`` and ``b`` differ no more than vectors within ``angle`` do, four deviations allowed."""
    share = F.least(angle / math.pi, F.lit(0.5))
    most = SKETCH * share + 4 * F.sqrt(SKETCH * share * (1 - share))
    return sum(F.bit_count(F.col(f"{a}.{w}").bitwiseXOR(F.col(f"{b}.{w}"))) for w in ("_1", "_2")) <= most


def block_links(left: pd.DataFrame, right: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links between two blocks of vectors that meet in one place: vec_id, ball, other and n.

    ``n`` counts the links of each vector on the left, without pairs that also
    meet in an earlier one of their ``crowds``.  ``other`` is the smallest ball
    that links within the blocks lead to, for vectors of both sides.
    """
    a, b = matrix(left["embedding"]), matrix(right["embedding"])
    linked = a @ b.T / np.sqrt(np.outer((a * a).sum(axis=1), (b * b).sum(axis=1))) >= least
    linked &= left["vec_id"].to_numpy()[:, None] != right["vec_id"].to_numpy()
    place = left["place"].iat[0]
    earlier = [[{c for c in crowds if c < place} for crowds in side["crowds"]] for side in (left, right)]
    shared = sorted(set().union(*earlier[0]) & set().union(*earlier[1]))
    if shared:
        there = [np.array([[c in crowds for c in shared] for crowds in side], dtype=np.float32) for side in earlier]
        linked &= there[0] @ there[1].T == 0
    ends = [left["ball"].to_numpy(), right["ball"].to_numpy()]
    far = np.iinfo(np.int64).max
    while True:
        first = np.minimum(ends[0], np.where(linked, ends[1], far).min(axis=1))
        second = np.minimum(ends[1], np.where(linked, first[:, None], far).min(axis=0))
        if (first == ends[0]).all() and (second == ends[1]).all():
            break
        ends = [first, second]
    found = pd.concat([left[["vec_id", "ball"]].assign(other=ends[0], n=linked.sum(axis=1)),
                       right[["vec_id", "ball"]].assign(other=ends[1], n=0)])
    return found[(found["n"] > 0) | (found["other"] != found["ball"])]


def links_in_blocks(left: DataFrame, right: DataFrame, least: float) -> DataFrame:
    """``block_links`` of all vectors on the left with all on the right that share a ``dim`` and ``place``.

    Both sides have dim, place, vec_id, ball, embedding and crowds.  A place of
    any size is cut into blocks of some ``BLOCK`` vectors, and each block on the
    left meets each on the right in a task of its own.
    """
    keys = ["dim", "place"]
    counts = [side.groupBy(*keys).agg(F.ceil(F.count("*") / BLOCK).alias(name)) for side, name in ((left, "rows"), (right, "columns"))]
    parts = counts[0].join(counts[1], keys)

    def dealt(side: DataFrame, own: str, others: str) -> DataFrame:
        part = F.pmod(F.xxhash64("vec_id"), F.col(own))
        return side.join(parts, keys).withColumn(own, part).withColumn(others, F.explode(F.sequence(F.lit(0), F.col(others) - 1)))

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        asks = block["asks"].to_numpy()
        return block_links(block[asks], block[~asks], least) if asks.any() and not asks.all() else no_links

    no_links = pd.DataFrame({"vec_id": [], "ball": [], "other": [], "n": []}, dtype="int64")
    sides = dealt(left, "rows", "columns").withColumn("asks", F.lit(True)).unionByName(
        dealt(right, "columns", "rows").withColumn("asks", F.lit(False)))
    return sides.groupBy(*keys, "rows", "columns").applyInPandas(compare, "vec_id long, ball long, other long, n long")


def link_vectors(spark: SparkSession, table: DataFrame, least: float = 0.95, tables: int = 12) -> DataFrame:
    """Link vectors whose cosine is ``least`` or more: vec_id, n_links, component_id and kept.

    ``table`` has vec_id and embedding.  n_links counts the other vectors linked
    directly, component_id is the smallest vec_id reachable by links, and kept
    marks the vector that carries it.  One row per vec_id; vectors that
    can't be compared (see ``usable_vectors``) link with nothing, and neither do
    vectors of different length.  Pairs below ``least`` are never linked; pairs
    above are missed only if they share no bucket in any table.  There are
    ``tables`` of them for buckets of up to two hashes, and more for the longer
    buckets of large tables, so that the chance of a miss doesn't grow.
    """
    widest = math.acos(least)
    vectors = cut_lineage(spark, usable_vectors(table), "vectors")
    size = vectors.agg(F.count("*").alias("n"), F.coalesce(F.max("dim"), F.lit(2)).alias("dim")).first()
    hashes = max(1, round(math.log(size["n"] + 1) / math.log(2 * size["dim"])))  # a few strangers per bucket at any size
    tables = enough_tables(size["dim"], least, hashes, tables)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, same in batch.groupby("dim"):
                rows = matrix(same["embedding"])
                words, buckets = sketches(rows), polytope_buckets(rows, tables, hashes)
                yield pd.DataFrame({"vec_id": same["vec_id"], "dim": same["dim"], "_1": words[:, 0], "_2": words[:, 1],
                                    "buckets": [b.ravel().tolist() for b in buckets]})

    hashed = vectors.mapInPandas(describe, "vec_id long, dim int, _1 long, _2 long, buckets array<long>")
    hashed = cut_lineage(spark, hashed.select("vec_id", "dim", F.struct("_1", "_2").alias("sketch"), "buckets"), "hashed")
    entries = hashed.select("vec_id", "dim", "sketch", F.posexplode("buckets").alias("probe", "bucket"))
    own = F.col("probe") % (hashes + 1) == 0

    # Balls: the first vector of a bucket is offered as centre to all that are in it or probe it.
    first = entries.where(own).groupBy("dim", "bucket").agg(F.min(F.struct("vec_id", "sketch")).alias("first"))
    offers = entries.join(first, ["dim", "bucket"]).where(F.col("first.vec_id") < F.col("vec_id")).where(_alike("sketch", "first.sketch", F.lit(widest / 2)))
    offers = offers.select("vec_id", F.col("first.vec_id").alias("centre")).distinct()
    near = offers.join(vectors.select("vec_id", "embedding"), "vec_id").join(
        vectors.select(F.col("vec_id").alias("centre"), F.col("embedding").alias("middle")), "centre")
    near = near.select("vec_id", "centre", F.acos(F.least(cosines(F.col("embedding"), F.col("middle")), F.lit(1.0))).alias("angle"))
    near = cut_lineage(spark, near.where(F.col("angle") <= widest / 2 - 1e-6), "near")
    # Each vector takes the centre with the most around it.
    around = near.join(near.groupBy("centre").agg(F.count("*").alias("n")).where(F.col("n") >= CORE), "centre")
    taken = around.groupBy("vec_id").agg(F.max(F.struct("n", "centre", "angle")).alias("to")).select("vec_id", "to.centre", "to.angle")
    near = taken.join(taken.groupBy("centre").count().where(F.col("count") >= CORE).select("centre"), "centre")
    members = hashed.join(near, "vec_id", "left").select(
        "vec_id", "dim", "sketch", "buckets", F.coalesce("centre", "vec_id").alias("ball"), F.coalesce("angle", F.lit(0.0)).alias("angle"))
    members = cut_lineage(spark, members, "members")
    balls = cut_lineage(spark, members.groupBy("ball").agg(F.count("*").alias("n"), F.max("angle").alias("radius")), "balls")

    # Where balls and loose vectors (balls of one) are found, and the buckets crowded with loose ones.
    middles = hashed.select(F.col("vec_id").alias("ball"), F.col("sketch").alias("middle")).join(balls, "ball")
    places = members.select("ball", "dim", F.posexplode("buckets").alias("probe", "bucket"))
    places = places.groupBy("ball", "dim", "bucket").agg(F.max(own).alias("own")).join(middles, "ball")
    cores, loose = places.where("n > 1"), places.where("n = 1")
    crowded = cut_lineage(spark, loose.groupBy("dim", "bucket").count().where(F.col("count") > BLOCK).select("dim", "bucket"), "crowded")
    crowds = loose.join(crowded, ["dim", "bucket"]).groupBy("ball").agg(F.collect_set("bucket").alias("crowds"))
    crowds = cut_lineage(spark, crowds, "crowds")

    # Those that meet in a bucket and may be close enough, by their radii and the sketches of their centres.
    def meeting(a: DataFrame, b: DataFrame) -> DataFrame:
        a, b = a.alias("a"), b.alias("b")
        near = _alike("a.middle", "b.middle", widest + F.col("a.radius") + F.col("b.radius"))
        met = a.join(b, (F.col("a.dim") == F.col("b.dim")) & (F.col("a.bucket") == F.col("b.bucket")) & (F.col("a.ball") != F.col("b.ball"))
                     & (F.col("a.own") | F.col("b.own")) & near)
        return met.select(F.least("a.ball", "b.ball").alias("ball"), F.greatest("a.ball", "b.ball").alias("other"))

    quiet = loose.join(crowded, ["dim", "bucket"], "left_anti")
    strangers = meeting(quiet, quiet).distinct().join(crowds, "ball", "left").join(
        crowds.select(F.col("ball").alias("other"), F.col("crowds").alias("others")), "other", "left")
    strangers = strangers.where(~F.coalesce(F.arrays_overlap("crowds", "others"), F.lit(False))).select("ball", "other")
    met = cut_lineage(spark, meeting(cores, places).union(strangers).distinct(), "met")
    both = met.union(met.select("other", "ball"))

    # Each member against the other ball's centre: linked with all of its members, with none, or to be compared one by one.
    asked = both.join(members.select("ball", "vec_id"), "ball").join(vectors, "vec_id")
    asked = asked.join(vectors.select(F.col("vec_id").alias("other"), F.col("embedding").alias("middle")), "other")
    asked = asked.withColumn("angle", F.acos(F.least(cosines(F.col("embedding"), F.col("middle")), F.lit(1.0))))
    asked = asked.select("vec_id", "ball", "other", "angle").join(balls.select(F.col("ball").alias("other"), "n", "radius"), "other")
    asked = cut_lineage(spark, asked.where(F.col("angle") - F.col("radius") <= widest + 1e-6), "asked")
    surely = F.col("angle") + F.col("radius") <= widest - 1e-6
    sure = asked.where(surely).select("vec_id", "ball", "other", "n")

    none = F.array().cast("array<long>").alias("crowds")
    columns = ["dim", "place", "vec_id", "ball", "embedding", "crowds"]
    askers = asked.where(~surely).select("vec_id", "ball", F.col("other").alias("place"), none).join(vectors, "vec_id").select(columns)
    answering = members.select("vec_id", "ball", F.col("ball").alias("place"), none).join(askers.select("place").distinct(), "place", "left_semi")
    crowd = crowds.select(F.col("ball").alias("vec_id"), "ball", F.explode("crowds").alias("place"), "crowds").join(vectors, "vec_id").select(columns)
    links = sure.unionByName(links_in_blocks(askers, answering.join(vectors, "vec_id").select(columns), least)).unionByName(
        links_in_blocks(crowd, crowd, least))
    links = cut_lineage(spark, links, "links")

    edges = links.select(F.col("ball").alias("src"), F.col("other").alias("dst")).distinct()
    groups = connected_components(spark, edges.select(F.col("src").alias("id")), edges).withColumnRenamed("id", "ball")
    across = links.groupBy("vec_id").agg(F.sum("n").alias("across"))
    linked = (members.select("vec_id", "ball").join(balls.select("ball", "n"), "ball").join(groups, "ball", "left").join(across, "vec_id", "left")
              .select("vec_id", (F.col("n") - 1 + F.coalesce("across", F.lit(0))).alias("links"), F.coalesce("component", "ball").alias("component")))
    every = table.select("vec_id").distinct().join(linked, "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return every.select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                        (F.col("vec_id") == component).alias("kept"))
