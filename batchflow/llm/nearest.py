"""Approximate nearest neighbours by a hash-prefix forest.

Every tree gives each vector a string of 64 bits, one per random hyperplane,
and keeps the strings in a sorted array.  Vectors that share a long prefix with
a query lie next to its place in the array, so a binary search finds them.  A
search starts at the longest prefixes and ascends in all trees at once, one bit
at a time, until there are enough candidates; their distances are then exact.
Vectors of nearly one direction fall into the same places of all trees.  Such a
group counts as one candidate, however large, and is compared as a whole.

The table is cut into blocks of a few thousand vectors.  Each block has a
forest of its own and answers all queries, and the blocks' answers are merged,
so no task depends on how vectors cluster or how often one is repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchflow.llm.vectors import matrix, usable_vectors
from batchflow.operators import cut_lineage

BITS = 64

# Vectors whose cosine with the first of their group is so high count as one candidate.
ALIKE = 0.95


def alike_groups(rows: np.ndarray) -> np.ndarray:
    """Number of the group of each row, from 0: a row joins the first that points nearly the same way, or starts a group."""
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    group = np.full(len(rows), -1)
    number = 0
    for row in range(len(rows)):
        if group[row] < 0:
            group[row:][(group[row:] < 0) & (unit[row:] @ unit[row] >= ALIKE)] = number
            group[row] = number
            number += 1
    return group


class PrefixForest:
    """Sorted arrays of 64-bit hash strings over the rows of a matrix."""

    def __init__(self, rows: np.ndarray, trees: int, seed: int = 7):
        random = np.random.default_rng(seed)
        self.rows = rows
        self.planes = random.standard_normal((trees, rows.shape[1], BITS))
        strings = self.strings(rows)
        self.order = np.argsort(strings, axis=1, kind="stable")
        self.sorted = np.take_along_axis(strings, self.order, axis=1)
        self.group = alike_groups(rows)
        self.groups = int(self.group.max(initial=-1)) + 1
        # Entries before each place of a tree, where the members of a group make up one entry.
        parts = (1 / np.bincount(self.group))[self.group]
        self.before = np.pad(np.cumsum(parts[self.order], axis=1), ((0, 0), (1, 0)))

    def strings(self, rows: np.ndarray) -> np.ndarray:
        """Hash strings by tree and row; the first hyperplane gives the highest bit."""
        places = np.uint64(1) << np.arange(BITS - 1, -1, -1, dtype=np.uint64)
        return np.stack([((rows @ p > 0) * places).sum(axis=1, dtype=np.uint64) for p in self.planes])

    def candidates(self, queries: np.ndarray, enough: int, least: int) -> Iterator[np.ndarray]:
        """For each query, the rows that share its prefix in some tree, at the longest length that yields enough of them.

        Enough are ``enough`` entries of all trees together and ``least`` different
        rows, or all; a group counts as one.  A group that was met is returned whole.
        """
        strings = self.strings(queries)
        low = np.zeros((*strings.shape, BITS + 1), dtype=np.int64)
        high = np.full_like(low, len(self.rows))
        found = np.zeros((len(queries), BITS + 1))
        for free in range(BITS + 1):  # bits below the prefix
            for t, own in enumerate(self.sorted):
                if free < BITS:
                    below = np.uint64((1 << free) - 1)
                    low[t, :, free] = np.searchsorted(own, strings[t] & ~below, side="left")
                    high[t, :, free] = np.searchsorted(own, strings[t] | below, side="right")
                found[:, free] += self.before[t, high[t, :, free]] - self.before[t, low[t, :, free]]
        found = found >= np.minimum(enough, found[:, -1:]) - 1e-6
        for q, free in enumerate(found.argmax(axis=1)):
            hit = np.zeros(self.groups, dtype=bool)
            for free in range(free, BITS + 1):
                for t in range(len(self.sorted)):
                    hit[self.group[self.order[t, low[t, q, free]:high[t, q, free]]]] = True
                if hit.sum() >= min(least, self.groups):
                    break
            yield np.flatnonzero(hit[self.group])


def nearest_in_block(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, trees: int,
                     share: float) -> pd.DataFrame:
    """The ``k`` nearest candidates of every query in one block; ties go to the smaller id."""
    found = []
    forest = PrefixForest(rows, trees)
    for own, query, near in zip(query_ids, queries, forest.candidates(queries, int(share * len(rows)), 50 * k)):
        near = near[ids[near] != own]
        distance = np.sqrt(((rows[near] - query) ** 2).sum(axis=1))
        best = np.lexsort((ids[near], distance))[:k]
        found.append(pd.DataFrame({"query_id": own, "vec_id": ids[near][best], "score": distance[best]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest_vectors(spark: SparkSession, table: DataFrame, every: int = 100, k: int = 10, trees: int = 32, share: float = 0.6,
                    block: int = 2048) -> DataFrame:
    """For each vector whose id is divisible by ``every``, its ``k`` nearest others by Euclidean distance.

    ``table`` has vec_id and embedding.  Returns query_id, rank (from 1),
    vec_id and score (the distance), fewer rows where there are fewer vectors.
    Which vectors take part is told at ``usable_vectors``; vectors of different
    length are never compared.  A search looks on until the trees hold
    ``share`` times as many entries as the block has vectors, those of nearly one
    direction counted once: evenly spread vectors need much, clustered ones far
    less for the same recall.
    """
    vectors = cut_lineage(spark, usable_vectors(table), "vectors")
    blocks = -(-vectors.count() // block) or 1
    queries = vectors.where(F.col("vec_id") % every == 0)
    parts = -(-queries.count() // block) or 1  # queries are cut too, so that no task gets more than a block of either

    def numbered(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(m - 1).cast("long")))))

    def search(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(rows) or not len(asked):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return nearest_in_block(rows["vec_id"].to_numpy(), matrix(rows["embedding"]), asked["vec_id"].to_numpy(),
                                matrix(asked["embedding"]), k, trees, share)

    keys = ["dim", "block", "part"]
    found = (numbered(vectors, "block", blocks, "part", parts).groupBy(*keys)
             .cogroup(numbered(queries, "part", parts, "block", blocks).groupBy(*keys))
             .applyInPandas(search, "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
