"""Grade texts by ordinal regression on graded ratings.

The model is a cumulative link: one weight per hashed text feature gives a
text's score, and ordered thresholds cut the scores into grades,
``P(grade > k) = sigmoid(score - threshold[k])``.  All grades share the
weights, so a few ratings of one grade also teach about its neighbours.

Features say which word beginnings and trailing signs occur in the whole text,
and how large a share of it repeats the word before or is in capitals.  Only
features whose texts were graded clearly unlike the others get a weight, so the
many ordinary words of a long text add no noise.
"""

from __future__ import annotations

import operator
import zlib
from collections.abc import Container, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchflow.llm.columns import free_name

# Signs around a word that aren't part of it.
SIGNS = ".,;:!?\"'()[]#$%&*"

# Words whose features are remembered in a task: some ten megabytes.
REMEMBERED = 50_000


class TextFeatures(dict):
    """Hashed features of texts; remembers those of words it has met.

    With ``only``, features outside it are left out.
    """

    def __init__(self, only: Container[int] | None = None):
        super().__init__()
        self.only = only

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= REMEMBERED:
            self.clear()
        names = [word.strip(SIGNS)[:5].lower()]
        if not word[-1].isalnum():
            names.append("ends in " + word[-2:])
        hashes = (zlib.crc32(n.encode("utf-8", "replace")) for n in names)
        found = self[word] = tuple(h for h in hashes if self.only is None or h in self.only)
        return found

    def of(self, text: str) -> set[int]:
        """Distinct features of a whole text; none for a text without words."""
        words = text.split()
        if not words:
            return set()
        different = set(words)
        found = {f for w in different for f in self[w]}
        repeats = sum(map(operator.eq, words, words[1:])) / len(words)
        capitals = sum(map(str.isupper, different)) / len(different)
        found.add(zlib.crc32(b"repeats %d" % (10 * repeats)))
        found.add(zlib.crc32(b"capitals %d" % (5 * capitals)))
        return found


def telling_features(features: np.ndarray, text: np.ndarray, grades: np.ndarray, least: int, deviations: float) -> np.ndarray:
    """Features that tell some grade from the better ones; ``text`` says which text each belongs to.

    Among texts of grade k or better, such a feature is in at least ``least``
    texts, whose share above k is so many standard deviations off that of all.
    """
    known, column = np.unique(features, return_inverse=True)
    tells = np.zeros(len(known), bool)
    for k in range(int(grades.max())):
        rest = grades >= k
        better = np.where(rest, (grades > k) - (grades[rest] > k).mean(), 0)
        n = np.bincount(column, rest[text])
        off = np.bincount(column, better[text]) / np.sqrt(np.maximum(n, 1))
        tells |= (n >= least) & (np.abs(off) > deviations * better[rest].std())
    return known[tells]


@dataclass(frozen=True)
class OrdinalModel:
    """Weights by feature and ascending thresholds between the grades 0, 1, ..."""

    weights: dict[int, float]
    thresholds: tuple[float, ...]

    def above(self, features: set[int]) -> np.ndarray:
        """Probability that the grade is above 0, above 1 and so on."""
        score = sum(self.weights.get(f, 0.0) for f in features)
        return 1 / (1 + np.exp(np.clip(np.array(self.thresholds) - score, -500, 500)))


def fit_ordinal(features: list[np.ndarray], grades: np.ndarray, least: int = 5, deviations: float = 4.0, decay: float = 1e-4,
                steps: int = 600, rate: float = 0.05) -> OrdinalModel:
    """Fit weights and thresholds to rated texts by gradient steps on the penalized likelihood.

    ``features`` has the distinct features of each text.  Thresholds stay in
    order because each is the one below plus a positive gap.  A grade that no
    text has gets a gap of its own that the data don't move far.
    """
    if not len(features):
        return OrdinalModel({}, (0.0,))
    text, found = np.repeat(np.arange(len(features), dtype=np.int32), [len(f) for f in features]), np.concatenate(features)
    known = telling_features(found, text, grades, least, deviations)
    used = np.isin(found, known)
    text, column = text[used], np.searchsorted(known, found[used])
    top = max(int(grades.max()), 1)
    theta = np.concatenate([np.zeros(len(known)), [0.0], np.zeros(max(top - 1, 0))])  # weights, lowest threshold, log gaps
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        weights, lowest, gaps = theta[:len(known)], theta[len(known)], np.exp(theta[len(known) + 1:])
        edges = np.concatenate([[-np.inf], lowest + np.concatenate([[0], np.cumsum(gaps)]), [np.inf]])
        score = np.bincount(text, weights[column], minlength=len(features))
        low, high = (1 / (1 + np.exp(-np.clip(edges[grades + k] - score, -30, 30))) for k in (0, 1))
        share = np.maximum(high - low, 1e-12)
        by_low, by_high = low * (1 - low) / share, high * (1 - high) / share  # slopes of the log-likelihood at both edges
        by_edge = np.bincount(grades + 1, by_high, minlength=top + 2) - np.bincount(grades, by_low, minlength=top + 2)
        by_edge = by_edge[1:top + 1]
        slope = np.concatenate([np.bincount(column, (by_low - by_high)[text], minlength=len(known)), [by_edge.sum()],
                                [by_edge[k:].sum() * gaps[k - 1] for k in range(1, top)]]) / max(len(features), 1)
        slope[:len(known)] -= decay * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        theta = theta + rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    thresholds = theta[len(known)] + np.concatenate([[0], np.cumsum(np.exp(theta[len(known) + 1:]))])
    return OrdinalModel({int(f): float(w) for f, w in zip(known, theta)}, tuple(float(t) for t in thresholds))


def train_grader(spark: SparkSession, docs: DataFrame, ratings: DataFrame, sample: int = 16_000) -> OrdinalModel:
    """Train on rated documents: ``docs`` has doc_id and text, ``ratings`` doc_id and ``grade`` (0 is worst).

    At most ``sample`` rated documents are used, chosen by a hash of their id;
    their whole texts are read and turned into features by the executors, and
    only feature hashes reach the driver, which fits the model.  Null grades
    and null texts teach nothing.
    """
    rated = ratings.where("grade is not null and doc_id is not null").groupBy("doc_id").agg(F.min("grade").alias("grade"))
    chosen = rated.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    texts = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("grade", "text")

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        features = TextFeatures()
        for batch in batches:
            found = [np.fromiter(features.of(t), dtype="<u4").tobytes() for t in batch["text"]]
            yield pd.DataFrame({"grade": batch["grade"], "features": found})

    rows = texts.mapInPandas(describe, "grade int, features binary").toPandas()
    return fit_ordinal([np.frombuffer(f, dtype="<u4") for f in rows["features"]], rows["grade"].to_numpy(dtype=int))


def grade_documents(spark: SparkSession, docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """``docs`` with ``expected_grade`` and ``top_probability`` (of the best grade) added.

    Null texts, and texts without a word, have expected grade 0 and probability 0.
    """
    shared = spark.sparkContext.broadcast(model)

    def grade(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        features = TextFeatures(shared.value.weights)
        for texts in batches:
            above = [shared.value.above(f) if t is not None and (f := features.of(t)) else np.zeros(1) for t in texts]
            yield pd.DataFrame({"expected": [float(a.sum()) for a in above], "top": [float(a[-1]) for a in above]})

    name = free_name(docs, "grade")
    once = F.pandas_udf(grade, "expected double, top double").asNondeterministic()  # else a filter on a figure grades texts again
    graded = docs.withColumn(name, once("text"))
    kept = [docs[c] for c in docs.columns if c not in ("expected_grade", "top_probability")]
    return graded.select(*kept, graded[name]["expected"].alias("expected_grade"), graded[name]["top"].alias("top_probability"))


def select_documents(spark: SparkSession, docs: DataFrame, ratings: DataFrame, least: float = 0.7, sample: int = 16_000) -> DataFrame:
    """The documents that are of the best grade with probability ``least`` or more, with all their columns and both figures."""
    return grade_documents(spark, docs, train_grader(spark, docs, ratings, sample)).where(F.col("top_probability") >= least)
