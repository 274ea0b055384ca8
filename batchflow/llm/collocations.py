"""Find each language's collocations: phrases whose words stand together far more often than apart.

A phrase's score compares its count ``a`` with what its two parts would give by
chance, ``1000 * a * n / (l * r)`` for the weakest cut into parts with counts l
and r, where n is the number of words in the language.  Since the second part is at least
as frequent as the phrase, no phrase that starts with a word w can score more
than ``1000 * n / count(w)``.

So phrases are grown best first.  The first round grows those that start with
the rarest words, whose bound is highest.  Each later round goes on with more
frequent first words, as far as their bound still reaches the last score that
would be returned; once there are none, the result is settled.  The most
frequent words, which start most phrases, are often never grown.

Growing by one word is one pass over the corpus, stored as runs of frequent
words.  A phrase is only counted where the phrase without its last word was
frequent, which tasks look up in a bitmap of limited size.  Bits are shared by
chance, which costs a little counting but never changes a result, since every
phrase is decided by its exact count.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchflow.operators import cut_lineage

# Signs that no phrase crosses; all become full stops.
SIGNS = b".,;:!?\n\x0b\x0c\r"
STOPS = bytes.maketrans(SIGNS, b"." * len(SIGNS))

# Bytes of a text that are split into words at a time, and words that are grown at a time.
PART, BLOCK = 1 << 20, 1 << 19

# Different words that are counted or remembered at a time.
REMEMBERED = 50_000

# Most bits of a bitmap, as a power of two; Spark's bitmap functions fill it in buckets of 2 ** 15.
BITS, BUCKET = 26, 15


def words_of(text: str | None) -> Iterator[list[bytes]]:
    """Words of a text in order, A-Z in lower case, with a full stop between pieces; long texts come in several lists."""
    rest, start = (text or "").encode("utf-8", "replace").lower().translate(STOPS), 0
    while start >= 0:
        end = rest.find(b".", start + PART)
        yield rest[start:end if end >= 0 else None].replace(b".", b" . ").split()
        start = end


def seed_of(lang: str) -> int:
    """With this seed, a word's hash is its key in a language."""
    return xxhash.xxh64_intdigest(lang.encode("utf-8", "replace"))


def word_counts(texts: DataFrame) -> DataFrame:
    """Occurrences of every word: lang, word, key and n."""
    def table(lang: str, counts: Counter) -> Iterator[pd.DataFrame]:
        del counts[b"."]
        if counts:
            seed = seed_of(lang)
            keys = np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in counts), np.uint64, len(counts)).view(np.int64)
            yield pd.DataFrame({"lang": lang, "word": [w.decode() for w in counts], "key": keys, "n": list(counts.values())})
        counts.clear()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, group in batch.groupby("lang")["text"]:
                counts = Counter()
                for text in group:
                    for words in words_of(text):
                        counts.update(words)
                    if len(counts) > REMEMBERED:
                        yield from table(lang, counts)
                yield from table(lang, counts)

    counted = texts.mapInPandas(count, "lang string, word string, key long, n long")
    return counted.groupBy("lang", "word", "key").agg(F.sum("n").alias("n"))


def bitmap(keys: DataFrame) -> Broadcast:
    """A bitmap in which the bit of each ``key`` is set, for ``present``."""
    place = F.col("key").bitwiseAND((1 << BITS) - 1) + 1  # Spark's bitmaps begin at 1
    buckets = keys.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bits = np.zeros((1 << BITS - BUCKET, 1 << BUCKET - 3), np.uint8)
    for row in buckets.collect():  # as many bits at most, whatever the number of keys
        bits[row["bucket"] - 1] = np.frombuffer(row["bits"], np.uint8)
    bits = bits.reshape(-1)
    while len(bits) > 1024 and np.bitwise_count(bits).sum() < len(bits) // 64:  # fold it while few bits are set
        bits = bits[:len(bits) // 2] | bits[len(bits) // 2:]
    return keys.sparkSession.sparkContext.broadcast(bits)


def present(keys: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Which keys have their bit set; 0 is no key."""
    place = keys & np.uint64(8 * len(bits) - 1)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool) & (keys != 0)


def frequent_runs(texts: DataFrame, frequent: Broadcast) -> DataFrame:
    """Each text as the keys of its runs of two or more frequent words, with a 0 after each run."""
    class Keys(dict):
        def __init__(self, lang: str):
            super().__init__({b".": 0})
            self.seed, self.bits = seed_of(lang), memoryview(frequent.value)

        def __missing__(self, word: bytes) -> int:
            if len(self) > REMEMBERED:
                self.clear()
                self[b"."] = 0
            key = xxhash.xxh64_intdigest(word, self.seed)
            place = key & 8 * len(self.bits) - 1
            found = self[word] = key if self.bits[place >> 3] >> (place & 7) & 1 else 0
            return found

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, group in batch.groupby("lang")["text"]:
                known, coded = Keys(lang), []
                for text in group:
                    keys = [np.fromiter(map(known.__getitem__, words), np.uint64, len(words)) for words in words_of(text)]
                    keys = np.concatenate([[np.uint64(0)], *keys, [np.uint64(0)]])
                    there = keys != 0
                    there[1:-1] &= there[:-2] | there[2:]
                    ends = np.concatenate([[False], there[:-1]]) & ~there
                    coded.append(np.where(ends, np.uint64(0), keys)[there | ends].tobytes())
                yield pd.DataFrame({"words": coded})

    return texts.mapInPandas(encode, "words binary").where("length(words) > 0")


def grown(batches: Iterator[pd.DataFrame], longest: int) -> Iterator[list[np.ndarray]]:
    """For blocks of runs, the keys of the phrases of 1, 2, ... ``longest`` words that start at each word; 0 where there is none."""
    for batch in batches:
        texts = batch["words"].tolist()
        edges = np.cumsum([len(t) // 8 for t in texts]) // BLOCK
        for block in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(edges)) + 1):
            words = np.frombuffer(b"".join(texts[i] for i in block), np.uint64)
            levels = [words]
            for size in range(2, longest + 1):
                last = np.concatenate([words[size - 1:], np.zeros(size - 1, np.uint64)])[:len(words)]
                keys = (levels[-1] ^ levels[-1] >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + last
                keys = (keys ^ keys >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
                levels.append(np.where((levels[-1] != 0) & (last != 0), keys, np.uint64(0)))
            yield levels


def phrase_counts(runs: DataFrame, sizes: Sequence[int], bits: Broadcast, shorter: int = 0) -> DataFrame:
    """Occurrences (``key``, ``n``) of phrases of some sizes that are in a bitmap, or are there without their last ``shorter`` words."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for levels in grown(batches, max(sizes)):
            for size in sizes:
                found = levels[size - 1][present(levels[size - 1 - shorter], bits.value)]
                keys, n = np.unique(found[found != 0], return_counts=True)
                yield pd.DataFrame({"key": keys.view(np.int64), "n": n})

    return runs.mapInPandas(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def described_phrases(runs: DataFrame, frequent: Sequence[Broadcast]) -> DataFrame:
    """Counts of the phrases in the bitmaps of 2, 3, ... words, with their words, the parts of each cut and what stands around them.

    ``inside`` is true for a phrase that always has the same frequent word
    before it, or always the same after it: a longer phrase occurs as often.
    """
    longest = len(frequent) + 1

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for levels in grown(batches, longest):
            words = levels[0].view(np.int64)
            for size, bits in enumerate(frequent, 2):
                at = np.flatnonzero(present(levels[size - 1], bits.value))
                at = at[np.argsort(levels[size - 1][at], kind="stable")]
                keys, first, n = np.unique(levels[size - 1][at], return_index=True, return_counts=True)
                if not len(keys):
                    continue
                head, around = at[first], {"before": words[at - 1], "after": words[at + size]}  # a 0 ends every text, the last one too
                ends = {f"{side}_{name}": fn.reduceat(near, first) for side, near in around.items()
                        for name, fn in (("low", np.minimum), ("high", np.maximum))}
                parts = {"words": [words[head + i] for i in range(size)],
                         "firsts": [levels[k - 1][head].view(np.int64) for k in range(1, size)],
                         "rests": [levels[size - k - 1][head + k].view(np.int64) for k in range(1, size)]}
                yield pd.DataFrame({"key": keys.view(np.int64), "a": n} | ends | {c: list(np.stack(v, axis=1)) for c, v in parts.items()})

    sides = [f"{side}_{name}" for side in ("before", "after") for name in ("low", "high")]
    lists = ("words", "firsts", "rests")
    found = runs.mapInPandas(describe, "key long, a long, " + ", ".join(f"{s} long" for s in sides) + "".join(f", {c} array<long>" for c in lists))
    found = found.groupBy("key").agg(F.sum("a").alias("a"), *[(F.min if s.endswith("low") else F.max)(s).alias(s) for s in sides],
                                     F.min(F.struct(*lists)).alias("parts"))
    same = [(F.col(f"{s}_low") == F.col(f"{s}_high")) & (F.col(f"{s}_low") != 0) for s in ("before", "after")]
    return found.select("key", "a", "parts.*", ((same[0] | same[1]) & (F.size("parts.words") < longest)).alias("inside"))


def scored(spark: SparkSession, phrases: DataFrame, runs: DataFrame, words: DataFrame, longest: int) -> DataFrame:
    """``phrases`` with lang, n, and the score and part counts l and r of their weakest cut, the first one if several are."""
    cuts = phrases.select("key", "a", F.col("firsts")[0].alias("_start"), F.posexplode(F.arrays_zip("firsts", "rests")).alias("k", "cut"))
    cuts = cuts.select("key", "a", "_start", "k", "cut.firsts", "cut.rests")
    parts = cuts.select(F.col("firsts").alias("key")).union(cuts.select("rests"))
    known = words.select("key", "n")
    if longest > 2:
        known = known.union(phrase_counts(runs, range(2, longest), bitmap(parts)))
    known = cut_lineage(spark, known.join(parts.distinct(), "key", "left_semi"), "parts")
    cuts = cuts.join(known.select(F.col("key").alias("firsts"), F.col("n").alias("l")), "firsts")
    cuts = cuts.join(known.select(F.col("key").alias("rests"), F.col("n").alias("r")), "rests")
    cuts = cuts.join(words.select(F.col("key").alias("_start"), "lang", F.col("total").alias("n")), "_start")
    score = F.expr("(cast(1000 * a as decimal(19, 0)) * cast(n as decimal(19, 0))) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")
    weakest = cuts.groupBy("key", "lang", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    return phrases.join(weakest.select("key", "lang", "n", "cut.score", "cut.l", "cut.r"), "key")


def find_collocations(spark: SparkSession, docs: DataFrame, top: int = 2000, least: int = 100, longest: int = 5,
                      reaches: Sequence[int] = (10, 100, 10_000)) -> DataFrame:
    """Each language's ``top`` phrases by score: lang, rank, phrase, a, l, r, n and score.

    ``docs`` has lang (null: ``und``) and text (null: empty).  Phrases have 2 to
    ``longest`` words, occur ``least`` times or more (at least once), and cross
    none of the signs ``.,;:!?`` or line ends.  A phrase that occurs only inside
    one longer phrase of at most ``longest`` words is left out.  Ties go to the
    more frequent phrase, then to the first by its bytes.  Repeated rows count
    as often as they occur; a language without such phrases has no rows.

    Round i grows phrases whose first word occurs up to ``reaches[i] * least``
    times, and a last round all others, each as far as they may still matter.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counts = cut_lineage(spark, word_counts(texts), "words")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    words = counts.where(F.col("n") >= least).join(totals, "lang")
    words = cut_lineage(spark, words.withColumn("bound", F.expr("cast(1000 * cast(total as decimal(19, 0)) as decimal(38, 0)) div n")), "frequent")
    runs = cut_lineage(spark, frequent_runs(texts, bitmap(words)), "runs")

    found, below = None, 0
    for most in (*(reach * least for reach in reaches), 1 << 62):
        starts = words.where((F.col("n") > below) & (F.col("n") <= most))
        if found is not None:
            best = found.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score")))).where(F.col("rank") <= top)
            last = best.groupBy("lang").agg(F.min("score").alias("last"), F.count("*").alias("_found")).where(F.col("_found") == top)
            starts = starts.join(last, "lang", "left").where(F.col("bound") >= F.coalesce("last", F.lit(0)))
        below = most
        if starts.isEmpty():
            continue
        frequent = [bitmap(starts)]
        for size in range(2, longest + 1):
            frequent.append(bitmap(phrase_counts(runs, [size], frequent[-1], 1).where(F.col("n") >= least)))
        phrases = cut_lineage(spark, described_phrases(runs, frequent[1:]).where(F.col("a") >= least), "phrases")
        phrases = scored(spark, phrases.where("not inside"), runs, words, longest)
        phrases = cut_lineage(spark, phrases.select("key", "lang", "words", "a", "l", "r", "n", "score"), "scored")
        found = phrases if found is None else found.union(phrases).dropDuplicates(["key"])
    if found is None:
        return spark.createDataFrame([], "lang string, rank long, phrase string, a long, l long, r long, n long, score long")

    # Only phrases that reach the last place, ties included, need their text.
    placed = found.withColumn("place", F.rank().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a")))).where(F.col("place") <= top)
    spelled = placed.select("key", F.posexplode("words").alias("at", "_word")).join(words.select(F.col("key").alias("_word"), "word"), "_word")
    spelled = spelled.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("spelled"))
    named = placed.join(spelled, "key").withColumn("phrase", F.array_join(F.col("spelled.word"), " "))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = named.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
