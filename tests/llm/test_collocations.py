"""Collocations against a count of every phrase in plain Python.  All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from batchflow.llm import collocations

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def expected(rows, top: int, least: int, longest: int) -> list[tuple]:
    """Every phrase of every language, counted, cut, scored and compared with all longer ones."""
    counts: dict[str, Counter] = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", (text or "").translate(str.maketrans(UPPER, LOWER))):
            words = re.findall("[^ \t]+", piece)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        frequent = [p for p, a in f.items() if len(p) > 1 and a >= least]
        hidden = {q[i:i + size] for q in frequent for size in range(2, len(q)) for i in range(len(q) - size + 1) if f[q] >= f[q[i:i + size]]}
        scored = []
        for p in set(frequent) - hidden:
            score, k = min((1000 * f[p] * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(found)


def prose(rng: random.Random, lines: int) -> str:
    """Words of very different frequency, set phrases, and all kinds of signs between them."""
    words = []
    for _ in range(lines):
        words += [f"w{int(40 ** rng.random())}" for _ in range(rng.randint(0, 9))]
        words += rng.choice([[], ["New", "York", "City"], ["ad", "hoc"], ["ha"] * rng.randint(1, 7), ["as", "well", "as", "a", "Rule", "é"]])
        words.append(rng.choice([".", ",", "\n", " ;x", "\t", "!?", "\r\n", "\x1c"]))
    return " ".join(words)


def test_equals_a_count_of_all_phrases(spark):
    rng = random.Random(1)
    rows = [(rng.choice(["en", "en", "de", None]), prose(rng, rng.randint(0, 12))) for _ in range(400)]
    rows += [("en", None), ("fr", ""), ("fr", "only few words"), ("de", "ha " * 3000), rows[0], rows[0]]
    docs = spark.createDataFrame([(lang, text, 1) for lang, text in rows], "lang string, text string, n int").repartition(5)
    for top, least, longest, reaches in ((2000, 3, 5, (10, 100)), (7, 5, 5, (4, 16)), (20, 1, 3, ()), (5, 4, 2, (3,))):
        got = collocations.find_collocations(spark, docs, top, least, longest, reaches).collect()
        assert sorted(map(tuple, got)) == expected(rows, top, least, longest)


def test_large_counts_stay_exact(spark):
    """Scores whose products need more than 64 bits."""
    words = spark.createDataFrame([(1, "en", "a", 3 * 10 ** 9, 10 ** 13), (2, "en", "b", 7 * 10 ** 9, 10 ** 13)], "key long, lang string, word string, n long, total long")
    phrases = spark.createDataFrame([(9, 2 * 10 ** 9 + 1, [1, 2], [1], [2])], "key long, a long, words array<long>, firsts array<long>, rests array<long>")
    row = collocations.scored(spark, phrases, spark.createDataFrame([], "words binary"), words, 2).first()
    assert row.score == 1000 * (2 * 10 ** 9 + 1) * 10 ** 13 // (21 * 10 ** 18)


def test_texts_longer_than_a_part(spark):
    text = "one two, " * 300_000 + "three four " * 200_000
    assert [w for part in collocations.words_of(text) for w in part if w != b"."] == text.replace(",", "").encode().split()
    got = collocations.find_collocations(spark, spark.createDataFrame([("en", text)], "lang string, text string")).collect()
    assert [tuple(r) for r in got] == expected([("en", text)], 2000, 100, 5)


def test_nothing_to_find(spark):
    docs = spark.createDataFrame([("en", "a b c")], "lang string, text string")
    assert collocations.find_collocations(spark, docs).collect() == []
    assert collocations.find_collocations(spark, docs.limit(0)).collect() == []
