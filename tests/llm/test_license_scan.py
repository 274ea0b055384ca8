"""Licence names and texts found in made-up documents."""

from __future__ import annotations

import random
import re

import pytest

from batchflow.llm import license_scan
from batchflow.llm.license_scan import PHRASES, TEMPLATES, Wording, words_of


def text_words(text) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered)


def test_named_places_equal_a_search_at_every_word(spark):
    rng = random.Random(4)
    pieces = [*PHRASES, "MIT", "license", "Gnu General", "PUBLIC-License", "cc", "by", "Apache\nLicense, Version 2.0", "é", "wörd", "x_y", "\x00", "CC BY-NC 4.0"]
    rows = [(i, rng.choice([" ", ", ", "\n"]).join(rng.choices(pieces, k=rng.randint(0, 30)))) for i in range(400)]
    rows += [(None, None), (1, ""), (1, "mit license " * 50_000), (1, "...")]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in rows], "doc_id long, text string, score double").repartition(3)
    got = license_scan.scan_licenses(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        words = text_words(r.text)
        places = [(at, label) for phrase, label in PHRASES.items() for at in range(len(words)) if words[at:at + len(phrase.split())] == phrase.split()]
        assert r.n_words == len(words) and 0 <= r.score <= 1
        assert sorted((p.start, p.label) for p in r.places if p.named) == sorted(places)
    assert license_scan.scan_licenses(docs.limit(0)).collect() == []


def spellings(wording: Wording, state: int = 0, rng=random) -> list[bytes]:
    """One text that a template accepts, with its optional regions in or out by chance."""
    found = []
    while state < len(wording.steps):
        leaps = wording.leaps.get(state)
        if leaps and rng.random() < 0.5:
            state = rng.choice(leaps)
        else:
            found.append(wording.steps[state] or b"anything")
            state += 1
    return found


@pytest.mark.parametrize("label,template", TEMPLATES)
def test_mandatory_words_must_match(label, template):
    wording, rng = Wording(label, template), random.Random(5)
    for _ in range(20):
        words = spellings(wording, rng=rng)
        assert wording.end_of([b"x", *words, b"y"], 1) == len(words) + 1
    mandatory = words_of(re.sub(r"\[[^]]*\]|\{[0-9]+\}", " ", template))
    for missing in range(len(mandatory)):
        assert wording.end_of(mandatory[:missing] + [b"instead"] + mandatory[missing + 1:], 0) is None


def test_markup():
    wording = Wording("x", "made by {3} in [the [good] year] 2000")
    for text, ends in (("made by in 2000", True), ("Made by A B C in the year 2000", True), ("made by a b c d in 2000", False), ("made by a in the good year 2000", True),
                       ("made by a in good year 2000", False), ("made by a in", False), ("made", False)):
        assert (wording.end_of(words_of(text), 0) == len(words_of(text))) == ends
    for wrong in ("", "[a] b", "{2} a", "a [b", "a ] b"):
        with pytest.raises(ValueError):
            Wording("x", wrong)


def test_notices(spark):
    permission = dict(reversed(TEMPLATES))["mit"].replace("{20}", "Ada Example").replace("[", "").replace("]", "")
    rows = [(1, f"Copyright 2020 Ada Example\n\n{permission}"), (2, "Licensed under CC BY-NC 4.0."), (3, "The GNU General Public License, version 3."), (4, "no license")]
    got = {r.doc_id: r for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: {p.label for p in r.places} for i, r in got.items()} == {1: {"mit"}, 2: {"cc-by", "cc-by-nc-4.0"}, 3: {"gpl", "gpl-3.0"}, 4: set()}
    assert got[1].score > 0.95 and got[4].score == 0
