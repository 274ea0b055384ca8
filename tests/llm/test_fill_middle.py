"""Texts rearranged for filling in the middle, against string operations and back again.  All texts are made up."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from batchflow.llm import fill_middle


def expected(doc_id, text, percent: int, suffix_first: int) -> tuple:
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= percent:
        return len(lines), "plain", text, None, None
    low, high = sorted((h1 % (len(lines) + 1), h2 % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:low]), "".join(lines[low:high]), "".join(lines[high:])
    if h4 % 100 < suffix_first:
        return len(lines), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(prefix), len(middle)
    return len(lines), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(prefix), len(middle)


@pytest.mark.parametrize("percent,suffix_first,block", [(100, 50, 1 << 20), (60, 30, 100), (0, 50, 1 << 20)])
def test_equals_string_operations(spark, monkeypatch, percent, suffix_first, block):
    monkeypatch.setattr(fill_middle, "BLOCK", block)  # seen by the direct call below, not by tasks
    rng = random.Random(2)
    pieces = ["\n", "line\n", "é and 漢字\n", "\r\n", "a", "<", "<P", ">", "😀 ", "S>", "x" * 50]
    rows = [(i, "".join(rng.choices(pieces, k=rng.randint(0, 12)))) for i in range(500)]
    rows += [(501, None), (502, ""), (None, "one\ntwo"), (None, "one\ntwo"), (503, "has <M> inside\n"), (504, "ends<S>"), (505, "<P>"), (506, "\n" * 300_000 + "end")]
    docs = spark.createDataFrame([(i, t, "mine") for i, t in rows], "doc_id long, text string, form string").repartition(3)
    out = fill_middle.fill_in_middle(docs, 7, percent, suffix_first)
    got = out.withColumn("back", fill_middle.restored_text(out["output"], out["form"])).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.n, r.form, r.output, r.prefix_chars, r.middle_chars) == expected(r.doc_id, r.text, percent, suffix_first)
        assert r.back == (r.text or "")


def test_many_small_blocks(monkeypatch):
    """Texts that are moved in several blocks come back in their order."""
    import pyarrow as pa

    monkeypatch.setattr(fill_middle, "BLOCK", 10)
    texts = pa.array(["a\nb\nc", None, "long line " * 5 + "\nend\n", "", "x", "y\n"] * 7)[3:]
    size = len(texts)
    moved = fill_middle.rearrange(texts, pa.array(range(size)), pa.array(range(size, 0, -1)), pa.array([False] * size), pa.array([i % 2 == 0 for i in range(size)]))
    back = fill_middle.put_back(moved.field("output"), moved.field("form"))
    assert back.to_pylist() == [t or "" for t in texts.to_pylist()]
    assert {"psm", "spm", "plain"} == set(moved.field("form").to_pylist())


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert fill_middle.fill_in_middle(docs).collect() == []
