"""Similar texts and vectors against brute force.  All texts and vectors are made up."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pandas as pd
import pytest

from batchflow.llm import cosine_links, nearest, set_join


def groups_of(ids, linked) -> dict:
    """Smallest id reachable from each, by repeated relabelling."""
    label = {i: i for i in ids}
    while True:
        new = {i: min([label[i], *(label[j] for j in ids if linked(i, j))]) for i in ids}
        if new == label:
            return label
        label = new


def grams(text: str | None, words: int) -> set:
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


@pytest.mark.parametrize("words,percent", [(3, 90), (5, 80), (1, 50)])
def test_linked_texts_equal_brute_force(spark, words, percent):
    rng = random.Random(words)
    vocabulary = ["a", "b", "c"] + [f"word{i}" for i in range(300)]
    passage = rng.choices(vocabulary, k=40)
    texts = ["", None, "  \n", "one", "One", "one two", "É x y z", "é x y z"]
    for _ in range(25):
        base = rng.choices(vocabulary, k=rng.randint(3, 120)) + (passage if rng.random() < 0.5 else [])
        for _ in range(rng.randint(1, 5)):
            changed = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, 4])):
                changed[rng.randrange(len(changed))] = rng.choice(vocabulary)
            texts.append(" ".join(changed))
    rows = [(i, t, 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, set_id long")
    sets = {i: grams(t, words) for i, t, _ in rows}
    want = groups_of(sets, lambda i, j: bool(sets[i]) and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]))
    got = {r.doc_id: r for r in set_join.link_texts(spark, docs, words, percent).collect()}
    assert {i: r.component_id for i, r in got.items()} == want
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    kept = set_join.drop_similar(spark, docs, words, percent)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values())) and kept.columns == docs.columns


def test_similar_texts_odd_tables(spark):
    docs = spark.createDataFrame([(1, "x y z v w"), (1, "x y z v w"), (2, "x y z v w"), (3, "other words")], "doc_id long, text string")
    assert [r.component_id for r in set_join.link_texts(spark, docs).orderBy("doc_id").collect()] == [1, 1, 1, 3]
    assert sorted(r.doc_id for r in set_join.drop_similar(spark, docs).collect()) == [1, 3]
    assert set_join.link_texts(spark, docs.limit(0)).collect() == []


def test_different_texts_of_one_id_stay(spark):
    rows = [(1, "a b c d e"), (1, "f g h i j"), (1, "f g h i j"), (None, "k l m n o"), (None, "p q r s t"), (None, "a b c d e"),
            (2, "p q r s t"), (3, None), (3, " "), (None, None)]
    kept = set_join.drop_similar(spark, spark.createDataFrame(rows, "doc_id long, text string"))
    want = [(1, "a b c d e"), (1, "f g h i j"), (None, "k l m n o"), (2, "p q r s t"), (3, None), (3, " "), (None, None)]
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted(want, key=repr)


def test_columns_with_names_of_our_own_stay(spark):
    docs = spark.createDataFrame([(None, "a b c d e", "x"), (None, "f g h", "y"), (1, "a b c d e", "z")], "doc_id long, text string, _row string")
    assert sorted(tuple(r) for r in set_join.drop_similar(spark, docs).select("text", "_row").collect()) == [("a b c d e", "z"), ("f g h", "y")]


def test_front_entries_are_shuffled_once(spark, capsys):
    sets = spark.createDataFrame([(1, 10, [5, 6, 7]), (2, 10, [6, 8, 5]), (3, 10, [9])], "set_id long, n int, front array<long>")
    lists = set_join.shared_lists(sets, 80)
    assert sorted(map(tuple, lists.collect())) == [(5, 1, 10, 0), (5, 2, 10, 2), (6, 1, 10, 1), (6, 2, 10, 0)]
    lists.explain()
    assert capsys.readouterr().out.split("Initial Plan")[-1].count("Exchange ") == 1


def test_fronts_are_deleted_once_lists_are_stored(spark, monkeypatch):
    stored = []
    cut = set_join.cut_lineage
    monkeypatch.setattr(set_join, "cut_lineage", lambda *args: stored.append(cut(*args)) or stored[-1])
    docs = spark.createDataFrame([(1, "a b c d e f"), (2, "a b c d e f"), (3, "g h")], "doc_id long, text string")
    linked = set_join.link_texts(spark, docs)
    fronts = [df for df in stored if "front" in df.columns]
    assert fronts and not any(os.path.exists(df.stored_at.removeprefix("file:")) for df in fronts)
    assert sorted(map(tuple, linked.collect())) == [(1, 2, 1), (2, 2, 1), (3, 1, 3)]


ODD_VECTORS = [(9001, None), (9002, []), (9003, [0.0] * 16), (9004, [float("nan")] + [1.0] * 15), (9005, [None] + [1.0] * 15),
               (9006, [float("inf")] + [1.0] * 15), (9007, [1.0] * 8), (None, [1.0] * 16)]


def vectors(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], 0) for i, v in rows],
                                 "vec_id long, embedding array<float>, dim int")


def test_nearest_recall_and_distances(spark):
    rng = np.random.default_rng(1)
    x = rng.standard_normal((3000, 32)).astype(np.float32)
    x[500:520] = x[500]
    got = nearest.nearest_vectors(spark, vectors(spark, [*enumerate(x), *ODD_VECTORS]), block=1000).collect()
    d = x.astype(np.float64)
    hits = total = 0
    for q in range(0, 3000, 100):
        distance = np.sqrt(((d - d[q]) ** 2).sum(axis=1))
        distance[q] = np.inf
        want = np.lexsort((np.arange(3000), distance))[:10]
        rows = sorted((r for r in got if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, 11))
        assert [r.score for r in rows] == pytest.approx([distance[r.vec_id] for r in rows])
        assert [(r.score, r.vec_id) for r in rows] == sorted((r.score, r.vec_id) for r in rows)
        hits, total = hits + len({r.vec_id for r in rows} & set(want.tolist())), total + 10
        if q == 500:
            assert [r.vec_id for r in rows] == list(range(501, 511))
    assert hits / total >= 0.9
    assert {r.query_id for r in got} == set(range(0, 3000, 100))


@pytest.mark.parametrize("noise", [0.0, 0.02])
def test_nearest_recall_beside_a_large_group(noise):
    """A third of the rows are copies or near copies of one vector; the others' neighbours are still found."""
    hits = total = 0
    for seed in range(3):
        rng = np.random.default_rng(seed)
        x = rng.standard_normal((2000, 64))
        x[:667] = x[0] + noise * rng.standard_normal((667, 64))
        queries = np.arange(600, 800)
        got = nearest.nearest_in_block(np.arange(2000), x, queries, x[queries], k=10, trees=32, share=0.6)
        for q, found in got.groupby("query_id"):
            distance = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
            distance[q] = np.inf
            near = set(np.lexsort((np.arange(2000), distance))[:10].tolist())
            if q < 667:
                assert set(found["vec_id"]) == near
            else:
                hits, total = hits + len(near & set(found["vec_id"])), total + 10
    assert hits / total >= 0.9


def test_nearest_few_vectors(spark):
    few = vectors(spark, [(0, [1, 0]), (0, [1, 0]), (1, [0, 1]), (2, [1, 0]), (100, [5, 5, 5])])
    assert [(r.query_id, r["rank"], r.vec_id) for r in nearest.nearest_vectors(spark, few).orderBy("rank").collect()] == [(0, 1, 2), (0, 2, 1)]
    assert nearest.nearest_vectors(spark, few.limit(0)).collect() == []


def test_linked_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((60, 16))
    rows = []
    for c in centres:
        noise = rng.choice([0.0, 0.02, 0.05])
        rows += [(c + noise * np.linalg.norm(c) / 4 * rng.standard_normal(16)) * rng.choice([1, 3]) for _ in range(rng.integers(1, 12))]
    x = np.array(rows).astype(np.float32)
    ids = rng.permutation(len(x))
    table = vectors(spark, [*zip(ids.tolist(), x), *ODD_VECTORS])
    got = {r.vec_id: r for r in cosine_links.link_vectors(spark, table).collect()}
    unit = x.astype(np.float64) / np.linalg.norm(x.astype(np.float64), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    place = {int(i): k for k, i in enumerate(ids)}
    label = groups_of(sorted(place), lambda i, j: linked[place[i], place[j]])
    missed = sum(got[i].n_links != linked[k].sum() for i, k in place.items())
    assert missed <= 0.02 * len(x) and all(got[i].n_links <= linked[k].sum() for i, k in place.items())
    assert sum(got[i].component_id != label[i] for i in place) <= 0.02 * len(x)
    assert all(r.kept == (r.component_id == i) for i, r in got.items() if i is not None)
    assert all(got[i].n_links == 0 and got[i].component_id == i for i, _ in ODD_VECTORS[:6])
    assert len(got) == len(x) + len(ODD_VECTORS)


@pytest.mark.parametrize("noise", [0.02, 0.2])
def test_links_within_a_large_group(spark, monkeypatch, noise):
    """A third of the vectors are near copies, tight or so loose that half of them are linked with each other."""
    monkeypatch.setattr(cosine_links, "BLOCK", 100)
    rng = np.random.default_rng(7)
    x = rng.standard_normal((1500, 32))
    x[:500] = x[0] + noise * rng.standard_normal((500, 32))
    x[500:510] = x[0]
    x = x.astype(np.float32)
    got = {r.vec_id: r for r in cosine_links.link_vectors(spark, vectors(spark, enumerate(x))).collect()}
    unit = x.astype(np.float64) / np.linalg.norm(x.astype(np.float64), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    found = np.array([got[i].n_links for i in range(1500)])
    assert (found <= linked.sum(axis=1)).all() and found.sum() >= 0.999 * linked.sum() > 50_000
    label = groups_of(range(1500), lambda i, j: linked[i, j])
    assert sum(got[i].component_id != label[i] for i in label) <= 3


def test_blocks_count_each_pair_once():
    """Vectors that meet in two crowded places are counted in the first; groups hold whatever links lead to."""
    x = np.array([[1, 0], [1, 0.2], [1, 0.45], [0, 1], [1, 0]], dtype=float)
    crowds = [[3, 9], [3, 9], [9], [9], [9]]
    block = pd.DataFrame({"vec_id": range(5), "ball": range(5), "embedding": list(x), "crowds": crowds, "place": 9})
    got = cosine_links.block_links(block, block, 0.95)
    assert got.groupby("vec_id")["n"].sum().to_dict() == {0: 1, 1: 2, 2: 1, 4: 2}
    assert got.groupby("vec_id")["other"].min().to_dict() == {0: 0, 1: 0, 2: 0, 4: 0}


def test_vectors_meet_as_often_in_longer_buckets():
    """Pairs at the least linked cosine, hashed as in tables of thousands and of hundreds of millions of vectors."""
    rng = np.random.default_rng(4)
    x, y = rng.standard_normal((2, 20_000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    y -= (x * y).sum(axis=1, keepdims=True) * x
    y = 0.95 * x + np.sqrt(1 - 0.95 ** 2) * y / np.linalg.norm(y, axis=1, keepdims=True)
    for hashes in (2, 3, 4):
        tables = cosine_links.enough_tables(64, 0.95, hashes, 12)
        a, b = (cosine_links.polytope_buckets(v, tables, hashes) for v in (x, y))
        met = (a[:, :, :1] == b).any(axis=(1, 2)) | (a == b[:, :, :1]).any(axis=(1, 2))
        assert met.all()


def test_linked_vectors_empty_table(spark):
    assert cosine_links.link_vectors(spark, vectors(spark, ODD_VECTORS).limit(0)).collect() == []
