"""Mixing, grading, URL filter and boilerplate lines on small tables.  All texts and addresses are made up."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from batchflow.llm import grading, host_reputation, jobs, mixing, site_lines


def expected_targets(sizes: dict, weights=(3, 1, 2), share=1.5, cap=2.0) -> dict:
    """Share by weight and reshare what full sources can't take until none is above its cap."""
    names = sorted((s for s in sizes if s is not None)) + ([None] if None in sizes else [])
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, rest = {}, share * sum(sizes.values())
    while True:
        free = [s for s in names if s not in full]
        targets = {s: rest * weight[s] / sum(weight[x] for x in free) for s in free}
        over = [s for s in free if targets[s] > cap * sizes[s]]
        if not over:
            return full | targets
        for s in over:
            full[s] = cap * sizes[s]
            rest -= full[s]


def test_targets_equal_repeated_sharing(spark):
    rng = random.Random(3)
    for _ in range(4):
        sizes = {rng.choice("abcdefgéz") * rng.randint(1, 3): rng.randint(1, 900) for _ in range(9)} | {None: 50}
        rows = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
        assert {r.source: r.target for r in rows} == pytest.approx(expected_targets(sizes))


def test_mix_meets_targets(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice(["a", "a", "b", "c", None]), "w " * rng.randint(0, 60), i) for i in range(3000)] + [(None, "a", None, 0), (7, "b", "twice", 0)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, size long")
    got = mixing.mix_sources(spark, docs)
    assert got.count() == len(rows)
    by_source = defaultdict(list)
    for r in got.collect():
        assert r.taken <= 2 * r.size and r.copies in (0, 1, 2)
        by_source[r.source_size, r.target].append(r.taken)
    for (_, target), taken in by_source.items():
        assert abs(sum(taken) - target) <= 60
    again = mixing.mix_sources(spark, docs.repartition(5))
    assert got.exceptAll(again).count() == 0
    whole = mixing.mixed_documents(spark, docs.where("doc_id > 7"))
    assert whole.columns == docs.columns and whole.count() > 3000
    assert mixing.mix_sources(spark, docs.limit(0)).collect() == []


def test_mix_with_missing_ids_meets_targets(spark):
    """Half of a source's documents have no id, and some share one."""
    docs = spark.createDataFrame([(None if i % 2 else i // 4, "ab"[i % 3 > 0], f"t{i} " * (1 + i % 20)) for i in range(2000)], "doc_id long, source string, text string")
    words = {s: docs.where(docs["source"] == s).select(F.sum(mixing.word_count("text"))).first()[0] for s in "ab"}
    mix = {r.source: r.n for r in mixing.mixed_documents(spark, docs).groupBy("source").agg(F.sum(mixing.word_count("text")).alias("n")).collect()}
    for source, target in expected_targets(words).items():
        assert abs(mix[source] - target) <= 40


def test_site_lines(spark):
    menu, prose = "Home | About", "Only here"
    rows = [(i, "shop", f"{menu}\n{prose} {i}\n", "x") for i in range(10)]
    rows += [(i, "blog", f"{menu}\nPost {i}" if i < 104 else f"Post {i}", "x") for i in range(100, 200)]  # 4 % of the blog's pages
    rows += [(i, "copies", "Copied page\nSame", "x") for i in range(300, 330)] + [(400 + i, "copies", f"Page {i}", "x") for i in range(30)]
    rows += [(500, None, menu, "x"), (501, "shop", None, "x"), (502, "shop", "", "x"), (503, "shop", f"{menu}\n{menu}", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, _lines string")
    got = {r.doc_id: r for r in site_lines.drop_site_lines(spark, docs).collect()}
    assert len(got) == len(rows)
    for doc_id, source, text, _ in rows:
        if source == "shop" and text and menu in text:
            assert menu not in got[doc_id].text and got[doc_id].lines_dropped == text.count(menu)
        else:
            assert (got[doc_id].text, got[doc_id].lines_dropped) == (text, 0)
    assert site_lines.drop_site_lines(spark, docs.limit(0)).collect() == []


def test_site_lines_keep_near_copies_whole(spark):
    """Made-up pages: a third are one article with a few words changed, all have the site's menu."""
    rng = random.Random(3)

    def article() -> list[list[str]]:
        return [[f"w{rng.randrange(5000)}" for _ in range(30)] for _ in range(8)]

    menu, reprinted, rows = "Home News About Contact", article(), []
    for i in range(300):
        lines = [list(line) for line in reprinted] if i % 3 == 0 else article()
        for _ in range(i % 4):
            rng.choice(lines)[rng.randrange(30)] = f"changed{i}"
        rows.append((i, "site", "\n".join([menu, *map(" ".join, lines)])))
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = {r.doc_id: r.text for r in site_lines.drop_site_lines(spark, docs).collect()}
    assert got == {i: text.removeprefix(f"{menu}\n") for i, _, text in rows}


RULES = (("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"))


@pytest.mark.parametrize("url,host,path,rule", [
    ("http://A.Example.COM/en/1?x#y", "a.example.com", "/en/1", "example.com/en/"),
    ("https://www.example.com/en/", "www.example.com", "/en/", "www.example.com/en/"),
    ("https://m.www.example.com/en/q", "m.www.example.com", "/en/q", "www.example.com/en/"),
    ("https://myexample.com/en/", "myexample.com", "/en/", "com/"),
    ("ftp://example.com", "example.com", "", None),
    ("http://ÉX.net/es/?a=/", "Éx.net", "/es/", "net/es/"),
    ("http://x.net?q=://y.com/es/", "x.net", "", None),
    ("no scheme.com/en/", "", "", None),
    (None, "", "", None),
    ("", "", "", None),
])
def test_url_rules(spark, url, host, path, rule):
    pages = spark.createDataFrame([(1, url, "x")], "page_id long, url string, host string")
    got = host_reputation.filter_urls(spark, pages, RULES, F.lit(None).cast("boolean")).first()
    assert (got.host, got.path, got.rule) == (host, path, rule)
    assert got.verdict == {r[0] + r[1]: r[2] for r in RULES}.get(rule, "allow")


def expected_posteriors(hosts: list[tuple]) -> dict[str, tuple[float, float]]:
    """Posterior mean and variance of each (suffix, domain, host, n, good), level by level in plain Python."""
    def shrink(members: dict) -> dict:
        """``members``: key -> (n, good, prior mean, prior variance)."""
        spread = total = pairs = 0
        for n, good, prior, _ in members.values():
            p = min(max(prior, 0.01), 0.99)
            spread, total, pairs = spread + (good - n * p) ** 2 / (p * (1 - p)), total + n, pairs + n * (n - 1)
        strength = 1 / min(max((spread - total) / pairs if pairs else 0.5, 0.001), 0.5) - 1
        found = {}
        for key, (n, good, prior, unsure) in members.items():
            mean = (good + strength * prior) / (n + strength)
            found[key] = mean, mean * (1 - mean) / (n + strength + 1) + unsure * (strength / (n + strength)) ** 2
        return found

    def counts(size: int) -> dict:
        sums = defaultdict(lambda: [0, 0])
        for row in hosts:
            sums[row[:size]][0] += row[3]
            sums[row[:size]][1] += row[4]
        return sums

    n, good = sum(r[3] for r in hosts), sum(r[4] for r in hosts)
    rate, above = (good + 1) / (n + 2), {}
    for size in (1, 2, 3):
        priors = {k: (rate, rate * (1 - rate) / (n + 3)) if size == 1 else above.get(k[:-1]) for k in counts(size)}
        above = shrink({k: (*c, *priors[k]) for k, c in counts(size).items() if priors[k] and (size > 1 or c[0])})
    return {k[2]: v for k, v in above.items()}


def test_posteriors_equal_plain_python(spark):
    rng = random.Random(6)
    hosts = []
    for suffix in ("com", "org", "net"):
        for d in range(12):
            share = rng.random()
            for h in range(rng.randint(1, 4)):
                n = 0 if suffix == "net" else rng.choice([0, 1, 5, 40, 3000])
                hosts.append((suffix, f"d{d}.{suffix}", f"h{h}.d{d}.{suffix}", n, sum(rng.random() < share for _ in range(n))))
    table = spark.createDataFrame([r[2:] for r in hosts], "host string, n long, good long")
    got = {r.host: (r.mean, r["var"]) for r in host_reputation.host_posteriors(spark, table).collect()}
    want = expected_posteriors(hosts)
    assert got.keys() == want.keys() and not any(h.endswith(".net") for h in got)
    for host, figures in want.items():
        assert got[host] == pytest.approx(figures, rel=1e-9)


def test_reputation_blocks_hosts_with_bad_pages(spark):
    urls = [(f"http://spam.x{i}.org/{j}", False) for i in range(20) for j in range(15)] + [(f"http://fine.y{i}.org/{j}", True) for i in range(20) for j in range(15)]
    asked = ["http://spam.x3.org/new", "http://other.x3.org/new", "http://fine.y4.org/new", "http://unknown.org/new", "http://spam.unseen/new", "http://" + "a/" * 100_000, None]
    pages = spark.createDataFrame([(i, *row) for i, row in enumerate(urls + [(u, None) for u in asked])], "page_id long, url string, good boolean")
    got = {r.page_id: r.verdict for r in host_reputation.filter_urls(spark, pages, RULES, F.col("good")).collect()}
    assert [got[len(urls) + i] for i in range(len(asked))] == ["block", "block", "allow", "allow", "allow", "allow", "allow"]
    assert host_reputation.filter_urls(spark, pages.limit(0), RULES, F.col("good")).collect() == []


def test_page_outcomes(spark):
    text = "<p>" + "word " * 100
    rows = [("http://a.com/", f"<html><body>{text}</body>", True), ("http://a.com/", "<nav>" + "menu " * 200 + "</nav><p>short", False), ("http://big-casino.com/", text, False),
            ("http://loads.com/", text, True), (None, text, True), ("http://a.com/", None, None), ("http://a.com/", "", False)]
    got = spark.createDataFrame(rows, "url string, html string, good boolean").select("good", host_reputation.page_outcome(F.col("url"), F.col("html")).alias("found"))
    assert all(r.good == r.found for r in got.collect())


def test_pages_without_a_rule_get_both_verdicts(spark, data_root):
    verdicts = {r.verdict for r in jobs.judge_urls(spark, f"{data_root}/sf0.1").where("rule is null").select("verdict").distinct().collect()}
    assert verdicts == {"allow", "block"}


def test_grader_on_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ratings = jobs.ratings(spark, folder)
    model = grading.train_grader(spark, docs, ratings.where("doc_id % 3 > 0"))
    assert list(model.thresholds) == sorted(model.thresholds)
    held = grading.grade_documents(spark, docs, model).join(ratings.where("doc_id % 3 = 0"), "doc_id").select("grade", "top_probability").collect()
    kept = {g: [r.top_probability >= 0.7 for r in held if r.grade == g] for g in (0, 1, 2)}
    share = {g: sum(k) / len(k) for g, k in kept.items()}
    assert share[2] > 0.98 and share[0] < 0.05 and share[1] < 0.3


def test_grader_with_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 1.0), (2, "", 1.0), (3, "fine words here", 1.0), (3, "again", 1.0), (None, " \n", 1.0)],
                                 "doc_id long, text string, expected_grade double")
    ratings = spark.createDataFrame([(1, 1), (3, None), (2, 0), (3, 1), (3, 1)], "doc_id long, grade int")
    got = grading.grade_documents(spark, docs, grading.train_grader(spark, docs, ratings)).collect()
    assert len(got) == 5 and all(r.top_probability == 0 for r in got if not (r.text or "").strip())
    assert grading.select_documents(spark, docs.limit(0), ratings.limit(0)).collect() == []
