"""Jobs over time and the operators behind them, on small made-up frames and the small tables."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from batchflow.operators import asof_join, cut_lineage, effect_cells, left_effects, overall_mean, right_effects
from batchflow.plans import fairness, history
from batchflow.plans.common import valid_results
from tests.conftest import assert_same_rows

START = datetime(2023, 1, 30)


def test_asof_join_equals_a_search_of_all_versions(spark):
    rng = random.Random(1)
    versions = [(rng.choice([1, 1, 1, 2, 3, None]), START + timedelta(days=rng.randint(0, 200)), rng.choice(["a", "b", None])) for _ in range(150)]
    facts = [(i, rng.choice([1, 1, 2, 4, None]), rng.choice([START + timedelta(days=rng.randint(-40, 240)), None])) for i in range(400)]
    facts += facts[:5]
    want = []
    for i, key, at in facts:
        known = [(since, name is not None, name or "") for k, since, name in versions if key is not None and k == key and at is not None and since <= at]
        since, there, name = max(known, default=(None, False, None))
        want.append((i, key, at, since, name if there else None))
    got = asof_join(spark.createDataFrame(facts, "id int, key int, at timestamp_ntz"),
                    spark.createDataFrame(versions, "key int, since timestamp_ntz, name string"), "key", "at", "since")
    assert_same_rows(got.collect(), want)


def test_asof_join_spreads_a_hot_key(spark):
    """A key with all rows is worked on month by month."""
    facts = spark.range(5000).select(F.lit(1).alias("key"), (F.lit(START).cast("timestamp_ntz") + F.make_dt_interval((F.col("id") % 300).cast("int"))).alias("at"))
    plan = asof_join(facts, facts.select("key", F.col("at").alias("since")), "key", "at", "since")._jdf.queryExecution().toString()
    assert "hashpartitioning(_key" in plan and "_bucket" in plan.split("hashpartitioning(_key", 1)[1][:30]


def exact_effects(rows: list[tuple]) -> tuple[float, dict, dict]:
    """Mean and effects by solving all equations at once."""
    lefts, rights = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    design = np.zeros((len(rows), len(lefts) + len(rights)))
    for k, (left, right, _) in enumerate(rows):
        design[k, lefts.index(left)] = design[k, len(lefts) + rights.index(right)] = 1
    values = np.array([r[2] for r in rows])
    found = np.linalg.solve(design.T @ design + np.eye(design.shape[1]), design.T @ (values - values.mean()))
    return values.mean(), dict(zip(lefts, found)), dict(zip(rights, found[len(lefts):]))


def test_effects_equal_an_exact_solution(spark):
    rng = random.Random(2)
    strict = [rng.gauss(0, 10) for _ in range(15)]
    rows = [(s, g, 60.0 + s % 7 + strict[g] + rng.gauss(0, 5)) for s in range(80) for g in rng.choices(range(15), [2 ** -g for g in range(15)], k=rng.randint(1, 9))]
    rows += [(0, g % 15, 50.0) for g in range(900)]  # one student with half of all values
    cells = cut_lineage(spark, effect_cells(spark.createDataFrame(rows, "left int, right int, value double"), "left", "right", "value"))
    mean, lefts, rights = exact_effects(rows)
    found = right_effects(spark, cells, "left", "right")
    own = left_effects(cells, found, "left", "right", F.col("total") - F.col("n") * overall_mean(cells))
    assert overall_mean(cells) == pytest.approx(mean)
    assert {r.right: r.effect for r in found.collect()} == pytest.approx(rights, abs=1e-6)
    assert {r.left: r.effect for r in own.collect()} == pytest.approx(lefts, abs=1e-6)
    assert right_effects(spark, cells.limit(0), "left", "right").collect() == []


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_fair_averages_equal_an_exact_solution(spark, request, folder):
    base = request.getfixturevalue(folder)
    marks = valid_results(spark.read.parquet(f"{base}/scores.parquet"), ["student_id", "grader", "pct"]).collect()
    rows = [(r.student_id, r.grader.strip().lower(), r.pct) for r in marks if r.student_id is not None and r.grader and r.grader.strip()]
    mean, students, _ = exact_effects(rows)
    got = fairness.fair_student_averages(spark, base).collect()
    assert {r.student_id: r.fair_pct for r in got} == pytest.approx({s: mean + a for s, a in students.items()}, rel=1e-4)
    assert sum(r.n for r in got) == len(rows)


def test_loading_an_export_again_changes_nothing(spark, tiny):
    exports = spark.read.parquet(f"{tiny}/class_exports.parquet")
    again = exports.union(exports.where(F.col("exported_at") == exports.agg(F.min("exported_at")).first()[0]))
    versions = history.register_versions(exports)
    assert_same_rows(history.register_versions(again).collect(), versions.collect())
    assert versions.where("is_current").groupBy("class").count().where("count > 1").isEmpty()
    other = versions.select("class", F.col("valid_from").alias("f"), F.col("valid_to").alias("t"))
    overlap = versions.join(other, "class").where("valid_from < f and (valid_to is null or valid_to > f)")
    assert overlap.isEmpty()


def test_class_missing_from_an_export_opens_a_new_version(spark):
    """Made-up exports on days 0 to 4; class b is missing on day 2 and corrected on day 4."""
    rows = [(d, START + timedelta(days=d), "a", "Ray", None) for d in range(5)] + [(10 + d, START + timedelta(days=d), "b", "Kim", "3") for d in (0, 1, 3, 4)]
    rows += [(20, START + timedelta(days=4), "b", "Kim ", "3")]
    got = history.register_versions(spark.createDataFrame(rows, "entry_id int, exported_at timestamp_ntz, class string, teacher string, average string"))
    day = [START + timedelta(days=d) for d in range(5)]
    assert_same_rows(got.collect(), [("a", "Ray", None, day[0], None, True), ("b", "Kim", "3", day[0], day[2], False),
                                     ("b", "Kim", "3", day[3], day[4], False), ("b", "Kim ", "3", day[4], None, True)])


def test_term_load_replaces_only_its_own_term(spark, scratch):
    """Made-up results of two terms; the second is loaded again, then with other results."""
    def results(path, pct):
        rows = [("1", "t1", True, 50.0), ("1", "t1", True, 70.0), ("2", "t1", True, 90.0), ("1", "t'2", True, pct), ("3", "t'2", True, 10.0), ("1", "t'2", False, None), (None, "t'2", True, 1.0)]
        spark.createDataFrame(rows, "class_key string, term string, valid boolean, pct double").write.partitionBy("term").parquet(path)
        return path

    first, second = results(f"{scratch}/first", 80.0), results(f"{scratch}/second", 20.0)
    spark.sql(f"CREATE TABLE term_load_test (class_key STRING, n BIGINT, avg_pct DOUBLE, prev_avg_pct DOUBLE, term STRING) USING parquet PARTITIONED BY (term) LOCATION '{scratch}/table'")
    try:
        history.load_term(spark.newSession(), first, "term_load_test", "t1", [])
        t1 = [("1", 2, 60.0, None, "t1"), ("2", 1, 90.0, None, "t1")]
        for path, pct in ((first, 80.0), (first, 80.0), (second, 20.0)):
            history.load_term(spark.newSession(), path, "term_load_test", "t'2", ["t1"])
            assert_same_rows(spark.newSession().table("term_load_test").collect(), t1 + [("1", 1, pct, 60.0, "t'2"), ("3", 1, 10.0, None, "t'2")])
    finally:
        spark.sql("DROP TABLE term_load_test")
