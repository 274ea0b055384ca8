"""Operators and helpers on small frames built by each test (values are made up
for the tests), compared with brute-force Python."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from batchflow.functions import class_key, collapse_spaces, parse_decimal, parse_int_part, parse_payload
from batchflow.functions.udfs import SplitWords, letter_grade, weighted_median
from batchflow.operators import broadcast_if_small, consecutive_runs, interval_join, latest_per_key, split_ranks, weekday_index
from batchflow.paths import overlaps
from batchflow.plans import attendance
from batchflow.streaming.batch_log import read_latest, read_rows, write_batch
from batchflow.streaming.scans import STORED_SCAN_SCHEMA, first_arrivals
from tests.conftest import assert_same_rows


def test_latest_per_key_survives_a_hot_key(spark):
    rng = random.Random(7)
    rows = [(1 if rng.random() < 0.4 else rng.randint(2, 50), rng.randint(0, 1000), rng.choice("abc"))
            for _ in range(3000)]
    df = spark.createDataFrame(rows, "k int, t int, v string").repartition(6)
    got = {r["k"]: (r["t"], r["v"]) for r in latest_per_key(df, ["k"], ["t"]).collect()}
    want = {}
    for k, t, v in rows:
        want[k] = max(want.get(k, (t, v)), (t, v))
    assert got == want
    earliest = {r["k"]: (r["t"], r["v"]) for r in latest_per_key(df, ["k"], ["t"], earliest=True).collect()}
    low = {}
    for k, t, v in rows:
        low[k] = min(low.get(k, (t, v)), (t, v))
    assert earliest == low


def test_broadcast_only_under_the_limit(spark):
    small = spark.range(10)
    assert "broadcast" in str(broadcast_if_small(small, 10)._jdf.queryExecution().logical()).lower()
    assert "broadcast" not in str(broadcast_if_small(small, 9)._jdf.queryExecution().logical()).lower()


def test_interval_join_matches_nested_loop(spark):
    rng = random.Random(3)
    base = dt.datetime(2023, 1, 1)
    points = [(i, base + dt.timedelta(hours=rng.randint(0, 24 * 400))) for i in range(400)]
    spans = []
    start = base
    for j in range(12):
        length = dt.timedelta(days=rng.randint(5, 60))
        gap = dt.timedelta(days=rng.randint(0, 20))
        spans.append((f"t{j}", start, start + length))
        start = start + length + gap
    p = spark.createDataFrame(points, "id int, at timestamp_ntz")
    iv = spark.createDataFrame(spans, "name string, s timestamp_ntz, e timestamp_ntz")
    got = sorted((r["id"], r["name"]) for r in interval_join(p, iv, "at", "s", "e").collect())
    want = sorted((i, n) for i, at in points for n, s, e in spans if s <= at < e)
    assert got == want


def test_school_day_runs(spark):
    days = [dt.date(2024, 3, d) for d in (1, 4, 5, 7, 8, 11, 15)]  # Fri, Mon, Tue, Thu, Fri, Mon, Fri
    df = spark.createDataFrame([(9, d) for d in days], "s int, day date").withColumn("step", weekday_index("day"))
    runs = sorted((r["run_start"], r["run_end"], r["length"]) for r in consecutive_runs(df, "s", "step").collect())
    steps = {r["step"]: r["day"] for r in df.collect()}
    assert [(steps[a], steps[b], n) for a, b, n in runs] == [
        (dt.date(2024, 3, 1), dt.date(2024, 3, 5), 3), (dt.date(2024, 3, 7), dt.date(2024, 3, 11), 3),
        (dt.date(2024, 3, 15), dt.date(2024, 3, 15), 1)]


def test_text_cleaning_functions(spark):
    rows = [(" 012 ", "87", "10.5", "  Ana   Lee "), ("0", " -1", "abc", None), ("", "absent", "١٣", "x"),
            (None, "+.5", " 12 ", "\tTab\t")]
    df = spark.createDataFrame(rows, "c string, s string, a string, n string")
    got = [tuple(r) for r in df.select(class_key("c"), parse_decimal("s"), parse_int_part("a"),
                                       collapse_spaces("n")).collect()]
    assert got == [("12", 87.0, 10, "Ana Lee"), ("0", -1.0, None, None), (None, None, None, "x"),
                   (None, 0.5, 12, "Tab")]


def test_payload_fields(spark):
    # Made-up device payloads, including truncated and non-object JSON.
    rows = [('{"device": "d1", "battery": "79", "temp_c": 36.5, "tags": ["a"], "note": "é"}',),
            ('{"device": "d2", "battery": 5, "temp_c": "hot"}',), ('{"device": "d3", "battery": ',),
            (None,), ("[1, 2]",), ('{"battery": "low"}',)]
    rows += [(text,) for text in ('{"device": "d"},true', '{"device": "d"},1', '{"device": "d"},null', '{"device": "d"}]', '', ' ')]
    df = spark.createDataFrame(rows, "p string").select(*parse_payload("p"))
    assert [tuple(r) for r in df.collect()] == [
        (True, "d1", 79, 36.5, ["a"], "é"), (True, "d2", 5, None, None, None),
        (False, None, None, None, None, None), (False, None, None, None, None, None),
        (False, None, None, None, None, None), (True, None, None, None, None, None)] + [(False, None, None, None, None, None)] * 6


def test_payload_may_repeat_a_key(spark, scratch):
    rows = [(1, None, None, '{"device": "d1", "device": "d2", "battery": 5}')]
    scans = spark.createDataFrame(rows, "scan_id long, student_id long, scanned_at timestamp_ntz, payload string")
    scans.write.parquet(f"{scratch}/attendance.parquet")
    row = attendance.attendance_json_ingest(spark, scratch).first()
    assert (row.payload_ok, row.device, row.battery) == (True, "d2", 5)
    assert attendance.device_battery_report(spark, scratch).first().device == "d2"


def test_ranks_of_a_split_group_equal_plain_windows(spark):
    """A class with a third of the rows, and few or equal values elsewhere."""
    rng = random.Random(3)
    rows = [(rng.choice(["hot", "hot", "a", "b", "c"]), i, rng.choice([rng.uniform(0, 100), 50.0, 50.5])) for i in range(900)] + [("one", 1, 3.0), ("two", 1, 3.0), ("two", 2, 3.0)]
    df = spark.createDataFrame(rows, "g string, id int, v double")
    by_value, by_row = Window.partitionBy("g").orderBy(F.desc("v")), Window.partitionBy("g").orderBy(F.desc("v"), "id")
    want = df.select("*", F.rank().over(by_value), F.dense_rank().over(by_value), F.row_number().over(by_row), F.ntile(4).over(by_row))
    got = split_ranks(df, "g", "v", "id", F.floor("v"))
    assert_same_rows(got.collect(), want.collect())
    assert "hashpartitioning(g" in (plan := got._jdf.queryExecution().toString()) and "_section" in plan.split("Window", 1)[1]


def test_user_functions(spark):
    df = spark.createDataFrame([(95.0,), (80.0,), (79.9,), (60.0,), (12.0,), (None,)], "pct double")
    assert [r[0] for r in df.select(letter_grade("pct")).collect()] == ["A", "B", "C", "D", "F", None]
    hist = spark.createDataFrame([("a", 1.0, 2), ("a", 3.0, 1), ("b", 1.0, 1), ("b", 2.0, 1), ("b", 10.0, 2)],
                                 "g string, v double, w long")
    got = {r["g"]: r["m"] for r in hist.groupBy("g").agg(weighted_median("v", "w").alias("m")).collect()}
    assert got == {"a": 1.0, "b": 6.0}
    spark.udtf.register("split_words_test", SplitWords)
    words = spark.sql("SELECT * FROM split_words_test('  Très  BIEN\tdone ')").collect()
    assert [tuple(r) for r in words] == [(1, "très"), (2, "bien"), (3, "done")]


def test_path_overlap():
    assert overlaps("/a/b", "/a/b/") and overlaps("/a", "/a/b/file.csv") and overlaps("/a/b/c", "/a/b")
    assert not overlaps("/a/bc", "/a/b") and not overlaps("s3://x/a", "/a")


def test_batch_log_replay_is_idempotent(spark, scratch):
    rows = spark.createDataFrame([(1, "x", 1), (2, "y", 1)], "k int, v string, t int")
    write_batch(rows, scratch, 0)
    write_batch(rows.withColumn("t", F.lit(5)), scratch, 1)
    write_batch(rows.withColumn("t", F.lit(5)), scratch, 1)
    assert read_rows(spark, scratch).count() == 4
    assert sorted(tuple(r) for r in read_latest(spark, scratch, ["k"]).collect()) == [(1, "x", 5), (2, "y", 5)]


def test_first_arrivals_keep_earliest_and_survive_replays(spark, scratch):
    t0 = dt.datetime(2024, 5, 6, 8, 0)
    cols = "scan_id long, student_id long, class string, gate string, kind string, " \
           "scanned_at timestamp_ntz, received_at timestamp_ntz"

    def scans(*pairs):
        return spark.createDataFrame([(sid, 7, "1", "gate-a", "in", t0, t0 + dt.timedelta(minutes=m))
                                      for sid, m in pairs], cols)

    process = first_arrivals(spark, scratch)
    process(scans((1, 5), (1, 1), (2, 3)), 0)      # a re-delivery inside the batch
    process(scans((1, 30), (3, 31)), 1)             # scan 1 delivered again later
    process(scans((1, 30), (3, 31)), 1)             # the same batch replayed after a restart
    got = sorted((r["scan_id"], r["received_at"]) for r in read_rows(spark, scratch, ["arrival_day"]).collect())
    assert got == [(1, t0 + dt.timedelta(minutes=1)), (2, t0 + dt.timedelta(minutes=3)),
                   (3, t0 + dt.timedelta(minutes=31))]


def test_first_arrivals_store_no_copy_of_the_batch(spark, scratch, monkeypatch):
    t0 = dt.datetime(2024, 5, 6, 8, 0)
    batch = spark.createDataFrame([(1, 7, "1", "gate-a", "in", t0, t0)], STORED_SCAN_SCHEMA)
    cached = []
    for method in ("persist", "cache"):
        monkeypatch.setattr(type(batch), method, lambda frame, *args: cached.append(frame) or frame)
    first_arrivals(spark, scratch)(batch, 0)
    assert read_rows(spark, scratch).count() == 1 and not cached


@pytest.mark.parametrize("text,n", [("a b", 2), ("", 0), ("   ", 0)])
def test_split_words_counts(spark, text, n):
    spark.udtf.register("split_words_count", SplitWords)
    assert spark.sql(f"SELECT count(*) FROM split_words_count('{text}')").first()[0] == n


def test_snapshot_merge_is_idempotent(spark):
    from batchflow.plans.roster import MERGE_COLUMNS, merge_snapshot

    # Made-up roster versions: ids 1 and 2 in the base, 2 and 3 updated.
    t = dt.datetime(2024, 1, 1)
    cols = "student_id long, name string, class string, age string, email string, updated_at timestamp_ntz"
    base = spark.createDataFrame([(1, "a", "1", "9", None, t), (2, "b", "2", "10", None, t)], cols)
    updates = spark.createDataFrame([(2, "b", "3", "10", "b@x", t + dt.timedelta(days=1)),
                                     (3, "c", "1", "8", None, t + dt.timedelta(days=2))], cols)
    once = merge_snapshot(base, updates)
    assert sorted((r["student_id"], r["action"]) for r in once.collect()) == [
        (1, "unchanged"), (2, "update"), (3, "insert")]
    twice = merge_snapshot(once.select(*MERGE_COLUMNS), updates)
    assert sorted(tuple(r) for r in twice.select(*MERGE_COLUMNS).collect()) == sorted(
        tuple(r) for r in once.select(*MERGE_COLUMNS).collect())


def test_gate_windows_in_append_mode_are_final(spark, scratch):
    from batchflow.streaming.scans import read_gate_counts, run_to_end, start_gate_counts

    # Made-up scans written as three arrival-ordered files; the last one moves the watermark.
    t0 = dt.datetime(2024, 5, 6, 8, 0)
    cols = "scan_id long, student_id long, class string, gate string, kind string, " \
           "scanned_at timestamp_ntz, received_at timestamp_ntz"
    files = [[(1, 7, "1", "g", "in", t0, t0 + dt.timedelta(seconds=5)),
              (2, 8, "1", "g", "in", t0 + dt.timedelta(minutes=3), t0 + dt.timedelta(minutes=3))],
             [(3, 7, "1", "g", "out", t0 + dt.timedelta(minutes=20), t0 + dt.timedelta(minutes=20)),
              (4, 9, "1", "g", "in", t0 + dt.timedelta(minutes=1), t0 + dt.timedelta(minutes=40))],
             [(5, 9, "1", "g", "out", t0 + dt.timedelta(hours=5), t0 + dt.timedelta(hours=5))]]
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, cols).coalesce(1).write.parquet(f"{scratch}/in/f{i}")
    out = {}
    for mode in ("append", "update"):
        run_to_end(start_gate_counts(spark, f"{scratch}/in", f"{scratch}/{mode}", f"{scratch}/ck-{mode}",
                                     files_per_batch=1, mode=mode))
        out[mode] = sorted((r["window_start"], r["scans"], r["students"])
                           for r in read_gate_counts(spark, f"{scratch}/{mode}", mode).collect())
    # Each appended window was written once, when it could no longer change.
    assert spark.read.parquet(f"{scratch}/append/scans").count() == 2
    assert out["append"] == [(t0, 3, 3), (t0 + dt.timedelta(minutes=15), 1, 1)]
    assert out["update"] == [(t0, 3, 3), (t0 + dt.timedelta(minutes=15), 1, 1), (t0 + dt.timedelta(hours=5), 1, 1)]


def test_connected_components_match_union_find(spark):
    from batchflow.operators import connected_components

    rng = random.Random(11)
    chain = [(i, i + 1) for i in range(100, 140)]            # one long path
    loose = [(rng.randint(1, 60), rng.randint(1, 60)) for _ in range(45)]
    edges = chain + loose + [(500, 501), (501, 500)]
    ids = sorted({x for e in edges for x in e} | {900, 901})   # two isolated nodes
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = spark.createDataFrame([(i,) for i in ids], "id long")
    e = spark.createDataFrame(edges, "src long, dst long")
    got = {r["id"]: r["component"] for r in connected_components(spark, nodes, e).collect()}
    assert got == {i: find(i) for i in ids}


def test_sliding_windows_apply_the_limit_per_window(spark, scratch):
    from batchflow.streaming.batch_log import read_latest as latest
    from batchflow.streaming.scans import run_to_end, start_class_sliding

    # Made-up scans: one arrives late, inside the limit of its three later windows only.
    t0 = dt.datetime(2024, 5, 6, 8, 5)
    cols = "scan_id long, student_id long, class string, gate string, kind string, " \
           "scanned_at timestamp_ntz, received_at timestamp_ntz"
    rows = [(1, 7, " 012", "g", "in", t0, t0 + dt.timedelta(seconds=5)),
            (2, 8, "12", "g", "in", t0 + dt.timedelta(minutes=20), t0 + dt.timedelta(hours=2, minutes=40))]
    spark.createDataFrame(rows, cols).coalesce(1).write.parquet(f"{scratch}/in/f0")
    run_to_end(start_class_sliding(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck", files_per_batch=1))
    got = sorted((r["window_start"].strftime("%H:%M"), r["scans"])
                 for r in latest(spark, f"{scratch}/out", ["class_key", "window_start"]).collect())
    # Scan 1 (08:05) is in the windows starting 07:15 to 08:00; scan 2 (08:25) in 07:30 to 08:15,
    # but arrived at 10:45: within two hours of the ends (08:45 on) of the windows from 07:45 only.
    assert got == [("07:15", 1), ("07:30", 1), ("07:45", 2), ("08:00", 2), ("08:15", 1)]
