"""Hand-written cases for parsing, sessions, upserts and the overwrite guard.  All values are made up."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from batchflow.functions import parse_payload
from batchflow.paths import on_default_store, overlaps
from batchflow.pipeline import run
from batchflow.plans.roster import tokenize_export_lines
from batchflow.spec import CodeStep, Job, JobError, Sink, Source
from batchflow.streaming.batch_log import read_latest, write_batch
from batchflow.streaming.scans import read_badge_sessions, read_gate_counts, run_to_end, start_badge_sessions, start_gate_counts

SCANS = "scan_id long, student_id long, class string, gate string, kind string, scanned_at timestamp_ntz, received_at timestamp_ntz"


@pytest.mark.parametrize("payload,want", [
    ('{"device":"d","battery":87,"temp_c":36.6,"tags":["a","b"],"note":"ü"}', (True, "d", 87, 36.6, ["a", "b"], "ü")),
    ('{"battery":87.0}', (True, None, 87, None, None, None)),
    ('{"battery":2000000000}', (True, None, 2000000000, None, None, None)),
    ('{"battery":-5}', (True, None, -5, None, None, None)),
    ('{"battery":"-5","temp_c":"NaN"}', (True, None, None, None, None, None)),
    ('{"battery":"42","temp_c":21}', (True, None, 42, 21.0, None, None)),
    ('{"battery":99999999999}', (True, None, None, None, None, None)),
    ("{}", (True, None, None, None, None, None)),
    ('{"device":"d"} trailing', (False,) + (None,) * 5),
    ('{"device":"d"}] trailing', (False,) + (None,) * 5),
    ('{"device":"d"},{"device":"e"}', (False,) + (None,) * 5),
    ("{'device':'d'}", (False,) + (None,) * 5),
    ('{"device":"d"', (False,) + (None,) * 5),
    ("[1]", (False,) + (None,) * 5),
    ("", (False,) + (None,) * 5),
    (None, (False,) + (None,) * 5),
])
def test_payload_cases(spark, payload, want):
    row = spark.createDataFrame([(payload,)], "p string").select(*parse_payload("p")).first()
    assert tuple(row) == want


def test_long_note_survives(spark):
    note = "long note " * 50_000
    row = spark.createDataFrame([('{"note":"%s"}' % note,)], "p string").select(*parse_payload("p")).first()
    assert row.payload_ok and row.note == note


def test_csv_fields_of_any_length(spark):
    long, quotes = "x," * 250_000, '""' * 100_000
    lines = [f'1,"{long}",a,9,e', f'2,"{quotes}",a,9,e', '3,"Ana" Lee,1,9,a@x', '4,"a, b",,"",e']
    rows = [("f", i + 2, line) for i, line in enumerate(lines)]
    got = [r.fields for r in tokenize_export_lines(spark.createDataFrame(rows, "file string, line_no long, line string")).orderBy("line_no").collect()]
    assert got == [["1", long, "a", "9", "e"], ["2", '"' * 100_000, "a", "9", "e"], ["3", '"Ana" Lee', "1", "9", "a@x"], ["4", "a, b", None, None, "e"]]


def test_persisted_input_is_not_overwritten(spark, scratch):
    path = os.path.join(scratch, "in")
    spark.range(5).write.parquet(path)
    job = Job(sources=(Source(path=f"{scratch}/other", output_df="other"),),
              processors=(CodeStep(fn=lambda spark: spark.read.parquet(path), output_df="read", persist=True),
                          CodeStep(inputs=("read",), fn=lambda d: d.where("id > 2"), output_df="out")),
              sinks=(Sink(frame="out", target=path),))
    spark.range(1).write.parquet(f"{scratch}/other")
    with pytest.raises(JobError):
        run(spark, job)
    assert spark.read.parquet(path).count() == 5


def test_default_store_paths():
    target = on_default_store("/data/x", "hdfs://nn:8020/")
    assert target == "hdfs://nn:8020/data/x" and overlaps(target, "hdfs://nn:8020/data/x/part-0")
    assert on_default_store("/data/x", "file:///") == "/data/x" and on_default_store("s3a://b/x", "hdfs://nn") == "s3a://b/x"


def test_scans_half_an_hour_apart_are_two_sessions(spark, scratch):
    t0 = dt.datetime(2024, 5, 6, 8)
    minutes = [0, 29, 59, 60]
    rows = [(i, 7, "1", "g", "in", t0 + dt.timedelta(minutes=m), t0 + dt.timedelta(minutes=m)) for i, m in enumerate(minutes)]
    spark.createDataFrame(rows, SCANS).write.parquet(f"{scratch}/in")
    run_to_end(start_badge_sessions(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck", files_per_batch=100))
    got = sorted((r.session_start, r.session_end, r.scans) for r in spark.read.parquet(f"{scratch}/out").collect())
    assert got == [(t0, t0 + dt.timedelta(minutes=59), 2), (t0 + dt.timedelta(minutes=59), t0 + dt.timedelta(minutes=90), 2)]


def test_sessions_are_not_restated_and_meet_across_batches(spark, scratch):
    t0 = dt.datetime(2024, 5, 6, 8)
    for i, minutes in enumerate(([0, 20], [200], [40, 95], [60, 125])):
        rows = [(100 * i + m, 7, "1", "g", "in", t0 + dt.timedelta(minutes=m), t0 + dt.timedelta(minutes=m)) for m in minutes]
        spark.createDataFrame(rows, SCANS).coalesce(1).write.parquet(f"{scratch}/in/f{i}")
    run_to_end(start_badge_sessions(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck", files_per_batch=1))
    assert spark.read.parquet(f"{scratch}/out").agg({"scans": "sum"}).first()[0] == 7
    got = sorted(((r.session_start - t0).seconds // 60, (r.session_end - t0).seconds // 60, r.scans)
                 for r in read_badge_sessions(spark, f"{scratch}/out").collect())
    assert got == [(0, 90, 4), (95, 125, 1), (125, 155, 1), (200, 230, 1)]


def test_gate_counts_lose_nothing_when_newer_files_come_first(spark, scratch):
    t0 = dt.datetime(2024, 5, 6, 8)
    for i, hours in enumerate((0, 30, 60, 1, 31, 2)):
        at = t0 + dt.timedelta(hours=hours)
        spark.createDataFrame([(i, i, "1", "g", "in", at, at)], SCANS).coalesce(1).write.parquet(f"{scratch}/in/f{i}")
    run_to_end(start_gate_counts(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck", files_per_batch=1))
    assert sorted((r.scans, r.students) for r in read_gate_counts(spark, f"{scratch}/out").collect()) == [(1, 1)] * 6


def test_equal_grade_time_keeps_the_existing_row(spark, scratch):
    for batch, (graded, score) in enumerate([(2, "old"), (2, "new"), (1, "older")]):
        write_batch(spark.createDataFrame([(1, graded, score)], "id long, graded long, score string"), scratch, batch)
    assert read_latest(spark, scratch, ["id"], ["graded"]).first().score == "old"
