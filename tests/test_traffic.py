"""Gate traffic forecast: actual counts, accuracy on held-out days, and no look ahead."""

from __future__ import annotations

import datetime
import math
import os

import pytest
from pyspark.sql import functions as F

from batchflow.plans import traffic
from tests.conftest import assert_same_rows, duck


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_forecast_beats_the_same_day_four_weeks_earlier(spark, data_root, size):
    base = os.path.join(data_root, size)
    rows = traffic.gate_traffic_forecast(spark, base).collect()
    assert_same_rows([(r.gate, r.day, r.actual) for r in rows], duck(base, traffic.GATE_TRAFFIC_ACTUAL_SQL))
    counts = {(gate, day): n for gate, day, n in duck(base, "SELECT gate, scanned_at::DATE, count(DISTINCT scan_id) FROM attendance GROUP BY ALL")}
    earlier = [counts.get((r.gate, r.day - datetime.timedelta(days=28)), 0) for r in rows]
    error = math.sqrt(sum((r.actual - r.predicted) ** 2 for r in rows) / len(rows))
    naive = math.sqrt(sum((r.actual - n) ** 2 for r, n in zip(rows, earlier)) / len(rows))
    assert all(r.predicted >= 0 for r in rows)
    assert error <= 0.9 * naive


def scans(spark, rows):
    """Scans made up for the test: (gate, day, how many)."""
    made = [(i, gate, datetime.datetime.combine(day, datetime.time(8)), k) for i, (gate, day, n) in enumerate(rows) for k in range(n)]
    df = spark.createDataFrame(made, "i long, gate string, scanned_at timestamp, k long")
    return df.select((F.col("i") * 1000 + F.col("k")).alias("scan_id"), "gate", "scanned_at")


def test_weekly_means_and_gates_of_different_age(spark, scratch):
    first = datetime.date(2024, 1, 1)
    days = [first + datetime.timedelta(days=d) for d in range(70)]
    old = [("old", d, 5 + d.weekday()) for d in days if d.weekday() < 5]
    new = [("new", d, 3) for d in days[28:42] if d.weekday() == 2]
    late = [("late", days[-1], 1)]  # opens within the forecast days, so nothing is known of it
    table = scans(spark, old + new + late)
    table.union(table).write.parquet(f"{scratch}/attendance.parquet")
    rows = traffic.gate_traffic_forecast(spark, scratch).collect()
    got = {(r.gate, r.day): (r.actual, r.predicted) for r in rows}
    assert len(rows) == len(got) == 2 * 28
    for day in days[-28:]:
        expected = 5 + day.weekday() if day.weekday() < 5 else 0
        assert got["old", day] == (expected, pytest.approx(expected))
        assert got["new", day] == (0, pytest.approx(3 if day.weekday() == 2 else 0))


def test_forecast_days_do_not_enter_the_forecast(spark, small, scratch):
    table = spark.read.parquet(f"{small}/attendance.parquet").select("scan_id", "gate", "scanned_at")
    last = table.agg(F.max(F.to_date("scanned_at"))).first()[0]
    before = table.where(F.to_date("scanned_at") <= F.date_sub(F.lit(last), 28))
    before.union(table.orderBy(F.desc("scanned_at")).limit(1)).write.parquet(f"{scratch}/attendance.parquet")
    full, cut = ({(r.gate, r.day): r.predicted for r in traffic.gate_traffic_forecast(spark, base).collect()} for base in (small, scratch))
    assert full.keys() == cut.keys() and all(full[k] == pytest.approx(cut[k]) for k in full)


def test_short_and_empty_tables(spark, scratch):
    day = datetime.date(2024, 1, 1)
    for name, rows in {"empty": [], "one": [("a", day, 2)], "month": [("a", day, 2), ("a", day + datetime.timedelta(days=30), 2)]}.items():
        scans(spark, rows).write.parquet(f"{scratch}/{name}/attendance.parquet")
        assert traffic.gate_traffic_forecast(spark, f"{scratch}/{name}").count() == (28 if name == "month" else 0)
