"""Gate traffic forecast: how many badge scans to expect per gate and day.

School traffic repeats weekly and its level drifts slowly, so the forecast for
a Tuesday is the mean of past Tuesdays, recent weeks counting more.  How fast
weeks lose weight is chosen by forecasting the last known days from those
before them.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchflow.operators import cut_lineage
from batchflow.plans.common import code_query

HORIZON = 28
# Weeks after which a week's weight has halved; the forecast picks among them.
HALF_LIVES = (1.0, 2.0, 4.0, 8.0, 16.0, 32.0, 64.0)

# Actual traffic of the forecast days, for checks; predictions have no statement.
GATE_TRAFFIC_ACTUAL_SQL = """
WITH ends AS (SELECT max(scanned_at)::DATE AS last_day FROM attendance),
days AS (SELECT last_day - k::INTEGER AS day FROM ends, range(28) r(k)),
gates AS (SELECT DISTINCT gate FROM attendance, ends WHERE scanned_at::DATE <= last_day - 28)
SELECT g.gate, d.day, count(DISTINCT a.scan_id) AS actual
FROM gates g CROSS JOIN days d LEFT JOIN attendance a ON a.gate = g.gate AND a.scanned_at::DATE = d.day
GROUP BY g.gate, d.day
"""


def daily_traffic(attendance: DataFrame) -> DataFrame:
    """Distinct scans by gate and day: gate, day and actual.  Days without scans have no row."""
    return attendance.groupBy("gate", F.to_date("scanned_at").alias("day")).agg(F.count_distinct("scan_id").alias("actual"))


def weekday_means(traffic: DataFrame, start: datetime.date, half_lives: tuple[float, ...] = HALF_LIVES) -> DataFrame:
    """Mean traffic by gate, weekday and half-life, from the days before ``start``: gate, weekday, half_life, predicted.

    Weeks are counted back from ``start``, so each holds every weekday once.
    Days without scans count as zero from the gate's first week on.
    """
    week = F.floor((F.datediff(F.lit(start), "day") - 1) / 7)
    known = traffic.where(F.col("day") < F.lit(start)).select("gate", F.weekday("day").alias("weekday"), week.alias("week"), "actual")
    fade = F.pow(F.lit(0.5), 1 / F.col("half_life"))
    weighted = known.withColumn("half_life", F.explode(F.array(*map(F.lit, half_lives))))
    sums = weighted.groupBy("gate", "half_life", "weekday").agg(F.sum(F.col("actual") * F.pow(fade, "week")).alias("total"))
    ages = known.groupBy("gate").agg((F.max("week") + 1).alias("weeks"))
    return sums.join(ages, "gate").select("gate", "weekday", "half_life",
                                          (F.col("total") * (1 - fade) / (1 - F.pow(fade, "weeks"))).alias("predicted"))


def forecast_days(traffic: DataFrame, start: datetime.date, half_lives: tuple[float, ...] = HALF_LIVES) -> DataFrame:
    """Forecasts for the ``HORIZON`` days from ``start`` on, beside the traffic they had: gate, day, half_life, actual, predicted.

    Every gate seen before ``start`` has a row per day and half-life; a weekday on which it never had scans is forecast at 0.
    """
    end = start + datetime.timedelta(days=HORIZON - 1)
    days = F.explode(F.sequence(F.lit(start), F.lit(end)))
    asked = traffic.where(F.col("day") < F.lit(start)).select("gate").distinct().select("gate", days.alias("day"))
    asked = asked.select("*", F.explode(F.array(*map(F.lit, half_lives))).alias("half_life"), F.weekday("day").alias("weekday"))
    return (asked.join(weekday_means(traffic, start, half_lives), ["gate", "weekday", "half_life"], "left").join(traffic, ["gate", "day"], "left")
            .select("gate", "day", "half_life", _or_zero("actual"), _or_zero("predicted")))


def _or_zero(name: str) -> Column:
    return F.coalesce(name, F.lit(0)).alias(name)


def best_half_life(traffic: DataFrame, start: datetime.date) -> float:
    """The half-life that forecast the ``HORIZON`` days before ``start`` best; the middle one if nothing is known before them."""
    tried = forecast_days(traffic.where(F.col("day") < F.lit(start)), start - datetime.timedelta(days=HORIZON))
    errors = tried.groupBy("half_life").agg(F.avg(F.pow(F.col("actual") - F.col("predicted"), 2)).alias("error"))
    best = errors.orderBy(F.round("error", 9), "half_life").first()
    return best["half_life"] if best else HALF_LIVES[len(HALF_LIVES) // 2]


def gate_traffic_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Forecast each gate's scans on the last 28 days of the table from the days before them.

    One row per gate and day with the scans there were (``actual``) and the
    forecast (``predicted``), so that staff planners can see how far to trust it.
    """
    def forecast(attendance):
        traffic = cut_lineage(spark, daily_traffic(attendance), "daily_traffic")
        last = traffic.agg(F.coalesce(F.max("day"), F.current_date())).first()[0]
        start = last - datetime.timedelta(days=HORIZON - 1)
        return forecast_days(traffic, start, (best_half_life(traffic, start),)).drop("half_life")

    return code_query(spark, base, ["attendance"], forecast, "gate_traffic_forecast")
