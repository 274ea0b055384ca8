"""Gaps and islands: runs of consecutive steps, found with one window per entity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def weekday_index(day) -> Column:
    """Number of school days (Monday to Friday) since a fixed Monday; weekends share Friday's."""
    d = F.col(day) if isinstance(day, str) else day
    days = F.datediff(d, F.lit("1970-01-05").cast("date"))  # 1970-01-05 was a Monday
    weeks = F.floor(days / 7)
    dow = F.least(days - weeks * 7, F.lit(4))
    return (weeks * 5 + dow).cast("long")


def consecutive_runs(df: DataFrame, entity: str, step: str, label: str | None = None) -> DataFrame:
    """Group distinct (entity, step) rows into maximal runs of consecutive integer steps.

    Returns entity, run_start, run_end and length, and with ``label`` (a
    column that grows with ``step``, such as the date a step stands for) also
    first_label and last_label.  ``step - row_number`` is constant within a
    run (the classic gaps-and-islands key), so one window sorted within each
    entity and one aggregation find every run.
    """
    cols = [entity, step] + ([label] if label else [])
    d = df.select(*cols).distinct()
    w = Window.partitionBy(entity).orderBy(step)
    keyed = d.withColumn("_island", F.col(step) - F.row_number().over(w))
    aggs = [F.min(step).alias("run_start"), F.max(step).alias("run_end"),
            (F.max(step) - F.min(step) + 1).alias("length")]
    if label:
        aggs += [F.min(label).alias("first_label"), F.max(label).alias("last_label")]
    return keyed.groupBy(entity, "_island").agg(*aggs).drop("_island")
