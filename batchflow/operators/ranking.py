"""Ranks within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def split_ranks(df: DataFrame, group: str, value: str, tie: str, section: Column, tiles: int = 4) -> DataFrame:
    """``df`` with rnk, drank, row_num and quartile: its place within ``group`` by descending ``value``.

    rnk leaves gaps after equal values, drank doesn't, row_num breaks ties by
    ``tie``, and quartile splits row_num order into ``tiles`` parts, the larger ones
    first.  ``section`` is a number that never falls while ``value`` grows,
    such as its integer part.  Each section of a group is sorted by itself and
    starts after the rows of the sections above, so a group with very many rows
    is ranked by several tasks.
    """
    placed = df.withColumn("_section", section)
    own = Window.partitionBy(group, "_section")
    by_value, by_row = own.orderBy(F.desc(value)), own.orderBy(F.desc(value), F.asc(tie))
    above = Window.partitionBy(group).orderBy(F.desc("_section")).rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy(group, "_section").agg(F.count("*").alias("_rows"), F.countDistinct(value).alias("_values"))
    starts = sizes.select(group, "_section", F.sum("_rows").over(Window.partitionBy(group)).alias("_total"),
                          *[F.coalesce(F.sum(c).over(above), F.lit(0)).alias(f"{c}_above") for c in ("_rows", "_values")])
    ranked = placed.select("*", F.rank().over(by_value).alias("_rank"), F.dense_rank().over(by_value).alias("_dense"), F.row_number().over(by_row).alias("_row"))
    row = F.col("_rows_above") + F.col("_row")
    small, larger = F.floor(F.col("_total") / tiles), F.col("_total") % tiles
    rest = row - 1 - larger * (small + 1)
    tile = F.when(rest < 0, F.floor((row - 1) / (small + 1))).otherwise(larger + F.floor(rest / F.greatest(small, F.lit(1)))) + 1
    places = {"rnk": F.col("_rows_above") + F.col("_rank"), "drank": F.col("_values_above") + F.col("_dense"), "row_num": row, "quartile": tile}
    return ranked.join(starts, [group, "_section"]).select(*df.columns, *[c.cast("int").alias(name) for name, c in places.items()])
