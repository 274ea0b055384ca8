"""As-of join: the version that was in force when something happened."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_join(facts: DataFrame, versions: DataFrame, key: str, at: str, since: str, bucket: str = "month") -> DataFrame:
    """``facts`` with the other columns of the version whose ``since`` is the latest not after ``at``.

    Both sides have ``key``.  Of versions with the same ``since``, the one with
    the greatest remaining columns counts, nulls lowest.  Every row of
    ``facts`` stays once; where there is no version yet, or ``key`` or ``at``
    is null, the added columns are null.

    Facts are never paired with versions.  Both lie in one order of time, and
    each fact takes the version before it.  Keys are cut at calendar ``bucket``
    units, each unit starting from the last version of earlier ones, so a key
    with very many rows is spread over as many tasks as it has units.
    """
    added = [since, *[c for c in versions.columns if c not in (key, since)]]
    version = F.struct(*added)
    unknown = F.lit(None).cast(versions.select(version.alias("v")).schema["v"].dataType)
    placed = F.col(key).isNotNull() & F.col(at).isNotNull()
    row = F.struct(*facts.columns)
    events = facts.where(placed).select(F.col(key).alias("_key"), F.date_trunc(bucket, at).alias("_bucket"), F.col(at).alias("_time"),
                                        F.lit(1).alias("_is_fact"), unknown.alias("_version"), row.alias("_row"))
    nothing = F.lit(None).cast(events.schema["_row"].dataType)
    events = events.union(versions.where(F.col(key).isNotNull() & F.col(since).isNotNull()).select(
        key, F.date_trunc(bucket, since), since, F.lit(0), version, nothing))

    so_far = Window.partitionBy("_key", "_bucket").orderBy("_time", "_is_fact", "_version").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("_key").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = events.groupBy("_key", "_bucket").agg(F.max("_version").alias("_newest"))
    starts = starts.select("_key", "_bucket", F.last("_newest", ignorenulls=True).over(earlier).alias("_start"))
    found = events.withColumn("_found", F.last("_version", ignorenulls=True).over(so_far)).where("_is_fact = 1").drop("_version")
    found = found.join(starts, ["_key", "_bucket"]).select("_row", F.coalesce("_found", "_start").alias("_version"))
    found = found.union(facts.where(~placed).select(row, unknown))
    return found.select("_row.*", *[F.col("_version")[c].alias(c) for c in added])
