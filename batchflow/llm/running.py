"""Running totals over groups of any size, without sorting a group in one task.

A window over a whole group puts that group into one task.  Here every group
is cut into buckets: each bucket's rows are summed in order by a window of
their own, and the buckets' totals, one small row each, give every bucket the
total of those before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, group: str, buckets: Sequence[str], order: Sequence[str], value: str,
                  out: str = "before") -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of ``group`` that come before each row.

    Rows are ordered by the bucket columns, then by ``order``.  ``value`` must
    be an integer column without nulls, so that sums do not depend on the
    order of addition.  Null groups and null buckets count as values.  ``df``
    is read twice: pass a stored frame.
    """
    keys = [group, *buckets]
    totals = df.groupBy(*keys).agg(F.sum(value).alias("_total"))
    earlier = Window.partitionBy(group).orderBy(*buckets).rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(*[F.col(k).alias(f"_{k}") for k in keys],
                           F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_start"))
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    own = df.withColumn("_within", F.coalesce(F.sum(value).over(within), F.lit(0)))
    same = F.lit(True)
    for k in keys:
        same = same & own[k].eqNullSafe(starts[f"_{k}"])
    return own.join(starts, same).withColumn(out, F.col("_start") + F.col("_within")).select(*df.columns, out)
