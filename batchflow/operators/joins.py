"""Join helpers: a broadcast behind a size check, and an interval join without a nested loop."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Most rows, and most bytes of values, that this library will copy to every executor unasked.
BROADCAST_MAX_ROWS, BROADCAST_MAX_BYTES = 1_000_000, 32 << 20


def _value_bytes(field: T.StructField) -> Column:
    """About how many bytes a column's value takes."""
    if isinstance(field.dataType, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(F.col(f"`{field.name}`")), F.lit(0)) + 8
    if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
        return F.coalesce(F.octet_length(F.to_json(F.struct(F.col(f"`{field.name}`")))), F.lit(0)) + 8
    return F.lit(8)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only if it has at most ``max_rows`` rows and their values take at most ``max_bytes``.

    The check is bounded (it stops reading after ``max_rows + 1``
    rows).  A larger side is returned unchanged, so the join falls back to a
    shuffle join that adaptive execution may still convert at run time.
    Use it on sides that are cheap to read, such as a dimension table: the
    count runs the side's plan once more.  For a small side computed from a
    large input, leave the choice to adaptive execution, which measures the
    shuffled result instead of computing it twice.
    """
    size = sum((_value_bytes(f) for f in df.schema.fields), F.lit(0))
    seen = df.limit(max_rows + 1).agg(F.count("*").alias("rows"), F.coalesce(F.sum(size), F.lit(0)).alias("bytes")).first()
    return F.broadcast(df) if seen["rows"] <= max_rows and seen["bytes"] <= max_bytes else df


def interval_join(points: DataFrame, intervals: DataFrame, at: str, start: str, end: str,
                  bucket: str = "month", how: str = "inner") -> DataFrame:
    """Join each point to the intervals with ``start <= at < end``.

    Each interval is exploded into the calendar ``bucket`` units it touches,
    and points join on their own bucket: an equi-join (hash or broadcast)
    followed by the exact range test, instead of a nested-loop join that
    compares every point with every interval.
    """
    unit = {"day": "1 day", "month": "1 month", "year": "1 year"}[bucket]
    iv = intervals.withColumn(
        "_bucket",
        F.explode(F.sequence(F.date_trunc(bucket, F.col(start)), F.date_trunc(bucket, F.col(end)),
                             F.expr(f"interval {unit}"))),
    )
    iv = broadcast_if_small(iv)
    pts = points.withColumn("_bucket", F.date_trunc(bucket, F.col(at)))
    cond = (pts["_bucket"] == iv["_bucket"]) & (pts[at] >= iv[start]) & (pts[at] < iv[end])
    return pts.join(iv, cond, how).drop(pts["_bucket"]).drop(iv["_bucket"])
