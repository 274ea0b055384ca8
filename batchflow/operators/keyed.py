"""Keep one row per key.

``latest_per_key`` is an aggregation (``max`` of a struct led by the ordering
columns), not a window: Spark combines map-side before the shuffle, so a hot
key that holds a third of all rows still sends at most one row per map task,
and no sort of the whole table is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], earliest: bool = False) -> DataFrame:
    """One row per ``keys``: the row with the greatest (or least) ``order`` values.

    Ties on ``order`` fall to the greatest (least) remaining columns, so the
    choice is deterministic; exact repeated rows count once.
    """
    keys = list(keys)
    order = list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest])
    agg = F.min(packed) if earliest else F.max(packed)
    return df.groupBy(*keys).agg(agg.alias("_row")).select(
        *[F.col(c) for c in keys], *[F.col(f"_row.{c}").alias(c) for c in df.columns if c not in keys]
    ).select(*df.columns)
