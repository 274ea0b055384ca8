"""Helpers for tables of embedding vectors."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(table: DataFrame) -> DataFrame:
    """vec_id, embedding (doubles) and dim of every vector that can be compared, one row per vec_id.

    Null, empty and zero vectors and those with a null or non-finite component
    are left out, as are rows without a vec_id.  Of several rows that share a
    vec_id the smallest vector counts.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = table.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    one = usable.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    return one.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), F.size("embedding").alias("dim"))


def matrix(column: pd.Series) -> np.ndarray:
    """Vectors of one length as the rows of a matrix of doubles."""
    return np.stack([np.asarray(v, dtype=np.float64) for v in column])
