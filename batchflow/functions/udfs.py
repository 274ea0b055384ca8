"""User-defined functions registered by job steps and called from later SQL.

Each is vectorized (pandas over Arrow batches) and small: the heavy lifting
(grouping, counting) stays in Spark, the Python side only finishes it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.functions import udtf
from pyspark.sql.types import DoubleType, StringType

# Letter grade bands: lower bound of percent for each letter, best first.
GRADE_BANDS = (("A", 90.0), ("B", 80.0), ("C", 70.0), ("D", 60.0))


@F.pandas_udf(StringType())
def letter_grade(pct: pd.Series) -> pd.Series:
    """Letter grade of a percent: A >= 90, B >= 80, C >= 70, D >= 60, else F; null stays null."""
    values = pct.to_numpy(dtype="float64", na_value=np.nan)
    conditions = [values >= low for _, low in GRADE_BANDS]
    out = np.select(conditions, [g for g, _ in GRADE_BANDS], default="F").astype(object)
    out[np.isnan(values)] = None
    return pd.Series(out, index=pct.index)


@F.pandas_udf(DoubleType())
def weighted_median(value: pd.Series, weight: pd.Series) -> float:
    """Exact median of a multiset given as (value, count) pairs.

    The middle value in sorted order, or the mean of the two middle values
    when the total count is even.  Fed a histogram built by Spark, the group
    holds one row per distinct value, never one row per input row.
    """
    d = pd.DataFrame({"v": value, "w": weight}).dropna()
    if d.empty:
        return None
    d = d.groupby("v", sort=True)["w"].sum().reset_index()
    cum = d["w"].cumsum().to_numpy()
    n = int(cum[-1])
    lo_pos, hi_pos = (n - 1) // 2, n // 2
    lo = d["v"].iloc[int(np.searchsorted(cum, lo_pos, side="right"))]
    hi = d["v"].iloc[int(np.searchsorted(cum, hi_pos, side="right"))]
    return float((lo + hi) / 2.0)


@udtf(returnType="pos int, word string", useArrow=True)
class SplitWords:
    """Split a text into its words (runs of white space separate them), lower-cased, numbered from 1."""

    def eval(self, text: str):
        if text is None:
            return
        for i, word in enumerate(text.split(), start=1):
            yield i, word.lower()
