"""Additive effects of two crossed groupings, such as students and the graders who mark them.

Each value is explained as ``mean + left effect + right effect``.  The effects
minimize the sum of squared errors plus the sum of all squared effects, which
has exactly one solution.  Given the right effects, the best left ones follow
directly, which leaves one linear equation per right group.  Those are solved
by conjugate gradients; a step is a few joins and aggregations over the cells,
one row per pair of groups that meet.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchflow.operators.lineage import cut_lineage


def effect_cells(df: DataFrame, left: str, right: str, value: str) -> DataFrame:
    """Number ``n`` and sum ``total`` of the values of each pair of groups."""
    return df.groupBy(left, right).agg(F.count("*").alias("n"), F.sum(value).alias("total"))


def overall_mean(cells: DataFrame) -> float:
    """Mean of all values behind the cells; 0 if there are none."""
    return cells.agg(F.sum("total") / F.sum("n")).first()[0] or 0.0


def left_effects(cells: DataFrame, rights: DataFrame, left: str, right: str, off: Column) -> DataFrame:
    """Best ``effect`` of each left group, given the right groups' ``effect``; ``off`` is a cell's summed distance from the mean."""
    met = cells.join(rights.select(right, F.col("effect").alias("_given")), right)
    return met.groupBy(left).agg((F.sum(off - F.col("n") * F.col("_given")) / (F.sum("n") + 1)).alias("effect"))


def right_effects(spark: SparkSession, cells: DataFrame, left: str, right: str, error: float = 1e-6) -> DataFrame:
    """The ``effect`` of each right group.

    ``cells`` (see ``effect_cells``) is read in every step: pass a stored
    frame.  Each effect, and each left effect that follows, is within ``error``
    of its exact value: no eigenvalue of the equations is below 1, so the
    solution is no further off than the equations' remaining error, which
    ends the search.
    """
    mean = overall_mean(cells)

    def gap(rights: DataFrame, off: Column) -> DataFrame:
        """What remains of each right group's equation, apart from its own effect."""
        lefts = left_effects(cells, rights, left, right, off).withColumnRenamed("effect", "_left")
        return cells.join(lefts, left).groupBy(right).agg(F.sum(off - F.col("n") * F.col("_left")).alias("gap"))

    sizes = cells.groupBy(right).agg((F.sum("n") + 1).alias("size"))
    start = gap(sizes.withColumn("effect", F.lit(0.0)), F.col("total") - F.col("n") * mean)
    state = sizes.join(start, right).select(right, "size", F.lit(0.0).alias("effect"), F.col("gap").alias("rest"), (F.col("gap") / F.col("size")).alias("step"))
    state = cut_lineage(spark, state, "effects")

    def remaining() -> tuple[float, float]:
        sums = state.agg(F.sum(F.col("rest") ** 2), F.sum(F.col("rest") ** 2 / F.col("size"))).first()
        return math.sqrt(sums[0] or 0.0), sums[1] or 0.0

    rest, scaled = remaining()
    while rest > error:
        moved = gap(state.select(right, F.col("step").alias("effect")), F.lit(0.0))
        state = state.join(moved, right).withColumn("turn", F.col("size") * F.col("step") - F.col("gap")).drop("gap")
        state = cut_lineage(spark, state, "effects")
        length = scaled / state.agg(F.sum(F.col("step") * F.col("turn"))).first()[0]
        state = state.withColumn("effect", F.col("effect") + length * F.col("step")).withColumn("rest", F.col("rest") - length * F.col("turn")).drop("turn")
        before = scaled
        rest, scaled = remaining()
        state = state.withColumn("step", F.col("rest") / F.col("size") + scaled / before * F.col("step"))
    return state.select(right, "effect")
