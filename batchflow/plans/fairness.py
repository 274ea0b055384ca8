"""Results made comparable between students whom different people have marked."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchflow.operators import cut_lineage, effect_cells, left_effects, overall_mean, right_effects
from batchflow.paths import fresh_dir
from batchflow.plans.common import code_query, table_job, valid_results
from batchflow.plans.results import current_results_cte
from batchflow.spec import CodeStep, Sink

OUTER_SPACE = r"(?U)^\s+|\s+$"


def marks_by_grader(spark: SparkSession, scores: DataFrame) -> DataFrame:
    """Number and sum of the valid percents that each student got from each grader; ``grader`` as a key."""
    key = F.lower(F.regexp_replace("grader", OUTER_SPACE, ""))
    marks = valid_results(scores, ["student_id", "grader", "pct"]).select("student_id", key.alias("grader"), "pct")
    return cut_lineage(spark, effect_cells(marks.where("student_id is not null and grader <> ''"), "student_id", "grader", "pct"), "marks")


def fair_averages(marks: DataFrame, graders: DataFrame) -> DataFrame:
    """Per student the mean percent, plain and without the effect of who marked."""
    mean = overall_mean(marks)
    own = left_effects(marks, graders, "student_id", "grader", F.col("total") - F.col("n") * mean)
    plain = marks.groupBy("student_id").agg(F.sum("n").alias("n"), (F.sum("total") / F.sum("n")).alias("avg_pct"))
    return plain.join(own, "student_id").select("student_id", "n", "avg_pct", (mean + F.col("effect")).alias("fair_pct"))


def fair_student_averages(spark: SparkSession, base: str) -> DataFrame:
    """Every student's mean percent, corrected for how strictly their graders mark.

    A percent is the overall mean plus an effect of the student and one of the
    grader; small groups are drawn towards the mean.  The graders' effects are
    written as a table of their own (``grader``, ``effect``).
    """
    frames = table_job(spark, base, ["scores"], [
        CodeStep(inputs=("scores",), fn=lambda s, spark: marks_by_grader(spark, s), output_df="marks"),
        CodeStep(inputs=("marks",), fn=lambda m, spark: right_effects(spark, m, "student_id", "grader"), output_df="graders"),
        CodeStep(inputs=("marks", "graders"), fn=fair_averages, output_df="students"),
    ], [Sink(frame="graders", target=fresh_dir(spark, "grader_effects"))], name="fair_student_averages")
    return frames["students"]


# --- forms of one exam ---------------------------------------------------------------------------------

FULL_FORM = 100  # points of the form that others are put on the scale of


def equated_results(scores: DataFrame) -> DataFrame:
    """Valid results with ``equated_pct``: the percent that as large a share of students reach at most on the 100-point form.

    Forms are compared by how many results have each number of points.  Shares
    are compared as whole numbers, multiplied by both forms' sizes.
    """
    form = ["subject", "term", "max_score"]
    results = valid_results(scores, ["score_id", "student_id", *form, "points", "pct"])
    steps = results.groupBy(*form, "points").agg(F.count("*").alias("n"), F.max("pct").alias("pct"))
    steps = steps.select(*form, "points", "pct", F.sum("n").over(Window.partitionBy(*form).orderBy("points")).cast("decimal(19,0)").alias("upto"),
                         F.sum("n").over(Window.partitionBy(*form)).cast("decimal(19,0)").alias("size"))
    full, others = steps.where(F.col("max_score") == FULL_FORM), steps.where(F.col("max_score") != FULL_FORM)
    sizes = [f.select(*keys, F.col("size").alias("_other")).distinct() for f, keys in ((full, form[:2]), (others, form))]
    asked = others.join(sizes[0], form[:2]).select(*form, "points", (F.col("upto") * F.col("_other")).alias("_share"), F.lit(None).cast("double").alias("_pct"))
    scale = full.drop("max_score").join(sizes[1], form[:2]).select(*form, F.lit(None).cast("double"), F.col("upto") * F.col("_other"), "pct")
    onward = Window.partitionBy(*form).orderBy("_share", F.col("_pct").isNotNull()).rowsBetween(0, Window.unboundedFollowing)
    found = asked.union(scale).withColumn("_equated", F.first("_pct", ignorenulls=True).over(onward)).where("points is not null")
    placed = results.join(found.select(*form, "points", "_equated"), [*form, "points"], "left")
    equated = F.when(F.col("max_score") == FULL_FORM, F.col("pct")).otherwise(F.col("_equated"))
    return placed.select("score_id", "student_id", *form, "pct", equated.alias("equated_pct"))


def exam_form_equating(spark: SparkSession, base: str) -> DataFrame:
    """Put results of shorter exam forms on the scale of the 100-point form, so that an easier form is no advantage."""
    return code_query(spark, base, ["scores"], equated_results, "exam_form_equating")


EXAM_FORM_EQUATING_SQL = f"""WITH {current_results_cte("score_id", "student_id", "subject", "term", "max_score", "pct")},
steps AS (SELECT subject, term, max_score, points, max(pct) AS pct, sum(count(*)) OVER (PARTITION BY subject, term, max_score ORDER BY points) AS upto,
    sum(count(*)) OVER (PARTITION BY subject, term, max_score) AS size
  FROM valid_results GROUP BY subject, term, max_score, points),
equated AS (SELECT s.subject, s.term, s.max_score, s.points, min(f.pct) AS equated
  FROM steps s JOIN steps f ON s.subject = f.subject AND s.term = f.term AND f.max_score = 100 AND f.upto * s.size >= s.upto * f.size
  WHERE s.max_score <> 100 GROUP BY 1, 2, 3, 4)
SELECT score_id, student_id, subject, term, max_score, pct, CASE WHEN max_score = 100 THEN pct ELSE equated END AS equated_pct
FROM valid_results LEFT JOIN equated USING (subject, term, max_score, points)"""
