"""Jobs that define functions in one step and call them by name from later SQL steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchflow.functions.udfs import SplitWords, letter_grade, weighted_median
from batchflow.plans.common import current_results, table_job, valid_results
from batchflow.spec import CodeStep, SqlStep


def register_letter_grade(scores: DataFrame, spark: SparkSession) -> DataFrame:
    """Register ``letter_grade`` for SQL and hand on the current results."""
    spark.udf.register("letter_grade", letter_grade)
    return current_results(scores, ["score_id", "pct"])


def letter_grade_function(spark: SparkSession, base: str) -> DataFrame:
    """Letter grade per result from a scalar function registered in one step and used in SQL."""
    return table_job(spark, base, ["scores"], [
        CodeStep(inputs=("scores",), fn=register_letter_grade, output_alias="graded_results"),
        SqlStep(text="SELECT score_id, pct, letter_grade(pct) AS grade FROM global_temp.graded_results",
                output_df="out"),
    ], name="letter_grade_function")["out"]


LETTER_GRADE_FUNCTION_SQL = """WITH r AS (SELECT * FROM scores
  QUALIFY row_number() OVER (PARTITION BY score_id ORDER BY
    graded_at DESC, score DESC NULLS LAST, max_score DESC NULLS LAST) = 1),
p AS (SELECT score_id, CASE WHEN regexp_full_match(trim(score), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)')
               AND CAST(trim(score) AS DOUBLE) BETWEEN 0 AND max_score
             THEN 100.0 * CAST(trim(score) AS DOUBLE) / max_score END AS pct FROM r)
SELECT score_id, pct, CASE WHEN pct >= 90 THEN 'A' WHEN pct >= 80 THEN 'B' WHEN pct >= 70 THEN 'C'
                           WHEN pct >= 60 THEN 'D' WHEN pct IS NOT NULL THEN 'F' END AS grade FROM p"""


def register_weighted_median(scores: DataFrame, spark: SparkSession) -> DataFrame:
    """Register ``weighted_median`` for SQL and hand on the valid results with a class."""
    spark.udf.register("weighted_median", weighted_median)
    return valid_results(scores, ["class_key", "pct"]).where(F.col("class_key").isNotNull())


CLASS_MEDIAN_STEP_SQL = """WITH hist AS (
  SELECT class_key, pct, count(*) AS cnt FROM global_temp.class_results GROUP BY class_key, pct),
med AS (SELECT class_key, weighted_median(pct, cnt) AS median_pct FROM hist GROUP BY class_key),
sizes AS (SELECT class_key, sum(cnt) AS n FROM hist GROUP BY class_key)
SELECT sizes.class_key, sizes.n, med.median_pct FROM sizes JOIN med ON med.class_key = sizes.class_key"""


def class_median_function(spark: SparkSession, base: str) -> DataFrame:
    """Exact median percent per class from a group function registered for SQL.

    Spark first counts each (class, percent) pair with map-side combining; the
    function then sees one row per distinct percent of a class, so a very
    large class never travels whole to one Python worker.
    """
    return table_job(spark, base, ["scores"], [
        CodeStep(inputs=("scores",), fn=register_weighted_median, output_alias="class_results"),
        SqlStep(text=CLASS_MEDIAN_STEP_SQL, output_df="out"),
    ], name="class_median_function")["out"]


CLASS_MEDIAN_FUNCTION_SQL = """WITH r AS (SELECT * FROM scores
  QUALIFY row_number() OVER (PARTITION BY score_id ORDER BY
    graded_at DESC, class DESC NULLS LAST, score DESC NULLS LAST, max_score DESC NULLS LAST) = 1),
p AS (SELECT CASE WHEN trim(class) IS NULL OR trim(class) = '' THEN NULL
                  WHEN ltrim(trim(class), '0') = '' THEN '0' ELSE ltrim(trim(class), '0') END AS class_key,
             CASE WHEN regexp_full_match(trim(score), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)')
               AND CAST(trim(score) AS DOUBLE) BETWEEN 0 AND max_score
             THEN 100.0 * CAST(trim(score) AS DOUBLE) / max_score END AS pct FROM r)
SELECT class_key, count(*) AS n, median(pct) AS median_pct FROM p
WHERE pct IS NOT NULL AND class_key IS NOT NULL GROUP BY class_key"""


def register_split_words(scores: DataFrame, spark: SparkSession) -> DataFrame:
    """Register the ``split_words`` table function and hand on results that carry a comment."""
    spark.udtf.register("split_words", SplitWords)
    return current_results(scores, ["score_id", "comment"]).where(F.col("comment").isNotNull())


def comment_words(spark: SparkSession, base: str) -> DataFrame:
    """One row per word of each grader comment, from a row-to-rows function called in SQL."""
    return table_job(spark, base, ["scores"], [
        CodeStep(inputs=("scores",), fn=register_split_words, output_alias="commented_results"),
        SqlStep(text="SELECT r.score_id, w.pos, w.word FROM global_temp.commented_results r, "
                     "LATERAL split_words(r.comment) w", output_df="out"),
    ], name="comment_words")["out"]


COMMENT_WORDS_SQL = r"""WITH r AS (SELECT * FROM scores QUALIFY row_number() OVER (
    PARTITION BY score_id ORDER BY graded_at DESC, comment DESC NULLS LAST) = 1),
w AS (SELECT score_id, string_split_regex(regexp_replace(comment, '^\s+|\s+$', '', 'g'), '\s+') AS ws
      FROM r WHERE comment IS NOT NULL)
SELECT score_id, CAST(unnest(range(1, len(ws) + 1)) AS INTEGER) AS pos, lower(unnest(ws)) AS word
FROM w WHERE ws <> ['']"""
