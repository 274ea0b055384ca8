"""Exam result jobs: cleaning, reports, rankings and per-student summaries.

All of them start from the current results (latest regrade of each result,
raw score typed as points and percent, see :func:`current_results`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchflow.operators import broadcast_if_small, split_ranks
from batchflow.paths import fresh_dir
from batchflow.plans.common import (
    CURRENT_STUDENTS_CTE,
    RESULT_COLUMNS,
    result_raw_columns,
    code_query,
    current_results,
    current_students,
    table_job,
    valid_results,
)
from batchflow.plans.io import read_back
from batchflow.spec import CodeStep, Sink, SqlStep


def current_results_cte(*columns: str) -> str:
    """DuckDB statement of the current results (and valid results) for checks of jobs using ``columns``.

    Ties on the latest graded_at fall to the same raw columns, in the same
    order, as :func:`current_results` reading only what ``columns`` need.
    """
    ties = "".join(f", {c} DESC NULLS LAST" for c in result_raw_columns(columns))
    return r"""current_results AS (
  SELECT score_id, student_id,
    CASE WHEN trim(class) IS NULL OR trim(class) = '' THEN NULL
         WHEN ltrim(trim(class), '0') = '' THEN '0' ELSE ltrim(trim(class), '0') END AS class_key,
    subject, term, taken_at, graded_at, points,
    coalesce(points BETWEEN 0 AND max_score, false) AS valid,
    CASE WHEN points BETWEEN 0 AND max_score THEN 100.0 * points / max_score END AS pct,
    max_score, grader, comment
  FROM (SELECT *, CASE WHEN regexp_full_match(trim(score), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
                       THEN CAST(trim(score) AS DOUBLE) END AS points
        FROM scores
        QUALIFY row_number() OVER (PARTITION BY score_id ORDER BY graded_at DESC""" + ties + """) = 1) s
), valid_results AS (SELECT * FROM current_results WHERE valid)"""



# --- cleaning -----------------------------------------------------------------

def score_results_clean(spark: SparkSession, base: str) -> DataFrame:
    """Clean exam results, written partitioned by term (overwriting) and read back.

    One row per result: re-sent copies dropped, the latest regrade kept, the
    raw score typed as points, validity and percent.
    """
    target = fresh_dir(spark, "score_results_clean")
    table_job(spark, base, ["scores"],
              [CodeStep(inputs=("scores",), fn=lambda s: current_results(s, RESULT_COLUMNS),
                        output_df="clean")],
              [Sink(frame="clean", target=target, format="parquet", partition_by=("term",))],
              name="score_results_clean")
    return read_back(spark, target).select(*RESULT_COLUMNS)


SCORE_RESULTS_CLEAN_SQL = f"""WITH {current_results_cte(*RESULT_COLUMNS)}
SELECT score_id, student_id, class_key, subject, term, taken_at, graded_at, points, valid, pct
FROM current_results"""


def _class_term(scores: DataFrame, classes: DataFrame) -> DataFrame:
    r = current_results(scores, ["class_key", "term", "student_id", "valid", "pct"])
    per = r.where(F.col("class_key").isNotNull()).groupBy("class_key", "term").agg(
        F.count_distinct("student_id").alias("n_students"),
        F.count(F.lit(1)).alias("n_results"),
        F.count(F.when(F.col("valid"), 1)).alias("n_valid"),
        F.avg(F.when(F.col("valid"), F.col("pct"))).alias("avg_pct"),
    )
    register = broadcast_if_small(classes.select(F.col("class").alias("class_key"), "teacher"))
    return per.join(register, "class_key", "left")


def class_term_report(spark: SparkSession, base: str) -> DataFrame:
    """Per class and term: students tested, results, valid results, mean percent and teacher.

    Written partitioned by term and then class, replacing the whole target.
    """
    target = fresh_dir(spark, "class_term_report")
    table_job(spark, base, ["scores", "classes"],
              [CodeStep(inputs=("scores", "classes"), fn=_class_term, output_df="report")],
              [Sink(frame="report", target=target, partition_by=("term", "class_key"), one_file_per_partition=True)],
              name="class_term_report")
    return read_back(spark, target).select("class_key", "term", "n_students", "n_results", "n_valid",
                                           "avg_pct", "teacher")


CLASS_TERM_REPORT_SQL = f"""WITH {current_results_cte("class_key", "term", "student_id", "valid", "pct")}
SELECT r.class_key, r.term, count(DISTINCT student_id) AS n_students, count(*) AS n_results,
       count(*) FILTER (WHERE valid) AS n_valid, avg(pct) FILTER (WHERE valid) AS avg_pct,
       any_value(c.teacher) AS teacher
FROM current_results r LEFT JOIN classes c ON c.class = r.class_key
WHERE r.class_key IS NOT NULL
GROUP BY r.class_key, r.term"""


def rerun_replaces_target(spark: SparkSession, base: str) -> DataFrame:
    """Two runs into one partitioned target: the second, over one term, replaces everything.

    Overwrite mode is static here on purpose: a rerun leaves no partition of
    the first run behind.
    """
    target = fresh_dir(spark, "rerun_replaces_target")
    static = {"spark.sql.sources.partitionOverwriteMode": "static"}
    cols = ("score_id", "subject", "pct", "term")

    def all_terms(scores):
        return current_results(scores, cols)

    def one_term(scores):
        return current_results(scores, cols).where(F.col("term") == "2024-fall")

    for fn in (all_terms, one_term):
        table_job(spark, base, ["scores"], [CodeStep(inputs=("scores",), fn=fn, output_df="out")],
                  [Sink(frame="out", target=target, partition_by=("term",))], settings=static,
                  name="rerun_replaces_target")
    return read_back(spark, target).select(*cols)


RERUN_REPLACES_TARGET_SQL = f"""WITH {current_results_cte("score_id", "subject", "pct", "term")}
SELECT score_id, subject, pct, term FROM current_results WHERE term = '2024-fall'"""


# --- file formats and catalog ------------------------------------------------------

ROUNDTRIP_FORMATS = ("parquet", "orc", "json", "csv")

# Options that make each text format lossless for the results table.
_ROUNDTRIP_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"},
    "csv": {"header": "true", "quote": '"', "escape": '"', "nullValue": "\\N",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
            "multiLine": "true", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"},
}


def bag_equal(left: DataFrame, right: DataFrame) -> DataFrame:
    """One row (rows_right, same): whether two frames hold the same rows with multiplicity.

    Rows are tagged +1 and -1 and summed per distinct row in one aggregation;
    nulls group with nulls.  No join, no driver round trip.
    """
    cols = left.columns
    tagged = left.select(*cols, F.lit(1).alias("_side")).unionByName(right.select(*cols, F.lit(-1).alias("_side")))
    per_row = tagged.groupBy(*cols).agg(F.sum("_side").alias("_diff"),
                                        F.count(F.when(F.col("_side") == -1, 1)).alias("_right"))
    return per_row.agg(F.coalesce(F.sum("_right"), F.lit(0)).cast("long").alias("rows_read"),
                       (F.count(F.when(F.col("_diff") != 0, 1)) == 0).alias("same"))


def format_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Write the raw results in each file format, read each back with the table's schema, compare.

    One row per format: rows read back and whether they equal the input as a bag.
    """
    root = fresh_dir(spark, "format_roundtrip")
    sinks = [Sink(frame="scores", target=f"{root}/{fmt}", format=fmt, options=_ROUNDTRIP_OPTIONS[fmt])
             for fmt in ROUNDTRIP_FORMATS]
    frames = table_job(spark, base, ["scores"], [], sinks, name="format_roundtrip")
    scores = frames["scores"]
    checks = []
    for fmt in ROUNDTRIP_FORMATS:
        back = read_back(spark, f"{root}/{fmt}", fmt=fmt, schema=scores.schema, options=_ROUNDTRIP_OPTIONS[fmt])
        checks.append(bag_equal(scores, back).select(F.lit(fmt).alias("format"), "rows_read", "same"))
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


FORMAT_ROUNDTRIP_SQL = """SELECT f AS format, (SELECT count(*) FROM scores) AS rows_read, true AS same
FROM (VALUES ('parquet'), ('orc'), ('json'), ('csv')) v(f)"""


def partitioned_scan_pruned(spark: SparkSession, base: str) -> DataFrame:
    """Write clean results partitioned by term and subject; read back only some partitions.

    The predicate on partition columns prunes folders at planning time, so only
    the selected term/subject folders are listed and read.
    """
    target = fresh_dir(spark, "partitioned_scan_pruned")
    table_job(spark, base, ["scores"],
              [CodeStep(inputs=("scores",), output_df="clean",
                        fn=lambda s: current_results(s, ["score_id", "student_id", "pct", "term", "subject"]))],
              [Sink(frame="clean", target=target, partition_by=("term", "subject"))],
              name="partitioned_scan_pruned")
    back = read_back(spark, target)
    return back.where((F.col("term") == "2023-fall") & F.col("subject").isin("math", "science")).select(
        "score_id", "student_id", "pct", "term", "subject")


PARTITIONED_SCAN_PRUNED_SQL = f"""WITH {current_results_cte("score_id", "student_id", "pct", "term", "subject")}
SELECT score_id, student_id, pct, term, subject FROM current_results
WHERE term = '2023-fall' AND subject IN ('math', 'science')"""


CATALOG_TABLE = "valid_results_catalog"


def catalog_table_ctas(spark: SparkSession, base: str) -> DataFrame:
    """A SQL step creates a Parquet catalog table of valid results; a later step reads it by name.

    The table is dropped and created again on every run, at a fresh location,
    so a rerun replaces it.
    """
    location = fresh_dir(spark, "catalog_table_ctas")
    frames = table_job(spark, base, ["scores"], [
        CodeStep(inputs=("scores",), fn=lambda s: valid_results(
            s, ["score_id", "student_id", "subject", "term", "pct"]), output_alias="valid_current_results"),
        SqlStep(text=f"DROP TABLE IF EXISTS {CATALOG_TABLE}"),
        SqlStep(text=f"CREATE TABLE {CATALOG_TABLE} USING parquet LOCATION '{location}' AS "
                     "SELECT * FROM global_temp.valid_current_results"),
        SqlStep(text=f"SELECT score_id, student_id, subject, term, pct FROM {CATALOG_TABLE}", output_df="out"),
    ], name="catalog_table_ctas")
    return frames["out"]


CATALOG_TABLE_CTAS_SQL = f"""WITH {current_results_cte("score_id", "student_id", "subject", "term", "pct")}
SELECT score_id, student_id, subject, term, pct FROM valid_results"""


# --- joins ---------------------------------------------------------------------------

def _above_average(scores):
    v = valid_results(scores, ["student_id", "class_key", "pct"]).where(
        F.col("student_id").isNotNull() & F.col("class_key").isNotNull())
    per_student = v.groupBy("class_key", "student_id").agg(F.avg("pct").alias("student_avg"))
    # Class totals are one row per class.  Adaptive execution sees how small that
    # shuffle output is and broadcasts it at run time, so the student rows are
    # not moved again; counting it up front would compute the results twice.
    per_class = v.groupBy("class_key").agg(F.avg("pct").alias("class_avg"))
    return per_student.join(per_class, "class_key").where(F.col("student_avg") > F.col("class_avg")).select(
        "class_key", "student_id", "student_avg", "class_avg")


def above_class_average(spark: SparkSession, base: str) -> DataFrame:
    """Students whose mean percent in a class beats that class's mean percent."""
    return code_query(spark, base, ["scores"], _above_average, "above_class_average")


ABOVE_CLASS_AVERAGE_SQL = f"""WITH {current_results_cte("student_id", "class_key", "pct")},
v AS (SELECT * FROM valid_results WHERE student_id IS NOT NULL AND class_key IS NOT NULL),
s AS (SELECT class_key, student_id, avg(pct) AS student_avg FROM v GROUP BY 1, 2)
SELECT s.class_key, s.student_id, s.student_avg,
       (SELECT avg(pct) FROM v WHERE v.class_key = s.class_key) AS class_avg
FROM s WHERE s.student_avg > (SELECT avg(pct) FROM v WHERE v.class_key = s.class_key)"""


def _result_detail(scores, students, classes):
    r = current_results(scores, ["score_id", "student_id", "class_key", "subject", "term", "pct"])
    s = current_students(students).select("student_id", "name")
    c = broadcast_if_small(classes.select(F.col("class").alias("class_key"), "teacher"))
    return r.join(s, "student_id").join(c, "class_key").select(
        "score_id", "student_id", "name", "class_key", "teacher", "subject", "term", "pct")


def result_detail_join(spark: SparkSession, base: str) -> DataFrame:
    """Results with their current student and registered class; unmatched results are left out."""
    return code_query(spark, base, ["scores", "students", "classes"], _result_detail, "result_detail_join")


RESULT_DETAIL_JOIN_SQL = f"""WITH {current_results_cte("score_id", "student_id", "class_key", "subject", "term", "pct")}, {CURRENT_STUDENTS_CTE}
SELECT r.score_id, r.student_id, s.name, r.class_key, c.teacher, r.subject, r.term, r.pct
FROM current_results r JOIN current_students s ON s.student_id = r.student_id
JOIN classes c ON c.class = r.class_key"""


def _with_class(scores, classes):
    c = broadcast_if_small(classes.select(F.col("class").alias("class_key"), "teacher", "room"))
    return current_results(scores, ["score_id", "class_key", "pct"]).join(c, "class_key", "left").select("score_id", "class_key", "teacher", "room", "pct")


def results_with_class_small_side(spark: SparkSession, base: str) -> DataFrame:
    """Every clean result with its class's teacher and room.

    The class register is checked to be small and broadcast, so the large
    results table is never shuffled for this join.
    """
    return code_query(spark, base, ["scores", "classes"], _with_class, "results_with_class_small_side")


RESULTS_WITH_CLASS_SMALL_SIDE_SQL = f"""WITH {current_results_cte("score_id", "class_key", "pct")}
SELECT r.score_id, r.class_key, c.teacher, c.room, r.pct
FROM current_results r LEFT JOIN classes c ON c.class = r.class_key"""


# --- aggregations ----------------------------------------------------------------------

def _class_subject_stats(scores):
    v = valid_results(scores, ["class_key", "subject", "pct"]).where(F.col("class_key").isNotNull())
    return v.groupBy("class_key", "subject").agg(
        F.count(F.lit(1)).alias("n"), F.sum("pct").alias("sum_pct"), F.avg("pct").alias("avg_pct"),
        F.min("pct").alias("min_pct"), F.max("pct").alias("max_pct"),
    ).where(F.col("n") >= 5)


def class_subject_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per class and subject: count, sum, mean, min and max percent, for groups of five or more."""
    return code_query(spark, base, ["scores"], _class_subject_stats, "class_subject_stats")


CLASS_SUBJECT_STATS_SQL = f"""WITH {current_results_cte("class_key", "subject", "pct")}
SELECT class_key, subject, count(*) AS n, sum(pct) AS sum_pct, avg(pct) AS avg_pct,
       min(pct) AS min_pct, max(pct) AS max_pct
FROM valid_results WHERE class_key IS NOT NULL
GROUP BY class_key, subject HAVING count(*) >= 5"""


def _rollup(scores):
    return valid_results(scores, ["term", "subject", "pct"]).rollup("term", "subject").agg(
        F.grouping_id().cast("int").alias("level"), F.count(F.lit(1)).alias("n"), F.avg("pct").alias("avg_pct")
    ).select("term", "subject", "level", "n", "avg_pct")


def score_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Mean percent and counts per (term, subject), per term, and overall (level 0, 1 and 3)."""
    return code_query(spark, base, ["scores"], _rollup, "score_rollup")


SCORE_ROLLUP_SQL = f"""WITH {current_results_cte("term", "subject", "pct")}
SELECT term, subject, CAST(grouping(term, subject) AS INTEGER) AS level, count(*) AS n, avg(pct) AS avg_pct
FROM valid_results GROUP BY ROLLUP (term, subject)"""


def _term_pivot(scores, terms):
    # The pivot values come from the terms table (a handful of rows), so the
    # output columns are known before any result is read.
    names = [r["term"] for r in terms.orderBy("starts_at").select("term").collect()]
    v = valid_results(scores, ["student_id", "term", "pct"]).where(F.col("student_id").isNotNull())
    wide = v.groupBy("student_id").pivot("term", names).agg(F.avg("pct"))
    return wide.select("student_id", *[F.col(f"`{n}`").alias("t_" + n.replace("-", "_")) for n in names])


def student_term_pivot(spark: SparkSession, base: str) -> DataFrame:
    """One row per student, one mean-percent column per term of the terms table."""
    return code_query(spark, base, ["scores", "terms"], _term_pivot, "student_term_pivot")


STUDENT_TERM_PIVOT_SQL = f"""WITH {current_results_cte("student_id", "term", "pct")}
SELECT student_id,
  avg(pct) FILTER (WHERE term = '2021-fall') AS t_2021_fall,
  avg(pct) FILTER (WHERE term = '2022-spring') AS t_2022_spring,
  avg(pct) FILTER (WHERE term = '2022-fall') AS t_2022_fall,
  avg(pct) FILTER (WHERE term = '2023-spring') AS t_2023_spring,
  avg(pct) FILTER (WHERE term = '2023-fall') AS t_2023_fall,
  avg(pct) FILTER (WHERE term = '2024-spring') AS t_2024_spring,
  avg(pct) FILTER (WHERE term = '2024-fall') AS t_2024_fall,
  avg(pct) FILTER (WHERE term = '2025-spring') AS t_2025_spring
FROM valid_results WHERE student_id IS NOT NULL GROUP BY student_id"""


def _subject_statistics(scores):
    return valid_results(scores, ["subject", "term", "pct"]).groupBy("subject").agg(
        F.count(F.lit(1)).alias("n"),
        F.stddev_samp("pct").alias("stddev"),
        F.percentile("pct", F.lit(0.5)).alias("median"),
        F.percentile("pct", F.lit(0.9)).alias("p90"),
        F.array_sort(F.collect_set("term")).alias("terms"),
    )


def subject_statistics(spark: SparkSession, base: str) -> DataFrame:
    """Per subject: count, sample deviation, exact median and 90th percentile, terms examined.

    The exact percentile keeps one counter per distinct percent value, not
    one entry per result, so its memory is bounded by the value range.
    """
    return code_query(spark, base, ["scores"], _subject_statistics, "subject_statistics")


SUBJECT_STATISTICS_SQL = f"""WITH {current_results_cte("subject", "term", "pct")}
SELECT subject, count(*) AS n, stddev_samp(pct) AS stddev,
       quantile_cont(pct, 0.5) AS median, quantile_cont(pct, 0.9) AS p90,
       list_sort(list(DISTINCT term)) AS terms
FROM valid_results GROUP BY subject"""


def _subject_quantiles(scores):
    q = F.percentile_approx("pct", [0.25, 0.5, 0.75], 10_000)
    return valid_results(scores, ["subject", "pct"]).groupBy("subject").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "subject", "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"))


def subject_quantiles_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate quartiles of percent per subject in one pass (rank error at most n/10,000)."""
    return code_query(spark, base, ["scores"], _subject_quantiles, "subject_quantiles_approx")


# --- windows ---------------------------------------------------------------------------------

def _class_rank(scores):
    v = valid_results(scores, ["class_key", "student_id", "pct"]).where(
        F.col("student_id").isNotNull() & F.col("class_key").isNotNull())
    # Averaged in decimal: equal averages are then exactly equal and share a rank.
    per = v.groupBy("class_key", "student_id").agg(
        F.avg(F.col("pct").cast("decimal(20,6)")).cast("double").alias("avg_pct"))
    return split_ranks(per, "class_key", "avg_pct", "student_id", F.floor("avg_pct"))


def class_student_rank(spark: SparkSession, base: str) -> DataFrame:
    """Rank students within their class by mean percent: rank, dense rank, row number, quartile."""
    return code_query(spark, base, ["scores"], _class_rank, "class_student_rank")


CLASS_STUDENT_RANK_SQL = f"""WITH {current_results_cte("class_key", "student_id", "pct")},
p AS (SELECT class_key, student_id, CAST(avg(CAST(pct AS DECIMAL(20, 6))) AS DOUBLE) AS avg_pct FROM valid_results
      WHERE student_id IS NOT NULL AND class_key IS NOT NULL GROUP BY 1, 2)
SELECT class_key, student_id, avg_pct,
  CAST(rank() OVER (PARTITION BY class_key ORDER BY avg_pct DESC) AS INTEGER) AS rnk,
  CAST(dense_rank() OVER (PARTITION BY class_key ORDER BY avg_pct DESC) AS INTEGER) AS drank,
  CAST(row_number() OVER (PARTITION BY class_key ORDER BY avg_pct DESC, student_id) AS INTEGER) AS row_num,
  CAST(ntile(4) OVER (PARTITION BY class_key ORDER BY avg_pct DESC, student_id) AS INTEGER) AS quartile
FROM p"""


def _score_change(scores):
    v = valid_results(scores, ["score_id", "student_id", "subject", "taken_at", "pct"]).where(
        F.col("student_id").isNotNull())
    w = Window.partitionBy("student_id", "subject").orderBy("taken_at", "score_id")
    prev = F.lag("pct").over(w)
    return v.select("score_id", "student_id", "subject", "taken_at", "pct", prev.alias("prev_pct"),
                    (F.col("pct") - prev).alias("delta"), F.lead("taken_at").over(w).alias("next_taken_at"))


def score_change(spark: SparkSession, base: str) -> DataFrame:
    """Change in percent from the previous exam in the same subject, and the next exam's date."""
    return code_query(spark, base, ["scores"], _score_change, "score_change")


SCORE_CHANGE_SQL = f"""WITH {current_results_cte("score_id", "student_id", "subject", "taken_at", "pct")}
SELECT score_id, student_id, subject, taken_at, pct,
  lag(pct) OVER w AS prev_pct, pct - lag(pct) OVER w AS delta, lead(taken_at) OVER w AS next_taken_at
FROM valid_results WHERE student_id IS NOT NULL
WINDOW w AS (PARTITION BY student_id, subject ORDER BY taken_at, score_id)"""

_THIRTY_DAYS_MICROS = 30 * 86_400 * 1_000_000


def _moving_average(scores):
    v = valid_results(scores, ["score_id", "student_id", "taken_at", "pct"]).where(
        F.col("student_id").isNotNull()).withColumn(
        "_t", F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', taken_at)"))
    ordered = Window.partitionBy("student_id").orderBy("taken_at", "score_id")
    last3 = ordered.rowsBetween(-2, Window.currentRow)
    days30 = Window.partitionBy("student_id").orderBy("_t").rangeBetween(-_THIRTY_DAYS_MICROS, Window.currentRow)
    return v.select("score_id", "student_id", "taken_at", F.avg("pct").over(last3).alias("avg3"),
                    F.row_number().over(ordered).cast("int").alias("running_n"),
                    F.avg("pct").over(days30).alias("pct_30d"))


def moving_average(spark: SparkSession, base: str) -> DataFrame:
    """Per student: mean of the last three exams, running count, and a 30-day range mean."""
    return code_query(spark, base, ["scores"], _moving_average, "moving_average")


MOVING_AVERAGE_SQL = f"""WITH {current_results_cte("score_id", "student_id", "taken_at", "pct")}
SELECT score_id, student_id, taken_at,
  avg(pct) OVER (PARTITION BY student_id ORDER BY taken_at, score_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS avg3,
  CAST(row_number() OVER (PARTITION BY student_id ORDER BY taken_at, score_id) AS INTEGER) AS running_n,
  avg(pct) OVER (PARTITION BY student_id ORDER BY taken_at
                 RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND CURRENT ROW) AS pct_30d
FROM valid_results WHERE student_id IS NOT NULL"""


def _top_students(scores):
    v = valid_results(scores, ["student_id", "pct"]).where(F.col("student_id").isNotNull())
    per = v.groupBy("student_id").agg(F.count(F.lit(1)).alias("n"), F.avg("pct").alias("avg_pct")).where("n >= 5")
    # Top-k: each task keeps its best ten, then one merge; never a global sort.
    top = per.orderBy(F.desc("avg_pct"), F.asc("student_id")).limit(10)
    w = Window.orderBy(F.desc("avg_pct"), F.asc("student_id"))
    return top.select(F.row_number().over(w).cast("int").alias("pos"), "student_id", "n", "avg_pct")


def top_students(spark: SparkSession, base: str) -> DataFrame:
    """The ten best students by mean percent among those with five or more valid results."""
    return code_query(spark, base, ["scores"], _top_students, "top_students")


TOP_STUDENTS_SQL = f"""WITH {current_results_cte("student_id", "pct")},
p AS (SELECT student_id, count(*) AS n, avg(pct) AS avg_pct FROM valid_results
      WHERE student_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 5)
SELECT CAST(row_number() OVER (ORDER BY avg_pct DESC, student_id) AS INTEGER) AS pos, student_id, n, avg_pct
FROM p ORDER BY avg_pct DESC, student_id LIMIT 10"""


# --- subqueries ---------------------------------------------------------------------------

CLASS_TOP_SCORERS_STEP_SQL = """WITH per_student AS (
  SELECT class_key, student_id, CAST(avg(CAST(pct AS DECIMAL(20, 6))) AS DOUBLE) AS avg_pct
  FROM global_temp.class_results
  GROUP BY class_key, student_id)
SELECT p.class_key, p.student_id, p.avg_pct
FROM per_student p
WHERE p.avg_pct = (SELECT max(q.avg_pct) FROM per_student q WHERE q.class_key = p.class_key)
  AND EXISTS (SELECT 1 FROM attendance a WHERE a.student_id = p.student_id)"""


def class_top_scorers(spark: SparkSession, base: str) -> DataFrame:
    """Per class, the students with the class's best mean percent who were seen by a scanner.

    Written as SQL with a common table expression, a correlated scalar
    subquery (decorrelated by Spark into a per-class aggregate joined back)
    and an EXISTS test (a semi join).
    """
    return table_job(spark, base, ["scores", "attendance"], [
        CodeStep(inputs=("scores",), output_alias="class_results",
                 fn=lambda s: valid_results(s, ["class_key", "student_id", "pct"]).where(
                     F.col("student_id").isNotNull() & F.col("class_key").isNotNull())),
        SqlStep(text=CLASS_TOP_SCORERS_STEP_SQL, output_df="out"),
    ], name="class_top_scorers")["out"]


CLASS_TOP_SCORERS_SQL = f"""WITH {current_results_cte("class_key", "student_id", "pct")},
per_student AS (
  SELECT class_key, student_id, CAST(avg(CAST(pct AS DECIMAL(20, 6))) AS DOUBLE) AS avg_pct
  FROM valid_results WHERE student_id IS NOT NULL AND class_key IS NOT NULL GROUP BY 1, 2)
SELECT p.class_key, p.student_id, p.avg_pct FROM per_student p
WHERE p.avg_pct = (SELECT max(q.avg_pct) FROM per_student q WHERE q.class_key = p.class_key)
  AND EXISTS (SELECT 1 FROM attendance a WHERE a.student_id = p.student_id)"""


# --- set operations -------------------------------------------------------------------------

def _math_and_science(scores):
    v = valid_results(scores, ["student_id", "subject"]).where(F.col("student_id").isNotNull())
    return v.where(F.col("subject") == "math").select("student_id").intersect(
        v.where(F.col("subject") == "science").select("student_id"))


def math_and_science(spark: SparkSession, base: str) -> DataFrame:
    """Students with valid results in both math and science (a set intersection)."""
    return code_query(spark, base, ["scores"], _math_and_science, "math_and_science")


MATH_AND_SCIENCE_SQL = f"""WITH {current_results_cte("student_id", "subject")}
SELECT student_id FROM valid_results WHERE student_id IS NOT NULL AND subject = 'math'
INTERSECT
SELECT student_id FROM valid_results WHERE student_id IS NOT NULL AND subject = 'science'"""


# --- scalar, array and map functions ------------------------------------------------------------

def _percent_bands(scores):
    v = valid_results(scores, ["score_id", "pct", "max_score", "points"])
    return v.select("score_id", F.round("pct", 1).alias("pct_1"),
                    (F.floor(F.col("pct") / 10) * 10).cast("int").alias("band"),
                    (F.col("max_score") - F.col("points")).alias("missed"))


def score_percent_bands(spark: SparkSession, base: str) -> DataFrame:
    """Percent rounded to one decimal, its band of ten, and points missed."""
    return code_query(spark, base, ["scores"], _percent_bands, "score_percent_bands")


SCORE_PERCENT_BANDS_SQL = f"""WITH {current_results_cte("score_id", "pct", "max_score", "points")}
SELECT score_id, round(pct, 1) AS pct_1, CAST(floor(pct / 10) * 10 AS INTEGER) AS band,
       max_score - points AS missed
FROM valid_results"""


def _subject_arrays(scores):
    v = valid_results(scores, ["score_id", "student_id", "subject", "pct"]).where(F.col("student_id").isNotNull())
    subjects = v.groupBy("student_id").agg(F.array_sort(F.collect_set("subject")).alias("subjects"))
    # Keep each student's three best results before collecting them: the
    # row-number limit is applied per task before the shuffle as well.
    w = Window.partitionBy("student_id").orderBy(F.desc("pct"), F.asc("score_id"))
    best = v.withColumn("_rn", F.row_number().over(w)).where("_rn <= 3").groupBy("student_id").agg(
        F.sort_array(F.collect_list("pct"), asc=False).alias("best3"))
    return subjects.join(best, "student_id").select(
        "student_id", "subjects", F.size("subjects").alias("n_subjects"), "best3")


def student_subject_arrays(spark: SparkSession, base: str) -> DataFrame:
    """Per student: sorted subjects examined, how many, and the three best percents."""
    return code_query(spark, base, ["scores"], _subject_arrays, "student_subject_arrays")


STUDENT_SUBJECT_ARRAYS_SQL = f"""WITH {current_results_cte("score_id", "student_id", "subject", "pct")}
SELECT student_id, list_sort(list(DISTINCT subject)) AS subjects,
       CAST(len(list(DISTINCT subject)) AS INTEGER) AS n_subjects,
       list_slice(list_reverse_sort(list(pct)), 1, 3) AS best3
FROM valid_results WHERE student_id IS NOT NULL GROUP BY student_id"""


def _subject_map(scores):
    v = valid_results(scores, ["student_id", "subject", "pct"]).where(F.col("student_id").isNotNull())
    per = v.groupBy("student_id", "subject").agg(F.avg("pct").alias("avg_pct"))
    # Sorting (-mean, subject) puts the best subject first, ties to the alphabetically first.
    ranked = F.sort_array(F.collect_list(F.struct((-F.col("avg_pct")).alias("k"), "subject")))
    out = per.groupBy("student_id").agg(
        F.map_from_entries(F.collect_list(F.struct("subject", "avg_pct"))).alias("by_subject"),
        ranked[0].alias("_best"))
    return out.select("student_id", "by_subject", F.struct(
        F.col("_best.subject").alias("subject"), (-F.col("_best.k")).alias("avg_pct")).alias("best"))


def student_subject_map(spark: SparkSession, base: str) -> DataFrame:
    """Per student: a map subject -> mean percent, and the best subject as a struct."""
    return code_query(spark, base, ["scores"], _subject_map, "student_subject_map")


# --- anti joins, outer joins and referential checks ---------------------------------------------

def _without_results(students, scores):
    tested = scores.select("student_id").where(F.col("student_id").isNotNull()).distinct()
    return current_students(students).join(tested, "student_id", "left_anti").select(
        "student_id", "name", "class", "enrolled_at")


def students_without_results(spark: SparkSession, base: str) -> DataFrame:
    """Current students with no exam result at all (an anti join against distinct result ids)."""
    return code_query(spark, base, ["students", "scores"], _without_results, "students_without_results")


STUDENTS_WITHOUT_RESULTS_SQL = f"""WITH {CURRENT_STUDENTS_CTE}
SELECT student_id, name, class, enrolled_at FROM current_students s
WHERE NOT EXISTS (SELECT 1 FROM scores r WHERE r.student_id = s.student_id)"""


def _register_outer(classes, students):
    from batchflow.functions import class_key
    used = current_students(students).select(class_key("class").alias("class_key")).where(
        F.col("class_key").isNotNull()).groupBy("class_key").agg(F.count(F.lit(1)).alias("n"))
    reg = classes.select("class", "capacity")
    j = reg.join(used, reg["class"] == used["class_key"], "full_outer")
    return j.select(F.coalesce("class", "class_key").alias("class_code"),
                    F.col("class").isNotNull().alias("registered"),
                    F.coalesce("n", F.lit(0)).cast("long").alias("n_students"), "capacity")


def class_register_full_outer(spark: SparkSession, base: str) -> DataFrame:
    """Registered classes without students and student classes not registered (a full outer join)."""
    return code_query(spark, base, ["classes", "students"], _register_outer, "class_register_full_outer")


CLASS_REGISTER_FULL_OUTER_SQL = f"""WITH {CURRENT_STUDENTS_CTE},
k AS (SELECT CASE WHEN trim(class) IS NULL OR trim(class) = '' THEN NULL
                  WHEN ltrim(trim(class), '0') = '' THEN '0' ELSE ltrim(trim(class), '0') END AS class_key
      FROM current_students),
u AS (SELECT class_key, count(*) AS n FROM k WHERE class_key IS NOT NULL GROUP BY 1)
SELECT coalesce(c.class, u.class_key) AS class_code, c.class IS NOT NULL AS registered,
       CAST(coalesce(u.n, 0) AS BIGINT) AS n_students, c.capacity
FROM classes c FULL OUTER JOIN u ON c.class = u.class_key"""


def _orphans(scores, students, classes):
    r = current_results(scores, ["score_id", "student_id", "class_key", "subject", "term", "pct"])
    known_students = students.select("student_id").where(F.col("student_id").isNotNull()).distinct() \
        .withColumn("_student_known", F.lit(True))
    known_classes = broadcast_if_small(classes.select(F.col("class").alias("class_key")).distinct()
                                       .withColumn("_class_known", F.lit(True)))
    j = r.join(known_students, "student_id", "left").join(known_classes, "class_key", "left")
    reasons = F.array_compact(F.array(
        F.when(F.col("class_key").isNull(), F.lit("class_null")),
        F.when(F.col("class_key").isNotNull() & F.col("_class_known").isNull(), F.lit("class_unknown")),
        F.when(F.col("student_id").isNull(), F.lit("student_null")),
        F.when(F.col("student_id").isNotNull() & F.col("_student_known").isNull(), F.lit("student_unknown")),
    ))
    return j.select("score_id", "student_id", "class_key", "subject", "term", "pct",
                    F.array_sort(reasons).alias("reasons"))


def orphan_results_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Results whose student or class is missing, set aside in their own folder.

    The clean remainder is written as the main output; the quarantine folder
    is read back and returned.
    """
    root = fresh_dir(spark, "orphan_results_quarantine")
    table_job(spark, base, ["scores", "students", "classes"], [
        CodeStep(inputs=("scores", "students", "classes"), fn=_orphans, output_df="checked", persist=True),
        CodeStep(inputs=("checked",), fn=lambda d: d.where(F.size("reasons") > 0)
                 .select("score_id", "student_id", "class_key", "reasons"), output_df="quarantine"),
        CodeStep(inputs=("checked",), fn=lambda d: d.where(F.size("reasons") == 0).drop("reasons"),
                 output_df="clean"),
    ], [Sink(frame="quarantine", target=f"{root}/quarantine"), Sink(frame="clean", target=f"{root}/clean")],
        name="orphan_results_quarantine")
    return read_back(spark, f"{root}/quarantine")


ORPHAN_RESULTS_QUARANTINE_SQL = f"""WITH {current_results_cte("score_id", "student_id", "class_key", "subject", "term", "pct")},
f AS (
  SELECT score_id, student_id, class_key, list_sort(list_filter([
    CASE WHEN class_key IS NULL THEN 'class_null' END,
    CASE WHEN class_key IS NOT NULL AND class_key NOT IN (SELECT class FROM classes) THEN 'class_unknown' END,
    CASE WHEN student_id IS NULL THEN 'student_null' END,
    CASE WHEN student_id IS NOT NULL AND student_id NOT IN (SELECT student_id FROM students WHERE student_id IS NOT NULL)
         THEN 'student_unknown' END], lambda x: x IS NOT NULL)) AS reasons
  FROM current_results)
SELECT * FROM f WHERE len(reasons) > 0"""
