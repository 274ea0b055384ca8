"""Data quality jobs: register validation, teacher matching, column profiles and
duplicate counts over the raw tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchflow.functions import parse_decimal
from batchflow.operators import broadcast_if_small
from batchflow.paths import fresh_dir
from batchflow.plans.common import code_query, current_results, table_job, valid_results
from batchflow.spec import CodeStep, Sink

RAW_TABLES = ("classes", "teachers", "terms", "students", "scores", "attendance", "export_lines")


def name_match_key(c) -> F.Column:
    """Key for loose teacher-name matching: trimmed and lower-cased."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(col))


def _teacher_workload(teachers, classes, scores):
    t = teachers.select("teacher_id", "name", F.lower("name").alias("nk"))
    t_small = broadcast_if_small(t.select("teacher_id", "nk"))
    per_class = classes.select(name_match_key("teacher").alias("nk")).join(t_small, "nk").groupBy(
        "teacher_id").agg(F.count(F.lit(1)).alias("classes"))
    graded = current_results(scores, ["student_id", "grader"]).select("student_id", name_match_key("grader").alias("nk")).join(t_small, "nk")
    per_grader = graded.groupBy("teacher_id").agg(F.count(F.lit(1)).alias("graded"),
                                                  F.count_distinct("student_id").alias("students"))
    return t.join(per_class, "teacher_id", "left").join(per_grader, "teacher_id", "left").select(
        "teacher_id", "name", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("classes", "graded", "students")])


def teacher_workload(spark: SparkSession, base: str) -> DataFrame:
    """Per teacher: classes registered to them and results they graded, matching loosely typed names."""
    return code_query(spark, base, ["teachers", "classes", "scores"], _teacher_workload, "teacher_workload")


TEACHER_WORKLOAD_SQL = """WITH r AS (SELECT * FROM scores
  QUALIFY row_number() OVER (PARTITION BY score_id ORDER BY
    graded_at DESC, student_id DESC NULLS LAST, grader DESC NULLS LAST) = 1)
SELECT t.teacher_id, t.name,
  (SELECT count(*) FROM classes c WHERE lower(trim(c.teacher)) = lower(t.name)) AS classes,
  (SELECT count(*) FROM r WHERE lower(trim(r.grader)) = lower(t.name)) AS graded,
  (SELECT count(DISTINCT r.student_id) FROM r WHERE lower(trim(r.grader)) = lower(t.name)) AS students
FROM teachers t"""


def _register_quality(classes, teachers):
    known = broadcast_if_small(teachers.select(F.lower("name").alias("nk")).distinct().withColumn("_known", F.lit(True)))
    c = classes.withColumn("nk", name_match_key("teacher")).join(known, "nk", "left")
    avg_text = F.trim("average")
    average_num = parse_decimal("average")
    blank_teacher = F.col("teacher").isNull() | (F.trim("teacher") == "")
    issues = F.array_compact(F.array(
        F.when(avg_text.isNull() | (avg_text == ""), F.lit("average_missing")),
        F.when((avg_text != "") & average_num.isNull(), F.lit("average_bad")),
        F.when(blank_teacher, F.lit("teacher_missing")),
        F.when(~blank_teacher & F.col("_known").isNull(), F.lit("teacher_unknown")),
        F.when(F.col("capacity").isNull(), F.lit("capacity_missing")),
    ))
    return c.select("class", average_num.alias("average_num"), F.array_sort(issues).alias("issues")).withColumn(
        "ok", F.size("issues") == 0)


def class_register_quality(spark: SparkSession, base: str) -> DataFrame:
    """Validate the class register per class; failing classes are also written to a quarantine folder."""
    root = fresh_dir(spark, "class_register_quality")
    frames = table_job(spark, base, ["classes", "teachers"], [
        CodeStep(inputs=("classes", "teachers"), fn=_register_quality, output_df="checked"),
        CodeStep(inputs=("checked",), fn=lambda d: d.where(~F.col("ok")), output_df="failing"),
    ], [Sink(frame="failing", target=f"{root}/quarantine")], name="class_register_quality")
    return frames["checked"]


CLASS_REGISTER_QUALITY_SQL = r"""WITH c AS (
  SELECT class, capacity, teacher, trim(average) AS a,
    CASE WHEN regexp_full_match(trim(average), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(average) AS DOUBLE) END AS average_num,
    teacher IS NULL OR trim(teacher) = '' AS blank,
    lower(trim(teacher)) IN (SELECT lower(name) FROM teachers) AS known
  FROM classes),
i AS (SELECT class, average_num, list_sort(list_filter([
    CASE WHEN a IS NULL OR a = '' THEN 'average_missing' END,
    CASE WHEN a <> '' AND average_num IS NULL THEN 'average_bad' END,
    CASE WHEN blank THEN 'teacher_missing' END,
    CASE WHEN NOT blank AND NOT coalesce(known, false) THEN 'teacher_unknown' END,
    CASE WHEN capacity IS NULL THEN 'capacity_missing' END], lambda x: x IS NOT NULL)) AS issues FROM c)
SELECT class, average_num, issues, len(issues) = 0 AS ok FROM i"""


def profile_table(name: str, df: DataFrame) -> DataFrame:
    """Rows, nulls, distinct values and text length range of every column of one table.

    The table is unpivoted to (column, value as text) rows and aggregated once;
    exact distinct counts group on (column, value) across the cluster.
    """
    cols = df.columns
    as_text = df.select(*[F.col(c).cast("string").alias(c) for c in cols])
    long = as_text.unpivot([], cols, "column", "value")
    length = F.length("value")
    return long.groupBy("column").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("value").isNull(), 1)).alias("nulls"),
        F.count_distinct("value").alias("distinct"), F.min(length).cast("int").alias("min_len"),
        F.max(length).cast("int").alias("max_len"),
    ).select(F.lit(name).alias("table"), "column", "rows", "nulls", "distinct", "min_len", "max_len")


def _profiles(*tables):
    return reduce(DataFrame.unionByName, [profile_table(n, t) for n, t in zip(RAW_TABLES, tables)])


def table_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per (table, column) of the raw tables: rows, nulls, distinct values, shortest and longest text."""
    return code_query(spark, base, list(RAW_TABLES), _profiles, "table_profile")


# Columns of the raw tables, in table order.
RAW_TABLE_COLUMNS = {
    "classes": ("class", "teacher", "average", "room", "capacity"),
    "teachers": ("teacher_id", "name", "email", "subject", "hired_at"),
    "terms": ("term", "starts_at", "ends_at"),
    "students": ("student_id", "name", "class", "age", "email", "city", "enrolled_at", "updated_at", "withdrew"),
    "scores": ("score_id", "student_id", "class", "subject", "term", "score", "max_score", "taken_at", "graded_at",
               "grader", "comment"),
    "attendance": ("scan_id", "student_id", "class", "gate", "kind", "scanned_at", "received_at", "payload"),
    "export_lines": ("line_id", "file", "line_no", "line"),
}

TABLE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS "table", '{c}' AS "column", count(*) AS rows, count(*) - count("{c}") AS nulls,
       count(DISTINCT CAST("{c}" AS VARCHAR)) AS "distinct", CAST(min(length(CAST("{c}" AS VARCHAR))) AS INTEGER) AS min_len,
       CAST(max(length(CAST("{c}" AS VARCHAR))) AS INTEGER) AS max_len FROM {t}"""
    for t, cols in RAW_TABLE_COLUMNS.items() for c in cols)


def duplicate_counts(name: str, df: DataFrame) -> DataFrame:
    """Rows, distinct rows, repeated rows, distinct keys and keys found in several distinct rows.

    The key is the table's first column.  Two aggregations, no join: distinct
    rows with their multiplicity, then per key.
    """
    key = df.columns[0]
    rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_versions"), F.sum("_n").alias("_rows"))
    return per_key.agg(
        F.sum("_rows").alias("rows"), F.sum("_versions").alias("distinct_rows"),
        F.count(F.col(key)).alias("keys"),
        F.count(F.when(F.col(key).isNotNull() & (F.col("_versions") >= 2), 1)).alias("repeated_keys"),
    ).select(F.lit(name).alias("table"), F.col("rows").cast("long"), F.col("distinct_rows").cast("long"),
             (F.col("rows") - F.col("distinct_rows")).cast("long").alias("repeated_rows"), "keys", "repeated_keys")


def _duplicates(*tables):
    return reduce(DataFrame.unionByName, [duplicate_counts(n, t) for n, t in zip(RAW_TABLES, tables)])


def duplicate_report(spark: SparkSession, base: str) -> DataFrame:
    """Per raw table: exact repeated rows and first-column values found in more than one distinct row."""
    return code_query(spark, base, list(RAW_TABLES), _duplicates, "duplicate_report")


DUPLICATE_REPORT_SQL = " UNION ALL ".join(
    f"""(SELECT '{t}' AS "table", (SELECT count(*) FROM {t}) AS rows,
   (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows,
   (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated_rows,
   (SELECT count(DISTINCT {k}) FROM {t}) AS keys,
   (SELECT count(*) FROM (SELECT {k} FROM (SELECT DISTINCT * FROM {t}) WHERE {k} IS NOT NULL
                          GROUP BY {k} HAVING count(*) >= 2)) AS repeated_keys)"""
    for t, k in (("classes", "class"), ("teachers", "teacher_id"), ("terms", "term"), ("students", "student_id"),
                 ("scores", "score_id"), ("attendance", "scan_id"), ("export_lines", "line_id")))


GRADER_GAP = 10.0
GRADER_MIN_RESULTS = 5


def _grader_consistency(scores):
    v = valid_results(scores, ["grader", "subject", "term", "pct"]).withColumn("grader_key", name_match_key("grader"))
    per_grader = v.where(F.col("grader_key").isNotNull() & (F.col("grader_key") != "")).groupBy(
        "grader_key", "subject", "term").agg(F.count(F.lit(1)).alias("n"), F.avg("pct").alias("avg_pct"))
    # One row per (subject, term): a few dozen rows that adaptive execution broadcasts.
    peers = v.groupBy("subject", "term").agg(F.avg("pct").alias("peer_avg"))
    diff = F.col("avg_pct") - F.col("peer_avg")
    return per_grader.join(peers, ["subject", "term"]).select(
        "grader_key", "subject", "term", "n", "avg_pct", "peer_avg", diff.alias("diff"),
        ((F.abs(diff) > GRADER_GAP) & (F.col("n") >= GRADER_MIN_RESULTS)).alias("flagged"))


def grader_consistency(spark: SparkSession, base: str) -> DataFrame:
    """Per grader, subject and term: mean percent given against the mean of all results of that
    subject and term; flags graders more than ten points away over five or more results."""
    return code_query(spark, base, ["scores"], _grader_consistency, "grader_consistency")


GRADER_CONSISTENCY_SQL = """WITH r AS (SELECT * FROM scores QUALIFY row_number() OVER (PARTITION BY score_id
    ORDER BY graded_at DESC, subject DESC NULLS LAST, term DESC NULLS LAST, score DESC NULLS LAST,
             max_score DESC NULLS LAST, grader DESC NULLS LAST) = 1),
v AS (SELECT lower(trim(grader)) AS grader_key, subject, term,
             100.0 * CAST(trim(score) AS DOUBLE) / max_score AS pct FROM r
      WHERE regexp_full_match(trim(score), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)')
        AND CAST(trim(score) AS DOUBLE) BETWEEN 0 AND max_score),
g AS (SELECT grader_key, subject, term, count(*) AS n, avg(pct) AS avg_pct FROM v
      WHERE grader_key IS NOT NULL AND grader_key <> '' GROUP BY 1, 2, 3),
p AS (SELECT subject, term, avg(pct) AS peer_avg FROM v GROUP BY 1, 2)
SELECT grader_key, subject, term, n, avg_pct, peer_avg, avg_pct - peer_avg AS diff,
       abs(avg_pct - peer_avg) > 10 AND n >= 5 AS flagged
FROM g JOIN p USING (subject, term)"""
