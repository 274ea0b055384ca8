"""Jobs that protect students: erasing those who left, and releasing results without telling whose they are."""

from __future__ import annotations

import hashlib
import hmac
import secrets

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchflow.functions import class_key, parse_int_part
from batchflow.operators import broadcast_if_small, cut_lineage
from batchflow.paths import fresh_dir
from batchflow.plans.common import code_query, table_job, valid_results
from batchflow.plans.io import read_back
from batchflow.spec import CodeStep, Sink

# --- erasure -------------------------------------------------------------------------------------------

ERASED_TABLES = ("students", "scores", "attendance", "export_lines")

# The badge that all visitors share; it belongs to no student.
VISITOR_BADGE = 1

# An integer in a CSV line's first field, with or without quotes around it.
FIRST_INTEGER = r'^(?:"([+-]?[0-9]+)"|([+-]?[0-9]+))(?:,|\r?$)'


def withdrawn_students(students: DataFrame) -> DataFrame:
    """``erased_id`` of each student whose latest roster row says that they withdrew."""
    latest = students.groupBy("student_id").agg(F.max(F.struct("updated_at", F.coalesce(F.col("withdrew") == 1, F.lit(False)).alias("left"))).alias("row"))
    return latest.where(F.col("row.left") & (F.col("student_id") != VISITOR_BADGE)).select(F.col("student_id").alias("erased_id"))


def exported_id(line_no: Column, line: Column) -> Column:
    """The student that a line of a roster export file is about; null for headers and lines without an id."""
    digits = F.concat(F.regexp_extract(line, FIRST_INTEGER, 1), F.regexp_extract(line, FIRST_INTEGER, 2))
    return F.when(line_no > 1, digits.try_cast("long"))


def without_students(table: DataFrame, erased: DataFrame, student: Column) -> DataFrame:
    """The rows of ``table`` whose ``student`` isn't erased, as they are."""
    return table.join(broadcast_if_small(erased), student == F.col("erased_id"), "left_anti")


def erase_students(spark: SparkSession, base: str, out_dir: str) -> DataFrame:
    """Write the tables under ``base`` to ``out_dir`` without withdrawn students; per table, the rows erased and kept.

    Rows without a student id stay, and so do all rows of other students,
    column by column as they were.  The inputs are only read.
    """
    steps = [CodeStep(inputs=("students",), fn=lambda s, spark: cut_lineage(spark, withdrawn_students(s), "erased"), output_df="erased")]
    for name in ERASED_TABLES:
        student = exported_id(F.col("line_no"), F.col("line")) if name == "export_lines" else F.col("student_id")
        steps.append(CodeStep(inputs=(name, "erased"), fn=lambda t, e, student=student: without_students(t, e, student), output_df=f"{name}_kept"))
    frames = table_job(spark, base, ERASED_TABLES, steps, [Sink(frame=f"{n}_kept", target=f"{out_dir}/{n}.parquet") for n in ERASED_TABLES], name="student_data_erasure")
    report = None
    for name in ERASED_TABLES:
        before = frames[name].agg(F.count("*").alias("before"))
        after = read_back(spark, f"{out_dir}/{name}.parquet").agg(F.count("*").alias("rows_kept"))
        row = before.join(after).select(F.lit(name).alias("table"), (F.col("before") - F.col("rows_kept")).alias("rows_erased"), "rows_kept")
        report = row if report is None else report.union(row)
    return report


def student_data_erasure(spark: SparkSession, base: str) -> DataFrame:
    """Erase withdrawn students from the roster, results, scans and raw export files; report rows erased and kept."""
    return erase_students(spark, base, fresh_dir(spark, "student_data_erasure"))


STUDENT_DATA_ERASURE_SQL = r"""WITH latest AS (
  SELECT student_id, withdrew FROM students QUALIFY rank() OVER (PARTITION BY student_id ORDER BY updated_at DESC) = 1),
erased AS (SELECT DISTINCT student_id FROM latest WHERE withdrew = 1 AND student_id <> 1),
hits AS (
  SELECT 'students' AS t, student_id IN (FROM erased) AS hit FROM students UNION ALL
  SELECT 'scores', student_id IN (FROM erased) FROM scores UNION ALL
  SELECT 'attendance', student_id IN (FROM erased) FROM attendance UNION ALL
  SELECT 'export_lines', line_no > 1 AND try_cast(regexp_extract(regexp_replace(line, '^"([^",]*)"(,|\r?$)', '\1\2'), '^([+-]?[0-9]+)(,|\r?$)', 1) AS BIGINT) IN (FROM erased) FROM export_lines)
SELECT t AS "table", count(*) FILTER (hit) AS rows_erased, count(*) FILTER (hit IS NOT TRUE) AS rows_kept FROM hits GROUP BY 1"""


# --- release for research ------------------------------------------------------------------------------

SMALLEST_GROUP = 5


def pseudonyms(student_id: Column, secret: bytes) -> Column:
    """A keyed hash of each id.  It runs in Python, so that the key appears in no query plan or log."""
    def name(ids: pd.Series) -> pd.Series:
        return ids.map(lambda i: hmac.new(secret, str(int(i)).encode(), hashlib.sha256).hexdigest())

    return F.pandas_udf(name, "string")(student_id)


def release_results(scores: DataFrame, students: DataFrame, secret: bytes, smallest: int = SMALLEST_GROUP) -> DataFrame:
    """Valid current results under pseudonyms, without students whose class and age fewer than ``smallest`` share."""
    results = valid_results(scores, ["student_id", "subject", "term", "pct"])
    person = F.max(F.struct("updated_at", class_key("class").alias("class_key"), parse_int_part("age").alias("age"))).alias("p")
    known = students.where("student_id is not null").groupBy("student_id").agg(person).select("student_id", "p.class_key", "p.age")
    examined = known.join(results.select("student_id"), "student_id", "left_semi")
    groups = examined.groupBy("class_key", "age").agg(F.count("*").alias("size")).where(F.col("size") >= smallest)
    same = examined["class_key"].eqNullSafe(groups["class_key"]) & examined["age"].eqNullSafe(groups["age"])
    safe = examined.join(groups, same, "left_semi").withColumn("pseudonym", pseudonyms(F.col("student_id"), secret))
    return results.join(safe, "student_id").select("pseudonym", "class_key", "age", "subject", "term", "pct")


def research_release(spark: SparkSession, base: str) -> DataFrame:
    """Exam results for researchers.  The key behind the pseudonyms is drawn anew for each release and kept nowhere."""
    secret = secrets.token_bytes(32)
    return code_query(spark, base, ["scores", "students"], lambda r, s: release_results(r, s, secret), "research_release")
