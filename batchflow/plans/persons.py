"""One record per person or report: roster ids merged into persons, and report cards as nested documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchflow.functions import kind_key
from batchflow.operators import cut_lineage, interval_join
from batchflow.paths import fresh_dir
from batchflow.plans.common import current_results, table_job
from batchflow.plans.io import read_back
from batchflow.plans.roster import resolve_identities
from batchflow.spec import CodeStep, Sink

# --- persons -------------------------------------------------------------------------------------------

PERSON_COLUMNS = ("name", "class", "email", "city")


def master_records(students: DataFrame, persons: DataFrame) -> DataFrame:
    """Per person its roster ids and, column by column, the latest value that isn't blank."""
    latest = [F.max(F.when(F.col(c).rlike(r"(?U)\S"), F.struct("updated_at", c)))[c].alias(c) for c in PERSON_COLUMNS]
    return students.join(persons, "student_id").groupBy("group_id").agg(F.array_sort(F.collect_set("student_id")).alias("student_ids"), *latest)


def rekeyed(rows: DataFrame, persons: DataFrame) -> DataFrame:
    """``rows`` with ``group_id`` in place of student_id; ids that belong to no person, and nulls, stay as they are."""
    known = persons.select(F.col("student_id").alias("_id"), F.col("group_id").alias("_group"))
    found = rows.join(known, rows["student_id"] == known["_id"], "left")
    return found.select(*[F.coalesce(known["_group"], rows["student_id"]).alias("group_id") if c == "student_id" else rows[c] for c in rows.columns])


def student_master_records(spark: SparkSession, base: str) -> DataFrame:
    """Merge all roster ids of a person into one record, and re-key results and scans to persons.

    The re-keyed tables are written whole; the counts of results and scans are
    taken from them.
    """
    out = fresh_dir(spark, "student_master_records")
    frames = table_job(spark, base, ["students", "scores", "attendance"], [
        CodeStep(inputs=("students",), output_df="persons",
                 fn=lambda s, spark: cut_lineage(spark, resolve_identities(spark, s).select("student_id", "group_id"), "persons")),
        CodeStep(inputs=("students", "persons"), fn=master_records, output_df="records"),
        CodeStep(inputs=("scores", "persons"), fn=rekeyed, output_df="person_scores"),
        CodeStep(inputs=("attendance", "persons"), fn=rekeyed, output_df="person_scans"),
    ], [Sink(frame=n, target=f"{out}/{n}") for n in ("person_scores", "person_scans")], name="student_master_records")
    records = frames["records"]
    for name, key, count in (("person_scores", "score_id", "results"), ("person_scans", "scan_id", "scans")):
        counts = read_back(spark, f"{out}/{name}").groupBy("group_id").agg(F.countDistinct(key).alias(count))
        records = records.join(counts, "group_id", "left").withColumn(count, F.coalesce(count, F.lit(0)))
    return records.select("group_id", "student_ids", *PERSON_COLUMNS, "results", "scans")


# --- report cards --------------------------------------------------------------------------------------

REPORT_CARD = ("student_id bigint, term string, name string, subjects array<struct<subject:string,results:bigint,avg_pct:double,comments:array<string>>>, "
               "scans bigint, absent bigint, late bigint")


def subject_reports(scores: DataFrame) -> DataFrame:
    """Per student and term the list of subjects, each with its results, mean percent and comments in order of time."""
    results = current_results(scores, ["score_id", "student_id", "subject", "term", "taken_at", "pct", "comment"]).where("student_id is not null")
    comment = F.when(F.col("comment").isNotNull(), F.struct("taken_at", "score_id", "comment"))
    subjects = results.groupBy("student_id", "term", "subject").agg(
        F.count("*").alias("results"), F.avg("pct").alias("avg_pct"), F.array_sort(F.collect_list(comment))["comment"].alias("comments"))
    return subjects.groupBy("student_id", "term").agg(F.array_sort(F.collect_list(F.struct("subject", "results", "avg_pct", "comments"))).alias("subjects"))


def term_attendance(attendance: DataFrame, terms: DataFrame) -> DataFrame:
    """Per student and term the scans, and how many of them say absent and late; a scan delivered twice counts once."""
    scans = attendance.where("student_id is not null").select("scan_id", "student_id", "scanned_at", kind_key("kind").alias("kind"))
    placed = interval_join(scans, terms.select("term", "starts_at", "ends_at"), "scanned_at", "starts_at", "ends_at")
    says = [F.max(F.when(F.col("kind") == k, 1).otherwise(0)).alias(k) for k in ("absent", "late")]
    each = placed.groupBy("student_id", "term", "scan_id").agg(*says)
    return each.groupBy("student_id", "term").agg(F.count("*").alias("scans"), F.sum("absent").alias("absent"), F.sum("late").alias("late"))


def card_documents(scores: DataFrame, students: DataFrame, attendance: DataFrame, terms: DataFrame) -> DataFrame:
    """One nested row per student and term with results."""
    names = students.groupBy("student_id").agg(F.max(F.struct("updated_at", "name"))["name"].alias("name"))
    cards = subject_reports(scores).join(names, "student_id", "left").join(term_attendance(attendance, terms), ["student_id", "term"], "left")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("scans", "absent", "late")]
    return cards.select("student_id", "term", "name", "subjects", *counts)


def report_cards(spark: SparkSession, base: str) -> DataFrame:
    """A report card per student and term, written as one JSON document per line and read back."""
    target = fresh_dir(spark, "report_cards")
    tables = ["scores", "students", "attendance", "terms"]
    table_job(spark, base, tables, [CodeStep(inputs=tuple(tables), fn=card_documents, output_df="cards")],
              [Sink(frame="cards", target=target, format="json")], name="report_cards")
    return read_back(spark, target, fmt="json", schema=REPORT_CARD)
