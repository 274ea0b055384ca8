"""What the school tells others: whom a fever concerns, and absence figures as they were published night by night."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchflow.functions import PAYLOAD_SETTINGS, class_key, kind_key, parse_payload
from batchflow.paths import fresh_dir
from batchflow.plans.common import code_query, table_job
from batchflow.plans.io import read_back
from batchflow.spec import CodeStep, Sink

VISITOR_BADGE = 1

# --- fever contacts ------------------------------------------------------------------------------------

FEVER, CONTACT = 37.5, "INTERVAL '15' MINUTE"


def _nearest_other(events: DataFrame, fevers: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Add ``name``: in ``order``, the time of the last fever before each event that another student had.

    Consecutive fevers of one student are a run.  For that student, the fever
    before the run is the last of another one; for everybody else, the run's own last fever is.
    """
    place = Window.partitionBy("gate", "hour").orderBy(*order, "student_id")
    before = F.lag(F.struct("at", "student_id")).over(place)
    runs = fevers.withColumn("_before", before).withColumn("_opens", F.col("_before.student_id") != F.col("student_id"))
    runs = runs.withColumn("_other", F.last(F.when(F.col("_opens"), F.col("_before.at")), ignorenulls=True).over(place.rowsBetween(Window.unboundedPreceding, 0)))
    fever = F.struct("at", "student_id", F.col("_other").alias("other"))
    both = events.withColumn("_fever", F.lit(None).cast("struct<at:timestamp_ntz,student_id:bigint,other:timestamp_ntz>"))
    marked = runs.select(*[F.col(c) if c in runs.columns else F.lit(None).alias(c) for c in events.columns], fever.alias("_fever"))
    so_far = Window.partitionBy("gate", "hour").orderBy(*order, F.col("_fever").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = both.unionByName(marked).withColumn("_last", F.last("_fever", ignorenulls=True).over(so_far)).where("_fever is null")
    near = F.when(F.col("_last.student_id") != F.col("student_id"), F.col("_last.at")).otherwise(F.col("_last.other"))
    return found.select(*events.columns, near.alias(name))


def exposed_students(attendance: DataFrame) -> DataFrame:
    """Students seen at a gate within 15 minutes of another student with a fever.

    Sightings are never paired with fevers: each needs only the nearest fever
    of somebody else before and after it, found in order of time within a gate
    and hour.  Fevers near the full hour lie in both hours.
    """
    kind = kind_key("kind")
    seen = attendance.where(F.col("student_id").isNotNull() & (F.col("student_id") != VISITOR_BADGE) & (kind.isNull() | (kind != "absent")))
    seen = seen.select("student_id", "gate", F.col("scanned_at").alias("at"), *parse_payload("payload"))
    seen = seen.groupBy("student_id", "gate", "at").agg(F.max(F.coalesce(F.col("temp_c") >= FEVER, F.lit(False))).alias("fever"))
    hours = F.array_distinct(F.array(*[F.expr(f"date_trunc('HOUR', at {shift})") for shift in (f"- {CONTACT}", "", f"+ {CONTACT}")]))
    fevers = seen.where("fever").select("student_id", "gate", "at", F.explode(hours).alias("hour"))
    events = seen.withColumn("hour", F.date_trunc("hour", "at"))
    events = _nearest_other(events, fevers, [F.asc("at")], "earlier")
    events = _nearest_other(events, fevers, [F.desc("at")], "later")
    near = F.expr(f"coalesce(earlier >= at - {CONTACT}, false) or coalesce(later <= at + {CONTACT}, false)")
    exposed = F.when(near, F.col("at"))
    people = events.groupBy("student_id").agg(F.min(exposed).alias("first_exposed_at"), F.max(exposed).alias("last_exposed_at"),
                                              F.countDistinct(F.to_date(exposed)).alias("exposed_days"), F.max("fever").alias("had_fever"))
    return people.where("first_exposed_at is not null")


def fever_contacts(spark: SparkSession, base: str) -> DataFrame:
    """Students to notify because they passed a gate shortly before or after another student with a fever."""
    return code_query(spark, base, ["attendance"], exposed_students, "fever_contacts", PAYLOAD_SETTINGS)


FEVER_CONTACTS_SQL = """WITH s AS (
  SELECT student_id, gate, scanned_at, coalesce(CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT'
      AND json_type(try_cast(payload AS JSON), '$.temp_c') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
    THEN CAST(json_extract(payload, '$.temp_c') AS DOUBLE) END >= 37.5, false) AS fever
  FROM attendance WHERE student_id <> 1 AND lower(trim(kind)) IS DISTINCT FROM 'absent'),
f AS (SELECT DISTINCT student_id AS ill, gate, scanned_at AS at FROM s WHERE fever),
exposed AS (SELECT DISTINCT s.student_id, s.scanned_at FROM s JOIN f ON s.gate = f.gate AND s.student_id <> f.ill
  AND f.at BETWEEN s.scanned_at - INTERVAL 15 MINUTE AND s.scanned_at + INTERVAL 15 MINUTE)
SELECT student_id, min(scanned_at) AS first_exposed_at, max(scanned_at) AS last_exposed_at,
  count(DISTINCT CAST(scanned_at AS DATE)) AS exposed_days, student_id IN (SELECT ill FROM f) AS had_fever
FROM exposed GROUP BY student_id"""


# --- published absence figures -------------------------------------------------------------------------

def published_figures(attendance: DataFrame) -> DataFrame:
    """Every figure published for a class and day: a new row on each date on which late scans changed it.

    A student counts from the first arrival of any scan that says so, so scans
    that are delivered or loaded again change nothing.
    """
    rows = attendance.where((kind_key("kind") == "absent") & F.col("student_id").isNotNull() & (F.col("student_id") != VISITOR_BADGE))
    rows = rows.select("student_id", class_key("class").alias("class_key"), F.to_date("scanned_at").alias("day"), "received_at").where("class_key is not null")
    known = rows.groupBy("student_id", "class_key", "day").agg(F.to_date(F.min("received_at")).alias("published_on"))
    added = known.groupBy("class_key", "day", "published_on").agg(F.count("*").alias("added"))
    by_date = Window.partitionBy("class_key", "day").orderBy("published_on")
    figures = added.withColumn("absent", F.sum("added").over(by_date))
    return figures.select("class_key", "day", "published_on", "absent", F.lag("absent").over(by_date).alias("previous"),
                          F.lead("absent").over(by_date).isNull().alias("is_latest"))


def absence_restatements(spark: SparkSession, base: str) -> DataFrame:
    """Absence figures per class and day as published each night, with every later correction, written as a table."""
    target = fresh_dir(spark, "absence_figures")
    table_job(spark, base, ["attendance"], [CodeStep(inputs=("attendance",), fn=published_figures, output_df="figures")],
              [Sink(frame="figures", target=target)], name="absence_restatements")
    return read_back(spark, target)


ABSENCE_RESTATEMENTS_SQL = """WITH a AS (
  SELECT student_id, CASE WHEN trim(class) = '' THEN NULL WHEN ltrim(trim(class), '0') = '' THEN '0' ELSE ltrim(trim(class), '0') END AS class_key,
    CAST(scanned_at AS DATE) AS day, CAST(min(received_at) AS DATE) AS published_on
  FROM attendance WHERE lower(trim(kind)) = 'absent' AND student_id <> 1 GROUP BY 1, 2, 3),
f AS (SELECT class_key, day, published_on, sum(count(*)) OVER (PARTITION BY class_key, day ORDER BY published_on)::BIGINT AS absent
  FROM a WHERE class_key IS NOT NULL GROUP BY 1, 2, 3)
SELECT *, lag(absent) OVER w AS previous, lead(absent) OVER w IS NULL AS is_latest FROM f WINDOW w AS (PARTITION BY class_key, day ORDER BY published_on)"""
