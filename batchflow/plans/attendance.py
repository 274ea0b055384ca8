"""Badge scan jobs: payload parsing, filters, per-day and per-gate reports,
presence, streaks and cohorts.

The attendance table is the largest input and holds re-deliveries (exact
copies, and copies with a later ``received_at``).  Counts of scans therefore
count distinct ``scan_id``; reports that need one row per scan take its
earliest delivery (:func:`first_scans`).  Badge 1 is a shared visitor badge
holding about a tenth of all rows: every aggregation here combines map-side
before shuffling, so that key never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchflow.functions import PAYLOAD_SETTINGS, class_key, kind_key, parse_payload
from batchflow.operators import consecutive_runs, cut_lineage, interval_join, weekday_index
from batchflow.paths import fresh_dir
from batchflow.plans.common import CURRENT_STUDENTS_CTE, code_query, current_students, first_scans, table_job
from batchflow.plans.io import read_back
from batchflow.spec import CodeStep, Job, Sink, Source, SqlStep
from batchflow.pipeline import run

ATTENDANCE_SCHEMA = ("scan_id bigint, student_id bigint, class string, gate string, kind string, "
                     "scanned_at timestamp_ntz, received_at timestamp_ntz, payload string")

# DuckDB statement of one row per scan (its earliest delivery), for the checks below.
def first_scans_cte(*columns: str) -> str:
    """DuckDB statement of one row per scan (its earliest delivery), ties broken as :func:`first_scans` does."""
    order = ["student_id", "class", "gate", "kind", "scanned_at", "payload"]
    ties = "".join(f", {c} NULLS FIRST" for c in order if c in columns)
    return ("first_scans AS (SELECT * FROM attendance QUALIFY row_number() OVER "
            f"(PARTITION BY scan_id ORDER BY received_at{ties}) = 1)")

PARSED_COLUMNS = ("scan_id", "student_id", "scanned_at", "payload_ok", "device", "battery", "temp_c", "tags", "note")


def parse_scans(scans: DataFrame) -> DataFrame:
    """Scan id, badge, time and the typed payload fields of each scan row."""
    return scans.select("scan_id", "student_id", "scanned_at", *parse_payload("payload"))


def attendance_json_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Parse each scan's device payload into typed columns and write them as Parquet.

    The scans are read with a declared schema (no inference pass); invalid or
    missing payloads are flagged, never dropped.
    """
    target = fresh_dir(spark, "attendance_json_ingest")
    job = Job(sources=(Source(path=f"{base}/attendance.parquet", format="parquet", schema=ATTENDANCE_SCHEMA,
                              output_df="attendance"),),
              processors=(CodeStep(inputs=("attendance",), fn=parse_scans, output_df="parsed"),),
              sinks=(Sink(frame="parsed", target=target),), settings=PAYLOAD_SETTINGS, name="attendance_json_ingest")
    run(spark, job)
    return read_back(spark, target).select(*PARSED_COLUMNS)


ATTENDANCE_JSON_INGEST_SQL = """WITH p AS (
  SELECT scan_id, student_id, scanned_at, payload,
         coalesce(json_type(try_cast(payload AS JSON)) = 'OBJECT', false) AS payload_ok
  FROM attendance)
SELECT scan_id, student_id, scanned_at, payload_ok,
  CASE WHEN payload_ok THEN json_extract_string(payload, '$.device') END AS device,
  CASE WHEN payload_ok AND regexp_full_match(json_extract_string(payload, '$.battery'), '-?[0-9]{1,9}')
       THEN CAST(json_extract_string(payload, '$.battery') AS INTEGER) END AS battery,
  CASE WHEN payload_ok AND json_type(try_cast(payload AS JSON), '$.temp_c') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
       THEN CAST(json_extract(payload, '$.temp_c') AS DOUBLE) END AS temp_c,
  CASE WHEN payload_ok AND json_type(try_cast(payload AS JSON), '$.tags') = 'ARRAY'
       THEN CAST(json_extract(payload, '$.tags') AS VARCHAR[]) END AS tags,
  CASE WHEN payload_ok THEN json_extract_string(payload, '$.note') END AS note
FROM p"""


FILTER_PREDICATES_SQL = """SELECT scan_id, student_id, gate, kind, scanned_at FROM attendance
WHERE lower(trim(kind)) IN ('late', 'absent')
  AND gate LIKE 'gate-%'
  AND student_id IS NOT NULL AND student_id <> 1
  AND scanned_at BETWEEN TIMESTAMP '2023-01-01 00:00:00' AND TIMESTAMP '2023-12-31 23:59:59.999999'
  AND NOT (payload IS NULL)"""


def filter_predicates(spark: SparkSession, base: str) -> DataFrame:
    """Late and absent scans at main gates during 2023, visitor badge excluded.

    The range, null and prefix tests reach the Parquet scan as pushed filters.
    """
    text = FILTER_PREDICATES_SQL.replace("TIMESTAMP '", "TIMESTAMP_NTZ '")
    return table_job(spark, base, ["attendance"], [SqlStep(text=text, output_df="out")],
                     name="filter_predicates")["out"]


def _with_scans(students, attendance):
    seen = attendance.select("student_id").where(F.col("student_id").isNotNull()).distinct()
    return current_students(students).join(seen, "student_id", "left_semi").select("student_id", "name")


def students_with_scans(spark: SparkSession, base: str) -> DataFrame:
    """Current students seen by at least one scan (a semi join: one row per student)."""
    return code_query(spark, base, ["students", "attendance"], _with_scans, "students_with_scans")


STUDENTS_WITH_SCANS_SQL = f"""WITH {CURRENT_STUDENTS_CTE}
SELECT student_id, name FROM current_students WHERE student_id IN (SELECT student_id FROM attendance)"""


def _scans_per_term(attendance, terms):
    scans = attendance.select("scan_id", "student_id", "scanned_at", kind_key("kind").alias("kind_key"))
    placed = interval_join(scans, terms.select("term", "starts_at", "ends_at"), "scanned_at", "starts_at", "ends_at")
    return placed.groupBy("term", "kind_key").agg(F.count_distinct("scan_id").alias("n_scans"),
                                                  F.count_distinct("student_id").alias("n_students"))


def scans_per_term(spark: SparkSession, base: str) -> DataFrame:
    """Scans and badge holders per term and kind; each scan placed in the term containing it.

    An interval join: terms are expanded into months and joined on the month,
    then the exact range test applies; no nested-loop comparison.
    """
    return code_query(spark, base, ["attendance", "terms"], _scans_per_term, "scans_per_term")


SCANS_PER_TERM_SQL = """SELECT t.term, lower(trim(a.kind)) AS kind_key, count(DISTINCT a.scan_id) AS n_scans,
       count(DISTINCT a.student_id) AS n_students
FROM attendance a JOIN terms t ON a.scanned_at >= t.starts_at AND a.scanned_at < t.ends_at
GROUP BY 1, 2"""


def _gate_counts(attendance):
    return attendance.groupBy("gate").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("scan_id").alias("scans"),
        F.count_distinct("student_id").alias("students"),
    ).withColumn("redelivered", F.col("rows") - F.col("scans"))


def gate_distinct_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per gate: rows received, distinct scans, distinct badge holders and re-deliveries."""
    return code_query(spark, base, ["attendance"], _gate_counts, "gate_distinct_counts")


GATE_DISTINCT_COUNTS_SQL = """SELECT gate, count(*) AS rows, count(DISTINCT scan_id) AS scans,
       count(DISTINCT student_id) AS students, count(*) - count(DISTINCT scan_id) AS redelivered
FROM attendance GROUP BY gate"""


def _daily_badges(attendance):
    # Two aggregations: in one, the exact count would group by badge too, and each
    # badge of a day would get an estimator of some 3 KB instead of each day.
    scans = attendance.select(F.to_date("scanned_at").alias("day"), "student_id")
    estimated = scans.groupBy("day").agg(F.approx_count_distinct("student_id", 0.02).alias("approx_students"))
    exact = scans.groupBy(F.col("day").alias("_day")).agg(F.count_distinct("student_id").alias("exact_students"))
    return estimated.join(exact, F.col("day").eqNullSafe(F.col("_day"))).select("day", "approx_students", "exact_students")


def daily_badges_approx(spark: SparkSession, base: str) -> DataFrame:
    """Per day: a HyperLogLog++ estimate (2% relative standard error) and the exact count of badge holders."""
    return code_query(spark, base, ["attendance"], _daily_badges, "daily_badges_approx")


def _clustered(attendance):
    # Range partitioning on (day, time, id) gives each task a contiguous slice, so a
    # day spans few tasks (bounded files per day) and the sort inside each task is
    # the order readers want.  The writer's partitioning by day keeps that order.
    d = attendance.withColumn("day", F.to_date("scanned_at"))
    spark = d.sparkSession
    # An explicit task count, so adaptive execution does not fold the ranges into one writer.
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return d.repartitionByRange(tasks, "day", "scanned_at", "scan_id").sortWithinPartitions(
        "day", "scanned_at", "scan_id")


def clustered_scan_export(spark: SparkSession, base: str) -> DataFrame:
    """Write scans partitioned by day, each file sorted by time; report the layout read back.

    One row per day: rows, files, and whether every file is in (scanned_at, scan_id) order.
    """
    target = fresh_dir(spark, "clustered_scan_export")
    table_job(spark, base, ["attendance"], [CodeStep(inputs=("attendance",), fn=_clustered, output_df="laid_out")],
              [Sink(frame="laid_out", target=target, partition_by=("day",),
                    options={"maxRecordsPerFile": "5000000"})], name="clustered_scan_export")
    back = read_back(spark, target, settings={}).select(
        "day", "scanned_at", "scan_id", F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row_index"))
    w = Window.partitionBy("file").orderBy("row_index")
    prev_t, prev_id = F.lag("scanned_at").over(w), F.lag("scan_id").over(w)
    in_order = prev_t.isNull() | (prev_t < F.col("scanned_at")) | (
        (prev_t == F.col("scanned_at")) & (prev_id <= F.col("scan_id")))
    checked = back.withColumn("_ok", in_order)
    return checked.groupBy(F.col("day").cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("file").alias("n_files"),
        F.bool_and("_ok").alias("sorted"))


def _never_scanned(students, attendance):
    ids = students.select("student_id").distinct()
    scanned = attendance.select("student_id").where(F.col("student_id").isNotNull())
    remaining = ids.subtract(scanned)
    versions = current_students(students).select("student_id", "versions")
    return remaining.join(versions, "student_id")


def enrolled_never_scanned(spark: SparkSession, base: str) -> DataFrame:
    """Students never seen by a scanner (set difference), with their number of roster versions."""
    return code_query(spark, base, ["students", "attendance"], _never_scanned, "enrolled_never_scanned")


ENROLLED_NEVER_SCANNED_SQL = """WITH ids AS (SELECT student_id FROM students EXCEPT
                SELECT student_id FROM attendance WHERE student_id IS NOT NULL)
SELECT i.student_id, (SELECT count(*) FROM (SELECT DISTINCT * FROM students) d
                      WHERE d.student_id = i.student_id) AS versions
FROM ids i"""


def _weekly(attendance):
    s = first_scans(attendance, ["scanned_at", "class", "kind", "student_id"]).select(
        F.date_trunc("week", "scanned_at").cast("date").alias("week_start"),
        class_key("class").alias("class_key"), kind_key("kind").alias("kind_key"), "student_id")
    return s.where(F.col("class_key").isNotNull()).groupBy("week_start", "class_key").agg(
        F.count(F.lit(1)).alias("scans"),
        F.count(F.when(F.col("kind_key") == "absent", 1)).alias("absent"),
        F.count(F.when(F.col("kind_key") == "late", 1)).alias("late"),
        F.count_distinct("student_id").alias("students"))


def weekly_class_attendance(spark: SparkSession, base: str) -> DataFrame:
    """Per ISO week (Monday) and class: scans, absences, late arrivals and badge holders."""
    return code_query(spark, base, ["attendance"], _weekly, "weekly_class_attendance")


WEEKLY_CLASS_ATTENDANCE_SQL = f"""WITH {first_scans_cte("scanned_at", "class", "kind", "student_id")},
s AS (SELECT CAST(date_trunc('week', scanned_at) AS DATE) AS week_start,
        CASE WHEN trim(class) IS NULL OR trim(class) = '' THEN NULL
             WHEN ltrim(trim(class), '0') = '' THEN '0' ELSE ltrim(trim(class), '0') END AS class_key,
        lower(trim(kind)) AS kind_key, student_id FROM first_scans)
SELECT week_start, class_key, count(*) AS scans, count(*) FILTER (WHERE kind_key = 'absent') AS absent,
       count(*) FILTER (WHERE kind_key = 'late') AS late, count(DISTINCT student_id) AS students
FROM s WHERE class_key IS NOT NULL GROUP BY 1, 2"""


def _device_battery(attendance):
    # Count, min and max are insensitive to re-deliveries, so no per-scan
    # deduplication pass is needed: distinct scan ids are counted directly.
    p = parse_scans(attendance).where(F.col("payload_ok") & F.col("device").isNotNull())
    return p.groupBy("device").agg(
        F.count_distinct("scan_id").alias("scans"), F.min("battery").alias("min_battery"),
        F.max("scanned_at").alias("last_seen"),
        F.max_by("battery", F.struct("scanned_at", "scan_id", "battery")).alias("last_battery"))


def device_battery_report(spark: SparkSession, base: str) -> DataFrame:
    """Per scanning device: scans, lowest battery, last time seen and battery at that scan."""
    return code_query(spark, base, ["attendance"], _device_battery, "device_battery_report", PAYLOAD_SETTINGS)


DEVICE_BATTERY_REPORT_SQL = """WITH p AS (
  SELECT scan_id, scanned_at, json_extract_string(payload, '$.device') AS device,
    CASE WHEN regexp_full_match(json_extract_string(payload, '$.battery'), '-?[0-9]{1,9}')
         THEN CAST(json_extract_string(payload, '$.battery') AS INTEGER) END AS battery
  FROM attendance WHERE json_valid(payload) AND json_type(CAST(payload AS JSON)) = 'OBJECT')
SELECT device, count(DISTINCT scan_id) AS scans, min(battery) AS min_battery, max(scanned_at) AS last_seen,
       arg_max(battery, (scanned_at, scan_id, battery)) AS last_battery
FROM p WHERE device IS NOT NULL GROUP BY device"""


def _late_scans(attendance):
    s = first_scans(attendance, ["gate", "scanned_at"])
    delay = F.expr("timestampdiff(MICROSECOND, scanned_at, received_at)") / F.lit(1e6)
    return s.select("gate", F.to_date("scanned_at").alias("day"), delay.alias("delay")).groupBy("gate", "day").agg(
        F.count(F.lit(1)).alias("scans"), F.count(F.when(F.col("delay") > 3600, 1)).alias("late"),
        F.max("delay").alias("max_delay_s"))


def late_scans_report(spark: SparkSession, base: str) -> DataFrame:
    """Per gate and day: scans, scans received over an hour late, and the longest delay in seconds."""
    return code_query(spark, base, ["attendance"], _late_scans, "late_scans_report")


LATE_SCANS_REPORT_SQL = f"""WITH {first_scans_cte("gate", "scanned_at")},
s AS (SELECT gate, CAST(scanned_at AS DATE) AS day,
        (epoch_us(received_at) - epoch_us(scanned_at)) / 1e6 AS delay FROM first_scans)
SELECT gate, day, count(*) AS scans, count(*) FILTER (WHERE delay > 3600) AS late, max(delay) AS max_delay_s
FROM s GROUP BY 1, 2"""


def _presence(attendance):
    # min, max and "any" ignore repeats, so re-deliveries need no removal here.
    s = attendance.where(F.col("student_id").isNotNull() & (F.col("student_id") != 1)).select(
        "student_id", F.to_date("scanned_at").alias("day"), "scanned_at", kind_key("kind").alias("k"))
    g = s.groupBy("student_id", "day").agg(
        F.min(F.when(F.col("k").isin("in", "late"), F.col("scanned_at"))).alias("first_in"),
        F.max(F.when(F.col("k") == "out", F.col("scanned_at"))).alias("last_out"),
        F.bool_or(F.coalesce(F.col("k") == "absent", F.lit(False))).alias("absent"))
    minutes = F.expr("timestampdiff(MICROSECOND, first_in, last_out)") / F.lit(60e6)
    return g.where(F.col("first_in").isNotNull() | F.col("last_out").isNotNull()).select(
        "student_id", "day", "first_in", "last_out",
        F.when(F.col("last_out") > F.col("first_in"), minutes).alias("minutes"), "absent")


def daily_presence(spark: SparkSession, base: str) -> DataFrame:
    """Per student and school day: first entry, last exit, minutes present, and any absence mark."""
    return code_query(spark, base, ["attendance"], _presence, "daily_presence")


DAILY_PRESENCE_SQL = """WITH s AS (SELECT student_id, CAST(scanned_at AS DATE) AS day, scanned_at, lower(trim(kind)) AS k
           FROM attendance WHERE student_id IS NOT NULL AND student_id <> 1),
g AS (SELECT student_id, day, min(scanned_at) FILTER (WHERE k IN ('in', 'late')) AS first_in,
             max(scanned_at) FILTER (WHERE k = 'out') AS last_out, bool_or(coalesce(k = 'absent', false)) AS absent
      FROM s GROUP BY 1, 2)
SELECT student_id, day, first_in, last_out,
       CASE WHEN last_out > first_in THEN (epoch_us(last_out) - epoch_us(first_in)) / 60e6 END AS minutes, absent
FROM g WHERE first_in IS NOT NULL OR last_out IS NOT NULL"""


HEAVY_SHARE = 0.01
HEAVY_FLOOR = 0.009


def heavy_badges_approx(spark: SparkSession, base: str) -> DataFrame:
    """Badges holding a large share (about 1% or more) of all scans.

    A one-pass frequent-items sketch (Misra-Gries counters, computed per
    partition and merged) proposes at most ``1 / 0.009`` candidate badges; a
    second pass counts exactly the candidates' scans through a broadcast of
    that bounded list, and reports those above the midpoint of the band.
    """
    frames = table_job(spark, base, ["attendance"], [], name="heavy_badges_approx")
    # The distinct (scan, badge) pairs are read three times (total, sketch, exact
    # counts), so they are written once to the work folder rather than recomputed.
    scans = cut_lineage(spark, frames["attendance"].where(F.col("student_id").isNotNull()).select(
        "scan_id", "student_id").distinct(), "distinct_scans")
    total = scans.count()
    found = scans.stat.freqItems(["student_id"], support=HEAVY_FLOOR).collect()[0][0]
    candidates = spark.createDataFrame([(int(x),) for x in found], "student_id bigint")
    counted = scans.join(F.broadcast(candidates), "student_id").groupBy("student_id").agg(
        F.count(F.lit(1)).alias("approx_scans"))
    cut = (HEAVY_SHARE + HEAVY_FLOOR) / 2 * total
    return counted.where(F.col("approx_scans") >= F.lit(cut))


def _absence_runs(attendance):
    a = attendance.where(F.col("student_id").isNotNull() & (F.col("student_id") != 1) &
                         (kind_key("kind") == "absent"))
    days = a.select("student_id", F.to_date("scanned_at").alias("day")).withColumn("_step", weekday_index("day"))
    runs = consecutive_runs(days, "student_id", "_step", label="day")
    return runs.where(F.col("length") >= 2).select(
        "student_id", F.col("first_label").alias("start_day"), F.col("last_label").alias("end_day"),
        F.col("length").cast("int").alias("days"))


def absence_streaks(spark: SparkSession, base: str) -> DataFrame:
    """Runs of two or more consecutive school days marked absent (gaps and islands).

    School days are numbered Monday to Friday, so Friday and the next Monday
    are consecutive.
    """
    return code_query(spark, base, ["attendance"], _absence_runs, "absence_streaks")


ABSENCE_STREAKS_SQL = """WITH d AS (
  SELECT DISTINCT student_id, CAST(scanned_at AS DATE) AS day FROM attendance
  WHERE student_id IS NOT NULL AND student_id <> 1 AND lower(trim(kind)) = 'absent'),
i AS (SELECT *, (date_diff('day', DATE '1970-01-05', day) // 7) * 5
                + least(date_diff('day', DATE '1970-01-05', day) % 7, 4) AS step FROM d),
g AS (SELECT *, step - row_number() OVER (PARTITION BY student_id ORDER BY step) AS island FROM i)
SELECT student_id, min(day) AS start_day, max(day) AS end_day, CAST(max(step) - min(step) + 1 AS INTEGER) AS days
FROM g GROUP BY student_id, island HAVING max(step) - min(step) + 1 >= 2"""


def _cohorts(students, attendance):
    cur = current_students(students).where(F.col("enrolled_at").isNotNull() & (F.col("student_id") != 1)).select(
        "student_id", F.trunc(F.col("enrolled_at").cast("date"), "month").alias("cohort_month"))
    sizes = cur.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    # One row per (badge, month seen): map-side distinct before the shuffle.
    seen = attendance.where(F.col("student_id").isNotNull()).select(
        "student_id", F.trunc(F.col("scanned_at").cast("date"), "month").alias("scan_month")).distinct()
    j = cur.join(seen, "student_id").select(
        "cohort_month", F.months_between("scan_month", "cohort_month").cast("int").alias("month_offset"))
    active = j.where(F.col("month_offset") >= 0).groupBy("cohort_month", "month_offset").agg(
        F.count(F.lit(1)).alias("active"))
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "month_offset", "cohort_size", "active",
        (F.col("active") / F.col("cohort_size")).alias("share"))


def enrollment_cohorts(spark: SparkSession, base: str) -> DataFrame:
    """Monthly enrolment cohorts: how many of each cohort are scanned k months later."""
    return code_query(spark, base, ["students", "attendance"], _cohorts, "enrollment_cohorts")


ENROLLMENT_COHORTS_SQL = f"""WITH {CURRENT_STUDENTS_CTE},
c AS (SELECT student_id, CAST(date_trunc('month', enrolled_at) AS DATE) AS cohort_month FROM current_students
      WHERE enrolled_at IS NOT NULL AND student_id <> 1),
sz AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1),
seen AS (SELECT DISTINCT student_id, CAST(date_trunc('month', scanned_at) AS DATE) AS m FROM attendance
         WHERE student_id IS NOT NULL),
a AS (SELECT c.cohort_month, CAST(datediff('month', c.cohort_month, seen.m) AS INTEGER) AS month_offset,
             count(*) AS active
      FROM c JOIN seen USING (student_id) WHERE seen.m >= c.cohort_month GROUP BY 1, 2)
SELECT a.cohort_month, a.month_offset, sz.cohort_size, a.active, a.active / sz.cohort_size AS share
FROM a JOIN sz USING (cohort_month)"""


def _risk(students, attendance, scores):
    from batchflow.plans.common import valid_results
    cur = current_students(students).where(F.col("student_id") != 1).select("student_id")
    s = first_scans(attendance.where(F.col("student_id").isNotNull() & (F.col("student_id") != 1)),
                    ["student_id", "kind"]).select(
        "student_id", kind_key("kind").alias("k"))
    per_scans = s.groupBy("student_id").agg(
        F.count(F.lit(1)).alias("scans"), F.count(F.when(F.col("k") == "absent", 1)).alias("_absent"),
        F.count(F.when(F.col("k") == "late", 1)).alias("_late"))
    per_results = valid_results(scores, ["student_id", "pct"]).where(F.col("student_id").isNotNull()).groupBy("student_id").agg(
        F.avg("pct").alias("avg_pct"))
    j = cur.join(per_scans, "student_id", "left").join(per_results, "student_id", "left")
    scans = F.coalesce("scans", F.lit(0)).cast("long")
    absent_rate = F.when(scans > 0, F.col("_absent") / scans)
    late_rate = F.when(scans > 0, F.col("_late") / scans)
    return j.select("student_id", scans.alias("scans"), absent_rate.alias("absent_rate"),
                    late_rate.alias("late_rate"), "avg_pct").withColumn(
        "at_risk", (F.col("absent_rate") > 0.1) | (F.col("avg_pct") < 60))


def student_risk_report(spark: SparkSession, base: str) -> DataFrame:
    """Per current student: absence and lateness rates, mean percent and an at-risk flag."""
    return code_query(spark, base, ["students", "attendance", "scores"], _risk, "student_risk_report")


STUDENT_RISK_REPORT_SQL = """WITH cs AS (
  SELECT DISTINCT student_id FROM students WHERE student_id <> 1),
f AS (SELECT student_id, lower(trim(kind)) AS k FROM attendance
      WHERE student_id IS NOT NULL AND student_id <> 1
      QUALIFY row_number() OVER (PARTITION BY scan_id ORDER BY received_at, student_id NULLS FIRST,
                                 kind NULLS FIRST) = 1),
s AS (SELECT student_id, count(*) AS scans, count(*) FILTER (WHERE k = 'absent') AS a,
             count(*) FILTER (WHERE k = 'late') AS l FROM f GROUP BY 1),
r AS (SELECT * FROM scores QUALIFY row_number() OVER (PARTITION BY score_id ORDER BY graded_at DESC,
        student_id DESC NULLS LAST, score DESC NULLS LAST, max_score DESC NULLS LAST) = 1),
v AS (SELECT student_id, avg(100.0 * CAST(trim(score) AS DOUBLE) / max_score) AS avg_pct FROM r
      WHERE regexp_full_match(trim(score), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)')
        AND CAST(trim(score) AS DOUBLE) BETWEEN 0 AND max_score AND student_id IS NOT NULL GROUP BY 1)
SELECT cs.student_id, coalesce(s.scans, 0) AS scans,
       CASE WHEN s.scans > 0 THEN s.a / s.scans END AS absent_rate,
       CASE WHEN s.scans > 0 THEN s.l / s.scans END AS late_rate, v.avg_pct,
       (CASE WHEN s.scans > 0 THEN s.a / s.scans END) > 0.1 OR v.avg_pct < 60 AS at_risk
FROM cs LEFT JOIN s USING (student_id) LEFT JOIN v USING (student_id)"""


def _hourly_peaks(attendance):
    s = first_scans(attendance, ["gate", "scanned_at"]).select(
        "gate", F.to_date("scanned_at").alias("day"), F.hour("scanned_at").alias("hour"))
    per_hour = s.groupBy("gate", "day", "hour").agg(F.count(F.lit(1)).alias("n"))
    # The busiest hour of a day is the largest count, the earlier hour on a tie:
    # the greatest (count, -hour) pair, found by aggregation (24 rows a day at most).
    best = F.max(F.struct("n", (-F.col("hour")).alias("neg_hour")))
    per_day = per_hour.groupBy("gate", "day").agg(best.alias("_best"), F.sum("n").alias("day_scans"))
    return per_day.select(
        "gate", "day", (-F.col("_best.neg_hour")).cast("int").alias("peak_hour"),
        F.col("_best.n").alias("peak_scans"), F.col("day_scans").cast("long").alias("day_scans"),
        (F.col("_best.n") / F.col("day_scans")).alias("share"))


def gate_hourly_peaks(spark: SparkSession, base: str) -> DataFrame:
    """Per gate and day: the busiest hour of scan time, its scans and its share of the day's scans.

    Each scan counts once (its first delivery); on a tie the earlier hour wins.
    """
    return code_query(spark, base, ["attendance"], _hourly_peaks, "gate_hourly_peaks")


GATE_HOURLY_PEAKS_SQL = f"""WITH {first_scans_cte("gate", "scanned_at")},
h AS (SELECT gate, CAST(scanned_at AS DATE) AS day, hour(scanned_at) AS hr, count(*) AS n FROM first_scans
      GROUP BY 1, 2, 3)
SELECT gate, day, CAST(arg_max(hr, (n, -hr)) AS INTEGER) AS peak_hour, max(n) AS peak_scans,
       CAST(sum(n) AS BIGINT) AS day_scans, max(n) / sum(n) AS share
FROM h GROUP BY gate, day"""
