"""Building blocks shared by the school jobs: current results, current roster,
distinct scans, and a one-call runner for table-backed jobs.

The raw tables carry history and re-deliveries.  Every job that needs "the
current result" or "the current student" uses these definitions so that all
reports agree.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchflow.functions import class_key, parse_decimal
from batchflow.operators import latest_per_key
from batchflow.pipeline import run
from batchflow.sources import table_sources
from batchflow.spec import CodeStep, Job, Processor, Sink

RESULT_COLUMNS = ("score_id", "student_id", "class_key", "subject", "term", "taken_at", "graded_at",
                  "points", "valid", "pct")


# Raw score columns in the order that breaks ties between rows of one result
# sharing its latest graded_at (only possible when the data breaks its promises).
SCORE_TIE_ORDER = ("student_id", "class", "subject", "term", "score", "max_score", "taken_at", "grader", "comment")
# Every column current_results can give, and the raw columns each is made from.
RESULT_OUTPUTS = RESULT_COLUMNS + ("class", "max_score", "grader", "comment")
_RAW_OF = {"class_key": ("class",), "points": ("score",), "valid": ("score", "max_score"),
           "pct": ("score", "max_score")}


def up_to_last(order: Sequence[str], needed: Collection[str]) -> tuple[str, ...]:
    """The columns of ``order`` up to the last one that is needed."""
    return tuple(order[:max((i + 1 for i, c in enumerate(order) if c in needed), default=0)])


def result_raw_columns(columns: Sequence[str]) -> tuple[str, ...]:
    """The raw score columns, in tie-break order, that ``columns`` of current results need.

    Those before the last one needed are included, so that all reports choose
    the same row of a result.
    """
    raw = set()
    for c in columns:
        raw.update(_RAW_OF.get(c, (c,)))
    return up_to_last(SCORE_TIE_ORDER, raw)


def current_results(scores: DataFrame, columns: Sequence[str] = RESULT_OUTPUTS) -> DataFrame:
    """One row per ``score_id``: its latest regrade, with the raw score typed.

    ``points`` is the trimmed score as an ASCII decimal (null for 'absent',
    empty or junk); ``valid`` is ``0 <= points <= max_score``; ``pct`` is
    ``100 * points / max_score`` when valid; ``class_key`` is the cleaned class
    code; the raw ``class``, ``max_score``, ``grader`` and ``comment`` may be
    asked for too.  Only the raw columns behind ``columns`` are read, so a
    report on two columns never scans the long comment text.
    """
    columns = list(columns)
    raw = result_raw_columns(columns)
    latest = latest_per_key(scores.select("score_id", "graded_at", *raw), ["score_id"], ["graded_at"])
    points = parse_decimal("score")
    valid = F.coalesce(points.between(F.lit(0.0), F.col("max_score").cast("double")), F.lit(False))
    derived = {
        "class_key": class_key("class"),
        "points": points,
        "valid": valid,
        "pct": F.when(valid, F.lit(100.0) * points / F.col("max_score")),
    }
    return latest.select(*[derived[c].alias(c) if c in derived else F.col(c) for c in columns])


def valid_results(scores: DataFrame, columns: Sequence[str] = RESULT_OUTPUTS) -> DataFrame:
    """Current results whose points lie within the exam's range (``columns`` as in current_results)."""
    return current_results(scores, ["valid", *[c for c in columns if c != "valid"]]).where("valid").select(*columns)


STUDENT_COLUMNS = ("student_id", "name", "class", "age", "email", "city", "enrolled_at", "updated_at",
                   "withdrew")


def current_students(students: DataFrame) -> DataFrame:
    """One row per ``student_id``: its latest version, plus ``versions``, the distinct rows it has.

    Exact repeats are removed first (hashing every column spreads a student
    with many rows), then one aggregation per student picks the greatest
    ``updated_at`` and counts versions, combining map-side.
    """
    distinct = students.select(*STUDENT_COLUMNS).distinct()
    rest = [c for c in STUDENT_COLUMNS if c not in ("student_id", "updated_at")]
    packed = F.struct("updated_at", *rest)
    return distinct.groupBy("student_id").agg(
        F.max(packed).alias("_row"), F.count(F.lit(1)).alias("versions")
    ).select("student_id", *[F.col(f"_row.{c}").alias(c) for c in STUDENT_COLUMNS[1:]], "versions")


# Scan columns in the order that breaks ties between deliveries received at the same time.
SCAN_TIE_ORDER = ("student_id", "class", "gate", "kind", "scanned_at", "payload")


# DuckDB statement of the current roster with version counts, for checks of the jobs below;
# ties fall to the same columns in the same order as current_students.
CURRENT_STUDENTS_CTE = r"""current_students AS (
  SELECT *, count(*) OVER (PARTITION BY student_id) AS versions
  FROM (SELECT DISTINCT student_id, name, class, age, email, city, enrolled_at, updated_at, withdrew
        FROM students) d
  QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY
    updated_at DESC, name DESC NULLS LAST, class DESC NULLS LAST, age DESC NULLS LAST, email DESC NULLS LAST, city DESC NULLS LAST, enrolled_at DESC NULLS LAST, withdrew DESC NULLS LAST) = 1
)"""


def first_scans(attendance: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``scan_id``: its earliest-received delivery.

    Re-deliveries repeat a scan with equal values and a later ``received_at``.
    Only ``columns`` (default: all) are read and returned, with ``scan_id``
    and ``received_at`` always included.
    """
    if columns is None:
        columns = ["scan_id", "received_at", *SCAN_TIE_ORDER]
    keep = [c for c in SCAN_TIE_ORDER if c in columns]
    ties = up_to_last(SCAN_TIE_ORDER, keep)  # so that all reports choose the same delivery
    first = latest_per_key(attendance.select("scan_id", "received_at", *ties), ["scan_id"], ["received_at"],
                           earliest=True)
    return first.select("scan_id", "received_at", *keep)


def table_job(spark: SparkSession, base: str, tables: Sequence[str], processors: Sequence[Processor],
              sinks: Sequence[Sink] = (), settings=None, name: str = "job") -> dict[str, DataFrame]:
    """Run a job whose sources are the named Parquet tables under ``base``."""
    job = Job(sources=table_sources(base, *tables), processors=tuple(processors), sinks=tuple(sinks),
              settings=dict(settings or {}), name=name)
    return run(spark, job)


def code_query(spark: SparkSession, base: str, tables: Sequence[str], fn, name: str, settings=None) -> DataFrame:
    """Run ``fn`` over the named tables as a one-step job and return its frame."""
    frames = table_job(spark, base, tables, [CodeStep(inputs=tuple(tables), fn=fn, output_df=name)], settings=settings, name=name)
    return frames[name]
