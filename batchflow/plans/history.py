"""Jobs about what was true when: the roster at exam time, the register's versions, and results loaded term by term."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchflow.functions import class_key
from batchflow.operators import asof_join, cut_lineage
from batchflow.paths import fresh_dir
from batchflow.plans.common import code_query, current_results, table_job
from batchflow.plans.io import read_back
from batchflow.plans.results import current_results_cte
from batchflow.spec import CodeStep, Sink


# --- class on the result against class on the roster ---------------------------------------------------

def audit_classes(scores: DataFrame, students: DataFrame) -> DataFrame:
    """Each current result with the class that the roster had for its student when it was taken."""
    results = current_results(scores, ["score_id", "student_id", "taken_at", "class_key"]).where("student_id is not null")
    versions = students.select("student_id", F.col("updated_at").alias("roster_since"), class_key("class").alias("roster_class"))
    status = (F.when(F.col("roster_since").isNull(), "not_on_roster")
              .when(F.col("class_key").isNull() | F.col("roster_class").isNull(), "unknown")
              .when(F.col("class_key") == F.col("roster_class"), "match").otherwise("mismatch"))
    found = asof_join(results, versions, "student_id", "taken_at", "roster_since")
    return found.select("score_id", "student_id", "taken_at", "class_key", "roster_class", "roster_since", status.alias("status"))


def result_class_audit(spark: SparkSession, base: str) -> DataFrame:
    """Check the class recorded on each exam result against the student's class on the roster at that time."""
    return code_query(spark, base, ["scores", "students"], audit_classes, "result_class_audit")


RESULT_CLASS_AUDIT_SQL = f"""WITH {current_results_cte("score_id", "student_id", "taken_at", "class_key")},
roster AS (SELECT student_id, updated_at AS roster_since,
    max(CASE WHEN trim(class) = '' THEN NULL WHEN ltrim(trim(class), '0') = '' THEN '0' ELSE ltrim(trim(class), '0') END) AS roster_class
  FROM students GROUP BY 1, 2)
SELECT r.score_id, r.student_id, r.taken_at, r.class_key, v.roster_class, v.roster_since,
  CASE WHEN v.roster_since IS NULL THEN 'not_on_roster' WHEN r.class_key IS NULL OR v.roster_class IS NULL THEN 'unknown'
       WHEN r.class_key = v.roster_class THEN 'match' ELSE 'mismatch' END AS status
FROM current_results r ASOF LEFT JOIN roster v ON r.student_id = v.student_id AND r.taken_at >= v.roster_since
WHERE r.student_id IS NOT NULL"""


# --- versions of the class register --------------------------------------------------------------------

REGISTER_COLUMNS = ("class", "teacher", "average", "valid_from", "valid_to", "is_current")


def register_versions(exports: DataFrame) -> DataFrame:
    """A row per version of each class: a longest run of consecutive exports that list it with the same teacher and average.

    The last entry of a class in an export counts, so rows that are loaded
    twice change nothing.  An export that doesn't list the class ends its version.
    """
    dates = exports.select("exported_at").distinct()  # one per export, so numbering them in one task is no burden
    in_time = Window.orderBy("exported_at")
    dates = dates.select("exported_at", F.row_number().over(in_time).alias("number"), F.lead("exported_at").over(in_time).alias("next_export"))
    listed = exports.groupBy("class", "exported_at").agg(F.max(F.struct("entry_id", "teacher", "average")).alias("entry"))
    listed = listed.join(dates, "exported_at").select("class", "entry.teacher", "entry.average", "exported_at", "number", "next_export")
    by_class = Window.partitionBy("class").orderBy("number")
    same = ((F.lag("number").over(by_class) == F.col("number") - 1) & F.lag("teacher").over(by_class).eqNullSafe(F.col("teacher"))
            & F.lag("average").over(by_class).eqNullSafe(F.col("average")))
    runs = listed.withColumn("opens", F.when(F.coalesce(same, F.lit(False)), 0).otherwise(1))
    runs = runs.withColumn("version", F.sum("opens").over(by_class))
    ends = F.max(F.struct("number", "next_export"))["next_export"]
    versions = runs.groupBy("class", "version").agg(F.first("teacher").alias("teacher"), F.first("average").alias("average"),
                                                    F.min("exported_at").alias("valid_from"), ends.alias("valid_to"))
    return versions.withColumn("is_current", F.col("valid_to").isNull()).select(*REGISTER_COLUMNS)


def class_register_changes(spark: SparkSession, base: str) -> DataFrame:
    """How each class's teacher and reported average changed between exports, as a slowly changing dimension (type 2)."""
    target = fresh_dir(spark, "class_register")
    table_job(spark, base, ["class_exports"], [CodeStep(inputs=("class_exports",), fn=register_versions, output_df="versions")],
              [Sink(frame="versions", target=target)], name="class_register_changes")
    return read_back(spark, target)


CLASS_REGISTER_CHANGES_SQL = """WITH dates AS (
  SELECT exported_at, row_number() OVER (ORDER BY exported_at) AS number, lead(exported_at) OVER (ORDER BY exported_at) AS next_export
  FROM (SELECT DISTINCT exported_at FROM class_exports)),
listed AS (SELECT * FROM class_exports JOIN dates USING (exported_at)
  QUALIFY row_number() OVER (PARTITION BY class, exported_at ORDER BY entry_id DESC) = 1),
changes AS (SELECT *, lag(number) OVER w IS DISTINCT FROM number - 1 OR lag(teacher) OVER w IS DISTINCT FROM teacher
    OR lag(average) OVER w IS DISTINCT FROM average AS opens
  FROM listed WINDOW w AS (PARTITION BY class ORDER BY number)),
versions AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY class ORDER BY number) AS version FROM changes)
SELECT class, any_value(teacher) AS teacher, any_value(average) AS average, min(exported_at) AS valid_from,
  arg_max(struct_pack(at := next_export), number).at AS valid_to, arg_max(struct_pack(at := next_export), number).at IS NULL AS is_current
FROM versions GROUP BY class, version"""


# --- class sizes -----------------------------------------------------------------------------------------

VISITOR_BADGE = 1


def class_sizes(exports: DataFrame, students: DataFrame) -> DataFrame:
    """How many students each class had at every export of the register.

    Roster rows become moves into and out of classes.  Moves are summed per class
    and export, so adding them up in time takes a class no more rows than there are exports.
    """
    dates = exports.select("exported_at").distinct()
    dates = dates.select("exported_at", F.lead("exported_at").over(Window.orderBy("exported_at")).alias("next_export"), F.lit(0).alias("_all"))
    first = dates.agg(F.min("exported_at").alias("_first"))
    roster = students.where(F.col("student_id") != VISITOR_BADGE).groupBy("student_id", "updated_at").agg(F.max(class_key("class")).alias("code"))
    roster = roster.withColumn("left", F.lag("code").over(Window.partitionBy("student_id").orderBy("updated_at")))
    moves = roster.select("code", "updated_at", F.lit(1).alias("change")).union(roster.select("left", "updated_at", F.lit(-1)))
    moves = moves.where("code is not null").groupBy("code", "updated_at").agg(F.sum("change").alias("change")).withColumn("_all", F.lit(0))
    # A move shows in the first export that isn't before it.
    seen = asof_join(moves, dates, "_all", "updated_at", "exported_at").join(F.broadcast(first))
    shows = F.when(F.col("exported_at").isNull(), F.col("_first")).when(F.col("exported_at") == F.col("updated_at"), F.col("exported_at")).otherwise(F.col("next_export"))
    changes = seen.select("code", shows.alias("since"), "change").where("since is not null").groupBy("code", "since").agg(F.sum("change").alias("change"))
    sizes = changes.select("code", "since", F.sum("change").over(Window.partitionBy("code").orderBy("since")).alias("students"))
    listed = exports.groupBy("class", "exported_at").agg(F.max(F.struct("entry_id", "capacity"))["capacity"].alias("capacity"))
    found = asof_join(listed.withColumn("code", class_key("class")), sizes, "code", "exported_at", "since")
    count = F.coalesce("students", F.lit(0))
    return found.select("exported_at", "class", "capacity", count.alias("students"), (count > F.col("capacity")).alias("over_capacity"))


def class_size_history(spark: SparkSession, base: str) -> DataFrame:
    """Students per class at every export of the register, and whether that was over the class's capacity."""
    return code_query(spark, base, ["class_exports", "students"], class_sizes, "class_size_history")


CLASS_SIZE_HISTORY_SQL = """WITH listed AS (
  SELECT *, CASE WHEN trim(class) = '' THEN NULL WHEN ltrim(trim(class), '0') = '' THEN '0' ELSE ltrim(trim(class), '0') END AS code
  FROM class_exports QUALIFY row_number() OVER (PARTITION BY class, exported_at ORDER BY entry_id DESC) = 1),
roster AS (SELECT student_id, updated_at,
    max(CASE WHEN trim(class) = '' THEN NULL WHEN ltrim(trim(class), '0') = '' THEN '0' ELSE ltrim(trim(class), '0') END) AS code
  FROM students WHERE student_id <> 1 GROUP BY 1, 2),
stays AS (SELECT *, lead(updated_at) OVER (PARTITION BY student_id ORDER BY updated_at) AS until FROM roster)
SELECT exported_at, class, capacity, count(student_id) AS students, count(student_id) > capacity AS over_capacity
FROM listed LEFT JOIN stays ON listed.code = stays.code AND updated_at <= exported_at AND (until IS NULL OR until > exported_at)
GROUP BY exported_at, class, capacity"""


# --- results loaded term by term -----------------------------------------------------------------------

def _quoted(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def load_term(spark: SparkSession, results_path: str, table: str, term: str, earlier: Sequence[str]) -> None:
    """Add one term's class averages to a catalog table, or replace them; other terms stay as they are.

    ``results_path`` holds clean results partitioned by term.  ``earlier`` lists
    the terms before this one, oldest first: the class's average in the latest
    of them that the table holds becomes ``prev_avg_pct``.
    """
    results = read_back(spark, results_path).where((F.col("term") == term) & F.col("valid") & F.col("class_key").isNotNull())
    own = results.groupBy("class_key").agg(F.count("*").alias("n"), F.avg("pct").alias("avg_pct"))
    order = F.array_position(F.array(*[F.lit(t) for t in earlier]).cast("array<string>"), F.col("term"))
    loaded = spark.table(table).where(order > 0).groupBy("class_key").agg(F.max(F.struct(order.alias("at"), "avg_pct"))["avg_pct"].alias("prev_avg_pct"))
    rows = cut_lineage(spark, own.join(loaded, "class_key", "left"), "term")  # the table has been read before it is written
    rows.createOrReplaceTempView("term_rows")
    spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (term = {_quoted(term)}) SELECT class_key, n, avg_pct, prev_avg_pct FROM term_rows")


def term_history_load(spark: SparkSession, base: str) -> DataFrame:
    """Class averages per term in a catalog table that grows by one job run a term.

    Each run has a session of its own and finds the table by name.  Terms are
    few, and each run reads only its term's results.
    """
    table, results_path = f"term_history_{fresh_dir(spark, 'x')[-12:]}", fresh_dir(spark, "results_by_term")
    frames = table_job(spark, base, ["scores", "terms"], [CodeStep(
        inputs=("scores",), fn=lambda s: current_results(s, ["class_key", "term", "valid", "pct"]), output_df="results")],
        [Sink(frame="results", target=results_path, partition_by=("term",))], name="results_by_term")
    terms = [r["term"] for r in frames["terms"].select("term", "starts_at").distinct().orderBy("starts_at", "term").collect()]
    spark.sql(f"CREATE TABLE {table} (class_key STRING, n BIGINT, avg_pct DOUBLE, prev_avg_pct DOUBLE, term STRING)"
              f" USING parquet PARTITIONED BY (term) LOCATION {_quoted(fresh_dir(spark, table))}")
    for i, term in enumerate(terms):
        load_term(spark.newSession(), results_path, table, term, terms[:i])
    spark.catalog.refreshTable(table)
    return spark.table(table).select("term", "class_key", "n", "avg_pct", "prev_avg_pct")


TERM_HISTORY_LOAD_SQL = f"""WITH {current_results_cte("class_key", "term", "pct")}
SELECT term, class_key, count(*) AS n, avg(pct) AS avg_pct, lag(avg(pct)) OVER (PARTITION BY class_key ORDER BY min(starts_at), term) AS prev_avg_pct
FROM valid_results JOIN terms USING (term) WHERE class_key IS NOT NULL GROUP BY term, class_key"""
