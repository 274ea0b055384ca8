"""Roster jobs: the CSV exchange job, raw export parsing, cleaning, snapshots,
history and identity resolution.

The roster table keeps every version of a student (class moves, new e-mail)
and some exact repeats; the current row of a student is its latest
``updated_at`` (:func:`current_students`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchflow.functions import class_key, collapse_spaces, email_hash, initials, name_key, parse_int_part
from batchflow.operators import broadcast_if_small, connected_components, cut_lineage
from batchflow.paths import fresh_dir
from batchflow.pipeline import run
from batchflow.plans.common import CURRENT_STUDENTS_CTE, STUDENT_COLUMNS, code_query, current_students, table_job
from batchflow.plans.io import CSV_TEXT_OPTIONS, read_back
from batchflow.sources import table_sources
from batchflow.spec import CodeStep, Job, Sink, Source, SqlStep

# --- the roster/class exchange job --------------------------------------------------

ROSTER_CSV_READ = {**CSV_TEXT_OPTIONS, "delimiter": ",", "multiLine": "true"}
PIPE_CSV = {**CSV_TEXT_OPTIONS, "delimiter": "|", "multiLine": "true"}

# The filter compares text with a number.  Legacy (non-ANSI) cast rules make a
# dirty age such as 'abc' or '' compare as null (row dropped) instead of
# failing the whole job; '10.5' compares as 10.
LEGACY_CASTS = {"spark.sql.ansi.enabled": "false"}

OLDER_THAN_NINE = "SELECT * FROM roster WHERE CAST(age AS INT) > 9"


def join_class(students: DataFrame, register: DataFrame) -> DataFrame:
    """Left join on the class text as stored: class first, then the student, then the class columns."""
    return students.join(register, "class", "left")


def roster_class_job(students_csv: str, classes_csv: str, roster_target: str, joined_target: str, multi_line: bool = True) -> Job:
    """The exchange job: read roster and class CSV exports, keep students older than
    nine, left-join their class, and write the roster and the joined rows as
    pipe-delimited CSV, replacing earlier output.

    Exports whose fields hold no line breaks can be read with ``multi_line``
    off, which lets Spark split large files among tasks.
    """
    read = {**ROSTER_CSV_READ, "multiLine": str(multi_line).lower()}
    return Job(
        sources=(Source(path=students_csv, format="csv", options=read, output_df="roster", output_alias="roster"),
                 Source(path=classes_csv, format="csv", options=read, output_df="register")),
        processors=(SqlStep(text=OLDER_THAN_NINE, output_df="older"),
                    CodeStep(inputs=("older", "register"), fn=join_class, output_df="with_class")),
        sinks=(Sink(frame="roster", target=roster_target, format="csv", options=PIPE_CSV),
               Sink(frame="with_class", target=joined_target, format="csv", options=PIPE_CSV)),
        settings=LEGACY_CASTS,
        name="roster_class_report",
    )


def read_pipe_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read pipe-delimited CSV output with a header; all text unless a schema is given."""
    return read_back(spark, path, fmt="csv", schema=schema, options=PIPE_CSV, settings={})


def run_roster_class_report(spark: SparkSession, students_csv: str, classes_csv: str, out_dir: str) -> DataFrame:
    """Run the exchange job into ``out_dir`` and return the joined output read back."""
    run(spark, roster_class_job(students_csv, classes_csv, f"{out_dir}/roster", f"{out_dir}/with_class"))
    return read_pipe_csv(spark, f"{out_dir}/with_class")


def roster_csv_export(spark: SparkSession, base: str) -> DataFrame:
    """Write the whole roster as pipe-delimited CSV with a header; read it back with the table's schema."""
    target = fresh_dir(spark, "roster_csv_export")
    frames = table_job(spark, base, ["students"], [],
                       [Sink(frame="students", target=target, format="csv", options=PIPE_CSV)],
                       name="roster_csv_export")
    return read_pipe_csv(spark, target, schema=frames["students"].schema)


# The CSV round trip turns empty text into null.
ROSTER_CSV_EXPORT_SQL = """SELECT student_id, nullif(name, '') AS name, nullif(class, '') AS class,
  nullif(age, '') AS age, nullif(email, '') AS email, nullif(city, '') AS city, enrolled_at, updated_at, withdrew
FROM students"""

CUSTOMER_SLICE_SCHEMA = ("n_nationkey int, c_custkey bigint, c_name string, c_acctbal double, "
                         "n_name string, n_regionkey int")


def customer_nation_slice(spark: SparkSession, base: str) -> DataFrame:
    """Well-funded customers left-joined to the nations of the first three regions.

    The exchange job's shape on the shared tables: a SQL filter step, a code
    join step, a pipe-CSV sink read back with its schema.
    """
    target = fresh_dir(spark, "customer_nation_slice")
    job = Job(
        sources=(Source(path=f"{base}/customer.parquet", output_alias="customer"),
                 Source(path=f"{base}/nation.parquet", output_df="nation")),
        processors=(
            SqlStep(text="SELECT c_custkey, c_name, c_nationkey AS n_nationkey, c_acctbal "
                         "FROM customer WHERE c_acctbal > 1000", output_df="funded"),
            CodeStep(inputs=("funded", "nation"), output_df="out",
                     fn=lambda c, n: c.join(n.where(F.col("n_regionkey") < 3), ["n_nationkey"], "left_outer")),
        ),
        sinks=(Sink(frame="out", target=target, format="csv", options=PIPE_CSV),),
        name="customer_nation_slice")
    run(spark, job)
    return read_pipe_csv(spark, target, schema=CUSTOMER_SLICE_SCHEMA)


CUSTOMER_NATION_SLICE_SQL = """SELECT c.c_nationkey AS n_nationkey, c.c_custkey, c.c_name, c.c_acctbal, n.n_name, n.n_regionkey
FROM customer c LEFT JOIN (SELECT * FROM nation WHERE n_regionkey < 3) n ON n.n_nationkey = c.c_nationkey
WHERE c.c_acctbal > 1000"""


# --- raw roster export files ---------------------------------------------------------------

# One CSV field: a double-quoted run (with "" for a quote) and whatever follows it, or a run without commas.
# Possessive repeats never go back, so fields of any length need no deep stack.
_CSV_FIELD = r'(?:^|,)("(?:[^"]++|"")*+"[^,]*+|[^,]*+)'


def _unquote(f):
    quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
    inner = F.regexp_replace(F.substring(f, F.lit(2), F.length(f) - 2), '""', '"')
    value = F.when(quoted, inner).otherwise(f)
    return F.when(value == "", F.lit(None).cast("string")).otherwise(value)


def tokenize_export_lines(lines: DataFrame) -> DataFrame:
    """Split each data line of the roster exports into CSV fields.

    Line 1 of each file is its header and empty lines carry nothing; both are
    skipped.  A trailing carriage return is dropped.  Each remaining line gets
    ``fields`` (unquoted values, empty as null), ``n_fields`` and ``id_ok``
    (the first field is an optional-sign ASCII integer that fits a bigint).
    Lines are independent records, so this runs per row with no shuffle.
    """
    text = F.regexp_replace("line", r"\r$", "")
    d = lines.select("file", "line_no", text.alias("line")).where((F.col("line_no") > 1) & (F.col("line") != ""))
    raw = F.regexp_extract_all("line", F.lit(_CSV_FIELD), 1)
    d = d.withColumn("fields", F.transform(raw, _unquote)).withColumn("n_fields", F.size(raw))
    first = F.col("fields")[0]
    id_ok = F.coalesce(first.rlike(r"^[+-]?[0-9]+$") & first.try_cast("bigint").isNotNull(), F.lit(False))
    return d.withColumn("id_ok", id_ok)


def parsed_export_rows(lines: DataFrame) -> DataFrame:
    """Well-formed export lines as typed roster rows (file, line_no, student_id, name, class, age, email)."""
    return well_formed(tokenize_export_lines(lines))


def quarantined_export_lines(lines: DataFrame) -> DataFrame:
    """Malformed export lines with their file, line number, text and reason."""
    return malformed(tokenize_export_lines(lines))


def well_formed(tokens: DataFrame) -> DataFrame:
    """Typed roster rows from tokenized lines with five fields and an integer id."""
    t = tokens.where((F.col("n_fields") == 5) & F.col("id_ok"))
    f = F.col("fields")
    return t.select("file", "line_no", f[0].cast("bigint").alias("student_id"), f[1].alias("name"),
                    f[2].alias("class"), f[3].alias("age"), f[4].alias("email"))


def malformed(tokens: DataFrame) -> DataFrame:
    """Tokenized lines that are not well formed, with the reason."""
    t = tokens.where((F.col("n_fields") != 5) | ~F.col("id_ok"))
    reason = F.when(F.col("n_fields") != 5, F.lit("field_count")).otherwise(F.lit("bad_id"))
    return t.select("file", "line_no", "line", reason.alias("reason"))


def _ingest(spark: SparkSession, base: str) -> str:
    root = fresh_dir(spark, "roster_csv_ingest")
    table_job(spark, base, ["export_lines"], [
        CodeStep(inputs=("export_lines",), fn=tokenize_export_lines, output_df="tokens", persist=True),
        CodeStep(inputs=("tokens",), fn=well_formed, output_df="rows"),
        CodeStep(inputs=("tokens",), fn=malformed, output_df="quarantine"),
    ], [Sink(frame="rows", target=f"{root}/rows"), Sink(frame="quarantine", target=f"{root}/quarantine")],
        name="roster_csv_ingest")
    return root


def roster_csv_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Parse the raw roster export files into typed rows, written as Parquet and read back.

    Malformed lines go to a quarantine folder written by the same job.
    """
    return read_back(spark, f"{_ingest(spark, base)}/rows")


def roster_csv_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """The quarantine side output of the export ingest: malformed lines and why."""
    return read_back(spark, f"{_ingest(spark, base)}/quarantine")


def _union_distinct(export_lines, students):
    exported = parsed_export_rows(export_lines).select("student_id", "name", "class", "age", "email")
    roster = students.select("email", "age", "class", "name", "student_id")
    return exported.unionByName(roster).distinct()


def roster_union_distinct(spark: SparkSession, base: str) -> DataFrame:
    """Export rows and roster rows combined by column name, each distinct row once."""
    return code_query(spark, base, ["export_lines", "students"], _union_distinct, "roster_union_distinct")


# --- cleaning and normalization -----------------------------------------------------------------

def _typed(students):
    return students.select(
        "student_id", "updated_at", collapse_spaces("name").alias("name_clean"),
        parse_int_part("age").alias("age_int"), class_key("class").alias("class_key"),
        F.when(F.col("email").contains("@"), F.lower(F.substring_index("email", "@", -1))).alias("email_domain"),
        F.coalesce("city", F.lit("unknown")).alias("city_filled"))


def typed_roster(spark: SparkSession, base: str) -> DataFrame:
    """Typed roster columns from raw text: clean name, integer age, class key, e-mail domain, city."""
    return code_query(spark, base, ["students"], _typed, "typed_roster")


TYPED_ROSTER_SQL = r"""SELECT student_id, updated_at,
  regexp_replace(regexp_replace(name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS name_clean,
  CASE WHEN regexp_full_match(trim(age), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trunc(CAST(trim(age) AS DOUBLE)) AS INTEGER) END AS age_int,
  CASE WHEN trim(class) IS NULL OR trim(class) = '' THEN NULL
       WHEN ltrim(trim(class), '0') = '' THEN '0' ELSE ltrim(trim(class), '0') END AS class_key,
  CASE WHEN email LIKE '%@%' THEN lower(string_split(email, '@')[-1]) END AS email_domain,
  coalesce(city, 'unknown') AS city_filled
FROM students"""


def _normalized(students):
    d = students.select("student_id", "name", "email").distinct()
    key = name_key("name")
    return d.select("student_id", "name", "email", key.alias("name_key")).select(
        "student_id", "name", "email", "name_key", initials("name_key").alias("initials"),
        email_hash("email").alias("email_hash"))


NAME_NORMALIZE_SQL = r"""WITH d AS (SELECT DISTINCT student_id, name, email FROM students),
k AS (SELECT *, nullif(lower(regexp_replace(regexp_replace(nfc_normalize(name), '^\s+|\s+$', '', 'g'),
                                            '\s+', ' ', 'g')), '') AS name_key FROM d)
SELECT student_id, name, email, name_key,
  CASE WHEN name_key IS NOT NULL
       THEN array_to_string(list_transform(string_split(name_key, ' '), lambda w: upper(left(w, 1))), '') END
       AS initials,
  CASE WHEN email IS NOT NULL THEN sha256(lower(trim(email))) END AS email_hash
FROM k"""


def name_normalize(spark: SparkSession, base: str) -> DataFrame:
    """Matching keys for names and e-mails: NFC lower-case name, initials, SHA-256 of the e-mail."""
    return code_query(spark, base, ["students"], _normalized, "name_normalize")


# --- snapshots and history ------------------------------------------------------------------------

SNAPSHOT_COLUMNS = STUDENT_COLUMNS + ("versions",)


SNAPSHOT_TABLE = "student_current_snapshot"


def student_current_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """One current row per student (latest version) with its version count, written as a table.

    The snapshot is written as Parquet and registered in the session catalog
    under ``student_current_snapshot`` (replacing an earlier registration), then
    read back by name.  Rerunning gives the same snapshot: the choice of row is
    deterministic.
    """
    target = fresh_dir(spark, "student_current_snapshot")
    table_job(spark, base, ["students"], [CodeStep(inputs=("students",), fn=current_students, output_df="snapshot")],
              [Sink(frame="snapshot", target=target)], name="student_current_snapshot")
    frames = run(spark, Job(processors=(
        SqlStep(text=f"DROP TABLE IF EXISTS {SNAPSHOT_TABLE}"),
        SqlStep(text=f"CREATE TABLE {SNAPSHOT_TABLE} USING parquet LOCATION '{target}'"),
        SqlStep(text=f"SELECT {', '.join(SNAPSHOT_COLUMNS)} FROM {SNAPSHOT_TABLE}", output_df="snapshot"),
    ), name="student_current_snapshot_table"))
    return frames["snapshot"]


STUDENT_CURRENT_SNAPSHOT_SQL = f"""WITH {CURRENT_STUDENTS_CTE}
SELECT * FROM current_students"""

MERGE_CUTOFF = "2024-01-01 00:00:00"
MERGE_COLUMNS = ("student_id", "name", "class", "age", "email", "updated_at")


def merge_snapshot(base_rows: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert: each student's update row replaces its base row; base-only students stay.

    ``updates`` holds at most one row per student (its latest version in the
    batch).  ``action`` is 'insert' (no base row), 'update' (base and update
    rows) or 'unchanged' (base only).  Merging the same updates again gives the
    same rows.
    """
    b = base_rows.select(*MERGE_COLUMNS).alias("b")
    n = updates.select(*MERGE_COLUMNS).alias("n")
    j = b.join(n, F.col("b.student_id") == F.col("n.student_id"), "full_outer")
    has_new = F.col("n.student_id").isNotNull()
    has_base = F.col("b.student_id").isNotNull()
    cols = [F.when(has_new, F.col(f"n.{c}")).otherwise(F.col(f"b.{c}")).alias(c) for c in MERGE_COLUMNS]
    action = F.when(~has_base, "insert").when(has_new, "update").otherwise("unchanged")
    return j.select(*cols, action.alias("action"))


def student_snapshot_merge(spark: SparkSession, base: str) -> DataFrame:
    """Snapshot as of 2024-01-01, then the later roster versions merged into it.

    The base snapshot is written first; the merge reads it back, joins the
    batch, and writes the new snapshot.
    """
    root = fresh_dir(spark, "student_snapshot_merge")
    cutoff = F.lit(MERGE_CUTOFF).cast("timestamp_ntz")
    table_job(spark, base, ["students"], [CodeStep(
        inputs=("students",), output_df="base",
        fn=lambda s: current_students(s.where(F.col("updated_at") < cutoff)).select(*MERGE_COLUMNS))],
        [Sink(frame="base", target=f"{root}/base")], name="snapshot_base")
    job = Job(sources=table_sources(base, "students") + (Source(path=f"{root}/base", output_df="base"),),
              processors=(CodeStep(inputs=("base", "students"), output_df="merged",
                                   fn=lambda b, s: merge_snapshot(
                                       b, current_students(s.where(F.col("updated_at") >= cutoff)))),),
              sinks=(Sink(frame="merged", target=f"{root}/merged"),), name="snapshot_merge")
    run(spark, job)
    return read_back(spark, f"{root}/merged").select(*MERGE_COLUMNS, "action")


STUDENT_SNAPSHOT_MERGE_SQL = """WITH d AS (SELECT DISTINCT student_id, name, class, age, email, city, enrolled_at, updated_at,
                   withdrew FROM students),
cur AS (SELECT student_id, name, class, age, email, updated_at FROM d QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY
    updated_at DESC, name DESC NULLS LAST, class DESC NULLS LAST, age DESC NULLS LAST, email DESC NULLS LAST, city DESC NULLS LAST, enrolled_at DESC NULLS LAST, withdrew DESC NULLS LAST) = 1),
b AS (SELECT DISTINCT student_id FROM d WHERE updated_at < TIMESTAMP '2024-01-01'),
n AS (SELECT DISTINCT student_id FROM d WHERE updated_at >= TIMESTAMP '2024-01-01')
SELECT cur.*, CASE WHEN b.student_id IS NULL THEN 'insert' WHEN n.student_id IS NOT NULL THEN 'update'
                   ELSE 'unchanged' END AS action
FROM cur LEFT JOIN b USING (student_id) LEFT JOIN n USING (student_id)"""


def _transfers(students):
    d = students.select("student_id", "updated_at", class_key("class").alias("class_key")).distinct()
    # Versions are ordered by time; the class key settles a tie, so the order never depends on the run.
    w = Window.partitionBy("student_id").orderBy("updated_at", "class_key")
    prev = F.lag("class_key").over(w)
    first = F.row_number().over(w) == 1
    return d.select("student_id", F.col("updated_at").alias("moved_at"), prev.alias("from_class"),
                    F.col("class_key").alias("to_class"), first.alias("_first")).where(
        ~F.col("_first") & ~F.col("from_class").eqNullSafe(F.col("to_class"))).drop("_first")


def class_transfer_history(spark: SparkSession, base: str) -> DataFrame:
    """Every class change in the roster history: when, from which class and to which."""
    return code_query(spark, base, ["students"], _transfers, "class_transfer_history")


CLASS_TRANSFER_HISTORY_SQL = """WITH d AS (SELECT DISTINCT student_id, updated_at,
   CASE WHEN trim(class) IS NULL OR trim(class) = '' THEN NULL
        WHEN ltrim(trim(class), '0') = '' THEN '0' ELSE ltrim(trim(class), '0') END AS class_key
   FROM (SELECT DISTINCT * FROM students)),
l AS (SELECT student_id, updated_at AS moved_at, lag(class_key) OVER w AS from_class, class_key AS to_class,
             row_number() OVER w AS rn FROM d
      WINDOW w AS (PARTITION BY student_id ORDER BY updated_at, class_key NULLS FIRST))
SELECT student_id, moved_at, from_class, to_class FROM l
WHERE rn > 1 AND from_class IS DISTINCT FROM to_class"""


# Rows in one file of the partitioned roster; a class and age with more students gets several.
ROWS_PER_FILE = 1_000_000


def partitioned_sink_two_levels(spark: SparkSession, base: str) -> DataFrame:
    """Write the current roster partitioned by class and then age; count rows per folder.

    Partition values are written as stored and read back as text, with no
    type inference; null and empty values share the default partition.
    """
    target = fresh_dir(spark, "partitioned_sink_two_levels")
    table_job(spark, base, ["students"], [CodeStep(
        inputs=("students",), fn=lambda s, spark: cut_lineage(spark, current_students(s), "snapshot"), output_df="snapshot")],
              [Sink(frame="snapshot", target=target, partition_by=("class", "age"), one_file_per_partition=True, rows_per_file=ROWS_PER_FILE)],
              name="partitioned_sink_two_levels")
    back = read_back(spark, target)
    return back.groupBy("class", "age").agg(F.count(F.lit(1)).alias("n_rows"))


PARTITIONED_SINK_TWO_LEVELS_SQL = f"""WITH {CURRENT_STUDENTS_CTE}
SELECT nullif(class, '') AS class, nullif(age, '') AS age, count(*) AS n_rows FROM current_students GROUP BY 1, 2"""


# --- identity resolution and sampling ----------------------------------------------------------------

def identity_links(students: DataFrame) -> DataFrame:
    """Edges (src, dst) linking roster ids that share an e-mail or a name key with an enrolment time.

    Every id in a group sharing a key is linked to the group's smallest id (a
    star, never all pairs), which keeps the edge count linear in the rows.
    """
    d = students.select("student_id", F.lower(F.trim("email")).alias("email_key"), name_key("name").alias("nk"),
                        "enrolled_at").where(F.col("student_id").isNotNull())
    by_email = d.where(F.col("email_key").isNotNull() & (F.col("email_key") != "")).select(
        "student_id", F.col("email_key").alias("k"))
    by_name = d.where(F.col("nk").isNotNull() & F.col("enrolled_at").isNotNull()).select(
        "student_id", F.concat_ws("\u0001", "nk", F.col("enrolled_at").cast("string")).alias("k"))
    edges = []
    for keyed in (by_email, by_name):
        keyed = keyed.distinct()
        hub = keyed.groupBy("k").agg(F.min("student_id").alias("dst"))
        edges.append(keyed.join(hub, "k").select(F.col("student_id").alias("src"), "dst"))
    return edges[0].unionByName(edges[1])


def resolve_identities(spark: SparkSession, students: DataFrame) -> DataFrame:
    """One row per roster id: group_id (smallest id of its linked component) and group_size."""
    nodes = students.select(F.col("student_id").alias("id")).where(F.col("id").isNotNull())
    labels = connected_components(spark, nodes, identity_links(students))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "component").select(F.col("id").alias("student_id"),
                                                  F.col("component").alias("group_id"), "group_size")


def student_identity_resolution(spark: SparkSession, base: str) -> DataFrame:
    """Roster ids that are the same person, linked transitively by e-mail or name and enrolment time."""
    frames = table_job(spark, base, ["students"], [CodeStep(
        inputs=("students",), fn=lambda s, spark: resolve_identities(spark, s), output_df="groups")],
        name="student_identity_resolution")
    return frames["groups"]


SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 20240101


def bernoulli_sample(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``, decided by a seeded hash of ``key``.

    The choice depends only on the key and the seed, so a rerun (or a retried
    task) picks the same rows regardless of partitioning.
    """
    bits = F.xxhash64(F.col(key), F.lit(seed)).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))
    u = bits / F.lit(float(0x7FFFFFFFFFFFFFFF))
    return df.where(u < F.lit(fraction))


def _stratified(students):
    cur = current_students(students).select("student_id", class_key("class").alias("class_key"), "name")
    # The same fraction in every stratum: an independent draw per student is a
    # stratified sample with proportional allocation.
    return bernoulli_sample(cur, "student_id", SAMPLE_FRACTION, SAMPLE_SEED)


def class_stratified_sample(spark: SparkSession, base: str) -> DataFrame:
    """A 10% sample of current students drawn independently within every class, for audits."""
    return code_query(spark, base, ["students"], _stratified, "class_stratified_sample")


# --- text and JSON sources ------------------------------------------------------------------------------

def with_byte_order_marks(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """``lines`` of text files, split at line feeds, with the byte-order marks that Spark's reader drops.

    The reader gives large files to several tasks, and leaves out a mark at the
    start of a file.  Such a file has more bytes than its lines account for
    (one fewer is missing if the last line has no end), so its first line gets
    the mark back.  ``lines`` comes straight from the reader.
    """
    stored = cut_lineage(spark, lines.select("*", F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_size").alias("_size"),
                                             F.monotonically_increasing_id().alias("_at"), F.col("_metadata.file_block_start").alias("_block")), "lines")
    files = stored.groupBy("_path").agg((F.max("_size") - F.sum(F.octet_length("value") + 1)).alias("_missing"), F.min(F.struct("_block", "_at"))["_at"].alias("_first"))
    marked = broadcast_if_small(files.where("_missing >= 2").select(F.col("_first").alias("_at"), F.lit("\ufeff").alias("_mark")))
    value = F.concat(F.coalesce("_mark", F.lit("")), "value").alias("value")
    return stored.join(marked, "_at", "left").select(*[value if c == "value" else c for c in lines.columns])


def text_lines_scan(spark: SparkSession, base: str) -> DataFrame:
    """Write each export file as plain text and read all files back as a text source.

    Files are written under ``file=<name>`` folders, so the file name comes
    back as a partition value.  Byte-order marks are kept; a carriage return at
    the end of a line isn't part of ``value``.
    """
    target = fresh_dir(spark, "text_lines_scan")
    table_job(spark, base, ["export_lines"], [CodeStep(
        inputs=("export_lines",), output_df="lines",
        fn=lambda e: e.repartition("file").sortWithinPartitions("file", "line_no").select("file", "line"))],
        [Sink(frame="lines", target=target, format="text", partition_by=("file",))], name="text_lines_write")
    lines = with_byte_order_marks(spark, read_back(spark, target, fmt="text", options={"lineSep": "\n"}))
    return lines.select("file", F.regexp_replace("value", r"\r$", "").alias("value"))


TEXT_LINES_SCAN_SQL = r"""SELECT file, regexp_replace(line, '\r$', '') AS value FROM export_lines"""


def json_scan_inferred(spark: SparkSession, base: str) -> DataFrame:
    """Write the class register as JSON lines (nulls omitted) and read it back with inferred types."""
    target = fresh_dir(spark, "json_scan_inferred")
    table_job(spark, base, ["classes"], [], [Sink(frame="classes", target=target, format="json")],
              name="json_write")
    return read_back(spark, target, fmt="json", settings={})


JSON_SCAN_INFERRED_SQL = "SELECT average, CAST(capacity AS BIGINT) AS capacity, class, room, teacher FROM classes"
