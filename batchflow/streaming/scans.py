"""Streaming jobs over badge scans.

Scans arrive as files in ``received_at`` order.  The first job keeps the
earliest delivery of each scan (re-deliveries dropped) and appends it to a
*deduplicated scans* folder; the reporting jobs read that folder as a stream,
so each of them sees every scan exactly once:

* gate counts: 15-minute tumbling windows with a lateness limit,
* late quarantine: the scans that limit rejects,
* class occupancy: one-hour windows sliding every 15 minutes,
* badge sessions: session windows with a 30-minute gap,
* presence: the in/out state of each badge holder,
* daily kind counts: running totals per day and kind, without a lateness limit.

Event times are wall-clock ``TIMESTAMP_NTZ`` values; watermarks need instants,
so they are mapped to instants as if in UTC (and back for output), which keeps
window alignment on the wall clock regardless of the session time zone.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from batchflow.functions import PAYLOAD_SETTINGS, class_key, kind_key, parse_payload
from batchflow.operators import latest_per_key
from batchflow.pipeline import engine_settings
from batchflow.streaming.batch_log import (
    BATCH_COLUMN,
    read_latest,
    read_partitions,
    read_rows,
    write_batch,
    write_batch_by,
)

SCAN_SCHEMA = ("scan_id bigint, student_id bigint, class string, gate string, kind string, "
               "scanned_at timestamp_ntz, received_at timestamp_ntz, payload string")
SCAN_COLUMNS = ("scan_id", "student_id", "class", "gate", "kind", "scanned_at", "received_at")
STORED_SCAN_SCHEMA = ("scan_id bigint, student_id bigint, class string, gate string, kind string, "
                      "scanned_at timestamp_ntz, received_at timestamp_ntz")
ARRIVAL_DAY = "arrival_day"
DEDUP_SCHEMA = ("scan_id bigint, student_id bigint, class string, gate string, kind string, "
                f"scanned_at timestamp_ntz, received_at timestamp_ntz, {ARRIVAL_DAY} date, {BATCH_COLUMN} int")

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def as_instant(c: str) -> Column:
    """A wall-clock TIMESTAMP_NTZ as an instant (read as UTC), usable for watermarks and windows."""
    return F.timestamp_micros(F.expr(f"timestampdiff(MICROSECOND, {_EPOCH}, {c})"))


def scan_stream(spark: SparkSession, folder: str, files_per_batch: int = 1, fmt: str = "parquet",
                schema: str = SCAN_SCHEMA) -> DataFrame:
    """Stream the scan files under ``folder`` (sub-folders included), oldest file first, with a declared schema."""
    return (spark.readStream.format(fmt).schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .option("recursiveFileLookup", "true").load(folder))


def _start(df: DataFrame, checkpoint: str, mode: str, batch_fn=None, path: str | None = None,
           available_now: bool = True, name: str | None = None) -> StreamingQuery:
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="0 seconds")
    if batch_fn is not None:
        return w.foreachBatch(batch_fn).start()
    return w.format("parquet").start(path)


# --- deduplication -----------------------------------------------------------------

def first_arrivals(spark: SparkSession, target: str, horizon: str = "2 days"):
    """A ``foreachBatch`` function appending each scan's earliest delivery once.

    Within the micro-batch, the earliest delivery per ``scan_id`` is kept
    (an aggregation that combines map-side).  Scans already written by an
    earlier batch are removed by an anti join against the output of the last
    ``horizon`` of arrival time only: re-deliveries come within a day, so
    older output is never read.  Each batch writes one folder under the day
    of its latest arrival; batches come in arrival order, so every batch that
    can hold a recent scan sits under a day from ``oldest - horizon`` on, and
    the lookup lists only those folders however long the stream has run.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        # Not cached: reading the arrival times alone first costs less than storing every column.
        batch = batch.select(*SCAN_COLUMNS)
        span = batch.agg(F.min("received_at").alias("lo"), F.max("received_at").alias("hi")).first()
        if span["lo"] is None:
            return
        lo = span["lo"] - _horizon(horizon)
        # Earlier batches may end a little after this one starts when arrivals are
        # slightly out of order, so the folders looked at run one horizon past it too.
        hi = span["hi"] + _horizon(horizon)
        days = [str(lo.date() + timedelta(days=i)) for i in range((hi.date() - lo.date()).days + 1)]
        first = latest_per_key(batch, ["scan_id"], ["received_at"], earliest=True)
        prior = read_partitions(spark, target, ARRIVAL_DAY, days, schema=DEDUP_SCHEMA)
        fresh = first
        if prior is not None:
            seen = prior.where((F.col(BATCH_COLUMN) < batch_id) & (F.col("received_at") >= F.lit(lo))).select(
                "scan_id")
            fresh = first.join(seen, "scan_id", "left_anti")
        write_batch_by(fresh.withColumn(ARRIVAL_DAY, F.lit(span["hi"].date())), target, batch_id, ARRIVAL_DAY)
    return process


def _horizon(text: str) -> timedelta:
    amount, unit = text.split()
    return timedelta(**{unit if unit.endswith("s") else unit + "s": float(amount)})


def start_scan_dedup(spark: SparkSession, source: str, target: str, checkpoint: str, files_per_batch: int = 1,
                     available_now: bool = True) -> StreamingQuery:
    """Stream scan files from ``source`` and append each scan's first delivery to ``target``."""
    return _start(scan_stream(spark, source, files_per_batch), checkpoint, "append",
                  first_arrivals(spark, target), available_now=available_now, name=None)


def dedup_stream(spark: SparkSession, dedup_folder: str, files_per_batch: int = 8) -> DataFrame:
    """Stream the deduplicated scans folder (one row per scan), oldest batch first."""
    return scan_stream(spark, dedup_folder, files_per_batch, schema=STORED_SCAN_SCHEMA)


def _log_batches(target: str, shape=None):
    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(shape(batch) if shape else batch, target, batch_id)
    return process


# --- windows with a lateness limit --------------------------------------------------

LATE_LIMIT = "2 hours"
# The watermark trails the newest event by a little more than the lateness
# limit.  Scans arrive in arrival order and never before they happen, so any
# scan within the limit is still ahead of the watermark when it arrives.
WATERMARK_DELAY = "2 hours 1 minute"


def _windowed(stream: DataFrame, size: str, slide: str | None = None, mode: str = "update") -> DataFrame:
    """Scans with their windows.

    Only ``append`` mode, which needs to know when a window is over, gets a
    watermark.  A watermark drops scans as soon as files of one arrival period
    are read in several batches; in ``update`` mode the lateness limit alone
    decides what counts.
    """
    e = stream.withColumn("_event", as_instant("scanned_at")).withColumn("_arrival", as_instant("received_at"))
    if mode == "append":
        e = e.withWatermark("_event", WATERMARK_DELAY)
    w = F.window("_event", size, slide) if slide else F.window("_event", size)
    return e.withColumn("_w", w)


def _within_limit() -> Column:
    return F.col("_arrival") <= F.col("_w.end") + F.expr(f"INTERVAL {LATE_LIMIT}")


def _window_bounds() -> list[Column]:
    return [_to_ntz("_w.start").alias("window_start"), _to_ntz("_w.end").alias("window_end")]


def _to_ntz(field: str) -> Column:
    """Instant -> wall-clock TIMESTAMP_NTZ (inverse of :func:`as_instant`); ``field`` is SQL text."""
    return F.expr(f"timestampadd(MICROSECOND, unix_micros({field}), {_EPOCH})")


def start_gate_counts(spark: SparkSession, dedup_folder: str, target: str, checkpoint: str,
                      files_per_batch: int = 8, mode: str = "update") -> list[StreamingQuery]:
    """Scans and badge holders per gate and 15-minute window of scan time.

    A scan counts only if it arrived at most two hours after its window
    ended.  Two queries read the same input: one counts scans per window; the
    other keeps each (gate, window, badge) once, by a streaming deduplication,
    and counts those.  No state row holds a set of badges, so a busy gate's
    window never grows into one large value.  In ``update`` mode each
    micro-batch writes the windows it changed, in whatever order files arrive;
    the state keeps all windows.  In ``append`` mode each window is written
    once, when the watermark passes it, and leaves the state store; files must
    then arrive in order, and the newest windows wait for later scans.  Read the result with :func:`read_gate_counts`.
    """
    w = _windowed(dedup_stream(spark, dedup_folder, files_per_batch), "15 minutes", mode=mode).where(_within_limit())
    scans = w.groupBy("gate", "_w").agg(F.count(F.lit(1)).alias("scans"))
    badges = w.where(F.col("student_id").isNotNull()).dropDuplicates(["gate", "_w", "student_id"]).groupBy(
        "gate", "_w").agg(F.count(F.lit(1)).alias("students"))

    def shape(column: str):
        return lambda b: b.select("gate", *_window_bounds(), column)
    return [_start(scans, f"{checkpoint}/scans", mode, _log_batches(f"{target}/scans", shape("scans"))),
            _start(badges, f"{checkpoint}/badges", mode, _log_batches(f"{target}/badges", shape("students")))]


def read_gate_counts(spark: SparkSession, target: str, mode: str = "update") -> DataFrame:
    """The gate window table: scans and distinct badge holders per (gate, window)."""
    keys = ["gate", "window_start", "window_end"]

    def table(part: str) -> DataFrame:
        if mode == "append":
            return read_rows(spark, f"{target}/{part}")
        return read_latest(spark, f"{target}/{part}", keys)
    badges = table("badges")
    return table("scans").join(badges, keys, "left").select(
        *keys, "scans", F.coalesce("students", F.lit(0)).cast("long").alias("students"))


def start_late_quarantine(spark: SparkSession, dedup_folder: str, target: str, checkpoint: str,
                          files_per_batch: int = 8) -> StreamingQuery:
    """Side output of the gate counts: scans that arrived too late for their window.

    Stateless; written by the Parquet file sink, whose commit log makes it exactly-once.
    """
    w = dedup_stream(spark, dedup_folder, files_per_batch).withColumn("_arrival", as_instant("received_at")).withColumn(
        "_w", F.window(as_instant("scanned_at"), "15 minutes"))
    late = w.where(~_within_limit()).select(
        "scan_id", "gate", "scanned_at", "received_at",
        ((F.unix_micros("_arrival") - F.unix_micros(F.col("_w.end"))) / F.lit(1e6)).alias("lateness_s"))
    return _start(late, checkpoint, "append", path=target)


def start_class_sliding(spark: SparkSession, dedup_folder: str, target: str, checkpoint: str,
                        files_per_batch: int = 8, mode: str = "update") -> StreamingQuery:
    """Scans per class in one-hour windows sliding every 15 minutes (each scan in four windows).

    The lateness limit applies per window: a scan counts in the windows that
    closed at most two hours before it arrived, and not in older ones.  Modes
    as for :func:`start_gate_counts`.  Read the result with :func:`read_class_sliding`.
    """
    s = dedup_stream(spark, dedup_folder, files_per_batch).withColumn("class_key", class_key("class")).where(
        F.col("class_key").isNotNull())
    w = _windowed(s, "1 hour", "15 minutes", mode).where(_within_limit())
    agg = w.groupBy("class_key", "_w").agg(F.count(F.lit(1)).alias("scans"))

    def shape(b: DataFrame) -> DataFrame:
        return b.select("class_key", *_window_bounds(), "scans")
    return _start(agg, checkpoint, mode, _log_batches(target, shape))


def read_class_sliding(spark: SparkSession, target: str) -> DataFrame:
    """The class window table: a window's count only grows, so its greatest is its latest."""
    return read_rows(spark, target).groupBy("class_key", "window_start", "window_end").agg(F.max("scans").alias("scans"))


# Scans exactly 30 minutes apart are in two sessions, while windows that touch would be merged.
SESSION_GAP = "1799999999 microseconds"


def start_badge_sessions(spark: SparkSession, dedup_folder: str, target: str, checkpoint: str,
                         files_per_batch: int = 8, mode: str = "update", watermark: str = "7 days") -> StreamingQuery:
    """Sessions per badge: runs of scans less than 30 minutes apart.

    In ``update`` mode each micro-batch writes the sessions of its own scans,
    and :func:`read_badge_sessions` joins those that meet: nothing is dropped,
    and a batch costs as much as its scans, however many sessions there are.
    ``complete`` mode restates every session each batch.  In ``append`` mode
    sessions are emitted once closed, and scans later than ``watermark`` are
    dropped.
    """
    s = dedup_stream(spark, dedup_folder, files_per_batch).where(F.col("student_id").isNotNull()).withColumn(
        "_event", as_instant("scanned_at"))
    if mode == "append":
        s = s.withWatermark("_event", watermark)

    def sessions(scans: DataFrame) -> DataFrame:
        return scans.groupBy("student_id", F.session_window("_event", SESSION_GAP).alias("_w")).agg(
            F.count(F.lit(1)).alias("scans"))

    def shape(b: DataFrame) -> DataFrame:
        return b.withColumn("_end", _to_ntz("_w.end")).select("student_id", _to_ntz("_w.start").alias("session_start"),
                        F.expr("_end + INTERVAL '0.000001' SECOND").alias("session_end"), "scans")
    if mode == "update":
        return _start(s.select("student_id", "_event"), checkpoint, "append",
                      _log_batches(target, lambda b: shape(sessions(b))))
    return _start(sessions(s), checkpoint, mode, _log_batches(target, shape))


def read_badge_sessions(spark: SparkSession, target: str) -> DataFrame:
    """The session table of ``update`` mode: sessions of different micro-batches that meet become one."""
    by_start = Window.partitionBy("student_id").orderBy("session_start")
    open_until = F.max("session_end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(F.col("session_start") < open_until, 0).otherwise(1)
    numbered = read_rows(spark, target).withColumn("_starts", starts).withColumn(
        "_session", F.sum("_starts").over(by_start.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy("student_id", "_session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("scans").alias("scans")).drop("_session")


def start_presence(spark: SparkSession, dedup_folder: str, target: str, checkpoint: str,
                   files_per_batch: int = 8) -> StreamingQuery:
    """Whether each badge holder is inside, updated by every entry and exit scan.

    The state after all scans is the kind of the latest (scanned_at, scan_id)
    entry or exit, so the per-student state is an aggregation (latest event,
    entry and exit counts) that gives the same answer whatever order scans
    arrive in.  Update mode; each batch writes the students it changed.
    """
    s = dedup_stream(spark, dedup_folder, files_per_batch).where(
        F.col("student_id").isNotNull() & (F.col("student_id") != 1)).withColumn("_k", kind_key("kind")).where(
        F.col("_k").isin("in", "late", "out"))
    agg = s.groupBy("student_id").agg(
        F.max(F.struct("scanned_at", "scan_id", (F.col("_k") != "out").alias("inside"))).alias("_last"),
        F.count(F.when(F.col("_k") != "out", 1)).alias("entries"),
        F.count(F.when(F.col("_k") == "out", 1)).alias("exits"))

    def shape(b: DataFrame) -> DataFrame:
        return b.select("student_id", F.col("_last.inside").alias("inside"),
                        F.col("_last.scanned_at").alias("last_change"), "entries", "exits")
    return _start(agg, checkpoint, "update", _log_batches(target, shape))


def start_daily_kind_counts(spark: SparkSession, dedup_folder: str, target: str, checkpoint: str,
                            files_per_batch: int = 8) -> StreamingQuery:
    """Running scan totals per day and kind; late scans still update old days (no watermark)."""
    s = dedup_stream(spark, dedup_folder, files_per_batch)
    agg = s.groupBy(F.to_date("scanned_at").alias("day"), kind_key("kind").alias("kind_key")).agg(
        F.count(F.lit(1)).alias("scans"))
    return _start(agg, checkpoint, "update", _log_batches(target))


# --- payload ingest -------------------------------------------------------------------

PARSED_SCAN_COLUMNS = ("scan_id", "student_id", "scanned_at", "payload_ok", "device", "battery", "temp_c", "tags", "note")


def start_json_ingest(spark: SparkSession, source: str, target: str, checkpoint: str,
                      files_per_batch: int = 100) -> StreamingQuery:
    """Parse scans arriving as JSON-lines files (declared schema) and append them as Parquet.

    The checkpoint records every file already read, so a file dropped in
    twice under the same name is read once.
    """
    s = (spark.readStream.schema(SCAN_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
         .option("recursiveFileLookup", "true").option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
         .json(source))
    with engine_settings(spark, PAYLOAD_SETTINGS):
        parsed = s.select("scan_id", "student_id", "scanned_at", *parse_payload("payload"))
        return _start(parsed, checkpoint, "append", path=target)


def run_to_end(query: StreamingQuery | list[StreamingQuery]) -> None:
    """Wait for available-now queries to consume their input, and surface a failure if any."""
    for q in query if isinstance(query, list) else [query]:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"streaming query failed: {q.exception()}")
