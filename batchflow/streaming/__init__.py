"""Structured Streaming jobs: scan deduplication, windowed counts with a
lateness limit, sessions, presence state, running totals, payload ingest and
a keyed results upsert.  Outputs are exactly-once across restarts."""

from batchflow.streaming.batch_log import read_last_batch, read_latest, read_rows
from batchflow.streaming.results import read_results_table, start_results_upsert
from batchflow.streaming.scans import (
    read_badge_sessions,
    read_class_sliding,
    read_gate_counts,
    run_to_end,
    start_badge_sessions,
    start_class_sliding,
    start_daily_kind_counts,
    start_gate_counts,
    start_json_ingest,
    start_late_quarantine,
    start_presence,
    start_scan_dedup,
)

__all__ = [
    "read_badge_sessions",
    "read_class_sliding",
    "read_last_batch",
    "read_latest",
    "read_gate_counts",
    "read_results_table",
    "read_rows",
    "run_to_end",
    "start_badge_sessions",
    "start_class_sliding",
    "start_daily_kind_counts",
    "start_gate_counts",
    "start_json_ingest",
    "start_late_quarantine",
    "start_presence",
    "start_results_upsert",
    "start_scan_dedup",
]
