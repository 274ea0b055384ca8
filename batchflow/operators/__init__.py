"""Reusable DataFrame operators: keyed deduplication, size-checked broadcast,
interval and as-of joins, gaps and islands, crossed effects, ranks, connected components and lineage cuts."""

from batchflow.operators.asof import asof_join
from batchflow.operators.effects import effect_cells, left_effects, overall_mean, right_effects
from batchflow.operators.keyed import latest_per_key
from batchflow.operators.joins import broadcast_if_small, interval_join
from batchflow.operators.ranking import split_ranks
from batchflow.operators.runs import consecutive_runs, weekday_index
from batchflow.operators.graph import connected_components
from batchflow.operators.lineage import cut_lineage

__all__ = [
    "asof_join",
    "broadcast_if_small",
    "connected_components",
    "consecutive_runs",
    "cut_lineage",
    "effect_cells",
    "interval_join",
    "latest_per_key",
    "left_effects",
    "overall_mean",
    "right_effects",
    "split_ranks",
    "weekday_index",
]
