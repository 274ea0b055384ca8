"""Plan checks: pruning, pushdown and join choices survive the pipeline's steps."""

from __future__ import annotations

from batchflow.plans import attendance, results


def _plan(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_predicates_reach_the_scan(spark, tiny, capsys):
    plan = _plan(attendance.filter_predicates(spark, tiny), capsys)
    pushed = plan[plan.index("PushedFilters"):].split("\n")[0]
    for part in ("IsNotNull(payload)", "StringStartsWith(gate,gate-)", "GreaterThanOrEqual(scanned_at",
                 "LessThanOrEqual(scanned_at", "Not(EqualTo(student_id,1))"):
        assert part in pushed, part


def test_partition_predicates_prune_folders(spark, tiny, capsys):
    plan = _plan(results.partitioned_scan_pruned(spark, tiny), capsys)
    assert "PartitionFilters: [isnotnull(term" in plan and "(term#" in plan and "subject#" in plan


def test_small_register_is_broadcast_and_comments_are_not_read(spark, tiny, capsys):
    plan = _plan(results.results_with_class_small_side(spark, tiny), capsys)
    assert "BroadcastHashJoin" in plan
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas and not any("comment" in s for s in schemas)


def test_keyed_dedup_combines_before_the_shuffle(spark, tiny, capsys):
    plan = _plan(results.class_subject_stats(spark, tiny), capsys)
    assert "partial_max" in plan
    assert "SortMergeJoin" not in plan and "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_interval_join_is_an_equi_join(spark, tiny, capsys):
    plan = _plan(attendance.scans_per_term(spark, tiny), capsys)
    assert "BroadcastHashJoin" in plan or "SortMergeJoin" in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_badge_estimates_are_held_per_day_not_per_badge(spark, tiny, capsys):
    plan = _plan(attendance.daily_badges_approx(spark, tiny), capsys)
    estimating = [step for step in plan.split("\n\n") if "approx_count_distinct(" in step and "Keys [" in step]
    assert estimating
    for step in estimating:
        keys = next(line for line in step.splitlines() if line.startswith("Keys ["))
        assert "student_id" not in keys, step
