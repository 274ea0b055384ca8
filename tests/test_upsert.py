"""The streaming upsert of exam results, batch by batch, on made-up grades."""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta

from batchflow.streaming.results import SCORE_SCHEMA, read_results_table, upsert_results
from tests.conftest import assert_same_rows

START = datetime(2024, 1, 1)


def test_merged_batches_equal_the_latest_grades(spark, scratch):
    """Regrades in any order, repeated rows, and a replay of every batch; old folders go once they are merged."""
    rng = random.Random(1)
    process, latest = upsert_results(f"{scratch}/table"), {}
    for batch_id in range(10):
        rows = []
        for _ in range(30):
            score_id, at, score = rng.randint(1, 60), START + timedelta(hours=rng.randint(0, 10 ** 6)), rng.randint(0, 100)
            rows += [(score_id, 1, "1", "math", "t", str(score), 100, START, at, None, None)] * rng.randint(1, 2)
            if score_id not in latest or at > latest[score_id][0]:
                latest[score_id] = at, float(score)
        batch = spark.createDataFrame(rows, SCORE_SCHEMA)
        for _ in range(2):
            process(batch, batch_id)
            got = [(r.score_id, r.graded_at, r.points) for r in read_results_table(spark, f"{scratch}/table").collect()]
            assert_same_rows(got, [(k, *v) for k, v in latest.items()])
    assert sorted(os.listdir(f"{scratch}/table")) == ["batch_id=7", "batch_id=8", "batch_id=9"]
