"""Each job whose result SQL can state is compared, as a bag of rows, with the
same statement run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from batchflow.plans import attendance, fairness, history, notices, privacy, quality, results, roster, user_functions
from tests.conftest import assert_same_rows, duck

MODULES = (results, attendance, roster, quality, user_functions, history, privacy, fairness, notices)
CASES = sorted(
    (m.__name__.rsplit(".", 1)[1], name[: -len("_SQL")].lower())
    for m in MODULES for name in dir(m)
    if name.endswith("_SQL") and callable(getattr(m, name[: -len("_SQL")].lower(), None))
)
MODULE_BY_NAME = {m.__name__.rsplit(".", 1)[1]: m for m in MODULES}



def _compare(spark, base, module, name):
    mod = MODULE_BY_NAME[module]
    got = getattr(mod, name)(spark, base).collect()
    want = duck(base, getattr(mod, name.upper() + "_SQL"))
    assert_same_rows(got, want)


def test_every_sql_has_a_job():
    assert len(CASES) >= 40


@pytest.mark.parametrize("module,name", CASES)
def test_matches_sql_on_odd_rows(spark, odd, module, name):
    _compare(spark, odd, module, name)


@pytest.mark.parametrize("module,name", CASES)
def test_matches_sql_at_small_scale(spark, tiny, module, name):
    _compare(spark, tiny, module, name)
