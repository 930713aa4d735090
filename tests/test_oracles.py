"""Each job against an independent SQL statement of its result, run by DuckDB."""

from __future__ import annotations

import pytest

from parkflow.plans import dashboard, facts, geo
from tests.compare import assert_same, duck

CASES = [(m, name) for m in (dashboard, facts, geo) for name in m.ORACLES]


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
@pytest.mark.parametrize("size", ["tiny_dir", "small_dir"])
def test_matches_sql(spark, request, module, name, size):
    table_dir = request.getfixturevalue(size)
    df = getattr(module, name)(spark, table_dir)
    assert_same(df, duck(table_dir), module.ORACLES[name])
