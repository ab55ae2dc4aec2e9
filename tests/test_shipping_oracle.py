"""Every shipping job against its independent DuckDB statement, on sf0.01 and on odd rows."""

from __future__ import annotations

import pytest

from parcelreel.plans import shipping
from parcelreel.plans.shipping_sql import STATEMENTS

from .oracle import assert_same


@pytest.mark.parametrize("name", sorted(STATEMENTS))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_duckdb(spark, request, name, folder):
    tables = request.getfixturevalue(folder)
    assert_same(getattr(shipping, name)(spark, tables), tables, STATEMENTS[name])
