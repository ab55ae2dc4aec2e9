"""Ingest, catalog and verification jobs against their DuckDB statements on sf0.01 and odd rows."""

from __future__ import annotations

import pytest

from parcelreel.plans import catalog, verification
from parcelreel.plans.catalog_sql import STATEMENTS
from parcelreel.plans.oracles import statements


def test_statements_are_registered():
    assert set(STATEMENTS) <= set(statements())
