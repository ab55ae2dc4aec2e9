"""Orders and dumps read from files as they are delivered; all file contents are made up for the tests."""

from __future__ import annotations

import json
import os

import pytest

from parcelreel.plans import catalog
from parcelreel.sources.tables import DUMP_SCHEMAS

ITEM = {"seller_id": "S", "is_bulky": False, "weight_grams": 1, "unit_price": 1, "quantity": 1, "discount": 0}
ORDER = {"order_id": "A", "created_at": None, "city_tier": "other", "membership": None, "payment_method": "online", "items": [ITEM]}


def _dump(folder, name, *rows):
    path = folder / f"{name}.tsv"
    path.write_bytes("".join("\t".join(r) + "\n" for r in (DUMP_SCHEMAS[name].names, *rows)).encode())
    return str(path)


def test_catalog_from_dump_files(spark, tmp_path):
    files = {
        "name_basics": _dump(tmp_path, "name_basics", ("nm1", "Ada", "1970", "\\N", "", "")),
        "title_basics": _dump(tmp_path, "title_basics", ("tt1", "movie", "One", "One", "0", "1999", "\\N", "\\N", "\\N")),
        "title_crew": _dump(tmp_path, "title_crew", ("tt1", "nm1", "nm1")),
        "title_principals": str(tmp_path / "title_principals.tsv"),
    }
    with pytest.raises(FileNotFoundError):
        catalog.build_from_files(spark, files, str(tmp_path / "catalog"))
    assert not (tmp_path / "catalog").exists()
    _dump(tmp_path, "title_principals", ("tt1", "1", "nm1", "actor", "\\N", "\\N"))
    built = catalog.build_from_files(spark, files, str(tmp_path / "catalog"))
    assert [tuple(r) for r in catalog.creators_with_credits(built).collect()] == [("tt1", "One", "movie", 1999, "nm1", "Ada", 1)]


def test_a_dump_is_spread_without_sorting_it_in_one_task(spark):
    from parcelreel.sources.tables import spread

    rows = spread(spark.range(0, 100, 1, 1).selectExpr("id", "cast(id as string) text"), "id", "text")
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(id" in plan and "RoundRobin" not in plan
    assert rows.count() == 100
