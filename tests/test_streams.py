"""Streaming jobs on files built here: restarts and replays give each result once."""

from __future__ import annotations

import datetime as dt
import json
from parcelreel.sources.tables import COSTAR_REQUESTS, ORDER_BATCHES
from parcelreel.streaming import commits
from parcelreel.streaming import latency as latency_stream

# An order record made up for the tests.
GOOD = {"order_id": "ORD-1", "created_at": "2026-03-14T23:20:00+03:30", "city_tier": "other", "membership": "regular",
        "payment_method": "cash_on_delivery",
        "items": [{"seller_id": "SL-1", "is_bulky": False, "weight_grams": 1600, "unit_price": 1000, "quantity": 1, "discount": 0}]}


def _file(spark, folder, name, bodies, rid):
    t = dt.datetime(2026, 3, 15)
    rows = [(rid + i, name, i, t, b) for i, b in enumerate(bodies)]
    spark.createDataFrame(rows, ORDER_BATCHES).coalesce(1).write.parquet(f"{folder}/{name}")


def test_a_replayed_batch_counts_once(spark, tmp_path):
    table, log = str(tmp_path / "t"), str(tmp_path / "commits")
    for attempt in ("first", "second"):
        spark.createDataFrame([(1,), (2,)], "v int").write.parquet(commits.attempt_path(table, 7, attempt))
        commits.record_commit(spark, log, 7, attempt)
    spark.createDataFrame([(3,)], "v int").write.parquet(commits.attempt_path(table, 8, "crashed"))
    assert sorted(r["v"] for r in commits.committed(spark, table, log).collect()) == [1, 2]


def test_latency_stream_counts_late_and_repeated_rows_once(spark, tmp_path):
    src, state = str(tmp_path / "src"), str(tmp_path / "state")
    t0 = dt.datetime(2026, 8, 1, tzinfo=dt.timezone.utc)

    def row(rid, ms, sent_h, logged_h):
        return (rid, "run-1", "typical", False, "nm1", "nm2", t0 + dt.timedelta(hours=sent_h),
                t0 + dt.timedelta(hours=logged_h), 200, ms, 1)

    waves = [
        [row(1, 1.0, 0, 0), row(2, 2.0, 0, 1), row(2, 2.0, 0, 1)],
        [row(3, 3.0, 1, 2), row(2, 2.0, 0, 1), row(4, 10.0, 0, 6.5)],
        [row(5, 700.0, 1, 40), row(1, 1.0, 0, 0)],
        [row(1, 1.0, 0, 0)],
    ]
    for i, wave in enumerate(waves):
        spark.createDataFrame(wave, COSTAR_REQUESTS).coalesce(1).write.parquet(f"{src}/wave={i}")
        latency_stream.start(spark, f"{src}/wave=*", state, max_files_per_trigger=1).awaitTermination()
    r = latency_stream.summary(spark, state).first()
    assert (r["requests"], r["max_ms"], r["p50_ms"], r["nonempty_results"]) == (5, 700.0, 3.0, 5)
