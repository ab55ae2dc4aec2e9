"""Results do not depend on the session time zone."""

from __future__ import annotations

import pytest

from parcelreel.plans import bench, shipping


@pytest.mark.parametrize("job", [shipping.business_time, shipping.daily_shipping_report, shipping.price_orders,
                                 bench.latency_summary, bench.request_log_quality])
def test_same_answer_in_any_session_zone(spark, sf001, job):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        answers = []
        for zone in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            answers.append(sorted(map(str, job(spark, sf001).collect())))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert answers[0] == answers[1] == answers[2]
