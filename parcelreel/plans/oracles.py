"""All DuckDB statements of the jobs, by job name."""

from __future__ import annotations


def statements() -> dict[str, str]:
    from parcelreel.plans import batches_sql, catalog_sql, credits_sql, shipping_sql

    out = {**shipping_sql.STATEMENTS, **batches_sql.STATEMENTS, **credits_sql.STATEMENTS, **catalog_sql.STATEMENTS}
    # The sink returns the priced orders it wrote; the stream keeps the batch report up to date.
    out["results_json_sink"] = (
        "SELECT order_pos, order_id, shipments, total_shipping_fee FROM (" + shipping_sql.PRICE_ORDERS + ")"
    )
    out["latency_summary_stream"] = credits_sql.LATENCY_SUMMARY
    return out
