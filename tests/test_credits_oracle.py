"""Every credits, co-star and report job with a DuckDB statement, on sf0.01 and on odd rows."""

from __future__ import annotations

import pytest

from parcelreel.plans import bench, costars, credits, paging, verification
from parcelreel.plans.credits_sql import STATEMENTS

from .oracle import assert_same

JOBS = {
    **{n: getattr(credits, n) for n in (
        "people_dimension", "titles_dimension", "start_year_cleanup", "alive_people", "solo_crew_filter",
        "acting_credit_filter", "credit_edges", "credit_postings", "person_filmography", "credit_stats",
        "person_lookup", "title_lookup", "person_credits", "solo_creator_titles", "director_writer_overlap",
        "creator_stats", "dimension_stats", "solo_creator_counts", "solo_titles_by_year", "orphan_credits",
        "duplicate_dump_rows", "dense_ids", "creator_teams",
    )},
    **{n: getattr(costars, n) for n in (
        "pair_validation", "co_starring", "co_starring_batch", "costar_pair_counts", "top_costar_pairs", "costar_degree",
        "costar_components", "costar_distance",
    )},
    "solo_creator_page": paging.solo_creator_page,
    "raw_recount": verification.raw_recount,
    "latency_summary": bench.latency_summary,
    "latency_by_credits": bench.latency_by_credits,
    "request_status_counts": bench.request_status_counts,
    "request_log_quality": bench.request_log_quality,
    "actor_cohorts": bench.actor_cohorts,
}


def test_every_statement_has_a_job():
    assert set(STATEMENTS) == set(JOBS)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_duckdb(spark, request, name, folder):
    tables = request.getfixturevalue(folder)
    assert_same(JOBS[name](spark, tables), tables, STATEMENTS[name])
