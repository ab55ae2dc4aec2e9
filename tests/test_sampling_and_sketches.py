"""Seeded samplers, cohorts and approximate profiles: properties and error bounds."""

from __future__ import annotations

import collections

from pyspark.sql import functions as F

from parcelreel.operators import sampling
from parcelreel.plans import bench
from parcelreel.plans.credits import Dumps


def test_actor_pairs_are_seeded_distinct_cohort_members(spark, sf001):
    cohorts = bench.actor_cohorts(spark, sf001)
    typical = cohorts.where(F.col("profile") == "typical")
    members = {r["nconst"] for r in typical.collect()}
    a = sorted(map(tuple, sampling.actor_pair_sample(typical, 42, 300).collect()))
    b = sorted(map(tuple, sampling.actor_pair_sample(typical.repartition(5), 42, 300).collect()))
    c = sorted(map(tuple, sampling.actor_pair_sample(typical, 7, 300).collect()))
    assert a == b and a != c
    assert [d for d, _, _ in a] == list(range(300))
    assert all(x != y and x in members and y in members for _, x, y in a)


def test_cohorts(spark, sf001):
    d = Dumps(spark, sf001)
    counts = {r["nconst"]: r["n"] for r in d.edges().groupBy("nconst").agg(F.count("*").alias("n")).collect()}
    got = collections.defaultdict(set)
    for r in bench.actor_cohorts(spark, sf001).collect():
        got[r["profile"]].add(r["nconst"])
        assert r["n_credits"] == counts[r["nconst"]]
    k = max(len(counts) // 1000, 2)
    heavy = sorted(counts, key=lambda n: (-counts[n], n))[:k]
    assert got["heavy"] == set(heavy)
    assert got["typical"] == {n for n, c in counts.items() if 5 <= c <= 200}
    assert got["mixed"] == set(counts)


def test_costar_pairs_come_from_one_titles_rows(spark, sf001):
    raw = Dumps(spark, sf001).title_principals.where(F.col("category").isin("actor", "actress"))
    rows = collections.defaultdict(list)
    for r in raw.collect():
        rows[r["tconst"]].append(r["nconst"])
    eligible = {t for t, ns in rows.items() if len(ns) >= 2}
    got = sampling.costar_pair_sample(raw, 500, 42).collect()
    again = sampling.costar_pair_sample(raw.repartition(3), 500, 42).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, again))
    assert len(got) == min(500, len(eligible)) and len({r["tconst"] for r in got}) == len(got)
    for r in got:
        ns = list(rows[r["tconst"]])
        ns.remove(r["actor1"])
        assert r["actor2"] in ns


def test_approximate_distinct_counts_within_two_percent(spark, sf001):
    raw = Dumps(spark, sf001).title_principals.where(F.col("category").isin("actor", "actress"))
    exact = raw.agg(F.count("*"), F.count_distinct("nconst"), F.count_distinct("tconst")).first()
    got = bench.approx_distinct_credited(spark, sf001).first()
    assert got["acting_rows"] == exact[0]
    assert abs(got["people"] - exact[1]) <= 0.02 * exact[1]
    assert abs(got["titles"] - exact[2]) <= 0.02 * exact[2]


def test_heavy_hitters(spark, sf001):
    raw = Dumps(spark, sf001).title_principals.where(F.col("category").isin("actor", "actress"))
    counts = {r["nconst"]: r["n"] for r in raw.groupBy("nconst").agg(F.count("*").alias("n")).collect()}
    total, k = sum(counts.values()), 20
    got = {r["nconst"]: r["est_rows"] for r in bench.approx_top_actors(spark, sf001, k).collect()}
    assert len(got) <= k and all(n in got for n, c in counts.items() if c > total / k)
    assert all(abs(v - counts[n]) <= 0.001 * total for n, v in got.items())


def test_approximate_percentiles_are_within_rank_bound(spark, sf001):
    log = Dumps(spark, sf001).costar_requests
    from parcelreel.operators.latency import PERCENTILES, counted_requests

    values = collections.defaultdict(list)
    for r in counted_requests(log).collect():
        values[(r["run_id"], r["profile"])].append(r["latency_ms"])
    for r in bench.approx_latency_percentiles(spark, sf001).collect():
        xs = sorted(values[(r["run_id"], r["profile"])])
        n = len(xs)
        assert r["requests"] == n and r["max_ms"] == xs[-1]
        for name, p in PERCENTILES:
            ranks = [i for i, x in enumerate(xs) if x == r[name]]
            assert ranks and min(abs(i - p * (n - 1)) for i in ranks) <= 0.01 * n + 1


def test_bench_pair_pools(spark, sf001, tmp_path):
    pools = bench.bench_pair_pools(spark, sf001, n=50, out_dir=str(tmp_path / "pools")).collect()
    by_profile = collections.defaultdict(list)
    for r in pools:
        by_profile[r["profile"]].append(r)
    assert set(by_profile) == {"costars", "heavy", "typical", "mixed"}
    for profile in ("heavy", "typical", "mixed"):
        assert sorted(r["draw"] for r in by_profile[profile]) == list(range(50))
    assert sorted(r["draw"] for r in by_profile["costars"]) == list(range(len(by_profile["costars"])))
    cohorts = collections.defaultdict(set)
    for r in bench.actor_cohorts(spark, sf001).collect():
        cohorts[r["profile"]].add(r["nconst"])
    for profile in ("heavy", "typical", "mixed"):
        assert all(r["actor1"] != r["actor2"] and {r["actor1"], r["actor2"]} <= cohorts[profile] for r in by_profile[profile])
    raw = Dumps(spark, sf001).title_principals.where(F.col("category").isin("actor", "actress"))
    together = collections.defaultdict(set)
    for r in raw.collect():
        together[r["tconst"]].add(r["nconst"])
    assert all(any({r["actor1"], r["actor2"]} <= ns for ns in together.values()) for r in by_profile["costars"][:50])


def test_typical_cohort_falls_back_to_everyone(spark):
    postings = spark.createDataFrame(
        [("nm1", [], 0), ("nm2", ["t"] * 3, 3), ("nm3", ["t"] * 7, 7), ("nm4", ["t"], 1)],
        "nconst string, titles array<string>, n_credits bigint",
    )
    got = collections.defaultdict(set)
    for r in sampling.actor_cohorts(postings).collect():
        got[r["profile"]].add(r["nconst"])
    assert got["typical"] == {"nm2", "nm3", "nm4"} == got["mixed"]
    assert got["heavy"] == {"nm3", "nm2"}
    assert sampling.actor_pair_sample(postings.where(F.col("nconst") == "nm2"), 42, 10).count() == 0
