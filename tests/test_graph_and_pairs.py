"""Co-star pairs, components and distances against brute force; block splitting; exact ranks."""

from __future__ import annotations

import collections
import itertools

import pytest
from pyspark.sql import functions as F

from parcelreel.operators import costars as cs
from parcelreel.operators import graph, pairs
from parcelreel.operators.pairs import pairs_within_groups
from parcelreel.operators.ranking import with_global_position, with_group_rank
from parcelreel.plans.credits import Dumps


@pytest.fixture(scope="module")
def edges(spark, sf001):
    return Dumps(spark, sf001).edges().checkpoint()


@pytest.fixture(scope="module")
def edge_list(edges):
    return [(r["nconst"], r["tconst"]) for r in edges.collect()]


def _brute_pairs(edge_list):
    by_title = collections.defaultdict(set)
    for n, t in edge_list:
        by_title[t].add(n)
    counts = collections.Counter()
    for people in by_title.values():
        for a, b in itertools.combinations(sorted(people), 2):
            counts[(a, b)] += 1
    return counts


def test_pair_counts_match_brute_force(edges, edge_list):
    got = {(r["actor1"], r["actor2"]): r["shared"] for r in cs.costar_pair_counts(edges).collect()}
    assert got == dict(_brute_pairs(edge_list))


def test_block_splitting_gives_the_same_pairs(spark):
    rows = [("g1", f"m{i:03d}") for i in range(40)] + [("g2", "a"), ("g2", "b"), ("g3", "solo")]
    e = spark.createDataFrame(rows, "g string, m string")
    plain = sorted((g, a, b) for g in ("g1", "g2", "g3") for a, b in itertools.combinations(sorted(m for gg, m in rows if gg == g), 2))
    for block in (1, 3, 7, 1000):
        got = sorted(tuple(r) for r in pairs_within_groups(e, "g", "m", block).collect())
        assert got == plain, block


def test_components_match_union_find(edges, edge_list):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for n, t in edge_list:
        find(n)
        if t in first:
            ra, rb = find(n), find(first[t])
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
        else:
            first[t] = n
    members = collections.defaultdict(list)
    for n in parent:
        members[find(n)].append(n)
    want = {n: (min(ms), len(ms)) for ms in members.values() for n in ms}
    got = {r["nconst"]: (r["component"], r["component_size"]) for r in graph.connected_components(edges).collect()}
    assert got == want


def test_distances_match_breadth_first_search(edges, edge_list):
    titles_of, people_of = collections.defaultdict(set), collections.defaultdict(set)
    for n, t in edge_list:
        titles_of[n].add(t)
        people_of[t].add(n)
    source = "nm0000001"
    want, frontier = {source: 0}, [source]
    while frontier:
        nxt = []
        for p in frontier:
            for t in titles_of[p]:
                for q in people_of[t]:
                    if q not in want:
                        want[q] = want[p] + 1
                        nxt.append(q)
        frontier = nxt
    got = {r["nconst"]: r["hops"] for r in graph.hop_distances(edges, source).collect()}
    assert got == want
    assert graph.hop_distances(edges, "nm9999999").count() == 0


def test_degree_counts_distinct_costars(edges, edge_list):
    pairs = _brute_pairs(edge_list)
    deg = collections.Counter()
    for a, b in pairs:
        deg[a] += 1
        deg[b] += 1
    titles = collections.Counter(n for n, _ in edge_list)
    got = {r["nconst"]: (r["n_titles"], r["n_costars"]) for r in cs.costar_degree(edges, cs.costar_pair_counts(edges)).collect()}
    assert got == {n: (titles[n], deg.get(n, 0)) for n in titles}


def test_global_position_is_gap_free_and_ordered(spark, sf001):
    names = Dumps(spark, sf001).name_basics.select("nconst")
    pos = with_global_position(names, ["nconst"], "p", num_partitions=5).collect()
    ordered = sorted(pos, key=lambda r: r["p"])
    assert [r["p"] for r in ordered] == list(range(len(pos)))
    assert [r["nconst"] for r in ordered] == sorted(r["nconst"] for r in pos)


def test_group_rank_matches_sorting(spark, sf001):
    log = Dumps(spark, sf001).costar_requests.where(F.col("latency_ms").isNotNull()).select("run_id", "profile", "latency_ms")
    got = with_group_rank(log, ["run_id", "profile"], ["latency_ms"], "r", num_partitions=6).collect()
    groups = collections.defaultdict(list)
    for r in got:
        groups[(r["run_id"], r["profile"])].append((r["r"], r["latency_ms"]))
    for rows in groups.values():
        rows.sort()
        assert [r for r, _ in rows] == list(range(len(rows)))
        assert [v for _, v in rows] == sorted(v for _, v in rows)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_balanced_join_equals_plain_join(spark, how):
    from parcelreel.operators.skew import balanced_join, heavy_keys

    big = spark.createDataFrame(
        [("hot", i) for i in range(500)] + [(f"k{i % 40}", i) for i in range(400)] + [(None, 1), ("missing", 2)],
        "k string, v int",
    )
    keyed = spark.createDataFrame([("hot", "H")] + [(f"k{i}", f"K{i}") for i in range(0, 40, 2)], "k string, label string")
    assert heavy_keys(big, "k", 0.1) == ["hot"]
    got = sorted(map(str, balanced_join(big, keyed, "k", how, share=0.1).collect()))
    want = sorted(map(str, big.join(keyed, "k", how).collect()))
    assert got == want


def test_long_chain_is_one_group(spark):
    from parcelreel.operators.graph import connected_components, hop_distances

    # Each title links two neighbours of a chain of 500 people.
    rows = [(f"nm{i + k:04d}", f"tt{i:04d}") for i in range(499) for k in (0, 1)]
    edges = spark.createDataFrame(rows, "nconst string, tconst string")
    groups = connected_components(edges).collect()
    assert len(groups) == 500
    assert {(r["component"], r["component_size"]) for r in groups} == {("nm0000", 500)}
    near = hop_distances(edges.where("tconst < 'tt0006'"), "nm0000").collect()
    assert {r["nconst"]: r["hops"] for r in near} == {f"nm{i:04d}": i for i in range(7)}


def test_links_of_a_node_with_most_links_spread_over_tasks(spark):
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        links = spark.range(1, 501).selectExpr("'hub' AS a", "concat('n', id) AS b")
        told = graph._with_least(links, ["hub"]).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(told) == 500 and {r["_m"] for r in told} == {"n1"}
    assert len({r["task"] for r in told}) > 2


def test_hops_leave_the_credits_of_met_titles_behind(spark, monkeypatch):
    credits = []

    def counted(df, purpose, store=graph.stored):
        kept = store(df, purpose)
        if purpose == "hop-credits":
            credits.append(kept.count())
        return kept

    monkeypatch.setattr(graph, "stored", counted)
    cast = [(f"p{i}", f"t{i // 2}") for i in range(40)] + [("hub", f"t{i}") for i in range(20)]
    edges = spark.createDataFrame([*cast, ("p0", "u1"), ("q1", "u1"), ("q1", "u2"), ("q2", "u2")], "nconst string, tconst string")
    hops = {r["nconst"]: r["hops"] for r in graph.hop_distances(edges, "hub").collect()}
    assert hops == {"hub": 0, **{f"p{i}": 1 for i in range(40)}, "q1": 2, "q2": 3}
    assert credits[:2] == [64, 4]


def test_tasks_follow_the_number_of_pairs(spark, monkeypatch):
    monkeypatch.setattr(pairs, "TASK_COMBINATIONS", 1000)
    edges = spark.range(400).selectExpr("concat('t', id % 20) AS g", "id AS m")
    made = pairs.pairs_within_groups(edges, "g", "m").withColumn("task", F.spark_partition_id()).collect()
    assert len(made) == 20 * 190
    assert len({r["task"] for r in made}) > 4
