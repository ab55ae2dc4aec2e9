"""Connectivity of the co-star graph, computed on the person-title edges.

Two people are linked when they share a title. Working on the bipartite
(person, title) edges instead of the person pairs keeps every iteration linear
in the number of credits, however many actors a title has. Each iteration is
a pair of joins and partial aggregates; its result is checkpointed to the
shared checkpoint folder so lineage stays short and a lost executor only
recomputes one iteration.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelreel.operators.materialize import stored
from parcelreel.operators.skew import DEFAULT_SHARE, balanced_join, heavy_keys, heavy_keys_of
from parcelreel.workspace import checkpoint_root


def _persist(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _with_least(links: DataFrame, heavy: list) -> DataFrame:
    """Every link (a, b) with ``_m``, the smallest ``b`` of its ``a``; links of ``heavy`` nodes spread over tasks."""
    return balanced_join(links, links.groupBy("a").agg(F.min("b").alias("_m")), "a", keys=heavy)


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, component) for every end of ``links`` (a, b): the smallest node each one can reach.

    Alternates two steps until the links no longer change: every node tells its
    larger neighbours, then its smaller ones, of the smallest node next to it.
    Distances shrink by a constant factor each time, so even a long chain takes
    few rounds, and there are never more links than at the start. Near the end
    most nodes hang on one, whose links no single task could hold.
    """
    edges = _persist(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Half of these rows make up ``larger``, so its heavy nodes have half the share here.
        heavy = heavy_keys(both, "a", DEFAULT_SHARE / 2)
        larger = (
            _with_least(both, heavy).where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "_m").alias("b")).distinct()
        )
        # Each smaller neighbour learns of the smallest one, which itself is told to the node.
        told = F.when(F.col("b") == F.col("_m"), F.col("a")).otherwise(F.col("b"))
        edges = _persist(_with_least(larger, heavy).select(told.alias("a"), F.col("_m").alias("b")).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def connected_components(edges: DataFrame) -> DataFrame:
    """(nconst, component, component_size): component is the smallest id of each group.

    Every person of a title is linked to the title's smallest person, which
    keeps the number of links below the number of credits.
    """
    e = _persist(edges.select("nconst", "tconst").distinct())
    first = e.groupBy("tconst").agg(F.min("nconst").alias("b"))
    linked = smallest_reachable(e.join(first, "tconst").select(F.col("nconst").alias("a"), "b"))
    labels = (
        e.select("nconst").distinct().join(linked, F.col("nconst") == F.col("node"), "left")
        .select("nconst", F.coalesce("component", "nconst").alias("component"))
    )
    sizes = labels.groupBy("component").agg(F.count("*").alias("component_size"))
    # One component may hold nearly everyone.
    heavy = heavy_keys(linked, "component")
    return balanced_join(labels, sizes, "component", keys=heavy).select("nconst", "component", "component_size")


def hop_distances(edges: DataFrame, source: str) -> DataFrame:
    """(nconst, hops) for every person reachable from ``source``; breadth-first over titles.

    Everyone in a title is at most one hop from the others, so what a hop meets
    again was new in the hop before. Each hop is therefore compared with that
    one alone, and stores only the people and titles that it adds. Credits of
    titles already met lead nowhere new: they are left behind as soon as they
    make up a good part of the credits that each hop goes through.
    """
    e = stored(edges.select("nconst", "tconst").distinct(), "hop-credits")
    heavy = heavy_keys_of(e, ["nconst", "tconst"])
    unmet = e.agg(F.approx_count_distinct("tconst")).first()[0]
    people = stored(e.where(F.col("nconst") == source).select("nconst").distinct(), "hop-people")
    titles = e.select("tconst").limit(0)
    found = people.withColumn("hops", F.lit(0))
    for hop in count(1):
        if people.isEmpty():
            return found
        titles = stored(
            balanced_join(e, people, "nconst", "left_semi", keys=heavy["nconst"]).select("tconst").distinct()
            .join(titles, "tconst", "left_anti"),
            "hop-titles",
        )
        people = stored(
            balanced_join(e, titles, "tconst", "left_semi", keys=heavy["tconst"]).select("nconst").distinct()
            .join(people, "nconst", "left_anti"),
            "hop-people",
        )
        found = found.unionByName(people.withColumn("hops", F.lit(hop)))
        met = titles.count()
        if 4 * met > unmet:
            e = stored(balanced_join(e, titles, "tconst", "left_anti", keys=heavy["tconst"]), "hop-credits")
        unmet -= met
