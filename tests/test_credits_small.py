"""The small credits dump and the edge cases of the catalog rules, on rows built here."""

from __future__ import annotations

import json
import re

import pytest

from parcelreel.operators import costars as cs
from parcelreel.operators import credits as cr
from parcelreel.plans import paging, shards
from parcelreel.settings import CatalogConfig

from .builders import crew, people, principals, requests, titles


def nm(i):
    return f"nm{i:07d}"


def tt(i):
    return f"tt{i:07d}"


@pytest.fixture(scope="module")
def dump(spark):
    """A small catalog written for these tests: a director-writer of each kind, and a few casts."""
    p = people(spark, [
        (nm(21), "Mira Osei", "1964", None), (nm(22), "Jonas Falk", "1951", "2019"), (nm(23), "Ada Quist", None, None),
        (nm(24), "Rui Prado", "1990", None), (nm(25), 'Lena "Lee" Moor', "1978", None), (nm(26), "Tam Voss", "1899", None),
        (nm(27), "Pia Renn", "2000", None),
    ])
    t = titles(spark, [
        (tt(31), "movie", "Harbour", "2004"), (tt(32), "short", "Salt", None), (tt(33), "movie", "Kites", "2012"),
        (tt(34), "tvSeries", "Orchard", "1998"), (tt(35), "movie", "Ferry", "2018"), (tt(36), "movie", "Quarry", "1975"),
    ])
    c = crew(spark, [
        (tt(31), nm(21), nm(21)), (tt(32), nm(24), nm(24)), (tt(33), nm(22), nm(22)), (tt(34), nm(23), nm(23)),
        (tt(35), f"{nm(21)},{nm(24)}", nm(24)), (tt(36), nm(26), nm(26)),
    ])
    pr = principals(spark, [
        (tt(31), "1", nm(25), "actress"), (tt(31), "2", nm(24), "actor"), (tt(31), "3", nm(21), "director"),
        (tt(33), "1", nm(25), "actress"), (tt(33), "2", nm(24), "actor"), (tt(33), "3", nm(24), "actor"),
        (tt(34), "1", nm(25), "actress"), (tt(34), "2", nm(26), "actor"), (tt(35), "1", nm(24), "self"),
    ])
    return p, t, c, pr


def test_solo_creators(dump):
    p, t, c, _ = dump
    solo = cr.solo_creator_titles(c, t, p).orderBy("tconst").collect()
    assert [(r["tconst"], r["person_nconst"], r["start_year"]) for r in solo] == [(tt(31), nm(21), 2004), (tt(32), nm(24), None)]
    anyone = cr.solo_creator_titles(c, t, p, CatalogConfig(require_birth_year=False))
    assert sorted(r["tconst"] for r in anyone.collect()) == [tt(31), tt(32), tt(34)]


def test_pages(spark, dump, tmp_path):
    p, t, c, _ = dump
    paging.store_ranked(cr.solo_creator_titles(c, t, p), str(tmp_path / "ranked"))
    solo = spark.read.parquet(str(tmp_path / "ranked"))
    assert [[r["tconst"] for r in paging.solo_page(solo, k, 1).rows.collect()] for k in (1, 2, 3)] == [[tt(31)], [tt(32)], []]
    assert paging.solo_page(solo, 40, 5).total == 2
    plan = paging.solo_page(solo, 2, 1).rows._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan and "Exchange" not in plan and "GreaterThanOrEqual(rank,1)" in plan
    for page, size in ((0, 5), (1, 0), (1, 100_000)):
        with pytest.raises(ValueError):
            paging.solo_page(solo, page, size)


def test_page_documents(spark, dump, tmp_path):
    p, t, c, _ = dump
    for name, crew, size in (("full", c, 1), ("empty", c.where("false"), 7)):
        paging.store_ranked(cr.solo_creator_titles(crew, t, p), str(tmp_path / f"{name}-ranked"))
        paging.store_pages(spark.read.parquet(str(tmp_path / f"{name}-ranked")), str(tmp_path / name), size)
    second = json.loads(paging.page_document(spark, str(tmp_path / "full"), 2))
    assert (second["total"], second["page"], second["pageSize"]) == (2, 2, 1)
    assert [i["tconst"] for i in second["items"]] == [tt(32)] and second["items"][0]["startYear"] is None
    assert second["items"][0]["person"]["nconst"] == nm(24)
    beyond = paging.page_document(spark, str(tmp_path / "full"), 3)
    assert beyond == '{"total":2,"page":3,"pageSize":1,"items":[]}'
    assert paging.page_document(spark, str(tmp_path / "empty"), 1) == '{"total":0,"page":1,"pageSize":7,"items":[]}'


def test_statistics(dump):
    p, t, c, pr = dump
    dims = cr.dimension_stats(p, t).first()
    assert (dims["n_names"], dims["n_titles"], dims["n_suspicious_start_year"]) == (7, 6, 0)
    creators = cr.creator_stats(c, t, p).first()
    assert (creators["ep1_total"], creators["ep1_distinct_people"]) == (2, 2)
    assert (creators["ep1_solo_pairs_before_alive"], creators["ep1_loose_definition_total"]) == (5, 3)
    edges = cr.credit_edges(pr, p, t)
    stats = cr.credit_stats(edges).first()
    assert (stats["n_postings"], stats["n_people_with_credits"], stats["max_credits_for_one_person"]) == (6, 3, 3)
    assert sorted(r["nconst"] for r in cr.alive_people(p).collect()) == [nm(21), nm(24), nm(25), nm(27)]
    postings = {r["nconst"]: (r["titles"], r["n_credits"]) for r in cr.credit_postings(edges, p).collect()}
    assert postings[nm(27)] == ([], 0) and postings[nm(25)] == ([tt(31), tt(33), tt(34)], 3)


def test_co_starring(dump):
    p, t, _, pr = dump
    edges = cr.credit_edges(pr, p, t)
    shared = lambda a, b: [r["tconst"] for r in cs.co_starring(p, t, edges, nm(a), nm(b)).orderBy("rank").collect()]
    assert shared(25, 24) == shared(24, 25) == [tt(31), tt(33)]
    assert shared(26, 25) == [tt(34)] and shared(24, 26) == shared(25, 27) == []
    refused = {(nm(25), nm(99)): "unknown_actor2", (nm(99), nm(98)): "unknown_actor1", (nm(24), nm(24)): "same_actor",
               ("25", nm(24)): "malformed", (nm(24), nm(25) + " "): "malformed"}
    for (a, b), status in refused.items():
        with pytest.raises(cs.InvalidPair) as err:
            cs.co_starring(p, t, edges, a, b)
        assert err.value.status == status


def test_batch_answers(dump, spark):
    p, t, _, pr = dump
    log = requests(spark, [(7, nm(25), nm(24)), (8, nm(26), nm(24)), (9, nm(24), nm(24)), (10, nm(99), nm(24)), (11, None, nm(24)),
                           (11, None, nm(24))])
    answers = cs.co_starring_batch(log, p, cr.credit_edges(pr, p, t)).collect()
    assert sorted((r["request_id"], r["status"], r["shared"], r["first_tconst"]) for r in answers) == [
        (7, "valid", 2, tt(31)), (8, "valid", 0, None), (9, "same_actor", None, None), (10, "unknown_actor1", None, None),
        (11, "malformed", None, None),
    ]


def test_alive_boundaries_and_unparseable_death(spark):
    p = people(spark, [("nm1", "a", "1925", None), ("nm2", "b", "1926", None), ("nm3", "c", "2026", None),
                       ("nm4", "d", "2027", None), ("nm5", "e", "1970", "x"), ("nm6", "f", " 1981", None),
                       ("nm7", "g", "1970.5", None), ("nm8", "h", "1e3", None)])
    assert sorted(r["nconst"] for r in cr.alive_people(p).collect()) == ["nm2", "nm3", "nm5", "nm6"]


def test_two_living_writer_directors_and_unknown_solo_person(spark):
    p = people(spark, [("nm1", "a", "1970", None), ("nm2", "b", "1971", None)])
    t = titles(spark, [("tt1", "movie", "x", "2000"), ("tt2", "movie", "y", "2000")])
    c = crew(spark, [("tt1", "nm1,nm2", "nm2,nm1"), ("tt2", "nm9", "nm9")])
    assert cr.solo_creator_titles(c, t, p).count() == 0
    assert sorted(map(tuple, cr.director_writer_overlap(c, t, p).collect())) == [("tt1", "nm1"), ("tt1", "nm2")]
    s = cr.creator_stats(c, t, p).first()
    assert (s["ep1_loose_definition_total"], s["loose_titles"], s["ep1_solo_pairs_before_alive"]) == (2, 1, 0)
    assert cr.solo_crew_filter(c).count() == 1


def test_start_years(spark):
    t = titles(spark, [("tt1", "movie", "a", "-5"), ("tt2", "movie", "b", "-1"), ("tt3", "movie", "c", "1700"),
                       ("tt4", "movie", "d", "40000"), ("tt5", "movie", "e", "1800"), ("tt6", "movie", "f", "2200"),
                       ("tt7", "movie", "g", None), ("tt8", "movie", "h", "abc")])
    got = {r["tconst"]: (r["raw_year"], r["suspicious"], r["start_year"]) for r in cr.start_year_cleanup(t).collect()}
    assert got == {"tt1": (-5, True, None), "tt2": (-1, False, None), "tt3": (1700, True, 1700),
                   "tt4": (40000, True, None), "tt5": (1800, False, 1800), "tt6": (2200, False, 2200),
                   "tt7": (None, False, None), "tt8": (None, False, None)}


def test_ids_sort_as_text(spark):
    from parcelreel.operators.ranking import with_global_position

    ids = spark.createDataFrame([("tt9999999",), ("tt10000000",), ("tt0000001",)], "tconst string")
    got = [r["tconst"] for r in with_global_position(ids, ["tconst"], "p").orderBy("p").collect()]
    assert got == ["tt0000001", "tt10000000", "tt9999999"]


def test_lookups_keep_text_exact(spark):
    p = people(spark, [("nm0000001", None, "1970", None), ("nm0000002", "Name", "1970", None)])
    log = requests(spark, [(1, "nm0000001", "NM0000002"), (2, "nm0000002 ", "nm0000002")])
    got = {r["id"]: (r["known"], r["primary_name"]) for r in cr.person_lookup(log, p).collect()}
    assert got == {"nm0000001": (True, ""), "NM0000002": (False, None), "nm0000002 ": (False, None),
                   "nm0000002": (True, "Name")}


def test_duplicate_rows(spark):
    p = people(spark, [("nm1", "a", "1970", None), ("nm1", "a", "1970", None), ("nm2", "b", None, None),
                       ("nm2", "b", "1", None), ("nm3", None, None, None), ("nm3", None, None, None)])
    t = titles(spark, [("tt1", "movie", "x", "2000")])
    pr = principals(spark, [("tt1", "1", "nm1", "actor")])
    got = {(r["table_name"], r["id"]): (r["n_rows"], r["identical"]) for r in cr.duplicate_dump_rows(p, t, pr).collect()}
    assert got == {("name_basics", "nm1"): (2, True), ("name_basics", "nm2"): (2, False), ("name_basics", "nm3"): (2, True)}


def test_orphans_are_found_without_moving_all_credits(spark):
    """Few ids are missing, so they are sent to the rows and not the rows to them."""
    found = cr.orphan_credits(
        principals(spark, [("tt1", "1", "nm1", "actor"), ("tt1", "2", "nm9", "actor"), ("tt1", "3", None, "actor")]),
        crew(spark, [("tt1", "nm1", None)]), people(spark, [("nm1", "A", None, None)]), titles(spark, [("tt1", "movie", "T", None)]),
    )
    assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in found.collect()} == {("principals", "tt1", n, "unknown_person") for n in ("nm9", None)}


def test_credits_are_deduplicated_where_their_titles_are_checked(spark):
    ids = [f"tt{i}" for i in range(2000)]
    rows = [(t, "1", "nm1", "actor") for t in ids] + [("tt1", "2", "nm1", "actress"), ("tt2", "2", "nm9", "actor")]
    edges = cr.credit_edges(
        principals(spark, rows), people(spark, [("nm1", "A", None, None)]), titles(spark, [(t, "movie", "T", None) for t in ids[1:]])
    )
    assert not re.search(r"hashpartitioning\(nconst#\d+, tconst#\d+", edges._jdf.queryExecution().executedPlan().toString())
    assert sorted(tuple(r) for r in edges.collect()) == sorted(("nm1", t) for t in ids[1:])


def test_orphans(spark):
    p = people(spark, [("nm1", "a", "1970", None)])
    t = titles(spark, [("tt1", "movie", "x", "2000")])
    pr = principals(spark, [("tt1", "1", "nm1", "actor"), ("tt2", "1", "nm2", "actor")])
    c = crew(spark, [("tt1", "nm1,nm3", None), ("tt3", None, "nm1")])
    got = sorted(tuple(r) for r in cr.orphan_credits(pr, c, p, t).collect())
    assert got == sorted([("principals", "tt2", "nm2", "unknown_person"), ("principals", "tt2", "nm2", "unknown_title"),
                          ("crew", "tt1", "nm3", "unknown_person"), ("crew", "tt3", None, "unknown_title")])


def test_acting_categories_are_exact(spark):
    pr = principals(spark, [("tt1", "1", "nm1", "actor"), ("tt1", "2", "nm2", "Actor"), ("tt1", "3", "nm3", "actress "),
                            ("tt1", "4", "nm4", "self"), ("tt1", "5", "nm5", "actress")])
    assert sorted(r["nconst"] for r in cr.acting_credit_filter(pr).collect()) == ["nm1", "nm5"]


def test_creator_teams(spark, dump):
    p, t, _, _ = dump
    c = crew(spark, [
        (tt(31), f"{nm(21)},{nm(22)}", f"{nm(22)},{nm(21)},{nm(22)}"), (tt(32), f"{nm(22)},{nm(21)}", f"{nm(21)},{nm(22)}"),
        (tt(33), f"{nm(21)},{nm(22)}", f"{nm(21)},{nm(22)},{nm(23)}"), (tt(34), f"{nm(21)},{nm(99)}", f"{nm(21)},{nm(99)}"),
        (tt(35), f"{nm(21)},{nm(21)}", nm(21)), (tt(36), f"{nm(23)},{nm(26)}", f"{nm(26)},{nm(23)}"), (tt(37), None, None),
        (tt(99), f"{nm(24)},{nm(25)}", f"{nm(24)},{nm(25)}"),
    ])
    assert sorted(map(tuple, cr.creator_teams(c, t, p).collect())) == [
        (f"{nm(21)},{nm(22)}", 2, 1, [tt(31), tt(32)], 2), (f"{nm(23)},{nm(26)}", 2, 0, [tt(36)], 1),
    ]


@pytest.mark.parametrize("credits", [[3, 0, 40, 1, 2, 2, 0, 5, 9, 1, 0, 0], [0, 0, 0], [7], []])
def test_balanced_shards_answer_lookups(spark, tmp_path, credits):
    postings = spark.createDataFrame(
        [(nm(i), [tt(k) for k in range(n)], n) for i, n in enumerate(credits)], "nconst string, titles array<string>, n_credits long"
    )
    folder = str(tmp_path / "shards")
    shards.store_shards(postings.repartition(3), folder, most=4)
    found = shards.ranges(spark, folder).orderBy("shard").collect()
    assert [r["shard"] for r in found] == list(range(len(found))) and len(found) <= 4
    assert (sum(r["people"] for r in found), sum(r["credits"] for r in found)) == (len(credits), sum(credits))
    assert all(r["credits"] <= sum(credits) / 4 + max(credits) for r in found)
    assert all(a["last_nconst"] < b["first_nconst"] for a, b in zip(found, found[1:]))
    for a, b in ((2, 8), (0, 4), (1, 2)) if len(credits) > 8 else ():
        answer = shards.shared_titles(spark, folder, nm(a), nm(b))
        assert answer == [tt(k) for k in range(min(credits[a], credits[b]))]
    assert shards.shared_titles(spark, folder, nm(900), "nm0") == []


def test_long_title_lists_come_in_blocks(spark):
    people = spark.createDataFrame([("nm1",), ("nm2",), ("nm3",), ("nm3",)], "nconst string")
    edges = spark.createDataFrame(
        [("nm1", f"tt{i:02d}") for i in range(25)] + [("nm2", f"tt{i:02d}") for i in range(10)], "nconst string, tconst string"
    )
    got = {(r.nconst, r.skipped): (len(r.titles), r.titles[:1], r.n_credits) for r in cr.credit_blocks(edges, people, 10).collect()}
    assert got == {
        ("nm1", 0): (10, ["tt00"], 25), ("nm1", 10): (10, ["tt10"], 25), ("nm1", 20): (5, ["tt20"], 25),
        ("nm2", 0): (10, ["tt00"], 10), ("nm3", 0): (0, [], 0),
    }
