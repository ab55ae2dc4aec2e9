"""Each text operator on small tables, with null, empty, repeated and very long texts, against plain versions."""

from __future__ import annotations

import itertools
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

from parcelreel.llm import (
    decontamination,
    language,
    licences,
    line_rules,
    near_duplicates,
    packing,
    personal_data,
    quality,
    sharding,
    suffix_tree,
)

SCHEMA = "doc_id long, text string, lang string, source string, score string, shard string, row string, line string"
EN = "the of and with house river stone light window garden winter letter music small green".split()
FR = "le la des avec maison rivière pierre lumière fenêtre jardin hiver lettre musique petit vert".split()


def prose(seed: int, n: int, words=EN) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(words) + ("." if i % 11 == 10 else "") for i in range(n))


def table(spark, texts, langs=None):
    """Rows with the given texts and other columns whose names clash with the operators' own."""
    rows = [(i, t, (langs or {}).get(i, "en"), "site", "x", "y", "z", "q") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


#: Odd texts every operator must take: nothing, blanks, one word, a very long text, and copies.
ODD = [None, "", " \n\t ", "word", prose(1, 30_000), prose(2, 60), prose(2, 60), "12 34 !? ½", "中文 été"]


@pytest.fixture(scope="module")
def odd_rows(spark):
    docs = table(spark, ODD)
    return docs.union(docs.where("doc_id = 5")).union(docs.where("doc_id = 5").selectExpr("null", *docs.columns[1:]))


def test_shards_fill_evenly_and_growth_moves_rows_only_into_the_new_one(spark, odd_rows):
    tree = sharding.even_tree(8, 2, 2)
    rows = sharding.assign_shards(spark.range(8000).selectExpr("id doc_id", "'t' text"), tree, sharding.with_new_region(tree)).collect()
    slots = Counter()
    for r in rows:
        slots[r["shard"]] += 1
        assert r["grown_shard"] in (r["shard"], 8)
    assert all(800 < n < 1200 for n in slots.values()) and len(slots) == 8
    assert sorted((r["shard"], r["slot"]) for r in rows) == sorted((s, i) for s, n in slots.items() for i in range(n))
    odd = sharding.assign_shards(odd_rows, tree, tree).collect()
    assert len(odd) == 11 and {r["size"] for r in odd if r["doc_id"] in (0, 1)} == {16}
    assert sharding.assign_shards(odd_rows.limit(0), tree, tree).count() == 0


def test_a_changed_weight_moves_rows_only_in_or_out_of_its_subtree(spark):
    rack = sharding.Rack
    old = (sharding.Region("a", (rack("a1", ((0, 1.0), (1, 1.0))),)), sharding.Region("b", (rack("b1", ((2, 1.0), (3, 1.0))),)))
    new = (old[0], sharding.Region("b", (rack("b1", ((2, 1.0), (3, 3.0))),)))
    keys = spark.range(4000)
    moves = keys.select(sharding.shard_of(keys.id, old).alias("a"), sharding.shard_of(keys.id, new).alias("b")).distinct().collect()
    assert {(r["a"], r["b"]) for r in moves if r["a"] != r["b"]} <= {(0, 2), (0, 3), (1, 2), (1, 3), (2, 3)}


def test_packing_round_trip(spark, odd_rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = [*ODD, "The End<|endoftext|> <|startoftext|>Begin, <|endoftext|>. <|ENDOFTEXT|> <|endoftext|>", "SAHİBİ, BİRİNCİ! don't é, क़."]
    pieces = packing.pack_documents(table(spark, texts), path, window=512).collect()
    assert packing.pack_documents(odd_rows, path).where("start = 0").count() == 11
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        own, at = sorted((r for r in pieces if r["doc_id"] == i), key=lambda r: r["start"]), 0
        for r in own:
            part = np.array(ids[r["start"] : r["start"] + r["length"]], "<u4").tobytes()
            assert (r["start"], r["doc_tokens"], r["ids_crc32"]) == (at, len(ids), zlib.crc32(part))
            at += r["length"]
        assert at == len(ids)
    room: dict[int, int] = {}
    for r in sorted(pieces, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == room.get(r["sequence_id"], 0)
        room[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(room.values()) <= 512
    assert sum(512 - n for n in room.values() if n & (n - 1)) < 0.03 * sum(room.values())


def test_cheapest_cuts():
    draw = np.random.default_rng(3)
    for _ in range(50):
        places = np.unique(np.concatenate([draw.integers(1, 60, 12), np.arange(5, 60, 5)]))
        costs = draw.integers(0, 9, len(places))
        cuts = packing.choose_cuts(places, costs, 60, 10)
        best = {0: 0}
        for p, c in zip(places.tolist(), costs.tolist()):
            best[p] = min(v + 10 + c for q, v in best.items() if q >= p - 10)
        cost = dict(zip(places.tolist(), costs.tolist()))
        assert all(b - a <= 10 for a, b in zip([0, *cuts], [*cuts, 60]))
        assert sum(10 + cost[c] for c in cuts) == min(v for q, v in best.items() if q >= 50)


def test_languages(spark, odd_rows):
    texts = [prose(i, 40, FR if i % 3 == 0 else EN) for i in range(90)]
    docs = table(spark, texts, {i: "fr" for i in range(0, 90, 3)})
    model = language.train(docs.where("doc_id < 60"))
    got = {r["doc_id"]: r for r in language.identify(docs, model).collect()}
    assert all(r["lang_pred"] == r["lang"] and 0 <= r["score"] <= 1 for r in got.values())
    odd = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language.identify(odd_rows, model).collect()}
    assert odd[0] == odd[1] == odd[2] == odd[7] == ("und", 0.0) and odd[4][0] == "en"
    unseen = Counter(model.languages[int(np.argmax(model.word_score(w)))] for w in ("lumières", "musiques", "jardins"))
    assert unseen["fr"] == 3
    assert language.identify(docs, language.train(docs.limit(0))).first()["lang_pred"] == "und"


def test_personal_data(spark, odd_rows):
    # Addresses and numbers made up for the test.
    text = "Write to ana.b@mail.example.org or +44 (20) 7946-0018; card 4539 1488 0343 6467, host 10.0.0.255, not 10.0.0.256."
    spans = personal_data.base_spans(text)
    assert [(k, text[s:e]) for k, s, e in spans] == [
        ("email", "ana.b@mail.example.org"), ("ip", "10.0.0.255"), ("card", "4539 1488 0343 6467"), ("phone", "+44 (20) 7946-0018")]
    again = text + " Call 020 7946 0018 again."
    model = personal_data.SkipChain()
    added = model.added_spans(again, personal_data.base_spans(again))
    assert [(k, again[s:e]) for k, s, e in added] == [("phone", "020 7946 0018")]
    assert personal_data.mask("No data here.", model) == "No data here."
    assert "[PHONE] again" in personal_data.mask(again, model) and "7946" not in personal_data.mask(again, model)
    found = personal_data.find_personal_data(odd_rows, personal_data.train(odd_rows)).collect()
    assert len(found) == 11 and all(r["spans"] == "" for r in found)


def test_numbers_are_judged_in_texts_without_a_base_span(spark):
    # Card numbers made up for the test; the last one has a wrong digit.
    right, wrong = "4539 1488 0343 6467", "4539 1488 0343 6468"
    model = personal_data.train(table(spark, [f"Pay with {right} today, order {i}." for i in range(40)]))
    assert personal_data.base_spans(f"Pay with {wrong}.") == []
    found = personal_data.find_personal_data(table(spark, [f"Pay with {wrong}.", "Part 12345678."]), model)
    assert {r["doc_id"]: r["spans"] for r in found.collect()} == {0: "card:9:28", 1: ""}
    assert personal_data.mask(f"Pay with {wrong}.", model) == "Pay with [CARD]."


def test_email_spans_match_the_plain_pattern():
    plain = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    draw = random.Random(5)
    for _ in range(3000):
        text = "".join(draw.choice("ab.@- 1") for _ in range(24))
        assert [s[1:] for s in personal_data.base_spans(text) if s[0] == "email"] == [m.span() for m in plain.finditer(text)], text


def test_personal_data_is_learned_from_every_text(spark):
    # Order numbers made up for the test, one in each text.
    docs = spark.range(30_000).selectExpr("concat('Order ', 10000000 + id, ' is on its way.') text")
    shape = personal_data.train(docs).shapes["8"]
    assert np.exp(shape[-1] - shape[0]) == pytest.approx(30_000.8 / 0.05)


def test_quality_ranks_held_out_texts(spark, odd_rows):
    texts = [prose(i, 80) if i % 2 else " ".join(f"{w}###" for w in prose(i, 80).split()) for i in range(120)]
    docs = table(spark, texts)
    labels = docs.selectExpr("doc_id", "cast(doc_id % 2 as int) quality", "text").where("doc_id < 80")
    model = quality.train(docs, labels)
    scores = model.score(texts[80:])
    assert all((s >= quality.THRESHOLD) == bool(i % 2) for i, s in enumerate(scores))
    assert ((model.score(ODD) > 0) & (model.score(ODD) < 1)).all()
    assert quality.train(docs, labels.limit(0)).score(["any"])[0] > quality.THRESHOLD


def test_quality_threshold_counts_every_labelled_text(spark):
    docs = table(spark, [prose(i, 12 + i % 30) + "!" * (i % 7 + i % 2 * 3) for i in range(12_000)])
    labels = docs.selectExpr("doc_id", "cast(doc_id % 2 as int) quality")
    model = quality.train(docs, labels)
    rejected = docs.where(model.column(docs["text"]) < quality.THRESHOLD).count()
    assert abs(rejected - 6000) <= 15


def test_every_text_meets_texts_of_the_other_class():
    good, poor = np.arange(1.0, 8).reshape(-1, 1) * 100, np.arange(1.0, 4).reshape(-1, 1)
    for a, b in ((good, poor), (poor, good)):
        met = np.abs(quality.preference_pairs(a, b, rivals=1)).ravel()
        assert len(met) == 7 and len({round(m / 100) for m in met}) == 7 and len({-m % 100 for m in met}) == 3


def test_fingerprint_groups_equal_all_pairs(spark, odd_rows):
    draw = np.random.default_rng(1)
    centres = draw.integers(0, 1 << 63, 40, dtype=np.int64)
    # Clusters of fingerprints a few bits apart, large enough to grow a tree.
    points = [int(c) ^ sum(1 << int(b) for b in draw.integers(0, 62, draw.integers(0, 6))) for c in centres for _ in range(25)]
    points = np.unique(np.array(points + [0, -1], np.int64))
    root = near_duplicates.link_groups(points.view(np.uint64), 4)
    labels = np.arange(len(points))
    close = np.bitwise_count(points.view(np.uint64)[:, None] ^ points.view(np.uint64)) <= 4
    while True:
        new = np.where(close, labels, len(points)).min(1)
        if (new == labels).all():
            break
        labels = new
    assert (root == labels).all()
    found = near_duplicates.group_near_duplicates(odd_rows).collect()
    assert len(found) == 11
    by_id = {r["doc_id"]: r for r in found if r["doc_id"] is not None}
    assert by_id[0]["fingerprint"] == "0" * 16 and {by_id[i]["component_id"] for i in (0, 1, 2)} == {0}
    assert by_id[6]["component_id"] == 5 and {r["component_id"] for r in found if r["doc_id"] is None} == {5}
    assert by_id[3]["fingerprint"] == f"{xxhash.xxh64_intdigest(b'word', 42):016x}"
    kept = near_duplicates.keep_one_of_each(odd_rows)
    assert kept.columns == odd_rows.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 3, 4, 5, 7, 8]


def test_leaks_survive_replaced_words(spark, odd_rows):
    item = "copper lantern beneath seven quiet bridges where travellers count their silver coins before dawn arrives again today"
    changed = item.replace("travellers", "sailors").upper()
    texts = [*ODD[:5], f"{prose(8, 50)} {item} {prose(9, 50)}", f"{prose(10, 50)}, {changed}!", "copper lantern beneath seven", prose(3, 200)]
    items = spark.createDataFrame([(1, item), (2, None), (3, "five words stand right here"), (3, "")], "item_id long, text string")
    found = decontamination.find_leaks(table(spark, texts), items).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(5, 1), (6, 1)}
    assert decontamination.find_leaks(odd_rows, items.limit(0)).count() == 0


def test_every_passage_with_four_in_five_words_equal_is_a_leak(spark):
    for size, replaced in ((13, 1), (14, 2), (15, 3), (20, 4), (25, 5)):
        away = np.array([sum(1 << i for i in places) for places in itertools.combinations(range(size), replaced)])
        missed = np.ones(len(away), bool)
        for mask in decontamination.MASKS:
            kept = sum(1 << i for i, c in enumerate(mask) if c == "1")
            for at in range(size - len(mask) + 1):
                missed &= (away & (kept << at)) != 0
        assert not missed.any(), size
    item = [f"word{i}" for i in range(15)]
    long_item = [f"term{i}" for i in range(60)]
    texts = [
        " ".join("other" if i in (5, 10) else w for i, w in enumerate(item)),
        " ".join("other" if i % 5 == 4 else w for i, w in enumerate(long_item)),
        " ".join("other" if i % 4 == 3 else w for i, w in enumerate(item)) + " " + " ".join(long_item[:11]),
    ]
    items = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(long_item))], "item_id long, text string")
    found = decontamination.find_leaks(table(spark, texts), items).collect()
    assert {(r["doc_id"], r["item_id"], r["equal_words"]) for r in found} == {(0, 1, 13), (1, 2, 48), (2, 1, 12)}


def test_best_overlap_matches_all_stretches():
    draw = np.random.default_rng(4)
    for _ in range(200):
        ours, theirs = draw.integers(0, 2, 40) * draw.integers(0, 2, 40), np.zeros(40, np.int64)
        same = ours == theirs
        most = max(int(same[a:b].sum()) for a in range(41) for b in range(a, 41) if 5 * same[a:b].sum() >= 4 * (b - a))
        assert decontamination.best_overlap(ours, theirs, 0) == most


def test_licence_families(spark):
    lines = ["Released under the MIT License.", "Licensed under the Apache License, Version 2.0.", "His fishing licence was old.",
             "This work is licensed under the GNU General Public License, version 3."]
    docs = table(spark, [*ODD, *[f"Some text.\n{line}\nMore." for line in lines]])
    found = {r["doc_id"]: r["family"] for r in licences.find_licences(docs).collect()}
    assert found == {9: "MIT", 10: "Apache", 11: "unknown", 12: "GPL"}


def test_notices_that_do_not_mention_licensing(spark):
    lines = ["All rights reserved.", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that",
             "Redistribution of seats is due.", "Permission to use the software was refused."]
    found = {r["doc_id"]: r["family"] for r in licences.find_licences(table(spark, [f"Some text.\n{line}" for line in lines])).collect()}
    assert found == {0: "all rights reserved", 1: "BSD"}


def test_wrapped_notices_are_read_as_paragraphs(spark):
    wrapped = ("A tool for maps.\n\nPermission is hereby granted, free of charge, to any person obtaining a copy\n"
               "of this software and associated documentation files (the \"Software\"), to deal\n"
               "in the Software without restriction, including without limitation the rights\nto use it.\n\nReleased under the MIT License.\n"
               "Licensed under the Apache License, Version 2.0.\nAll rights reserved.")
    found = [(r["line_no"], r["family"]) for r in licences.find_licences(table(spark, [wrapped])).collect()]
    assert sorted(found) == [(2, "MIT"), (7, "MIT"), (8, "Apache"), (9, "all rights reserved")]


def test_likelihoods_match_plain_counts(spark, odd_rows):
    training = table(spark, [prose(i, 200, EN if i % 2 else FR) for i in range(30)] + [None])
    tokens = lambda text: [*(text or "").encode().lower().split(), b"\n"]
    counts = Counter(t for r in training.collect() for t in tokens(r["text"]))
    n, v = sum(counts.values()), len(counts)
    found = suffix_tree.score_texts(odd_rows, training).collect()
    assert len(found) == 11
    for r in (r for r in found if r["doc_id"] is not None):
        own = tokens(ODD[r["doc_id"]])
        base = sum(math.log10((counts[t] + 0.5) / (n + 0.5 * (v + 1))) for t in own)
        assert r["base_score"] == pytest.approx(base) and r["score"] < 0
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(t in counts for t in own), n)
    assert suffix_tree.score_texts(odd_rows, training.limit(0)).where("n_known > 0").count() == 0


def plain_tree_score(training: list[list[str]], text: list[str], smoothing: float, divergence: float) -> float:
    """The log10 probability of a text, each word looked up after its longest context with a distribution of its own."""
    grams = [Counter(tuple(t[i : i + size]) for t in ([""] + t for t in training) for i in range(len(t) - size + 1)) for size in (1, 2, 3)]
    words = Counter(w for t in training for w in t)
    total = sum(words.values()) + 0.5 * (len(words) + 1)
    own: dict[tuple, dict[str, float]] = {}

    def probability(context: tuple, word: str) -> float:
        if not context:
            return (words[word] + 0.5) / total
        kept, shorter = own.get(context, {}), context[1:]
        if word in kept:
            return kept[word]
        left = (1 - sum(kept.values())) / (1 - sum(probability(shorter, w) for w in kept))
        return left * probability(shorter, word)

    for size in (1, 2):
        found: dict[tuple, dict[str, float]] = {}
        for gram, n in grams[size].items():
            context, word = gram[:-1], gram[-1]
            seen = words[context[0]] if size == 1 else grams[1][context]
            if context == ("",):
                seen = len(training)
            if n < suffix_tree.LEAST_SEEN or size == 2 and seen < suffix_tree.LEAST_CONTEXT:
                continue
            parent = probability(context[1:], word)
            p = (n + smoothing * parent) / (seen + smoothing)
            if n * abs(math.log(p / parent)) >= divergence:
                found.setdefault(context, {})[word] = p
        own.update(found)
    padded = [""] + text
    return sum(math.log10(probability(tuple(padded[max(0, i - 2) : i]), padded[i])) for i in range(1, len(padded)))


@pytest.mark.parametrize("head_share", [4e-7, 0.01, 1.1])
def test_suffix_tree_scores_match_a_plain_model_whatever_is_joined(spark, monkeypatch, head_share):
    monkeypatch.setattr(suffix_tree, "HEAD_SHARE", head_share)
    draw = random.Random(5)

    def chained(n: int) -> str:
        """Words that often follow from the two before them."""
        at = [0, 1]
        for _ in range(n):
            at.append((at[-1] * 3 + at[-2]) % len(EN) if draw.random() < 0.7 else draw.randrange(len(EN)))
        return " ".join(EN[i] for i in at)

    texts = [chained(40) for _ in range(60)] + ["the of", "", "unseen words only"]
    learned = [t.split() + ["\n"] for t in texts[:50]]
    docs = table(spark, texts)
    found = {r["doc_id"]: r for r in suffix_tree.score_texts(docs, docs.where("doc_id < 50")).collect()}
    for i, text in enumerate(texts):
        assert found[i]["score"] == pytest.approx(plain_tree_score(learned, text.split() + ["\n"], 20.0, 4.0))
    assert all(found[i]["score"] > found[i]["base_score"] + 5 for i in range(50, 60))


def test_repeated_lines_leave_depleted_documents(spark, odd_rows):
    banner = "All rights to this page belong to its owner and to nobody else at all"
    texts = [f"{banner}\n{prose(i, 60)}" for i in range(30)] + [f"{banner}\nonly three words"] + [prose(99, 60)] * 40
    found = {r["doc_id"]: r for r in line_rules.judge_documents(table(spark, texts)).collect()}
    assert found[0]["kept"] and not found[30]["kept"] and not found[30]["base_failed"]
    assert found[31]["kept"] and found[70]["removed_words"] == 0
    odd = line_rules.judge_documents(odd_rows).collect()
    assert len(odd) == 11 and all(r["base_failed"] for r in odd if r["n_words"] < 10)


def test_a_line_repeated_in_a_large_host_is_removed(spark):
    banner = "Sign up for the weekly letter of this site and never miss a story again"
    texts = [f"{banner}\n{i} only three words" if i < 25 else prose(i, 40) for i in range(1000)]
    found = {r["doc_id"]: r for r in line_rules.judge_documents(table(spark, texts)).collect()}
    assert all(found[i]["removed_words"] >= 14 and not found[i]["kept"] for i in range(25))


def test_repeated_windows_match_a_plain_count():
    draw = random.Random(2)
    for _ in range(300):
        words = [draw.choice([b"a", b"b", b"c"]) for _ in range(draw.randrange(30))]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        seen = Counter(windows)
        inside = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
        assert line_rules.words_in_repeated_windows(words) == len(inside)
