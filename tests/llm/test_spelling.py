"""Spelling variants against a plain edit test on all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from parcelreel.llm import spelling


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain(texts, least_length=7):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts = Counter(w for t in texts for w in re.findall(r"[a-zÀ-ÿ]+", (t or "").translate(lower)) if len(w) >= least_length)
    counts = {w: n for w, n in counts.items() if n > 1}
    rows = {}
    for word, n in counts.items():
        near = [x for x in counts if x != word and one_edit(x, word)]
        form = min(near, key=lambda x: (-counts[x], x), default=None)
        form = form if form and counts[form] >= 10 * n else None
        rows[word] = [form, word, n, len(near), counts.get(form)]
    for word, row in rows.items():
        while rows[row[1]][0]:
            row[1] = rows[row[1]][0]
    return {w: tuple(r) for w, r in rows.items()}


@pytest.mark.parametrize("letters, longest", [("ab", 10), ("abcé", 9), ("aÀÿ÷", 70)])
def test_equal_to_all_pairs(spark, monkeypatch, letters, longest):
    monkeypatch.setattr(spelling, "_CELLS", 3000)
    draw = random.Random(longest)
    words = ["".join(draw.choice(letters) for _ in range(draw.randint(6, longest))) for _ in range(120)]
    for word in words[:60]:
        i = draw.randrange(len(word))
        words += [word[:i] + word[i + 1 :], word[:i] + "a" + word[i:], word[:i] + "b" + word[i + 1 :]]
    texts = [None, "", "12 ab", "Letters LETTERS lettErs Éclairs éclairs éclairs " + "tters" * 4000, "x" * 90_000 + " " + "x" * 90_000]
    for i, word in enumerate(words):
        texts.append(f"{word} " * draw.choice([1, 2, 3, 30, 400, 5000] if i % 5 else [2]) + "中" + word.upper() + ".")
    rows = [(i, t, "w", 1, "f", 2) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string, n int, form string, place int")
    expected = plain(texts)
    found = {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in spelling.group_variants(docs).collect()}
    assert found == expected
    assert any(r[0] != r[1] and r[0] for r in expected.values()) or longest == 70


def test_no_words(spark):
    docs = spark.createDataFrame([(1, None), (2, "short words")], "doc_id long, text string")
    assert spelling.group_variants(docs).count() == 0
    assert spelling.group_variants(docs.where("false")).count() == 0
