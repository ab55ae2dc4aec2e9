"""Identify the language of a text from its words, falling back to pieces of unknown words.

A known word counts with its log frequency in every language. An unknown word
is cut into the longest character n-grams of which at least one is known, from
five characters down to one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelreel.llm.common import by_batch, class_sample, hash_share, stored

UNDETERMINED = "und"
LONGEST = 5
#: Word scores a Python worker remembers before it starts afresh.
REMEMBERED = 800_000
_WORD = re.compile(r"[^\W\d_]+")


def pieces(word: str, size: int) -> list[str]:
    """Character n-grams of a word with marked ends."""
    marked = f"<{word}>" if size > 1 else word
    return [marked[i : i + size] for i in range(len(marked) - size + 1)]


@dataclass
class LanguageModel:
    """Rows of log frequencies, one column per language, and the row of each known word and n-gram."""

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    logs: np.ndarray

    def word_score(self, word: str) -> np.ndarray:
        if (known := self.words.get(word)) is not None:
            return self.logs[known]
        for size in range(LONGEST, 0, -1):
            if found := [self.grams[g] for g in pieces(word, size) if g in self.grams]:
                return self.logs[found].sum(0) / len(found)
        return self.logs[:0].sum(0)

    @cached_property
    def scorer(self) -> Scorer:
        """Made once in each Python worker and kept from task to task."""
        return Scorer(self)


class Scorer(dict):
    """Row numbers of word scores, filled as words are met and emptied when there are too many."""

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model = model
        self.most = min(REMEMBERED, 20_000_000 // max(1, len(model.languages)))
        self.scores = np.zeros((self.most, len(model.languages)), np.float32)

    def __missing__(self, word: str) -> int:
        row = self[word] = len(self)
        self.scores[row] = self.model.word_score(word)
        return row

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and its probability; undetermined with probability 0 for a text without letters."""
        if not text or not self.model.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        words, total, step = _WORD.findall(text.lower()), np.zeros(len(self.model.languages)), self.most // 4
        for i in range(0, len(words), step):
            if len(self) > self.most - step:
                self.clear()
            rows = np.array([self[w] for w in words[i : i + step]])
            total += self.scores[rows].sum(0, dtype=np.float64)
        best = int(np.argmax(total))
        return self.model.languages[best], float(1 / np.exp(total - total[best]).sum())


def _count_batch(columns: dict[str, list]) -> dict[str, object]:
    words: Counter = Counter()
    for language, text in zip(columns["lang"], columns["text"]):
        words.update((language, w) for w in _WORD.findall((text or "").lower()))
    grams: Counter = Counter()
    for (language, word), n in words.items():
        for size in range(1, LONGEST + 1):
            for gram in pieces(word, size):
                grams[language, gram] += n
    rows = [(*k, False, n) for k, n in words.items()] + [(*k, True, n) for k, n in grams.items()]
    return dict(zip(("lang", "unit", "gram", "n"), zip(*rows))) if rows else {c: [] for c in ("lang", "unit", "gram", "n")}


def train(
    docs: DataFrame, text: str = "text", lang: str = "lang", per_language: int = 1500, units: int = 150_000,
) -> LanguageModel:
    """Learn from about ``per_language`` whole texts of each language.

    Rows without a language are ignored. The sample is drawn by a hash of the
    text. The model keeps the ``units`` most frequent words and as many
    n-grams, so its size has a bound.
    """
    known = docs.where(F.col(lang).isNotNull()).select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    sample = class_sample(known, "lang", hash_share("text"), per_language)
    counts = by_batch(sample, _count_batch, "lang string, unit string, gram boolean, n long")
    counts = stored(counts.groupBy("gram", "unit", "lang").agg(F.sum("n").alias("n")), "language-counts")
    languages = sorted(r["lang"] for r in counts.select("lang").distinct().collect())
    if not languages:
        return LanguageModel([], {}, {}, np.zeros((0, 0), np.float32))
    # One column per language.
    of_unit = counts.groupBy("gram", "unit").agg(
        F.sum("n").alias("all"), *[F.sum(F.when(F.col("lang") == v, F.col("n")).otherwise(0)).alias(f"n{i}") for i, v in enumerate(languages)]
    )
    tables, logs = [], []
    for gram in (False, True):
        kept = of_unit.where(F.col("gram") == gram).orderBy(F.desc("all"), "unit").limit(units).toArrow()
        n = np.array([kept[f"n{i}"].to_numpy() for i in range(len(languages))], float).T.reshape(-1, len(languages))
        found = np.log((n + 0.5) / (n.sum(0) + 0.5 * (len(n) + 1)))
        tables.append({unit: row for row, unit in enumerate(kept["unit"].to_pylist(), sum(map(len, logs)))})
        logs.append(found - found.max(1, initial=-np.inf, keepdims=True))
    return LanguageModel(languages, *tables, np.concatenate(logs).astype(np.float32))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with the columns ``lang_pred`` and ``score`` (0 to 1), replaced where they exist.

    Null texts and texts without a letter are undetermined with score 0.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = sent.value.scorer
        for texts in batches:
            yield pd.DataFrame([scorer.predict(t) for t in texts], columns=["lang_pred", "score"])

    found = docs.withColumn("_found", predict(F.col(text)))
    return found.withColumns({"lang_pred": F.col("_found.lang_pred"), "score": F.col("_found.score")}).drop("_found")
