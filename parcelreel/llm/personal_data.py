"""Find personal data in texts: e-mail and IP addresses, payment cards and phone numbers.

Fixed patterns give the base spans. A skip-chain conditional random field adds
mentions that the patterns miss, such as a card number written with a typing
slip near a correct one or a phone number repeated without its plus sign. Its
nodes are number runs and words with an "at" sign. Neighbouring nodes are
linked, and so is each node with the next one that repeats it; loopy message
passing then lets repeated mentions agree on a label.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelreel.llm.common import by_batch

KINDS = ("email", "ip", "card", "phone")
LABELS = (*KINDS, "other")
_AT = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_ANY = re.compile(r"[0-9@]")
_NUMBER = re.compile(r"[+(]?[0-9](?:[\x20().-]{0,2}[0-9])++")
_NODE = re.compile(_NUMBER.pattern + r"|[^\s@]{1,64}@[^\s@]{1,255}")
_NOT_DIGIT = re.compile(r"[^0-9]+")
Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        n = int(c) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def base_spans(text: str) -> list[Span]:
    """Pattern matches as (kind, start, end) in code points, by kind and then start."""
    found, done = [], 0
    if not _ANY.search(text):
        return found
    for m in _AT.finditer(text):
        start = m.start()
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            found.append(("email", start, m.end()))
            done = m.end()
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m[0])
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


@dataclass
class Node:
    start: int
    end: int
    shape: str
    same: str
    label: int | None


def nodes_of(text: str, base: list[Span]) -> list[Node]:
    """Mentions that may be personal data; those on a base span carry its label."""
    nodes, spans = [], sorted((s, e, k) for k, s, e in base)
    at = 0
    for m in (_NODE if "@" in text else _NUMBER).finditer(text):
        digits = _NOT_DIGIT.sub("", m[0])
        mail = "@" in m[0]
        if not mail and len(digits) < 7:
            continue
        while at < len(spans) and spans[at][1] <= m.start():
            at += 1
        label = KINDS.index(spans[at][2]) if at < len(spans) and spans[at][0] < m.end() else None
        marks = "".join(sorted(set(_NOT_DIGIT.findall(m[0])))) if not mail else "@"
        # A number is the same with or without its country code and separators.
        nodes.append(Node(*m.span(), f"{min(len(digits), 20)}{marks}"[:12], m[0].strip(".,;:<>()").lower() if mail else digits[-9:], label))
    return nodes


def skip_links(nodes: list[Node]) -> list[tuple[int, int]]:
    """Each node with the next one that repeats it."""
    last: dict[str, int] = {}
    links = []
    for i, node in enumerate(nodes):
        if node.same in last:
            links.append((last[node.same], i))
        last[node.same] = i
    return links


@dataclass
class SkipChain:
    """Log potentials of shapes, of neighbouring labels and of repeated mentions."""

    shapes: dict[str, np.ndarray] = field(default_factory=dict)
    chain: np.ndarray = field(default_factory=lambda: np.zeros((len(LABELS), len(LABELS))))
    skip: np.ndarray = field(default_factory=lambda: np.eye(len(LABELS)) * 4.0)
    rounds: int = 10

    def marginals(self, nodes: list[Node]) -> np.ndarray:
        """Label probabilities of every node after loopy message passing."""
        rare = np.log([0.05] * len(KINDS) + [0.8])
        own = np.array([self.shapes.get(n.shape, rare) for n in nodes])
        for i, node in enumerate(nodes):
            if node.label is not None:
                own[i] = -30.0
                own[i, node.label] = 0.0
        steps = [(i, i + 1) for i in range(len(nodes) - 1)]
        skips = skip_links(nodes)
        ends = np.array(steps + skips, int).reshape(-1, 2)
        tables = np.array([self.chain] * len(steps) + [self.skip] * len(skips)).reshape(-1, len(LABELS), len(LABELS))
        source, target = np.concatenate([ends[:, 0], ends[:, 1]]), np.concatenate([ends[:, 1], ends[:, 0]])
        tables = np.concatenate([tables, tables.transpose(0, 2, 1)])
        back = np.roll(np.arange(len(source)), len(ends))
        sent = np.zeros((len(source), len(LABELS)))
        for _ in range(self.rounds if len(source) else 0):
            heard = own.copy()
            np.add.at(heard, target, sent)
            message = np.logaddexp.reduce((heard[source] - sent[back])[:, :, None] + tables, axis=1)
            message -= np.logaddexp.reduce(message, axis=1, keepdims=True)
            if np.abs(message - sent).max() < 1e-4:
                break
            sent = (message + sent) / 2
        heard = own.copy()
        np.add.at(heard, target, sent)
        return np.exp(heard - np.logaddexp.reduce(heard, axis=1, keepdims=True))

    def added_spans(self, text: str, base: list[Span], least: float = 0.6) -> list[Span]:
        """Mentions that no base span covers and that are personal data with probability ``least`` or more."""
        if not _ANY.search(text):
            return []
        nodes = nodes_of(text, base)
        if all(n.label is not None for n in nodes):
            return []
        sure = self.marginals(nodes)
        return [
            (KINDS[k], n.start, n.end) for n, p in zip(nodes, sure)
            if n.label is None and (k := int(np.argmax(p))) < len(KINDS) and p[k] >= least
        ]


def _evidence_batch(columns: dict[str, list]) -> dict[str, object]:
    seen: Counter = Counter()
    for text in columns["text"]:
        nodes = nodes_of(text, base_spans(text))
        labels = [len(KINDS) if n.label is None else n.label for n in nodes]
        seen.update(("shape", n.shape, k) for n, k in zip(nodes, labels))
        seen.update(("chain", str(a), b) for a, b in zip(labels, labels[1:]))
        seen.update(("skip", "", int(labels[a] == labels[b])) for a, b in skip_links(nodes))
    rows = [(*k, n) for k, n in seen.items()]
    return dict(zip(("part", "value", "label", "n"), zip(*rows) if rows else [[]] * 4))


def train(docs: DataFrame, text: str = "text") -> SkipChain:
    """Estimate the potentials on all texts with digits or "at" signs, labelled by the base patterns.

    Mentions have few shapes, so the counts stay small however many texts there are.
    """
    texts = docs.select(F.col(text).alias("text")).where(F.col("text").rlike("[0-9@]"))
    counts = by_batch(texts, _evidence_batch, "part string, value string, label int, n long")
    rows = counts.groupBy("part", "value", "label").agg(F.sum("n").alias("n")).collect()
    shapes: dict[str, np.ndarray] = {}
    chain, agree = np.ones((len(LABELS), len(LABELS))), np.array([1.0, 9.0])
    for part, value, label, n in sorted(rows):
        if part == "shape":
            shapes.setdefault(value, np.array([0.05] * len(KINDS) + [0.8]))[label] += n
        elif part == "chain":
            chain[int(value), label] += n
        else:
            agree[label] += n
    share = chain / chain.sum()
    # How much likelier two labels are side by side than apart.
    chain = np.log(share / np.outer(share.sum(1), share.sum(0))).clip(-1, 1)
    same = float(np.log(agree[1] / agree[0] * len(KINDS)))
    return SkipChain({k: np.log(v / v.sum()) for k, v in shapes.items()}, chain, np.eye(len(LABELS)) * same)


def joined(spans: list[Span]) -> str:
    ordered = sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in ordered)


def find_personal_data(docs: DataFrame, model: SkipChain, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_email, n_ip, n_card, n_phone, base_sha256, spans) of every whole text.

    The counts and the SHA-256 digest describe the base spans; ``spans`` also
    holds those the model adds. Null texts count as empty and have none. Rows
    with repeated or null keys are searched one by one; other columns of
    ``docs`` are ignored.
    """

    def search(columns: dict[str, list]) -> dict[str, object]:
        base = [base_spans(t or "") for t in columns["text"]]
        return {
            "key": columns["key"],
            **{f"n_{k}": [sum(s[0] == k for s in spans) for spans in base] for k in KINDS},
            "base_sha256": [hashlib.sha256(joined(spans).encode()).hexdigest() for spans in base],
            "spans": [joined(spans + model.added_spans(t or "", spans)) for t, spans in zip(columns["text"], base)],
        }

    kind = docs.schema[key].dataType.simpleString()
    counts = ", ".join(f"n_{k} long" for k in KINDS)
    found = by_batch(
        docs.select(F.col(key).alias("key"), F.col(text).alias("text")), search,
        f"key {kind}, {counts}, base_sha256 string, spans string",
    )
    return found.withColumnRenamed("key", key)


def mask(text: str | None, model: SkipChain) -> str | None:
    """The text with every span replaced by its kind in brackets; overlapping spans are replaced together."""
    base = base_spans(text or "")
    spans = base + model.added_spans(text or "", base)
    if not spans:
        return text
    out, done = [], 0
    for start, end, kind in sorted((s, e, k) for k, s, e in spans):
        if start >= done:
            out += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join(out) + text[done:]


def mask_texts(docs: DataFrame, model: SkipChain, text: str = "text") -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind in brackets; null texts stay null."""
    masked = F.pandas_udf(lambda texts: pd.Series([mask(t, model) for t in texts], dtype=object), "string")
    return docs.withColumn(text, masked(F.col(text)))
