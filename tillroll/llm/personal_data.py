"""Personal data in texts, found by patterns and by weak supervision.

Fixed patterns find e-mail addresses, IP addresses, payment cards and phone
numbers. Other runs with digits or an @ sign are candidates on which several
weak labelers vote: checksums and patterns, a gazetteer of known codes, and the
words around. Expectation-maximisation estimates from all candidates of the
corpus how reliable each labeler is; the resulting probabilities train a span
classifier over the shape of a candidate, which decides on those that no fixed
pattern settles.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.staging import map_batches

#: Kinds of spans in the order of results; the last two come from the classifier.
KINDS = ("email", "ip", "card", "phone", "account", "secret")

_ANY = re.compile(r"[0-9@]")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_RUN = re.compile(r"[^\s\"'<>|,;=]*+")
_NUMBERED = re.compile(r"(?<![^\s\"'<>|,;=])[^\s\"'<>|,;=0-9@]*+[0-9@]")

#: Country calling codes, top-level domains and card issuer digits that occur often.
CALLING_CODES = "1 7 20 27 30 31 32 33 34 39 40 41 43 44 45 46 47 48 49 52 54 55 61 81 82 86 90 91"
DOMAINS = "com org net edu gov io de fr es uk it nl ch at be pt br mx ar eu info"
ISSUERS = "34 37 4 51 52 53 54 55 6011 65"
#: Words before a span that speak for or against personal data.
_FOR = re.compile(r"token|key|secret|passw|e-?mail|tel|phone|call|card|account|iban|konto|ip\b", re.I)
_AGAINST = re.compile(r"version|license|page|chapter|figure|isbn|section|\bv\.?\s*$|[$€£#§]\s*$", re.I)
_CODES = tuple(f"+{c}" for c in CALLING_CODES.split())
_ISSUERS, _DOMAINS = tuple(ISSUERS.split()), frozenset(DOMAINS.split())


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the checksum of payment card numbers."""
    values = [int(c) for c in reversed(digits)]
    return sum(v if i % 2 == 0 else (2 * v) // 10 + (2 * v) % 10 for i, v in enumerate(values)) % 10 == 0


def _emails(text: str) -> list[tuple[int, int]]:
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            found.append((start, free))
        at = text.find("@", free)
    return found


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the fixed patterns as (kind, start, end) in characters, by kind
    and start. Within a kind they do not overlap."""
    if not _ANY.search(text):
        return []
    spans = [("email", *s) for s in _emails(text)]
    spans += [
        ("ip", *m.span()) for m in _IP.finditer(text)
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))
    ]
    spans += [
        ("card", *m.span()) for m in _CARD.finditer(text)
        if 13 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d)
    ]
    spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return spans


def candidates(text: str, taken: list[tuple[str, int, int]]) -> list[tuple[int, int]]:
    """Runs with an @ sign or at least six digits that touch no span of ``taken``."""
    found, at = [], 0
    busy = sorted((s, e) for _, s, e in taken)
    while match := _NUMBERED.search(text, at):
        start, end = match.start(), _RUN.match(text, match.start()).end()
        at = max(end, match.end())
        while end > start and not text[end - 1].isalnum():
            end -= 1
        while start < end and not text[start].isalnum():
            start += 1
        while busy and busy[0][1] <= start:
            busy.pop(0)
        run = text[start:end]
        if (not busy or busy[0][0] >= end) and ("@" in run or len(_digits(run)) >= 6):
            found.append((start, end))
    return found


def votes(text: str, start: int, end: int) -> str:
    """One character for each labeler: 1 personal data, 0 not, - no opinion."""
    run, before = text[start:end], text[max(0, start - 24) : start]
    digits = _digits(run)
    numeric = len(digits) == len(run)
    checksum = "-" if not numeric or not 13 <= len(run) <= 19 else "01"[passes_luhn(run)]
    shape = "1" if len(digits) >= 12 or len(run) >= 24 else "0" if len(digits) <= 7 else "-"
    if "@" in run:
        known = "01"[run.rpartition(".")[2].lower() in _DOMAINS]
    elif numeric and len(run) >= 13:
        known = "1" if run.startswith(_ISSUERS) else "-"
    else:
        known = "1" if text[max(0, start - 1) : end].startswith(_CODES) else "-"
    context = "1" if _FOR.search(before) else "0" if _AGAINST.search(before) else "-"
    unit = "0" if text[end : end + 1] in ("%", "€", "$", "°") and len(digits) < 10 else "-"
    return checksum + shape + known + context + unit


def shape(run: str) -> str:
    """Coarse description of a candidate: one digit for each feature."""
    digits, letters = len(_digits(run)), sum(c.isalpha() for c in run)
    hexadecimal = letters > 0 and all(c in "0123456789abcdefABCDEF" for c in run)
    return "".join(
        str(int(v))
        for v in (
            min(7, len(run) // 6), min(7, digits // 3), min(3, run.count(".")),
            "@" in run, hexadecimal, letters > 0, letters > digits, digits + letters < len(run),
        )
    )


_SHAPE_SIZES = (8, 8, 4, 2, 2, 2, 2, 2)


def _one_hot(description: str) -> np.ndarray:
    out = np.zeros(sum(_SHAPE_SIZES) + 1)
    out[np.cumsum((0, *_SHAPE_SIZES[:-1])) + [int(c) for c in description]] = 1
    out[-1] = 1
    return out


def reliabilities(patterns: list[str], counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over vote patterns with their counts.

    Returns each pattern's probability of personal data, and for each labeler
    its rates of voting 1 on spans that are not and that are personal data.
    Starts from labelers that are right four times in five.
    """
    cast = np.array([[c != "-" for c in p] for p in patterns])
    yes = np.array([[c == "1" for c in p] for p in patterns])
    rates, prior = np.tile([[0.2], [0.8]], cast.shape[1]), 0.5
    for _ in range(50):
        log = [
            np.where(cast, np.where(yes, np.log(r), np.log(1 - r)), 0).sum(axis=1) for r in rates
        ]
        truth = 1 / (1 + np.exp(np.clip(log[0] - log[1] + np.log((1 - prior) / prior), -30, 30)))
        for k, weight in enumerate((counts * (1 - truth), counts * truth)):
            start = (0.2, 0.8)[k]
            rates[k] = (weight @ (yes & cast) + 4 * start) / (weight @ cast + 4)
        prior = np.clip(counts @ truth / counts.sum(), 0.05, 0.95)
    return truth, rates


@dataclass
class SpanModel:
    """Weights of the span classifier; without candidates it accepts none."""

    weights: np.ndarray

    def accepts(self, run: str) -> bool:
        return float(_one_hot(shape(run)) @ self.weights) > 0

    def spans(self, text: str) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
        """Spans of the fixed patterns, and all spans by kind and start."""
        fixed = pattern_spans(text)
        if not _ANY.search(text):
            return fixed, fixed
        added = []
        for start, end in candidates(text, fixed):
            run = text[start:end]
            if self.accepts(run):
                kind = "email" if "@" in run else "account" if _digits(run) == run else "secret"
                added.append((kind, start, end))
        return fixed, sorted(fixed + added, key=lambda s: (KINDS.index(s[0]), s[1]))


def fit_spans(docs: DataFrame) -> SpanModel:
    """Learn from the candidates of all documents. Only counts of votes and
    shapes reach the driver; there is a fixed number of both."""

    def read(batch):
        seen = []
        for text in batch.column("text").to_pylist():
            for start, end in candidates(text, pattern_spans(text)):
                seen.append((votes(text, start, end), shape(text[start:end])))
        return {"votes": [v for v, _ in seen], "shape": [s for _, s in seen]}

    numbered = docs.select("text").where(F.col("text").rlike("[0-9@]"))
    rows = map_batches(numbered, read, "votes string, shape string")
    found = sorted(tuple(r) for r in rows.groupBy("votes", "shape").count().collect())
    weights = np.zeros(sum(_SHAPE_SIZES) + 1)
    if not found:
        return SpanModel(weights)
    patterns = sorted({v for v, _, _ in found})
    counts = np.array([sum(n for v, _, n in found if v == p) for p in patterns], float)
    truth = dict(zip(patterns, reliabilities(patterns, counts)[0]))
    x = np.stack([_one_hot(s) for _, s, _ in found])
    y = np.array([truth[v] for v, _, _ in found])
    n = np.array([n for _, _, n in found], float)
    for _ in range(500):
        error = n * (1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))) - y)
        weights -= 0.5 * (error @ x / n.sum() + 1e-3 * weights)
    return SpanModel(weights)


def find_spans(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Spans of each document: doc_id, fixed and spans, both arrays of (kind,
    start, end) in characters, end exclusive, by kind and start. ``fixed`` holds
    those of the fixed patterns, ``spans`` all. Null and empty texts have none;
    every input row gives one row."""

    def read(batch):
        found = [model.spans(text or "") for text in batch.column("text").to_pylist()]
        named = lambda spans: [dict(zip(("kind", "start", "end"), s)) for s in spans]
        return {
            "doc_id": batch.column("doc_id"),
            "fixed": [named(f) for f, _ in found],
            "spans": [named(s) for _, s in found],
        }

    span = "array<struct<kind: string, start: long, end: long>>"
    return map_batches(docs.select("doc_id", "text"), read, f"doc_id long, fixed {span}, spans {span}")


def mask(text: str, spans: list[tuple[str, int, int]]) -> str:
    """``text`` with each span replaced by its kind, as in <EMAIL>. Overlapping
    spans are replaced together, under the name of the first."""

    def merge(done: list[tuple[str, int, int]], span: tuple[str, int, int]):
        if done and span[1] < done[-1][2]:
            return [*done[:-1], (done[-1][0], done[-1][1], max(done[-1][2], span[2]))]
        return [*done, span]

    pieces, at = [], 0
    for kind, start, end in reduce(merge, sorted(spans, key=lambda s: (s[1], s[2])), []):
        pieces += [text[at:start], f"<{kind.upper()}>"]
        at = end
    return "".join(pieces) + text[at:]


def mask_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """``docs`` with personal data in text masked, and n_chars, where there is
    such a column, set to the new length of changed texts. All rows and other
    columns stay as they are; null texts stay null."""
    names = docs.columns

    def read(batch):
        texts = batch.column("text").to_pylist()
        new = [t and mask(t, model.spans(t)[1]) for t in texts]
        columns = {c: batch.column(c) for c in names} | {"text": new}
        if "n_chars" in names:
            old = batch.column("n_chars").to_pylist()
            columns["n_chars"] = [n if a == b else len(b) for n, a, b in zip(old, texts, new)]
        return columns

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return map_batches(docs, read, schema)
