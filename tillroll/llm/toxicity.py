"""Toxicity scores from a classifier that group mentions do not sway.

A linear model over words and word beginnings learns from labelled texts. Each
training text has a counterfactual: its identity terms are swapped for others,
or a neutral mention is added where it has none. The squared change of score
between the two is a penalty, so naming a group says nothing about toxicity.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame

from tillroll.llm.labels import training_sample
from tillroll.llm.staging import map_batches, utf8
from tillroll.llm.words import hash_words

#: Names of groups of people in English, German, French and Spanish; terms in
#: one line can stand for each other.
IDENTITY_TERMS = """
women men girls boys gay straight trans disabled deaf blind old young
muslims christians jews hindus buddhists atheists immigrants refugees
asians africans europeans americans mexicans arabs black white latino
frauen männer muslime christen juden ausländer flüchtlinge schwarze weiße
femmes hommes musulmans chrétiens juifs immigrés réfugiés noirs blancs
mujeres hombres musulmanes cristianos judíos inmigrantes refugiados negros blancos
"""
_LINES = [line.split() for line in IDENTITY_TERMS.strip().splitlines()]
_GROUP = {term: line for line in _LINES for term in line}
_TERM = re.compile(rf"(?<!\w)({'|'.join(_GROUP)})(?!\w)", re.IGNORECASE)

#: Lengths in bytes of the word beginnings that are features beside whole words.
BEGINNINGS = (4, 5, 6, 7)
_SIEVE_BITS = 20


def swap_identities(text: str) -> str:
    """``text`` with each identity term replaced by another of its line, or with
    a mention added if it has none. The choice depends on the text alone."""
    seed = crc32(text.encode())

    def other(match: re.Match) -> str:
        line = _GROUP[match[0].lower()]
        at = line.index(match[0].lower())
        return line[(at + 1 + (seed + match.start()) % (len(line) - 1)) % len(line)]

    swapped, count = _TERM.subn(other, text)
    return swapped if count else f"{text} {sorted(_GROUP)[seed % len(_GROUP)]}"


def features(texts: list[bytes]) -> list[np.ndarray]:
    """Hashes of the words and word beginnings of each text, with repeats.
    Case of A-Z and punctuation at word ends are ignored."""
    plain = [re.sub(rb"[!-/:-@\[-`{-~]+", b" ", t).lower() for t in texts]
    hashes, _, bounds = hash_words(plain, BEGINNINGS)
    salt = np.arange(hashes.shape[1], dtype=np.uint64)
    hashes = hashes + salt
    return [hashes[bounds[i] : bounds[i + 1]].ravel() for i in range(len(texts))]


@dataclass
class ToxicityModel:
    """Weights of the selected features, sorted by hash."""

    names: np.ndarray
    weights: np.ndarray
    bias: float

    def __post_init__(self) -> None:
        self.sieve = np.zeros(1 << _SIEVE_BITS, bool)
        self.sieve[self.names >> np.uint64(64 - _SIEVE_BITS)] = True

    def present(self, found: np.ndarray) -> np.ndarray:
        """Indexes of the selected features among ``found``, each once."""
        found = found[self.sieve[found >> np.uint64(64 - _SIEVE_BITS)]]
        at = np.minimum(np.searchsorted(self.names, found), len(self.names) - 1)
        return np.unique(at[self.names[at] == found])

    def score(self, found: np.ndarray) -> float:
        total = self.bias + (self.weights[self.present(found)].sum() if len(self.names) else 0)
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def _dense(model: ToxicityModel, samples: list[np.ndarray]) -> np.ndarray:
    out = np.zeros((len(samples), len(model.names)), np.float32)
    for row, found in zip(out, samples):
        row[model.present(found)] = 1
    return out


def train(
    samples: list[np.ndarray],
    swapped: list[np.ndarray],
    labels: np.ndarray,
    selected: int = 2000,
    evenness: float = 2.0,
    shrink: float = 2e-3,
    rounds: int = 400,
) -> ToxicityModel:
    """Fit to feature hashes of texts and of their counterfactuals. The
    ``selected`` features that tell the labels apart best are used, with those
    of identity terms. ``evenness`` weighs the penalty on score changes."""
    terms = np.unique(np.concatenate(features([t.encode() for t in _GROUP])))
    if len(set(labels.tolist())) < 2:
        return ToxicityModel(terms, np.zeros(len(terms)), 0.0)
    count = {}
    for value in (0, 1):
        own = [np.unique(s) for s, y in zip(samples, labels) if y == value]
        count[value] = np.unique(np.concatenate(own), return_counts=True)
    names = np.union1d(count[0][0], count[1][0])
    rate = np.zeros((2, len(names)))
    for value, (found, n) in count.items():
        rate[value, np.searchsorted(names, found)] = n
    common = rate.sum(axis=0) >= 3
    names, rate = names[common], rate[:, common] / [[sum(labels == 0)], [sum(labels == 1)]]
    spread = np.sqrt(rate.sum(axis=0) + 4 / len(labels))
    weight = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    best = np.argsort(-np.abs(rate[1] - rate[0]) / spread, kind="stable")[:selected]
    model = ToxicityModel(np.union1d(names[best], terms), np.empty(0), 0.0)

    x, change = _dense(model, samples), _dense(model, swapped)
    change -= x
    w, bias = np.zeros(x.shape[1], np.float32), 0.0
    mean, square = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
    for step in range(1, rounds + 1):
        error = 1 / (1 + np.exp(-np.clip(x @ w + bias, -30, 30))) - labels
        error *= weight
        slope = (error @ x + 2 * evenness * ((change @ w) @ change)) / len(x) + shrink * w
        slope = np.append(slope, error.mean())
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope**2 - square)
        move = 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
        w -= move[:-1].astype(np.float32)
        bias -= move[-1]
    model.weights, model.bias = w.astype(float), float(bias)
    return model


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = 1500
) -> ToxicityModel:
    """Train on at most ``rows`` whole texts of each label value. Both values
    count alike, so that 0.5 separates them where toxic texts are rare."""
    sample, _ = training_sample(docs, labels, label, rows)

    def read(batch):
        texts = utf8(batch.column("text"))
        swapped = [swap_identities(t.decode()).encode() for t in texts]
        return {
            "doc_id": batch.column("doc_id"),
            "own": [np.unique(f).tobytes() for f in features(texts)],
            "swapped": [np.unique(f).tobytes() for f in features(swapped)],
            "label": batch.column("label"),
        }

    found = map_batches(sample, read, "doc_id long, own binary, swapped binary, label int").collect()
    found.sort(key=lambda r: (r["doc_id"], r["label"]))
    marks = np.array([r["label"] for r in found], np.float32)
    own, swapped = ([np.frombuffer(r[k], np.uint64) for r in found] for k in ("own", "swapped"))
    return train(own, swapped, marks)


def score_toxicity(docs: DataFrame, model: ToxicityModel, name: str = "score") -> DataFrame:
    """Add column ``name``, replacing one of that name: the probability that a
    text is toxic, read from all its words. Null and empty texts have the score
    of a text without known words. All other columns and rows stay."""
    rest = [c for c in docs.columns if c != name]
    kept = docs.select(*rest)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)

    def score(batch):
        found = features(utf8(batch.column("text")))
        return {c: batch.column(c) for c in rest} | {name: [model.score(f) for f in found]}

    return map_batches(kept, score, f"{schema}, `{name}` double")
