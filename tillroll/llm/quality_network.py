"""Text quality from raw bytes: a small convolutional network in numpy.

Learned filters over a few consecutive bytes run along overlapping chunks that
cover the whole text. Each filter's strongest response in a chunk is kept; the
mean and the maximum over chunks are combined into one probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.labels import training_sample
from tillroll.llm.staging import map_batches, utf8

CHUNK, STEP = 1024, 1000
WIDTH, FILTERS = 6, 16


def chunks(text: bytes) -> np.ndarray:
    """Overlapping chunks of ``text`` as rows, padded with zero bytes. They
    overlap by more than a filter's width, so no run of bytes is missed."""
    count = max(1, -(-(len(text) - CHUNK) // STEP) + 1)
    raw = np.zeros((count - 1) * STEP + CHUNK, np.uint8)
    raw[: len(text)] = np.frombuffer(text, np.uint8)
    return np.lib.stride_tricks.sliding_window_view(raw, CHUNK)[::STEP]


@dataclass
class ByteNetwork:
    """``filters``: response of each filter to a byte at each place in it."""

    filters: np.ndarray
    offset: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def start(cls, seed: int = 7) -> ByteNetwork:
        random = np.random.default_rng(seed)
        return cls(
            random.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32),
            np.zeros(FILTERS, np.float32),
            random.normal(0, 0.1, 2 * FILTERS).astype(np.float32),
            np.zeros(1, np.float32),
        )

    def responses(self, rows: np.ndarray) -> np.ndarray:
        """Response of every filter at every place of the chunks ``rows``."""
        rows = rows.astype(np.intp)
        places = rows.shape[1] - WIDTH + 1
        total = np.take(self.filters[0], rows[:, :places], axis=0, mode="clip")
        part = np.empty_like(total)
        for k in range(1, WIDTH):
            np.take(self.filters[k], rows[:, k : k + places], axis=0, out=part, mode="clip")
            total += part
        return total

    def pool(self, text: bytes) -> np.ndarray:
        """Strongest response of each filter in each chunk of ``text``."""
        rows = chunks(text)
        return np.concatenate(
            [self.responses(rows[i : i + 16]).max(axis=1) for i in range(0, len(rows), 16)]
        )

    def strongest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each filter responds most in each chunk, and how much."""
        places, values = [], []
        for i in range(0, len(rows), 16):
            found = self.responses(rows[i : i + 16])
            places.append(found.argmax(axis=1))
            values.append(np.take_along_axis(found, places[-1][:, None], axis=1)[:, 0])
        return np.concatenate(places), np.concatenate(values)

    def score(self, text: bytes) -> float:
        """Probability of label 1 for the whole of ``text``."""
        pooled = np.maximum(self.pool(text) + self.offset, 0)
        both = np.concatenate([pooled.mean(axis=0), pooled.max(axis=0)])
        return float(1 / (1 + np.exp(-np.clip(both @ self.weights + self.bias[0], -30, 30))))


def train(
    samples: list[np.ndarray], labels: np.ndarray, rounds: int = 12, seed: int = 7
) -> ByteNetwork:
    """Fit a network to ``samples`` (chunks of each text) by gradient descent
    with momentum estimates (Adam) on the log loss."""
    net = ByteNetwork.start(seed)
    random = np.random.default_rng(seed)
    parts = [net.filters, net.offset, net.weights, net.bias]
    mean = [np.zeros_like(p) for p in parts]
    square = [np.zeros_like(p) for p in parts]
    step = 0
    for _ in range(rounds):
        order = random.permutation(len(samples))
        for low in range(0, len(order), 16):
            batch = order[low : low + 16]
            grads = [np.zeros_like(p) for p in parts]
            for i in batch:
                rows = samples[i]
                at, strongest = net.strongest(rows)
                raw = strongest + net.offset
                pooled = np.maximum(raw, 0)
                both = np.concatenate([pooled.mean(axis=0), pooled.max(axis=0)])
                error = 1 / (1 + np.exp(-np.clip(both @ net.weights + net.bias[0], -30, 30)))
                error = (error - labels[i]) / len(batch)
                grads[2] += error * both
                grads[3] += error
                back = np.repeat(error * net.weights[None, :FILTERS] / len(rows), len(rows), axis=0)
                back[pooled.argmax(axis=0), np.arange(FILTERS)] += error * net.weights[FILTERS:]
                back *= raw > 0
                grads[1] += back.sum(axis=0)
                chunk, one = np.indices(at.shape)
                for k in range(WIDTH):
                    np.add.at(grads[0][k], (rows[chunk, at + k], one), back)
            step += 1
            for p, g, m, s in zip(parts, grads, mean, square):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                p -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-6)
    return net


def fit_quality(
    docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = 1000
) -> ByteNetwork:
    """Train on the whole texts of at most ``rows`` documents of each label value. If the
    labels don't have both values, every text gets their share of label 1, one half
    without any."""
    sample, share = training_sample(docs, labels, label, rows)

    def cut(batch):
        found = [chunks(text).tobytes() for text in utf8(batch.column("text"))]
        return {"doc_id": batch.column("doc_id"), "chunks": found, "label": batch.column("label")}

    found = map_batches(sample, cut, "doc_id long, chunks binary, label int").collect()
    found.sort(key=lambda r: (r["doc_id"], r["label"]))
    marks = np.array([r["label"] for r in found], np.float32)
    prior = np.log(share / (1 - share))
    if len(set(marks.tolist())) < 2:
        net = ByteNetwork.start(7)
        net.weights[:], net.bias[:] = 0, prior
        return net
    net = train([np.frombuffer(r["chunks"], np.uint8).reshape(-1, CHUNK) for r in found], marks)
    net.bias += prior - np.log(marks.mean() / (1 - marks.mean()))
    return net


def score_quality(docs: DataFrame, net: ByteNetwork, name: str = "score") -> DataFrame:
    """Add column ``name``, replacing one of that name: the probability that a
    text is of good quality, read from every byte of it. Null and empty texts
    are scored as a text of no content. All other columns and rows stay."""
    rest = [c for c in docs.columns if c != name]
    kept = docs.select(*rest)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)

    def score(batch):
        texts = utf8(batch.column("text"))
        return {c: batch.column(c) for c in rest} | {name: [net.score(t) for t in texts]}

    return map_batches(kept, score, f"{schema}, `{name}` double")


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The documents whose quality score is at least ``threshold``, unchanged."""
    scored = score_quality(docs, fit_quality(docs, labels), "_score")
    return scored.where(F.col("_score") >= threshold).select(*docs.columns)
