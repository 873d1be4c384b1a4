"""Packing documents into training sequences, with related ones side by side.

Each document becomes a hashed vector of its tokens, projected to three
dimensions. Its place on a Hilbert curve through them is a sort key under which
neighbours are similar. Documents are range-sorted by it, laid end to end and
cut into sequences; only what is left at the end of a partition is shorter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tillroll.llm.staging import Stages, map_batches
from tillroll.llm.tokens import word_encoder
from tillroll.llm.words import mix

BUCKETS, DIMENSIONS, BITS = 256, 3, 16
_PROJECTION = np.random.default_rng(11).normal(size=(BUCKETS, DIMENSIONS))


def coordinates(ids: np.ndarray, lengths: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    """Whole-number coordinates, 16 bits each, of documents whose token ids follow each other
    in ``ids``. ``buckets`` has the entry of a document's vector that each id counts in."""
    document = np.repeat(np.arange(len(lengths)) * BUCKETS, lengths)
    counts = np.bincount(document + buckets[ids], minlength=len(lengths) * BUCKETS)
    vectors = np.sqrt(counts.reshape(-1, BUCKETS))
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    return ((np.tanh(vectors @ _PROJECTION / 2) + 1) / 2 * ((1 << BITS) - 1)).astype(np.int64)


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position along a Hilbert curve of points with ``bits``-bit coordinates:
    undo the turns of each level from the coarsest, then interleave the bits."""
    x = points.T.copy()
    for level in range(bits - 1, 0, -1):
        side = 1 << level
        for axis in range(len(x)):
            turned = (x[axis] & side) > 0
            swap = np.where(turned, 0, (x[0] ^ x[axis]) & (side - 1))
            x[0] ^= np.where(turned, side - 1, swap)
            x[axis] ^= swap
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    flips = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flips ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= flips
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in range(len(x)):
            key = (key << 1) | ((x[axis] >> level) & 1)
    return key


class Packer:
    """Cuts a stream of documents into sequences of ``length`` ids. ``finish``
    cuts the rest into ever shorter powers of two, so nothing needs padding."""

    def __init__(self, length: int, first: int):
        self.length, self.sequence, self.used = length, first, 0
        self.open: list[tuple[int, int, int, np.ndarray]] = []

    def _place(self, doc: int, start: int, total: int, ids: np.ndarray, length: int) -> Iterator[tuple]:
        at = 0
        while at < len(ids):
            take = min(length - self.used, len(ids) - at)
            piece = ids[at : at + take]
            yield doc, start + at, take, total, self.sequence, self.used, piece.tobytes()
            at, self.used = at + take, self.used + take
            if self.used == length:
                self.sequence, self.used = self.sequence + 1, 0

    def add(self, doc: int, ids: np.ndarray) -> Iterator[tuple]:
        """Pieces of the sequences that this document fills."""
        self.open.append((doc, 0, len(ids), ids))
        waiting = sum(len(p[3]) for p in self.open)
        full = waiting // self.length * self.length
        while full:
            doc, start, total, own = self.open.pop(0)
            yield from self._place(doc, start, total, own[:full], self.length)
            if len(own) > full:
                self.open.insert(0, (doc, start + full, total, own[full:]))
            full -= min(full, len(own))

    def finish(self) -> Iterator[tuple]:
        """Pieces of the last, shorter sequences."""
        left = sum(len(p[3]) for p in self.open)
        while left:
            size = 1 << (left.bit_length() - 1)
            left -= size
            while size:
                doc, start, total, own = self.open.pop(0)
                target = self.used + size
                yield from self._place(doc, start, total, own[:size], target)
                if len(own) > size:
                    self.open.insert(0, (doc, start + size, total, own[size:]))
                size -= min(size, len(own))


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, length: int = 2048
) -> DataFrame:
    """Pack all ``docs`` (doc_id, text) into sequences of at most ``length`` ids,
    a power of two; each document's ids are followed by ``end_id``.

    Returns a row for each piece of a document: doc_id, start (its ids before
    the piece), length, doc_tokens, sequence_id, offset in the sequence, and ids
    (little-endian unsigned 32-bit). Pieces of a sequence follow each other
    without a gap. Sequences are full, but for some at the end of each partition
    whose lengths are smaller powers of two. Null and empty texts have only the
    end id. Rows that repeat a doc_id, or have none, are packed like others.
    """
    stages = Stages(docs.sparkSession, "packing")
    id_count = max(word_encoder(tokenizer).tokenizer.get_vocab_size(), end_id + 1)
    stored = "<u4" if id_count > 1 << 16 else "<u2"
    buckets = (mix(np.arange(id_count, dtype=np.uint64)) >> np.uint64(56)).astype(np.uint8)
    end = np.array([end_id], "<u4").tobytes()

    def read(batch):
        texts = batch.column("text").to_pylist()
        for low in range(0, len(texts), 512):
            coded = [c + end for c in word_encoder(tokenizer).encode(texts[low : low + 512])]
            lengths = np.array([len(c) // 4 for c in coded])
            ids = np.frombuffer(b"".join(coded), "<u4").astype(stored)
            data, ends = ids.tobytes(), (np.cumsum(lengths) * ids.itemsize).tolist()
            yield {
                "doc_id": batch.column("doc_id")[low : low + 512],
                "place": hilbert_keys(coordinates(ids, lengths, buckets)),
                "ids": [data[a:b] for a, b in zip([0, *ends], ends)],
            }

    coded = stages.keep(
        map_batches(docs.select("doc_id", "text"), read, "doc_id long, place long, ids binary"),
        compression="snappy",
    )
    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]

    def rows(pieces: list[tuple]) -> Iterator[pa.RecordBatch]:
        if pieces:
            columns = dict(zip(names, map(list, zip(*pieces))))
            kinds = {n: pa.binary() if n == "ids" else pa.int64() for n in names}
            yield pa.RecordBatch.from_arrays([pa.array(columns[n], kinds[n]) for n in names], names)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(length, TaskContext.get().partitionId() << 40)
        for batch in batches:
            pieces: list[tuple] = []
            for doc, ids in zip(batch["doc_id"].to_pylist(), batch["ids"]):
                own = np.frombuffer(ids.as_buffer(), stored).astype("<u4")
                pieces += packer.add(doc, own)
                if len(pieces) >= 2000:
                    yield from rows(pieces)
                    pieces = []
            yield from rows(pieces)
        yield from rows(list(packer.finish()))

    schema = ", ".join(f"{n} {'binary' if n == 'ids' else 'long'}" for n in names)
    along = coded.repartitionByRange("place", "doc_id").sortWithinPartitions("place", "doc_id")
    return along.select("doc_id", "ids").mapInArrow(pack, schema)
