"""Compact token files for training: patched frame-of-reference blocks.

A file holds the ids of consecutive documents in blocks of 1024. A block stores
its smallest id, the differences to it at the width that fits a chosen share of
them, and a list of exceptions with the high bits of the others. The end of the
file indexes where blocks start and which documents it holds, so any range of
ids can be read by itself.

Layout: magic; blocks; block starts (uint64); document ids (int64); document
lengths (uint64); a fixed-size tail with the three counts; magic. Each block is
a header (smallest id uint32, ids uint16, exceptions uint16, width uint8), the
packed bits as uint64 words, exception places (uint16) and high bits (uint32).
All numbers are little-endian.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.staging import Stages
from tillroll.llm.tokens import word_encoder

MAGIC = b"TOKPFOR1"
BLOCK = 1024
_HEAD = struct.Struct("<IHHB")
_TAIL = struct.Struct("<QQQ8s")
_AT_ONCE = 1 << 20


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of values below 2**width as rows of 64-bit words."""
    groups = values.reshape(len(values), -1, 64)
    words = np.zeros((*groups.shape[:2], width), np.uint64)
    for j in range(64 if width else 0):
        word, shift = divmod(j * width, 64)
        words[..., word] |= groups[..., j] << np.uint64(shift)
        if shift + width > 64:
            words[..., word + 1] |= groups[..., j] >> np.uint64(64 - shift)
    return words.reshape(len(values), -1)


def _unpack(words: np.ndarray, width: int) -> np.ndarray:
    """The inverse of ``_pack``."""
    groups = words.reshape(len(words), BLOCK // 64, width)
    values = np.zeros((*groups.shape[:2], 64), np.uint64)
    for j in range(64 if width else 0):
        word, shift = divmod(j * width, 64)
        values[..., j] = groups[..., word] >> np.uint64(shift)
        if shift + width > 64:
            values[..., j] |= groups[..., word + 1] << np.uint64(64 - shift)
    return (values & np.uint64((1 << width) - 1)).reshape(len(words), -1)


def encode_blocks(ids: np.ndarray, share: float = 0.95) -> list[bytes]:
    """Blocks of ``ids``; their width fits at least ``share`` of the differences."""
    count = -(-len(ids) // BLOCK)
    rows = np.full(count * BLOCK, ids[-1] if len(ids) else 0, np.uint64)
    rows[: len(ids)] = ids
    rows = rows.reshape(count, BLOCK)
    least = rows.min(axis=1)
    rows = rows - least[:, None]
    place = min(BLOCK - 1, int(share * BLOCK))
    fits = np.partition(rows, place, axis=1)[:, place]
    widths = np.ceil(np.log2(fits.astype(np.float64) + 1)).astype(np.uint64)
    high = rows >> widths[:, None]
    row, at = np.nonzero(high)
    cut = np.searchsorted(row, np.arange(count + 1))
    places, tops = at.astype("<u2"), high[row, at].astype("<u4")
    packed: list[bytes] = [b""] * count
    for width in np.unique(widths).tolist():
        own = np.flatnonzero(widths == width)
        low = rows[own] & np.uint64((1 << int(width)) - 1)
        for i, words in zip(own, _pack(low, int(width))):
            packed[i] = words.tobytes()
    blocks = []
    for i in range(count):
        a, b = cut[i], cut[i + 1]
        size = min(BLOCK, len(ids) - i * BLOCK)
        head = _HEAD.pack(int(least[i]), size, b - a, int(widths[i]))
        blocks.append(head + packed[i] + places[a:b].tobytes() + tops[a:b].tobytes())
    return blocks


def decode_blocks(data: bytes, starts: np.ndarray) -> np.ndarray:
    """Ids of the blocks that begin at ``starts`` in ``data``."""
    heads = [_HEAD.unpack_from(data, s) for s in starts.tolist()]
    widths = np.array([h[3] for h in heads])
    rows = np.empty((len(heads), BLOCK), np.uint64)
    words = BLOCK // 64
    for width in np.unique(widths).tolist():
        own = np.flatnonzero(widths == width)
        size = 8 * words * width
        raw = b"".join(data[starts[i] + _HEAD.size : starts[i] + _HEAD.size + size] for i in own)
        rows[own] = _unpack(np.frombuffer(raw, "<u8").reshape(len(own), words * width), width)
    for i, (least, _, patched, width) in enumerate(heads):
        if patched:
            at = int(starts[i]) + _HEAD.size + 8 * words * width
            place = np.frombuffer(data, "<u2", patched, at)
            top = np.frombuffer(data, "<u4", patched, at + 2 * patched).astype(np.uint64)
            rows[i, place] |= top << np.uint64(width)
        rows[i] += np.uint64(least)
    keep = np.arange(BLOCK)[None, :] < np.array([h[1] for h in heads])[:, None]
    return rows[keep].astype("<u4")


class TokenFileWriter:
    """Writes documents one after another with bounded memory."""

    def __init__(self, path: str):
        system, name = FileSystem.from_uri(path)
        system.create_dir(name.rpartition("/")[0])
        self.out = system.open_output_stream(name)
        self.out.write(MAGIC)
        self.path, self.at = path, len(MAGIC)
        self.starts: list[int] = []
        self.docs: list[int] = []
        self.lengths: list[int] = []
        self.pending: list[bytes] = []
        self.waiting = 0

    def add(self, doc_id: int, ids: bytes) -> None:
        """Append a document's ids, as little-endian unsigned 32-bit integers."""
        self.docs.append(doc_id)
        self.lengths.append(len(ids) // 4)
        self.pending.append(ids)
        self.waiting += len(ids) // 4
        if self.waiting >= _AT_ONCE:
            self._flush(self.waiting // BLOCK * BLOCK)

    def _flush(self, count: int) -> None:
        ids = np.frombuffer(b"".join(self.pending), "<u4")
        self.pending, self.waiting = [ids[count:].tobytes()], len(ids) - count
        blocks = encode_blocks(ids[:count])
        for block in blocks:
            self.starts.append(self.at)
            self.at += len(block)
        self.out.write(b"".join(blocks))

    def close(self) -> tuple[str, int, int]:
        """Finish the file; returns its path, documents and ids."""
        self._flush(self.waiting)
        for kind, values in (("<u8", self.starts), ("<i8", self.docs), ("<u8", self.lengths)):
            self.out.write(np.array(values, kind).tobytes())
        total = sum(self.lengths)
        self.out.write(_TAIL.pack(len(self.starts), len(self.docs), total, MAGIC))
        self.out.close()
        return self.path, len(self.docs), total


class TokenFile:
    """Random access to the ids of a token file."""

    def __init__(self, path: str):
        system, name = FileSystem.from_uri(path)
        self.file = system.open_input_file(name)
        size = self.file.size()
        blocks, docs, self.total, magic = _TAIL.unpack(
            self.file.read_at(_TAIL.size, size - _TAIL.size)
        )
        if magic != MAGIC:
            raise ValueError(f"{path} is not a token file")
        self.end = size - _TAIL.size - 8 * (blocks + 2 * docs)
        index = self.file.read_at(8 * (blocks + 2 * docs), self.end)
        self.starts = np.append(np.frombuffer(index, "<u8", blocks), self.end).astype(np.int64)
        self.docs = np.frombuffer(index, "<i8", docs, 8 * blocks)
        self.lengths = np.frombuffer(index, "<u8", docs, 8 * (blocks + docs)).astype(np.int64)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the file; reads only their blocks."""
        if stop <= start:
            return np.empty(0, "<u4")
        first, last = start // BLOCK, -(-stop // BLOCK)
        at = self.starts[first]
        data = self.file.read_at(int(self.starts[last] - at), int(at))
        found = decode_blocks(data, self.starts[first:last] - at)
        return found[start - first * BLOCK : stop - first * BLOCK]

    def documents(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]]:
        """Groups of whole documents: doc ids, starts, lengths and ids as bytes."""
        ends = np.cumsum(self.lengths)
        low = 0
        while low < len(self.docs):
            begin = int(ends[low] - self.lengths[low])
            high = max(low + 1, int(np.searchsorted(ends, begin + _AT_ONCE, "right")))
            ids = self.ids(begin, int(ends[high - 1])).tobytes()
            starts, lengths = ends[low:high] - self.lengths[low:high], self.lengths[low:high]
            cut = (4 * (starts - begin)).tolist()
            each = [ids[a : a + 4 * n] for a, n in zip(cut, lengths.tolist())]
            yield self.docs[low:high], starts, lengths, each
            low = high


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int, file_ids: int = 1 << 26
) -> DataFrame:
    """Write the ids of all ``docs`` (doc_id, text) in ascending order of doc_id,
    each document followed by ``end_id``, to token files under ``folder``.

    Returns the manifest, also stored there: path, docs, ids, and start, the ids
    in all files before it. A file holds about ``file_ids`` ids at most, beyond
    its last document. Null and empty texts have only the end id. Rows with the
    same doc_id are documents of their own; a null doc_id is written as -1 and
    comes first. Files of failed task attempts are not in the manifest.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number, writer, end = TaskContext.get().partitionId(), 0, None, np.array([end_id], "<u4")
        done = []
        for batch in batches:
            keys = batch.column("doc_id").to_pylist()
            texts = batch.column("text").to_pylist()
            for low in range(0, len(texts), 256):
                coded = word_encoder(tokenizer).encode(texts[low : low + 256])
                for key, ids in zip(keys[low : low + 256], coded):
                    if writer is None:
                        writer = TokenFileWriter(f"{folder}/{task:06d}-{number:04d}-{uuid.uuid4().hex}.tok")
                    writer.add(-1 if key is None else key, ids + end.tobytes())
                    if writer.at > 2 * file_ids:
                        done.append((task, number, *writer.close()))
                        writer, number = None, number + 1
        if writer:
            done.append((task, number, *writer.close()))
        if done:
            names = ["task", "number", "path", "docs", "ids"]
            yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*done)))))

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    stages = Stages(docs.sparkSession, "manifest")
    files = stages.keep(
        ordered.mapInArrow(write, "task long, number long, path string, docs long, ids long")
    )
    before = Window.orderBy("task", "number").rowsBetween(Window.unboundedPreceding, -1)
    total = F.coalesce(F.sum("ids").over(before), F.lit(0))
    manifest = files.select("path", "docs", "ids", total.alias("start"))
    manifest.write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.parquet(f"{folder}/manifest")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """All documents of the files in ``manifest``: doc_id, start (ids of all
    documents before it), n_tokens and ids (little-endian unsigned 32-bit)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, base in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                for docs, starts, lengths, ids in TokenFile(path).documents():
                    yield pa.RecordBatch.from_pydict(
                        {"doc_id": docs, "start": starts + base, "n_tokens": lengths, "ids": ids}
                    )

    spread = manifest.select("path", "start").repartition(max(1, manifest.count()))
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
