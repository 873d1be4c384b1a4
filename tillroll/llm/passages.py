"""Removing passages that occur earlier in the corpus.

Every run of ``window`` words whose sequence also starts earlier is removed.
Only anchors are compared across the whole corpus at first: shorter runs that
start at cover positions, chosen modulo a period so that any two equal windows
have an anchor at the same place in both. Windows around repeated anchors are
then extended to full length and compared with each other.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.staging import map_batches, utf8
from tillroll.llm.words import hash_words, mix, windows

#: Difference covers: the differences of the positions give every residue of the period.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 31: (0, 1, 3, 8, 12, 18)}
LEAST_ANCHOR = 8
_NO_ID = -(1 << 63)


def cover_period(window: int) -> int:
    """Longest period that leaves anchors of at least eight words (or of the
    whole window, if it is shorter)."""
    return max(p for p in COVERS if p == 1 or window - p + 1 >= LEAST_ANCHOR)


def _repeats(
    keys: np.ndarray, docs: np.ndarray, texts: np.ndarray, places: np.ndarray, first_too: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of the first occurrence (smallest document, then text, then place)
    of each key, and of the occurrences of repeated keys, with the first or
    without."""
    order = np.lexsort((places, texts, docs, keys))
    k, d, t, p = keys[order], docs[order], texts[order], places[order]
    new = np.ones(len(k), bool)
    new[1:] = k[1:] != k[:-1]
    starts = np.flatnonzero(new)
    sizes = np.diff(np.append(starts, len(k)))
    if first_too:
        marked = np.repeat(sizes > 1, sizes)
    else:
        first = np.repeat(starts, sizes)
        marked = (d != d[first]) | (t != t[first]) | (p != p[first])
    return order[starts], order[marked]


def _packed(values: np.ndarray) -> bytes:
    """The bytes of ``values``, those of the same significance together: high bytes are
    mostly equal, so they take next to nothing when compressed."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _unpacked(column: pd.Series, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    parts = [np.frombuffer(p, np.uint8).reshape(size, -1).T.ravel().view(kind) for p in column]
    return np.concatenate([np.empty(0, kind), *parts])


def _marked_places(
    docs: DataFrame, read: Callable, first_too: bool, partitions: int
) -> DataFrame:
    """Places of repeated keys for each document: doc_id, text_key, places (32-bit
    integers).

    ``read`` gives the keys, document ids, text keys and places of an Arrow batch.
    Only id and text key together tell documents apart: ids can be missing or
    repeat. Repeats within a batch are settled there; one occurrence of each key
    travels on, so a key that is everywhere costs one entry for each batch.
    """
    buckets, slots = 2 * partitions, partitions
    names = (
        "keys", "places", "docs", "texts", "counts", "marked_docs", "marked_texts", "marked_places",
    )
    kinds = (np.uint64, np.int32, np.int64, np.int64, np.int32, np.int64, np.int64, np.int32)

    def deal(batch):
        keys, *where_found = read(batch)
        sent, marked = _repeats(keys, *where_found, first_too)
        sent = np.sort(sent)
        bucket = (keys[sent] % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        sent, bucket = sent[order], bucket[order]
        where, start = np.unique(bucket, return_index=True)
        rows = np.split(sent, start[1:]) if len(where) else []
        spread = np.array_split(np.sort(marked), len(rows)) if rows else []
        found, texts, places = where_found
        # Entries of a document follow each other, so it is stored once for all of them.
        new = np.ones(len(sent), bool)
        for values in (found[sent], texts[sent], bucket):
            new[1:] &= values[1:] == values[:-1]
        new[1:] = ~new[1:]
        runs = np.flatnonzero(new)
        counts = np.diff(runs, append=len(sent)).astype(np.int32)
        cuts = np.searchsorted(runs, start[1:])
        firsts = np.split(sent[runs], cuts) if len(where) else []
        numbers = np.split(np.arange(len(runs)), cuts) if len(where) else []
        columns = [(keys, rows), (places, rows), (found, firsts), (texts, firsts), (counts, numbers)]
        columns += [(values, spread) for values in where_found]
        return {"bucket": where} | {
            n: [_packed(values[r]) for r in parts] for n, (values, parts) in zip(names, columns)
        }

    def gather(group: pd.DataFrame) -> pd.DataFrame:
        keys, places, found, texts, counts, *others = (
            _unpacked(group[n], kind) for n, kind in zip(names, kinds)
        )
        entries = (np.repeat(found, counts), np.repeat(texts, counts), places)
        _, marked = _repeats(keys, *entries, first_too)
        found, texts, at = (np.append(a[marked], b) for a, b in zip(entries, others))
        slot = (mix((found ^ texts).astype(np.uint64)) % np.uint64(slots)).astype(np.int64)
        order = np.argsort(slot, kind="stable")
        where, start = np.unique(slot[order], return_index=True)
        parts = np.split(order, start[1:]) if len(where) else []
        return pd.DataFrame(
            {
                "slot": where,
                "docs": [found[p].tobytes() for p in parts],
                "texts": [texts[p].tobytes() for p in parts],
                "places": [at[p].tobytes() for p in parts],
            }
        )

    def by_document(group: pd.DataFrame) -> pd.DataFrame:
        found, texts = (np.frombuffer(b"".join(group[n]), np.int64) for n in ("docs", "texts"))
        at = np.frombuffer(b"".join(group["places"]), np.int32)
        order = np.lexsort((texts, found))
        found, texts = found[order], texts[order]
        new = np.ones(len(found), bool)
        new[1:] = (found[1:] != found[:-1]) | (texts[1:] != texts[:-1])
        start = np.flatnonzero(new)
        parts = np.split(at[order], start[1:]) if len(start) else []
        return pd.DataFrame(
            {
                "doc_id": found[start],
                "text_key": texts[start],
                "places": [p.tobytes() for p in parts],
            }
        )

    dealt = map_batches(docs, deal, "bucket long, " + ", ".join(f"{n} binary" for n in names))
    marks = dealt.groupBy("bucket").applyInPandas(
        gather, "slot long, docs binary, texts binary, places binary"
    )
    return marks.groupBy("slot").applyInPandas(
        by_document, "doc_id long, text_key long, places binary"
    )


def _places(packed: bytes | None) -> np.ndarray:
    return np.frombuffer(packed or b"", np.int32)


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word covered by a window of ``window`` words whose sequence
    also starts earlier: in a document with a smaller doc_id, or earlier in the
    same one. Windows are judged on the input, not on what is left.

    Returns one row per input row: doc_id, n_words, n_removed and text, the
    words left joined by single spaces. Null and empty texts have no words.
    Rows without a doc_id come first. Different texts under one doc_id, or
    without one, are documents of their own, in a fixed order; rows equal in both
    are copies of one document, of which neither is earlier. Other columns are
    ignored.
    """
    spark = docs.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    period = cover_period(window)
    anchor = window - period + 1
    texts = docs.select(
        F.coalesce("doc_id", F.lit(_NO_ID)).alias("doc_id"),
        F.xxhash64("text").alias("text_key"),
        "text",
    )

    def collect(batch, find):
        hashes, _, bounds = hash_words(utf8(batch.column("text")))
        found = [find(i, hashes[bounds[i] : bounds[i + 1], 0]) for i in range(batch.num_rows)]
        sizes = [len(keys) for keys, _ in found]
        return (
            np.concatenate([np.empty(0, np.uint64), *[keys for keys, _ in found]]),
            *[np.repeat(batch.column(c).to_numpy(), sizes) for c in ("doc_id", "text_key")],
            np.concatenate([np.empty(0, np.int32), *[at for _, at in found]]).astype(np.int32),
        )

    def anchors(batch):
        def find(_, words):
            keys = windows(words, anchor) if len(words) >= window else words[:0]
            at = np.arange(len(keys))
            chosen = np.isin(at % period, COVERS[period])
            return keys[chosen], at[chosen]

        return collect(batch, find)

    def extended(batch):
        repeated = batch.column("places").to_pylist()

        def find(i, words):
            count = max(0, len(words) - window + 1)
            if not repeated[i] or not count:
                return words[:0], np.empty(0, np.int32)
            hit = np.zeros(len(words) + 1, np.int64)
            hit[_places(repeated[i]) + 1] = 1
            before = np.cumsum(hit)
            ends = np.minimum(np.arange(count) + period, len(words))
            near = np.flatnonzero(before[ends] > before[:count])
            low = int(near[0]) if len(near) else 0
            high = int(near[-1]) + 1 if len(near) else 0
            keys = windows(words[low : high + window - 1], window) if high else words[:0]
            return keys[near - low], near

        return collect(batch, find)

    def with_places(marks: DataFrame) -> DataFrame:
        return texts.join(marks.hint("shuffle_hash"), ["doc_id", "text_key"], "left")

    def remove(batch):
        kept_texts, totals, removed = [], [], []
        for text, packed in zip(utf8(batch.column("text")), batch.column("places").to_pylist()):
            words = text.split()
            change = np.zeros(len(words) + 1, np.int64)
            at = _places(packed)
            np.add.at(change, at, 1)
            np.add.at(change, at + window, -1)
            gone = np.cumsum(change[:-1]) > 0
            totals.append(len(words))
            removed.append(int(gone.sum()))
            if removed[-1]:
                words = [words[i] for i in np.flatnonzero(~gone)]
            kept_texts.append(b" ".join(words))
        ids = [None if i == _NO_ID else i for i in batch.column("doc_id").to_pylist()]
        return {"doc_id": ids, "n_words": totals, "n_removed": removed, "text": kept_texts}

    near = with_places(_marked_places(texts, anchors, True, partitions))
    found = with_places(_marked_places(near, extended, False, partitions))
    return map_batches(found, remove, "doc_id long, n_words long, n_removed long, text string")
