"""Benchmark texts in training documents, found with spaced seeds.

A seed hashes the words of a short window at the places a fixed mask selects, so
substituted words at the other places do not hide a match. Hashes of benchmark
and documents are joined; around each hit the texts are aligned, and the overlap
counts if enough of its words agree.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.staging import Stages, map_batches, utf8
from tillroll.llm.words import hash_words, mix

#: Masks over ten words; 1 selects a place. Any two substitutions at least four
#: words apart leave a window that some mask reads unchanged.
MASKS = ("1101100111", "1110011011", "1011110101")
#: Words kept around hits, to verify overlaps that go beyond them.
AROUND = 48
#: Seeds are looked up in a table of so many bits before they are joined.
SIEVE_BITS = 22
#: A benchmark text of fewer words is found only where it is a whole document.
LEAST_PHRASE = 5
#: An overlap counts if so much of a benchmark text is in place, however short that is.
WHOLE_SHARE = 0.8
_MARKS = re.compile(rb"[!-/:-@\[-`{-~]+")


def plain_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes without regard to case and punctuation, and text bounds."""
    hashes, _, bounds = hash_words([_MARKS.sub(b" ", t).lower() for t in texts])
    return hashes[:, 0], bounds


def masks_for(length: int) -> tuple[str, ...]:
    """Masks that find an item of so many words: one of its own length if it is short."""
    return MASKS if length >= len(MASKS[0]) else ("1" * length,) if length else ()


def seeds(words: np.ndarray, masks: Sequence[str] = MASKS) -> np.ndarray:
    """Hashes of the window from each word on under every mask, a row for each mask. Those
    of windows that reach beyond the last word mean nothing."""
    padded = np.append(words, np.zeros(len(MASKS[0]), np.uint64))
    out = np.zeros((len(masks), len(words)), np.uint64)
    for row, mask in zip(out, masks):
        for place, chosen in enumerate(mask):
            if chosen == "1":
                row *= np.uint64(0x9E3779B97F4A7C15)
                row += padded[place : place + len(words)]
    kinds = np.array([int(mask, 2) for mask in masks], np.uint64)
    return mix(out + kinds[:, None])


def best_overlap(words: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int]:
    """The overlap of ``item`` with ``words`` from ``shift`` on in which equal
    words most outweigh others, each of which costs two: start in words, length
    and equal words."""
    low, high = max(0, shift), min(len(words), shift + len(item))
    equal = words[low:high] == item[low - shift : high - shift]
    total = np.concatenate([[0], np.cumsum(np.where(equal, 1, -2))])
    gain = total - np.minimum.accumulate(total)
    end = int(gain.argmax())
    start = int(total[: end + 1].argmin())
    return low + start, end - start, int(equal[start:end].sum())


def _overlaps(docs: DataFrame, benchmark: DataFrame, least_equal: int) -> DataFrame:
    """Every verified overlap, with the hash of its document's text as text_key:
    ids can be missing or repeat."""
    stages = Stages(docs.sparkSession, "overlaps")

    def read_items(batch):
        words, bounds = plain_words(utf8(batch.column("text")))
        each = [words[bounds[i] : bounds[i + 1]] for i in range(batch.num_rows)]
        found = []
        for own in each:
            masks = masks_for(len(own))
            count = len(own) - len(masks[0]) + 1 if masks else 0
            found.append(seeds(own, masks)[:, :count].astype(np.int64))
        return {
            "item_id": batch.column("item_id"),
            "words": [w.tobytes() for w in each],
            "hashes": [f.ravel() for f in found],
            "places": [np.tile(np.arange(f.shape[1]), f.shape[0]) for f in found],
        }

    items = stages.keep(
        map_batches(
            benchmark.select("item_id", "text"),
            read_items,
            "item_id long, words binary, hashes array<long>, places array<long>",
        )
    )
    known = stages.keep(
        items.select("item_id", F.explode(F.arrays_zip("hashes", "places")).alias("seed")).select(
            "item_id", F.col("seed.hashes").alias("hash"), F.col("seed.places").alias("item_place")
        )
    )
    # Masks of short items: only lengths that the benchmark has.
    lengths = {r[0] // 8 for r in items.select(F.octet_length("words")).distinct().collect()}
    masks = list(MASKS) + [m for n in sorted(lengths) if n < len(MASKS[0]) for m in masks_for(n)]
    spans = np.array([len(mask) for mask in masks])
    slots = known.select(F.shiftrightunsigned("hash", 64 - SIEVE_BITS).alias("slot")).distinct()
    sieve = np.zeros(1 << SIEVE_BITS, bool)
    sieve[slots.toPandas()["slot"].to_numpy(np.int64)] = True
    bits = np.packbits(sieve)

    def read_docs(batch):
        sieve = np.unpackbits(bits).view(bool)
        words, bounds = plain_words(utf8(batch.column("text")))
        every = seeds(words, masks)
        rows, places = np.nonzero(sieve[every >> np.uint64(64 - SIEVE_BITS)])
        doc = np.searchsorted(bounds, places, "right") - 1
        inside = places + spans[rows] <= bounds[doc + 1]
        inside &= (spans[rows] >= LEAST_PHRASE) | (np.diff(bounds)[doc] == spans[rows])
        rows, places, doc = rows[inside], places[inside], doc[inside]
        order = np.lexsort((rows, places))
        rows, places, doc = rows[order], places[order], doc[order]
        apart = np.flatnonzero((np.diff(doc) > 0) | (np.diff(places) > AROUND)) + 1
        runs = [r for r in np.split(np.arange(len(places)), apart) if len(r)]
        found = {k: [] for k in ("doc_id", "text_key", "start", "words", "hashes", "places")}
        ids, text_keys = (batch.column(c).to_pylist() for c in ("doc_id", "text_key"))
        for run in runs:
            own = doc[run[0]]
            low = max(bounds[own], places[run[0]] - AROUND)
            high = min(bounds[own + 1], places[run[-1]] + len(MASKS[0]) + AROUND)
            found["doc_id"].append(ids[own])
            found["text_key"].append(text_keys[own])
            found["start"].append(int(low - bounds[own]))
            found["words"].append(words[low:high].tobytes())
            found["hashes"].append(every[rows[run], places[run]].astype(np.int64))
            found["places"].append(places[run] - low)
        return found

    runs = stages.keep(
        map_batches(
            docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")),
            read_docs,
            "doc_id long, text_key long, start long, words binary, hashes array<long>, "
            "places array<long>",
        ).withColumn("run", F.xxhash64("doc_id", "text_key", "start", "words"))
    )
    hits = (
        runs.select("run", F.explode(F.arrays_zip("hashes", "places")).alias("seed"))
        .select("run", F.col("seed.hashes").alias("hash"), F.col("seed.places").alias("place"))
        .join(known, "hash")
        .select("run", "item_id", (F.col("place") - F.col("item_place")).alias("shift"))
        .distinct()
    )
    aligned = hits.join(runs.select("run", "doc_id", "text_key", "start", "words"), "run").join(
        items.select("item_id", F.col("words").alias("item")), "item_id"
    )

    def verify(batch):
        found = {k: [] for k in ("doc_id", "text_key", "item_id", "word", "n_words", "n_equal")}
        for row in batch.to_pylist():
            words, item = (np.frombuffer(row[k], np.uint64) for k in ("words", "item"))
            start, length, equal = best_overlap(words, item, row["shift"])
            low, high = max(0, row["shift"]), min(len(words), row["shift"] + len(item))
            in_place = int((words[low:high] == item[low - row["shift"] : high - row["shift"]]).sum())
            if equal < least_equal and in_place >= WHOLE_SHARE * len(item):
                start, length, equal = low, high - low, in_place
            if equal >= least_equal or in_place >= WHOLE_SHARE * len(item):
                ids = (row["doc_id"], row["text_key"], row["item_id"])
                values = (*ids, row["start"] + start, length, equal)
                for name, value in zip(found, values):
                    found[name].append(value)
        return found

    return map_batches(
        aligned,
        verify,
        "doc_id long, text_key long, item_id long, word long, n_words long, n_equal long",
    )


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, least_equal: int = 12) -> DataFrame:
    """Overlaps of ``docs`` (doc_id, text) with ``benchmark`` (item_id, text) of
    at least ``least_equal`` equal words, or four fifths of a benchmark text in place.

    Returns the best overlap for each document and item: doc_id, item_id, word
    (where it starts in the document), n_words and n_equal. Documents without
    one have no row. Case and punctuation are ignored. Benchmark texts of fewer
    than ten words are found word for word, and those of fewer than five only where a
    document has no other words, since such phrases are common. Null and empty texts match
    nothing. Rows that repeat an id are searched like others and give one row together.
    """
    overlaps = _overlaps(docs, benchmark, least_equal)
    best = F.max(F.struct("n_equal", -F.col("n_words"), -F.col("word"))).alias("best")
    return overlaps.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id",
        "item_id",
        (-F.col("best.col3")).alias("word"),
        (-F.col("best.col2")).alias("n_words"),
        "best.n_equal",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, least_equal: int = 12) -> DataFrame:
    """The documents without a benchmark overlap, unchanged. Rows without a
    doc_id, or that repeat one, are each judged by their own text."""
    found = _overlaps(docs, benchmark, least_equal).select("doc_id", "text_key").distinct()
    same = docs["doc_id"].eqNullSafe(found["doc_id"]) & (
        F.xxhash64(docs["text"]) == found["text_key"]
    )
    return docs.join(found, same, "left_anti")
