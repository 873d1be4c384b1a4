"""Vectorised hashing of words and shingles, so that tasks handle whole texts
without a Python object for each word.

Words are maximal runs of characters other than ASCII white space.
"""

from __future__ import annotations

import re

import numpy as np

_GAP = re.compile(rb"[\t-\r ]")
_IS_GAP = np.zeros(256, bool)
_IS_GAP[[9, 10, 11, 12, 13, 32]] = True
_PIECE = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_powers = np.ones(1, np.uint64)


def _powers_to(n: int) -> np.ndarray:
    global _powers
    if len(_powers) < n:
        _powers = np.concatenate([[np.uint64(1)], np.full(2 * n, _BASE)]).cumprod(dtype=np.uint64)
    return _powers


def _hash_piece(data: bytes, prefixes: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    raw = np.frombuffer(data, np.uint8)
    solid = ~_IS_GAP[raw]
    edges = np.flatnonzero(np.diff(solid, prepend=False, append=False))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return starts, np.empty((0, 1 + len(prefixes)), np.uint64)
    first = np.cumsum(lengths) - lengths
    inside = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    values = _BYTE_VALUES[raw[solid]] * _powers_to(int(lengths.max()))[inside]
    columns = [np.add.reduceat(values, first)]
    columns += [np.add.reduceat(np.where(inside < k, values, 0), first) for k in prefixes]
    return starts, mix(np.stack(columns, axis=1))


def hash_words(
    texts: list[bytes], prefixes: tuple[int, ...] = ()
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts``, in order.

    Returns the hashes, one column for whole words and one for each prefix
    length in bytes; the byte position of each word in its text; and bounds so
    that text ``i`` has rows ``bounds[i]:bounds[i + 1]``. Memory beside the
    results is bounded, however long a text is.
    """
    data = b"\n".join(texts)
    at, starts, hashes = 0, [], []
    while at < len(data):
        gap = _GAP.search(data, at + _PIECE)
        end = gap.start() if gap else len(data)
        s, h = _hash_piece(data[at:end], prefixes)
        starts.append(s + at)
        hashes.append(h)
        at = end
    begin = np.cumsum([0] + [len(t) + 1 for t in texts])
    if not hashes:
        return np.empty((0, 1 + len(prefixes)), np.uint64), np.empty(0, np.int64), np.zeros(
            len(texts) + 1, np.int64
        )
    where = np.concatenate(starts)
    bounds = np.searchsorted(where, begin)
    return np.concatenate(hashes), where - np.repeat(begin[:-1], np.diff(bounds)), bounds


def windows(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` consecutive word hashes."""
    size = len(hashes) - n + 1
    if size <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(size, np.uint64)
    for k in range(n):
        total = total * _BASE + hashes[k : k + size]
    return mix(total)


def shingle_set(hashes: np.ndarray, n: int) -> np.ndarray:
    """Sorted distinct ``n``-word shingles; a shorter text is one shingle, and a
    text without words has none."""
    if 0 < len(hashes) < n:
        return windows(hashes, len(hashes))
    return np.unique(windows(hashes, n))
