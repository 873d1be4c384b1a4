"""Python functions that run inside Spark tasks (pandas functions over
partitions).

They depend only on pandas and numpy, and this module is pickled by value,
so executors run them without having this package installed.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def composed_text(text: pd.Series) -> pd.Series:
    """Text in composed Unicode form, in which an accented letter is one character."""
    return text.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")


def cooccurrence_counts(
    batches: Iterator[pd.DataFrame], held_pairs: int = 1 << 22
) -> Iterator[pd.DataFrame]:
    """Co-purchase counts of product pairs within one partition of baskets.

    Input rows are distinct (user_id, product_id, block_a, block_b, side)
    items. The rows of a user and two blocks are a piece of a basket, all in
    the same partition. ``side`` tells whether the item's product belongs to
    the piece's first block (0), second block (1) or both (2, when the two
    blocks are the same); products of different blocks only pair across. About
    ``held_pairs`` pairs are held before they are added up. Output: rows of
    product pairs (product_a < product_b) that co-occur in the partition, with
    a count; a pair may have several rows, whose counts add up.
    """
    import numpy as np

    frames = [b for b in batches if not b.empty]
    if not frames:
        return
    items = pd.concat(frames, ignore_index=True)
    product, products = pd.factorize(items["product_id"], sort=True)
    piece = items.groupby(["user_id", "block_a", "block_b"], sort=False).ngroup().to_numpy()
    order = np.lexsort((product, piece))
    product, piece, side = product[order].astype(np.int64), piece[order], items["side"].to_numpy()[order]
    end = np.searchsorted(piece, piece, "right")
    names = products.to_numpy(dtype=object)

    def added_up(pairs: list[np.ndarray]) -> pd.DataFrame:
        pair, count = np.unique(np.concatenate(pairs), return_counts=True)
        first, second = np.divmod(pair, len(names))
        return pd.DataFrame(
            {"product_a": names[first], "product_b": names[second], "pair_customers": count}
        )

    # Each item pairs with the later ones of its piece, as many items at once as fit.
    before = np.concatenate([[0], np.cumsum(end - np.arange(len(end)) - 1)])
    low = 0
    while low < len(end):
        high = int(np.searchsorted(before, before[low] + held_pairs, "right")) - 1
        high = min(max(high, low + 1), len(end))
        left, distance, pairs = np.arange(low, high), 1, []
        while len(left := left[left + distance < end[left]]):
            right = left + distance
            across = (side[left] == 2) | (side[left] != side[right])
            pairs.append(product[left[across]] * len(names) + product[right[across]])
            distance += 1
        if pairs:
            yield added_up(pairs)
        low = high
