"""Near-duplicate documents: an exact Jaccard join on word shingles.

Every pair of documents at or above the similarity is found, without emitting
all pairs of a group:

1. Equal shingle sets collapse to one by their fingerprint.
2. Two similar sets differ in a bounded number of shingles. Dealing the
   shingles of both into more parts than that leaves a part in which they are
   equal, so every similar pair has a common key among the hashes of its parts.
   Only parts that hold shingles count, so sets without a common shingle never
   meet. Shingles of passages that very many documents share are left out of
   the parts, wherever enough others remain, lest they join unrelated documents.
3. The sets of a key are compared by small sketches, which show of most pairs
   that they differ too much. Pairs that may be similar join clusters. So chance
   meetings, of which a larger corpus has more for each document, don't grow
   into clusters without bound.
4. Clusters are joined in blocks of bounded size inside tasks, by adaptive
   multi-match prefixes: a document's prefix of rare shingles is lengthened,
   and correspondingly more shared prefix shingles are required, where the
   estimated cost of its candidates asks for it. Only pairs that pass are
   verified, by exact intersection sizes; a block returns link counts and a
   spanning forest.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import components
from tillroll.llm.staging import Stages, map_batches, utf8
from tillroll.llm.words import hash_words, mix, shingle_set

HASHED_TEXTS = 256
BLOCK_SETS = 256
BLOCK_SHINGLES = 1 << 19
SLOT_BITS = 23
#: Up to so many sets of one key are compared by their sketches. More are one
#: cluster at once, as are those of a key that many sets of one batch have.
GROUP_SETS = 1024
BATCH_GROUP_SETS = 256
#: Counts of so many tasks are added up in one group.
MERGED_TASKS = 256
#: Candidate pairs verified at once.
VERIFIED_PAIRS = 1 << 14
#: How often the shingles of a set are dealt anew before empty parts count.
DEALS = 24


def shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """The shingle set of each text, A-Z lower-cased, hashing a bounded number of texts at once."""
    for low in range(0, len(texts), HASHED_TEXTS):
        some = [t.lower() for t in utf8(texts.slice(low, HASHED_TEXTS))]
        hashes, _, bounds = hash_words(some)
        for i in range(len(some)):
            yield shingle_set(hashes[bounds[i] : bounds[i + 1], 0], shingle_words)


def fingerprint(shingles: np.ndarray) -> int:
    """Identity of a shingle set: a 64-bit sum, which two different sets among
    10^9 share with a probability of a few percent."""
    return int(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64).astype(np.int64))


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Whether each of at least as many slots as there are shingles holds an odd number
    of them, as bits. Sets differ in no fewer shingles than their sketches in bits."""
    slots = 1 << max(6, (len(shingles) - 1).bit_length())
    held = np.bincount((shingles & np.uint64(slots - 1)).astype(np.int64), minlength=slots)
    return np.packbits((held & 1).astype(bool)).view(np.uint64)


def maybe_similar(
    sketches: list[np.ndarray], sizes: np.ndarray, similarity: Fraction
) -> np.ndarray:
    """Matrix of the pairs of sets that their sketches and sizes allow to be at or above
    ``similarity``; it holds every pair that is."""
    words = min(map(len, sketches))
    # Halves laid over each other are the sketch with half as many slots.
    bits = np.stack([np.bitwise_xor.reduce(s.reshape(-1, words), axis=0) for s in sketches])
    differ = np.zeros((len(bits), len(bits)), np.int64)
    for word in bits.T:
        differ += np.bitwise_count(word[:, None] ^ word[None, :])
    p, q = similarity.numerator, similarity.denominator
    return (q + p) * differ <= (q - p) * np.add.outer(sizes, sizes)


def part_keys(shingles: np.ndarray, rare: np.ndarray, similarity: Fraction) -> np.ndarray:
    """Keys of which two sets at or above ``similarity`` share at least one.

    Sizes are in classes, so that similar sets are in the same or neighbouring
    ones; a set has keys for each of the two pairs of classes it belongs to.
    ``bound`` is the largest number of shingles by which similar sets of a pair
    of classes can differ, so of ``bound + 1 + spare`` parts more than ``spare``
    are equal. A set with at most ``spare`` empty parts therefore shares one of its
    first ``bound + 1`` parts that hold shingles with each similar set, and is done
    with these. Any other deals its shingles anew. Of two similar sets the first to be done finds the other
    still dealing or done at once, so they always meet. The first deal is of
    ``rare`` shingles only. Empty parts have no key, except in the last deal,
    which only similarities far below one half need.
    """
    step = -math.log(float(similarity) * 0.995)
    size_class = lambda size: math.floor(math.log(size) / step)
    own = size_class(len(shingles))
    out = []
    for pair in (own - 1, own):
        largest = math.ceil(math.exp((pair + 2) * step)) + 1
        while size_class(largest) > pair + 1:
            largest -= 1
        bound = math.floor(2 * largest * (1 - similarity) / (1 + similarity))
        spare = 2 + bound // 4
        parts = bound + 1 + spare
        ends = (np.arange(1, parts, dtype=np.float64) * (2.0**64 / parts)).astype(np.uint64)
        names = mix(np.arange(parts, dtype=np.uint64) + np.uint64((pair + 9) << 32))
        for deal in range(DEALS):
            dealt = (rare, shingles)[deal] if deal < 2 else np.sort(mix(dealt))
            cut = np.concatenate([[0], np.searchsorted(dealt, ends), [len(dealt)]])
            total = np.concatenate([[np.uint64(0)], np.cumsum(mix(dealt), dtype=np.uint64)])
            keys = mix(total[cut[1:]] - total[cut[:-1]] + np.uint64(deal)) ^ names
            full = cut[1:] > cut[:-1]
            out.append(keys if deal == DEALS - 1 else keys[full][: bound + 1])
            if parts - full.sum() <= spare:
                break
    return np.concatenate(out)


def frequent_slots(docs: DataFrame, shingle_words: int) -> np.ndarray:
    """Which of 2**23 slots hold far more shingles than chance gives them, from
    the counts of all documents (up to 255 from each task). Counts are added up
    as a tree, so a group stays small however many tasks there are, and are
    compressed in between, since a small task fills few slots. Every task
    treats shingles in these slots as frequent; results do not depend on it,
    only the number of candidates does."""
    pieces = 64

    def count(batches):
        counts = np.zeros(1 << SLOT_BITS, np.uint32)
        seen: set[int] = set()
        for batch in batches:
            for shingles in shingle_sets(batch.column("text"), shingle_words):
                if (own := fingerprint(shingles)) not in seen:
                    seen.add(own)
                    slots = (shingles >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
                    np.add.at(counts, slots, np.uint32(1))
        counts = np.minimum(counts, 255).astype(np.uint8)
        rows = [zlib.compress(c, 1) for c in np.split(counts, pieces)]
        task = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_pydict(
            {"piece": list(range(pieces)), "task": [task] * pieces, "counts": rows}
        )

    def add(kind: type, last: bool = False):
        def run(group: pd.DataFrame) -> pd.DataFrame:
            total = np.zeros((1 << SLOT_BITS) // pieces, np.int64)
            for counts in group["counts"]:
                total += np.frombuffer(zlib.decompress(counts), kind)
            if last:
                total = np.packbits(total > total.mean() + 6 * np.sqrt(total.mean()) + 8)
            merged = group[["piece", "task"]][:1].assign(counts=[zlib.compress(total, 1)])
            return merged.assign(task=merged["task"] // MERGED_TASKS)

        return run

    schema = "piece long, task long, counts binary"
    counted = docs.select("text").mapInArrow(count, schema)
    merged_by = F.floor(F.col("task") / MERGED_TASKS)
    counted = counted.groupBy("piece", merged_by).applyInPandas(add(np.uint8), schema)
    counted = counted.groupBy("piece", merged_by).applyInPandas(add(np.int64), schema)
    found = counted.groupBy("piece").applyInPandas(add(np.int64, last=True), schema).collect()
    packed = b"".join(zlib.decompress(r["counts"]) for r in sorted(found, key=lambda r: r["piece"]))
    bits = np.unpackbits(np.frombuffer(packed, np.uint8)).view(bool)
    return bits if len(bits) else np.zeros(1 << SLOT_BITS, bool)


def _by_key(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """Keys and ids in order, each pair once, with the start and size of each key's run."""
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    once = np.ones(len(keys), bool)
    once[1:] = (keys[1:] != keys[:-1]) | (ids[1:] != ids[:-1])
    keys, ids = keys[once], ids[once]
    start = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    return keys, ids, start, np.diff(np.append(start, len(keys)))


def _stars(ids: np.ndarray, start: np.ndarray, size: np.ndarray, which: np.ndarray) -> np.ndarray:
    """Distinct edges from the first id of each run in ``which`` to its others."""
    edges = np.stack([np.repeat(ids[start], size), ids])[:, np.repeat(which, size)]
    return np.unique(edges[:, edges[0] != edges[1]], axis=1)


def _candidate_edges(
    docs: DataFrame, sketches: DataFrame, shingle_words: int, similarity: Fraction, stages: Stages
) -> DataFrame:
    """Edges a, b that connect all fingerprints of similar sets. ``sketches`` has the
    n_shingles and sketch of each set_id."""
    frequent = frequent_slots(docs, shingle_words)
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def deal(batch):
        found: dict[int, np.ndarray] = {}
        for shingles in shingle_sets(batch.column("text"), shingle_words):
            if len(shingles) and (own := fingerprint(shingles)) not in found:
                rare = shingles[~frequent[shingles >> np.uint64(64 - SLOT_BITS)]]
                found[own] = part_keys(shingles, rare, similarity)
        if not found:
            return {"bucket": [], "keys": [], "ids": [], "joined": [], "a": [], "b": []}
        keys = np.concatenate(list(found.values()))
        ids = np.repeat(np.array(list(found), np.int64), [len(k) for k in found.values()])
        keys, ids, start, size = _by_key(keys, ids)
        joined = size > BATCH_GROUP_SETS
        a, b = _stars(ids, start, size, joined)
        # Of a key whose sets are joined here, the first one stands for all.
        kept = ~np.repeat(joined, size)
        kept[start] = True
        joined = np.repeat(joined, size)[kept]
        keys, ids = keys[kept], ids[kept]
        bucket = (keys % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        where, start = np.unique(bucket[order], return_index=True)
        cut = [*start.tolist(), len(order)]
        rows = [order[cut[i] : cut[i + 1]] for i in range(len(where))]
        rest = [b""] * (len(rows) - 1)
        return {
            "bucket": where,
            "keys": [keys[r].tobytes() for r in rows],
            "ids": [ids[r].tobytes() for r in rows],
            "joined": [keys[r[joined[r]]].tobytes() for r in rows],
            "a": [a.tobytes(), *rest],
            "b": [b.tobytes(), *rest],
        }

    def gather(group: pd.DataFrame) -> pd.DataFrame:
        column = lambda name, kind: np.frombuffer(b"".join(group[name]), kind)
        keys, ids, start, size = _by_key(column("keys", np.uint64), column("ids", np.int64))
        joined = (size > GROUP_SETS) | np.isin(keys[start], column("joined", np.uint64))
        a, b = _stars(ids, start, size, joined)
        # Keys with the same sets are one group, named by a hash of these.
        total = np.concatenate([[np.uint64(0)], np.cumsum(mix(ids.view(np.uint64)), dtype=np.uint64)])
        names = (total[start + size] - total[start]).view(np.int64)
        compared = np.flatnonzero(~joined & (size > 1))
        compared = compared[np.unique(names[compared], return_index=True)[1]]
        use = np.repeat(np.isin(np.arange(len(size)), compared), size)
        edges = [a, column("a", np.int64)], [b, column("b", np.int64)]
        a, b = map(np.concatenate, edges)
        return pd.DataFrame(
            {
                "name": np.concatenate([np.repeat(names, size)[use], a]),
                "set_id": np.concatenate([ids[use], b]),
                "edge": np.repeat([False, True], [use.sum(), len(a)]),
            }
        )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            last = int(np.searchsorted(rows["name"], rows["name"].iat[-1])) if len(rows) else 0
            yield near_sets(rows[:last])
            rest = rows[last:]
        if rest is not None:
            yield near_sets(rest)

    def near_sets(rows: pd.DataFrame) -> pd.DataFrame:
        names, ids, sizes = (rows[c].to_numpy() for c in ("name", "set_id", "n_shingles"))
        bits = [np.frombuffer(s, np.uint64) for s in rows["sketch"]]
        first = np.arange(len(rows))
        start = np.unique(names, return_index=True)[1].tolist()
        for low, high in zip(start, [*start[1:], len(rows)]):
            linked = maybe_similar(bits[low:high], sizes[low:high], similarity)
            first[low:high] = low + _forest(linked)
        other = first != np.arange(len(rows))
        return pd.DataFrame({"a": ids[first[other]], "b": ids[other]})

    dealt = map_batches(
        docs.select("text"),
        deal,
        "bucket long, keys binary, ids binary, joined binary, a binary, b binary",
    )
    found = stages.keep(
        dealt.groupBy("bucket").applyInPandas(gather, "name long, set_id long, edge boolean")
    )
    groups = found.where("NOT edge").select("name", "set_id").distinct().join(sketches, "set_id")
    near = groups.repartition("name").sortWithinPartitions("name").mapInPandas(compare, "a long, b long")
    return near.unionByName(found.where("edge").select(F.col("name").alias("a"), F.col("set_id").alias("b")))


def prefix_lengths(
    ranks: list[np.ndarray], frequency: np.ndarray, similarity: Fraction
) -> list[tuple[int, int]]:
    """For each set (shingle ranks, rarest first): how many prefix shingles a
    partner must share, and the prefix length that makes this necessary.

    Sharing ``m`` shingles is required in a prefix ``m - 1`` longer than the
    shortest one. The cost of a choice is the number of postings it reads plus
    the verification of the candidates expected to pass; the cheapest wins.
    """
    out = []
    for own in ranks:
        size = len(own)
        base = size - math.ceil(similarity * size)
        read = np.cumsum(frequency[own] - 1)
        options = [m for m in (1, 2, 4, 8, 16, 32) if base + m <= size]
        cost = lambda m: read[base + m - 1] * (1 + size / m)
        need = min(options, key=cost)
        out.append((need, base + need))
    return out


def _dense(rows: np.ndarray, columns: np.ndarray, sets: int, kind: type):
    """The incidence matrix of sets and shingles, a bounded number of columns at a time."""
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    wide = 1 << 12
    for low in range(0, int(columns[-1]) + 1 if len(columns) else 0, wide):
        i, j = np.searchsorted(columns, [low, low + wide])
        if i < j:
            dense = np.zeros((sets, wide), kind)
            dense[rows[i:j], columns[i:j] - low] = 1
            yield dense


def linked_pairs(sets: list[np.ndarray], similarity: Fraction) -> np.ndarray:
    """Matrix of the pairs of ``sets`` at or above ``similarity``."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(count), np.int64)
    rank[np.argsort(count, kind="stable")] = np.arange(len(count))
    frequency = np.sort(count, kind="stable")
    ranks = [np.sort(r) for r in np.split(rank[column], np.cumsum(sizes)[:-1])]
    single = int(np.searchsorted(frequency, 2))

    need, length = map(np.array, zip(*prefix_lengths(ranks, frequency, similarity)))
    prefix = np.concatenate([r[:n] for r, n in zip(ranks, length)])
    holder, common = np.repeat(np.arange(len(sets)), length), prefix >= single
    matches = np.zeros((len(sets), len(sets)), np.float32)
    for dense in _dense(holder[common], prefix[common] - single, len(sets), np.float32):
        matches += dense @ dense.T
    a, b = np.nonzero(np.triu(matches >= np.minimum.outer(need, need), 1))

    busy = np.zeros(len(sets), bool)
    busy[a] = busy[b] = True
    every = np.concatenate(ranks)
    use = (every >= single) & busy[owner]
    both = np.zeros(len(a), np.int64)
    for dense in _dense(owner[use], every[use] - single, len(sets), bool):
        bits = np.packbits(dense, axis=1).view(np.uint64)
        for at in range(0, len(a), VERIFIED_PAIRS):
            some = slice(at, at + VERIFIED_PAIRS)
            both[some] += np.bitwise_count(bits[a[some]] & bits[b[some]]).sum(axis=1, dtype=np.int64)
    similar = similarity.denominator * both >= similarity.numerator * (sizes[a] + sizes[b] - both)
    linked = np.zeros((len(sets), len(sets)), bool)
    linked[a[similar], b[similar]] = linked[b[similar], a[similar]] = True
    return linked


def _forest(linked: np.ndarray) -> np.ndarray:
    """For each row the first row of its component."""
    root = np.arange(len(linked))
    while True:
        best = np.minimum(root, np.where(linked, root[None, :], len(root)).min(axis=1))
        best = best[best]
        if (best == root).all():
            return root
        root = best


def similar_documents(
    docs: DataFrame, shingle_words: int = 5, similarity: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Group documents (doc_id, text) whose shingle sets have a Jaccard
    similarity of at least ``similarity``, directly or through others.

    Returns one row per input row: doc_id, n_shingles, n_links (documents it is
    linked with directly) and component_id (the smallest doc_id of its group,
    or its own). Case of A-Z is ignored. Texts with fewer words than a shingle
    are one shingle; null, empty and blank texts have none and link with
    nothing. Copies link with each other; rows that repeat a doc_id are one
    document for component_id; a null doc_id never names a group that has
    another one. Other columns are ignored.
    """
    stages = Stages(docs.sparkSession, "similar")
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))

    def measure(batch):
        sets = [
            (len(s), fingerprint(s), sketch(s).tobytes() if len(s) else None)
            for s in shingle_sets(batch.column("text"), shingle_words)
        ]
        return {
            "doc_id": batch.column("doc_id"),
            "text_key": batch.column("text_key"),
            "n_shingles": [size for size, _, _ in sets],
            "set_id": [own if size else None for size, own, _ in sets],
            "sketch": [bits for _, _, bits in sets],
        }

    members = stages.keep(
        map_batches(
            docs,
            measure,
            "doc_id long, text_key long, n_shingles long, set_id long, sketch binary",
        )
    )
    sets = members.where("set_id IS NOT NULL").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"),
        F.min("text_key").alias("text_key"),
        F.count("*").alias("copies"),
        F.max("n_shingles").alias("n_shingles"),
    )
    sketches = members.where("set_id IS NOT NULL").groupBy("set_id").agg(
        F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")
    )
    candidates = _candidate_edges(docs, sketches, shingle_words, similarity, stages)
    clusters = components(candidates, stages)
    clustered = stages.keep(clusters.withColumnRenamed("node", "set_id").join(sets, "set_id"))
    blocks = clustered.groupBy("component").agg(
        F.ceil(
            F.greatest(F.count("*") / BLOCK_SETS, F.sum("n_shingles") / BLOCK_SHINGLES)
        ).alias("blocks")
    )
    placed = (
        clustered.join(blocks, "component")
        .withColumn("own", F.pmod(F.xxhash64("set_id"), "blocks"))
        .select("doc_id", "text_key", "set_id", "copies", "component", "own", "blocks")
    )
    # Texts that only rows without a doc_id hold are fetched by their hash.
    unnamed = docs.where("doc_id IS NULL").select("text_key", "text").dropDuplicates(["text_key"])
    named_texts = docs.select("doc_id", "text").join(placed.hint("shuffle_hash"), "doc_id")
    unnamed_texts = unnamed.join(placed.where("doc_id IS NULL"), "text_key")

    def place(batch):
        sets = list(shingle_sets(batch.column("text"), shingle_words))
        ids = batch.column("set_id").to_pylist()
        own = pa.array([fingerprint(s) == k for s, k in zip(sets, ids)], pa.bool_())
        names = ("set_id", "copies", "component", "own", "blocks")
        return {"shingles": [s.tobytes() for s, k in zip(sets, own.to_pylist()) if k]} | {
            name: batch.column(name).filter(own) for name in names
        }

    texts = map_batches(
        named_texts.unionByName(unnamed_texts.select(*named_texts.columns)),
        place,
        "set_id long, copies long, component long, own long, blocks long, shingles binary",
    )
    pairs = texts.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "set_id",
        "copies",
        "component",
        "own",
        "shingles",
        F.least("own", "other").alias("low"),
        F.greatest("own", "other").alias("high"),
    )

    def join_block(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("set_id")
        linked = linked_pairs([np.frombuffer(s, np.uint64) for s in group["shingles"]], similarity)
        if group["low"].iat[0] != group["high"].iat[0]:
            own = group["own"].to_numpy()
            linked &= own[:, None] != own[None, :]
        ids = group["set_id"].to_numpy()
        return pd.DataFrame(
            {"a": ids, "b": ids[_forest(linked)], "n_links": linked @ group["copies"].to_numpy()}
        )

    links = stages.keep(
        pairs.groupBy("component", "low", "high").applyInPandas(
            join_block, "a long, b long, n_links long"
        )
    )
    groups = components(links.select("a", "b"), stages)
    near = links.groupBy(F.col("a").alias("set_id")).agg(F.sum("n_links").alias("near"))
    classes = (
        sets.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
        .join(near, "set_id", "left")
        .withColumn("component", F.coalesce("component", "set_id"))
    )
    named = classes.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = classes.join(named, "component").select("set_id", "component_id", "copies", "near")
    return members.join(found, "set_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce(F.col("copies") - 1 + F.coalesce("near", F.lit(0)), F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def keep_one_of_each(
    docs: DataFrame, shingle_words: int = 5, similarity: Fraction = Fraction(4, 5)
) -> DataFrame:
    """``docs`` with one document of each group of similar ones: that with the
    smallest doc_id. Of equal rows one stays, while different texts under one doc_id are
    kept or dropped together. Rows without a doc_id all stay."""
    groups = similar_documents(docs, shingle_words, similarity)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    return (
        docs.join(first, "doc_id", "left_semi")
        .withColumn("_text_key", F.xxhash64("text"))
        .dropDuplicates(["doc_id", "_text_key"])
        .select(*docs.columns)
        .unionByName(docs.where("doc_id IS NULL"))
    )
