"""Candidate keys and verification of the near-duplicate join, against all pairs."""

from fractions import Fraction

import numpy as np
import pytest

from tillroll.llm import similarity
from tillroll.llm.similarity import (
    frequent_slots,
    linked_pairs,
    maybe_similar,
    part_keys,
    similar_documents,
    sketch,
)


def random_set(rng, size):
    return np.unique(rng.integers(0, 2**64, size, np.uint64))


def altered(rng, shingles, least):
    """A set as far from ``shingles`` as a similarity of ``least`` allows."""
    spare = int(len(shingles) * (1 - least) / (1 + least) * rng.choice([0.5, 1]))
    kept = rng.permutation(shingles)[spare:]
    return np.unique(np.concatenate([kept, random_set(rng, spare)]))


@pytest.mark.parametrize("least", [Fraction(9, 10), Fraction(4, 5), Fraction(1, 2), Fraction(1, 5)])
def test_similar_sets_share_a_key(least):
    rng = np.random.default_rng(1)
    for size in [*range(1, 30), 100, 1000] * 8:
        one = random_set(rng, size)
        for two in (altered(rng, one, least), one[: -(-size * least.numerator // least.denominator)]):
            common = len(np.intersect1d(one, two))
            assert common >= least * (len(one) + len(two) - common)
            # Whatever counts as frequent, both sets leave out the same shingles.
            for share in (0, 2**62, 2**64 - 1):
                keys = [part_keys(s, s[s >= np.uint64(share)], least) for s in (one, two)]
                assert len(np.intersect1d(*keys))


@pytest.mark.parametrize("size", [1, 2, 5, 9, 40])
def test_sets_without_common_shingles_share_no_key(size):
    rng = np.random.default_rng(2)
    keys = []
    for _ in range(3000):
        one = random_set(rng, size)
        keys.append(np.unique(part_keys(one, one[:0], Fraction(4, 5))))
    assert np.unique(np.concatenate(keys), return_counts=True)[1].max() == 1


@pytest.mark.parametrize("least", [Fraction(9, 10), Fraction(4, 5), Fraction(1, 2)])
def test_linked_pairs_equal_all_pairs(least):
    rng = np.random.default_rng(3)
    sets = [random_set(rng, size) for size in (1, 5, 9, 60, 60, 5000)]
    for _ in range(60):
        sets.append(altered(rng, sets[rng.integers(len(sets))], least))
    sets = [s for s in sets if len(s)]
    linked = linked_pairs(sets, least)
    for i, one in enumerate(sets):
        for j, two in enumerate(sets):
            common = len(np.intersect1d(one, two))
            near = i != j and common >= least * (len(one) + len(two) - common)
            assert linked[i, j] == near


def test_passages_of_many_documents_are_frequent(spark):
    shared = " ".join(f"shared{i}" for i in range(30))
    rows = [(f"{shared} own{i} words{i} of{i} this{i} text{i}",) for i in range(600)]
    docs = spark.createDataFrame(rows, "text string").repartition(7)
    # 26 shingles lie in the shared passage; 600 texts have 5 others each.
    assert frequent_slots(docs, 5).sum() == 26
    assert not frequent_slots(docs.where("false"), 5).any()


@pytest.mark.parametrize("least", [Fraction(9, 10), Fraction(4, 5), Fraction(1, 2)])
def test_sketches_keep_all_similar_pairs(least):
    rng = np.random.default_rng(4)
    for size in [*range(1, 30), 100, 1000]:
        one = random_set(rng, size)
        sets = [one, *(altered(rng, one, least) for _ in range(5)), random_set(rng, size)]
        sizes = np.array([len(s) for s in sets])
        found = maybe_similar([sketch(s) for s in sets], sizes, least)
        assert found[0, :-1].all()
        if size >= 100 and least > Fraction(1, 2):
            assert not found[:-1, -1].any()


def test_texts_with_common_passages_stay_apart(spark, monkeypatch):
    """Each text shares a passage with the next one, but no two are similar."""
    met = []

    def components(edges, stages):
        met.append(edges.where("a <> b").count())
        return found(edges, stages)

    found = similarity.components
    monkeypatch.setattr(similarity, "components", components)
    rows = [(i, " ".join(f"word{w}" for w in range(40 * i, 40 * i + 100))) for i in range(300)]
    groups = similar_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    assert groups.where("component_id <> doc_id OR n_links > 0").count() == 0
    assert met[0] == 0


@pytest.mark.parametrize("limits", [(1024, 256), (1024, 3), (5, 256)])
def test_groups_of_any_size_are_found(spark, monkeypatch, limits):
    monkeypatch.setattr(similarity, "GROUP_SETS", limits[0])
    monkeypatch.setattr(similarity, "BATCH_GROUP_SETS", limits[1])
    words = [f"word{w}" for w in range(200)]
    rows = [(i, " ".join([*words[:-1], f"own{i}"])) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert {tuple(r) for r in similar_documents(docs).select("component_id", "n_links").collect()} == {(0, 39)}
