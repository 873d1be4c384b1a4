"""Cases at the edges of the corpus operators: short benchmark texts, missing labels, and
different texts under one id. All texts are made up."""

from __future__ import annotations

import pytest

from tillroll.llm.decontamination import benchmark_overlaps
from tillroll.llm.quality_network import chunks, fit_quality, keep_good
from tillroll.llm.similarity import keep_one_of_each


def test_short_benchmark_texts(spark):
    fifteen = [f"q{i}" for i in range(15)]
    changed = ["x" if i in (1, 13) else w for i, w in enumerate(fifteen)]
    eleven = [f"r{i}" for i in range(11)]
    items = [
        (1, " ".join(fifteen)), (2, "name the six largest moons"), (3, "yes, sir"), (4, " ".join(eleven)), (5, ""),
    ]
    rows = [
        (10, "so " + " ".join(changed) + " end"),
        (11, "Please name the six largest moons!"),
        (12, "name the six other largest moons"),
        (13, "Yes sir."),
        (14, "he said yes sir and left"),
        (15, "a " + " ".join(["x", *eleven[1:]]) + " b"),
        (16, "q0 q1 q2 and nothing else of it at all in this text"),
    ]
    found = benchmark_overlaps(
        spark.createDataFrame(rows, "doc_id long, text string"),
        spark.createDataFrame(items, "item_id long, text string"),
    ).collect()
    assert {(r["doc_id"], r["item_id"], r["n_equal"]) for r in found} == {
        (10, 1, 13), (11, 2, 5), (13, 3, 2), (15, 4, 10),
    }


@pytest.mark.parametrize("marks", [[], [(1, 1), (2, 1)]])
def test_without_both_labels_all_documents_stay(spark, marks):
    docs = spark.createDataFrame([(i, f"text {i} " * i) for i in range(20)], "doc_id long, text string")
    labels = spark.createDataFrame(marks, "doc_id long, quality int")
    assert keep_good(docs, labels).count() == 20


def test_training_reads_the_end_of_long_texts(spark):
    """Only the last bytes of these texts tell their labels apart."""
    body = "plain words in a row " * 1500
    rows = [(i, body + (" zzzz" * 30 if i % 2 else " good" * 30)) for i in range(60)]
    assert len(chunks(rows[0][1].encode())) > 30
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(60)], "doc_id long, quality int")
    net = fit_quality(docs, labels)
    good, bad = ([net.score(t.encode()) for i, t in rows if i % 2 == odd] for odd in (0, 1))
    assert min(good) > max(bad)


def test_different_texts_under_one_id_both_stay(spark):
    one, other = (" ".join(f"{c}{i}" for i in range(40)) for c in "ab")
    docs = spark.createDataFrame([(7, one), (7, other), (7, one), (9, one)], "doc_id long, text string")
    assert sorted(r["text"] for r in keep_one_of_each(docs).collect()) == [one, other]
