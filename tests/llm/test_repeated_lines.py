"""Frequent lines against a plain version over Python sets. All texts are made up."""

from __future__ import annotations

import random
import string
from collections import defaultdict

import pytest

from tillroll.llm.repeated_lines import drop_frequent_lines

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def key(line: str) -> str:
    return line.strip(" \t\n\x0b\x0c\r").translate(LOWER)


def plain(rows, least_documents):
    texts = {(i, t or "") for i, t in rows}
    holders = defaultdict(set)
    for doc in texts:
        for line in doc[1].split("\n"):
            holders[key(line)].add(doc)
    out = {}
    for doc in texts:
        lines = doc[1].split("\n")
        last = lambda line: max((i for i, _ in holders[key(line)] if i is not None), default=None)
        stays = lambda line: (
            len(key(line)) < 40 or len(holders[key(line)]) < least_documents or last(line) == doc[0]
        )
        kept = [line for line in lines if stays(line)]
        out[doc] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


@pytest.mark.parametrize("batches,fanout", [(1, 2), (4, 3), (7, 2)])
def test_equals_plain_version(spark, batches, fanout):
    pick = random.Random(batches)
    shared = [f"Shared line number {i} É that is long enough to count" for i in range(12)]
    variants = lambda line: pick.choice([line, line.upper(), f" \t{line}\r", line + "\x0b "])
    rows = [(500, None), (501, ""), (502, "\n"), (503, "short\nshort\n"), (504, "x" * 200_000)]
    for i in range(150):
        lines = [variants(pick.choice(shared[: 1 + i % 12])) for _ in range(i % 6)]
        lines += [f"own {i} " + "y" * pick.randint(0, 60) for _ in range(2)]
        pick.shuffle(lines)
        rows.append((i if i % 11 else None, "\n".join(lines)))
    rows += [rows[20], rows[20], (21, rows[40][1])]
    schema = "doc_id long, text string, gone string, n_lines string, row int"
    docs = spark.createDataFrame([(i, t, "clash", "clash", 1) for i, t in rows], schema)
    found = drop_frequent_lines(docs, batches=batches, fanout=fanout)
    assert found.columns == ["doc_id", "gone", "row", "text", "n_lines", "n_dropped"]
    expected = plain(rows, 5)
    order = lambda r: tuple(str(v) for v in r)
    got = sorted(((r["doc_id"], r["text"], r["n_lines"], r["n_dropped"]) for r in found.collect()), key=order)
    assert got == sorted(((i, *expected[i, t or ""]) for i, t in rows), key=order)


def test_empty_table_and_no_table_left(spark):
    before = {t.name for t in spark.catalog.listTables()}
    assert drop_frequent_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert {t.name for t in spark.catalog.listTables()} == before
