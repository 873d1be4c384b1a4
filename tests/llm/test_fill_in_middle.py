"""Fill-in-the-middle examples against a plain version over Python strings, and back
to the original text. All texts are made up."""

from __future__ import annotations

import hashlib
import re

import pytest

from tillroll.llm.fill_in_middle import MARKS, CharacterIndex, fill_in_middle, original_text

TEXTS = [
    None, "", "\n", "\n\n", "one line", "ends\n", "é\nß𝄞x\n漢字 and more\nlast", "a <S> mark\nstays",
    "𝄞" * 5, "line\r\nother\x0bline\n" * 300, "long " * 40_000, "broken <P\n>mark\n<",
]
SCHEMA = "doc_id long, text string, form string, draw_0 string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", "clash") for i, t in enumerate(TEXTS * 4)]
    return spark.createDataFrame([*rows, rows[6], (None, TEXTS[6], None, None)], SCHEMA).repartition(3)


def expected(doc_id, text, unit, percent, spm):
    text = text or ""
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    parts = re.findall(r"[^\n]*\n|[^\n]+", text) if unit == "line" else list(text)
    if not text or any(m in text for m in MARKS) or draws[2] % 100 >= percent:
        return len(parts), "plain", None, None, text
    low, high = sorted(d % (len(parts) + 1) for d in draws[:2])
    prefix, middle, suffix = ("".join(p) for p in (parts[:low], parts[low:high], parts[high:]))
    if draws[3] % 100 < spm:
        return len(parts), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(parts), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("unit,percent,spm", [("line", 100, 50), ("character", 60, 20)])
def test_equals_plain_version(docs, unit, percent, spm):
    made = fill_in_middle(docs, 7, unit, percent, spm).withColumn("back", original_text()).collect()
    texts = {i: t for i, t in enumerate(TEXTS * 4)} | {None: TEXTS[6]}
    assert len(made) == len(texts) + 1
    for r in made:
        assert tuple(r)[1:6] == expected(r["doc_id"], texts[r["doc_id"]], unit, percent, spm)
        assert r["back"] == (texts[r["doc_id"]] or "")


def test_positions_convert_both_ways():
    text = "aé漢𝄞b\n" * 3
    index = CharacterIndex(text.encode())
    for at in range(len(text) + 1):
        assert index.to_bytes(at) == len(text[:at].encode())
        assert index.to_characters(index.to_bytes(at)) == at


def test_empty_table_and_bad_marks(spark, docs):
    assert fill_in_middle(spark.createDataFrame([], SCHEMA)).count() == 0
    with pytest.raises(ValueError):
        fill_in_middle(docs, marks=("<<", "<S>", "<M>"))
