"""The comma-separated raw zone: splitting, typing, auditing and round trips."""

from __future__ import annotations

import os
import re
from collections import Counter

import pytest

from tillroll.operators import repair as RP
from tillroll.operators.audit import raw_zone_audit
from tillroll.schema import EXPORT_HEADER
from tillroll.sinks.files import write_delimited
from tillroll.plans import ingest
from tillroll.sources.tables import export_lines
from tests.rows import records

GOOD = "S1,U1,P1,Lamp,2,10.5,21.0,2024-01-05,Home,ST1,card,North,30,F,TRUE,0.0,1.0,2.1,2024-01-05T10:00:00Z,2024-01-05T10:00:00Z"


def lines(spark, texts, name="f.csv"):
    rows = [(name, i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "export_file string, line_no long, line string")


def test_audit_counts(spark):
    texts = [EXPORT_HEADER, GOOD, "S2,U2", GOOD + ",", EXPORT_HEADER]
    r = raw_zone_audit(lines(spark, texts)).first()
    assert (r.lines, r.header_lines, r.records, r.malformed, r.header_first) == (5, 2, 1, 2, True)


def test_tab_separated_report(spark, scratch):
    df = spark.createDataFrame([("a\tb", 1.5, None), ("c\nd", None, True)], "k string, v double, f boolean")
    target = write_delimited(df, os.path.join(scratch, "tsv"))
    got = sorted(r.value for r in spark.read.text(target).collect())
    assert got == ["a b\t1.5\t", "c d\t\ttrue"]


def test_partitioned_result(spark, scratch):
    from tillroll.sinks.files import write_result

    df = spark.createDataFrame([("a", 1), ("b", 2), ("a", 3)], "k string, v int")
    target = write_result(df, os.path.join(scratch, "parts"), partition_by=["k"])
    assert sorted(n for n in os.listdir(target) if n.startswith("k=")) == ["k=a", "k=b"]
    assert spark.read.parquet(target).where("k = 'a'").count() == 2


def repaired(lines):
    """Recovered records and unusable lines of (file, number, text) rows, one by one."""
    whole, bad, record = [], [], None

    def close(record):
        if record is None:
            return
        split = " ".join(t for _, t in record[1]).split(",")
        good = split[0] and (len(split) == 20 or len(split) == 21 and not split[20])
        if good:
            whole.append((record[0], record[1][0][0], split[:20]))
        else:
            bad.extend((record[0], n, t) for n, t in record[1])

    last_file = None
    for file, number, text in sorted(lines):
        header = text == EXPORT_HEADER
        if file != last_file or header:
            close(record)
            record, last_file = None, file
        if header:
            continue
        if text.count(",") >= 19 or re.match("[0-9A-Fa-f]{24}(,|$)", text):
            close(record)
            record = (file, [(number, text)])
        elif record and sum(t.count(",") for _, t in record[1]) < 19:
            record[1].append((number, text))
        else:
            bad.append((file, number, text))
    close(record)
    return whole, bad


@pytest.mark.parametrize("block", [100_000, 7])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_repair_equals_line_by_line(spark, request, scratch, monkeypatch, folder, block):
    monkeypatch.setattr(RP, "BLOCK_LINES", block)
    data = request.getfixturevalue(folder)
    lines = [tuple(r) for r in export_lines(spark, data).select("export_file", "line_no", "line").collect()]
    whole, bad = repaired(lines)
    last, counts = {}, Counter(cells[0] for *_, cells in whole)
    for file, number, cells in sorted(whole):
        last[cells[0]] = cells
    found = {r.sale_id: r for r in ingest.raw_zone_repair(spark, data, scratch).collect()}
    assert {i: r.exports for i, r in found.items()} == counts
    text = lambda cell: cell or None
    number = lambda cell: float(cell.replace(";", ".")) if re.fullmatch(r"-?[0-9]+([.;][0-9]+)?", cell) else None
    for i, cells in last.items():
        row = found[i]
        assert (row.product_name, row.region) == (text(cells[3]), text(cells[11]))
        if "E" not in cells[6]:
            assert row.total_amount == number(cells[6])
    assert sorted(map(tuple, spark.read.parquet(f"{scratch}/unusable").collect())) == sorted(bad)


def test_repair_of_records_over_several_lines(spark):
    rest = ",".join(["x"] * 15)
    first = "a" * 24
    lines = [
        "stray", EXPORT_HEADER, f"{first},U,P,Lamp", "with", f"shade,1,{rest}", "after", f"{first},cut",
        EXPORT_HEADER, "more", f"b,U,P,N,2,9;5,12;50,{','.join(['x'] * 13)},", f",{','.join(['x'] * 19)}",
    ]
    rows = [("f.csv", n + 1, line) for n, line in enumerate(lines)]
    records = RP.assemble_records(spark.createDataFrame(rows, "export_file string, line_no long, line string"))
    found = {r.sale_id: (r.product_name, r.total_amount) for r in RP.recovered_sales(records).collect()}
    assert found == {first: ("Lamp with shade", None), "b": ("N", 12.5)}
    assert sorted(r.line_no for r in RP.unusable_lines(records).collect()) == [1, 6, 7, 9, 11]
