"""Jobs that store their outputs: each stored output equals its report, and a
rerun replaces rather than adds."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of
from tillroll.operators import reports as R
from tillroll.operators.filters import valid_sales
from tillroll.plans import analysis, ingest
from tillroll.sources.tables import  sale_records


def test_full_analysis_saves_its_reports(spark, sf001, scratch):
    out = os.path.join(scratch, "full")
    stats = analysis.full_analysis(spark, sf001, out)
    records = sale_records(spark, sf001)
    assert_same_rows(rows_of(stats), rows_of(R.global_stats(records)))
    assert_same_rows(rows_of(spark.read.parquet(os.path.join(out, "top_products"))),
                     rows_of(R.top_products(records, 15)))
    assert_same_rows(rows_of(spark.read.parquet(os.path.join(out, "top_customers"))),
                     rows_of(R.active_customers(records, 25)))
    assert_same_rows(rows_of(spark.read.parquet(os.path.join(out, "trends"))),
                     rows_of(R.calendar_trends(records)))
    assert_same_rows(rows_of(spark.read.parquet(os.path.join(out, "categories"))),
                     rows_of(R.category_detail(records)))


def test_ingest_rerun_overwrites(spark, sf001, scratch):
    target = os.path.join(scratch, "zone")
    first = ingest.ingest_to_parquet(spark, sf001, target).count()
    second = ingest.ingest_to_parquet(spark, sf001, target).count()
    distinct = spark.read.parquet(target).select(F.count_distinct("sale_id")).first()[0]
    assert first == second == distinct


def test_current_state_merge_is_idempotent_and_keeps_newer(spark, scratch):
    import datetime as dt

    from tests.rows import records
    from tillroll.operators.current import merge_latest, read_current

    t0 = dt.datetime(2024, 1, 1)
    first = records(spark, [
        {"sale_id": "a", "total_amount": 1.0, "exported_at": t0},
        {"sale_id": "b", "total_amount": 2.0, "exported_at": t0},
    ])
    table = os.path.join(scratch, "current")
    v1 = merge_latest(spark, first, table)
    assert merge_latest(spark, first, table) == v1
    later = records(spark, [
        {"sale_id": "a", "total_amount": 5.0, "exported_at": t0 + dt.timedelta(days=1)},
        {"sale_id": "b", "total_amount": 9.0, "exported_at": t0 - dt.timedelta(days=1)},
        {"sale_id": "c", "total_amount": 3.0, "exported_at": t0},
    ])
    v2 = merge_latest(spark, later, table)
    assert v2 != v1
    got = {r.sale_id: r.total_amount for r in read_current(spark, table).collect()}
    assert got == {"a": 5.0, "b": 2.0, "c": 3.0}
    assert merge_latest(spark, later, table) == v2


def test_dashboard_refresh_stores_the_values_of_every_figure(spark, sf001):
    rows = analysis.dashboard_refresh(spark, sf001).collect()
    found = {(r.figure, r.item, r.measure): r.value for r in rows}
    assert len(found) == len(rows)
    sales = sale_records(spark, sf001)
    expected = {}
    for name, report, key in analysis.DASHBOARD_FIGURES:
        for row in report(sales).collect():
            values = row.asDict()
            item = values.pop(key) if key else ""
            item = None if item is None else str(item)
            expected |= {(name, item, m): v for m, v in values.items()}
    assert found.keys() == expected.keys()
    for at, value in expected.items():
        assert found[at] == value or abs(found[at] - value) <= 1e-9 * abs(value), at


def test_figures_of_a_few_sales(spark):
    from tests.rows import records

    sales = records(spark, [
        {"category": "Home", "total_amount": 30.0},
        {"category": "Home", "total_amount": None},
        {"category": None, "total_amount": 10.0},
    ])
    summary = analysis.figure_values(R.category_summary(sales), "summary", "category")
    found = {(r.figure, r.item, r.measure): r.value for r in summary.collect()}
    assert found[("summary", "Home", "revenue")] == 30.0
    assert found[("summary", None, "revenue")] == 10.0


def test_collection_reports_cover_the_exported_sales(spark, sf001, scratch):
    values = analysis.collection_reports(spark, sf001, scratch).collect()
    found = {(r.report, r.group_key, r.measure): r.value for r in values}
    assert len(found) == len(values) and all(r.group_key is not None for r in values)
    sold = valid_sales(ingest.ingest_to_parquet(spark, sf001))
    expected = {r.region: r.n for r in sold.groupBy("region").agg(F.count("*").alias("n")).collect()}
    regions = {k[1]: v for k, v in found.items() if k[0] == "region_stats" and k[2] == "sale_count"}
    # The export turns commas in texts into semicolons; regions hold none.
    assert regions == expected
    again = analysis.curated_reports(spark, sf001, f"{scratch}/again", raw_zone=f"{scratch}/raw")
    rows = {r.report: r.rows for r in again.collect()}
    assert len(rows) == 9 and rows["region_stats"] == len(expected)
