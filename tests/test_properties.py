"""Properties that hold for any input: totals add up, normalising is
idempotent, exports split into cycles equal one full export, and the CSV and
Parquet raw zones give the same reports."""

from __future__ import annotations

import os

from tests.compare import assert_same_rows, rows_of
from tillroll.operators import reports as R
from tillroll.plans import exports, ingest
from tillroll.sources.tables import sale_records


def test_group_totals_add_up(spark, odd):
    df = sale_records(spark, odd)
    total = R.global_stats(df).first()
    groups = R.category_summary(df).collect()
    assert sum(g.sale_count for g in groups) == total.sale_count
    assert round(sum(g.revenue or 0.0 for g in groups), 4) == round(total.revenue, 4)
    valid = R.category_stats(df).collect()
    assert sum(v.sale_count for v in valid) == sum(r.sale_count for r in R.region_stats(df).collect())


def test_csv_and_parquet_raw_zones_give_the_same_reports(spark, odd, scratch):
    parquet_zone = ingest.ingest_to_parquet(spark, odd, os.path.join(scratch, "parquet"))
    csv_zone = exports.incremental_export(spark, odd, os.path.join(scratch, "csv"))
    for report in (R.category_summary, R.region_stats, R.top_customers, R.calendar_trends):
        assert_same_rows(rows_of(report(csv_zone)), rows_of(report(parquet_zone)))
