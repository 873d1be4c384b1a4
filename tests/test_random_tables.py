"""Differential test: random small tables with odd rows (nulls, NaN, empty and
padded text, repeated keys, bad dates), every report against its reference
SQL in DuckDB. The rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows, rows_of, sql_rows
from tillroll.plans import explore, insights, records, reports
from tillroll.schema import RECORD_SCHEMA

ARROW_TYPES = {"string": pa.string(), "int": pa.int32(), "double": pa.float64(),
               "boolean": pa.bool_(), "timestamp_ntz": pa.timestamp("us")}
ARROW_SCHEMA = pa.schema([(f.name, ARROW_TYPES[f.dataType.simpleString()]) for f in RECORD_SCHEMA])

texts = st.sampled_from(["Home", "home", " Home", "", "Unknown", None, "Café", "Café"])
ids = st.sampled_from(["U1", "U2", "u1", "U1 ", None])
amounts = st.one_of(
    st.none(), st.just(math.nan), st.sampled_from([0.0, -5.5, 0.01, 19.99, 1e6, 2.675]),
    st.floats(min_value=-1000, max_value=1000, allow_nan=False).map(lambda x: round(x, 2)),
)
dates = st.sampled_from(["2024-03-05", "2024-03-05T10:00:00", "2023-02-30", "05/03/2024", "oops", "", None,
                         "2022-12-31 23:59", "2024-02-29"])
row = st.fixed_dictionaries({
    "sale_id": st.sampled_from(["a", "b", "c", "d"]),
    "user_id": ids,
    "product_id": st.sampled_from(["P1", "P2", None]),
    "product_name": texts,
    "quantity": st.one_of(st.none(), st.integers(-2, 60)),
    "total_amount": amounts,
    "discount_amount": amounts,
    "sale_date": dates,
    "category": texts,
    "region": texts,
    "payment_method": texts,
    "customer_age": st.one_of(st.none(), st.sampled_from([0, 17, 24, 25, 64, 65, 130, 999])),
    "customer_gender": st.sampled_from(["F", "f", " F", "", None]),
    "discount_applied": st.one_of(st.none(), st.booleans()),
    "store_id": st.sampled_from(["ST1", "ST2", None]),
    "minute": st.integers(0, 10_000),
})

JOBS = [
    (reports.category_stats, reports.CATEGORY_STATS_SQL),
    (reports.region_stats, reports.REGION_STATS_SQL),
    (reports.age_analysis, reports.AGE_ANALYSIS_SQL),
    (reports.gender_stats, reports.GENDER_STATS_SQL),
    (reports.discount_stats, reports.DISCOUNT_STATS_SQL),
    (reports.daily_stats, reports.DAILY_STATS_SQL),
    (reports.customer_spend, reports.CUSTOMER_SPEND_SQL),
    (reports.daily_series, reports.DAILY_SERIES_SQL),
    (reports.calendar_trends, reports.CALENDAR_TRENDS_SQL),
    (reports.category_detail, reports.CATEGORY_DETAIL_SQL),
    (reports.category_share, reports.CATEGORY_SHARE_SQL),
    (reports.top_products, reports.TOP_PRODUCTS_SQL),
    (reports.customer_leaderboard, reports.CUSTOMER_LEADERBOARD_SQL),
    (reports.overview_kpis, reports.OVERVIEW_KPIS_SQL),
    (reports.global_stats, reports.GLOBAL_STATS_SQL),
    (explore.describe_numeric, explore.DESCRIBE_NUMERIC_SQL),
    (explore.page_rows, explore.PAGE_ROWS_SQL),
    (records.capture_duplicates, records.CAPTURE_DUPLICATES_SQL),
    (insights.customer_rfm, insights.CUSTOMER_RFM_SQL),
]


def write_table(rows, folder):
    out = []
    for r in rows:
        r = dict(r)
        r["exported_at"] = dt.datetime(2024, 1, 1) + dt.timedelta(minutes=r.pop("minute"))
        out.append(r)
    table = pa.Table.from_pylist(out, schema=ARROW_SCHEMA)
    pq.write_table(table, os.path.join(folder, "sale_records.parquet"))


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=0, max_size=40))
def test_reports_agree_with_reference_sql(spark, rows):
    folder = tempfile.mkdtemp(prefix="tillroll-random-")
    write_table(rows, folder)
    con = duck_over_records(folder)
    for job, sql in JOBS:
        got = rows_of(job(spark, folder))
        expected = sql_rows(con, sql)
        assert_same_rows(got, expected)


def duck_over_records(folder):
    import duckdb

    con = duckdb.connect()
    # Loaded into a table: over a Parquet view of a few rows, DuckDB can take
    # the file's column statistics (which leave NaN out) to fold isnan() away.
    con.execute(f"CREATE TABLE sale_records AS SELECT * FROM read_parquet('{folder}/sale_records.parquet')")
    return con


