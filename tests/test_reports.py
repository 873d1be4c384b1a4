"""Report semantics on small tables built here."""

from __future__ import annotations

import math

import pytest

from tests.rows import inline_records, records, seed_records
from tillroll.functions.dates import sale_day
from tillroll.functions.money import round_cents
from tillroll.operators import explore as X
from tillroll.operators import reports as R
from tillroll.plans.analysis import run_named_analysis


def by_key(df, key):
    return {r[key]: r for r in df.collect()}


def test_seed_global_stats(spark):
    r = R.global_stats(seed_records(spark)).first()
    assert (r.sale_count, r.customers, r.products, r.categories) == (10, 5, 10, 3)
    assert r.revenue == pytest.approx(6049.86)
    assert r.avg_sale == pytest.approx(604.986)


def test_seed_category_detail(spark):
    rows = R.category_detail(seed_records(spark)).collect()
    assert [r.category for r in rows] == ["Electronics", "Sports", "Clothing"]
    e, s, c = rows
    assert (e.sale_count, e.revenue, e.max_sale, e.units) == (5, 5399.95, 1999.99, 5)
    assert e.avg_sale == pytest.approx(1079.99)
    assert (s.sale_count, s.revenue, s.max_sale, s.units) == (3, 399.96, 259.98, 4)
    assert (c.sale_count, c.revenue, c.max_sale, c.units) == (2, 249.95, 159.98, 5)


def test_seed_active_customers(spark):
    rows = R.active_customers(seed_records(spark)).collect()
    assert [(r.user_id, r.sale_count, r.revenue, r.categories) for r in rows] == [
        ("U004", 1, 1999.99, 1),
        ("U001", 3, 1609.96, 2),
        ("U002", 3, 1179.95, 3),
        ("U003", 2, 959.97, 2),
        ("U005", 1, 299.99, 1),
    ]


def test_seed_calendar_trends_by_weekday(spark):
    rows = R.calendar_trends(seed_records(spark)).collect()
    assert [(r.year, r.month) for r in rows] == [(2024, 1)] * 7
    assert [r.day_of_week for r in rows] == [1, 2, 3, 4, 5, 6, 7]
    assert [r.revenue for r in rows] == [49.99, 1459.97, 1299.98, 349.97, 799.99, 89.97, 1999.99]


def test_seed_describe_total_amount(spark):
    row = by_key(X.describe_numeric(seed_records(spark)), "column_name")["total_amount"]
    assert row["count"] == 10
    assert row["stddev"] == pytest.approx(655.886711, abs=1e-6)
    assert (row["min"], row["max"]) == (49.99, 1999.99)
    assert row["q25"] == pytest.approx(107.4875)
    assert row["q50"] == pytest.approx(279.985)
    assert row["q75"] == pytest.approx(949.99)


def test_inline_example_published_values(spark):
    df = inline_records(spark)
    summary = [(r.category, r.revenue) for r in R.category_summary(df).collect()]
    assert summary == [("electronics", 4000.0), ("clothing", 95.0), ("books", 55.0)]
    ranking = [(r.product_name, r.revenue) for r in R.product_ranking(df).collect()]
    assert ranking == [("laptop", 2400.0), ("phone", 1600.0), ("shirt", 95.0), ("book", 55.0)]
    customers = [(r.user_id, r.revenue) for r in R.top_customers(df, None).collect()]
    assert customers == [("user2", 2045.0), ("user1", 2025.0), ("user3", 80.0)]
    g = R.global_stats(df).first()
    assert (g.sale_count, g.revenue, g.avg_sale, g.customers, g.products, g.categories) == (
        8, 4150.0, 518.75, 3, 4, 3)


def test_only_positive_amounts_are_valid(spark):
    df = records(spark, [{"category": "c", "total_amount": a} for a in [-1.0, 0.0, None, math.nan, 0.01]])
    rows = R.category_stats(df).collect()
    assert [(r.category, r.sale_count, r.revenue) for r in rows] == [("c", 1, 0.01)]


def test_one_customer_three_sales_in_a_region(spark):
    df = records(spark, [{"region": "r", "user_id": "u", "total_amount": 2.0}] * 3)
    r = R.region_stats(df).first()
    assert (r.sale_count, r.customers) == (3, 1)


def test_round_cents_half_to_even_on_scaled_double(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (0.545,), (2.675,)], "x double")
    got = [r[0] for r in df.select(round_cents("x")).collect()]
    assert got == [0.12, 1.01, 0.55, 2.68]


def test_sale_day_parsing(spark):
    texts = [
        "2024-03-05", "2024-03-05T10:00:00", "2024-03-05 10:00", "05/03/2024", "2023-02-30",
        "2024-13-01", "oops", "", None, "2024-03-05\n", "2024-03-05x",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "sale_date string")
    days = [r[0] for r in df.select(sale_day("sale_date")).collect()]
    import datetime as dt

    d = dt.date(2024, 3, 5)
    assert days == [d, d, d, None, None, None, None, None, None, None, None]


def test_null_keys_kept_or_dropped_by_report(spark):
    rows = [
        {"category": None, "user_id": None, "product_name": None, "total_amount": 5.0},
        {"category": "a", "user_id": "u1", "product_name": "p", "total_amount": 3.0},
    ]
    df = records(spark, rows)
    assert {r.category for r in R.category_summary(df).collect()} == {None, "a"}
    assert {r.user_id for r in R.top_customers(df).collect()} == {None, "u1"}
    shares = R.category_share(df).collect()
    assert [(r.category, r.share) for r in shares] == [("a", 1.0)]
    assert [r.user_id for r in R.customer_leaderboard(df).collect()] == ["u1"]
    assert [r.product_name for r in R.top_product_revenue(df).collect()] == ["p"]
    assert R.overview_kpis(df).first().customers == 1


def test_empty_table(spark):
    df = records(spark, [])
    k = R.overview_kpis(df).first()
    assert (k.sale_count, k.revenue, k.avg_sale, k.customers) == (0, 0.0, 0.0, 0)
    g = R.global_stats(df).first()
    assert (g.sale_count, g.revenue, g.avg_sale, g.customers) == (0, None, None, 0)
    assert R.category_summary(df).count() == 0
    assert R.category_stats(df).count() == 0


def test_no_timestamp_column_and_bad_date(spark):
    df = records(spark, [{"sale_date": "oops", "total_amount": 1.0}])
    r = R.calendar_trends(df).first()
    assert (r.year, r.month, r.day_of_week, r.sale_count) == (None, None, None, 1)


def test_ties_at_the_cut_keep_the_lower_key(spark):
    rows = [{"user_id": u, "total_amount": 10.0} for u in ["b", "a", "c"]] + [
        {"user_id": "z", "total_amount": 20.0}
    ]
    top = [r.user_id for r in R.top_customers(records(spark, rows), 2).collect()]
    assert top == ["z", "a"]


def test_sums_do_not_depend_on_partitioning(spark):
    amounts = [0.1, 0.2, 0.3, 1e6 + 0.01, 7.77, 0.07] * 50
    rows = [{"user_id": f"u{i % 3}", "total_amount": a} for i, a in enumerate(amounts)]
    one = sorted(R.customer_totals(records(spark, rows, 1)).collect())
    seven = sorted(R.customer_totals(records(spark, rows, 7)).collect())
    assert one == seven


def test_unknown_report_name_is_an_error(spark):
    with pytest.raises(ValueError):
        run_named_analysis(seed_records(spark), "nonsense")


def test_named_report_default_is_category(spark):
    rows = run_named_analysis(seed_records(spark)).collect()
    assert [r.category for r in rows] == ["Electronics", "Sports", "Clothing"]


def test_filter_and_match_count(spark):
    rows = [
        {"category": "Electronics", "total_amount": 50.0},
        {"category": "Electronics", "total_amount": 500.0},
        {"category": "Electronics", "total_amount": 500.01},
        {"category": "electronics", "total_amount": 100.0},
        {"category": " Electronics", "total_amount": 100.0},
        {"category": "Electronics", "total_amount": math.nan},
        {"category": "Electronics", "total_amount": None},
    ]
    df = records(spark, rows)
    assert X.filtered_sales(df, "Electronics", 50.0, 500.0).count() == 2
    m = X.filter_match_count(df, "Electronics", 50.0, 500.0).first()
    assert (m.matched, m.total) == (2, 7)
    assert X.filtered_sales(df, None, 0.0, None).count() == 5


def test_head_and_page_rows_order(spark):
    rows = [{"sale_id": f"id{i % 5}", "total_amount": float(i)} for i in range(12)]
    df = records(spark, rows, 3)
    head = [(r.sale_id, r.total_amount) for r in X.head_rows(df, 3).collect()]
    assert head == [("id0", 0.0), ("id0", 5.0), ("id0", 10.0)]
    page = [(r.sale_id, r.total_amount) for r in X.page_rows(df, 10, 10).collect()]
    assert page == [("id4", 4.0), ("id4", 9.0)]
    assert X.page_rows(df, 20, 10).count() == 0
