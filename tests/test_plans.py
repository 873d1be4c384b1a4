"""Physical plans: filters and column pruning reach the scan, top-k reports
avoid a full sort, and reports run without Python evaluation."""

from __future__ import annotations

from tillroll.operators import reports as R
from tillroll.sources.tables import sale_records


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scan_lines(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan parquet" in line]


def test_validity_filter_is_pushed_to_the_scan(spark, sf001):
    plan = plan_of(R.category_stats(sale_records(spark, sf001)))
    (scan,) = scan_lines(plan)
    assert "GreaterThan(total_amount,0.0)" in scan
    assert "ReadSchema: struct<quantity:int,total_amount:double,category:string>" in scan


def test_customer_ranking_reads_two_columns(spark, sf001):
    plan = plan_of(R.customer_totals(sale_records(spark, sf001)))
    (scan,) = scan_lines(plan)
    assert "ReadSchema: struct<user_id:string,total_amount:double>" in scan


def test_top_k_without_full_sort(spark, sf001):
    plan = plan_of(R.top_customers(sale_records(spark, sf001)))
    assert "TakeOrderedAndProject" in plan


def test_reports_run_without_python(spark, sf001):
    df = sale_records(spark, sf001)
    for report in (R.category_stats, R.age_analysis, R.daily_series, R.calendar_trends,
                   R.customer_leaderboard, R.global_stats, R.category_share):
        plan = plan_of(report(df))
        assert "Python" not in plan and "ArrowEval" not in plan, report.__name__


def test_grouped_reports_aggregate_before_the_shuffle(spark, sf001):
    plan = plan_of(R.region_stats(sale_records(spark, sf001)))
    assert "partial_count" in plan and "Exchange hashpartitioning" in plan


def test_no_cross_products(spark, sf001):
    from tillroll.operators import customers as C
    from tillroll.operators import explore as X
    from tillroll.operators import forecast as FC
    from tillroll.operators import freshness as FR
    from tillroll.operators import patterns as PT

    df = sale_records(spark, sf001)
    rfm = C.customer_rfm(df)
    for result in (R.category_share(df), rfm, C.customer_segments(rfm), FC.forecast_revenue(df),
                   FC.backtest(df), FC.backtest(df, series="category"), PT.weekly_rhythm(df),
                   PT.seasonal_categories(df), X.describe_numeric(df), FR.capture_latency(df)):
        plan = plan_of(result)
        assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
