"""Streaming jobs over the captures table: each runs its stream over what is
there (available-now trigger) and returns the view read from its changelog.
Started again on the same checkpoint, a stream resumes where it stopped."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.records import CURRENT_SALES_SQL
from tillroll.plans.reports import CATEGORY_SUMMARY_SQL
from tillroll.plans.sql_fragments import SALE_DAY, VALID
from tillroll.sources.tables import stream_path
from tillroll.session import cluster_cores, state_partitions, work_dir
from tillroll.streaming import live as L


CAPTURES = "sale_records"


def _run(spark: SparkSession, start: Callable[[], object]) -> None:
    """Run to the end of the input. State is spread over as many partitions
    as the cluster has cores."""
    with state_partitions(spark, cluster_cores(spark)):
        queries = start()
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()


def streaming_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running sales and revenue per category from the capture stream."""
    base = work_dir(spark, "category_totals")
    _run(spark, lambda: L.start_category_totals(
        L.capture_stream(spark, stream_path(data_dir, CAPTURES)), f"{base}/out", f"{base}/checkpoint", available_now=True))
    return L.read_category_totals(spark, f"{base}/out")


def streaming_current_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of each sale document from the capture stream."""
    base = work_dir(spark, "current_stream")
    _run(spark, lambda: L.start_current_sales(
        L.capture_stream(spark, stream_path(data_dir, CAPTURES)), f"{base}/out", f"{base}/checkpoint", available_now=True))
    return L.read_current_sales(spark, f"{base}/out")


def streaming_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily valid revenue of on-time captures, with late captures counted apart."""
    base = work_dir(spark, "daily_revenue")
    _run(spark, lambda: L.start_daily_revenue(
        L.capture_stream(spark, stream_path(data_dir, CAPTURES)), f"{base}/out", f"{base}/checkpoint", available_now=True))
    return L.read_daily_revenue(spark, f"{base}/out")


# Reference SQL (DuckDB).
STREAMING_CATEGORY_TOTALS_SQL = CATEGORY_SUMMARY_SQL
STREAMING_CURRENT_SALES_SQL = CURRENT_SALES_SQL
STREAMING_DAILY_REVENUE_SQL = (
    "WITH v AS (SELECT " + SALE_DAY + " AS sale_day, exported_at, total_amount FROM sale_records "
    "WHERE " + VALID + "), d AS (SELECT *, exported_at >= CAST(sale_day + INTERVAL 8 DAY "
    "AS TIMESTAMP) AS late FROM v WHERE sale_day IS NOT NULL) "
    "SELECT sale_day, count(*) FILTER (WHERE NOT late) AS sale_count, "
    "COALESCE(CAST(sum(CAST(total_amount AS DECIMAL(18,4))) FILTER (WHERE NOT late) AS DOUBLE), "
    "0.0) AS revenue, count(*) FILTER (WHERE late) AS late_count FROM d GROUP BY sale_day"
)
