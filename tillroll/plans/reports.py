"""Report jobs over the typed raw zone (``sale_records``).

Each job reads the whole table, builds the report with
:mod:`tillroll.operators.reports`, stores it where the report is meant to be
stored, and returns it. Reports of the curated zone are stored as
tab-separated text without a header; analysis reports as Parquet, replacing
an earlier copy. ``out_dir`` defaults to a fresh folder under the cluster's
shared folder (``spark.checkpoint.dir``).

The ``*_SQL`` constants state each report in SQL over the raw tables, for
comparison in tests.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import reports as R
from tillroll.operators.measures import key_order, ranking_order
from tillroll.plans.sql_fragments import AMOUNT, AVG_SALE, REVENUE, SALE_DAY, VALID, round_cents
from tillroll.session import shared_root, work_dir
from tillroll.sinks.files import write_delimited, write_result
from tillroll.sources.tables import sale_records


def _stored_tsv(
    report: Callable[[DataFrame], DataFrame], name: str
) -> Callable[..., DataFrame]:
    def job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
        target = f"{out_dir or work_dir(spark, 'curated')}/{name}"
        # Computed once: text loses the difference between null and empty
        # text, so the typed report is checkpointed, stored from there and
        # returned from there.
        shared_root(spark)
        result = report(sale_records(spark, data_dir)).checkpoint(eager=True)
        write_delimited(result, target)
        return result

    job.__name__ = f"{report.__name__}_job"
    job.__doc__ = f"{report.__doc__}\n\nStored as tab-separated text in ``<out_dir>/{name}``."
    return job


def _stored_parquet(
    report: Callable[[DataFrame], DataFrame], name: str, order: Callable[[], list]
) -> Callable[..., DataFrame]:
    def job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
        result = report(sale_records(spark, data_dir))
        target = f"{out_dir or work_dir(spark, 'analysis')}/{name}"
        write_result(result, target)
        return spark.read.parquet(target).orderBy(*order())

    job.__name__ = f"{report.__name__}_job"
    job.__doc__ = f"{report.__doc__}\n\nSaved as Parquet in ``<out_dir>/{name}``, read back."
    return job


def _plain(report: Callable[[DataFrame], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return report(sale_records(spark, data_dir))

    job.__name__ = f"{report.__name__}_job"
    job.__doc__ = report.__doc__
    return job


# Curated reports over valid sales, stored as tab-separated text.
category_stats = _stored_tsv(R.category_stats, "category_stats")
region_stats = _stored_tsv(R.region_stats, "region_stats")
payment_stats = _stored_tsv(R.payment_stats, "payment_stats")
age_analysis = _stored_tsv(R.age_analysis, "age_analysis")
gender_stats = _stored_tsv(R.gender_stats, "gender_stats")
discount_stats = _stored_tsv(R.discount_stats, "discount_stats")
daily_stats = _stored_tsv(R.daily_stats, "daily_stats")
customer_spend = _stored_tsv(R.customer_spend, "top_users")
store_ranking = _stored_tsv(R.store_ranking, "top_stores")

# Analysis reports saved as Parquet.
category_summary = _stored_parquet(
    R.category_summary, "category_summary", lambda: ranking_order("revenue", ["category"])
)
category_detail = _stored_parquet(
    R.category_detail, "category_detail", lambda: ranking_order("revenue", ["category"])
)
top_products = _stored_parquet(
    R.top_products, "top_products", lambda: ranking_order("revenue", ["product_name"])
)
active_customers = _stored_parquet(
    R.active_customers, "active_customers", lambda: ranking_order("revenue", ["user_id"])
)
calendar_trends = _stored_parquet(
    R.calendar_trends, "calendar_trends", lambda: key_order(["year", "month", "day_of_week"])
)

# Reports returned to the caller.
category_share = _plain(R.category_share)
top_product_categories = _plain(R.top_product_categories)
top_product_revenue = _plain(R.top_product_revenue)
product_ranking = _plain(R.product_ranking)
top_customers = _plain(R.top_customers)
customer_leaderboard = _plain(R.customer_leaderboard)
customer_totals = _plain(R.customer_totals)
row_count = _plain(R.row_count)
overview_kpis = _plain(R.overview_kpis)
global_stats = _plain(R.global_stats)
daily_series = _plain(R.daily_series)
monthly_category_trend = _plain(R.monthly_category_trend)


def report_totals(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Row count and revenue total of the top-k customers by revenue."""
    records = sale_records(spark, data_dir)
    return R.report_totals(R.customer_totals(records).limit(k))


# Reference SQL (DuckDB) for the reports above.

_VALID_GROUP = (
    "SELECT {key}, count(*) AS sale_count, " + REVENUE + " AS revenue, "
    + AVG_SALE + " AS avg_sale{extra} FROM sale_records WHERE " + VALID + " GROUP BY ALL"
)

CATEGORY_STATS_SQL = (
    "SELECT category, count(*) AS sale_count, " + REVENUE + " AS revenue, "
    + AVG_SALE + " AS avg_sale, CAST(sum(quantity) AS BIGINT) AS units, "
    "avg(quantity) AS avg_units FROM sale_records WHERE " + VALID + " GROUP BY category"
)
REGION_STATS_SQL = _VALID_GROUP.format(
    key="region", extra=", count(DISTINCT user_id) AS customers"
)
PAYMENT_STATS_SQL = _VALID_GROUP.format(key="payment_method", extra="")
AGE_ANALYSIS_SQL = (
    "SELECT CASE WHEN customer_age < 25 THEN '18-24' WHEN customer_age < 35 THEN '25-34' "
    "WHEN customer_age < 45 THEN '35-44' WHEN customer_age < 55 THEN '45-54' "
    "WHEN customer_age < 65 THEN '55-64' WHEN customer_age >= 65 THEN '65+' END AS age_group, "
    "count(*) AS sale_count, " + REVENUE + " AS revenue, " + AVG_SALE + " AS avg_sale, "
    "count(DISTINCT user_id) AS customers FROM sale_records WHERE " + VALID + " GROUP BY ALL"
)
GENDER_STATS_SQL = _VALID_GROUP.format(
    key="customer_gender AS gender", extra=", count(DISTINCT user_id) AS customers"
)
DISCOUNT_STATS_SQL = (
    "SELECT discount_applied, count(*) AS sale_count, " + REVENUE + " AS revenue, "
    "CAST(sum(CAST(CASE WHEN isnan(discount_amount) THEN NULL ELSE discount_amount END "
    "AS DECIMAL(18,4))) AS DOUBLE) AS discount_total, "
    "CAST(sum(CAST(CASE WHEN isnan(discount_amount) THEN NULL ELSE discount_amount END "
    "AS DECIMAL(18,4))) AS DOUBLE) / count(CASE WHEN isnan(discount_amount) THEN NULL "
    "ELSE discount_amount END) AS avg_discount "
    "FROM sale_records WHERE " + VALID + " GROUP BY discount_applied"
)
DAILY_STATS_SQL = _VALID_GROUP.format(
    key="sale_date", extra=", count(DISTINCT user_id) AS customers"
)
CUSTOMER_SPEND_SQL = (
    "SELECT user_id, " + REVENUE + " AS revenue, count(*) AS sale_count, " + AVG_SALE
    + " AS avg_sale, CAST(sum(quantity) AS BIGINT) AS units FROM sale_records WHERE "
    + VALID + " GROUP BY user_id ORDER BY revenue DESC NULLS LAST, user_id ASC NULLS LAST"
)
STORE_RANKING_SQL = (
    "SELECT store_id, count(*) AS sale_count, " + REVENUE + " AS revenue, " + AVG_SALE
    + " AS avg_sale, count(DISTINCT user_id) AS customers FROM sale_records WHERE "
    + VALID + " GROUP BY store_id ORDER BY revenue DESC NULLS LAST, store_id ASC NULLS LAST"
)
CATEGORY_SUMMARY_SQL = (
    "SELECT category, count(*) AS sale_count, " + REVENUE + " AS revenue, " + AVG_SALE
    + " AS avg_sale FROM sale_records GROUP BY category "
    "ORDER BY revenue DESC NULLS LAST, category ASC NULLS LAST"
)
CATEGORY_DETAIL_SQL = (
    "SELECT category, count(*) AS sale_count, " + REVENUE + " AS revenue, " + AVG_SALE
    + " AS avg_sale, max(" + AMOUNT + ") AS max_sale, CAST(sum(quantity) AS BIGINT) AS units "
    "FROM sale_records GROUP BY category ORDER BY revenue DESC NULLS LAST, category ASC NULLS LAST"
)
CATEGORY_REVENUE_SQL = (
    "SELECT category, count(*) AS sale_count, " + REVENUE + " AS revenue FROM sale_records "
    "GROUP BY category ORDER BY revenue DESC NULLS LAST, category ASC NULLS LAST"
)
CATEGORY_COUNT_SQL = "SELECT category, count(*) AS sale_count FROM sale_records GROUP BY category"
CATEGORY_SHARE_SQL = (
    "WITH g AS (SELECT category, COALESCE(" + REVENUE + ", 0.0) AS revenue FROM sale_records "
    "WHERE category IS NOT NULL GROUP BY category), "
    "t AS (SELECT CAST(sum(CAST(revenue AS DECIMAL(28,4))) AS DOUBLE) AS total FROM g) "
    "SELECT category, revenue, CASE WHEN total = 0 THEN NULL ELSE revenue / total END AS share "
    "FROM g, t"
)
TOP_PRODUCT_CATEGORIES_SQL = (
    "SELECT product_name, category, count(*) AS sale_count, " + REVENUE + " AS revenue "
    "FROM sale_records GROUP BY product_name, category ORDER BY revenue DESC NULLS LAST, "
    "product_name ASC NULLS LAST, category ASC NULLS LAST LIMIT 10"
)
TOP_PRODUCTS_SQL = (
    "SELECT product_name, count(*) AS sale_count, CAST(sum(quantity) AS BIGINT) AS units, "
    + REVENUE + " AS revenue, " + AVG_SALE + " AS avg_sale FROM sale_records "
    "GROUP BY product_name ORDER BY revenue DESC NULLS LAST, product_name ASC NULLS LAST LIMIT 10"
)
TOP_PRODUCT_REVENUE_SQL = (
    "SELECT product_name, COALESCE(" + REVENUE + ", 0.0) AS revenue FROM sale_records "
    "WHERE product_name IS NOT NULL GROUP BY product_name "
    "ORDER BY revenue DESC NULLS LAST, product_name ASC NULLS LAST LIMIT 5"
)
PRODUCT_RANKING_SQL = (
    "SELECT product_name, count(*) AS sale_count, " + REVENUE + " AS revenue FROM sale_records "
    "GROUP BY product_name ORDER BY revenue DESC NULLS LAST, product_name ASC NULLS LAST"
)
TOP_CUSTOMERS_SQL = (
    "SELECT user_id, count(*) AS sale_count, " + REVENUE + " AS revenue, " + AVG_SALE
    + " AS avg_sale FROM sale_records GROUP BY user_id "
    "ORDER BY revenue DESC NULLS LAST, user_id ASC NULLS LAST LIMIT 10"
)
ACTIVE_CUSTOMERS_SQL = (
    "SELECT user_id, count(*) AS sale_count, " + REVENUE + " AS revenue, " + AVG_SALE
    + " AS avg_sale, count(DISTINCT category) AS categories FROM sale_records GROUP BY user_id "
    "ORDER BY revenue DESC NULLS LAST, user_id ASC NULLS LAST LIMIT 20"
)
CUSTOMER_LEADERBOARD_SQL = (
    "WITH g AS (SELECT user_id, sum(CAST(" + AMOUNT + " AS DECIMAL(18,4))) AS s, count("
    + AMOUNT + ") AS n FROM sale_records WHERE user_id IS NOT NULL GROUP BY user_id) "
    "SELECT user_id, " + round_cents("COALESCE(CAST(s AS DOUBLE), 0.0)") + " AS revenue, "
    "n AS sale_count, CASE WHEN n = 0 THEN NULL ELSE "
    + round_cents("CAST(s AS DOUBLE) / n") + " END AS avg_sale FROM g "
    "ORDER BY revenue DESC, user_id ASC"
)
CUSTOMER_TOTALS_SQL = (
    "SELECT user_id, " + REVENUE + " AS revenue FROM sale_records GROUP BY user_id "
    "ORDER BY revenue DESC NULLS LAST, user_id ASC NULLS LAST"
)
REPORT_TOTALS_SQL = (
    "WITH r AS (SELECT user_id, " + REVENUE + " AS revenue FROM sale_records GROUP BY user_id "
    "ORDER BY revenue DESC NULLS LAST, user_id ASC NULLS LAST LIMIT 10) "
    "SELECT count(*) AS report_rows, "
    "COALESCE(CAST(sum(CAST(revenue AS DECIMAL(28,4))) AS DOUBLE), 0.0) AS report_revenue FROM r"
)
ROW_COUNT_SQL = "SELECT count(*) AS sale_count FROM sale_records"
OVERVIEW_KPIS_SQL = (
    "SELECT count(*) AS sale_count, COALESCE(" + REVENUE + ", 0.0) AS revenue, COALESCE("
    + AVG_SALE + ", 0.0) AS avg_sale, count(DISTINCT user_id) AS customers FROM sale_records"
)
GLOBAL_STATS_SQL = (
    "SELECT count(*) AS sale_count, " + REVENUE + " AS revenue, " + AVG_SALE + " AS avg_sale, "
    "count(DISTINCT user_id) AS customers, count(DISTINCT product_name) AS products, "
    "count(DISTINCT category) AS categories FROM sale_records"
)
DAILY_SERIES_SQL = (
    "SELECT " + SALE_DAY + " AS sale_day, "
    + round_cents("COALESCE(" + REVENUE + ", 0.0)") + " AS revenue, count("
    + AMOUNT + ") AS sale_count FROM sale_records WHERE (" + SALE_DAY + ") IS NOT NULL "
    "GROUP BY 1 ORDER BY 1"
)
CALENDAR_TRENDS_SQL = (
    "WITH d AS (SELECT *, " + SALE_DAY + " AS sale_day FROM sale_records) "
    "SELECT CAST(year(sale_day) AS INTEGER) AS year, CAST(month(sale_day) AS INTEGER) AS month, "
    "CAST(dayofweek(sale_day) + 1 AS INTEGER) AS day_of_week, count(*) AS sale_count, "
    + REVENUE + " AS revenue, " + AVG_SALE + " AS avg_sale FROM d GROUP BY 1, 2, 3 "
    "ORDER BY 1 NULLS LAST, 2 NULLS LAST, 3 NULLS LAST"
)
MONTHLY_CATEGORY_TREND_SQL = (
    "WITH d AS (SELECT *, " + SALE_DAY + " AS sale_day FROM sale_records) "
    "SELECT CAST(year(sale_day) AS INTEGER) AS year, CAST(month(sale_day) AS INTEGER) AS month, "
    "category, count(*) AS sale_count, " + REVENUE + " AS revenue, " + AVG_SALE
    + " AS avg_sale FROM d WHERE sale_day IS NOT NULL GROUP BY 1, 2, 3"
)
