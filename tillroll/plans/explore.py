"""Dashboard exploration jobs over the typed raw zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import explore as X
from tillroll.plans.sql_fragments import AMOUNT
from tillroll.sources.tables import sale_records

# The dashboard's example filter: one category and an inclusive amount range.
EXAMPLE_CATEGORY = "Electronics"
EXAMPLE_LO = 50.0
EXAMPLE_HI = 500.0


def filtered_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows matching the example dashboard filters, all columns as stored."""
    return X.filtered_sales(sale_records(spark, data_dir), EXAMPLE_CATEGORY, EXAMPLE_LO, EXAMPLE_HI)


def filter_match_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows pass the example filters, beside all rows."""
    return X.filter_match_count(
        sale_records(spark, data_dir), EXAMPLE_CATEGORY, EXAMPLE_LO, EXAMPLE_HI
    )


def head_rows(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ten rows by sale_id, then capture time."""
    return X.head_rows(sale_records(spark, data_dir), n)


def page_rows(spark: SparkSession, data_dir: str, offset: int = 20, size: int = 10) -> DataFrame:
    """Rows 21 to 30 by sale_id, then capture time."""
    return X.page_rows(sale_records(spark, data_dir), offset, size)


def distinct_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every category value as stored."""
    return X.distinct_categories(sale_records(spark, data_dir))


def max_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest amount in the table."""
    return X.max_amount(sale_records(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Description of each numeric column over rows with an amount in [0, max]."""
    return X.describe_numeric(sale_records(spark, data_dir))


# Reference SQL (DuckDB).
_ALL = (
    "sale_id, user_id, product_id, product_name, quantity, unit_price, total_amount, sale_date, "
    "category, store_id, payment_method, region, customer_age, customer_gender, discount_applied, "
    "discount_amount, shipping_cost, tax_amount, created_at, updated_at, exported_at"
)
FILTERED_SALES_SQL = (
    f"SELECT {_ALL} FROM sale_records WHERE category = 'Electronics' AND total_amount >= 50.0 "
    "AND total_amount <= 500.0 AND NOT isnan(total_amount)"
)
FILTER_MATCH_COUNT_SQL = (
    "SELECT count(*) FILTER (WHERE category = 'Electronics' AND total_amount >= 50.0 AND "
    "total_amount <= 500.0 AND NOT isnan(total_amount)) AS matched, count(*) AS total "
    "FROM sale_records"
)
HEAD_ROWS_SQL = f"SELECT {_ALL} FROM sale_records ORDER BY sale_id, exported_at LIMIT 10"
PAGE_ROWS_SQL = f"SELECT {_ALL} FROM sale_records ORDER BY sale_id, exported_at LIMIT 10 OFFSET 20"
DISTINCT_CATEGORIES_SQL = "SELECT DISTINCT category FROM sale_records"
MAX_AMOUNT_SQL = f"SELECT max({AMOUNT}) AS max_amount FROM sale_records"
DESCRIBE_NUMERIC_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, "
    f"stddev_samp({c}) AS stddev, CAST(min({c}) AS DOUBLE) AS min, "
    f"quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, "
    f"quantile_cont({c}, 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max FROM sale_records "
    "WHERE total_amount >= 0 AND NOT isnan(total_amount)"
    for c in (
        "quantity", "unit_price", "total_amount", "customer_age",
        "discount_amount", "shipping_cost", "tax_amount",
    )
)
