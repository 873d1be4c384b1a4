"""Jobs over the captures of sale documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import current as C
from tillroll.session import work_dir
from tillroll.sources.tables import sale_records


def current_sales(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge every capture into the current-state table keyed by sale_id at
    ``table_dir`` and return the table. Merging the same captures again
    changes nothing (see :func:`tillroll.operators.current.merge_latest`)."""
    table_dir = table_dir or work_dir(spark, "current_sales")
    C.merge_latest(spark, sale_records(spark, data_dir), table_dir)
    return C.read_current(spark, table_dir)


def capture_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale documents captured more than once, with captures and versions."""
    return C.capture_duplicates(sale_records(spark, data_dir))


_ALL = (
    "sale_id, user_id, product_id, product_name, quantity, unit_price, total_amount, sale_date, "
    "category, store_id, payment_method, region, customer_age, customer_gender, discount_applied, "
    "discount_amount, shipping_cost, tax_amount, created_at, updated_at, exported_at"
)
_CONTENT = _ALL.replace("sale_id, ", "").replace(", exported_at", "")

# Reference SQL (DuckDB): the latest capture of each document.
CURRENT_SALES_SQL = (
    f"SELECT DISTINCT ON (sale_id) {_ALL} FROM sale_records ORDER BY sale_id, exported_at DESC"
)
# Reference SQL (DuckDB): documents captured more than once.
CAPTURE_DUPLICATES_SQL = (
    "SELECT sale_id, count(*) AS captures, count(DISTINCT row(" + _CONTENT + ")) AS versions, "
    "min(exported_at) AS first_exported_at, max(exported_at) AS last_exported_at "
    "FROM sale_records GROUP BY sale_id HAVING count(*) >= 2"
)
