"""Jobs that build the staging zone and what is kept up to date from the captures:
cleaned sales, their history and the monthly cube."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import cube as CB
from tillroll.operators import history as H
from tillroll.operators import restated as RS
from tillroll.operators.conformed import NEEDED, conform, sale_month
from tillroll.operators.current import latest_captures
from tillroll.plans.sql_fragments import CONFORMED, LATEST
from tillroll.session import cluster_cores, state_partitions, work_dir
from tillroll.sources.tables import sale_records, stream_path
from tillroll.streaming import live as L

CONFORMED_COLUMNS = [
    "sale_id", "user_id", "product_id", "store_id", "sale_day", "category", "region",
    "payment_method", "gender", "quantity", "total_amount", "problems",
]


def conformed_sales(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the current state of every sale and store it in ``out_dir``: accepted sales
    under ``zone=staging``, others with their problems under ``zone=quarantine``, both
    partitioned by month of sale. One job writes both zones, and a rerun replaces both.
    Returns all rows as stored."""
    out_dir = out_dir or work_dir(spark, "conformed")
    latest = latest_captures(sale_records(spark, data_dir).select(*NEEDED, "exported_at"))
    zone = F.when(F.col("problems") == "", "staging").otherwise("quarantine")
    rows = conform(latest).select(
        *CONFORMED_COLUMNS, zone.alias("zone"), F.date_format(sale_month(), "yyyy-MM").alias("sale_month")
    )
    places = ["zone", "sale_month"]
    rows.hint("rebalance", *places).write.mode("overwrite").partitionBy(*places).parquet(out_dir)
    return spark.read.parquet(out_dir).select(*CONFORMED_COLUMNS)


def sale_history(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Add every capture to the stored history at ``table_dir`` and return its versions:
    when each was valid, how many captures showed it and what changed with it. See
    :func:`tillroll.operators.history.sales_at` for the sales at a given time."""
    table_dir = table_dir or work_dir(spark, "sale_history")
    H.add_captures(spark, sale_records(spark, data_dir), table_dir)
    return H.read_history(spark, table_dir).select(
        "sale_id", "version", "valid_from", "valid_to",
        F.size("captured_at").cast("long").alias("captures"),
        "changed", "quantity", "total_amount", "payment_method",
    )


def sales_cube(
    spark: SparkSession, data_dir: str, table_dir: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Apply the stream of captures, batch by batch, to the monthly cube at ``table_dir``
    until all are in, and return the cube: sales, revenue and customers per month by
    region and category, with subtotals. Started again on the same checkpoint, it
    applies only what has arrived since."""
    base = work_dir(spark, "sales_cube")
    table_dir = table_dir or f"{base}/cube"
    captures = L.capture_stream(spark, stream_path(data_dir, "sale_records"))
    with state_partitions(spark, cluster_cores(spark)):
        query = L.start_sales_cube(captures, table_dir, checkpoint or f"{base}/checkpoint", available_now=True)
    query.awaitTermination()
    return CB.read_cube(spark, table_dir)


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each month's revenue changed after it was first reported."""
    return RS.revenue_restatements(sale_records(spark, data_dir))


# Reference SQL (DuckDB).
CONFORMED_SALES_SQL = f"SELECT {', '.join(CONFORMED_COLUMNS)} FROM ({CONFORMED})"

_CONTENT = [
    "user_id", "product_id", "product_name", "quantity", "unit_price", "total_amount", "sale_date",
    "category", "store_id", "payment_method", "region", "customer_age", "customer_gender",
    "discount_applied", "discount_amount", "shipping_cost", "tax_amount", "created_at", "updated_at",
]
SALE_HISTORY_SQL = (
    "WITH o AS (SELECT DISTINCT ON (sale_id, exported_at) * FROM sale_records), "
    "c AS (SELECT *, row_number() OVER w AS n, concat_ws(',', "
    + ", ".join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in _CONTENT)
    + ") AS diff FROM o WINDOW w AS (PARTITION BY sale_id ORDER BY exported_at)), "
    "v AS (SELECT *, sum(CASE WHEN n = 1 OR diff <> '' THEN 1 ELSE 0 END) OVER "
    "(PARTITION BY sale_id ORDER BY exported_at) AS version FROM c), "
    "g AS (SELECT sale_id, CAST(version AS INTEGER) AS version, min(exported_at) AS valid_from, "
    "count(*) AS captures, arg_min(CASE WHEN n = 1 THEN '' ELSE diff END, n) AS changed, "
    "min(n) AS n FROM v GROUP BY sale_id, version) "
    "SELECT sale_id, g.version, valid_from, lead(valid_from) OVER "
    "(PARTITION BY sale_id ORDER BY g.version) AS valid_to, captures, changed, "
    "c.quantity, c.total_amount, c.payment_method FROM g JOIN c USING (sale_id, n)"
)
SALES_CUBE_SQL = (
    f"WITH s AS (SELECT *, date_trunc('month', sale_day)::DATE AS sale_month FROM ({CONFORMED}) "
    "WHERE problems = ''), m AS (SELECT count(*) AS sale_count, "
    "CAST(sum(CAST(total_amount AS DECIMAL(18,4))) AS DOUBLE) AS revenue, "
    "count(DISTINCT user_id) AS customers, sale_month, region, category, "
    "grouping(region, category) AS g FROM s GROUP BY GROUPING SETS "
    "((sale_month, region, category), (sale_month, region), (sale_month, category), (sale_month))) "
    "SELECT CASE g WHEN 0 THEN 'detail' WHEN 1 THEN 'region' WHEN 2 THEN 'category' ELSE 'month' END "
    "AS level, sale_month, region, category, sale_count, revenue, customers FROM m"
)
# The state of every sale at the end of every month, compared with the month before.
REVENUE_RESTATEMENTS_SQL = (
    "WITH m AS (SELECT DISTINCT date_trunc('month', exported_at)::DATE AS known_month FROM sale_records), "
    "r AS (SELECT DISTINCT ON (known_month, sale_id) known_month, s.* FROM m JOIN sale_records s "
    "ON s.exported_at < known_month + INTERVAL 1 MONTH ORDER BY known_month, sale_id, exported_at DESC), "
    "c AS (" + CONFORMED.replace(f"({LATEST})", "r").replace("SELECT sale_id,", "SELECT known_month, sale_id,", 1)
    + "), a AS (SELECT known_month, sale_id, date_trunc('month', sale_day)::DATE AS sale_month, "
    "CAST(total_amount AS DECIMAL(18,4)) AS amount FROM c WHERE problems = ''), "
    "b AS (SELECT (SELECT min(m.known_month) FROM m WHERE m.known_month > a.known_month) AS known_month, "
    "sale_id, sale_month, amount FROM a), "
    "d AS (SELECT sale_month, known_month, count(*) AS changed_sales FROM a FULL JOIN "
    "(SELECT * FROM b WHERE known_month IS NOT NULL) b USING (known_month, sale_id, sale_month) "
    "WHERE a.amount IS DISTINCT FROM b.amount GROUP BY ALL), "
    "t AS (SELECT sale_month, known_month, count(*) AS sale_count, sum(amount) AS revenue FROM a GROUP BY ALL), "
    "p AS (SELECT sale_month, known_month, sum(amount) AS revenue FROM b GROUP BY ALL) "
    "SELECT sale_month, known_month, changed_sales, COALESCE(sale_count, 0) AS sale_count, "
    "CAST(COALESCE(t.revenue, 0) AS DOUBLE) AS revenue, "
    "CAST(COALESCE(t.revenue, 0) - COALESCE(p.revenue, 0) AS DOUBLE) AS revenue_change "
    "FROM d LEFT JOIN t USING (sale_month, known_month) LEFT JOIN p USING (sale_month, known_month)"
)
