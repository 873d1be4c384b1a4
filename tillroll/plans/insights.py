"""Insight jobs: sketches for very large inputs, customer value and
segments, market baskets, forecasts and buying patterns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


from tillroll.operators import approx as A
from tillroll.operators import basket as B
from tillroll.operators import customers as C
from tillroll.operators import forecast as FC
from tillroll.operators.conformed import NEEDED, accepted, conform
from tillroll.operators.current import latest_captures
from tillroll.operators import freshness as FR
from tillroll.operators import patterns as PT
from tillroll.operators import prediction as PR
from tillroll.operators import products as P
from tillroll.operators import recommend as RC
from tillroll.plans.sql_fragments import AMOUNT, LATEST, SALE_DAY, VALID
from tillroll.session import shared_root, work_dir
from tillroll.sinks.files import write_result
from tillroll.sources.fs import staged
from tillroll.sources.tables import sale_records


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact sales and sketched distinct customers per region."""
    return A.approx_distinct_customers(sale_records(spark, data_dir))


def approx_amount_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact valid sales and sketched quartiles of the valid amount per category."""
    return A.approx_amount_quartiles(sale_records(spark, data_dir))


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products making up at least 1% of all sales rows."""
    return A.frequent_products(sale_records(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per customer."""
    return C.customer_rfm(sale_records(spark, data_dir))


def customer_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with their RFM scores and segment. The per-customer table is
    checkpointed once since the score cut points read it again."""
    shared_root(spark)
    rfm = C.customer_rfm(sale_records(spark, data_dir)).checkpoint(eager=True)
    return C.customer_segments(rfm)


def product_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent co-purchased product pairs with support, confidence and lift."""
    return B.product_pairs(sale_records(spark, data_dir))


def _latest_sales(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The latest capture of each sale, so that repeated captures count once."""
    needed = ["sale_id", "exported_at", *(columns or ("sale_date", "category", "total_amount"))]
    return latest_captures(sale_records(spark, data_dir).select(*needed))


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-month revenue forecast, overall and per category."""
    records = _latest_sales(spark, data_dir)
    overall = FC.forecast_revenue(records)
    by_category = FC.forecast_revenue(records, series="category")
    return overall.unionByName(by_category)


def pattern_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly buying rhythm: sales per weekday and hour with peaks and lulls."""
    return PT.weekly_rhythm(sale_records(spark, data_dir))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of the six-month forecast, overall and per category."""
    records = _latest_sales(spark, data_dir)
    return FC.backtest(records).unionByName(FC.backtest(records, series="category"))


def capture_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay between recording and capture of sales, per month of capture."""
    return FR.capture_latency(sale_records(spark, data_dir))


def seasonal_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's share of sales per calendar month against its yearly share."""
    return PT.seasonal_categories(sale_records(spark, data_dir))


def product_catalog(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the product dimension in ``out_dir``, a row per product_id that sales can be
    joined to, and return it. A rerun replaces it."""
    out_dir = out_dir or work_dir(spark, "product_catalog")
    columns = ["product_id", "product_name", "category", "unit_price", "total_amount"]
    with staged(_latest_sales(spark, data_dir, *columns), work_dir(spark, "catalog_sales")) as sales:
        write_result(P.product_catalog(sales), out_dir)
    return spark.read.parquet(out_dir)


def suspect_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales whose amount per unit is ten times their product's usual one, or a tenth."""
    columns = ["product_id", "quantity", "total_amount"]
    return P.suspect_amounts(_latest_sales(spark, data_dir, *columns))


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each first-purchase month buy again in later months."""
    return C.customer_cohorts(_latest_sales(spark, data_dir, "user_id", "sale_date", "total_amount"))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten products for every customer that buyers of the same products bought."""
    shared_root(spark)
    items = B.basket_items(sale_records(spark, data_dir)).checkpoint(eager=True)
    return RC.recommend_products(items)


def purchase_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every customer is to buy within 90 days of the latest sale, and the same
    as of 90 days before, beside who did buy."""
    sales = accepted(conform(_latest_sales(spark, data_dir, *[c for c in NEEDED if c != "sale_id"])))
    on_time = F.col("sale_day") <= F.to_date("exported_at")
    usable = sales.where((F.col("total_amount") > 0) & F.col("user_id").isNotNull() & on_time)
    shared_root(spark)
    days = usable.select("user_id", "sale_day").checkpoint(eager=True)
    latest = days.agg(F.max("sale_day")).first()[0]
    if latest is None:
        return spark.createDataFrame([], "as_of date, user_id string, probability double, bought_again boolean")
    before = latest - dt.timedelta(days=PR.HORIZON)
    return PR.predict_purchases(days, latest, known=False).unionByName(
        PR.predict_purchases(days, before, known=True)
    )


# Reference SQL (DuckDB).
CUSTOMER_RFM_SQL = (
    "WITH d AS (SELECT user_id, " + SALE_DAY + " AS day, total_amount FROM sale_records WHERE "
    + VALID + " AND user_id IS NOT NULL), e AS (SELECT * FROM d WHERE day IS NOT NULL) "
    "SELECT user_id, max(day) AS last_sale_date, "
    "CAST(date_diff('day', max(day), (SELECT max(day) FROM e)) AS INTEGER) AS recency_days, "
    "count(*) AS frequency, CAST(sum(CAST(total_amount AS DECIMAL(18,4))) AS DOUBLE) AS monetary "
    "FROM e GROUP BY user_id"
)
PRODUCT_CORRELATION_SQL = (
    "WITH i AS (SELECT DISTINCT user_id, product_id FROM sale_records WHERE " + VALID
    + " AND user_id IS NOT NULL AND product_id IS NOT NULL), "
    "n AS (SELECT count(DISTINCT user_id) AS baskets FROM i), "
    "h AS (SELECT product_id, count(*) AS holders FROM i GROUP BY product_id), "
    "p AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_customers "
    "FROM i a JOIN i b ON a.user_id = b.user_id AND a.product_id < b.product_id "
    "GROUP BY 1, 2 HAVING count(*) >= 20) "
    "SELECT product_a, product_b, pair_customers, pair_customers / baskets AS support, "
    "pair_customers / ha.holders AS confidence_ab, pair_customers / hb.holders AS confidence_ba, "
    "pair_customers * baskets / (ha.holders * hb.holders) AS lift FROM p, n "
    "JOIN h ha ON ha.product_id = p.product_a JOIN h hb ON hb.product_id = p.product_b"
)


_BARE = "nullif(trim(nfc_normalize({0}), ' ' || chr(9) || chr(10) || chr(13)), '')"

_CATEGORY = f"nullif(lower({_BARE.format('category')}), 'unknown')"
_PRICE = "CASE WHEN unit_price > 0 AND NOT isnan(unit_price) THEN unit_price END"


def _usual(value: str, name: str) -> str:
    return (
        f"(SELECT product_id, {name} FROM (SELECT product_id, {value} AS {name}, count(*) AS n "
        f"FROM s GROUP BY 1, 2) WHERE {name} IS NOT NULL "
        f"QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY n DESC, {name}) = 1)"
    )


PRODUCT_CATALOG_SQL = (
    f"WITH s AS (SELECT * FROM ({LATEST}) WHERE product_id IS NOT NULL), "
    "t AS (SELECT product_id, count(DISTINCT product_name) AS name_spellings, "
    f"count(*) FILTER (WHERE {VALID}) AS sale_count, "
    f"COALESCE(CAST(sum(CAST({AMOUNT} AS DECIMAL(18,4))) FILTER (WHERE {VALID}) AS DOUBLE), 0) "
    "AS revenue FROM s GROUP BY product_id) "
    "SELECT product_id, product_name, category, list_price, name_spellings, sale_count, revenue FROM t "
    f"LEFT JOIN {_usual(_BARE.format('product_name'), 'product_name')} USING (product_id) "
    f"LEFT JOIN {_usual(_CATEGORY, 'category')} USING (product_id) "
    f"LEFT JOIN {_usual(_PRICE, 'list_price')} USING (product_id)"
)
SUSPECT_AMOUNTS_SQL = (
    "WITH s AS (SELECT sale_id, product_id, total_amount, quantity, total_amount / quantity AS unit_amount "
    f"FROM ({LATEST}) WHERE {VALID} AND quantity >= 1 AND product_id IS NOT NULL), "
    "m AS (SELECT product_id, median(unit_amount) AS usual_amount FROM s GROUP BY product_id "
    "HAVING count(*) >= 5) SELECT s.*, usual_amount, unit_amount / usual_amount AS ratio "
    "FROM s JOIN m USING (product_id) "
    "WHERE unit_amount / usual_amount >= 10 - 1e-9 OR unit_amount / usual_amount <= 0.1 + 1e-9"
)
CUSTOMER_COHORTS_SQL = (
    f"WITH s AS (SELECT user_id, date_trunc('month', {SALE_DAY})::DATE AS month, total_amount "
    f"FROM ({LATEST}) WHERE {VALID} AND user_id IS NOT NULL AND {SALE_DAY} IS NOT NULL), "
    "c AS (SELECT user_id, min(month) AS cohort_month FROM s GROUP BY user_id), "
    "n AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month) "
    "SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS month_number, "
    "cohort_size, count(DISTINCT user_id) AS active_customers, "
    "count(DISTINCT user_id) / cohort_size AS retention, "
    "CAST(sum(CAST(total_amount AS DECIMAL(18,4))) AS DOUBLE) AS revenue "
    "FROM s JOIN c USING (user_id) JOIN n USING (cohort_month) GROUP BY cohort_month, month, cohort_size"
)
PRODUCT_RECOMMENDATIONS_SQL = (
    "WITH i AS (SELECT DISTINCT user_id, product_id FROM sale_records WHERE " + VALID
    + " AND user_id IS NOT NULL AND product_id IS NOT NULL), "
    "h AS (SELECT product_id, count(*) AS n FROM i GROUP BY product_id), "
    "p AS (SELECT a.product_id AS bought, b.product_id, count(*) AS n FROM i a JOIN i b "
    "ON a.user_id = b.user_id AND a.product_id <> b.product_id GROUP BY 1, 2), "
    "s AS (SELECT bought, p.product_id, "
    "CAST(floor(1000000 * p.n / sqrt(CAST(ha.n AS DOUBLE) * hb.n) + 0.5) AS BIGINT) AS similarity "
    "FROM p JOIN h ha ON ha.product_id = bought JOIN h hb ON hb.product_id = p.product_id "
    "QUALIFY row_number() OVER (PARTITION BY bought ORDER BY similarity DESC, p.product_id) <= 50), "
    "t AS (SELECT user_id, s.product_id, CAST(sum(similarity) AS BIGINT) AS score "
    "FROM i JOIN s ON i.product_id = bought GROUP BY 1, 2) "
    "SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id) "
    "AS INTEGER) AS position, product_id, score FROM t ANTI JOIN i USING (user_id, product_id) "
    "WHERE score > 0 QUALIFY position <= 10"
)
