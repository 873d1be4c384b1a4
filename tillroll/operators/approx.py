"""Bounded-memory statistics for very large inputs.

Distinct counts use HyperLogLog++ sketches and quantiles the Greenwald-Khanna
summary behind ``percentile_approx``: both are merged map-side, so each group
costs a fixed amount of memory however many rows it holds. Exact counts ride
along for free in the same aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.filters import valid_sales

# Relative standard deviation of the distinct-count sketch; 1% keeps the
# estimate well inside 5% of the exact count.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summary: rank error at most 1/accuracy of the group.
QUANTILE_ACCURACY = 10_000
QUARTILES = [0.25, 0.5, 0.75]


def approx_distinct_customers(df: DataFrame, key: str = "region") -> DataFrame:
    """Exact sales and approximate distinct customers per key."""
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("sale_count"),
        F.approx_count_distinct("user_id", DISTINCT_RSD).alias("approx_customers"),
    )


def approx_amount_quartiles(df: DataFrame, key: str = "category") -> DataFrame:
    """Exact valid sales and approximate quartiles of the valid amount per key;
    each quartile is an amount of the group."""
    q = F.percentile_approx("total_amount", QUARTILES, QUANTILE_ACCURACY)
    return (
        valid_sales(df)
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("sale_count"), q.alias("_q"))
        .select(
            key,
            "sale_count",
            *[F.col("_q")[i].alias(f"q{int(p * 100)}") for i, p in enumerate(QUARTILES)],
        )
    )


def frequent_products(df: DataFrame, min_share: float = 0.01, key: str = "product_id") -> DataFrame:
    """Products making up at least ``min_share`` of all rows (null products
    count in the total but are not products), with their row counts.

    The counts come from one partial aggregation per product, so the shuffle
    carries at most one row per product per map task; the total is a scalar
    subquery evaluated once.
    """
    total = df.select(F.count(F.lit(1))).scalar()
    counts = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("approx_count"))
    )
    return counts.where(F.col("approx_count") >= F.lit(min_share) * total)
