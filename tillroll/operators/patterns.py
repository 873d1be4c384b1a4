"""Buying patterns in the sales history.

When customers buy: sales per weekday and hour of the recorded sale time,
with each cell's index against the average cell, flagging peaks and lulls.
What they buy together over time: the share of each category per month of
the year, against its share over the whole year, flags seasonal categories.
Both are grouped aggregations over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import sale_day
from tillroll.functions.money import money_sum
from tillroll.operators.filters import valid_sales

# A cell is a peak at 1.5 times the average and a lull at half of it.
PEAK_INDEX = 1.5
LULL_INDEX = 0.5
# Recorded sale time, ISO 8601 with a trailing Z.
CREATED_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"


def weekly_rhythm(df: DataFrame) -> DataFrame:
    """Valid sales and revenue per weekday (1 = Sunday) and hour of the
    recorded sale time, with the index of each cell against the mean cell."""
    ts = F.try_to_timestamp(F.col("created_at"), F.lit(CREATED_FORMAT))
    cells = (
        valid_sales(df)
        .withColumn("_ts", ts)
        .where(F.col("_ts").isNotNull())
        .groupBy(F.dayofweek("_ts").alias("day_of_week"), F.hour("_ts").alias("hour"))
        .agg(F.count(F.lit(1)).alias("sale_count"), money_sum("total_amount").alias("revenue"))
    )
    mean = cells.select(F.avg("sale_count")).scalar()
    index = F.col("sale_count") / mean
    return cells.withColumn("sale_index", index).withColumn(
        "pattern",
        F.when(F.col("sale_index") >= PEAK_INDEX, "peak")
        .when(F.col("sale_index") <= LULL_INDEX, "lull")
        .otherwise("usual"),
    )


def seasonal_categories(df: DataFrame) -> DataFrame:
    """Share of each category's valid sales per calendar month against its
    share over all months (lift > 1: the category sells above its usual share
    in that month)."""
    dated = valid_sales(df).withColumn("_m", F.month(sale_day("sale_date"))).where(
        F.col("_m").isNotNull()
    )
    cells = dated.groupBy(F.col("_m").alias("month_of_year"), "category").agg(
        F.count(F.lit(1)).alias("sale_count")
    )
    # Cells are at most 12 x categories; windows per month and per category.
    month_total = F.sum("sale_count").over(Window.partitionBy("month_of_year"))
    category_total = F.sum("sale_count").over(Window.partitionBy("category"))
    total = cells.select(F.sum("sale_count")).scalar()
    return cells.select(
        "month_of_year",
        "category",
        "sale_count",
        (F.col("sale_count") / month_total).alias("month_share"),
        (category_total / total).alias("year_share"),
    ).withColumn("lift", F.col("month_share") / F.col("year_share"))
