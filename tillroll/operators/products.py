"""What the sales say about each product: its catalog entry, and sales whose amount does
not fit the product."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from tillroll.functions.money import is_valid_sale, money_sum
from tillroll.functions.text import bare_text, label
from tillroll.operators.quantiles import exact_quantiles
from tillroll.tasks import composed_text


composed = pandas_udf(composed_text, StringType())


def most_frequent(counted: DataFrame, key: str, value: str) -> DataFrame:
    """The most frequent ``value`` per ``key`` of rows that each stand for ``n`` others; the
    first in order where several are. Null values don't count."""
    summed = counted.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.sum("n").alias("n"))
    return summed.groupBy(key).agg(F.min_by(value, F.struct(-F.col("n"), value)).alias(value))


def _spellings(sales: DataFrame, column: str) -> DataFrame:
    """How often each product has each spelling. Only these few rows go through Python."""
    counted = sales.where(F.col(column).isNotNull()).groupBy("product_id", column)
    return counted.agg(F.count(F.lit(1)).alias("n"))


def product_catalog(sales: DataFrame) -> DataFrame:
    """One row per product_id of ``sales``: its usual name, category and list price, in how
    many spellings the name occurs, and its valid sales and revenue. Read ``sales`` from
    files: they are scanned once for each of these."""
    sales = sales.where(F.col("product_id").isNotNull())
    names, categories = _spellings(sales, "product_name"), _spellings(sales, "category")
    price = F.col("unit_price")
    prices = sales.where((price > 0) & ~F.isnan(price)).groupBy("product_id", price.alias("list_price"))
    valid = is_valid_sale("total_amount")
    totals = sales.groupBy("product_id").agg(
        F.count_if(valid).alias("sale_count"),
        F.coalesce(money_sum(F.when(valid, F.col("total_amount"))), F.lit(0.0)).alias("revenue"),
    )
    clean_names = names.withColumn("product_name", bare_text(composed("product_name")))
    clean_categories = categories.withColumn("category", label(composed("category")))
    usual = [
        most_frequent(clean_names, "product_id", "product_name"),
        most_frequent(clean_categories, "product_id", "category"),
        most_frequent(prices.agg(F.count(F.lit(1)).alias("n")), "product_id", "list_price"),
        names.groupBy("product_id").agg(F.count(F.lit(1)).alias("name_spellings")),
    ]
    for column in usual:
        totals = totals.join(column, "product_id", "left")
    return totals.select(
        "product_id", "product_name", "category", "list_price",
        F.coalesce("name_spellings", F.lit(0)).cast("long").alias("name_spellings"),
        "sale_count", "revenue",
    )


def suspect_amounts(sales: DataFrame, factor: float = 10.0, least_sales: int = 5) -> DataFrame:
    """Sales whose amount per unit is ``factor`` times the product's median or more, or one
    ``factor``-th of it or less, among products with ``least_sales`` valid sales.

    The median is exact, and found without bringing a product's sales into one task (see
    :mod:`tillroll.operators.quantiles`).
    """
    usable = is_valid_sale("total_amount") & (F.col("quantity") >= 1) & F.col("product_id").isNotNull()
    unit_amount = (F.col("total_amount") / F.col("quantity")).alias("unit_amount")
    rows = sales.where(usable).select("sale_id", "product_id", "total_amount", "quantity", unit_amount)
    medians = exact_quantiles(rows, ["product_id"], "unit_amount", [0.5]).where(F.col("n") >= least_sales)
    ratio: Column = F.col("unit_amount") / F.col("usual_amount")
    near = 1e-9
    return (
        rows.join(medians.select("product_id", F.col("q").alias("usual_amount")), "product_id")
        .withColumn("ratio", ratio)
        .where((F.col("ratio") >= factor - near) | (F.col("ratio") <= 1 / factor + near))
        .select(
            "sale_id", "product_id", "total_amount", "quantity", "unit_amount", "usual_amount", "ratio"
        )
    )
