"""Cleaned sales for the staging zone.

Labels are typed by hand in the shops, so the same category or region comes in many
spellings, and some sales lack a readable day, an amount or a quantity. Cleaning
gives every sale one form and says what is wrong with it; a sale with problems is
kept apart from the sales that reports may use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import stated_day
from tillroll.functions.money import clean_amount
from tillroll.functions.text import bare_text, label

#: Columns of a sale record that cleaning reads.
NEEDED = [
    "sale_id", "user_id", "product_id", "store_id", "sale_date", "category", "region",
    "payment_method", "customer_gender", "quantity", "total_amount",
]


def _gender() -> Column:
    typed = F.lower(bare_text("customer_gender"))
    return F.when(typed.isin("f", "female"), "F").when(typed.isin("m", "male"), "M")


def conform(sales: DataFrame) -> DataFrame:
    """Every sale with a parsed day, labels in one spelling, and its ``problems``:
    'date', 'amount' and 'quantity' as far as they apply, joined by commas. Columns
    that cleaning doesn't know stay as they are."""
    extra = [c for c in sales.columns if c not in NEEDED]
    clean = sales.select(
        "sale_id",
        "user_id",
        "product_id",
        "store_id",
        stated_day("sale_date").alias("sale_day"),
        *[label(c).alias(c) for c in ("category", "region", "payment_method")],
        _gender().alias("gender"),
        "quantity",
        clean_amount("total_amount").alias("total_amount"),
        *extra,
    )
    problems = F.concat_ws(
        ",",
        F.when(F.col("sale_day").isNull(), "date"),
        F.when(F.col("total_amount").isNull(), "amount"),
        F.when(F.coalesce(F.col("quantity") < 1, F.lit(True)), "quantity"),
    )
    return clean.withColumn("problems", problems)


def accepted(conformed: DataFrame) -> DataFrame:
    """The sales without problems."""
    return conformed.where(F.col("problems") == "")


def sale_month(day: str = "sale_day") -> Column:
    """First day of the month of a day."""
    return F.trunc(day, "month")
