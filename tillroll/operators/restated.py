"""How reported revenue changed afterwards.

A month's revenue is reported when it ends, but late sales, corrections and refunds keep
coming. For each later month this says how many sales changed the figure, and by how much.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import MONEY_TYPE, money_units, units_to_money
from tillroll.operators.conformed import NEEDED, conform, sale_month


def revenue_restatements(captures: DataFrame) -> DataFrame:
    """Changes of each ``sale_month`` by ``known_month``, the month at whose end they were
    known: sales that joined or left it or changed their amount, and the sales and revenue
    that it then had.

    A sale's state at the end of a month is its last capture in that month. Only these
    states travel, and each gives at most two changes: what leaves the old month of sale
    and what joins the new one.
    """
    known = F.trunc("exported_at", "month").alias("known_month")
    others = [c for c in NEEDED if c != "sale_id"]
    last = captures.groupBy("sale_id", known).agg(
        F.max_by(F.struct(*others, "exported_at"), "exported_at").alias("row")
    )
    clean = conform(last.select("sale_id", "known_month", "row.*"))
    usable = F.col("problems") == ""
    state = F.struct(
        F.when(usable, sale_month()).alias("month"),
        F.when(usable, money_units("total_amount")).alias("units"),
        F.when(usable, F.col("total_amount")).alias("amount"),
    )
    of_sale = Window.partitionBy("sale_id").orderBy("known_month")
    states = clean.select("sale_id", "known_month", state.alias("new")).withColumn(
        "old", F.lag("new").over(of_sale)
    )
    change = lambda side, sign: F.struct(
        F.col(f"{side}.month").alias("sale_month"),
        F.lit(sign).alias("sales"),
        (F.col(f"{side}.units") * sign).alias("units"),
    )
    same = F.col("old.month").eqNullSafe(F.col("new.month")) & F.col("old.amount").eqNullSafe(
        F.col("new.amount")
    )
    moved = (
        states.where(~same)
        .select("sale_id", "known_month", F.inline(F.array(change("old", -1), change("new", 1))))
        .where(F.col("sale_month").isNotNull())
    )
    per_sale = moved.groupBy("sale_month", "known_month", "sale_id").agg(
        F.sum("sales").alias("sales"), F.sum("units").alias("units")
    )
    changes = per_sale.groupBy("sale_month", "known_month").agg(
        F.count(F.lit(1)).alias("changed_sales"),
        F.sum("sales").alias("sales"),
        F.sum(F.col("units").cast(MONEY_TYPE)).cast(MONEY_TYPE).alias("units"),
    )
    so_far = Window.partitionBy("sale_month").orderBy("known_month")
    total = F.sum("units").over(so_far).cast(MONEY_TYPE)
    return changes.select(
        "sale_month",
        "known_month",
        "changed_sales",
        F.sum("sales").over(so_far).alias("sale_count"),
        units_to_money(total).alias("revenue"),
        units_to_money(F.col("units")).alias("revenue_change"),
    )
