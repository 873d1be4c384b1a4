"""A monthly sales cube by region and category that follows the captures.

Three tables change together: the month that each sale now counts in, the accepted
sales of each month, and the cube of each month. A batch of captures finds the sales
that it changes, takes them out of their old month, puts them into their new one, and
computes the cube of those months again from their sales. So distinct customers stay
exact, no other month is read or written, and a batch that was applied before finds
nothing to change.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import MONEY_TYPE, money_units, units_to_money
from tillroll.operators.conformed import NEEDED, conform, sale_month
from tillroll.operators.current import latest_captures
from tillroll.sources.fs import staged
from tillroll.sources.parted import PART, PartedTables, id_part, values

SALES = "sale_id string, sale_month date, region string, category string, user_id string, total_amount double"
PLACES = "sale_id string, exported_at timestamp_ntz, sale_month date"
CUBE = (
    "level string, sale_month date, region string, category string, sale_count long, "
    "revenue double, customers long"
)
#: Name of a level by which of region and category it adds up (1) or keeps (0).
LEVELS = {0: "detail", 1: "region", 2: "category", 3: "month"}


def monthly_cube(sales: DataFrame) -> DataFrame:
    """The cube of ``sales`` (see :data:`SALES`) at its four levels: month with region and
    category, with either, and alone. Sales are added up per customer first, so a
    customer who makes a tenth of them is one row where levels are formed."""
    keys = ["sale_month", "region", "category"]
    by_customer = sales.groupBy(*keys, "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(money_units("total_amount").cast(MONEY_TYPE)).alias("units")
    )
    month, region, category = (F.col(k) for k in keys)
    sets = [[month, region, category], [month, region], [month, category], [month]]
    found = by_customer.groupingSets(sets, month, region, category).agg(
        F.grouping_id("sale_month", "region", "category").alias("kept"),
        F.sum("n").alias("sale_count"),
        units_to_money(F.sum("units").cast(MONEY_TYPE)).alias("revenue"),
        F.count_distinct("user_id").alias("customers"),
    )
    level = F.create_map(*[F.lit(v) for pair in LEVELS.items() for v in pair])
    return found.select(
        F.element_at(level, F.col("kept").cast("int")).alias("level"), *keys,
        "sale_count", "revenue", "customers",
    )


def _month_part() -> Column:
    return F.date_format("sale_month", "yyyy-MM")


def apply_captures(spark: SparkSession, captures: DataFrame, table_dir: str) -> str | None:
    """Apply a batch of captures to the stored cube at ``table_dir``; returns the latest
    commit. Batches may come in any order and size, and more than once."""
    tables = PartedTables(spark, table_dir)
    latest = conform(latest_captures(captures.select(*NEEDED, "exported_at")))
    month = F.when(F.col("problems") == "", sale_month()).alias("new_month")
    rest = ["exported_at", "region", "category", "user_id", "total_amount"]
    incoming = latest.select("sale_id", id_part().alias(PART), month, *rest)
    held = tables.read("places", PLACES, values(captures.select(id_part().alias(PART)))).select(
        "sale_id", F.col("exported_at").alias("held_at"), F.col("sale_month").alias("old_month")
    )
    newer = F.col("held_at").isNull() | (F.col("exported_at") > F.col("held_at"))
    found = incoming.join(held, "sale_id", "left").where(newer)
    with staged(found, f"{tables.folder}/staged/{uuid.uuid4().hex}") as changes:
        return _apply(tables, changes)


def _apply(tables: PartedTables, changes: DataFrame) -> str | None:
    """Commit the three tables with ``changes``, the new state of sales and their old month."""
    touched_ids = values(changes)
    if not touched_ids:
        return (tables.commits() or [None])[-1]
    both = changes.select(F.explode(F.array("old_month", "new_month")).alias("sale_month"))
    months = values(both.select(_month_part().alias(PART)))
    ids = changes.select("sale_id")
    new = changes.withColumn("sale_month", F.col("new_month"))

    places = tables.read("places", PLACES, touched_ids).join(ids, "sale_id", "left_anti")
    places = places.unionByName(new.select("sale_id", "exported_at", "sale_month"))
    new_places = tables.write("places", places.withColumn(PART, id_part()))
    names = [c.split()[0] for c in SALES.split(", ")]
    sales = tables.read("sales", SALES, months).join(ids, "sale_id", "left_anti")
    sales = sales.unionByName(new.where("sale_month IS NOT NULL").select(*names))
    new_sales = tables.write("sales", sales.withColumn(PART, _month_part()))
    cube = monthly_cube(tables.open(new_sales, SALES))
    new_cube = tables.write("cube", cube.withColumn(PART, _month_part()))
    return tables.commit(
        {"places": (new_places, []), "sales": (new_sales, months), "cube": (new_cube, months)}
    )


def read_cube(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored cube."""
    return PartedTables(spark, table_dir).read("cube", CUBE)
