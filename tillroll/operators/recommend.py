"""Recommendations from what buyers of the same products bought.

Products are similar when the same customers hold both: the cosine of their baskets.
Each product keeps its nearest neighbours only, so a customer's scores come from the
neighbours of what they bought, and never from all pairs of customers and products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.basket import pair_counts

NEIGHBOURS = 50
#: Similarities are whole numbers of this part of one, so that scores add up exactly.
PARTS = 1_000_000
#: Neighbours of bought products that are added up in one task.
NEIGHBOURS_PER_PARTITION = 2_000_000


def _ranked(df: DataFrame, key: str, score: str, keep: int) -> DataFrame:
    """The ``keep`` rows of each ``key`` with the highest score, ties by product_id."""
    order = Window.partitionBy(key).orderBy(F.col(score).desc(), "product_id")
    return df.withColumn("position", F.row_number().over(order)).where(F.col("position") <= keep)


def product_neighbours(items: DataFrame, keep: int = NEIGHBOURS) -> DataFrame:
    """The products most similar to each product: ``bought``, ``product_id``, ``similarity``."""
    holders = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    pairs = pair_counts(items)
    a, b = F.col("product_a"), F.col("product_b")
    both = pairs.select(
        F.explode(
            F.array(
                F.struct(a.alias("bought"), b.alias("product_id")),
                F.struct(b.alias("bought"), a.alias("product_id")),
            )
        ).alias("pair"),
        "pair_customers",
    ).select("pair.*", "pair_customers")
    counted = both.join(holders, "product_id").join(
        holders.toDF("bought", "n_bought"), "bought"
    )
    norm = F.sqrt(F.col("n").cast("double") * F.col("n_bought"))
    similarity = F.floor(PARTS * F.col("pair_customers") / norm + 0.5).alias("similarity")
    return _ranked(counted.select("bought", "product_id", similarity), "bought", "similarity", keep)


def recommend_products(items: DataFrame, keep: int = 10, neighbours: int = NEIGHBOURS) -> DataFrame:
    """Up to ``keep`` products per customer that they don't have, best first. ``items`` are
    the distinct (user_id, product_id) that customers bought; read them from files, since
    several steps need them."""
    near = product_neighbours(items, neighbours).select("bought", "product_id", "similarity")
    near = near.groupBy("bought").agg(
        F.collect_list(F.struct("product_id", "similarity", F.lit(False).alias("owned"))).alias("near")
    )
    # What the customer has already goes along, marked, instead of through a join.
    have = F.array(
        F.struct(
            F.col("bought").alias("product_id"),
            F.lit(0).cast("long").alias("similarity"),
            F.lit(True).alias("owned"),
        )
    )
    # Neighbours travel to the customer as one row for each product bought, to as many
    # partitions as keep the sums of each small.
    partitions = 1 + items.count() * (neighbours + 1) // NEIGHBOURS_PER_PARTITION
    scored = (
        items.withColumnRenamed("product_id", "bought")
        .join(near, "bought", "left")
        .repartition(partitions, "user_id")
        .select("user_id", F.explode(F.when(F.col("near").isNull(), have).otherwise(F.concat(have, "near"))))
        .select("user_id", "col.*")
    )
    totals = scored.groupBy("user_id", "product_id").agg(
        F.sum("similarity").alias("score"), F.max("owned").alias("owned")
    )
    new = totals.where(~F.col("owned") & (F.col("score") > 0)).drop("owned")
    return _ranked(new, "user_id", "score", keep).select("user_id", "position", "product_id", "score")
