"""Products bought by the same customers (market-basket analysis).

A basket is the set of distinct products a customer bought in valid sales.
For each pair of products held together by at least ``min_baskets`` baskets
the job reports the co-purchase count, support, both confidences and lift.

How it scales:

* A-priori pruning: a pair can only reach ``min_baskets`` if both products
  do, so only frequent products enter the pair count.
* Few pair rows: items are hash-partitioned by customer, and each partition
  adds up its pairs in numpy and emits one partial count per co-occurring pair.
* Bounded task memory: a basket of more products than one block holds is hashed
  into blocks, and each pair of its blocks is a piece of its own, so a reseller
  who holds every product is dealt to many tasks. Other baskets stay whole,
  however many products there are, so the work grows with the baskets only.
* The partial counts are summed by one aggregation per pair and joined with
  the per-product basket counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.filters import valid_sales
from tillroll.session import shared_root
from tillroll.tasks import cooccurrence_counts

MIN_BASKETS = 20
# Products per block of a large basket.
BLOCK_PRODUCTS = 2048
# Items per partition of the pair count.
ITEMS_PER_PARTITION = 250_000
# Pairs held together in baskets, per partition.
PAIRS_PER_PARTITION = 2_000_000

_PAIR_SCHEMA = T.StructType(
    [
        T.StructField("product_a", T.StringType()),
        T.StructField("product_b", T.StringType()),
        T.StructField("pair_customers", T.LongType()),
    ]
)


def basket_items(df: DataFrame) -> DataFrame:
    """Distinct (user_id, product_id) of valid sales with both present."""
    return (
        valid_sales(df)
        .where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
        .select("user_id", "product_id")
        .distinct()
    )


def pair_counts(
    items: DataFrame, min_baskets: int = 1, block_products: int = BLOCK_PRODUCTS
) -> DataFrame:
    """How many baskets hold both products of each pair (product_a before product_b), for
    pairs that ``min_baskets`` do. ``items`` are distinct (user_id, product_id), read
    from files or a checkpoint, since several steps need them."""
    kept = items
    if min_baskets > 1:
        holders = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
        frequent = holders.where(F.col("n") >= min_baskets).select("product_id")
        kept = items.join(frequent, "product_id", "left_semi")
    baskets = kept.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).select(
        "user_id", "n", F.ceil(F.col("n") / block_products).alias("blocks")
    )
    n_items, n_pairs = baskets.agg(
        F.coalesce(F.sum(F.col("n") * F.col("blocks")), F.lit(0)),
        F.coalesce(F.sum(F.col("n") * (F.col("n") - 1) / 2), F.lit(0.0)),
    ).first()
    # Partitions have about equal sizes, whatever the cluster and the input.
    slices = max(1, -(-n_items // ITEMS_PER_PARTITION), int(n_pairs // PAIRS_PER_PARTITION))
    large = baskets.where("blocks > 1").select("user_id", "blocks")
    spread = (
        kept.join(large, "user_id", "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("block", F.pmod(F.xxhash64("product_id"), "blocks"))
        # Each item goes to every pair of blocks of its basket that its block is part of.
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "user_id",
            "product_id",
            F.least("block", "other").alias("block_a"),
            F.greatest("block", "other").alias("block_b"),
            F.when(F.col("block") == F.col("other"), 2)
            .when(F.col("block") < F.col("other"), 0)
            .otherwise(1)
            .alias("side"),
        )
    )
    partial = spread.repartition(slices, "user_id", "block_a", "block_b").mapInPandas(
        cooccurrence_counts, _PAIR_SCHEMA
    )
    return (
        partial.repartition(slices, "product_a", "product_b")
        .groupBy("product_a", "product_b")
        .agg(F.sum("pair_customers").alias("pair_customers"))
        .where(F.col("pair_customers") >= min_baskets)
    )


def product_pairs(
    df: DataFrame, min_baskets: int = MIN_BASKETS, block_products: int = BLOCK_PRODUCTS
) -> DataFrame:
    """Co-purchase statistics of frequent product pairs."""
    shared_root(df.sparkSession)
    items = basket_items(df).checkpoint(eager=True)
    holders = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    frequent = holders.where(F.col("n") >= min_baskets)
    baskets = items.agg(F.count_distinct("user_id")).first()[0]
    pairs = pair_counts(items, min_baskets, block_products)
    na = frequent.select(F.col("product_id").alias("product_a"), F.col("n").alias("n_a"))
    nb = frequent.select(F.col("product_id").alias("product_b"), F.col("n").alias("n_b"))
    n = F.lit(float(baskets))
    return (
        pairs.join(na, "product_a")
        .join(nb, "product_b")
        .select(
            "product_a",
            "product_b",
            F.col("pair_customers").cast("long").alias("pair_customers"),
            (F.col("pair_customers") / n).alias("support"),
            (F.col("pair_customers") / F.col("n_a")).alias("confidence_ab"),
            (F.col("pair_customers") / F.col("n_b")).alias("confidence_ba"),
            (F.col("pair_customers") * n / (F.col("n_a") * F.col("n_b"))).alias("lift"),
        )
    )
