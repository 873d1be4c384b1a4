"""Exact quantiles by linear interpolation, computed without funnelling a
column into one task.

Spark's ``percentile`` is exact but keeps every distinct value of a group in
one task's memory at the final aggregation. Here the work is spread instead:

1. Collapse the values to a histogram of (key, value, count): a partial
   aggregate, so a value repeated a billion times is one row.
2. Range-partition the histogram by (key, value) and tag each row with its
   partition; checkpoint it so the tags are stable.
3. Sum counts per (key, partition) - a table of keys x partitions rows - and
   prefix-sum them to find, for each wanted rank, the one partition that holds
   it.
4. Only in those partitions, a running count over the sorted values picks the
   values at the two ranks around each position ``p * (n - 1)``, which are
   then interpolated.

Every step is a shuffle of bounded partitions; no group is larger than one
range partition of distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import shared_root


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float],
    partitions: int | None = None,
) -> DataFrame:
    """Quantiles of ``value`` per ``keys`` at each probability in ``probs``.

    Returns ``keys..., n, p, q`` with ``n`` the number of non-null values and
    ``q`` the value at position ``p * (n - 1)`` of the sorted values (counting
    from 0), interpolated linearly between its two neighbours.
    """
    spark = df.sparkSession
    shared_root(spark)
    keys = list(keys)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    hist = (
        df.select(*keys, F.col(value).alias("v"))
        .where(F.col("v").isNotNull())
        .groupBy(*keys, "v")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    tagged = (
        hist.repartitionByRange(n_parts, *keys, "v")
        .withColumn("pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    per_part = tagged.groupBy(*keys, "pid").agg(F.sum("c").alias("s"))
    by_key = Window.partitionBy(*keys).orderBy("pid")
    earlier = by_key.rowsBetween(Window.unboundedPreceding, -1)
    per_part = per_part.withColumn(
        "before", F.coalesce(F.sum("s").over(earlier), F.lit(0))
    ).withColumn("n", F.sum("s").over(Window.partitionBy(*keys)))

    # The two 0-based ranks around each position p * (n - 1).
    prob_rows = F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p")
    wanted = (
        per_part.select(*keys, "n").distinct().select(*keys, "n", prob_rows)
        .withColumn("pos", F.col("p") * (F.col("n") - 1))
        .withColumn("lo", F.floor("pos").cast("long"))
        .withColumn("hi", F.least(F.col("lo") + 1, F.col("n") - 1))
        .select(*keys, "n", "p", "pos", F.explode(F.array("lo", "hi")).alias("rank"))
        .distinct()
    )
    located = wanted.join(per_part.select(*keys, "pid", "before", "s"), keys).where(
        (F.col("rank") >= F.col("before")) & (F.col("rank") < F.col("before") + F.col("s"))
    )
    # Running counts inside the located partitions only.
    in_part = Window.partitionBy(*keys, "pid").orderBy("v")
    running = (
        tagged.join(located.select(*keys, "pid").distinct(), [*keys, "pid"], "left_semi")
        .withColumn("upto", F.sum("c").over(in_part.rowsBetween(Window.unboundedPreceding, 0)))
    )
    picked = located.join(running, [*keys, "pid"]).where(
        (F.col("rank") >= F.col("before") + F.col("upto") - F.col("c"))
        & (F.col("rank") < F.col("before") + F.col("upto"))
    )
    at_rank = picked.select(*keys, "n", "p", "pos", "rank", "v")
    return (
        at_rank.groupBy(*keys, "n", "p", "pos")
        .agg(
            F.min_by("v", "rank").alias("v_lo"),
            F.max_by("v", "rank").alias("v_hi"),
        )
        .select(
            *keys,
            "n",
            "p",
            F.when(F.col("pos") == F.floor("pos"), F.col("v_lo"))
            .otherwise(
                F.col("v_lo") + (F.col("v_hi") - F.col("v_lo")) * (F.col("pos") - F.floor("pos"))
            )
            .alias("q"),
        )
    )
