"""Named measures and the one grouped-report helper every report uses.

Every report is a single-level group-by, which Spark runs as a partial
aggregate next to the scan and a final aggregate after one hash exchange on
the keys, so a hot key (one reseller making a tenth of all sales) is reduced
map-side before the shuffle. Rankings sort by a measure with nulls last and
break ties on the keys ascending, nulls last, so every ordering and every
top-k cut is deterministic; ``limit`` then plans as a top-k
(TakeOrderedAndProject) without a full sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import money_avg, money_sum


def sale_count() -> Column:
    """Rows of the group."""
    return F.count(F.lit(1)).alias("sale_count")


def revenue(zero_when_empty: bool = False) -> Column:
    """Exact sum of the amounts; null (or 0) when none."""
    total = money_sum("total_amount")
    if zero_when_empty:
        total = F.coalesce(total, F.lit(0.0))
    return total.alias("revenue")


def avg_sale() -> Column:
    """Revenue over the number of amounts."""
    return money_avg("total_amount").alias("avg_sale")


def customers() -> Column:
    """Distinct non-null customers."""
    return F.count_distinct("user_id").alias("customers")


def units() -> Column:
    """Sum of the quantities; null when none."""
    return F.sum("quantity").alias("units")


def avg_units() -> Column:
    """Mean of the non-null quantities."""
    return F.avg("quantity").alias("avg_units")


def max_sale() -> Column:
    """Largest non-NaN amount."""
    return F.max(F.nanvl("total_amount", F.lit(None).cast("double"))).alias("max_sale")


def discount_total() -> Column:
    """Exact sum of the discounts."""
    return money_sum("discount_amount").alias("discount_total")


def avg_discount() -> Column:
    """Discount total over the number of discounts."""
    return money_avg("discount_amount").alias("avg_discount")


def products() -> Column:
    """Distinct non-null product names."""
    return F.count_distinct("product_name").alias("products")


def categories() -> Column:
    """Distinct non-null categories."""
    return F.count_distinct("category").alias("categories")


def ranking_order(measure: str, keys: Sequence[str]) -> list[Column]:
    """Measure descending, nulls last; ties by the keys ascending, nulls last."""
    return [F.col(measure).desc_nulls_last()] + [F.col(k).asc_nulls_last() for k in keys]


def key_order(keys: Sequence[str]) -> list[Column]:
    """The keys ascending, nulls last."""
    return [F.col(k).asc_nulls_last() for k in keys]


def grouped_report(
    df: DataFrame,
    keys: Sequence[str | Column],
    measures: Sequence[Column],
    *,
    rank_by: str | None = None,
    limit: int | None = None,
    drop_null_keys: bool = False,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Group ``df`` by ``keys`` and compute ``measures``.

    ``drop_null_keys`` leaves out rows whose key is null (as a dashboard
    chart does); otherwise a null key is its own group. ``rank_by`` orders the
    result by that measure (see :func:`ranking_order`) and ``limit`` keeps the
    first rows of that order. ``columns`` fixes the output column order.
    """
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    if drop_null_keys:
        for k in key_cols:
            df = df.where(k.isNotNull())
    out = df.groupBy(*key_cols).agg(*measures)
    key_names = out.columns[: len(key_cols)]
    if columns is not None:
        out = out.select(*columns)
    if rank_by is not None:
        out = out.orderBy(*ranking_order(rank_by, key_names))
    if limit is not None:
        out = out.limit(limit)
    return out
