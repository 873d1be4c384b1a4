"""Exploration of the sales table: filters, previews, pages and descriptions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import clean_amount
from tillroll.operators.filters import dashboard_filter
from tillroll.operators.quantiles import exact_quantiles
from tillroll.schema import NUMERIC_COLUMNS


def browse_order() -> list:
    """Fixed browsing order: plain character order of the id, then capture time."""
    return [F.col("sale_id").asc_nulls_last(), F.col("exported_at").asc_nulls_last()]


def head_rows(df: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows in browsing order (a top-k, not a full sort)."""
    return df.orderBy(*browse_order()).limit(n)


def page_rows(df: DataFrame, offset: int = 20, size: int = 10) -> DataFrame:
    """One page of rows in browsing order; a page past the end is empty."""
    return df.orderBy(*browse_order()).offset(offset).limit(size)


def distinct_categories(df: DataFrame) -> DataFrame:
    """The category values a user can filter on, exactly as stored."""
    return df.select("category").distinct()


def max_amount(df: DataFrame) -> DataFrame:
    """Largest amount, ignoring null and NaN; the amount filter's upper bound."""
    return df.agg(F.max(clean_amount("total_amount")).alias("max_amount"))


def filtered_sales(
    df: DataFrame,
    category: str | None = "Electronics",
    lo: float | None = 0.0,
    hi: float | None = None,
) -> DataFrame:
    """Rows whose category equals ``category`` exactly and whose amount lies in
    ``[lo, hi]``; with ``hi`` unset the bound is the table's largest amount,
    which every non-NaN amount satisfies."""
    return df.where(dashboard_filter(category, lo, hi))


def filter_match_count(
    df: DataFrame,
    category: str | None = "Electronics",
    lo: float | None = 0.0,
    hi: float | None = None,
) -> DataFrame:
    """Rows passing the dashboard filters beside all rows, in one pass."""
    return df.agg(
        F.count_if(dashboard_filter(category, lo, hi)).alias("matched"),
        F.count(F.lit(1)).alias("total"),
    )


DESCRIBE_PROBS = [0.25, 0.5, 0.75]


def describe_numeric(
    df: DataFrame,
    columns: Sequence[str] = NUMERIC_COLUMNS,
    category: str | None = None,
    lo: float | None = 0.0,
    hi: float | None = None,
) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of each numeric
    column over the rows passing the dashboard filters (by default every
    category and an amount in ``[0, max]``); one row per column, also when a
    column (or the table) has no values.

    The moments are one global aggregation over the wide rows (partial
    aggregates per task, one row out), unpivoted with ``inline``. Quartiles
    are exact and interpolated linearly over the unpivoted values (see
    :func:`tillroll.operators.quantiles.exact_quantiles`).
    """
    rows = df.where(dashboard_filter(category, lo, hi)).select(
        *[F.col(c).cast("double").alias(c) for c in columns]
    )
    stats = []
    for c in columns:
        stats += [
            F.count(c).alias(f"{c}__count"),
            F.avg(c).alias(f"{c}__mean"),
            F.stddev_samp(c).alias(f"{c}__stddev"),
            F.min(c).alias(f"{c}__min"),
            F.max(c).alias(f"{c}__max"),
        ]
    moments = rows.agg(*stats).select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        *[F.col(f"{c}__{m}").alias(m) for m in ("count", "mean", "stddev", "min", "max")],
                    )
                    for c in columns
                ]
            )
        )
    )
    long = rows.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
        ).alias("cell")
    ).select("cell.column_name", "cell.value")
    quartiles = exact_quantiles(long, ["column_name"], "value", DESCRIBE_PROBS).groupBy(
        "column_name"
    ).agg(
        *[F.max(F.when(F.col("p") == p, F.col("q"))).alias(f"q{int(p * 100)}") for p in DESCRIBE_PROBS]
    )
    return moments.join(quartiles, "column_name", "left").select(
        "column_name", "count", "mean", "stddev", "min", "q25", "q50", "q75", "max"
    )
