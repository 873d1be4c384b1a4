"""Customer analytics: recency, frequency and monetary value, and segments."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import sale_day
from tillroll.functions.money import MONEY_TYPE, money_sum, money_units, units_to_money
from tillroll.operators.filters import valid_sales

# Quantile cut points of the 1-5 scores, and the accuracy of their sketch.
SCORE_CUTS = [0.2, 0.4, 0.6, 0.8]
SCORE_ACCURACY = 10_000

# Segments by recency score (r) and combined frequency/monetary score (fm),
# tested in this order.
SEGMENT_RULES: list[tuple[str, Callable[[Column, Column], Column]]] = [
    ("champions", lambda r, fm: (r >= 4) & (fm >= 4)),
    ("loyal", lambda r, fm: (r >= 3) & (fm >= 3)),
    ("new", lambda r, fm: (r >= 4) & (fm <= 2)),
    ("promising", lambda r, fm: r >= 3),
    ("at_risk", lambda r, fm: (r <= 2) & (fm >= 3)),
    ("hibernating", lambda r, fm: (r <= 2) & (fm == 2)),
    ("lost", lambda r, fm: F.lit(True)),
]


def dated_valid(df: DataFrame) -> DataFrame:
    """Valid sales with a customer and a readable ``day``."""
    known = valid_sales(df).where(F.col("user_id").isNotNull())
    return known.withColumn("day", sale_day("sale_date")).where(F.col("day").isNotNull())


def customer_rfm(df: DataFrame) -> DataFrame:
    """Per customer, over valid dated sales with a customer: latest day, days
    since it (against the latest day of all those sales), number of sales and
    exact spend. The reference day is a scalar subquery, computed once."""
    dated = dated_valid(df)
    per_user = dated.groupBy("user_id").agg(
        F.max("day").alias("last_sale_date"),
        F.count(F.lit(1)).alias("frequency"),
        money_sum("total_amount").alias("monetary"),
    )
    reference = dated.select(F.max("day")).scalar()
    return per_user.select(
        "user_id",
        "last_sale_date",
        F.datediff(reference, F.col("last_sale_date")).cast("int").alias("recency_days"),
        "frequency",
        "monetary",
    )


def _score(col: str, cuts: list[float], higher_is_better: bool = True) -> Column:
    """A 1-5 score of ``col`` from its quintile cut points."""
    above = sum((F.col(col) > F.lit(float(c))).cast("int") for c in cuts if c is not None)
    score = F.lit(1) + above
    return score if higher_is_better else F.lit(len(SCORE_CUTS) + 2) - score


def customer_segments(rfm: DataFrame) -> DataFrame:
    """Segment customers by their recency, frequency and monetary scores.

    Scores are quintiles (5 best) from quantile sketches over all customers,
    so no ranking window funnels customers into one task; a recent, frequent,
    big-spending customer is a champion, a good one gone quiet is at risk.
    """
    # One pass of three quantile sketches; only the twelve cut points reach
    # the driver, as literals for the scores.
    sketch = rfm.agg(
        *[
            F.percentile_approx(c, SCORE_CUTS, SCORE_ACCURACY).alias(c)
            for c in ("recency_days", "frequency", "monetary")
        ]
    ).first()
    scored = rfm.select(
        "*",
        _score("recency_days", sketch["recency_days"] or [], higher_is_better=False).alias("r_score"),
        _score("frequency", sketch["frequency"] or []).alias("f_score"),
        _score("monetary", sketch["monetary"] or []).alias("m_score"),
    )
    r = F.col("r_score")
    fm = F.floor((F.col("f_score") + F.col("m_score")) / 2)
    segment = None
    for name, rule in SEGMENT_RULES:
        segment = F.when(rule(r, fm), name) if segment is None else segment.when(rule(r, fm), name)
    return scored.withColumn("segment", segment)


def customer_cohorts(sales: DataFrame) -> DataFrame:
    """Customers by the month of their first valid dated sale, followed through later
    months: how many of them bought again, and their revenue. Months in which none did have
    no row. Sales are added up per customer and month first."""
    month = F.trunc("day", "month")
    units = F.sum(money_units("total_amount").cast(MONEY_TYPE))
    monthly = (
        dated_valid(sales)
        .groupBy("user_id", month.alias("month"))
        .agg(units.alias("units"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    )
    months = monthly.groupBy("cohort_month", "month").agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("units").cast(MONEY_TYPE).alias("units")
    )
    # All customers of a cohort are active in its first month.
    size = F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("active_customers")))
    sized = months.withColumn("cohort_size", size.over(Window.partitionBy("cohort_month")))
    return sized.select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("month_number"),
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
        units_to_money(F.col("units")).alias("revenue"),
    )
