"""Row filters: validity, the dashboard's category and amount filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import is_valid_sale


def valid_sales(df: DataFrame) -> DataFrame:
    """Keep sales with a positive amount; null, NaN, zero and negatives go."""
    return df.where(is_valid_sale("total_amount"))


def dashboard_filter(
    category: str | None = None,
    lo: float | None = 0.0,
    hi: float | Column | None = None,
) -> Column:
    """The dashboard's filter as one predicate.

    ``category`` must match exactly (case and spaces matter); ``None`` means
    every category. The amount must lie in ``[lo, hi]``, both ends inclusive;
    a bound of ``None`` is left open. Null and NaN amounts never match.
    """
    amount = F.col("total_amount")
    pred = amount.isNotNull() & ~F.isnan(amount)
    if category is not None:
        pred = pred & (F.col("category") == F.lit(category))
    if lo is not None:
        pred = pred & (amount >= F.lit(float(lo)))
    if hi is not None:
        pred = pred & (amount <= (hi if isinstance(hi, Column) else F.lit(float(hi))))
    return pred
