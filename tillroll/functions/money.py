"""Exact money arithmetic.

Amounts are stored as doubles. Summing doubles makes the last digits depend on
row order, and so on partitioning, so every money total is exact instead: each
amount becomes a whole number of ten-thousandths (``rint(x * 10000)`` as a
64-bit integer, exact for amounts with up to four decimals), the integers are
summed as decimal(38, 0), and the total is divided back into currency units at
the end. Integer conversion is about 2.5 times cheaper per row than casting
the double to a decimal, and no total can overflow; a single amount beyond
about 9.2e14 is rejected by the conversion (ANSI mode) rather than dropped.

NaN counts as null everywhere: Spark orders NaN above every number, so NaN > 0
would otherwise be true.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Decimal type of a total of ten-thousandths, and the scale.
MONEY_TYPE = T.DecimalType(38, 0)
UNITS_PER_CURRENCY = 10_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_amount(c: str | Column) -> Column:
    """The amount with NaN turned into null."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def is_valid_sale(c: str | Column = "total_amount") -> Column:
    """A valid sale has a positive amount; null, NaN, zero and negatives are out.

    The comparison reaches the Parquet scan as a pushed filter; the NaN test
    runs right after it.
    """
    col = _col(c)
    return (col > 0) & ~F.isnan(col)


def money_units(c: str | Column) -> Column:
    """The amount as a whole number of ten-thousandths (null for null or NaN)."""
    return F.rint(clean_amount(c) * F.lit(float(UNITS_PER_CURRENCY))).cast("long")


def units_total(c: str | Column) -> Column:
    """Exact total of the amounts in ten-thousandths, as decimal(38, 0)."""
    return F.sum(money_units(c).cast(MONEY_TYPE))


def units_to_money(total: Column) -> Column:
    """A total of ten-thousandths back in currency units, as a double."""
    return (total / F.lit(UNITS_PER_CURRENCY).cast(T.DecimalType(5, 0))).cast("double")


def money_sum(c: str | Column) -> Column:
    """Exact sum of the non-null, non-NaN amounts; null when there are none."""
    return units_to_money(units_total(c))


def money_count(c: str | Column) -> Column:
    """Number of non-null, non-NaN amounts."""
    return F.count(clean_amount(c))


def money_avg(c: str | Column) -> Column:
    """Exact sum divided by the number of non-null, non-NaN amounts."""
    return F.try_divide(money_sum(c), money_count(c).cast("double"))


def round_cents(c: str | Column) -> Column:
    """Round to cents: x * 100 as a double, nearest integer with halves to
    even, then divided by 100 (so 1.015 gives 1.01 and 0.125 gives 0.12)."""
    return F.rint(_col(c) * F.lit(100.0)) / F.lit(100.0)
