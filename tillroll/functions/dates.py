"""Parsing the free-text sale date into a calendar day."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pattern of the ten characters of a day; the parser is strict, so anything
# but four ASCII digits, two and two, separated by dashes, fails.
DAY_FORMAT = "yyyy-MM-dd"


def sale_day(c: str | Column = "sale_date") -> Column:
    """The calendar day of a sale date string, or null.

    A day is a valid calendar date written yyyy-mm-dd, alone or followed by
    'T' or a space and anything (a time of day). Other spellings, dd/mm/yyyy
    included, and impossible dates such as 2023-02-30 give no day. Checking
    the eleventh character and parsing the first ten strictly costs less per
    row than a regular expression.
    """
    col = F.col(c) if isinstance(c, str) else c
    shape = (F.length(col) == 10) | F.substring(col, 11, 1).isin("T", " ")
    return F.when(shape, F.try_to_date(F.substring(col, 1, 10), DAY_FORMAT))


def stated_day(c: str | Column = "sale_date") -> Column:
    """The calendar day that a sale date states: as :func:`sale_day` reads it, or
    written dd/mm/yyyy; otherwise null."""
    col = F.col(c) if isinstance(c, str) else c
    other = F.when(F.length(col) == 10, F.try_to_date(col, "dd/MM/yyyy"))
    return F.coalesce(sale_day(col), other)


def calendar_parts(day: str | Column) -> list[Column]:
    """Year, month and weekday (1 = Sunday ... 7 = Saturday) of a day."""
    d = F.col(day) if isinstance(day, str) else day
    return [
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofweek(d).alias("day_of_week"),
    ]
