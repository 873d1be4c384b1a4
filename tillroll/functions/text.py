"""Rendering values as text for delimited files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def csv_safe_text(c: Column) -> Column:
    """Text for an unquoted comma-separated export: commas become ';', CR and
    LF become spaces; nothing is trimmed. Booleans render as true/false and
    numbers in Spark's shortest round-tripping form. Null stays null."""
    return F.translate(c.cast("string"), ",\r\n", ";  ")


def tsv_safe_text(c: Column) -> Column:
    """Text for a tab-separated report: tabs, CR and LF become spaces."""
    return F.translate(c.cast("string"), "\t\r\n", "   ")


def bare_text(c: str | Column) -> Column:
    """The text without outer spaces, tabs and line breaks; null when nothing is left."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nullif(F.btrim(col, F.lit(" \t\r\n")), F.lit(""))


def label(c: str | Column) -> Column:
    """A label that compares equal however it was typed: bare text in lower case, with
    'unknown' as null."""
    return F.nullif(F.lower(bare_text(c)), F.lit("unknown"))
