"""Checks of the comma-separated raw zone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.schema import EXPORT_HEADER, SALE_COLUMNS


def raw_zone_audit(lines: DataFrame) -> DataFrame:
    """Per export file: lines, header lines, well-formed records, malformed
    lines and whether line 1 is a header.

    Cells are counted as commas plus one (quotes are plain characters), so a
    record is a non-header line with exactly twenty cells. One aggregation per
    file, partially aggregated map-side.
    """
    line = F.col("line")
    is_header = line == F.lit(EXPORT_HEADER)
    cells = F.length(line) - F.length(F.replace(line, F.lit(","), F.lit(""))) + 1
    is_record = ~is_header & (cells == len(SALE_COLUMNS))
    return lines.groupBy("export_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(is_header).alias("header_lines"),
        F.count_if(is_record).alias("records"),
        F.count_if(~is_header & ~is_record).alias("malformed"),
        F.coalesce(F.bool_or((F.col("line_no") == 1) & is_header), F.lit(False)).alias(
            "header_first"
        ),
    )
