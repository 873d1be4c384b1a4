"""Recovering records from a damaged comma-separated raw zone.

A line break inside a product name splits a record over two lines or more. A record starts
at a line that begins with a document id, or that is complete by itself; as long as it is
short of cells, it takes in the lines that follow.

Where a line belongs depends on all lines before it in its file. Files are handled in
blocks of lines: running totals are taken within each block, and those of earlier blocks
are added from a table of one row per block, so that a huge file is not one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.schema import EXPORT_HEADER, SALE_COLUMNS
from tillroll.sources.delimited import split_records

BLOCK_LINES = 100_000
PLACE = ["export_file", "block"]


def _so_far(lines: DataFrame, value: Column, fold: Callable, join: Callable, name: str) -> DataFrame:
    """Add the running ``fold`` of ``value`` in line order over each whole file."""
    lines = lines.withColumn("_value", value)
    earlier = Window.partitionBy("export_file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy(*PLACE).agg(fold("_value").alias("_total"))
    before = blocks.select(*PLACE, fold("_total").over(earlier).alias("_before"))
    inside = fold("_value").over(Window.partitionBy(*PLACE).orderBy("line_no"))
    found = lines.withColumn("_inside", inside).join(before, PLACE)
    return found.withColumn(name, join("_inside", "_before")).drop("_value", "_inside", "_before")


def assemble_records(lines: DataFrame) -> DataFrame:
    """Records of ``lines`` (export_file, line_no, line): export_file, line_no of its first
    line, line as one text, ``whole``, and its ``parts``, the lines it was made of. Lines that
    follow a record which has all its cells are records that aren't whole."""
    cells = F.length("line") - F.length(F.replace("line", F.lit(","), F.lit(""))) + 1
    header = F.col("line") == EXPORT_HEADER
    starts = header | (F.col("cells") >= len(SALE_COLUMNS)) | F.col("line").rlike("^[0-9A-Fa-f]{24}(,|\\z)")
    marked = (
        lines.select("export_file", "line_no", "line")
        .withColumn("block", F.floor(F.col("line_no") / BLOCK_LINES))
        .withColumn("cells", cells)
        .withColumn("starts", starts)
    )
    plus = lambda a, b: F.col(a) + F.coalesce(b, F.lit(0))
    summed = _so_far(marked, F.col("cells") - 1, F.sum, plus, "commas")
    # The latest start, with the commas before it.
    start = F.when(F.col("starts"), F.struct("line_no", (F.col("commas") - F.col("cells") + 1).alias("commas")))
    placed = _so_far(summed, start, F.max, F.coalesce, "start")
    # Cells that the record had before this line.
    had = F.col("commas") - F.col("cells") + 1 - F.col("start.commas") + 1
    joins = F.col("starts") | F.coalesce(had < len(SALE_COLUMNS), F.lit(False))
    first = F.when(joins, F.col("start.line_no")).otherwise(F.col("line_no"))
    return (
        placed.where(~header)
        .withColumn("first", first)
        .groupBy("export_file", "first")
        .agg(F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("parts"))
        .select(
            "export_file",
            F.col("first").alias("line_no"),
            F.array_join("parts.line", " ").alias("line"),
            "parts",
        )
        .withColumn("whole", _is_whole(F.col("line")))
    )


def _is_whole(line: Column) -> Column:
    cells = F.split(line, ",", -1)
    count = len(SALE_COLUMNS)
    complete = (F.size(cells) == count) | ((F.size(cells) == count + 1) & (F.get(cells, F.lit(count)) == ""))
    return complete & (F.get(cells, F.lit(0)) != "")


def recovered_sales(records: DataFrame) -> DataFrame:
    """One row per sale_id of the whole ``records``: its last record by file and line, and
    ``exports``, how many there are."""
    place = ["export_file", "line_no"]
    typed = split_records(records.where("whole"), keep=place, semicolon_decimals=True)
    others = [c for c in SALE_COLUMNS if c != "sale_id"]
    last = typed.groupBy("sale_id").agg(
        F.max_by(F.struct(*others), F.struct(*place)).alias("row"), F.count(F.lit(1)).alias("exports")
    )
    return last.select("sale_id", "row.*", "exports")


def unusable_lines(records: DataFrame) -> DataFrame:
    """The lines of which no record could be made: export_file, line_no, line."""
    return records.where("NOT whole").select("export_file", F.inline("parts"))
