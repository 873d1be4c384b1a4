"""File sinks.

Every writer goes through Spark's file commit protocol, so a folder is either
the complete output of one successful job or carries no ``_SUCCESS`` marker.
Results overwrite their target by default; ``mode`` can ask for ``append``,
``ignore`` or ``error`` instead. No writer coalesces to one file: each task
writes its own part, so output size never funnels through a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import csv_safe_text, tsv_safe_text
from tillroll.schema import SALE_COLUMNS


def write_result(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    mode: str = "overwrite",
    partition_by: Sequence[str] | None = None,
) -> str:
    """Write a result in any format Spark knows, Parquet by default."""
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def delimited_lines(df: DataFrame, sep: str = "\t") -> DataFrame:
    """Each row as one line of text: cells joined by ``sep``, null as empty.

    Tabs, CR and LF inside values become spaces (for a tab separator), so
    every row stays one line with the same number of cells.
    """
    if sep == "\t":
        render = tsv_safe_text
    else:
        def render(c):
            return F.translate(c.cast("string"), f"{sep}\r\n", " " * (len(sep) + 2))
    cells = [F.coalesce(render(F.col(c)), F.lit("")) for c in df.columns]
    return df.select(F.concat_ws(sep, *cells).alias("value"))


def write_delimited(df: DataFrame, path: str, sep: str = "\t", mode: str = "overwrite") -> str:
    """Store a report as delimited text without a header (tab by default)."""
    delimited_lines(df, sep).write.mode(mode).text(path)
    return path


# Options that make Spark's CSV writer emit cells exactly as given: no
# quoting or escaping, no trimming, and empty strings as empty cells.
RAW_CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": "",
    "escapeQuotes": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "nullValue": "",
    "encoding": "UTF-8",
}


def export_rows(df: DataFrame, columns: Sequence[str] = SALE_COLUMNS) -> DataFrame:
    """Render the export columns as text: commas become ';', CR and LF spaces,
    booleans true/false, numbers in their round-tripping form."""
    return df.select(*[csv_safe_text(F.col(c)).alias(c) for c in columns])


def write_raw_csv(df: DataFrame, path: str, mode: str = "error") -> str:
    """Write one comma-separated export: a header line per part file, no quoting.

    The default mode refuses to replace an existing export.
    """
    export_rows(df).write.mode(mode).options(**RAW_CSV_OPTIONS).csv(path)
    return path


def write_concurrently(writes: dict[str, Callable[[], str]], max_workers: int = 4) -> dict[str, str]:
    """Run several independent writes as concurrent Spark jobs.

    Writes fed by one persisted input are small, latency-bound jobs; submitting
    them from a few driver threads lets the scheduler overlap them instead of
    running them one after another. Returns each write's result by name; the
    first failure is raised.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(max_workers, len(writes)))) as pool:
        futures = {name: pool.submit(write) for name, write in writes.items()}
        return {name: future.result() for name, future in futures.items()}
