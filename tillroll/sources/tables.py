"""The raw tables of a sales store and the catalog table over them.

A data folder holds one Parquet table per name: ``sale_records`` (the typed
raw zone, one row per capture of a sale document), ``export_lines`` (the
comma-separated raw zone, one row per physical line) and ``doc_dumps`` (JSON
Lines dumps of the sales collection, one row per line).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

RAW_SALES = "raw_sales"


def table_path(data_dir: str, name: str) -> str:
    """Path of a raw table in a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A raw table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_path(data_dir: str, name: str) -> str:
    """Path under which a file stream finds a table, be it one Parquet file or a
    folder of part files: a pattern, since a stream refuses the path of a file."""
    path = table_path(data_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def parquet_stream(
    spark: SparkSession, schema: StructType | str, path: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files under ``path`` as a stream, all that have arrived at once or
    ``files_per_trigger`` at a time, oldest first."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def sale_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every capture of every sale document, as stored (21 columns)."""
    return read_table(spark, data_dir, "sale_records")


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the comma-separated export files: export_file, line_no, line."""
    return read_table(spark, data_dir, "export_lines")


def doc_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the JSON Lines dumps: dump_file, line_no, doc."""
    return read_table(spark, data_dir, "doc_dumps")


def register_raw_sales(
    spark: SparkSession, path: str, name: str = RAW_SALES, as_table: bool = False
) -> str:
    """Expose a Parquet raw zone as a catalog table for listing and SQL.

    By default the table is a session-scoped view over the Parquet source, so
    re-registering points it at a new zone. With ``as_table`` it is an
    external table in the session catalog (the metastore, where one is
    configured), replaced if it exists; the files are never touched. Either
    way every query against it is planned afresh by Catalyst, so filters and
    column pruning reach the scan.
    """
    if as_table:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(name, path=path, source="parquet")
    else:
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {name} USING parquet OPTIONS (path '{_quote(path)}')"
        )
    return name


def _quote(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")
