"""Export jobs: the sales collection into the comma-separated raw zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.reconcile import audit_exports
from tillroll.plans.ingest import INGEST_TO_PARQUET_SQL
from tillroll.session import cluster_cores, state_partitions, work_dir
from tillroll.sources.parted import values
from tillroll.sources.tables import doc_dumps, stream_path
from tillroll.streaming import export as E


def incremental_export(
    spark: SparkSession, data_dir: str, raw_zone: str | None = None, limit: int | None = None
) -> DataFrame:
    """Export the dumped collection, ``limit`` documents per cycle or all in one, then
    return the raw zone read back. Each cycle adds one export, and a rerun over the
    same zone adds none."""
    raw_zone = raw_zone or f"{work_dir(spark, 'export')}/raw"
    E.export_until_done(spark, doc_dumps(spark, data_dir), raw_zone, limit)
    return E.read_exports(spark, raw_zone)


def continuous_export(
    spark: SparkSession, data_dir: str, raw_zone: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Run the export stream over the dump table until it has consumed what is
    there and return the raw zone read back. Started again on the same
    checkpoint, the stream exports only documents it has not seen."""
    base = work_dir(spark, "stream_export")
    raw_zone = raw_zone or f"{base}/raw"
    checkpoint = checkpoint or f"{base}/checkpoint"
    with state_partitions(spark, cluster_cores(spark)):
        query = E.start_continuous_export(
            E.document_stream(spark, stream_path(data_dir, "doc_dumps")),
            raw_zone,
            checkpoint,
            available_now=True,
        )
    query.awaitTermination()
    return E.read_exports(spark, raw_zone)


def audit_raw_zone(spark: SparkSession, data_dir: str, raw_zone: str) -> DataFrame:
    """Audit a raw zone that the dumped collection was exported to, a row for each export;
    documents that were never exported are in a row without one."""
    return audit_exports(spark, raw_zone, E.exported_documents(spark, doc_dumps(spark, data_dir), raw_zone))


def export_audit(spark: SparkSession, data_dir: str, raw_zone: str | None = None) -> DataFrame:
    """Export the dumped collection to a new raw zone, one cycle per dump file, and audit
    what was written: a row for each dump file, whose figures show that nothing was lost,
    repeated, broken or altered."""
    raw_zone = raw_zone or f"{work_dir(spark, 'audited_export')}/raw"
    dumps = doc_dumps(spark, data_dir)
    written = E.export_file_cycles(spark, dumps, raw_zone)
    exports = [
        (file, written[file].rsplit("/", 1)[1] if file in written else None)
        for file in values(dumps, "dump_file")
    ]
    of_file = spark.createDataFrame(exports, "dump_file string, export string")
    # Which export a document belongs to follows from its file, not from the exporter's index.
    documents = E.exported_documents(spark, dumps, raw_zone).drop("export").join(of_file, "dump_file")
    rows = dumps.groupBy("dump_file").agg(F.count(F.lit(1)).alias("rows")).join(of_file, "dump_file")
    audited = audit_exports(spark, raw_zone, documents).withColumnRenamed("documents", "new_documents")
    counts = ["new_documents", "records", "malformed", "missing", "repeated", "altered"]
    return rows.join(audited, "export", "left").select(
        "dump_file",
        F.col("rows").alias("documents"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
    )


# Reference SQL (DuckDB): the normalised documents with the export's text rules.
_TEXT = ["sale_id", "user_id", "product_id", "product_name", "sale_date", "category", "store_id",
         "payment_method", "region", "customer_gender", "created_at", "updated_at"]
_ALL = [
    "sale_id", "user_id", "product_id", "product_name", "quantity", "unit_price", "total_amount",
    "sale_date", "category", "store_id", "payment_method", "region", "customer_age",
    "customer_gender", "discount_applied", "discount_amount", "shipping_cost", "tax_amount",
    "created_at", "updated_at",
]
INCREMENTAL_EXPORT_SQL = (
    "SELECT " + ", ".join(
        f"translate({c}, ',' || chr(13) || chr(10), ';  ') AS {c}" if c in _TEXT else c
        for c in _ALL
    ) + " FROM (" + INGEST_TO_PARQUET_SQL + ")"
)
CONTINUOUS_EXPORT_SQL = INCREMENTAL_EXPORT_SQL
# Reference SQL (DuckDB): the figures of a sound zone.
EXPORT_AUDIT_SQL = (
    "WITH n AS (" + INGEST_TO_PARQUET_SQL.replace("SELECT ", "SELECT dump_file, ", 1) + "), "
    "g AS (SELECT dump_file, count(*) AS k, "
    "CAST(sum(CAST(total_amount AS DECIMAL(18,4))) AS DOUBLE) AS revenue FROM n GROUP BY dump_file) "
    "SELECT dump_file, count(*) AS documents, COALESCE(any_value(k), 0) AS new_documents, "
    "COALESCE(any_value(k), 0) AS records, 0 AS malformed, 0 AS missing, 0 AS repeated, 0 AS altered, "
    "COALESCE(any_value(revenue), 0) AS revenue FROM doc_dumps LEFT JOIN g USING (dump_file) GROUP BY dump_file"
)
