"""Ingestion jobs: reading the document dumps and the comma-separated raw
zone, copying the collection into the Parquet raw zone, auditing and copying
export files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.audit import raw_zone_audit as audit_lines
from tillroll.operators import repair as RP
from tillroll.schema import EXPORT_DEFAULTS, SALE_COLUMNS, SALE_FIELDS
from tillroll.session import work_dir
from tillroll.sources import delimited as D
from tillroll.sources import documents as J
from tillroll.sources.fs import staged
from tillroll.sources.tables import doc_dumps, export_lines
from tillroll.sinks.files import write_result

DUMP_ORDER = ("dump_file", "line_no")


def scan_documents(spark: SparkSession, data_dir: str, limit: int | None = None) -> DataFrame:
    """Every dumped document with the fixed twenty-field schema, as written:
    no id derivation and no defaults; repeated lines stay. ``limit`` caps the
    rows, taken in dump order (dump_file, line_no); by default there is no cap."""
    docs = doc_dumps(spark, data_dir)
    if limit is not None:
        docs = docs.orderBy(*DUMP_ORDER).limit(limit)
    return J.parse_documents(docs).select(*SALE_COLUMNS)


def infer_documents(spark: SparkSession, data_dir: str, staging_dir: str | None = None) -> DataFrame:
    """The documents as a table whose columns are the union of all their
    fields, with types widened where documents disagree (whole and decimal
    numbers give double; objects and text give text).

    The document text is staged as JSON Lines in the shared folder and read
    back with Spark's JSON reader, whose schema inference is a distributed
    pass over every document.
    """
    staging = staging_dir or work_dir(spark, "documents_json")
    doc_dumps(spark, data_dir).select(F.col("doc").alias("value")).write.mode("overwrite").text(
        staging
    )
    return spark.read.option("samplingRatio", "1.0").option("mode", "PERMISSIVE").json(staging)


def normalised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One export record per distinct sale_id: id derived from ``_id``,
    defaults filled, first occurrence by (dump_file, line_no) kept."""
    docs = J.normalise_documents(doc_dumps(spark, data_dir), keep=DUMP_ORDER)
    return J.first_by_position(docs, "sale_id", DUMP_ORDER).select(*SALE_COLUMNS)


def ingest_to_parquet(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Copy the document dump into a typed Parquet raw zone (overwriting it)
    and return the zone as read back."""
    target = target or f"{work_dir(spark, 'ingest')}/raw_zone"
    write_result(normalised_documents(spark, data_dir), target, "parquet", "overwrite")
    return spark.read.parquet(target)


def scan_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed sales rows from every line of every export file, headers skipped."""
    return D.split_records(export_lines(spark, data_dir))


def raw_zone_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: lines, headers, well-formed records and malformed lines."""
    return audit_lines(export_lines(spark, data_dir))


def raw_zone_repair(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Recover the sales of a damaged raw zone: broken records joined, repeated exports
    merged. They are stored under ``sales`` in ``out_dir`` and lines that are no use under
    ``unusable``; a rerun replaces both. Returns the recovered sales."""
    out_dir = out_dir or work_dir(spark, "repaired")
    with staged(RP.assemble_records(export_lines(spark, data_dir)), work_dir(spark, "records")) as records:
        write_result(RP.unusable_lines(records), f"{out_dir}/unusable")
        write_result(RP.recovered_sales(records), f"{out_dir}/sales")
    return spark.read.parquet(f"{out_dir}/sales")


def copy_delimited(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Copy every export line to a new folder as plain delimited text and
    return the copy read back, one row per line."""
    target = target or f"{work_dir(spark, 'copy')}/raw_copy"
    D.copy_lines(export_lines(spark, data_dir), target)
    return D.read_lines(spark, target)


# Reference SQL (DuckDB) for the readers above.

_INT = "^[+-]?[0-9]+$"
_NUM = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _json_field(name: str, kind: str) -> str:
    path = f"'$.\"{name}\"'"
    jt = f"json_type(doc::JSON, {path})"
    text = f"json_extract_string(doc::JSON, {path})"
    if kind == "string":
        return (
            f"CASE WHEN {jt} = 'OBJECT' THEN json_extract_string(doc::JSON, '$.\"{name}\".\"$date\"') "
            f"WHEN {jt} = 'VARCHAR' THEN {text} END"
        )
    scalar = f"CASE WHEN {jt} IN ('OBJECT', 'ARRAY') THEN NULL ELSE {text} END"
    if kind == "int":
        return f"CASE WHEN regexp_matches({scalar}, '{_INT}') THEN TRY_CAST({scalar} AS INTEGER) END"
    if kind == "double":
        return f"CASE WHEN regexp_matches({scalar}, '{_NUM}') THEN TRY_CAST({scalar} AS DOUBLE) END"
    return f"CASE WHEN {jt} = 'BOOLEAN' THEN {text} = 'true' END"


def _kind(dtype) -> str:
    name = dtype.simpleString()
    return {"int": "int", "double": "double", "boolean": "bool"}.get(name, "string")


def _sql_literal(value) -> str:
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, str):
        return "'" + value + "'"
    return repr(value)


_DUCK_TYPES = {"int": "INTEGER", "double": "DOUBLE", "bool": "BOOLEAN", "string": "VARCHAR"}

SCAN_DOCUMENTS_SQL = "SELECT " + ", ".join(
    f"{_json_field(n, _kind(t))} AS {n}" for n, t in SALE_FIELDS
) + " FROM doc_dumps"

_ID = (
    "CASE WHEN json_type(doc::JSON, '$._id') = 'OBJECT' "
    "AND json_extract_string(doc::JSON, '$._id.\"$oid\"') IS NOT NULL "
    "THEN json_extract_string(doc::JSON, '$._id.\"$oid\"') "
    "WHEN json_type(doc::JSON, '$._id') = 'VARCHAR' THEN json_extract_string(doc::JSON, '$._id') "
    f"ELSE {_json_field('sale_id', 'string')} END"
)
INGEST_TO_PARQUET_SQL = (
    "SELECT " + ", ".join(
        [f"{_ID} AS sale_id"]
        + [
            f"CAST(COALESCE({_json_field(n, _kind(t))}, {_sql_literal(EXPORT_DEFAULTS[n])}) "
            f"AS {_DUCK_TYPES[_kind(t)]}) AS {n}"
            for n, t in SALE_FIELDS if n != "sale_id"
        ]
    )
    + " FROM doc_dumps QUALIFY row_number() OVER (PARTITION BY " + _ID
    + " ORDER BY dump_file, line_no) = 1"
)

SCAN_DELIMITED_SQL = (
    "WITH c AS (SELECT string_split(line, ',') AS cells FROM export_lines WHERE line <> '"
    + ",".join(SALE_COLUMNS) + "') SELECT " + ", ".join(
        (
            f"CASE WHEN regexp_matches(nullif(cells[{i + 1}], ''), '{_INT}') "
            f"THEN TRY_CAST(cells[{i + 1}] AS INTEGER) END AS {n}"
            if _kind(t) == "int" else
            f"CASE WHEN regexp_matches(nullif(cells[{i + 1}], ''), '{_NUM}') "
            f"THEN TRY_CAST(cells[{i + 1}] AS DOUBLE) END AS {n}"
            if _kind(t) == "double" else
            f"CASE WHEN lower(cells[{i + 1}]) = 'true' THEN true "
            f"WHEN lower(cells[{i + 1}]) = 'false' THEN false END AS {n}"
            if _kind(t) == "bool" else
            f"nullif(cells[{i + 1}], '') AS {n}"
        )
        for i, (n, t) in enumerate(SALE_FIELDS)
    ) + " FROM c"
)

RAW_ZONE_AUDIT_SQL = (
    "WITH l AS (SELECT export_file, line_no, line, line = '" + ",".join(SALE_COLUMNS)
    + "' AS is_header, length(line) - length(replace(line, ',', '')) + 1 AS cells "
    "FROM export_lines) SELECT export_file, count(*) AS lines, "
    "count(*) FILTER (WHERE is_header) AS header_lines, "
    "count(*) FILTER (WHERE NOT is_header AND cells = 20) AS records, "
    "count(*) FILTER (WHERE NOT is_header AND cells <> 20) AS malformed, "
    "COALESCE(bool_or(line_no = 1 AND is_header), false) AS header_first "
    "FROM l GROUP BY export_file"
)

COPY_DELIMITED_SQL = "SELECT line FROM export_lines"
