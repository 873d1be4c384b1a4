"""The history of sale documents.

Sale documents change after they were first exported: amounts are corrected,
payments fail, quantities are fixed. The current-state table forgets what was there
before; the history keeps each version of a document with the time it was valid, so
reports can be run as of any past moment. Each version also keeps the times of all
captures that showed it. Captures may therefore arrive in any order: one that falls
inside a version's time splits it exactly as if it had been there from the start.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.schema import RECORD_SCHEMA, SALE_SCHEMA
from tillroll.sources.parted import PART, PartedTables, id_part, values

HISTORY = "history"
#: A version: its number and times, the names of the columns that changed with it, and
#: the document's columns as its first capture has them.
HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("version", T.IntegerType()),
        T.StructField("valid_from", T.TimestampNTZType()),
        T.StructField("valid_to", T.TimestampNTZType()),
        T.StructField("captured_at", T.ArrayType(T.TimestampNTZType())),
        T.StructField("changed", T.StringType()),
        *SALE_SCHEMA.fields,
    ]
)


def versions(captures: DataFrame) -> DataFrame:
    """Versions of every document in ``captures`` (see :data:`HISTORY_SCHEMA`).

    A capture starts a version when any column but exported_at differs from the capture
    before; null equals null, NaN equals NaN and 0.0 equals -0.0. Copies of a capture are
    merged map-side first, so a document has at most as many rows as there were export
    cycles.
    """
    content = [c for c in captures.columns if c not in ("sale_id", "exported_at")]
    once = captures.groupBy("sale_id", "exported_at").agg(F.first(F.struct(*content)).alias("row"))
    in_order = Window.partitionBy("sale_id").orderBy("exported_at")
    before = F.col("before")
    differs = lambda c: ~F.col(f"row.{c}").eqNullSafe(before[c])
    changed = F.concat_ws(",", *[F.when(before.isNotNull() & differs(c), c) for c in content])
    marked = (
        once.withColumn("before", F.lag("row").over(in_order))
        .withColumn("changed", changed)
        .withColumn("starts", before.isNull() | (F.col("changed") != ""))
        .drop("before")
        .withColumn("version", F.sum(F.col("starts").cast("int")).over(in_order).cast("int"))
    )
    first = F.min_by(F.struct("changed", "row"), "exported_at")
    found = marked.groupBy("sale_id", "version").agg(
        first.alias("first"), F.sort_array(F.collect_list("exported_at")).alias("captured_at")
    )
    next_version = Window.partitionBy("sale_id").orderBy("version")
    valid_from = F.get("captured_at", F.lit(0))
    return found.select(
        "version",
        valid_from.alias("valid_from"),
        F.lead(valid_from).over(next_version).alias("valid_to"),
        "captured_at",
        "first.changed",
        "sale_id",
        *[F.col(f"first.row.{c}").alias(c) for c in content],
    )


def captures_of(history: DataFrame) -> DataFrame:
    """The captures that a history was made of, copies left out."""
    return history.select(*SALE_SCHEMA.fieldNames(), F.explode("captured_at").alias("exported_at"))


def add_captures(spark: SparkSession, captures: DataFrame, table_dir: str) -> str | None:
    """Add captures to the stored history at ``table_dir``, in any order. Only parts of the
    table with a capture that it hasn't seen are rewritten; a repeated batch changes
    nothing. Returns the latest commit."""
    tables = PartedTables(spark, table_dir)
    incoming = captures.select(*RECORD_SCHEMA.fieldNames()).withColumn(PART, id_part())
    if tables.parts(HISTORY):
        held = tables.read(HISTORY, HISTORY_SCHEMA, values(incoming))
        seen = held.select("sale_id", F.explode("captured_at").alias("exported_at"))
        unseen = incoming.select(PART, "sale_id", "exported_at").join(
            seen, ["sale_id", "exported_at"], "left_anti"
        )
        touched = values(unseen)
        if not touched:
            return tables.commits()[-1]
        before = captures_of(tables.read(HISTORY, HISTORY_SCHEMA, touched)).withColumn(PART, id_part())
        incoming = incoming.where(F.col(PART).isin(touched)).unionByName(before)
    made = versions(incoming.drop(PART)).withColumn(PART, id_part())
    new = tables.write(HISTORY, made)
    return tables.commit({HISTORY: (new, [])}) if new else None


def read_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored history: one row per version of a document."""
    return PartedTables(spark, table_dir).read(HISTORY, HISTORY_SCHEMA)


def sales_at(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The sales as they looked at ``moment``: the version of each document that was
    valid then. Documents first captured later are not in it."""
    at = F.lit(moment).cast("timestamp_ntz")
    valid = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (at < F.col("valid_to")))
    return history.where(valid).select(*SALE_SCHEMA.fieldNames())
