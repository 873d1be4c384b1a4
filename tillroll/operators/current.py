"""Current state of sale documents from their captures.

A periodic export captures a sale document again when it changes, sometimes
unchanged, and sometimes writes a capture twice. The current state of a
document is its latest capture (greatest ``exported_at``); captures equal in
sale_id and exported_at are copies, so the choice is unambiguous and does not
depend on batch split, order or repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.schema import RECORD_SCHEMA
from tillroll.sources.parted import PART, PartedTables, id_part, values


def latest_captures(df: DataFrame, key: str = "sale_id", clock: str = "exported_at") -> DataFrame:
    """One row per key: the row with the greatest ``clock``, all columns as stored.

    A single aggregation with ``max_by`` over a struct of the row; partial
    aggregation keeps one candidate per key per map task, so a document
    captured a million times still reduces map-side.
    """
    others = [c for c in df.columns if c != key]
    picked = df.groupBy(key).agg(F.max_by(F.struct(*others), F.col(clock)).alias("_row"))
    return picked.select(key, *[F.col(f"_row.{c}").alias(c) for c in others])


def capture_duplicates(df: DataFrame, key: str = "sale_id", clock: str = "exported_at") -> DataFrame:
    """Documents captured more than once: captures, distinct versions (all
    columns but the capture time; null equals null and NaN equals NaN), and
    the first and last capture times."""
    content = F.struct(*[F.col(c) for c in df.columns if c not in (key, clock)])
    repeated = (
        df.groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("captures"),
            F.min(clock).alias(f"first_{clock}"),
            F.max(clock).alias(f"last_{clock}"),
        )
        .where(F.col("captures") >= 2)
    )
    # Only documents captured again are compared in full.
    versions = df.join(repeated.select(key), key, "left_semi").groupBy(key)
    return repeated.join(versions.agg(F.count_distinct(content).alias("versions")), key).select(
        key, "captures", "versions", f"first_{clock}", f"last_{clock}"
    )


CURRENT = "current"


def read_current(spark: SparkSession, table_dir: str, schema: StructType = RECORD_SCHEMA) -> DataFrame:
    """The current-state table at ``table_dir``: one row per document."""
    return PartedTables(spark, table_dir).read(CURRENT, schema)


def merge_latest(
    spark: SparkSession,
    captures: DataFrame,
    table_dir: str,
    key: str = "sale_id",
    clock: str = "exported_at",
) -> str | None:
    """Upsert captures into the current-state table at ``table_dir``.

    A capture replaces the held row only when it is newer; new keys are inserted.
    Only the parts of the table that hold a changed document are rewritten, and all
    of a merge is committed at once (see :mod:`tillroll.sources.parted`). Captures
    that the table already has change nothing. Returns the latest commit.
    """
    tables = PartedTables(spark, table_dir)
    incoming = captures.withColumn(PART, id_part(key))
    held_parts = tables.parts(CURRENT)
    if held_parts:
        held = tables.read(CURRENT, captures.schema, values(incoming)).select(
            key, F.col(clock).alias("_held")
        )
        newest = incoming.groupBy(PART, key).agg(F.max(clock).alias("_new"))
        newer = F.col("_held").isNull() | (F.col("_new") > F.col("_held"))
        touched = values(newest.join(held, key, "left").where(newer))
        if not touched:
            return tables.commits()[-1]
        before = tables.read(CURRENT, captures.schema, touched).withColumn(PART, id_part(key))
        incoming = incoming.where(F.col(PART).isin(touched)).unionByName(before)
    new = tables.write(CURRENT, latest_captures(incoming, key, clock))
    return tables.commit({CURRENT: (new, [])}) if new else None
