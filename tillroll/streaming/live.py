"""Streaming views kept up to date from the stream of captured sale records.

All use Structured Streaming with a checkpoint, so a stopped query resumes
from its last committed batch without loss or double counting. The totals and the
daily revenue write, per trigger, only the rows that changed into a changelog
folder named by batch id (a replayed batch overwrites its own folder), and a
reader folds the changelog into the current view. Work per trigger is therefore
in proportion to the new captures, not to the history.

* Category totals: a streaming aggregation per category in update mode; the
  state is one row per category.
* Current sales: each batch is merged into the current-state table, where an older
  capture never replaces a newer one, in whatever order batches arrive and
  however often one is replayed. There is no streaming state.
* Daily revenue: valid dated sales split into on-time and late rows. A row is
  late when it was captured at or after 00:00 of the eighth day after its
  sale day. On-time rows are summed per day by an event-time aggregation
  whose watermark trails the latest sale day seen by eight days, so a day's
  state is dropped seven days after the day ends; late rows are counted per
  day by a stateless query. With captures arriving in capture order and no
  sale captured before its own day, no on-time row is ever behind the
  watermark.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.dates import sale_day
from tillroll.functions.money import clean_amount, is_valid_sale, units_to_money, units_total
from tillroll.operators.cube import apply_captures
from tillroll.operators.current import merge_latest, read_current
from tillroll.schema import RECORD_SCHEMA
from tillroll.sources.fs import child_names
from tillroll.sources.tables import parquet_stream

BATCH_PREFIX = "batch="
LATE_AFTER_DAYS = 8

# Changelog row schemas, for reading before the first batch.
_TOTALS = "category string, sale_count long, revenue_units decimal(38,0), amounts long"
_ON_TIME = "day_start timestamp, sale_count long, revenue_units decimal(38,0)"
_LATE = "sale_day date, late_count long, early_count long, early_units decimal(38,0)"


def capture_stream(
    spark: SparkSession, path: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files of captured sale records under ``path`` (a folder, or a
    pattern of files and folders) read as a stream. A trigger reads all files
    that have arrived, or ``files_per_trigger`` of them, oldest first."""
    return parquet_stream(spark, RECORD_SCHEMA, path, files_per_trigger)


def _changelog_writer(target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target.rstrip('/')}/{BATCH_PREFIX}{batch_id:09d}")

    return write


def _start_batches(df: DataFrame, apply: Callable[[DataFrame, int], None], checkpoint: str,
                   available_now: bool, interval: str, mode: str = "append") -> StreamingQuery:
    writer = (
        df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(apply)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=interval
    )
    return writer.start()


def _start(df: DataFrame, mode: str, target: str, checkpoint: str, available_now: bool,
           interval: str) -> StreamingQuery:
    return _start_batches(df, _changelog_writer(target), checkpoint, available_now, interval, mode)


def _changelog(spark: SparkSession, target: str, schema: str) -> DataFrame:
    """Every changelog row with the batch that wrote it; empty (with
    ``schema`` plus the batch) before the first batch has been written."""
    if not any(n.startswith(BATCH_PREFIX) for n in child_names(spark, target)):
        return spark.createDataFrame([], f"{schema}, batch int")
    return spark.read.option("basePath", target).parquet(f"{target.rstrip('/')}/{BATCH_PREFIX}*")


# Category totals.


def category_totals_stream(captures: DataFrame) -> DataFrame:
    """Streaming running totals per category (exact revenue in ten-thousandths)."""
    return captures.groupBy("category").agg(
        F.count(F.lit(1)).alias("sale_count"),
        units_total("total_amount").alias("revenue_units"),
        F.count(clean_amount("total_amount")).alias("amounts"),
    )


def start_category_totals(captures: DataFrame, target: str, checkpoint: str,
                          available_now: bool = False, interval: str = "60 seconds") -> StreamingQuery:
    """Start the category totals stream (update mode, changelog per batch)."""
    return _start(category_totals_stream(captures), "update", target, checkpoint, available_now, interval)


def read_category_totals(spark: SparkSession, target: str) -> DataFrame:
    """Latest running totals per category: sale_count, revenue, avg_sale."""
    latest = _changelog(spark, target, _TOTALS).groupBy("category").agg(
        F.max_by(F.struct("sale_count", "revenue_units", "amounts"), F.col("batch")).alias("t")
    )
    revenue = units_to_money(F.col("t.revenue_units"))
    return latest.select(
        "category",
        F.col("t.sale_count").alias("sale_count"),
        revenue.alias("revenue"),
        F.try_divide(revenue, F.col("t.amounts").cast("double")).alias("avg_sale"),
    )


# Current sales.


def start_current_sales(captures: DataFrame, target: str, checkpoint: str,
                        available_now: bool = False, interval: str = "60 seconds") -> StreamingQuery:
    """Start the stream that merges each batch of captures into the current-state
    table at ``target``."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_latest(batch.sparkSession, batch, target)

    return _start_batches(captures, merge, checkpoint, available_now, interval)


def read_current_sales(spark: SparkSession, target: str) -> DataFrame:
    """The current-state table: the latest capture of each sale_id."""
    return read_current(spark, target)


def start_sales_cube(captures: DataFrame, target: str, checkpoint: str,
                     available_now: bool = False, interval: str = "60 seconds") -> StreamingQuery:
    """Start the stream that applies each batch of captures to the monthly cube at
    ``target``."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        apply_captures(batch.sparkSession, batch, target)

    return _start_batches(captures, apply, checkpoint, available_now, interval)


# Daily revenue with late captures counted apart.


def _dated_valid(captures: DataFrame) -> DataFrame:
    """Valid dated sales, each marked late, or early when captured before its own day."""
    day = sale_day("sale_date")
    start = F.col("sale_day").cast(T.TimestampNTZType())
    return (
        captures.where(is_valid_sale("total_amount"))
        .select(day.alias("sale_day"), "exported_at", "total_amount")
        .where(F.col("sale_day").isNotNull())
        .withColumn(
            "late",
            F.col("exported_at")
            >= F.date_add(F.col("sale_day"), LATE_AFTER_DAYS).cast(T.TimestampNTZType()),
        )
        .withColumn("early", F.coalesce(F.col("exported_at") < start, F.lit(False)))
    )


def on_time_stream(captures: DataFrame) -> DataFrame:
    """Streaming on-time sales and revenue per sale day, closed by the watermark.

    Sales dated after their capture are not in it: one of them would move the
    watermark ahead and close days whose sales are still to come."""
    dated = _dated_valid(captures).where(~F.col("late") & ~F.col("early"))
    return (
        dated.withColumn("day_start", F.to_timestamp(F.col("sale_day")))
        .withWatermark("day_start", f"{LATE_AFTER_DAYS} days")
        .groupBy("day_start")
        .agg(
            F.count(F.lit(1)).alias("sale_count"),
            units_total("total_amount").alias("revenue_units"),
        )
    )


def apart_stream(captures: DataFrame) -> DataFrame:
    """Streaming late captures and sales dated after their capture."""
    return _dated_valid(captures).where(F.col("late") | F.col("early"))


def _apart_writer(target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        early = F.col("early")
        counts = batch.groupBy("sale_day").agg(
            F.count_if("late").alias("late_count"),
            F.count_if(early).alias("early_count"),
            units_total(F.when(early, F.col("total_amount"))).alias("early_units"),
        )
        counts.write.mode("overwrite").parquet(f"{target.rstrip('/')}/{BATCH_PREFIX}{batch_id:09d}")

    return write


def start_daily_revenue(captures: DataFrame, target: str, checkpoint: str,
                        available_now: bool = False, interval: str = "60 seconds") -> list[StreamingQuery]:
    """Start the on-time query and that of sales counted apart; both keep their own checkpoint."""
    on_time = _start(on_time_stream(captures), "update", f"{target}/on_time",
                     f"{checkpoint}/on_time", available_now, interval)
    apart = _start_batches(apart_stream(captures), _apart_writer(f"{target}/late"),
                           f"{checkpoint}/late", available_now, interval)
    return [on_time, apart]


def read_daily_revenue(spark: SparkSession, target: str) -> DataFrame:
    """One row per day with on-time sale_count and revenue and the late count."""
    on_time = _changelog(spark, f"{target}/on_time", _ON_TIME).groupBy("day_start").agg(
        F.max_by(F.struct("sale_count", "revenue_units"), F.col("batch")).alias("t")
    ).select(
        F.to_date("day_start").alias("sale_day"),
        F.col("t.sale_count").alias("sale_count"),
        F.col("t.revenue_units").alias("revenue_units"),
    )
    late = _changelog(spark, f"{target}/late", _LATE).groupBy("sale_day").agg(
        F.sum("late_count").alias("late_count"),
        F.sum("early_count").alias("early_count"),
        F.sum("early_units").cast("decimal(38,0)").alias("early_units"),
    )
    none = F.lit(0)
    units = F.coalesce("revenue_units", none) + F.coalesce("early_units", none)
    return on_time.join(late, "sale_day", "full").select(
        "sale_day",
        (F.coalesce("sale_count", none) + F.coalesce("early_count", none))
        .cast("long")
        .alias("sale_count"),
        units_to_money(units.cast("decimal(38,0)")).alias("revenue"),
        F.coalesce("late_count", F.lit(0)).cast("long").alias("late_count"),
    )
