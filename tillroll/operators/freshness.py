"""Export freshness: how long after a sale is recorded its capture is taken.

The periodic export captures documents every few minutes; a capture taken days
after the sale was recorded is late for every report that reads the raw zone.
Per calendar month of capture this reports the captures, those with a readable
recording time, the late ones (seven days or more) and exact percentiles of
the delay in hours. Times are compared as written, with no zone shift.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.quantiles import exact_quantiles

# Recorded sale time, ISO 8601 with a trailing Z.
CREATED_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"
# A capture this many days or more after the recorded sale is late.
LATE_DAYS = 7
DELAY_PROBS = [0.5, 0.9, 0.99]


def capture_delays(df: DataFrame) -> DataFrame:
    """Per capture: its month and the delay in hours since the recorded sale
    time (null when that time is missing or unreadable)."""
    created = F.try_to_timestamp(F.col("created_at"), F.lit(CREATED_FORMAT)).cast("timestamp_ntz")
    seconds = F.timestamp_diff("SECOND", created, F.col("exported_at"))
    return df.select(
        F.trunc(F.col("exported_at").cast("date"), "month").alias("capture_month"),
        (seconds / F.lit(3600.0)).alias("delay_hours"),
    )


def capture_latency(df: DataFrame) -> DataFrame:
    """Captures, timed captures, late captures and delay percentiles (hours)
    per month of capture."""
    delays = capture_delays(df)
    counts = delays.groupBy("capture_month").agg(
        F.count(F.lit(1)).alias("captures"),
        F.count("delay_hours").alias("timed"),
        F.count_if(F.col("delay_hours") >= LATE_DAYS * 24).alias("late_captures"),
    )
    percentiles = (
        exact_quantiles(delays, ["capture_month"], "delay_hours", DELAY_PROBS)
        .groupBy("capture_month")
        .agg(
            *[
                F.max(F.when(F.col("p") == p, F.col("q"))).alias(name)
                for p, name in zip(DELAY_PROBS, ("median_hours", "p90_hours", "p99_hours"))
            ]
        )
    )
    return counts.join(percentiles, "capture_month", "left")
