"""Revenue forecast from the monthly sales history.

The model is a classical decomposition fitted entirely with aggregations:
monthly valid revenue per series is regressed on time by ordinary least
squares (closed form from the sums of x, y, xy and xx), and each calendar
month gets a seasonal factor, the mean ratio of actual to trend revenue in
that month. The forecast for a future month is trend times seasonal factor.
The history is one row per series and month, so every step is a window over
a series' months, a small grouped aggregation, or an equi-join on the
calendar month; future months are generated from each series' last month.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import sale_day
from tillroll.functions.money import money_sum
from tillroll.operators.filters import valid_sales

HORIZON_MONTHS = 6
ALL_SERIES = "all"


def monthly_revenue(df: DataFrame, series: str | None = None) -> DataFrame:
    """Valid revenue per series and calendar month (first day of the month).

    ``series`` names the column that splits the history (such as category);
    without it there is one series, ``all``.
    """
    key = F.col(series) if series else F.lit(ALL_SERIES)
    dated = valid_sales(df).withColumn("_day", sale_day("sale_date")).where(
        F.col("_day").isNotNull()
    )
    return dated.groupBy(key.alias("series"), F.trunc("_day", "month").alias("month")).agg(
        money_sum("total_amount").alias("revenue")
    )


def _t(month: Column) -> Column:
    return (F.year(month) * 12 + F.month(month) - 1).cast("double")


def with_trend(history: DataFrame, train: Column | None = None) -> DataFrame:
    """Each history row with its series' least-squares line (slope and
    intercept of revenue on month index) and its trend value.

    The sums of the closed form are window sums over the series' rows (one
    row per month), taken over the ``train`` rows only when given, so held-out
    rows carry the line fitted without them and no join is needed.
    """
    use = train if train is not None else F.lit(True)
    by_series = Window.partitionBy("series")
    t = _t(F.col("month"))

    def total(expr: Column) -> Column:
        return F.sum(F.when(use, expr)).over(by_series)

    n, sx, sy = total(F.lit(1.0)), total(t), total(F.col("revenue"))
    sxy, sxx = total(t * F.col("revenue")), total(t * t)
    denom = n * sxx - sx * sx
    slope = F.when(denom != 0, (n * sxy - sx * sy) / denom).otherwise(F.lit(0.0))
    return (
        history.withColumn("t", t)
        .withColumn("slope", slope)
        .withColumn("intercept", (sy - F.col("slope") * sx) / n)
        .withColumn("trend", F.col("intercept") + F.col("slope") * F.col("t"))
    )


def seasonal_factors(lined: DataFrame, train: Column | None = None) -> DataFrame:
    """Mean ratio of actual to trend revenue per series and calendar month."""
    rows = lined.where(train) if train is not None else lined
    return (
        rows.withColumn("ratio", F.try_divide(F.col("revenue"), F.col("trend")))
        .groupBy("series", F.month("month").alias("month_of_year"))
        .agg(F.avg("ratio").alias("seasonal"))
    )


def fit(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per series: the least-squares line (slope, intercept, last month) and
    the seasonal factors per calendar month."""
    lined = with_trend(history)
    line = lined.groupBy("series").agg(
        F.first("slope").alias("slope"),
        F.first("intercept").alias("intercept"),
        F.max("month").alias("last_month"),
    )
    return line, seasonal_factors(lined)


def _apply_season(months: DataFrame, season: DataFrame) -> DataFrame:
    factors = season.select(F.col("series").alias("_series"), F.col("month_of_year").alias("_month"), "seasonal")
    same = F.col("series").eqNullSafe(F.col("_series")) & (F.month("month") == F.col("_month"))
    m = months.join(factors, same, "left")
    seasonal = F.coalesce(F.col("seasonal"), F.lit(1.0))
    return m.withColumn("seasonal", seasonal).withColumn("forecast", F.col("trend") * seasonal)


def forecast_revenue(
    df: DataFrame, horizon: int = HORIZON_MONTHS, series: str | None = None
) -> DataFrame:
    """Revenue forecast for the ``horizon`` months after each series' last
    month of history: trend, seasonal factor and forecast."""
    line, season = fit(monthly_revenue(df, series))
    future = (
        line.select(
            "series",
            "slope",
            "intercept",
            F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("months_ahead"),
            "last_month",
        )
        .withColumn("month", F.add_months("last_month", F.col("months_ahead")))
        .withColumn("trend", F.col("intercept") + F.col("slope") * _t(F.col("month")))
    )
    return _apply_season(future, season).select(
        "series", "month", "trend", "seasonal", "forecast", "months_ahead"
    )


def backtest(df: DataFrame, holdout: int = HORIZON_MONTHS, series: str | None = None) -> DataFrame:
    """Held-out accuracy: fit each series on all but its last ``holdout``
    months, forecast those, and report the mean absolute percentage error."""
    history = monthly_revenue(df, series).withColumn(
        "_train",
        F.col("month") <= F.add_months(F.max("month").over(Window.partitionBy("series")), -holdout),
    )
    lined = with_trend(history, F.col("_train"))
    test = _apply_season(lined.where(~F.col("_train")), seasonal_factors(lined, F.col("_train")))
    ape = F.abs(F.col("forecast") - F.col("revenue")) / F.abs(F.col("revenue"))
    return test.groupBy("series").agg(
        F.count(F.lit(1)).alias("months"), F.avg(ape).alias("mape")
    )
