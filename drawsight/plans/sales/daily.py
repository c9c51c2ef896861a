"""Daily sales time series and backtesting of the one-day-ahead forecast."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from drawsight.functions.clock import in_date_range
from drawsight.functions.numbers import safe_divide

SERIES_KEY = ("cityname", "gamename")
DAYS_PER_WEEK = 7


def build_daily_series(
    daily_sales_df: DataFrame, start: date, num_days: int
) -> DataFrame:
    """Return mean sales per city, game and day for ``num_days`` days from ``start``, with a seven-day lag."""
    in_range_df = daily_sales_df.filter(
        in_date_range(F.col("saletime"), start, start + timedelta(days=num_days - 1))
    )
    means_df = _aggregate_daily_sales(in_range_df).withColumn(
        "mean_amount", safe_divide(F.col("amount"), F.col("row_count"))
    )
    return means_df.select(
        *SERIES_KEY,
        "saletime",
        "row_count",
        "mean_amount",
        F.date_sub("saletime", DAYS_PER_WEEK).alias("week_before"),
        F.first("mean_amount")
        .over(_trailing_days_window(DAYS_PER_WEEK, DAYS_PER_WEEK))
        .alias("week_before_amount"),
    )


def backtest_daily_forecasts(
    daily_sales_df: DataFrame, start: date | None, end: date | None, lookback_days: int
) -> DataFrame:
    """Forecast each day from ``start`` to ``end`` using the drift method over the previous ``lookback_days`` days.

    Either bound may be ``None``. A day is included only if it has an actual value and at least two observations
    in its lookback window. Actuals and forecasts are truncated toward zero to whole currency units.
    """
    if lookback_days < 2:
        raise ValueError("A drift needs a window of at least two days.")
    in_range_df = daily_sales_df.filter(
        in_date_range(
            F.col("saletime"), start and start - timedelta(days=lookback_days), end
        )
    )
    actuals_df = _aggregate_daily_sales(in_range_df).withColumn(
        "true_value", F.expr("amount div row_count")
    )
    lookback_window = _trailing_days_window(lookback_days, 1)
    windowed_df = actuals_df.withColumns(
        {
            "days_used": F.count("*").over(lookback_window).cast("int"),
            "oldest": F.first("true_value").over(lookback_window),
            "newest": F.last("true_value").over(lookback_window).cast("decimal(20,0)"),
        }
    )
    return windowed_df.filter(
        (F.col("days_used") >= 2) & in_date_range(F.col("saletime"), start, end)
    ).select(
        *SERIES_KEY,
        F.col("saletime").alias("forecast_date"),
        "days_used",
        F.expr("(days_used * newest - oldest) div (days_used - 1)").alias(
            "forecast_value"
        ),
        "true_value",
    )


def _aggregate_daily_sales(daily_sales_df: DataFrame) -> DataFrame:
    return (
        daily_sales_df.dropna()
        .groupBy(*SERIES_KEY, "saletime")
        .agg(F.sum("daysaleamount").alias("amount"), F.count("*").alias("row_count"))
    )


def _trailing_days_window(max_lag: int, min_lag: int) -> WindowSpec:
    return (
        Window.partitionBy(*SERIES_KEY)
        .orderBy(F.unix_date("saletime"))
        .rangeBetween(-max_lag, -min_lag)
    )
