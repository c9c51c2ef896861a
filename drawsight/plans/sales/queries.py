"""Standard sales queries over a data directory. Jobs write to a new directory in the shared workspace."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from drawsight.plans.sales import daily, totals
from drawsight.sources.catalog import DAY_SALES, DRAW_SALES
from drawsight.sources.tables import load
from drawsight.workspace import new_scratch_path

RUN_DATE = date(2017, 6, 10)
SEASON_START, SEASON_DAYS = date(2016, 10, 1), 365
# Draw numbers forecast by the standard reports.
SHORT_DRAWS = (2017053, 2017054, 2017055)
TREND_DRAWS = (2017053, 2017054, 2017055, 170510066)
ARIMA_DRAWS = range(2017057, 2017067)
LINEAR_FORECAST_X = 8


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completeness metrics per series, which show how much its forecasts rely on imputed values."""
    return totals.compute_coverage(_load_draw_totals(spark, data_dir))


def city_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs that forecasts assign to each city name, with ambiguous names flagged."""
    return totals.build_city_dimension(load(spark, data_dir, DRAW_SALES))


def daily_sales_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean sales for each day of the season, along with the value from seven days earlier."""
    return daily.build_daily_series(
        load(spark, data_dir, DAY_SALES), SEASON_START, SEASON_DAYS
    )


def _load_draw_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals.compute_draw_totals(load(spark, data_dir, DRAW_SALES))
