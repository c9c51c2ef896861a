"""Live draw totals and forecasts from a stream of outlet reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from drawsight.operators.series import MIN_DRIFT_POINTS, next_value
from drawsight.plans.sales.forecasts import DRIFT_POINTS
from drawsight.plans.sales.totals import (
    SERIES_KEY,
    DRAW_TOTAL_KEY,
    TOTALS_INPUT_COLUMNS,
    combine_totals,
    to_series,
    compute_draw_totals,
)
from drawsight.sources.catalog import DRAW_SALES
from drawsight.sources.keyed import KeyedTable
from drawsight.sources.schema import (
    BIGINT,
    DOUBLE,
    INT,
    MONEY_SUM,
    STRING,
    TIMESTAMP,
    Table,
    columns,
)
from drawsight.streaming.runner import FileStreamSource
from drawsight.workspace import materialize

LIVE_TOTALS = Table(
    "live_draw_totals",
    columns(
        cityname=STRING,
        gameid=STRING,
        drawnum=INT,
        amount=MONEY_SUM,
        row_count=BIGINT,
        last_report=TIMESTAMP,
    ),
    key=DRAW_TOTAL_KEY,
    bucket_by="drawnum",
)

LIVE_FORECASTS = Table(
    "live_forecasts",
    columns(
        cityname=STRING,
        gameid=STRING,
        points=INT,
        first_draw=INT,
        last_draw=INT,
        forecast=DOUBLE,
        recent=ArrayType(columns(drawnum=INT, amount=MONEY_SUM)),
    ),
    key=SERIES_KEY,
)


def track_totals(
    spark: SparkSession, inbox: FileStreamSource, target: str
) -> DataFrame:
    """Maintain running totals with one row per city, game and draw.

    Each micro-batch's sums are merged into the stored totals of the affected draws, so the query itself is stateless.
    """
    table = KeyedTable(spark, target, LIVE_TOTALS)

    def process_batch(reports_df: DataFrame, batch_id: int) -> None:
        def merge_totals(existing_df: DataFrame) -> DataFrame:
            return combine_totals(
                existing_df, batch_totals_df, F.max("last_report").alias("last_report")
            )

        batch_totals_df = materialize(compute_draw_totals(reports_df))
        table.apply(f"batch-{batch_id}", merge_totals, table.scope_of(batch_totals_df))

    inbox.for_each_batch(
        inbox.read(spark, DRAW_SALES.only(*TOTALS_INPUT_COLUMNS, "reporttime")),
        target,
        process_batch,
    )
    return table.read()


def track_forecasts(
    spark: SparkSession, inbox: FileStreamSource, target: str
) -> DataFrame:
    """Maintain the next-draw forecast for each city and game.

    The only state is the totals of the ten highest-numbered draws, stored in each row. A draw that has left
    this window can never re-enter it, so late reports for that draw cannot affect the forecast.
    """
    table = KeyedTable(spark, target, LIVE_FORECASTS)

    def process_batch(reports_df: DataFrame, batch_id: int) -> None:
        def update_forecasts(existing_df: DataFrame) -> DataFrame:
            recent_totals_df = existing_df.select(*SERIES_KEY, F.inline("recent"))
            combined_df = recent_totals_df.unionByName(
                batch_totals_df.select(*recent_totals_df.columns)
            )
            totals_df = combined_df.groupBy(*DRAW_TOTAL_KEY).agg(
                F.sum("amount").alias("amount")
            )
            forecasts_df = next_value(to_series(totals_df), DRIFT_POINTS, min_points=1)
            return forecasts_df.withColumnsRenamed(
                {"first_period": "first_draw", "last_period": "last_draw"}
            )

        batch_totals_df = materialize(compute_draw_totals(reports_df))
        table.apply(
            f"batch-{batch_id}", update_forecasts, table.scope_of(batch_totals_df)
        )

    inbox.for_each_batch(
        inbox.read(spark, DRAW_SALES.only(*TOTALS_INPUT_COLUMNS)), target, process_batch
    )
    return table.read().filter(F.col("points") >= MIN_DRIFT_POINTS).drop("recent")
