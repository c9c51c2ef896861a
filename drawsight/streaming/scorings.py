"""Live severe streaks and dashboard counts from a stream of scorings that may be duplicated or out of order.

A duplicate can arrive arbitrarily late, so ``dropDuplicates`` would keep every ID in its state store indefinitely.
These jobs instead deduplicate each micro-batch against an archive partitioned by day, reading only the affected
partitions, and process only the newly archived rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drawsight.operators.joins import KeySkew, salted_join
from drawsight.plans.risk.history import (
    SCORING_ORDER,
    archive_and_get_new_scorings,
    latest_scoring_struct,
)
from drawsight.plans.risk.levels import is_alert_streak, is_severe
from drawsight.plans.risk.reports import (
    LEVEL_COLUMNS,
    compute_daily_counts,
    filter_with_province,
)
from drawsight.sources.catalog import SCORINGS
from drawsight.sources.keyed import KeyedTable
from drawsight.sources.schema import BIGINT, BOOLEAN, INT, STRING, Table, columns
from drawsight.streaming.runner import FileStreamSource

_COUNT_COLUMNS = (*LEVEL_COLUMNS, "day_alerts")

LIVE_LEVELS = Table(
    "live_province_levels",
    columns(
        run_date=STRING, provincename=STRING, **dict.fromkeys(_COUNT_COLUMNS, BIGINT)
    ),
    key=("run_date", "provincename"),
)

LIVE_STREAKS = Table(
    "live_streaks",
    columns(
        account=STRING,
        scorings=BIGINT,
        preds_time=STRING,
        prediction=STRING,
        streak=INT,
        alert=BOOLEAN,
    ),
    key=("account",),
)

# Each account's latest non-severe scoring and all scorings after it.
OPEN_STREAK_SCORINGS = replace(
    SCORINGS.only("account", *SCORING_ORDER, "prediction"), bucket_by="account"
)


def track_province_levels(
    spark: SparkSession, inbox: FileStreamSource, target: str
) -> DataFrame:
    """Maintain risk level and alert counts per province and day."""
    table = KeyedTable(spark, f"{target}/levels", LIVE_LEVELS)

    def upsert_counts(scorings_df: DataFrame, change_id: str) -> None:
        def merge_counts(existing_df: DataFrame) -> DataFrame:
            combined_df = existing_df.unionByName(batch_counts_df)
            return combined_df.groupBy(*LIVE_LEVELS.key).agg(
                *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
            )

        batch_counts_df = compute_daily_counts(filter_with_province(scorings_df))
        table.apply(change_id, merge_counts, table.scope_of(batch_counts_df))

    _process_new_scorings(spark, inbox, target, upsert_counts)
    return table.read()


def track_streaks(
    spark: SparkSession, inbox: FileStreamSource, target: str
) -> DataFrame:
    """Maintain each account's latest scoring, severe streak and alert state.

    A late scoring can extend or break a streak only if it falls within the account's open streak, so that is the only
    history kept as state. It is stored as one row per scoring, since a single streak can be too large for one task.
    """
    open_streaks_table = KeyedTable(spark, f"{target}/open_runs", OPEN_STREAK_SCORINGS)
    accounts_table = KeyedTable(spark, f"{target}/accounts", LIVE_STREAKS)

    def upsert_streaks(scorings: DataFrame, change_id: str) -> None:
        scorings, scope = OPEN_STREAK_SCORINGS.conform(
            scorings
        ), accounts_table.scope_of(scorings)
        open_streaks_table.apply(
            change_id,
            lambda existing_df: _get_open_streak_scorings(
                existing_df.unionByName(scorings)
            ),
            open_streaks_table.widen(scope),
        )
        accounts_table.apply(
            change_id,
            lambda existing_df: _update_streaks(
                existing_df, scorings, open_streaks_table.read(scope)
            ),
            scope,
        )

    _process_new_scorings(spark, inbox, target, upsert_streaks)
    return accounts_table.read()


def _process_new_scorings(
    spark: SparkSession,
    inbox: FileStreamSource,
    target: str,
    store: Callable[[DataFrame, str], None],
) -> None:
    def process_batch(scorings: DataFrame, batch_id: int) -> None:
        store(
            archive_and_get_new_scorings(scorings, f"{target}/archive", batch_id),
            f"batch-{batch_id}",
        )

    inbox.for_each_batch(inbox.read(spark, SCORINGS), target, process_batch)


def _get_open_streak_scorings(scorings: DataFrame) -> DataFrame:
    latest_non_severe_df = (
        scorings.filter(~is_severe()).groupBy("account").agg(latest_scoring_struct())
    )
    in_open_streak = F.col("latest").isNull() | (
        F.struct(*SCORING_ORDER) >= F.col("latest")
    )
    return salted_join(
        scorings, latest_non_severe_df, KeySkew.of(scorings, ["account"]), how="left"
    ).filter(in_open_streak)


def _update_streaks(
    existing_df: DataFrame, new_scorings_df: DataFrame, open_streaks_df: DataFrame
) -> DataFrame:
    increments_df = new_scorings_df.select("account", F.lit(1).alias("scorings"))
    counts_df = existing_df.select("account", "scorings").unionByName(increments_df)
    per_account_df = (
        open_streaks_df.unionByName(counts_df, allowMissingColumns=True)
        .groupBy("account")
        .agg(
            F.sum("scorings").alias("scorings"),
            latest_scoring_struct("prediction"),
            F.count_if(is_severe()).alias("streak"),
        )
    )
    return per_account_df.select(
        "*", "latest.*", is_alert_streak("streak").alias("alert")
    )
