"""Standard risk queries over a directory of input tables.

Jobs write to a new directory in the shared workspace and append to copies of the registry and scoring history.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drawsight.operators import metrics
from drawsight.plans.risk import history, model, registry, reports
from drawsight.plans.risk.levels import LEVELS
from drawsight.sources.catalog import (
    BEHAVIOUR,
    LABELLED_ACCOUNTS,
    PROFILES,
    REGISTRY,
    SCORINGS,
)
from drawsight.sources.models import save_pipeline
from drawsight.sources.schema import Table
from drawsight.sources.tables import load, replace_table
from drawsight.workspace import new_scratch_path

SEED = 42
REPORT_DATE = date(2017, 6, 10)
TRAINING_TIME = datetime(2017, 6, 11, 1)
SCORING_TIMES = tuple(datetime(2017, 6, day, 2) for day in (11, 12, 13))
SPOT_CHECK_POSITION = 0.25
THRESHOLD_PERCENTILES = (70, 85, 95)


def risk_model_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score current behaviour before and after a model save/load round trip. The predictions must match."""
    fitted_model = model.fit(load(spark, data_dir, LABELLED_ACCOUNTS), SEED)
    model_path = new_scratch_path(spark, "risk-model")
    save_pipeline(spark, fitted_model, model_path)
    scored_df = model.score(
        fitted_model, load(spark, data_dir, BEHAVIOUR), "prediction"
    )
    is_known_gender = F.coalesce(
        F.col("gender").isin(model.get_known_genders(fitted_model)), F.lit(False)
    )
    return model.score(
        PipelineModel.load(model_path), scored_df, "reloaded_prediction"
    ).select(
        "account",
        "gender",
        is_known_gender.alias("gender_seen"),
        "prediction",
        "reloaded_prediction",
    )


def risk_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's 13 scaled features for each labelled account."""
    return model.build_feature_table(load(spark, data_dir, LABELLED_ACCOUNTS))


def account_block_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a contiguous block of account numbers for a spot check."""
    accounts_df = load(
        spark, data_dir, LABELLED_ACCOUNTS.only("id", "account", "label")
    )
    return history.sample_account_block(accounts_df, SPOT_CHECK_POSITION)


def severe_streak_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scoring's recomputed severe streak alongside the stored counter."""
    return history.rebuild_streaks(load(spark, data_dir, SCORINGS))


def severe_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streak of consecutive severe scorings that triggered an alert."""
    return history.find_severe_episodes(load(spark, data_dir, SCORINGS))


def level_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count risk level transitions between each account's consecutive scorings."""
    return history.count_level_transitions(load(spark, data_dir, SCORINGS))


def open_alert_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts with an open alert, ranked within each province."""
    return reports.rank_open_alerts(
        load(spark, data_dir, SCORINGS), load(spark, data_dir, PROFILES)
    )


def province_distinct_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct account counts alongside the dashboard's row counts."""
    return reports.estimate_distinct_accounts(load(spark, data_dir, SCORINGS))


def model_usage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each model's usage, including how often it was used after being superseded."""
    return reports.summarize_model_usage(
        load(spark, data_dir, SCORINGS), load(spark, data_dir, REGISTRY)
    )


def registry_renumber(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the model number of each registry entry."""
    return registry.renumber_models(load(spark, data_dir, REGISTRY))


def _copy(spark: SparkSession, table: Table, data_dir: str, folder: str) -> DataFrame:
    return replace_table(load(spark, data_dir, table), table.path(folder), table)
