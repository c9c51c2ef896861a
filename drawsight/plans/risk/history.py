"""Append to the scoring history and analyze each account's sequence of scorings.

A monitoring account can heavily skew the history, so nothing here collects an account's scorings into a
single task: the latest scoring is computed by aggregation, and sequences use ``OrderedGroups``.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from drawsight.functions.clock import extract_date_string
from drawsight.functions.numbers import null_to_zero, safe_divide
from drawsight.functions.randomness import record_id
from drawsight.functions.text import whole_number
from drawsight.operators.joins import KeySkew, salted_join
from drawsight.operators.ordered import OrderedGroups, row_number_by_group
from drawsight.operators.sampling import select_id_window
from drawsight.plans.risk.levels import ALERT_STREAK_THRESHOLD, is_severe, level_name
from drawsight.sources.catalog import SCORINGS
from drawsight.sources.keyed import KeyedTable
from drawsight.sources.schema import BIGINT, INT, STRING, Table, columns
from drawsight.sources.tables import append_all, read_pruned_by_keys
from drawsight.workspace import materialize

log = logging.getLogger(__name__)

# An account's scorings can share a timestamp (one-second precision), so the id breaks ties.
SCORING_ORDER = ("preds_time", "result_uuid")
SPOT_CHECK_BLOCK_SIZE = 10_000

ARCHIVE = Table(
    "scoring_archive",
    columns(**SCORINGS.types, preds_day=STRING, delivery=INT),
    key=("preds_day", "result_uuid"),
    partition_by="preds_day",
)

ACCOUNT_STATUS = Table(
    "account_status",
    columns(
        account=STRING,
        result_uuid=STRING,
        provincename=STRING,
        prediction=STRING,
        preds_time=STRING,
        status=INT,
        delivery=INT,
        scorings=BIGINT,
    ),
    key=("account",),
)


def latest_scoring_struct(*extra_cols: str) -> Column:
    """Aggregate scorings into a struct of the latest scoring's time, id and ``extra_cols``."""
    return F.max(F.struct(*SCORING_ORDER, *extra_cols)).alias("latest")


def get_latest_scorings(history: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the time, id and ``extra_cols`` of each account's latest scoring."""
    return (
        history.groupBy("account")
        .agg(latest_scoring_struct(*extra_cols))
        .select("account", "latest.*")
    )


def sample_account_block(accounts: DataFrame, position: float) -> DataFrame:
    """Sample a contiguous block of account numbers for a spot check, at ``position`` (0 to 1) in their range."""
    return select_id_window(
        accounts, whole_number(F.col("account")), SPOT_CHECK_BLOCK_SIZE, position
    )


def build_next_scorings(
    predictions: DataFrame, history: DataFrame, model: Row, preds_time: str
) -> DataFrame:
    """Convert accounts with a predicted ``level`` into scorings that continue each account's severe streak.

    Scoring ids are derived from the time and the row, so a rerun finds its stored scorings and returns them
    unchanged, regardless of later scoring or training. A first run continues from each account's latest scoring,
    even when it backfills a missed nightly run and that scoring is later than ``preds_time``.
    """
    run_time = F.lit(preds_time)
    scoring_time = F.col("preds_time")
    scorings = predictions.select(
        "id", "account", "provinceid", "provincename", "level"
    ).withColumns(
        {
            "result_uuid": record_id("scoring", run_time, "id", "account"),
            "model_uuid": F.lit(model.model_record_uuid),
            "algorithm": F.lit(model.algorithm),
            "prediction": level_name(F.col("level")),
            "preds_time": run_time,
        }
    )
    same_time_scorings = history.filter(scoring_time == run_time)
    same_time_count, later_count = (
        history.filter(scoring_time >= run_time)
        .agg(F.count_if(scoring_time == run_time), F.count_if(scoring_time > run_time))
        .first()
    )
    is_rerun = (
        same_time_count
        and not same_time_scorings.join(scorings, "result_uuid", "left_semi").isEmpty()
    )
    if is_rerun:
        history = history.filter(scoring_time < run_time).unionByName(
            same_time_scorings.join(scorings, "result_uuid", "left_anti")
        )
    elif later_count:
        log.warning(
            "Streaks at %s continue from later scorings; check them with severe-streak-rebuild",
            preds_time,
        )

    latest_statuses = get_latest_scorings(history, "status").select("account", "status")
    previous_status = null_to_zero("status")
    next_scorings = salted_join(
        scorings, latest_statuses, KeySkew.of(predictions, ["account"]), how="left"
    ).withColumns(
        {
            "previous_status": previous_status,
            "status": F.when(is_severe(), previous_status + 1).otherwise(0),
        }
    )
    if is_rerun:
        next_scorings = _prefer_stored_values(next_scorings, same_time_scorings)
    return next_scorings.select(
        "id", *SCORINGS.columns[:-1], "previous_status", "status"
    )


def rebuild_streaks(history: DataFrame) -> DataFrame:
    """Recompute each scoring's severe ``streak`` and flag whether the stored counter ``differs``."""
    return (
        _group_ordered_scorings(history, "status")
        .with_runs(is_severe())
        .select(
            "result_uuid",
            "account",
            "preds_time",
            F.col("streak").cast("int").alias("streak"),
            F.col("status").alias("stored_status"),
            (F.col("status") != F.col("streak")).alias("differs"),
        )
    )


def find_severe_episodes(history: DataFrame) -> DataFrame:
    """Find the runs of consecutive severe scorings that raised an alert. ``ended_by`` is null for open episodes."""
    runs = _group_ordered_scorings(history).with_runs(is_severe())
    ends_episode = F.col("position") - F.col("run") > ALERT_STREAK_THRESHOLD
    severe_time = F.when(is_severe(), F.col("preds_time"))
    episodes = (
        runs.filter(is_severe() | ends_episode)
        .groupBy("account", "run")
        .agg(
            F.max("streak").cast("int").alias("scorings"),
            F.min(severe_time).alias("first_time"),
            F.min(
                F.when(F.col("streak") == ALERT_STREAK_THRESHOLD, F.col("preds_time"))
            ).alias("alert_time"),
            F.max(severe_time).alias("last_time"),
            F.min(F.when(~is_severe(), F.col("prediction"))).alias("ended_by"),
        )
    )
    alert_episodes = materialize(
        episodes.filter(F.col("scorings") >= ALERT_STREAK_THRESHOLD)
    )
    return row_number_by_group(alert_episodes, "account", ["run"], "episode_no").select(
        "account",
        F.col("episode_no").cast("int").alias("episode_no"),
        "scorings",
        "first_time",
        "alert_time",
        "last_time",
        "ended_by",
    )


def count_level_transitions(history: DataFrame) -> DataFrame:
    """Count the occurrences and distinct accounts of each level-to-level transition."""
    transitions = (
        _group_ordered_scorings(history)
        .with_previous("prediction", "from_level")
        .filter(F.col("from_level").isNotNull())
    )
    per_account = transitions.groupBy(
        "from_level", F.col("prediction").alias("to_level"), "account"
    ).count()
    counts = per_account.groupBy("from_level", "to_level").agg(
        F.sum("count").alias("moves"), F.count("*").alias("accounts")
    )
    return counts.withColumn(
        "share",
        safe_divide(
            F.col("moves"), F.sum("moves").over(Window.partitionBy("from_level"))
        ),
    )


def archive_scorings(
    scorings: DataFrame, archive_path: str, batch_id: int
) -> DataFrame:
    """Append a batch to the archive, which is partitioned by day and deduplicated by scoring.

    Batches may overlap. Only the affected partitions are read, and a day with just a few late rows is pruned by key.
    """
    return _append_to_archive(scorings, archive_path, batch_id)[0]


def archive_and_get_new_scorings(
    scorings: DataFrame, archive_path: str, batch_id: int
) -> DataFrame:
    """Archive a batch and return the scorings first seen in it. A replay returns the same scorings."""
    return _append_to_archive(scorings, archive_path, batch_id)[1]


def update_account_status(
    scorings: DataFrame, target_path: str, batch_id: int
) -> DataFrame:
    """Upsert a batch into the table of each account's latest scoring and scoring count.

    Batches may arrive out of order or be replayed, but must not overlap. If they can, deduplicate them
    with ``archive_and_get_new_scorings`` first.
    """
    detail_cols = ("provincename", "prediction", "status", "delivery")
    incoming = scorings.withColumns({"delivery": F.lit(batch_id), "scorings": F.lit(1)})

    def merge_batch(stored: DataFrame) -> DataFrame:
        combined = stored.unionByName(incoming.select(*stored.columns).distinct())
        per_account = combined.groupBy("account").agg(
            latest_scoring_struct(*detail_cols), F.sum("scorings").alias("scorings")
        )
        return per_account.select("account", "latest.*", "scorings")

    table = KeyedTable(scorings.sparkSession, target_path, ACCOUNT_STATUS)
    table.apply(f"delivery-{batch_id}", merge_batch, table.scope_of(scorings))
    return table.read()


def _group_ordered_scorings(history: DataFrame, *extra_cols: str) -> OrderedGroups:
    scorings = history.select("account", *SCORING_ORDER, "prediction", *extra_cols)
    return OrderedGroups.of(scorings, "account", SCORING_ORDER).distinct()


def _prefer_stored_values(scorings: DataFrame, stored: DataFrame) -> DataFrame:
    """Replace each scoring's values with those already stored under its id, if any."""
    scoring_struct = F.struct(*SCORINGS.columns)
    joined = scorings.join(
        stored.select("result_uuid", scoring_struct.alias("stored")).distinct(),
        "result_uuid",
        "left",
    )
    restored = joined.select(
        "id", "previous_status", F.coalesce("stored", scoring_struct).alias("row")
    ).select("*", "row.*")
    previous_status = F.when(is_severe(), F.col("status") - 1).otherwise(
        F.col("previous_status")
    )
    return restored.withColumn("previous_status", previous_status)


def _append_to_archive(
    scorings: DataFrame, archive_path: str, batch_id: int
) -> tuple[DataFrame, DataFrame]:
    """Append a batch, and return the updated archive and the scorings first seen in that batch."""
    key_cols = list(ARCHIVE.key)
    incoming = scorings.withColumns(
        {
            "preds_day": extract_date_string(F.col("preds_time")),
            "delivery": F.lit(batch_id),
        }
    )
    archived_keys = read_pruned_by_keys(incoming, archive_path, ARCHIVE).select(
        *key_cols, F.col("delivery").alias("stored_by")
    )
    joined = (
        incoming.select(*ARCHIVE.columns)
        .dropDuplicates(key_cols)
        .join(archived_keys, key_cols, "left")
    )
    first_seen = materialize(
        joined.filter(F.coalesce("stored_by", "delivery") == batch_id)
    )
    return append_all(
        first_seen.filter(F.isnull("stored_by")), archive_path, ARCHIVE
    ), first_seen.select(*ARCHIVE.columns)
