"""Dashboard reports and alert lists built from the scoring history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drawsight.functions.clock import extract_date_string
from drawsight.functions.numbers import safe_divide
from drawsight.functions.randomness import record_id
from drawsight.operators.joins import KeySkew, fits_broadcast, salted_join
from drawsight.operators.numbering import add_running_total
from drawsight.operators.ordered import row_number_by_group
from drawsight.plans.risk.history import get_latest_scorings
from drawsight.plans.risk.levels import LEVEL_NAMES, is_alert_streak, is_severe
from drawsight.plans.risk.registry import compute_validity_intervals
from drawsight.workspace import materialize

LEVEL_COLUMNS = ("normalnum", "mildlynum", "moderatenum", "heavynum")
# HyperLogLog sketches with 2^14 registers estimate distinct accounts with a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def filter_with_province(scorings_df: DataFrame) -> DataFrame:
    """Return the rows with a non-null province name."""
    return scorings_df.filter(F.col("provincename").isNotNull())


def level_counts(condition: Column | bool = True) -> list[Column]:
    """Return one aggregate expression per risk level, counting the scorings that match ``condition``."""
    return [
        F.count_if((F.col("prediction") == name) & condition).alias(column)
        for name, column in zip(LEVEL_NAMES, LEVEL_COLUMNS)
    ]


def compute_daily_counts(scorings_df: DataFrame) -> DataFrame:
    """Count scorings by level, and alerts, per day and province. Accepts a batch or streaming DataFrame."""
    return scorings_df.groupBy(
        extract_date_string(F.col("preds_time")).alias("run_date"), "provincename"
    ).agg(*level_counts(), F.count_if(is_alert_streak()).alias("day_alerts"))


def build_province_report(history_df: DataFrame, run_date: date) -> DataFrame:
    """Return each province's scoring counts by level on ``run_date`` and its alert count across all days."""
    run_date_col = F.lit(run_date.isoformat())
    # Pre-aggregate by province ID so the full history uses a hash aggregate; min() on a string would force a sort.
    counts_by_id_df = (
        filter_with_province(history_df)
        .groupBy("provincename", "provinceid")
        .agg(
            *level_counts(F.col("preds_time").contains(run_date_col)),
            F.count_if(is_alert_streak()).alias("alertnum"),
        )
    )
    count_cols = (*LEVEL_COLUMNS, "alertnum")
    provinces_df = counts_by_id_df.groupBy("provincename").agg(
        F.min("provinceid").alias("provinceid"),
        *[F.sum(name).alias(name) for name in count_cols],
    )
    uuid = record_id("province report", run_date_col, "provincename")
    return provinces_df.select(
        uuid.alias("uuid"),
        run_date_col.alias("run_date"),
        "provinceid",
        "provincename",
        *count_cols,
    )


def build_historical_reports(history_df: DataFrame) -> DataFrame:
    """Build a report row for every province and every day in the history, with cumulative alert counts."""
    counts_df = materialize(compute_daily_counts(history_df))
    days_df, day_count = add_running_total(
        counts_df.select("run_date").distinct(), ["run_date"], F.lit(1), "day"
    )
    provinces_df = filter_with_province(counts_df).select("provincename").distinct()
    date_spine_df = provinces_df.withColumn(
        "day", F.explode(F.sequence(F.lit(1), F.lit(day_count)))
    ).join(days_df, "day")
    filled_df = date_spine_df.join(
        counts_df, ["run_date", "provincename"], "left"
    ).fillna(0)
    cumulative_alerts = F.sum("day_alerts").over(
        Window.partitionBy("provincename").orderBy("run_date")
    )
    return filled_df.select(
        "run_date",
        "provincename",
        *LEVEL_COLUMNS,
        cumulative_alerts.alias("alertnum"),
        "day_alerts",
    )


def estimate_distinct_accounts(history_df: DataFrame) -> DataFrame:
    """Estimate daily, cumulative and cumulative severe distinct account counts per province and day.

    A single pass builds HLL sketches per province and day. Cumulative counts merge these instead of rescanning accounts.
    """
    account_hash = F.xxhash64("account")
    daily_sketches_df = (
        filter_with_province(history_df)
        .groupBy(
            "provincename", extract_date_string(F.col("preds_time")).alias("preds_day")
        )
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(account_hash, HLL_LG_CONFIG_K).alias("scored"),
            F.hll_sketch_agg(F.when(is_severe(), account_hash), HLL_LG_CONFIG_K).alias(
                "severe"
            ),
        )
    )
    cumulative_window = (
        Window.partitionBy("provincename")
        .orderBy("preds_day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sketches = {
        "day_accounts": F.col("scored"),
        "accounts_so_far": F.hll_union_agg("scored").over(cumulative_window),
        "severe_so_far": F.hll_union_agg("severe").over(cumulative_window),
    }
    # Union each sketch with itself: a merged sketch estimates from its registers alone, independent of row order.
    estimates = [
        F.hll_sketch_estimate(F.hll_union(name, name)).alias(name) for name in sketches
    ]
    return daily_sketches_df.withColumns(sketches).select(
        "provincename", "preds_day", "row_count", *estimates
    )


def rank_open_alerts(history_df: DataFrame, profiles_df: DataFrame) -> DataFrame:
    """Rank the accounts whose latest scoring is an alert within each province, longest streak first."""
    alerts_df = get_latest_scorings(history_df, "provincename", "status").filter(
        is_alert_streak()
    )
    alerts_df = materialize(alerts_df.withColumn("calmness", -F.col("status")))
    ranked_df = row_number_by_group(
        alerts_df, "provincename", ["calmness", "account"], "province_rank"
    )
    deduplicated_profiles_df = profiles_df.groupBy("account").agg(
        F.min("cityname").alias("cityname"), F.max("age").alias("age")
    )
    return ranked_df.join(deduplicated_profiles_df, "account", "left").select(
        "account",
        "provincename",
        "preds_time",
        "status",
        F.col("province_rank").cast("int").alias("province_rank"),
        "cityname",
        "age",
    )


def summarize_model_usage(history_df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Return each model's usage counts, severe share and ``stale`` count (scorings made when it was not the latest).

    Each scoring is checked against its own model's validity interval, so an equi-join on the model is sufficient.
    """
    scorings_df = history_df.select(
        "result_uuid", "model_uuid", "account", "preds_time", "prediction"
    ).distinct()
    intervals_df = compute_validity_intervals(registry_df).withColumn(
        "registered", F.lit(True)
    )
    if fits_broadcast(registry_df):
        scorings_df = scorings_df.join(F.broadcast(intervals_df), "model_uuid", "left")
    else:
        scorings_df = salted_join(
            scorings_df,
            intervals_df,
            KeySkew.of(history_df, ["model_uuid"]),
            how="left",
        )
    scored_at = F.col("preds_time")
    valid_until = F.col("newest_until")
    is_current = (scored_at >= F.col("newest_from")) & (
        valid_until.isNull() | (scored_at < valid_until)
    )
    per_account_df = scorings_df.groupBy("model_uuid", "registered", "account").agg(
        F.count("*").alias("scorings"),
        F.count_if(is_severe()).alias("severe"),
        F.count_if(is_current).alias("current"),
    )
    return per_account_df.groupBy(
        "model_uuid", F.col("registered").isNotNull().alias("registered")
    ).agg(
        F.sum("scorings").alias("scorings"),
        F.count("*").alias("accounts"),
        safe_divide(F.sum("severe"), F.sum("scorings")).alias("severe_share"),
        (F.sum("scorings") - F.sum("current")).alias("stale"),
    )
