"""Tests for risk labelling, the model lifecycle, scoring history and reports."""

import json
import math
import re
import uuid
from collections import Counter
from datetime import date, datetime
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from drawsight.plans.risk import history, model, queries, registry, reports
from drawsight.plans.risk.levels import METRIC_THRESHOLDS, LEVEL_NAMES, LEVELS
from drawsight.sources.catalog import (
    BEHAVIOUR,
    LABELLED_ACCOUNTS,
    PROFILES,
    REGISTRY,
    SCORINGS,
)
from drawsight.sources.jdbc import Database, DatabaseTable
from drawsight.sources.tables import load, read_or_empty, replace_table
from tests.helpers import (
    sort_rows,
    make_df,
    collect_records,
    read_records,
    collect_sorted_tuples,
)

NORMAL, MILD, _, SEVERE = LEVEL_NAMES
SCORING_TIME = datetime(2017, 6, 11, 2)


def reference_bands(row):
    return [
        sum(row[metric] > threshold for threshold in thresholds)
        for metric, thresholds in METRIC_THRESHOLDS.items()
    ]


def assert_labels_are_random_bands(rows):
    assert all(row["label"] in reference_bands(row) for row in rows)
    for level in LEVELS:
        probabilities = np.array(
            [reference_bands(row).count(level) / len(METRIC_THRESHOLDS) for row in rows]
        )
        actual_count = sum(row["label"] == level for row in rows)
        assert abs(actual_count - probabilities.sum()) <= 5 * math.sqrt(
            probabilities @ (1 - probabilities)
        )


def make_scoring(result_uuid, account, preds_time, prediction=SEVERE, status=0):
    return {
        "result_uuid": result_uuid,
        "account": account,
        "preds_time": preds_time,
        "prediction": prediction,
        "status": status,
    }


def accuracy_over_baseline(pairs):
    """Return the accuracy of (label, prediction) pairs minus the majority-class baseline."""
    majority_count = max(Counter(label for label, _ in pairs).values())
    return (
        sum(label == prediction for label, prediction in pairs) - majority_count
    ) / len(pairs)


def test_feature_table_matches_pipeline_indexer_and_scaler(spark, odd_dir):
    labelled_df = load(spark, odd_dir, LABELLED_ACCOUNTS).filter(
        F.col("label").isin(*LEVELS)
    )
    pipeline_model = model.fit(labelled_df, seed=1)
    features_by_id = {
        row["id"]: row
        for row in collect_records(model.build_feature_table(labelled_df))
    }
    genders = [*model.get_known_genders(pipeline_model), None]
    scaler = pipeline_model.stages[2]
    for row in collect_records(labelled_df):
        values = np.array(
            [
                (row | {"gender": genders.index(row["gender"])})[name]
                for name in model.FEATURES
            ],
            float,
        )
        scaled = np.array([features_by_id[row["id"]][name] for name in model.FEATURES])
        unscaled = (
            scaler.originalMin.toArray()
            + scaled * (scaler.originalMax - scaler.originalMin).toArray()
        )
        assert unscaled == pytest.approx(
            np.nan_to_num(values, posinf=0, neginf=0), abs=1e-9
        )


def test_registry_query_returns_latest_model_per_exact_type(spark, odd_dir):
    database = Database(f"jdbc:derby:memory:db{uuid.uuid4().hex};create=true")
    table = DatabaseTable(
        database,
        "registry",
        column_types="model_type VARCHAR(40), model_record_uuid VARCHAR(40)",
    )
    table.replace(load(spark, odd_dir, REGISTRY))
    rows = sorted(
        read_records(odd_dir, REGISTRY),
        key=lambda row: (row["start_time"], row["model_record_uuid"]),
    )
    latest_by_type = {row["model_type"]: row["model_record_uuid"] for row in rows}
    counts = Counter(row["model_type"] for row in rows)
    result_df = registry.query_latest_models(spark, table).select(
        "model_type", "model_record_uuid", "models"
    )
    assert collect_sorted_tuples(result_df) == sort_rows(
        (model_type, latest_by_type[model_type], counts[model_type])
        for model_type in latest_by_type
    )


def test_reloaded_model_returns_identical_predictions(spark, data_dir):
    rows = read_records(data_dir, BEHAVIOUR)
    scored = collect_records(queries.risk_model_reload(spark, data_dir))
    genders = {row["gender"] for row in read_records(data_dir, LABELLED_ACCOUNTS)} - {
        None
    }
    assert [row["account"] for row in scored] == [row["account"] for row in rows]
    assert all(
        row["prediction"] == row["reloaded_prediction"] in LEVELS for row in scored
    )
    assert all(row["gender_seen"] == (row["gender"] in genders) for row in scored)
    visit_times = np.nan_to_num(
        np.array([row["avgdailyvisittime"] for row in rows], float)
    )
    assert np.corrcoef(visit_times, [row["prediction"] for row in scored])[0, 1] >= 0.4


def test_archive_deduplicates_overlapping_batches_and_partitions_by_day(
    spark, tmp_path
):
    first, shared, last = (
        make_scoring(result_uuid, "1", f"2017-06-0{day} 02:00:00")
        for result_uuid, day in zip("abc", (1, 2, 2))
    )
    history.archive_scorings(
        make_df(spark, SCORINGS, [first, first, shared]), str(tmp_path), 1
    )
    for _ in range(2):
        new_df = history.archive_and_get_new_scorings(
            make_df(spark, SCORINGS, [shared, last]), str(tmp_path), 2
        )
        assert collect_sorted_tuples(new_df.select("result_uuid")) == [("c",)]
    partition_df = spark.read.parquet(str(tmp_path / "preds_day=2017-06-02"))
    assert collect_sorted_tuples(partition_df.select("result_uuid", "delivery")) == [
        ("b", 1),
        ("c", 2),
    ]
    assert spark.read.parquet(str(tmp_path)).count() == 3


@pytest.mark.usefixtures("either_table_size")
def test_late_arriving_scoring_is_counted_but_does_not_overwrite_latest(
    spark, tmp_path
):
    latest_scoring = make_scoring("a", "1", "2017-06-09", MILD)
    late_arrivals = [
        make_scoring("z", "1", "2017-06-01"),
        make_scoring("y", "2", "2017-06-01"),
    ]
    history.update_account_status(
        make_df(spark, SCORINGS, [latest_scoring, latest_scoring]), str(tmp_path), 1
    )
    for _ in range(2):
        status_df = history.update_account_status(
            make_df(spark, SCORINGS, late_arrivals), str(tmp_path), 2
        )
        actual = collect_sorted_tuples(
            status_df.select("account", "prediction", "delivery", "scorings")
        )
        assert actual == [("1", MILD, 1, 2), ("2", SEVERE, 2, 1)]


def test_distinct_account_estimates_are_accurate_on_edge_case_data(spark, odd_dir):
    rows = read_records(odd_dir, SCORINGS)
    for province, day, row_count, *estimates in collect_sorted_tuples(
        queries.province_distinct_accounts(spark, odd_dir)
    ):
        cumulative_rows = [
            row
            for row in rows
            if row["provincename"] == province and row["preds_time"][:10] <= day
        ]
        daily_rows = [row for row in cumulative_rows if row["preds_time"][:10] == day]
        groups = (
            daily_rows,
            cumulative_rows,
            [row for row in cumulative_rows if row["prediction"] == SEVERE],
        )
        assert row_count == len(daily_rows)
        assert estimates == pytest.approx(
            [len({row["account"] for row in group}) for group in groups],
            rel=0.05,
            abs=2,
        )


def test_high_cardinality_estimates_are_accurate_and_ignore_duplicates_and_order(spark):
    df = spark.range(120_000, numPartitions=1).select(
        F.lit("甲省").alias("provincename"),
        F.format_string("2017-06-0%d", F.floor(F.col("id") / 60_000) + 1).alias(
            "preds_time"
        ),
        (F.col("id") % 90_000).cast("string").alias("account"),
        F.when(F.col("id") % 3 == 0, SEVERE).otherwise(NORMAL).alias("prediction"),
    )
    estimates = collect_sorted_tuples(
        reports.estimate_distinct_accounts(df).drop("row_count")
    )
    assert estimates[1][2:] == pytest.approx((60_000, 90_000, 30_000), rel=0.05)
    for variant_df in (
        df.unionByName(df).repartition(5),
        df.sortWithinPartitions(F.desc("account")),
    ):
        assert (
            collect_sorted_tuples(
                reports.estimate_distinct_accounts(variant_df).drop("row_count")
            )
            == estimates
        )
