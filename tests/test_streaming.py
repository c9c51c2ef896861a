"""Tests that streaming jobs match their batch results despite out-of-order input and restarts."""

import os
import random

import pytest
from pyspark.sql import functions as F

from drawsight.operators import numbering
from drawsight.plans.fraud import classifiers
from drawsight.plans.fraud.jobs import save_logistic_model
from drawsight.plans.personas import jobs as persona_jobs
from drawsight.plans.risk import model
from drawsight.plans.risk.duckdb_sql import (
    CURRENT_STREAKS,
    DAILY_LEVELS,
    PROVINCE_LABELS,
)
from drawsight.plans.risk.levels import LEVEL_NAMES, level_name
from drawsight.plans.sales.duckdb_sql import DRAW_TOTALS, RECENT_DRIFT
from drawsight.sources import files, keyed
from drawsight.sources.catalog import (
    ACTIVITY,
    BEHAVIOUR,
    CUSTOMERS,
    DRAW_SALES,
    LABELLED_ACCOUNTS,
    PROFILES,
    SCORINGS,
)
from drawsight.sources.models import save_pipeline
from drawsight.sources.schema import Table
from drawsight.sources.tables import load
from drawsight.streaming import inference, sales, scorings
from drawsight.streaming.runner import FileStreamSource
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    delete_last_commit,
    settings,
    write_records,
    read_records,
    collect_sorted_tuples,
)


class InputFileWriter:
    """Writes rows to a file stream's input directory, one file at a time."""

    def __init__(self, tmp_path, table, rows=(), parts=3):
        self.table = table
        self.inbox = FileStreamSource(str(tmp_path / "inbox"), files_per_batch=1)
        self.sent = 0
        shuffled_rows = random.Random(1).sample(list(rows), len(rows))
        self.parts = [shuffled_rows[offset::parts] for offset in range(parts)]

    def send(self, rows=None):
        self.sent += 1
        return write_records(
            self.inbox.path,
            Table(f"part{self.sent}", self.table.schema),
            rows or self.parts.pop(),
        )


@pytest.mark.parametrize(
    ("job", "table", "statement", "marks_before_stop"),
    [
        pytest.param(sales.track_totals, DRAW_SALES, DRAW_TOTALS, 1, id="totals"),
        pytest.param(
            sales.track_forecasts, DRAW_SALES, RECENT_DRIFT, 1, id="forecasts"
        ),
        pytest.param(
            scorings.track_province_levels, SCORINGS, DAILY_LEVELS, 1, id="levels"
        ),
        pytest.param(
            scorings.track_streaks, SCORINGS, CURRENT_STREAKS, 3, id="streaks"
        ),
    ],
)
def test_keyed_streams_recover_from_failures_before_and_after_sink_commit(
    spark, odd_dir, tmp_path, stop_at, job, table, statement, marks_before_stop
):
    writer = InputFileWriter(tmp_path, table, read_records(odd_dir, table))
    target = str(tmp_path / "target")
    writer.send()
    writer.send()
    with stop_at(files, "mark", call=marks_before_stop + 1):
        job(spark, writer.inbox, target)
    job(spark, writer.inbox, target)
    delete_last_commit(target)
    old_timestamp = 1_000_000_000
    os.utime(writer.send(), (old_timestamp, old_timestamp))
    assert_matches_sql(job(spark, writer.inbox, target), odd_dir, statement)
    assert not (tmp_path / "target" / "_checkpoint" / "state").exists()


@pytest.mark.parametrize("run_buckets", [2, 32])
def test_small_batches_preserve_unaffected_accounts(
    spark, odd_dir, tmp_path, monkeypatch, run_buckets
):
    with monkeypatch.context() as patch:
        patch.setattr(keyed, "FIRST_BUCKETS", run_buckets)
        open_streaks_table = keyed.KeyedTable(
            spark, str(tmp_path / "target" / "open_runs"), scorings.OPEN_STREAK_SCORINGS
        )
        open_streaks_table.apply("with other buckets than the accounts", lambda df: df)
    writer = InputFileWriter(
        tmp_path, SCORINGS, read_records(odd_dir, SCORINGS), parts=1
    )
    (rows,) = writer.parts
    for batch in (rows[100:], rows[:3], rows[3:100]):
        writer.send(batch)
    assert_matches_sql(
        scorings.track_streaks(spark, writer.inbox, str(tmp_path / "target")),
        odd_dir,
        CURRENT_STREAKS,
    )


def test_late_scoring_extends_or_breaks_streak(spark, tmp_path):
    writer = InputFileWriter(tmp_path, SCORINGS)

    def process_batch(**levels_by_day):
        rows = [
            {"preds_time": day, "prediction": LEVEL_NAMES[level]}
            for day, level in levels_by_day.items()
        ]
        writer.send(
            [row | {"account": "1", "result_uuid": row["preds_time"]} for row in rows]
        )
        streaks_df = scorings.track_streaks(
            spark, writer.inbox, str(tmp_path / "target")
        )
        return collect_sorted_tuples(streaks_df.select("scorings", "streak", "alert"))

    assert process_batch(day2=0, day6=3, day8=3) == [(3, 2, False)]
    assert process_batch(day1=3, day4=3, day8=3) == [(5, 3, True)]
    assert process_batch(day7=1) == [(6, 1, False)]


def run_with_restart(spark, job, data_dir, table, tmp_path, *job_args):
    writer = InputFileWriter(tmp_path, table, read_records(data_dir, table))
    target = str(tmp_path / "target")
    writer.send()
    writer.send()
    job(spark, writer.inbox, *job_args, target)
    delete_last_commit(target)
    writer.send()
    return job(spark, writer.inbox, *job_args, target)


def test_streaming_labels_match_reference_sql(spark, odd_dir, tmp_path):
    streamed_df = run_with_restart(
        spark,
        inference.label_behaviour,
        odd_dir,
        BEHAVIOUR,
        tmp_path,
        PROFILES.path(odd_dir),
    )
    assert_matches_sql(streamed_df, odd_dir, PROVINCE_LABELS)


def test_skewed_join_key_in_stream_is_split_across_tasks(spark, tmp_path):
    common_fields = {"gender": "男", "citytype": "一线"}
    writer = InputFileWriter(
        tmp_path,
        BEHAVIOUR,
        [common_fields | {"account": str(n % 2 * n)} for n in range(40_000)],
        parts=8,
    )
    while writer.parts:
        writer.send()
    profiles_path = write_records(
        tmp_path, PROFILES, [common_fields | {"account": str(n)} for n in range(40_000)]
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
    }
    with settings(spark, skew_join_conf):
        labelled_df = inference.label_behaviour(
            spark,
            FileStreamSource(writer.inbox.path),
            profiles_path,
            str(tmp_path / "target"),
        )
    assert labelled_df.count() == 40_000
    assert (
        labelled_df.filter("account = '0'")
        .select(F.input_file_name())
        .distinct()
        .count()
        > 1
    )


def test_join_fanout_from_skewed_profiles_is_split_across_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(numbering, "REPEATS_PER_TASK", 1_000)
    common_fields = {"gender": "男", "citytype": "一线"}
    writer = InputFileWriter(tmp_path, BEHAVIOUR)
    writer.send(
        [common_fields | {"account": account} for account in ("0", "1", "unknown")]
    )
    profiles_path = write_records(
        tmp_path,
        PROFILES,
        [common_fields | {"account": str(n % 2 * n)} for n in range(40_000)],
    )
    labelled_df = inference.label_behaviour(
        spark, writer.inbox, profiles_path, str(tmp_path / "target")
    )
    counts = collect_sorted_tuples(labelled_df.groupBy("account", "matched").count())
    assert counts == [("0", True, 20_000), ("1", True, 1), ("unknown", False, 1)]
    assert (
        labelled_df.filter("account = '0'")
        .select(F.input_file_name())
        .distinct()
        .count()
        > 3
    )


def test_streaming_risk_levels_match_batch(spark, odd_dir, tmp_path):
    fitted_model = model.fit(load(spark, odd_dir, LABELLED_ACCOUNTS), seed=1)
    model_path = str(tmp_path / "model")
    save_pipeline(spark, fitted_model, model_path)
    batch_df = model.score(fitted_model, load(spark, odd_dir, BEHAVIOUR))
    streamed_df = run_with_restart(
        spark, inference.score_behaviour, odd_dir, BEHAVIOUR, tmp_path, model_path
    )
    assert collect_sorted_tuples(streamed_df) == collect_sorted_tuples(
        batch_df.select("account", "level", level_name(F.col("level")))
    )


@pytest.mark.parametrize("tables", ["odd_dir", "wide_dir"])
def test_streaming_fraud_scores_match_batch(spark, request, tables, tmp_path):
    data_dir = request.getfixturevalue(tables)
    model_path = str(tmp_path / "model.json")
    save_logistic_model(spark, ACTIVITY.path(data_dir), model_path)
    streamed_df = run_with_restart(
        spark, inference.score_activity, data_dir, ACTIVITY, tmp_path, model_path
    )
    with classifiers.training(load(spark, data_dir, ACTIVITY)) as training:
        assert_same_rows(
            collect_sorted_tuples(streamed_df),
            collect_sorted_tuples(training.logistic_predictions()),
        )


@pytest.mark.parametrize("tables", ["odd_dir", "wide_dir"])
def test_streaming_segments_match_batch(spark, request, tables, tmp_path):
    data_dir = request.getfixturevalue(tables)
    job_args = (spark, CUSTOMERS.path(data_dir), str(tmp_path / "personas"), 5, 1)
    model_path = persona_jobs.fit_and_save_segmentation(*job_args)
    streamed_df = run_with_restart(
        spark, inference.assign_customers, data_dir, CUSTOMERS, tmp_path, model_path
    )
    assert streamed_df.count() == len(read_records(data_dir, CUSTOMERS))
    assert {
        row[2:] for row in collect_sorted_tuples(streamed_df.filter("NOT usable"))
    } == {(None, None)}
    batch_df = persona_jobs.segment_customers(*job_args)
    assert_same_rows(
        collect_sorted_tuples(streamed_df.filter("usable").drop("usable")),
        collect_sorted_tuples(batch_df),
    )
