"""Tests for the fraud classifiers on held-out data and for the distributions of the generated feeds."""

import json
import math
import re
import uuid
from collections import Counter
from datetime import UTC, datetime

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from drawsight.operators import linear
from drawsight.operators.linear import KernelSvm, LogisticClassifier
from drawsight.operators.points import Points
from drawsight.plans.fraud import classifiers, duckdb_sql, feeds, jobs, queries
from drawsight.plans.fraud.records import CATEGORY_INDEX_COLUMNS
from drawsight.sources.catalog import (
    ACTIVITY,
    ACTIVITY_METRICS,
    FILE_LINES,
    MEMBERS,
    TRADES,
)
from drawsight.sources.jdbc import Database, DatabaseTable
from drawsight.sources.schema import BIGINT, DOUBLE, INT, columns
from drawsight.sources.tables import create_literal_df, load
from tests.helpers import (
    assert_same_rows,
    sort_rows,
    make_df,
    collect_records,
    run_duckdb,
    write_records,
    read_records,
    collect_sorted_tuples,
)


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["data_dir", "odd_dir", "wide_dir"])
def activity_dir(request):
    return request.getfixturevalue(request.param)


def get_clean_rows(folder, split):
    categories_sql = (
        f"SELECT row_id, {', '.join(CATEGORY_INDEX_COLUMNS)} FROM antifrauddata"
    )
    statement = f"SELECT * FROM ({duckdb_sql.CLEAN_FEATURES}) JOIN ({categories_sql}) USING (row_id) WHERE split = '{split}'"
    return run_duckdb(folder, statement).to_pylist()


def majority_class_accuracy(rows):
    return max(Counter(row["label"] for row in rows).values()) / len(rows)


def test_logistic_weights_minimize_regularized_loss(spark, activity_dir):
    def encode_features(row):
        one_hot = {
            name if row[name] is None else f"{name}={row[name]}": 1
            for name in CATEGORY_INDEX_COLUMNS
        }
        return {
            "intercept": 1,
            **{name: row[name] for name in (*ACTIVITY_METRICS, "gender")},
            **one_hot,
        }

    rows = get_clean_rows(activity_dir, "train")
    fitted = dict(
        collect_sorted_tuples(queries.fraud_logistic_weights(spark, activity_dir))
    )
    encoded = [encode_features(row) for row in rows]
    assert set(fitted) == set().union(*encoded)
    design_matrix = np.array([[row.get(name, 0) for name in fitted] for row in encoded])
    weights = np.array([*fitted.values()])
    residuals = np.exp(-np.logaddexp(0, -design_matrix @ weights)) - [
        row["label"] for row in rows
    ]
    gradient = (
        weights * [name != "intercept" for name in fitted]
        + 0.001 * residuals @ design_matrix
    )
    assert np.abs(gradient).max() < 1e-6


@pytest.mark.parametrize(
    ("query", "column", "threshold"),
    [
        (queries.fraud_svm_predictions, "margin", 0),
        (queries.fraud_tree_predictions, "score", 0.5),
    ],
)
def test_held_out_predictions_beat_majority_class_baseline(
    spark, activity_dir, query, column, threshold
):
    rows = get_clean_rows(activity_dir, "test")
    scored = {row["row_id"]: row for row in collect_records(query(spark, activity_dir))}
    assert {row["row_id"]: row["label"] for row in rows} == {
        key: row["label"] for key, row in scored.items()
    }
    assert all(
        row["prediction"] == (row[column] > threshold) and math.isfinite(row[column])
        for row in scored.values()
    )
    assert (
        np.mean([row["prediction"] == row["label"] for row in scored.values()])
        >= majority_class_accuracy(rows) + 0.05
    )
    features = [
        tuple(
            row[name] for name in (*ACTIVITY_METRICS, "gender", *CATEGORY_INDEX_COLUMNS)
        )
        for row in rows
    ]
    assert len(
        set(zip(features, (scored[row["row_id"]][column] for row in rows)))
    ) == len(set(features))


def test_compare_classifiers_reports_all_three_models(spark, data_dir, tmp_path):
    rows = get_clean_rows(data_dir, "test")
    expected_counts = (
        len(get_clean_rows(data_dir, "train")),
        len(rows),
        sum(row["label"] for row in rows),
    )
    comparison = collect_records(
        jobs.compare_classifiers(spark, ACTIVITY.path(data_dir), str(tmp_path), seed=1)
    )
    report = collect_records(
        spark.read.parquet(str(tmp_path / "classification_report.parquet"))
    )
    assert sorted(row["model"] for row in comparison) == ["logistic", "svm", "tree"]
    for row in comparison:
        per_label = {
            entry["label"]: entry for entry in report if entry["model"] == row["model"]
        }
        assert (
            row["train_rows"],
            row["test_rows"],
            row["positives"],
        ) == expected_counts
        assert (
            row["accuracy"]
            == (row["tp"] + row["tn"]) / len(rows)
            >= majority_class_accuracy(rows) + 0.05
        )
        assert per_label["1"]["precision"] == row["precision"]
        assert per_label["weighted"]["recall"] == pytest.approx(row["accuracy"])


def test_compare_classifiers_handles_high_cardinality_categories(spark, wide_dir):
    assert queries.fraud_logistic_weights(spark, wide_dir).count() > 5_000
    rows = get_clean_rows(wide_dir, "test")
    comparison_df = queries.job_fraud_compare(spark, wide_dir)
    count_columns = ["train_rows", "test_rows", "positives", "tp", "fp", "fn", "tn"]
    assert comparison_df.dtypes[:8] == [
        ("model", "string"),
        *((name, "bigint") for name in count_columns),
    ]
    assert [
        row["accuracy"] >= majority_class_accuracy(rows) + 0.05
        for row in collect_records(comparison_df)
    ] == [True] * 3


def test_compare_classifiers_applies_limit_before_split(spark, odd_dir, tmp_path):
    comparison_df = jobs.compare_classifiers(
        spark, ACTIVITY.path(odd_dir), str(tmp_path), seed=1, limit=101
    )
    assert (
        collect_sorted_tuples(comparison_df.select("train_rows", "test_rows"))
        == [(80, 21)] * 3
    )


def test_held_out_labels_do_not_leak_into_training(spark, odd_dir):
    def collect_predictions(activity_df):
        with classifiers.training(activity_df) as training:
            prediction_dfs = (
                training.logistic_predictions(),
                training.svm_predictions(1),
                training.tree_predictions(1),
            )
            return [
                (model_index, *row)
                for model_index, df in enumerate(prediction_dfs)
                for row in collect_sorted_tuples(df.drop("label"))
            ]

    activity_df = load(spark, odd_dir, ACTIVITY)
    first_test_id = min(row["row_id"] for row in get_clean_rows(odd_dir, "test"))
    altered_flag = F.when(F.col("row_id") >= first_test_id, "1").otherwise(
        F.col("incomplete_flag")
    )
    assert_same_rows(
        collect_predictions(activity_df.withColumn("incomplete_flag", altered_flag)),
        collect_predictions(activity_df),
    )


def make_labelled_points(spark, coordinates, labels):
    rows = [
        (index, *point, int(label))
        for index, (point, label) in enumerate(zip(coordinates, labels))
    ]
    schema = columns(id=BIGINT, x=DOUBLE, y=DOUBLE, label=INT)
    return Points.from_columns(create_literal_df(spark, rows, schema), ["x", "y"])


@pytest.mark.parametrize(
    "warm_ups", [linear._WARM_UPS, {200: (1.0, 0.4), 500: (0.2,), 1_000: (0.1,)}]
)
def test_kernel_svm_separates_concentric_rings_for_each_warm_up_schedule(
    spark, monkeypatch, warm_ups
):
    monkeypatch.setattr(linear, "_WARM_UPS", warm_ups)
    rng = np.random.default_rng(1)
    labels = rng.integers(2, size=3_000)
    angles = rng.uniform(0, 2 * math.pi, 3_000)
    coordinates = (1 + 2 * labels + rng.normal(0, 0.3, 3_000))[
        :, None
    ] * np.column_stack([np.cos(angles), np.sin(angles)])
    svm = KernelSvm.fit(
        make_labelled_points(spark, coordinates[:2_000], labels[:2_000]),
        2_000,
        cost=1,
        seed=1,
    )
    test_points = make_labelled_points(spark, coordinates[2_000:], labels[2_000:])
    assert (
        test_points.rows.filter(
            (svm.margin(test_points) > 0).cast("int") == F.col("label")
        ).count()
        >= 990
    )


def test_newton_solver_matches_spark_ml_and_handles_single_class(spark):
    rng = np.random.default_rng(2)
    coordinates = rng.normal(size=(500, 2)) * [1, 50]
    points = make_labelled_points(
        spark, coordinates, coordinates @ [1, 0.02] + rng.normal(size=500) > 1
    )
    estimator = LogisticRegression(
        regParam=1 / (0.1 * 500), standardization=False, tol=1e-10
    )
    expected = estimator.fit(points.rows.withColumn("features", points.vector()))
    fitted = LogisticClassifier.fit(points, 0.1)
    assert [*fitted.weights, fitted.intercept] == pytest.approx(
        [*expected.coefficients, expected.intercept], rel=1e-3
    )
    negatives = make_labelled_points(spark, coordinates, [0] * 500)
    assert (
        negatives.rows.agg(
            F.max(LogisticClassifier.fit(negatives, 0.1).probability(negatives))
        ).first()[0]
        < 1e-6
    )


def test_logistic_fit_converges_with_extreme_outlier(spark):
    rng = np.random.default_rng(3)
    coordinates = rng.normal(size=(500, 2))
    labels = coordinates.sum(axis=1) + rng.normal(size=500) > 0
    expected = LogisticClassifier.fit(
        make_labelled_points(spark, coordinates, labels), 0.1
    )
    fitted = LogisticClassifier.fit(
        make_labelled_points(spark, [*coordinates, (1e10, 0.0)], [*labels, True]), 0.1
    )
    assert fitted.weights == pytest.approx(expected.weights)


def assert_counts_near(actual, expected):
    assert set(actual) <= set(expected)
    assert all(
        abs(actual[value] - count) <= 6 * math.sqrt(count) + 10
        for value, count in expected.items()
    )


def read_output_lines(folder):
    contents = [path.read_bytes().decode() for path in folder.glob("run=*/*.txt")]
    return sorted(line for content in contents for line in content.split("\n")[:-1])


def format_line(*fields):
    return "|".join("" if field is None else str(field) for field in fields)


def test_account_lines_report_first_validation_error(spark, tmp_path):
    # Synthetic account lines, most of them deliberately malformed.
    expected = [
        ("007| a ||t", "accepted", 7, " a ", None, "t"),
        ("007| a ||t", "accepted", 7, " a ", None, "t"),
        ('8|"a|b"|中', "accepted", 8, '"a', 'b"', "中"),
        *(
            (line, status, None, None, None, None)
            for line, status in [("", "empty"), ("x|a|b", "field_count")]
        ),
        *(
            (line, status, None, None, None, None)
            for line, status in [("|||", "bad_id"), ("1|a|b|", "no_token")]
        ),
    ]
    source = tmp_path / "accounts.txt"
    source.write_text("".join(f"{row[0]}\n" for row in expected), encoding="utf-8")
    for _ in range(2):
        assert collect_sorted_tuples(
            jobs.load_account_lines(spark, str(source), str(tmp_path / "out"))
        ) == sort_rows(expected)


def test_registration_feed_is_uniform_and_samples_duplicate_lines_independently(
    spark, tmp_path
):
    # Synthetic account lines.
    lines = ["", "中|文", *["1|192.0.2.1|000|token"] * 3_000, *map(str, range(3_798))]
    (tmp_path / "accounts.txt").write_text(
        "".join(f"{line}\n" for line in lines), encoding="utf-8"
    )
    for _ in range(2):
        feed = collect_sorted_tuples(
            jobs.registration_feed(
                spark, str(tmp_path / "accounts.txt"), str(tmp_path / "feed"), seed=1
            )
        )
    texts, times, device_ids, _ = zip(*feed)
    assert sorted(texts) == sorted(lines) and len(set(device_ids)) == len(lines)
    pattern = "20[0-9]{2}(0[1-9]|1[0-2])(0[1-9]|[12][0-9]|30)([01][0-9]|2[0-3])([0-5][0-9]){2}[0-9a-z]{48}"
    assert all(re.fullmatch(pattern, device_id) for device_id in device_ids)
    assert_counts_near(
        Counter(int(device_id[:4]) for device_id in device_ids),
        dict.fromkeys(range(2000, 2017), 400),
    )
    for position in (14, 21, 22, 61):
        char_counts = Counter(int(device_id[position], 36) for device_id in device_ids)
        assert_counts_near(char_counts, dict.fromkeys(range(36), 6_800 / 36))
    min_time, max_time = feeds.REGISTRATION_TIME_RANGE
    assert [
        datetime.fromtimestamp(time, UTC).year for time in (min_time, max_time)
    ] == [1996, 2016]
    bucket_counts = Counter(
        10 * (time - min_time) // (max_time - min_time + 1) for time in times
    )
    assert_counts_near(bucket_counts, dict.fromkeys(range(10), 680))
    assert read_output_lines(tmp_path / "feed") == sorted(
        format_line(time, device_id, text) for text, time, device_id, _ in feed
    )


def test_login_feed_matches_ip_and_token_frequencies_of_trades(spark, folder, tmp_path):
    trades = read_records(folder, TRADES)
    for _ in range(2):
        feed_df = jobs.login_feed(spark, TRADES.path(folder), str(tmp_path), seed=1)
    logins = collect_records(feed_df)
    assert sorted(row["row_no"] for row in logins) == list(range(len(trades)))
    assert all(1 <= row["userid"] <= 1_000_000 for row in logins)
    for name in ("ip", "tokenid"):
        assert_counts_near(
            Counter(row[name] for row in logins), Counter(row[name] for row in trades)
        )
    assert {(row["ip"], row["tokenid"]) for row in logins} - {
        (row["ip"], row["tokenid"]) for row in trades
    }
    assert read_output_lines(tmp_path) == sorted(
        format_line(*row[:4]) for row in collect_sorted_tuples(feed_df)
    )
    assert collect_sorted_tuples(
        feeds.generate_logins(load(spark, folder, TRADES).repartition(5), seed=1)
    ) == collect_sorted_tuples(feed_df)


def test_phrase_frequencies_match_sampling_by_line_then_phrase(spark):
    texts = ["甲", "甲", "乙，丙", "丁,,x,", "", "a b"]
    lines_df = make_df(spark, FILE_LINES, [{"line_text": text} for text in texts])
    members_df = spark.range(26_000)
    feed_df = feeds.generate_messages(
        members_df.withColumn("tokenid", F.lit("t")), lines_df, seed=1
    )
    phrase_counts = dict(feed_df.groupBy("phrase").count().collect())
    assert_counts_near(
        phrase_counts, {"甲": 16_000, "乙": 4_000, "丙": 4_000, "丁": 2_000}
    )


@pytest.mark.parametrize("file_name", ["phrases", "no such file"])
def test_text_feed_generates_one_message_per_member(
    spark, odd_dir, tmp_path, file_name
):
    members = read_records(odd_dir, MEMBERS)
    sources = MEMBERS.path(odd_dir), FILE_LINES.path(odd_dir)
    for _ in range(2):
        feed = collect_sorted_tuples(
            jobs.text_feed(spark, *sources, str(tmp_path), 1, file_name)
        )
    assert sorted(row[0] for row in feed) == list(range(len(members)))
    assert {row[1:3] for row in feed} == {
        (member["id"], member["tokenid"]) for member in members
    }
    assert {row[3] is None for row in feed} == {file_name != "phrases"}
    assert read_output_lines(tmp_path) == sorted(format_line(*row[:4]) for row in feed)


def test_registration_feed_appends_only_when_file_content_changes(spark, tmp_path):
    for content, expected in (
        ("a\nb\n", 2),
        ("b\na\n", 2),
        ("a\nb\nc\nc\n", 6),
        ("a\nb\nd\nd\n", 10),
    ):
        (tmp_path / "accounts.txt").write_text(content)
        jobs.registration_feed(
            spark, str(tmp_path / "accounts.txt"), str(tmp_path / "feed"), seed=1
        )
        assert len(read_output_lines(tmp_path / "feed")) == expected


def test_login_feed_appends_each_database_table_once(spark, tmp_path):
    database = Database(f"jdbc:derby:memory:db{uuid.uuid4().hex};create=true")
    for table_name, row_count, expected in (
        ("monday", 2, 2),
        ("tuesday", 5, 7),
        ("tuesday", 5, 7),
    ):
        DatabaseTable(database, table_name).replace(
            make_df(spark, TRADES, [{"ip": table_name}] * row_count)
        )
        jobs.login_feed(
            spark, DatabaseTable(database, table_name), str(tmp_path), seed=1
        )
        assert len(read_output_lines(tmp_path)) == expected


def test_writes_one_request_line_per_registration_and_trade(spark, odd_dir, tmp_path):
    # Synthetic member with edge-case values.
    edge_case_member = {
        "id": -5,
        "registertime": 2**62,
        "ip": ' "a"\n\\',
        "phone": "",
        "tokenid": "中\U0001f9ea",
    }
    edge_case_member["deviceid"] = None
    members = {
        row["id"]: row for row in [*read_records(odd_dir, MEMBERS), edge_case_member]
    }
    expected = {}
    for member_id, row in members.items():
        seconds = row["registertime"]
        millis = (
            1000 * seconds
            if seconds is not None and abs(1000 * seconds) < 2**63
            else None
        )
        member_fields = {
            "ip": row["ip"],
            "phone": row["phone"],
            "tokenId": row["tokenid"],
        }
        expected["register", member_id] = {
            "registerTime": millis,
            "accountId": str(member_id),
            **member_fields,
        }
    for row in read_records(odd_dir, TRADES):
        member = members.get(row["userid"], {})
        device_fields = {
            "deviceId": member.get("deviceid"),
            "phone": member.get("phone"),
        }
        expected["login", row["tradeid"]] = {
            "tokenId": row["tokenid"],
            "ip": row["ip"],
            **device_fields,
        }
    source = write_records(tmp_path, MEMBERS, list(members.values()))
    for _ in range(2):
        requests = collect_records(
            jobs.write_requests(
                spark, source, TRADES.path(odd_dir), str(tmp_path / "out")
            )
        )
    assert len(requests) == len(expected)
    assert all(
        json.loads(row["body"]) == {"data": expected[row["kind"], row["source_id"]]}
        for row in requests
    )
    for kind in ("register", "login"):
        assert read_output_lines(tmp_path / "out" / kind) == sorted(
            row["body"] for row in requests if row["kind"] == kind
        )
