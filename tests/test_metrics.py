"""Tests for classification metrics against hand-computed values."""

import pytest

from drawsight.operators import metrics
from drawsight.sources.schema import INT, columns
from drawsight.sources.tables import create_literal_df
from tests.helpers import assert_same_rows, collect_sorted_tuples


def compute_confusion_counts(spark, labels, predictions):
    return metrics.confusion_counts(
        create_literal_df(
            spark, zip(labels, predictions), columns(label=INT, prediction=INT)
        )
    )


def test_multiclass_summary_averages_over_observed_labels(spark):
    summary_df = metrics.multiclass_summary(
        compute_confusion_counts(spark, [0, 0, 1, 2, 3], [0, 1, 1, 2, 0]), range(6)
    )
    assert tuple(summary_df.first()) == pytest.approx(
        (5, 0.6, 0.625, 0.612245, (1 / 2 + 2 / 3 + 1) / 4), abs=1e-6
    )


def test_classification_report_includes_all_labels_and_weighted_averages(spark):
    report_df = metrics.classification_report(
        compute_confusion_counts(spark, [0, 0, 0, 1], [0, 0, 1, 1]), (0, 1, 2)
    )
    expected = [
        ("0", 2, 0, 1, 1, 3, 1.0, 2 / 3, 0.8),
        ("1", 1, 1, 0, 2, 1, 0.5, 1.0, 2 / 3),
        ("2", 0, 0, 0, 4, 0, 0.0, 0.0, 0.0),
        ("weighted", None, None, None, None, 4, 3.5 / 4, 0.75, (2.4 + 2 / 3) / 4),
    ]
    assert_same_rows(collect_sorted_tuples(report_df), expected)


def test_undefined_ratios_are_zero(spark):
    assert collect_sorted_tuples(
        metrics.binary_summary(compute_confusion_counts(spark, [0, 0], [0, 0]))
    ) == [(2, 0, 0, 0, 0, 2, 0, 0, 1)]
    assert collect_sorted_tuples(
        metrics.binary_summary(compute_confusion_counts(spark, [], []))
    ) == [(0,) * 9]
