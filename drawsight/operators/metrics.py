"""Classification metrics, all derived from one small table of confusion counts.

``by`` lists the grouping columns that identify each model or rule, so several can be evaluated in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drawsight.functions.numbers import harmonic_mean, null_to_zero, safe_divide, total

_OUTCOMES = ("tp", "fp", "fn", "tn")
_RATIO_METRICS = ("precision", "recall", "f1")


def confusion_counts(predictions_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the rows for each combination of ``label`` and ``prediction``."""
    return predictions_df.groupBy(*by, "label", "prediction").agg(
        F.count("*").alias("row_count")
    )


def per_label_metrics(
    counts_df: DataFrame, labels: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Return tp, fp, fn, tn, support, precision, recall and F1 per label, including labels absent from the data.

    Undefined ratios are reported as 0.
    """
    return _label_metrics_array(counts_df, labels, by).select(*by, F.inline("scores"))


def classification_report(
    counts_df: DataFrame, labels: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``per_label_metrics`` with string labels, plus a ``weighted`` row of support-weighted means."""
    scores = [F.col("scores")[index] for index in range(len(labels))]
    support = total(score["support"] for score in scores)

    def weighted_mean(name: str) -> Column:
        return null_to_zero(
            safe_divide(
                total(score[name] * score["support"] for score in scores), support
            )
        )

    weighted_row = F.struct(
        F.lit("weighted").alias("label"),
        *[F.lit(None).cast("bigint").alias(name) for name in _OUTCOMES],
        support.alias("support"),
        *[weighted_mean(name).alias(name) for name in _RATIO_METRICS],
    )
    label_rows = F.transform(
        "scores", lambda score: score.withField("label", score["label"].cast("string"))
    )
    return _label_metrics_array(counts_df, labels, by).select(
        *by, F.inline(F.concat(label_rows, F.array(weighted_row)))
    )


def multiclass_summary(
    counts_df: DataFrame, labels: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Return accuracy, macro recall, their harmonic mean and macro F1. Macro averages skip labels with no support."""
    has_support = F.col("support") > 0
    summary_df = (
        per_label_metrics(counts_df, labels, by)
        .groupBy(*by)
        .agg(
            F.sum("support").alias("row_count"),
            safe_divide(F.sum("tp"), F.sum("support")).alias("accuracy"),
            F.avg(F.when(has_support, F.col("recall"))).alias("recall_score"),
            F.avg(F.when(has_support, F.col("f1"))).alias("macro_f1"),
        )
    )
    accuracy_recall_f1 = harmonic_mean(F.col("accuracy"), F.col("recall_score")).alias(
        "accuracy_recall_f1"
    )
    return summary_df.select(
        *by, "row_count", "accuracy", "recall_score", accuracy_recall_f1, "macro_f1"
    )


def binary_summary(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the confusion counts, precision, recall and accuracy, with label 1 as the positive class."""
    row_count = total(F.col(name) for name in _OUTCOMES)
    return per_label_metrics(counts_df, [1], by).select(
        *by,
        row_count.alias("test_rows"),
        F.col("support").alias("positives"),
        *_OUTCOMES,
        "precision",
        "recall",
        null_to_zero(safe_divide(F.col("tp") + F.col("tn"), row_count)).alias(
            "accuracy"
        ),
    )


def _label_metrics_array(
    counts_df: DataFrame, labels: Sequence[int], by: Sequence[str]
) -> DataFrame:
    def count_outcomes(label: int) -> Column:
        actual = F.col("label") == label
        predicted = F.col("prediction") == label
        conditions = (
            actual & predicted,
            ~actual & predicted,
            actual & ~predicted,
            ~actual & ~predicted,
        )
        sums = [
            null_to_zero(F.sum(F.when(condition, F.col("row_count"))))
            for condition in conditions
        ]
        return F.struct(
            F.lit(label).alias("label"),
            *[n.alias(name) for n, name in zip(sums, _OUTCOMES)],
        )

    def with_ratios(score: Column) -> Column:
        tp, fp, fn = score["tp"], score["fp"], score["fn"]
        return (
            score.withField("support", tp + fn)
            .withField("precision", null_to_zero(safe_divide(tp, tp + fp)))
            .withField("recall", null_to_zero(safe_divide(tp, tp + fn)))
            .withField("f1", null_to_zero(safe_divide(2 * tp, 2 * tp + fp + fn)))
        )

    outcomes_df = counts_df.groupBy(*by).agg(
        F.array(*map(count_outcomes, labels)).alias("scores")
    )
    return outcomes_df.withColumn("scores", F.transform("scores", with_ratios))
