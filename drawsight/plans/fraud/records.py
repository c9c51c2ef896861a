"""Clean, profile and split activity records."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drawsight.functions.numbers import null_to_zero, safe_divide
from drawsight.functions.text import decimal_number
from drawsight.operators import vocabulary
from drawsight.operators.numbering import (
    find_cutoff_value,
    add_row_numbers,
    floor_fraction,
)
from drawsight.sources.catalog import ACTIVITY_METRICS

LABEL_COLUMN = "incomplete_flag"
# Maps each one-hot encoded column to the name of its category index column.
CATEGORY_INDEX_COLUMNS = {
    "course_id": "course_slot",
    "final_cc_cname_di": "country_slot",
    "loe_di": "education_slot",
}
NOT_AVAILABLE = "NA"
TRAIN_FRACTION = 0.8


class TrainTestSplit(NamedTuple):
    """Cleaned records split by load order, so that all test records come after the training records."""

    train: DataFrame
    test: DataFrame
    train_rows: int
    last_trained_id: int


def filter_valid_records(df: DataFrame) -> DataFrame:
    """Keep records with a known education level and a gender of ``m`` or ``f``."""
    return df.filter(
        (F.col("loe_di") != NOT_AVAILABLE) & F.col("gender").isin("m", "f")
    )


def clean_records(df: DataFrame) -> DataFrame:
    """Return valid batch or streaming records with label and gender encoded as 0/1. Non-numeric metrics become 0."""
    return filter_valid_records(df).select(
        "row_id",
        decimal_number(F.col(LABEL_COLUMN)).eqNullSafe(1).cast("int").alias("label"),
        (F.col("gender") == "m").cast("int").alias("gender"),
        *[
            null_to_zero(decimal_number(F.col(name))).alias(name)
            for name in ACTIVITY_METRICS
        ],
        *CATEGORY_INDEX_COLUMNS,
    )


def split(df: DataFrame) -> TrainTestSplit:
    """Split the cleaned records 80/20 into train and test sets by ``row_id``. Each set is a filter on the scan."""
    cutoff_id, train_count = find_cutoff_value(
        filter_valid_records(df),
        "row_id",
        lambda row_count: floor_fraction(row_count, TRAIN_FRACTION),
    )
    if cutoff_id is None:
        raise ValueError("There are too few valid activity records to learn from.")
    cleaned_df = clean_records(df)
    return TrainTestSplit(
        cleaned_df.filter(F.col("row_id") <= cutoff_id),
        cleaned_df.filter(F.col("row_id") > cutoff_id),
        train_count,
        cutoff_id,
    )


def build_feature_table(df: DataFrame) -> DataFrame:
    """Return the cleaned records with their ``position``, train/test ``split`` and category indices.

    Indices are built from all records, including invalid ones, but exclude null and ``NA`` education levels.
    """
    counts_df = vocabulary.value_counts(df, list(CATEGORY_INDEX_COLUMNS))
    indices_df = vocabulary.with_category_indices(
        counts_df.filter(
            (F.col("field") != "loe_di") | (F.col("value") != NOT_AVAILABLE)
        )
    )
    numbered_df, row_count = add_row_numbers(clean_records(df), ["row_id"], "position")
    split_name = F.when(
        F.col("position") <= floor_fraction(row_count, TRAIN_FRACTION), "train"
    ).otherwise("test")
    return vocabulary.index_categories(
        numbered_df, indices_df, list(CATEGORY_INDEX_COLUMNS)
    ).select(
        "row_id",
        "position",
        split_name.alias("split"),
        "label",
        "gender",
        *ACTIVITY_METRICS,
        *[
            F.col(name).alias(index_col)
            for name, index_col in CATEGORY_INDEX_COLUMNS.items()
        ],
    )


def profile_missing_values(df: DataFrame) -> DataFrame:
    """Return each numeric column's missing value counts by type, range, and mean before and after zero-filling."""
    fields = (*ACTIVITY_METRICS, LABEL_COLUMN)

    def profile_column(name: str) -> Column:
        text = F.trim(name)
        number = F.col(f"{name}_number")
        blank_count = F.count_if(text == "")
        na_count = F.count_if(text == NOT_AVAILABLE)
        return F.struct(
            F.lit(name).alias("field"),
            (F.count("*") - F.count(name)).alias("null_rows"),
            blank_count.alias("blank_rows"),
            na_count.alias("na_rows"),
            F.count(number).alias("number_rows"),
            (F.count(name) - blank_count - na_count - F.count(number)).alias(
                "other_rows"
            ),
            F.min(number).alias("min_value"),
            F.max(number).alias("max_value"),
            safe_divide(F.sum(number), F.count(number)).alias("mean_value"),
            safe_divide(null_to_zero(F.sum(number)), F.count("*")).alias("filled_mean"),
        )

    parsed_df = df.withColumns(
        {f"{name}_number": decimal_number(F.col(name)) for name in fields}
    )
    return parsed_df.agg(F.array(*map(profile_column, fields)).alias("fields")).select(
        F.inline("fields")
    )
