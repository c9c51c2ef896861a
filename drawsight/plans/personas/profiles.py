"""Prepare customer profiles as numeric and categorical features, and summarize groups as readable personas."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drawsight.functions.arrays import decode_one_hot
from drawsight.functions.clock import day_part
from drawsight.functions.numbers import all_of, is_finite
from drawsight.operators import vocabulary
from drawsight.operators.encoding import FeatureEncoder
from drawsight.sources.catalog import CUSTOMERS

FIELDS = tuple(
    name for name in CUSTOMERS.columns if name not in ("id", "name", "login_date")
)
CATEGORICAL_FIELDS = (
    "job",
    "address",
    "education",
    "game_id",
    "payment",
    "risk",
    "reputation",
)
TIME_FIELDS = ("login_time", "trade_time")
ONE_HOT_FIELDS = tuple(
    name for name in FIELDS if name in (*CATEGORICAL_FIELDS, *TIME_FIELDS)
)
NUMERIC_FIELDS = tuple(name for name in FIELDS if name not in ONE_HOT_FIELDS)

# Values encoded as 0 and 1 respectively: male and female, married and unmarried.
BINARY_FIELD_VALUES = {"gender": ("男", "女"), "marriage": ("已婚", "未婚")}
# Value reported when a group is split evenly.
BINARY_TIE_BREAKERS = {"gender": "女", "marriage": "已婚"}


def prepare_profiles(customers: DataFrame) -> DataFrame:
    """Select each customer's ``id`` and fields, casting numbers to double and bucketing times into day parts.

    ``usable`` is true when every field has a valid value.
    """
    prepared = customers.select(
        "id", *[_prepare_field(name).alias(name) for name in FIELDS]
    )
    return prepared.withColumn(
        "usable", all_of(F.col(name).isNotNull() for name in FIELDS)
    )


def get_usable_profiles(customers: DataFrame) -> DataFrame:
    """Return the prepared profiles that are valid for segmentation."""
    return prepare_profiles(customers).filter("usable").drop("usable")


def vocabularies(customers: DataFrame) -> DataFrame:
    """Return each categorical field's non-null values with their row count, one-hot index and frequency rank."""
    counts = vocabulary.value_counts(customers, CATEGORICAL_FIELDS).filter(
        F.col("value").isNotNull()
    )
    return vocabulary.with_frequency_ranks(vocabulary.with_category_indices(counts))


def describe_groups(profiles: DataFrame, group_col: str) -> DataFrame:
    """Summarize each ``group_col`` group by the means of its numeric fields and modes of its categorical fields."""
    mode_fields = [name for name in ONE_HOT_FIELDS if name != group_col]
    means = profiles.groupBy(group_col).agg(
        F.count("*").alias("members"),
        *[F.avg(name).alias(name) for name in NUMERIC_FIELDS],
    )
    counts = (
        profiles.unpivot(group_col, mode_fields, "field", "value")
        .groupBy(group_col, "field", "value")
        .count()
    )
    mode_sort_key = F.struct(-F.col("count"), "value")
    modes = counts.groupBy(group_col).agg(
        *[
            F.min(F.when(F.col("field") == name, mode_sort_key))["value"].alias(name)
            for name in mode_fields
        ]
    )
    return means.join(modes, group_col).select(
        "members", *_decode_fields({name: F.col(name) for name in FIELDS})
    )


def describe_centres(centres: DataFrame, encoder: FeatureEncoder) -> DataFrame:
    """Replace the ``centre`` array, a mean of encoded profiles in original units, with its decoded fields."""

    def extract_field(name: str, positions: range) -> Column:
        if name in encoder.ranges:
            return F.col("centre")[positions.start]
        return decode_one_hot(
            F.slice("centre", positions.start + 1, len(positions)),
            encoder.vocabularies[name],
        )

    fields = {
        name: extract_field(name, positions)
        for name, positions in encoder.positions.items()
    }
    return centres.select("*", *_decode_fields(fields)).drop("centre")


def _prepare_field(name: str) -> Column:
    value = F.col(name)
    if name in BINARY_FIELD_VALUES:
        zero_label, one_label = BINARY_FIELD_VALUES[name]
        return F.when(value == zero_label, 0.0).when(value == one_label, 1.0)
    if name in TIME_FIELDS:
        return day_part(value)
    return (
        value
        if name in CATEGORICAL_FIELDS
        else F.when(is_finite(value), value.cast("double"))
    )


def _decode_fields(fields: Mapping[str, Column]) -> list[Column]:
    """Return all fields in schema order, decoding the mean of each binary field to its majority value."""
    decoded = {
        name: F.when(fields[name] < 0.5, zero_label)
        .when(fields[name] > 0.5, one_label)
        .otherwise(BINARY_TIE_BREAKERS[name])
        for name, (zero_label, one_label) in BINARY_FIELD_VALUES.items()
    }
    return [decoded.get(name, fields[name]).alias(name) for name in FIELDS]
