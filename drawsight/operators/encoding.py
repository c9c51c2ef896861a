"""Min-max scaling of numeric columns, one-hot encoding of categorical columns, and the inverse transform."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drawsight.functions.arrays import constant_array
from drawsight.operators.points import NUMBERS, SLOTS, Points
from drawsight.operators.vocabulary import value_counts

# Bytes that the largest pass collects per category value: one number for each of about 128 centres or directions.
COLLECTED_BYTES_PER_VALUE = 1024
# Larger vocabularies use binary search instead of a linear scan.
_SMALL_VOCABULARY_SIZE = 256
# The range for which min-max scaling is a no-op.
IDENTITY_RANGE = (0.0, 1.0)


@dataclass(frozen=True)
class FeatureEncoder:
    """Holds each numeric column's min and max, and each categorical column's sorted vocabulary (null first)."""

    ranges: Mapping[str, Sequence[float]]
    vocabularies: Mapping[str, Sequence[str | None]]

    @property
    def features(self) -> list[str]:
        """The feature names: the column name if numeric, else ``category=value``, or just ``category`` for null."""
        pairs = [
            (name, value)
            for name, values in self.vocabularies.items()
            for value in values
        ]
        return [
            *self.ranges,
            *(name if value is None else f"{name}={value}" for name, value in pairs),
        ]

    @property
    def positions(self) -> dict[str, range]:
        """The range of feature indices for each input column."""
        sizes = {
            **dict.fromkeys(self.ranges, 1),
            **{name: len(values) for name, values in self.vocabularies.items()},
        }
        ends = np.cumsum(list(sizes.values())).tolist()
        return {
            name: range(end - size, end)
            for (name, size), end in zip(sizes.items(), ends)
        }

    @property
    def varies(self) -> list[bool]:
        """Whether each feature was non-constant in the training data."""
        one_hot_varies = [
            len(values) > 1 for values in self.vocabularies.values() for _ in values
        ]
        return [*(low < high for low, high in self.ranges.values()), *one_hot_varies]

    def encode(self, rows: DataFrame, key: str = "id") -> Points:
        """Encode a batch or streaming DataFrame as points. An unseen category value is encoded as all zeros."""
        width = len(self.features)
        positions = self.positions
        max_vocab_size = max(map(len, self.vocabularies.values()))
        lookups = []
        for name, values in self.vocabularies.items():
            slots = dict(zip(values, positions[name]))
            null_slot = slots.pop(None, width)
            lookups.append(
                {
                    "values": list(slots),
                    "slots": [width, *slots.values()],
                    "null_slot": null_slot,
                }
            )

        use_binary_search = max_vocab_size > _SMALL_VOCABULARY_SIZE
        find_position = (
            partial(_binary_search, max_vocab_size)
            if use_binary_search
            else F.array_position
        )

        def find_slot(value: Column, lookup: Column) -> Column:
            slot = F.get(
                lookup["slots"], find_position(lookup["values"], value).cast("int")
            )
            return F.when(value.isNull(), lookup["null_slot"]).otherwise(slot)

        scaled_cols = [
            F.coalesce(scaled(name, *bounds), F.lit(0.0))
            for name, bounds in self.ranges.items()
        ]
        to_lookup_array = partial(
            constant_array,
            element_type="struct<values:array<string>,slots:array<int>,null_slot:int>",
        )
        if use_binary_search:
            # Binary search is a higher-order function, and Spark cannot pass the result of nested ones to Python.
            slots = F.array(
                *(
                    find_slot(F.col(name), to_lookup_array([lookup])[0])
                    for name, lookup in zip(self.vocabularies, lookups)
                )
            )
        else:
            # Use one zip_with: an expression per column would generate a method too large for the JVM to compile.
            slots = F.zip_with(
                F.array(*self.vocabularies), to_lookup_array(lookups), find_slot
            )
        return Points(
            rows.withColumns({NUMBERS: F.array(*scaled_cols), SLOTS: slots}), width, key
        )

    def value_number(self, category: str) -> Column:
        """Return the 0-based index of an encoded row's value in the category's vocabulary."""
        return (
            F.col(SLOTS)[list(self.vocabularies).index(category)]
            - self.positions[category].start
        )

    def unscale(self, points: np.ndarray) -> np.ndarray:
        """Convert numeric features back to their original units. One-hot features remain proportions."""
        low, high = np.array(list(self.ranges.values())).T
        return np.hstack(
            [points[:, : len(low)] * (high - low) + low, points[:, len(low) :]]
        )

    def adopt(self, points: np.ndarray, source_encoder: FeatureEncoder) -> np.ndarray:
        """Re-encode points from another encoder over the same columns, using this one's ranges and vocabularies."""
        source_features = dict(
            zip(source_encoder.features, source_encoder.unscale(points).T)
        )
        encoded = np.column_stack(
            [
                source_features.get(feature, np.zeros(len(points)))
                for feature in self.features
            ]
        )
        low, high = np.array(list(self.ranges.values())).T
        encoded[:, : len(low)] = (encoded[:, : len(low)] - low) / np.where(
            low < high, high - low, np.inf
        )
        return encoded


def min_max(value: Column) -> Column:
    """Aggregate a column to a ``[min, max]`` array."""
    return F.array(F.min(value), F.max(value))


def scaled(
    name: str, low: float | None, high: float | None, constant: float = 0.0
) -> Column:
    """Min-max scale a column to [0, 1], or return ``constant`` if the range is a single value."""
    return F.lit(constant) if low == high else (F.col(name) - low) / (high - low)


def collect_vocabularies(
    rows: DataFrame, categorical_cols: Sequence[str]
) -> dict[str, list[str | None]]:
    """Collect the sorted distinct values of each categorical column in a single pass.

    A model stores parameters for every value, so this raises if those would exceed ``spark.driver.maxResultSize``.
    """
    max_result_bytes = rows.sparkSession.sparkContext._jsc.getConf().getSizeAsBytes(
        "spark.driver.maxResultSize", "1g"
    )
    limit = (
        max_result_bytes // COLLECTED_BYTES_PER_VALUE if max_result_bytes else 1 << 30
    )
    values = (
        value_counts(rows, categorical_cols)
        .select("field", "value")
        .limit(limit + 1)
        .toArrow()
    )
    if len(values) > limit:
        raise ValueError(
            f"The categories have over {limit} values. Unless one is free text, raise spark.driver.maxResultSize."
        )
    pairs = sorted(
        zip(*values.to_pydict().values()),
        key=lambda pair: (pair[1] is not None, pair[1] or ""),
    )
    return {
        name: [value for field, value in pairs if field == name]
        for name in categorical_cols
    }


def to_sparse_matrix(
    rows: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
) -> DataFrame:
    """Return one row per ``id`` and ``feature`` with a non-zero ``scaled`` value, plus the range needed to unscale it.

    Constant features scale to 0. No vocabulary is collected, so categorical columns may have any cardinality.
    """
    ranges = rows.agg(
        *[
            min_max(F.col(name)).alias(name)
            for name in (*numeric_cols, *categorical_cols)
        ]
    ).first()

    def build_entry(
        feature: Column, value: Column, low: float | None, high: float | None
    ) -> Column:
        bounds = [
            F.lit(low).cast("double").alias("min_value"),
            F.lit(high).cast("double").alias("max_value"),
        ]
        return F.struct(feature.alias("feature"), value.alias("scaled"), *bounds)

    entries = [
        build_entry(F.lit(name), scaled(name, *ranges[name]), *ranges[name])
        for name in numeric_cols
    ]
    non_constant_cols = [
        name for name in categorical_cols if len(set(ranges[name])) > 1
    ]
    entries += [
        build_entry(F.concat(F.lit(f"{name}="), name), F.lit(1.0), 0, 1)
        for name in non_constant_cols
    ]
    return rows.select("id", F.inline(F.array(*entries))).filter(F.col("scaled") != 0)


def _binary_search(longest: int, ascending: Column, value: Column) -> Column:
    """Return the 1-based index of ``value`` in a sorted array of at most ``longest`` elements, or 0 if absent."""
    return F.aggregate(
        F.lit([1 << bit for bit in reversed(range(longest.bit_length()))]),
        F.lit(0),
        lambda index, stride: F.when(
            F.get(ascending, index + stride - 1) <= value, index + stride
        ).otherwise(index),
        lambda index: F.when(F.get(ascending, index - 1) == value, index).otherwise(0),
    )
