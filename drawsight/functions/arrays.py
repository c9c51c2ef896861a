"""Expressions over array columns and constant arrays."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build a typed array literal, sent to the JVM in a single call regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once. Spark would re-evaluate it per element in an array lambda."""
    return F.transform(F.array(value), func)[0]


def count_at_most(sorted_array: Column, length: int, value: Column) -> Column:
    """Count the elements at most ``value`` in an ascending array of size ``length``, using binary search."""
    strides = F.lit([1 << bit for bit in reversed(range(length.bit_length()))])

    def binary_search(target: Column) -> Column:
        def advance(position: Column, stride: Column) -> Column:
            return F.when(
                F.try_element_at(sorted_array, position + stride) <= target,
                position + stride,
            ).otherwise(position)

        return F.aggregate(strides, F.lit(0), advance)

    return evaluate_once(value, binary_search)


def decode_one_hot(weights: Column, vocabulary: Sequence[str]) -> Column:
    """Return the vocabulary entry with the highest weight. Ties resolve to the first entry."""
    position = F.array_position(weights, F.array_max(weights))
    return F.element_at(constant_array(vocabulary, "string"), position.cast("int"))
