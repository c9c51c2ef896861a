"""Distributed summation of per-partition arrays, used by the model fitting passes."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

MAX_COLLECTED_CELLS = 4_000_000
_FAN_IN = 32

TaskSum = Callable[[Iterator[pa.RecordBatch]], np.ndarray]


def tree_sum(
    rows: DataFrame, partition_fn: TaskSum, size: int, num_partitions: int | None = None
) -> np.ndarray:
    """Return the element-wise sum of ``partition_fn(batches)`` over the ``num_partitions`` partitions of ``rows``.

    ``partition_fn`` must return an array of ``size`` numbers. While the partial sums are too large to collect
    to the driver, they are merged on the executors by tree aggregation, with each array kept in a single row.
    """

    def merge_sums(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        return sum(
            (
                np.frombuffer(value.as_buffer())
                for batch in batches
                for value in batch["sums"]
            ),
            np.zeros(size),
        )

    num_partitions = num_partitions or rows.rdd.getNumPartitions()
    partial_sums_df = _compute_partial_sums(rows, partition_fn)
    while num_partitions > 1 and num_partitions * size > MAX_COLLECTED_CELLS:
        num_partitions = math.ceil(num_partitions / _FAN_IN)
        partial_sums_df = _compute_partial_sums(
            partial_sums_df.repartition(num_partitions), merge_sums
        )
    return merge_sums(partial_sums_df.toArrow().to_batches())


def _compute_partial_sums(rows: DataFrame, partition_fn: TaskSum) -> DataFrame:
    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {"sums": [np.asarray(partition_fn(batches), np.float64).tobytes()]}
        )

    return rows.mapInArrow(sum_partition, "sums binary")
