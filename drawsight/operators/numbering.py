"""Global row numbers and running totals, without shuffling the table into a single partition.

Rows are numbered within blocks, then offset by the total size of the preceding blocks. Only the block sizes, at most
``MAX_BLOCKS``, are collected to the driver. The input is read twice, so materialize it if it is expensive to compute.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drawsight.functions.arrays import constant_array
from drawsight.operators.ordered import BLOCK_COLUMN, RangeBoundaries, max_block_count
from drawsight.workspace import materialize

REPEATS_PER_TASK = 100_000


def add_row_numbers(
    rows: DataFrame, order_by: Sequence[str], name: str
) -> tuple[DataFrame, int]:
    """Add 1-based row numbers ordered by the unique key ``order_by``. Also return the row count."""
    return _cumulative_sum_by_block(
        rows, RangeBoundaries.of(rows, order_by).block, order_by, F.lit(1), name
    )


def add_running_total(
    rows: DataFrame, key: Sequence[str], weight: Column, name: str
) -> tuple[DataFrame, int]:
    """Add a running total of integer weights, in an arbitrary but deterministic order based on the unique ``key``.

    Each row's running total includes its own weight. Also returns the grand total.
    """
    block = F.pmod(F.xxhash64(*key), F.lit(max_block_count(rows.sparkSession))).cast(
        "int"
    )
    return _cumulative_sum_by_block(rows, block, key, weight, name)


def number_rows(rows: DataFrame, name: str) -> DataFrame:
    """Add 1-based row numbers to a table with no unique key, independent of input order and partitioning."""
    unique_df = materialize(with_duplicate_index(rows, "_copy"))
    numbered_df, _ = add_running_total(unique_df, unique_df.columns, F.lit(1), name)
    return numbered_df.select(name, *rows.columns)


def with_duplicate_index(rows: DataFrame, name: str) -> DataFrame:
    """Add a 0-based index within each set of duplicate rows, making every row unique."""
    counts_df = rows.groupBy(*rows.columns).agg(F.count("*").alias("_copies"))
    return repeat(counts_df, F.col("_copies"), name).drop("_copies")


def repeat(
    rows: DataFrame, times: Column, name: str, handle_skew: bool = True
) -> DataFrame:
    """Repeat each row ``times`` times (must be at least 1), adding a 0-based repeat index.

    Rows with very large repeat counts are first split into chunks and spread across partitions. This scans ``rows``
    a second time; set ``handle_skew`` to False to skip that when no such rows are expected.
    """
    chunk_starts = F.explode(
        F.sequence(F.lit(0).cast("bigint"), times - 1, F.lit(REPEATS_PER_TASK))
    )
    if handle_skew:
        regular_df = rows.filter(times <= REPEATS_PER_TASK).withColumn(
            "_from", F.lit(0).cast("bigint")
        )
        skewed_df = rows.filter(times > REPEATS_PER_TASK).withColumn(
            "_from", chunk_starts
        )
        # Set the partition count explicitly, or AQE would coalesce these few rows back into one partition.
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        chunks_df = regular_df.unionByName(
            skewed_df.repartition(num_partitions, *skewed_df.columns)
        )
    else:
        chunks_df = rows.withColumn("_from", chunk_starts)
    indices = F.sequence(
        F.col("_from"), F.least(F.col("_from") + REPEATS_PER_TASK, times) - 1
    )
    return chunks_df.withColumn(name, F.explode(indices)).drop("_from")


def floor_fraction(count: int, fraction: float) -> int:
    """Return ``floor(fraction * count)`` using exact arithmetic; in floating point, 0.29 * 100 is below 29."""
    return int(Fraction(str(fraction)) * count)


def find_cutoff_value(
    rows: DataFrame, column: str, limit_fn: Callable[[int], int]
) -> tuple[int | None, int]:
    """Return the n-th smallest value of a unique ``column`` and n, where n is ``limit_fn(row_count)``.

    n is capped at the row count, and the value is None if n is 0. Only the block containing the value is sorted.
    """
    blocked_df = rows.select(
        column, RangeBoundaries.of(rows, [column]).block.alias(BLOCK_COLUMN)
    )
    offsets = _compute_block_offsets(blocked_df, F.lit(1))
    count = min(limit_fn(offsets[-1]), offsets[-1])
    if count == 0:
        return None, 0
    cutoff_block = bisect_left(offsets, count) - 1
    row_number = F.row_number().over(Window.partitionBy(BLOCK_COLUMN).orderBy(column))
    numbered_df = blocked_df.filter(F.col(BLOCK_COLUMN) == cutoff_block).withColumn(
        "_place", row_number
    )
    return (
        numbered_df.filter(F.col("_place") == count - offsets[cutoff_block]).first()[
            column
        ],
        count,
    )


def _compute_block_offsets(blocked_df: DataFrame, weight: Column) -> list[int]:
    """Return the cumulative weight preceding each block, followed by the grand total."""
    sizes = dict(blocked_df.groupBy(BLOCK_COLUMN).agg(F.sum(weight)).collect())
    return [
        0,
        *accumulate(sizes.get(block, 0) for block in range(max(sizes, default=0) + 1)),
    ]


def _cumulative_sum_by_block(
    rows: DataFrame, block: Column, order_by: Sequence[str], weight: Column, name: str
) -> tuple[DataFrame, int]:
    blocked_df = rows.withColumn(BLOCK_COLUMN, block)
    offsets = _compute_block_offsets(blocked_df, weight)
    window = (
        Window.partitionBy(BLOCK_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = F.get(
        constant_array(offsets, "bigint"), F.col(BLOCK_COLUMN)
    ) + F.sum(weight).over(window)
    return blocked_df.withColumn(name, running_total).drop(BLOCK_COLUMN), offsets[-1]
