"""Subset selection and weighted random sampling for the sampling jobs."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drawsight.operators.numbering import find_cutoff_value, repeat, add_running_total
from drawsight.operators.ordered import max_block_count
from drawsight.workspace import materialize

MAX_GATHERED_ROWS = 1_000_000


def take_smallest(df: DataFrame, column: str, limit: int) -> DataFrame:
    """Return the ``limit`` rows with the smallest values of a unique ``column``.

    For ``orderBy().limit()``, Spark shuffles up to ``limit`` rows from every partition into a single one. If that
    would be too many, the cutoff value is computed first and pushed down as a filter instead.
    """
    if limit * df.rdd.getNumPartitions() <= MAX_GATHERED_ROWS:
        return df.orderBy(column).limit(limit)
    cutoff, _ = find_cutoff_value(df, column, lambda _: limit)
    return df.filter(F.col(column) <= cutoff)


def select_id_window(
    df: DataFrame, id_column: Column, width: int, position: float
) -> DataFrame:
    """Return the rows whose ``id_column`` lies strictly inside a range of size ``width``, adding ``block_start``.

    ``position`` slides the range from the table's minimum ID (0) to its maximum ID (1).
    """
    min_id, max_id = df.agg(F.min(id_column), F.max(id_column)).first()
    start = (
        0
        if min_id is None
        else min_id + math.floor(Fraction(position) * max(0, max_id - min_id - width))
    )
    filtered_df = df.filter((id_column > start) & (id_column < start + width))
    return filtered_df.withColumn("block_start", F.lit(start).cast("bigint"))


def sample_weighted(
    df: DataFrame,
    uniform: Column,
    pool_df: DataFrame,
    value_column: str,
    weight: Column,
) -> DataFrame:
    """Add ``value_column`` to each row of ``df`` by weighted sampling from ``pool_df``, with replacement.

    ``uniform`` is each row's uniform random value in [0, 1), and ``weight`` is a pool row's positive integer weight.
    An empty pool yields null.

    Each distinct value covers an interval of the cumulative weight, and each row draws an offset into that total.
    The range join is binned into equal-width buckets, so it is not skewed however frequent one value is, and each
    row is compared with about two values.
    """
    weights_df = materialize(
        pool_df.groupBy(value_column).agg(F.sum(weight).alias("_weight"))
    )
    intervals_df, total_weight = add_running_total(
        weights_df, [value_column], F.col("_weight"), "_end"
    )
    bucket_width = max(
        1,
        total_weight // max(weights_df.count(), max_block_count(pool_df.sparkSession)),
    )

    def to_bucket(offset: Column) -> Column:
        return F.call_function("div", offset, F.lit(bucket_width))

    interval_start = F.col("_end") - F.col("_weight")
    offset = F.col("_ticket")
    intervals_df = repeat(
        intervals_df,
        to_bucket(F.col("_end") - 1) - to_bucket(interval_start) + 1,
        "_step",
    )
    intervals_df = intervals_df.withColumn(
        "_range", to_bucket(interval_start) + F.col("_step")
    )
    offsets_df = df.withColumn(
        "_ticket", F.least(F.floor(uniform * total_weight), F.lit(total_weight - 1))
    )
    join_condition = (
        (to_bucket(offset) == F.col("_range"))
        & (offset >= interval_start)
        & (offset < F.col("_end"))
    )
    return offsets_df.join(intervals_df, join_condition, "left").select(
        *df.columns, value_column
    )
