"""Skew-tolerant window operations: exact row numbers, lags and runs within groups of any size.

A window sends each group to one task, which becomes a straggler when one account or province holds a third of the
table. Here large groups are range-partitioned into blocks of similar size. Windows run within each block, and one-row
summaries carry state to later blocks. There are fewer summaries than blocks, so they are safe to broadcast.

Block assignment depends only on a row's own columns, so it is deterministic across task retries.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from drawsight.functions.arrays import count_at_most
from drawsight.functions.numbers import null_to_zero

BLOCK_COLUMN = "_block"
MAX_BLOCKS = 16_384
MIN_BLOCK_ROWS = 500
_BLOCKS_PER_PARTITION = 4
_SAMPLES_PER_BLOCK = 20


def max_block_count(spark: SparkSession) -> int:
    """Return a block count large enough to fill the session's shuffle partitions evenly."""
    return min(
        MAX_BLOCKS,
        _BLOCKS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


@dataclass(frozen=True)
class RangeBoundaries:
    """Boundary keys that range-partition a table into blocks, each stored as (first column value, key as JSON).

    Boundaries are estimated from a sample, which affects how balanced the blocks are but never the results.
    """

    schema: StructType
    keys: Sequence[tuple[Any, str]]

    @classmethod
    def of(cls, df: DataFrame, order_by: Sequence[str]) -> RangeBoundaries:
        """Compute range boundaries for ``df`` on the ``order_by`` columns. A small table gets a single block."""
        keys_df = df.select(*order_by)
        row_count = df.count()
        num_blocks = min(max_block_count(df.sparkSession), row_count // MIN_BLOCK_ROWS)
        if num_blocks < 2:
            return cls(keys_df.schema, [])
        sample_size = num_blocks * _SAMPLES_PER_BLOCK
        sample_df = (
            keys_df.sample(fraction=sample_size / row_count, seed=0)
            .orderBy(*order_by)
            .limit(2 * sample_size)
        )
        samples = sample_df.select(
            order_by[0], F.to_json(F.struct(*order_by))
        ).collect()
        return cls(
            keys_df.schema,
            [
                samples[len(samples) * block // num_blocks]
                for block in range(1, num_blocks)
                if samples
            ],
        )

    @property
    def block(self) -> Column:
        """Each row's block number, which is non-decreasing in sort order."""
        if not self.keys:
            return F.lit(0)
        bounds = F.from_json(
            F.lit(f"[{','.join(key_json for _, key_json in self.keys)}]"),
            ArrayType(self.schema),
        )
        return count_at_most(
            bounds, len(self.keys), F.struct(*self.schema.fieldNames())
        )

    @property
    def large_groups(self) -> frozenset:
        """The values of the first column that span at least one full block."""
        return frozenset(
            group
            for group, count in Counter(group for group, _ in self.keys).items()
            if count > 1
        )

    @property
    def has_large_tie(self) -> bool:
        """Whether the duplicates of a single key span at least one full block."""
        return len(set(self.keys)) < len(self.keys)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``group`` and sorted ascending by ``order``, which must be unique within each group."""

    rows: DataFrame
    group: str
    order: Sequence[str]
    cuts: RangeBoundaries

    @classmethod
    def of(cls, df: DataFrame, group: str, order_by: Sequence[str]) -> OrderedGroups:
        """Split large groups into blocks. ``df`` is read several times, so materialize it if it is expensive."""
        groups = cls(df, group, order_by, RangeBoundaries.of(df, [group, *order_by]))
        return replace(
            groups,
            rows=df.withColumn(
                BLOCK_COLUMN, F.when(groups._is_large, groups.cuts.block).otherwise(0)
            ),
        )

    def distinct(self) -> OrderedGroups:
        """Deduplicate the rows. This needs no extra shuffle unless one row is heavily duplicated."""
        if self.cuts.has_large_tie:
            return replace(self, rows=self.rows.distinct())
        is_first = F.row_number().over(self._in_block) == F.rank().over(self._in_block)
        return replace(
            self,
            rows=self.rows.withColumn("_first", is_first)
            .filter("_first")
            .drop("_first"),
        )

    def with_rank(self, name: str) -> DataFrame:
        """Add the 1-based row number within each group."""
        ranked_df = self.rows.withColumn(name, F.row_number().over(self._in_block))
        summary_df = self._summarize(self.rows, F.count("*").alias("_rows"))
        ranked_df = self._hand_on(
            ranked_df, summary_df, _before=F.sum("_rows").over(self._earlier_blocks)
        )
        return ranked_df.withColumn(name, F.col(name) + null_to_zero("_before")).drop(
            "_before"
        )

    def with_previous(self, column: str, name: str) -> DataFrame:
        """Add the previous row's value of ``column`` within each group, or null for the first row."""
        summary_df = self._summarize(
            self.rows, F.max_by(column, F.struct(*self.order)).alias("_last")
        )
        df = self.rows.withColumns(
            {
                name: F.lag(column).over(self._in_block),
                "_place": F.row_number().over(self._in_block),
            }
        )
        df = self._hand_on(
            df, summary_df, _handed=F.last("_last").over(self._earlier_blocks)
        )
        previous = F.when(F.col("_place") == 1, F.col("_handed")).otherwise(F.col(name))
        return df.withColumn(name, previous).drop("_place", "_handed")

    def with_runs(self, condition: Column) -> DataFrame:
        """Add ``position``, ``run`` and ``streak`` for runs of consecutive rows that satisfy ``condition``.

        ``position`` is the row number within the group. ``run`` is the position of the last preceding row that
        fails the condition, or 0, so a run shares it with the row that ends it. ``streak`` is the row number
        within the run, or 0 where the condition fails.
        """
        run_end = F.when(condition, F.lit(None)).otherwise(F.col("_place"))
        preceding_window = self._in_block.rowsBetween(Window.unboundedPreceding, -1)
        numbered_df = self.rows.withColumn(
            "_place", F.row_number().over(self._in_block)
        )

        summary_df = self._summarize(
            numbered_df, F.count("*").alias("_rows"), F.max(run_end).alias("_last_end")
        )
        summary_df = summary_df.withColumn(
            "_offset", null_to_zero(F.sum("_rows").over(self._earlier_blocks))
        )
        df = self._hand_on(
            numbered_df.withColumn("_end", F.max(run_end).over(preceding_window)),
            summary_df,
            _before=F.col("_offset"),
            _earlier_end=F.max(F.col("_offset") + F.col("_last_end")).over(
                self._earlier_blocks
            ),
        )
        position = null_to_zero("_before") + F.col("_place")
        run = F.coalesce(
            null_to_zero("_before") + F.col("_end"), "_earlier_end", F.lit(0)
        )
        run_columns = {
            "position": position,
            "run": run,
            "streak": F.when(condition, position - run).otherwise(0),
        }
        return df.withColumns(run_columns).drop(
            "_place", "_end", "_before", "_earlier_end"
        )

    @property
    def _in_block(self) -> WindowSpec:
        return Window.partitionBy(self.group, BLOCK_COLUMN).orderBy(*self.order)

    @property
    def _earlier_blocks(self) -> WindowSpec:
        return (
            Window.partitionBy(self.group)
            .orderBy(BLOCK_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    @property
    def _is_large(self) -> Column:
        """Whether a row is in a large group. With none it is a literal, so the optimizer prunes the summary join."""
        group = F.col(self.group)
        large_keys = self.cuts.large_groups
        return (
            group.isin(sorted(large_keys - {None}))
            | (group.isNull() & (None in large_keys))
            if large_keys
            else F.lit(False)
        )

    def _summarize(self, df: DataFrame, *aggregations: Column) -> DataFrame:
        """Aggregate each block of each large group. The filter is pushed down, so other groups cost little."""
        return (
            df.filter(self._is_large)
            .groupBy(self.group, BLOCK_COLUMN)
            .agg(*aggregations)
        )

    def _hand_on(
        self, df: DataFrame, summary_df: DataFrame, **carry_columns: Column
    ) -> DataFrame:
        """Join ``carry_columns`` to rows whose group began in an earlier block. Broadcasts at most one row per boundary."""
        carry_df = summary_df.select(
            F.col(self.group).alias("_from_group"),
            F.col(BLOCK_COLUMN).alias("_to_block"),
            F.count("*").over(self._earlier_blocks).alias("_earlier"),
            *[value.alias(name) for name, value in carry_columns.items()],
        ).filter(F.col("_earlier") > 0)
        join_condition = F.col(self.group).eqNullSafe(F.col("_from_group")) & (
            F.col(BLOCK_COLUMN) == F.col("_to_block")
        )
        return df.join(F.broadcast(carry_df), join_condition, "left").drop(
            "_from_group", "_to_block", "_earlier"
        )


def row_number_by_group(
    df: DataFrame, group: str, order_by: Sequence[str], name: str
) -> DataFrame:
    """Add a skew-tolerant ``row_number``, partitioned by ``group`` and ordered by ``order_by``."""
    return OrderedGroups.of(df, group, order_by).with_rank(name).drop(BLOCK_COLUMN)
