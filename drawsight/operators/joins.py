"""Skew-resistant joins that handle hot keys with a size-checked broadcast or with salting.

Adaptive query execution (AQE) splits a skewed partition only in some plans: not if either side is an aggregate, and
not if an aggregation on the join key follows. This module therefore measures skew and salts the keys explicitly.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drawsight.functions.arrays import constant_array
from drawsight.operators.ordered import MIN_BLOCK_ROWS, max_block_count
from drawsight.workspace import materialize

MAX_BROADCAST_BYTES = 32 << 20
_BUCKETS_PER_BLOCK = 8


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a DataFrame is small enough to broadcast, using its JSON size as a conservative estimate."""
    size_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return (size_bytes or 0) <= MAX_BROADCAST_BYTES


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize a derived lookup table. Joins broadcast it if it is small enough, and shuffle it otherwise."""
    df = materialize(df)
    return F.broadcast(df) if fits_broadcast(df) else df


@dataclass(frozen=True)
class KeySkew:
    """The salt count (``portions``) for each hash bucket of ``keys`` that needs more than one salt value."""

    keys: Sequence[str]
    buckets: int
    portions: Mapping[int, int]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> KeySkew:
        """Measure skew from row counts per bucket. Reads only the key columns and collects a bounded result."""
        n_blocks = max_block_count(df.sparkSession)
        n_buckets = n_blocks * _BUCKETS_PER_BLOCK
        counts = dict(df.groupBy(_bucket(keys, n_buckets)).count().collect())
        rows_per_salt = max(MIN_BLOCK_ROWS, sum(counts.values()) / n_blocks)
        return cls(
            keys,
            n_buckets,
            {
                bucket: math.ceil(n / rows_per_salt)
                for bucket, n in counts.items()
                if n > rows_per_salt
            },
        )

    def salt(
        self, skewed_df: DataFrame, other_df: DataFrame, salt_col: str
    ) -> tuple[DataFrame, DataFrame]:
        """Salt the hot rows of ``skewed_df`` by row hash, and replicate ``other_df`` once per salt value.

        The salt counts sum to at most twice the number of blocks, so ``other_df`` grows by at most 25% unless
        it is skewed in the same buckets.
        """
        salt_counts = constant_array(
            [self.portions.get(bucket, 1) for bucket in range(self.buckets)], "bigint"
        )
        n_salts = F.get(salt_counts, _bucket(self.keys, self.buckets))
        return (
            skewed_df.withColumn(
                salt_col,
                F.pmod(F.xxhash64(F.lit(salt_col), *skewed_df.columns), n_salts),
            ),
            other_df.withColumn(salt_col, F.explode(F.sequence(F.lit(0), n_salts - 1))),
        )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    left_skew: KeySkew,
    right_skew: KeySkew | None = None,
    how: str = "inner",
) -> DataFrame:
    """Run a salted inner or left join on ``left_skew.keys``. Only an inner join can also handle right-side skew.

    Identical rows get the same salt, so aggregate or drop duplicates first. Skew may be measured on a cheaper
    DataFrame with the same keys, such as the input to that step.
    """
    salt_cols = []
    if left_skew.portions:
        salt_cols.append("_left_salt")
        left, right = left_skew.salt(left, right, salt_cols[-1])
    if how == "inner" and right_skew and right_skew.portions:
        salt_cols.append("_right_salt")
        right, left = right_skew.salt(right, left, salt_cols[-1])
    return left.join(right, [*left_skew.keys, *salt_cols], how).drop(*salt_cols)


def _bucket(keys: Sequence[str], n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(n_buckets)).cast("int")
