"""Bounded samples for fitting small models, and holdout folds."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(num_folds: int) -> Column:
    """Return whether a row is in the holdout fold, one of ``num_folds``. Rows with a null id are never held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == 1, F.lit(False)
    )


def hash_sort_order(key: str) -> list[Column]:
    """Return a deterministic sort order whose first rows are a uniform sample, regardless of storage layout."""
    return [F.xxhash64(key), F.col(key)]


def luck(key: str) -> Column:
    """Hash ``key`` to a uniform value between 0 and 1 that increases with ``hash_sort_order``."""
    return F.xxhash64(key) / 2.0**64 + 0.5


def uniform_sample(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Return the first ``limit`` rows in hash order of a unique ``key``, prefiltering to avoid a full sort."""
    candidates = df.filter(luck(key) <= (2 * limit + 100) / max(1, df.count()))
    return candidates.orderBy(*hash_sort_order(key)).limit(limit)


def collect_most_frequent(counts_df: DataFrame, key: str, limit: int) -> pa.Table:
    """Collect the top ``limit`` rows of a materialized table by descending ``count``, breaking ties by hash order.

    A sort with a limit would send ``limit`` rows from every partition to a single task. Instead, the cutoff comes
    from a histogram of the counts, whose length is at most about the square root of their sum.
    """
    histogram = sorted(
        counts_df.groupBy("count").agg(F.count("*")).collect(), reverse=True
    )
    count = F.col("count")
    for cutoff, num_rows in histogram:
        if num_rows > limit:
            counts_df = counts_df.filter(count > cutoff).unionByName(
                uniform_sample(counts_df.filter(count == cutoff), key, limit)
            )
            break
        limit -= num_rows
    return counts_df.toArrow().sort_by([("count", "descending"), (key, "ascending")])
