"""Value counts and one-hot indices for categorical columns of any cardinality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drawsight.operators.joins import materialize_lookup
from drawsight.operators.ordered import row_number_by_group
from drawsight.workspace import materialize


def value_counts(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` per ``field`` and ``value`` in a single pass. Null counts as a value."""
    unpivoted_df = df.unpivot([], list(fields), "field", "value")
    return unpivoted_df.groupBy("field", "value").agg(F.count("*").alias("row_count"))


def with_category_indices(counts_df: DataFrame) -> DataFrame:
    """Add ``slot``, the zero-based index of each value within its field, in code point order with nulls first."""
    return _rank_values(counts_df, ["value"], "slot")


def with_frequency_ranks(counts_df: DataFrame) -> DataFrame:
    """Add a zero-based ``frequency_rank`` within each field, most frequent first, breaking ties by code point."""
    counts_df = counts_df.withColumn("_rarity", -F.col("row_count"))
    return _rank_values(counts_df, ["_rarity", "value"], "frequency_rank").drop(
        "_rarity"
    )


def index_categories(
    df: DataFrame, indices_df: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Replace the values in ``fields`` with their category indices. Unknown values become null."""
    indices_df = materialize_lookup(indices_df)
    for field in fields:
        lookup_df = (
            indices_df.filter(F.col("field") == field)
            .select("value", "slot")
            .toDF("_value", "_slot")
        )
        df = df.join(lookup_df, F.col(field).eqNullSafe(F.col("_value")), "left")
        df = df.withColumn(field, F.col("_slot")).drop("_value", "_slot")
    return df


def _rank_values(
    counts_df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    ranked_df = row_number_by_group(
        materialize(counts_df), "field", order_by, output_col
    )
    return ranked_df.withColumn(output_col, (F.col(output_col) - 1).cast("int"))
