"""Inspect incoming CSV files to decide which to read and how to parse them."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from drawsight.sources import files


def find_files_with_header(
    spark: SparkSession, paths: Sequence[str], column_names: Sequence[str]
) -> dict[str, bool]:
    """Map each file whose header matches the lowercase ``column_names`` to whether it has multiline records.

    ``paths`` must be a bounded list. Multiline records are detected as lines with an odd number of quotes. Plain text
    is splittable, so this check is fast even for a file that must later be parsed by a single task.
    """
    if not paths:
        return {}
    lines_df = spark.read.text([files.escape_glob(path) for path in paths])
    line = F.col("value")
    quote_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    line_position = F.when(
        F.col("_metadata.file_block_start") == 0, F.monotonically_increasing_id()
    )
    is_header = line.rlike(
        "(?i)^" + ",".join(f'"?{name}"?' for name in column_names) + "$"
    )
    indexed_df = lines_df.select(
        "value",
        F.col("_metadata.file_path").alias("path"),
        line_position.alias("place"),
    )
    per_file_df = indexed_df.groupBy("path").agg(
        (
            F.min(F.when(is_header, F.col("place")))
            == F.min(F.when(line != "", F.col("place")))
        ).alias("fits"),
        F.bool_or(quote_count % 2 == 1).alias("long_records"),
    )
    multiline_by_path = {
        files.qualify_path(spark, unquote(row.path)): row.long_records
        for row in per_file_df.filter("fits").collect()
    }
    return {
        path: multiline_by_path[qualified_path]
        for path in paths
        if (qualified_path := files.qualify_path(spark, path)) in multiline_by_path
    }
