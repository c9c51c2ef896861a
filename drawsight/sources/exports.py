"""Append-only exports with one partition directory per run.

Rows have no key to deduplicate on, so writes are idempotent per run: a completed run is skipped, and
an interrupted run overwrites its own partition on retry. ``spark.read.text(folder)`` reads all runs.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drawsight.sources import files

# Use RFC 4180 quoting and preserve leading and trailing whitespace.
CSV_OPTIONS = {
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def append_lines(
    rows: DataFrame, line_col: Column | str, folder: str, run: str
) -> None:
    """Append one UTF-8 line per row, unless ``run`` has already been written."""
    _write_idempotent(rows.select(line_col), folder, run, "text")


def append_csv(rows: DataFrame, folder: str, run: str) -> None:
    """Append ``rows`` as CSV without a header, unless ``run`` has already been written.

    If the only column is an ``array<double>``, each element is written as a field. This supports wider records than
    separate columns would.
    """
    if [dtype for _, dtype in rows.dtypes] == ["array<double>"]:
        # Use a different delimiter so the writer does not quote the comma-joined values.
        _write_idempotent(
            rows.select(F.array_join(rows[0].cast("array<string>"), ",", "")),
            folder,
            run,
            "csv",
            sep=";",
        )
    else:
        _write_idempotent(rows, folder, run, "csv", **CSV_OPTIONS)


def append_parquet(rows: DataFrame, folder: str, run: str) -> None:
    """Append ``rows`` as Parquet, unless ``run`` has already been written. No key is required."""
    _write_idempotent(rows, folder, run, "parquet")


def _write_idempotent(
    rows: DataFrame, folder: str, run: str, file_format: str, **options: str
) -> None:
    spark = rows.sparkSession
    partition_path = f"{folder}/run={quote(run, safe='')}"
    marker_path = f"{partition_path}/_FINISHED"
    if not files.exists(spark, marker_path):
        rows.write.save(partition_path, format=file_format, mode="overwrite", **options)
        files.mark(spark, marker_path)
