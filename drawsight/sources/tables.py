"""Schema-validated reads and rerunnable writes for declared tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from drawsight.sources import files
from drawsight.sources.jdbc import DatabaseTable
from drawsight.sources.schema import SchemaError, Table
from drawsight.workspace import materialize

MAX_LISTED_PARTITIONS = 5_000
MAX_LISTED_KEYS = 1_000
# Partitions with up to this many lookup keys are read with a key filter. The rest are scanned in full.
SMALL_KEY_SET_SIZE = 100

Location = str | DatabaseTable
"""A table's storage location: a Parquet file or directory path, or a database table."""


def create_literal_df(
    spark: SparkSession, records: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from literal records, with size statistics available to the optimizer."""
    record_dicts = [
        dict(zip(schema.fieldNames(), record, strict=True)) for record in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(record_dicts, to_arrow_schema(schema)), schema
    )


def read_raw(spark: SparkSession, source: Location) -> DataFrame:
    """Read a table with its stored schema, without validation."""
    return (
        source.read(spark)
        if isinstance(source, DatabaseTable)
        else spark.read.parquet(source)
    )


def read_table(spark: SparkSession, source: Location, table: Table) -> DataFrame:
    """Read a table's declared columns, raising ``SchemaError`` if the stored table does not have them."""
    return _conform_to_schema(read_raw(spark, source), source, table)


def load(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table by name from a data directory."""
    return read_table(spark, table.path(data_dir), table)


def read_unvalidated(spark: SparkSession, target: Location, table: Table) -> DataFrame:
    """Read back a table the caller has just written, skipping schema validation for Parquet."""
    if isinstance(target, DatabaseTable):
        return read_table(spark, target, table)
    return _read_parquet(spark, target, table.schema, table.partition_by).select(
        *table.columns
    )


def read_or_empty(spark: SparkSession, source: Location, table: Table) -> DataFrame:
    """Like ``read_table``, but return an empty DataFrame if the table does not exist. Any other failure raises."""
    existing_df = _read_if_exists(spark, source)
    return (
        create_literal_df(spark, [], table.schema)
        if existing_df is None
        else _conform_to_schema(existing_df, source, table)
    )


def replace_table(rows: DataFrame, target: Location, table: Table) -> DataFrame:
    """Overwrite ``table`` in full and return the resulting table.

    A target with a different schema is rejected, and existing data is kept until the new rows are materialized.
    If the write itself is interrupted, rerun the job.
    """
    spark = rows.sparkSession
    rows = table.conform(rows)
    if _check_existing_target(spark, target, table):
        rows = materialize(rows)
    if isinstance(target, DatabaseTable):
        target.replace(rows)
    else:
        _parquet_writer(rows, table).option("partitionOverwriteMode", "static").parquet(
            target, mode="overwrite"
        )
    return read_unvalidated(spark, target, table)


def publish_result(rows: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write a job's result as table ``name`` in ``output_dir``, overwriting the previous result."""
    table = Table.like(rows, name)
    return replace_table(rows, table.path(output_dir), table)


def overwrite_partitions(rows: DataFrame, target: str, table: Table) -> DataFrame:
    """Overwrite only the partitions present in ``rows`` and return the resulting table."""
    spark = rows.sparkSession
    _check_existing_target(spark, target, table)
    writer = _parquet_writer(table.conform(rows), table)
    writer.option("partitionOverwriteMode", "dynamic").parquet(target, mode="overwrite")
    return read_unvalidated(spark, target, table)


def append_all(rows: DataFrame, target: Location, table: Table) -> DataFrame:
    """Append ``rows`` without deduplication and return the resulting table."""
    _check_existing_target(rows.sparkSession, target, table)
    return _append(table.conform(rows), target, table)


def append_new(
    rows: DataFrame, target: Location, table: Table, within: Column | None = None
) -> DataFrame:
    """Append the rows whose key is not yet in the target and return the resulting table.

    ``rows`` must be unique by the table's key. The write is idempotent: a rerun adds nothing, and a restart adds only
    what the interrupted run had not committed. ``within`` is a predicate that all ``rows`` satisfy, such as a date
    filter; only existing rows that match it are compared, so the cost does not grow with the table.
    """
    rows, existing_df = table.conform(rows), _read_existing_target(
        rows.sparkSession, target, table
    )
    if existing_df is not None and within is not None:
        existing_df = existing_df.where(within)
    if existing_df is not None and not existing_df.isEmpty():
        rows = rows.join(existing_df, list(table.key), "left_anti").select(
            *table.columns
        )
        if isinstance(target, DatabaseTable):
            # Unlike a file listing, a database read is not a snapshot: the join would see the rows being appended.
            rows = materialize(rows)
    return _append(rows, target, table)


def read_pruned_by_keys(rows: DataFrame, target: str, table: Table) -> DataFrame:
    """Read a pruned subset of a partitioned table that includes every row whose key appears in ``rows``.

    Only the partitions present in ``rows`` are scanned. Those with few lookup keys also get a pushed-down key
    filter, so only the Parquet pages holding those keys are read.
    """
    existing_df = _read_existing_target(rows.sparkSession, target, table)
    partition_col = F.col(table.partition_by)
    key = table.key[-1]
    if existing_df is None:
        return create_literal_df(rows.sparkSession, [], table.schema)
    partition_counts = dict(
        rows.groupBy(partition_col).count().take(MAX_LISTED_PARTITIONS + 1)
    )
    if len(partition_counts) > MAX_LISTED_PARTITIONS:
        return existing_df
    sparse_partitions = {
        partition
        for partition, count in partition_counts.items()
        if count <= SMALL_KEY_SET_SIZE
    }
    full_scan_df = existing_df.where(
        partition_col.isin(list(partition_counts.keys() - sparse_partitions))
    )
    is_sparse = partition_col.isin(list(sparse_partitions))
    return (
        full_scan_df.unionByName(
            existing_df.where(is_sparse & among(rows.where(is_sparse), key))
        )
        if sparse_partitions
        else full_scan_df
    )


def among(rows: DataFrame, column: str) -> Column:
    """Build an ``IN`` predicate for pushdown from the values of ``column`` in ``rows``.

    With more than ``MAX_LISTED_KEYS`` rows, the predicate is always true.
    """
    values = (
        rows.select(column).limit(MAX_LISTED_KEYS + 1).toArrow()[column].to_pylist()
    )
    return (
        F.col(column).isin(list(set(values) - {None}))
        if len(values) <= MAX_LISTED_KEYS
        else F.lit(True)
    )


def run_sql(
    spark: SparkSession,
    statement: str,
    tables: Mapping[str, DataFrame],
    params: Mapping[str, Any],
) -> DataFrame:
    """Run parameterized SQL that references tables as ``{table}`` and parameters as ``:name``.

    Parameters are bound rather than interpolated, so quotes in their values cannot inject SQL.
    """
    return spark.sql(statement, args=dict(params), **tables)


def _append(rows: DataFrame, target: Location, table: Table) -> DataFrame:
    if isinstance(target, DatabaseTable):
        target.append(rows)
    else:
        _parquet_writer(rows, table).parquet(target, mode="append")
    return read_unvalidated(rows.sparkSession, target, table)


def _parquet_writer(rows: DataFrame, table: Table) -> DataFrameWriter:
    """Build a writer that rebalances and sorts the rows if the table is partitioned.

    Rebalancing produces a few large files per partition while still splitting skewed partitions. Sorting by key
    lets Parquet page statistics narrow a key lookup to one page per file.
    """
    if not (partition_col := table.partition_by):
        return rows.write
    sort_cols = dict.fromkeys([partition_col, *table.key])
    return (
        rows.hint("rebalance", partition_col)
        .sortWithinPartitions(*sort_cols)
        .write.partitionBy(partition_col)
    )


def _read_if_exists(spark: SparkSession, source: Location) -> DataFrame | None:
    if isinstance(source, DatabaseTable):
        return source.read(spark) if source.exists(spark) else None
    # An interrupted or empty first write leaves a directory with only hidden entries; treat it as missing.
    return spark.read.parquet(source) if files.has_content(spark, source) else None


def _check_existing_target(spark: SparkSession, target: Location, table: Table) -> bool:
    """Return whether the target exists, validating its schema with ``_read_existing_target``.

    No rows are needed, so a single connection is used to avoid the count query that partitions a JDBC read.
    """
    if isinstance(target, DatabaseTable):
        target = replace(target, database=replace(target.database, connections=1))
    return _read_existing_target(spark, target, table) is not None


def _read_existing_target(
    spark: SparkSession, target: Location, table: Table
) -> DataFrame | None:
    """Read the target, if it exists, and validate its schema so that a write cannot corrupt an unrelated table."""
    existing_df = _read_if_exists(spark, target)
    if existing_df is None:
        return None
    extra_columns = sorted(
        {name.lower() for name in existing_df.columns} - set(table.columns)
    )
    if extra_columns:
        raise SchemaError(
            f"{target} is not a {table.name} table: it has the columns {', '.join(extra_columns)}."
        )
    return _conform_to_schema(existing_df, target, table)


def _conform_to_schema(df: DataFrame, source: Location, table: Table) -> DataFrame:
    if isinstance(source, str) and table.partition_by in df.columns:
        # Without an explicit schema, Spark infers the partition column's type from the directory names.
        fields = [
            table.schema[f.name] if f.name == table.partition_by else f
            for f in df.schema
        ]
        df = _read_parquet(
            df.sparkSession, source, StructType(fields), table.partition_by
        )
    return table.conform(df)


def _read_parquet(
    spark: SparkSession, path: str, schema: StructType, partition_by: str | None
) -> DataFrame:
    df = spark.read.schema(schema).parquet(path)
    # Spark writes empty strings to the null partition, so restore them on read.
    return df.fillna({partition_by: ""}) if partition_by else df
