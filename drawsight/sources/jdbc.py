"""JDBC sources and sinks for relational databases such as PostgreSQL and MySQL."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime
from itertools import pairwise

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from drawsight.sources.schema import SchemaError

# SQLSTATE codes for "table not found" in PostgreSQL, MySQL and Derby.
_TABLE_NOT_FOUND_SQL_STATES = ("42P01", "42S02", "42X05")
# Supported partition column types, ordered from highest to lowest typical cardinality.
_PARTITION_COLUMN_TYPES = (
    "bigint",
    "timestamp_ntz",
    "timestamp",
    "int",
    "date",
    "smallint",
)
_SPLIT_POINTS_PER_CONNECTION = 8
_MAX_SPLIT_POINTS = 512


@dataclass(frozen=True)
class Database:
    """Connection settings. ``options`` holds Spark's JDBC options, such as user and password.

    ``connections`` is the maximum number of concurrent connections per read or write.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def reader(self, spark: SparkSession) -> DataFrameReader:
        """Return a JDBC reader that loads timestamps without a time zone as ``TIMESTAMP_NTZ``."""
        # Disable predicate pushdown for Derby, which cannot compare the CLOB columns that Spark writes strings to.
        defaults = {
            "preferTimestampNTZ": True,
            "pushDownPredicate": not self.url.startswith("jdbc:derby"),
        }
        return spark.read.format("jdbc").options(
            url=self.url, **{**defaults, **self.options}
        )

    def query(self, spark: SparkSession, sql: str) -> DataFrame:
        """Push ``sql`` down to the database so that only its result is transferred."""
        return self.reader(spark).option("query", sql).load()

    def quote(self, column: str) -> str:
        """Quote a column name for this database's SQL dialect."""
        quote_char = "`" if self.url.startswith(("jdbc:mysql", "jdbc:mariadb")) else '"'
        return quote_char + column.replace(quote_char, quote_char * 2) + quote_char


@dataclass(frozen=True)
class DatabaseTable:
    """A JDBC table, accepted by jobs anywhere a table path is.

    Reads are range-partitioned across connections on ``split_by``, an integer, date or timestamp column. By default,
    the column whose type typically has the highest cardinality is used. Alternatively, ``predicates`` defines the
    partitions as SQL conditions, and every row must match exactly one. ``column_types``, such as
    ``"account VARCHAR(32)"``, overrides the column types used when a write creates the table.
    """

    database: Database
    name: str
    split_by: str | None = None
    column_types: str | None = None
    predicates: Sequence[str] = ()

    def exists(self, spark: SparkSession) -> bool:
        """Check whether the table exists. Other errors, such as authentication or connection failures, propagate."""
        try:
            self.database.reader(spark).option("dbtable", self.name).load()
        except (Py4JJavaError, PySparkException) as error:
            if _get_sql_state(spark, error) in _TABLE_NOT_FOUND_SQL_STATES:
                return False
            raise
        return True

    def read(self, spark: SparkSession) -> DataFrame:
        """Read every row exactly once, using parallel connections if the table can be partitioned."""
        predicates = list(self.predicates)
        reader = self.database.reader(spark)
        unpartitioned_df = reader.option("dbtable", self.name).load()
        candidate_cols = [
            name
            for supported_type in _PARTITION_COLUMN_TYPES
            for name, dtype in unpartitioned_df.dtypes
            if dtype == supported_type
        ]
        if self.split_by and self.split_by not in candidate_cols:
            raise SchemaError(
                f"{self.name} has no column {self.split_by} of integers, dates or times."
            )
        if not predicates and candidate_cols and self.database.connections > 1:
            predicates = self._even_ranges(spark, self.split_by or candidate_cols[0])
        return (
            reader.jdbc(self.database.url, self.name, predicates=predicates)
            if predicates
            else unpartitioned_df
        )

    def append(self, rows: DataFrame) -> None:
        """Append ``rows``, creating the table if it does not exist."""
        self._write(rows, "append")

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        self._write(rows, "overwrite")

    def _even_ranges(self, spark: SparkSession, partition_col: str) -> list[str]:
        """Build range predicates with similar row counts. The outer ranges are unbounded; the first includes nulls."""
        quoted_col = self.database.quote(partition_col)
        num_partitions = self.database.connections

        def query_aggregates(*expressions: str) -> tuple:
            select_list = ", ".join(
                f"{expression} AS value{index}"
                for index, expression in enumerate(expressions)
            )
            return tuple(
                self.database.query(
                    spark, f"SELECT {select_list} FROM {self.name}"
                ).first()
            )

        min_value, max_value = query_aggregates(
            f"MIN({quoted_col})", f"MAX({quoted_col})"
        )
        if min_value == max_value:
            return []
        num_steps = min(
            num_partitions * _SPLIT_POINTS_PER_CONNECTION, _MAX_SPLIT_POINTS
        )
        split_points = sorted(
            {
                min_value + (max_value - min_value) * step // num_steps
                for step in range(1, num_steps + 1)
            }
        )
        candidate_bounds = [_to_jdbc_literal(point) for point in split_points]
        total_rows, *counts_at_or_above = query_aggregates(
            "COUNT(*)",
            *(
                f"COUNT(CASE WHEN {quoted_col} >= {bound} THEN 1 END)"
                for bound in candidate_bounds
            ),
        )
        counts_below = [total_rows - count for count in counts_at_or_above]
        bound_indices = {
            bisect_left(
                counts_below,
                total_rows * partition / num_partitions,
                hi=len(counts_below) - 1,
            )
            for partition in range(1, num_partitions)
        }
        bounds = [candidate_bounds[index] for index in sorted(bound_indices)]
        inner_predicates = [
            f"{quoted_col} >= {start} AND {quoted_col} < {end}"
            for start, end in pairwise(bounds)
        ]
        return [
            f"{quoted_col} < {bounds[0]} OR {quoted_col} IS NULL",
            *inner_predicates,
            f"{quoted_col} >= {bounds[-1]}",
        ]

    def _write(self, rows: DataFrame, mode: str) -> None:
        database = self.database
        writer = rows.write.format("jdbc").options(
            numPartitions=database.connections, batchsize=10_000
        )
        if self.column_types:
            writer = writer.option("createTableColumnTypes", self.column_types)
        writer.options(url=database.url, dbtable=self.name, **database.options).save(
            mode=mode
        )


def _to_jdbc_literal(value: int | date) -> str:
    """Format ``value`` as a portable SQL literal, using JDBC escape syntax for dates and timestamps."""
    if isinstance(value, datetime):
        return f"{{ts '{value.isoformat(' ')}'}}"
    return f"{{d '{value}'}}" if isinstance(value, date) else str(value)


def _get_sql_state(spark: SparkSession, error: Exception) -> str | None:
    """Return the SQLSTATE of the ``SQLException`` that caused a Spark error, or None if there is none."""
    sql_exception_class = spark._jvm.java.lang.Class.forName("java.sql.SQLException")
    cause = getattr(error, "java_exception", None) or getattr(error, "_origin", None)
    while cause is not None and not sql_exception_class.isInstance(cause):
        cause = cause.getCause()
    return None if cause is None else cause.getSQLState()
