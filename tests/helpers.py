"""Helpers for building test tables and comparing results."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from drawsight.sources.tables import create_literal_df


def make_df(spark, table, records):
    """Create a DataFrame from dicts, filling missing columns with null."""
    return create_literal_df(
        spark,
        [[record.get(name) for name in table.columns] for record in records],
        table.schema,
    )


def write_records(data_dir, table, records):
    """Write dicts as the Parquet file for ``table`` in ``data_dir`` and return its path."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    path = table.path(str(data_dir))
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(table.schema)), path)
    return path


def read_records(data_dir, table):
    """Read a table's rows as dicts, without Spark."""
    return pq.read_table(table.path(str(data_dir)), columns=table.columns).to_pylist()


def collect_records(df):
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df):
    """Collect rows as sorted tuples for order-independent comparison."""
    return sort_rows(tuple(record.values()) for record in collect_records(df))


def sort_rows(rows):
    def sort_key(row):
        non_float_key = [
            (value is None, str(value)) for value in row if not isinstance(value, float)
        ]
        return non_float_key, [
            float(f"{value:.9g}") for value in row if isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual, expected, tolerance=1e-9):
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        rows_match = all(
            (
                math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
                if isinstance(a, float) and isinstance(b, float)
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"got {actual_row}, expected {expected_row}"


def run_duckdb(data_dir, query):
    """Run a DuckDB query with each table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(df, data_dir, query):
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query result."""
    actual = df.toArrow()
    expected = run_duckdb(data_dir, query)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ], f"got {actual.schema}, expected {expected.schema}"
    assert_same_rows(
        *(
            [tuple(row.values()) for row in table.to_pylist()]
            for table in (actual, expected)
        )
    )


def get_physical_plan(df):
    """Return the physical plan as text. After an action on ``df``, this is the final adaptive (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df):
    """Execute ``df`` and return the total rows output by its file scans. The plan must have no shuffles."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        leaves.apply(index).metrics().apply("numOutputRows").value()
        for index in range(leaves.size())
    )


@contextmanager
def settings(spark, values):
    original_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def delete_last_commit(target):
    """Delete the latest checkpoint commit to simulate a crash between writing a micro-batch and committing it."""
    commits_dir = Path(target) / "_checkpoint" / "commits"
    last_commit = max(
        (path for path in commits_dir.iterdir() if path.name.isdigit()),
        key=lambda path: int(path.name),
    )
    last_commit.unlink()
    (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)
