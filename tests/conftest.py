"""Shared fixtures for the Spark session and sample tables."""

import itertools
import os
from contextlib import contextmanager

import pytest

from drawsight.session import build_session
from drawsight.sources import keyed
from drawsight.sources.catalog import ACTIVITY, CUSTOMERS
from tests import odd_tables
from tests.helpers import write_records, read_records


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(scratch_dir / "shared"),
            "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    session.sparkContext.setSystemProperty(
        "derby.stream.error.file", str(scratch_dir / "derby.log")
    )
    return session


def get_sample_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001, sf0.01 and sf0.1.",
            4,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_dir():
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def data_dir():
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return get_sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_tables.write_all_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def wide_dir(data_dir, tmp_path_factory):
    """Customer and activity tables with high-cardinality categorical columns (over 5,000 synthetic values in total)."""
    output_dir = str(tmp_path_factory.mktemp("wide"))
    for table, row_count, categorical_cols in (
        (CUSTOMERS, 1_150, ("job", "address", "education", "payment", "reputation")),
        (ACTIVITY, 3_000, ("course_id", "final_cc_cname_di", "loe_di")),
    ):
        rows = read_records(data_dir, table)[:row_count]
        for index, row in enumerate(rows):
            row |= {
                name: f"{row[name]} {index}" for name in categorical_cols if index % 20
            }
        write_records(output_dir, table, rows)
    return output_dir


@pytest.fixture
def stop_at():
    """Return a context manager that simulates a job crash by raising in place of the nth call to a function."""

    @contextmanager
    def inject_failure(owner, name, call=1):
        original = getattr(owner, name)
        call_counter = itertools.count(1)

        def fail_on_nth_call(*args, **kwargs):
            if next(call_counter) == call:
                raise InterruptedError("stopped by the test")
            return original(*args, **kwargs)

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(owner, name, fail_on_nth_call)
            yield

    return inject_failure


@pytest.fixture(params=["steady table", "growing table"])
def either_table_size(request, monkeypatch):
    """Run a test with and without rebucketing, which the next write triggers once a keyed table outgrows its buckets."""
    if request.param == "growing table":
        monkeypatch.setattr(keyed, "FIRST_BUCKETS", 1)
        monkeypatch.setattr(keyed, "BUCKET_BYTES", 1_000)
