"""Tests for the sales jobs: validation rules, idempotent reruns and recovery from interrupted runs."""

from datetime import date

import pytest

from drawsight.plans.sales import intake
from drawsight.sources.catalog import DAY_SALES, DRAW_SALES
from drawsight.sources.keyed import KeyedTable
from tests.helpers import (
    delete_last_commit,
    make_df,
    collect_records,
    collect_sorted_tuples,
)

TODAY = date(2017, 6, 10)
HEADER = ",".join(DRAW_SALES.columns)


def make_sales_df(spark, *records):
    return make_df(spark, DRAW_SALES, records)


def write_inbox_csv(inbox, file_name, *lines, header=HEADER):
    inbox.mkdir(exist_ok=True)
    (inbox / file_name).write_text("\n".join([header, *lines, ""]), encoding="utf-8")


def test_csv_rows_are_stored_or_quarantined_exactly_once(spark, tmp_path):
    inbox = tmp_path / "inbox"
    target = tmp_path / "sales"

    def run_load():
        return collect_sorted_tuples(
            intake.summarize_load(
                intake.load_sales_files(spark, str(inbox), str(target))
            )
        )

    # Synthetic sales records, most of them deliberately invalid.
    valid_line = '1,p,1," a,""b""\n ",10001,g,2017001,1.50,1,2017-01-01 20:00:00'
    invalid_lines = [
        "1,p,1,,10001,g,2017001,2,1,",
        "1,p,1,c,,g,2017001,3,1,",
        "1,p,1,c,10001,g,NA,4,1,",
    ]
    unparseable_lines = [
        "1,p,1,c,10001,g,2017001,much,1,",
        "1,p,1,c,10001,g,2017001,5,1,,extra",
    ]
    write_inbox_csv(
        inbox, "a.csv", valid_line, valid_line, *invalid_lines, *unparseable_lines
    )
    expected = [
        ("", "no_game", 1, 3),
        ("10001", "accepted", 2, 3),
        ("10001", "bad_draw", 1, 4),
        ("10001", "malformed", 1, 5),
        ("10001", "no_amount", 1, 0),
        ("10001", "no_city", 1, 2),
    ]
    assert run_load() == run_load() == expected
    delete_last_commit(target)
    assert run_load() == expected
    partition_df = spark.read.parquet(str(target / "area=accepted" / "game=10001"))
    assert {row["cityname"] for row in collect_records(partition_df)} == {' a,"b"\n '}
    write_inbox_csv(inbox, "b.csv", "1,p,1,c,10003,g,2017001,9,1,")
    assert run_load() == [*expected, ("10003", "accepted", 1, 9)]


def test_rejects_only_file_with_mismatched_header_until_corrected(spark, tmp_path):
    inbox = tmp_path / "inbox"
    target = str(tmp_path / "sales")
    line = "1,p,1,c,10001,g,2017001,9,1,"

    def run_load():
        row_count = intake.load_sales_files(spark, str(inbox), target).count()
        return row_count, [
            path.rpartition("/")[2]
            for (path,) in collect_sorted_tuples(
                intake.list_rejected_sales_files(spark, target)
            )
        ]

    write_inbox_csv(inbox, "good [1] 100%.csv", line, header="\ufeff" + HEADER)
    write_inbox_csv(
        inbox,
        "swapped.csv",
        line,
        HEADER,
        header=HEADER.replace("gameid,gamename", "gamename,gameid"),
    )
    assert run_load() == (1, ["swapped.csv"])
    write_inbox_csv(inbox, "swapped.csv", line)
    delete_last_commit(target)
    assert run_load() == run_load() == (2, [])
