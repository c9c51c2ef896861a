"""The CLI maps command-line options to job parameters."""

import json
import uuid

import pytest

from drawsight import cli
from drawsight.sources.catalog import DRAW_SALES, PROFILES, SCORINGS
from drawsight.sources.tables import load
from tests.helpers import (
    sort_rows,
    settings,
    write_records,
    read_records,
    collect_sorted_tuples,
)


@pytest.mark.parametrize(
    "command", [[], *([name] for name in cli.discover_commands())], ids=str
)
def test_every_command_has_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([*command, "--help"])
    assert exc_info.value.code == 0 and "usage: drawsight" in capsys.readouterr().out


def test_job_accepts_list_and_mapping_options(spark, small_dir, tmp_path):
    path_args = ["--source", DRAW_SALES.path(small_dir), "--target", str(tmp_path)]
    cli.main(
        [
            "forecast-arima",
            *path_args,
            "--draws",
            "2017060",
            "2017061",
            "--games",
            "10007=weekly",
        ],
        spark,
    )
    stored_df = (
        spark.read.parquet(str(tmp_path))
        .select("lotterynum", "gameid", "gamename")
        .distinct()
    )
    assert collect_sorted_tuples(stored_df) == [
        (2017060, "10007", "weekly"),
        (2017061, "10007", "weekly"),
    ]


def test_schema_mismatch_exits_with_clear_message(spark, small_dir, tmp_path):
    path_args = ["--source", PROFILES.path(small_dir), "--target", str(tmp_path)]
    with pytest.raises(
        SystemExit, match="drawsight: Not a valid daysalegrandtotal table"
    ):
        cli.main(["backtest-days", *path_args], spark)


def test_large_csv_of_single_line_records_is_split_across_tasks(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    lines = [
        ",".join(DRAW_SALES.columns),
        *(f"1,p,1,city{n},10001,g,2017001,9,1," for n in range(2_000)),
    ]
    (tmp_path / "inbox" / "large.csv").write_text("\n".join(lines))
    path_args = [
        "--inbox",
        str(tmp_path / "inbox"),
        "--target",
        str(tmp_path / "sales"),
    ]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        cli.main(["load-sales-files", *path_args], spark)
    stored_df = spark.read.parquet(str(tmp_path / "sales"))
    assert collect_sorted_tuples(stored_df.groupBy("verdict").count()) == [
        ("accepted", 2_000)
    ]
    assert len(stored_df.inputFiles()) > 1


def test_streaming_job_reads_inbox_and_prints_table(spark, small_dir, tmp_path, capsys):
    write_records(tmp_path / "inbox", DRAW_SALES, read_records(small_dir, DRAW_SALES))
    cli.main(
        [
            "track-forecasts",
            "--inbox-path",
            str(tmp_path / "inbox"),
            "--target",
            str(tmp_path / "live"),
        ],
        spark,
    )
    assert "|cityname" in capsys.readouterr().out


def test_table_is_copied_and_queried_over_jdbc(spark, small_dir, tmp_path):
    options_path = tmp_path / "database.json"
    options_path.write_text(json.dumps({"create": "true"}))
    jdbc_table, jdbc_args = f"jdbc:derby:memory:db{uuid.uuid4().hex}#profiles:age", [
        "--jdbc-options",
        str(options_path),
    ]
    cli.main(
        [
            "copy-table",
            "--source",
            PROFILES.path(small_dir),
            "--target",
            jdbc_table,
            *jdbc_args,
        ],
        spark,
    )
    query_args = [
        "--statement",
        "SELECT * FROM {people} WHERE gender = :gender",
        "--values",
        "gender=女",
    ]
    cli.main(
        [
            "sql",
            *query_args,
            "--tables",
            f"people={jdbc_table}",
            "--save",
            str(tmp_path / "women"),
            *jdbc_args,
        ],
        spark,
    )
    expected_df = load(spark, small_dir, PROFILES).filter("gender = '女'")
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "women"))
    ) == collect_sorted_tuples(expected_df)


@pytest.mark.parametrize(
    ("command", "table", "options", "repeats"),
    [
        ("merge-sales-delivery", DRAW_SALES, ["--delivery", "1"], 1),
        (
            "refresh-stored-forecasts",
            DRAW_SALES,
            ["--draws", "2017053", "--run", "monday"],
            1,
        ),
        ("archive-delivery", SCORINGS, ["--delivery", "1"], 1),
        ("update-statuses", SCORINGS, ["--delivery", "1"], 1),
        ("report-provinces", SCORINGS, ["--run-date", "2017-06-10"], 1),
        ("append-table", PROFILES, [], 2),
    ],
)
def test_reruns_are_idempotent_except_for_plain_append(
    spark, small_dir, tmp_path, command, table, options, repeats
):
    source_args = [
        "--history" if command == "report-provinces" else "--source",
        table.path(small_dir),
    ]
    results = []
    for run in ("first", "second"):
        output_path = str(tmp_path / run)
        cli.main(
            [
                command,
                *source_args,
                "--target",
                str(tmp_path / "target"),
                *options,
                "--save",
                output_path,
            ],
            spark,
        )
        results.append(collect_sorted_tuples(spark.read.parquet(output_path)))
    assert results[0] and results[1] == sort_rows(results[0] * repeats)
