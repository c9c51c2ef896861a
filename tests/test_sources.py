"""Tests for schema-validated reads, idempotent writes and atomic upserts on Parquet and embedded Derby."""

import uuid
from dataclasses import replace
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from drawsight import workspace
from drawsight.functions.text import join_fields
from drawsight.sources import exports, files, keyed, tables
from drawsight.sources.jdbc import Database, DatabaseTable
from drawsight.sources.keyed import KeyedTable
from drawsight.sources.schema import (
    BIGINT,
    DOUBLE,
    MONEY,
    STRING,
    SchemaError,
    Table,
    columns,
)
from tests.helpers import (
    sort_rows,
    get_physical_plan,
    count_scanned_rows,
    settings,
    collect_sorted_tuples,
)

NOTES = Table("notes", columns(id=BIGINT, day=STRING, text=STRING), key=("id",))
DAILY_NOTES = replace(NOTES, partition_by="day")
NOTES_BY_DAY = replace(NOTES, bucket_by="day")
SPARK_FAILURE = (Py4JJavaError, PySparkException)


def create_notes_df(spark, *rows):
    return tables.create_literal_df(spark, rows, NOTES.schema)


def create_embedded_database():
    return Database(
        f"jdbc:derby:memory:db{uuid.uuid4().hex};create=true", connections=3
    )


@pytest.fixture(params=["parquet", "database"])
def target(request, tmp_path):
    return (
        str(tmp_path / "notes")
        if request.param == "parquet"
        else DatabaseTable(create_embedded_database(), "notes")
    )


def test_schema_validation_reports_all_errors(spark):
    with pytest.raises(
        SchemaError,
        match="id must be bigint but is string; day must be string but is missing",
    ):
        NOTES.conform(spark.sql("SELECT '1' AS id, 'a' AS text"))


def test_schema_validation_allows_lossless_casts_case_differences_and_extra_columns(
    spark,
):
    conformed_df = NOTES.conform(
        spark.sql("SELECT 'x' AS extra, 'a' AS Text, 'd' AS day, 1 AS ID")
    )
    assert conformed_df.dtypes == [
        ("id", "bigint"),
        ("day", "string"),
        ("text", "string"),
    ]


def test_missing_table_reads_as_empty_with_declared_schema(spark, target):
    empty_df = tables.read_or_empty(spark, target, NOTES)
    assert (empty_df.schema, empty_df.count()) == (NOTES.schema, 0)


def test_interrupted_first_write_reads_as_empty_but_corrupt_file_raises(
    spark, tmp_path
):
    (tmp_path / "_temporary").mkdir()
    assert tables.read_or_empty(spark, str(tmp_path), NOTES).count() == 0
    # Deliberately corrupted for the test.
    (tmp_path / "part-0.parquet").write_text("this is not a Parquet file")
    with pytest.raises(SPARK_FAILURE):
        tables.read_or_empty(spark, str(tmp_path), NOTES)


def test_read_or_empty_raises_on_unreachable_database(spark):
    with pytest.raises(SPARK_FAILURE):
        tables.read_or_empty(
            spark,
            DatabaseTable(Database("jdbc:derby:memory:never_created"), "notes"),
            NOTES,
        )


def test_database_table_str_omits_credentials():
    # Dummy credentials.
    table = DatabaseTable(
        Database(
            "jdbc:postgresql://example.invalid/db?password=abc", {"password": "xyz"}
        ),
        "notes",
    )
    assert "abc" not in str(table) and "xyz" not in str(table)


def test_replace_table_overwrites_existing_rows(spark, target):
    tables.replace_table(
        create_notes_df(spark, (1, "a", "old"), (2, "a", "old")), target, NOTES
    )
    assert collect_sorted_tuples(
        tables.replace_table(create_notes_df(spark, (3, None, "")), target, NOTES)
    ) == [(3, None, "")]


def test_replace_table_preserves_existing_rows_when_query_fails(spark, target):
    tables.replace_table(create_notes_df(spark, (1, "a", "old")), target, NOTES)
    failing_df = (
        create_notes_df(spark, (2, "a", "new"))
        .repartition(2)
        .withColumn("text", F.raise_error("stop").cast("string"))
    )
    with pytest.raises(SPARK_FAILURE):
        tables.replace_table(failing_df, target, NOTES)
    assert collect_sorted_tuples(tables.read_table(spark, target, NOTES)) == [
        (1, "a", "old")
    ]


def test_append_new_skips_existing_keys(spark, target):
    tables.append_new(create_notes_df(spark, (1, "a", "first")), target, NOTES)
    for _ in range(2):
        stored_df = tables.append_new(
            create_notes_df(spark, (1, "a", "second"), (2, "b", "中文 ")), target, NOTES
        )
        assert collect_sorted_tuples(stored_df) == [
            (1, "a", "first"),
            (2, "b", "中文 "),
        ]


@pytest.mark.parametrize(
    "write", [tables.replace_table, tables.append_new, tables.append_all]
)
def test_write_rejects_target_with_different_schema(spark, target, write):
    existing_df = create_notes_df(spark, (1, "a", "precious")).withColumn(
        "owner", F.lit("someone else")
    )
    tables.replace_table(existing_df, target, Table.like(existing_df, "other"))
    with pytest.raises(SchemaError, match="owner"):
        write(create_notes_df(spark, (2, "b", "new")), target, NOTES)
    assert collect_sorted_tuples(
        tables.read_raw(spark, target)
    ) == collect_sorted_tuples(existing_df)


def test_replace_table_rejects_directory_containing_other_tables(spark, tmp_path):
    tables.publish_result(
        create_notes_df(spark, (1, "a", "precious")), str(tmp_path), "notes"
    )
    with pytest.raises(SPARK_FAILURE):
        tables.replace_table(
            create_notes_df(spark, (2, "b", "new")), str(tmp_path), NOTES
        )
    assert tables.load(spark, str(tmp_path), NOTES).count() == 1


@pytest.mark.parametrize(
    "division",
    [{}, {"split_by": "id"}, {"predicates": ['"id" < 5', '"id" >= 5', '"id" IS NULL']}],
)
def test_partitioned_jdbc_read_returns_each_row_exactly_once(spark, division):
    rows = [
        (None, None, ""),
        (None, None, ""),
        (-7, "a ", "男"),
        *((index, "A", None) for index in range(20)),
    ]
    stored_df = tables.append_all(
        create_notes_df(spark, *rows),
        DatabaseTable(create_embedded_database(), "notes", **division),
        NOTES,
    )
    assert stored_df.rdd.getNumPartitions() == 3
    assert collect_sorted_tuples(stored_df) == sort_rows(rows)


@pytest.mark.parametrize("kind", ["timestamp_ntz", "date"])
def test_jdbc_read_balances_partitions_on_skewed_time_column(spark, kind):
    day_offset = F.when(F.col("id") > 0, F.pow(F.col("id") / 30, 2)).cast("int")
    skewed_df = spark.range(900).select(
        F.date_add(F.lit("2017-01-01"), day_offset).cast(kind).alias("time")
    )
    table = DatabaseTable(create_embedded_database(), "times")
    table.replace(skewed_df)
    assert collect_sorted_tuples(table.read(spark)) == collect_sorted_tuples(skewed_df)
    partition_counts = (
        table.read(spark).groupBy(F.spark_partition_id()).count().collect()
    )
    assert [count for _, count in partition_counts] == pytest.approx([300] * 3, abs=50)


def test_schema_validation_casts_database_types(spark):
    table = Table("sales", columns(draw=STRING, amount=MONEY, metric=DOUBLE))
    source_df = spark.sql(
        "SELECT 2017001 AS draw, CAST(1.2345 AS DECIMAL(38, 18)) AS amount, 0.13 AS metric"
    )
    assert collect_sorted_tuples(table.conform(source_df)) == [
        ("2017001", Decimal("1.2345"), 0.13)
    ]


def test_partition_values_round_trip_as_strings(spark, tmp_path):
    rows = [(1, "2017-05-12", "a"), (2, "007", "b"), (3, "", "c"), (4, "a/b=c", "d")]
    for _ in range(2):
        tables.append_new(create_notes_df(spark, *rows), str(tmp_path), DAILY_NOTES)
    stored_df = tables.read_table(spark, str(tmp_path), DAILY_NOTES)
    assert collect_sorted_tuples(stored_df) == rows
    assert "PartitionFilters: []" not in get_physical_plan(
        stored_df.filter("day = '007'")
    )


def test_overwrite_partitions_preserves_other_partitions(spark, tmp_path):
    initial_df = create_notes_df(
        spark, (1, "a", "old"), (2, "b", "old"), (3, "b", "old")
    )
    tables.overwrite_partitions(initial_df, str(tmp_path), DAILY_NOTES)
    stored_df = tables.overwrite_partitions(
        create_notes_df(spark, (4, "b", "new")), str(tmp_path), DAILY_NOTES
    )
    assert collect_sorted_tuples(stored_df) == [(1, "a", "old"), (4, "b", "new")]


def test_bound_parameters_prevent_sql_injection(spark):
    # Sample SQL injection payload.
    payload = "x' OR '1'='1"
    views = {"notes": create_notes_df(spark, (1, "a", "x"), (2, "a", payload))}
    assert collect_sorted_tuples(
        tables.run_sql(
            spark, "SELECT id FROM {notes} WHERE text = :text", views, {"text": payload}
        )
    ) == [(2,)]


def test_export_is_idempotent_per_run_and_recovers_from_partial_write(spark, tmp_path):
    df = create_notes_df(spark, (1, None, '"a" '))
    line_expr = join_fields("|", "id", "day", "text")
    (tmp_path / "run=second").mkdir()
    (tmp_path / "run=second" / "part-0.txt").write_text("half of a stopped run\n")
    for run_id in ("first", "first", "second"):
        exports.append_lines(df, line_expr, str(tmp_path), run_id)
    assert [row.value for row in spark.read.text(str(tmp_path)).collect()] == [
        '1||"a" '
    ] * 2


def test_relative_paths_are_made_absolute(spark):
    assert files.to_absolute_path(spark, "/models/") == "/models/"
    assert files.to_absolute_path(spark, "models") == f"file:{Path.cwd()}/models"


def test_write_json_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "deep" / "model.json")
    document = {"名": [0.1 + 0.2, None]}
    files.write_json(spark, path, document)
    with pytest.raises(FileExistsError):
        files.write_json(spark, path, {})
    assert files.read_json(spark, path) == document


def test_upsert_is_idempotent_across_restarts(spark, tmp_path):
    def open_table():
        return KeyedTable(spark, str(tmp_path), NOTES)

    assert open_table().read().count() == 0
    open_table().upsert(
        "load 1/2.a", create_notes_df(spark, (1, "a", "old"), (2, "a", "old"))
    )
    open_table().upsert(
        "load 2", create_notes_df(spark, (2, None, None), (3, "b", "new"))
    )
    replayed_df = open_table().upsert(
        "load 1/2.a", create_notes_df(spark, (1, "a", "old"), (2, "a", "old"))
    )
    assert collect_sorted_tuples(replayed_df) == [
        (1, "a", "old"),
        (2, None, None),
        (3, "b", "new"),
    ]


def test_interrupted_upsert_preserves_last_committed_version(spark, tmp_path, stop_at):
    KeyedTable(spark, str(tmp_path), NOTES).upsert(
        "first", create_notes_df(spark, (1, "a", "old"))
    )
    failing_df = (
        create_notes_df(spark, (1, "a", "new"))
        .repartition(2)
        .withColumn("text", F.raise_error("stop").cast("string"))
    )
    with pytest.raises(SPARK_FAILURE):
        KeyedTable(spark, str(tmp_path), NOTES).upsert("second", failing_df)
    with stop_at(files, "mark"):
        KeyedTable(spark, str(tmp_path), NOTES).upsert(
            "second", create_notes_df(spark, (1, "a", "new"))
        )
    reopened_table = KeyedTable(spark, str(tmp_path), NOTES)
    assert collect_sorted_tuples(reopened_table.read()) == [(1, "a", "old")]
    assert collect_sorted_tuples(
        reopened_table.upsert("second", create_notes_df(spark, (1, "a", "new")))
    ) == [(1, "a", "new")]


def test_single_key_upsert_rewrites_only_affected_bucket(spark, tmp_path):
    rows = [(row_id, "a", "old") for row_id in range(200)]
    initial_files = set(
        KeyedTable(spark, str(tmp_path), NOTES)
        .upsert("first", create_notes_df(spark, *rows))
        .inputFiles()
    )
    initial_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")
    }
    updated_df = KeyedTable(spark, str(tmp_path), NOTES).upsert(
        "second", create_notes_df(spark, (0, "a", "new"))
    )
    assert collect_sorted_tuples(updated_df) == sort_rows([(0, "a", "new"), *rows[1:]])
    assert (
        len(initial_files) == keyed.FIRST_BUCKETS
        and len(initial_files - set(updated_df.inputFiles())) == 1
    )
    assert len(set(tmp_path.rglob("*.parquet")) - initial_mtimes.keys()) == 1
    assert all(
        path.stat().st_mtime_ns == mtime for path, mtime in initial_mtimes.items()
    )


def test_single_directory_table_is_rebucketed_as_it_grows(spark, tmp_path, monkeypatch):
    rows = [(row_id, "a", "old") for row_id in range(200)]
    create_notes_df(spark, *rows).write.parquet(str(tmp_path / "0000000001-a"))
    files.mark(spark, str(tmp_path / "_applied" / "0000000001-a.first"))
    monkeypatch.setattr(
        keyed, "BUCKET_BYTES", files.size(spark, str(tmp_path / "0000000001-a")) // 3
    )
    rebucketed_df = KeyedTable(spark, str(tmp_path), NOTES).upsert(
        "second", create_notes_df(spark, (200, "b", "new"))
    )
    assert (
        collect_sorted_tuples(rebucketed_df) == sort_rows([*rows, (200, "b", "new")])
        and len(rebucketed_df.inputFiles()) == 4
    )


def test_key_pruning_limits_partitioned_table_scan_for_late_rows(spark, tmp_path):
    base_df = spark.range(90_000).select(
        F.xxhash64("id").alias("id"), (F.col("id") % 3).cast("string").alias("day")
    )
    with settings(spark, {"parquet.page.row.count.limit": "500"}):
        tables.append_new(
            base_df.withColumn("text", F.lit("old")), str(tmp_path), DAILY_NOTES
        )
    late_df = create_notes_df(spark, *((*row, "again") for row in base_df.take(6)))
    pruned_df = tables.read_pruned_by_keys(late_df, str(tmp_path), DAILY_NOTES)
    assert collect_sorted_tuples(pruned_df.drop("text")) == collect_sorted_tuples(
        late_df.drop("text")
    )
    # Each of the six keys should scan at most one Parquet page in each of the three files.
    assert count_scanned_rows(pruned_df) <= 500 * 3 * 6


def test_intermediate_results_use_configured_checkpoint_dir(spark, tmp_path):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    assert workspace.new_scratch_path(spark, "test").startswith(
        f"{checkpoint_dir}/test-"
    )
    assert workspace.materialize(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(cluster_session)
