"""Sales ingestion: CSV validation and incremental updates of draw totals and forecasts."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drawsight.functions.text import is_null_or_empty
from drawsight.plans.sales.forecasts import short_amounts
from drawsight.plans.sales.totals import (
    DRAW_TOTAL_KEY,
    combine_totals,
    compute_draw_totals,
    is_draw_number,
)
from drawsight.sources import csv_files, files
from drawsight.sources.catalog import DRAW_SALES
from drawsight.sources.exports import CSV_OPTIONS
from drawsight.sources.keyed import KeyedTable
from drawsight.sources.schema import (
    BIGINT,
    DOUBLE,
    INT,
    MONEY_SUM,
    STRING,
    Table,
    columns,
)
from drawsight.sources.tables import create_literal_df, read_unvalidated
from drawsight.workspace import materialize

log = logging.getLogger(__name__)

ACCEPTED, QUARANTINE = "accepted", "quarantine"
MAX_FILES_PER_LOAD = 10_000
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

LOADED_SALES = Table(
    "loaded_sales",
    columns(**DRAW_SALES.types, raw_record=STRING, verdict=STRING, area=STRING),
)

MERGED_TOTALS = Table(
    "draw_totals",
    columns(
        cityname=STRING,
        gameid=STRING,
        drawnum=INT,
        amount=MONEY_SUM,
        row_count=BIGINT,
        first_delivery=INT,
        last_delivery=INT,
    ),
    key=DRAW_TOTAL_KEY,
    bucket_by="drawnum",
)

CURRENT_FORECASTS = Table(
    "current_forecasts",
    columns(
        cityname=STRING,
        gamename=STRING,
        drawnum=INT,
        forward_amount=DOUBLE,
        true_amount=DOUBLE,
        first_amount=DOUBLE,
        action=STRING,
    ),
    key=("cityname", "gamename", "drawnum"),
    bucket_by="drawnum",
)


def load_sales_files(spark: SparkSession, inbox: str, target: str) -> DataFrame:
    """Incrementally load new CSV files from ``inbox`` and return all stored rows with their validation verdict.

    Valid rows are written to ``<target>/area=accepted``, partitioned by game, and invalid rows to
    ``<target>/area=quarantine``. A file with an unexpected header is rejected and logged without failing the load,
    and is retried on every later load. Large files are split across tasks unless they contain quoted line breaks.

    The streaming checkpoint tracks the files in each batch. A restarted batch receives the same files and
    overwrites its own partitions, so loads are idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        rejected_hashes = set(files.list_names(spark, f"{target}/_refused"))
        paths_by_hash = {
            hashlib.sha256(path.encode()).hexdigest(): path
            for (path,) in batch_df.collect()
        }
        new_files = {
            path_hash: path
            for path_hash, path in paths_by_hash.items()
            if path_hash not in rejected_hashes
        }
        valid_files = csv_files.find_files_with_header(
            spark, list(new_files.values()), DRAW_SALES.columns
        )
        for path_hash, path in new_files.items():
            if path not in valid_files:
                files.write_json(spark, f"{target}/_refused/{path_hash}", path)
        _load_files(spark, valid_files, target, str(batch_id))

    file_stream_df = spark.readStream.option(
        "maxFilesPerTrigger", MAX_FILES_PER_LOAD
    ).load(inbox, "binaryFile", _BINARY_FILE_SCHEMA)
    stream_writer = file_stream_df.select("path").writeStream.foreachBatch(
        process_batch
    )
    stream_writer.option("checkpointLocation", f"{target}/_checkpoint").trigger(
        availableNow=True
    ).start().awaitTermination()

    files_to_retry = {
        path_hash: path
        for path_hash, path in _get_rejected_files(spark, target).items()
        if files.exists(spark, path)
    }
    corrected_files = csv_files.find_files_with_header(
        spark, list(files_to_retry.values()), DRAW_SALES.columns
    )
    for path_hash, path in files_to_retry.items():
        if path in corrected_files:
            _load_files(
                spark, {path: corrected_files[path]}, target, f"corrected-{path_hash}"
            )
            files.mark(spark, f"{target}/_corrected/{path_hash}")
        else:
            log.warning(
                "Refused %s: its header is not %s", path, ",".join(DRAW_SALES.columns)
            )
    return read_unvalidated(spark, target, LOADED_SALES)


def list_rejected_sales_files(spark: SparkSession, target: str) -> DataFrame:
    """Return the paths of files that remain unloaded because of an invalid header."""
    return create_literal_df(
        spark, zip(_get_rejected_files(spark, target).values()), columns(path=STRING)
    )


def summarize_load(loaded_df: DataFrame) -> DataFrame:
    """Return the row count and total amount per game and verdict, to reconcile a load against its source files."""
    return loaded_df.groupBy(
        F.coalesce("gameid", F.lit("")).alias("gameid"), "verdict"
    ).agg(
        F.count("*").alias("row_count"),
        F.coalesce(F.sum("drawsaleamount"), F.lit(0)).alias("amount"),
    )


def merge_totals(reports_df: DataFrame, target: str, delivery: int) -> DataFrame:
    """Merge a batch of reports, including late-arriving ones, into the stored draw totals once per ``delivery``."""
    delivery_col = F.lit(delivery)
    new_totals_df = materialize(
        compute_draw_totals(reports_df).withColumns(
            {"first_delivery": delivery_col, "last_delivery": delivery_col}
        )
    )
    delivery_aggs = F.min("first_delivery").alias("first_delivery"), F.max(
        "last_delivery"
    ).alias("last_delivery")
    table = KeyedTable(reports_df.sparkSession, target, MERGED_TOTALS)
    table.apply(
        f"delivery-{delivery}",
        lambda stored_df: combine_totals(stored_df, new_totals_df, *delivery_aggs),
        table.scope_of(new_totals_df),
    )
    return table.read()


def refresh_forecasts(
    sales: DataFrame, target: str, games: Sequence[str], draws: Sequence[int], run: str
) -> DataFrame:
    """Upsert the short forecasts computed from all ``sales`` to date. Idempotent for a given ``run`` name.

    ``action`` records whether the last run to forecast a row inserted it, updated it or left it unchanged.
    ``first_amount`` preserves the forecast first published by an earlier run, to show the impact of late reports.
    """
    forecasts_df = short_amounts(sales, games, draws)
    table = KeyedTable(sales.sparkSession, target, CURRENT_FORECASTS)
    key_cols = list(CURRENT_FORECASTS.key)
    amounts = F.struct("forward_amount", "true_amount")

    def upsert_forecasts(stored_df: DataFrame) -> DataFrame:
        old, new = F.col("old"), F.col("new")
        joined_df = stored_df.select(
            *key_cols, "first_amount", "action", amounts.alias("old")
        ).join(forecasts_df.select(*key_cols, amounts.alias("new")), key_cols, "full")
        action = (
            F.when(old.isNull(), "inserted")
            .when(new != old, "updated")
            .when(new == old, "unchanged")
        )
        return joined_df.withColumn("current", F.coalesce(new, old)).select(
            *key_cols,
            "current.*",
            F.coalesce(
                "first_amount", F.when(new.isNotNull(), old["forward_amount"])
            ).alias("first_amount"),
            F.coalesce(action, "action").alias("action"),
        )

    draws_df = create_literal_df(sales.sparkSession, zip(draws), columns(drawnum=INT))
    table.apply(run, upsert_forecasts, table.scope_of(draws_df))
    return table.read()


def _load_files(
    spark: SparkSession, line_breaks: Mapping[str, bool], target: str, load: str
) -> None:
    """Validate the files and write them to this load's partitions, overwriting output from an interrupted attempt."""

    def read_csv(multi_line: bool) -> DataFrame:
        return spark.read.options(**CSV_OPTIONS).csv(
            [
                files.escape_glob(path)
                for path, has_breaks in line_breaks.items()
                if has_breaks == multi_line
            ],
            schema=columns(**DRAW_SALES.types, raw_record=STRING),
            columnNameOfCorruptRecord="raw_record",
            header=True,
            multiLine=multi_line,
        )

    if line_breaks:
        validated_df = reduce(
            DataFrame.unionByName, map(read_csv, set(line_breaks.values()))
        ).withColumn("verdict", _validation_verdict())
        is_accepted = F.col("verdict") == ACCEPTED
        partition_cols = {
            "area": F.when(is_accepted, ACCEPTED).otherwise(QUARANTINE),
            "game": F.when(is_accepted, F.url_encode("gameid")).otherwise("any"),
            "load": F.lit(load),
        }
        writer = validated_df.withColumns(partition_cols).write.partitionBy(
            *partition_cols
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            target, mode="overwrite"
        )


def _get_rejected_files(spark: SparkSession, target: str) -> dict[str, str]:
    """Return the paths of rejected files that have not been corrected, keyed by path hash."""
    path_hashes = set(files.list_names(spark, f"{target}/_refused")) - set(
        files.list_names(spark, f"{target}/_corrected")
    )
    return {
        path_hash: files.read_json(spark, f"{target}/_refused/{path_hash}")
        for path_hash in sorted(path_hashes)
    }


def _validation_verdict() -> Column:
    return (
        F.when(is_null_or_empty(F.col("cityname")), "no_city")
        .when(is_null_or_empty(F.col("gameid")), "no_game")
        .when(
            F.col("saledrawnumber").isNull() | ~is_draw_number(F.col("saledrawnumber")),
            "bad_draw",
        )
        .when(F.col("drawsaleamount").isNull(), "no_amount")
        .when(F.col("raw_record").isNotNull(), "malformed")
        .otherwise(ACCEPTED)
    )
