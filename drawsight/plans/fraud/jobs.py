"""Fraud jobs that compare and save classifiers, load account files and write feeds.

Feed appends are idempotent per ``run``. The default run id is derived from the seed and a fingerprint of the input.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drawsight.operators import metrics
from drawsight.operators.sampling import take_smallest
from drawsight.plans.fraud import classifiers, feeds, parsing, requests
from drawsight.plans.fraud.records import filter_valid_records
from drawsight.sources.catalog import ACTIVITY, FILE_LINES, MEMBERS, TRADES
from drawsight.sources.exports import append_lines
from drawsight.sources.tables import Location, publish_result, read_table
from drawsight.workspace import materialize

PHRASE_FILE = "phrases"


def compare_classifiers(
    spark: SparkSession,
    source: Location,
    output: str,
    seed: int,
    limit: int | None = None,
) -> DataFrame:
    """Train three classifiers on the same split and return their test metrics.

    Writes the metrics to ``comparison`` and per-label scores to ``classification_report`` under ``output``. Set
    ``limit`` to use only the first valid records for a quick trial.
    """
    valid_df = filter_valid_records(read_table(spark, source, ACTIVITY))
    with classifiers.training(
        valid_df if limit is None else take_smallest(valid_df, "row_id", limit)
    ) as training_data:
        confusion_df = materialize(training_data.confusion_by_model(seed))
    publish_result(
        metrics.classification_report(confusion_df, (0, 1), by=["model"]),
        output,
        "classification_report",
    )
    summary_df = metrics.binary_summary(confusion_df, by=["model"])
    train_rows = (
        F.lit(training_data.split.train_rows).cast("bigint").alias("train_rows")
    )
    return publish_result(
        summary_df.select("model", train_rows, *summary_df.drop("model").columns),
        output,
        "comparison",
    )


def save_logistic_model(spark: SparkSession, source: Location, path: str) -> DataFrame:
    """Fit the logistic model, save it with its vocabularies to a new file, and return its weights."""
    with classifiers.training(read_table(spark, source, ACTIVITY)) as training_data:
        model = training_data.fit_logistic()
    model.save(spark, path)
    return model.weights(spark)


def load_account_lines(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Parse text files, overwrite the ``accounts`` and ``quarantined_lines`` tables, and return their union."""
    parsed_df = parsing.parse_account_lines(_read_lines(spark, source))
    is_accepted = F.col("verdict") == parsing.ACCEPTED
    accounts_df = publish_result(
        parsed_df.filter(is_accepted).drop("verdict"), output, "accounts"
    )
    quarantined_df = publish_result(
        parsed_df.filter(~is_accepted).select("line_text", "verdict"),
        output,
        "quarantined_lines",
    )
    return quarantined_df.unionByName(
        accounts_df.withColumn("verdict", F.lit(parsing.ACCEPTED)),
        allowMissingColumns=True,
    )


def registration_feed(
    spark: SparkSession, source: str, output: str, seed: int, run: str | None = None
) -> DataFrame:
    """Append a registration for every line of the account files at ``source``."""
    lines_df = _read_lines(spark, source)
    return _append_feed(
        feeds.generate_registrations(lines_df, seed),
        output,
        run or f"seed{seed}-{_fingerprint_inputs(lines_df)}",
    )


def login_feed(
    spark: SparkSession,
    trades: Location,
    output: str,
    seed: int,
    count: int | None = None,
    run: str | None = None,
) -> DataFrame:
    """Append ``count`` logins (default: one per trade) with IP addresses and tokens sampled from the trades."""
    trades_df = read_table(spark, trades, TRADES.only("ip", "tokenid"))
    run = (
        run
        or f"seed{seed}-{_fingerprint_inputs(trades_df)}-{'all' if count is None else count}"
    )
    return _append_feed(feeds.generate_logins(trades_df, seed, count), output, run)


def text_feed(
    spark: SparkSession,
    members: Location,
    lines: Location,
    output: str,
    seed: int,
    file_name: str = PHRASE_FILE,
    run: str | None = None,
) -> DataFrame:
    """Append a message for every member, with a phrase sampled from the lines of ``file_name``."""
    members_df = read_table(spark, members, MEMBERS.only("id", "tokenid"))
    lines_df = read_table(spark, lines, FILE_LINES).filter(
        F.col("file_name") == file_name
    )
    run = run or f"seed{seed}-{_fingerprint_inputs(members_df, lines_df)}-{file_name}"
    return _append_feed(
        feeds.generate_messages(members_df, lines_df, seed), output, run
    )


def write_requests(
    spark: SparkSession, members: Location, trades: Location, output: str
) -> DataFrame:
    """Write a fraud service request for every registration and trade to ``<output>/<kind>``, one per line.

    The payloads are ready to send, but this job does not send them and they contain no access key.
    """
    members_df = read_table(spark, members, MEMBERS)
    trades_df = read_table(
        spark, trades, TRADES.only("tradeid", "userid", "ip", "tokenid")
    )
    run = _fingerprint_inputs(members_df, trades_df)
    requests_by_kind = {
        "register": requests.build_registration_requests(members_df),
        "login": materialize(requests.build_login_requests(trades_df, members_df)),
    }
    for kind, df in requests_by_kind.items():
        append_lines(df, "body", f"{output}/{kind}", run)
    return reduce(
        DataFrame.unionByName,
        (
            df.select(F.lit(kind).alias("kind"), "*")
            for kind, df in requests_by_kind.items()
        ),
    )


def _read_lines(spark: SparkSession, source: str) -> DataFrame:
    return spark.read.text(source).select(F.col("value").alias("line_text"))


def _fingerprint_inputs(*dfs: DataFrame) -> str:
    """Hash each input's row count and sum of row hashes. The sum ignores row order, and duplicates do not cancel."""
    row_hash = F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(28,0)")
    checksums = [tuple(df.agg(F.count("*"), F.sum(row_hash)).first()) for df in dfs]
    return hashlib.sha256(repr(checksums).encode()).hexdigest()[:16]


def _append_feed(feed_df: DataFrame, output: str, run: str) -> DataFrame:
    feed_df = materialize(feed_df)
    append_lines(feed_df, "feed_line", output, run)
    return feed_df
