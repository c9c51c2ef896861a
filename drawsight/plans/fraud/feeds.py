"""Synthetic registration, login and text feeds, derived from real tables to test external fraud detection services.

Every random value is determined by the seed and the row, so output does not depend on input partitioning or order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drawsight.functions.randomness import KeyedRandom
from drawsight.functions.text import is_phrase, join_fields, split_phrases
from drawsight.operators.numbering import add_running_total, with_duplicate_index
from drawsight.operators.sampling import sample_weighted

SEPARATOR = "|"
# Minimum and maximum registration time, in epoch seconds.
REGISTRATION_TIME_RANGE = (827475754, 1458627754)
# A device id consists of these fields, each sampled independently from its range, followed by random characters.
DEVICE_FIELD_RANGES = {
    "year": (2000, 2016),
    "month": (1, 12),
    "day": (1, 30),
    "hour": (0, 23),
    "minute": (0, 59),
    "second": (0, 59),
}
DEVICE_CHARACTERS = 48
LOGIN_USER_ID_RANGE = (1, 1_000_000)

_LOGINS_PER_TASK = 2_000_000
_TOTAL_PHRASE_WEIGHT = 1 << 61


def generate_registrations(lines_df: DataFrame, seed: int) -> DataFrame:
    """Generate a registration time and device id for each ``line_text``. Duplicate lines are sampled independently."""
    rng = KeyedRandom(seed, ["line_text", "copy"])
    device_fields = [
        rng.integer(name, *bounds) for name, bounds in DEVICE_FIELD_RANGES.items()
    ]
    device_id = F.format_string(
        "%04d%02d%02d%02d%02d%02d%s",
        *device_fields,
        rng.characters("device", DEVICE_CHARACTERS),
    )
    feed_df = with_duplicate_index(lines_df.select("line_text"), "copy").select(
        "line_text",
        rng.integer("time", *REGISTRATION_TIME_RANGE).alias("registertime"),
        device_id.alias("deviceid"),
    )
    return feed_df.withColumn(
        "feed_line", join_fields(SEPARATOR, "registertime", "deviceid", "line_text")
    )


def generate_logins(
    trades_df: DataFrame, seed: int, count: int | None = None
) -> DataFrame:
    """Generate ``count`` logins (default: one per trade), sampling IPs and tokens independently from the trades."""
    spark = trades_df.sparkSession
    rng = KeyedRandom(seed, ["row_no"])
    count = trades_df.count() if count is None else count
    num_partitions = max(
        spark.sparkContext.defaultParallelism, count // _LOGINS_PER_TASK
    )
    feed_df = spark.range(count, numPartitions=num_partitions).toDF("row_no")
    feed_df = feed_df.withColumn("userid", rng.integer("user", *LOGIN_USER_ID_RANGE))
    for col_name in ("ip", "tokenid"):
        feed_df = sample_weighted(
            feed_df, rng.fraction(col_name), trades_df, col_name, F.lit(1)
        )
    return feed_df.withColumn("feed_line", join_fields(SEPARATOR, *feed_df.columns))


def generate_messages(
    members_df: DataFrame, lines_df: DataFrame, seed: int
) -> DataFrame:
    """Assign each member a random phrase, equivalent to rejection sampling a line and then one of its segments.

    A phrase's probability is inversely proportional to the number of segments in its line, so a single
    weighted sample gives the same distribution without retries.
    """
    line_weight = F.lit(_TOTAL_PHRASE_WEIGHT // max(1, lines_df.count()))
    phrase_weight = F.greatest(
        F.call_function("div", line_weight, F.col("line_pieces")), F.lit(1)
    )
    numbered_df, _ = add_running_total(
        members_df.select("id", "tokenid"), ["id"], F.lit(1), "position"
    )
    feed_df = numbered_df.select(
        (F.col("position") - 1).alias("row_no"), F.col("id").alias("userid"), "tokenid"
    )
    feed_df = sample_weighted(
        feed_df,
        KeyedRandom(seed, ["userid"]).fraction("phrase"),
        phrases(lines_df),
        "phrase",
        phrase_weight,
    )
    return feed_df.withColumn("feed_line", join_fields(SEPARATOR, *feed_df.columns))


def phrases(lines_df: DataFrame) -> DataFrame:
    """Explode ``line_text`` into phrases, each with its ``position`` and its line's segment count, ``line_pieces``."""
    split_df = lines_df.withColumn(
        "pieces", split_phrases(F.col("line_text"))
    ).withColumn("line_pieces", F.size("pieces"))
    exploded_df = split_df.select(
        "*", F.posexplode("pieces").alias("position", "phrase")
    )
    return exploded_df.filter(is_phrase(F.col("phrase"))).drop("line_text", "pieces")
