"""Parse raw account lines and trades into typed columns. Malformed input is flagged instead of failing the job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drawsight.functions.clock import epoch_millis, parse_stamp
from drawsight.functions.numbers import null_to_zero
from drawsight.functions.text import whole_number
from drawsight.operators.joins import KeySkew, salted_join

ACCEPTED = "accepted"
LOOK_BACK_DAYS = 7


def parse_account_lines(lines_df: DataFrame) -> DataFrame:
    """Validate each ``id|ip|phone|tokenid`` line and add a ``verdict``. Parsed fields are null for rejected lines."""
    raw_id, ip, phone, token = (F.get("fields", index) for index in range(4))
    verdict = (
        F.when(F.col("line_text") == "", "empty")
        .when(F.size("fields") != 4, "field_count")
        .when(whole_number(raw_id).isNull(), "bad_id")
        .when(token == "", "no_token")
        .otherwise(ACCEPTED)
    )
    field_exprs = {
        "id": whole_number(raw_id),
        "ip": F.nullif(ip, F.lit("")),
        "phone": F.nullif(phone, F.lit("")),
        "tokenid": token,
    }
    validated_df = lines_df.withColumn(
        "fields", F.split("line_text", r"\|")
    ).withColumn("verdict", verdict)
    parsed_cols = [
        F.when(F.col("verdict") == ACCEPTED, expr).alias(name)
        for name, expr in field_exprs.items()
    ]
    return validated_df.select("line_text", "verdict", *parsed_cols)


def parse_trade_times(trades_df: DataFrame, members_df: DataFrame) -> DataFrame:
    """Return each trade's epoch milliseconds, milliseconds since member registration, and lookback date."""
    parsed_df = trades_df.select(
        "tradeid", "userid", parse_stamp(F.col("tradetime")).alias("time")
    ).distinct()
    registrations_df = members_df.filter(F.col("registertime") > 0).select(
        F.col("id").alias("userid"), "registertime"
    )
    trade_ms = epoch_millis(F.col("time"))
    return salted_join(
        parsed_df, registrations_df, KeySkew.of(trades_df, ["userid"]), how="left"
    ).select(
        "tradeid",
        F.col("time").isNotNull().alias("well_formed"),
        null_to_zero(trade_ms).alias("epoch_ms"),
        F.date_sub(F.to_date("time"), LOOK_BACK_DAYS).alias("week_before"),
        F.try_subtract(trade_ms, F.try_multiply("registertime", F.lit(1000))).alias(
            "member_age_ms"
        ),
    )
