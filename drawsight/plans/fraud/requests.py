"""Build JSON requests for an external fraud service, one per registration and one per trade."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drawsight.operators.joins import KeySkew, salted_join
from drawsight.sources.schema import BIGINT, STRING, columns

_REQUEST_SCHEMA = columns(
    source_id=BIGINT,
    register_ms=BIGINT,
    account_id=STRING,
    ip=STRING,
    phone=STRING,
    tokenid=STRING,
    deviceid=STRING,
)
# For each request type, map the JSON keys the service expects to their source columns.
_REGISTRATION_KEYS = {
    "registerTime": "register_ms",
    "accountId": "account_id",
    "ip": "ip",
    "phone": "phone",
    "tokenId": "tokenid",
}
_LOGIN_KEYS = {
    "tokenId": "tokenid",
    "ip": "ip",
    "deviceId": "deviceid",
    "phone": "phone",
}


def build_registration_requests(members_df: DataFrame) -> DataFrame:
    """Build one request per member. Registration times that overflow in milliseconds become null."""
    fields_df = members_df.drop("deviceid").withColumns(
        {
            "source_id": F.col("id"),
            "register_ms": F.try_multiply("registertime", F.lit(1000)),
            "account_id": F.col("id").cast("string"),
        }
    )
    return _with_request_body(fields_df, _REGISTRATION_KEYS)


def build_login_requests(trades_df: DataFrame, members_df: DataFrame) -> DataFrame:
    """Build one request per deduplicated trade, with the member's device id and phone where available."""
    devices_df = members_df.select(F.col("id").alias("userid"), "deviceid", "phone")
    joined_df = salted_join(
        trades_df.distinct(), devices_df, KeySkew.of(trades_df, ["userid"]), how="left"
    )
    return _with_request_body(
        joined_df.withColumnRenamed("tradeid", "source_id"), _LOGIN_KEYS
    )


def _with_request_body(df: DataFrame, key_to_column: Mapping[str, str]) -> DataFrame:
    data = F.struct(
        *(F.col(col_name).alias(key) for key, col_name in key_to_column.items())
    )
    body = F.to_json(F.struct(data.alias("data")), {"ignoreNullFields": "false"})
    return df.to(_REQUEST_SCHEMA).withColumn("body", body)
