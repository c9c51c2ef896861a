"""Batch lookup of aggregated sales by game name and draw number."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drawsight.sources.schema import INT, STRING, columns
from drawsight.sources.tables import create_literal_df, run_sql

REQUESTS_SCHEMA = columns(request_no=INT, gamename=STRING, saledrawnumber=STRING)

SALES_PER_REQUEST = """
WITH answers AS (
    SELECT gamename, saledrawnumber,
           count(*) AS row_count, count(DISTINCT cityname) AS cities, sum(drawsaleamount) AS amount
    FROM {sales}
    WHERE drawsaleamount > :min_amount
    GROUP BY gamename, saledrawnumber
)
SELECT request_no, gamename, saledrawnumber,
       coalesce(row_count, 0) AS row_count, coalesce(cities, 0) AS cities, coalesce(amount, 0) AS amount
FROM {requests} LEFT JOIN answers USING (gamename, saledrawnumber)
"""


def lookup_sales(
    sales_df: DataFrame,
    requests: Sequence[tuple[str, str]],
    min_amount: Decimal = Decimal(0),
    query: str = SALES_PER_REQUEST,
) -> DataFrame:
    """Return one row per (game name, draw number) request, aggregating its sales records above ``min_amount``.

    A custom ``query`` can reference the ``{sales}`` and ``{requests}`` tables and the ``:min_amount`` parameter.
    Only the requested draws are scanned.
    """
    spark = sales_df.sparkSession
    tables = {
        "sales": sales_df.filter(
            F.col("saledrawnumber").isin([draw for _, draw in requests])
        ),
        "requests": create_literal_df(
            spark,
            [(request_no, *request) for request_no, request in enumerate(requests, 1)],
            REQUESTS_SCHEMA,
        ),
    }
    return run_sql(spark, query, tables, {"min_amount": min_amount})
