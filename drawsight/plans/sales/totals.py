"""Aggregate outlet-level sales records into one time series per city and game.

Every transformation starts with a sum that Spark partially aggregates before the shuffle, so the number of
outlets and data skew (such as a capital city with a third of all outlets) only affect the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drawsight.functions.numbers import null_to_zero, safe_divide, total
from drawsight.functions.text import full_match
from drawsight.operators.joins import materialize_lookup
from drawsight.operators.series import Series
from drawsight.workspace import materialize

SERIES_KEY = ("cityname", "gameid")
DRAW_TOTAL_KEY = (*SERIES_KEY, "drawnum")
TOTALS_INPUT_COLUMNS = (*SERIES_KEY, "saledrawnumber", "drawsaleamount")
CITY_IDENTITY_COLUMNS = ("provinceid", "provincename", "cityid")
IMPUTATION_MEAN_COLUMNS = (
    "game_row_mean",
    "game_draw_mean",
    "city_row_mean",
    "city_draw_mean",
)


def is_draw_number(text: Column) -> Column:
    """Check whether ``text`` matches ``YYYYNNN``: a year followed by the draw's sequence number in that year."""
    return full_match(text, "[0-9]{7}")


def compute_draw_totals(sales_df: DataFrame) -> DataFrame:
    """Compute ``amount`` and ``row_count`` per city, game and draw, plus ``last_report`` if ``reporttime`` exists.

    Records with a null city, game or amount, or with an invalid draw number, are dropped.
    """
    valid_df = sales_df.filter(
        F.col("cityname").isNotNull()
        & F.col("gameid").isNotNull()
        & F.col("drawsaleamount").isNotNull()
        & is_draw_number(F.col("saledrawnumber"))
    )
    return valid_df.groupBy(
        *SERIES_KEY, F.col("saledrawnumber").try_cast("int").alias("drawnum")
    ).agg(
        F.sum("drawsaleamount").alias("amount"),
        F.count("*").alias("row_count"),
        *(
            [F.max("reporttime").alias("last_report")]
            if "reporttime" in sales_df.columns
            else []
        ),
    )


def combine_totals(
    existing_df: DataFrame, new_df: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Merge two sets of draw totals. ``extra_aggs`` aggregate columns other than ``amount`` and ``row_count``."""
    union_df = existing_df.unionByName(new_df.select(*existing_df.columns))
    return union_df.groupBy(*DRAW_TOTAL_KEY).agg(
        *(F.sum(name).alias(name) for name in ("amount", "row_count")), *extra_aggs
    )


def to_series(totals_df: DataFrame) -> Series:
    """Convert draw totals to a ``Series`` keyed by city and game."""
    return Series(
        totals_df.select(*DRAW_TOTAL_KEY, "amount"), SERIES_KEY, "drawnum", "amount"
    )


def build_lag_features(totals_df: DataFrame, num_lags: int) -> DataFrame:
    """Return ``amount`` and the lag features ``s1``, ``s2``, ... for each calendar draw after a series' first total.

    Missing lags are imputed with the mean of the series' totals before the draw, which avoids look-ahead bias.
    ``filled`` counts the imputed lags.
    """
    totals_df = materialize(totals_df.select(*DRAW_TOTAL_KEY, "amount"))
    calendar_df = materialize_lookup(build_draw_calendar(totals_df))
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("place")
    indexed_df = totals_df.join(calendar_df, ["gameid", "drawnum"]).select(
        *SERIES_KEY,
        F.col("place").alias("own_place"),
        F.col("amount").cast("double").alias("own_amount"),
        F.coalesce(F.lead("place").over(series_window) - 1, "last_place").alias(
            "until"
        ),
        safe_divide(
            F.sum("amount").over(series_window), F.row_number().over(series_window)
        ).alias("mean_so_far"),
    )
    # Explode each total across the gap that follows it to densify the series without a shuffle.
    dense_df = indexed_df.withColumn(
        "place", F.explode(F.sequence("own_place", "until"))
    )
    dense_df = dense_df.withColumn(
        "amount", F.when(F.col("place") == F.col("own_place"), F.col("own_amount"))
    )
    lag_cols = [f"s{lag}" for lag in range(1, num_lags + 1)]
    lagged_df = dense_df.withColumns(
        {
            **{
                name: F.lag("amount", lag).over(series_window)
                for lag, name in enumerate(lag_cols, 1)
            },
            "past_mean": F.lag("mean_so_far").over(series_window),
        }
    ).filter(F.col("past_mean").isNotNull())
    return lagged_df.join(calendar_df, ["gameid", "place"]).select(
        *DRAW_TOTAL_KEY,
        "amount",
        *[F.coalesce(name, "past_mean").alias(name) for name in lag_cols],
        total(F.col(name).isNull().cast("int") for name in lag_cols).alias("filled"),
    )


def build_draw_calendar(totals_df: DataFrame) -> DataFrame:
    """Assign each game's draws a sequential index, ``place``, that is contiguous across year boundaries."""
    game_window = Window.partitionBy("gameid")
    draws_df = totals_df.select("gameid", "drawnum").distinct()
    return draws_df.withColumns(
        {
            "place": F.row_number().over(game_window.orderBy("drawnum")),
            "last_place": F.count("*").over(game_window).cast("int"),
        }
    )


def compute_coverage(totals_df: DataFrame) -> DataFrame:
    """Compute each series' draw range, present and missing draw counts, and lag behind its game's latest draw."""
    totals_df = materialize(totals_df.select(*DRAW_TOTAL_KEY))
    gap_size = (
        F.col("place")
        - F.lag("place").over(Window.partitionBy(*SERIES_KEY).orderBy("place"))
        - 1
    )
    calendar_df = materialize_lookup(build_draw_calendar(totals_df))
    indexed_df = totals_df.join(calendar_df, ["gameid", "drawnum"]).withColumn(
        "gap", null_to_zero(gap_size)
    )
    return indexed_df.groupBy(*SERIES_KEY).agg(
        F.min("drawnum").alias("first_draw"),
        F.max("drawnum").alias("last_draw"),
        F.count("*").cast("int").alias("present"),
        F.sum("gap").cast("int").alias("missing"),
        F.max("gap").alias("longest_gap"),
        F.min(F.col("last_place") - F.col("place")).alias("draws_behind"),
    )


def summarize_sales(sales_df: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Sum (``amount``) and count (``amounts``) sales amounts per city, game and draw, keeping null and invalid keys."""
    return sales_df.groupBy(
        "cityname", "gameid", "gamename", "saledrawnumber", *extra_group_cols
    ).agg(
        F.sum("drawsaleamount").alias("amount"),
        F.count("drawsaleamount").alias("amounts"),
    )


def build_city_game_grid(
    summary_df: DataFrame,
    game_col: str,
    games: Sequence[str],
    draws: Sequence[str] = (),
) -> DataFrame:
    """Return a row for every city in ``summary_df`` and every ``game_col`` value in ``games``, even without sales.

    ``totals`` maps each of ``draws`` that has sales to its sum. The rest can be imputed from
    ``IMPUTATION_MEAN_COLUMNS``: the mean per record and per draw total, both for the game and across all of the
    city's games. Games are pivoted with conditional aggregation, so no join is needed.
    """
    games, group_keys = sorted(set(games)), ["cityname", "saledrawnumber"]
    game_sums = [
        F.sum(F.when(F.col(game_col) == game, F.col(measure))).alias(
            f"{measure}{index}"
        )
        for index, game in enumerate(games)
        for measure in ("amount", "amounts")
    ]
    # Repartition by the grouping keys first to avoid an extra shuffle for the distinct count.
    per_draw_df = (
        summary_df.filter(F.isnotnull("cityname"))
        .repartition(*group_keys)
        .groupBy(*group_keys)
        .agg(
            F.sum("amount").alias("amount"),
            F.sum("amounts").alias("amounts"),
            F.count_distinct(F.when(F.col("amounts") > 0, F.struct("gamename"))).alias(
                "games_sold"
            ),
            *game_sums,
        )
    )

    def build_game_struct(index: int, game: str) -> Column:
        amount = F.col(f"amount{index}")
        draw = F.col("saledrawnumber")
        draw_entry = F.when(
            draw.isin(list(draws)) & amount.isNotNull(), F.struct(draw, amount)
        )
        return F.struct(
            F.lit(game).alias(game_col),
            F.map_from_entries(F.collect_list(draw_entry)).alias("totals"),
            safe_divide(F.sum(amount), F.sum(f"amounts{index}")).alias("game_row_mean"),
            safe_divide(F.sum(amount), F.count(amount)).alias("game_draw_mean"),
        )

    per_city_df = per_draw_df.groupBy("cityname").agg(
        F.array(
            *[build_game_struct(*indexed_game) for indexed_game in enumerate(games)]
        ).alias("games"),
        safe_divide(F.sum("amount"), F.sum("amounts")).alias("city_row_mean"),
        safe_divide(F.sum("amount"), F.sum("games_sold")).alias("city_draw_mean"),
    )
    return per_city_df.select(
        "cityname", F.inline("games"), "city_row_mean", "city_draw_mean"
    )


def compute_imputation_means(sales_df: DataFrame, game_ids: Sequence[str]) -> DataFrame:
    """Compute the four means used to impute missing draws, for each game and each city with a non-null amount."""
    summary_df = summarize_sales(sales_df.filter(F.isnotnull("drawsaleamount")))
    return build_city_game_grid(summary_df, "gameid", game_ids).select(
        *SERIES_KEY, *IMPUTATION_MEAN_COLUMNS
    )


def min_city_identity() -> Column:
    """Return an aggregate that selects the minimum ``CITY_IDENTITY_COLUMNS`` tuple as a struct, ordering nulls last."""
    sort_keys = [
        sort_key
        for name in CITY_IDENTITY_COLUMNS
        for sort_key in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))
    ]
    return F.min(F.struct(*sort_keys))


def build_city_dimension(sales_df: DataFrame) -> DataFrame:
    """Return one row per city name with its IDs, flagged ``ambiguous`` if it maps to multiple IDs or provinces."""
    variants_df = (
        sales_df.filter(F.col("cityname").isNotNull())
        .groupBy("cityname", *CITY_IDENTITY_COLUMNS)
        .count()
    )
    per_city_df = variants_df.groupBy("cityname").agg(
        min_city_identity().alias("identity"),
        F.count_distinct("cityid").alias("city_ids"),
        F.count_distinct("provincename").alias("provinces"),
        F.sum("count").alias("row_count"),
    )
    return per_city_df.select(
        "cityname",
        *[f"identity.{name}" for name in CITY_IDENTITY_COLUMNS],
        "city_ids",
        "provinces",
        "row_count",
        (F.greatest("city_ids", "provinces") > 1).alias("ambiguous"),
    )
