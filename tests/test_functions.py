"""Tests for column expressions against known expected values."""

import math
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from drawsight.functions import arrays, clock, numbers, text
from drawsight.functions.randomness import KeyedRandom, record_id
from drawsight.plans.risk.levels import level_name
from drawsight.sources.schema import DOUBLE, INT, STRING, columns
from drawsight.sources.tables import create_literal_df
from tests.helpers import settings


def apply_column_function(spark, function, values, data_type=STRING):
    df = create_literal_df(
        spark, [(value,) for value in values], columns(value=data_type)
    )
    return [result for (result,) in df.select(function(F.col("value"))).collect()]


def evaluate_scalars(spark, *expressions):
    return tuple(spark.range(1).select(*expressions).first())


def test_bucketize_assigns_boundary_values_to_lower_bucket(spark):
    values = [98.0, 98.5, 99.0, 99.5, None, math.nan, math.inf, -math.inf]
    assert apply_column_function(
        spark, lambda value: numbers.bucketize(value, (98, 99, 99)), values, DOUBLE
    ) == [0, 1, 1, 3, 0, 0, 3, 0]


def test_level_name_defaults_to_severe_for_unknown_levels(spark):
    assert apply_column_function(spark, level_name, [0, 1, 2, 3, 9, -1], INT) == [
        "正常",
        "轻度沉迷",
        "中度沉迷",
        *["重度沉迷"] * 3,
    ]


def test_decimal_number_parses_only_plain_decimals(spark):
    assert apply_column_function(
        spark, text.decimal_number, ["3", " -2.50 ", "007"]
    ) == [3, -2.5, 7]
    invalid_values = [None, "", " ", "NA", "NaN", "1e3", "12+", "3\n", "\t3", "３"]
    assert set(apply_column_function(spark, text.decimal_number, invalid_values)) == {
        None
    }


def test_whole_number_parses_at_most_18_digits(spark):
    assert apply_column_function(spark, text.whole_number, ["007", "9" * 18]) == [
        7,
        10**18 - 1,
    ]
    assert set(
        apply_column_function(spark, text.whole_number, ["1" * 19, "1 ", "-1"])
    ) == {None}


def test_day_part_buckets_times_by_hour(spark):
    times = ["07:59", "08:00", "15:59", "16:00", "24:00:00", "7:00", "", None]
    assert apply_column_function(spark, clock.day_part, times) == [
        "00-07",
        "08-15",
        "08-15",
        "other",
        "other",
        None,
        None,
        None,
    ]


def test_timestamps_ignore_session_time_zone_in_dst_gap(spark):
    before_gap = clock.timestamp_ntz_literal(datetime(2017, 3, 12, 1))
    in_gap = clock.parse_stamp(F.lit("2017-03-12 02:30:00"))
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        actual = evaluate_scalars(
            spark,
            clock.epoch_millis(in_gap),
            clock.elapsed_millis(before_gap, in_gap),
            clock.format_timestamp(in_gap),
        )
    assert actual == (1_489_285_800_000, 5_400_000, "2017-03-12 02:30:00")


def test_invalid_timestamps_parse_to_null(spark):
    times = [
        "",
        "junk",
        "2017-02-30 12:00:00",
        "2017-05-12 24:00:00",
        "0000-01-01 00:00:00",
        "2017-05-12",
        None,
    ]
    assert set(apply_column_function(spark, clock.parse_stamp, times)) == {None}


def test_chi_squared_tail_is_accurate_for_small_and_large_statistics(spark):
    statistics = [0.0, 1e-12, 0.240054, 1.0, 8.99, 9.0, 9.01, 40.0, 400.0]
    expected = [math.erfc(math.sqrt(statistic / 2)) for statistic in statistics]
    assert apply_column_function(
        spark, numbers.chi_squared_tail, statistics, DOUBLE
    ) == pytest.approx(expected, rel=1e-11, abs=0)


def test_decode_one_hot_breaks_ties_by_first_index(spark):
    assert evaluate_scalars(
        spark, arrays.decode_one_hot(F.lit([0.2, 0.4, 0.4]), ["a", "b", "c"])
    ) == ("b",)


@pytest.mark.parametrize("length", [1, 2, 7, 8])
def test_binary_search_counts_elements_less_than_or_equal_to_value(spark, length):
    thresholds = [2 * (index // 2) for index in range(length)]

    def search(value):
        return arrays.count_at_most(
            arrays.constant_array(thresholds, "int"), length, value
        )

    assert apply_column_function(spark, search, range(-1, 9), INT) == [
        sum(threshold <= value for threshold in thresholds) for value in range(-1, 9)
    ]


def descend(values):
    slope = 0.0
    for iteration in range(1, 101):
        update = (
            0.1
            / math.sqrt(iteration)
            * np.mean([(slope * x - y) * x for x, y in enumerate(values, 1)])
        )
        slope -= update
        if iteration > 1 and abs(update) < 0.001 * max(abs(slope), 1):
            break
    return slope


def test_keyed_random_is_uniform_and_independent_across_streams_and_seeds(spark):
    rng = KeyedRandom(1, ["id"])
    other_rng = KeyedRandom(2, ["id"])
    random_columns = [
        rng.integer("a", 1, 3),
        rng.integer("b", 1, 3),
        F.floor(other_rng.fraction("a") * 3),
    ]
    counts = [
        row["count"]
        for row in spark.range(27_000).groupBy(*random_columns).count().collect()
    ]
    assert len(counts) == 27
    assert max(abs(count - 1_000) for count in counts) < 5 * math.sqrt(1_000)


def test_record_ids_do_not_collide_for_keys_with_same_concatenation(spark):
    keys = [("ab", "c"), ("a", "bc"), (None, "abc"), ("abc", None), ("", "abc")]
    ids = evaluate_scalars(
        spark,
        *[record_id("test", F.lit(first), F.lit(second)) for first, second in keys],
    )
    assert len(set(ids)) == len(keys)
    assert {len(value) for value in ids} == {32}
