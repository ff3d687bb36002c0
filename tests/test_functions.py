"""Tests for column expressions. The malformed strings are synthetic."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit

from sunledger.functions import headers, numbers, times
from tests.support import NAN, make_df


def evaluate(spark, data_type, column_fn, values):
    df = make_df(spark, f"x {data_type}", [(value,) for value in values])
    return dict(map(tuple, df.select("x", column_fn(col("x"))).collect()))


def test_to_utc_is_independent_of_session_time_zone(harsh_spark):
    new_york_dst_gap = datetime(2022, 3, 13, 2, 30)
    expected = {
        "2022-03-13 02:30:00": new_york_dst_gap,
        "2022-03-13T02:30:00Z": new_york_dst_gap,
        "2022-03-13 03:30:00+01:00": new_york_dst_gap,
        "2022-03-13 02:00:00-00:30": new_york_dst_gap,
        "2020-02-29 23:59:59": datetime(2020, 2, 29, 23, 59, 59),
    }
    expected |= dict.fromkeys(
        ["NaT", "", "2022-03-13", "2022-02-29 00:00:00", "2022-03-13 24:00:00", None]
        + ["2022-03-13 02:30:00 ", "2022-03-13 02:30:00\n", "2022-03-13 02:30:00+xx:yy"]
    )
    assert evaluate(harsh_spark, "string", times.to_utc, expected) == expected


def test_time_arithmetic_ignores_dst_transitions(harsh_spark):
    before = times.instant("2022-03-13 01:30")
    after = times.instant("2022-03-13T04:00+01:00")
    result_df = harsh_spark.range(1).select(
        times.horizon_mins(before, after),
        times.horizon_hours(after, before),
        times.utc_text(times.add_minutes(before, 60)),
        times.year_month(before),
    )
    assert tuple(result_df.first()) == (
        90,
        -1.5,
        "2022-03-13 02:30:00+00:00",
        "2022-03",
    )


def test_to_number_accepts_only_finite_decimal_literals(spark):
    expected = {"-7e-05": -7e-05, "+2.50": 2.5, ".5": 0.5, "3.": 3.0, "1E2": 100.0}
    expected |= dict.fromkeys(
        ["", "nan", "inf", "Infinity", " 1", "1d", "0x1p3", "1e999", "e5"]
    )
    assert evaluate(spark, "string", numbers.to_number, expected) == expected


def test_night_threshold_is_inclusive_and_zeroes_negatives(spark):
    expected = {-0.1: 0.0, 0.000234: 0.0, 0.000235: 0.000235, None: None}
    assert evaluate(spark, "double", numbers.clamp_night, expected) == expected


def test_nan_becomes_null(spark):
    assert list(evaluate(spark, "double", numbers.nan_to_null, [NAN]).values()) == [
        None
    ]


def test_ranking_value_is_independent_of_summation_order(spark):
    sums = [0.1 + 0.2 + 0.3, 0.3 + 0.2 + 0.1]
    assert sums[0] != sums[1]
    assert set(evaluate(spark, "double", numbers.for_ranking, sums).values()) == {0.6}


def test_parse_header_requires_exact_format(spark):
    expected = {
        "7 Hour Forecast": ("pred", 420),
        "7.0 Hour Forecast": ("pred", 420),
        "p10 7.5 Hour Forecast": ("p10", 450),
        "p90 0.3333333333333333 Hour Forecast": ("p90", 20),
    }
    expected |= dict.fromkeys(
        [
            "p10 x Hour Forecast",
            "P10 1 Hour Forecast",
            "p50 1 Hour Forecast",
            "-1 Hour Forecast",
        ]
        + ["1 Hour Forecast ", "99999999999 Hour Forecast", "Init Time"]
    )
    assert evaluate(spark, "string", headers.parse_header, expected) == expected


def test_headers_are_normalised_to_one_decimal_place(spark):
    expected = {
        "p10 7 Hour Forecast": "p10 7.0 Hour Forecast",
        "0.25 Hour Forecast": "0.3 Hour Forecast",
        "1.15 Hour Forecast": "1.2 Hour Forecast",
        "p10 x Hour Forecast": "p10 x Hour Forecast",
    }
    assert evaluate(spark, "string", headers.normalise_header, expected) == expected


@pytest.mark.parametrize("bare_hours", [False, True])
def test_headers_round_trip_for_every_minute_of_a_week(spark, bare_hours):
    header = headers.format_header(lit("p90"), "id", bare_hours)
    parsed_df = spark.range(7 * 24 * 60).select(
        "id", headers.parse_header(header).alias("parsed")
    )
    assert all(row.parsed == ("p90", row.id) for row in parsed_df.collect())
    whole_hour_header = "p90 7 Hour Forecast" if bare_hours else "p90 7.0 Hour Forecast"
    assert spark.range(420, 421).select(header).first()[0] == whole_hour_header
