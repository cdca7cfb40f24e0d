"""Tests for parsing, datetime, statistics and distance column expressions."""

import math
import statistics
from datetime import UTC, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rimeway.functions import clock, geo, measures, parsing
from rimeway.period import Period
from rimeway.sources.tables import literal_table
from tests.builders import at


def evaluate(spark, values, data_type, *expressions):
    df = literal_table(spark, [(value,) for value in values], f"x {data_type}")
    rows = df.select(*expressions).collect()
    return [row[0] if len(row) == 1 else tuple(row) for row in rows]


def test_parse_accident_time_requires_valid_datetime_and_format(spark):
    cases = {
        "1/2/2017 7:05": "2017-01-02 07:05",
        "01/02/2017 07:05": "2017-01-02 07:05",
        "1/2/17 7:5": "0017-01-02 07:05",
        "3/12/2017 2:30": "2017-03-12 02:30",
        "2/29/2016 0:00": "2016-02-29 00:00",
        "10/10/1582 1:00": "1582-10-10 01:00",
    }
    invalid = [
        "2/30/2017 8:00",
        "1/2/2017 24:00",
        "1/2/999999 7:05",
        "1/2/2017 7:05:00",
    ]
    invalid += [
        "1/2/2017 7:05 PM",
        "13/1/2017 7:05",
        "1/2/2017 7:60",
        "2017-01-02 07:05",
    ]
    invalid += [
        "1/2/2017",
        " 1/2/2017 7:05",
        "1/2/2017 7:05\n",
        "1/２/2017 7:05",
        "",
        None,
    ]
    cases |= dict.fromkeys(invalid)
    formatted = clock.format_to_minute(parsing.parse_accident_time("x"))
    assert evaluate(spark, cases, "string", formatted) == list(cases.values())


def test_full_year_requires_four_digits(spark):
    year = F.year(parsing.parse_accident_time("x", full_year=True))
    assert evaluate(spark, ["1/2/17 7:05", "1/2/0017 7:05"], "string", year) == [
        None,
        17,
    ]


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.datetimes(), min_size=50, max_size=50))
def test_accident_time_round_trip_preserves_weekday_and_hour(spark, times):
    texts = [f"{t.month}/{t.day:02}/{t.year} {t.hour}:{t.minute}" for t in times]
    slots = evaluate(
        spark, texts, "string", *clock.slot(parsing.parse_accident_time("x"))
    )
    assert slots == [(time.isoweekday(), time.hour) for time in times]


def test_lenient_day_of_week_clamps_day_and_rolls_over_hour_24(spark):
    cases = {
        "2/30/2017 8:00": 2,
        "2/31/2016 8:00": 1,
        "1/2/2017 24:00": 2,
        "2/30/2017 024:0": 3,
        "1/2/999998817 7:05": 1,
        "1/2/2017 24:01": None,
        "1/32/2017 8:00": None,
        "13/1/2017 8:00": None,
        "1/2/1234567890 7:05": None,
    }
    weekdays = evaluate(spark, cases, "string", parsing.lenient_day_of_week("x"))
    assert weekdays == list(cases.values())


def test_numbers_are_parsed_strictly(spark):
    texts = [
        "1.5",
        "-.5e1",
        "7",
        " 7",
        "1.5f",
        "0x10",
        "NaN",
        "Infinity",
        "1e999",
        "1,5",
    ]
    assert (
        evaluate(spark, texts, "string", parsing.parse_number("x"))
        == [1.5, -5, 7] + [None] * 7
    )
    texts = [str(2**63 - 1), str(2**63), "1.0", "7 "]
    assert (
        evaluate(spark, texts, "string", parsing.parse_integer("x"))
        == [2**63 - 1] + [None] * 3
    )


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kathmandu"])
def test_clock_functions_ignore_session_time_zone(spark, configure, zone):
    configure("spark.sql.session.timeZone", zone)
    since_midnight = clock.seconds_between(clock.wall_clock(at("2017-03-12")), "x")
    expressions = [
        *clock.slot("x"),
        clock.hour_start("x"),
        since_midnight,
        clock.format_to_minute("x"),
    ]
    assert evaluate(
        spark, [at("2017-03-12 02:30:00.5")], "timestamp_ntz", *expressions
    ) == [(7, 2, at("2017-03-12 02:00"), 9000.5, "2017-03-12 02:30")]


def test_minute_rounding_handles_pre_epoch_timestamps(spark):
    times = [
        at("1969-12-31 23:58:59.5"),
        at("1970-01-01 00:01"),
        at("1970-01-01 00:01:00.000001"),
    ]
    expressions = clock.to_epoch_minutes("x"), clock.quantize_to_half_minute("x")
    assert evaluate(spark, times, "timestamp_ntz", *expressions) == [
        (-2, at("1969-12-31 23:58:30")),
        (1, at("1970-01-01 00:01:00")),
        (1, at("1970-01-01 00:01:30")),
    ]


def test_period_rejects_timezone_aware_bounds():
    with pytest.raises(ValueError, match="wall-clock"):
        Period(datetime(2017, 1, 1, tzinfo=UTC))


def test_weighted_stddev_is_numerically_stable_for_large_values(spark):
    rows = [(1e7 + 0.01, 3), (1e7 + 0.02, 1), (1e7 + 0.05, 7)]
    expanded = [value for value, weight in rows for _ in range(weight)]
    df = literal_table(spark, rows, "x double, copies long")
    (stddev,) = df.agg(measures.weighted_stddev("x", "copies")).first()
    assert stddev == pytest.approx(statistics.stdev(expanded), rel=1e-5)


def test_distance_km_handles_antimeridian_antipodes_and_nulls(spark):
    rows = [
        (0.0, 179.5, 0.0, -179.5),
        (12.3, 4.0, -12.3, -176.0),
        (None, 0.0, 1.0, 1.0),
    ]
    df = literal_table(spark, rows, "a double, b double, c double, d double")
    distances = [
        row[0] for row in df.select(geo.distance_km(("a", "b"), ("c", "d"))).collect()
    ]
    assert distances == [
        pytest.approx(geo.KM_PER_DEGREE),
        pytest.approx(6371 * math.pi),
        None,
    ]
