"""Small cases with hand-computed results, as an independent check on the jobs and their SQL."""

from datetime import date, timedelta

import pytest

from rimeway.plans.ingest.resends import find_resent_objects
from rimeway.plans.places.coverage import find_coverage_gaps
from rimeway.plans.places.neighbours import compare_with_neighbours
from rimeway.plans.places.road_conditions import attach_road_conditions
from rimeway.plans.quality.cleaning import classify_readings, store_clean_readings
from rimeway.plans.quality.clocks import find_reset_clocks
from rimeway.plans.trends.correlation import correlate_with_accidents
from rimeway.plans.trends.frost import observed_hours, summarize_frost_onsets
from rimeway.plans.trends.timeline import build_daily_trend
from rimeway.schemas import CONDITION_UPDATES
from rimeway.sources.tables import literal_table
from tests.builders import (
    SITE,
    make_accident,
    create_accidents_df,
    at,
    create_conditions_df,
    make_reading,
)
from tests.comparison import assert_same_rows


def test_flags_resend_when_half_of_records_appear_in_larger_object(spark):
    # Each letter represents one line; "h" is the header.
    objects = {"first": "habcde", "copy": "habxy", "little": "hapq"}
    objects |= {"twin-a": "huv", "twin-b": "huv"}
    rows = [
        ("feed", key, *line)
        for key, text in objects.items()
        for line in enumerate(text, 1)
    ]
    rows += [("other feed", "first", *line) for line in enumerate("hab", 1)]
    schema = "feed string, object_key string, line_no long, line_text string"
    assert_same_rows(
        find_resent_objects(literal_table(spark, rows, schema)),
        [("feed", "copy", "first", 4, 2), ("feed", "twin-b", "twin-a", 2, 2)],
    )


def test_imputes_invalid_timestamps_from_neighbouring_ids(spark):
    valid_rows = [
        make_reading(f"2017-01-02 0{n}:00", record_id=100 + n) for n in range(1, 5)
    ]
    invalid_rows = [
        make_reading("2000-01-01 00:05", record_id=150),
        make_reading(None, record_id=199),
    ]
    isolated_rows = [
        make_reading("2000-01-01 00:05", record_id=200),
        make_reading(None),
    ]
    result_df = find_reset_clocks(
        create_conditions_df(spark, valid_rows + invalid_rows + isolated_rows)
    )
    assert_same_rows(
        result_df, [(*row, at("2017-01-02 02:00")) for row in invalid_rows]
    )


def test_summarizes_accidents_around_frost_onset(spark):
    # Two Mondays. The second frost follows only one mild hour, so it does not count as an onset.
    days = {2: ([40, 40, 30, 30], [0, 1, 3, 2]), 9: ([30, 40, 30, 40], [0, 1, 1, 0])}
    readings, accidents = [], []
    for day, (road_temps, accident_counts) in days.items():
        for hour, (road_temp, count) in enumerate(zip(road_temps, accident_counts)):
            readings.append(
                make_reading(f"2017-01-0{day} 0{hour}:30", float(road_temp))
            )
            accidents += [make_accident(f"1/{day}/2017 {hour}:10")] * count
    hourly_df = observed_hours(
        create_conditions_df(spark, readings), create_accidents_df(spark, accidents)
    )
    assert_same_rows(
        summarize_frost_onsets(hourly_df, mild_hours=2, hours_after=2),
        [
            (-2, 1, 0, 0.0, None),
            (-1, 1, 1, 1.0, 1.0),
            (0, 1, 3, 2.0, 1.5),
            (1, 1, 2, 1.0, 2.0),
        ],
    )


def test_coverage_gaps_count_accidents_over_3_km_from_any_site(spark):
    # 3 km north of the site is at latitude 47.62698.
    latitudes = [47.605, 47.626, 47.628, 47.628, 47.705]
    accidents = [
        make_accident("any", latitude=latitude, longitude=-122.2999)
        for latitude in latitudes
    ]
    accidents.append(make_accident("any", latitude=0.0, longitude=0.0))
    readings = [make_reading(None), make_reading(None, site="near (47.705, -122.3)")]
    gaps_df = find_coverage_gaps(
        create_conditions_df(spark, readings), create_accidents_df(spark, accidents)
    )
    assert_same_rows(gaps_df, [(4762, -12230, 3, 2), (4770, -12230, 1, 1)])


def test_compares_site_with_median_of_at_least_three_neighbours(spark):
    # The outer sites are 8.9 km from the central site and over 10 km from each other.
    central_site, *outer_sites = (
        "(0, 9)",
        "(0.08, 9)",
        "(-0.08, 9)",
        "(0, 9.08)",
        "(0, 8.92)",
    )
    outer_temps_by_hour = {
        "07": [10.0, 20.0, 40.0, 90.0],
        "08": [1.0, 2.0, 6.0],
        "09": [5.0, 5.0],
    }
    rows = [
        make_reading(f"2017-01-31 {hour}:59", air=air_temp, site=site)
        for hour, air_temps in outer_temps_by_hour.items()
        for site, air_temp in zip(outer_sites, air_temps)
    ]
    central_temps = [
        ("07", 30.0),
        ("07", 30.0),
        ("07", 60.0),
        ("08", 20.0),
        ("09", 99.0),
    ]
    rows += [
        make_reading(f"2017-01-31 {hour}:00", air=air_temp, site=central_site)
        for hour, air_temp in central_temps
    ]
    result_df = compare_with_neighbours(create_conditions_df(spark, rows))
    assert_same_rows(
        result_df, [(central_site, date(2017, 1, 1), 2, (40 + 20) / 2, (30 + 2) / 2)]
    )


def test_joins_accident_to_latest_reading_from_nearest_reporting_site(spark):
    farther_site = "(47.63, -122.3)"
    out_of_range_site = "(47.65, -122.3)"
    rows = [
        make_reading("2017-01-02 07:00", 10.0, 1.0),
        *[
            make_reading("2017-01-02 07:30", road_temp, 4.0)
            for road_temp in (20.0, 20.0, 50.0)
        ],
        make_reading("2017-01-02 07:40", 99.0, None),
        make_reading("2017-01-02 08:31", 60.0, 6.0, site=farther_site),
        make_reading("2017-01-02 08:31:00.000001", 99.0, 9.0, site=farther_site),
        make_reading("2017-01-02 11:00", 99.0, 9.0, site=out_of_range_site),
    ]
    accidents = [
        make_accident(f"1/2/2017 {time}")
        for time in ("7:45", "7:45", "8:30", "8:31", "11:00")
    ]
    accidents += [
        make_accident("1/2/2017 7:45", latitude=None),
        make_accident("1/2/17 7:45"),
    ]
    expected_conditions = [(SITE, at("2017-01-02 07:30"), 30.0, 4.0)] * 3
    expected_conditions += [
        (farther_site, at("2017-01-02 08:31"), 60.0, 6.0),
        (None,) * 4,
        (None,) * 4,
    ]
    result_df = attach_road_conditions(
        create_conditions_df(spark, rows), create_accidents_df(spark, accidents)
    )
    assert_same_rows(
        result_df,
        [
            (*accident, *values)
            for accident, values in zip(accidents, expected_conditions)
        ],
    )


def test_daily_trend_includes_rolling_week_and_prior_year_week(spark):
    road_temps = [
        ("2017-01-03", 10.0),
        ("2016-12-28", 20.0),
        ("2016-12-28", 60.0),
        ("2016-12-27", 99.0),
    ]
    road_temps += [("2016-01-05", 5.0), ("2016-01-06", 99.0)]
    accident_times = [
        "1/3/2017 23:59",
        "1/1/2017 0:00",
        "12/30/2015 0:00",
        "12/29/2015 23:59",
    ]
    trend_df = build_daily_trend(
        create_conditions_df(
            spark, [make_reading(day, road_temp) for day, road_temp in road_temps]
        ),
        create_accidents_df(spark, [make_accident(time) for time in accident_times]),
    )
    metrics_by_date = {row.calendar_date: row[1:] for row in trend_df.collect()}
    assert len(metrics_by_date) == 365
    assert metrics_by_date[date(2017, 1, 3)] == (1, 10.0, 2, 30.0, 1, 5.0)
    assert metrics_by_date[date(2017, 7, 1)] == (0, None, 0, None, 0, None)


def test_adjusted_correlation_removes_weekly_seasonality(spark):
    # Noon is warmer and has more accidents than 7:00, but at each hour the colder Monday has more.
    observations = [
        (2, 7, 10.0, 1),
        (9, 7, 20.0, 0),
        (2, 12, 30.0, 4),
        (9, 12, 40.0, 3),
    ]
    rows = [
        make_reading(f"2017-01-0{day} {hour:02}:00", road_temp)
        for day, hour, road_temp, _ in observations
    ]
    accidents = [
        make_accident(f"1/{day}/2017 {hour}:30")
        for day, hour, _, n in observations
        for _ in range(n)
    ]
    result_df = correlate_with_accidents(
        create_conditions_df(spark, rows),
        create_accidents_df(spark, accidents),
        max_lag_hours=1,
    )
    zero_variance_rows = [
        (*case, 4, None, None) for case in [("air", 0), ("air", 1), ("road", 1)]
    ]
    assert_same_rows(
        result_df, [("road", 0, 4, 50 / (500 * 10) ** 0.5, -1.0), *zero_variance_rows]
    )


def test_classifies_readings_by_first_matching_rule(spark, tmp_path):
    road_temps = [80.0, 31.0, 32.0, 60.0, 33.0, *[34.0] * 5, 99.0, 35.0]
    start = at("2017-01-02 20:00")
    station_names = ["Jörn", " jo\u0308rn "]
    rows = [
        make_reading(
            start + timedelta(hours=7 * n),
            road_temp,
            20.0 + n,
            station_names[n % 2],
            record_id=n,
        )
        for n, road_temp in enumerate(road_temps)
    ]
    rows += [
        rows[1],
        make_reading(start, 90.0, station="JÖRN"),
        make_reading(start, -99.99, record_id=20),
    ]
    rows += [
        make_reading(start, station=" ", record_id=21),
        make_reading(None, -99.99, record_id=22),
    ]
    # The latest correction to reading 10 makes it the sixth consecutive identical value.
    updates = [(2, 1, *rows[10][:4], 0.0, 30.0), (1, 2, *rows[10][:4], 34.0, 30.0)]
    corrections_df = literal_table(spark, updates, CONDITION_UPDATES)
    classified_df = classify_readings(create_conditions_df(spark, rows), corrections_df)
    store_clean_readings(classified_df.limit(3), str(tmp_path))
    clean_df, quarantine_df = store_clean_readings(classified_df, str(tmp_path))

    assert_same_rows(clean_df, [(*rows[n], "jörn", "clean") for n in (0, 1, 2, 4, 11)])
    expected = [
        (3, "spike"),
        (1, "duplicate"),
        (None, "duplicate"),
        (20, "fault_value"),
    ]
    expected += [(n, "stuck") for n in range(5, 11)] + [
        (21, "incomplete"),
        (22, "incomplete"),
    ]
    assert_same_rows(quarantine_df.select("record_id", "verdict"), expected)
