"""Test reports on small inputs against hand-calculated results."""

import random
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest

from citymetrics.functions.times import utc
from citymetrics.plans.quality.expected_sql import NEIGHBOUR_TEMPERATURE_CHECK
from citymetrics.plans.quality.staged_rows import find_poll_gaps
from citymetrics.plans.quality.temperatures import compare_with_neighbours
from citymetrics.plans.reports.expected_sql import SEGMENT_NEAREST_STATION
from citymetrics.plans.reports.roads import find_closure_episodes
from citymetrics.plans.reports.temperatures import (
    find_frost_spells,
    resample_hourly,
    compute_rolling_summary,
)
from citymetrics.plans.reports.weather_and_traffic import find_nearest_stations
from citymetrics.sources.tables import read_vertices, read_weather
from tests.comparing import assert_same_table, run_sql, count_shuffled_rows, to_tuples
from tests.rows import (
    observation,
    reading,
    make_traffic_df,
    vertex,
    make_vertex_df,
    make_weather_df,
)


def test_rolling_window_includes_end_and_excludes_start(spark):
    series = [
        ("01 06:00", 30),
        ("01 06:00:01", -1),
        ("01 06:00:01", -2),
        ("02 06:00", -1),
    ]
    weather_df = make_weather_df(
        spark, *[reading(f"2025-03-{time}", value) for time, value in series]
    )
    windows = to_tuples(
        compute_rolling_summary(weather_df).orderBy("observed_at"),
        "readings",
        "avg_temp",
    )
    assert windows == [(1, 30), (3, 9), (3, Decimal("-1.3"))]


def test_rolling_summary_handles_subsecond_timestamps(spark):
    rng = random.Random(7)
    window_length = timedelta(seconds=2.5)
    series = [
        (
            utc("2025-03-01") + timedelta(seconds=rng.randrange(90) / 10),
            rng.randrange(-30, 30),
        )
        for _ in range(150)
    ]
    expected = set()
    for end, _ in series:
        values = [value for time, value in series if end - window_length < time <= end]
        mean = Decimal(int(Fraction(10 * sum(values), len(values)))) / 10
        expected.add((end, len(values), mean, min(values), max(values)))

    summary_df = compute_rolling_summary(
        make_weather_df(spark, *[reading(*row) for row in series]), window_length
    )
    columns = ["observed_at", "readings", "avg_temp", "low_temp", "high_temp"]
    assert sorted(to_tuples(summary_df, *columns)) == sorted(expected)


@pytest.mark.parametrize("rows_per_block", [0, 60])
def test_rolling_summary_is_unchanged_when_skewed_blocks_are_split(
    spark, rows_per_block
):
    rng = random.Random(11)
    window_length = timedelta(seconds=2.5)
    start = utc("1969-12-31 23:59:55")
    series = [
        (
            city,
            start + timedelta(seconds=rng.randrange(90) / 10),
            rng.randrange(-300, 300),
        )
        for city in ["Aville"] * 150 + ["Bville"] * 12
    ]
    expected = set()
    for city, end, _ in series:
        values = [
            value
            for row_city, time, value in series
            if row_city == city and end - window_length < time <= end
        ]
        mean = Decimal(int(Fraction(10 * sum(values), len(values)))) / 10
        expected.add(("XA", city, end, len(values), mean, min(values), max(values)))

    weather_df = make_weather_df(
        spark, *[reading(*row, city_name=city) for city, *row in series]
    )
    assert sorted(
        to_tuples(compute_rolling_summary(weather_df, window_length, rows_per_block))
    ) == sorted(expected)


def test_rolling_summary_shuffles_each_reading_about_three_times(spark):
    series = [
        reading(utc("2025-03-01") + timedelta(minutes=7 * n), n % 30)
        for n in range(1000)
    ]
    assert count_shuffled_rows(
        compute_rolling_summary(make_weather_df(spark, *series))
    ) < 3.2 * len(series)


def test_resample_hourly_only_interpolates_gaps_up_to_six_hours(spark):
    series = [("00:30", 0), ("06:30", -1), ("12:30:01", 9), ("13:00", 5)]
    weather_df = make_weather_df(
        spark, *[reading(f"2025-03-01 {time}", value) for time, value in series]
    )
    resampled = to_tuples(
        resample_hourly(weather_df), "grid_time", "temperature", "interpolated"
    )
    interpolated = ["-0.08", "-0.25", "-0.41", "-0.58", "-0.75", "-0.91"]
    assert sorted((time.hour, str(value), flag) for time, value, flag in resampled) == [
        *[(hour, value, True) for hour, value in enumerate(interpolated, start=1)],
        (13, "5.00", False),
    ]


def test_frost_spell_ends_on_thaw_or_missing_day(spark):
    daily_lows = {1: -2, 2: -2, 3: 0, 4: -1, 6: -1}
    readings = [
        reading(f"2025-03-0{day}", temp_min=low) for day, low in daily_lows.items()
    ]
    spells = to_tuples(
        find_frost_spells(make_weather_df(spark, *readings)),
        "coldest_day",
        "frost_days",
    )
    assert sorted(spells) == [
        (date(2025, 3, 1), 2),
        (date(2025, 3, 4), 1),
        (date(2025, 3, 6), 1),
    ]


def test_poll_gap_spans_midnight(spark):
    times = ["2025-03-01 21:00", "2025-03-01 22:59:59", "2025-03-02 01:00"]
    gaps_df = find_poll_gaps(make_weather_df(spark, *map(reading, times)))
    assert to_tuples(gaps_df, "gap_start", "missing_hours") == [
        (utc("2025-03-01 23:00"), 2)
    ]


def test_closure_episode_ends_only_when_road_is_reported_open(spark):
    polls = [(1, True), (1, False), (2, None), (5, True), (6, False), (7, True)]
    observations = [
        observation(i, f"2025-03-01 0{hour}:00", roadclosure=closed)
        for i, (hour, closed) in enumerate(polls)
    ]
    vertices_df = make_vertex_df(spark, *map(vertex, range(len(polls))))
    episodes_df = find_closure_episodes(
        make_traffic_df(spark, *observations), vertices_df
    )
    assert to_tuples(
        episodes_df.orderBy("closed_from"), "closed_polls", "reopened_at"
    ) == [
        (2, utc("2025-03-01 06:00")),
        (1, None),
    ]


def test_distance_reports_are_unchanged_when_grid_cells_are_split(spark, tables):
    weather_df = read_weather(spark, tables)
    vertices_df = read_vertices(spark, tables)
    neighbours_df = compare_with_neighbours(weather_df, places_per_cube=1)
    assert_same_table(
        neighbours_df.toArrow(), run_sql(NEIGHBOUR_TEMPERATURE_CHECK, tables)
    )
    stations_df = find_nearest_stations(vertices_df, weather_df, places_per_cube=1)
    assert_same_table(stations_df.toArrow(), run_sql(SEGMENT_NEAREST_STATION, tables))
