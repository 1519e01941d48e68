from datetime import date
from decimal import Decimal
from unittest.mock import Mock

import pytest

from citymetrics.functions.times import DAY, THREE_HOURS, utc
from citymetrics.plans.facts import backfill, flows, traffic_jobs, weather_jobs
from citymetrics.plans.facts.traffic import (
    TRAFFIC_DAILY,
    assign_segments,
    aggregate_segment_facts,
    aggregate_vertex_weighted_facts,
)
from citymetrics.plans.facts.weather import (
    WEATHER_3H,
    WEATHER_DAILY,
    daily_facts,
    build_three_hour_facts,
)
from citymetrics.plans.ingest.table_loads import (
    bootstrap_traffic_history,
    bootstrap_weather_history,
    append_traffic,
)
from citymetrics.sources.keyed import KeyedTable
from citymetrics.sources.staging import STAGED_WEATHER
from citymetrics.sources.tables import read_roads
from tests.comparing import to_multiset, list_data_files, to_tuples
from tests.rows import (
    observation,
    reading,
    make_request,
    make_request_df,
    make_traffic_response,
    make_traffic_df,
    vertex,
    make_vertex_df,
    make_weather_response,
    make_weather_df,
)

FIRST, SECOND, THIRD = (date(2025, 3, day) for day in (1, 2, 3))
EARLY, LATE = utc("2025-04-01"), utc("2025-04-02")


def test_weather_facts_match_hand_computed_values(spark):
    common_fields = {
        "temp_min": 8.88,
        "temp_max": 11.1,
        "wind_speed": 9.839,
        "visibility": 10000,
        "weather_description": "thin cloud",
        "sunrise_utc": f"{FIRST} 05:12",
        "sunset_utc": f"{FIRST} 16:37",
    }
    duplicate = reading(f"{FIRST} 20:40", 10.49, humidity=80, **common_fields)
    weather_df = make_weather_df(
        spark,
        duplicate,
        duplicate,
        reading(f"{FIRST} 20:41", 10.49, humidity=81, **common_fields),
    )
    temp, wind = Decimal("10.4"), Decimal("9.83")
    assert to_tuples(build_three_hour_facts(weather_df)) == [
        (
            "XA",
            "Aville",
            utc(f"{FIRST} 18:00"),
            temp,
            Decimal("80.3"),
            "thin cloud",
            wind,
            10000,
            3,
        )
    ]
    assert to_tuples(daily_facts(weather_df)) == [
        ("XA", "Aville", FIRST, temp, Decimal("8.88"), Decimal("11.1"), 80, wind, 10000)
    ]


@pytest.mark.parametrize("job", [weather_jobs.run_three_hourly, weather_jobs.run_daily])
def test_weather_rollup_recomputes_only_run_date(spark, warehouse, job):
    existing_rows = [
        reading(f"{FIRST} 23:59:59", 1),
        reading(f"{SECOND} 00:00", 1),
        reading(f"{SECOND} 00:00", 5, country="XB"),
    ]
    job(make_weather_df(spark, *existing_rows), warehouse, run_time=EARLY)
    combined_df = make_weather_df(
        spark,
        *existing_rows,
        reading(f"{FIRST} 23:00", 3),
        reading(f"{SECOND} 01:00", 3),
    )
    for _ in range(2):
        facts = job(combined_df, warehouse, SECOND, LATE)
        assert sorted(to_tuples(facts, "avg_temp", "load_timestamp")) == [
            (1, EARLY),
            (2, LATE),
            (5, LATE),
        ]


def test_gated_rollup_defers_day_until_final_load_arrives(spark, staging, warehouse):
    staging.append(
        {STAGED_WEATHER: make_weather_df(spark, reading(f"{SECOND} 22:59:59", 4))}
    )
    result = weather_jobs.run_daily_gated(
        staging.read(STAGED_WEATHER), warehouse, SECOND
    )
    assert result.facts.isEmpty()
    assert to_tuples(result.held_back) == [("XA", "Aville", SECOND)]

    stale_fetch = reading(f"{FIRST} 12:00", 9, extracted=f"{SECOND} 23:00")
    staging.append({STAGED_WEATHER: make_weather_df(spark, stale_fetch)})
    result = weather_jobs.run_daily_gated(
        staging.read(STAGED_WEATHER), warehouse, SECOND
    )
    assert to_tuples(result.facts, "record_date", "avg_temp") == [(SECOND, 4)]
    assert result.held_back.isEmpty()


def test_late_rows_refresh_affected_buckets_or_days(spark, warehouse):
    existing_df = make_weather_df(
        spark,
        reading(f"{FIRST} 09:00", 1),
        reading(f"{FIRST} 23:00", 2),
        reading(f"{SECOND} 09:00", 7),
    )
    late_df = make_weather_df(
        spark, reading(f"{FIRST} 23:55", 4, extracted=f"{SECOND} 00:01")
    )
    weather_jobs.run_three_hourly(existing_df, warehouse, run_time=EARLY)

    for _ in range(2):
        facts = weather_jobs.refresh_buckets(
            existing_df.union(late_df), late_df, warehouse, LATE
        )
        assert sorted(to_tuples(facts, "avg_temp", "load_timestamp")) == [
            (1, EARLY),
            (3, LATE),
            (7, EARLY),
        ]
    facts, days = weather_jobs.refresh_affected_days(
        existing_df.union(late_df), late_df, warehouse, LATE
    )
    assert days == [FIRST]
    assert sorted(to_tuples(facts, "avg_temp", "load_timestamp")) == [
        (1, LATE),
        (3, LATE),
        (7, EARLY),
    ]


@pytest.mark.parametrize("most_broadcast_keys", [0, 10])
def test_bucket_refresh_result_is_independent_of_broadcast_threshold(
    spark, warehouse, monkeypatch, most_broadcast_keys
):
    monkeypatch.setattr(weather_jobs, "MOST_BROADCAST_KEYS", most_broadcast_keys)
    new_df = make_weather_df(spark, reading(temperature=4), reading(None))
    existing_df = make_weather_df(
        spark, reading(temperature=2), reading(temperature=9, city_name="Bville")
    )
    assert weather_jobs.refresh_buckets(
        existing_df, new_df.limit(0), warehouse
    ).isEmpty()
    facts = weather_jobs.refresh_buckets(existing_df.union(new_df), new_df, warehouse)
    assert to_tuples(facts, "city_name", "avg_temp") == [("Aville", 3)]


def test_backfill_resumes_without_rewriting_completed_days(
    spark, warehouse, monkeypatch
):
    weather_df = make_weather_df(
        spark,
        *[
            reading(f"{day} {hour}:00")
            for day in (FIRST, SECOND, THIRD)
            for hour in (10, 20)
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        fail_on_second_day = Mock(
            side_effect=[daily_facts(weather_df.limit(2)), OSError]
        )
        patch.setattr(weather_jobs, "daily_facts", fail_on_second_day)
        backfill.run_backfill(weather_df, warehouse, days_per_step=1)
    completed_files = {
        file for file in list_data_files(warehouse) if str(FIRST) in file
    }

    assert backfill.run_backfill(weather_df, warehouse) == [SECOND, THIRD]
    assert backfill.run_backfill(weather_df, warehouse) == []
    assert len(completed_files) == 2 and completed_files <= list_data_files(warehouse)
    assert sorted(to_tuples(backfill.backfill_report(spark, warehouse))) == [
        (FIRST, 1, 2, 2, 1),
        (SECOND, 2, 2, 2, 1),
        (THIRD, 2, 2, 2, 1),
    ]


def test_segment_facts_count_per_observation_and_weighted_facts_per_vertex(spark):
    observations = make_traffic_df(
        spark,
        observation(1, speed=10, roadclosure=True),
        observation(2, speed=50),
        observation(3),
    )
    vertices = make_vertex_df(spark, vertex(1), vertex(1), vertex(1), vertex(2))
    measures = ("avg_speed", "road_closure_occurances", "avg_confidence")
    assert to_tuples(
        aggregate_segment_facts(assign_segments(observations, vertices)), *measures
    ) == [(30, 1, None)]
    assert to_tuples(
        aggregate_vertex_weighted_facts(observations, vertices), *measures
    ) == [(20, 3, None)]


@pytest.mark.parametrize(
    "job", [traffic_jobs.run_segment_rollup, traffic_jobs.run_vertex_weighted_rollup]
)
def test_traffic_run_date_includes_vertices_with_mismatched_timestamps(
    spark, staging, warehouse, job
):
    observations = make_traffic_df(
        spark, observation(1, f"{FIRST} 10:00"), observation(2, f"{SECOND} 10:00")
    )
    vertices = make_vertex_df(
        spark,
        vertex(1),
        vertex(2, 10, extracted=None),
        vertex(2, 12, extracted=f"{THIRD}"),
    )
    bootstrap_traffic_history(observations, vertices, staging)
    for input_dfs in ((observations, vertices), read_roads(spark, staging.folder.path)):
        assert to_tuples(
            job(*input_dfs, warehouse, SECOND), "record_date", "rough_latitude"
        ) == [(utc(f"{SECOND}"), 11)]


def test_incremental_snapshots_match_backfill(spark, tmp_path):
    times = [f"{FIRST} 20:59:59", f"{FIRST} 21:00", f"{SECOND} 00:00"]
    observations = make_traffic_df(
        spark,
        *[observation(number, time, 10 * number) for number, time in enumerate(times)],
    )
    vertices = make_vertex_df(spark, *map(vertex, range(3)))
    for run_time in (f"{FIRST} 21:00", f"{SECOND} 00:00", f"{SECOND} 00:00"):
        snapshots = traffic_jobs.take_snapshot(
            observations, vertices, str(tmp_path / "runs"), utc(run_time)
        )
    assert sorted(to_tuples(snapshots, "avg_speed")) == [(0,), (5,)]
    assert to_multiset(snapshots) == to_multiset(
        traffic_jobs.backfill_snapshots(
            observations, vertices, str(tmp_path / "all"), [FIRST]
        )
    )


def test_weather_flow_rerun_recovers_from_failure_after_ingest(
    spark, staging, warehouse, monkeypatch
):
    bootstrap_weather_history(
        make_weather_df(
            spark, reading(f"{FIRST} 12:00", 1), reading(f"{SECOND} 12:00", 2)
        ),
        staging,
    )
    assert flows.run_weather_flow(make_request_df(spark), staging, warehouse) == [
        FIRST,
        SECOND,
    ]

    observed_epoch = str(int(utc(f"{SECOND} 13:00").timestamp()))
    payload = make_weather_response(
        name='"Aville"', sys='{"country": "XA"}', main='{"temp": 4}', dt=observed_epoch
    )
    requests = make_request_df(spark, make_request(1, payload))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(weather_jobs, "daily_facts", Mock(side_effect=OSError))
        flows.run_weather_flow(requests, staging, warehouse)

    assert flows.run_weather_flow(requests, staging, warehouse) == [SECOND]
    assert flows.run_weather_flow(requests, staging, warehouse) == []
    for table in (WEATHER_3H, WEATHER_DAILY):
        assert sorted(
            to_tuples(KeyedTable(spark, warehouse, table).read(), "avg_temp")
        ) == [(1,), (3,)]


def test_traffic_flow_counts_each_request_once(spark, staging, warehouse):
    first, second = (
        make_request(number, make_traffic_response(currentSpeed=speed))
        for number, speed in ((1, 10), (2, 40))
    )
    flows.run_traffic_flow(make_request_df(spark, first), staging, warehouse)
    flows.run_traffic_flow(make_request_df(spark, first, second), staging, warehouse)
    assert to_tuples(
        KeyedTable(spark, warehouse, TRAFFIC_DAILY).read(), "avg_speed"
    ) == [(25,)]


def test_traffic_flow_deletes_stale_fact_when_late_vertex_changes_key(
    spark, staging, warehouse
):
    observations = make_traffic_df(spark, observation(1))
    no_requests = make_request_df(spark)
    append_traffic(observations, make_vertex_df(spark, vertex(1, 10)), staging, "first")
    flows.run_traffic_flow(no_requests, staging, warehouse)
    append_traffic(
        make_traffic_df(spark), make_vertex_df(spark, vertex(1, 12)), staging, "late"
    )
    assert flows.run_traffic_flow(no_requests, staging, warehouse) == [FIRST]
    assert to_tuples(
        KeyedTable(spark, warehouse, TRAFFIC_DAILY).read(), "rough_latitude"
    ) == [(11,)]


@pytest.mark.parametrize("grain", [DAY, THREE_HOURS])
def test_rollup_rerun_deletes_stale_fact_when_late_vertex_changes_key(
    spark, warehouse, grain
):
    affected_row = observation(1, roadclosure=True)
    unaffected_rows = [
        observation(2, city="Elsewhere"),
        observation(3, f"{SECOND} 12:00"),
    ]
    vertices = make_vertex_df(spark, *map(vertex, (1, 2, 3)))
    run_rollup = traffic_jobs.run_segment_rollup
    run_rollup(
        make_traffic_df(spark, affected_row, *unaffected_rows),
        vertices,
        warehouse,
        None,
        EARLY,
        grain,
    )

    vertices = vertices.union(make_vertex_df(spark, vertex(1, 12)))
    facts = run_rollup(
        make_traffic_df(spark, affected_row), vertices, warehouse, FIRST, LATE, grain
    )
    assert to_multiset(
        facts, "city", "rough_latitude", "road_closure_occurances", "load_timestamp"
    ) == {
        ("Aville", 11, 1, LATE): 1,
        ("Elsewhere", 10, None, EARLY): 1,
        ("Aville", 10, None, EARLY): 1,
    }
