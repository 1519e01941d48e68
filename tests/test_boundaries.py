"""Boundary tests for individual queries, with hand-computed expected results."""

from collections.abc import Callable
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from citymetrics.operators.integrity import IntegrityError
from citymetrics.plans.ingest.hourly import WEATHER_FEED, ingest
from citymetrics.plans.networks.shapes import build_geometry_catalog
from citymetrics.plans.quality import queries as quality
from citymetrics.plans.quality.feeds import build_field_inventory
from citymetrics.plans.reports import queries as reports
from citymetrics.schemas import TRAFFIC, VERTICES, WEATHER
from citymetrics.session import JSON_SETTINGS
from citymetrics.sources.csv_sets import read_csv_set
from citymetrics.sources.staging import STAGED_WEATHER
from tests.comparing import to_tuples
from tests.rows import (
    make_df,
    observation,
    reading,
    make_request,
    make_request_df,
    road_id,
    make_traffic_response,
    vertex,
    make_weather_response,
)


@pytest.fixture
def run(spark, tmp_path) -> Callable[..., DataFrame]:
    def run_query(query, weather=(), traffic=(), vertices=()) -> DataFrame:
        for layout, rows in (
            (WEATHER, weather),
            (TRAFFIC, traffic),
            (VERTICES, vertices),
        ):
            table = make_df(spark, layout.schema, rows).toArrow()
            pq.write_table(table, tmp_path / f"{layout.table}.parquet")
        return query(spark, str(tmp_path))

    return run_query


def test_wind_rose_sector_boundaries(run):
    winds = [
        (0.49, 90),
        (0.5, 22),
        (1, 23),
        (1, 337),
        (1, 338),
        (2, 360),
        (1, 361),
        (-1, 0),
    ]
    wind_rose_df = run(
        reports.wind_rose,
        [reading(wind_speed=speed, wind_deg=deg) for speed, deg in winds],
    )
    assert sorted(to_tuples(wind_rose_df, "sector", "readings", "avg_wind_speed")) == [
        ("N", 3, Decimal("1.16")),
        ("NE", 1, 1),
        ("NW", 1, 1),
        ("calm", 1, Decimal("0.49")),
    ]


def test_transitions_require_adjacent_buckets_with_descriptions(run):
    conditions = {0: "fog", 3: "fog", 6: "rain", 12: "fog", 15: None, 18: "rain"}
    rows = [
        reading(f"2025-03-01 {h:02}:00", weather_description=condition)
        for h, condition in conditions.items()
    ]
    assert sorted(to_tuples(run(reports.condition_transitions, rows))) == [
        ("XA", "fog", "fog", 1, 0.5),
        ("XA", "fog", "rain", 1, 0.5),
    ]


def test_incident_requires_eight_peers_and_speed_below_sixty_percent(run):
    speeds = [59, 60, 90, 100, 110, 110, 110, 110]
    traffic = [observation(number, speed=speed) for number, speed in enumerate(speeds)]
    traffic += [
        observation(10 + n, speed=100 if n else 1, frc="FRC2") for n in range(7)
    ]
    traffic.append(observation(17, speed=0, frc="FRC2", roadclosure=True))
    incidents = run(
        reports.traffic_incidents, traffic=traffic, vertices=map(vertex, range(18))
    )
    assert to_tuples(incidents, "id", "usual_speed", "peers") == [(road_id(0), 100, 8)]


def test_rows_extracted_at_or_after_midnight_are_late(run):
    before = "2025-03-01 23:59:59.999999"
    midnight = "2025-03-02 00:00"
    fetches = [
        ("A", 1, before),
        ("A", 1.1, midnight),
        ("B", 1, None),
        ("B", 1.2, midnight),
    ]
    fetches += [("C", 1, midnight), ("D", 1, before)]
    rows = [
        reading(temperature=t, city_name=city, extracted=extracted_at)
        for city, t, extracted_at in fetches
    ]
    assert sorted(
        to_tuples(run(quality.late_row_fact_drift, rows), "city_name", "effect")
    ) == [("A", "same"), ("B", "changed"), ("C", "missing")]


def test_staged_rows_are_classified_by_first_failed_check(run):
    weather = [reading(None, country=None), reading(country=None), reading(country="")]
    traffic = [
        observation(1, None, city=None),
        observation(2),
        observation(3),
        observation(4),
    ]
    vertices = [vertex(1), vertex(3, latitude=None), vertex(4), vertex(5), vertex(None)]
    counts = run(quality.staging_row_accounting, weather, traffic, vertices)
    assert sorted(to_tuples(counts, "source_table", "status", "row_count")) == [
        *[
            (VERTICES.table, status, 1)
            for status in ("no_parent", "orphan", "time_mismatch")
        ],
        (VERTICES.table, "usable", 2),
        *[
            (TRAFFIC.table, status, 1)
            for status in ("no_position", "no_time", "no_vertices", "usable")
        ],
        *[(WEATHER.table, status, 1) for status in ("no_key", "no_time", "usable")],
    ]


def test_field_inventory_handles_deep_nesting_and_long_keys(spark):
    key = "k" * 50_001
    payloads = [
        '{"a":' * 1001 + "1" + "}" * 1001,
        f'{{"{key}": 1}}',
        '{"b": NaN}',
        '{"c": 1} 2',
    ]
    requests = make_request_df(
        spark, *(make_request(*args) for args in enumerate(payloads))
    )
    paths = {
        path
        for (path,) in to_tuples(
            build_field_inventory({"weather": requests}), "json_path"
        )
    }
    assert paths == {key, *(".".join("a" * depth) for depth in range(1, 1002))}


def test_ingest_accepts_duplicate_json_keys_and_restores_session_config(
    spark, staging, settings
):
    settings(dict.fromkeys(JSON_SETTINGS, "false"))
    payload = '{"id": 1, ' + make_weather_response(id="2")[1:]
    ingest(WEATHER_FEED, make_request_df(spark, make_request(1, payload)), staging)
    assert to_tuples(staging.read(STAGED_WEATHER), "city_id") == [(2,)]
    assert {spark.conf.get(name) for name in JSON_SETTINGS} == {"false"}


def test_csv_read_fails_on_malformed_value_in_unused_column(spark, tmp_path):
    (tmp_path / "rows.csv").write_text("name,humidity\nAville,zz\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED_RECORD"):
        read_csv_set(spark, str(tmp_path), "name string, humidity int").count()


def test_geometry_catalog_rejects_partial_request_log(spark, warehouse):
    first, second = (make_request(number, make_traffic_response()) for number in (1, 2))
    build_geometry_catalog(make_request_df(spark, first), warehouse)
    catalog = build_geometry_catalog(make_request_df(spark, first, second), warehouse)
    with pytest.raises(IntegrityError):
        build_geometry_catalog(make_request_df(spark, second), warehouse)
    assert to_tuples(catalog, "requests") == [(2,)]
