"""Compare graph queries with brute-force results on the sample tables, including edge cases."""

import itertools
import math
from collections import Counter, defaultdict
from datetime import datetime

from citymetrics.functions.times import HOUR
from citymetrics.plans.ingest.expected_sql import TRAFFIC_REQUESTS
from citymetrics.plans.networks import queries
from citymetrics.plans.networks.shapes import compute_drive_times_from_hubs
from citymetrics.schemas import EXTRACTED_AT, OBSERVED_AT
from citymetrics.sources.tables import read_traffic, read_vertices, read_weather
from tests import brute_force
from tests.comparing import to_multiset, records, run_sql, to_tuples
from tests.rows import make_request, make_request_df, make_traffic_response


def truncate_to_hour(time: datetime) -> datetime:
    return time.replace(minute=0, second=0, microsecond=0)


def points_by_id(spark, tables) -> dict[str, set]:
    points = defaultdict(set)
    for obs_id, *point in to_tuples(
        read_vertices(spark, tables), "traffic_data_id", "latitude", "longitude"
    ):
        if None not in (obs_id, *point):
            points[obs_id].add(tuple(point))
    return points


def test_road_network_components_match_brute_force(spark, tables):
    roads = points_by_id(spark, tables).values()
    expected = Counter()
    for network in brute_force.components(
        (min(road), point) for road in roads for point in road
    ):
        obs_count = sum(road <= network for road in roads)
        expected.update(
            (*point, *min(network), len(network), obs_count) for point in network
        )
    assert to_multiset(queries.road_network_components(spark, tables)) == expected


def test_congestion_clusters_match_brute_force(spark, tables):
    points = points_by_id(spark, tables)
    columns = ("id", EXTRACTED_AT, "currentspeed", "freeflowspeed")
    complete_rows = [
        row
        for row in to_tuples(read_traffic(spark, tables), *columns)
        if None not in row
    ]
    hours = {
        obs_id: truncate_to_hour(time)
        for obs_id, time, speed, free_flow in complete_rows
        if speed < free_flow / 2
    }
    speeds = {obs_id: speed for obs_id, _, speed, _ in complete_rows}
    edges = [
        (a, b)
        for a in hours
        for b in hours
        if a == b or (hours[a] == hours[b] and points[a] & points[b])
    ]
    assert to_multiset(queries.congestion_clusters(spark, tables)) == Counter(
        (
            min(cluster),
            hours[min(cluster)],
            len(cluster),
            len(set().union(*(points[obs_id] for obs_id in cluster))),
            min(map(speeds.get, cluster)),
        )
        for cluster in brute_force.components(edges)
    )


def test_precipitation_systems_match_brute_force(spark, tables):
    cells = {
        (truncate_to_hour(time), math.floor(4 * lat), math.floor(4 * lon))
        for condition, time, lat, lon in to_tuples(
            read_weather(spark, tables), "weather_main", OBSERVED_AT, "lat", "lon"
        )
        if condition in ("Rain", "Snow", "Storm") and None not in (time, lat, lon)
    }
    edges = [
        (cell, neighbour)
        for cell in cells
        for d_hour, d_lat, d_lon in itertools.product((-1, 0, 1), repeat=3)
        if (neighbour := (cell[0] + d_hour * HOUR, cell[1] + d_lat, cell[2] + d_lon))
        in cells
    ]
    assert to_multiset(queries.precipitation_systems(spark, tables)) == Counter(
        (
            *min(system),
            max(system)[0],
            len(system),
            max(Counter(hour for hour, _, _ in system).values()),
        )
        for system in brute_force.components(edges)
    )


def test_drive_times_match_brute_force(spark, tables):
    responses = run_sql(
        f"""SELECT * FROM {TRAFFIC_REQUESTS}
        WHERE http_status = 200 AND label IS NOT NULL AND len(vertices) > 0
        ORDER BY {EXTRACTED_AT}, fetch_id""",
        tables,
    )
    latest_by_segment = {
        (
            row["label"],
            tuple(row["vertices"][0].values()),
            tuple(row["vertices"][-1].values()),
        ): row
        for row in responses.to_pylist()
    }
    edges_by_city = defaultdict(list)
    for (city, start, end), row in latest_by_segment.items():
        if (
            None not in start + end
            and start != end
            and not row["roadclosure"]
            and (row["currenttraveltime"] or 0) > 0
        ):
            edges_by_city[city].append((start, end, row["currenttraveltime"]))
    expected = Counter()
    for city, edges in edges_by_city.items():
        out_degrees = Counter(start for start, _, _ in edges)
        hub = max(sorted(out_degrees), key=out_degrees.get)
        expected.update(
            (city, *junction, cost)
            for junction, cost in brute_force.shortest_path_costs(edges, hub).items()
        )
    assert to_multiset(queries.road_travel_times(spark, tables)) == expected


def test_road_closed_at_latest_poll_forces_detour(spark):
    a, b, c = (1, 1), (2, 2), (3, 3)
    responses = [
        make_traffic_response([a, c], currentTravelTime=5),
        make_traffic_response([a, (None, 9), b], currentTravelTime=4),
        make_traffic_response([b, c], currentTravelTime=4.5, currentSpeed="slow"),
        make_traffic_response([a, c], currentTravelTime=5, roadClosure=True),
    ]
    requests_df = make_request_df(
        spark, *[make_request(i, response) for i, response in enumerate(responses)]
    )
    drive_times = {
        row["latitude"]: row["travel_seconds"]
        for row in records(compute_drive_times_from_hubs(requests_df))
    }
    assert drive_times == {1: 0, 2: 4, 3: 8.5}
