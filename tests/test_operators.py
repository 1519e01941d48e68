"""Compare generic operators with brute-force results, using low limits to cover every code path."""

import itertools
import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col

from citymetrics.functions.times import utc
from citymetrics.operators.asof import asof_join
from citymetrics.operators.components import connected_components
from citymetrics.operators.integrity import (
    foreign_key_violations,
    primary_key_violations,
)
from citymetrics.operators.ordering import find_runs, with_row_number
from citymetrics.operators.proximity import SpatialGrid, place
from citymetrics.operators.quantiles import exact_quantiles
from citymetrics.operators.shortest_paths import shortest_paths
from tests import brute_force
from tests.comparing import to_multiset, to_tuples
from tests.rows import make_df


@pytest.fixture
def draw() -> random.Random:
    return random.Random(7)


def random_skewed_key(rng: random.Random) -> str | None:
    return rng.choice(["hot"] * 6 + ["a", "z", "", None])


def group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def test_row_numbers_are_consecutive_across_partitions_with_duplicates(
    spark, many_partitions, draw
):
    rows = [
        (random_skewed_key(draw), draw.choice([5, 5, 5, None, draw.randrange(99)]))
        for _ in range(900)
    ]
    numbered_df = with_row_number(
        make_df(spark, "key string, value int", rows),
        ["key"],
        [asc_nulls_last("value")],
        "n",
    )
    assert to_multiset(numbered_df) == Counter(
        (key, value, row_number)
        for key, values in group_by_key(rows).items()
        for row_number, value in enumerate(
            sorted(values, key=lambda value: (value is None, value)), start=1
        )
    )


@pytest.mark.parametrize("flip_chance", [0.004, 0.5])
def test_runs_are_merged_across_partitions(spark, many_partitions, draw, flip_chance):
    states = itertools.accumulate(draw.random() < flip_chance for _ in range(900))
    rows = [
        (random_skewed_key(draw), time, state % 2) for time, state in enumerate(states)
    ]
    expected = Counter()
    for key, points in group_by_key(
        (key, (time, state)) for key, time, state in rows
    ).items():
        runs = [
            (state, [time for time, _ in run])
            for state, run in itertools.groupby(points, lambda point: point[1])
        ]
        next_starts = [times[0] for _, times in runs[1:]] + [None]
        for run_number, ((state, times), next_start) in enumerate(
            zip(runs, next_starts), start=1
        ):
            expected[
                key, state, run_number, times[0], times[-1], next_start, len(times)
            ] += 1
    assert (
        to_multiset(
            find_runs(
                make_df(spark, "key string, time int, state int", rows),
                ["key"],
                "time",
                "state",
            )
        )
        == expected
    )


@pytest.mark.parametrize("bin_width", [1, 7, 10_000])
def test_quantiles_are_exact_for_any_bin_width(spark, draw, bin_width):
    rows = [
        (random_skewed_key(draw), draw.choice([0, draw.randrange(-50, 50)]))
        for _ in range(700)
    ] + [("one", 3)]
    percentiles = {"p1": 1, "p50": 50, "p95": 95, "p100": 100}
    df = make_df(spark, "key string, value int", rows)
    quantiles_df = exact_quantiles(
        df, ["key"], "value", percentiles, count="n", bin_width=bin_width
    )
    assert to_multiset(quantiles_df) == Counter(
        (
            key,
            len(group),
            *(
                sorted(group)[math.ceil(len(group) * p / 100) - 1]
                for p in percentiles.values()
            ),
        )
        for key, group in group_by_key(rows).items()
    )


@pytest.mark.parametrize("events_per_task", [3, 10_000])
def test_asof_join_finds_latest_reading_with_or_without_salting(
    spark, draw, events_per_task
):
    tolerance = timedelta(minutes=10)

    def random_timestamp():
        return (
            None
            if draw.random() < 0.05
            else utc("1970-01-01") + timedelta(minutes=draw.randrange(-150, 150))
        )

    events = [(random_skewed_key(draw), random_timestamp()) for _ in range(600)]
    readings = {
        (random_skewed_key(draw), random_timestamp()): draw.choice(
            [None, draw.random()]
        )
        for _ in range(60)
    }

    def find_latest_reading(key, time):
        times = [
            ts
            for reading_key, ts in readings
            if key is not None and reading_key == key and time and ts
        ]
        latest = max(
            (ts for ts in times if time - tolerance <= ts <= time), default=None
        )
        return (latest, readings[key, latest]) if latest else (None, None)

    joined_df = asof_join(
        make_df(spark, "key string, time timestamp", events),
        make_df(
            spark,
            "key string, at timestamp, value double",
            [(*key, value) for key, value in readings.items()],
        ),
        ["key"],
        "time",
        "at",
        tolerance,
        events_per_task,
    )
    assert to_multiset(joined_df) == Counter(
        (*event, *find_latest_reading(*event)) for event in events
    )


@pytest.mark.parametrize("links_per_task", [150, 1_000_000])
def test_connected_components_handles_long_chains_hubs_and_isolated_nodes(
    spark, draw, links_per_task
):
    nodes = [f"n{i}" for i in range(1500)]
    draw.shuffle(nodes)
    chain = list(itertools.pairwise(nodes[:800]))
    star = [(nodes[800], node) for node in nodes[801:1200]]
    random_edges = [
        (draw.choice(nodes[1200:]), draw.choice(nodes[1200:])) for _ in range(150)
    ]
    edges = [*chain, *star, *star, *random_edges, ("é", "é"), ("", "\U00020bb7")]
    components_df = connected_components(
        make_df(spark, "a string, b string", edges), links_per_task
    )
    assert to_multiset(components_df) == Counter(
        (node, min(members))
        for members in brute_force.components(edges)
        for node in members
    )


@pytest.mark.parametrize("edges_per_region", [45, 10_000])
def test_shortest_paths_cross_regions_but_not_graphs(spark, draw, edges_per_region):
    def random_weighted_edges() -> list[tuple]:
        pairs = [
            (node, node + offset)
            for node in range(40)
            for offset in (1, *draw.choices(range(-2, 5), k=2))
        ]
        return [
            (f"{a:03}", f"{b:03}", Decimal(draw.randrange(10**7)).scaleb(-6))
            for a, b in pairs
        ]

    graphs = {
        "east": random_weighted_edges(),
        "west": [*random_weighted_edges(), ("900", "001", Decimal(1))],
    }
    edges = [
        (graph, *edge) for graph, graph_edges in graphs.items() for edge in graph_edges
    ]
    costs_df = shortest_paths(
        make_df(
            spark,
            "graph string, source string, target string, cost decimal(18,6)",
            edges,
        ),
        make_df(
            spark, "graph string, node string", [(graph, "001") for graph in graphs]
        ),
        col("source"),
        edges_per_region,
    )
    expected = [
        (graph, *node_cost)
        for graph, graph_edges in graphs.items()
        for node_cost in brute_force.shortest_path_costs(graph_edges, "001").items()
    ]
    assert len(expected) > 60
    assert to_multiset(costs_df) == Counter(expected)


def random_clustered_positions(
    rng: random.Random, count: int
) -> list[tuple[Decimal, Decimal]]:
    """Generate (lat, lon) pairs clustered around a town, the antimeridian and the North Pole."""
    clusters = [
        (48, 11, 0.02, 0.02),
        (48.2, 11.4, 0.3, 0.3),
        (-20, 180, 0.5, 0.5),
        (89.7, 0, 0.3, 180),
    ]
    positions = set()
    for lat, lon, lat_spread, lon_spread in clusters * (count // len(clusters)):
        wrapped_lon = (lon + rng.uniform(-lon_spread, lon_spread) + 180) % 360 - 180
        positions.add(
            (
                Decimal(f"{lat + rng.uniform(-lat_spread, lat_spread):.4f}"),
                Decimal(f"{wrapped_lon:.4f}"),
            )
        )
    return sorted(positions)


def make_places_df(spark, positions, col_name: str):
    return make_df(spark, "lat decimal(18,6), lon decimal(18,6)", positions).select(
        place("lat", "lon").alias(col_name)
    )


@pytest.mark.parametrize("places_per_cube", [25, 10_000])
def test_grid_patches_cover_each_neighbour_exactly_once(spark, draw, places_per_cube):
    positions = random_clustered_positions(draw, 240)
    grid = SpatialGrid(make_places_df(spark, positions, "place"), 50, places_per_cube)
    cover_df = grid.cover(make_places_df(spark, positions, "probe"))
    members = group_by_key(
        (patch, tuple(point.values())) for point, patch in to_tuples(grid.patches())
    )
    probe_patches = [
        (tuple(probe.values()), patch) for probe, patch in to_tuples(cover_df)
    ]

    expected = Counter(
        (a, b)
        for a in positions
        for b in positions
        if brute_force.distance_km(a, b) <= 50
    )
    assert (
        Counter(
            (probe, member)
            for probe, patch in probe_patches
            for member in members[patch]
        )
        == expected
    )
    if places_per_cube < len(positions):
        assert len(probe_patches) < len(expected) / 2


@pytest.mark.parametrize("places_per_cube", [25, 10_000])
def test_grid_candidates_include_nearest_neighbour(spark, draw, places_per_cube):
    positions = random_clustered_positions(draw, 240)
    probes = [*random_clustered_positions(draw, 80), (Decimal(0), Decimal(0))]
    grid = SpatialGrid(make_places_df(spark, positions, "place"), 10, places_per_cube)
    nearest_df = (
        grid.nearest(make_places_df(spark, probes, "probe"))
        .groupBy("probe")
        .agg(F.min("distance_km"))
    )
    min_distances = {
        probe: min(brute_force.distance_km(probe, other) for other in positions)
        for probe in probes
    }
    assert {
        tuple(probe.values()): km for probe, km in to_tuples(nearest_df)
    } == pytest.approx({probe: km for probe, km in min_distances.items() if km <= 10})


def test_detects_primary_and_foreign_key_violations(spark):
    incoming_df = make_df(
        spark,
        "id string",
        [("new",), ("twice",), ("twice",), ("old",), ("old",), (None,)],
    )
    existing_df = make_df(spark, "id string", [("old",), ("old",), (None,)])
    assert set(to_tuples(primary_key_violations(incoming_df, ["id"], existing_df))) == {
        ("twice", "repeated", 2),
        ("old", "already_stored", 2),
        (None, "null_key", 1),
    }
    assert sorted(
        to_tuples(foreign_key_violations(incoming_df, "id", existing_df))
    ) == [("new", 1), ("twice", 2)]
