"""Road geometry and routing. Both need vertex order, which only the raw API responses preserve."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    expr,
    lit,
    size,
    struct,
    zip_with,
)

from citymetrics.functions.geo import (
    format_degrees,
    great_circle_km,
    parse_point,
    format_point,
    z_order,
)
from citymetrics.functions.roads import is_open
from citymetrics.operators.integrity import IntegrityError, has_no_nulls
from citymetrics.operators.ranking import first_per_group
from citymetrics.operators.shortest_paths import shortest_paths
from citymetrics.operators.spreading import repartition_if_small
from citymetrics.schemas import EXTRACTED_AT
from citymetrics.session import JSON_SETTINGS, temporary_settings
from citymetrics.sources.answers import HTTP_OK, parse_segments
from citymetrics.sources.keyed import KeyedTable, TableDefinition, partition_by_hash
from citymetrics.sources.scratch import materialize, working_copy

GEOMETRY_CATALOG = TableDefinition(
    name="segment_geometry_catalog",
    schema="""
        polyline string, vertex_count int, length_m double, requests bigint, first_seen timestamp,
        last_seen timestamp
    """,
    keys=["polyline"],
    partitioning=partition_by_hash(["polyline"], shards=4),
)


def _parse_successful_requests(requests: DataFrame) -> DataFrame:
    return parse_segments(
        repartition_if_small(requests.filter(col("http_status") == HTTP_OK))
    )


def aggregate_distinct_shapes(requests: DataFrame) -> DataFrame:
    """Return distinct complete road shapes with length and request stats. Direction matters."""
    is_complete = (
        "forall(vertices, vertex -> vertex.latitude + vertex.longitude IS NOT NULL)"
    )
    # Group on the condition instead of filtering, so each response's vertices are converted once.
    shape = expr(f"if(size(vertices) > 0 AND {is_complete}, vertices, NULL)")
    leg_lengths_km = zip_with(
        expr("slice(vertices, 1, size(vertices) - 1)"),
        expr("slice(vertices, 2, size(vertices))"),
        lambda start, end: great_circle_km(
            start.latitude, start.longitude, end.latitude, end.longitude
        ),
    )
    point = format_point(
        format_degrees("vertex.latitude"), format_degrees("vertex.longitude")
    )
    return (
        _parse_successful_requests(requests)
        .groupBy(shape.alias("vertices"))
        .agg(
            count(shape).alias("requests"),
            F.min(EXTRACTED_AT).alias("first_seen"),
            F.max(EXTRACTED_AT).alias("last_seen"),
        )
        .filter("requests > 0")
        .select(
            expr(f"array_join(transform(vertices, vertex -> {point}), ';')").alias(
                "polyline"
            ),
            size("vertices").alias("vertex_count"),
            aggregate(leg_lengths_km, lit(0.0), lambda acc, km: acc + 1000 * km).alias(
                "length_m"
            ),
            "requests",
            "first_seen",
            "last_seen",
        )
    )


def build_geometry_catalog(requests: DataFrame, warehouse_path: str) -> DataFrame:
    """Upsert the deduplicated shapes from a request log and return the catalog.

    Totals are recomputed from the full log. A partial log that would reduce a stored shape's
    totals raises `IntegrityError` and leaves the catalog unchanged.
    """
    catalog = KeyedTable(requests.sparkSession, warehouse_path, GEOMETRY_CATALOG)
    has_missing_requests = """new.requests < old.requests OR new.first_seen > old.first_seen
        OR new.last_seen < old.last_seen"""
    with (
        temporary_settings(requests.sparkSession, JSON_SETTINGS),
        working_copy(aggregate_distinct_shapes(requests), "shapes") as shapes,
    ):
        matched_shapes = shapes.alias("new").join(
            catalog.read().alias("old"), "polyline"
        )
        if not matched_shapes.filter(has_missing_requests).isEmpty():
            raise IntegrityError(
                "The log lacks requests that the catalog has already counted"
            )
        catalog.upsert(shapes, check_keys=False)
    return catalog.read()


def _build_open_road_edges(requests: DataFrame) -> DataFrame:
    """Build directed edges between junctions for roads that are open in their latest response."""
    segments = _parse_successful_requests(
        requests.filter(has_no_nulls("city"))
    ).selectExpr(
        "*", "get(vertices, 0) AS start", "try_element_at(vertices, -1) AS end"
    )
    latest = F.max(struct(EXTRACTED_AT, "fetch_id", "roadclosure", "currenttraveltime"))
    return (
        segments.groupBy("city", "start", "end")
        .agg(latest.alias("latest"))
        .selectExpr(
            "city AS graph",
            f"{format_point('start.latitude', 'start.longitude')} AS source",
            f"{format_point('end.latitude', 'end.longitude')} AS target",
            "latest.currenttraveltime AS cost",
            "latest.roadclosure",
            "start.*",
        )
        .filter(is_open())
        .filter("cost > 0")
    )


def compute_drive_times_from_hubs(
    requests: DataFrame, roads_per_region: int = 200_000
) -> DataFrame:
    """Compute the shortest drive time from each city's hub to every reachable junction.

    The hub is the junction with the most outgoing roads.
    """
    with temporary_settings(requests.sparkSession, JSON_SETTINGS):
        edges = materialize(_build_open_road_edges(requests), "roads").filter(
            "source != target"
        )
    out_degrees = edges.groupBy("graph", "source", "latitude", "longitude").count()
    hubs = first_per_group(
        out_degrees, ["graph"], [desc("count"), "latitude", "longitude"]
    )
    drive_times = shortest_paths(
        edges,
        hubs.withColumnRenamed("source", "node"),
        z_order("latitude", "longitude"),
        roads_per_region,
    )
    return drive_times.selectExpr(
        "graph AS city", *parse_point("node"), "cost AS travel_seconds"
    )
