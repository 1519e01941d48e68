"""DuckDB reference SQL for the geometry catalog. The graph algorithms are tested by brute force."""

from citymetrics.plans.ingest.expected_sql import TRAFFIC_REQUESTS
from citymetrics.plans.sql_fragments import distance_km
from citymetrics.schemas import EXTRACTED_AT

_LEG_KM = distance_km(
    "vertices[n].latitude",
    "vertices[n].longitude",
    "vertices[n + 1].latitude",
    "vertices[n + 1].longitude",
)

SEGMENT_GEOMETRY_CATALOG = f"""
    SELECT array_to_string(points, ';') AS polyline, len(points)::INT AS vertex_count,
        any_value(
            coalesce(list_sum([1000 * {_LEG_KM} FOR n IN range(1, len(points))]), 0)) AS length_m,
        count(*) AS requests, min({EXTRACTED_AT}) AS first_seen, max({EXTRACTED_AT}) AS last_seen
    FROM (SELECT *, [vertex.latitude || ',' || vertex.longitude FOR vertex IN vertices] AS points
          FROM {TRAFFIC_REQUESTS})
    WHERE http_status = 200 AND len(points) > 0 AND list_count(points) = len(points) GROUP BY 1, 2
"""
