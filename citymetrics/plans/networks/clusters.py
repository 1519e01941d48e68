"""Connected components: road networks, congestion clusters and precipitation systems.

Nodes that share a location are linked to a single representative of that location rather than
pairwise, so the number of edges stays linear in the input size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    floor,
    isnull,
    min_by,
    struct,
    xxhash64,
)

from citymetrics.functions.geo import parse_point, format_point
from citymetrics.functions.roads import is_congested
from citymetrics.functions.times import HOUR, floor_time, period_number, to_micros
from citymetrics.operators.components import connected_components
from citymetrics.operators.integrity import has_no_nulls
from citymetrics.operators.spreading import attach
from citymetrics.schemas import EXTRACTED_AT, OBSERVED_AT, WET_WEATHER
from citymetrics.sources.scratch import materialize

_CELL_KEY = ["hour", "lat_cell", "lon_cell"]


def find_road_networks(vertices: DataFrame) -> DataFrame:
    """Assign each road point to its connected component in the graph of observed roads."""
    valid_vertices = vertices.filter(
        has_no_nulls("latitude", "longitude", "traffic_data_id")
    )
    # Link each observation's points to one anchor point. The anchor is chosen deterministically,
    # so repeated polls of the same road deduplicate to a single set of edges.
    point_hash = xxhash64("latitude", "longitude")
    anchors = valid_vertices.groupBy("traffic_data_id").agg(
        min_by("latitude", point_hash).alias("anchor_latitude"),
        min_by("longitude", point_hash).alias("anchor_longitude"),
    )
    anchors = materialize(anchors, "anchors")
    anchor_node = format_point("anchor_latitude", "anchor_longitude")
    edges = (
        attach(valid_vertices, anchors, ["traffic_data_id"])
        .select("anchor_latitude", "anchor_longitude", "latitude", "longitude")
        .distinct()
        .selectExpr(
            f"{anchor_node} AS a", f"{format_point('latitude', 'longitude')} AS b"
        )
    )
    observation_counts = (
        anchors.groupBy("anchor_latitude", "anchor_longitude")
        .count()
        .selectExpr(f"{anchor_node} AS node", "count AS observations")
    )
    points = connected_components(edges).selectExpr("*", *parse_point("node"))
    networks = (
        points.join(observation_counts, "node", "left")
        .groupBy("component")
        .agg(
            F.min(struct("latitude", "longitude")).alias("root"),
            count("*").alias("network_points"),
            F.sum("observations").alias("network_observations"),
        )
    )
    return attach(points, networks, ["component"]).selectExpr(
        "latitude",
        "longitude",
        "root.latitude AS root_latitude",
        "root.longitude AS root_longitude",
        "network_points",
        "network_observations",
    )


def find_congestion_clusters(observations: DataFrame, vertices: DataFrame) -> DataFrame:
    """Cluster congested observations that are connected by shared points within a clock hour."""
    # The graph has one node per observation and one per (hour, point). Node IDs are prefixed with
    # the hour to keep each hour's edges together, followed by a letter for the node type.
    point_node = f"concat(unix_seconds(hour_start), 'p', {format_point('latitude', 'longitude')})"
    congested = (
        observations.filter(has_no_nulls(EXTRACTED_AT) & is_congested())
        .select(
            "id", floor_time(EXTRACTED_AT, HOUR).alias("hour_start"), "currentspeed"
        )
        .withColumn("node", expr("concat(unix_seconds(hour_start), 'o', id)"))
    )
    edges = (
        vertices.filter(has_no_nulls("latitude", "longitude"))
        .join(congested, expr("traffic_data_id = id"))
        .selectExpr("node AS a", f"{point_node} AS b")
        .union(congested.selectExpr("node AS a", "node AS b"))
    )
    return (
        connected_components(edges)
        .join(congested, "node", "left")
        .groupBy("component")
        .agg(
            F.min("id").alias("cluster_id"),
            F.min("hour_start").alias("hour_start"),
            count("id").alias("observations"),
            count_if(isnull("id")).alias("points"),
            F.min("currentspeed").alias("min_speed"),
        )
        .drop("component")
    )


def _build_adjacency_edges(cells: DataFrame) -> DataFrame:
    """Build edges from each precipitation cell to itself and to neighbours that sort after it."""
    # Few grid locations ever have precipitation. Precomputing their adjacency once for all hours
    # avoids most of the per-cell neighbour lookups.
    locations = cells.select("lat_cell", "lon_cell").distinct()
    adjacency = (
        locations.withColumn(
            "next_lat", expr("explode(sequence(lat_cell - 1, lat_cell + 1))")
        )
        .withColumn("next_lon", expr("explode(sequence(lon_cell - 1, lon_cell + 1))"))
        .join(
            locations.toDF("next_lat", "next_lon"),
            ["next_lat", "next_lon"],
            "left_semi",
        )
    )
    neighbour_key = ["next_hour", "next_lat", "next_lon"]
    return (
        cells.join(adjacency, ["lat_cell", "lon_cell"])
        .withColumn("next_hour", expr("explode(array(hour, hour + 1))"))
        .filter(array(*neighbour_key) >= array(*_CELL_KEY))
        .join(cells.toDF(*neighbour_key), neighbour_key, "left_semi")
        .select(
            concat_ws(" ", *_CELL_KEY).alias("a"),
            concat_ws(" ", *neighbour_key).alias("b"),
        )
    )


def find_precipitation_systems(
    weather: DataFrame, cells_per_degree: int = 4
) -> DataFrame:
    """Track rain, snow and storm systems across adjacent grid cells and consecutive hours."""
    precipitation = weather.filter(
        has_no_nulls("lat", "lon", OBSERVED_AT) & col("weather_main").isin(WET_WEATHER)
    )
    cells = precipitation.select(
        period_number(OBSERVED_AT, HOUR).alias("hour"),
        floor(col("lat") * cells_per_degree).cast("long").alias("lat_cell"),
        floor(col("lon") * cells_per_degree).cast("long").alias("lon_cell"),
    )
    cell_key_exprs = [
        f"bigint(split_part(node, ' ', {position})) AS {column}"
        for position, column in enumerate(_CELL_KEY, start=1)
    ]
    edges = _build_adjacency_edges(materialize(cells.distinct(), "wet-cells"))
    component_cells = connected_components(edges).selectExpr(
        "component", *cell_key_exprs
    )
    return (
        component_cells.groupBy("component", "hour")
        .agg(count("*").alias("cells"), F.min(struct(*_CELL_KEY)).alias("least"))
        .groupBy("component")
        .agg(
            F.min("least").alias("least"),
            F.max("hour").alias("last_hour"),
            F.sum("cells").alias("wet_cells"),
            F.max("cells").alias("peak_cells"),
        )
        .selectExpr(
            f"timestamp_micros(least.hour * {to_micros(HOUR)}) AS first_hour",
            "least.lat_cell",
            "least.lon_cell",
            f"timestamp_micros(last_hour * {to_micros(HOUR)}) AS last_hour",
            "wet_cells",
            "peak_cells",
        )
    )
