"""Network analyses that run on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from citymetrics.plans.networks import clusters, shapes
from citymetrics.sources.scratch import new_scratch_path
from citymetrics.sources.tables import (
    read_requests,
    read_roads,
    read_vertices,
    read_weather,
)


def segment_geometry_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each distinct road shape with its vertex order and length, and return the catalog."""
    requests = read_requests(spark, data_dir, "traffic")
    return shapes.build_geometry_catalog(requests, new_scratch_path(spark, "warehouse"))


def road_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest drive times from each city's hub junction, using the latest traffic."""
    return shapes.compute_drive_times_from_hubs(
        read_requests(spark, data_dir, "traffic")
    )


def road_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components formed by the observed road segments."""
    return clusters.find_road_networks(read_vertices(spark, data_dir))


def congestion_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of connected roads that are congested in the same hour."""
    return clusters.find_congestion_clusters(*read_roads(spark, data_dir))


def precipitation_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track rain, snow and storm systems across neighbouring cities and consecutive hours."""
    return clusters.find_precipitation_systems(read_weather(spark, data_dir))
