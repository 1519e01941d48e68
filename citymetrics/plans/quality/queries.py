"""Entry points that run the data quality checks on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from citymetrics.plans.quality import feeds, landed_files, staged_rows, temperatures
from citymetrics.sources.tables import (
    read_landed_files,
    read_requests,
    read_roads,
    read_poll_targets,
    read_traffic,
    read_weather,
)


def landing_domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return landed CSV values that violate their staging column's domain."""
    return landed_files.find_domain_violations(
        read_landed_files(spark, data_dir, "weather"),
        read_landed_files(spark, data_dir, "traffic"),
    )


def traffic_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return landed traffic observations that would violate the primary key."""
    files = read_landed_files(spark, data_dir, "traffic")
    return landed_files.find_primary_key_violations(
        files, read_traffic(spark, data_dir)
    )


def orphan_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count landed vertices that would violate the foreign key, per file and parent id."""
    files = read_landed_files(spark, data_dir, "traffic")
    return landed_files.find_orphan_vertices(files, read_traffic(spark, data_dir))


def poll_run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the outcomes of each poller's hourly runs."""
    requests = read_requests(spark, data_dir, "weather").union(
        read_requests(spark, data_dir, "traffic")
    )
    return feeds.summarize_run_outcomes(read_poll_targets(spark, data_dir), requests)


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List JSON paths and types in API responses to detect added, removed and retyped fields."""
    return feeds.build_field_inventory(
        {feed: read_requests(spark, data_dir, feed) for feed in ("weather", "traffic")}
    )


def staging_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged rows that the rollups can use, and the excluded rows by reason."""
    return staged_rows.count_rows_by_status(
        read_weather(spark, data_dir), *read_roads(spark, data_dir)
    )


def late_row_fact_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which 3-hour facts a same-day schedule leaves stale or missing due to late rows."""
    return staged_rows.measure_late_row_impact(read_weather(spark, data_dir))


def weather_poll_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's gaps of consecutive hours with no weather load."""
    return staged_rows.find_poll_gaps(read_weather(spark, data_dir))


def observation_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile observation-to-extraction lag to show how long facts must accept late data."""
    return staged_rows.compute_lag_profile(read_weather(spark, data_dir))


def city_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name history of each city id."""
    return staged_rows.build_city_name_history(read_weather(spark, data_dir))


def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged temperatures that are outliers relative to their city's daily median."""
    return temperatures.spikes(read_weather(spark, data_dir))


def neighbour_temperature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each location's daily mean with other cities within 50 km to detect biased feeds."""
    return temperatures.compare_with_neighbours(read_weather(spark, data_dir))
