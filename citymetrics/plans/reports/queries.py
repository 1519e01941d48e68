"""Report entry points that read their input tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from citymetrics.plans.reports import (
    conditions,
    dashboards,
    roads,
    temperatures,
    weather_and_traffic,
)
from citymetrics.schemas import TRAFFIC, WEATHER
from citymetrics.sources.scratch import new_scratch_path
from citymetrics.sources.tables import (
    read_roads,
    read_table,
    read_traffic,
    read_vertices,
    read_weather,
)


def weather_dashboard_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all staged temperatures as an ordered time series per city."""
    return dashboards.build_temperature_series(
        read_table(spark, data_dir, WEATHER.table)
    )


def traffic_dashboard_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all staged speeds as an ordered time series per city."""
    return dashboards.build_speed_series(read_table(spark, data_dir, TRAFFIC.table))


def dashboard_series_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample both dashboard series to open, high, low and close values per 6-hour period."""
    return dashboards.downsample_series(
        read_weather(spark, data_dir), read_traffic(spark, data_dir)
    )


def dashboard_stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of up to 100 traffic observations per city."""
    return dashboards.sample_per_city(read_traffic(spark, data_dir))


def description_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate each reading with its description's count in the bucket and flag the mode."""
    return conditions.compute_description_frequencies(read_weather(spark, data_dir))


def majority_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent weather description per city and 3-hour bucket."""
    return conditions.find_prevailing_descriptions(read_weather(spark, data_dir))


def condition_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between prevailing weather descriptions per country."""
    return conditions.count_description_transitions(read_weather(spark, data_dir))


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize wind frequency and speed per city and direction."""
    return conditions.summarize_wind_by_direction(read_weather(spark, data_dir))


def weather_rollup_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up weekly weather metrics by city, by country and overall, with a grand total."""
    return temperatures.build_weekly_rollup(read_weather(spark, data_dir))


def temperature_rolling_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 24-hour mean, minimum and maximum temperature per city."""
    return temperatures.compute_rolling_summary(read_weather(spark, data_dir))


def temperature_hourly_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each city's temperature hourly, interpolating gaps of up to six hours."""
    return temperatures.resample_hourly(read_weather(spark, data_dir))


def frost_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive frost days per city."""
    return temperatures.find_frost_spells(read_weather(spark, data_dir))


def congestion_weekly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate speed and congestion by city, road class, day of week and hour."""
    return roads.compute_weekly_profile(read_traffic(spark, data_dir))


def top_congested_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five segments with the longest mean delay per city and day."""
    return roads.rank_segments_by_delay(*read_roads(spark, data_dir))


def road_closure_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closure and reopening times of each road segment."""
    return roads.find_closure_episodes(*read_roads(spark, data_dir))


def travel_time_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and 95th-percentile travel time per segment."""
    return roads.compute_travel_time_reliability(*read_roads(spark, data_dir))


def traffic_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observations far below their segment's median speed for that time of day."""
    return roads.detect_incidents(*read_roads(spark, data_dir))


def congestion_grid_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily congestion heat map on a 0.01-degree grid."""
    return roads.build_congestion_grid(*read_roads(spark, data_dir))


def traffic_weather_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each traffic observation to the latest weather reading for its city."""
    return weather_and_traffic.with_latest_weather(
        *_read_traffic_and_weather(spark, data_dir)
    )


def traffic_weather_facts_3h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join weather and traffic aggregates on city name and 3-hour bucket."""
    return weather_and_traffic.summarize_weather_and_traffic(
        *_read_traffic_and_weather(spark, data_dir)
    )


def congestion_by_weather_and_light(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate speed ratios and closures by road class, prevailing weather and daylight phase."""
    return weather_and_traffic.summarize_congestion_by_conditions(
        *_read_traffic_and_weather(spark, data_dir)
    )


def visibility_speed_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of speed ratio on visibility per city and road class."""
    return weather_and_traffic.regress_speed_on_visibility(
        *_read_traffic_and_weather(spark, data_dir)
    )


def segment_nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest weather station within 100 km of each road position."""
    return weather_and_traffic.find_nearest_stations(
        read_vertices(spark, data_dir), read_weather(spark, data_dir)
    )


def _read_traffic_and_weather(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_traffic(spark, data_dir), read_weather(spark, data_dir)
