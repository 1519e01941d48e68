"""Weather fact table definitions and aggregations, shared by batch and streaming jobs.

Each rollup is a single aggregation: rows are combined on the map side and shuffled once. Rows
with a null country, city or observation time are excluded. Input rows are not deduplicated.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, lit

from citymetrics.functions.choosing import majority
from citymetrics.functions.daylight import daylight_phase
from citymetrics.functions.means import rounded_mean, truncated_mean
from citymetrics.functions.times import DAY, THREE_HOURS, floor_time, utc_date, utc_hour
from citymetrics.operators.integrity import has_no_nulls
from citymetrics.schemas import CITY_KEY_COLUMNS, EXTRACTED_AT, OBSERVED_AT
from citymetrics.sources.keyed import (
    TableDefinition,
    partition_by_date_column,
    partition_by_day,
)

FACT_KEY = [*CITY_KEY_COLUMNS, "record_date"]
LAST_LOAD_HOUR = 23

WEATHER_3H = TableDefinition(
    name="weather_facts_every_3h",
    schema="""
        country string, city_name string, record_date timestamp, avg_temp decimal(18,1),
        avg_humidity decimal(18,1), maj_weather_description string, avg_wind_speed decimal(18,2),
        avg_visibility decimal(18,1), load_timestamp timestamp, is_dark int
    """,
    keys=FACT_KEY,
    partitioning=partition_by_day("record_date"),
)

WEATHER_DAILY = TableDefinition(
    name="weather_facts_daily",
    schema="""
        country string, city_name string, record_date date, avg_temp decimal(18,1),
        min_temp decimal(18,6), max_temp decimal(18,6), avg_humidity int,
        avg_wind_speed decimal(18,2), avg_visibility int, load_timestamp timestamp
    """,
    keys=FACT_KEY,
    partitioning=partition_by_date_column("record_date"),
)


def filter_usable_rows(weather: DataFrame) -> DataFrame:
    return weather.filter(has_no_nulls(*CITY_KEY_COLUMNS, OBSERVED_AT))


def assign_time_buckets(weather: DataFrame, grain: timedelta) -> DataFrame:
    """Return the usable rows with ``record_date`` set to the start of their observation bucket."""
    return filter_usable_rows(weather).withColumn(
        "record_date", floor_time(OBSERVED_AT, grain)
    )


def bucket_daylight_phase() -> Column:
    """Build an aggregate for the daylight phase at ``record_date`` from max sunrise and sunset."""
    return daylight_phase(col("record_date"), F.max("sunrise_utc"), F.max("sunset_utc"))


def summarize_buckets(bucketed: DataFrame) -> DataFrame:
    return bucketed.groupBy(*FACT_KEY).agg(
        truncated_mean("temperature", 1).alias("avg_temp"),
        truncated_mean("humidity", 1).alias("avg_humidity"),
        majority("weather_description").alias("maj_weather_description"),
        truncated_mean("wind_speed", 2).alias("avg_wind_speed"),
        truncated_mean("visibility", 1).alias("avg_visibility"),
        bucket_daylight_phase().alias("is_dark"),
    )


def build_three_hour_facts(weather: DataFrame) -> DataFrame:
    """Compute averages, most frequent description and daylight phase per city and 3-hour bucket."""
    return summarize_buckets(assign_time_buckets(weather, THREE_HOURS))


def _summarize_days(bucketed: DataFrame, *extra_aggs: Column) -> DataFrame:
    return (
        bucketed.groupBy(*FACT_KEY)
        .agg(
            truncated_mean("temperature", 1).alias("avg_temp"),
            F.min("temp_min").alias("min_temp"),
            F.max("temp_max").alias("max_temp"),
            rounded_mean("humidity").alias("avg_humidity"),
            truncated_mean("wind_speed", 2).alias("avg_wind_speed"),
            rounded_mean("visibility").alias("avg_visibility"),
            *extra_aggs,
        )
        .withColumn("record_date", utc_date("record_date"))
    )


def daily_facts(weather: DataFrame) -> DataFrame:
    """Compute daily averages and extremes per city from staged rows rather than 3-hour means."""
    return _summarize_days(assign_time_buckets(weather, DAY))


def with_day_close_markers(
    observed_rows: DataFrame, extracted_rows: DataFrame
) -> DataFrame:
    """Bucket ``observed_rows`` by day and add a ``closes_day`` marker for each end-of-day load.

    Any row extracted in a day's last hour marks that day complete for its city, regardless of its
    observation time. Aggregating readings and markers together avoids a join to check readiness.
    """
    close_markers = extracted_rows.filter(
        has_no_nulls(*CITY_KEY_COLUMNS) & (utc_hour(EXTRACTED_AT) == LAST_LOAD_HOUR)
    ).select(
        *CITY_KEY_COLUMNS,
        floor_time(EXTRACTED_AT, DAY).alias("record_date"),
        lit(True).alias("closes_day"),
    )
    readings = assign_time_buckets(observed_rows, DAY).withColumn(
        "closes_day", lit(False)
    )
    return readings.unionByName(close_markers, allowMissingColumns=True)


def summarize_days_with_readiness(rows_with_markers: DataFrame) -> DataFrame:
    """Compute the daily facts with an ``is_ready`` flag, dropping city-days with no readings."""
    summary = _summarize_days(
        rows_with_markers,
        bool_or("closes_day").alias("is_ready"),
        bool_and("closes_day").alias("has_no_readings"),
    )
    return summary.filter("NOT has_no_readings").drop("has_no_readings")
