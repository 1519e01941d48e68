"""Datasets for the weather and traffic dashboards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    expr,
    least,
    lit,
    max_by,
    min_by,
    xxhash64,
)

from citymetrics.functions.times import HOUR, floor_time
from citymetrics.operators.integrity import has_no_nulls
from citymetrics.operators.ordering import with_row_number
from citymetrics.operators.ranking import top_per_group
from citymetrics.operators.spreading import attach
from citymetrics.schemas import CITY_KEY_COLUMNS, EXTRACTED_AT, OBSERVED_AT
from citymetrics.sources.scratch import create_empty_df

_TEMPERATURE_SERIES_SCHEMA = f"""
    country string, city_name string, point_no bigint, {OBSERVED_AT} timestamp,
    temperature decimal(18,6)
"""
_SPEED_SERIES_SCHEMA = f"""
    id string, city string, point_no bigint, {EXTRACTED_AT} timestamp, currentspeed decimal(18,6)
"""


def build_temperature_series(weather: DataFrame) -> DataFrame:
    """Number staged temperatures in time order per city; return no rows if the column is absent."""
    if "temperature" not in weather.columns:
        return create_empty_df(weather.sparkSession, _TEMPERATURE_SERIES_SCHEMA)
    point_columns = [OBSERVED_AT, "temperature"]
    order_by = [asc_nulls_last(column) for column in point_columns]
    numbered = with_row_number(
        weather.select(*CITY_KEY_COLUMNS, *point_columns),
        CITY_KEY_COLUMNS,
        order_by,
        "point_no",
    )
    return numbered.select(*CITY_KEY_COLUMNS, "point_no", *point_columns)


def build_speed_series(observations: DataFrame) -> DataFrame:
    """Number staged speeds in time order per city; return no rows if the column is absent."""
    if "currentspeed" not in observations.columns:
        return create_empty_df(observations.sparkSession, _SPEED_SERIES_SCHEMA)
    points = observations.select("id", "city", EXTRACTED_AT, "currentspeed")
    numbered = with_row_number(
        points, ["city"], [asc_nulls_last(EXTRACTED_AT), "id"], "point_no"
    )
    return numbered.select("id", "city", "point_no", EXTRACTED_AT, "currentspeed")


def downsample_series(
    weather: DataFrame, observations: DataFrame, hours: int = 6
) -> DataFrame:
    """Downsample temperature and speed to open, high, low and close (OHLC) values per period.

    Plotting these four values preserves the peaks of the full series.
    """
    temperatures = weather.select(
        lit("temperature"), *CITY_KEY_COLUMNS, OBSERVED_AT, "temperature"
    )
    speeds = observations.select(
        lit("speed"), lit(None), "city", EXTRACTED_AT, "currentspeed"
    )
    # Pack (time, value) into one sort key, which is safe because no value reaches 10^12. Unlike a
    # struct, a numeric key allows hash aggregation and so avoids a sort.
    sort_key = expr(
        "unix_micros(time) * 2000000000000BD + cast(value AS decimal(18,6))"
    )
    return (
        temperatures.union(speeds)
        .toDF("series", "country", "city", "time", "value")
        .filter(has_no_nulls("time", "value"))
        .groupBy(
            "series",
            "country",
            "city",
            floor_time("time", hours * HOUR).alias("period_start"),
        )
        .agg(
            count("*").alias("points"),
            min_by("value", sort_key).alias("open_value"),
            F.min("value").alias("low_value"),
            F.max("value").alias("high_value"),
            max_by("value", sort_key).alias("close_value"),
        )
    )


def sample_per_city(
    observations: DataFrame, size: int = 100, seed: int = 42
) -> DataFrame:
    """Uniformly sample up to ``size`` observations per city, with inverse-probability weights.

    Rows with the lowest seeded id hashes are selected, so the sample is independent of row order.
    """
    columns = ["id", "city", "frc", EXTRACTED_AT, "currentspeed"]
    hash_order = [xxhash64(lit(seed), "id"), "id"]
    sampled = top_per_group(
        observations.select(*columns), ["city"], hash_order, size, "draw_no"
    )
    city_counts = observations.groupBy("city").agg(count("*").alias("city_rows"))
    weight = col("city_rows") / least("city_rows", lit(size))
    return attach(sampled, city_counts, ["city"]).select(
        *columns, "city_rows", weight.alias("sample_weight")
    )
