"""Reports on weather descriptions and wind.

Each report aggregates the staged rows first, so window functions only run over the aggregates.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    expr,
    get,
    lead,
    lit,
    row_number,
    when,
)

from citymetrics.functions.choosing import majority
from citymetrics.functions.means import truncated_mean
from citymetrics.functions.times import THREE_HOURS, floor_time, shift
from citymetrics.operators.integrity import has_no_nulls
from citymetrics.operators.spreading import attach
from citymetrics.plans.facts.weather import FACT_KEY, assign_time_buckets
from citymetrics.schemas import CITY_KEY_COLUMNS, OBSERVED_AT

COMPASS_POINTS = ["N", "NE", "E", "SE", "S", "SW", "W", "NW"]
CALM_BELOW_METRES_PER_SECOND = 0.5


def compute_description_frequencies(weather: DataFrame) -> DataFrame:
    """Return each observation with its description's count in its bucket and a mode flag."""
    keys = [*FACT_KEY, "weather_description"]
    readings = weather.filter(has_no_nulls(OBSERVED_AT)).select(
        *CITY_KEY_COLUMNS,
        floor_time(OBSERVED_AT, THREE_HOURS).alias("record_date"),
        OBSERVED_AT,
        "weather_description",
    )
    rank_window = Window.partitionBy(*FACT_KEY).orderBy(
        desc("desc_count"), asc_nulls_last("weather_description")
    )
    description_counts = (
        readings.groupBy(*keys)
        .agg(count("*").alias("desc_count"))
        .withColumn("is_majority", row_number().over(rank_window) == 1)
    )
    return attach(readings, description_counts, keys)


def find_prevailing_descriptions(weather: DataFrame) -> DataFrame:
    """Return the most frequent description per city and 3-hour bucket."""
    prevailing = majority("weather_description").alias("maj_weather_description")
    return assign_time_buckets(weather, THREE_HOURS).groupBy(*FACT_KEY).agg(prevailing)


def count_description_transitions(weather: DataFrame) -> DataFrame:
    """Count prevailing description transitions between adjacent 3-hour buckets, per country."""
    city_window = Window.partitionBy(*CITY_KEY_COLUMNS).orderBy("record_date")
    is_adjacent = lead("record_date").over(city_window) == shift(
        "record_date", THREE_HOURS
    )
    transitions = find_prevailing_descriptions(weather).select(
        "country",
        col("maj_weather_description").alias("from_description"),
        lead("maj_weather_description").over(city_window).alias("to_description"),
        is_adjacent.alias("adjacent"),
    )
    outgoing_total = F.sum("transitions").over(
        Window.partitionBy("country", "from_description")
    )
    return (
        transitions.filter(
            col("adjacent") & has_no_nulls("from_description", "to_description")
        )
        .groupBy("country", "from_description", "to_description")
        .agg(count("*").alias("transitions"))
        .withColumn("probability", col("transitions") / outgoing_total)
    )


def summarize_wind_by_direction(weather: DataFrame) -> DataFrame:
    """Summarize wind frequency and speed per city for eight compass sectors and a calm category."""
    compass_point = get(lit(COMPASS_POINTS), expr("int((wind_deg + 22) div 45 % 8)"))
    is_calm = col("wind_speed") < CALM_BELOW_METRES_PER_SECOND
    sector = when(is_calm, "calm").otherwise(compass_point)
    share = col("readings") / F.sum("readings").over(
        Window.partitionBy(*CITY_KEY_COLUMNS)
    )
    return (
        weather.filter(has_no_nulls(*CITY_KEY_COLUMNS))
        .filter("wind_speed >= 0 AND wind_deg BETWEEN 0 AND 360")
        .groupBy(*CITY_KEY_COLUMNS, sector.alias("sector"))
        .agg(
            count("*").alias("readings"),
            truncated_mean("wind_speed", 2).alias("avg_wind_speed"),
            F.max("wind_gust").alias("max_gust"),
        )
        .select(
            *CITY_KEY_COLUMNS,
            "sector",
            "readings",
            share.alias("reading_share"),
            "avg_wind_speed",
            "max_gust",
        )
    )
