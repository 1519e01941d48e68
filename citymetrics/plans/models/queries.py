"""Train and apply the models on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from citymetrics.functions.times import utc
from citymetrics.plans.models import traffic, weather
from citymetrics.sources.tables import read_roads, read_weather

# Rows from this time on are held out of training, so the results show accuracy on unseen data.
TRAIN_BEFORE = utc("2025-10-31")


def temperature_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's predicted and actual mean temperature for the next 3-hour bucket."""
    return weather.forecast_temperatures(read_weather(spark, data_dir), TRAIN_BEFORE)


def wind_gust_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the gust for each wind reading and use it to impute missing values."""
    return weather.impute_gusts(read_weather(spark, data_dir), TRAIN_BEFORE)


def city_climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cities into five climate clusters by mean temperature, humidity and wind speed."""
    return weather.cluster_cities_by_climate(read_weather(spark, data_dir))


def speed_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each road's predicted and actual speed at its next poll."""
    return traffic.forecast_speeds(
        *read_roads(spark, data_dir), read_weather(spark, data_dir), TRAIN_BEFORE
    )


def road_closure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each road's predicted closure probability and actual status at its next poll."""
    return traffic.closure_risks(
        *read_roads(spark, data_dir), read_weather(spark, data_dir), TRAIN_BEFORE
    )
