"""Models that predict a road's speed and closure probability at its next poll.

Each example uses its own location, road class, free-flow speed and timestamp. All other features
are hourly aggregates of rows extracted at least `LEAD_TIME` before the example's clock hour began.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, expr, greatest, lit, when

from citymetrics.functions.roads import is_open, speed_ratio
from citymetrics.functions.times import HOUR, period_number, shift
from citymetrics.operators.days import split_by_time
from citymetrics.operators.integrity import has_no_nulls
from citymetrics.operators.spreading import attach
from citymetrics.plans.facts.traffic import compute_rough_positions
from citymetrics.plans.models.learning import (
    daily_fourier_terms,
    fit_logistic_regression,
    fit_ridge_regression,
    solar_days,
)
from citymetrics.schemas import BAD_WEATHER, EXTRACTED_AT
from citymetrics.sources.scratch import materialize

LEAD_TIME = timedelta(minutes=30)

_WEATHER_SHARES = {f"{condition.lower()}_share": condition for condition in BAD_WEATHER}


def _compute_latest_hourly_means(
    rows: DataFrame, keys: list[str], **measures: Column
) -> DataFrame:
    """Average ``measures`` per key over the latest hour of data available as of each ``hour``."""
    available_hour = period_number(shift(EXTRACTED_AT, LEAD_TIME), HOUR) + 1
    return (
        rows.filter(has_no_nulls(*keys, EXTRACTED_AT))
        .groupBy(*keys, available_hour.alias("hour"))
        .agg(
            *[avg(value.cast("double")).alias(name) for name, value in measures.items()]
        )
    )


def _build_examples(
    observations: DataFrame, vertices: DataFrame, weather: DataFrame
) -> DataFrame:
    """Join each timestamped observation to its lagged road, city and weather features."""
    polls = materialize(
        observations.filter(has_no_nulls(EXTRACTED_AT))
        .join(compute_rough_positions(vertices), "id", "left")
        .select(
            "id",
            "city",
            "frc",
            "rough_latitude",
            "rough_longitude",
            "freeflowspeed",
            "currentspeed",
            "roadclosure",
            EXTRACTED_AT,
            when(is_open(), 1 - speed_ratio()).alias("slowdown"),
        ),
        "placed-polls",
    )
    slowdown = col("slowdown")
    closed = col("roadclosure")
    weather_flags = {
        name: col("weather_main") == condition
        for name, condition in _WEATHER_SHARES.items()
    }
    road_keys = ["rough_latitude", "rough_longitude", "freeflowspeed"]
    polled_cities = polls.selectExpr("city AS city_name").distinct()
    city_weather = attach(
        weather, polled_cities, ["city_name"], "left_semi"
    ).withColumnRenamed("city_name", "city")
    road_features = _compute_latest_hourly_means(
        polls, road_keys, road_slowdown=slowdown, road_closed=closed
    )
    city_features = _compute_latest_hourly_means(
        polls, ["city"], city_slowdown=slowdown, city_closed=closed
    ).join(
        _compute_latest_hourly_means(city_weather, ["city"], **weather_flags),
        ["city", "hour"],
        "full",
    )
    examples = (
        polls.withColumn("hour", period_number(EXTRACTED_AT, HOUR))
        .transform(attach, road_features, [*road_keys, "hour"], "left")
        .transform(attach, city_features, ["city", "hour"], "left")
        .withColumn("solar_days", expr(solar_days(EXTRACTED_AT, "rough_longitude")))
    )
    return materialize(examples, "traffic-examples")


def forecast_speeds(
    observations: DataFrame,
    vertices: DataFrame,
    weather: DataFrame,
    train_before: datetime,
) -> DataFrame:
    """Forecast the speed of every open road polled at or after ``train_before``.

    The model predicts the slowdown as a fraction of free-flow speed, using local weekday and
    weekend rush-hour patterns, lagged hourly road and city averages, and the weather.
    """
    # The Unix epoch was a Thursday, so days 2 and 3 (mod 7) are the weekend.
    is_weekend = "pmod(floor(solar_days), 7) IN (2, 3)"
    # Baseline daily seasonality for roads with a known longitude, plus two sets of interactions.
    seasonal_features = [
        f"if(rough_longitude IS NOT NULL AND {condition}, {term}, 0)"
        for condition in ("true", is_weekend, "road_slowdown IS NOT NULL")
        for term in ["1", *daily_fourier_terms("solar_days", harmonics=5)]
    ]
    features = [
        *seasonal_features,
        "road_slowdown",
        "if(road_slowdown IS NULL, city_slowdown, 0)",
        *_WEATHER_SHARES,
    ]
    examples = _build_examples(observations, vertices, weather).filter(
        has_no_nulls("slowdown")
    )
    train_df, test_df = split_by_time(examples, EXTRACTED_AT, train_before)
    ratio = greatest(1 - fit_ridge_regression(train_df, features, "slowdown"), lit(0.0))
    predicted = (col("freeflowspeed") * ratio).alias("predicted_speed")
    return test_df.select("id", "freeflowspeed", "currentspeed", predicted)


def closure_risks(
    observations: DataFrame,
    vertices: DataFrame,
    weather: DataFrame,
    train_before: datetime,
) -> DataFrame:
    """Predict the road closure probability for every poll at or after ``train_before``."""
    road_class = "try_cast(substr(frc, 4, 1) as int)"
    features = [
        "road_closed",
        "road_closed IS NULL",
        "city_closed",
        road_class,
        *_WEATHER_SHARES,
    ]
    examples = _build_examples(observations, vertices, weather).filter(
        has_no_nulls("roadclosure")
    )
    train_df, test_df = split_by_time(examples, EXTRACTED_AT, train_before)
    risk = fit_logistic_regression(train_df, features, "roadclosure")
    return test_df.select("id", "roadclosure", risk.alias("closure_risk"))
