"""Weather models: temperature forecasting, wind gust imputation and climate clustering."""

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col, expr, greatest, lag, lit, pmod, when

from citymetrics.functions.means import truncated_mean
from citymetrics.functions.times import DAY, THREE_HOURS, period_number
from citymetrics.operators.integrity import has_no_nulls
from citymetrics.plans.facts.weather import FACT_KEY, assign_time_buckets
from citymetrics.plans.models.learning import (
    daily_fourier_terms,
    feature_vector,
    fit_ridge_regression,
    solar_days,
)
from citymetrics.schemas import CITY_KEY_COLUMNS, OBSERVED_AT, WEATHER_KINDS
from citymetrics.sources.scratch import materialize

_BUCKETS_PER_DAY = DAY // THREE_HOURS
_LOOKBACK_DAYS = 7


def _build_temperature_examples(weather: DataFrame) -> DataFrame:
    """Build one example per bucket that directly follows another, using only lagged features."""
    # Clamp each reading to its own minimum and maximum to remove spikes and Kelvin values.
    clamped_temp = expr("double(greatest(least(temperature, temp_max), temp_min))")
    buckets = (
        assign_time_buckets(weather, THREE_HOURS)
        .filter(has_no_nulls("temperature"))
        .groupBy(*FACT_KEY)
        .agg(
            truncated_mean("temperature", 1).alias("actual_temp"),
            avg(clamped_temp).alias("level"),
            avg(col("lon").cast("double")).alias("lon"),
        )
        .withColumn("bucket", period_number("record_date", THREE_HOURS))
    )

    city_window = Window.partitionBy(*CITY_KEY_COLUMNS).orderBy("bucket")
    lookback_range = (-_LOOKBACK_DAYS * _BUCKETS_PER_DAY, -1)
    time_of_day_window = Window.partitionBy(
        *CITY_KEY_COLUMNS, pmod("bucket", _BUCKETS_PER_DAY)
    ).orderBy("bucket")
    is_consecutive = lag("bucket").over(city_window) == col("bucket") - 1
    return (
        buckets.withColumns(
            {
                "previous_temp": lag("actual_temp").over(city_window),
                "previous_level": when(is_consecutive, lag("level").over(city_window)),
                "previous_lon": lag("lon").over(city_window),
                "day_level": avg("level").over(
                    city_window.rangeBetween(-_BUCKETS_PER_DAY, -1)
                ),
            }
        )
        .filter(has_no_nulls("previous_level"))
        .withColumn("change", expr("level - previous_level"))
        .withColumn(
            "usual_change",
            avg("change").over(time_of_day_window.rangeBetween(*lookback_range)),
        )
        .withColumn("surprise", expr("change - usual_change"))
        .withColumn(
            "last_surprise", avg("surprise").over(city_window.rangeBetween(-1, -1))
        )
    )


def forecast_temperatures(weather: DataFrame, train_before: datetime) -> DataFrame:
    """Forecast each city's mean temperature one bucket ahead, starting at ``train_before``.

    The model predicts the change since the previous bucket from local solar time and from
    the city's temperature changes at the same time on recent days.
    """
    examples = materialize(_build_temperature_examples(weather), "temperature-examples")
    features = [
        "usual_change",
        "last_surprise",
        "previous_level - day_level",
        *daily_fourier_terms(solar_days("record_date", "previous_lon"), harmonics=2),
    ]
    is_training = col("record_date") < train_before
    predicted = col("previous_level") + fit_ridge_regression(
        examples.filter(is_training), features, "change"
    )
    return examples.filter(~is_training).select(
        *FACT_KEY, "actual_temp", "previous_temp", predicted.alias("predicted_temp")
    )


def impute_gusts(weather: DataFrame, train_before: datetime) -> DataFrame:
    """Estimate gusts from wind speed and weather condition, and impute missing values."""
    indicators = [f"int(weather_main = '{condition}')" for condition in WEATHER_KINDS]
    features = [
        "wind_speed",
        *indicators,
        *[f"{indicator} * double(wind_speed)" for indicator in indicators],
    ]
    readings = weather.filter(has_no_nulls("wind_speed", OBSERVED_AT))
    train_df = readings.filter(
        has_no_nulls("wind_gust") & (col(OBSERVED_AT) < train_before)
    )
    estimate = greatest(fit_ridge_regression(train_df, features, "wind_gust"), lit(0.0))
    return (
        readings.withColumn("estimated_gust", estimate)
        .withColumn("filled_gust", expr("coalesce(double(wind_gust), estimated_gust)"))
        .select(
            "city_id",
            OBSERVED_AT,
            "wind_speed",
            "wind_gust",
            "estimated_gust",
            "filled_gust",
        )
    )


def cluster_cities_by_climate(
    weather: DataFrame, num_clusters: int = 5, seed: int = 42
) -> DataFrame:
    """Cluster cities with k-means on standardized mean temperature, humidity and wind speed."""
    mean_columns = {
        "avg_temp": "temperature",
        "avg_humidity": "humidity",
        "avg_wind_speed": "wind_speed",
    }
    cities = materialize(
        weather.filter(has_no_nulls(*CITY_KEY_COLUMNS))
        .groupBy(*CITY_KEY_COLUMNS)
        .agg(
            *[
                truncated_mean(column, 2).alias(name)
                for name, column in mean_columns.items()
            ]
        )
        .filter(has_no_nulls(*mean_columns)),
        "city-climates",
    )
    if len(cities.select(*mean_columns).distinct().take(2)) < 2:
        return cities.withColumn("climate", lit(0))
    features_df = cities.withColumn("means", feature_vector(list(mean_columns)))
    # K-means is translation invariant, so scaling without centering gives the same clusters.
    stages = [
        StandardScaler(inputCol="means", outputCol="features"),
        KMeans(
            k=num_clusters, seed=seed, maxIter=50, tol=1e-3, predictionCol="climate"
        ),
    ]
    return (
        Pipeline(stages=stages)
        .fit(features_df)
        .transform(features_df)
        .select(*cities.columns, "climate")
    )
