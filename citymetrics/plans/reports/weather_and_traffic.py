"""Reports that join traffic observations with weather readings.

Traffic has a city name but no country, so weather is joined on the exact city name and pooled
across countries. Both sides are aggregated before joining to avoid row fan-out.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from citymetrics.functions.choosing import first_by, latest_first, majority
from citymetrics.functions.geo import is_valid_coordinate
from citymetrics.functions.means import truncated_mean
from citymetrics.functions.roads import closure_count, is_open, speed_ratio
from citymetrics.functions.times import THREE_HOURS, floor_time
from citymetrics.operators.asof import asof_join
from citymetrics.operators.integrity import has_no_nulls
from citymetrics.operators.proximity import SpatialGrid, place
from citymetrics.operators.ranking import first_per_group
from citymetrics.operators.spreading import attach
from citymetrics.plans.facts.traffic import compute_rough_positions
from citymetrics.plans.facts.weather import bucket_daylight_phase
from citymetrics.schemas import EXTRACTED_AT, OBSERVED_AT
from citymetrics.sources.scratch import materialize

_BUCKET_KEY = ["city", "record_date"]


def _assign_weather_buckets(weather: DataFrame) -> DataFrame:
    return weather.filter(has_no_nulls("city_name", OBSERVED_AT)).withColumns(
        {"city": col("city_name"), "record_date": floor_time(OBSERVED_AT, THREE_HOURS)}
    )


def _assign_traffic_buckets(observations: DataFrame) -> DataFrame:
    valid_observations = observations.filter(has_no_nulls("city", EXTRACTED_AT))
    return valid_observations.withColumn(
        "record_date", floor_time(EXTRACTED_AT, THREE_HOURS)
    )


def with_latest_weather(
    observations: DataFrame, weather: DataFrame, tolerance: timedelta = THREE_HOURS
) -> DataFrame:
    """As-of join each observation to its city's most recent weather, using the latest revision."""
    value_columns = ["temperature", "weather_description", "visibility"]
    # Most cities have no traffic poller, so filter out their weather to avoid sorting it.
    traffic_cities = observations.select(col("city").alias("city_name")).distinct()
    readings = (
        weather.filter(has_no_nulls(OBSERVED_AT))
        .transform(attach, traffic_cities, ["city_name"], "left_semi")
        .groupBy(col("city_name").alias("city"), col(OBSERVED_AT).alias("observed_at"))
        .agg(
            first_by(value_columns, [latest_first(EXTRACTED_AT), *value_columns]).alias(
                "revised"
            )
        )
        .select("city", "observed_at", "revised.*")
    )
    events = observations.select("id", "city", EXTRACTED_AT, "currentspeed")
    return asof_join(events, readings, ["city"], EXTRACTED_AT, "observed_at", tolerance)


def summarize_weather_and_traffic(
    observations: DataFrame, weather: DataFrame
) -> DataFrame:
    """Aggregate weather and traffic per city name and 3-hour bucket, then full outer join them."""
    weather_metrics = {
        "avg_temp": truncated_mean("temperature", 1),
        "avg_visibility": truncated_mean("visibility", 1),
    }
    traffic_metrics = {
        "avg_speed": truncated_mean("currentspeed", 1),
        "avg_freeflowspeed": truncated_mean("freeflowspeed", 1),
        "road_closure_occurances": closure_count(),
    }

    def summarize(
        df: DataFrame, count_column: str, metrics: dict[str, Column]
    ) -> DataFrame:
        aggregates = [metric.alias(name) for name, metric in metrics.items()]
        return df.groupBy(*_BUCKET_KEY).agg(count("*").alias(count_column), *aggregates)

    return (
        summarize(_assign_weather_buckets(weather), "weather_rows", weather_metrics)
        .join(
            summarize(
                _assign_traffic_buckets(observations), "traffic_rows", traffic_metrics
            ),
            _BUCKET_KEY,
            "full",
        )
        .fillna(0, ["weather_rows", "traffic_rows"])
        .select(
            *_BUCKET_KEY,
            "weather_rows",
            *weather_metrics,
            "traffic_rows",
            *traffic_metrics
        )
    )


def summarize_congestion_by_conditions(
    observations: DataFrame, weather: DataFrame
) -> DataFrame:
    """Aggregate speed ratios and closures by road class, prevailing weather and daylight phase."""
    conditions = (
        _assign_weather_buckets(weather)
        .groupBy(*_BUCKET_KEY)
        .agg(
            majority("weather_main").alias("weather_main"),
            bucket_daylight_phase().alias("is_dark"),
        )
    )
    return (
        _assign_traffic_buckets(observations)
        .groupBy(*_BUCKET_KEY, "frc")
        .agg(
            count("*").alias("observations"),
            count_if("roadclosure").alias("closures"),
            F.sum(speed_ratio()).alias("ratio_sum"),
            count(speed_ratio()).alias("ratio_count"),
        )
        .join(conditions, _BUCKET_KEY)
        .groupBy("frc", "weather_main", "is_dark")
        .agg(
            F.sum("observations").alias("observations"),
            F.sum("closures").alias("closures"),
            expr("try_divide(sum(ratio_sum), sum(ratio_count))").alias(
                "avg_speed_ratio"
            ),
        )
    )


def regress_speed_on_visibility(
    observations: DataFrame, weather: DataFrame, min_observations: int = 10
) -> DataFrame:
    """Fit a least-squares regression of speed ratio on visibility (km) per city and road class."""
    visibility = (
        _assign_weather_buckets(weather)
        .filter(has_no_nulls("visibility"))
        .groupBy(*_BUCKET_KEY)
        .agg(truncated_mean("visibility", 0).alias("metres"))
    )
    buckets = (
        _assign_traffic_buckets(observations)
        .withColumn("ratio", speed_ratio())
        .filter(has_no_nulls("frc", "ratio") & is_open())
        .groupBy(*_BUCKET_KEY, "frc")
        .agg(count("*").alias("n"), F.sum("ratio").alias("ratio_sum"))
        .join(visibility, _BUCKET_KEY)
    )
    # Subtract the group's minimum visibility to avoid catastrophic cancellation in the sums of
    # squares. Each window partition has only one row per 3-hour bucket.
    buckets_with_baseline = buckets.withColumn(
        "base", F.min("metres").over(Window.partitionBy("city", "frc"))
    )
    moments = (
        buckets_with_baseline.withColumn("x", expr("double(metres - base) / 1000"))
        .groupBy("city", "frc", "base")
        .agg(
            F.sum("n").alias("observations"),
            F.max("x").alias("x_range"),
            expr("sum(n * x) / sum(n)").alias("x_mean"),
            expr("sum(ratio_sum) / sum(n)").alias("y_mean"),
            expr("sum(n * x * x) / sum(n)").alias("xx_mean"),
            expr("sum(x * ratio_sum) / sum(n)").alias("xy_mean"),
        )
    )
    return (
        moments.filter((col("observations") >= min_observations) & (col("x_range") > 0))
        .withColumn(
            "slope", expr("(xy_mean - x_mean * y_mean) / (xx_mean - x_mean * x_mean)")
        )
        .withColumn(
            "intercept", expr("y_mean - slope * (x_mean + double(base) / 1000)")
        )
        .select("city", "frc", "observations", "slope", "intercept")
    )


def find_nearest_stations(
    vertices: DataFrame,
    weather: DataFrame,
    radius_km: float = 100,
    places_per_cube: int = 256,
) -> DataFrame:
    """Find each road position's nearest station within ``radius_km``, ignoring city names."""
    positions = materialize(
        compute_rough_positions(vertices)
        .filter(is_valid_coordinate("rough_latitude", "rough_longitude"))
        .groupBy(place("rough_latitude", "rough_longitude").alias("probe"))
        .agg(count("*").alias("observations")),
        "road-positions",
    )
    stations = materialize(
        weather.filter(has_no_nulls("city_id") & is_valid_coordinate("lat", "lon"))
        .groupBy("lat", "lon")
        .agg(F.min("city_id").alias("city_id"))
        .select(place("lat", "lon").alias("place"), "city_id"),
        "stations",
    )
    candidates = SpatialGrid(stations, radius_km, places_per_cube).nearest(positions)
    # Round distances to a micrometre so that floating-point error does not decide ties.
    order_by = [F.round("distance_km", 9), "city_id", "place"]
    nearest = first_per_group(candidates.join(stations, "place"), ["probe"], order_by)
    return positions.join(nearest, "probe", "left").selectExpr(
        "probe.lat AS rough_latitude",
        "probe.lon AS rough_longitude",
        "observations",
        "city_id",
        "place.*",
        "distance_km",
    )
