"""Temperature outlier checks against a city's daily median and against neighbouring cities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, lit

from citymetrics.functions.geo import is_valid_coordinate
from citymetrics.functions.means import truncated_mean
from citymetrics.functions.times import DAY, utc_date
from citymetrics.operators.integrity import has_no_nulls
from citymetrics.operators.proximity import SpatialGrid, place
from citymetrics.operators.quantiles import exact_quantiles
from citymetrics.operators.spreading import attach
from citymetrics.plans.facts.weather import FACT_KEY, assign_time_buckets
from citymetrics.schemas import CITY_KEY_COLUMNS, OBSERVED_AT
from citymetrics.sources.scratch import materialize


def spikes(
    weather: DataFrame,
    min_readings: int = 6,
    min_degrees: int = 10,
    mad_multiplier: int = 5,
) -> DataFrame:
    """Return readings that are outliers relative to their city's daily median.

    An outlier deviates by more than ``min_degrees`` and by more than ``mad_multiplier`` times the
    day's median absolute deviation (MAD). Unlike the mean and standard deviation, the median and
    MAD are robust to the spike itself.
    """
    readings = assign_time_buckets(weather, DAY).filter(has_no_nulls("temperature"))
    # Most days have too narrow a range to contain a spike, so skip computing their medians.
    candidate_days = (
        readings.groupBy(*FACT_KEY)
        .agg(
            count("*").alias("readings"),
            expr("max(temperature) - min(temperature)").alias("span"),
        )
        .filter((col("readings") >= min_readings) & (col("span") > min_degrees))
    )
    value_counts = materialize(
        attach(readings, candidate_days, FACT_KEY, "left_semi")
        .groupBy(*FACT_KEY, "temperature")
        .count(),
        "day-temperatures",
    )

    def with_median(df: DataFrame, column: str, alias: str) -> DataFrame:
        medians = exact_quantiles(
            df,
            FACT_KEY,
            column,
            {alias: 50},
            count="readings",
            bin_width=1,
            weight=col("count"),
        )
        return attach(df, medians.drop("readings"), FACT_KEY)

    deviations = (
        materialize(
            with_median(value_counts, "temperature", "median_temp"), "day-medians"
        )
        .withColumn("deviation", expr("temperature - median_temp"))
        .withColumn("distance", F.abs("deviation"))
    )
    threshold = greatest(lit(min_degrees), col("median_deviation") * mad_multiplier)
    spike_values = with_median(deviations, "distance", "median_deviation").filter(
        col("distance") > threshold
    )
    return attach(
        readings, materialize(spike_values, "spikes"), [*FACT_KEY, "temperature"]
    ).select(
        *CITY_KEY_COLUMNS,
        OBSERVED_AT,
        "temperature",
        "median_temp",
        "deviation",
        "median_deviation"
    )


def compare_with_neighbours(
    weather: DataFrame, radius_km: float = 50, places_per_cube: int = 256
) -> DataFrame:
    """Compare each location's daily mean with the median across other cities within ``radius_km``.

    To avoid enumerating neighbour pairs, temperature counts are summed over the grid patches that
    cover the location's neighbourhood, and the counts from its own city are subtracted.
    """
    keys = ["city_id", "place", "record_date"]
    daily_means = materialize(
        weather.filter(
            has_no_nulls("city_id", OBSERVED_AT, "temperature")
            & is_valid_coordinate("lat", "lon")
        )
        .groupBy("city_id", "lat", "lon", utc_date(OBSERVED_AT).alias("record_date"))
        .agg(truncated_mean("temperature", 1).alias("avg_temp"))
        .select(
            "city_id", place("lat", "lon").alias("place"), "record_date", "avg_temp"
        ),
        "location-days",
    )
    grid = SpatialGrid(daily_means, radius_km, places_per_cube)
    covering_patches = grid.cover(
        daily_means.selectExpr("place AS probe")
    ).withColumnRenamed("probe", "place")
    neighbourhoods = daily_means.select(*keys).join(
        materialize(covering_patches, "surroundings"), "place"
    )
    patch_members = attach(daily_means, grid.patches(), ["place"])

    def count_nearby_temperatures(join_keys: list[str], sign: int) -> DataFrame:
        counts = patch_members.groupBy(*join_keys, "avg_temp").agg(
            (count("*") * sign).alias("copies")
        )
        return attach(neighbourhoods, counts, join_keys).select(
            *keys, "avg_temp", "copies"
        )

    all_city_counts = count_nearby_temperatures(["patch", "record_date"], 1)
    own_city_correction = count_nearby_temperatures(
        ["patch", "record_date", "city_id"], -1
    )
    medians = exact_quantiles(
        all_city_counts.union(own_city_correction),
        keys,
        "avg_temp",
        {"neighbour_median": 50},
        count="neighbours",
        bin_width=100,
        weight=col("copies"),
    )
    return daily_means.join(medians, keys, "left").selectExpr(
        "city_id",
        "place.*",
        "record_date",
        "avg_temp",
        "coalesce(neighbours, 0) AS neighbours",
        "neighbour_median",
        "avg_temp - neighbour_median AS deviation",
    )
