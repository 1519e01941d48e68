"""Staging audits for rows excluded from the facts, late-arriving data and missing data."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lead,
    lit,
    struct,
    when,
)

from citymetrics.functions.means import truncated_mean
from citymetrics.functions.times import (
    HOUR,
    SECOND,
    THREE_HOURS,
    floor_time,
    period_number,
    shift,
    utc_date,
)
from citymetrics.operators.integrity import has_no_nulls, has_null
from citymetrics.operators.ordering import find_runs
from citymetrics.operators.quantiles import exact_quantiles
from citymetrics.operators.spreading import attach
from citymetrics.plans.facts.weather import FACT_KEY, assign_time_buckets
from citymetrics.schemas import (
    CITY_KEY_COLUMNS,
    EXTRACTED_AT,
    OBSERVED_AT,
    TRAFFIC,
    VERTICES,
    WEATHER,
)
from citymetrics.sources.scratch import materialize


def count_rows_by_status(
    weather: DataFrame, observations: DataFrame, vertices: DataFrame
) -> DataFrame:
    """Count rows per table, extraction date and status (``usable`` or the exclusion reason)."""
    # An observation's vertices nearly always share a timestamp, giving about one row per id.
    vertex_groups = vertices.groupBy(
        col("traffic_data_id").alias("id"), EXTRACTED_AT
    ).agg(
        count("*").alias("copies"),
        count("latitude").alias("latitudes"),
        count("longitude").alias("longitudes"),
    )
    vertex_groups = materialize(vertex_groups, "vertex-groups")
    position_flags = vertex_groups.groupBy("id").agg(
        expr("sum(latitudes) > 0 AND sum(longitudes) > 0").alias("has_position")
    )
    parents = observations.selectExpr(
        "id", f"{EXTRACTED_AT} AS parent_time", "true AS has_parent"
    )

    def assign_status(
        table: str, df: DataFrame, row_count: Column, exclusion_rules: dict[str, Column]
    ) -> DataFrame:
        status = coalesce(
            *[when(condition, name) for name, condition in exclusion_rules.items()],
            lit("usable"),
        )
        return df.select(
            lit(table).alias("source_table"),
            utc_date(EXTRACTED_AT).alias("extraction_date"),
            status.alias("status"),
            row_count.alias("copies"),
        )

    status_dfs = [
        assign_status(
            WEATHER.table,
            weather,
            lit(1),
            {"no_time": isnull(OBSERVED_AT), "no_key": has_null(CITY_KEY_COLUMNS)},
        ),
        assign_status(
            TRAFFIC.table,
            observations.join(position_flags, "id", "left"),
            lit(1),
            {
                "no_time": isnull(EXTRACTED_AT),
                "no_key": has_null(["city", "frc"]),
                "no_vertices": isnull("has_position"),
                "no_position": ~col("has_position"),
            },
        ),
        assign_status(
            VERTICES.table,
            attach(vertex_groups, parents, ["id"], "left"),
            col("copies"),
            {
                "no_parent": isnull("id"),
                "orphan": isnull("has_parent"),
                "time_mismatch": expr(f"{EXTRACTED_AT} IS DISTINCT FROM parent_time"),
            },
        ),
    ]
    return (
        reduce(DataFrame.union, status_dfs)
        .groupBy("source_table", "extraction_date", "status")
        .agg(F.sum("copies").alias("row_count"))
    )


def measure_late_row_impact(weather: DataFrame) -> DataFrame:
    """Return the 3-hour facts that have late-arriving rows, and the effect of omitting those rows.

    A row is late if it was fetched after the last run of its observation day.
    """
    is_late = coalesce(utc_date(EXTRACTED_AT) > utc_date(OBSERVED_AT), lit(False))
    effect = (
        when(col("on_time_rows") == 0, "missing")
        .when(expr("scheduled_avg_temp IS DISTINCT FROM full_avg_temp"), "changed")
        .otherwise("same")
    )
    return (
        assign_time_buckets(weather, THREE_HOURS)
        .withColumn("is_late", is_late)
        .groupBy(*FACT_KEY)
        .agg(
            expr("count_if(NOT is_late)").alias("on_time_rows"),
            count_if("is_late").alias("late_rows"),
            truncated_mean("if(is_late, NULL, temperature)", 1).alias(
                "scheduled_avg_temp"
            ),
            truncated_mean("temperature", 1).alias("full_avg_temp"),
        )
        .filter("late_rows > 0")
        .withColumn("effect", effect)
    )


def find_poll_gaps(weather: DataFrame) -> DataFrame:
    """Return each city's gaps of whole clock hours between consecutive fetches."""
    # After ``distinct`` a city has at most one row per hour, however often it is polled.
    polled_hours = (
        weather.filter(has_no_nulls(*CITY_KEY_COLUMNS, EXTRACTED_AT))
        .select(*CITY_KEY_COLUMNS, floor_time(EXTRACTED_AT, HOUR).alias("hour"))
        .distinct()
    )
    return (
        polled_hours.select(
            *CITY_KEY_COLUMNS,
            shift("hour", HOUR).alias("gap_start"),
            lead("hour")
            .over(Window.partitionBy(*CITY_KEY_COLUMNS).orderBy("hour"))
            .alias("gap_end"),
        )
        .filter("gap_end > gap_start")
        .withColumn(
            "missing_hours",
            period_number("gap_end", HOUR) - period_number("gap_start", HOUR),
        )
    )


def compute_lag_profile(weather: DataFrame) -> DataFrame:
    """Summarize observation-to-extraction lag in seconds, per country and extraction date."""
    keys = ["country", "extraction_date"]
    lag_counts = (
        weather.filter(has_no_nulls(OBSERVED_AT, EXTRACTED_AT))
        .groupBy(
            "country",
            utc_date(EXTRACTED_AT).alias("extraction_date"),
            (
                period_number(EXTRACTED_AT, SECOND) - period_number(OBSERVED_AT, SECOND)
            ).alias("lag"),
        )
        .agg(
            count("*").alias("copies"),
            count_if(utc_date(OBSERVED_AT) < utc_date(EXTRACTED_AT)).alias(
                "from_earlier_day"
            ),
        )
    )
    percentiles = {"median_lag": 50, "p99_lag": 99}
    quantiles = exact_quantiles(
        lag_counts,
        keys,
        "lag",
        percentiles,
        count="row_count",
        bin_width=3600,
        weight=col("copies"),
    )
    lag_stats = lag_counts.groupBy(*keys).agg(
        F.max("lag").alias("max_lag"),
        F.sum("from_earlier_day").alias("earlier_day_rows"),
        expr("sum(if(lag < 0, copies, 0))").alias("ahead_rows"),
    )
    return attach(quantiles, lag_stats, keys)


def build_city_name_history(weather: DataFrame) -> DataFrame:
    """Build an SCD Type 2 name history per city id, to explain facts split by a rename."""
    names = (
        weather.filter(has_no_nulls("city_id", *CITY_KEY_COLUMNS, OBSERVED_AT))
        .groupBy("city_id", OBSERVED_AT)
        .agg(F.min(struct(*CITY_KEY_COLUMNS)).alias("name"))
    )
    return find_runs(names, ["city_id"], OBSERVED_AT, "name").selectExpr(
        "city_id",
        "int(run_no) AS version_no",
        "name.*",
        "first_time AS valid_from",
        "next_time AS valid_to",
        "points AS observation_times",
    )
