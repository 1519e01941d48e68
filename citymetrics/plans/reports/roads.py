"""Reports on speeds, delays and closures."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    desc,
    expr,
    weekday,
)

from citymetrics.functions.means import truncated_mean
from citymetrics.functions.roads import is_congested, is_open, speed_ratio
from citymetrics.functions.times import THREE_HOURS, floor_time, utc_date, utc_hour
from citymetrics.operators.integrity import has_no_nulls
from citymetrics.operators.ordering import find_runs
from citymetrics.operators.quantiles import exact_quantiles
from citymetrics.operators.ranking import top_per_group
from citymetrics.operators.spreading import attach
from citymetrics.plans.facts.traffic import assign_segments
from citymetrics.schemas import EXTRACTED_AT, SEGMENT_KEY_COLUMNS
from citymetrics.sources.scratch import materialize


def compute_weekly_profile(observations: DataFrame) -> DataFrame:
    """Aggregate open-road traffic by city, road class, day of week (Monday = 1) and hour."""
    day_of_week = weekday(utc_date(EXTRACTED_AT)) + 1
    return (
        observations.filter(
            has_no_nulls("city", "frc", EXTRACTED_AT, "currentspeed") & is_open()
        )
        .filter("freeflowspeed > 0")
        .groupBy(
            "city",
            "frc",
            day_of_week.alias("day_of_week"),
            utc_hour(EXTRACTED_AT).alias("hour_of_day"),
        )
        .agg(
            count("*").alias("observations"),
            truncated_mean("currentspeed", 1).alias("avg_speed"),
            avg(speed_ratio()).alias("avg_speed_ratio"),
            count_if(is_congested()).alias("congested"),
        )
    )


def rank_segments_by_delay(
    observations: DataFrame, vertices: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` segments per city and day by mean delay relative to free flow."""
    valid_observations = observations.filter(
        has_no_nulls("currenttraveltime", "freeflowtraveltime") & is_open()
    )
    delays = (
        assign_segments(valid_observations, vertices)
        .groupBy(*SEGMENT_KEY_COLUMNS, utc_date(EXTRACTED_AT).alias("record_date"))
        .agg(
            count("*").alias("observations"),
            truncated_mean("currenttraveltime - freeflowtraveltime", 1).alias(
                "avg_delay"
            ),
        )
    )
    order_by = [desc("avg_delay"), "frc", "rough_latitude", "rough_longitude"]
    ranked = top_per_group(
        delays, ["city", "record_date"], order_by, top_n, "delay_rank"
    )
    return ranked.select(
        *SEGMENT_KEY_COLUMNS, "record_date", "delay_rank", "observations", "avg_delay"
    )


def find_closure_episodes(observations: DataFrame, vertices: DataFrame) -> DataFrame:
    """Find each segment's closure and reopening times. A missed poll does not end an episode."""
    polls = (
        assign_segments(observations.filter(has_no_nulls("roadclosure")), vertices)
        .groupBy(*SEGMENT_KEY_COLUMNS, EXTRACTED_AT)
        .agg(bool_or("roadclosure").alias("closed"))
    )
    return (
        find_runs(polls, SEGMENT_KEY_COLUMNS, EXTRACTED_AT, "closed")
        .filter("closed")
        .selectExpr(
            *SEGMENT_KEY_COLUMNS,
            "first_time AS closed_from",
            "last_time AS last_closed",
            "next_time AS reopened_at",
            "points AS closed_polls",
        )
    )


def compute_travel_time_reliability(
    observations: DataFrame, vertices: DataFrame
) -> DataFrame:
    """Compute the median and 95th-percentile travel times and the buffer index per segment."""
    segment_observations = assign_segments(
        observations.filter(is_open()).filter("currenttraveltime > 0"), vertices
    )
    percentiles = {"median_traveltime": 50, "p95_traveltime": 95}
    travel_time_stats = exact_quantiles(
        segment_observations,
        SEGMENT_KEY_COLUMNS,
        "currenttraveltime",
        percentiles,
        count="observations",
        bin_width=10,
    )
    buffer_index = expr(
        "double(p95_traveltime - median_traveltime) / double(median_traveltime)"
    )
    return travel_time_stats.withColumn("buffer_index", buffer_index)


def detect_incidents(
    observations: DataFrame,
    vertices: DataFrame,
    min_observations: int = 8,
    threshold_percent: int = 60,
) -> DataFrame:
    """Return observations below ``threshold_percent`` of their segment's median speed.

    The median is computed per 3-hour slot of the day so that normal rush hours are not flagged.
    """
    slot_key = [*SEGMENT_KEY_COLUMNS, "slot_hour"]
    segment_speeds = materialize(
        assign_segments(
            observations.filter(has_no_nulls("currentspeed") & is_open()), vertices
        ).select(
            "id",
            *SEGMENT_KEY_COLUMNS,
            EXTRACTED_AT,
            utc_hour(floor_time(EXTRACTED_AT, THREE_HOURS)).alias("slot_hour"),
            "currentspeed",
        ),
        "segment-speeds",
    )
    baselines = exact_quantiles(
        segment_speeds,
        slot_key,
        "currentspeed",
        {"usual_speed": 50},
        count="peers",
        bin_width=5,
    )
    return (
        attach(
            segment_speeds, baselines.filter(col("peers") >= min_observations), slot_key
        )
        .filter(col("currentspeed") * 100 < col("usual_speed") * threshold_percent)
        .select(*segment_speeds.columns, "usual_speed", "peers")
    )


def build_congestion_grid(
    observations: DataFrame, vertices: DataFrame, cells_per_degree: int = 100
) -> DataFrame:
    """Build a daily heat map, counting each observation once per cell its vertices fall in."""
    cells = (
        vertices.filter(has_no_nulls("latitude", "longitude"))
        .selectExpr(
            "traffic_data_id AS id",
            f"int(floor(latitude * {cells_per_degree})) AS lat_cell",
            f"int(floor(longitude * {cells_per_degree})) AS lon_cell",
        )
        .distinct()
    )
    return (
        observations.filter(has_no_nulls(EXTRACTED_AT))
        .join(cells, "id")
        .groupBy("lat_cell", "lon_cell", utc_date(EXTRACTED_AT).alias("record_date"))
        .agg(
            count("*").alias("observations"),
            count_if("roadclosure").alias("closures"),
            avg(speed_ratio()).alias("avg_speed_ratio"),
        )
    )
