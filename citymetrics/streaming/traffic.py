"""Streaming jobs that incrementally update the traffic tables from staged rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode, expr, lit, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from citymetrics.functions.means import truncated_mean, truncated_ratio
from citymetrics.functions.roads import closure_count
from citymetrics.functions.times import HOUR, floor_time, now, shift, utc_date
from citymetrics.operators.integrity import has_no_nulls
from citymetrics.operators.spreading import semi_join
from citymetrics.plans.facts.publishing import stamped
from citymetrics.plans.facts.traffic import (
    AXES,
    POSITION_DECIMALS,
    RUNNING_TOTALS,
    TRAFFIC_DAILY,
    compute_weighted_totals,
    derive_facts_from_totals,
)
from citymetrics.schemas import EXTRACTED_AT, SEGMENT_KEY_COLUMNS, TRAFFIC
from citymetrics.streaming.journal import Journal, StreamTable
from citymetrics.streaming.running import (
    StreamOptions,
    start_aggregation_stream,
    start_journaled_stream,
)


def _observation_agg_exprs(condition: str = "true") -> list[Column]:
    """Build aggregates for an id's observation and vertex sums over rows matching ``condition``."""
    agg_funcs = {"observation": "max"} | {
        f"{axis}_{stat}": "sum" for axis in AXES for stat in ("sum", "count")
    }
    return [
        expr(f"{agg_func}({name}) FILTER (WHERE {condition})").alias(name)
        for name, agg_func in agg_funcs.items()
    ]


def _totals_agg_exprs() -> list[Column]:
    sums = (F.sum(name).alias(name) for name in RUNNING_TOTALS)
    return [*sums, F.max("load_timestamp").alias("load_timestamp")]


SLIDING_SPEEDS = StreamTable(
    name="sliding_speeds",
    schema="""
        city string, frc string, window_start timestamp, observations bigint,
        avg_speed decimal(18,1), min_speed decimal(18,6), road_closure_occurances bigint
    """,
    keys=("city", "frc", "window_start"),
    day=lambda: utc_date("window_start"),
)

# Partition by arrival date, since a vertex may not have its observation's timestamp.
OBSERVATION_STATE = StreamTable(
    name="sightings",
    schema=f"""
        id string, observation struct<{TRAFFIC.schema}>, latitude_sum decimal(24,8),
        latitude_count bigint, longitude_sum decimal(24,8), longitude_count bigint
    """,
    keys=("id",),
    day=lambda: lit(now().date()),
    merge=_observation_agg_exprs,
)

SEGMENT_TOTALS = StreamTable(
    name="segment_totals",
    schema=f"""
        city string, frc string, rough_latitude decimal(18,3), rough_longitude decimal(18,3),
        record_date timestamp, load_timestamp timestamp,
        {", ".join(map(" ".join, RUNNING_TOTALS.items()))}
    """,
    keys=(*SEGMENT_KEY_COLUMNS, "record_date"),
    day=lambda: utc_date("record_date"),
    merge=_totals_agg_exprs,
)


def start_sliding_speeds(
    observations: DataFrame, warehouse: str, options: StreamOptions, hours: int = 3
) -> StreamingQuery:
    """Aggregate speeds and closures per city and road class over windows that slide hourly."""
    hour_start = floor_time(EXTRACTED_AT, HOUR)
    window_starts = array(
        *[shift(hour_start, -offset * HOUR) for offset in range(hours)]
    )
    windowed_df = observations.filter(
        has_no_nulls("city", "frc", EXTRACTED_AT)
    ).withColumn("window_start", explode(window_starts))
    aggregated_df = windowed_df.groupBy(*SLIDING_SPEEDS.keys).agg(
        count("*").alias("observations"),
        truncated_mean("currentspeed", 1).alias("avg_speed"),
        F.min("currentspeed").alias("min_speed"),
        closure_count().alias("road_closure_occurances"),
    )
    return start_aggregation_stream(aggregated_df, warehouse, SLIDING_SPEEDS, options)


def read_segment_facts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Read the current daily facts maintained by `start_segment_facts`."""
    totals_df = Journal(spark, warehouse, SEGMENT_TOTALS).entries(SEGMENT_TOTALS)
    return derive_facts_from_totals(totals_df).to(
        StructType.fromDDL(TRAFFIC_DAILY.schema)
    )


def _compute_observation_deltas(
    state_df: DataFrame, updates_df: DataFrame
) -> DataFrame:
    """Return each updated observation's old state (``weight`` -1) and new state (``weight`` 1)."""
    before, after = (
        struct(*_observation_agg_exprs(condition))
        for condition in ("NOT is_new", "true")
    )
    position_columns = {
        f"rough_{axis}": truncated_ratio(
            f"{axis}_sum", f"{axis}_count", POSITION_DECIMALS
        )
        for axis in AXES
    }
    return (
        state_df.selectExpr(*updates_df.columns, "false AS is_new")
        .union(updates_df.selectExpr("*", "true AS is_new"))
        .groupBy("id")
        .agg(before.alias("before"), after.alias("after"))
        .selectExpr("explode(map(-1, before, 1, after)) AS (weight, sighted)")
        .select("weight", "sighted.*", "sighted.observation.*")
        .withColumns(position_columns)
        .filter(has_no_nulls(*SEGMENT_KEY_COLUMNS, EXTRACTED_AT))
    )


def start_segment_facts(
    observations: DataFrame, vertices: DataFrame, warehouse: str, options: StreamOptions
) -> StreamingQuery:
    """Maintain the daily segment facts from observations and vertices arriving in any order.

    A late vertex can move an observation to another segment, so each batch looks up the previous
    state of its ids, subtracts their contributions from the old segments' totals, and adds them to
    the new segments' totals.
    """
    journal = Journal(observations.sparkSession, warehouse, SEGMENT_TOTALS)
    vertex_stats_df = vertices.selectExpr(
        "traffic_data_id AS id",
        *(f"{axis} AS {axis}_sum" for axis in AXES),
        *(f"bigint({axis} IS NOT NULL) AS {axis}_count" for axis in AXES),
    )
    events_df = (
        observations.select("id", struct(*TRAFFIC.columns).alias("observation"))
        .unionByName(vertex_stats_df, allowMissingColumns=True)
        .filter(has_no_nulls("id"))
    )

    def aggregate_by_id(df: DataFrame) -> DataFrame:
        return df.groupBy("id").agg(*_observation_agg_exprs())

    def compute_changes(updates_df: DataFrame) -> dict[StreamTable, DataFrame]:
        state_df = semi_join(
            journal.entries(OBSERVATION_STATE), updates_df.select("id"), ["id"]
        )
        deltas_df = stamped(
            compute_weighted_totals(
                _compute_observation_deltas(state_df, updates_df), "weight"
            )
        )
        totals_df = deltas_df.groupBy(*SEGMENT_TOTALS.keys).agg(*_totals_agg_exprs())
        return {OBSERVATION_STATE: updates_df, SEGMENT_TOTALS: totals_df}

    return start_journaled_stream(
        events_df, journal, aggregate_by_id, compute_changes, options
    )
