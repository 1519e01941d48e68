"""Traffic fact table definitions and aggregations, shared by batch and streaming jobs.

Roads have no ID, so a segment is keyed by city, road class and approximate centroid: the mean of
an observation's vertices, truncated to three decimals. Vertices are always aggregated to one row
per observation before being joined to the observations, so the join is one-to-one.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr

from citymetrics.functions.means import (
    merged_mean,
    partial_mean,
    rounded_ratio,
    truncated_mean,
)
from citymetrics.functions.times import DAY, THREE_HOURS, floor_time, shift, time_steps
from citymetrics.operators.integrity import has_no_nulls
from citymetrics.schemas import EXTRACTED_AT, SEGMENT_KEY_COLUMNS
from citymetrics.sources.keyed import TableDefinition, partition_by_day

POSITION_DECIMALS = 3

AXES = ("latitude", "longitude")
_AVERAGED_COLUMNS = ("currentspeed", "freeflowspeed", "currenttraveltime", "confidence")
_TOTAL_COLUMNS = [
    *(
        f"{column}_{suffix}"
        for column in _AVERAGED_COLUMNS
        for suffix in ("sum", "count")
    ),
    "closures",
]
RUNNING_TOTALS = {
    name: "decimal(28,6)" if name.endswith("_sum") else "bigint"
    for name in (*_TOTAL_COLUMNS, "closure_reports", "observations")
}

# road_closure_occurances stays misspelled for compatibility with existing consumers of the table.
_MEASURES_SCHEMA = """
    city string, frc string, avg_speed decimal(18,1), avg_freeflowspeed decimal(18,1),
    avg_traveltime decimal(18,1), avg_confidence decimal(22,10), road_closure_occurances bigint,
    rough_latitude decimal(18,3), rough_longitude decimal(18,3), load_timestamp timestamp
"""


def _define_partitioned_table(name: str, keys: Sequence[str]) -> TableDefinition:
    schema = f"{_MEASURES_SCHEMA}, record_date timestamp"
    return TableDefinition(
        name, schema, [*keys, "record_date"], partition_by_day("record_date")
    )


TRAFFIC_DAILY = _define_partitioned_table("traffic_facts_daily", SEGMENT_KEY_COLUMNS)
TRAFFIC_3H = _define_partitioned_table("traffic_facts_every_3h", SEGMENT_KEY_COLUMNS)
TRAFFIC_VERTEX_WEIGHTED = _define_partitioned_table(
    "traffic_facts_vertex_weighted", ["city", "frc"]
)
TRAFFIC_SNAPSHOTS = TableDefinition(
    name="traffic_facts_snapshots",
    schema=_MEASURES_SCHEMA,
    keys=[*SEGMENT_KEY_COLUMNS, "load_timestamp"],
    partitioning=partition_by_day("load_timestamp"),
)
TABLE_BY_GRAIN = {DAY: TRAFFIC_DAILY, THREE_HOURS: TRAFFIC_3H}


def compute_rough_positions(vertices: DataFrame) -> DataFrame:
    """Compute the approximate centroid for each observation ``id`` that has vertices."""
    valid_vertices = vertices.filter(has_no_nulls("traffic_data_id"))
    centroid_columns = [
        truncated_mean(axis, POSITION_DECIMALS).alias(f"rough_{axis}") for axis in AXES
    ]
    return valid_vertices.groupBy(col("traffic_data_id").alias("id")).agg(
        *centroid_columns
    )


def assign_segments(observations: DataFrame, vertices: DataFrame) -> DataFrame:
    """Join each observation to its centroid, dropping rows with a null segment key or timestamp."""
    joined = observations.join(compute_rough_positions(vertices), "id")
    return joined.filter(has_no_nulls(*SEGMENT_KEY_COLUMNS, EXTRACTED_AT))


def _with_partial_aggregates(observations: DataFrame, weight: str = "1") -> DataFrame:
    """Add the weighted per-row sum and count columns used to compute the measures."""
    return observations.selectExpr(
        "*",
        *[f"{column} * {weight} AS {column}_sum" for column in _AVERAGED_COLUMNS],
        *[
            f"if({column} IS NULL, 0, {weight}) AS {column}_count"
            for column in _AVERAGED_COLUMNS
        ],
        f"cast(roadclosure as int) * {weight} AS closures",
    )


def _measure_columns() -> list[Column]:
    return [
        merged_mean("currentspeed", 1).alias("avg_speed"),
        merged_mean("freeflowspeed", 1).alias("avg_freeflowspeed"),
        merged_mean("currenttraveltime", 1).alias("avg_traveltime"),
        rounded_ratio("sum(confidence_sum)", "sum(confidence_count)", 10).alias(
            "avg_confidence"
        ),
        F.sum("closures").alias("road_closure_occurances"),
    ]


def aggregate_segment_facts(
    segment_observations: DataFrame, grain: timedelta = DAY, *extra_aggs: Column
) -> DataFrame:
    """Aggregate the traffic averages, closure counts and ``extra_aggs`` per segment and period."""
    period = floor_time(EXTRACTED_AT, grain).alias("record_date")
    return (
        _with_partial_aggregates(segment_observations)
        .groupBy(*SEGMENT_KEY_COLUMNS, period)
        .agg(*_measure_columns(), *extra_aggs)
    )


def compute_weighted_totals(segment_observations: DataFrame, weight: str) -> DataFrame:
    """Return each observation's `RUNNING_TOTALS` times ``weight``. A weight of -1 retracts it."""
    return _with_partial_aggregates(segment_observations, weight).select(
        *SEGMENT_KEY_COLUMNS,
        floor_time(EXTRACTED_AT, DAY).alias("record_date"),
        *_TOTAL_COLUMNS,
        expr(f"if(roadclosure IS NULL, 0, {weight})").alias("closure_reports"),
        col(weight).alias("observations"),
    )


def derive_facts_from_totals(totals: DataFrame) -> DataFrame:
    """Derive daily facts from timestamped totals for segments with a positive observation count."""
    count_aggs = [
        F.sum(name).alias(name) for name in ("closure_reports", "observations")
    ]
    closure_count = expr("if(closure_reports > 0, road_closure_occurances, NULL)")
    return (
        totals.groupBy(*SEGMENT_KEY_COLUMNS, "record_date")
        .agg(
            *_measure_columns(),
            *count_aggs,
            F.max("load_timestamp").alias("load_timestamp"),
        )
        .filter("observations > 0")
        .withColumn("road_closure_occurances", closure_count)
    )


def aggregate_vertex_weighted_facts(
    observations: DataFrame, vertices: DataFrame
) -> DataFrame:
    """Aggregate measures per city, road class and day, weighting observations by vertex count."""
    vertex_stats = vertices.groupBy(col("traffic_data_id").alias("id")).agg(
        count("*").alias("vertices"),
        *partial_mean("latitude"),
        *partial_mean("longitude"),
    )
    centroid_columns = [
        merged_mean(axis, POSITION_DECIMALS).alias(f"rough_{axis}") for axis in AXES
    ]
    joined = observations.filter(has_no_nulls("city", "frc", EXTRACTED_AT)).join(
        vertex_stats, "id"
    )
    return (
        _with_partial_aggregates(joined, weight="vertices")
        .groupBy("city", "frc", floor_time(EXTRACTED_AT, DAY).alias("record_date"))
        .agg(*_measure_columns(), *centroid_columns)
    )


def build_snapshot_history(segment_observations: DataFrame) -> DataFrame:
    """Build a day-to-date snapshot for each 3-hourly run, keyed by the run's ``load_timestamp``.

    Observations are pre-aggregated per 3-hour bucket, so only the bucket totals are exploded
    across the day's subsequent runs (at most eight).
    """
    bucket = floor_time(EXTRACTED_AT, THREE_HOURS).alias("bucket")
    snapshot_times = time_steps(
        shift("bucket", THREE_HOURS), shift(floor_time("bucket", DAY), DAY), THREE_HOURS
    )
    return (
        _with_partial_aggregates(segment_observations)
        .groupBy(*SEGMENT_KEY_COLUMNS, bucket)
        .agg(*[F.sum(column).alias(column) for column in _TOTAL_COLUMNS])
        .withColumn("load_timestamp", explode(snapshot_times))
        .groupBy(*SEGMENT_KEY_COLUMNS, "load_timestamp")
        .agg(*_measure_columns())
    )
