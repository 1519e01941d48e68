"""Load already-typed rows, such as external historical data, into staging."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, zeroifnull

from citymetrics.functions.times import utc_date, utc_hour
from citymetrics.operators.integrity import (
    IntegrityError,
    foreign_key_violations,
    primary_key_violations,
)
from citymetrics.schemas import EXTRACTED_AT, PARTITION_DAY, TRAFFIC, VERTICES, WEATHER
from citymetrics.sources.staging import (
    STAGED_TRAFFIC,
    STAGED_VERTICES,
    STAGED_WEATHER,
    StagedTable,
    Staging,
)


def bootstrap_weather_history(weather: DataFrame, staging: Staging) -> None:
    """Initialize staging from an existing weather table. Repeated calls are no-ops."""
    staging.append(
        {STAGED_WEATHER: weather.select(*WEATHER.columns)}, "weather-history"
    )


def bootstrap_hourly_weather(weather: DataFrame, staging: Staging) -> None:
    """Stage a weather table as one batch per extraction hour, skipping hours already staged."""
    batch_id = concat_ws(
        "-", lit("weather-hour"), utc_date(EXTRACTED_AT), utc_hour(EXTRACTED_AT)
    )
    staging.append_batches(STAGED_WEATHER, weather.select(*WEATHER.columns), batch_id)


def bootstrap_traffic_history(
    observations: DataFrame, vertices: DataFrame, staging: Staging
) -> None:
    """Initialize staging from existing traffic tables as is, including orphaned vertices."""
    staging.append(
        _build_traffic_tables(observations, vertices, staging), "traffic-history"
    )


def select_matching_vertices(observations: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return the vertices that belong to the given observations.

    The result is partitioned by observation ID, so validating and staging it needs no extra shuffle.
    """
    ids = observations.selectExpr("id AS traffic_data_id")
    return vertices.join(ids.hint("merge"), "traffic_data_id", "left_semi").select(
        vertices.columns
    )


def append_traffic(
    observations: DataFrame, vertices: DataFrame, staging: Staging, batch_id: str
) -> None:
    """Append observations and vertices atomically, skipping a batch that is already committed."""
    if batch_id not in staging.batches():
        staging.append(
            validate_traffic_batch(observations, vertices, staging), batch_id
        )


def validate_traffic_batch(
    observations: DataFrame, vertices: DataFrame, staging: Staging
) -> dict[StagedTable, DataFrame]:
    """Return rows for both tables. Raise `IntegrityError` on a primary or foreign key violation."""
    existing_ids = staging.read(STAGED_TRAFFIC).select("id")
    pk_violations = primary_key_violations(observations, ["id"], existing_ids)
    fk_violations = foreign_key_violations(
        vertices,
        "traffic_data_id",
        observations.select("id").union(existing_ids).hint("merge"),
    )
    violation = (
        pk_violations.select("id", "violation")
        .union(fk_violations.select("traffic_data_id", lit("unknown_parent")))
        .first()
    )
    if violation:
        raise IntegrityError(
            f"Traffic batch refused: {violation.violation} for id {violation.id}"
        )
    return _build_traffic_tables(observations, vertices, staging)


def _build_traffic_tables(
    observations: DataFrame, vertices: DataFrame, staging: Staging
) -> dict[StagedTable, DataFrame]:
    """Build both tables, partitioning vertices by their observation's date, not their own."""
    parent_days = (
        observations.select("id", utc_date(EXTRACTED_AT))
        .union(staging.read(STAGED_TRAFFIC).select("id", PARTITION_DAY))
        .toDF("traffic_data_id", PARTITION_DAY)
        .hint("merge")
    )
    dated_vertices = vertices.select(*VERTICES.columns).join(
        parent_days, "traffic_data_id", "left"
    )
    return {
        STAGED_TRAFFIC: observations.select(*TRAFFIC.columns),
        STAGED_VERTICES: dated_vertices.select(*VERTICES.columns, PARTITION_DAY),
    }


def count_staged_traffic(staging: Staging) -> DataFrame:
    """Count the committed observations and their vertices per extraction date."""
    vertex_counts = (
        staging.read(STAGED_VERTICES)
        .groupBy(col("traffic_data_id").alias("id"))
        .count()
    )
    return (
        staging.read(STAGED_TRAFFIC)
        .join(vertex_counts, "id", "left")
        .groupBy(utc_date(EXTRACTED_AT).alias("extraction_date"))
        .agg(
            count("*").alias("observations"),
            F.sum(zeroifnull("count")).alias("vertices"),
        )
    )
