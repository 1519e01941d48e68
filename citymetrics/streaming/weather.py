"""Streaming jobs that incrementally update the weather tables from staged rows.

Rows are combined map-side, and each batch writes only its changes. Late rows are never dropped.
Spark's state store holds at most one small entry per city and period.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, current_timestamp, lit
from pyspark.sql.streaming import StreamingQuery

from citymetrics.functions.choosing import first_by, latest_first
from citymetrics.functions.times import HOUR, THREE_HOURS, shift, utc_date
from citymetrics.operators.integrity import has_no_nulls
from citymetrics.plans.facts.weather import (
    WEATHER_3H,
    WEATHER_DAILY,
    assign_time_buckets,
    summarize_buckets,
    summarize_days_with_readiness,
    with_day_close_markers,
)
from citymetrics.schemas import CITY_KEY_COLUMNS, EXTRACTED_AT, OBSERVED_AT
from citymetrics.streaming.journal import Journal, StreamTable
from citymetrics.streaming.running import StreamOptions, start, start_aggregation_stream

_VALUE_COLUMNS = ["temperature", "humidity", "weather_description"]


def _fetch_agg_exprs() -> list[Column]:
    latest = first_by(_VALUE_COLUMNS, [latest_first("last_extracted"), *_VALUE_COLUMNS])
    return [
        F.sum("fetches").alias("fetches"),
        F.min("first_extracted").alias("first_extracted"),
        F.max("last_extracted").alias("last_extracted"),
        *(latest[name].alias(name) for name in _VALUE_COLUMNS),
    ]


THREE_HOUR_FACTS = StreamTable.like(WEATHER_3H)
DAILY_FACTS = StreamTable.like(WEATHER_DAILY)

DISTINCT_OBSERVATIONS = StreamTable(
    name="weather_observations",
    schema=f"""
        city_id bigint, {OBSERVED_AT} timestamp, fetches bigint, first_extracted timestamp,
        last_extracted timestamp, temperature decimal(18,6), humidity int,
        weather_description string
    """,
    keys=("city_id", OBSERVED_AT),
    day=lambda: utc_date(OBSERVED_AT),
    merge=_fetch_agg_exprs,
)

CURRENT_CONDITIONS = StreamTable(
    name="current_conditions",
    schema="""
        country string, city_name string, observed_at timestamp, temperature decimal(18,6),
        weather_description string, last_extracted timestamp, is_stale boolean
    """,
    keys=tuple(CITY_KEY_COLUMNS),
    day=lambda: lit(None).cast("date"),
)


def start_three_hour_facts(
    weather: DataFrame, warehouse: str, options: StreamOptions
) -> StreamingQuery:
    """Upsert each 3-hour bucket as its rows arrive, without waiting for the bucket to close."""
    bucketed_df = assign_time_buckets(weather, THREE_HOURS)
    facts_df = summarize_buckets(bucketed_df).withColumn(
        "load_timestamp", current_timestamp()
    )
    return start_aggregation_stream(facts_df, warehouse, THREE_HOUR_FACTS, options)


def start_gated_daily_facts(
    weather: DataFrame, warehouse: str, options: StreamOptions
) -> StreamingQuery:
    """Publish a city's daily facts after the day's last hourly load, then apply late updates."""
    facts_df = (
        summarize_days_with_readiness(with_day_close_markers(weather, weather))
        .filter("is_ready")
        .withColumn("load_timestamp", current_timestamp())
    )
    return start_aggregation_stream(facts_df, warehouse, DAILY_FACTS, options)


def start_deduplication(
    weather: DataFrame, warehouse: str, options: StreamOptions
) -> StreamingQuery:
    """Deduplicate observations, keeping the fetch count and the most recently fetched values.

    The aggregates merge in any order, so each batch appends its own and the query is stateless.
    """
    table = DISTINCT_OBSERVATIONS
    journal = Journal(weather.sparkSession, warehouse, table)
    fetches_df = weather.filter(has_no_nulls(*table.keys)).selectExpr(
        *table.keys,
        *_VALUE_COLUMNS,
        "1L AS fetches",
        f"{EXTRACTED_AT} AS first_extracted",
        f"{EXTRACTED_AT} AS last_extracted",
    )

    def commit_batch(batch_df: DataFrame, batch_name: str) -> None:
        journal.commit(
            batch_name, {table: batch_df.groupBy(*table.keys).agg(*_fetch_agg_exprs())}
        )

    return start(fetches_df, commit_batch, options)


def start_current_conditions(
    weather: DataFrame,
    warehouse: str,
    options: StreamOptions,
    stale_after: timedelta = HOUR,
) -> StreamingQuery:
    """Maintain each city's latest weather, flagged stale if later fetches return nothing newer."""
    value_columns = ["temperature", "weather_description"]
    sort_order = [latest_first(OBSERVED_AT), latest_first(EXTRACTED_AT), *value_columns]
    is_stale = col("last_extracted") > shift("observed_at", stale_after)
    conditions_df = (
        weather.filter(has_no_nulls(*CITY_KEY_COLUMNS, OBSERVED_AT))
        .withColumn("observed_at", col(OBSERVED_AT))
        .groupBy(*CITY_KEY_COLUMNS)
        .agg(
            first_by(["observed_at", *value_columns], sort_order).alias("newest"),
            F.max(EXTRACTED_AT).alias("last_extracted"),
        )
        .select("*", "newest.*")
        .withColumn("is_stale", coalesce(is_stale, lit(False)))
    )
    return start_aggregation_stream(
        conditions_df, warehouse, CURRENT_CONDITIONS, options
    )
