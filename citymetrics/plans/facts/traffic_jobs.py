"""Jobs that write the traffic fact tables.

Each job upserts, so it is safe to rerun and does not affect other days. A ``run_date`` of None
means all days, and a ``run_time`` of None means the current time.
"""

from collections.abc import Collection
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col

from citymetrics.functions.times import DAY
from citymetrics.operators.days import collect_distinct_dates, filter_by_dates
from citymetrics.plans.facts.publishing import publish
from citymetrics.plans.facts.traffic import (
    TABLE_BY_GRAIN,
    TRAFFIC_SNAPSHOTS,
    TRAFFIC_VERTEX_WEIGHTED,
    assign_segments,
    aggregate_segment_facts,
    build_snapshot_history,
    aggregate_vertex_weighted_facts,
)
from citymetrics.schemas import EXTRACTED_AT, PARTITION_DAY
from citymetrics.sources.keyed import KeyedTable


def _filter_to_days(
    observations: DataFrame, vertices: DataFrame, days: Collection[date] | None
) -> tuple[DataFrame, DataFrame]:
    """Filter observations to ``days``, and vertices too if they have a partition column.

    Staging partitions vertices by their observation's day. A vertex's own timestamp is unreliable.
    """
    if days is None:
        return observations, vertices
    if PARTITION_DAY in vertices.columns:
        vertices = filter_by_dates(vertices, EXTRACTED_AT, days)
    return filter_by_dates(observations, EXTRACTED_AT, days), vertices


def rebuild_days(
    observations: DataFrame,
    vertices: DataFrame,
    warehouse: str,
    days: Collection[date] | None,
    run_time: datetime | None = None,
    grain: timedelta = DAY,
) -> DataFrame:
    """Recompute the daily or 3-hour segment facts for ``days`` and return the fact table.

    A late-arriving vertex can change an observation's centroid, so rows with stale centroids are
    deleted for each recomputed city, road class and period.
    """
    facts = aggregate_segment_facts(
        assign_segments(*_filter_to_days(observations, vertices, days)), grain
    )
    replace_keys = ["city", "frc", "record_date"]
    return publish(
        facts, warehouse, TABLE_BY_GRAIN[grain], run_time, days, replacing=replace_keys
    ).read()


def run_segment_rollup(
    observations: DataFrame,
    vertices: DataFrame,
    warehouse: str,
    run_date: date | None = None,
    run_time: datetime | None = None,
    grain: timedelta = DAY,
) -> DataFrame:
    """Recompute one run date's segment facts and return the fact table."""
    days = [run_date] if run_date else None
    return rebuild_days(observations, vertices, warehouse, days, run_time, grain)


def run_vertex_weighted_rollup(
    observations: DataFrame,
    vertices: DataFrame,
    warehouse: str,
    run_date: date | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Recompute one run date's facts per city and road class and return the fact table."""
    days = [run_date] if run_date else None
    facts = aggregate_vertex_weighted_facts(
        *_filter_to_days(observations, vertices, days)
    )
    return publish(facts, warehouse, TRAFFIC_VERTEX_WEIGHTED, run_time, days).read()


def refresh_since(
    observations: DataFrame,
    vertices: DataFrame,
    warehouse: str,
    since: datetime,
    run_time: datetime | None = None,
    grain: timedelta = DAY,
) -> DataFrame:
    """Recompute only the facts that have an observation extracted at or after ``since``."""
    is_new = col(EXTRACTED_AT) >= since
    affected_days = collect_distinct_dates(observations.filter(is_new), EXTRACTED_AT)
    segment_observations = assign_segments(
        *_filter_to_days(observations, vertices, affected_days)
    )
    facts = aggregate_segment_facts(
        segment_observations, grain, bool_or(is_new).alias("has_news")
    ).filter("has_news")
    return publish(
        facts, warehouse, TABLE_BY_GRAIN[grain], run_time, affected_days
    ).read()


def get_snapshot_day(run_time: datetime) -> date:
    """Return the UTC date that a snapshot covers. A midnight run covers the previous day."""
    return (run_time.astimezone(timezone.utc) - timedelta.resolution).date()


def take_snapshot(
    observations: DataFrame, vertices: DataFrame, warehouse: str, run_time: datetime
) -> DataFrame:
    """Upsert the day-to-date facts as of ``run_time`` and return the snapshot table."""
    prior_observations = observations.filter(col(EXTRACTED_AT) < run_time)
    facts = aggregate_segment_facts(
        assign_segments(
            *_filter_to_days(prior_observations, vertices, [get_snapshot_day(run_time)])
        )
    )
    return publish(facts, warehouse, TRAFFIC_SNAPSHOTS, run_time).read()


def backfill_snapshots(
    observations: DataFrame,
    vertices: DataFrame,
    warehouse: str,
    days: Collection[date] | None = None,
) -> DataFrame:
    """Upsert all eight snapshots for each day in one pass and return the snapshot table."""
    table = KeyedTable(observations.sparkSession, warehouse, TRAFFIC_SNAPSHOTS)
    snapshots = build_snapshot_history(
        assign_segments(*_filter_to_days(observations, vertices, days))
    )
    table.upsert(snapshots, check_keys=False)
    return table.read()
