"""End-to-end pipelines from API responses to fact tables.

A flow ingests unprocessed requests, then recomputes the facts for every day with rows from a batch
that has not been rolled up yet. Processed batches are checkpointed in the warehouse, so a flow
interrupted after any stage can be rerun to completion without appending duplicates.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime

from pyspark.sql import DataFrame

from citymetrics.plans.facts import traffic_jobs, weather_jobs
from citymetrics.plans.ingest.hourly import (
    TRAFFIC_FEED,
    WEATHER_FEED,
    ingest,
    find_unprocessed_requests,
)
from citymetrics.sources.folders import Folder
from citymetrics.sources.staging import (
    STAGED_TRAFFIC,
    STAGED_VERTICES,
    STAGED_WEATHER,
    StagedTable,
    Staging,
)


@contextmanager
def _track_stale_days(
    staging: Staging, checkpoint_path: str, *tables: StagedTable
) -> Iterator[list[date]]:
    """Yield the days affected by pending batches, and checkpoint those batches on success."""
    checkpoint_dir = Folder(staging.spark, checkpoint_path)
    pending_batches = set(staging.batches()) - set(checkpoint_dir.names())
    yield sorted(
        {day for table in tables for day in staging.days(table, pending_batches)}
    )
    for batch in pending_batches:
        checkpoint_dir.touch(batch)


def run_weather_flow(
    requests: DataFrame,
    staging: Staging,
    warehouse: str,
    run_time: datetime | None = None,
) -> list[date]:
    """Update staging and both weather fact tables, and return the recomputed days."""
    ingest(
        WEATHER_FEED,
        find_unprocessed_requests(WEATHER_FEED, requests, staging),
        staging,
    )
    with _track_stale_days(
        staging, f"{warehouse}/_covered/weather", STAGED_WEATHER
    ) as stale_days:
        weather = staging.read(STAGED_WEATHER, days=stale_days)
        weather_jobs.rebuild_days(weather, warehouse, stale_days, run_time)
    return stale_days


def run_traffic_flow(
    requests: DataFrame,
    staging: Staging,
    warehouse: str,
    run_time: datetime | None = None,
) -> list[date]:
    """Update staging and the daily segment facts, and return the recomputed days."""
    ingest(
        TRAFFIC_FEED,
        find_unprocessed_requests(TRAFFIC_FEED, requests, staging),
        staging,
    )
    source_tables = (STAGED_TRAFFIC, STAGED_VERTICES)
    with _track_stale_days(
        staging, f"{warehouse}/_covered/traffic", *source_tables
    ) as stale_days:
        traffic_dfs = (staging.read(table, days=stale_days) for table in source_tables)
        traffic_jobs.rebuild_days(*traffic_dfs, warehouse, stale_days, run_time)
    return stale_days
