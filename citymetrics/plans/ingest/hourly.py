"""Hourly ingestion of JSON API responses into staging.

Each batch stores its accepted rows together with a ledger of every request it processed. The ledger
quarantines rejected requests and lets later runs skip requests that were already processed.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from citymetrics.operators.days import collect_distinct_dates
from citymetrics.operators.spreading import run_concurrently, repartition_if_small
from citymetrics.plans.ingest.polling import read_request_log
from citymetrics.schemas import EXTRACTED_AT, PARTITION_DAY, TRAFFIC, WEATHER
from citymetrics.session import JSON_SETTINGS, temporary_settings
from citymetrics.sources.answers import (
    explode_vertices,
    flatten_traffic,
    flatten_weather,
)
from citymetrics.sources.csv_sets import read_csv_set, write_csv_set
from citymetrics.sources.folders import ManagedFolder
from citymetrics.sources.keyed import KeyedTable, TableDefinition, partition_by_day
from citymetrics.sources.scratch import working_copy
from citymetrics.sources.staging import (
    STAGED_TRAFFIC,
    STAGED_VERTICES,
    STAGED_WEATHER,
    StagedTable,
    Staging,
)

_REQUEST_KEY = ["fetch_id", "target_id", EXTRACTED_AT]
# The reason and payload are null for successfully loaded requests.
_LEDGER_SCHEMA = f"""
    fetch_id bigint, target_id bigint, {EXTRACTED_AT} timestamp, reason string, detail string,
    payload string
"""


@dataclass(frozen=True)
class Feed:
    """Defines how an API's responses are flattened and split into staging tables."""

    name: str
    flatten: Callable[[DataFrame], DataFrame]
    split: Callable[[DataFrame], dict[StagedTable, DataFrame]]

    @property
    def ledger(self) -> StagedTable:
        return StagedTable(f"{self.name}_requests", _LEDGER_SCHEMA, EXTRACTED_AT)


def _build_weather_tables(accepted: DataFrame) -> dict[StagedTable, DataFrame]:
    return {STAGED_WEATHER: accepted.select(*WEATHER.columns, "fetch_id")}


def _build_traffic_tables(accepted: DataFrame) -> dict[StagedTable, DataFrame]:
    return {
        STAGED_TRAFFIC: accepted.select(*TRAFFIC.columns, "fetch_id"),
        STAGED_VERTICES: explode_vertices(accepted),
    }


WEATHER_FEED = Feed("weather", flatten_weather, _build_weather_tables)
TRAFFIC_FEED = Feed("traffic", flatten_traffic, _build_traffic_tables)
FEEDS = {feed.name: feed for feed in (WEATHER_FEED, TRAFFIC_FEED)}


def run_hourly_ingest(
    spark: SparkSession,
    feed: Feed,
    requests_path: str,
    landing: str | None,
    staging_path: str,
    since: datetime | None = None,
) -> str:
    """Load unprocessed requests from the log into staging and return the batch name.

    Pass ``since`` to skip polls scheduled before that time and avoid a full scan of a large log.
    """
    staging = Staging(spark, staging_path)
    requests = read_request_log(spark, requests_path, feed.name, since)
    return ingest(
        feed, find_unprocessed_requests(feed, requests, staging), staging, landing
    )


def find_unprocessed_requests(
    feed: Feed, requests: DataFrame, staging: Staging
) -> DataFrame:
    """Return the requests missing from the ledger, reading only the partitions for their dates."""
    if not staging.holds(feed.ledger):
        return requests
    processed = staging.read(
        feed.ledger, days=collect_distinct_dates(requests, EXTRACTED_AT)
    )
    return requests.join(processed, _REQUEST_KEY, "left_anti")


def ingest(
    feed: Feed,
    requests: DataFrame,
    staging: Staging,
    landing: str | None = None,
    batch: str | None = None,
) -> str:
    """Validate requests, write the results as one batch and return the batch name.

    If ``landing`` is set, accepted rows are round-tripped through CSV files in a new directory
    there, which is removed after a successful load and kept on failure. Otherwise they are written
    directly to staging.
    """
    with (
        temporary_settings(requests.sparkSession, JSON_SETTINGS),
        working_copy(_validate_requests(feed, requests), "requests") as validated,
    ):
        tables = feed.split(validated.filter("reason IS NULL"))
        ledger = {
            feed.ledger: validated.select(*_REQUEST_KEY, "reason", "detail", "payload")
        }
        if landing is None:
            return staging.append(tables | ledger, batch)
        folder = ManagedFolder(staging.spark, landing, feed.name)
        roundtrips = [
            partial(_roundtrip_through_landing, df, folder / table.name)
            for table, df in tables.items()
        ]
        landed_tables = dict(zip(tables, run_concurrently(staging.spark, *roundtrips)))
        batch = staging.append(landed_tables | ledger, batch)
    folder.remove()
    return batch


def _validate_requests(feed: Feed, requests: DataFrame) -> DataFrame:
    # The payload is by far the widest column, and accepted requests no longer need it.
    rejected_payload = expr("if(reason IS NULL, NULL, payload)")
    return feed.flatten(repartition_if_small(requests)).withColumn(
        "payload", rejected_payload
    )


def _roundtrip_through_landing(rows: DataFrame, path: str) -> DataFrame:
    write_csv_set(rows, path)
    return read_csv_set(rows.sparkSession, path, rows.schema)


def read_rejected_requests(feed: Feed, staging: Staging) -> DataFrame:
    """Read all rejected requests from the feed's ledger, with their payloads and reasons."""
    return staging.read(feed.ledger).filter("reason IS NOT NULL").drop(PARTITION_DAY)


def quarantine_invalid_requests(
    feed: Feed, requests: DataFrame, warehouse: str
) -> DataFrame:
    """Validate requests without loading them, and upsert invalid ones into a quarantine table."""
    definition = TableDefinition(
        f"{feed.name}_quarantine",
        _LEDGER_SCHEMA,
        _REQUEST_KEY,
        partition_by_day(EXTRACTED_AT),
    )
    table = KeyedTable(requests.sparkSession, warehouse, definition)
    with temporary_settings(requests.sparkSession, JSON_SETTINGS):
        table.upsert(
            _validate_requests(feed, requests).filter("reason IS NOT NULL"),
            check_keys=False,
        )
    return table.read()
