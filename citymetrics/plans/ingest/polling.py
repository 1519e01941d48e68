"""Hourly API polling: fetch and store responses for the configured pollers."""

from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    create_map,
    expr,
    lit,
    replace,
    try_element_at,
    url_encode,
    when,
    xxhash64,
)

from citymetrics.schemas import EXTRACTED_AT, PARTITION_DAY, REQUEST_SCHEMA
from citymetrics.sources.answers import HTTP_OK
from citymetrics.sources.services import ATTEMPT_SCHEMA, FetchPolicy, Transport, fetch
from citymetrics.sources.staging import StagedTable, Staging

# URL templates for weather in metric units and traffic speeds in km/h at zoom level 10. The hosts
# are placeholders; pass the real service URLs in the same format.
URL_TEMPLATES = {
    "weather": "https://weather.invalid/current?q={location}&units=metric",
    "traffic": (
        "https://traffic.invalid/flow/absolute/10/json"
        "?point={location}&unit=kmph&thickness=10&openLr=false"
    ),
}

POLLERS = StagedTable(
    "pollers",
    """target_id bigint, city string, lat_lon_point string, url string, problem string,
    scheduled_utc timestamp""",
    "scheduled_utc",
)
ATTEMPTS = StagedTable(
    "attempts", f"{ATTEMPT_SCHEMA}, scheduled_utc timestamp", "scheduled_utc"
)


def with_request_urls(
    targets: DataFrame, addresses: Mapping[str, str] = URL_TEMPLATES
) -> DataFrame:
    """Add each poller's ``url``, or set ``problem`` to ``unknown_feed`` or ``no_location``."""
    location = expr(
        "CASE feed WHEN 'weather' THEN city WHEN 'traffic' THEN lat_lon_point END"
    )
    templates = create_map(
        *[lit(part) for entry in addresses.items() for part in entry]
    )
    template = try_element_at(templates, col("feed"))
    config_error = when(template.isNull(), "unknown_feed").when(
        location.isNull() | (location == ""), "no_location"
    )
    url = replace(template, lit("{location}"), url_encode(location))
    return targets.withColumns(
        {"url": when(config_error.isNull(), url), "problem": config_error}
    )


def poll(
    targets: DataFrame,
    feed: str,
    transport: Transport,
    log: Staging,
    scheduled_at: datetime,
    policy: FetchPolicy = FetchPolicy(),
    addresses: Mapping[str, str] = URL_TEMPLATES,
) -> DataFrame:
    """Poll one feed for the hour ``scheduled_at`` and return its requests, ready for ingestion.

    Pollers with the same URL share requests, and each response is stored once in ``log``.
    Misconfigured pollers are logged with their configuration error.

    Each attempt runs as a separate job and is persisted before the next, so no task slot is held
    during the retry delay. Polling the same hour again resumes after the last persisted attempt.
    """
    if feed not in addresses:
        raise ValueError(f"There is no address for the feed {feed!r}")
    pollers = with_request_urls(targets.filter(col("feed") == feed), addresses).drop(
        "feed"
    )
    pending = pollers.filter("url IS NOT NULL")
    batches = []
    for attempt in range(1, policy.retries + 2):
        batches.append(f"{_format_poll_name(feed, scheduled_at)}-{attempt}")
        if batches[-1] not in log.batches():
            if attempt > 1:
                policy.sleep(policy.retry_delay.total_seconds())
            tables = {POLLERS: pollers} if attempt == 1 else {}
            tables[ATTEMPTS] = fetch(pending, transport, policy, attempt)
            metadata = {"scheduled_utc": lit(scheduled_at)}
            log.append(
                {table: df.withColumns(metadata) for table, df in tables.items()},
                batches[-1],
            )
        pending = log.read(ATTEMPTS, batches[-1:]).filter(
            f"http_status IS DISTINCT FROM {HTTP_OK}"
        )
        if pending.isEmpty():
            break
    return _requests(log, batches)


def read_request_log(
    spark: SparkSession, log_path: str, feed: str, since: datetime | None = None
) -> DataFrame:
    """Read a feed's requests from a log written by `poll` or from plain Parquet.

    If ``since`` is set, polls scheduled before that time are skipped.
    """
    log = Staging(spark, log_path)
    if not log.exists():
        requests = spark.read.schema(REQUEST_SCHEMA).parquet(log_path)
        return requests.filter(col("scheduled_utc") >= since) if since else requests
    min_name = _format_poll_name(feed, since) if since else ""
    batches = [
        name
        for name in log.batches()
        if name.startswith(f"{feed}-") and name >= min_name
    ]
    return _requests(log, batches)


def _format_poll_name(feed: str, scheduled_at: datetime) -> str:
    """Return a poll name that sorts chronologically within its feed."""
    return f"{feed}-{scheduled_at.astimezone(timezone.utc):%Y%m%dT%H%M%S}"


def _requests(log: Staging, batches: list[str]) -> DataFrame:
    """Join pollers to their fetch attempts, returning one row per poller and attempt."""
    return (
        log.read(POLLERS, batches)
        .join(log.read(ATTEMPTS, batches), [PARTITION_DAY, "scheduled_utc", "url"])
        .select(
            xxhash64("target_id", "scheduled_utc", "attempt").alias("fetch_id"),
            "target_id",
            "city",
            "lat_lon_point",
            "scheduled_utc",
            "attempt",
            "http_status",
            "payload",
            "error",
            EXTRACTED_AT,
        )
    )
