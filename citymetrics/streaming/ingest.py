"""Streaming ingestion of files and API responses into staging.

Each micro-batch is written as one staging batch whose name is stable across replays, which gives
exactly-once writes. These jobs are stateless.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from citymetrics.plans.ingest.hourly import Feed, ingest
from citymetrics.plans.ingest.landing_loads import (
    load_unblocked_pairs,
    load_traffic_files,
    load_weather_files,
    find_pending_counterparts,
)
from citymetrics.plans.ingest.sweeps import sweep_landing
from citymetrics.sources.landing import stream_landing
from citymetrics.sources.staging import Staging
from citymetrics.streaming.running import StreamOptions, start


def start_weather_file_ingest(
    files: DataFrame,
    staging: Staging,
    options: StreamOptions,
    remove_loaded: bool = True,
) -> StreamingQuery:
    """Load each incoming weather file atomically, and keep rejected files with the reason.

    If ``remove_loaded`` is set, the job deletes its own copy of a batch's files after loading them.
    """

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        load_weather_files(batch_df, staging, batch, remove_loaded)

    return start(files, process_batch, options)


def start_traffic_file_ingest(
    files: DataFrame,
    staging: Staging,
    options: StreamOptions,
    archive: DataFrame | None = None,
) -> StreamingQuery:
    """Load each traffic file pair once both files have arrived, even in different micro-batches.

    A pair with a vertex that references another observation is deferred until that observation is
    stored. If two pairs share an id, the first to be complete is loaded.
    """

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        load_traffic_files(
            batch_df.union(find_pending_counterparts(batch_df, staging)),
            staging,
            batch,
            archive,
        )
        load_unblocked_pairs(staging, batch, archive)

    return start(files, process_batch, options)


def start_landing_ingest(
    feed: str, landing_dir: str, staging: Staging, options: StreamOptions
) -> StreamingQuery:
    """Scan and ingest a landing directory when files arrive. The scan also picks up empty files."""
    file_stream = stream_landing(staging.spark, landing_dir)
    return start(
        file_stream,
        lambda _, batch: sweep_landing(feed, landing_dir, staging, batch),
        options,
    )


def start_request_ingest(
    requests: DataFrame, feed: Feed, staging: Staging, options: StreamOptions
) -> StreamingQuery:
    """Stage each incoming API response, and keep rejected requests with the reason."""

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        ingest(feed, batch_df, staging, batch=batch)

    return start(requests, process_batch, options)
