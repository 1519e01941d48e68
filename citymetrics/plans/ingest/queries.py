"""Ingest jobs that run on a directory of tables and write their output to scratch space."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_extract

from citymetrics.functions.times import utc
from citymetrics.operators.days import split_by_time
from citymetrics.operators.spreading import attach, run_concurrently
from citymetrics.plans.ingest import (
    compaction,
    exports,
    hourly,
    landing_loads,
    polling,
    sweeps,
    table_loads,
)
from citymetrics.schemas import EXTRACTED_AT, TRAFFIC, WEATHER
from citymetrics.sources import tables
from citymetrics.sources.scratch import new_scratch_path
from citymetrics.sources.staging import (
    STAGED_TRAFFIC,
    STAGED_VERTICES,
    STAGED_WEATHER,
    Staging,
)

SECOND_BATCH_FROM = utc("2025-10-27")
SECOND_DELIVERY_FROM = "20251103_110000"
COMPACTED_BEFORE = date(2025, 11, 2)


def poll_request_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each poll target's request URL (without the API key) or its configuration error."""
    targets = tables.read_poll_targets(spark, data_dir)
    return polling.with_request_urls(targets).select(
        "target_id", "feed", "url", "problem"
    )


def _ingest_feed(spark: SparkSession, data_dir: str, feed: hourly.Feed) -> Staging:
    staging_path = new_scratch_path(spark, "staging")
    requests_path = tables.table_path(data_dir, f"{feed.name}_payloads")
    hourly.run_hourly_ingest(
        spark, feed, requests_path, new_scratch_path(spark, "landing"), staging_path
    )
    return Staging(spark, staging_path)


def weather_hourly_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the logged weather responses into empty staging and return the staged rows."""
    staging = _ingest_feed(spark, data_dir, hourly.WEATHER_FEED)
    return staging.read(STAGED_WEATHER).select(*WEATHER.columns)


def traffic_hourly_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the logged traffic responses and return each staged vertex with its observation."""
    staging = _ingest_feed(spark, data_dir, hourly.TRAFFIC_FEED)
    vertices = staging.read(STAGED_VERTICES).selectExpr(
        "traffic_data_id AS id", "latitude", "longitude"
    )
    return (
        staging.read(STAGED_TRAFFIC)
        .join(vertices, "id")
        .select("fetch_id", *TRAFFIC.columns, "latitude", "longitude")
    )


def _quarantine_feed(
    spark: SparkSession, data_dir: str, feed: hourly.Feed
) -> DataFrame:
    requests = tables.read_requests(spark, data_dir, feed.name)
    quarantined = hourly.quarantine_invalid_requests(
        feed, requests, new_scratch_path(spark, "warehouse")
    )
    return quarantined.select("fetch_id", "target_id", "reason", "detail")


def weather_payload_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid weather requests and return their rejection reasons."""
    return _quarantine_feed(spark, data_dir, hourly.WEATHER_FEED)


def traffic_payload_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid traffic requests and return their rejection reasons."""
    return _quarantine_feed(spark, data_dir, hourly.TRAFFIC_FEED)


def weather_landing_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load weather landing files into empty staging and return the rows with their source path."""
    staging_path = new_scratch_path(spark, "staging")
    landing_loads.run_weather_landing_load(
        spark, tables.table_path(data_dir, "weather_landing"), staging_path
    )
    return (
        Staging(spark, staging_path)
        .read(STAGED_WEATHER)
        .select("file_path", *WEATHER.columns)
    )


def _stage_traffic_landing(spark: SparkSession, data_dir: str) -> Staging:
    staging_path = new_scratch_path(spark, "staging")
    landing_path = tables.table_path(data_dir, "traffic_landing")
    landing_loads.run_traffic_landing_load(
        spark, landing_path, staging_path, tables.read_traffic(spark, data_dir)
    )
    return Staging(spark, staging_path)


def traffic_landing_refusals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load traffic file pairs from landing and return the rejected files with their reasons."""
    staging = _stage_traffic_landing(spark, data_dir)
    file_statuses = landing_loads.read_file_statuses(
        staging, landing_loads.TRAFFIC_FILE_LEDGER
    )
    return file_statuses.filter("status = 'refused'").select(
        "file_path", "reason", "detail"
    )


def traffic_landing_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load traffic file pairs alongside the existing history and return the loaded pairs."""
    return landing_loads.read_loaded_pairs(_stage_traffic_landing(spark, data_dir))


def _run_sweeps(spark: SparkSession, data_dir: str, feed: str) -> list[tuple]:
    files = tables.read_landed_files(spark, data_dir, feed)
    archive = tables.read_traffic(spark, data_dir)
    file_timestamp = regexp_extract("file_path", r"_(\d{8}_\d{6})_UTC\.csv\z", 1)
    is_first_delivery = (file_timestamp != "") & (file_timestamp < SECOND_DELIVERY_FROM)
    landing = sweeps.ManagedLanding(spark)
    staging = Staging(spark, new_scratch_path(spark, "staging"))

    run_stats, prev_total, prev_loaded = [], 0, 0
    for run_no, delivery_filter in enumerate(
        [is_first_delivery, ~is_first_delivery, lit(False)], 1
    ):
        landing.deliver(files.filter(delivery_filter))
        sweeps.sweep_landing(feed, landing.location, staging, archive=archive)
        landing.remove_loaded(feed, staging)
        loaded, rejected, *staged_counts = sweeps.get_landing_counts(feed, staging)
        arrived = loaded + rejected - prev_total
        run_stats.append(
            (run_no, feed, arrived, loaded - prev_loaded, rejected, *staged_counts)
        )
        prev_total = loaded + rejected
        prev_loaded = loaded
    return run_stats


def landing_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the loader after each of two file deliveries, rerun it, and return per-run counts."""
    feed_tasks = [partial(_run_sweeps, spark, data_dir, feed) for feed in hourly.FEEDS]
    weather_stats, traffic_stats = run_concurrently(spark, *feed_tasks)
    return spark.createDataFrame(
        weather_stats + traffic_stats,
        """run_no int, feed string, arrived_files bigint, loaded_files bigint, held_files bigint,
        staged_rows bigint, staged_vertices bigint""",
    )


def staging_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an interrupted compaction of hourly weather batches and summarize the visible data.

    In phase ``stopped`` the merged rows are written but not committed. In phase ``compacted`` a
    second run has finished.
    """
    staging = Staging(spark, new_scratch_path(spark, "staging"))
    table_loads.bootstrap_hourly_weather(tables.read_weather(spark, data_dir), staging)

    def summarize_phase(phase: str) -> DataFrame:
        return compaction.summarize_staged_weather_days(staging).select(
            lit(phase).alias("phase"), "*"
        )

    staging.merge(
        STAGED_WEATHER,
        compaction.list_days_before(staging, STAGED_WEATHER, COMPACTED_BEFORE),
    )
    stopped_summary = summarize_phase("stopped")
    compaction.compact_staging(spark, staging.folder.path, COMPACTED_BEFORE)
    return stopped_summary.union(summarize_phase("compacted"))


def traffic_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a load interrupted between its two writes and summarize the visible data.

    Traffic is loaded in two batches. In phase ``stopped`` the second has written only its
    observations. In phase ``resumed`` both batches have been resubmitted.
    """
    staging = Staging(spark, new_scratch_path(spark, "staging"))
    observations, vertices = tables.read_roads(spark, data_dir)
    first_batch, second_batch = (
        (batch, table_loads.select_matching_vertices(batch, vertices))
        for batch in split_by_time(observations, EXTRACTED_AT, SECOND_BATCH_FROM)
    )

    def summarize_phase(phase: str) -> DataFrame:
        return table_loads.count_staged_traffic(staging).select(
            lit(phase).alias("phase"), "*"
        )

    table_loads.append_traffic(*first_batch, staging, "earlier")
    pending_tables = table_loads.validate_traffic_batch(*second_batch, staging)
    staging.begin("later").write(STAGED_TRAFFIC, pending_tables[STAGED_TRAFFIC])
    stopped_summary = summarize_phase("stopped")

    table_loads.append_traffic(*first_batch, staging, "earlier")
    table_loads.append_traffic(*second_batch, staging, "later")
    return stopped_summary.union(summarize_phase("resumed"))


def weather_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export staged weather as CSV, then read it back and return it with its landing labels."""
    weather = tables.read_weather(spark, data_dir)
    return exports.export_weather(weather, new_scratch_path(spark, "export"))


def traffic_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export staged traffic as two CSV datasets and return the observations with vertex totals."""
    road_tables = tables.read_roads(spark, data_dir)
    return exports.export_traffic(*road_tables, new_scratch_path(spark, "export"))
