"""Queries that run the streaming jobs against a directory of input tables.

Each table is replayed in several chunks, with the job stopped and restarted between them. Each
query returns the job's stored output after the final chunk.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from citymetrics.functions.labels import label_time
from citymetrics.operators.spreading import run_concurrently
from citymetrics.plans.ingest.hourly import TRAFFIC_FEED, WEATHER_FEED, Feed
from citymetrics.plans.ingest.landing_loads import (
    WEATHER_FILE_LEDGER,
    read_loaded_pairs,
)
from citymetrics.schemas import (
    CITY_KEY_COLUMNS,
    EXTRACTED_AT,
    OBSERVED_AT,
    TRAFFIC,
    WEATHER,
)
from citymetrics.sources.scratch import new_scratch_path
from citymetrics.sources.staging import (
    STAGED_TRAFFIC,
    STAGED_VERTICES,
    STAGED_WEATHER,
    Staging,
)
from citymetrics.sources.tables import (
    read_landed_files,
    read_requests,
    read_roads,
    read_traffic,
    read_weather,
)
from citymetrics.streaming import alerts, ingest, jams, traffic, weather
from citymetrics.streaming.journal import Journal
from citymetrics.streaming.replay import Replay, run_replays
from citymetrics.streaming.running import StreamOptions

_AVERAGED_COLUMNS = ["temperature", "humidity", "wind_speed", "visibility"]


def _new_stream_options(spark: SparkSession) -> StreamOptions:
    return StreamOptions(checkpoint=new_scratch_path(spark, "checkpoint"))


def _replay_to_warehouse(
    start_job: Callable[..., StreamingQuery], *tables: DataFrame
) -> str:
    """Replay tables through a job in extraction order, and return the warehouse path."""
    spark = tables[0].sparkSession
    warehouse = new_scratch_path(spark, "warehouse")
    options = _new_stream_options(spark)
    replays = run_concurrently(
        spark, *[partial(Replay, table, EXTRACTED_AT) for table in tables]
    )
    run_replays(lambda *streams: start_job(*streams, warehouse, options), *replays)
    return warehouse


def _read_weather_columns(
    spark: SparkSession, data_dir: str, *measures: str
) -> DataFrame:
    """Read only the weather columns a job needs, since a replay copies its input table."""
    return read_weather(spark, data_dir).select(
        *CITY_KEY_COLUMNS, OBSERVED_AT, EXTRACTED_AT, *measures
    )


def _replay_to_staging(
    start_job: Callable[..., StreamingQuery], df: DataFrame, arrival_time: Column
) -> Staging:
    """Replay a table through an ingest job, and return the populated staging location."""
    spark = df.sparkSession
    staging = Staging(spark, new_scratch_path(spark, "staging"))
    options = _new_stream_options(spark)
    run_replays(
        partial(start_job, staging=staging, options=options), Replay(df, arrival_time)
    )
    return staging


def _replay_requests_to_staging(
    spark: SparkSession, data_dir: str, feed: Feed
) -> Staging:
    requests = read_requests(spark, data_dir, feed.name)
    return _replay_to_staging(
        partial(ingest.start_request_ingest, feed=feed), requests, col(EXTRACTED_AT)
    )


def stream_weather_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed weather files into staging, and reconcile each with its staged rows."""
    files = read_landed_files(spark, data_dir, "weather")
    staging = _replay_to_staging(
        ingest.start_weather_file_ingest, files, label_time("file_path")
    )
    file_metrics = (
        staging.read(STAGED_WEATHER)
        .groupBy("file_path")
        .agg(
            count("*").alias("staged_rows"),
            F.sum("temperature").alias("temperature_sum"),
            F.max(OBSERVED_AT).alias("last_observed"),
        )
    )
    file_statuses = staging.read(WEATHER_FILE_LEDGER).select("file_path", "status")
    return file_statuses.join(file_metrics, "file_path", "left").fillna(
        0, "staged_rows"
    )


def stream_traffic_landing_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landed traffic files, checked against stored history, and return the loaded pairs."""
    start_job = partial(
        ingest.start_traffic_file_ingest, archive=read_traffic(spark, data_dir)
    )
    files = read_landed_files(spark, data_dir, "traffic")
    return read_loaded_pairs(
        _replay_to_staging(start_job, files, label_time("file_path"))
    )


def stream_weather_answer_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream weather API responses into staging, bypassing CSV, and return the staged rows."""
    staging = _replay_requests_to_staging(spark, data_dir, WEATHER_FEED)
    return staging.read(STAGED_WEATHER).select(*WEATHER.columns)


def stream_traffic_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream traffic API responses into staging, and return the observations with vertex counts."""
    staging = _replay_requests_to_staging(spark, data_dir, TRAFFIC_FEED)
    vertex_counts = (
        staging.read(STAGED_VERTICES)
        .groupBy(col("traffic_data_id").alias("id"))
        .agg(count("*").alias("vertex_count"))
    )
    observations = staging.read(STAGED_TRAFFIC).join(vertex_counts, "id", "left")
    return observations.select("fetch_id", *TRAFFIC.columns, "vertex_count")


def stream_weather_facts_3h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 3-hour weather facts incrementally from a stream."""
    df = _read_weather_columns(
        spark,
        data_dir,
        *_AVERAGED_COLUMNS,
        "weather_description",
        "sunrise_utc",
        "sunset_utc"
    )
    warehouse = _replay_to_warehouse(weather.start_three_hour_facts, df)
    return (
        Journal(spark, warehouse, weather.THREE_HOUR_FACTS)
        .read()
        .drop("load_timestamp")
    )


def stream_weather_daily_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily weather facts, publishing each day once its last hourly load arrives."""
    df = _read_weather_columns(
        spark, data_dir, *_AVERAGED_COLUMNS, "temp_min", "temp_max"
    )
    warehouse = _replay_to_warehouse(weather.start_gated_daily_facts, df)
    return Journal(spark, warehouse, weather.DAILY_FACTS).read().drop("load_timestamp")


def stream_weather_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the weather stream, keeping the latest row for each observation."""
    df = _read_weather_columns(
        spark, data_dir, "city_id", "temperature", "humidity", "weather_description"
    )
    warehouse = _replay_to_warehouse(weather.start_deduplication, df)
    return Journal(spark, warehouse, weather.DISTINCT_OBSERVATIONS).read()


def stream_current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest weather for each city, flagging stale feeds."""
    df = _read_weather_columns(spark, data_dir, "temperature", "weather_description")
    warehouse = _replay_to_warehouse(weather.start_current_conditions, df)
    return Journal(spark, warehouse, weather.CURRENT_CONDITIONS).read()


def stream_speed_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate speeds and road closures over three-hour windows that slide hourly."""
    warehouse = _replay_to_warehouse(
        traffic.start_sliding_speeds, read_traffic(spark, data_dir)
    )
    return Journal(spark, warehouse, traffic.SLIDING_SPEEDS).read()


def stream_traffic_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily segment facts from separate observation and vertex streams."""
    warehouse = _replay_to_warehouse(
        traffic.start_segment_facts, *read_roads(spark, data_dir)
    )
    return traffic.read_segment_facts(spark, warehouse).drop("load_timestamp")


def stream_bad_weather_jam_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per congestion or closure observed up to 90 minutes after bad weather."""
    tables = read_traffic(spark, data_dir), _read_weather_columns(
        spark, data_dir, "weather_main"
    )
    return Journal(
        spark, _replay_to_warehouse(alerts.start_jam_alerts, *tables), alerts.ALERTS
    ).read()


def stream_congestion_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the congestion sessions per city and road class, including open ones."""
    return jams.read_sessions(
        spark, _replay_to_warehouse(jams.start_sessions, read_traffic(spark, data_dir))
    )
