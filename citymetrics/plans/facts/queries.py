"""Queries that run the rollup jobs on a data directory and write fact tables to scratch space.

Run times are fixed so that results are reproducible. To demonstrate incremental updates, some
queries first replay an earlier run on the rows extracted before that run.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citymetrics.functions.times import DAY, THREE_HOURS, utc
from citymetrics.operators.days import split_by_time
from citymetrics.plans.facts import backfill, flows, traffic_jobs, weather_jobs
from citymetrics.plans.facts.traffic import TRAFFIC_DAILY, compute_rough_positions
from citymetrics.plans.facts.weather import WEATHER_3H, WEATHER_DAILY
from citymetrics.plans.ingest.table_loads import (
    bootstrap_traffic_history,
    bootstrap_weather_history,
)
from citymetrics.schemas import EXTRACTED_AT, WEATHER
from citymetrics.sources.keyed import KeyedTable
from citymetrics.sources.scratch import new_scratch_path
from citymetrics.sources.staging import Staging
from citymetrics.sources.tables import (
    read_requests,
    read_roads,
    read_vertices,
    read_weather,
)

RUN_TIME = utc("2025-11-05 00:00")
EARLIER_RUN_TIME = utc("2025-10-27 10:30")
LAST_SCHEDULED_RUN_TIME = utc("2025-11-02 00:00")


def _scratch_warehouse(spark: SparkSession) -> str:
    return new_scratch_path(spark, "warehouse")


def weather_facts_3h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return averages, most frequent description and daylight phase per city and 3-hour bucket."""
    weather = read_weather(spark, data_dir)
    return weather_jobs.run_three_hourly(
        weather, _scratch_warehouse(spark), run_time=RUN_TIME
    )


def weather_facts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weather averages and min/max temperatures per city and day."""
    return weather_jobs.run_daily(
        read_weather(spark, data_dir), _scratch_warehouse(spark), run_time=RUN_TIME
    )


def weather_facts_daily_gated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily facts for city-days whose final hourly load has arrived."""
    weather = read_weather(spark, data_dir)
    return weather_jobs.run_daily_gated(
        weather, _scratch_warehouse(spark), run_time=RUN_TIME
    ).facts


def weather_days_held_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city-days the gated daily job defers because their final load is missing."""
    weather = read_weather(spark, data_dir)
    return weather_jobs.run_daily_gated(
        weather, _scratch_warehouse(spark), run_time=RUN_TIME
    ).held_back


def weather_3h_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 3-hour facts after an initial run and an upsert of the changed buckets."""
    weather = read_weather(spark, data_dir)
    warehouse = _scratch_warehouse(spark)
    initial_rows, new_rows = split_by_time(weather, EXTRACTED_AT, EARLIER_RUN_TIME)
    weather_jobs.run_three_hourly(initial_rows, warehouse, run_time=EARLIER_RUN_TIME)
    return weather_jobs.refresh_buckets(weather, new_rows, warehouse, RUN_TIME)


def weather_daily_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily facts after an initial run and an upsert from that run's date onward."""
    weather = read_weather(spark, data_dir)
    warehouse = _scratch_warehouse(spark)
    initial_rows, _ = split_by_time(weather, EXTRACTED_AT, EARLIER_RUN_TIME)
    weather_jobs.run_daily(initial_rows, warehouse, run_time=EARLIER_RUN_TIME)
    return weather_jobs.run_daily_range(
        weather, warehouse, EARLIER_RUN_TIME.date(), None, RUN_TIME
    )


def refresh_late_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 3-hour facts after refreshing days with new rows since the last scheduled run."""
    weather = read_weather(spark, data_dir)
    warehouse = _scratch_warehouse(spark)
    initial_rows, new_rows = split_by_time(
        weather, EXTRACTED_AT, LAST_SCHEDULED_RUN_TIME
    )
    weather_jobs.run_three_hourly(
        initial_rows, warehouse, run_time=LAST_SCHEDULED_RUN_TIME
    )
    return weather_jobs.refresh_affected_days(
        weather, new_rows, warehouse, RUN_TIME
    ).facts


def weather_backfill_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a backfill that leaves one day partially written, resume it, and report per day."""
    weather = read_weather(spark, data_dir)
    warehouse = _scratch_warehouse(spark)
    interrupted_day = EARLIER_RUN_TIME.date()
    backfill.run_backfill(
        weather, warehouse, last_day=interrupted_day - DAY, run_time=RUN_TIME
    )
    weather_jobs.run_three_hourly(weather, warehouse, interrupted_day, RUN_TIME)
    backfill.run_backfill(weather, warehouse, run_time=RUN_TIME)
    return backfill.backfill_report(spark, warehouse)


def segment_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observation's approximate centroid, used to identify its road segment."""
    return compute_rough_positions(read_vertices(spark, data_dir))


def traffic_facts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean speeds, travel time and confidence, plus closure counts, per segment and day."""
    traffic_dfs = read_roads(spark, data_dir)
    return traffic_jobs.run_segment_rollup(
        *traffic_dfs, _scratch_warehouse(spark), run_time=RUN_TIME
    )


def traffic_facts_vertex_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the traffic measures per city, road class and day, weighted by vertex count."""
    traffic_dfs = read_roads(spark, data_dir)
    return traffic_jobs.run_vertex_weighted_rollup(
        *traffic_dfs, _scratch_warehouse(spark), run_time=RUN_TIME
    )


def traffic_3h_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 3-hour segment facts after an initial run and an incremental upsert."""
    (observations, vertices), warehouse = read_roads(
        spark, data_dir
    ), _scratch_warehouse(spark)
    initial_rows, _ = split_by_time(observations, EXTRACTED_AT, EARLIER_RUN_TIME)
    traffic_jobs.run_segment_rollup(
        initial_rows, vertices, warehouse, run_time=EARLIER_RUN_TIME, grain=THREE_HOURS
    )
    return traffic_jobs.refresh_since(
        observations, vertices, warehouse, EARLIER_RUN_TIME, RUN_TIME, THREE_HOURS
    )


def traffic_facts_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day-to-date snapshot of each segment for every 3-hourly run."""
    return traffic_jobs.backfill_snapshots(
        *read_roads(spark, data_dir), _scratch_warehouse(spark)
    )


def weather_payloads_to_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 3-hour facts after staging the history and ingesting logged responses."""
    staging = Staging(spark, new_scratch_path(spark, "staging"))
    warehouse = _scratch_warehouse(spark)
    bootstrap_weather_history(read_weather(spark, data_dir), staging)
    flows.run_weather_flow(
        read_requests(spark, data_dir, "weather"), staging, warehouse, RUN_TIME
    )
    return KeyedTable(spark, warehouse, WEATHER_3H).read().drop("load_timestamp")


def traffic_payloads_to_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily segment facts after staging the history and ingesting logged responses."""
    staging = Staging(spark, new_scratch_path(spark, "staging"))
    warehouse = _scratch_warehouse(spark)
    bootstrap_traffic_history(*read_roads(spark, data_dir), staging)
    flows.run_traffic_flow(
        read_requests(spark, data_dir, "traffic"), staging, warehouse, RUN_TIME
    )
    return KeyedTable(spark, warehouse, TRAFFIC_DAILY).read().drop("load_timestamp")
