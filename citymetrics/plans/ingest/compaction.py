"""Small-file compaction of past daily partitions in staging, to keep reads efficient."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    input_file_name,
    regexp_extract,
)

from citymetrics.plans.ingest.hourly import FEEDS
from citymetrics.plans.ingest.landing_loads import LEDGERS
from citymetrics.schemas import EXTRACTED_AT, PARTITION_DAY
from citymetrics.sources.staging import (
    STAGED_TRAFFIC,
    STAGED_VERTICES,
    STAGED_WEATHER,
    StagedTable,
    Staging,
)

ALL_TABLES = (
    STAGED_WEATHER,
    STAGED_TRAFFIC,
    STAGED_VERTICES,
    *LEDGERS.values(),
    *(feed.ledger for feed in FEEDS.values()),
)


def list_days_before(
    staging: Staging, table: StagedTable, cutoff_date: date
) -> list[date]:
    return [day for day in staging.days(table) if day < cutoff_date]


def compact_staging(
    spark: SparkSession,
    staging_path: str,
    cutoff_date: date,
    tables: Sequence[StagedTable] = ALL_TABLES,
) -> None:
    """Compact each day before ``cutoff_date`` into one load directory without changing any rows.

    Days that already have a single directory are skipped. The job is safe to interrupt and can run
    concurrently with loads. If an interrupted run finished writing, its output is committed
    without being recomputed. `Staging.replaced_folders` lists the superseded directories.
    """
    staging = Staging(spark, staging_path)
    for table in tables:
        days = list_days_before(staging, table, cutoff_date)
        if interrupted_compaction := staging.stopped_merge(table, days):
            interrupted_compaction.commit()
        if compaction := staging.merge(table, days):
            compaction.commit()


def summarize_staged_weather_days(staging: Staging) -> DataFrame:
    """Return the active load directory count and row statistics per observation date."""
    load_id = regexp_extract(input_file_name(), "/load=([^/]*)/[^/]*/[^/]*$", 1)
    return (
        staging.read(STAGED_WEATHER)
        .withColumn("piece", load_id)
        .groupBy(col(PARTITION_DAY).alias("observation_date"))
        .agg(
            count_distinct("piece").alias("pieces"),
            count("*").alias("row_count"),
            F.sum("temperature").alias("temperature_sum"),
            F.max(EXTRACTED_AT).alias("last_extracted"),
        )
    )
