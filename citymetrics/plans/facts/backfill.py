"""Resumable, batched backfill of both weather fact tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit

from citymetrics.functions.times import now, utc_date
from citymetrics.operators.days import filter_date_range
from citymetrics.plans.facts.weather import (
    WEATHER_3H,
    WEATHER_DAILY,
    filter_usable_rows,
)
from citymetrics.plans.facts.weather_jobs import rebuild_days
from citymetrics.schemas import OBSERVED_AT, PARTITION_DAY
from citymetrics.sources.keyed import KeyedTable
from citymetrics.sources.scratch import cached
from citymetrics.sources.staging import StagedTable, Staging

FINISHED_DAYS = StagedTable(
    "finished_days",
    "record_date date, run_no int, source_rows bigint, finished_at timestamp",
    "finished_at",
)


def _get_progress_staging(spark: SparkSession, warehouse: str) -> Staging:
    return Staging(spark, f"{warehouse}/weather_backfill")


def run_backfill(
    weather: DataFrame,
    warehouse: str,
    first_day: date | None = None,
    last_day: date | None = None,
    run_time: datetime | None = None,
    days_per_step: int = 31,
) -> list[date]:
    """Backfill the dates in the range that no previous run completed, and return those dates.

    A date is marked complete only after both tables are written. An interruption therefore loses at
    most one batch, and the upserts are idempotent, so a partially written date is safe to retry.
    """
    progress = _get_progress_staging(weather.sparkSession, warehouse)
    completed_dates, last_run_no = (
        progress.read(FINISHED_DAYS)
        .agg(collect_set("record_date"), F.max("run_no"))
        .first()
    )

    date_col = (
        col(PARTITION_DAY)
        if PARTITION_DAY in weather.columns
        else utc_date(OBSERVED_AT)
    )
    source = filter_date_range(
        filter_usable_rows(weather), OBSERVED_AT, first_day, last_day
    )
    pending = (
        source.filter(~date_col.isin(completed_dates))
        .groupBy(date_col.alias("record_date"))
        .agg(
            lit((last_run_no or 0) + 1).alias("run_no"), count("*").alias("source_rows")
        )
    )
    with cached(pending):
        pending_dates = sorted(row.record_date for row in pending.collect())
        for start in range(0, len(pending_dates), days_per_step):
            batch_dates = pending_dates[start : start + days_per_step]
            rebuild_days(weather, warehouse, batch_dates, run_time)
            completed = pending.filter(col("record_date").isin(batch_dates))
            progress.append(
                {FINISHED_DAYS: completed.withColumn("finished_at", lit(now()))}
            )
    return pending_dates


def backfill_report(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the run number, source row count and fact row counts for each completed date."""
    report = (
        _get_progress_staging(spark, warehouse)
        .read(FINISHED_DAYS)
        .select("record_date", "run_no", "source_rows")
    )
    for count_col, definition in (
        ("facts_3h", WEATHER_3H),
        ("facts_daily", WEATHER_DAILY),
    ):
        facts = KeyedTable(spark, warehouse, definition).read()
        date_col = definition.partitioning.value().alias("record_date")
        report = report.join(
            facts.groupBy(date_col).agg(count("*").alias(count_col)),
            "record_date",
            "left",
        )
    return report
