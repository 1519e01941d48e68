"""Jobs that write the weather fact tables.

Each job upserts, so it is safe to rerun and does not affect other days. A ``run_date`` of None
means all days, and a ``run_time`` of None means the current time.
"""

import logging
from collections.abc import Collection
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import broadcast, collect_set, count, expr

from citymetrics.functions.times import THREE_HOURS, utc_date
from citymetrics.operators.days import (
    filter_date_range,
    collect_distinct_dates,
    filter_by_date,
    filter_by_dates,
)
from citymetrics.operators.spreading import MOST_BROADCAST_KEYS, run_concurrently
from citymetrics.plans.facts.publishing import publish
from citymetrics.plans.facts.weather import (
    FACT_KEY,
    WEATHER_3H,
    WEATHER_DAILY,
    daily_facts,
    assign_time_buckets,
    summarize_buckets,
    summarize_days_with_readiness,
    build_three_hour_facts,
    with_day_close_markers,
)
from citymetrics.schemas import EXTRACTED_AT, OBSERVED_AT, PARTITION_DAY
from citymetrics.sources.scratch import materialize, working_copy

log = logging.getLogger(__name__)


class GatedRun(NamedTuple):
    facts: DataFrame
    held_back: DataFrame


class RefreshResult(NamedTuple):
    facts: DataFrame
    days: list[date]


def run_three_hourly(
    weather: DataFrame,
    warehouse: str,
    run_date: date | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Recompute the 3-hour facts for ``run_date`` and return the fact table."""
    facts = build_three_hour_facts(filter_by_date(weather, OBSERVED_AT, run_date))
    return publish(facts, warehouse, WEATHER_3H, run_time).read()


def run_daily(
    weather: DataFrame,
    warehouse: str,
    run_date: date | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Recompute the daily facts for ``run_date`` and return the fact table."""
    return run_daily_range(weather, warehouse, run_date, run_date, run_time)


def run_daily_range(
    weather: DataFrame,
    warehouse: str,
    first_day: date | None,
    last_day: date | None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Recompute the daily facts for a range of run dates and return the fact table."""
    facts = daily_facts(filter_date_range(weather, OBSERVED_AT, first_day, last_day))
    return publish(facts, warehouse, WEATHER_DAILY, run_time).read()


def run_daily_gated(
    weather: DataFrame,
    warehouse: str,
    run_date: date | None = None,
    run_time: datetime | None = None,
) -> GatedRun:
    """Publish the daily facts for cities whose final hourly load of the day has arrived.

    Incomplete city-days are returned in ``held_back``. A later run publishes them once ready.
    """
    # Staging is partitioned by observation date, so an extraction date filter must not prune on it.
    extracted_rows = filter_by_date(weather.drop(PARTITION_DAY), EXTRACTED_AT, run_date)
    rows_with_markers = with_day_close_markers(
        filter_by_date(weather, OBSERVED_AT, run_date), extracted_rows
    )
    metrics = Observation()
    held_back_count = expr("count_if(NOT is_ready)").alias("held_back")
    daily_summary = materialize(
        summarize_days_with_readiness(rows_with_markers).observe(
            metrics, held_back_count
        ),
        "gated-days",
    )
    log.info(
        "Holding back %d city-days until their last load is in",
        metrics.get["held_back"],
    )
    facts = publish(
        daily_summary.filter("is_ready"), warehouse, WEATHER_DAILY, run_time
    ).read()
    return GatedRun(facts, daily_summary.filter("NOT is_ready").select(*FACT_KEY))


def refresh_buckets(
    weather: DataFrame,
    new_rows: DataFrame,
    warehouse: str,
    run_time: datetime | None = None,
) -> DataFrame:
    """Recompute only the 3-hour buckets affected by ``new_rows``, using all of ``weather``."""
    metrics = Observation()
    days_agg = collect_set(utc_date("record_date")).alias("days")
    keys = assign_time_buckets(new_rows, THREE_HOURS).select(*FACT_KEY).distinct()
    with working_copy(
        keys.observe(metrics, days_agg, count("*").alias("keys")), "buckets"
    ) as affected_keys:
        bucketed = assign_time_buckets(
            filter_by_dates(weather, OBSERVED_AT, metrics.get["days"]), THREE_HOURS
        )
        # With too many keys to broadcast, join after aggregating to avoid shuffling raw rows.
        if metrics.get["keys"] <= MOST_BROADCAST_KEYS:
            updated_facts = summarize_buckets(
                bucketed.join(broadcast(affected_keys), FACT_KEY, "left_semi")
            )
        else:
            updated_facts = summarize_buckets(bucketed).join(
                affected_keys, FACT_KEY, "left_semi"
            )
        return publish(updated_facts, warehouse, WEATHER_3H, run_time).read()


def refresh_affected_days(
    weather: DataFrame,
    new_rows: DataFrame,
    warehouse: str,
    run_time: datetime | None = None,
) -> RefreshResult:
    """Recompute the 3-hour facts for every observation date in ``new_rows``.

    The midnight fetch usually returns the previous day's data, and some observations arrive days
    late. Recomputing only the current day would miss these late-arriving rows.
    """
    affected_days = collect_distinct_dates(new_rows, OBSERVED_AT)
    log.info(
        "New rows touch these days: %s", ", ".join(map(str, affected_days)) or "none"
    )
    facts = build_three_hour_facts(filter_by_dates(weather, OBSERVED_AT, affected_days))
    return RefreshResult(
        publish(facts, warehouse, WEATHER_3H, run_time).read(), affected_days
    )


def rebuild_days(
    weather: DataFrame,
    warehouse: str,
    days: Collection[date],
    run_time: datetime | None = None,
) -> None:
    """Recompute both fact tables for the given days."""
    rows = filter_by_dates(weather, OBSERVED_AT, days)
    run_concurrently(
        weather.sparkSession,
        lambda: publish(
            build_three_hour_facts(rows), warehouse, WEATHER_3H, run_time, days
        ),
        lambda: publish(daily_facts(rows), warehouse, WEATHER_DAILY, run_time, days),
    )
