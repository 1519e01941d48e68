"""Alerts for congestion and road closures during bad weather.

A stream-stream join would match each observation to every in-range weather row for its city, and
would need unbounded state to handle late data. This job instead stores the few relevant rows,
partitioned by day, and reruns an as-of join over only the cities and times that a batch affects.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, when
from pyspark.sql.streaming import StreamingQuery

from citymetrics.functions.roads import is_congested
from citymetrics.functions.times import DAY, shift, utc_date
from citymetrics.operators.asof import asof_join
from citymetrics.operators.days import collect_distinct_dates, filter_by_dates
from citymetrics.operators.integrity import has_no_nulls
from citymetrics.operators.spreading import semi_join
from citymetrics.schemas import BAD_WEATHER, EXTRACTED_AT, OBSERVED_AT
from citymetrics.streaming.journal import Journal, StreamTable
from citymetrics.streaming.running import StreamOptions, start_journaled_stream

WEATHER_VALIDITY = timedelta(minutes=90)

ALERTS = StreamTable(
    name="bad_weather_alerts",
    schema=f"""
        id string, city string, {EXTRACTED_AT} timestamp, currentspeed decimal(18,6),
        roadclosure boolean, observed_at timestamp, weather_main string
    """,
    keys=("id",),
    day=lambda: utc_date(EXTRACTED_AT),
)

# A signal is either a traffic disruption (non-null id) or a bad weather reading (null id).
SIGNALS = StreamTable(
    name="signals",
    schema="""
        city string, time timestamp, id string, currentspeed decimal(18,6), roadclosure boolean,
        weather_main string
    """,
    keys=(),
    day=lambda: utc_date("time"),
)


def _build_signals(observations: DataFrame, weather: DataFrame) -> DataFrame:
    disruptions = observations.filter(col("roadclosure") | is_congested()).selectExpr(
        "city", f"{EXTRACTED_AT} AS time", "id", "currentspeed", "roadclosure"
    )
    bad_weather = weather.filter(col("weather_main").isin(BAD_WEATHER)).selectExpr(
        "city_name AS city", f"{OBSERVED_AT} AS time", "weather_main"
    )
    signals = disruptions.unionByName(bad_weather, allowMissingColumns=True)
    return signals.filter(has_no_nulls("city", "time"))


def _select_disruptions(signals: DataFrame) -> DataFrame:
    return signals.filter("id IS NOT NULL").selectExpr(
        "id", "city", f"time AS {EXTRACTED_AT}", "currentspeed", "roadclosure"
    )


def _aggregate_bad_weather(signals: DataFrame) -> DataFrame:
    return (
        signals.filter("id IS NULL")
        .groupBy("city", col("time").alias("observed_at"))
        .agg(F.min("weather_main").alias("weather_main"))
    )


def _compute_alert_updates(journal: Journal, new_signals: DataFrame) -> DataFrame:
    """Return the alerts created or updated by new signals."""
    signal_days = set(collect_distinct_dates(new_signals, "time"))
    # A weather reading shortly before midnight can match observations on the next day.
    alert_days = signal_days | {day + DAY for day in signal_days}
    weather_days = alert_days | {day - DAY for day in signal_days}
    time_bounds = new_signals.groupBy(col("city").alias("new_city")).agg(
        F.min("time").alias("since"),
        shift(F.max("time"), WEATHER_VALIDITY).alias("until"),
    )

    def filter_to_bounds(
        df: DataFrame, time_col: str, lower_bound: Column
    ) -> DataFrame:
        in_range = col(time_col).between(lower_bound, col("until"))
        return semi_join(df, time_bounds, expr("city = new_city") & in_range)

    lower_bound = when(isnull("id"), shift("since", -WEATHER_VALIDITY)).otherwise(
        col("since")
    )
    stored_signals = filter_to_bounds(
        journal.entries(SIGNALS, weather_days), "time", lower_bound
    )
    signals = new_signals.union(stored_signals.select(*new_signals.columns))
    joined = asof_join(
        _select_disruptions(filter_by_dates(signals, "time", alert_days)),
        _aggregate_bad_weather(signals),
        keys=["city"],
        event_time=EXTRACTED_AT,
        reading_time="observed_at",
        tolerance=WEATHER_VALIDITY,
    )
    stored_alerts = journal.read(
        alert_days, lambda df: filter_to_bounds(df, EXTRACTED_AT, col("since"))
    )
    return (
        joined.filter(has_no_nulls("observed_at"))
        .select(*stored_alerts.columns)
        .subtract(stored_alerts)
    )


def start_jam_alerts(
    observations: DataFrame, weather: DataFrame, warehouse: str, options: StreamOptions
) -> StreamingQuery:
    """Maintain one alert per traffic disruption after bad weather, regardless of arrival order."""
    journal = Journal(observations.sparkSession, warehouse, ALERTS)

    def compute_changes(new_signals: DataFrame) -> dict[StreamTable, DataFrame]:
        return {
            SIGNALS: new_signals,
            ALERTS: _compute_alert_updates(journal, new_signals),
        }

    signals = _build_signals(observations, weather)
    return start_journaled_stream(
        signals, journal, lambda df: df.distinct(), compute_changes, options
    )
