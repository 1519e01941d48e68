"""Sessionization of congested traffic observations by city and road class.

Spark's session windows emit a session only after the watermark closes it, and drop late rows. This
job also emits open sessions and accepts arbitrarily late data. Sessions can only grow or merge, so
the stored sessions are the only state required: each batch is merged with nearby sessions for the
same key, and only the changed sessions are written.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, expr
from pyspark.sql.streaming import StreamingQuery

from citymetrics.functions.roads import is_congested
from citymetrics.functions.times import period_number, shift, utc_date
from citymetrics.operators.integrity import has_no_nulls
from citymetrics.operators.spreading import semi_join
from citymetrics.schemas import EXTRACTED_AT
from citymetrics.streaming.journal import Journal, StreamTable
from citymetrics.streaming.running import StreamOptions, start_journaled_stream

SESSION_GAP = timedelta(minutes=90)

_SESSION_KEYS = ["city", "frc"]

# Partition by session end date, so on-time rows only need the latest one or two partitions.
SESSIONS = StreamTable(
    name="congestion_sessions",
    schema="""
        city string, frc string, first_seen timestamp, last_seen timestamp, observations bigint,
        min_speed decimal(18,6)
    """,
    keys=(*_SESSION_KEYS, "first_seen", "last_seen"),
    day=lambda: utc_date("last_seen"),
)


def read_sessions(spark: SparkSession, warehouse: str) -> DataFrame:
    """Read the current congestion sessions, including open ones."""
    return Journal(spark, warehouse, SESSIONS).read()


def _merged(spans: DataFrame, group_col: str) -> DataFrame:
    return spans.groupBy(*_SESSION_KEYS, group_col).agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("observations").alias("observations"),
        F.min("min_speed").alias("min_speed"),
    )


def _aggregate_spans_by_slot(spans: DataFrame) -> DataFrame:
    """Pre-aggregate to one span per key and `SESSION_GAP` slot. A slot never holds two sessions."""
    slot = period_number("first_seen", SESSION_GAP)
    return _merged(spans.withColumn("slot", slot), "slot").drop("slot")


def _find_mergeable_sessions(journal: Journal, new_spans: DataFrame) -> DataFrame:
    """Return the stored sessions that could merge with the new spans."""
    time_bounds = new_spans.groupBy(
        col("city").alias("new_city"), col("frc").alias("new_frc")
    ).agg(
        shift(F.min("first_seen"), -SESSION_GAP).alias("since"),
        shift(F.max("last_seen"), SESSION_GAP).alias("until"),
    )
    first_day = time_bounds.agg(F.min(utc_date("since"))).first()[0]
    days = [
        day
        for day in journal.staging.days(SESSIONS.entries)
        if first_day and day >= first_day
    ]
    join_condition = expr(
        "city = new_city AND frc = new_frc AND last_seen > since AND first_seen < until"
    )
    return journal.read(
        days, lambda entries: semi_join(entries, time_bounds, join_condition)
    )


def _merge_sessions(stored_sessions: DataFrame, new_spans: DataFrame) -> DataFrame:
    """Return the sessions containing a new span, plus retractions for the sessions they replace."""
    window = Window.partitionBy(*_SESSION_KEYS).orderBy("first_seen", "is_new")
    max_previous_end = F.max("last_seen").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = (
        stored_sessions.selectExpr("*", "false AS is_new")
        .unionByName(new_spans.selectExpr("*", "true AS is_new"))
        .withColumn(
            "after_gap", col("first_seen") >= shift(max_previous_end, SESSION_GAP)
        )
        .withColumn("session", count_if("after_gap").over(window))
        .withColumn(
            "changes",
            bool_or("is_new").over(Window.partitionBy(*_SESSION_KEYS, "session")),
        )
        .filter("changes")
    )
    upserts = _merged(spans, "session").select(*stored_sessions.columns)
    retractions = spans.filter("NOT is_new").join(
        upserts, list(SESSIONS.keys), "left_anti"
    )
    return upserts.selectExpr("*", "false AS retracted").union(
        retractions.selectExpr(*stored_sessions.columns, "true AS retracted")
    )


def start_sessions(
    observations: DataFrame, warehouse: str, options: StreamOptions
) -> StreamingQuery:
    """Start a stream that sessionizes congested observations less than `SESSION_GAP` apart."""
    journal = Journal(observations.sparkSession, warehouse, SESSIONS)
    congested = observations.filter(
        has_no_nulls(*_SESSION_KEYS, EXTRACTED_AT) & is_congested()
    ).selectExpr(
        *_SESSION_KEYS,
        f"{EXTRACTED_AT} AS first_seen",
        f"{EXTRACTED_AT} AS last_seen",
        "1L AS observations",
        "currentspeed AS min_speed",
    )

    def compute_changes(new_spans: DataFrame) -> dict[StreamTable, DataFrame]:
        return {
            SESSIONS: _merge_sessions(
                _find_mergeable_sessions(journal, new_spans), new_spans
            )
        }

    return start_journaled_stream(
        congested, journal, _aggregate_spans_by_slot, compute_changes, options
    )
