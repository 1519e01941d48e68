"""As-of join that matches each event to the latest reading at or before its timestamp."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    isnotnull,
    last,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from citymetrics.functions.times import period_number, shift
from citymetrics.operators.integrity import has_no_nulls
from citymetrics.operators.spreading import attach


def asof_join(
    events: DataFrame,
    readings: DataFrame,
    keys: Sequence[str],
    event_time: str,
    reading_time: str,
    tolerance: timedelta,
    events_per_task: int = 500_000,
) -> DataFrame:
    """Join each event to the latest reading with the same key that is at most ``tolerance`` older.

    Both time bounds are inclusive. Null keys and timestamps never match, and unmatched events get
    null reading columns. ``readings`` must have one row per key and timestamp, and may share only
    the key column names with ``events``.

    To avoid a range join, both sides are unioned and sorted within time buckets, and readings are
    forward-filled onto events. A bucket with more than ``events_per_task`` events is salted, and
    its readings are replicated for each salt value.
    """
    bucket_width = 2 * tolerance
    bucket_keys = [*keys, "_block"]
    reading_columns = [column for column in readings.columns if column not in keys]

    bucketed_events = events.withColumn(
        "_block", period_number(event_time, bucket_width)
    )
    salt_counts = bucketed_events.groupBy(*bucket_keys).agg(
        ceil(count("*") / events_per_task).alias("_shares")
    )
    salted_events = attach(bucketed_events, salt_counts, bucket_keys).select(
        *bucket_keys,
        pmod(xxhash64(*events.columns), col("_shares")).alias("_salt"),
        col(event_time).alias("_time"),
        struct(*events.columns).alias("_event"),
    )

    # A reading near the end of a bucket can also match events at the start of the next one.
    reading_buckets = sequence(
        period_number(reading_time, bucket_width),
        period_number(shift(reading_time, tolerance), bucket_width),
    )
    bucketed_readings = readings.filter(has_no_nulls(*keys, reading_time)).withColumn(
        "_block", explode(reading_buckets)
    )
    salted_readings = attach(bucketed_readings, salt_counts, bucket_keys).select(
        *bucket_keys,
        expr("explode(sequence(0, _shares - 1))").alias("_salt"),
        col(reading_time).alias("_time"),
        struct(*reading_columns).alias("_reading"),
    )

    is_event = isnotnull("_event")
    fill_window = (
        Window.partitionBy(*bucket_keys, "_salt")
        .orderBy("_time", is_event)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    within_tolerance = col("_reading")[reading_time] >= shift("_time", -tolerance)
    return (
        salted_events.unionByName(salted_readings, allowMissingColumns=True)
        .withColumn("_reading", last("_reading", ignorenulls=True).over(fill_window))
        .filter(is_event)
        .withColumn("_reading", when(within_tolerance, col("_reading")))
        .select("_event.*", "_reading.*")
    )
