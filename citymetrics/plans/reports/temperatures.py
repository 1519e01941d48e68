"""Reports on temperature over time."""

from collections.abc import Iterator, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    col,
    count,
    count_distinct,
    date_sub,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    pmod,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from citymetrics.functions.means import (
    merged_mean,
    partial_mean,
    truncated_mean,
    truncated_ratio,
)
from citymetrics.functions.times import (
    DAY,
    HOUR,
    SECOND,
    floor_time,
    period_number,
    shift,
    time_steps,
    to_micros,
    utc_date,
    week_start,
)
from citymetrics.operators.integrity import has_no_nulls
from citymetrics.plans.facts.weather import filter_usable_rows
from citymetrics.schemas import CITY_KEY_COLUMNS, OBSERVED_AT

# The function used to merge each partial aggregate column.
_MERGE_FUNCTIONS = {
    "readings": F.sum,
    "total": F.sum,
    "low_temp": F.min,
    "high_temp": F.max,
}
# A trailing window covers a prefix of the current block and a suffix of the previous block.
# At equal offsets the previous block's row sorts first, because the window start is exclusive.
_WINDOW_PARTS = {"own": ("is_new", asc), "earlier": ("NOT is_new", desc)}
_BLOCK_KEY = [*CITY_KEY_COLUMNS, "block"]
_SLICE_KEY = [*_BLOCK_KEY, "slice"]


def _filter_temperature_readings(weather: DataFrame) -> DataFrame:
    return filter_usable_rows(weather).filter(has_no_nulls("temperature"))


def build_weekly_rollup(weather: DataFrame) -> DataFrame:
    """Roll up weather metrics to city-week, country-week, week and grand total grains."""
    # Grouping sets replicate their input rows, so pre-aggregate by city and week.
    city_weeks = (
        filter_usable_rows(weather)
        .groupBy(
            *CITY_KEY_COLUMNS, week_start(utc_date(OBSERVED_AT)).alias("week_start")
        )
        .agg(
            count("*").alias("row_count"),
            *partial_mean("temperature"),
            *partial_mean("wind_speed"),
            F.min("temp_min").alias("min_temp"),
            F.max("temp_max").alias("max_temp"),
        )
    )

    def build_aggregates(city_count: Column) -> list[Column]:
        return [
            zeroifnull(F.sum("row_count")).alias("row_count"),
            city_count.alias("cities"),
            merged_mean("temperature", 1).alias("avg_temp"),
            F.min("min_temp").alias("min_temp"),
            F.max("max_temp").alias("max_temp"),
            merged_mean("wind_speed", 2).alias("avg_wind_speed"),
        ]

    keys = [*CITY_KEY_COLUMNS, "week_start"]
    weekly_groups = city_weeks.groupingSets(
        [keys, ["country", "week_start"], ["week_start"]], *keys
    )
    grand_total = city_weeks.agg(*build_aggregates(count_distinct(*CITY_KEY_COLUMNS)))
    rollup = weekly_groups.agg(*build_aggregates(count("*"))).unionByName(
        grand_total, allowMissingColumns=True
    )
    grain = (
        when(isnotnull("city_name"), "city_week")
        .when(isnotnull("country"), "country_week")
        .when(isnotnull("week_start"), "week")
        .otherwise("total")
    )
    return rollup.select(grain.alias("grain"), "*")


def _merge_summaries(summaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    return summaries.groupBy(*keys).agg(
        *(merge_fn(name).alias(name) for name, merge_fn in _MERGE_FUNCTIONS.items())
    )


def _running_aggregates(
    keys: list[str], order_by: list[str], frame_end: int
) -> Iterator[Column]:
    """Yield running aggregates for both window parts, up to the row offset ``frame_end``."""
    for part, (predicate, direction) in _WINDOW_PARTS.items():
        ordered_window = Window.partitionBy(keys).orderBy(*map(direction, order_by))
        running_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, frame_end
        )
        for name, merge_fn in _MERGE_FUNCTIONS.items():
            yield merge_fn(expr(f"if({predicate}, {name}, NULL)")).over(
                running_window
            ).alias(f"{part}_{name}")


def _replicate_to_next_block(
    summaries: DataFrame, block_duration: timedelta
) -> DataFrame:
    """Emit each row in its own block (``is_new``) and in the next, where it leaves the window."""
    return summaries.withColumn("is_new", explode(lit([True, False]))).select(
        *CITY_KEY_COLUMNS,
        (period_number(OBSERVED_AT, block_duration) + expr("if(is_new, 0, 1)")).alias(
            "block"
        ),
        pmod(unix_micros(OBSERVED_AT), to_micros(block_duration)).alias("offset"),
        "is_new",
        *_MERGE_FUNCTIONS,
    )


def _build_slice_boundary_rows(df: DataFrame, block_duration: timedelta) -> DataFrame:
    """Build two boundary rows per slice that aggregate its block's earlier and later slices."""
    slice_summaries = df.groupBy(_SLICE_KEY).agg(
        *(
            merge_fn(expr(f"if({predicate}, {name}, NULL)")).alias(f"{part}_{name}")
            for part, (predicate, _) in _WINDOW_PARTS.items()
            for name, merge_fn in _MERGE_FUNCTIONS.items()
        )
    )
    part_columns = [
        expr(f"if(is_new, own_{name}, earlier_{name})").alias(name)
        for name in _MERGE_FUNCTIONS
    ]
    boundary_offset = when(col("is_new"), -1).otherwise(to_micros(block_duration))
    return (
        slice_summaries.withColumn("is_new", explode(lit([True, False])))
        .select(*_SLICE_KEY, "is_new", *part_columns)
        .select(
            *_SLICE_KEY,
            "is_new",
            *_running_aggregates([*_BLOCK_KEY, "is_new"], ["slice"], -1),
        )
        .select(*_SLICE_KEY, "is_new", boundary_offset.alias("offset"), *part_columns)
    )


def compute_rolling_summary(
    weather: DataFrame, window_duration: timedelta = DAY, skew_threshold: int = 200_000
) -> DataFrame:
    """Compute the trailing mean, minimum and maximum temperature per city and observation time.

    A sliding frame would sort a whole city in one task and recompute every frame. Instead, time is
    split into blocks of ``window_duration``, so each window is a prefix of the current block plus
    a suffix of the previous one. Both parts are running aggregates over the distinct timestamps of
    two blocks. When those contain more than ``skew_threshold`` readings, they are split into
    one-second slices, which bounds the sort size per task regardless of polling frequency.
    """
    readings = _filter_temperature_readings(weather).select(
        *CITY_KEY_COLUMNS,
        OBSERVED_AT,
        lit(1).alias("readings"),
        *(
            col("temperature").alias(name)
            for name in ("total", "low_temp", "high_temp")
        ),
    )
    replicated_readings = _replicate_to_next_block(readings, window_duration)
    skewed_blocks = (
        replicated_readings.groupBy(_BLOCK_KEY)
        .count()
        .filter(col("count") > skew_threshold)
    )
    # Each skewed block contains many readings, so there are few enough to broadcast.
    skewed_blocks = broadcast(
        skewed_blocks.select(*_BLOCK_KEY, lit(True).alias("is_crowded"))
    )

    def assign_slices(df: DataFrame, how: str) -> DataFrame:
        slice_index = expr(f"if(is_crowded, offset div {to_micros(SECOND)}, 0)")
        return (
            df.join(skewed_blocks, _BLOCK_KEY, how)
            .withColumn("slice", slice_index)
            .drop("is_crowded")
        )

    def get_part_columns(name: str) -> list[str]:
        return [f"{part}_{name}" for part in _WINDOW_PARTS]

    points = _replicate_to_next_block(
        _merge_summaries(readings, [*CITY_KEY_COLUMNS, OBSERVED_AT]), window_duration
    )
    observed_at = timestamp_micros(
        col("block") * to_micros(window_duration) + col("offset")
    )
    return (
        assign_slices(points, "left")
        .unionByName(
            _build_slice_boundary_rows(
                assign_slices(replicated_readings, "inner"), window_duration
            )
        )
        # Shuffle now, before the per-part aggregate columns widen the rows.
        .repartition(*_SLICE_KEY)
        .select(
            *_BLOCK_KEY,
            "offset",
            "is_new",
            *_running_aggregates(_SLICE_KEY, ["offset", "is_new"], 0),
        )
        .filter("is_new AND offset >= 0")
        .withColumns(
            {
                name: sum(map(zeroifnull, get_part_columns(name)))
                for name in ("readings", "total")
            }
        )
        .select(
            *CITY_KEY_COLUMNS,
            observed_at.alias("observed_at"),
            "readings",
            truncated_ratio("total", "readings", 1).alias("avg_temp"),
            least(*get_part_columns("low_temp")).alias("low_temp"),
            greatest(*get_part_columns("high_temp")).alias("high_temp"),
        )
    )


def resample_hourly(weather: DataFrame, max_gap: timedelta = 6 * HOUR) -> DataFrame:
    """Resample each city's temperature hourly, linearly interpolating gaps up to ``max_gap``.

    Only the first and last point of each hour can be adjacent to an hour boundary, so the series
    is reduced to those points before sorting.
    """
    point = struct(col(OBSERVED_AT).alias("time"), "value")
    hourly_endpoints = (
        _filter_temperature_readings(weather)
        .groupBy(*CITY_KEY_COLUMNS, OBSERVED_AT)
        .agg(truncated_mean("temperature", 2).alias("value"))
        .groupBy(*CITY_KEY_COLUMNS, floor_time(OBSERVED_AT, HOUR).alias("hour"))
        .agg(F.min(point).alias("after"), F.max(point).alias("closing"))
        .withColumn(
            "before",
            lag("closing").over(Window.partitionBy(*CITY_KEY_COLUMNS).orderBy("hour")),
        )
    )
    gap_times = time_steps(shift(floor_time("before.time", HOUR), HOUR), "hour", HOUR)
    grid_times = when(
        col("after.time") <= shift("before.time", max_gap), gap_times
    ).when(expr("after.time = hour"), array("hour"))
    since_previous = "(unix_micros(grid_time) - unix_micros(before.time))"
    until_next = "(unix_micros(after.time) - unix_micros(grid_time))"
    interpolated_value = truncated_ratio(
        f"before.value * {until_next} + after.value * {since_previous}",
        f"{since_previous} + {until_next}",
        2,
    )
    is_interpolated = expr("grid_time != after.time")
    return hourly_endpoints.withColumn("grid_time", explode(grid_times)).select(
        *CITY_KEY_COLUMNS,
        "grid_time",
        when(is_interpolated, interpolated_value)
        .otherwise(col("after.value"))
        .alias("temperature"),
        is_interpolated.alias("interpolated"),
    )


def find_frost_spells(weather: DataFrame) -> DataFrame:
    """Find each city's runs of consecutive days with a minimum temperature below zero."""
    frost_days = (
        filter_usable_rows(weather)
        .filter("temp_min < 0")
        .groupBy(*CITY_KEY_COLUMNS, utc_date(OBSERVED_AT).alias("frost_day"))
        .agg(F.min("temp_min").alias("min_temp"))
    )
    # Gaps and islands: the date minus its row number is constant across consecutive days.
    row_number = F.row_number().over(
        Window.partitionBy(*CITY_KEY_COLUMNS).orderBy("frost_day")
    )
    spell_key = date_sub("frost_day", row_number)
    return (
        frost_days.withColumn("spell", spell_key)
        .groupBy(*CITY_KEY_COLUMNS, "spell")
        .agg(
            F.min("frost_day").alias("first_day"),
            F.max("frost_day").alias("last_day"),
            count("*").cast("int").alias("frost_days"),
            F.min("min_temp").alias("min_temp"),
            expr("min(struct(min_temp, frost_day)).frost_day").alias("coldest_day"),
        )
        .drop("spell")
    )
