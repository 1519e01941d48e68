"""Order-dependent operators that scale to series of any length.

A window partitioned by the series key sorts a whole series in one task. These operators instead
range-partition the table evenly, regardless of key boundaries, and process each partition
independently. One summary row per series and partition is then used to combine the results.

Spark chooses range boundaries by sampling, so they can change on recomputation. Partitioned rows
are therefore materialized before they are reused.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lag,
    lead,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
)

from citymetrics.operators.spreading import attach
from citymetrics.sources.scratch import materialize


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each series as ``output_col``. Null is a valid key."""
    # Including the source partition ID lets a range boundary fall between identical rows.
    partitioned = materialize(
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*keys, *order_by, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {"_slice": spark_partition_id(), "_serial": monotonically_increasing_id()}
        ),
        "numbering",
    )
    rows_before = F.sum("_rows").over(
        Window.partitionBy(*keys).orderBy("_slice")
    ) - col("_rows")
    offsets = (
        partitioned.groupBy(*keys, "_slice")
        .agg(count("*").alias("_rows"), F.min("_serial").alias("_first_serial"))
        .select(*keys, "_slice", (rows_before - col("_first_serial")).alias("_offset"))
    )
    with_offsets = attach(partitioned, offsets, [*keys, "_slice"])
    return with_offsets.select(
        *df.columns, expr("_serial + _offset + 1").alias(output_col)
    )


def find_runs(
    points: DataFrame, keys: Sequence[str], time_col: str, state_col: str
) -> DataFrame:
    """Find maximal runs of consecutive points with the same non-null state (gaps and islands).

    ``points`` must have one row per key and timestamp. Each output row has the keys, ``state_col``,
    a 1-based ``run_no``, ``first_time``, ``last_time``, the number of ``points``, and
    ``next_time``, the start of the next run.
    """
    partition_keys = [*keys, "_slice"]
    local_window = Window.partitionBy(*partition_keys).orderBy(time_col)
    state_changed = ~col(state_col).eqNullSafe(lag(state_col).over(local_window))
    partial_runs = materialize(
        points.select(*keys, time_col, state_col)
        .repartitionByRange(*keys, time_col)
        .withColumn("_slice", spark_partition_id())
        .withColumns(
            {"_changes": state_changed, "_next_time": lead(time_col).over(local_window)}
        )
        .withColumn("_piece_no", count_if("_changes").over(local_window))
        .groupBy(*partition_keys, "_piece_no", state_col)
        .agg(
            F.min(time_col).alias("first_time"),
            F.max(time_col).alias("last_time"),
            max_by("_next_time", time_col).alias("next_time"),
            count("*").alias("points"),
        ),
        "runs",
    )

    series_window = Window.partitionBy(*keys).orderBy("_slice")
    continues_run = (
        col("_opening").eqNullSafe(lag("_closing").over(series_window)).cast("long")
    )
    cumulative_runs = F.sum(col("_pieces") - col("_continues")).over(series_window)
    boundaries = (
        partial_runs.groupBy(*partition_keys)
        .agg(
            count("*").alias("_pieces"),
            F.min("first_time").alias("_start"),
            min_by(state_col, "_piece_no").alias("_opening"),
            max_by(state_col, "_piece_no").alias("_closing"),
        )
        .withColumn("_continues", continues_run)
        .select(
            *partition_keys,
            (cumulative_runs - col("_pieces")).alias("_offset"),
            lead("_start").over(series_window).alias("_next_start"),
        )
    )
    return (
        attach(partial_runs, boundaries, partition_keys)
        .groupBy(*keys, state_col, expr("_piece_no + _offset").alias("run_no"))
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            max_by(coalesce("next_time", "_next_start"), "last_time").alias(
                "next_time"
            ),
            F.sum("points").alias("points"),
        )
    )
