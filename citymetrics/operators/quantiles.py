"""Exact quantiles per group, without collecting or sorting a whole group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from citymetrics.operators.spreading import attach


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    *,
    count: str,
    bin_width: int,
    weight: Column | None = None,
) -> DataFrame:
    """Return one row per group, with its size in the column ``count`` and one column per quantile.

    ``percentiles`` maps output column names to percentiles. Percentile p is the value at rank
    ceil(n * p / 100) in ascending order, without interpolation. Values must be non-null; keys are
    nullable. ``weight`` is an optional frequency weight, and negative weights retract values.

    Rows are first aggregated into value counts. A histogram with bins of ``bin_width`` then locates
    each target rank, and only the distinct values in those bins are sorted. The bin width affects
    partitioning, never the result. For fixed-scale types it also bounds task size regardless of
    group size: with six decimals, a bin has at most a million distinct values per unit of width.
    """
    bin_keys = [*keys, "_bin"]
    value_counts = (
        df.groupBy(*keys, value_col)
        .agg((F.count("*") if weight is None else F.sum(weight)).alias("_copies"))
        .filter("_copies > 0")
        .withColumn("_bin", expr(f"floor(double({value_col}) / {bin_width})"))
    )

    def reaches_percentile(rank_col: str, p: int) -> str:
        return f"{rank_col} * 100 >= {count} * {p}"

    group_window = Window.partitionBy(*keys)
    contains_quantile = " OR ".join(
        f"({reaches_percentile('_through', p)} AND NOT {reaches_percentile('_below', p)})"
        for p in percentiles.values()
    )
    target_bins = (
        value_counts.groupBy(*bin_keys)
        .agg(F.sum("_copies").alias("_size"))
        .withColumns(
            {
                count: F.sum("_size").over(group_window),
                "_through": F.sum("_size").over(group_window.orderBy("_bin")),
            }
        )
        .withColumn("_below", expr("_through - _size"))
        .filter(contains_quantile)
        .select(*bin_keys, count, "_below")
    )

    rank = col("_below") + F.sum("_copies").over(
        Window.partitionBy(*bin_keys).orderBy(value_col)
    )
    quantiles = [
        expr(
            f"min({value_col}) FILTER (WHERE {reaches_percentile('_position', p)})"
        ).alias(name)
        for name, p in percentiles.items()
    ]
    return (
        attach(value_counts, target_bins, bin_keys)
        .withColumn("_position", rank)
        .groupBy(*keys, count)
        .agg(*quantiles)
    )
