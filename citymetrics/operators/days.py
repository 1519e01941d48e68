"""Filters that restrict a table to the dates covered by a run."""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, isnull, lit

from citymetrics.functions.times import DAY, midnight, utc_date
from citymetrics.schemas import PARTITION_DAY


def filter_date_range(
    df: DataFrame, time_col: str, start: date | None, end: date | None
) -> DataFrame:
    """Filter ``time_col`` to the UTC dates from ``start`` to ``end`` inclusive; None is unbounded.

    Uses partition pruning on staging tables and row group skipping on plain Parquet.
    """
    is_partitioned = PARTITION_DAY in df.columns
    column, to_bound = (
        (col(PARTITION_DAY), lit) if is_partitioned else (col(time_col), midnight)
    )
    if start is not None:
        df = df.filter(column >= to_bound(start))
    if end is not None and end < date.max:
        df = df.filter(column < to_bound(end + DAY))
    return df


def filter_by_date(df: DataFrame, time_col: str, run_date: date | None) -> DataFrame:
    """Return the rows for ``run_date``, or all rows if it is None."""
    return filter_date_range(df, time_col, run_date, run_date)


def filter_by_dates(df: DataFrame, time_col: str, dates: Collection[date]) -> DataFrame:
    if not dates:
        return df.limit(0)
    date_col = col(PARTITION_DAY) if PARTITION_DAY in df.columns else utc_date(time_col)
    return filter_date_range(df, time_col, min(dates), max(dates)).filter(
        date_col.isin(list(dates))
    )


def collect_distinct_dates(df: DataFrame, time_col: str) -> list[date]:
    """Collect the sorted, distinct UTC dates. The list is bounded by date span, not row count."""
    return sorted(df.agg(collect_set(utc_date(time_col))).first()[0])


def split_by_time(
    df: DataFrame, time_col: str, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split into rows before ``cutoff`` and all other rows, including those with a null time."""
    is_before = col(time_col) < cutoff
    return df.filter(is_before), df.filter(~is_before | isnull(time_col))
