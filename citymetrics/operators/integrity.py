"""Checks for primary and foreign key constraints, which Parquet does not enforce."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, lit, when


class IntegrityError(ValueError):
    """Raised when a write is rejected because it would violate a key constraint."""


def has_null(columns: Sequence[str]) -> Column:
    return expr(" OR ".join(f"{column} IS NULL" for column in columns))


def has_no_nulls(*columns: str) -> Column:
    """Test that no column is null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def primary_key_violations(
    df: DataFrame, keys: Sequence[str], existing: DataFrame
) -> DataFrame:
    """Return the keys that cannot be inserted into ``existing``, with row counts in ``copies``.

    ``violation`` is the first match among ``null_key``, ``already_stored`` and ``repeated``.
    """
    existing_keys = existing.select(*keys).distinct().withColumn("taken", lit(True))
    violation = (
        when(has_null(keys), "null_key")
        .when(col("taken"), "already_stored")
        .when(col("copies") > 1, "repeated")
    )
    return (
        df.groupBy(*keys)
        .agg(count("*").alias("copies"))
        .join(existing_keys, list(keys), "left")
        .select(*keys, violation.alias("violation"), "copies")
        .filter(has_no_nulls("violation"))
    )


def foreign_key_violations(
    children: DataFrame, key: str, parent_keys: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the non-null values of ``key`` missing from the single-column ``parent_keys``.

    ``orphans`` is the number of child rows for each missing key, grouped by the ``by`` columns.
    """
    return (
        children.filter(has_no_nulls(key))
        .groupBy(*by, key)
        .agg(count("*").alias("orphans"))
        .join(parent_keys.toDF(key), key, "left_anti")
        .select(*by, key, "orphans")
    )
