"""Parallelism and join helpers that balance work across executors."""

import math
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

T = TypeVar("T")

MOST_BROADCAST_KEYS = 200_000


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently to make use of otherwise idle cores.

    Waits for all actions, then returns their results or raises the first error in argument order.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition to use every core for expensive per-row work. Large inputs are not shuffled."""
    # Counting an AQE plan's partitions would trigger its shuffles, which redistribute it anyway.
    if rows._jdf.queryExecution().executedPlan().nodeName() == "AdaptiveSparkPlan":
        return rows
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if rows.rdd.getNumPartitions() < parallelism
        else rows
    )


def task_count(spark: SparkSession, size: int, max_per_task: int) -> int:
    """Return the number of tasks needed to stay within ``max_per_task`` and use every core."""
    return max(math.ceil(size / max_per_task), spark.sparkContext.defaultParallelism)


def semi_join(
    rows: DataFrame, keys: DataFrame, on: Sequence[str] | Column
) -> DataFrame:
    """Return the rows that have a match in the narrow table ``keys``.

    ``keys`` is counted and broadcast if small, so a small batch never shuffles a large history.
    """
    can_broadcast = keys.limit(MOST_BROADCAST_KEYS + 1).count() <= MOST_BROADCAST_KEYS
    return rows.join(broadcast(keys) if can_broadcast else keys, on, "left_semi")


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join to a narrow lookup table without sorting ``rows`` or buffering them in memory.

    ``lookup`` is counted and broadcast if small. Otherwise a shuffle hash join is used, with hash
    tables of about the broadcast limit. ``lookup`` may have heavily duplicated keys only in a semi
    or anti join.
    """
    lookup_count = lookup.count()
    if lookup_count <= MOST_BROADCAST_KEYS:
        return rows.join(broadcast(lookup), list(keys), how)
    num_partitions = task_count(rows.sparkSession, lookup_count, MOST_BROADCAST_KEYS)
    build_side = lookup.repartition(num_partitions, *keys).hint("shuffle_hash")
    return rows.repartition(num_partitions, *keys).join(build_side, list(keys), how)


def attach(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe join to ``lookup``, which has few rows per key (usually one).

    Use this join when keys may be skewed. AQE splits a skewed join only if both sides come directly
    from a shuffle, which is not the case for an aggregate joined on its own grouping keys. The
    null-safe condition forces a new shuffle of ``lookup``, so a hot key's rows are split across
    tasks and the matching lookup rows are replicated to each.
    """
    key_aliases = {key: f"_partner_{key}" for key in keys}
    join_condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in key_aliases.items()
    )
    aliased_lookup = lookup.withColumnsRenamed(key_aliases)
    return rows.join(aliased_lookup, expr(join_condition), how).drop(
        *key_aliases.values()
    )
