"""Parquet tables that support upserts by primary key.

An upsert rewrites only the affected partitions. Spark deletes a partition just before moving in its
replacement, so the complete new contents are first staged in a *swap* directory outside the table:

    <warehouse>/_swaps/<table>/swap-<id>/{updates, kept, unfinished}

The ``unfinished`` manifest lists the partitions and is cleared once they are all committed. If a
run fails before then, readers load those partitions from the swap, and the next write completes
the commit. Upserts are therefore atomic. Concurrent writers to a table are not supported.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    lit,
    pmod,
    xxhash64,
)

from citymetrics.functions.times import utc_date
from citymetrics.operators.integrity import IntegrityError, has_null
from citymetrics.schemas import PARTITION_DAY
from citymetrics.sources.folders import NULL_PARTITION, Folder, ManagedFolder
from citymetrics.sources.scratch import create_empty_df

_UNFINISHED = "unfinished"


@dataclass(frozen=True)
class Partitioning:
    """A partition column. Its value must never change for a given primary key."""

    name: str
    value: Callable[[], Column]


def partition_by_day(timestamp_col: str) -> Partitioning:
    return Partitioning(PARTITION_DAY, lambda: utc_date(timestamp_col))


def partition_by_date_column(date_col: str) -> Partitioning:
    return Partitioning(PARTITION_DAY, lambda: col(date_col))


def partition_by_hash(keys: Sequence[str], shards: int) -> Partitioning:
    return Partitioning("shard", lambda: pmod(xxhash64(*keys), shards))


@dataclass(frozen=True)
class TableDefinition:
    """A table's directory name, DDL schema, primary key and partitioning."""

    name: str
    schema: str
    keys: Sequence[str]
    partitioning: Partitioning


class KeyedTable:
    """A table in a warehouse directory. Reads return no rows until the first write creates it."""

    def __init__(
        self, spark: SparkSession, warehouse: str, definition: TableDefinition
    ):
        self.spark = spark
        self.definition = definition
        self.folder = Folder(spark, f"{warehouse}/{definition.name}")
        self._swaps = Folder(spark, f"{warehouse}/_swaps/{definition.name}")
        self._partition = definition.partitioning.name
        self._no_rows = create_empty_df(spark, definition.schema)

    def partitions(self) -> list[str]:
        """Return the sorted partition values, including those in pending swaps."""
        committed = set(self.folder.partition_values(self._partition))
        return sorted(committed.union(*self._unfinished_swaps().values()))

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        existing = set(self.partitions())
        swaps = self._unfinished_swaps()
        selected = existing if partitions is None else existing.intersection(partitions)
        committed = sorted(selected.difference(*swaps.values()))
        df = self._read_folders(
            *(self.folder / f"{self._partition}={value}" for value in committed)
        )
        for swap in swaps:
            df = df.union(
                self._read_swap(swap).filter(self._partition_text().isin(*selected))
            )
        return df

    def upsert(
        self,
        updates: DataFrame,
        check_keys: bool = True,
        match_keys: Sequence[str] | None = None,
    ) -> list[str]:
        """Upsert ``updates`` by primary key, leaving unmatched existing rows unchanged.

        Returns the partitions that were written. Raises `IntegrityError`, and writes nothing, if
        ``updates`` has a null or duplicate key. Disable ``check_keys`` when keys are valid by
        construction, such as after grouping by them; an empty table is then loaded in a single
        pass. If ``match_keys``, a subset of the primary key, is given, all existing rows that match
        an update on those columns are replaced.
        """
        if not check_keys and not self.partitions():
            self.replace_partitions(updates)
            return self.partitions()

        self._finish_swaps()
        swap = ManagedFolder(self.spark, self._swaps.path, "swap")
        try:
            affected_partitions = self._prepare(swap, updates, check_keys, match_keys)
        except Exception:
            swap.remove()
            raise
        # Write and then rename, so that readers never see a partially written manifest.
        swap.write_text("draft", "\n".join(affected_partitions))
        swap.move("draft", _UNFINISHED)
        self._finish_swaps()
        swap.remove()
        return affected_partitions

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df`` in a single pass.

        No swap is staged, so the write is not atomic and must be retried if interrupted.
        """
        self._finish_swaps()
        self._overwrite(df)

    def _prepare(
        self,
        swap: Folder,
        updates: DataFrame,
        check_keys: bool,
        match_keys: Sequence[str] | None,
    ) -> list[str]:
        """Stage the updates and their partitions' unchanged rows, and return those partitions."""
        keys = list(self.definition.keys)
        metrics = Observation()
        # A rollup is already partitioned by its keys, so this count adds no shuffle for it.
        has_invalid_key = has_null(keys) | (
            count("*").over(Window.partitionBy(keys)) > 1
        )
        (
            self._conformed(updates)
            .withColumn("_faulty", has_invalid_key if check_keys else lit(False))
            .observe(
                metrics,
                collect_set(self._partition_text()).alias("touched"),
                count_if("_faulty").alias("faults"),
            )
            .drop("_faulty")
            .write.parquet(swap / "updates")
        )
        if invalid_count := metrics.get["faults"]:
            raise IntegrityError(
                f"Updates for {self.definition.name} refused: {invalid_count} have a null or repeated key"
            )

        partitions = sorted(metrics.get["touched"])
        staged_df = self._read_folders(swap / "updates")
        if match_keys:
            keys = list(match_keys)
            staged_df = staged_df.select(*match_keys).distinct()
        self.read(partitions).join(staged_df, keys, "left_anti").write.parquet(
            swap / "kept"
        )
        return partitions

    def _unfinished_swaps(self) -> dict[Folder, list[str]]:
        """Map each pending swap to its partitions, which may not be committed yet."""
        swaps = (Folder(self.spark, self._swaps / name) for name in self._swaps.names())
        manifests = {
            swap: swap.read_text(_UNFINISHED)
            for swap in swaps
            if _UNFINISHED in swap.names()
        }
        return {
            swap: manifest.splitlines()
            for swap, manifest in manifests.items()
            if manifest
        }

    def _finish_swaps(self) -> None:
        for swap in self._unfinished_swaps():
            self._overwrite(self._read_swap(swap))
            swap.write_text(_UNFINISHED, "")

    def _overwrite(self, df: DataFrame) -> None:
        # The union rebinds a micro-batch to this table's session. A stateful stream's own session
        # has adaptive query execution disabled, so it would ignore the rebalance hint.
        (
            self._no_rows.union(self._conformed(df))
            .withColumn(self._partition, self.definition.partitioning.value())
            .hint("rebalance", self._partition)
            .write.partitionBy(self._partition)
            .option("partitionOverwriteMode", "dynamic")
            .parquet(self.folder.path, mode="overwrite")
        )

    def _conformed(self, df: DataFrame) -> DataFrame:
        """Select, reorder and cast columns to match the table schema."""
        return df.to(self._no_rows.schema)

    def _partition_text(self) -> Column:
        """Return a row's partition value as it appears in the partition directory name."""
        value = self.definition.partitioning.value()
        return coalesce(value.cast("string"), lit(NULL_PARTITION))

    def _read_swap(self, swap: Folder) -> DataFrame:
        return self._read_folders(swap / "updates", swap / "kept")

    def _read_folders(self, *paths: str) -> DataFrame:
        if not paths:
            return self._no_rows
        return self.spark.read.schema(self.definition.schema).parquet(*paths)
