"""Merge-on-read tables that streams maintain by appending each micro-batch's changes.

A journal is an append-only changelog in a staging location dedicated to one stream. Each
micro-batch is one staging batch, so it is committed atomically and exactly once. Reads merge the
entries for each key into its current row (see `StreamTable.fold`). The same logic compacts day
partitions that have accumulated too many pieces.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, row_number

from citymetrics.schemas import PARTITION_DAY
from citymetrics.sources.keyed import TableDefinition
from citymetrics.sources.scratch import create_empty_df
from citymetrics.sources.staging import PartitionDate, StagedTable, Staging

MOST_PIECES = 24


@dataclass(frozen=True)
class StreamTable:
    """Definition of a journal table. ``day`` must always map a given key to the same partition.

    The latest entry for a key is its current row, and a ``retracted`` entry acts as a tombstone.
    If ``merge`` is set, entries are instead partial aggregates, combined by its expressions. A
    table without ``keys`` keeps every entry.
    """

    name: str
    schema: str
    keys: tuple[str, ...]
    day: Callable[[], Column]
    merge: Callable[[], Sequence[Column]] | None = None

    @classmethod
    def like(cls, table: TableDefinition) -> "StreamTable":
        return cls(
            table.name, table.schema, tuple(table.keys), table.partitioning.value
        )

    @property
    def entries(self) -> StagedTable:
        schema = f"{self.schema}, version bigint, retracted boolean"
        return StagedTable(self.name, schema, PARTITION_DAY)

    def fold(self, entries: DataFrame) -> DataFrame:
        """Reduce to one entry per key by merging aggregates or keeping the latest version."""
        if not self.keys:
            return entries
        if self.merge:
            merged = entries.groupBy(*self.keys, PARTITION_DAY).agg(*self.merge())
            return merged.withColumn("retracted", lit(False))
        version_window = Window.partitionBy(*self.keys, PARTITION_DAY).orderBy(
            desc("version")
        )
        ranked = entries.withColumn("age", row_number().over(version_window))
        return ranked.filter("age = 1").drop("age")


class Journal:
    """Changelog storage in a warehouse for a stream's result table and any state tables."""

    def __init__(self, spark: SparkSession, warehouse: str, result_table: StreamTable):
        self.staging = Staging(spark, f"{warehouse}/{result_table.name}_stream")
        self._result = result_table

    def has(self, batch: str) -> bool:
        return batch in self.staging.batches()

    def entries(
        self, table: StreamTable, days: Iterable[PartitionDate] | None = None
    ) -> DataFrame:
        return self.staging.read(table.entries, days=days)

    def read(
        self,
        days: Iterable[PartitionDate] | None = None,
        key_filter: Callable[[DataFrame], DataFrame] = lambda entries: entries,
    ) -> DataFrame:
        """Read the result table's current rows, applying ``key_filter`` before the shuffle."""
        table = self._result
        snapshot = table.fold(key_filter(self.entries(table, days))).filter(
            "NOT retracted"
        )
        return snapshot.to(create_empty_df(self.staging.spark, table.schema).schema)

    def commit(self, batch: str, changes: Mapping[StreamTable, DataFrame]) -> None:
        """Commit a micro-batch's entries idempotently, and compact partitions as needed."""
        version = len(self.staging.batches())
        entries = {
            t.entries: self._as_entries(t, rows, version) for t, rows in changes.items()
        }
        self.staging.append(entries, batch)
        if version >= MOST_PIECES:
            for table in changes:
                self._compact(
                    table, [*self.staging.days(table.entries, [batch]), None], version
                )

    def _compact(
        self, table: StreamTable, days: Sequence[PartitionDate], version: int
    ) -> None:
        def merge_entries(entries: DataFrame) -> DataFrame:
            return self._as_entries(table, table.fold(entries), version)

        if compaction := self.staging.merge(
            table.entries, days, MOST_PIECES, merge_entries
        ):
            compaction.commit()

    def _as_entries(
        self, table: StreamTable, rows: DataFrame, version: int
    ) -> DataFrame:
        empty_df = create_empty_df(
            self.staging.spark, f"{table.entries.schema}, {PARTITION_DAY} date"
        )
        defaults = {"version": version, "retracted": False, PARTITION_DAY: table.day()}
        missing_cols = {
            name: lit(defaults[name]) for name in defaults if name not in rows.columns
        }
        # The union rebinds the micro-batch to the journal's SparkSession. A stateful stream's own
        # session has adaptive query execution disabled, which also disables write rebalancing.
        return empty_df.union(rows.withColumns(missing_cols).to(empty_df.schema))
