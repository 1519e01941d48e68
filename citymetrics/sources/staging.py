"""Append-only Parquet tables with atomic multi-table commits.

    <staging>/<table>/load=<batch>.<attempt>/day=<date>/part-....parquet
    <staging>/<table>/_days/<date>/<batch>.<attempt>
    <staging>/_committed/<batch>.<attempt>

Each attempt at a batch (a *load*) writes to its own directories and then creates a single commit
marker. Readers only scan committed directories, so partial writes are invisible and retries need
no rollback.

A *piece* is one day partition of one load. Pieces are indexed under ``_days``, so reading a day
never lists the loads of other days. Compaction is itself a load, whose index entry for each day
lists the pieces it replaces, so its commit swaps them all atomically. A compaction that has
finished copying records its days in ``_copied``. If it stops before committing, a later run can
commit it without rewriting the data.
"""

import re
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat,
    lit,
    pmod,
    spark_partition_id,
)

from citymetrics.functions.times import utc_date
from citymetrics.operators.spreading import run_concurrently
from citymetrics.schemas import (
    EXTRACTED_AT,
    OBSERVED_AT,
    PARTITION_DAY,
    TRAFFIC,
    VERTICES,
    WEATHER,
)
from citymetrics.sources.folders import NULL_PARTITION, Folder
from citymetrics.sources.scratch import create_empty_df

# None identifies the partition for rows with a null timestamp.
PartitionDate = date | None

_COMMIT_MARKER_DIR = "_committed"
_MERGED_PREFIX = "merged+"
_COPIED_MARKER = "_copied"
_NULL_DATE_PARTITION = NULL_PARTITION
_MERGED_FILE_BYTES = 64 << 20
_BUCKETS_PER_DAY = 16


@dataclass(frozen=True)
class StagedTable:
    """Definition of a staging table, partitioned by the UTC date of its ``time`` column.

    If ``second_time`` is set, loads maintain a secondary index from its dates to day partitions.
    ``spread_by`` distributes a large partition across writers, even if a single task read it.
    """

    name: str
    schema: str
    time: str
    second_time: str | None = None
    spread_by: str | None = None


# Row lineage: the source request or landed file, whichever applies.
_LINEAGE_SCHEMA = "fetch_id bigint, file_path string"

STAGED_WEATHER = StagedTable(
    WEATHER.table,
    f"{WEATHER.schema}, {_LINEAGE_SCHEMA}",
    OBSERVED_AT,
    second_time=EXTRACTED_AT,
    spread_by="city_name",
)
STAGED_TRAFFIC = StagedTable(
    TRAFFIC.table, f"{TRAFFIC.schema}, {_LINEAGE_SCHEMA}", EXTRACTED_AT
)
STAGED_VERTICES = StagedTable(
    VERTICES.table, f"{VERTICES.schema}, file_path string", EXTRACTED_AT
)


def _parse_partition_dates(names: Iterable[str]) -> list[date]:
    return sorted(
        date.fromisoformat(name) for name in set(names) if re.match(r"\d{4}-", name)
    )


class Staging:
    """Reads and writes the tables in a staging location. Tables are created on first load."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.markers = Folder(spark, self.folder / _COMMIT_MARKER_DIR)

    def exists(self) -> bool:
        return self.markers.exists()

    def batches(self) -> list[str]:
        """Return the names of committed batches, excluding compactions."""
        return [
            batch
            for batch in self._committed_loads()
            if not batch.startswith(_MERGED_PREFIX)
        ]

    def holds(self, table: StagedTable) -> bool:
        """Return whether any load has written to the table."""
        return Folder(self.spark, self.folder / table.name).exists()

    def begin(self, batch: str, tasks: int | None = None) -> "Load":
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_-]*", batch):
            raise ValueError(
                f"A batch name takes letters, digits, '-' and '_', not {batch!r}"
            )
        return Load(self, batch, tasks)

    def append(
        self,
        tables: Mapping[StagedTable, DataFrame],
        batch: str | None = None,
        tasks: int | None = None,
    ) -> str:
        """Append to several tables atomically and idempotently, and return the batch name.

        File loads of known size can set ``tasks``, the number of write tasks per table. Rows are
        then range-partitioned by day and ``file_path``.
        """
        batch = batch or uuid.uuid4().hex
        if batch not in self.batches():
            load = self.begin(batch, tasks)
            run_concurrently(
                self.spark, *[partial(load.write, *entry) for entry in tables.items()]
            )
            load.commit()
        return batch

    def append_batches(self, table: StagedTable, df: DataFrame, batch: Column) -> None:
        """Append rows to the batches named by a column in one pass, skipping committed batches."""
        pending_df = df.filter(~batch.isin(self.batches()))
        load_col = concat(batch, lit(f".{uuid.uuid4().hex}"))
        for load in _write_loads(self, table, pending_df, load_col):
            self.markers.touch(load)

    def read(
        self,
        table: StagedTable,
        batches: Iterable[str] | None = None,
        days: Iterable[PartitionDate] | None = None,
    ) -> DataFrame:
        """Read committed rows with their ``day``, optionally filtered by either batch or day."""
        if batches is not None:
            return self._read_folders(table, self._load_folders(table, batches))
        return self._read_folders(
            table, self._piece_folders(table, self.pieces(table, days))
        )

    def days(
        self, table: StagedTable, batches: Iterable[str] | None = None
    ) -> list[date]:
        """Return the partition dates of ``batches``, or of all loads including uncommitted ones."""
        if batches is None:
            return _parse_partition_dates(self._notes(table, "_days"))
        folders = (
            Folder(self.spark, folder) for folder in self._load_folders(table, batches)
        )
        return _parse_partition_dates(
            day for folder in folders for day in folder.partition_values(PARTITION_DAY)
        )

    def days_holding(
        self, table: StagedTable, secondary_date: date
    ) -> list[PartitionDate]:
        """Return every partition date with rows whose ``second_time`` is on ``secondary_date``."""
        names = self._notes(table, f"_second_days/{secondary_date}")
        return (
            [*_parse_partition_dates(names), None]
            if _NULL_DATE_PARTITION in names
            else _parse_partition_dates(names)
        )

    def pieces(
        self, table: StagedTable, days: Iterable[PartitionDate] | None = None
    ) -> dict[str, list[str]]:
        """Map each non-empty day's partition value to its committed, non-superseded loads."""
        committed = set(self._committed_loads().values())
        loads_by_day = {}
        names = (
            self._notes(table, "_days")
            if days is None
            else [f"{d or _NULL_DATE_PARTITION}" for d in days]
        )
        for day in names:
            loads = committed.intersection(self._notes(table, f"_days/{day}"))
            if compactions := {
                load for load in loads if load.startswith(_MERGED_PREFIX)
            }:
                replaced = self.folder.read_text(
                    f"{table.name}/_days/{day}/{max(compactions)}"
                ).split()
                loads = loads.difference(compactions, replaced) | {max(compactions)}
            if loads:
                loads_by_day[day] = sorted(loads)
        return loads_by_day

    def merge(
        self,
        table: StagedTable,
        days: Iterable[PartitionDate],
        max_pieces: int = 1,
        merge_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> "Load | None":
        """Compact each of the given days with more than ``max_pieces`` pieces into a single piece.

        Return the uncommitted load, or None if there is nothing to compact. Readers see no change
        until it is committed, and batches that arrive in the meantime remain separate pieces.
        ``merge_fn`` may combine rows within the same ``day``.
        """
        load = Load(self, f"{_MERGED_PREFIX}{len(self._committed_loads()):012d}")
        loads_by_day = self.pieces(table, days)
        to_compact = {
            day: loads for day, loads in loads_by_day.items() if len(loads) > max_pieces
        }
        if not to_compact:
            return None
        if merge_fn:
            load.write(
                table,
                merge_fn(
                    self._read_folders(table, self._piece_folders(table, to_compact))
                ),
            )
        else:
            copy_jobs = [
                partial(self._copy_day, table, *item, load.name)
                for item in to_compact.items()
            ]
            run_concurrently(self.spark, *copy_jobs)
        for day, loads in to_compact.items():
            index_dir = f"{table.name}/_days/{day}"
            compaction_paths = (
                f"{index_dir}/{name}"
                for name in loads
                if name.startswith(_MERGED_PREFIX)
            )
            already_replaced = list(map(self.folder.read_text, compaction_paths))
            self.folder.write_text(
                f"{index_dir}/{load.name}", "\n".join(already_replaced + loads)
            )
        if not merge_fn:
            self.folder.write_text(
                f"{table.name}/load={load.name}/{_COPIED_MARKER}", "\n".join(to_compact)
            )
        return load

    def stopped_merge(
        self, table: StagedTable, days: Iterable[PartitionDate]
    ) -> "Load | None":
        """Find the latest fully copied but uncommitted compaction that affects only ``days``."""
        committed = self._committed_loads()
        requested_days = {f"{day or _NULL_DATE_PARTITION}" for day in days}
        table_folder = Folder(self.spark, self.folder / table.name)
        for load in reversed(table_folder.partition_values("load")):
            batch, _, attempt = load.partition(".")
            # Skip committed batches: a second commit marker could override the first.
            if not batch.startswith(_MERGED_PREFIX) or batch in committed:
                continue
            folder = Folder(self.spark, table_folder / f"load={load}")
            copied_days = (
                set(folder.read_text(_COPIED_MARKER).split())
                if _COPIED_MARKER in folder.names()
                else None
            )
            if (
                copied_days == set(folder.partition_values(PARTITION_DAY))
                and copied_days <= requested_days
            ):
                return Load(self, batch, attempt=attempt)
        return None

    def replaced_folders(self, table: StagedTable) -> list[str]:
        """Return the directories superseded by compaction, for a retention job to delete."""
        committed = set(self._committed_loads().values())
        replaced = {
            day: sorted(
                committed.intersection(self._notes(table, f"_days/{day}")) - set(loads)
            )
            for day, loads in self.pieces(table).items()
        }
        return self._piece_folders(table, replaced)

    def _copy_day(
        self, table: StagedTable, day: str, loads: Sequence[str], target_load: str
    ) -> None:
        """Coalesce a day's pieces into one. They contain only that day, so no shuffle is needed."""
        folders = self._piece_folders(table, {day: loads})
        [target_path] = self._piece_folders(table, {day: [target_load]})
        total_bytes = sum(Folder(self.spark, folder).size() for folder in folders)
        df = self._read_folders(table, folders).drop(PARTITION_DAY)
        df.coalesce(1 + total_bytes // _MERGED_FILE_BYTES).write.parquet(target_path)

    def _committed_loads(self) -> dict[str, str]:
        """Map each batch to a single load, even if concurrent attempts both committed."""
        return {marker.partition(".")[0]: marker for marker in self.markers.names()}

    def _notes(self, table: StagedTable, path: str) -> list[str]:
        return Folder(self.spark, self.folder / f"{table.name}/{path}").names()

    def _load_folders(self, table: StagedTable, batches: Iterable[str]) -> list[str]:
        loads = self._committed_loads()
        load_dirs = {f"load={loads[batch]}" for batch in batches}
        table_folder = Folder(self.spark, self.folder / table.name)
        return [
            table_folder / name for name in table_folder.names() if name in load_dirs
        ]

    def _piece_folders(
        self, table: StagedTable, loads_by_day: Mapping[str, Sequence[str]]
    ) -> list[str]:
        return [
            self.folder / f"{table.name}/load={load}/{PARTITION_DAY}={day}"
            for day, loads in loads_by_day.items()
            for load in loads
        ]

    def _read_folders(self, table: StagedTable, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, f"{table.schema}, {PARTITION_DAY} date")
        reader = self.spark.read.schema(
            f"{table.schema}, load string, {PARTITION_DAY} date"
        )
        return (
            reader.option("basePath", self.folder / table.name)
            .parquet(*folders)
            .drop("load")
        )


def _write_loads(
    staging: Staging,
    table: StagedTable,
    df: DataFrame,
    load: Column | str,
    tasks: int | None = None,
) -> set[str]:
    """Write and index rows under a fixed or per-row load name, and return the names written."""
    folder = Folder(staging.spark, staging.folder / table.name)
    if PARTITION_DAY not in df.columns:
        df = df.withColumn(PARTITION_DAY, utc_date(table.time))
    if isinstance(load, str):
        path = folder / f"load={load}"
        partition_cols = [PARTITION_DAY]
        load_col = lit(load)
        salt = spark_partition_id() % _BUCKETS_PER_DAY
        if table.spread_by:
            # Rebalancing can't split a task's output for one salt, so one writer would sort it all.
            salt = pmod(F.hash(salt, table.spread_by), _BUCKETS_PER_DAY)
    else:
        path = folder.path
        partition_cols = ["load", PARTITION_DAY]
        load_col = col("load")
        df, salt = df.withColumn("load", load), lit(0)

    observation = Observation()
    secondary_date = utc_date(table.second_time) if table.second_time else lit(None)
    piece_col = array(
        load_col, col(PARTITION_DAY).cast("string"), secondary_date.cast("string")
    )
    # Rebalancing limits files per day but only splits by compressed size, and loads are skewed
    # toward one day. Salting spreads that day across tasks; small partitions are coalesced again.
    balanced_df = (
        df.withColumn("_lane", salt)
        .hint("rebalance", *partition_cols, "_lane")
        .drop("_lane")
        if tasks is None
        else df.repartitionByRange(tasks, *partition_cols, "file_path")
    )
    observed_df = balanced_df.observe(observation, collect_set(piece_col).alias("all"))
    observed_df.write.partitionBy(*partition_cols).parquet(path, mode="append")

    pieces = [
        (name, day or _NULL_DATE_PARTITION, secondary)
        for name, day, secondary in observation.get["all"]
    ]
    index_paths = {f"_days/{day}/{name}" for name, day, _ in pieces}
    for index_path in index_paths | {
        f"_second_days/{secondary}/{day}" for _, day, secondary in pieces if secondary
    }:
        folder.touch(index_path)
    return {name for name, _, _ in pieces}


class Load:
    """A single attempt to write a batch. Its output is invisible to readers until `commit`."""

    def __init__(
        self,
        staging: Staging,
        batch: str,
        tasks: int | None = None,
        attempt: str | None = None,
    ):
        self._staging = staging
        self._tasks = tasks
        self.name = f"{batch}.{attempt or uuid.uuid4().hex}"

    def write(self, table: StagedTable, df: DataFrame) -> None:
        """Write the batch's rows for one table, deriving the ``day`` column if it is missing."""
        _write_loads(self._staging, table, df, self.name, self._tasks)

    def commit(self) -> None:
        self._staging.markers.touch(self.name)
