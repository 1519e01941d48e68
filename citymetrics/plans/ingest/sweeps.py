"""Scheduled incremental loader: each run processes pending files and records each one's status."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, count_if, lit

from citymetrics.plans.ingest import landing_loads
from citymetrics.plans.ingest.landing_loads import LEDGERS
from citymetrics.sources.folders import Folder, ManagedFolder
from citymetrics.sources.landing import read_landing
from citymetrics.sources.scratch import new_scratch_path
from citymetrics.sources.staging import (
    STAGED_TRAFFIC,
    STAGED_VERTICES,
    STAGED_WEATHER,
    Staging,
)


def sweep_landing(
    feed: str,
    landing_path: str,
    staging: Staging,
    batch_id: str | None = None,
    archive: DataFrame | None = None,
) -> None:
    """Load all eligible files from ``landing_path``, so that a rerun is a no-op."""
    pending_files = landing_loads.read_pending_files(
        landing_path, staging, LEDGERS[feed]
    )
    if feed == "weather":
        landing_loads.load_weather_files(pending_files, staging, batch_id)
    else:
        batch_id = landing_loads.load_traffic_files(
            pending_files, staging, batch_id, archive
        )
        landing_loads.load_unblocked_pairs(staging, batch_id, archive)


def get_landing_counts(feed: str, staging: Staging) -> Row:
    """Count the ``loaded`` and ``refused`` files and the staged ``rows`` and ``vertices``."""
    entries = landing_loads.read_file_statuses(staging, LEDGERS[feed]).select("status")
    traffic_tables = {"rows": STAGED_TRAFFIC, "vertices": STAGED_VERTICES}
    for name, table in (
        {"rows": STAGED_WEATHER} if feed == "weather" else traffic_tables
    ).items():
        entries = entries.union(staging.read(table).select(lit(name)))
    names = ("loaded", "refused", *traffic_tables)
    return entries.agg(
        *(count_if(col("status") == name).alias(name) for name in names)
    ).first()


class ManagedLanding:
    """A landing directory created and populated by this run, so its files are safe to delete."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._bundles: list[ManagedFolder] = []
        self.location = f"{new_scratch_path(spark, 'landing')}.parquet"
        Folder(spark, self.location).create()

    def deliver(self, files: DataFrame) -> None:
        self._bundles.append(ManagedFolder(self._spark, self.location, "bundle"))
        files.write.parquet(self._bundles[-1] / "files")

    def remove_loaded(self, feed: str, staging: Staging) -> None:
        """Delete loaded files. A failed delete only warns; the ledger prevents reloading them."""
        loaded_files = staging.read(LEDGERS[feed]).filter("status = 'loaded'")
        old_bundles, self._bundles = self._bundles, []
        self.deliver(read_landing(self._spark, self.location, loaded_files))
        for bundle in old_bundles:
            bundle.remove()
