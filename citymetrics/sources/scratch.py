"""Scratch storage for intermediate results that must survive executor loss.

Results are written under ``spark.checkpoint.dir``, in a per-application directory that is deleted
when the application exits. The setting is optional only in local mode.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from citymetrics.sources.folders import ManagedFolder

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

_scratch_dir_cache: dict[tuple[str, str | None], str] = {}


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def create_local_temp_dir(spark: SparkSession, purpose: str) -> str:
    """Create a local temporary directory. Raise on a cluster, where executors cannot access it."""
    if not is_local_mode(spark):
        raise RuntimeError(
            f"A cluster cannot use a local folder for {purpose}: "
            f"set {CHECKPOINT_DIR_CONF}, and pass only locations that all executors can reach"
        )
    folder = ManagedFolder(
        spark, f"file://{tempfile.gettempdir()}", f"citymetrics-{purpose}"
    )
    folder.remove_at_exit()
    return folder.path.removeprefix("file://")


def _get_app_scratch_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    cache_key = (sc.applicationId, checkpoint_dir)
    if cache_key not in _scratch_dir_cache:
        if checkpoint_dir:
            folder = ManagedFolder(spark, checkpoint_dir, "citymetrics-scratch")
            folder.remove_at_exit()
            _scratch_dir_cache[cache_key] = folder.path
        else:
            _scratch_dir_cache[cache_key] = (
                f"file://{create_local_temp_dir(spark, 'scratch')}"
            )
    return _scratch_dir_cache[cache_key]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage that is cleaned up when the application exits."""
    return f"{_get_app_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def create_scratch_dir(spark: SparkSession, prefix: str) -> ManagedFolder:
    return ManagedFolder(spark, _get_app_scratch_dir(spark), prefix)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are eliminated."""
    return spark.sql(f"SELECT inline(cast(NULL AS array<struct<{schema}>>)) LIMIT 0")


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to a scratch table and read it back to truncate its lineage."""
    return _write_and_read(df, new_scratch_path(df.sparkSession, prefix))


@contextmanager
def working_copy(
    df: DataFrame, prefix: str, remove: bool = True
) -> Iterator[DataFrame]:
    """Like `materialize`, but by default delete the table when the ``with`` block succeeds."""
    folder = create_scratch_dir(df.sparkSession, prefix)
    yield _write_and_read(df, folder / "rows")
    if remove:
        folder.remove()


class IterationCheckpoint:
    """A checkpoint of loop state. Each write deletes the previous one to limit storage use."""

    def __init__(self, prefix: str):
        self._purpose = prefix
        self._folder: ManagedFolder | None = None

    def store(self, df: DataFrame) -> DataFrame:
        folder = create_scratch_dir(df.sparkSession, self._purpose)
        checkpointed_df = _write_and_read(df, folder / "rows")
        if self._folder:
            self._folder.remove()
        self._folder = folder
        return checkpointed_df


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` within a ``with`` block. Lost partitions are recomputed from the lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
