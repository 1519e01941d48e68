"""Readers that resolve input tables by name."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from citymetrics.schemas import (
    LANDED_FILE_SCHEMA,
    REQUEST_SCHEMA,
    TARGET_SCHEMA,
    TRAFFIC,
    VERTICES,
    WEATHER,
)
from citymetrics.sources.staging import (
    STAGED_TRAFFIC,
    STAGED_VERTICES,
    STAGED_WEATHER,
    PartitionDate,
    Staging,
)

_STAGED_TABLES = {
    table.name: table for table in (STAGED_WEATHER, STAGED_TRAFFIC, STAGED_VERTICES)
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession,
    data_dir: str | None,
    name: str,
    schema: str | None = None,
    days: Collection[PartitionDate] | None = None,
) -> DataFrame:
    """Read a table by name.

    ``data_dir`` is a staging location or a directory containing ``<name>.parquet``. If it is None,
    the table is read from the session catalog. Passing ``schema`` skips schema inference. ``days``
    prunes partitions for staging tables only, so callers must still apply their own filter.
    """
    if data_dir is None:
        return spark.table(name)
    if name in _STAGED_TABLES and (staging := Staging(spark, data_dir)).exists():
        return staging.read(_STAGED_TABLES[name], days=days)
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, input_dir: str, schema: StructType | str
) -> DataFrame:
    """Stream the Parquet files that arrive in a directory or its subdirectories."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(input_dir)
    )


def read_weather(
    spark: SparkSession, data_dir: str, days: Collection[PartitionDate] | None = None
) -> DataFrame:
    return read_table(spark, data_dir, WEATHER.table, WEATHER.schema, days)


def read_weather_covering_day(
    spark: SparkSession, data_dir: str, day: date | None
) -> DataFrame:
    """Read at least the weather rows observed or fetched on ``day``, or all rows if it is None."""
    days = day and [day, *Staging(spark, data_dir).days_holding(STAGED_WEATHER, day)]
    return read_weather(spark, data_dir, days)


def read_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TRAFFIC.table, TRAFFIC.schema)


def read_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, VERTICES.table, VERTICES.schema)


def read_roads(
    spark: SparkSession, data_dir: str, days: Collection[PartitionDate] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read the traffic observations and their vertices."""
    layouts = (TRAFFIC, VERTICES)
    return tuple(
        read_table(spark, data_dir, layout.table, layout.schema, days)
        for layout in layouts
    )


def read_requests(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read the logged requests and responses for the ``weather`` or ``traffic`` feed."""
    return read_table(spark, data_dir, f"{feed}_payloads", REQUEST_SCHEMA)


def read_landed_files(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read the CSV files awaiting ingestion for the ``weather`` or ``traffic`` feed."""
    return read_table(spark, data_dir, f"{feed}_landing", LANDED_FILE_SCHEMA)


def read_poll_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the configured polling targets."""
    return read_table(spark, data_dir, "poll_targets", TARGET_SCHEMA)
