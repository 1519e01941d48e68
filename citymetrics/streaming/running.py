"""Helpers for starting Structured Streaming queries."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from citymetrics.session import temporary_settings
from citymetrics.sources.scratch import is_local_mode, create_empty_df, working_copy
from citymetrics.streaming.journal import Journal, StreamTable

# RocksDB keeps state on disk rather than on the heap. Changelog checkpointing writes only the keys
# a batch changed, and disabling row tracking avoids the lookups needed to count keys.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamOptions:
    """Checkpoint and trigger settings for a streaming query.

    ``checkpoint`` is a directory on shared storage, unique to this query. ``every`` is the
    processing-time trigger interval; if unset, the query processes the available data and stops.
    """

    checkpoint: str
    every: timedelta | None = None


def _format_interval(interval: timedelta) -> str:
    return f"{interval // timedelta(milliseconds=1)} milliseconds"


def _get_state_store_defaults(spark: SparkSession) -> dict[str, str]:
    """Return state store defaults not set in the session. A query copies them at startup."""
    defaults = dict(_STATE_STORE_CONF)
    if is_local_mode(spark):
        # State partitions are never coalesced, and 200 stores are far too many for one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


def start(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, str], object],
    options: StreamOptions,
) -> StreamingQuery:
    """Call ``batch_handler`` with each micro-batch's new or updated rows and its batch name.

    Batch names are unique across streams and stay the same when a batch is replayed on restart.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        batch_handler(batch_df, f"stream-{query_id}-{batch_id}")

    trigger = (
        {"processingTime": _format_interval(options.every)}
        if options.every
        else {"availableNow": True}
    )
    with temporary_settings(spark, _get_state_store_defaults(spark)):
        return (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .option("checkpointLocation", options.checkpoint)
            .trigger(**trigger)
            .start()
        )


def start_aggregation_stream(
    aggregated_df: DataFrame, warehouse: str, table: StreamTable, options: StreamOptions
) -> StreamingQuery:
    """Run a stateful aggregation and commit each micro-batch's updated groups to the journal."""
    journal = Journal(aggregated_df.sparkSession, warehouse, table)

    def commit_batch(batch_df: DataFrame, batch_name: str) -> None:
        if journal.has(batch_name):
            # Spark advances its state only if the replayed batch is computed.
            batch_df.write.format("noop").save(mode="append")
        else:
            journal.commit(batch_name, {table: batch_df})

    return start(aggregated_df, commit_batch, options)


def start_journaled_stream(
    stream_df: DataFrame,
    journal: Journal,
    aggregate: Callable[[DataFrame], DataFrame],
    compute_changes: Callable[[DataFrame], Mapping[StreamTable, DataFrame]],
    options: StreamOptions,
) -> StreamingQuery:
    """Start a query that keeps its state in the journal instead of Spark's state store.

    ``aggregate`` runs once per micro-batch. ``compute_changes`` derives the entries to append from
    that result and the journal's state before the batch.
    """

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        if journal.has(batch_name):
            return
        # The union moves the micro-batch from the stream's own session into the journal's.
        batch_df = create_empty_df(
            stream_df.sparkSession, batch_df.schema.toDDL()
        ).union(batch_df)
        with working_copy(aggregate(batch_df), "micro-batch") as updates_df:
            journal.commit(batch_name, compute_changes(updates_df))

    return start(stream_df, process_batch, options)
