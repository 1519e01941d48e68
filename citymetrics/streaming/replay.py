"""Replay stored tables through a streaming job to backfill its state."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, percentile_approx, unix_seconds, when
from pyspark.sql.streaming import StreamingQuery

from citymetrics.sources.folders import Folder
from citymetrics.sources.scratch import create_scratch_dir
from citymetrics.sources.tables import stream_table


class Replay:
    """A table split by ``arrival_time`` into two or more similarly sized batches (deliveries).

    Every row is delivered exactly once, unchanged. Rows with a null time go in the first batch.
    """

    def __init__(
        self, rows: DataFrame, arrival_time: Column | str, deliveries: int = 3
    ):
        self.deliveries = deliveries
        self._spark = rows.sparkSession
        self._schema = rows.schema
        self._folder = create_scratch_dir(self._spark, "replay")
        Folder(self._spark, self._folder / "inbox").create()

        arrival_seconds = unix_seconds(arrival_time)
        quantiles = [i / deliveries for i in range(1, deliveries)]
        cutoffs = (
            rows.agg(percentile_approx(arrival_seconds, quantiles, 100)).first()[0]
            or []
        )
        index = sum(
            (when(arrival_seconds > cutoff, 1).otherwise(0) for cutoff in cutoffs),
            lit(0),
        )
        indexed_df = rows.withColumn("delivery", index)
        indexed_df.write.partitionBy("delivery").parquet(self._folder / "pending")

    def stream(self) -> DataFrame:
        return stream_table(self._spark, self._folder / "inbox", self._schema)

    def deliver(self, index: int) -> None:
        pending_path = f"pending/delivery={index}"
        if Folder(self._spark, self._folder / pending_path).exists():
            self._folder.move(pending_path, f"inbox/delivery-{index}")

    def discard(self) -> None:
        self._folder.remove()


def run_replays(start_job: Callable[..., StreamingQuery], *replays: Replay) -> None:
    """Run a job that takes one stream per replay until all deliveries are processed.

    The job restarts from its checkpoint for each delivery, as it would under a scheduler.
    """
    streams = [replay.stream() for replay in replays]
    for index in range(max(replay.deliveries for replay in replays)):
        for replay in replays:
            replay.deliver(index)
        start_job(*streams).awaitTermination()
    for replay in replays:
        replay.discard()
