"""Materialized intermediate tables with size estimates, and joins that avoid a corpus shuffle."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, sha2, substring

from citymetrics.session import temporary_settings
from citymetrics.sources.scratch import materialize

BROADCAST_BYTES = 32 << 20

_MATERIALIZE_CONF = {
    # Upstream shuffle files are no longer needed once a table is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each batch of texts is held off-heap twice: by the executor and by its Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


@dataclass(frozen=True)
class MaterializedTable:
    """A table on shared storage, with its row count and estimated in-memory hash table size."""

    rows: DataFrame
    count: int
    size: int

    @property
    def join_side(self) -> DataFrame:
        """The DataFrame, with a broadcast hint if its size is within `BROADCAST_BYTES`."""
        return broadcast(self.rows) if self.size <= BROADCAST_BYTES else self.rows


def store(
    rows: DataFrame, purpose: str, row_bytes: Column | int = 128
) -> MaterializedTable:
    """Materialize ``rows`` to a scratch table, collecting row count and size in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, F.count("*").alias("count"), F.sum(lit(row_bytes)).alias("size")
    )
    with temporary_settings(rows.sparkSession, _MATERIALIZE_CONF):
        table = materialize(observed_df, purpose)
    return MaterializedTable(
        table, observation.get["count"], observation.get["size"] or 0
    )


def text_key(text: Column | str) -> Column:
    """Return the first 128 bits of the text's SHA-256 as a hex key. Null is treated as empty."""
    return substring(sha2(coalesce(text, lit("")), 256), 1, 32)


def match_documents(docs: DataFrame, doc_keys: DataFrame, how: str) -> DataFrame:
    """Semi-join or anti-join documents to ``doc_keys`` on ``doc_id`` and ``text_key``.

    The join key includes the text hash to distinguish rows with duplicate or null ids.
    """
    docs = docs.alias("docs")
    doc_keys = doc_keys.alias("listed")
    same_id = col("docs.doc_id").eqNullSafe(col("listed.doc_id"))
    return docs.join(
        doc_keys, same_id & (text_key("docs.text") == col("listed.text_key")), how
    )
