"""Convert raw documents to token ids: filter by quality, deduplicate, decontaminate and encode.

Each stage consumes the previous stage's output. Results are materialized as Parquet on shared
storage, so losing an executor only requires recomputing part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession

from citymetrics.llm.decontamination import drop_contaminated
from citymetrics.llm.jaccard import drop_near_duplicates
from citymetrics.llm.joins import store
from citymetrics.llm.quality import drop_low_quality
from citymetrics.llm.queries import encode_with_digests, quality_model
from citymetrics.llm.shingles import Similarity
from citymetrics.operators.spreading import repartition_if_small
from citymetrics.sources.tables import read_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the compression classifier rejects."""
    return drop_low_quality(repartition_if_small(docs), quality_model(spark, data_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (80% Jaccard similarity, 5-word shingles)."""
    return drop_near_duplicates(docs, Similarity(words=5, percent=80))


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that share a word 10-gram with a benchmark item."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode each document as token ids, then decode them for a round-trip checksum."""
    return encode_with_digests(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("jaccard_join", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), name).rows
    return docs
