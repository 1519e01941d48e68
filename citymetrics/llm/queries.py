"""End-to-end queries that run each corpus operator on a folder of ``<table>.parquet`` files."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, sha2, size, sort_array

from citymetrics.llm.bpe import read_ranks, round_trip
from citymetrics.llm.decontamination import contamination_report
from citymetrics.llm.jaccard import JaccardJoin
from citymetrics.llm.neighbours import build_index, nearest_neighbours
from citymetrics.llm.quality import QualityModel, fit_quality_model, with_quality
from citymetrics.llm.sharding import read_shards, write_shards
from citymetrics.llm.shingles import Similarity
from citymetrics.llm.style_tree import extract_main_text
from citymetrics.llm.token_files import read_token_files, write_token_files
from citymetrics.llm.url_filter import UrlRule, classify_urls
from citymetrics.operators.spreading import repartition_if_small
from citymetrics.sources.scratch import new_scratch_path
from citymetrics.sources.tables import read_table

URL_RULES = (
    "allow org/",
    "block example.org/es/",
    "block example.org/en/1",
    "allow com/fr/",
    "block com/de/",
)


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return a vocabulary file's path in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def is_held_out() -> Column:
    """Return a predicate for the 25% of ids held out from training to evaluate accuracy."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labelled documents, excluding the holdout set."""
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_quality_model(read_table(spark, data_dir, "documents"), train_labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's holdout flag, quality score and predicted label."""
    docs = repartition_if_small(read_table(spark, data_dir, "documents"))
    scored = with_quality(docs, quality_model(spark, data_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def token_file_index(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files, then read back each document's location and checksum."""
    output_dir = new_scratch_path(spark, "token-files")
    vocab_path = get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    write_token_files(read_table(spark, data_dir, "documents"), output_dir, vocab_path)
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all vectors and find the 20 nearest neighbours of those with an id divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_index(vectors), vectors.filter("vec_id % 20 = 0"), k=20
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with the benchmark and a digest of the matched items."""
    docs = repartition_if_small(read_table(spark, data_dir, "documents"))
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination_report(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def encode_with_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize each document and add SHA-256 digests of its token ids and decoded bytes."""
    ranks = read_ranks(get_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir))
    return round_trip(
        repartition_if_small(docs.select("doc_id", "text")), ranks
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its encoded and decoded forms."""
    docs = read_table(spark, data_dir, "documents")
    return encode_with_digests(docs, tokenizer_dir).drop("token_ids")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    extracted = extract_main_text(
        repartition_if_small(read_table(spark, data_dir, "pages"))
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as size-bounded shards, then read back each document's shard assignment."""
    output_dir = new_scratch_path(spark, "shards")
    write_shards(read_table(spark, data_dir, "documents"), output_dir)
    return read_shards(spark, output_dir).selectExpr(
        "doc_id", "shard", "cast(coalesce(octet_length(text), 0) AS long) AS text_bytes"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates into connected components (Jaccard >= 0.9 on 3-word shingles)."""
    docs = repartition_if_small(read_table(spark, data_dir, "documents"))
    groups = JaccardJoin(docs, Similarity(words=3, percent=90)).groups()
    return groups.select("doc_id", "n_shingles", "component_id")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by `URL_RULES`, and report the matching rule."""
    classified = classify_urls(
        read_table(spark, data_dir, "pages"), map(UrlRule.parse, URL_RULES)
    )
    return classified.select("page_id", "host", "path", "rule", "verdict")
