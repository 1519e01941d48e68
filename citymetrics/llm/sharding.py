"""Partition a corpus into size-bounded shards using extendible hashing.

A bucket holds the rows whose hash starts with its ``prefix`` of ``depth`` bits. All rows start in
one bucket of depth 0. Only buckets over the byte limit are split on the next bit, so when the
corpus grows, only the shards that overflow are repartitioned.

Buckets are computed from row hashes and sizes alone. Each pass aggregates bytes by prefix at
several depths, resolving that many rounds of splitting at once. The directory remains a distributed
table.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    expr,
    lit,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from citymetrics.llm.batches import utf8
from citymetrics.llm.joins import MaterializedTable, store
from citymetrics.operators.ordering import with_row_number
from citymetrics.sources.folders import Folder

HASH_BITS = 63
SHARD_BYTES = 32 << 20


def _hash_and_size() -> list[Column]:
    """Return row hash and size columns. Text is hashed too, to spread duplicate or null ids."""
    return [
        shiftrightunsigned(xxhash64("doc_id", "text"), 64 - HASH_BITS).alias("hash"),
        (octet_length(utf8("text")).cast("long") + 8).alias("bytes"),
    ]


def _prefix(depth: int | str) -> Column:
    return expr(f"shiftright(hash, {HASH_BITS} - {depth})")


def _split(df: DataFrame, min_depth: int, max_depth: int, max_bytes: int) -> DataFrame:
    """Return the leaf buckets in the depth range, plus those at ``max_depth`` still to be split."""
    aggregations = [
        F.sum("bytes").alias("bytes"),
        F.sum("n_rows").alias("n_rows"),
        F.max("largest_row").alias("largest_row"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    ]
    prefix_stats = (
        df.selectExpr(
            "*", "1 AS n_rows", "bytes AS largest_row", "hash AS low", "hash AS high"
        )
        .groupBy(_prefix(max_depth).alias("cell"))
        .agg(*aggregations)
    )
    buckets = (
        prefix_stats.withColumn(
            "depth", explode(sequence(lit(min_depth), lit(max_depth)))
        )
        .groupBy(
            "depth", expr(f"shiftright(cell, {max_depth} - depth)").alias("prefix")
        )
        .agg(*aggregations)
    )
    # Checking the parent is sufficient: if it splits, so do all its ancestors.
    parent_window = Window.partitionBy("depth", shiftright("prefix", 1))
    parent_splits = (F.sum("bytes").over(parent_window) > max_bytes) & (
        F.min("low").over(parent_window) < F.max("high").over(parent_window)
    )
    return (
        buckets.withColumn("reached", (col("depth") == 0) | parent_splits)
        .withColumn("splits", expr(f"bytes > {max_bytes} AND low < high"))
        .filter(f"reached AND (NOT splits OR depth = {max_depth})")
        .select("depth", "prefix", "bytes", "n_rows", "largest_row", "splits")
    )


@dataclass(frozen=True)
class Directory:
    """The non-empty buckets: ``depth``, ``prefix``, ``bytes``, ``n_rows``, ``largest_row``."""

    buckets: MaterializedTable
    limit: int

    @property
    def depth(self) -> int:
        """The number of hash bits that index the directory."""
        return self.buckets.count.bit_length()

    def slots(self) -> DataFrame:
        """Map each ``slot`` to its buckets. Shallow buckets span several; deeper ones share one."""
        depth_diff = f"({self.depth} - depth)"
        slots_expr = f"""if({depth_diff} >= 0,
            sequence(shiftleft(prefix, {depth_diff}), shiftleft(prefix + 1, {depth_diff}) - 1),
            array(shiftright(prefix, -{depth_diff})))"""
        return self.buckets.rows.withColumn("slot", explode(expr(slots_expr)))


def build_directory(
    docs: DataFrame, max_bytes: int = SHARD_BYTES, bits_per_pass: int = 12
) -> Directory:
    """Split buckets until each holds at most ``max_bytes`` bytes or a single distinct hash.

    A row's size is the UTF-8 byte length of ``text`` (0 if null) plus 8 bytes for ``doc_id``.
    """
    if max_bytes < 1 or bits_per_pass < 1:
        raise ValueError("The byte limit and the bits per pass must be positive")
    pending = store(docs.select(*_hash_and_size()), "row-sizes").rows
    leaf_buckets = []
    for min_depth in range(0, HASH_BITS + 1, bits_per_pass):
        max_depth = min(min_depth + bits_per_pass - 1, HASH_BITS)
        buckets = store(_split(pending, min_depth, max_depth, max_bytes), "buckets")
        leaf_buckets.append(buckets.rows.filter("NOT splits").drop("splits"))
        if buckets.rows.filter("splits").isEmpty():
            break
        oversized = buckets.join_side.filter("splits")
        rows_to_split = pending.join(
            oversized, _prefix(max_depth) == col("prefix"), "left_semi"
        )
        pending = store(rows_to_split, "row-sizes").rows
    return Directory(
        store(reduce(DataFrame.unionByName, leaf_buckets), "directory"), max_bytes
    )


def assign_shards(docs: DataFrame, directory: Directory) -> DataFrame:
    """Add or replace the ``shard`` column: ``b`` followed by the bucket's binary prefix.

    ``docs`` must be the rows the directory was built from. Identical rows cannot be split by hash,
    so an oversized bucket of duplicates uses overflow pages: ``b01``, ``b01-1``, ``b01-2``. A shard
    exceeds the limit only if it consists of a single oversized row. No rows are dropped.
    """
    slots = store(directory.slots(), "directory-slots").join_side
    assigned = (
        docs.select(struct("*").alias("row"), _hash_and_size()[0])
        .withColumn("slot", _prefix(directory.depth))
        .join(slots, "slot")
        .filter(_prefix("depth") == col("prefix"))
        .withColumn("shard", expr("concat('b', lpad(bin(prefix), depth, '0'))"))
    )
    overflows = expr(f"bytes > {directory.limit} AND n_rows > 1")
    if not directory.buckets.rows.filter(overflows).isEmpty():
        page = expr(
            f"nullif((serial - 1) div greatest({directory.limit} div largest_row, 1), 0)"
        )
        paged = with_row_number(assigned.filter(overflows), ["hash"], [], "serial")
        paged = paged.withColumn("shard", concat_ws("-", "shard", page)).drop("serial")
        assigned = assigned.filter(~overflows).unionByName(paged)
    data_columns = [name for name in docs.columns if name.lower() != "shard"]
    return assigned.select(
        *(col("row")[name].alias(name) for name in data_columns), "shard"
    )


def write_shards(docs: DataFrame, path: str, max_bytes: int = SHARD_BYTES) -> None:
    """Write one Parquet file per shard under ``rows/shard=<name>``, then the ``directory`` table.

    Empty input produces no shards and an empty directory table. Fails if the output already exists.
    """
    target = Folder(docs.sparkSession, path)
    directory = build_directory(docs, max_bytes)
    writer = (
        assign_shards(docs, directory)
        .repartition("shard")
        .write.option("compression", "zstd")
    )
    # A partitioned write of empty input creates no data files, so the schema would be lost.
    writer.parquet(
        target / "rows", partitionBy="shard" if directory.buckets.count else None
    )
    directory.buckets.rows.write.parquet(target / "directory")


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read the rows written by `write_shards`, including the ``shard`` column."""
    return spark.read.parquet(Folder(spark, path) / "rows")
