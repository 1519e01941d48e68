"""Approximate nearest neighbour search by inner product, using a sharded HNSW index.

Identical vectors are deduplicated into one node, so duplicates cannot degrade a graph or skew a
task. Nodes are hash-partitioned into shards of bounded size, and each shard's graph (see `hnsw`) is
stored as one row of flat arrays. A search runs every query block against every shard and merges the
results.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, row_number, xxhash64

from citymetrics.llm.hnsw import Graph
from citymetrics.llm.joins import store
from citymetrics.operators.spreading import attach

_QUERIES_PER_BATCH = 256


@dataclass(frozen=True)
class VectorIndex:
    """A vector index held in two ordinary DataFrames that can be saved and reloaded.

    ``graphs`` has one row per ``shard``: ``node_ids``, ``vectors``, ``layer_sizes`` and
    ``neighbours``. ``members`` maps each indexed ``vec_id`` to its ``node_id``.
    """

    graphs: DataFrame
    members: DataFrame


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for the rows that are valid for indexing or search.

    Drops null ids and vectors that are null, empty, all zero, or contain a null, NaN or infinity.
    Deduplicates by id, keeping the lexicographically smallest vector.
    """
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))"
    is_valid = f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    return (
        df.select(col("vec_id").cast("long"), "embedding")
        .filter(is_valid)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )


def _to_matrix(vectors: pa.ChunkedArray, dimensions: int | None = None) -> np.ndarray:
    """Convert vectors to matrix rows, zero-padded or truncated to ``dimensions``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(), dimensions or 0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :dimensions]


def _make_shard_builder(links: int, width: int) -> Callable[[pa.Table], pa.Table]:
    def build_shard(nodes: pa.Table) -> pa.Table:
        nodes = nodes.sort_by([("draw", "ascending"), ("node_id", "ascending")])
        vectors = _to_matrix(nodes["embedding"])
        layer_sizes, neighbours = Graph.build(vectors, links, width).to_flat()
        arrays = {
            "node_ids": nodes["node_id"].to_numpy(),
            "vectors": vectors.ravel(),
            "layer_sizes": layer_sizes,
            "neighbours": neighbours,
        }
        return pa.table(
            {"shard": nodes["shard"][:1]} | {name: [x] for name, x in arrays.items()}
        )

    return build_shard


def build_index(
    df: DataFrame, shard_nodes: int = 8192, links: int = 16, width: int = 96
) -> VectorIndex:
    """Index the vectors that pass `filter_valid_vectors`. Other columns are ignored.

    Each new node connects to ``links`` of its ``width`` nearest candidates, and its degree can grow
    to twice ``links``. Shorter vectors are zero-padded.
    """
    if not 2 <= links <= width:
        raise ValueError(
            "A node needs at least two links, and a search at least as wide"
        )
    vectors = store(filter_valid_vectors(df), "vectors").rows
    nodes = store(
        vectors.groupBy("embedding").agg(F.min("vec_id").alias("node_id")), "nodes"
    )
    members = vectors.join(nodes.rows, "embedding").select("node_id", "vec_id")

    num_shards = max(math.ceil(nodes.count / shard_nodes), 1)
    graphs = (
        nodes.rows.withColumn("draw", xxhash64("node_id"))
        .withColumn("shard", pmod("draw", lit(num_shards)))
        .groupBy("shard")
        .applyInArrow(
            _make_shard_builder(links, width),
            f"""shard long, node_ids array<long>, vectors {dict(vectors.dtypes)["embedding"]},
            layer_sizes array<int>, neighbours array<int>""",
        )
    )
    return VectorIndex(
        store(graphs, "graphs").rows, store(members, "index-members").rows
    )


def _top_k_neighbours(
    node_ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((node_ids, -scores), axis=1)[:, :k]
    return np.take_along_axis(node_ids, order, 1), np.take_along_axis(scores, order, 1)


def _search_shard(
    shard: pa.StructScalar, embeddings: pa.ChunkedArray, k: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's nearest node ids, rescored in float64. NaN scores mark empty slots."""
    node_ids, vectors, layer_sizes, neighbours = (
        shard[name].values.to_numpy()
        for name in ("node_ids", "vectors", "layer_sizes", "neighbours")
    )
    vectors = vectors.reshape(len(node_ids), -1)
    graph = Graph.from_flat(vectors, layer_sizes, neighbours)
    results = []
    for start in range(0, len(embeddings), _QUERIES_PER_BATCH):
        queries = _to_matrix(
            embeddings[start : start + _QUERIES_PER_BATCH], vectors.shape[1]
        )
        candidates = graph.search(queries, width)
        scores = np.where(candidates >= 0, 0.0, np.nan)
        for node_values, query_values in zip(vectors.T, queries.T.astype(np.float64)):
            scores += node_values[candidates] * query_values[:, None]
        results.append(_top_k_neighbours(node_ids[candidates], scores, k))
    return tuple(np.vstack(parts) for parts in zip(*results))


def _make_block_searcher(
    k: int, width: int
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search_block(queries: pa.Table, shards: pa.Table) -> pa.Table:
        nodes = np.empty((len(queries), 0), np.int64)
        scores = np.empty((len(queries), 0))
        for shard in shards.to_struct_array() if len(queries) and len(shards) else ():
            shard_nodes, shard_scores = _search_shard(
                shard, queries["embedding"], k, width
            )
            nodes, scores = _top_k_neighbours(
                np.hstack([nodes, shard_nodes]), np.hstack([scores, shard_scores]), k
            )
        valid = ~np.isnan(scores)
        query_ids = queries["vec_id"].take(np.nonzero(valid)[0])
        return pa.table(
            {"query_id": query_ids, "node_id": nodes[valid], "score": scores[valid]}
        )

    return search_block


def _top_k_per_key(
    df: DataFrame, k: int, key: str, *order_by: Column | str
) -> DataFrame:
    """Return the top ``k`` rows per key with their ``rank``. Spark limits before the shuffle."""
    rank = row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 20,
    width: int = 128,
    queries_per_task: int = 2048,
    shards_per_task: int = 4,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``. Queries are filtered with
    `filter_valid_vectors`, and self-matches by id are excluded. The score is the exact inner
    product in double precision, with ties broken by ascending id. If there are fewer than ``k``
    other rows, all are returned. If either input is empty, so is the result. A larger search
    ``width`` increases both recall and cost.
    """
    valid_queries = store(filter_valid_vectors(queries), "queries")
    num_blocks = max(math.ceil(valid_queries.count / queries_per_task), 1)
    num_bundles = max(math.ceil(index.graphs.count() / shards_per_task), 1)
    query_side = valid_queries.rows.selectExpr(
        "*",
        f"pmod(xxhash64(vec_id), {num_blocks}) AS block",
        f"explode(sequence(0L, {num_bundles - 1})) AS bundle",
    )
    graph_side = index.graphs.selectExpr(
        "*",
        f"explode(sequence(0L, {num_blocks - 1})) AS block",
        f"shard % {num_bundles} AS bundle",
    )
    # Fetch k + 1 candidates, since one may be a self-match.
    candidates = (
        query_side.groupBy("block", "bundle")
        .cogroup(graph_side.groupBy("block", "bundle"))
        .applyInArrow(
            _make_block_searcher(k + 1, max(width, k + 1)),
            "query_id long, node_id long, score double",
        )
    )
    nodes = _top_k_per_key(
        candidates, k + 1, "query_id", desc("score"), "node_id"
    ).drop("rank")
    members = _top_k_per_key(index.members, k + 1, "node_id", "vec_id").drop("rank")
    matches = attach(nodes, members, ["node_id"]).filter("vec_id != query_id")
    ranked = _top_k_per_key(matches, k, "query_id", desc("score"), "vec_id")
    return ranked.select("query_id", "rank", "vec_id", "score")
