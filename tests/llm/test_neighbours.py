import math

import numpy as np

from citymetrics.llm import queries
from citymetrics.llm.hnsw import Graph
from citymetrics.llm.neighbours import build_index, nearest_neighbours
from citymetrics.sources.tables import read_table
from tests.llm.corpus import make_df

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_knn(rows: list[tuple], k: int = 20) -> dict[tuple[int, int], float]:
    """Return the exact top-k inner product scores, keyed by (query ID, neighbour ID)."""
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows], np.float32).astype(np.float64)
    ground_truth = {}
    for query_idx in np.flatnonzero(ids % 20 == 0):
        scores = (vectors * vectors[query_idx]).sum(axis=1)
        nearest = [i for i in np.lexsort((ids, -scores)) if i != query_idx][:k]
        ground_truth |= {(ids[query_idx], ids[i]): scores[i] for i in nearest}
    return ground_truth


def assert_recall(results: list, ground_truth: dict, min_recall: float) -> None:
    hits = [row for row in results if (row.query_id, row.vec_id) in ground_truth]
    assert len(results) == len(ground_truth) and len(hits) >= min_recall * len(
        ground_truth
    )
    assert all(
        math.isclose(r.score, ground_truth[r.query_id, r.vec_id], rel_tol=1e-12)
        for r in hits
    )
    by_rank = sorted(results, key=lambda row: (row.query_id, row.rank))
    assert by_rank == sorted(
        results, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )


def test_embedding_neighbours_query_meets_recall_target(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    ground_truth = brute_force_knn(read_table(spark, data_dir, "embeddings").collect())
    assert_recall(
        queries.embedding_neighbours(spark, data_dir).collect(), ground_truth, 0.95
    )


def test_sharded_search_handles_varying_norms_and_duplicate_vectors(
    spark, many_partitions
):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1800, 24)) * rng.lognormal(0, 0.5, (1800, 1))
    vectors[::3] = 3 * vectors[0]
    rows = list(enumerate(vectors.tolist()))
    vectors_df = make_df(
        spark, rows, VECTOR_SCHEMA, "shard", "score", "rank", "node_id"
    )
    index = build_index(vectors_df, shard_nodes=250)
    assert (index.graphs.count(), index.members.count()) == (5, 1800)
    neighbours_df = nearest_neighbours(
        index,
        vectors_df.filter("vec_id % 20 = 0"),
        width=40,
        queries_per_task=30,
        shards_per_task=2,
    )
    assert_recall(neighbours_df.collect(), brute_force_knn(rows), 0.97)


def test_hnsw_graph_layers_and_serialization_round_trip():
    vectors = np.random.default_rng(2).normal(size=(600, 8)) * 1e200
    graph = Graph.build(vectors, links=4, width=16)
    layer_sizes, neighbours = graph.to_flat()
    assert (
        layer_sizes.tolist() == [2, 9, 37, 150, 600]
        and len(neighbours) == 8 * layer_sizes.sum()
    )
    for node, row in enumerate(graph.layers[-1].tolist()):
        adjacent = [neighbour for neighbour in row if neighbour >= 0]
        assert node not in adjacent and len(set(adjacent)) == len(adjacent) > 0
    restored = Graph.from_flat(vectors, layer_sizes, neighbours)
    assert np.array_equal(
        restored.search(vectors[:9], 16), graph.search(vectors[:9], 16)
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [math.nan, 1], [-math.inf, 1]]
    rows = [
        (0, [1, 0]),
        (4, [2, 5]),
        (3, [2, -5]),
        (3, [2, -5]),
        (3, [9, 9]),
        (5, [-1]),
    ]
    rows += [
        (None, [7, 7]),
        *((20 * n, vector) for n, vector in enumerate(invalid_vectors, 1)),
    ]
    vectors_df = make_df(spark, rows, VECTOR_SCHEMA)
    neighbours_df = nearest_neighbours(
        build_index(vectors_df), vectors_df.filter("vec_id % 20 = 0")
    )
    assert sorted(neighbours_df.collect()) == [
        (0, 1, 3, 2.0),
        (0, 2, 4, 2.0),
        (0, 3, 5, -1.0),
    ]


def test_handles_empty_tables_and_single_vector(spark):
    empty_df = make_df(spark, [], VECTOR_SCHEMA)
    single_df = make_df(spark, [(0, [1.0])], VECTOR_SCHEMA)
    assert nearest_neighbours(build_index(empty_df), single_df).collect() == []
    index = build_index(single_df)
    assert nearest_neighbours(index, empty_df).collect() == []
    assert nearest_neighbours(index, single_df).collect() == []
