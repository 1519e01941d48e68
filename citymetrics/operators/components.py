"""Connected components by iterative graph contraction.

Each iteration partitions the edges. Every task finds the local components of its partition and
labels each with its minimum node ID. Local components that share a node are joined by an edge in
the next, smaller graph. The number of iterations grows with the logarithm of the graph's size,
not with its diameter. The method follows Łącki, Mirrokni and Włodarczyk,
"Connected Components at Scale via Local Contractions" (2018).
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr

from citymetrics.sources.scratch import materialize

_GROUP_SCHEMA = "node string, merged_into string"


def _min_connected_nodes(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the minimum node index in each node's component. Nodes are indexed from 0."""
    labels = np.arange(num_nodes)
    while (is_unmerged := labels[src] != labels[dst]).any():
        src = labels[src[is_unmerged]]
        dst = labels[dst[is_unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
    return labels


def _merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    partition_batches = list(batches)
    if not partition_batches:
        return
    edges = pa.Table.from_batches(partition_batches)
    endpoints = pa.chunked_array(edges["a"].chunks + edges["b"].chunks)
    nodes = endpoints.unique().sort()
    src, dst = np.split(pc.index_in(endpoints, nodes).to_numpy(), 2)
    labels = nodes.take(_min_connected_nodes(src, dst, len(nodes)))
    yield pa.record_batch({"node": nodes, "merged_into": labels})


def _contract_graph(
    edges: DataFrame, num_partitions: int, seed: int
) -> tuple[DataFrame, int]:
    """Return each node's local labels with their minimum, and the number of remaining edges."""
    if num_partitions == 1:
        merged = edges.coalesce(1).mapInArrow(_merge_partition, _GROUP_SCHEMA)
        return (
            materialize(
                merged.withColumn("component", col("merged_into")), "components"
            ),
            0,
        )

    # Range partitioning by node ID co-locates nearby nodes. Keying each edge on an endpoint chosen
    # by a reseeded hash contracts long paths even when the IDs have no locality.
    in_hash_order = f"xxhash64(a, {seed}) <= xxhash64(b, {seed})"
    oriented = edges.selectExpr(
        f"if({in_hash_order}, a, b) AS a", f"if({in_hash_order}, b, a) AS b"
    )
    observation = Observation()
    # A node has at most one row per task here, regardless of its degree.
    labels = materialize(
        oriented.repartitionByRange(num_partitions, "a", "b")
        .mapInArrow(_merge_partition, _GROUP_SCHEMA)
        .repartition("node")
        .distinct()
        .withColumn("component", F.min("merged_into").over(Window.partitionBy("node")))
        .observe(
            observation, expr("count_if(merged_into != component)").alias("links")
        ),
        "components",
    )
    return labels, observation.get["links"]


def connected_components(
    edges: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Label each ``node`` of an undirected graph with the minimum node ID in its ``component``.

    ``edges`` must have non-null string columns ``a`` and ``b``. Add a self-loop to include an
    isolated node in the result. Fewer iterations are needed when nearby nodes have IDs that sort
    close together. Each task holds at most roughly ``edges_per_task`` edges.
    """
    observation = Observation()
    edges = materialize(
        edges.select("a", "b")
        .distinct()
        .observe(observation, count("*").alias("links")),
        "links",
    )
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, math.ceil(observation.get["links"] / edges_per_task)
    )

    label_mappings = []
    for seed in itertools.count():
        labels, num_remaining_edges = _contract_graph(edges, num_partitions, seed)
        label_mappings.append(
            labels.filter("merged_into = component").select("node", "component")
        )
        if not num_remaining_edges:
            break
        unmerged = labels.filter("merged_into != component")
        edges = unmerged.selectExpr("component AS a", "merged_into AS b").distinct()
        num_partitions = math.ceil(num_remaining_edges / edges_per_task)

    # Compose the mappings from the smallest graph back, so the full node list is joined only once.
    components = label_mappings.pop()
    for mapping in reversed(label_mappings):
        final_labels = components.selectExpr(
            "node AS component", "component AS renamed"
        )
        components = mapping.join(final_labels, "component", "left").select(
            "node", coalesce("renamed", "component").alias("component")
        )
    return components
