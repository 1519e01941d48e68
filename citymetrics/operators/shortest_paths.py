"""Weighted shortest paths over multiple directed graphs at once.

Advancing one hop per Spark job would take as many jobs as the longest path has edges. Instead,
each graph is partitioned into regions of bounded size. In each iteration, every region with
updated node costs runs Dijkstra's algorithm on its local edges, and the regions then exchange
their updates. A path takes one iteration per region that it enters.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_first, col, lit

from citymetrics.operators.ordering import with_row_number
from citymetrics.operators.ranking import first_per_group
from citymetrics.sources.scratch import IterationCheckpoint, materialize

_REGION = ["graph", "region"]
_COST = "decimal(28,6)"
_CANDIDATE_COST_SCHEMA = f"graph string, node string, cost {_COST}, found_in bigint"


def _rows(table: pa.Table, *columns: str) -> Iterator[tuple]:
    return zip(*(table[column].to_pylist() for column in columns))


def _relax_region(
    key: tuple[pa.Scalar, ...], reached: pa.Table, edges: pa.Table
) -> pa.Table:
    """Run Dijkstra's algorithm from a region's newly updated nodes and return improved costs."""
    adjacency = defaultdict(list)
    for source, target, cost in _rows(edges, "source", "target", "cost"):
        adjacency[source].append((cost, target))

    updates = {}
    min_costs = dict(_rows(reached, "node", "cost"))
    queue = sorted(_rows(reached.filter(reached["is_entry"]), "cost", "node"))
    while queue:
        cost, node = heapq.heappop(queue)
        if cost > min_costs[node]:
            continue
        for edge_cost, target in adjacency[node]:
            if target not in min_costs or cost + edge_cost < min_costs[target]:
                min_costs[target] = updates[target] = cost + edge_cost
                heapq.heappush(queue, (cost + edge_cost, target))

    graph, region = key
    return pa.table(
        {
            "graph": pa.repeat(graph, len(updates)),
            "node": pa.array(updates.keys(), reached["node"].type),
            "cost": pa.array(updates.values(), reached["cost"].type),
            "found_in": pa.repeat(region, len(updates)),
        }
    )


def shortest_paths(
    edges: DataFrame,
    origins: DataFrame,
    locality_key: Column,
    edges_per_region: int = 200_000,
) -> DataFrame:
    """Compute the minimum ``cost`` from any origin to every reachable ``node`` of each ``graph``.

    ``edges`` has string columns ``graph``, ``source`` and ``target`` and a non-negative decimal
    ``cost``. ``origins`` has ``graph`` and ``node``. Edges are split into regions in order of
    ``locality_key``, which should keep adjacent edges close; it affects only the iteration count.
    """
    keyed_edges = edges.select(
        "graph", "source", "target", "cost", locality_key.alias("nearness")
    )
    numbered = with_row_number(
        keyed_edges, ["graph"], ["nearness", "source", "target"], "edge_no"
    )
    region = f"(edge_no - 1) div {edges_per_region} AS region"
    edges = materialize(
        numbered.selectExpr("graph", region, "source", "target", "cost"), "regions"
    )
    node_regions = edges.selectExpr("graph", "source AS node", "region").distinct()

    # ``found_in`` is the region that improved a cost in the last iteration, or null if unchanged.
    costs = origins.selectExpr(
        "graph", "node", f"cast(0 as {_COST}) AS cost", "-1L AS found_in"
    )
    cost_checkpoint = IterationCheckpoint("path-costs")
    region_checkpoint = IterationCheckpoint("entered")
    while True:
        # The region that improved a node's cost has already relaxed its own edges from that node.
        reached = costs.join(node_regions, ["graph", "node"]).selectExpr(
            *_REGION, "node", "cost", "(region != found_in) IS TRUE AS is_entry"
        )
        active_regions = region_checkpoint.store(
            reached.filter("is_entry").select(*_REGION).distinct()
        )
        if active_regions.isEmpty():
            return costs.drop("found_in")
        nodes_by_region, edges_by_region = (
            df.join(active_regions, _REGION, "left_semi").groupBy(*map(col, _REGION))
            for df in (reached.toDF(*reached.columns), edges)
        )
        candidates = nodes_by_region.cogroup(edges_by_region).applyInArrow(
            _relax_region, _CANDIDATE_COST_SCHEMA
        )
        previous = costs.withColumn("found_in", lit(None).cast("long"))
        min_costs = first_per_group(
            previous.unionByName(candidates),
            ["graph", "node"],
            ["cost", asc_nulls_first("found_in")],
        )
        costs = cost_checkpoint.store(min_costs)
