"""Brute-force reference implementations of the graph and distance algorithms."""

import math
from collections import defaultdict
from collections.abc import Hashable, Iterable


def components(edges: Iterable[tuple[Hashable, Hashable]]) -> list[set]:
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    result, unvisited = [], set(neighbours)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in neighbours[node]
            } - component
        unvisited -= component
        result.append(component)
    return result


def shortest_path_costs(edges: list[tuple], origin: Hashable) -> dict:
    costs, improved = {origin: 0}, True
    while improved:
        improved = False
        for source, target, cost in edges:
            if source in costs and (
                target not in costs or costs[source] + cost < costs[target]
            ):
                costs[target], improved = costs[source] + cost, True
    return costs


def distance_km(a: tuple, b: tuple) -> float:
    (lat_a, lon_a), (lat_b, lon_b) = (
        [math.radians(degrees) for degrees in point] for point in (a, b)
    )
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return (
        2
        * 6371
        * math.asin(math.sqrt(min(1, math.sin((lat_b - lat_a) / 2) ** 2 + lon_term)))
    )
