"""Exact radius and nearest-neighbor searches over geographic coordinates.

Places are indexed in a 3D grid of cubic cells, so the poles and the antimeridian need no special
handling. A search joins each probe (query point) to the eight cells that its radius can intersect.

In dense areas, comparing every probe with every place would be quadratic. Cells are then
recursively subdivided, and each probe is tested against the bounding box of a cell's places. Most
boxes lie entirely inside or outside the search radius, and only the rest are expanded.

A place is a struct of ``lat`` and ``lon`` in decimal degrees.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr

from citymetrics.functions.geo import chord_km, great_circle_km, to_cartesian
from citymetrics.operators.spreading import attach

_AXES = ("x", "y", "z")
# Each level divides the cell width by four; eight levels take 100 km down to 6 m.
_SUBDIVISION_FACTOR = 4
_LEVELS = 8
# Boxes within this margin of the search boundary are expanded and checked by exact distance.
_MARGIN_KM = 1e-6


class SpatialGrid:
    """Spatial index over distinct ``place`` values, for searches within ``radius_km``."""

    def __init__(self, places: DataFrame, radius_km: float, places_per_cube: int = 256):
        self._radius_km = radius_km
        self._reach = chord_km(radius_km) + _MARGIN_KM
        self._places = _distinct_positions(places, "place")
        self._crowded_levels = self._count_crowded_levels(places_per_cube)

    def nearest(self, probes: DataFrame) -> DataFrame:
        """Return nearest-neighbor candidates for each distinct ``probe``, with ``distance_km``.

        All candidates are within the radius, and they include the nearest place and any ties.
        """
        pairs = self._reachable_cubes(probes)
        for level in range(self._crowded_levels):
            upper_bound = (
                F.min("farthest").over(Window.partitionBy("probe")) + _MARGIN_KM
            )
            candidates = self._measure(pairs, level).withColumn("bound", upper_bound)
            pairs = self._divide(candidates.filter("closest <= bound"), level)
        return self._open(pairs).select("probe", "place", "distance_km")

    def cover(self, probes: DataFrame) -> DataFrame:
        """Return patches per distinct ``probe`` that cover each place in its radius exactly once.

        A ``patch`` is a single place or a whole cell; see `patches` for its members.
        """
        matches = []
        pairs = self._reachable_cubes(probes)
        is_contained = col("farthest") < self._reach - 2 * _MARGIN_KM
        for level in range(self._crowded_levels):
            bounds = self._measure(pairs, level)
            matches.append(
                bounds.filter(is_contained).selectExpr("probe", "string(cube) AS patch")
            )
            pairs = self._divide(bounds.filter(~is_contained), level)
        matches.append(self._open(pairs).selectExpr("probe", "string(place) AS patch"))
        return reduce(DataFrame.union, matches)

    def patches(self) -> DataFrame:
        """Return one row for each ``place`` and each ``patch`` that contains it."""
        cells = [
            self._cube(level).cast("string") for level in range(self._crowded_levels)
        ]
        patch_ids = array(col("place").cast("string"), *cells)
        return self._places.select("place", explode(patch_ids).alias("patch"))

    def _cube(self, level: int) -> Column:
        indices = ", ".join(
            f"'{axis}', floor(place_at.{axis} / {2 * self._reach}D * {_SUBDIVISION_FACTOR**level})"
            for axis in _AXES
        )
        return expr(f"named_struct('level', {level}, {indices})")

    def _count_crowded_levels(self, places_per_cube: int) -> int:
        cells = array(*[self._cube(level) for level in range(_LEVELS)])
        counts = (
            self._places.select(explode(cells).alias("cube")).groupBy("cube").count()
        )
        deepest = (
            counts.filter(col("count") > places_per_cube)
            .agg(F.max("cube.level"))
            .first()[0]
        )
        return 0 if deepest is None else deepest + 1

    def _reachable_cubes(self, probes: DataFrame) -> DataFrame:
        # Top-level cell width equals the search diameter, so a search spans two cells per axis.
        indices = ", ".join(
            f"'{axis}', floor(probe_at.{axis} / {2 * self._reach}D - 0.5D) + getbit(corner, {bit})"
            for bit, axis in enumerate(_AXES)
        )
        return (
            _distinct_positions(probes, "probe")
            .selectExpr("*", "explode(sequence(0, 7)) AS corner")
            .selectExpr(
                "probe", "probe_at", f"named_struct('level', 0, {indices}) AS cube"
            )
        )

    def _measure(self, pairs: DataFrame, level: int) -> DataFrame:
        """Compute distance bounds for each probe-cell pair and prune pairs outside the radius."""
        box_exprs = [
            f"{agg}(place_at.{axis}) AS {agg}_{axis}"
            for axis in _AXES
            for agg in ("min", "max")
        ]
        boxes = self._places.groupBy(self._cube(level).alias("cube")).agg(
            *map(expr, box_exprs)
        )

        def norm(component: str) -> Column:
            squares = [f"pow({component.format(axis=axis)}, 2)" for axis in _AXES]
            return expr(f"sqrt({' + '.join(squares)})")

        min_dist = norm(
            "greatest(min_{axis} - probe_at.{axis}, probe_at.{axis} - max_{axis}, 0)"
        )
        max_dist = norm(
            "greatest(probe_at.{axis} - min_{axis}, max_{axis} - probe_at.{axis})"
        )
        return (
            attach(pairs, boxes, ["cube"])
            .withColumns({"closest": min_dist, "farthest": max_dist})
            .filter(col("closest") <= self._reach)
        )

    def _divide(self, pairs: DataFrame, level: int) -> DataFrame:
        child_cells = self._places.select(
            self._cube(level).alias("cube"), self._cube(level + 1).alias("part")
        )
        return attach(pairs, child_cells.distinct(), ["cube"]).selectExpr(
            "probe", "probe_at", "part AS cube"
        )

    def _open(self, pairs: DataFrame) -> DataFrame:
        """Expand the remaining cells into places, keeping those within their probe's radius."""
        indexed_places = self._places.withColumn(
            "cube", self._cube(self._crowded_levels)
        )
        distance = great_circle_km(
            *map(col, ("probe.lat", "probe.lon", "place.lat", "place.lon"))
        )
        return (
            pairs.join(indexed_places, "cube")
            .withColumn("distance_km", distance)
            .filter(col("distance_km") <= self._radius_km)
        )


def place(latitude: str, longitude: str) -> Column:
    return expr(f"named_struct('lat', {latitude}, 'lon', {longitude})")


def _distinct_positions(df: DataFrame, column: str) -> DataFrame:
    position = to_cartesian(f"{column}.lat", f"{column}.lon")
    return df.select(column).distinct().withColumn(f"{column}_at", position)
