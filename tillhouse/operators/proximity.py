"""Exact geospatial neighbour counts that scale to skewed data, such as many sites in one town.

Distinct positions are indexed in a 3D grid, and dense cells are subdivided until every leaf holds only a
few positions. For each leaf, the tree is traversed from the nearby root cells. Cells outside the radius
are pruned, cells fully inside it contribute their precomputed count, and only the rest are expanded.
Pairwise distances are therefore needed only for nearby cells and along the boundary of the radius.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.geo import to_cartesian, chord_length, great_circle_distance
from tillhouse.operators.joins import lookup
from tillhouse.operators.placement import checkpoint
from tillhouse.operators.reshaping import union_by_name

MAX_LEAF_POSITIONS = 64

_AXES = ("x", "y", "z")
_SPLITS_PER_AXIS = 4
# At this depth, cell width is about a trillionth of the radius, near the limit of double precision.
_MAX_DEPTH = 20


def with_neighbours(
    sites: DataFrame, radius: float, max_leaf_positions: int = MAX_LEAF_POSITIONS
) -> DataFrame:
    """Add ``neighbours`` (count of other rows within ``radius`` metres) and ``nearest_metres`` (null if none).

    Every row must have a valid ``longitude`` and ``latitude``.
    """
    chord_radius = chord_length(radius)
    longitude = F.col("longitude")
    latitude = F.col("latitude")
    normalized_lon = (
        F.when(F.abs(latitude) == 90, 0.0)
        .when(longitude == -180, 180.0)
        .otherwise(longitude)
    )
    keyed = sites.withColumns({"lon": normalized_lon, "lat": latitude})
    positions = keyed.groupBy("lon", "lat").agg(F.count("*").alias("sites"))
    levels = _build_cell_levels(
        positions.withColumns(to_cartesian(F.col("lon"), F.col("lat"))),
        2 * chord_radius,
        max_leaf_positions,
    )
    leaves = union_by_name(*levels).filter(F.col("members").isNotNull())
    cell_pairs = _traverse_tree(leaves, levels, chord_radius)
    return lookup(
        keyed, _aggregate_neighbours(leaves, cell_pairs, chord_radius), ["lon", "lat"]
    ).drop("lon", "lat")


def _build_cell_levels(
    positions: DataFrame, root_cell_size: float, max_leaf_positions: int
) -> list[DataFrame]:
    """Return the cells at each depth, with ``parent``, ``sites``, bounding ``box`` and, for leaves, ``members``."""
    levels = []
    for depth in range(_MAX_DEPTH + 1):
        cell_size = root_cell_size / _SPLITS_PER_AXIS**depth
        cell = _cell_key(depth, *(F.floor(F.col(axis) / cell_size) for axis in _AXES))
        indexed = checkpoint(
            positions.withColumns(
                {"parent": F.col("cell") if depth else cell, "cell": cell}
            )
        )
        box = F.struct(
            *(
                F.struct(F.min(axis).alias("low"), F.max(axis).alias("high")).alias(
                    axis
                )
                for axis in _AXES
            )
        )
        cells = indexed.groupBy("parent", "cell").agg(
            F.count("*").alias("positions"),
            F.sum("sites").alias("sites"),
            box.alias("box"),
        )
        # The nearest-neighbour distance is at most the box diagonal, or the parent's for a single-position cell.
        diagonal_sq = _squared_length(
            lambda axis: F.col(f"box.{axis}.high") - F.col(f"box.{axis}.low")
        )
        cells = cells.withColumn(
            "next_door",
            F.when(F.col("positions") > 1, diagonal_sq).otherwise(
                3 * (cell_size * _SPLITS_PER_AXIS) ** 2
            ),
        )
        limit = max_leaf_positions if depth < _MAX_DEPTH else math.inf
        dense_cells = cells.filter(F.col("positions") > limit).select("cell")
        members = F.collect_list(F.struct("lon", "lat", "sites", *_AXES)).alias(
            "members"
        )
        leaf_members = (
            lookup(indexed, dense_cells, "cell", "left_anti")
            .groupBy("cell")
            .agg(members)
        )
        levels.append(checkpoint(cells.join(leaf_members, "cell", "left")))
        dense_cells = levels[-1].filter(F.col("members").isNull()).select("cell")
        if dense_cells.isEmpty():
            break
        positions = lookup(indexed, dense_cells, "cell", "left_semi")
    return levels


def _traverse_tree(
    leaves: DataFrame, levels: list[DataFrame], chord_radius: float
) -> DataFrame:
    """Pair each ``leaf`` with every ``cell`` that is counted in full (``whole``) or is a leaf to compare pairwise."""
    frontier = leaves.select(
        F.col("cell").alias("leaf"), F.col("box").alias("own"), "next_door"
    )
    leaf_columns = frontier.columns
    for axis in _AXES:
        min_index = F.floor(
            (F.col(f"own.{axis}.low") - chord_radius) / (2 * chord_radius)
        )
        max_index = F.floor(
            (F.col(f"own.{axis}.high") + chord_radius) / (2 * chord_radius)
        )
        frontier = frontier.withColumn(
            axis, F.explode(F.sequence(min_index, max_index))
        )
    frontier = frontier.select(
        *leaf_columns, _cell_key(0, *map(F.col, _AXES)).alias("parent")
    )

    def axis_distance(axis: str, bound: str, opposite_bound: str) -> Column:
        leaf_box = F.col(f"own.{axis}")
        cell_box = F.col(f"box.{axis}")
        return F.greatest(
            cell_box[bound] - leaf_box[opposite_bound],
            leaf_box[bound] - cell_box[opposite_bound],
            F.lit(0.0),
        )

    min_distance_sq = _squared_length(lambda axis: axis_distance(axis, "low", "high"))
    max_distance_sq = _squared_length(lambda axis: axis_distance(axis, "high", "low"))
    can_use_total = (max_distance_sq <= chord_radius**2) & (
        min_distance_sq > F.col("next_door")
    )
    cell_pairs = []
    for cells in levels:
        summaries = cells.select(
            "parent",
            "cell",
            "sites",
            "box",
            F.col("members").isNotNull().alias("is_leaf"),
        )
        candidates = lookup(
            frontier, summaries.hint("merge"), "parent", "inner"
        ).filter(min_distance_sq <= chord_radius**2)
        candidates = checkpoint(
            candidates.select(
                *leaf_columns, "cell", "sites", "is_leaf", can_use_total.alias("whole")
            )
        )
        is_terminal = F.col("whole") | F.col("is_leaf")
        cell_pairs.append(
            candidates.filter(is_terminal).select("leaf", "cell", "sites", "whole")
        )
        frontier = candidates.filter(~is_terminal).select(
            *leaf_columns, F.col("cell").alias("parent")
        )
    return union_by_name(*cell_pairs)


def _aggregate_neighbours(
    leaves: DataFrame, cell_pairs: DataFrame, chord_radius: float
) -> DataFrame:
    """Compute ``neighbours`` and ``nearest_metres`` for each distinct position."""
    leaf_members = leaves.select(
        F.col("cell").alias("leaf"), F.col("members").alias("own_members")
    )
    bulk_counts = (
        cell_pairs.filter("whole")
        .groupBy("leaf")
        .agg(F.sum("sites").alias("found"))
        .join(leaf_members, "leaf")
        .select(F.explode("own_members").alias("own"), "found")
        .select(
            "own.lon", "own.lat", "found", F.lit(None).cast("double").alias("metres")
        )
    )
    candidate_members = lookup(
        cell_pairs.filter(~F.col("whole")),
        leaves.select("cell", "members"),
        "cell",
        "inner",
    )
    pairs = (
        lookup(candidate_members, leaf_members, "leaf", "inner")
        .select(F.explode("own_members").alias("own"), "members")
        .select("own", F.explode("members").alias("other"))
    )
    point, other = F.col("own"), F.col("other")
    is_self = (point["lon"] == other["lon"]) & (point["lat"] == other["lat"])
    neighbour_count = other["sites"] - is_self.cast("long")
    metres = F.when(
        neighbour_count > 0,
        great_circle_distance(point["lon"], point["lat"], other["lon"], other["lat"]),
    )
    pairwise_counts = pairs.filter(
        _squared_length(lambda axis: point[axis] - other[axis]) <= chord_radius**2
    ).select(
        "own.lon", "own.lat", neighbour_count.alias("found"), metres.alias("metres")
    )
    return (
        bulk_counts.union(pairwise_counts)
        .groupBy("lon", "lat")
        .agg(
            F.sum("found").alias("neighbours"), F.min("metres").alias("nearest_metres")
        )
    )


def _cell_key(depth: int, x: Column, y: Column, z: Column) -> Column:
    return F.struct(
        F.lit(depth).alias("depth"), x.alias("x"), y.alias("y"), z.alias("z")
    )


def _squared_length(get_component: Callable[[str], Column]) -> Column:
    x, y, z = map(get_component, _AXES)
    return x * x + y * y + z * z
