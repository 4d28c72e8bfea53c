"""Fixed-radius neighbour search that avoids enumerating all pairs in dense areas."""

from __future__ import annotations

import math
from collections.abc import Iterable
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinemart.functions.geo import EARTH_RADIUS_KM, cartesian_km, distance_km
from dinemart.operators.joins import join_lookup, union_all
from dinemart.session import materialise

# Cells with more points than this are treated as dense. The threshold does not affect which neighbours are found.
SMALL_CELL_THRESHOLD = 256

_AXES = ("x", "y", "z")
# Cells are subdivided down to a few centimetres; bounding-box checks allow a margin for rounding error.
_FINEST_LEVEL = 16
_MARGIN = 1e-7


class Neighbourhoods(NamedTuple):
    """The neighbours of each point, including itself. Each appears once, either as a pair or via a dense cell.

    ``pairs`` holds a point ``a`` and a neighbour ``b``. ``crowds`` holds a ``point`` and a dense cell (``crowd``)
    whose points all lie within its radius. ``members`` maps each ``point`` to every ``crowd`` that contains it.
    """

    pairs: DataFrame
    crowds: DataFrame
    members: DataFrame


def find_neighbourhoods(
    points: DataFrame, radius_km: float, small_cell: int = SMALL_CELL_THRESHOLD
) -> Neighbourhoods:
    """Find the rows within ``radius_km`` of each row's ``latitude`` and ``longitude``, returned as structs.

    Points are indexed in a 3D grid. Sparse cells are checked point by point. A dense cell is matched as a whole if
    it lies entirely within the radius, and is subdivided into octants only if it crosses the boundary.
    """
    coords = cartesian_km(F.col("latitude"), F.col("longitude"))
    projected = materialise(
        points.select(
            F.struct("*").alias("point"), *(coords[axis].alias(axis) for axis in _AXES)
        )
    )
    chord_km = _chord(radius_km)
    side = _initial_cell_side(radius_km)
    frontier = projected.withColumn("cell", _candidate_cells(side))

    levels = []
    for level in range(_FINEST_LEVEL + 1):
        indexed = projected.withColumn("cell", _containing_cell(side))
        action = (
            F.when(F.col("points") <= small_cell, "measure")
            .when(_max_box_distance() <= chord_km * (1 - _MARGIN), "take")
            .otherwise("measure" if level == _FINEST_LEVEL else "halve")
        )
        candidates = materialise(
            join_lookup(frontier, _cell_summaries(indexed), "cell")
            .filter(_min_box_distance() <= chord_km * (1 + _MARGIN))
            .select(*frontier.columns, action.alias("action"))
        )
        cell_key = F.struct(F.lit(level).alias("level"), "cell").alias("crowd")
        levels.append(
            Neighbourhoods(
                pairs=_pairs_within_radius(
                    candidates.filter(F.col("action") == "measure"), indexed, radius_km
                ),
                crowds=candidates.filter(F.col("action") == "take").select(
                    "point", cell_key
                ),
                members=indexed.select("point", cell_key),
            )
        )

        boundary_cells = candidates.filter(F.col("action") == "halve").select(
            *frontier.columns
        )
        if boundary_cells.isEmpty():
            break
        frontier = boundary_cells.withColumn(
            "cell", _explode_corner_cells({a: 2 * F.col("cell")[a] for a in _AXES})
        )
        side /= 2
    return Neighbourhoods(*map(union_all, zip(*levels, strict=True)))


def _chord(arc_km: float) -> float:
    return 2 * EARTH_RADIUS_KM * math.sin(arc_km / EARTH_RADIUS_KM / 2)


def _initial_cell_side(radius_km: float) -> float:
    return 2 * _chord(radius_km) * (1 + _MARGIN)


def _containing_cell(side: float) -> Column:
    return F.struct(*(F.floor(F.col(axis) / side).alias(axis) for axis in _AXES))


def _candidate_cells(side: float) -> Column:
    """Explode the eight cells around a point's nearest grid corner, which cover a sphere of diameter ``side``."""
    return _explode_corner_cells(
        {axis: F.floor(F.col(axis) / side - 0.5) for axis in _AXES}
    )


def _explode_corner_cells(corner: dict[str, Column]) -> Column:
    cells = (
        F.struct(
            *(
                (corner[axis] + offset).alias(axis)
                for axis, offset in zip(_AXES, offsets, strict=True)
            )
        )
        for offsets in product((0, 1), repeat=3)
    )
    return F.explode(F.array(*cells))


def _cell_summaries(indexed: DataFrame) -> DataFrame:
    return indexed.groupBy("cell").agg(
        F.count("*").alias("points"),
        *(F.min(axis).alias(f"min_{axis}") for axis in _AXES),
        *(F.max(axis).alias(f"max_{axis}") for axis in _AXES),
    )


def _min_box_distance() -> Column:
    """Return the minimum Euclidean distance from a query point to the bounding box of a cell's points."""
    return _euclidean_norm(
        F.greatest(
            F.col(f"min_{a}") - F.col(a), F.col(a) - F.col(f"max_{a}"), F.lit(0.0)
        )
        for a in _AXES
    )


def _max_box_distance() -> Column:
    return _euclidean_norm(
        F.greatest(F.col(a) - F.col(f"min_{a}"), F.col(f"max_{a}") - F.col(a))
        for a in _AXES
    )


def _euclidean_norm(components: Iterable[Column]) -> Column:
    return F.sqrt(sum(component * component for component in components))


def _pairs_within_radius(
    queries: DataFrame, indexed: DataFrame, radius_km: float
) -> DataFrame:
    left = queries.select(F.col("point").alias("a"), "cell")
    right = indexed.select(F.col("point").alias("b"), "cell")
    distance = distance_km(
        *(F.col(point)[name] for point in "ab" for name in ("latitude", "longitude"))
    )
    return (
        join_lookup(left, right, "cell").filter(distance <= radius_km).select("a", "b")
    )
