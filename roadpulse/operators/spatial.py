"""Spatial joins as equi-joins on grid cells."""

from __future__ import annotations

import itertools
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    explode,
    expr,
    floor,
    from_json,
    greatest,
    least,
    lit,
    log2,
    sequence,
    sqrt,
    struct,
    to_json,
)

from roadpulse.functions import geo
from roadpulse.functions.columns import array_literal
from roadpulse.operators.lookup import LookupTable, lookup_join
from roadpulse.workspace import checkpoint, checkpoint_and_aggregate

BOX_COLUMNS = ("min_lat", "min_lon", "max_lat", "max_lon")

# Grid cells for bounding boxes are 2**level degrees wide; the finest is about 100 m.
_FINEST_LEVEL = -10
# Coordinates beyond this are clamped to the outermost cells, which keeps cell indices in range.
_MAX_DEGREES = 360.0

_AXES = ("x", "y", "z")
_CUBE_COLUMNS = ["cube_x", "cube_y", "cube_z"]
# A cube with more than ``_SITES_PER_CUBE`` sites is subdivided into ``_SUBDIVISION`` sub-cubes per axis.
_SITES_PER_CUBE = 256
_SUBDIVISION = 4
_SMALLEST_CUBE_M = 1e-3
# Distances in metres that are equal to this many decimal places count as a tie.
_DISTANCE_DECIMALS = 6


def box_contains(lat: str = "lat", lon: str = "lon") -> Column:
    """Return whether the row's bounding box contains the point, boundary included."""
    return expr(
        f"min_lat <= {lat} AND {lat} <= max_lat AND min_lon <= {lon} AND {lon} <= max_lon"
    )


def join_boxes(points: DataFrame, boxes: DataFrame) -> DataFrame:
    """Join each point (``lat``, ``lon``) to every bounding box (``BOX_COLUMNS``) that contains it.

    Each box is indexed at the grid level whose cells are about half its size, so a box of any size covers
    at most nine cells. Each point probes one cell per level in use.
    """
    valid = boxes.filter(
        (col("min_lat") <= col("max_lat")) & (col("min_lon") <= col("max_lon"))
    )
    extent = greatest(
        *(
            _clamp_degrees(f"max_{axis}") - _clamp_degrees(f"min_{axis}")
            for axis in ("lat", "lon")
        )
    )
    with_level = valid.withColumn(
        "_level", greatest(ceil(log2(extent)) - 1, lit(_FINEST_LEVEL))
    )
    indexed, levels = checkpoint_and_aggregate(
        with_level, to_json(collect_set("_level"))
    )
    probes = points.withColumn(
        "_level", explode(from_json(lit(levels), "array<bigint>"))
    )
    for axis in ("lat", "lon"):
        indexed = indexed.withColumn(
            f"_{axis}",
            explode(
                sequence(
                    _grid_cell_index(f"min_{axis}"), _grid_cell_index(f"max_{axis}")
                )
            ),
        )
        probes = probes.withColumn(f"_{axis}", _grid_cell_index(axis))
    join_keys = ("_level", "_lat", "_lon")
    return (
        lookup_join(probes, indexed, *join_keys).filter(box_contains()).drop(*join_keys)
    )


def find_nearest_sites(
    points: DataFrame, sites: DataFrame, radius_m: float
) -> DataFrame:
    """Return the nearest ``site`` within the radius and its ``distance_m`` for each distinct ``lat``, ``lon``.

    Sites are indexed in cubes as wide as the radius, and each point probes the cubes within its radius. Dense
    cubes are not scanned exhaustively: one sample site tightens the point's search radius, and the point then
    probes the sub-cubes still in range. Ties go to the lowest site.
    """
    site_index = (
        sites.groupBy("lat", "lon")
        .agg(F.min("site").alias("site"))
        .withColumns(geo.cartesian_m())
    )
    query_points = (
        points.select("lat", "lon").dropna().distinct().withColumns(geo.cartesian_m())
    )
    width, matches = float(radius_m), []
    probes = _visit(
        query_points.withColumns({**_cube_indices(width), "reach": lit(width)}),
        1,
        range(-1, 2),
        width,
    )
    site_index = site_index.withColumns(_cube_indices(width))
    while (
        width > _SMALLEST_CUBE_M
        and (dense_cubes := _find_dense_cubes(site_index)).row_count
    ):
        matches.append(
            _match_sites_in_radius(
                probes, dense_cubes.join(site_index, "left_anti"), radius_m
            )
        )
        min_sample_distance = F.min(_distance_to("sample")).over(
            Window.partitionBy("lat", "lon")
        )
        narrowed = (
            dense_cubes.join(probes)
            .withColumn("reach", least("reach", min_sample_distance))
            .drop("sample")
        )
        width /= _SUBDIVISION
        probes = checkpoint(_visit(narrowed, _SUBDIVISION, range(_SUBDIVISION), width))
        site_index = checkpoint(
            dense_cubes.join(site_index, "left_semi").withColumns(_cube_indices(width))
        )
    matches.append(_match_sites_in_radius(probes, site_index, radius_m))
    nearest = (
        reduce(DataFrame.union, matches)
        .groupBy("lat", "lon")
        .agg(F.min("match").alias("match"))
    )
    return nearest.select("lat", "lon", "match.site", "match.distance_m")


def _clamp_degrees(degrees: str) -> Column:
    return greatest(least(degrees, lit(_MAX_DEGREES)), lit(-_MAX_DEGREES))


def _grid_cell_index(degrees: str) -> Column:
    return floor(_clamp_degrees(degrees) / F.pow(2.0, "_level"))


def _cube_indices(width: float) -> dict[str, Column]:
    return {name: floor(col(axis) / width) for name, axis in zip(_CUBE_COLUMNS, _AXES)}


def _find_dense_cubes(sites: DataFrame) -> LookupTable:
    """Return the cubes with more than ``_SITES_PER_CUBE`` sites, each with one of those sites as its ``sample``."""
    sample = F.min(struct("site", "lat", "lon")).alias("sample")
    cubes = sites.groupBy(*_CUBE_COLUMNS).agg(count("*").alias("sites"), sample)
    return LookupTable(
        cubes.filter(col("sites") > _SITES_PER_CUBE).drop("sites"), *_CUBE_COLUMNS
    )


def _visit(
    query_points: DataFrame, scale: int, steps: range, width: float
) -> DataFrame:
    """Explode each point in cube ``c`` into probes for the cubes ``scale * c + step`` within its search radius."""
    offsets = array_literal(itertools.product(steps, repeat=3), "array<int>")
    probes = query_points.withColumn("_offset", explode(offsets)).withColumns(
        {
            name: col(name) * scale + col("_offset")[i]
            for i, name in enumerate(_CUBE_COLUMNS)
        }
    )
    axis_distances = [
        greatest(F.abs(col(axis) - (col(name) + 0.5) * width) - width / 2, lit(0.0))
        for name, axis in zip(_CUBE_COLUMNS, _AXES)
    ]
    # The Euclidean distance to a cube is a lower bound on the great-circle distance to any site in it.
    in_range = (
        sqrt(sum(dist * dist for dist in axis_distances))
        <= col("reach") + 2 * 10.0**-_DISTANCE_DECIMALS
    )
    return probes.filter(in_range).drop("_offset")


def _distance_to(site: str) -> Column:
    return geo.great_circle_m("lat", "lon", f"{site}.lat", f"{site}.lon")


def _match_sites_in_radius(
    probes: DataFrame, sites: DataFrame, radius_m: float
) -> DataFrame:
    """Join probes to the sites in the same cube and return a sortable ``match`` for each pair within the radius."""
    pairs = lookup_join(
        probes,
        sites.select(*_CUBE_COLUMNS, struct("site", "lat", "lon").alias("other")),
        *_CUBE_COLUMNS,
    )
    in_radius = pairs.withColumn("distance_m", _distance_to("other")).filter(
        col("distance_m") <= radius_m
    )
    match = struct(
        F.round("distance_m", _DISTANCE_DECIMALS).alias("rounded"),
        "other.site",
        "distance_m",
    )
    return in_radius.select("lat", "lon", match.alias("match"))
