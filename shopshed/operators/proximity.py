"""Exact distance joins, implemented as equi-joins on grid cells.

The globe is divided into latitude bands, and each band into roughly square cells. A point is assigned to one
cell, while a circle is exploded to every cell it may intersect. Each pair therefore matches at most once, and
the large side is not replicated. Matches are then filtered by exact distance. Cells wrap at the antimeridian,
and a circle that contains a pole covers entire bands.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    coalesce,
    col,
    collect_set,
    cos,
    degrees,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    radians,
    sequence,
    sin,
    when,
    xxhash64,
)

from shopshed.functions.geo import (
    EARTH_RADIUS_M,
    DEFAULT_POINT,
    METRES_PER_DEGREE,
    Point,
    distance_m,
    has_coordinates,
)
from shopshed.functions.map_cells import CELLS_PER_DEGREE, tile_sql
from shopshed.operators.joins import fan_out_join, salted_anti_join
from shopshed.partitioning import (
    broadcast_limit,
    coalesce_if_small,
    estimate_input_bytes,
)
from shopshed.sources.scratch import materialize

# Grid levels as (max radius, cell size), in metres. With variable radii, each circle uses the first level that fits.
# One level covers all typical search radii, and an outlier radius cannot coarsen the grid for the others.
GRIDS_M = (
    (200.0, 50.0),
    (8e3, 1e3),
    (128e3, 16e3),
    (2048e3, 256e3),
    (math.inf, 4096e3),
)
_PADDING_DEGREES = 1e-7


def join_within_radius(
    points: DataFrame,
    centres: DataFrame,
    centre_cols: Point,
    radius_m: float | Column,
    same: Sequence[str] = (),
    cell_m: float | None = None,
) -> DataFrame:
    """Join points to the centres strictly within ``radius_m``, and add ``distance_m``.

    Points use ``lon`` and ``lat``; ``centre_cols`` names the centres' coordinates. The radius is a constant or a
    column of ``centres``. ``same`` lists additional join keys; the two sides must have no other columns in common.

    With a constant radius, the cell size is ``cell_m``, defaulting to the radius. Larger cells replicate each
    centre less but produce more candidate pairs.
    """
    pairs = join_on_grid_cell(
        points, centres, centre_cols, radius_m, same, cell_m
    ).drop("_cell")
    # Prefilter on latitude, which eliminates many pairs without any trigonometry.
    pairs = pairs.where(
        F.abs(col("lat") - col(centre_cols[1])) * (0.999 * METRES_PER_DEGREE)
        < lit(radius_m)
    )
    return pairs.withColumn("distance_m", distance_m(DEFAULT_POINT, centre_cols)).where(
        col("distance_m") < lit(radius_m)
    )


def join_on_grid_cell(
    points: DataFrame,
    centres: DataFrame,
    centre_cols: Point,
    radius_m: float | Column,
    same: Sequence[str] = (),
    cell_m: float | None = None,
) -> DataFrame:
    """Return candidate pairs for ``join_within_radius``, before distance filtering, with their ``_cell`` join key."""
    radius = lit(radius_m)
    centres = centres.where(has_coordinates(centre_cols) & (radius > 0))
    if isinstance(radius_m, Column):
        cell_size = coalesce(
            *(when(radius <= max_radius_m, size_m) for max_radius_m, size_m in GRIDS_M)
        )
        cell_sizes_m = sorted(centres.agg(collect_set(cell_size)).first()[0]) or [
            GRIDS_M[0][1]
        ]
    else:
        cell_size, cell_sizes_m = lit(cell_m or radius_m), [cell_m or radius_m]
    covering_cells = materialize(
        _explode_covering_cells(centres, centre_cols, radius, cell_size)
    )
    # In a broadcast join, each extra grid level costs one lookup per point. Otherwise join each level separately,
    # so the few outlier circles can be broadcast instead of shuffling all points again.
    if len(cell_sizes_m) == 1 or estimate_input_bytes(
        covering_cells
    ) <= broadcast_limit(covering_cells.sparkSession):
        join_inputs = [(_assign_grid_cells(points, cell_sizes_m), covering_cells)]
    else:
        join_inputs = [
            (
                _assign_grid_cells(points, [size_m]),
                covering_cells.where(cell_size == size_m),
            )
            for size_m in cell_sizes_m
        ]
    return reduce(
        DataFrame.unionByName,
        (fan_out_join(*sides, ["_cell", *same]) for sides in join_inputs),
    )


def anti_join_within_radius(
    points: DataFrame,
    centres: DataFrame,
    centre_cols: Point,
    radius_m: float,
    skew_proxy: DataFrame | None = None,
) -> DataFrame:
    """Return points that have coordinates and no centre strictly within ``radius_m``.

    The check for each point short-circuits on its first match. ``skew_proxy`` is an optional, cheaper DataFrame
    with roughly the same spatial distribution as ``points``, used to detect skewed cells.
    """
    radius = lit(radius_m)
    distinct_centres = (
        centres.where(has_coordinates(centre_cols)).select(*centre_cols).distinct()
    )
    covering_cells = _explode_covering_cells(
        distinct_centres, centre_cols, radius, radius
    )
    indexed_points, indexed_proxy = (
        _assign_grid_cells(df, [radius_m])
        for df in (points, points if skew_proxy is None else skew_proxy)
    )
    return salted_anti_join(
        indexed_points,
        covering_cells,
        ["_cell"],
        distance_m(DEFAULT_POINT, centre_cols) < radius,
        indexed_proxy,
    ).drop("_cell")


def filter_by_bounding_box(
    points: DataFrame, centres: DataFrame, radius_m: Column
) -> DataFrame:
    """Filter points to the bounding box of all circles. On stored columns, predicate pushdown lets the scan skip files."""
    bbox = _bounding_box(DEFAULT_POINT, radius_m)
    circles = centres.where(has_coordinates() & (radius_m > 0))
    west, east, south, north = circles.agg(
        F.min(bbox[0]), F.max(bbox[1]), F.min(bbox[2]), F.max(bbox[3])
    ).first()
    if west is None:
        return points.limit(0)
    lat_filtered = points.where(col("lat").between(south, north))
    return (
        lat_filtered.where(col("lon").between(west, east))
        if -180 < west and east < 180
        else lat_filtered
    )


def get_covering_tiles(centres: DataFrame, radius_m: Column) -> set[int]:
    """Collect the map tiles that cover the circles' bounding boxes. The whole globe has about 65,000."""
    circles = centres.where(has_coordinates() & (radius_m > 0))
    bboxes = circles.select(*_bounding_box(DEFAULT_POINT, radius_m)).toDF(
        "west", "east", "south", "north"
    )
    tile_rows = coalesce_if_small(bboxes).selectExpr(
        "*", "explode(sequence(floor(south + 90), floor(north + 90))) AS y"
    )
    tile_corners = tile_rows.selectExpr(
        "y", "explode(sequence(floor(west + 180), floor(east + 180))) AS x"
    )
    tiles = tile_corners.selectExpr(
        tile_sql(f"y * {CELLS_PER_DEGREE}", f"x * {CELLS_PER_DEGREE}")
    )
    return {tile for (tile,) in tiles.distinct().collect()}


def _lat_band(lat: Column) -> Column:
    return floor((lat + 90.0) * METRES_PER_DEGREE / col("_edge"))


def _cells_in_band() -> Column:
    angle_from_south_pole = (col("_band") + 0.5) * col("_edge") / EARTH_RADIUS_M
    return greatest(
        floor(sin(angle_from_south_pole) * (math.tau * EARTH_RADIUS_M) / col("_edge")),
        lit(1),
    )


def _lon_index(lon: Column) -> Column:
    return floor((lon + 180.0) / 360.0 * col("_slots"))


def _cell_id(lon_index: Column) -> Column:
    return xxhash64("_edge", "_band", pmod(lon_index, "_slots")).alias("_cell")


def _assign_grid_cells(points: DataFrame, cell_sizes_m: Sequence[float]) -> DataFrame:
    """Assign each point to one cell per grid level, dropping points without coordinates."""
    cell_sizes = [lit(float(size_m)) for size_m in cell_sizes_m]
    return (
        points.where(has_coordinates())
        .withColumn(
            "_edge",
            cell_sizes[0] if len(cell_sizes) == 1 else explode(array(*cell_sizes)),
        )
        .withColumn("_band", _lat_band(col("lat")))
        .withColumn("_slots", _cells_in_band())
        .select(*points.columns, _cell_id(_lon_index(col("lon"))))
    )


def _bounding_box(
    centre_cols: Point, radius_m: Column
) -> tuple[Column, Column, Column, Column]:
    """Return a circle's west, east, south and north bounds. Longitudes are not wrapped at 180 degrees."""
    lon = col(centre_cols[0])
    lat = col(centre_cols[1])
    half_height = radius_m / METRES_PER_DEGREE + _PADDING_DEGREES
    max_lon_offset = degrees(asin(sin(radians(half_height)) / cos(radians(lat))))
    half_width = when(
        F.abs(lat) + half_height < 90.0 - _PADDING_DEGREES, max_lon_offset
    ).otherwise(180.0)
    south = greatest(lat - half_height, lit(-90.0))
    north = least(lat + half_height, lit(90.0))
    return lon - half_width, lon + half_width, south, north


def _explode_covering_cells(
    centres: DataFrame, centre_cols: Point, radius_m: Column, cell_size_m: Column
) -> DataFrame:
    """Explode each centre to one row per cell that overlaps its circle's bounding box."""
    west, east, south, north = _bounding_box(centre_cols, radius_m)
    west_index = _lon_index(west)
    return (
        centres.withColumn("_edge", cell_size_m.cast("double"))
        .withColumn("_band", explode(sequence(_lat_band(south), _lat_band(north))))
        .withColumn("_slots", _cells_in_band())
        .withColumn(
            "_slot",
            explode(
                sequence(
                    west_index, least(_lon_index(east), west_index + col("_slots") - 1)
                )
            ),
        )
        .select(*centres.columns, _cell_id(col("_slot")))
    )
