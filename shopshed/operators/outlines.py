"""Dissolving each scenario's zones into one map outline.

Neighbouring outlines overlap or leave slivers, which defeats an exact union. So shapes are drawn on a fine grid
as *runs*, the cells from ``west`` up to ``east`` in row ``y``. On runs, trimming is a join and union is a merge
of intervals. Every shape is grown by half a cell, which closes the slivers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_min,
    array_position,
    ceil,
    col,
    concat,
    concat_ws,
    cos,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    pmod,
    radians,
    row_number,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from shopshed.functions.geo import METRES_PER_DEGREE, has_coordinates
from shopshed.functions.text import format_decimal
from shopshed.operators.components import with_component
from shopshed.operators.joins import fan_out_join
from shopshed.operators.maps import crossing_lon, ring_edges, filter_valid_outlines
from shopshed.operators.ordering import with_row_number
from shopshed.operators.scenarios import (
    SCENARIO_ZONE_KEY,
    assign_areas,
    filter_by_zones,
    listed_blocks,
)
from shopshed.partitioning import prepare_for_skew_join, select_distinct_keys
from shopshed.sieve import prefilter_for_join
from shopshed.sources.schemas import column_types
from shopshed.sources.scratch import materialize

# About 27 metres from north to south.
CELL_DEGREES = 1 / 4096
# A block is drawn as a square that reaches this far from its position. Where the squares stand in for a zone's
# missing outline they are wider, so as to leave no gaps.
LISTED_BLOCK_HALF_WIDTH_M = 60.0
FILL_HALF_WIDTH_M = 85.0
# Rings are traced within map tiles of so many cells a side, and their pieces then joined ring by ring.
TILE_CELLS = 512
# A stretch of a ring: its first cell side, the side after its last, the corners on the way, and its part of the area.
PATH_SCHEMA = (
    "scenario_id string, first long, next long, corners array<long>, area_km2 double"
)
# A grid point is one number: its row times this, plus its column counted from far in the west.
ROW_STRIDE = 1 << 22


def build_trade_area_outlines(
    zones: DataFrame, outlines: DataFrame, blocks: DataFrame, block_filter: DataFrame
) -> DataFrame:
    """The outline of each scenario in ``zones``, as one WKT polygon for each of its rings, all at one resolution.

    Rings are numbered from the largest, so filling the shells and clearing the holes in that order draws the map.
    A partial zone counts only around its listed blocks. A zone without a usable outline is drawn from its blocks.
    A scenario with nothing to draw has one empty polygon.
    """
    listed = materialize(listed_blocks(blocks, block_filter))
    zones = materialize(assign_areas(zones.select(*SCENARIO_ZONE_KEY), listed))
    rings = trace_rings(
        _rasterize_scenarios(zones, filter_valid_outlines(outlines), blocks, listed)
    )
    drawn = rings.select(
        "scenario_id",
        (col("area_km2") < 0).alias("is_hole"),
        F.round(F.abs("area_km2"), 6).alias("area_km2"),
        _polygon_wkt("corners").alias("outline"),
        col("corners")[0].alias("origin"),
    )
    drawn = with_row_number(
        drawn, ["scenario_id"], [desc("area_km2"), "origin", "is_hole"], "ring_no"
    )
    counts = [
        count("*").alias("zone_count"),
        count_if("is_partial").alias("partial_zones"),
    ]
    scenarios = prepare_for_skew_join(zones.groupBy("scenario_id").agg(*counts))
    blank = {
        "ring_no": 1,
        "is_hole": False,
        "area_km2": 0.0,
        "outline": "POLYGON EMPTY",
    }
    undrawn = scenarios.join(
        select_distinct_keys(drawn, "scenario_id"), "scenario_id", "left_anti"
    )
    described = scenarios.join(drawn.select("scenario_id", *blank), "scenario_id")
    return described.unionByName(undrawn, allowMissingColumns=True).fillna(blank)


def trace_rings(runs: DataFrame) -> DataFrame:
    """The rings around each scenario's merged runs: ``corners`` from the least, and ``area_km2``, negative for a hole.

    The filled cells lie on a ring's left. No task holds more than one tile of a scenario, or one ring.
    """
    columns = list(column_types(PATH_SCHEMA))

    def join_paths(group: pa.Table) -> pa.Table:
        paths = group.select(columns)
        firsts = paths["first"].to_numpy()
        nexts = paths["next"].to_numpy()
        by_first = np.argsort(firsts)
        found = by_first[np.searchsorted(firsts, nexts, sorter=by_first) % len(firsts)]
        is_continued = firsts[found] == nexts
        onward = np.where(is_continued, found, np.arange(len(firsts))).tolist()
        loose_ends = np.setdiff1d(by_first, found[is_continued]).tolist()
        is_unused = [True] * len(firsts)
        order = []
        limits = [0]
        for path in [*loose_ends, *range(len(firsts))]:
            if is_unused[path]:
                while is_unused[path]:
                    order.append(path)
                    is_unused[path], path = False, onward[path]
                limits.append(len(order))
        paths = paths.take(order)
        limits = np.array(limits)
        corners = paths["corners"].combine_chunks()
        starts = limits[:-1]
        joined = {
            "scenario_id": paths["scenario_id"].take(starts),
            "first": paths["first"].take(starts),
            "next": paths["next"].take(limits[1:] - 1),
            "corners": pa.ListArray.from_arrays(
                corners.offsets.take(limits), corners.values, corners.type
            ),
            "area_km2": np.add.reduceat(paths["area_km2"].to_numpy(), starts),
        }
        return pa.table(joined, paths.schema)

    tile = [
        floor(axis / TILE_CELLS).alias(f"tile_{name}")
        for name, axis in zip("xy", _decode_point(col("first")))
    ]
    by_tile = (
        _build_boundary_segments(runs)
        .select("*", *tile)
        .groupBy("scenario_id", "tile_x", "tile_y")
    )
    pieces = materialize(by_tile.applyInArrow(join_paths, PATH_SCHEMA))
    is_ring = col("first") == col("next")
    ends = {
        name: struct("scenario_id", col(side).alias("side"))
        for name, side in zip("ab", ("first", "next"))
    }
    unfinished = pieces.where(~is_ring).withColumns(ends)
    stitched = (
        with_component(unfinished, "a", unfinished)
        .groupBy("component")
        .applyInArrow(join_paths, PATH_SCHEMA)
    )
    corners = col("corners")
    from_least = F.slice(
        concat(corners, corners),
        array_position(corners, array_min(corners)),
        size(corners),
    )
    return (
        pieces.where(is_ring)
        .unionByName(stitched)
        .select("scenario_id", from_least.alias("corners"), "area_km2")
    )


def _build_boundary_segments(runs: DataFrame) -> DataFrame:
    """A path for the west and for the east side of every run, leading on to the next such side.

    West sides run south and east sides north. Along a grid line, the sides that touch it pair up from the west: one
    arrives and the other leaves. Where cells meet only at a corner, the east side comes first, which keeps them apart.
    """
    is_west, line = col("is_west"), col("line")
    touches = (
        runs.withColumn("is_west", explode(lit([True, False])))
        .withColumn("line", explode(array("y", col("y") + 1)))
        .withColumn("x", when(is_west, col("west")).otherwise(col("east")))
        .withColumn("first", _encode_point(col("x"), col("y")))
    )
    eastwards = Window.partitionBy("line", "scenario_id").orderBy("x", "is_west")
    opens_pair = row_number().over(eastwards) % 2 == 1
    partner = when(opens_pair, lead("first").over(eastwards)).otherwise(
        lag("first").over(eastwards)
    )
    x = col("x")
    next_x = _decode_point(col("next"))[0]
    cell_km2 = (CELL_DEGREES * METRES_PER_DEGREE / 1000) ** 2 * cos(
        radians(col("y") * CELL_DEGREES)
    )
    return (
        touches.withColumn("next", partner)
        .where(is_west == (line == col("y")))
        .select(
            "scenario_id",
            "first",
            "next",
            when(
                x != next_x, array(_encode_point(x, line), _encode_point(next_x, line))
            )
            .otherwise(array())
            .alias("corners"),
            (when(is_west, -x).otherwise(x) * cell_km2).alias("area_km2"),
        )
    )


def _encode_point(x: Column, y: Column) -> Column:
    return y * ROW_STRIDE + x + ROW_STRIDE // 2


def _decode_point(point: Column) -> tuple[Column, Column]:
    return pmod(point, lit(ROW_STRIDE)) - ROW_STRIDE // 2, floor(point / ROW_STRIDE)


def _polygon_wkt(corners: str) -> Column:
    """Well-known text. Shapes were grown to the north and east, so moving them half a cell back centres them."""

    def position(point: Column) -> Column:
        degrees = (
            ((axis - 0.5) * CELL_DEGREES, lit(limit))
            for axis, limit in zip(_decode_point(point), (180.0, 90.0))
        )
        return concat_ws(
            " ",
            *(
                format_decimal(greatest(least(value, most), -most), 6)
                for value, most in degrees
            ),
        )

    closed = array_append(corners, col(corners)[0])
    return concat(
        lit("POLYGON(("), array_join(transform(closed, position), ", "), lit("))")
    )


def _rasterize_scenarios(
    zones: DataFrame, rings: DataFrame, blocks: DataFrame, listed: DataFrame
) -> DataFrame:
    without_outline = materialize(
        select_distinct_keys(zones, "zone_id").join(rings, "zone_id", "left_anti")
    )
    undrawn = filter_by_zones(
        prefilter_for_join(blocks, without_outline, "zone_id"), without_outline
    )
    shapes = rasterize_rings(filter_by_zones(rings, zones)).unionByName(
        rasterize_blocks(undrawn, ["zone_id"], FILL_HALF_WIDTH_M)
    )
    zone_runs = materialize(merge_runs(shapes, ["zone_id"]))
    whole = fan_out_join(
        zone_runs, zones.where("NOT is_partial").select(*SCENARIO_ZONE_KEY), ["zone_id"]
    )
    squares = rasterize_blocks(
        listed.join(zones, SCENARIO_ZONE_KEY, "left_semi"),
        SCENARIO_ZONE_KEY,
        LISTED_BLOCK_HALF_WIDTH_M,
    )
    limits = zone_runs.withColumnsRenamed({"west": "zone_west", "east": "zone_east"})
    trimmed = (
        fan_out_join(limits, squares, ["zone_id", "y"])
        .withColumns(
            {"west": greatest("west", "zone_west"), "east": least("east", "zone_east")}
        )
        .where(col("west") < col("east"))
    )
    grown = whole.unionByName(trimmed.select(*whole.columns)).select(
        "scenario_id",
        explode(array("y", col("y") + 1)).alias("y"),
        "west",
        (col("east") + 1).alias("east"),
    )
    return merge_runs(grown, ["scenario_id"])


def _ceil_cell_index(degrees: Column) -> Column:
    """The first row or column whose centre is not before the coordinate."""
    return ceil(degrees / CELL_DEGREES - 0.5)


def _explode_grid_rows(south: Column, north: Column) -> Column:
    first = _ceil_cell_index(south)
    after = _ceil_cell_index(north)
    return explode(when(first < after, sequence(first, after - 1))).alias("y")


def rasterize_rings(rings: DataFrame) -> DataFrame:
    """The cells whose centres lie inside each zone's rings: from every odd crossing of a row to the next."""
    side = col("side")
    eastwards = Window.partitionBy("ring_id", "y", "zone_id").orderBy("west")
    return (
        rings.distinct()
        .select(
            "zone_id", xxhash64("ring").alias("ring_id"), ring_edges().alias("sides")
        )
        .select("zone_id", "ring_id", explode("sides").alias("side"))
        .select(
            "*",
            _explode_grid_rows(
                least(side.a.lat, side.b.lat), greatest(side.a.lat, side.b.lat)
            ),
        )
        .withColumn(
            "west",
            _ceil_cell_index(crossing_lon(side, (col("y") + 0.5) * CELL_DEGREES)),
        )
        .withColumns(
            {
                "east": lead("west").over(eastwards),
                "crossing": row_number().over(eastwards),
            }
        )
        .where((col("crossing") % 2 == 1) & (col("west") < col("east")))
        .select("zone_id", "y", "west", "east")
    )


def rasterize_blocks(
    blocks: DataFrame, key: list[str], half_width_m: float
) -> DataFrame:
    """The cells of the square around each placed block."""
    lon, lat = col("lon"), col("lat")
    half_height = half_width_m / METRES_PER_DEGREE
    half_width = half_height / cos(radians(lat))
    west = _ceil_cell_index(greatest(lon - half_width, lit(-180.0))).alias("west")
    east = _ceil_cell_index(least(lon + half_width, lit(180.0))).alias("east")
    spots = blocks.where(has_coordinates()).select(*key, lon, lat).distinct()
    return spots.select(
        *key, _explode_grid_rows(lat - half_height, lat + half_height), west, east
    )


def merge_runs(runs: DataFrame, key: list[str]) -> DataFrame:
    """Join the runs of each key and row that touch or overlap. A window holds a single row of a single shape."""
    eastwards = Window.partitionBy("y", *key).orderBy("west", "east")
    reached = F.max("east").over(eastwards.rowsBetween(Window.unboundedPreceding, -1))
    return (
        runs.withColumn("after_gap", col("west") > reached)
        .withColumn("stretch", count_if("after_gap").over(eastwards))
        .groupBy(*key, "y", "stretch")
        .agg(F.min("west").alias("west"), F.max("east").alias("east"))
        .drop("stretch")
    )
