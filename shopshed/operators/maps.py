"""Spatial operations on unprojected coordinates: outline parsing, point-in-polygon joins and heat map grids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrays_zip,
    ceil,
    col,
    collect_set,
    count,
    element_at,
    explode,
    floor,
    forall,
    get,
    greatest,
    isnull,
    lit,
    log,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    transform,
    trim,
    try_divide,
)

from shopshed.functions.geo import has_coordinates, latitude, longitude
from shopshed.functions.numbers import coalesce_zero, rounded_sum_or_zero, share_or_null
from shopshed.functions.text import to_number
from shopshed.operators.cleaning import drop_null_rows, first_matching_reason
from shopshed.operators.joins import fan_out_join
from shopshed.sources.scratch import materialize

CELLS_PER_DEGREE = (16, 64, 256)
MIN_BBOX_DEGREES = 1 / 64


def parse_outlines(raw_outlines: DataFrame) -> DataFrame:
    """Parse each zone's distinct WKT outlines into a ``ring`` of points, with a ``reason`` for those that are invalid."""

    def parse_point(text: Column) -> Column:
        parts = split(trim(text), " ", 2)
        return struct(
            to_number(get(parts, 0)).alias("lon"), to_number(get(parts, 1)).alias("lat")
        )

    points = split(
        regexp_extract("zone_polygon", r"\APOLYGON\(\(([^()]*+)\)\)\z", 1), ","
    )
    reason = first_matching_reason(
        no_outline=isnull("zone_polygon"),
        unreadable=~forall(
            "ring",
            lambda vertex: has_coordinates(
                (longitude(vertex.lon), latitude(vertex.lat))
            ),
        ),
        too_few_points=size("ring") < 4,
        not_closed=element_at("ring", 1) != element_at("ring", -1),
    )
    parsed = (
        drop_null_rows(raw_outlines, "zone_id")
        .distinct()
        .withColumn("ring", transform(points, parse_point))
    )
    return materialize(parsed.select("zone_id", "ring", reason))


def filter_valid_outlines(outlines: DataFrame) -> DataFrame:
    """Return the parsed outlines that form a single closed ring."""
    return outlines.where(isnull("reason")).drop("reason")


def find_outline_errors(outlines: DataFrame) -> DataFrame:
    """Return the zones with missing or invalid outlines, flagging those that also have a valid one."""
    valid = (
        filter_valid_outlines(outlines)
        .select("zone_id", lit(True).alias("has_usable_outline"))
        .distinct()
    )
    return (
        drop_null_rows(outlines.select("zone_id", "reason"))
        .distinct()
        .join(valid, "zone_id", "left")
        .fillna(False)
    )


def ring_edges() -> Column:
    """Return the edges of ``ring`` as structs of their endpoints ``a`` and ``b``."""
    num_edges = size("ring") - 1
    return arrays_zip(
        F.slice("ring", 1, num_edges).alias("a"),
        F.slice("ring", 2, num_edges).alias("b"),
    )


def crossing_lon(edge: Column, lat: Column) -> Column:
    """Return the longitude at which the line through ``edge`` crosses the given latitude."""
    return edge.a.lon + try_divide(
        (edge.b.lon - edge.a.lon) * (lat - edge.a.lat), edge.b.lat - edge.a.lat
    )


def locate_stores(stores: DataFrame, outlines: DataFrame) -> DataFrame:
    """Match each store to the zones that contain it by the even-odd rule. Unmatched stores get one row with a null zone.

    Each outline is indexed by the cells (at most four) that its bounding box intersects, in a grid scaled to its size.
    """

    def cell_index(coord_col: str) -> Column:
        return floor(col(coord_col) / col("grid"))

    def crosses_ray(edge: Column) -> Column:
        lat = col("lat")
        return ((edge.a.lat > lat) != (edge.b.lat > lat)) & (
            col("lon") < crossing_lon(edge, lat)
        )

    bbox_size = greatest(
        col("east") - col("west"), col("north") - col("south"), lit(MIN_BBOX_DEGREES)
    )
    bboxes = (
        filter_valid_outlines(outlines)
        .withColumns({"west": array_min("ring.lon"), "east": array_max("ring.lon")})
        .withColumns({"south": array_min("ring.lat"), "north": array_max("ring.lat")})
        .withColumn("grid", F.pow(4.0, ceil(log(4.0, bbox_size))))
    )
    bbox_cells = bboxes.withColumn(
        "cell_x", explode(sequence(cell_index("west"), cell_index("east")))
    )
    bbox_cells = bbox_cells.withColumn(
        "cell_y", explode(sequence(cell_index("south"), cell_index("north")))
    )
    cell_sizes = lit(bboxes.agg(collect_set("grid")).first()[0]).cast("array<double>")
    points = stores.where(has_coordinates()).select(
        "store", "lon", "lat", explode(cell_sizes).alias("grid")
    )
    points = points.withColumns(
        {"cell_x": cell_index("lon"), "cell_y": cell_index("lat")}
    )
    matches = materialize(
        fan_out_join(bbox_cells, points, ["grid", "cell_x", "cell_y"])
        .where("lon BETWEEN west AND east AND lat BETWEEN south AND north")
        .where(size(F.filter(ring_edges(), crosses_ray)) % 2 == 1)
        .select("store", "zone_id")
        .distinct()
    )
    zone_counts = matches.groupBy("store").count()
    located = (
        stores.select("store")
        .join(matches, "store", "left")
        .join(zone_counts, "store", "left")
    )
    return located.select(
        "store", "zone_id", coalesce_zero("count").cast("int").alias("zone_count")
    )


def build_demand_grid(
    clean_blocks: DataFrame,
    stores: DataFrame,
    resolutions: Sequence[int] = CELLS_PER_DEGREE,
) -> DataFrame:
    """Aggregate spend and sales area per grid cell at each resolution, given in cells per degree."""
    demand = clean_blocks.select("lon", "lat", lit(1).alias("block"), "spend")
    supply = stores.where(has_coordinates()).select(
        "lon", "lat", lit(1).alias("store"), "sales_area"
    )
    scale = col("cells_per_degree")
    return (
        demand.unionByName(supply, allowMissingColumns=True)
        .withColumn("cells_per_degree", explode(lit(list(resolutions))))
        .groupBy(
            scale,
            floor(col("lon") * scale).alias("cell_x"),
            floor(col("lat") * scale).alias("cell_y"),
        )
        .agg(
            count("block").alias("block_count"),
            rounded_sum_or_zero("spend").alias("spend"),
            count("store").alias("store_count"),
            rounded_sum_or_zero("sales_area").alias("sales_area"),
        )
        .withColumn("spend_per_m2", share_or_null("spend", "sales_area"))
    )
