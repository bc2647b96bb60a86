"""Market lookup tables for spatial search, computed per zone so that revised zones can be refreshed incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, try_divide

from shopshed.functions.geo import DEFAULT_POINT
from shopshed.functions.map_cells import CELL_SQL
from shopshed.operators.cleaning import drop_null_rows
from shopshed.operators.discovery import walkable_stores
from shopshed.partitioning import prepare_for_skew_join

BBOX_COLUMNS = ["west", "east", "south", "north"]


def zone_index(blocks: DataFrame) -> DataFrame:
    """Compute each zone's row count, the sum and count of its non-null coordinates, and its bounding box."""
    by_zone = drop_null_rows(blocks, "zone_id").groupBy("zone_id")
    return by_zone.agg(
        count("*").alias("row_count"),
        *(F.sum(axis).alias(f"{axis}_sum") for axis in DEFAULT_POINT),
        *(count(axis).alias(f"{axis}_count") for axis in DEFAULT_POINT),
        F.min("lon").alias("west"),
        F.max("lon").alias("east"),
        F.min("lat").alias("south"),
        F.max("lat").alias("north"),
    )


def get_centroids(index_df: DataFrame) -> DataFrame:
    """Return each zone's centroid, the unweighted mean of its rows' coordinates."""
    return index_df.select(
        "zone_id",
        *(
            try_divide(f"{axis}_sum", f"{axis}_count").alias(axis)
            for axis in DEFAULT_POINT
        ),
    )


def block_cells(blocks: DataFrame) -> DataFrame:
    """Return the zone, coordinates and map ``cell`` of each block row with a non-null zone and coordinates."""
    return drop_null_rows(blocks.select("zone_id", "lon", "lat")).withColumn(
        "cell", expr(CELL_SQL)
    )


def zone_stores(
    blocks: DataFrame, index_df: DataFrame, stores: DataFrame, store_zones: DataFrame
) -> DataFrame:
    """Return each indexed zone's potential competitors and bounding box. ``is_linked`` is false if only nearby."""
    nearby = walkable_stores(blocks, stores).select(
        "zone_id", "store", lit(False).alias("is_linked")
    )
    nearby_or_linked = nearby.unionByName(
        store_zones.select("zone_id", "store", lit(True).alias("is_linked"))
    )
    return (
        drop_null_rows(nearby_or_linked)
        .groupBy("zone_id", "store")
        .agg(F.max("is_linked").alias("is_linked"))
        .join(stores.select("store", "store_format", "lon", "lat", "factor"), "store")
        .join(
            prepare_for_skew_join(index_df.select("zone_id", *BBOX_COLUMNS)), "zone_id"
        )
    )
