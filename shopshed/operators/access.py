"""Store accessibility metrics: each block's nearest stores, and the demand with no store in walking distance."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, isnull, try_divide, when

from shopshed.functions.geo import (
    DEFAULT_POINT,
    STORE_POINT,
    distance_m,
    has_coordinates,
    metres_to_km,
    alias_coordinates,
)
from shopshed.functions.numbers import coalesce_zero, rounded_sum_or_zero
from shopshed.operators.discovery import (
    WALKING_DISTANCE_M,
    find_walkable_pairs,
    compute_zone_centroids,
)
from shopshed.operators.ordering import top_n_per_group
from shopshed.operators.proximity import anti_join_within_radius, join_on_grid_cell
from shopshed.partitioning import prepare_for_skew_join
from shopshed.sources.scratch import materialize, materialize_all

# The nearest-store search expands through these fractions of the full radius.
SEARCH_RADIUS_FRACTIONS = (0.375, 1.0)


def nearest_stores(
    clean_blocks: DataFrame, stores: DataFrame, top_n: int = 3, radius_m: float = 2000.0
) -> DataFrame:
    """Return each block's ``top_n`` nearest stores strictly within ``radius_m``, breaking ties by ascending name.

    A small-radius pass resolves the blocks in areas where stores are dense. Only the remaining blocks, which have
    few stores nearby, are searched at the full radius.
    """
    store_locations = stores.where(has_coordinates()).select(
        "store", *alias_coordinates(STORE_POINT)
    )
    remaining_blocks, store_locations = materialize_all(
        clean_blocks.select("block_id", "lon", "lat"),
        top_n_per_group(store_locations, STORE_POINT, ["store"], top_n, "tie").drop(
            "tie"
        ),
    )
    results = []
    for fraction in SEARCH_RADIUS_FRACTIONS:
        pairs = join_on_grid_cell(
            remaining_blocks, store_locations, STORE_POINT, radius_m * fraction
        )
        pairs = pairs.withColumn(
            "distance_m", distance_m(DEFAULT_POINT, STORE_POINT)
        ).where(col("distance_m") < radius_m * fraction)
        # Each block is in one cell, so adding the cell to the partition key avoids a shuffle after the join.
        partition_cols = ["_cell", "block_id"]
        order_cols = ["distance_m", "store"]
        nearest = top_n_per_group(
            pairs.select(*partition_cols, *order_cols),
            partition_cols,
            order_cols,
            top_n,
            "store_rank",
        )
        if fraction < 1:
            with_counts = nearest.withColumn(
                "found", count("*").over(Window.partitionBy(partition_cols))
            )
            nearest = materialize(
                with_counts.where(col("found") == top_n).drop("found", "_cell")
            )
            remaining_blocks = materialize(
                remaining_blocks.join(
                    nearest.where("store_rank = 1"), "block_id", "left_anti"
                )
            )
        results.append(nearest.drop("_cell"))
    return reduce(DataFrame.unionByName, results).select(
        "block_id", "store_rank", "store", "distance_m"
    )


def find_unserved_blocks(
    clean_blocks: DataFrame,
    stores: DataFrame,
    radius_m: float = WALKING_DISTANCE_M,
    extent: DataFrame | None = None,
) -> DataFrame:
    """Return the blocks with no store of any city or format strictly within ``radius_m``.

    The uncleaned blocks may be passed as ``extent``.
    """
    return anti_join_within_radius(
        clean_blocks,
        stores.select(*alias_coordinates(STORE_POINT)),
        STORE_POINT,
        radius_m,
        extent,
    )


def find_underserved_zones(
    clean_blocks: DataFrame, stores: DataFrame, radius_m: float = WALKING_DISTANCE_M
) -> DataFrame:
    """Return each zone's block count and spend, in total and for blocks with no store in walking distance."""

    def aggregate_by_zone(
        df: DataFrame, count_alias: str, spend_alias: str
    ) -> DataFrame:
        return df.groupBy("zone_id").agg(
            count("*").alias(count_alias),
            rounded_sum_or_zero("spend").alias(spend_alias),
        )

    blocks = materialize(clean_blocks.select("zone_id", "lon", "lat", "spend"))
    unserved_totals = aggregate_by_zone(
        find_unserved_blocks(blocks, stores, radius_m),
        "unserved_blocks",
        "unserved_spend",
    )
    zone_totals = (
        aggregate_by_zone(blocks, "block_count", "spend")
        .join(unserved_totals, "zone_id", "left")
        .fillna(0)
    )
    return zone_totals.withColumn(
        "unserved_share", try_divide("unserved_spend", "spend")
    )


def reconcile_store_links(
    clean_blocks: DataFrame, stores: DataFrame, accepted_links: DataFrame
) -> DataFrame:
    """Return the zone-store pairs that are linked, within walking distance or both, labelled in ``evidence``."""
    nearby_pairs = (
        find_walkable_pairs(clean_blocks, stores)
        .groupBy("zone_id", "store")
        .agg(count("*").alias("near_blocks"))
    )
    evidence = (
        when(isnull("copies"), "near_only")
        .when(isnull("near_blocks"), "link_only")
        .otherwise("both")
    )
    return (
        nearby_pairs.join(accepted_links, ["zone_id", "store"], "full")
        .join(prepare_for_skew_join(compute_zone_centroids(clean_blocks)), "zone_id")
        .join(stores.select("store", *alias_coordinates(STORE_POINT)), "store")
        .select(
            "zone_id",
            "store",
            evidence.alias("evidence"),
            coalesce_zero("near_blocks").alias("near_blocks"),
            metres_to_km(distance_m(DEFAULT_POINT, STORE_POINT)).alias("distance_km"),
        )
    )
