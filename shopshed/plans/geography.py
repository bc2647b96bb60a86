"""Geospatial jobs: store accessibility, zone outlines and map grids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopshed.operators import access, clusters, discovery, maps, outlines
from shopshed.plans.data import Data
from shopshed.session import run_concurrently
from shopshed.sources.inputs import read_outlines


def nearest_stores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find the three nearest stores within two kilometres of each block."""
    data = Data(spark, data_dir, out_dir)
    return access.nearest_stores(data.clean_blocks, data.stores)


def underserved_zones(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute how much of each zone's spending comes from blocks with no store within walking distance."""
    data = Data(spark, data_dir, out_dir)
    return access.find_underserved_zones(data.clean_blocks, data.stores)


def underserved_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster neighbouring blocks that have no store within walking distance."""
    data = Data(spark, data_dir, out_dir)
    return clusters.cluster_blocks(
        access.find_unserved_blocks(data.clean_blocks, data.stores, extent=data.blocks)
    )


def reconcile_store_links(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check known store-zone links against proximity to find missing or implausibly distant links."""
    data = Data(spark, data_dir, out_dir)
    blocks, links = data.blocks_and_links()
    return access.reconcile_store_links(blocks, data.stores, links)


def locate_stores_in_zones(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find the zones that contain each store, and report zones with missing or invalid outlines."""
    data = Data(spark, data_dir, out_dir)
    stores = data.stores
    zone_outlines = maps.parse_outlines(read_outlines(spark, data_dir))
    errors = data.workspace.problems("zone_outlines")
    located_stores, _ = run_concurrently(
        spark,
        lambda: maps.locate_stores(stores, zone_outlines),
        lambda: errors.overwrite(maps.find_outline_errors(zone_outlines)),
    )
    return located_stores


def demand_grid(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate spending and sales area on nested map grids, for supply and demand heat maps."""
    data = Data(spark, data_dir, out_dir)
    return maps.build_demand_grid(data.clean_blocks, data.stores)


def trade_area_outlines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Dissolve each site's zones into a single outline, clipping partial zones to the blocks in the block filter."""
    data = Data(spark, data_dir, out_dir).open("blocks", "sites", "block_filter")
    zones, zone_outlines = run_concurrently(
        spark,
        lambda: discovery.reached_zones(data.blocks, data.saved("sites")),
        lambda: maps.parse_outlines(read_outlines(spark, data_dir)),
    )
    return outlines.build_trade_area_outlines(
        zones, zone_outlines, data.blocks, data.saved("block_filter")
    )
