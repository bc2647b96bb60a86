"""Intermediate discovery steps, from a site to its trade zones and competitors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopshed.functions.numbers import truncate
from shopshed.operators import discovery, zone_index
from shopshed.operators.joins import bucketed_join
from shopshed.operators.scenarios import SCENARIO_STORE_KEY, SCENARIO_ZONE_KEY
from shopshed.plans.atlas import DerivedTables
from shopshed.plans.data import Data
from shopshed.plans.discovery import Discovery
from shopshed.session import run_concurrently
from shopshed.sources.scratch import materialize


def _find_zones(data: Data) -> DataFrame:
    return materialize(discovery.reached_zones(data["blocks"], data.sites))


def _find_competitors(data: Data) -> DataFrame:
    return discovery.find_competitors(
        _find_zones(data),
        data["blocks"],
        data.stores,
        data["store_zones"],
        data["formats"],
    )


def zone_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all block rows in each site's zones, including those outside the search radius."""
    data = Data(spark, data_dir)
    blocks, zones = run_concurrently(
        spark, DerivedTables(data).blocks_by_zone, lambda: _find_zones(data)
    )
    return bucketed_join(blocks, zones, ["zone_id"]).select(
        *SCENARIO_ZONE_KEY, "block_id", "lon", "lat"
    )


def zone_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's centroid, computed as the mean coordinates of its block rows."""
    return zone_index.get_centroids(
        DerivedTables(Data(spark, data_dir)).zone_index().read()
    )


def zone_site_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unrounded distance in metres from each site to its zone centroids."""
    data = Data(spark, data_dir)
    return discovery.compute_zone_distances(
        _find_zones(data),
        zone_index.get_centroids(DerivedTables(data).zone_index().read()),
        data.sites,
    )


def truncated_zone_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's distance and the truncated value used in the zone list."""
    return zone_site_distance(spark, data_dir).withColumn(
        "truncated_m", truncate("distance_m", 2)
    )


def admitted_nearby_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stores near each site's zones, filtered to the scenario's selected formats."""
    data = Data(spark, data_dir)
    return discovery.filter_by_format(
        discovery.find_nearby_stores(_find_zones(data), data["blocks"], data.stores),
        data["formats"],
    )


def coverage_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the known store-zone links for each site's zones."""
    data = Data(spark, data_dir)
    return discovery.get_coverage_pairs(
        _find_zones(data), data.stores, data["store_zones"]
    )


def linked_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's distinct competitors found through known store-zone links."""
    return coverage_pairs(spark, data_dir).select(*SCENARIO_STORE_KEY).distinct()


def competitor_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of each site's nearby and linked stores."""
    return _find_competitors(Data(spark, data_dir))


def store_site_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance in metres from each site to its competitors."""
    data = Data(spark, data_dir)
    return discovery.compute_store_distances(
        _find_competitors(data), data.stores, data.sites
    )


def competitor_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each site's competitors by distance, which determines the matrix column order."""
    return discovery.rank_by_distance(
        store_site_distance(spark, data_dir), "store", "store_pos"
    )


def default_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the factor sheets without exporting them."""
    return discovery.build_factor_sheet(
        competitor_order(spark, data_dir), Data(spark, data_dir).stores
    )


def coverage_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wide-format coverage matrices without exporting them."""
    data = Data(spark, data_dir)
    return Discovery(data, data.sites).coverage_lines()
