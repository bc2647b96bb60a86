"""Intermediate gravity model steps, from a saved scenario to its zone report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shopshed.functions.geo import DEFAULT_POINT, STORE_POINT, distance_m, metres_to_km
from shopshed.functions.numbers import round_half_away
from shopshed.functions.text import zone_label
from shopshed.operators import gravity, reports, scenarios
from shopshed.operators.gravity import BASELINE_VARIANT, Allocation
from shopshed.operators.scenarios import (
    SCENARIO_STORE_KEY,
    SCENARIO_ZONE_KEY,
    SCENARIO_ZONE_STORE_KEY,
)
from shopshed.plans.data import Data

PAIR_KEY = [*SCENARIO_ZONE_KEY, "block_id", "store"]


def _build_allocation(spark: SparkSession, data_dir: str) -> Allocation:
    return Allocation.of(Data(spark, data_dir).scenarios())


def _build_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = _build_allocation(spark, data_dir).pairs.where("has_id")
    return pairs.withColumnsRenamed(
        {BASELINE_VARIANT.pull: "pull", BASELINE_VARIANT.total: "total_pull"}
    )


def _resolve_weighted_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    data = Data(spark, data_dir).open("stores", "sites", "weights", "factors")
    store_names = scenarios.get_weighted_stores(data["weights"])
    return scenarios.resolve_stores(
        store_names, data.stores, data.sites, data["factors"]
    )


def min_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum weight per scenario, zone and store."""
    return scenarios.min_weights(Data(spark, data_dir)["weights"])


def listed_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the block rows listed in each scenario's block filter."""
    data = Data(spark, data_dir)
    return scenarios.listed_blocks(data["blocks"], data["block_filter"])


def partial_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zones restricted by each scenario's block filter."""
    return scenarios.partial_zones(listed_blocks(spark, data_dir))


def zone_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report label for each scenario and zone."""
    zones = scenarios.get_weighted_zones(Data(spark, data_dir)["weights"])
    areas = scenarios.assign_areas(zones, listed_blocks(spark, data_dir))
    return areas.select(*SCENARIO_ZONE_KEY, zone_label().alias("zone_label"))


def area_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scenario's blocks: all blocks in its unfiltered zones, plus those listed in its block filter."""
    partial_zone_blocks = listed_blocks(spark, data_dir).withColumn(
        "is_partial", lit(True)
    )
    return whole_zone_blocks(spark, data_dir).unionByName(partial_zone_blocks)


def whole_zone_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the blocks in each scenario's unfiltered zones."""
    data = Data(spark, data_dir)
    return scenarios.get_effective_blocks(
        data["blocks"], data["weights"], data["block_filter"]
    ).where("NOT is_partial")


def stores_in_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store name in a scenario's weights and whether it resolves to a store in that scenario."""
    return _resolve_weighted_stores(spark, data_dir).select(
        *SCENARIO_STORE_KEY, "is_known"
    )


def rival_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scenario's existing stores, excluding the one its candidate replaces."""
    return (
        _resolve_weighted_stores(spark, data_dir)
        .where("is_known AND NOT is_candidate")
        .select(*SCENARIO_STORE_KEY, *DEFAULT_POINT)
    )


def stores_with_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scenario's competitors and its candidate, without reporting conflicts."""
    data = Data(spark, data_dir)
    return scenarios.scenario_stores(
        data.stores, data.sites, data["weights"], data["factors"]
    ).drop("factor")


def scenario_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the factor, if any, for each scenario and weighted store."""
    return _resolve_weighted_stores(spark, data_dir).select(
        *SCENARIO_STORE_KEY, "factor"
    )


def effective_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each offer's attractiveness, both unrounded for the model and rounded for reports."""
    offers = scenarios.build_weighted_offers(Data(spark, data_dir).scenarios())
    unrounded = offers.select(
        *SCENARIO_ZONE_STORE_KEY,
        (col("factor") * col("weight")).alias("attractiveness"),
    )
    return unrounded.withColumn(
        "effective_factor", round_half_away("attractiveness", 2)
    )


def block_store_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each block with every store available to its zone. This and the next steps include failed scenarios."""
    return _build_pairs(spark, data_dir).select(
        *PAIR_KEY, "spend", "factor", "weight", "distance_m"
    )


def pair_pulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pull (gravity model attraction) for each block-store pair."""
    return _build_pairs(spark, data_dir).select(*PAIR_KEY, "pull")


def total_pull(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total pull per scenario and block ID."""
    return (
        _build_pairs(spark, data_dir)
        .groupBy("scenario_id", "block_id")
        .agg(F.sum("pull").alias("total_pull"))
    )


def pulls_with_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each block-store pair's pull and the total used to normalize it."""
    return _build_pairs(spark, data_dir).select(*PAIR_KEY, "pull", "total_pull")


def pair_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount of each block's spend captured by each store."""
    return _build_pairs(spark, data_dir).select(*PAIR_KEY, "spend", "capture")


def zone_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the captured spend summed by scenario, zone and store."""
    return _build_allocation(spark, data_dir).outcomes.select(
        *SCENARIO_ZONE_STORE_KEY, "capture"
    )


def zone_store_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance in metres from each store to the centroid of the zone's included blocks."""
    outcomes = _build_allocation(spark, data_dir).outcomes
    return outcomes.select(
        *SCENARIO_ZONE_STORE_KEY,
        distance_m(DEFAULT_POINT, STORE_POINT).alias("distance_m"),
    )


def zone_store_kilometres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone-store distance in metres and as reported in kilometres."""
    return zone_store_distance(spark, data_dir).withColumn(
        "distance_km", metres_to_km("distance_m")
    )


def described_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zone capture for valid scenarios, enriched with label, distance, area and effective factor."""
    return gravity.compute_demand_capture(_build_allocation(spark, data_dir))


def capture_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sort order of each scenario's capture rows."""
    return reports.with_capture_order(
        described_capture(spark, data_dir).select(
            *SCENARIO_ZONE_STORE_KEY, "distance_km"
        )
    )


def zone_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total sales area and capture across all stores, per scenario and zone."""
    return reports.compute_zone_totals(described_capture(spark, data_dir))


def zone_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's share of the zone's total sales area and capture."""
    shares = reports.with_zone_shares(described_capture(spark, data_dir))
    return shares.select(
        *SCENARIO_ZONE_STORE_KEY, "total_sales_area", "area_share", "capture_share"
    )


def tag_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the capture rows that belong to the candidate store."""
    tagged = reports.tag_candidate(
        described_capture(spark, data_dir), Data(spark, data_dir).sites
    )
    return tagged.select(*SCENARIO_ZONE_STORE_KEY, "is_candidate", "distance_km")


def candidate_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sort order of the stores within each report zone, with the candidate first."""
    return reports.with_candidate_first_order(tag_candidate(spark, data_dir))
