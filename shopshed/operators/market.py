"""Gravity model for the entire current market, using a weight of 1 for known links and default factors.

Unlike a scenario, the market is computed from clean blocks and cannot fail: distances are clamped to at least one
metre, and amounts are rounded only after aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    greatest,
    inline,
    lit,
    struct,
    try_divide,
)

from shopshed.functions import ColumnOrName
from shopshed.functions.geo import (
    DEFAULT_POINT,
    SITE_POINT,
    STORE_POINT,
    distance_m,
    has_coordinates,
    alias_coordinates,
)
from shopshed.functions.numbers import coalesce_zero, rounded_sum
from shopshed.operators.cleaning import join_links_to_stores
from shopshed.operators.discovery import compute_zone_centroids
from shopshed.operators.joins import SaltedJoin, fan_out_join, with_surrogate_key
from shopshed.operators.ordering import with_row_number
from shopshed.operators.proximity import join_within_radius
from shopshed.operators.scenarios import (
    SCENARIO_STORE_KEY,
    ScenarioInputs,
    build_weighted_offers,
)
from shopshed.partitioning import select_distinct_keys
from shopshed.session import run_concurrently
from shopshed.sources.scratch import materialize, materialize_all, get_observed_metric

# Above this many stores per zone, a block's store-by-store cross product is too large for a single task.
DENSE_ZONE_STORE_THRESHOLD = 100


def clamp_distance(metres: ColumnOrName) -> Column:
    """Clamp a distance to a minimum of one metre."""
    return greatest(metres, lit(1.0))


def filter_active_stores(stores: DataFrame) -> DataFrame:
    """Return the stores that have coordinates and a positive factor."""
    return stores.where(has_coordinates() & (col("factor") > 0))


def with_pull(pairs: DataFrame) -> DataFrame:
    """Add ``distance_m`` and ``pull`` (factor divided by distance) to block-offer pairs."""
    with_distance = pairs.withColumn(
        "distance_m", clamp_distance(distance_m(DEFAULT_POINT, STORE_POINT))
    )
    return with_distance.withColumn("pull", col("factor") / col("distance_m"))


class Market:
    """The valid blocks and the active stores linked to their zones.

    ``extent`` is an optional cheaper table with the same zones, such as the raw blocks, used to detect skewed zones.
    """

    def __init__(
        self,
        blocks: DataFrame,
        stores: DataFrame,
        store_zones: DataFrame,
        extent: DataFrame | None = None,
    ) -> None:
        links = join_links_to_stores(store_zones, filter_active_stores(stores))
        self.stores = stores
        self.blocks, self.offers, self._tiling = run_concurrently(
            blocks.sparkSession,
            lambda: with_surrogate_key(blocks, "block_no"),
            lambda: with_surrogate_key(
                links.select(
                    "zone_id", "store", *alias_coordinates(STORE_POINT), "factor"
                ),
                "offer_no",
            ),
            lambda: SaltedJoin(
                blocks if extent is None else extent,
                store_zones,
                ["zone_id"],
                together=[],
            ),
        )

    def pairs(self) -> DataFrame:
        """Return block-store pairs with ``distance_m`` and ``pull``. All pairs of a block share a partition."""
        return with_pull(self._tiling.join(self.blocks, self.offers, ["zone_id"]))

    def amounts(self) -> DataFrame:
        """Return each pair with its block's ``total_pull`` and the unrounded ``amount`` of spend allocated to it."""
        pairs = self._tiling.with_row_totals(
            self.pairs(), ["block_no", "zone_id"], total_pull=col("pull")
        )
        return pairs.withColumn(
            "amount", try_divide("pull", "total_pull") * coalesce_zero("spend")
        )

    def closures(self) -> DataFrame:
        """Pair each offer (``offer_no``, ``pull``) with each closure (``closed_no``, ``freed``, ``pull_left``) per block.

        A window does this within the block's existing partition. Only the pairs of dense zones are materialized
        and self-joined with ``fan_out_join``.
        """
        remaining_pull = (col("total_pull") - col("pull")).alias("pull_left")
        closure_cols = [
            col("offer_no").alias("closed_no"),
            col("amount").alias("freed"),
            remaining_pull,
        ]
        block_window = Window.partitionBy(
            "block_no", "zone_id", *self._tiling.slice_columns
        )

        def expand_closures(pairs: DataFrame) -> DataFrame:
            collected = pairs.withColumn(
                "closures", collect_list(struct(*closure_cols)).over(block_window)
            )
            return collected.select("offer_no", "pull", inline("closures"))

        amounts = self.amounts()
        dense_zones = materialize(
            self.offers.groupBy("zone_id")
            .count()
            .where(col("count") > DENSE_ZONE_STORE_THRESHOLD)
        )
        if not get_observed_metric(dense_zones):
            return expand_closures(amounts)
        dense_pairs = materialize(
            amounts.join(dense_zones, "zone_id", "left_semi").select(
                "block_no", "pull", *closure_cols
            )
        )
        gaining_offers = dense_pairs.selectExpr(
            "block_no", "closed_no AS offer_no", "pull"
        )
        joined = fan_out_join(gaining_offers, dense_pairs.drop("pull"), ["block_no"])
        return expand_closures(
            amounts.join(dense_zones, "zone_id", "left_anti")
        ).unionByName(joined.drop("block_no"))

    def blocks_with_pull(self) -> DataFrame:
        """Return every block with the total ``existing_pull`` of its stores, or 0 if it has none."""
        columns = ["block_no", "zone_id", "lon", "lat", "spend"]
        served = (
            self.pairs()
            .groupBy(*columns, *self._tiling.slice_columns)
            .agg(F.sum("pull").alias("existing_pull"))
        )
        unserved = self.blocks.join(
            select_distinct_keys(self.offers, "zone_id"), "zone_id", "left_anti"
        )
        unserved = unserved.select(*columns, lit(0.0).alias("existing_pull"))
        return served.select(*unserved.columns).unionByName(unserved)


def compute_market_capture(market: Market) -> DataFrame:
    """Compute the spend that each store captures from each zone it serves."""
    measures = [count("*").alias("block_count"), rounded_sum("amount").alias("capture")]
    totals = market.amounts().groupBy("offer_no").agg(*measures)
    return market.offers.join(totals, "offer_no").select(
        "zone_id", "store", "block_count", "capture"
    )


def compute_closure_diversion(market: Market) -> DataFrame:
    """For each store, compute the spend that each competitor on its blocks would gain if only that store closed.

    The model is not rerun per closure: the closed store's amount on a block is reallocated to the other stores in
    proportion to their pull. Pulls and amounts are computed once and paired by block, so each store pair costs a
    few arithmetic operations and is aggregated immediately. A store's self-pair holds its own revenue.
    """
    # Floating-point cancellation in ``pull_left`` can erase a weak competitor's pull; ``greatest`` restores it.
    gained = col("freed") * try_divide("pull", greatest("pull_left", "pull"))
    measures = {"shared_blocks": lit(1), "freed": col("freed"), "gained": gained}
    store_names = market.offers.select("offer_no", "store")
    flows = materialize(
        market.closures()
        .groupBy("closed_no", "offer_no")
        .agg(*(F.sum(value).alias(name) for name, value in measures.items()))
        .join(store_names.toDF("closed_no", "closed_store"), "closed_no")
        .join(store_names.toDF("offer_no", "gaining_store"), "offer_no")
        .groupBy("closed_store", "gaining_store")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
    is_competitor = col("closed_store") != col("gaining_store")
    revenue = flows.where(~is_competitor).select(
        "closed_store", col("freed").alias("takings")
    )
    return (
        flows.where(is_competitor)
        .join(revenue, "closed_store")
        .withColumns(
            {"gain": F.round("gained", 2), "diversion": try_divide("gained", "takings")}
        )
        .select("closed_store", "gaining_store", "shared_blocks", "gain", "diversion")
    )


def build_planned_offers(inputs: ScenarioInputs) -> DataFrame:
    """Return the active candidate offers, with ``factor`` multiplied by the weight to match market offers."""
    is_active = (
        col("is_candidate")
        & has_coordinates(STORE_POINT)
        & (col("factor") > 0)
        & (col("weight") > 0)
    )
    factor = (col("factor") * col("weight")).alias("factor")
    return (
        build_weighted_offers(inputs)
        .where(is_active)
        .select(*SCENARIO_STORE_KEY, "zone_id", *STORE_POINT, "sales_area", factor)
    )


def simulate_joint_opening(market: Market, planned: DataFrame) -> DataFrame:
    """Compute each new store's capture from the current market if it opens alone and if all new stores open."""
    blocks, openings = materialize_all(
        market.blocks_with_pull(), planned.join(market.stores, "store", "left_anti")
    )
    salted_join = SaltedJoin(blocks, openings, ["zone_id"], together=[])
    pairs = with_pull(salted_join.join(blocks, openings, ["zone_id"]))
    pairs = salted_join.with_row_totals(
        pairs, ["block_no", "zone_id"], new_pull=col("pull")
    )

    def sum_capture(added_pull: str) -> Column:
        return rounded_sum(
            try_divide(
                coalesce_zero("spend") * col("pull"),
                col("existing_pull") + col(added_pull),
            )
        )

    return pairs.groupBy(*SCENARIO_STORE_KEY).agg(
        sum_capture("pull").alias("capture_alone"),
        sum_capture("new_pull").alias("capture_together"),
    )


def rank_zone_opportunities(
    market: Market,
    zone_cities: DataFrame,
    radius_m: float = 1000.0,
    factor: float = 1.0,
) -> DataFrame:
    """Rank the zones in each city by the spend that a standard store at the zone's centroid would capture."""
    blocks, centroids = materialize_all(
        market.blocks_with_pull(), compute_zone_centroids(market.blocks)
    )
    pull = factor / clamp_distance("distance_m")
    amount = coalesce_zero("spend") * pull / (pull + col("existing_pull"))
    estimates = (
        join_within_radius(
            blocks.drop("zone_id"),
            centroids.select("zone_id", *alias_coordinates(SITE_POINT)),
            SITE_POINT,
            radius_m,
        )
        .groupBy("zone_id")
        .agg(count("*").alias("block_count"), rounded_sum(amount).alias("capture"))
    )
    opportunities = (
        centroids.join(zone_cities, "zone_id", "left")
        .join(estimates, "zone_id", "left")
        .fillna(0, ["block_count", "capture"])
        .select("zone_id", "city", "lon", "lat", "block_count", "capture")
    )
    return with_row_number(
        opportunities, ["city"], [desc("capture"), "zone_id"], "city_rank", "bigint"
    )
