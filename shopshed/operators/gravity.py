"""Gravity model (Huff, 1964): each block's spend is allocated to stores in proportion to their pull.

Block-store pairs are by far the largest relation, so they are neither shuffled nor materialized. Blocks and offers
are partitioned by area, so the task that joins them also sums each block's pull, allocates the spend and
aggregates it per offer. Only the few duplicate block ids need totals computed across partitions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    explode,
    isnotnull,
    try_divide,
    when,
)

from shopshed.functions import ColumnOrName, to_column
from shopshed.functions.geo import (
    DEFAULT_POINT,
    STORE_POINT,
    centroid,
    distance_m,
    metres_to_km,
)
from shopshed.functions.numbers import round_half_away, rounded_sum
from shopshed.functions.text import zone_label
from shopshed.operators.cleaning import drop_null_rows
from shopshed.operators.joins import (
    SaltedJoin,
    fan_out_join,
    with_surrogate_key,
    selective_join,
    with_group_totals,
)
from shopshed.operators.scenarios import (
    AREA_KEY,
    SCENARIO_ZONE_KEY,
    SCENARIO_ZONE_STORE_KEY,
    ScenarioInputs,
    get_area_blocks,
    assign_areas,
    deduplicate_blocks,
    listed_blocks,
    find_duplicate_ids,
    build_weighted_offers,
)
from shopshed.partitioning import select_distinct_keys
from shopshed.session import run_concurrently
from shopshed.sieve import approx_semi_join
from shopshed.sources.scratch import materialize, get_observed_metric

ROWS_PER_ID_THRESHOLD = 8
FAILING_OFFERS_THRESHOLD = 1_000_000


@dataclass(frozen=True, eq=False)
class ModelVariant:
    """Parameters for the pull calculation. Multiple variants are computed as separate columns in one model run.

    ``name`` is the output column that holds the variant's allocated spend.
    """

    name: str
    factor: ColumnOrName = "factor"
    distance_m: ColumnOrName = "distance_m"
    exponent: float = 1.0

    @property
    def pull(self) -> str:
        """Name of the column holding a block-store pair's pull."""
        return f"{self.name}_pull"

    @property
    def total(self) -> str:
        """Name of the column holding the total pull on a pair's block."""
        return f"{self.name}_total"

    @property
    def fails(self) -> str:
        """Name of the column that flags a division by zero in the allocation."""
        return f"{self.name}_fails"


BASELINE_VARIANT = ModelVariant("capture")


def gravity_pull(
    factor: ColumnOrName,
    weight: ColumnOrName,
    distance: ColumnOrName,
    exponent: float = 1.0,
) -> Column:
    """Return ``factor * weight / distance ** exponent``, or null when the distance is zero."""
    return try_divide(
        to_column(factor) * to_column(weight),
        distance if exponent == 1 else F.pow(distance, exponent),
    )


class Allocation:
    """A single run of the gravity model.

    ``blocks`` has the area key, ``block_id``, ``lon``, ``lat``, ``spend`` and, if ids may repeat, ``shares_id``.
    ``offers`` has the area key, ``scenario_id``, ``is_candidate``, ``store_lon``, ``store_lat``, ``factor`` and
    ``weight``. ``extent`` is a block table and a weight table used to detect skewed zones; both should be cheap
    to evaluate. ``max_rows_per_id`` is the maximum row count for any block id, if known.
    With ``single_pass``, blocks are not materialized, provided that their ids are unique.
    """

    def __init__(
        self,
        blocks: DataFrame,
        offers: DataFrame,
        extent: tuple[DataFrame, DataFrame],
        variants: Sequence[ModelVariant] = (),
        max_rows_per_id: float = math.inf,
        single_pass: bool = False,
    ) -> None:
        self.variants = (BASELINE_VARIANT, *variants)
        self._rows_per_id = max_rows_per_id
        key_by_id = single_pass and max_rows_per_id == 1
        self._block = ["block_no", "block_id"] if key_by_id else ["block_no"]
        self.blocks, self.offers, self._tiling = run_concurrently(
            blocks.sparkSession,
            lambda: (
                blocks.withColumn("block_no", F.hash("block_id"))
                if key_by_id
                else with_surrogate_key(blocks, "block_no")
            ),
            lambda: with_surrogate_key(offers, "offer_no"),
            lambda: SaltedJoin(*extent, ["zone_id"], together=["scenario_id"]),
        )

    @classmethod
    def of(
        cls,
        inputs: ScenarioInputs,
        variants: Sequence[ModelVariant] = (),
        offers: DataFrame | None = None,
        single_pass: bool = False,
    ) -> Allocation:
        """Create an allocation from scenario inputs. ``offers`` defaults to ``build_weighted_offers(inputs)``.

        Only zones with weights are in scope, so blocks in other zones are filtered out first.
        """
        blocks = approx_semi_join(inputs.blocks, inputs.weights, "zone_id")

        def materialize_listed() -> DataFrame:
            return materialize(listed_blocks(inputs.blocks, inputs.block_filter))

        def materialize_duplicates() -> DataFrame:
            return materialize(find_duplicate_ids(blocks), most_rows=F.max("count"))

        if inputs.unique_blocks:
            listed = materialize_listed()
            blocks, max_rows_per_id = get_area_blocks(blocks, listed), 1
        else:
            listed, duplicate_ids = run_concurrently(
                blocks.sparkSession, materialize_listed, materialize_duplicates
            )
            flagged = listed.join(duplicate_ids, "block_id", "left").withColumn(
                "shares_id", isnotnull("count")
            )
            blocks = get_area_blocks(
                deduplicate_blocks(blocks, duplicate_ids), flagged.drop("count")
            )
            max_rows_per_id = get_observed_metric(duplicate_ids, "most_rows") or 1
        offers = assign_areas(
            build_weighted_offers(inputs) if offers is None else offers, listed
        )
        return cls(
            blocks,
            offers,
            (inputs.blocks, inputs.weights),
            variants,
            max_rows_per_id,
            single_pass,
        )

    @cached_property
    def pairs(self) -> DataFrame:
        """Block rows joined to every offer in their area, with ``distance_m`` and each variant's columns.

        Includes failed scenarios. Rows with a null block id get a null distance and do not affect the allocation.
        """
        pulls = {variant.total: col(variant.pull) for variant in self.variants}
        may_have_duplicates = "shares_id" in self.blocks.columns
        unique_blocks = (
            self.blocks.where("NOT shares_id") if may_have_duplicates else self.blocks
        )
        pairs = self._with_pulls(
            self._tiling.join(unique_blocks, self.offers, AREA_KEY)
        )
        pairs = self._tiling.with_row_totals(
            pairs, [*self._block, "scenario_id", *AREA_KEY], **pulls
        )
        if may_have_duplicates:
            duplicate_id_pairs = self._pooled(self.blocks.where("shares_id"), pulls)
            pairs = pairs.select(*duplicate_id_pairs.columns).unionByName(
                duplicate_id_pairs
            )
        amounts = {
            v.name: try_divide(col("spend") * col(v.pull), v.total)
            for v in self.variants
        }
        failures = {
            v.fails: (to_column(v.distance_m) == 0) | (col(v.total) == 0)
            for v in self.variants
        }
        return pairs.withColumns(amounts | failures).withColumns(
            {name: round_half_away(name, 2) for name in amounts}
        )

    @cached_property
    def outcomes(self) -> DataFrame:
        """Offers that match at least one non-null block id, with each variant's allocated spend and failure flag.

        ``lon`` and ``lat`` are the area's centroid.
        """
        by_offer = self.pairs.groupBy("offer_no").agg(
            *(
                rounded_sum(variant.name).alias(variant.name)
                for variant in self.variants
            ),
            *(
                (count_if(variant.fails) > 0).alias(variant.fails)
                for variant in self.variants
            ),
            *centroid(),
            F.max("has_id").alias("has_id"),
        )
        outcomes = self.offers.join(by_offer.where("has_id").drop("has_id"), "offer_no")
        return materialize(outcomes, failing=count_if(BASELINE_VARIANT.fails))

    def without_failed(self, df: DataFrame) -> DataFrame:
        """Filter out scenarios that have a store at zero distance from a block, or a block with zero total pull."""
        return df.join(self._failing, "scenario_id", "left_anti")

    def offending_blocks(self) -> DataFrame:
        """Return each ``block_id`` with a ``problem``, by scenario. Recomputes pairs for failed scenarios only."""
        offers = materialize(
            self.offers.join(self._failing, "scenario_id", "left_semi")
        )
        by_block = self._with_pulls(
            selective_join(self.blocks, offers, AREA_KEY)
        ).groupBy("scenario_id", "block_id")
        return find_block_errors(
            by_block.agg(
                F.min("distance_m").alias("nearest_m"),
                F.sum(BASELINE_VARIANT.pull).alias("total"),
            )
        )

    def failures(self) -> DataFrame:
        """Return the failure reasons as ``scenario_id``, ``problem`` and the smallest affected ``block_id``."""
        return get_first_invalid_blocks(self.offending_blocks())

    @property
    def _failing(self) -> DataFrame:
        """Failed scenario ids. If none were observed while writing the outcomes, ``limit(0)`` lets Spark prune joins.

        Small results get a broadcast hint, as Spark would otherwise estimate them at the size of all outcomes and
        shuffle the other side of the join.
        """
        failed_ids = select_distinct_keys(
            self.outcomes.where(BASELINE_VARIANT.fails), "scenario_id"
        )
        failed_offer_count = get_observed_metric(self.outcomes, "failing")
        if not failed_offer_count:
            return failed_ids.limit(0)
        return (
            broadcast(failed_ids)
            if failed_offer_count <= FAILING_OFFERS_THRESHOLD
            else failed_ids
        )

    def _pooled(self, blocks: DataFrame, pulls: dict[str, Column]) -> DataFrame:
        """Build the pairs for duplicate block ids, with pull totals per id. Uses a window only for small groups."""
        group_key = ["scenario_id", "block_id"]
        if self._rows_per_id > ROWS_PER_ID_THRESHOLD or self._tiling.is_crowded:
            return with_group_totals(
                self._with_pulls(fan_out_join(blocks, self.offers, AREA_KEY)),
                group_key,
                **pulls,
            )
        totals = {
            name: F.sum(pull).over(Window.partitionBy(group_key))
            for name, pull in pulls.items()
        }
        return self._with_pulls(
            selective_join(blocks, self.offers, AREA_KEY)
        ).withColumns(totals)

    def _with_pulls(self, pairs: DataFrame) -> DataFrame:
        has_id = isnotnull("block_id")
        pulls = {
            v.pull: gravity_pull(v.factor, "weight", v.distance_m, v.exponent)
            for v in self.variants
        }
        return (
            pairs.withColumns(
                {
                    "has_id": has_id,
                    "distance_m": when(has_id, distance_m(DEFAULT_POINT, STORE_POINT)),
                }
            )
            .withColumn("distance_m", round_half_away("distance_m", 2))
            .withColumns(pulls)
        )


def find_block_errors(blocks: DataFrame) -> DataFrame:
    """Return one row per scenario, block and ``problem``: zero ``nearest_m`` distance or zero ``total`` pull."""
    errors = array(
        when(col("nearest_m") == 0, "zero_distance"),
        when(col("total") == 0, "zero_pull"),
    )
    return drop_null_rows(
        blocks.select("scenario_id", explode(errors).alias("problem"), "block_id")
    )


def get_first_invalid_blocks(block_errors: DataFrame) -> DataFrame:
    """Return the smallest ``block_id`` for each scenario and problem."""
    return block_errors.groupBy("scenario_id", "problem").agg(
        F.min("block_id").alias("block_id")
    )


def block_capture(allocation: Allocation) -> DataFrame:
    """Return the spend each store captures from each block with a non-null id, excluding failed scenarios."""
    pairs = allocation.without_failed(allocation.pairs.where("has_id"))
    return pairs.select(
        *SCENARIO_ZONE_KEY, "block_id", "store", "distance_m", "capture"
    )


def compute_demand_capture(allocation: Allocation) -> DataFrame:
    """Return the spend each store captures per zone, with its distance, sales area and effective factor."""
    return allocation.without_failed(allocation.outcomes).select(
        *SCENARIO_ZONE_STORE_KEY,
        zone_label().alias("zone_label"),
        "is_partial",
        "capture",
        metres_to_km(distance_m(DEFAULT_POINT, STORE_POINT)).alias("distance_km"),
        "sales_area",
        F.round(col("factor") * col("weight"), 2).alias("effective_factor"),
    )
