"""Compute initial capture estimates for sites that have no analyst input.

All sites in a zone have the same competitors, so the competitors' gravity pulls on each block, and their sum, are
computed once and reused. Only the candidate's pull and the division and rounding of each amount are computed per site.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    least,
    lit,
    pmod,
    posexplode_outer,
    try_divide,
    when,
    xxhash64,
)

from shopshed.functions.geo import (
    DEFAULT_POINT,
    SITE_POINT,
    STORE_POINT,
    Point,
    distance_m,
    alias_coordinates,
)
from shopshed.functions.numbers import (
    coalesce_zero,
    round_half_away,
    rounded_sum_or_zero,
)
from shopshed.operators.cleaning import drop_null_rows, join_links_to_stores
from shopshed.operators.discovery import reached_zones
from shopshed.operators.gravity import (
    find_block_errors,
    get_first_invalid_blocks,
    gravity_pull,
)
from shopshed.operators.joins import (
    fan_out_join,
    fits_broadcast,
    with_surrogate_key,
    with_group_totals,
)
from shopshed.operators.scenarios import (
    SCENARIO_ZONE_KEY,
    deduplicate_blocks,
    filter_by_zones,
    find_duplicate_ids,
)
from shopshed.partitioning import prepare_for_skew_join, select_distinct_keys
from shopshed.session import run_concurrently
from shopshed.sources.scratch import materialize

# A block's competitor pulls are chunked into arrays of about this length, to bound row size in zones with many stores.
PULLS_PER_CHUNK = 256


class ScreeningModel:
    """Gravity model that scores each site as an unnamed candidate with factor 1 against the stores linked to its zones."""

    def __init__(
        self,
        blocks: DataFrame,
        stores: DataFrame,
        store_zones: DataFrame,
        sites: DataFrame,
    ) -> None:
        sites = materialize(sites)
        site_coords = sites.select("scenario_id", *alias_coordinates(SITE_POINT))
        self.visits = with_surrogate_key(
            reached_zones(blocks, sites).join(site_coords, "scenario_id"), "visit_no"
        )
        zones, blocks = materialize(
            select_distinct_keys(self.visits, "zone_id")
        ), drop_null_rows(blocks, "block_id")
        # The later join with the links also drops other zones' blocks, so prefilter only if it needs no shuffle.
        if fits_broadcast(zones):
            blocks = blocks.join(broadcast(zones), "zone_id", "left_semi")
        links = filter_by_zones(join_links_to_stores(store_zones, stores), zones)
        blocks, links = run_concurrently(
            sites.sparkSession,
            lambda: with_surrogate_key(
                deduplicate_blocks(
                    blocks, materialize(find_duplicate_ids(blocks))
                ).drop("city"),
                "block_no",
            ),
            lambda: materialize(
                links.select(
                    "zone_id", "store", *alias_coordinates(STORE_POINT), "factor"
                )
            ),
        )
        self.competitors = prepare_for_skew_join(
            links.groupBy("zone_id").agg(count("*").alias("competitors"))
        )
        links = zones.join(links.join(self.competitors, "zone_id"), "zone_id", "left")
        self.bundles = materialize(_compute_competitor_pulls(blocks, links))
        self.outcomes = materialize(self._outcomes())
        self.failed = select_distinct_keys(self.outcomes.where("fails"), "scenario_id")

    def zones(self) -> DataFrame:
        """Return the competitor count, candidate capture and competitor capture per successful scenario and zone."""
        valid_outcomes = self.outcomes.join(
            self.failed, "scenario_id", "left_anti"
        ).join(self.competitors, "zone_id", "left")
        competitor_count = coalesce_zero("competitors").alias("competitors")
        return valid_outcomes.select(
            *SCENARIO_ZONE_KEY,
            competitor_count,
            "candidate_capture",
            "competitor_capture",
        )

    def failures(self) -> DataFrame:
        """Return failure reasons: ``scenario_id``, ``problem`` and the smallest affected ``block_id``."""
        failed_site_zones = materialize(
            self.visits.join(self.failed, "scenario_id", "left_semi")
        )
        return get_first_invalid_blocks(
            find_block_errors(self._contests(failed_site_zones))
        )

    def _contests(self, site_zones: DataFrame) -> DataFrame:
        """Join pull chunks to sites by zone, computing ``own_pull`` and each block's ``total`` pull and ``nearest_m``."""

        def join_sites(chunks: DataFrame) -> DataFrame:
            pairs = _with_distance(
                fan_out_join(chunks, site_zones, ["zone_id"]), SITE_POINT
            )
            candidate_pull = gravity_pull(lit(1.0), lit(1.0), "distance_m")
            return pairs.withColumns(
                {
                    "own_pull": candidate_pull,
                    "nearest_m": least("nearest_m", "distance_m"),
                }
            )

        row_total = coalesce(
            col("own_pull") + col("rival_pull"), "own_pull", "rival_pull"
        )
        unique_id_pairs = join_sites(self.bundles.where("NOT shares_id")).withColumn(
            "total", row_total
        )
        duplicate_id_pairs = join_sites(self.bundles.where("shares_id"))
        duplicates_with_totals = with_group_totals(
            duplicate_id_pairs,
            ["scenario_id", "block_id"],
            total=when(col("is_first"), row_total),
        )
        return unique_id_pairs.unionByName(duplicates_with_totals)

    def _outcomes(self) -> DataFrame:
        def allocate_spend(pull_col: str) -> Column:
            return round_half_away(try_divide(col("spend") * col(pull_col), "total"), 2)

        is_first_block_row = col("is_first") & (coalesce_zero("place") == 0)
        return (
            self._contests(self.visits)
            .select("*", posexplode_outer("pulls").alias("place", "pull"))
            .groupBy("visit_no")
            .agg(
                rounded_sum_or_zero(
                    when(is_first_block_row, allocate_spend("own_pull"))
                ).alias("candidate_capture"),
                rounded_sum_or_zero(allocate_spend("pull")).alias("competitor_capture"),
                (count_if((col("nearest_m") == 0) | (col("total") == 0)) > 0).alias(
                    "fails"
                ),
            )
            .join(self.visits.select("visit_no", *SCENARIO_ZONE_KEY), "visit_no")
        )


def _with_distance(pairs: DataFrame, store_cols: Point) -> DataFrame:
    pairs_with_distance = pairs.withColumn(
        "distance_m", distance_m(DEFAULT_POINT, store_cols)
    )
    return pairs_with_distance.withColumn(
        "distance_m", round_half_away("distance_m", 2)
    )


def _compute_competitor_pulls(blocks: DataFrame, links: DataFrame) -> DataFrame:
    """Return one row per block row and chunk of competitor ``pulls``.

    ``rival_pull`` is the block's total competitor pull and ``nearest_m`` is the distance to its nearest competitor.
    One chunk per block is flagged ``is_first``. A zone without competitors needs a placeholder link with null
    store columns, which produces an empty chunk.
    """
    chunk_id = pmod(
        xxhash64("store"), ceil(col("competitors") / PULLS_PER_CHUNK)
    ).alias("bundle")
    pairs = _with_distance(
        fan_out_join(
            blocks,
            links.select("zone_id", *STORE_POINT, "factor", chunk_id),
            ["zone_id"],
        ),
        STORE_POINT,
    )
    chunks = (
        pairs.withColumn("pull", gravity_pull("factor", lit(1.0), "distance_m"))
        .groupBy(*blocks.columns, "bundle")
        .agg(
            collect_list("pull").alias("pulls"),
            F.sum("pull").alias("pull"),
            F.min("distance_m").alias("metres"),
        )
    )
    # Including zone_id in the keys lets the aggregation and the window reuse the join's partitioning.
    block_window = Window.partitionBy("zone_id", "block_no")
    totals = {
        "rival_pull": F.sum("pull").over(block_window),
        "nearest_m": F.min("metres").over(block_window),
        "is_first": col("bundle").eqNullSafe(F.min("bundle").over(block_window)),
    }
    return chunks.withColumns(totals).drop("bundle", "pull", "metres", "block_no")
