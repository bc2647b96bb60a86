"""What-if analysis of candidate sites: ranking, competitor impact and sensitivity."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    desc,
    exp,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    struct,
    transform,
    try_divide,
    when,
)

from shopshed.functions.geo import DEFAULT_POINT, distance_m, alias_coordinates
from shopshed.functions.numbers import (
    coalesce_zero,
    round_half_away,
    rounded_sum,
    rounded_sum_or_zero,
    share_or_null,
)
from shopshed.operators.gravity import BASELINE_VARIANT, Allocation, ModelVariant
from shopshed.operators.joins import LookupJoin, with_surrogate_key
from shopshed.operators.ordering import with_row_number
from shopshed.operators.scenarios import (
    SCENARIO_STORE_KEY,
    ScenarioInputs,
    filter_scenarios,
    build_weighted_offers,
)
from shopshed.operators.search import find_min_passing_value
from shopshed.sources.scratch import materialize

FACTOR_PERCENTAGES = (50, 75, 100, 125, 150, 200)
DECAY_EXPONENTS = (0.5, 1.0, 1.5, 2.0)
MULTIPLIER_RANGE = (0.001, 1000.0)
MULTIPLIER_TOLERANCE = 5e-5


def candidate_value(column_name: str) -> Column:
    """Return the column's value on candidate rows and null on competitor rows."""
    return when(col("is_candidate"), col(column_name))


def compute_site_totals(allocation: Allocation) -> DataFrame:
    """Aggregate to one row per scenario whose baseline succeeds and whose candidate has a capture.

    Each variant adds the candidate's total under the variant's name, the total of all stores as ``scenario_<name>``,
    and a failure flag.
    """
    aggregations = [
        F.max(candidate_value(name)).alias(name) for name in ("store", "sales_area")
    ]
    aggregations.append(count(candidate_value("capture")).alias("zone_count"))
    for variant in allocation.variants:
        aggregations.append(
            rounded_sum(candidate_value(variant.name)).alias(variant.name)
        )
        aggregations.append(rounded_sum(variant.name).alias(f"scenario_{variant.name}"))
        aggregations.append(bool_or(variant.fails).alias(variant.fails))
    totals = allocation.outcomes.groupBy("scenario_id").agg(*aggregations)
    valid_totals = totals.where(~col(BASELINE_VARIANT.fails) & (col("zone_count") > 0))
    return valid_totals.withColumn(
        "capture_share", share_or_null("capture", "scenario_capture")
    )


def with_site_rank(df: DataFrame, *partition_columns: str) -> DataFrame:
    """Add ``site_rank``, ordered by capture descending and then by scenario id."""
    return with_row_number(
        df, partition_columns, [desc("capture"), "scenario_id"], "site_rank", "bigint"
    )


def rank_sites(allocation: Allocation) -> DataFrame:
    """Rank the candidates by captured spend."""
    capture_per_m2 = share_or_null("capture", "sales_area").alias("capture_per_m2")
    columns = [
        *SCENARIO_STORE_KEY,
        "zone_count",
        "capture",
        "scenario_capture",
        "capture_share",
        capture_per_m2,
    ]
    return with_site_rank(compute_site_totals(allocation).select(*columns))


def compute_competitor_impact(inputs: ScenarioInputs) -> DataFrame:
    """Compute each competitor's capture with and without the candidate."""
    without_candidate = ModelVariant(
        "capture_before", factor=when(~col("is_candidate"), col("factor"))
    )
    allocation = Allocation.of(inputs, [without_candidate])
    return (
        filter_scenarios(allocation.outcomes, compute_site_totals(allocation))
        .where(~col("is_candidate") & isnotnull("capture"))
        .groupBy(*SCENARIO_STORE_KEY)
        .agg(
            rounded_sum_or_zero("capture_before").alias("capture_before"),
            rounded_sum("capture").alias("capture_after"),
        )
        .join(inputs.stores, "store")
        .select(*SCENARIO_STORE_KEY, "store_format", "capture_before", "capture_after")
        .withColumn("loss", F.round(col("capture_before") - col("capture_after"), 2))
    )


def compute_relocation_effect(inputs: ScenarioInputs) -> DataFrame:
    """Compare capture at the current and proposed locations for candidates whose name matches an existing store."""
    old_coords = ("old_lon", "old_lat")
    relocations = inputs.sites.join(
        inputs.stores.select("store", *alias_coordinates(old_coords)), "store"
    )
    relocations = materialize(
        relocations.select(
            "scenario_id",
            *old_coords,
            distance_m(DEFAULT_POINT, old_coords).alias("moved_m"),
        )
    )
    inputs = inputs.only(relocations)
    old_distance = when(
        isnotnull("block_id"), round_half_away(distance_m(DEFAULT_POINT, old_coords), 2)
    )
    old_site_variant = ModelVariant(
        "capture_old",
        distance_m=when(col("is_candidate"), old_distance).otherwise(col("distance_m")),
    )
    allocation = Allocation.of(
        inputs,
        [old_site_variant],
        build_weighted_offers(inputs).join(relocations, "scenario_id"),
    )
    capture_old = when(~col(old_site_variant.fails), col("capture_old"))
    return (
        compute_site_totals(allocation)
        .join(relocations, "scenario_id")
        .select(
            *SCENARIO_STORE_KEY,
            "moved_m",
            capture_old.alias("capture_old"),
            col("capture").alias("capture_new"),
        )
        .withColumn("gain", F.round(col("capture_new") - col("capture_old"), 2))
    )


def _run_parameter_sweep(
    inputs: ScenarioInputs, parameter_name: str, variants: dict[float, ModelVariant]
) -> DataFrame:
    """Return one row per scenario and parameter value, excluding rows whose variant fails."""
    result_structs = [
        struct(
            lit(value).alias(parameter_name),
            col(variant.name).alias("capture"),
            share_or_null(variant.name, f"scenario_{variant.name}").alias(
                "capture_share"
            ),
            col(variant.fails).alias("fails"),
        )
        for value, variant in variants.items()
    ]
    totals = compute_site_totals(
        Allocation.of(
            inputs,
            [
                variant
                for variant in variants.values()
                if variant is not BASELINE_VARIANT
            ],
        )
    )
    return (
        totals.select("scenario_id", inline(array(*result_structs)))
        .where("NOT fails")
        .drop("fails")
    )


def compute_factor_sensitivity(
    inputs: ScenarioInputs, percentages: Sequence[int] = FACTOR_PERCENTAGES
) -> DataFrame:
    """Compute each candidate's capture with its factor scaled to each percentage."""

    def make_scaled_variant(pct: int) -> ModelVariant:
        scale = when(col("is_candidate"), pct / 100).otherwise(1.0)
        return (
            BASELINE_VARIANT
            if pct == 100
            else ModelVariant(f"at_{pct}", factor=col("factor") * scale)
        )

    return _run_parameter_sweep(
        inputs, "factor_pct", {pct: make_scaled_variant(pct) for pct in percentages}
    )


def compute_distance_decay_sensitivity(
    inputs: ScenarioInputs, exponents: Sequence[float] = DECAY_EXPONENTS
) -> DataFrame:
    """Rank the candidates under each distance decay exponent."""
    variants = {
        float(exponent): (
            BASELINE_VARIANT
            if exponent == 1
            else ModelVariant(f"decay_{index}", exponent=exponent)
        )
        for index, exponent in enumerate(exponents)
    }
    return with_site_rank(
        _run_parameter_sweep(inputs, "exponent", variants).drop("capture_share"),
        "exponent",
    )


def _contests(allocation: Allocation) -> DataFrame:
    """Sum candidate and competitor pull, raw and spend-weighted, per scenario and block where pull and spend are > 0."""
    pull = col(BASELINE_VARIANT.pull)
    spend = col("spend")
    candidate_pull = when(col("is_candidate") & (pull > 0) & (spend > 0), pull)
    competitor_pull = when(~col("is_candidate") & (pull > 0) & (spend > 0), pull)
    terms = {
        "own": candidate_pull,
        "rival": competitor_pull,
        "own_claim": candidate_pull * spend,
        "rival_claim": competitor_pull * spend,
    }
    sums = [coalesce_zero(F.sum(term)).alias(name) for name, term in terms.items()]
    failure_count = count_if(BASELINE_VARIANT.fails).alias("faults")
    return (
        allocation.pairs.groupBy("scenario_id", "block_id")
        .agg(*sums, failure_count)
        .drop("block_id")
    )


def find_factor_for_target_share(
    allocation: Allocation, target_share: float = 0.4, num_probes: int = 24
) -> DataFrame:
    """Find the smallest factor multiplier at which each candidate captures ``target_share`` of its scenario's spend.

    The pairs are pre-aggregated to four sums per block, so the search only has to scan those.
    """

    def sum_captured_spend(
        weighted_pull: Column, multiplier: Column | float = 1.0
    ) -> Column:
        return F.sum(try_divide(weighted_pull, multiplier * col("own") + col("rival")))

    block_totals = with_surrogate_key(_contests(allocation), "block_no")
    scenario_lookup = LookupJoin(block_totals, "scenario_id")
    candidate_term = col("own_claim")
    competitor_term = col("rival_claim")
    current_share = try_divide(
        sum_captured_spend(candidate_term),
        sum_captured_spend(candidate_term + competitor_term),
    ).alias("current_share")
    is_eligible = ((F.sum("faults") == 0) & (F.max("own") > 0)).alias("takes_part")
    current_shares = materialize(
        block_totals.groupBy("scenario_id")
        .agg(current_share, is_eligible)
        .where("takes_part")
    )

    probe_scales = [col("multipliers")[index] for index in range(num_probes)]
    meets_target = [
        sum_captured_spend(
            (1 - target_share) * scale * candidate_term
            - target_share * competitor_term,
            scale,
        )
        >= 0
        for scale in probe_scales
    ]

    def evaluate_probes(probes: DataFrame) -> DataFrame:
        multipliers = probes.select(
            "scenario_id",
            transform("probes", lambda log_value: exp(log_value)).alias("multipliers"),
        )
        return (
            scenario_lookup.join(block_totals, multipliers)
            .groupBy("scenario_id")
            .agg(array(*meets_target).alias("passed"))
        )

    lower_bound, upper_bound = MULTIPLIER_RANGE
    keys = current_shares.select("scenario_id")
    solutions = find_min_passing_value(
        keys,
        evaluate_probes,
        math.log(lower_bound),
        math.log(upper_bound),
        MULTIPLIER_TOLERANCE,
        num_probes,
    )
    multiplier = least(greatest(exp("crossing"), lit(lower_bound)), lit(upper_bound))
    factors = (
        allocation.offers.where("is_candidate")
        .select("scenario_id", "factor")
        .distinct()
    )
    return (
        current_shares.join(factors, "scenario_id")
        .join(solutions.withColumn("multiplier", multiplier), "scenario_id", "left")
        .withColumn("needed_factor", col("multiplier") * col("factor"))
        .select("scenario_id", "current_share", "multiplier", "needed_factor")
    )
