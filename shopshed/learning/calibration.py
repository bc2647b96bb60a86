"""Calibrate the gravity model's store factors and distance exponent against observed purchases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    exp,
    isnotnull,
    least,
    lit,
    ln,
    pmod,
    row_number,
    sort_array,
    struct,
    try_divide,
    xxhash64,
)

from shopshed.functions.numbers import coalesce_zero
from shopshed.operators import joins
from shopshed.operators.joins import (
    LookupJoin,
    fan_out_join,
    fits_broadcast,
    with_surrogate_key,
    with_group_totals,
)
from shopshed.operators.market import Market, with_pull
from shopshed.operators.receipts import purchases
from shopshed.operators.scenarios import filter_by_zones
from shopshed.operators.search import find_min_passing_value
from shopshed.partitioning import prepare_for_skew_join, get_max_parallelism
from shopshed.sources.scratch import materialize

EXPONENT_RANGE = (0.0, 5.0)
EXPONENT_PRECISION = 5e-4
PAIRS_PER_ZONE_SLICE = 250_000


def build_choice_sets(market: Market, receipts: DataFrame) -> DataFrame:
    """Return the block-store pairs for blocks with at least one purchase from a store that serves them.

    ``chosen`` is the pair's purchase count, ``bought`` the block's purchase count, and ``stores`` the block's pair count.
    """
    purchase_counts = materialize(
        purchases(receipts).groupBy("block_id", "store").agg(count("*").alias("chosen"))
    )
    customer_blocks = market.blocks.join(
        purchase_counts.select("block_id").distinct(), "block_id", "left_semi"
    )
    pairs = materialize(
        with_pull(fan_out_join(customer_blocks, market.offers, ["zone_id"]))
        .join(purchase_counts, ["block_id", "store"], "left")
        .select(
            "block_no", "zone_id", "city", "store", "factor", "distance_m", "chosen"
        )
        .fillna(0, "chosen")
    )
    return with_group_totals(
        pairs, ["block_no"], bought=col("chosen"), stores=lit(1)
    ).where(col("bought") > 0)


class ChoiceSets:
    """Cached block-store pairs for recomputing expected purchases as store factors change.

    Pairs are partitioned by ``patch``: a zone, or a hash bucket of a large zone. Factors too large to broadcast are
    joined as one array per patch, covering only its stores, so the pairs are not reshuffled. Block totals use a
    shuffle only if some block has too many stores for a single task.
    """

    def __init__(self, choice_pairs: DataFrame, stores: DataFrame) -> None:
        self.is_crowded = not choice_pairs.where(
            col("stores") > joins.MAX_WINDOW_ROWS
        ).isEmpty()
        slice_counts = prepare_for_skew_join(
            choice_pairs.groupBy("zone_id").agg(
                ceil(count("*") / PAIRS_PER_ZONE_SLICE).alias("slices")
            )
        )
        partition_key = struct(
            "zone_id", pmod(xxhash64("block_no"), col("slices")).alias("slice")
        ).alias("patch")
        pairs = choice_pairs.join(stores, "store").join(slice_counts, "zone_id")
        pairs = pairs.select(
            partition_key, "block_no", "store_no", "distance_m", "bought"
        )
        self.seats = None
        if not self.is_crowded:
            pairs = pairs.repartition(
                get_max_parallelism(choice_pairs.sparkSession), "patch"
            )
            # All blocks in a patch share the same stores, so a store's index (``seat``) is the same in every block.
            store_index = row_number().over(
                Window.partitionBy("block_no", "patch").orderBy("store_no")
            )
            pairs = pairs.withColumn("seat", store_index)
        self.pairs = pairs.persist()
        if not self.is_crowded and not fits_broadcast(stores):
            self.seats = materialize(
                self.pairs.select("patch", "seat", "store_no").distinct()
            )

    def expected(self, factors: DataFrame) -> DataFrame:
        """Return ``store_no``, ``factor`` and ``expected`` purchases for each store under the given factors."""
        if self.seats is None:
            store_factors = factors.select("store_no", "factor")
            pairs = self.pairs.join(
                store_factors if self.is_crowded else broadcast(store_factors),
                "store_no",
            )
        else:
            factor_array = sort_array(collect_list(struct("seat", "factor")))[
                "factor"
            ].alias("factors")
            patch_factors = (
                self.seats.join(factors, "store_no").groupBy("patch").agg(factor_array)
            )
            pairs = self.pairs.join(patch_factors.hint("shuffle_hash"), "patch")
            pairs = pairs.withColumn("factor", element_at("factors", col("seat")))
        attraction = col("factor") / col("distance_m")
        if self.is_crowded:
            pairs = with_group_totals(pairs, ["block_no"], total_pull=attraction)
        else:
            pairs = pairs.withColumn(
                "total_pull",
                F.sum(attraction).over(Window.partitionBy("block_no", "patch")),
            )
        expected = F.sum(col("bought") * try_divide(attraction, "total_pull")).alias(
            "expected"
        )
        return pairs.groupBy("store_no", "factor").agg(expected)


def calibrate_store_factors(
    market: Market, receipts: DataFrame, num_iterations: int = 20
) -> DataFrame:
    """Iteratively scale each store's factor by its ratio of observed to expected purchases, with add-one smoothing.

    Each iteration scans the cached pairs and shuffles only factors and sums. A store with no nearby customers has
    zero expected purchases and keeps its default factor.
    """
    choice_pairs = materialize(build_choice_sets(market, receipts))
    stores = with_surrogate_key(
        choice_pairs.groupBy("store", "factor").agg(F.sum("chosen").alias("observed")),
        "store_no",
    )
    choice_sets = ChoiceSets(choice_pairs, stores)
    factors = stores
    observed = stores.drop("factor")
    updated_factor = (
        col("factor") * ((col("observed") + 1) / (col("expected") + 1))
    ).alias("factor")
    try:
        for _ in range(num_iterations):
            factors = materialize(
                choice_sets.expected(factors)
                .join(observed, "store_no")
                .select("store_no", updated_factor)
            )
        calibrated = materialize(
            choice_sets.expected(factors).join(observed, "store_no")
        )
    finally:
        choice_sets.pairs.unpersist()
    default_factors = (
        filter_by_zones(market.offers, market.blocks)
        .select("store", col("factor").alias("default_factor"))
        .distinct()
    )
    return default_factors.join(calibrated, "store", "left").select(
        "store",
        "default_factor",
        coalesce_zero("observed").alias("observed"),
        coalesce("factor", "default_factor").alias("balanced_factor"),
        coalesce_zero("expected").alias("expected"),
    )


def fit_distance_decay(
    market: Market, receipts: DataFrame, num_probes: int = 12
) -> DataFrame:
    """Estimate each city's distance exponent by maximum likelihood.

    The log-likelihood is concave in the exponent, so the optimum is where its slope stops being positive, that is,
    where the expected log distance travelled no longer exceeds the observed log distance.
    """
    choice_pairs = materialize(
        build_choice_sets(market, receipts)
        .where(isnotnull("city") & (col("stores") > 1))
        .select(
            "city",
            "block_no",
            "chosen",
            ln("factor").alias("log_factor"),
            ln("distance_m").alias("log_m"),
        )
    )
    purchase_count = col("chosen")
    log_distance = col("log_m")
    city_lookup = LookupJoin(choice_pairs, "city")

    def log_attraction(exponent: Column) -> Column:
        return col("log_factor") - exponent * log_distance

    def block_slope(exponent: Column) -> Column:
        attraction = exp(log_attraction(exponent))
        return F.sum(purchase_count) * try_divide(
            F.sum(attraction * log_distance), F.sum(attraction)
        ) - F.sum(purchase_count * log_distance)

    def block_log_likelihood(exponent: Column) -> Column:
        return F.sum(purchase_count * log_attraction(exponent)) - F.sum(
            purchase_count
        ) * ln(F.sum(exp(log_attraction(exponent))))

    def aggregate_by_city(
        city_params: DataFrame, block_aggs: dict[str, Column]
    ) -> DataFrame:
        block_groups = city_lookup.join(choice_pairs, city_params).groupBy(
            "block_no", "city"
        )
        block_totals = block_groups.agg(
            *(expr.alias(name) for name, expr in block_aggs.items())
        )
        return block_totals.groupBy("city").agg(
            *(F.sum(name).alias(name) for name in block_aggs)
        )

    slopes = {
        f"slope_{index}": block_slope(col("probes")[index])
        for index in range(num_probes)
    }
    passed = array(*(col(name) <= 0 for name in slopes)).alias("passed")

    def check_slopes_non_positive(city_probes: DataFrame) -> DataFrame:
        return aggregate_by_city(city_probes, slopes).select("city", passed)

    min_exponent, max_exponent = EXPONENT_RANGE
    cities = materialize(choice_pairs.select("city").distinct())
    optima = find_min_passing_value(
        cities,
        check_slopes_non_positive,
        min_exponent,
        max_exponent,
        EXPONENT_PRECISION,
        num_probes,
    )
    exponent = least("crossing", lit(max_exponent)).alias("exponent")
    exponents = materialize(
        cities.join(optima, "city", "left").select("city", exponent)
    )
    metrics = {
        "choices": F.sum(purchase_count),
        "log_likelihood": block_log_likelihood(col("exponent")),
        "baseline_log_likelihood": block_log_likelihood(lit(1.0)),
    }
    fitted = aggregate_by_city(exponents, metrics).join(exponents, "city")
    return fitted.select(
        "city", "choices", "exponent", "log_likelihood", "baseline_log_likelihood"
    )
