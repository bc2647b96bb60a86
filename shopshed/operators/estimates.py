"""Approximate aggregations. Sketches are fixed-size and mergeable, so large groups cost no more than small ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    xxhash64,
)

from shopshed.functions.geo import (
    DEFAULT_POINT,
    STORE_POINT,
    distance_m,
    has_coordinates,
    alias_coordinates,
)
from shopshed.operators.cleaning import drop_null_rows
from shopshed.operators.discovery import filter_nonblank_formats, find_walkable_pairs
from shopshed.operators.receipts import purchases
from shopshed.sources.scratch import materialize

# 2^14 registers give distinct counts a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
# A quantile's rank error is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 2_000
SPEND_PERCENTILES = (10, 25, 50, 75, 90, 99)


def estimate_format_reach(blocks: DataFrame, stores: DataFrame) -> DataFrame:
    """Estimate the distinct block ids within walking distance of each format, by city and overall (null city)."""
    pairs = find_walkable_pairs(
        drop_null_rows(blocks, "block_id"), filter_nonblank_formats(stores)
    )
    # Hash the ids first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("block_id"), HLL_LG_CONFIG_K).alias("sketch")
    by_city = materialize(pairs.groupBy("store_format", "city").agg(sketch))
    overall = by_city.groupBy("store_format").agg(
        hll_union_agg("sketch").alias("sketch")
    )
    combined = by_city.unionByName(overall, allowMissingColumns=True)
    return combined.select(
        "store_format", "city", hll_sketch_estimate("sketch").alias("reached_blocks")
    )


def estimate_spend_quantiles(
    clean_blocks: DataFrame, percentiles: Sequence[int] = SPEND_PERCENTILES
) -> DataFrame:
    """Estimate percentiles of block spend per city. Results are observed values, not interpolated."""
    quantiles = percentile_approx(
        "spend", [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    return (
        drop_null_rows(clean_blocks, "city", "spend")
        .groupBy("city")
        .agg(
            count("*").alias("block_count"),
            lit(list(percentiles)).alias("pct"),
            quantiles.alias("spend"),
        )
        .select("city", "block_count", inline(arrays_zip("pct", "spend")))
        .select("city", "pct", "block_count", "spend")
    )


def estimate_travel_distance(
    receipts: DataFrame, clean_blocks: DataFrame, stores: DataFrame
) -> DataFrame:
    """Estimate each store's median and 80th percentile travel distance, and its distinct shopper count."""
    distance_quantiles = percentile_approx(
        distance_m(DEFAULT_POINT, STORE_POINT), [0.5, 0.8], QUANTILE_ACCURACY
    )
    return (
        purchases(receipts)
        .join(clean_blocks.select("block_id", "lon", "lat"), "block_id")
        .join(
            stores.where(has_coordinates()).select(
                "store", *alias_coordinates(STORE_POINT)
            ),
            "store",
        )
        .groupBy("store")
        .agg(
            count("*").alias("purchases"),
            distance_quantiles[0].alias("median_m"),
            distance_quantiles[1].alias("p80_m"),
            hll_sketch_estimate(hll_sketch_agg("card_id", HLL_LG_CONFIG_K)).alias(
                "shoppers"
            ),
        )
    )
