"""Process receipts and backtest the model against observed purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit

from shopshed.functions.numbers import coalesce_zero
from shopshed.functions.text import utc_month
from shopshed.operators.cleaning import first_matching_reason
from shopshed.operators.joins import with_group_totals
from shopshed.operators.market import Market, compute_market_capture
from shopshed.partitioning import select_distinct_keys
from shopshed.sources.scratch import materialize

MONTHLY_KEY = ["month_start", "zone_id", "store"]
TAKINGS_SCHEMA = "month_start date, zone_id string, store string, receipt_count bigint, takings double, batch_no bigint"


def purchases(receipts: DataFrame) -> DataFrame:
    """Return receipts with a positive amount, deduplicated after dropping ``paid_at``."""
    return receipts.where(col("amount") > 0).drop("paid_at").distinct()


def backtest_capture(market: Market, receipts: DataFrame) -> DataFrame:
    """Compare each store's modelled share of a zone with its observed share of residents' purchases."""
    observed = (
        purchases(receipts)
        .join(market.blocks.select("block_id", "zone_id"), "block_id")
        .groupBy("zone_id", "store")
        .agg(count("*").alias("purchases"), F.sum("amount").alias("paid"))
        .join(market.stores, "store", "left_semi")
    )
    joined = materialize(
        compute_market_capture(market).join(observed, ["zone_id", "store"], "full")
    )
    return (
        with_group_totals(
            joined, ["zone_id"], zone_capture=col("capture"), zone_paid=col("paid")
        )
        .where((col("zone_capture") > 0) & (col("zone_paid") > 0))
        .select(
            "zone_id",
            "store",
            coalesce_zero("purchases").alias("purchases"),
            (coalesce_zero("capture") / col("zone_capture")).alias("model_share"),
            (coalesce_zero("paid") / col("zone_paid")).alias("observed_share"),
        )
    )


def enrich_receipts(
    receipts: DataFrame, clean_blocks: DataFrame, stores: DataFrame
) -> DataFrame:
    """Add the shopper's ``zone_id``, and a rejection ``reason`` for invalid receipts."""
    rejection_reason = first_matching_reason(
        no_amount=isnull("amount"),
        unknown_block=isnull("zone_id"),
        unknown_store=isnull("is_known"),
    )
    return (
        receipts.join(clean_blocks.select("block_id", "zone_id"), "block_id", "left")
        .join(stores.select("store", lit(True).alias("is_known")), "store", "left")
        .select(*receipts.columns, "zone_id", rejection_reason)
    )


def compute_takings_updates(
    existing_takings: DataFrame, enriched_receipts: DataFrame, batch_no: int
) -> DataFrame:
    """Return the monthly rows to upsert for a batch of new receipts. Takings are unrounded and net of refunds.

    Each row records the last batch applied to it, so replaying that batch is idempotent.
    """
    valid_receipts = enriched_receipts.where(isnull("reason")).select(
        utc_month("paid_at").alias("month_start"),
        "zone_id",
        "store",
        lit(1).alias("receipt_count"),
        col("amount").alias("takings"),
    )
    return (
        existing_takings.join(
            select_distinct_keys(valid_receipts, *MONTHLY_KEY), MONTHLY_KEY, "left_semi"
        )
        .unionByName(valid_receipts, allowMissingColumns=True)
        .groupBy(*MONTHLY_KEY)
        .agg(
            *(F.sum(name).alias(name) for name in ("receipt_count", "takings")),
            F.max("batch_no").alias("batch_no"),
        )
        .where(~col("batch_no").eqNullSafe(batch_no))
        .withColumn("batch_no", lit(batch_no).cast("bigint"))
    )
