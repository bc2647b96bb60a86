"""Monthly capture history for candidate sites, based on block revisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    explode,
    isnotnull,
    isnull,
    lag,
    lit,
    max_by,
)

from shopshed.functions.numbers import rounded_sum, share_or_null
from shopshed.functions.text import utc_month
from shopshed.operators.change_logs import build_block_versions
from shopshed.operators.gravity import BASELINE_VARIANT, Allocation
from shopshed.operators.scenarios import (
    SCENARIO_ZONE_KEY,
    ScenarioInputs,
    get_area_blocks,
    listed_blocks,
    partial_zones,
    build_weighted_offers,
    with_area,
)
from shopshed.operators.what_if import candidate_value
from shopshed.partitioning import prepare_for_skew_join
from shopshed.sources.scratch import materialize, materialize_all


def compute_capture_history(inputs: ScenarioInputs, revisions: DataFrame) -> DataFrame:
    """Compute each candidate's month-end capture for every month with a revision. Block ids must be unique.

    The model runs once per block version rather than once per month, because most blocks never change. A zone may
    be partial in only some months, so it is computed as both whole and partial, and each month uses the result
    that applies.
    """
    versions, offers = materialize_all(
        build_block_versions(inputs.blocks, revisions), build_weighted_offers(inputs)
    )
    listed = materialize(listed_blocks(versions, inputs.block_filter))
    partial_offers = offers.join(
        prepare_for_skew_join(partial_zones(listed)), SCENARIO_ZONE_KEY, "left_semi"
    )
    offers = with_area(offers, False).unionByName(with_area(partial_offers, True))
    allocation = Allocation(
        get_area_blocks(versions, listed), offers, (versions, inputs.weights)
    )
    interval_totals = allocation.pairs.groupBy(
        *SCENARIO_ZONE_KEY, "is_partial", "first_month", "next_month"
    ).agg(
        F.sum(candidate_value("capture")).alias("own"),
        F.sum("capture").alias("all"),
        count_if(BASELINE_VARIANT.fails).alias("faults"),
    )

    def is_effective(month: Column) -> Column:
        has_started = isnull("first_month") | (month >= col("first_month"))
        return has_started & (isnull("next_month") | (month < col("next_month")))

    months = lit(revisions.agg(collect_set(utc_month("revised_at"))).first()[0]).cast(
        "array<date>"
    )
    zone_month_key = [*SCENARIO_ZONE_KEY, "month_start"]
    metric_cols = ("own", "all", "faults")
    monthly = (
        interval_totals.withColumn(
            "month_start", explode(F.filter(months, is_effective))
        )
        .groupBy(*zone_month_key, "is_partial")
        .agg(*(F.sum(name).alias(name) for name in metric_cols))
        .groupBy(*zone_month_key)
        .agg(*(max_by(name, "is_partial").alias(name) for name in metric_cols))
        .groupBy("scenario_id", "month_start")
        .agg(
            rounded_sum("own").alias("capture"),
            rounded_sum("all").alias("all"),
            F.sum("faults").alias("faults"),
        )
        .where((col("faults") == 0) & isnotnull("capture"))
    )
    previous_capture = lag("capture").over(
        Window.partitionBy("scenario_id").orderBy("month_start")
    )
    return monthly.select(
        "scenario_id",
        "month_start",
        "capture",
        share_or_null("capture", "all").alias("capture_share"),
        F.round(col("capture") - previous_capture, 2).alias("capture_change"),
    )
