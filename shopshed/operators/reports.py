"""Build reports from model output and validate scenario inputs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    try_divide,
    when,
)

from shopshed.functions.geo import has_coordinates
from shopshed.functions.numbers import (
    share_or_value,
    coalesce_zero,
    rounded_sum_or_zero,
)
from shopshed.operators.cleaning import find_conflicting_keys, drop_null_rows
from shopshed.operators.gravity import Allocation
from shopshed.operators.ordering import with_row_number_materialized
from shopshed.operators.scenarios import (
    AREA_KEY,
    SCENARIO_STORE_KEY,
    SCENARIO_ZONE_KEY,
    SCENARIO_ZONE_STORE_KEY,
    ScenarioInputs,
    assign_areas,
    resolve_stores,
    get_weighted_stores,
    get_weighted_zones,
)
from shopshed.partitioning import prepare_for_skew_join, select_distinct_keys


def with_capture_order(capture: DataFrame) -> DataFrame:
    """Add ``row_pos``, the row number within each scenario, ordered by zone and then distance."""
    return with_row_number_materialized(
        capture, ["scenario_id"], ["zone_id", "distance_km", "store"], "row_pos"
    )


def tag_candidate(capture: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add ``is_candidate``. Like the sites table, ``candidates`` has one ``store`` per scenario."""
    candidate_flags = prepare_for_skew_join(
        candidates.select(*SCENARIO_STORE_KEY, lit(True).alias("is_candidate"))
    )
    return capture.join(candidate_flags, SCENARIO_STORE_KEY, "left").withColumn(
        "is_candidate", isnotnull("is_candidate")
    )


def compute_zone_totals(capture: DataFrame) -> DataFrame:
    """Sum sales area and capture across stores for each scenario and zone."""
    return capture.groupBy(*SCENARIO_ZONE_KEY).agg(
        coalesce_zero(F.sum("sales_area")).alias("total_sales_area"),
        rounded_sum_or_zero("capture").alias("total_capture"),
    )


def with_zone_shares(capture: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Add zone totals and each store's share of them. ``totals`` defaults to ``compute_zone_totals(capture)``."""
    return capture.join(
        prepare_for_skew_join(
            compute_zone_totals(capture) if totals is None else totals
        ),
        SCENARIO_ZONE_KEY,
    ).withColumns(
        {
            "area_share": share_or_value("sales_area", "total_sales_area"),
            "capture_share": share_or_value("capture", "total_capture"),
        }
    )


def with_candidate_first_order(tagged_capture: DataFrame) -> DataFrame:
    """Add ``row_pos`` within each scenario and zone: the candidate first, then competitors by distance."""
    order_by = [desc("is_candidate"), asc_nulls_last("distance_km"), "store"]
    return with_row_number_materialized(
        tagged_capture, SCENARIO_ZONE_KEY, order_by, "row_pos"
    )


def build_zone_report(capture: DataFrame, candidates: DataFrame) -> DataFrame:
    """Report each store's share of sales area and captured spend per zone, with the candidate ranked first."""
    # Join by store first so that all zone-level steps share one shuffle.
    return with_candidate_first_order(
        with_zone_shares(
            tag_candidate(capture, candidates), compute_zone_totals(capture)
        )
    ).select(
        *SCENARIO_ZONE_STORE_KEY,
        "zone_label",
        "is_candidate",
        "row_pos",
        "sales_area",
        "total_sales_area",
        "area_share",
        "effective_factor",
        "distance_km",
        "capture",
        "capture_share",
    )


def with_zone_order(report: DataFrame, zone_order: DataFrame) -> DataFrame:
    """Insert ``zone_pos`` from the analyst's sheet before ``row_pos``. Zones absent from ``zone_order`` are dropped."""
    columns = report.columns
    columns.insert(columns.index("row_pos"), "zone_pos")
    return report.join(
        select_distinct_keys(zone_order, *SCENARIO_ZONE_KEY, "zone_pos"),
        SCENARIO_ZONE_KEY,
    ).select(*columns)


def compare_captures(saved: DataFrame, edited: DataFrame) -> DataFrame:
    """Compare saved and edited capture for the scenarios present in both."""

    def label_capture(capture: DataFrame, label: str) -> DataFrame:
        return capture.select(
            *SCENARIO_ZONE_STORE_KEY,
            col("capture").alias(f"capture_{label}"),
            lit(True).alias(label),
        )

    common_scenarios = saved.select("scenario_id").intersect(
        edited.select("scenario_id").distinct()
    )
    presence = (
        when(isnull("edited"), "saved_only")
        .when(isnull("saved"), "edited_only")
        .otherwise("both")
    )
    return (
        label_capture(saved, "saved")
        .join(label_capture(edited, "edited"), SCENARIO_ZONE_STORE_KEY, "full")
        .join(prepare_for_skew_join(common_scenarios), "scenario_id", "left_semi")
        .select(
            *SCENARIO_ZONE_STORE_KEY,
            presence.alias("presence"),
            "capture_saved",
            "capture_edited",
            F.round(
                coalesce_zero("capture_edited") - coalesce_zero("capture_saved"), 2
            ).alias("difference"),
        )
    )


def reconcile_capture(inputs: ScenarioInputs) -> DataFrame:
    """Reconcile available spend with the spend allocated by the model, per scenario and zone."""
    allocation = Allocation.of(inputs)
    available = allocation.blocks.groupBy(*AREA_KEY).agg(
        count("*").alias("block_rows"), rounded_sum_or_zero("spend").alias("spend")
    )
    listed_blocks = allocation.blocks.where("is_partial").withColumnRenamed(
        "narrowed_by", "scenario_id"
    )
    valid_outcomes = allocation.without_failed(allocation.outcomes)
    allocated = valid_outcomes.groupBy(*SCENARIO_ZONE_KEY).agg(
        rounded_sum_or_zero("capture").alias("allocated")
    )
    return (
        assign_areas(get_weighted_zones(inputs.weights), listed_blocks)
        .join(prepare_for_skew_join(available), AREA_KEY)
        .join(allocated, SCENARIO_ZONE_KEY, "left")
        .select(
            *SCENARIO_ZONE_KEY,
            "block_rows",
            "spend",
            coalesce_zero("allocated").alias("allocated"),
        )
        .withColumn("allocated_share", try_divide("allocated", "spend"))
    )


def find_scenario_errors(inputs: ScenarioInputs) -> DataFrame:
    """Return errors that make a weighted scenario fail or lose capture: ``scenario_id``, ``problem``, ``offender``."""

    def run_checks(df: DataFrame, offender_col: str, **checks: Column) -> DataFrame:
        problems = array(
            *(when(condition, problem) for problem, condition in checks.items())
        )
        return df.select(
            "scenario_id",
            explode(problems).alias("problem"),
            col(offender_col).alias("offender"),
        )

    def find_unmatched(df: DataFrame, join_key: str) -> DataFrame:
        return df.join(
            select_distinct_keys(inputs.blocks, join_key), join_key, "left_anti"
        )

    scenarios = drop_null_rows(select_distinct_keys(inputs.weights, "scenario_id"))
    sites = scenarios.join(
        inputs.sites.withColumn("has_site", lit(True)), "scenario_id", "left"
    )
    stores = resolve_stores(
        get_weighted_stores(inputs.weights), inputs.stores, inputs.sites, inputs.factors
    )
    filter_entries = inputs.block_filter.distinct().join(
        scenarios, "scenario_id", "left_semi"
    )
    is_known = col("is_known")
    is_missing_factor = is_known & isnull("factor")
    errors = [
        run_checks(
            sites,
            "scenario_id",
            no_site=isnull("has_site"),
            unnamed_site=col("has_site") & isnull("store"),
        ),
        run_checks(
            stores,
            "store",
            unknown_store=~is_known,
            unplaced_store=is_known & ~has_coordinates(),
            no_factor=is_missing_factor,
        ),
        run_checks(
            find_unmatched(get_weighted_zones(inputs.weights), "zone_id"),
            "zone_id",
            unknown_zone=lit(True),
        ),
        run_checks(
            find_unmatched(filter_entries, "block_id"),
            "block_id",
            unknown_block=lit(True),
        ),
        Allocation.of(inputs)
        .offending_blocks()
        .withColumnRenamed("block_id", "offender"),
    ]
    return drop_null_rows(reduce(DataFrame.unionByName, errors))


def find_conflicting_inputs(
    stores: DataFrame, sites: DataFrame, factors: DataFrame
) -> DataFrame:
    """Return keys with conflicting rows, which the model treats as unknown. Expects raw, unfiltered inputs."""
    conflicts = {
        "stores": find_conflicting_keys(stores, ["store"]).withColumn(
            "scenario_id", lit(None).cast("string")
        ),
        "sites": find_conflicting_keys(sites, ["scenario_id"]).withColumn(
            "store", lit(None).cast("string")
        ),
        "factors": find_conflicting_keys(drop_null_rows(factors), SCENARIO_STORE_KEY),
    }
    tagged_conflicts = (
        keys.select(lit(name).alias("table_name"), *SCENARIO_STORE_KEY)
        for name, keys in conflicts.items()
    )
    return reduce(DataFrame.unionByName, tagged_conflicts)
