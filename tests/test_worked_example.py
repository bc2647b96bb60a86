"""Tests for discovery and the gravity model using hand-checkable values. All scenario variations run in one batch."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shopshed.operators import discovery, gravity, reports
from shopshed.operators.gravity import Allocation
from shopshed.operators.scenarios import ScenarioInputs, filter_scenarios
from shopshed.sources.scratch import materialize
from tests.equator_town import (
    BLOCKS,
    EXPECTED_CAPTURE,
    FACTORS,
    SITE,
    STORES,
    STORE_ZONES,
    WEIGHTS,
)
from tests.support import frame, physical_plan, sorted_tuples

BASE_SCENARIO = {
    "sites": [SITE],
    "weights": WEIGHTS,
    "factors": FACTORS,
    "block_filter": [],
    "formats": [("--todos--",)],
}
VARIATIONS = {
    "base": {},
    "supermarkets only": {"formats": [("super",)]},
    "no formats": {"formats": []},
    "wider": {"sites": [(*SITE[:4], 6.0)]},
    "filtered": {"block_filter": [("b3",)]},
    "unknown block": {"block_filter": [("b9",)]},
    "unknown zone": {"weights": [*WEIGHTS, ("Z9", "NEW", 1.0)]},
    "second weight": {"weights": [*WEIGHTS, ("Z1", "S1", 3.0)]},
    "doubled factors": {"factors": [(store, 2 * factor) for store, factor in FACTORS]},
    "no area": {"sites": [("NEW", 0.0, 0.0, 0.0, 1.0)]},
    "no factor": {"factors": FACTORS[:3]},
    "two factors": {"factors": [*FACTORS, ("S4", 3.0)]},
    "on a block": {"sites": [("NEW", 0.001, 0.0, 1500.0, 1.0)]},
    "no pull": {"factors": [("NEW", 0.0), ("S1", 0.0), *FACTORS[2:]]},
    "move": {"sites": [("S1", *SITE[1:])], "weights": [("Z1", "S1", 0.2)]},
}


def table(spark, name):
    rows = [
        (scenario, *row)
        for scenario, overrides in VARIATIONS.items()
        for row in (BASE_SCENARIO | overrides)[name]
    ]
    return frame(spark, name, rows)


@pytest.fixture(scope="module")
def inputs(spark):
    scenario_dfs = (
        table(spark, name) for name in ("sites", "weights", "factors", "block_filter")
    )
    return ScenarioInputs(
        frame(spark, "blocks", BLOCKS), frame(spark, "stores", STORES), *scenario_dfs
    )


@pytest.fixture(scope="module")
def zones(inputs):
    return discovery.trade_zones(inputs.blocks, inputs.sites)


@pytest.fixture(scope="module")
def allocation(inputs):
    return Allocation.of(inputs)


@pytest.fixture(scope="module")
def report(inputs, allocation):
    return materialize(
        reports.build_zone_report(
            gravity.compute_demand_capture(allocation), inputs.sites
        )
    )


def get_scenario_rows(df, scenario, *columns):
    return sorted_tuples(filter_scenarios(df, scenario), *columns)


def test_list_store_formats_excludes_blanks(inputs):
    assert sorted_tuples(discovery.list_store_formats(inputs.stores)) == [
        ("discount",),
        ("hyper",),
        ("super",),
    ]


def test_includes_zone_when_any_block_is_within_radius(zones):
    assert get_scenario_rows(zones, "base", "zone_id", "distance_m", "zone_pos") == [
        ("Z1", 222.39, 1),
        ("Z2", 1223.14, 2),
    ]
    assert get_scenario_rows(zones, "wider", "zone_id") == [("Z1",), ("Z2",), ("Z3",)]


def test_duplicate_block_row_shifts_trade_zone_centroid(spark, inputs):
    zones_df = discovery.trade_zones(
        frame(spark, "blocks", [*BLOCKS, BLOCKS[0]]), inputs.sites
    )
    assert get_scenario_rows(zones_df, "base", "zone_id", "distance_m")[0] == (
        "Z1",
        185.32,
    )


def test_format_filter_applies_to_nearby_but_not_linked_stores(spark, inputs, zones):
    links_df = frame(spark, "store_zones", STORE_ZONES)
    formats_df = table(spark, "formats")
    competitors_df = discovery.competitor_stores(
        zones, inputs.blocks, inputs.stores, links_df, inputs.sites, formats_df
    )
    competitors_df = competitors_df.withColumn("distance_m", F.round("distance_m", 4))
    assert get_scenario_rows(competitors_df, "base", "store", "distance_m") == [
        ("S1", 555.9754),
        ("S2", 1890.3164),
        ("S4", 3335.8524),
    ]
    assert (
        get_scenario_rows(competitors_df, "supermarkets only", "store")
        == get_scenario_rows(competitors_df, "no formats", "store")
        == [("S1",), ("S4",)]
    )


def test_distances_and_block_amounts_are_rounded_before_use(allocation):
    amounts = get_scenario_rows(
        gravity.block_capture(allocation),
        "base",
        "block_id",
        "store",
        "distance_m",
        "capture",
    )
    assert amounts[2:7] == [
        ("b2", "NEW", 333.59, 999.99),
        ("b2", "S1", 222.39, 1000.01),
        ("b3", "NEW", 889.56, 585.41),
        ("b3", "S2", 1000.76, 346.91),
        ("b3", "S4", 2446.29, 567.67),
    ]


def test_zone_report_matches_expected_values(report):
    rounded_df = report.withColumns(
        {name: F.round(name, 6) for name in ("area_share", "capture_share")}
    )
    assert get_scenario_rows(
        rounded_df, "base", "zone_label", *rounded_df.columns[5:]
    ) == [
        ("Z1", 1, 1500.0, 3500.0, 0.428571, 1.5, 0.222, 1857.13, 0.619043),
        ("Z1", 2, 2000.0, 3500.0, 0.571429, 1.0, 0.334, 1142.87, 0.380957),
        ("Z2", 1, 1500.0, 7100.0, 0.211268, 0.75, 1.223, 663.0, 0.3315),
        ("Z2", 2, 600.0, 7100.0, 0.084507, 0.5, 0.667, 588.29, 0.294145),
        ("Z2", 3, 5000.0, 7100.0, 0.704225, 2.0, 2.113, 748.71, 0.374355),
    ]


@pytest.mark.parametrize(
    "scenario",
    ["unknown block", "unknown zone", "second weight", "doubled factors", "no area"],
)
def test_neutral_variations_leave_capture_unchanged(report, scenario):
    assert (
        get_scenario_rows(report, scenario, "zone_label", "store", "capture")
        == EXPECTED_CAPTURE
    )


def test_block_filter_affects_only_its_own_zone(report):
    assert get_scenario_rows(
        report, "filtered", "zone_label", "store", "capture", "distance_km"
    ) == [
        ("Z1", "NEW", 1857.13, 0.222),
        ("Z1", "S1", 1142.87, 0.334),
        ('Z2"', "NEW", 585.41, 0.89),
        ('Z2"', "S2", 346.91, 1.001),
        ('Z2"', "S4", 567.67, 2.446),
    ]


@pytest.mark.parametrize("scenario", ["no factor", "two factors"])
def test_reallocates_demand_when_store_factor_is_missing_or_conflicting(
    report, scenario
):
    captures = get_scenario_rows(report, scenario, "zone_id", "store", "capture")
    assert captures[2:] == [
        ("Z2", "NEW", 1063.48),
        ("Z2", "S2", 936.52),
        ("Z2", "S4", None),
    ]


def test_candidate_replaces_store_with_same_name(report):
    assert get_scenario_rows(
        report, "move", "store", "capture", "distance_km", "sales_area"
    ) == [("S1", 3000.0, 0.222, 1500.0)]


def test_failed_scenarios_report_block_id_and_produce_no_rows(allocation, report):
    failures = sorted_tuples(allocation.failures())
    assert failures == [
        ("no pull", "zero_pull", "b1"),
        ("on a block", "zero_distance", "b1"),
    ]
    assert (
        get_scenario_rows(report, "no pull")
        == get_scenario_rows(report, "on a block")
        == []
    )


def test_allocation_excludes_blocks_in_unweighted_zones(inputs, allocation):
    assert ("Z3",) in sorted_tuples(inputs.blocks, "zone_id") and (
        "Z3",
    ) not in sorted_tuples(inputs.weights, "zone_id")
    assert set(sorted_tuples(allocation.blocks, "zone_id")) <= set(
        sorted_tuples(inputs.weights, "zone_id")
    )


def test_no_shuffle_between_pair_join_and_block_totals_window(inputs):
    plan = physical_plan(Allocation.of(inputs.on_clean_blocks(inputs.blocks)).pairs)
    above_join, below_join = plan.split("SortMergeJoin")
    assert "Window" in above_join and "Exchange" not in above_join
    assert below_join.count("Exchange") == 2 and "Python" not in plan
