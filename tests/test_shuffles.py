"""Pairs are aggregated before shuffling. Uses a synthetic town in which every store serves every block."""

from __future__ import annotations

import re
from unittest.mock import patch

import pytest

from shopshed.jobs import JOBS
from shopshed.operators import discovery, reports
from shopshed.sources.scratch import materialize
from tests.support import (
    run_reference_sql,
    diff_results,
    frame,
    physical_plan,
    session_settings,
    shuffle_row_counts,
    capture_parquet_writes,
    write_tables,
)

BLOCKS, STORES = 400, 10


def write_town_data(data_dir, zones=2, stores=STORES):
    """Write the input tables for a synthetic town.

    One block ID appears in two zones, one scenario has a block filter, and one fails because its site is on a block.
    """
    names = [f"S{n}" for n in range(stores)]
    scenarios = {"whole": 0.001, "narrowed": 0.002, "failing": 0.0}
    blocks = [
        (f"b{n}", f"Z{n % zones}", "A", n / 1e5, 0.0, 100.0 + n) for n in range(BLOCKS)
    ]
    return write_tables(
        data_dir,
        blocks=[*blocks, ("b2", "Z1", "A", 0.0005, 0.0001, 70.0)],
        stores=[
            (name, "A", "super", n / 1e4, 0.0003, 100.0, 1.0 + n)
            for n, name in enumerate(names)
        ],
        store_zones=[(name, zone) for name in names for zone in ("Z0", "Z1")],
        sites=[
            (scenario, "NEW", 0.0, lat, 100.0, 1.0)
            for scenario, lat in scenarios.items()
        ],
        weights=[
            (s, zone, name, 1.0)
            for s in scenarios
            for zone in ("Z0", "Z1")
            for name in ("NEW", *names)
        ],
        factors=[
            (scenario, name, 1.5) for scenario in scenarios for name in ("NEW", *names)
        ],
        block_filter=[("narrowed", "b4"), ("narrowed", "b6")],
    )


@pytest.fixture
def shuffles(spark, as_if_large, monkeypatch):
    """Check a job against its reference SQL and return its shuffle row counts. No zone is treated as a hot key."""
    monkeypatch.setattr("shopshed.operators.joins.TILE_SIDE", 500)

    def run_job(job_name, data_dir):
        result, written_dfs = capture_parquet_writes(
            lambda: JOBS[job_name](spark, data_dir)
        )
        assert (
            diff_results(result.toArrow(), run_reference_sql(data_dir, job_name))
            is None
        )
        return shuffle_row_counts(result, *written_dfs)

    return run_job


def test_coverage_cells_are_not_shuffled(shuffles, tmp_path):
    assert (
        max(shuffles("discover_sites", write_town_data(tmp_path, zones=100)))
        < 3 * 100 * STORES
    )


def test_coverage_includes_overflow_links_of_zones_with_many_stores(spark, tmp_path):
    data_dir = write_town_data(tmp_path, zones=3, stores=120)
    assert (
        diff_results(
            JOBS["discover_sites"](spark, data_dir).toArrow(),
            run_reference_sql(data_dir, "discover_sites"),
        )
        is None
    )


def test_nearest_stores_are_ranked_within_grid_cell(shuffles, tmp_path):
    assert max(shuffles("nearest_stores", write_town_data(tmp_path))) < 2 * BLOCKS


def test_failed_scenario_is_excluded_without_shuffling_pairs(shuffles, tmp_path):
    assert max(shuffles("block_capture", write_town_data(tmp_path))) < BLOCKS * STORES


def test_changed_competitors_are_ranked_once_for_all_lists_and_sheets(spark, tmp_path):
    data_dir = write_town_data(tmp_path)
    changes, written_dfs = capture_parquet_writes(
        lambda: JOBS["apply_format_choices"](spark, data_dir)
    )
    assert (
        sum(
            bool(re.search(r"Window .*store#", physical_plan(df)))
            for df in (changes, *written_dfs)
        )
        == 1
    )
    assert (
        diff_results(
            changes.toArrow(), run_reference_sql(data_dir, "apply_format_choices")
        )
        is None
    )


def test_report_rows_are_shuffled_once_by_store_and_once_by_zone(spark):
    dimensions = (
        "'a' AS scenario_id",
        "string(id % 5) AS zone_id",
        "string(id % 5) AS zone_label",
        "string(id) AS store",
    )
    measures = (
        f"1D AS {name}"
        for name in ("capture", "distance_km", "sales_area", "effective_factor")
    )
    capture = materialize(spark.range(500).selectExpr(*dimensions, *measures))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        report = reports.build_zone_report(capture, frame(spark, "sites", [("a", "7")]))
        assert shuffle_row_counts(report).count(500) == 2
    assert report.where("is_candidate").select(
        "store", "row_pos", "capture_share"
    ).collect() == [("7", 1, 0.01)]


def test_concurrent_edits_compute_walkable_stores_once(spark, tmp_path):
    data_dir = write_town_data(tmp_path)
    with patch.object(
        discovery, "walkable_stores", side_effect=discovery.walkable_stores
    ) as search_spy:
        tables = JOBS["save_concurrent_edits"](spark, data_dir)
    assert (
        diff_results(
            tables.toArrow(), run_reference_sql(data_dir, "save_concurrent_edits")
        )
        is None
    )
    assert search_spy.call_count == 1
