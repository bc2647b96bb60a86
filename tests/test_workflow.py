"""End-to-end tests for analyst workflows and the outputs they write to the workspace."""

from __future__ import annotations

import math
from datetime import datetime, timezone
from pathlib import Path

import pytest

from shopshed import cli
from shopshed.plans import discovery, editing, evaluation, learning, loading
from shopshed.plans.data import Data
from shopshed.sources.workspace import Workspace
from tests.equator_town import BLOCKS, EXPECTED_CAPTURE, FACTORS, MARKET, SITE, WEIGHTS
from tests.support import frame, submit_sheets, sorted_tuples, write_tables

SPEND_INCREASE_REVISION = (
    1,
    "b1",
    "Z1",
    "A",
    0.001,
    0.0,
    1500.0,
    False,
    datetime(2025, 1, 1, tzinfo=timezone.utc),
)


def read_part_files(directory):
    return "".join(
        file.read_text(encoding="utf-8")
        for file in sorted(Path(directory).glob("part-*"))
    )


@pytest.fixture
def town(tmp_path):
    base_scenario = {"sites": [SITE], "weights": WEIGHTS, "factors": FACTORS}
    tables = {
        name: [("other", *row) for row in rows] for name, rows in base_scenario.items()
    }
    tables |= {
        "formats": [("mine", "--todos--")],
        "block_revisions": [SPEND_INCREASE_REVISION],
    }
    return write_tables(tmp_path / "data", **MARKET, **tables)


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.mark.parametrize(
    ("job", "arguments"),
    [
        (discovery.discover_sites, {"scenario_id": "mine", "lon": 0.0, "lat": 0.0}),
        (
            discovery.discover_sites,
            {"scenario_id": "", "lon": 0.0, "lat": 0.0, "radius_km": 1.0},
        ),
        (
            discovery.discover_sites,
            {"scenario_id": "mine", "lon": 0.0, "lat": 91.0, "radius_km": 1.0},
        ),
        (evaluation.evaluate_sites, {"scenario_id": "mine"}),
        (evaluation.evaluate_sites, {"scenario_id": "mine", "sales_area": math.nan}),
        (evaluation.evaluate_sites, {"sales_area": 100.0}),
        (evaluation.evaluate_sites, {"scenario_id": "mistyped", "sales_area": 100.0}),
        (discovery.discover_sites, {"formats": ["super"]}),
    ],
)
def test_rejects_invalid_arguments_before_any_write(
    spark, town, workspace, job, arguments
):
    with pytest.raises(ValueError):
        job(spark, town, workspace.path, **arguments)
    assert not Path(workspace.path).exists()


def test_new_installation_requires_only_market_tables(spark, workspace, tmp_path):
    for name, rows in MARKET.items():
        frame(spark, name, rows).write.parquet(f"{tmp_path}/market/{name}.parquet")
    cli.run(
        spark,
        cli.build_parser().parse_args(
            ["upgrade_workspace", "--out-dir", workspace.path]
        ),
    )
    context = Data(spark, f"{tmp_path}/market", workspace.path)
    for name, rows in {"sites": [SITE], "weights": WEIGHTS, "factors": FACTORS}.items():
        context.save(name, frame(spark, name, [("first", *row) for row in rows]))
    capture_df = evaluation.demand_capture(spark, context.location, workspace.path)
    assert sorted_tuples(capture_df, "zone_id", "store", "capture") == EXPECTED_CAPTURE


def test_rejected_blocks_are_quarantined_unmodified(spark, tmp_path, workspace):
    invalid_rows = {
        "no_block_id": [(None, "Z1", "A", 0.0, 0.0, 1.0)],
        "no_zone": [("c1", None, "A", 0.0, 0.0, 1.0)],
        "no_position": [("c2", "Z1", "A", -999.0, 0.0, 1.0)],
        "negative_spend": [("c3", "Z1", "A", 0.0, 0.0, -1.0)],
        "conflicting_rows": [
            ("c4", "Z1", "A", 0.0, 0.0, 1.0),
            ("c4", "Z2", "A", 0.0, 0.0, 1.0),
        ],
    }
    data_dir = write_tables(
        tmp_path / "data",
        blocks=BLOCKS * 2 + [row for rows in invalid_rows.values() for row in rows],
    )
    assert sorted_tuples(loading.load_blocks(spark, data_dir, workspace.path)) == BLOCKS
    assert set(sorted_tuples(workspace.problems("blocks").read())) == {
        (*row, reason) for reason in invalid_rows for row in invalid_rows[reason]
    }


def test_every_link_row_is_accepted_or_quarantined(spark, town, workspace):
    accepted_df = loading.load_store_links(spark, town, workspace.path)
    assert sorted_tuples(accepted_df) == [
        ("S1", "Z1", 2),
        ("S4", "Z2", 1),
        ("S5", "Z3", 1),
    ]
    rejected_df = workspace.problems("store_zones").read()
    assert sorted_tuples(rejected_df) == [
        ("GHOST", "Z1", "unknown_store"),
        (None, "Z2", "no_store"),
    ]


def test_load_sites_preserves_previous_batch(spark, town, workspace, tmp_path):
    loading.load_sites(spark, town, workspace.path)
    batch_dir = write_tables(
        tmp_path / "batch",
        sites=[("new", *SITE), ("twice", "A"), ("twice", "B"), (None, "C")],
    )
    assert sorted_tuples(loading.load_sites(spark, batch_dir, workspace.path)) == [
        ("new", *SITE)
    ]
    assert sorted_tuples(workspace.table("sites").read(), "scenario_id") == [
        ("new",),
        ("other",),
    ]
    rejected_rows = sorted_tuples(workspace.problems("sites").read(), "store", "reason")
    assert rejected_rows == [
        ("A", "conflicting_rows"),
        ("B", "conflicting_rows"),
        ("C", "no_scenario"),
    ]


def test_reports_sheet_parse_errors(spark, town, workspace, tmp_path):
    submit_sheets(
        tmp_path / "inbox",
        "a",
        weights="z,NEW,S1\nZ1,1,50%\nZ2,1,\n",
        factors="nombre,factor\nS1,high\n",
    )
    inbox = submit_sheets(
        tmp_path / "inbox", "b", weights="z,NEW\nZ1,0\n", formats="formats\nsuper\n"
    )
    assert sorted_tuples(
        editing.import_weight_sheets(spark, town, workspace.path, inbox), "zone_id"
    ) == [("Z1",), ("Z2",)]
    assert sorted_tuples(workspace.problems("weight_sheets").read()) == [
        ("a", "unreadable_cell", 1, 2, "50%"),
        ("b", "no_weights", None, None, None),
    ]
    assert sorted_tuples(
        editing.import_list_sheets(spark, town, workspace.path, inbox)
    ) == [("a", "factors", 1, "S1", None)]
    assert sorted_tuples(workspace.problems("list_sheets").read()) == [
        ("a", "factors", "unreadable_factor", 1, "high"),
        ("b", "formats", "missing_column", None, None),
    ]


def test_failure_record_persists_until_scenario_succeeds(
    spark, town, workspace, tmp_path
):
    zero_distance_dir = write_tables(
        tmp_path / "moved", sites=[("other", "NEW", 0.001, 0.0)]
    )
    loading.load_sites(spark, zero_distance_dir, workspace.path)
    assert evaluation.demand_capture(spark, town, workspace.path, "other").isEmpty()
    assert sorted_tuples(workspace.problems("failed_scenarios").read()) == [
        ("other", "zero_distance", "b1")
    ]
    loading.load_sites(spark, town, workspace.path)
    capture_df = evaluation.demand_capture(spark, town, workspace.path, "other")
    assert sorted_tuples(capture_df, "zone_id", "store", "capture") == EXPECTED_CAPTURE
    assert workspace.problems("failed_scenarios").read().isEmpty()


def test_results_and_problems_are_queryable_from_catalog(spark, town, workspace):
    database = workspace.attach()
    cli_args = ["--data-dir", town, "--out-dir", workspace.path, "--result=table"]
    cli.run(spark, cli.build_parser().parse_args(["load_store_links", *cli_args]))
    assert sorted_tuples(
        spark.table(f"{database}.load_store_links_result"), "store"
    ) == [("S1",), ("S4",), ("S5",)]
    assert sorted_tuples(spark.table(f"{database}.problems_store_zones"), "reason") == [
        ("no_store",),
        ("unknown_store",),
    ]


def test_evaluating_one_scenario_preserves_other_reports_and_sites(
    spark, town, workspace, tmp_path
):
    discovery.discover_sites(spark, town, workspace.path, "mine", 0.002, 0.0, 0.2)
    submit_sheets(tmp_path / "inbox", "other", weights="zone_id;RENAMED;S1\nZ1;1;1\n")
    inbox = submit_sheets(
        tmp_path / "inbox",
        "mine",
        weights="zone_id;MINE\nZ1;1\n",
        factors="nombre;factor\nMINE;1\n",
    )
    evaluation.evaluate_sites(
        spark, town, workspace.path, inbox, "other", 4321.0, delimiter=";"
    )
    first_report = read_part_files(workspace.sheets("report").locate("other"))
    evaluation.evaluate_sites(
        spark, town, workspace.path, inbox, "mine", 50.0, delimiter=";"
    )
    assert (
        "Z1,RENAMED,4321.00,"
        in first_report
        == read_part_files(workspace.sheets("report").locate("other"))
    )
    second_report = read_part_files(workspace.sheets("report").locate("mine"))
    assert second_report.splitlines()[1:] == [
        "Z1,MINE,50.00,50.00,1.000000,1.00,0.000,3000.00,1.000000"
    ]

    assert set(
        sorted_tuples(
            discovery.discover_sites(spark, town, workspace.path), "scenario_id"
        )
    ) == {("mine",), ("other",)}
    sites = sorted_tuples(
        workspace.table("sites").read(), "scenario_id", "store", "sales_area"
    )
    assert sites == [("mine", "MINE", 50.0), ("other", "RENAMED", 4321.0)]
    forecast_df = learning.forecast_site_takings(spark, town, workspace.path)
    assert sorted_tuples(forecast_df.where("place_kind = 'site'"), "place") == [
        ("mine",),
        ("other",),
    ]


def test_single_command_saves_formats_and_applies_them_to_discovery(
    spark, town, workspace, tmp_path
):
    site_args = [
        "--data-dir",
        town,
        "--out-dir",
        workspace.path,
        "--scenario-id=new",
        "--lon=0",
        "--lat=0",
        "--radius-km=1",
    ]
    cli.run(
        spark,
        cli.build_parser().parse_args(
            ["discover_sites", *site_args, "--formats=discount", "--formats=kiosk"]
        ),
    )
    assert sorted_tuples(workspace.table("competitors").read(), "store") == [
        ("S1",),
        ("S2",),
        ("S4",),
    ]
    assert sorted_tuples(workspace.table("formats").read()) == [
        ("mine", "--todos--"),
        ("new", "discount"),
        ("new", "kiosk"),
    ]

    inbox_args = [
        "--sheets-dir",
        submit_sheets(tmp_path / "inbox", "new", formats="note;Formatos\na, b;super\n"),
        "--delimiter=;",
    ]
    changes_df = spark.read.parquet(
        cli.run(
            spark,
            cli.build_parser().parse_args(
                ["apply_format_choices", *site_args, *inbox_args]
            ),
        )
    )
    expected = [("S1", "kept", 1), ("S2", "dropped", None), ("S4", "kept", 2)]
    assert sorted_tuples(changes_df, "store", "change", "store_pos") == expected
    assert (
        read_part_files(workspace.sheets("coverage").locate("new"))
        == "zone_id,S1,S4\nZ1,1,0\nZ2,0,1\n"
    )
