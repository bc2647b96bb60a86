"""Tests for saved tables, sheet files and scratch directories."""

from __future__ import annotations

import csv
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from shopshed.sources import migrations, sheet_files
from shopshed.sources.inputs import MissingColumnsError, read_table
from shopshed.sources.saved_table import SavedTable
from shopshed.sources.schemas import column_types
from shopshed.sources.scratch import materialize, scratch_scope, get_scratch_root
from shopshed.sources.sheet_files import (
    SheetStore,
    read_sheet_files,
    find_skipped_sheet_files,
    write_sheet_files,
)
from shopshed.sources.workspace import Workspace
from tests.odd_market import EDGE_CASE_NAMES, EDGE_CASE_SCENARIO_IDS
from tests.support import frame, sort_rows, physical_plan, sorted_tuples

LINES_SCHEMA = "scenario_id string, row_no int, cells array<string>"


@pytest.fixture
def table(spark, tmp_path):
    rows = [("a", "x"), ("a", "x"), ("b", "y"), ("c", "z"), (None, "old")]
    return SavedTable(spark, str(tmp_path)).overwrite(frame(spark, "formats", rows))


def test_replace_preserves_other_scenarios(spark, table):
    snapshot_df = table.read()
    table.replace(
        frame(spark, "formats", [("b", "new"), ("d", "new")]),
        frame(spark, "formats", [("c",)]),
    )
    table.replace(frame(spark, "formats", [("d", "newer"), ("d", "newer")]))
    unchanged_rows = [("a", "x"), ("a", "x"), (None, "old")]
    assert sorted_tuples(table.read()) == sort_rows(
        [*unchanged_rows, ("b", "new"), ("d", "newer"), ("d", "newer")]
    )
    assert sorted_tuples(snapshot_df) == sort_rows(
        [*unchanged_rows, ("b", "y"), ("c", "z")]
    )


def test_failed_write_leaves_table_unchanged(spark, table):
    original_rows = sorted_tuples(table.read())
    with pytest.raises(PySparkException, match="stopped"):
        table.replace(
            table.read().withColumn(
                "store_format", raise_error("stopped").cast("string")
            )
        )
    frame(spark, "formats", [("a", "never committed")]).write.parquet(
        f"{table.path}/rows/write=w7/part=0"
    )
    assert sorted_tuples(table.read()) == original_rows
    assert ("b", "new") in sorted_tuples(
        table.replace(frame(spark, "formats", [("b", "new")])).read()
    )


def test_upgrade_preserves_legacy_rows_and_is_idempotent(spark, tmp_path):
    workspace = Workspace(spark, str(tmp_path))
    workspace.table("weights").create(
        frame(spark, migrations.SINGLE_USER_LAYOUT["weights"], [("S1", "Z1")] * 2)
    )
    migrations.upgrade(workspace)
    workspace.table("weights").replace(
        frame(spark, "weights", [("a", "Z1", "S1", 0.5)])
    )
    paths_before = sorted(tmp_path.glob("tables/*/*/*"))
    migrations.upgrade(workspace)
    assert sorted(tmp_path.glob("tables/*/*/*")) == paths_before
    weights = sorted_tuples(
        workspace.table("weights").read(), "scenario_id", "zone_id", "store", "weight"
    )
    assert weights == [
        ("a", "Z1", "S1", 0.5),
        (None, "Z1", "S1", None),
        (None, "Z1", "S1", None),
    ]
    for name, schema in migrations.MULTI_SCENARIO_LAYOUT.items():
        assert dict(workspace.table(name).read().dtypes) == column_types(schema)


def test_sheets_round_trip(spark, tmp_path):
    cells = [
        ["\N{ZERO WIDTH NO-BREAK SPACE}zone", *EDGE_CASE_NAMES],
        [None],
        ["", None, '"', ",", "\r", None],
        ['x"' * 9000],
    ]
    lines = [
        (scenario, row_no, line)
        for scenario in EDGE_CASE_SCENARIO_IDS
        for row_no, line in enumerate(cells)
    ]
    sheet_store = SheetStore(spark, str(tmp_path)).replace(
        frame(spark, LINES_SCHEMA, reversed(lines))
    )
    assert sorted_tuples(sheet_store.read()) == sort_rows(lines)
    (part_path,) = Path(sheet_store.locate("año/v=2")).glob("part-*")
    with part_path.open(encoding="utf-8", newline="") as csv_file:
        assert next(csv.reader(csv_file)) == cells[0]


def test_export_replaces_or_deletes_only_targeted_sheets(spark, tmp_path):
    sheet_store = SheetStore(spark, str(tmp_path))
    sheet_store.replace(
        frame(
            spark,
            LINES_SCHEMA,
            [
                ("a", 0, ["old"]),
                ("a", 1, ["old"]),
                ("b", 0, ["old"]),
                ("c", 0, ["old"]),
            ],
        )
    )
    sheet_store.replace(
        frame(spark, LINES_SCHEMA, [("a", 0, ["new"])]),
        frame(spark, LINES_SCHEMA, [("a",), ("b",)]),
    )
    assert sorted_tuples(sheet_store.read()) == [("a", 0, ["new"]), ("c", 0, ["old"])]
    assert sheet_store.locate("b") is None


def test_reads_all_sheets_when_exports_exceed_filter_key_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sheet_files, "FILTER_KEYS", 1)
    sheet_store = SheetStore(spark, str(tmp_path)).replace(
        frame(spark, LINES_SCHEMA, [("a", 0, ["old"]), ("b", 0, ["kept"])])
    )
    sheet_store.replace(frame(spark, LINES_SCHEMA, [("a", 0, ["new"])]))
    assert sorted_tuples(sheet_store.read()) == [("a", 0, ["new"]), ("b", 0, ["kept"])]


def test_reads_csv_saved_by_spreadsheet(spark, tmp_path):
    scenario_dir = tmp_path / "weights" / "scenario=a~C3~B1o+2"
    scenario_dir.mkdir(parents=True)
    (scenario_dir / "draft.csv").write_text("superseded")
    (scenario_dir / "edited.csv").write_bytes(
        ';NEW;"a;""b"""\r\nZ2";0,5\r\n007;1;1'.encode("utf-8-sig")
    )
    assert sorted_tuples(read_sheet_files(spark, str(tmp_path), delimiter=";")) == [
        ("año 2", "weights", 0, [None, "NEW", 'a;"b"']),
        ("año 2", "weights", 1, ['Z2"', "0,5"]),
        ("año 2", "weights", 2, ["007", "1", "1"]),
    ]


def test_edge_case_scenario_ids_round_trip_through_inbox(spark, tmp_path):
    lines = [
        (scenario, 0, [str(index)])
        for index, scenario in enumerate([*EDGE_CASE_SCENARIO_IDS, "é" * 5_000])
    ]
    write_sheet_files(frame(spark, LINES_SCHEMA, lines), f"{tmp_path}/weights")
    assert sorted_tuples(
        read_sheet_files(spark, str(tmp_path)).drop("sheet")
    ) == sort_rows(lines)
    assert find_skipped_sheet_files(spark, str(tmp_path)).isEmpty()


def test_reports_all_skipped_files(spark, tmp_path):
    skip_reasons = {
        "weights/scenario=a/draft.csv": "superseded",
        "weights/scenario=a/final.csv": None,
        "weights/loose.csv": "misplaced",
        "weigths/scenario=a/typo.csv": "misplaced",
        f"formats/scenario=cut~~{'0' * 64}/orphan.csv": "no_id_file",
    }
    for name in skip_reasons:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(Path(name).stem)
    assert sorted_tuples(read_sheet_files(spark, str(tmp_path))) == [
        ("a", "weights", 0, ["final"])
    ]
    skipped_files = sorted_tuples(
        find_skipped_sheet_files(spark, str(tmp_path)), "file", "reason"
    )
    assert skipped_files == sort_rows(
        (f"file:{tmp_path}/{name}", reason)
        for name, reason in skip_reasons.items()
        if reason
    )


def test_single_scenario_read_prunes_other_sheet_files(spark, tmp_path):
    sheet_store = SheetStore(spark, str(tmp_path))
    for scenarios in ("ab", "c"):
        sheet_store.replace(
            frame(
                spark,
                LINES_SCHEMA,
                [(scenario, 0, [scenario]) for scenario in scenarios],
            )
        )
    sheet_df = sheet_store.read(frame(spark, LINES_SCHEMA, [("a",)]))
    (scanned_file,) = (file for file in sheet_df.inputFiles() if "/export-" in file)
    assert "/scenario=a/" in scanned_file and sorted_tuples(sheet_df) == [
        ("a", 0, ["a"])
    ]


def test_export_preserves_nul_characters_empty_strings_and_nulls(spark, tmp_path):
    rows = [("a", "\0"), ("b", ""), ("c", None)]
    exported_df = Workspace(spark, str(tmp_path)).export(
        "formats", frame(spark, "formats", rows), "scenario_id"
    )
    assert sorted_tuples(exported_df) == rows


def test_read_table_raises_on_missing_column(spark, tmp_path):
    frame(spark, "store string", [("S1",)]).write.parquet(
        f"{tmp_path}/store_zones.parquet"
    )
    with pytest.raises(MissingColumnsError, match="zone_id"):
        read_table(spark, str(tmp_path), "store_zones")


def test_reads_table_from_catalog(spark):
    source_df = frame(
        spark,
        "factor int, store string, note string, scenario_id string",
        [(2, "S1", "", "a")],
    )
    source_df.write.saveAsTable("default.factors")
    assert sorted_tuples(read_table(spark, "catalog:default", "factors")) == [
        ("a", "S1", 2.0)
    ]


def test_read_table_prunes_polygon_column_and_pushes_down_filters(spark, odd_dir):
    plan = physical_plan(read_table(spark, odd_dir, "blocks").where("zone_id = '001'"))
    assert "zone_polygon" not in plan and "EqualTo(zone_id,001)" in plan


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def get_table_dir(df):
        return Path(urlparse(df.inputFiles()[0]).path).parent

    outer_dir = get_table_dir(materialize(spark.range(3)))
    with scratch_scope(spark):
        inner_dir = get_table_dir(materialize(spark.range(3)))
        assert inner_dir.is_relative_to(urlparse(get_scratch_root(spark)).path)
    assert outer_dir.exists() and not inner_dir.exists()


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_scratch_root(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(make_cluster_session({}))
