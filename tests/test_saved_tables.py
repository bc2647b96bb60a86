"""Saved tables with several buckets, several writers, and readers that have only SQL."""

from __future__ import annotations

import subprocess
import sys
from dataclasses import replace
from functools import partial
from pathlib import Path
from threading import Barrier

import duckdb
import pyarrow.parquet as pq
import pytest

from shopshed.session import run_concurrently
from shopshed.sources import folders, migrations, saved_table
from shopshed.sources.catalog import current_rows_sql
from shopshed.sources.saved_table import SavedTable
from shopshed.sources.versions import VersionedPath
from shopshed.sources.workspace import Workspace
from tests.support import frame, sort_rows, sum_scan_metric, sorted_tuples

SUBPROCESS_SAVE_SCRIPT = """
import sys
from shopshed.session import build_session, small_frame
from shopshed.sources.saved_table import SavedTable
spark = build_session("local[1]", {"spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1"})
for number in range(6):
    rows = small_frame(spark, [(f"theirs {number}", "x")], "scenario_id string, store_format string")
    SavedTable(spark, sys.argv[1]).replace(rows)
    print("saved", flush=True)
"""


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "año 1"))


@pytest.fixture
def weights(spark, workspace, monkeypatch):
    """Two hundred scenarios of a hundred rows, in several buckets."""
    monkeypatch.setattr(saved_table, "BUCKET_BYTES", 100_000)
    df = spark.range(20_000).selectExpr(
        "string(id % 200) AS scenario_id", "sha(string(id)) AS store_format"
    )
    table = workspace.table("weights").overwrite(df)
    assert table.snapshot().buckets >= 8
    return table


def test_replace_rewrites_only_affected_bucket_and_retains_old_files(spark, weights):
    files_before = set(weights.read().inputFiles())
    weights.replace(frame(spark, "formats", [("7", "new")]))
    files_after = set(weights.read().inputFiles())
    assert len(files_before - files_after) == len(files_after - files_before) == 1
    assert (
        sorted_tuples(weights.read().where("scenario_id = '7'")) == [("7", "new")]
        and weights.read().count() == 19_901
    )
    assert [Path(folder).is_dir() for folder in weights.superseded()] == [True]


def test_bucket_can_be_emptied_and_repopulated(spark, weights):
    weights.replace(frame(spark, "formats", []), weights.read())
    assert (
        weights.read().isEmpty() and spark.sql(current_rows_sql(weights.path)).isEmpty()
    )
    assert sorted_tuples(
        weights.replace(frame(spark, "formats", [("7", "back")])).read()
    ) == [("7", "back")]


def test_table_is_rebucketed_when_buckets_are_oversized(
    spark, workspace, weights, monkeypatch
):
    initial_buckets = weights.snapshot().buckets
    table_name = f"{workspace.attach()}.weights"
    previous_df = spark.table(table_name)
    monkeypatch.setattr(saved_table, "BUCKET_BYTES", 20_000)
    weights.replace(frame(spark, "formats", [("7", "new")]))
    assert weights.snapshot().buckets > 4 * initial_buckets
    assert (
        previous_df.count(),
        spark.table(table_name).count(),
        weights.read().count(),
    ) == (20_000, 19_901, 19_901)


def test_reading_one_scenario_skips_most_of_the_table(spark, workspace, weights):
    predicate = "scenario_id = '150'"
    assert (
        100
        <= sum_scan_metric(weights.read().where(predicate), "weights", "numOutputRows")
        < 20_000 / 4
    )
    # Catalog reads prune the other buckets without opening their files, so corrupting them has no effect.
    for file in Path(weights.path).glob("rows/*/*/*.parquet"):
        if "150" not in pq.ParquetFile(file).read()["scenario_id"].to_pylist():
            file.write_bytes(b"\xff" * file.stat().st_size)
    assert (
        len(
            sorted_tuples(spark.table(f"{workspace.attach()}.weights").where(predicate))
        )
        == 100
    )


def test_exactly_one_concurrent_writer_commits_each_version(spark, tmp_path):
    versions = VersionedPath(spark, str(tmp_path))
    barrier = Barrier(8)

    def write(writer, staging_dir):
        folders.write_text(spark, f"{staging_dir}/owner", str(writer))
        barrier.wait()

    for version in range(1, 25):
        results = run_concurrently(
            spark,
            *(
                partial(versions.add, partial(write, writer), version)
                for writer in range(8)
            ),
        )
        (winner,) = (writer for writer, folder in enumerate(results) if folder)
        assert Path(results[winner], "owner").read_text() == str(winner)
    assert (
        len(
            set(
                run_concurrently(
                    spark,
                    *(
                        partial(versions.add, partial(write, writer))
                        for writer in range(8)
                    ),
                )
            )
        )
        == 8
    )


@pytest.mark.parametrize("start", ["unsaved", "one bucket", "several buckets"])
def test_concurrent_writes_from_same_version_do_not_lose_or_duplicate_rows(
    spark, workspace, request, monkeypatch, start
):
    table = (
        request.getfixturevalue("weights")
        if start == "several buckets"
        else workspace.table("weights")
    )
    if start == "one bucket":
        table.overwrite(
            frame(spark, "formats", [("0", "old"), ("kept", "old"), (None, "old")])
        )
    updates = [[(str(analyst), "new")] * 2 for analyst in range(4)]
    unchanged_rows = [
        row
        for row in sorted_tuples(table.read_or(frame(spark, "formats", [])))
        if row[0] not in set("0123")
    ]
    barrier = Barrier(4)
    original_move = folders.move_unless_taken
    next_version_dir = table.versions.folder(table.versions.latest() + 1)

    def commit_after_barrier(session, staging_dir, target_dir):
        if target_dir == next_version_dir:
            barrier.wait(timeout=120)
        return original_move(session, staging_dir, target_dir)

    monkeypatch.setattr(folders, "move_unless_taken", commit_after_barrier)
    run_concurrently(
        spark,
        *(partial(table.replace, frame(spark, "formats", rows)) for rows in updates),
    )
    assert sorted_tuples(table.read()) == sort_rows(unchanged_rows + sum(updates, []))


def test_two_processes_can_write_to_same_table(spark, tmp_path):
    table = SavedTable(spark, str(tmp_path))
    expected = [(f"theirs {number}", "x") for number in range(6)]
    command = [sys.executable, "-c", SUBPROCESS_SAVE_SCRIPT, str(tmp_path)]
    with subprocess.Popen(
        command, stdout=subprocess.PIPE, cwd=Path(__file__).parents[1]
    ) as process:
        process.stdout.readline()
        while process.poll() is None and len(expected) < 14:
            expected.append((f"ours {len(expected)}", "y"))
            table.replace(frame(spark, "formats", expected[-1:]))
        process.communicate()
    assert (
        process.returncode == 0
        and len(expected) > 6
        and sorted_tuples(table.read()) == sort_rows(expected)
    )


def test_new_session_and_duckdb_read_current_snapshot_with_sql(spark, weights):
    weights.replace(
        frame(spark, "factors", [("7", "new", 1.5)]), frame(spark, "formats", [("8",)])
    )
    frame(spark, "formats", [("9", "never committed")]).write.parquet(
        f"{weights.path}/rows/write=w9/part=0"
    )
    expected = sorted_tuples(weights.read())
    assert (
        len(expected) == 19_801
        and sorted_tuples(spark.newSession().sql(current_rows_sql(weights.path)))
        == expected
    )
    duckdb_result = duckdb.sql(f"""
        SELECT * EXCLUDE (write, part)
        FROM read_parquet('{weights.path}/rows/*/*/*.parquet', union_by_name = true)
        SEMI JOIN (
            SELECT unnest(max_by(parts, version), recursive := true) FROM '{weights.path}/versions/version=*/table.json'
        ) USING (part, write)
    """)
    assert sorted_tuples(duckdb_result.to_arrow_table()) == expected


def test_catalog_reflects_writes_and_schema_evolution(spark, workspace):
    workspace.table("weights").create(
        frame(spark, migrations.SINGLE_USER_LAYOUT["weights"], [("S1", "Z1")])
    )
    assert workspace.attach("Studies") == "studies" and sorted_tuples(
        spark.table("studies.weights")
    ) == [("S1", "Z1")]
    files = workspace.table("weights").read().inputFiles()
    reopened_workspace = Workspace(spark, workspace.path)
    migrations.upgrade(reopened_workspace)
    assert (
        workspace.table("weights").read().inputFiles() == files
        and spark.table("studies.formats").isEmpty()
    )
    assert sorted_tuples(
        spark.table("studies.weights"), "store", "scenario_id", "weight"
    ) == [("S1", None, None)]
    reopened_workspace.table("weights").replace(
        frame(spark, "weights", [("a", "Z1", "S2", 0.5)])
    )
    df = spark.newSession().sql("SELECT store, weight FROM studies.weights")
    assert sorted_tuples(df) == [("S1", None), ("S2", 0.5)]
    reopened_workspace.table("weights").overwrite(
        frame(spark, "scenario_id string, weight int", [("a", 1)])
    )
    assert sorted_tuples(spark.table("studies.weights")) == [("a", 1)]
    with pytest.raises(ValueError, match="in use"):
        Workspace(spark).attach("studies")


def test_snapshot_notes_persist_across_writes(spark, tmp_path):
    table = SavedTable(spark, str(tmp_path))
    replace(table, notes={"origin": "first"}).overwrite(
        frame(spark, "formats", [("a", "x")])
    )
    assert table.replace(frame(spark, "formats", [("b", "y")])).snapshot().notes == {
        "origin": "first"
    }
