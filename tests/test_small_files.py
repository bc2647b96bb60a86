"""Reading and writing many small sheet files has low per-file overhead."""

from __future__ import annotations

import pytest

from shopshed.plans import editing
from shopshed.sources import folders, sheet_files
from tests.support import (
    frame,
    submit_sheets,
    physical_plan,
    session_settings,
    sorted_tuples,
    capture_parquet_writes,
    write_tables,
)

LINES_SCHEMA = "scenario_id string, row_no int, cells array<string>"


def test_direct_write_matches_hadoop_output_without_commit_protocol(
    spark, tmp_path, monkeypatch
):
    def write_and_read_back(dir_name):
        sheet_files.write_sheet_files(lines, str(tmp_path / dir_name))
        return {
            file.parent.name: file.read_bytes()
            for file in (tmp_path / dir_name).glob("*/*")
        }

    scenario_ids = ["a b", "año/v=2", "", "..", None]
    lines = frame(
        spark,
        LINES_SCHEMA,
        [
            (scenario, n, [str(n), "é,\n", None])
            for scenario in scenario_ids
            for n in (2, 0, 1)
        ],
    )
    direct_output = write_and_read_back("plain disk")
    assert (
        len(direct_output)
        == len(list((tmp_path / "plain disk").iterdir()))
        == len(scenario_ids)
    )
    monkeypatch.setattr(folders, "on_plain_disk", lambda *_: None)
    assert write_and_read_back("elsewhere") == direct_output


def test_small_sheet_files_are_packed_into_few_partitions(spark, tmp_path):
    num_files = 200 * spark.sparkContext.defaultParallelism
    sheet_files.write_sheet_files(
        frame(spark, LINES_SCHEMA, [(str(n), 0, ["x"]) for n in range(num_files)]),
        f"{tmp_path}/sheets",
    )
    original_conf = spark.conf.getAll
    files_df = sheet_files._read_files(spark, str(tmp_path))
    assert (
        files_df.count() == num_files
        and files_df.rdd.getNumPartitions() <= num_files / 100
    )
    assert files_df.sparkSession is spark and spark.conf.getAll == original_conf


def test_import_scans_inbox_once(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", stores=[("Ñu",)])
    inbox = submit_sheets(tmp_path / "inbox", "a", weights="z,Ñu,Ñu\nZ1,1,\n")
    lines, written_dfs = capture_parquet_writes(
        lambda: editing.import_desktop_sheets(spark, data_dir, inbox)
    )
    assert sorted_tuples(lines, "row_no", "cells", "known_stores") == [
        (0, ["z", "Ñu", "Ñu"], 2),
        (1, ["Z1", "1", ""], 0),
    ]
    assert (
        sum(
            physical_plan(df).count("FileScan binaryFile")
            for df in (lines, *written_dfs)
        )
        == 1
    )


def test_writes_sheets_spanning_multiple_arrow_batches(spark, tmp_path, monkeypatch):
    sizes = {"a": 1, "b": 7, "c": 3, "d": 2}
    lines = frame(
        spark,
        LINES_SCHEMA,
        [
            (name, n, [name, str(n)])
            for name, size in sizes.items()
            for n in range(size)
        ],
    )
    monkeypatch.setattr(type(lines), "rdd", None)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        sheet_files.write_sheet_files(lines, f"{tmp_path}/sheets")
    assert {
        file.parent.name: file.read_text() for file in tmp_path.glob("sheets/*/*")
    } == {
        f"scenario={name}": "".join(f"{name},{n}\n" for n in range(size))
        for name, size in sizes.items()
    }


@pytest.mark.parametrize("delimiter", [",", "|", "\t", "\\", "d", "§"])
def test_unquoted_lines_are_split_on_delimiter(spark, delimiter):
    text = 'a,b\r\n,1,\n\n"x,\ny\nz",""\rq"r,0\nlast'.replace(",", delimiter)
    lines = sheet_files._parse_csv_lines(
        frame(spark, "value string", [(text,)]), delimiter
    )
    expected = [
        ["a", "b"],
        [None, "1", None],
        [None],
        [f"x{delimiter}\ny\nz", ""],
        ['q"r', "0"],
        ["last"],
    ]
    assert sorted_tuples(lines) == list(enumerate(expected))
    assert "split(line" in physical_plan(lines)
