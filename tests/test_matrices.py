"""Tests for building wide capture matrices from sparse evaluated zone-store pairs."""

from __future__ import annotations

import pytest

from shopshed.operators import sheets
from shopshed.session import small_frame
from tests.support import frame

CAPTURE_SCHEMA = "scenario_id string, zone_id string, store string, capture double"


def weight_sheets(spark, **matrices):
    rows = [
        (scenario_id, "weights", *line)
        for scenario_id, lines in matrices.items()
        for line in enumerate(lines)
    ]
    return frame(spark, "sheet_rows", rows)


def collect_cells_by_line(lines) -> dict:
    return {(line.scenario_id, line.row_no): line.cells for line in lines.collect()}


@pytest.mark.parametrize("large", [False, True])
def test_capture_matrix_follows_submitted_row_and_column_order(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    submitted_sheets = weight_sheets(
        spark,
        a=[
            ["corner", "NEW", None, "S1", "S2", "S1", "S3"],
            ["Z2"],
            [None, "1"],
            ["Z1"],
            ["Z9"],
            ["Z2"],
        ],
        failed=[["corner", "NEW"], ["Z1", "1"]],
    )
    capture_rows = [
        ("a", "Z1", "NEW", 1.5),
        ("a", "Z1", "S2", None),
        ("a", "Z2", "S1", 1234.56),
        ("a", "Z2", "S3", -2.0),
    ]
    expected_z2_cells = ["Z2", "0.00", "1234.56", "0.00", "1234.56", "-2.00"]
    assert collect_cells_by_line(
        sheets.build_capture_lines(
            submitted_sheets, small_frame(spark, capture_rows, CAPTURE_SCHEMA)
        )
    ) == {
        ("a", 0): ["zone_id", "NEW", "S1", "S2", "S1", "S3"],
        ("a", 1): expected_z2_cells,
        ("a", 3): ["Z1", "1.50", "0.00", None, "0.00", "0.00"],
        ("a", 4): ["Z9", *["0.00"] * 5],
        ("a", 5): expected_z2_cells,
    }


def test_builds_diagonal_matrix_with_millions_of_cells(spark):
    size = 2_000
    matrix = [
        ["corner", *(f"S{n}" for n in range(size))],
        *([f"Z{n}"] for n in range(size)),
    ]
    capture = small_frame(
        spark, [("a", f"Z{n}", f"S{n}", 7.0) for n in range(size)], CAPTURE_SCHEMA
    )
    body = sheets.build_capture_lines(weight_sheets(spark, a=matrix), capture).where(
        "row_no > 0"
    )
    is_diagonal = f"cells[row_no] = '7.00' AND size(cells) = {size + 1} AND size(array_remove(cells, '0.00')) = 2"
    assert body.count() == body.where(is_diagonal).count() == size
