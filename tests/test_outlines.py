from __future__ import annotations

import random
from itertools import groupby, pairwise, product

from pytest import approx

from shopshed.operators import outlines
from shopshed.operators.maps import locate_stores, parse_outlines
from shopshed.sources.schemas import OUTLINE_SCHEMA
from shopshed.sources.scratch import materialize
from tests.support import (
    frame,
    shuffle_row_counts,
    sorted_tuples,
    capture_parquet_writes,
)


def box(west, south, east, north):
    return f"POLYGON(({west} {south}, {east} {south}, {east} {north}, {west} {north}, {west} {south}))"


def winding_number(ring, x, y):
    return sum((b[1] > y) - (a[1] > y) for a, b in pairwise(ring) if a[0] > x)


def test_traced_rings_cover_exactly_the_input_cells_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(outlines, "TILE_CELLS", 3)
    rng, span = random.Random(0), range(-3, 4)
    shapes = {
        str(n): {cell for cell in product(span, span) if rng.random() < n / 40}
        for n in range(8, 41)
    }
    contiguous_cells = (
        (name, y, [*xs])
        for name, y in product(shapes, span)
        for filled, xs in groupby(span, lambda x: (x, y) in shapes[name])
        if filled
    )
    runs = [(name, y, xs[0], xs[-1] + 1) for name, y, xs in contiguous_cells]
    traced = sorted_tuples(
        outlines.trace_rings(
            frame(spark, "scenario_id string, y bigint, west bigint, east bigint", runs)
        )
    )
    for name, cells in shapes.items():
        points = (
            [divmod(point, outlines.ROW_STRIDE) for point in ring]
            for scenario_id, ring, _ in traced
            if scenario_id == name
        )
        rings = [
            [(x - outlines.ROW_STRIDE // 2, y) for y, x in [*ring, ring[0]]]
            for ring in points
        ]
        assert all(
            (a[0] == b[0]) != (a[1] == b[1])
            for ring in rings
            for a, b in pairwise(ring)
        )
        assert all(
            sum(winding_number(ring, *cell) for ring in rings) == (cell in cells)
            for cell in product(span, span)
        )
        assert sum(
            area for scenario_id, _, area in traced if scenario_id == name
        ) == approx(len(cells) * 0.027147**2, rel=1e-3)


def test_invalid_outlines_report_rejection_reason(spark):
    wkt_by_reason = {
        None: box(0, 0, 1, 1),
        "no_outline": None,
        "unreadable": box(0, 0, 1, 91),
        "too_few_points": "POLYGON((0 0, 1 1, 0 0))",
        "not_closed": "POLYGON((0 0, 1 0, 1 1, 0 1))",
    }
    rows = [(str(reason), wkt) for reason, wkt in wkt_by_reason.items()]
    rows += [
        ("unreadable", box(0, 0, 1, 1)[:-3]),
        ("unreadable", box(0, 0, 9, 9)[:-1] + ", (1 1, 2 1, 2 2, 1 1))"),
    ]
    parsed = sorted_tuples(
        parse_outlines(frame(spark, OUTLINE_SCHEMA, rows)), "zone_id", "reason"
    )
    assert len(parsed) == len(rows) and all(
        zone == str(reason) for zone, reason in parsed
    )


def test_locates_stores_in_outlines_of_any_size(spark):
    concave_wkt = "POLYGON((0 0, 4 0, 4 4, 2 1, 0 4, 0 0))"
    zones = [
        ("world", box(-180, -90, 180, 90)),
        ("notched", concave_wkt),
        ("tiny", box(0.999, 0.999, 1.001, 1.001)),
    ]
    stores = [
        ("in all", "", "", 1.0, 1.0),
        ("in the notch", "", "", 2.0, 3.0),
        ("unplaced", "", "", 1.0, None),
    ]
    located = locate_stores(
        frame(spark, "stores", stores),
        parse_outlines(frame(spark, OUTLINE_SCHEMA, zones)),
    )
    assert sorted_tuples(located) == [
        ("in all", "notched", 3),
        ("in all", "tiny", 3),
        ("in all", "world", 3),
        ("in the notch", "world", 1),
        ("unplaced", None, 0),
    ]


def dissolve(spark, zone_outlines, zones):
    blocks = [
        ("b1", "00", "", 0.005, 0.005),
        ("b2", "00", "", 0.002, 0.002),
        ("b3", "undrawn", "", 1.0, 0.0),
    ]
    result = outlines.build_trade_area_outlines(
        frame(spark, "scenario_id string, zone_id string", zones),
        parse_outlines(frame(spark, OUTLINE_SCHEMA, zone_outlines)),
        frame(spark, "blocks", blocks),
        frame(spark, "block_filter", [("trimmed", "b1")]),
    )
    rings = sorted(result.collect(), key=lambda ring: (ring.scenario_id, ring.ring_no))
    return {
        scenario_id: list(group)
        for scenario_id, group in groupby(rings, lambda ring: ring.scenario_id)
    }


def test_dissolve_closes_slivers_and_preserves_holes(spark):
    """Eight 0.01-degree zones, separated by slivers, form a 3x3 grid with the centre missing."""
    corners = {
        f"{x}{y}": (x / 100, y / 100)
        for x in range(3)
        for y in range(3)
        if (x, y) != (1, 1)
    }
    zone_outlines = [
        (zone, box(lon, lat, lon + 0.0099, lat + 0.0099))
        for zone, (lon, lat) in corners.items()
    ]
    zones = [("ring", zone) for zone in corners] + [
        ("trimmed", "00"),
        ("from blocks", "undrawn"),
        ("void", "unknown"),
    ]
    shapes = dissolve(spark, zone_outlines, zones)
    (shell, hole), (trimmed,), (from_blocks,), (empty,) = map(
        shapes.get, ("ring", "trimmed", "from blocks", "void")
    )
    assert shell.outline.count(",") == hole.outline.count(",") == 4 and (
        shell.is_hole,
        hole.is_hole,
    ) == (False, True)
    assert shell.area_km2 - hole.area_km2 == approx(8 * 1.112**2, rel=0.03)
    assert trimmed.area_km2 == approx(0.147**2, rel=0.3) and trimmed.partial_zones == 1
    assert from_blocks.area_km2 == approx(0.197**2, rel=0.3)
    assert (empty.outline, empty.area_km2) == ("POLYGON EMPTY", 0.0)


def test_large_outline_preserves_small_hole_and_trimmed_zone(spark):
    """Two 31-degree strips produce over 250,000 runs. Two rectangles connecting them enclose a 200-metre hole."""
    zone_outlines = [
        ("west", box(5, 0, 5.001, 31)),
        ("east", box(5.003, 0, 5.004, 31)),
        ("00", box(0, 0, 0.01, 0.01)),
    ]
    zone_outlines += [
        ("lower rung", box(5, 1, 5.004, 1.001)),
        ("upper rung", box(5, 1.003, 5.004, 1.004)),
    ]
    shell, hole, trimmed = dissolve(
        spark, zone_outlines, [("trimmed", zone) for zone, _ in zone_outlines]
    )["trimmed"]
    assert shell.outline.count(",") == 12 and not shell.is_hole
    assert hole.is_hole and hole.area_km2 == approx(0.195**2, rel=0.3)
    assert not trimmed.is_hole and trimmed.area_km2 == approx(0.147**2, rel=0.3)


def test_shuffles_only_blocks_in_zones_without_outlines(spark, as_if_large):
    rows = [(f"b{n}", "drawn", "", n / 1e6, 0.005) for n in range(5_000)] + [
        ("lone", "undrawn", "", 1.0, 0.0)
    ]
    inputs = (
        frame(
            spark,
            "scenario_id string, zone_id string",
            [("a", "drawn"), ("a", "undrawn")],
        ),
        parse_outlines(
            frame(spark, OUTLINE_SCHEMA, [("drawn", box(0, 0, 0.01, 0.01))])
        ),
        materialize(frame(spark, "blocks", rows)),
        frame(spark, "block_filter", [("other", "b1")]),
    )
    rings, written_dfs = capture_parquet_writes(
        lambda: outlines.build_trade_area_outlines(*inputs)
    )
    assert sorted_tuples(rings, "ring_no", "area_km2") == [
        (1, approx(1.14**2, rel=0.03)),
        (2, approx(0.197**2, rel=0.3)),
    ]
    assert max(shuffle_row_counts(*written_dfs)) < 1_000
