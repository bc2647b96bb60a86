"""Tests for data quality reports: rejected records and their rejection reasons."""

from __future__ import annotations

from datetime import datetime, timezone

from shopshed.operators import change_logs, cleaning, discovery, maps, reports
from shopshed.sources.schemas import OUTLINE_SCHEMA
from tests.support import frame, sorted_tuples

NOON = datetime(2025, 1, 1, 12, tzinfo=timezone.utc)


def test_deduplicates_identical_stores_and_rejects_conflicting_rows(spark):
    raw = frame(
        spark,
        "stores",
        [("copied", "A"), ("copied", "A"), ("torn", "A"), ("torn", None), (None, "A")],
    )
    accepted = cleaning.accept_stores(raw)
    assert sorted_tuples(accepted, "store") == [("copied",)]
    assert sorted_tuples(cleaning.accept_stores(accepted)) == sorted_tuples(accepted)
    rejected = sorted_tuples(
        cleaning.get_rejected_stores(raw, accepted), "store", "reason"
    )
    assert rejected == [
        ("torn", "conflicting_rows"),
        ("torn", "conflicting_rows"),
        (None, "no_name"),
    ]


def test_conflicts_are_reported_by_table(spark):
    stores = frame(spark, "stores", [("S1", "A"), ("S1", "B"), ("S2", "A")])
    sites = frame(
        spark, "sites", [("a", "NEW"), ("a", "OTHER"), ("b", "NEW"), ("b", "NEW")]
    )
    factors = frame(
        spark,
        "factors",
        [("b", "S1", 1.0), ("b", "S1", 2.0), ("b", "S2", 1.0), ("b", "S2", None)],
    )
    conflicts = sorted_tuples(reports.find_conflicting_inputs(stores, sites, factors))
    assert conflicts == [
        ("factors", "b", "S1"),
        ("sites", "a", None),
        ("stores", None, "S1"),
    ]


def test_sites_missing_coordinates_or_radius_are_unsearchable(spark):
    rows = [
        ("fine", None, 1.0, 1.0, None, 2.0),
        ("lost", None, 1.0, None, None, 2.0),
        ("tiny", None, 1.0, 1.0),
    ]
    unsearchable = discovery.unsearchable_sites(frame(spark, "sites", rows))
    assert sorted_tuples(unsearchable, "scenario_id", "reason") == [
        ("lost", "no_position"),
        ("tiny", "no_radius"),
    ]


def test_invalid_request_reports_first_validation_error(spark):
    requests_by_reason = {
        "no_scenario_id": ("", "discover", NOON, 1.0, 1.0, 1.0),
        "bad_request_kind": ("a", None, NOON),
        "bad_lon": ("a", "discover", NOON),
        "bad_radius_km": ("a", "discover", NOON, 1.0, 1.0),
        "no_store": ("a", "evaluate", NOON, None, None, None, "", 1.0),
        "bad_sales_area": ("a", "evaluate", NOON, None, None, None, "NEW"),
    }
    log = frame(
        spark,
        "site_requests",
        [
            (request_id, *row)
            for request_id, row in enumerate(requests_by_reason.values())
        ]
        * 2,
    )
    assert sorted_tuples(
        change_logs.filter_invalid_requests(log), "request_id", "reason"
    ) == list(enumerate(requests_by_reason))


def test_duplicate_revisions_without_block_id_are_reported_once(spark):
    log = frame(spark, "block_revisions", [(1, None), (1, None), (2, "b1")])
    assert sorted_tuples(
        change_logs.filter_invalid_revisions(log), "revision_id", "reason"
    ) == [(1, "no_block_id")]


def test_invalid_outline_is_reported_even_if_zone_has_a_valid_one(spark):
    valid_wkt = "POLYGON((0 0, 1 0, 1 1, 0 0))"
    outlines_df = frame(
        spark,
        OUTLINE_SCHEMA,
        [
            ("fine", valid_wkt),
            ("mixed", valid_wkt),
            ("mixed", valid_wkt[:15]),
            ("none", None),
        ],
    )
    errors = sorted_tuples(maps.find_outline_errors(maps.parse_outlines(outlines_df)))
    assert errors == [("mixed", "unreadable", True), ("none", "no_outline", False)]
