"""Tests for late events, duplicates and crash recovery. Each job run ingests one new batch of events."""

from __future__ import annotations

from datetime import date, datetime, timezone
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shopshed.sources.saved_table import SavedTable
from shopshed.sources.schemas import SCHEMAS
from shopshed.sources.workspace import Workspace
from shopshed.streaming import jobs
from tests.equator_town import FACTORS, MARKET, SITE, WEIGHTS
from tests.support import arrow_table, sorted_tuples, write_tables


def utc_date(day, month=1):
    return datetime(2025, month, day, tzinfo=timezone.utc)


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture
def deliver(spark, tmp_path, workspace):
    tables = {"sites": [SITE], "weights": WEIGHTS, "factors": FACTORS}
    data_dir = write_tables(
        tmp_path / "data",
        **MARKET,
        **{k: [("saved", *row) for row in tables[k]] for k in tables},
    )
    log_dir, file_ids = tmp_path / "log", count()
    log_dir.mkdir()

    def run_job(job, log_name, *rows):
        if rows:
            pq.write_table(
                arrow_table(SCHEMAS[log_name], rows),
                log_dir / f"{next(file_ids)}.parquet",
            )
        return sorted_tuples(job(spark, data_dir, workspace.path, str(log_dir)))

    return run_job


@pytest.fixture
def stop_after_saving(monkeypatch):
    """Fail the stream immediately after the next successful replace on the given table."""

    def inject_failure(table_name):
        original_replace = SavedTable.replace
        pending_failures = [table_name]

        def replace_then_fail(self, *args):
            original_replace(self, *args)
            if pending_failures and self.path.endswith(f"tables/{table_name}"):
                raise RuntimeError(f"stopped after {pending_failures.pop()}")
            return self

        monkeypatch.setattr(SavedTable, "replace", replace_then_fail)
        return pytest.raises(StreamingQueryException, match="stopped after")

    return inject_failure


def test_requests_apply_in_request_order_regardless_of_arrival(
    deliver, workspace, stop_after_saving
):
    def run_batch(*rows):
        return deliver(jobs.stream_site_requests, "site_requests", *rows)

    early_evaluate_request = (
        3,
        "new",
        "evaluate",
        utc_date(3),
        None,
        None,
        None,
        "Named",
        50.0,
    )
    invalid_request = (9, "new", "discover", utc_date(9), 1.0, 95.0, 1.0)
    assert run_batch(early_evaluate_request, invalid_request) == [
        ("saved", *SITE, None)
    ]
    with stop_after_saving("deciding_requests"):
        run_batch((2, "new", "discover", utc_date(2), 2.0, 2.0, 2.0), invalid_request)
    sites = run_batch(
        (1, "new", "discover", utc_date(1), 1.0, 1.0, 1.0),
        (4, "saved", *early_evaluate_request[2:]),
    )
    assert sites == [
        ("new", "Named", 2.0, 2.0, 50.0, 2.0, 3),
        ("saved", "Named", 0.0, 0.0, 50.0, 1.0, 4),
    ]
    assert sorted_tuples(
        workspace.problems("site_requests", "request_id").read(), "request_id", "reason"
    ) == [(9, "bad_lat")]


def test_empty_discovery_clears_lists_and_replay_does_not_restore_them(deliver):
    def run_batch(*rows):
        return [
            row[1:3] + row[5:]
            for row in deliver(jobs.stream_discovery, "site_requests", *rows)
        ]

    in_town_request = (1, "a", "discover", utc_date(1), 0.0, 0.0, 0.5)
    assert run_batch(in_town_request) == [("competitors", "S1", 1), ("zones", "Z1", 1)]
    assert run_batch((2, "a", "discover", utc_date(2), 90.0, 0.0, 0.5)) == []
    assert run_batch(in_town_request) == []


def test_zone_demand_recovers_from_failure_between_table_writes(
    deliver, stop_after_saving
):
    def run_batch(*rows):
        return [
            row[:3]
            for row in deliver(jobs.stream_zone_demand, "block_revisions", *rows)
        ]

    with stop_after_saving("zone_demand"):
        run_batch(
            (2, "b5", "Z2", "A", 0.05, 0.0, 100.0, None, utc_date(2)),
            (3, "b1", "Z1", "A", 0.0, 0.0, 1.0, True, utc_date(3)),
        )
    stale_revision = (1, "b1", "Z3", "A", 0.0, 0.0, 7.0, False, utc_date(1))
    assert run_batch(stale_revision) == [("Z1", 1, 2000.0), ("Z2", 3, 2100.0)]


def test_failed_scenario_recovers_in_later_batch(deliver):
    def run_batch(*rows):
        return [
            row[:4]
            for row in deliver(jobs.stream_candidate_capture, "block_revisions", *rows)
        ]

    assert run_batch((1, "b1", "Z1", "A", 0.0, 0.0, 1000.0, False, utc_date(1))) == []
    assert run_batch((2, "b1", "Z1", "A", 0.001, 0.0, 1000.0, False, utc_date(1))) == [
        ("saved", "NEW", 2, 2520.13)
    ]


def test_deduplicates_receipts_across_batches_and_restarts(
    deliver, workspace, stop_after_saving
):
    def run_batch(*rows):
        return deliver(jobs.stream_observed_capture, "receipts", *rows)

    valid_receipt = (1, 1, "b1", "S1", 10.0, utc_date(1, 6))
    unmatched_receipt = (2, 1, "b9", "S1", 5.0, utc_date(1, 6))
    with stop_after_saving("observed_capture"):
        run_batch(valid_receipt, valid_receipt, unmatched_receipt)
    revenue = run_batch(
        valid_receipt,
        unmatched_receipt,
        (3, 1, "b2", "S1", -2.5, utc_date(2, 6)),
        (4, 1, "b1", "S1", 1.0, utc_date(1)),
    )
    assert revenue == [
        (date(2025, 1, 1), "Z1", "S1", 1, 1.0),
        (date(2025, 6, 1), "Z1", "S1", 2, 7.5),
    ]
    assert sorted_tuples(
        workspace.problems("receipts", "receipt_id").read(), "receipt_id", "reason"
    ) == [(2, "unknown_block")]
