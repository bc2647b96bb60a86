"""Merge the site request and block revision change logs into saved tables.

The merges are idempotent and accept any subset of a log in any order, so the streaming jobs reuse them unchanged.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shopshed.operators import change_logs, cleaning, gravity
from shopshed.operators.cleaning import drop_null_rows
from shopshed.operators.gravity import Allocation
from shopshed.operators.scenarios import (
    SCENARIO_ZONE_STORE_KEY,
    ScenarioInputs,
    filter_by_zones,
    compute_input_digests,
    filter_scenarios,
    build_weighted_offers,
)
from shopshed.partitioning import estimate_input_bytes, select_distinct_keys
from shopshed.plans.atlas import DerivedTables, catch_up, get_changed_zones
from shopshed.plans.data import MODEL_TABLES, Data
from shopshed.session import run_concurrently
from shopshed.sources.saved_table import SavedTable
from shopshed.sources.schemas import SCHEMAS, column_types
from shopshed.sources.scratch import materialize

REQUESTED_SITES_SCHEMA = f"{SCHEMAS['sites']}, last_request_id bigint"


class SavedSites:
    """The workspace's site table, initialized from the validated input sites."""

    def __init__(self, data: Data) -> None:
        self.sites = data.scenario_table("sites").ensure(REQUESTED_SITES_SCHEMA)
        self.deciding = data.workspace.table("deciding_requests")
        self.quarantine = data.workspace.problems("site_requests", "request_id")

    def merge(self, requests: DataFrame) -> None:
        """Upsert the requests, comparing them with the latest saved requests to handle late arrivals."""
        run_concurrently(
            requests.sparkSession,
            lambda: self._apply(requests),
            lambda: self.quarantine.replace(
                change_logs.filter_invalid_requests(requests)
            ),
        )

    def read(self) -> DataFrame:
        """Return the current sites."""
        return self.sites.read().select(*column_types(REQUESTED_SITES_SCHEMA))

    def _apply(self, requests: DataFrame) -> None:
        previous_requests = filter_scenarios(
            self.deciding.read_or(requests.limit(0)),
            requests.select("scenario_id").distinct(),
        )
        latest_requests = materialize(
            change_logs.deciding_requests(previous_requests.unionByName(requests))
        )
        self.deciding.replace(latest_requests)
        self.sites.replace(
            change_logs.build_site_upserts(self.sites.read(), latest_requests)
        )


class SavedBlocks:
    """The workspace's single block state table, plus a log of the zones changed by each write."""

    def __init__(self, data: Data) -> None:
        self.data, self.states = data, data.block_table
        self.changes = data.workspace.table("zone_changes", "zone_id")
        self.quarantine = data.workspace.problems("block_revisions", "revision_id")

    def load(self) -> SavedBlocks:
        """Overwrite the table with the validated input blocks. Dependent tables will be fully rebuilt."""
        target_table = replace(
            self.states, notes={"loaded_as": self.states.versions.latest() + 1}
        )
        input_blocks = self.data["blocks"]
        target_table.overwrite(
            change_logs.to_block_states(cleaning.accept_blocks(input_blocks)),
            estimate_input_bytes(input_blocks),
        )
        DerivedTables(self.data).keep_current()
        return self

    def start(self) -> SavedBlocks:
        """Run the initial load if the table does not exist."""
        return self if self.states.exists() else self.load()

    def merge(self, revisions: DataFrame) -> SavedBlocks:
        """Apply the valid revisions and quarantine the invalid ones."""
        run_concurrently(
            revisions.sparkSession,
            lambda: self._apply(revisions),
            lambda: self.quarantine.replace(
                change_logs.filter_invalid_revisions(revisions)
            ),
        )
        DerivedTables(self.data).keep_current()
        return self

    def read(self) -> DataFrame:
        """Return the active blocks, each with its source ``revision_id``."""
        return change_logs.filter_active_blocks(self.states.read()).select(
            *change_logs.BLOCK_COLUMNS, "revision_id"
        )

    def _apply(self, revisions: DataFrame) -> None:
        """Log the affected zones before saving the new states, which overwrite each block's previous zone."""
        states = self.states.read()
        revised_states = materialize(
            change_logs.compute_revised_states(states, revisions)
        )
        next_version = lit(self.states.versions.latest() + 1).cast("long")
        self.changes.replace(
            change_logs.get_affected_zones(revised_states).withColumn(
                "write_no", next_version
            )
        )
        self.states.replace(revised_states.select(*states.columns))


class IncrementalCapture:
    """A saved model result that is refreshed incrementally after block revisions or analyst edits.

    Each row stores a digest of its scenario's offers and block filter. A scenario is recomputed when a revision affects
    one of its zones or its digest changes. ``result`` builds the rows to save from a model run.
    """

    def __init__(
        self,
        data: Data,
        name: str,
        result: Callable[[ScenarioInputs, Allocation], DataFrame],
    ) -> None:
        self.data = data
        self.table = data.workspace.table(name)
        self.result = result
        self._editions: list[str] = []

    def catch_up(self) -> IncrementalCapture:
        """Recompute the scenarios whose saved rows are stale."""
        input_versions = [self.data.edition(name) for name in ("stores", *MODEL_TABLES)]
        if input_versions != self._editions:
            self._editions, inputs = input_versions, self.data.afresh().scenarios()
            self._offers = materialize(build_weighted_offers(inputs))
            self._digests = materialize(
                compute_input_digests(self._offers, inputs.block_filter)
            )
        catch_up(self.data, self.table, self._refresh)
        if self._is_edited():
            self._rerun(self.table, self._edited())
        return self

    def read(self) -> DataFrame:
        """Return the saved rows without the digest column."""
        return self.table.read().drop("digest")

    def _is_edited(self) -> bool:
        return self.table.snapshot().notes["scenarios"] != self._editions

    def _edited(self) -> DataFrame:
        """Return scenarios whose digest has changed. Those with no saved rows have no saved digest and are retried."""
        all_digests = (
            self.table.read()
            .select(self._digests.columns)
            .distinct()
            .unionByName(self._digests)
        )
        return (
            all_digests.groupBy(all_digests.columns)
            .count()
            .where("count = 1")
            .select("scenario_id")
        )

    def _refresh(self, table: SavedTable, zones: DataFrame | None) -> None:
        stale_ids = (
            None
            if zones is None
            else find_affected_scenarios(self.data.saved("weights"), zones)
        )
        self._rerun(
            table,
            (
                stale_ids.unionByName(self._edited())
                if stale_ids is not None and self._is_edited()
                else stale_ids
            ),
        )

    def _rerun(self, table: SavedTable, stale_ids: DataFrame | None) -> None:
        table = replace(table, notes=table.notes | {"scenarios": self._editions})
        stale_ids = None if stale_ids is None else materialize(stale_ids.distinct())
        inputs = self.data.afresh().scenarios().only(stale_ids)
        allocation = Allocation.of(
            inputs, offers=filter_scenarios(self._offers, stale_ids), single_pass=True
        )
        rows = self.result(inputs, allocation).join(self._digests, "scenario_id")
        if stale_ids is None:
            table.overwrite(rows)
        else:
            table.replace(rows, stale_ids)


def find_affected_scenarios(weights: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the IDs of scenarios whose weights reference any of the given zones."""
    return select_distinct_keys(
        drop_null_rows(filter_by_zones(weights, zones), "scenario_id"), "scenario_id"
    )


def apply_site_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the analysts' discover and evaluate requests into the saved sites."""
    data = Data(spark, data_dir, out_dir).open("sites", "site_requests")
    sites = SavedSites(data)
    sites.merge(data["site_requests"])
    return sites.read()


def merge_block_revisions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert or soft-delete saved blocks according to their latest revision."""
    data = Data(spark, data_dir, out_dir).open("blocks", "block_revisions")
    return SavedBlocks(data).start().merge(data["block_revisions"]).read()


def refresh_capture(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh the saved capture, recomputing only scenarios that were edited or affected by block revisions.

    ``refreshed`` flags scenarios with a zone that has been revised since the blocks were loaded.
    """
    data = Data(spark, data_dir, out_dir)
    blocks = SavedBlocks(data).start()

    def build_capture_rows(inputs: ScenarioInputs, allocation: Allocation) -> DataFrame:
        changed_zones = get_changed_zones(
            data, since=data.block_table.snapshot().notes["loaded_as"]
        )
        refresh_flags = find_affected_scenarios(
            inputs.weights, changed_zones
        ).withColumn("refreshed", lit(True))
        rows = (
            gravity.compute_demand_capture(allocation)
            .join(refresh_flags, "scenario_id", "left")
            .fillna(False, "refreshed")
        )
        return rows.select(
            *SCENARIO_ZONE_STORE_KEY, "capture", "distance_km", "refreshed"
        )

    capture = IncrementalCapture(data, "capture", build_capture_rows)
    if not capture.table.exists():
        capture.catch_up()
    blocks.merge(data["block_revisions"])
    return capture.catch_up().read()
