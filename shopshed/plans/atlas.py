"""Market tables optimized for spatial search, and the refresh logic for every table derived from the blocks.

| Table | Rows | Layout | Avoids |
| --- | --- | --- | --- |
| ``blocks`` | Block states | Bucketed by zone | Shuffling for joins on zone, and scanning other zones' files |
| ``block_cells`` | Block coordinates | Partitioned by map tile | Scanning tiles outside the search area |
| ``zone_index`` | Sums, counts and bounding box per zone | Sorted south to north | Averaging blocks to get centroids |
| ``zone_stores`` | Nearby and linked stores per zone | Sorted south to north | Joining blocks and stores |

Each table is built on first use. It records the versions of its source tables in the same commit as its rows.
After block revisions, only the affected zones are recomputed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shopshed.operators import change_logs, zone_index
from shopshed.partitioning import filter_by_keys
from shopshed.plans.data import Data
from shopshed.session import run_concurrently
from shopshed.sources.catalog import read_bucketed
from shopshed.sources.saved_table import SavedTable
from shopshed.sources.scratch import materialize

# Refreshes a table derived from the blocks, given the changed zones. Passing None triggers a full rebuild.
RefreshFn = Callable[[SavedTable, DataFrame | None], object]


def get_changed_zones(data: Data, since: int) -> DataFrame:
    """Return the zones changed by revisions after version ``since`` of the block table."""
    changes = data.workspace.table("zone_changes", "zone_id")
    if not changes.exists():
        return data.blocks.select("zone_id").limit(0)
    return changes.read().where(col("write_no") > since).select("zone_id")


def catch_up(
    data: Data, table: SavedTable, refresh: RefreshFn, also_from: Sequence[str] = ()
) -> SavedTable:
    """Refresh a table with everything that any job has loaded or merged since its last write.

    The table is fully rebuilt if the blocks were reloaded or if any table in ``also_from`` has changed.
    """
    block_snapshot = data.block_table.snapshot()
    metadata = table.snapshot().notes
    source_versions = [
        (
            block_snapshot.notes["loaded_as"]
            if block_snapshot.version
            else data.edition("blocks")
        ),
        *map(data.edition, also_from),
    ]
    target_table = replace(
        table,
        notes={
            "origin": source_versions,
            "blocks": block_snapshot.version,
            "inputs": data.location,
        },
    )
    if metadata.get("origin") != source_versions:
        refresh(target_table, None)
    elif metadata["blocks"] < block_snapshot.version:
        refresh(target_table, materialize(get_changed_zones(data, metadata["blocks"])))
    return table


def make_zone_refresh(
    data: Data, transform: Callable[[DataFrame], DataFrame]
) -> RefreshFn:
    """Create the refresh function for a table whose rows for each zone are derived from that zone's blocks."""

    def refresh(table: SavedTable, changed_zones: DataFrame | None) -> None:
        blocks = data.afresh().blocks
        if changed_zones is None:
            table.overwrite(transform(blocks))
        else:
            table.replace(
                transform(filter_by_keys(blocks, changed_zones, "zone_id")),
                changed_zones,
            )

    return refresh


class DerivedTables:
    """Accessors for a workspace's derived tables, each built or refreshed on demand."""

    def __init__(self, data: Data) -> None:
        self.data, self.workspace = data, data.workspace

    def in_force(self, name: str) -> SavedTable:
        """Return a saved market or scenario table, falling back to a copy of the input table in the same layout."""
        if self.data.is_saved(name):
            return self.workspace.table(name)
        input_copy = replace(
            self.workspace.table(f"given_{name}"),
            notes={"origin": self.data.edition(name)},
        )
        if input_copy.snapshot().notes != input_copy.notes:
            if name == "blocks":
                input_copy.overwrite(change_logs.to_block_states(self.data.blocks))
            else:
                input_copy.overwrite(
                    self.data.stores if name == "stores" else self.data.saved(name)
                )
        return input_copy

    def blocks_by_zone(self) -> DataFrame:
        """Return the active blocks, bucketed so that joins and aggregations on ``zone_id`` need no shuffle."""
        return change_logs.filter_active_blocks(
            read_bucketed(self.in_force("blocks"))
        ).select(change_logs.BLOCK_COLUMNS)

    def zone_index(self) -> SavedTable:
        """Return the table of coordinate sums, counts and bounding boxes per zone."""
        return catch_up(
            self.data,
            self.workspace.table("zone_index"),
            make_zone_refresh(self.data, zone_index.zone_index),
        )

    def block_cells(self) -> SavedTable:
        """Return the table of block coordinates, partitioned by map tile."""
        return catch_up(
            self.data,
            self.workspace.table("block_cells"),
            make_zone_refresh(self.data, zone_index.block_cells),
        )

    def zone_stores(self) -> SavedTable:
        """Return the table of nearby and linked stores per zone."""

        def build_zone_stores(blocks: DataFrame) -> DataFrame:
            stores = self.in_force("stores").read()
            links = self.data.saved("store_zones")
            return zone_index.zone_stores(
                blocks, zone_index.zone_index(blocks), stores, links
            )

        table = self.workspace.table("zone_stores")
        return catch_up(
            self.data,
            table,
            make_zone_refresh(self.data, build_zone_stores),
            also_from=["stores", "store_zones"],
        )

    def is_searchable(self) -> bool:
        """Return whether the tables for searching around a few points have been built."""
        return self.workspace.table("block_cells").exists()

    def search_tables(self) -> list[SavedTable]:
        """Return ``block_cells``, ``zone_index`` and ``zone_stores``, refreshing them concurrently."""
        return run_concurrently(
            self.data.spark, self.block_cells, self.zone_index, self.zone_stores
        )

    def keep_current(self) -> None:
        """Eagerly refresh existing search tables after a job changes the market, since SQL users read them directly.

        Unsaved source tables are read from the previous input location, not from the batch being loaded.
        """
        if self.is_searchable():
            input_location = (
                self.workspace.table("block_cells").snapshot().notes["inputs"]
            )
            DerivedTables(
                Data(self.data.spark, input_location, self.workspace.path)
            ).search_tables()
