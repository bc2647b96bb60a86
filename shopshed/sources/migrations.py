"""Create the scenario tables and migrate them from the single-user layout."""

from __future__ import annotations

from functools import partial

from shopshed.session import run_concurrently
from shopshed.sources.schemas import SCHEMAS
from shopshed.sources.workspace import Workspace

# Legacy schemas from when all users shared a single study.
SINGLE_USER_LAYOUT = {
    "sites": "store string, lon double, lat double, sales_area double",
    "factors": "store string, factor double",
    "competitors": "store string, distance_m double",
    "trade_zones": "zone_id string, distance_m double",
    "weights": "store string, zone_id string",
}

MULTI_SCENARIO_LAYOUT = {
    **{
        name: SCHEMAS[name]
        for name in ("sites", "factors", "weights", "block_filter", "formats")
    },
    "competitors": "scenario_id string, store string, distance_m double, store_pos int",
    "trade_zones": "scenario_id string, zone_id string, distance_m double, zone_pos int",
}


def apply_layout(workspace: Workspace, layout: dict[str, str]) -> None:
    """Create missing tables and add missing columns. This is idempotent and does not modify existing rows."""
    run_concurrently(
        workspace.spark,
        *(
            partial(workspace.table(name).ensure, schema)
            for name, schema in layout.items()
        ),
    )


def upgrade(workspace: Workspace) -> None:
    """Create the scenario tables or migrate them to the latest schema. New columns are null for existing rows."""
    for layout in (SINGLE_USER_LAYOUT, MULTI_SCENARIO_LAYOUT):
        apply_layout(workspace, layout)
