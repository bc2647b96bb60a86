"""SQL table functions for discovery and the gravity model, defined in this package's SQL files.

The functions are read-only and query the workspace's catalog views, so each call sees all previously committed data.
They accept literals or, with ``LATERAL``, columns from a table of any size.
"""

from __future__ import annotations

import re
from pathlib import Path
from string import Template

from pyspark.sql import SparkSession

from shopshed.functions import map_cells
from shopshed.functions.geo import METRES_PER_DEGREE, distance_sql
from shopshed.functions.text import PARTIAL_ZONE_MARKER
from shopshed.operators.discovery import ALL_FORMATS
from shopshed.sources import catalog

# Macros available in the SQL files. They take plain column names and are expanded by text substitution.
SQL_MACROS = {
    "metres": distance_sql,
    "row_at": map_cells.row_sql,
    "column_at": map_cells.column_sql,
    "tile_at": map_cells.tile_sql,
    "cell_at": map_cells.cell_sql,
}
MACRO_CALL_PATTERN = re.compile(rf"\b({'|'.join(SQL_MACROS)})\(([^()]*)\)")
CONSTANTS = {
    "metres_per_degree": f"{METRES_PER_DEGREE}D",
    "cells_per_degree": map_cells.CELLS_PER_DEGREE,
    "all_formats": ALL_FORMATS,
    "partial_mark": PARTIAL_ZONE_MARKER,
    # Approximate maximum number of blocks per join key when joining a zone's blocks to its stores.
    "slice_blocks": 5_000,
}


def create_function(spark: SparkSession, database: str, name: str) -> None:
    """Register the function over the database's views as ``name``, and as ``<database>_<name>`` to disambiguate."""
    reached_zones = _render_sql(
        "reached_zones", database=database, circle=_render_sql("circle")
    )
    definition = _render_sql(name, database=database, reached_zones=reached_zones)
    with catalog.catalog_lock:
        for function_name in (name, f"{database}_{name}"):
            spark.sql(
                f"CREATE OR REPLACE TEMPORARY FUNCTION {function_name}{definition}"
            )


def _render_sql(name: str, **substitutions: str) -> str:
    sql = Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")
    sql = MACRO_CALL_PATTERN.sub(
        lambda match: SQL_MACROS[match[1]](*match[2].split(", ")), sql
    )
    return Template(sql).substitute(CONSTANTS | substitutions)
