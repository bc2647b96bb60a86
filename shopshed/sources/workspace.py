"""The jobs' output directory, where saved scenarios persist between runs."""

from __future__ import annotations

import re
import uuid
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from shopshed.functions.map_cells import TILE_SQL
from shopshed.sources import catalog, folders
from shopshed.sources.saved_table import SavedTable
from shopshed.sources.scratch import new_scratch_path
from shopshed.sources.sheet_files import SheetStore
from shopshed.sources.versions import VersionedPath

# Use spreadsheet-style quoting and preserve leading and trailing whitespace in names.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# With the default nullValue, the CSV reader would parse quoted empty strings as null, not just empty fields.
NULL_SENTINEL = uuid.uuid4().hex

BLOCK_LAYOUT = {
    "key": ["block_id"],
    "cluster": ["zone_id"],
    "order": ["zone_id", "block_id"],
    "least_buckets": 8,
}
ZONE_LAYOUT = {"key": ["zone_id"], "order": ["south", "zone_id"]}
# Storage layouts of the market tables. ``given_<name>`` is a copy of an input table that has not been saved.
TABLE_LAYOUTS = {
    "blocks": {**BLOCK_LAYOUT, "codec": "zstd"},
    "given_blocks": BLOCK_LAYOUT,
    "block_cells": {
        "key": ["zone_id"],
        "partition": TILE_SQL,
        "order": ["cell", "zone_id"],
    },
    "zone_index": ZONE_LAYOUT,
    "zone_stores": ZONE_LAYOUT,
}


class Workspace:
    """Resolves the tables, sheets and reports under ``path``, which defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        if path is not None and not path.strip():
            raise ValueError("the output location is empty")
        self.spark = spark
        self.path = path or new_scratch_path(spark, "workspace")

    def table(self, name: str, *key_cols: str) -> SavedTable:
        """Return a saved table with its predefined layout, or else keyed by ``key_cols`` (default ``scenario_id``)."""
        layout = TABLE_LAYOUTS.get(name, {"key": key_cols or ("scenario_id",)})
        return SavedTable(
            self.spark,
            f"{self.path}/tables/{name}",
            on_commit=partial(self._show, name),
            **layout,
        )

    def attach(self, database: str | None = None) -> str:
        """Register the saved tables and reports (as ``problems_<name>``) in a catalog database and return its name.

        Later commits by jobs that share the catalog refresh the views. Attach again to pick up other jobs' commits.
        """
        database = (
            database
            or f"shopshed_{catalog.short_digest(folders.qualify_path(self.spark, self.path))}"
        ).lower()
        if not re.fullmatch(r"[a-z_][a-z0-9_]*", database):
            raise ValueError(
                "a database name takes only letters, digits and underscores"
            )
        location = catalog.sql_literal(self._home(database))
        with catalog.catalog_lock:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {location}"
            )
        if database not in self.databases():
            raise ValueError(f"the database {database} is in use for something else")
        for name in folders.children(self.spark, f"{self.path}/tables"):
            catalog.publish_view(self.table(name), f"{database}.{name}")
        for name in folders.children(self.spark, f"{self.path}/problems"):
            catalog.publish_view(self.problems(name), f"{database}.problems_{name}")
        return database

    def databases(self) -> list[str]:
        """List this session's databases attached to the workspace. Each has an empty directory under ``catalog/``."""
        existing = filter(
            self.spark.catalog.databaseExists,
            folders.children(self.spark, f"{self.path}/catalog"),
        )
        locations = {
            name: self.spark.catalog.getDatabase(name).locationUri for name in existing
        }
        return [
            name
            for name, location in locations.items()
            if self._home(name) in (location, unquote(location))
        ]

    def problems(self, name: str, *key_cols: str) -> SavedTable:
        """Return a quarantine table or error report."""
        refresh_views = partial(self._show, f"problems_{name}")
        return SavedTable(
            self.spark,
            f"{self.path}/problems/{name}",
            key_cols or ("scenario_id",),
            on_commit=refresh_views,
        )

    def sheets(self, name: str) -> SheetStore:
        """Return the store for a sheet type, which holds one file per scenario."""
        return SheetStore(self.spark, f"{self.path}/sheets/{name}")

    def model(self, name: str) -> VersionedPath:
        """Return the versioned path of a fitted model."""
        return VersionedPath(self.spark, f"{self.path}/models/{name}")

    def stream_folder(self, name: str) -> str:
        """Return the directory that holds a stream's checkpoint."""
        return f"{self.path}/streams/{name}"

    def publish(self, name: str, df: DataFrame, file_format: str) -> str:
        """Write ``df`` as ``parquet`` or ``csv``, replacing the previous output, and return the output directory."""
        writer = df.write.format(file_format).options(
            **CSV_OPTIONS if file_format == "csv" else {}
        )
        return VersionedPath(self.spark, f"{self.path}/{name}").add(writer.save)

    def export(self, name: str, df: DataFrame, *sort_cols: str) -> DataFrame:
        """Publish ``df`` as globally sorted CSV files and read them back."""
        export_dir = self.publish(f"exports/{name}", df.orderBy(*sort_cols), "csv")
        return (
            self.spark.read.schema(df.schema)
            .options(**CSV_OPTIONS)
            .csv(export_dir, nullValue=NULL_SENTINEL)
        )

    def _home(self, database: str) -> str:
        return folders.qualify_path(self.spark, f"{self.path}/catalog/{database}")

    def _show(self, name: str, table: SavedTable) -> None:
        for database in self.databases():
            catalog.publish_view(table, f"{database}.{name}")
