"""Expose saved tables to SQL-only readers, by path or by name in the session catalog.

No metastore server is required. A saved table is registered as an external table over all of its writes, and a view
selects the current partitions. Spark can then use bucket and partition metadata for pruning and shuffle-free joins.
"""

from __future__ import annotations

import hashlib
from threading import RLock

from pyspark.sql import DataFrame

from shopshed.sources import folders
from shopshed.sources.saved_table import SavedTable, Snapshot

FILES_DATABASE = "shopshed_files"

# Catalog commands are non-atomic check-then-act operations, so serialize them across this process's threads.
catalog_lock = RLock()


def current_rows_sql(path: str) -> str:
    """Return a query that reads the table at ``path`` from any Spark session, without the catalog or this library."""
    return f"""
        SELECT * EXCEPT (write, part) FROM parquet.`{path}/rows` WITH (mergeSchema = true)
        WHERE (part, write) IN (SELECT inline(max_by(parts, version)) FROM json.`{path}/versions`)
    """


def short_digest(text: str) -> str:
    """Return a truncated SHA-256 digest, used to represent a path in an identifier."""
    return hashlib.sha256(text.encode()).hexdigest()[:16]


def sql_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def read_bucketed(table: SavedTable) -> DataFrame:
    """Read the same rows as ``table.read()`` with bucket metadata, for shuffle-free joins and grouping by bucket key."""
    return table.spark.sql(_register_snapshot(table, table.snapshot())).drop(
        "part", "buckets"
    )


def publish_view(table: SavedTable, view: str) -> None:
    """Create or update a view of the current rows. ``<view>_parts`` adds ``part`` and the bucket count, ``buckets``."""
    spark = table.spark
    parts_view = f"{view}_parts"
    published_version = 0
    with catalog_lock:
        # Recheck the version: another process may have published a newer commit just before this one publishes.
        while (snapshot := table.snapshot()).version > published_version:
            queries = {
                parts_view: _register_snapshot(table, snapshot),
                view: f"SELECT * EXCEPT (part, buckets) FROM {parts_view}",
            }
            for name, query in queries.items():
                spark.sql(
                    f"{'ALTER' if spark.catalog.tableExists(name) else 'CREATE'} VIEW {name} AS {query}"
                )
            published_version = snapshot.version


def _register_snapshot(table: SavedTable, snapshot: Snapshot) -> str:
    """Register the snapshot's schema and partitions in the catalog, and return a query for its rows."""
    spark = table.spark
    location = folders.qualify_path(table.spark, f"{table.path}/rows")
    column_types = {f"`{column}`": dtype for column, dtype in snapshot.columns.items()}
    bucket_clause = (
        f"CLUSTERED BY ({', '.join(snapshot.cluster)}) INTO {snapshot.buckets} BUCKETS"
    )
    with catalog_lock:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {FILES_DATABASE}")
        # Column types cannot be altered, so a table overwritten with different types is registered under a new name.
        for layout in (snapshot.buckets, (snapshot.buckets, column_types)):
            name = f"{FILES_DATABASE}.t{short_digest(f'{location} {layout}')}"
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} ({_columns_ddl(column_types)}, write string, part int) USING parquet "
                f"PARTITIONED BY (write, part) {bucket_clause if snapshot.buckets > 1 else ''} LOCATION {sql_literal(location)}"
            )
            catalog_types = {
                f"`{column}`": dtype for column, dtype in spark.table(name).dtypes
            }
            if all(
                catalog_types.get(column, dtype) == dtype
                for column, dtype in column_types.items()
            ):
                break
        if new_columns := {
            column: dtype
            for column, dtype in column_types.items()
            if column not in catalog_types
        }:
            spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({_columns_ddl(new_columns)})")
        if snapshot.writes:
            partition_specs = (
                f"PARTITION (write = '{write_id}', part = {part})"
                for part, write_id in snapshot.writes.items()
            )
            spark.sql(
                f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(partition_specs)}"
            )
    current_partitions = ", ".join(
        f"'{write_id}/{part}'" for part, write_id in snapshot.writes.items()
    )
    partition_filter = (
        f"concat(write, '/', part) IN ({current_partitions})"
        if current_partitions
        else "false"
    )
    return f"SELECT {', '.join(column_types)}, part, {snapshot.buckets} AS buckets FROM {name} WHERE {partition_filter}"


def _columns_ddl(column_types: dict[str, str]) -> str:
    return ", ".join(f"{column} {dtype}" for column, dtype in column_types.items())
