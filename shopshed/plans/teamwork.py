"""Concurrent edits by multiple analysts in a shared workspace.

Analysts do not need to coordinate. Each replaces only the rows of their own scenarios, and a write that conflicts with
another in the same table partition is retried against the newer version.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from shopshed.functions.numbers import finite
from shopshed.plans import editing
from shopshed.plans.atlas import DerivedTables
from shopshed.plans.data import SCENARIO_TABLES, Data
from shopshed.plans.discovery import Discovery, walkable_for_all
from shopshed.session import run_concurrently
from shopshed.sources.catalog import current_rows_sql
from shopshed.sources.migrations import MULTI_SCENARIO_LAYOUT

LIST_TABLES = ("trade_zones", "competitors")
# Maps each overview name to its saved table and the SQL expressions for zone_id, entry and amount.
OVERVIEW_PROJECTIONS = {
    "sites": ("sites", "NULL, store, sales_area"),
    "weights": ("weights", "zone_id, store, weight"),
    "factors": ("factors", "NULL, store, factor"),
    "block_filter": ("block_filter", "NULL, block_id, NULL"),
    "formats": ("formats", "NULL, store_format, NULL"),
    "trade_zones": ("trade_zones", "zone_id, NULL, distance_m"),
    "competitor_stores": ("competitors", "NULL, store, distance_m"),
}


def save_analyst_edits(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    scenario_ids: list[str],
    sheets_dir: str | None = None,
    delimiter: str = ",",
) -> DataFrame:
    """Save one analyst's sheets, run discovery for their sites and return their saved rows.

    Only sheets for ``scenario_ids`` are applied. Safe to run alongside other writers and to rerun if interrupted.
    """
    if isinstance(scenario_ids, str) or not scenario_ids:
        raise ValueError("scenario_ids must be a list of at least one id")
    data = Data(spark, data_dir, out_dir)
    is_own = col("scenario_id").isin(scenario_ids)
    _init_tables(data)
    _save_and_discover(data, editing.ingest_sheets(data, sheets_dir, delimiter), is_own)
    return _build_overview(data).where(is_own)


def save_concurrent_edits(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sheets_dir: str | None = None,
    delimiter: str = ",",
    analysts: int = 3,
) -> DataFrame:
    """Split scenarios across analysts, run their saves and discovery concurrently, and read the tables back via SQL."""
    if analysts < 1:
        raise ValueError("it takes at least one analyst")
    data = Data(spark, data_dir, out_dir)
    lines = editing.ingest_sheets(data, sheets_dir, delimiter)
    analyst_id = pmod(xxhash64("scenario_id"), lit(analysts))
    setup_tasks = (
        partial(walkable_for_all, data),
        partial(_init_tables, data),
        DerivedTables(data).zone_index,
    )
    analyst_task = partial(
        _save_and_discover, walkable=run_concurrently(spark, *setup_tasks)[0]
    )
    run_concurrently(
        spark,
        *(
            partial(analyst_task, data.afresh(), lines, analyst_id == n)
            for n in range(analysts)
        ),
    )
    return _build_overview(data)


def _init_tables(data: Data) -> None:
    list_table_tasks = (
        partial(data.workspace.table(name).ensure, MULTI_SCENARIO_LAYOUT[name])
        for name in LIST_TABLES
    )
    run_concurrently(
        data.spark,
        *(partial(data.scenario_table, name) for name in SCENARIO_TABLES),
        *list_table_tasks,
    )


def _save_and_discover(
    data: Data, lines: DataFrame, is_own: Column, walkable: DataFrame | None = None
) -> None:
    editing.save_sheets(data, lines.where(is_own))
    Discovery(
        data, data.saved("sites").where(is_own), shared_walkable=walkable
    ).save_lists()


def _build_overview(data: Data) -> DataFrame:
    """Union the current rows of the seven saved tables under a common schema."""
    queries = (
        f"SELECT '{name}', scenario_id, {columns} FROM ({current_rows_sql(data.workspace.table(table).path)})"
        for name, (table, columns) in OVERVIEW_PROJECTIONS.items()
    )
    overview = data.spark.sql(" UNION ALL ".join(queries)).toDF(
        "table_name", "scenario_id", "zone_id", "entry", "amount"
    )
    return overview.withColumn("amount", finite("amount"))
