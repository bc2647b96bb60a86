"""Validate and deduplicate raw input rows.

Exact duplicates are reduced to one row. Rows with the same key but conflicting values are all rejected, because
there is no way to tell which is correct. Each ``accept_*`` function has a ``get_rejected_*`` counterpart that returns
the remaining input rows with a ``reason``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from shopshed.functions.geo import has_coordinates, latitude, longitude
from shopshed.functions.numbers import finite
from shopshed.partitioning import (
    prepare_for_skew_join,
    coalesce_if_small,
    select_distinct_keys,
)


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns`` (default: all). Unlike ``dropna``, this allows predicate pushdown."""
    return df.where(
        " AND ".join(f"`{name}` IS NOT NULL" for name in columns or df.columns)
    )


def first_matching_reason(**conditions: Column) -> Column:
    """Return a ``reason`` column with the name of the first true condition, or null if none is true."""
    return coalesce(
        *(when(condition, name) for name, condition in conditions.items())
    ).alias("reason")


def deduplicate_consistent_rows(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Return one row for each non-null key whose rows are all identical."""
    return prepare_for_skew_join(
        _get_min_max_rows(df, key_cols)
        .where(col("_least") == col("_most"))
        .select(*key_cols, "_least.*")
    )


def find_conflicting_keys(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Return the non-null keys whose rows have conflicting values."""
    return (
        _get_min_max_rows(df, key_cols)
        .where(col("_least") != col("_most"))
        .select(*key_cols)
    )


def _get_min_max_rows(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Return the minimum and maximum row per key. A task shuffles only those two, however often the key repeats."""
    values = struct(*(name for name in df.columns if name not in key_cols))
    grouped = drop_null_rows(coalesce_if_small(df), *key_cols).groupBy(*key_cols)
    return grouped.agg(F.min(values).alias("_least"), F.max(values).alias("_most"))


def filter_valid_blocks(blocks: DataFrame) -> DataFrame:
    """Return the rows that have a zone, coordinates and a null or non-negative spend."""
    return blocks.where(
        isnotnull("zone_id")
        & has_coordinates()
        & (isnull("spend") | (col("spend") >= 0))
    )


def accept_blocks(blocks: DataFrame) -> DataFrame:
    """Return one row per valid block, excluding null ids and ids with conflicting rows."""
    return filter_valid_blocks(deduplicate_consistent_rows(blocks, ["block_id"]))


def get_rejected_blocks(raw_blocks: DataFrame, accepted_blocks: DataFrame) -> DataFrame:
    """Return the raw rows of rejected blocks, with a ``reason``."""
    reason = first_matching_reason(
        no_block_id=isnull("block_id"),
        no_zone=isnull("zone_id"),
        no_position=~has_coordinates((longitude("lon"), latitude("lat"))),
        negative_spend=finite("spend") < 0,
        conflicting_rows=lit(True),
    )
    return raw_blocks.join(accepted_blocks, "block_id", "left_anti").select("*", reason)


def accept_stores(stores: DataFrame) -> DataFrame:
    """Deduplicate stores by name, excluding null names and names with conflicting rows."""
    return deduplicate_consistent_rows(stores, ["store"])


def get_rejected_stores(raw_stores: DataFrame, accepted_stores: DataFrame) -> DataFrame:
    """Return the raw rows of rejected stores, with a ``reason``."""
    reason = first_matching_reason(no_name=isnull("store"), conflicting_rows=lit(True))
    return raw_stores.join(accepted_stores, "store", "left_anti").select("*", reason)


def accept_sites(sites: DataFrame) -> DataFrame:
    """Deduplicate sites by ``scenario_id``, excluding null ids and ids with conflicting rows."""
    return deduplicate_consistent_rows(sites, ["scenario_id"])


def get_rejected_sites(raw_sites: DataFrame, accepted_sites: DataFrame) -> DataFrame:
    """Return the raw rows of rejected sites, with a ``reason``."""
    reason = first_matching_reason(
        no_scenario=isnull("scenario_id"), conflicting_rows=lit(True)
    )
    return raw_sites.join(accepted_sites, "scenario_id", "left_anti").select(
        "*", reason
    )


def join_links_to_stores(store_zones: DataFrame, stores: DataFrame) -> DataFrame:
    """Deduplicate the links without nulls, counting occurrences in ``copies``, and join them to accepted stores."""
    return (
        drop_null_rows(store_zones)
        .groupBy("store", "zone_id")
        .agg(count("*").alias("copies"))
        .join(stores, "store")
    )


def accept_links(
    store_zones: DataFrame, stores: DataFrame, accepted_blocks: DataFrame
) -> DataFrame:
    """Return the links between an accepted store and a zone with at least one accepted block."""
    zones = select_distinct_keys(accepted_blocks, "zone_id")
    return (
        join_links_to_stores(store_zones, stores)
        .join(zones, "zone_id", "left_semi")
        .select("store", "zone_id", "copies")
    )


def get_rejected_links(
    store_zones: DataFrame, stores: DataFrame, accepted_links: DataFrame
) -> DataFrame:
    """Return the link rows whose store or zone is null or unknown, with a ``reason``."""
    reason = first_matching_reason(
        no_store=isnull("store"),
        no_zone=isnull("zone_id"),
        unknown_store=isnull("is_known"),
        unknown_zone=lit(True),
    )
    return (
        store_zones.join(accepted_links, ["store", "zone_id"], "left_anti")
        .join(stores.select("store", lit(True).alias("is_known")), "store", "left")
        .select("store", "zone_id", reason)
    )
