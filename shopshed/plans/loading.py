"""Jobs that validate the raw tables and publish clean ones. Rejected rows are written to ``problems/`` with a reason."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopshed.operators import cleaning, discovery, names
from shopshed.plans.atlas import DerivedTables
from shopshed.plans.data import Data
from shopshed.plans.updates import SavedBlocks
from shopshed.sources.workspace import Workspace


def load_blocks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish one validated row per block, for use by market-wide jobs."""
    data = Data(spark, data_dir, out_dir)
    accepted = SavedBlocks(data).load().read().drop("revision_id")
    data.workspace.problems("blocks").overwrite(
        cleaning.get_rejected_blocks(data.raw("blocks"), accepted)
    )
    return accepted


def load_stores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the stores that are uniquely identified by name."""
    data = Data(spark, data_dir, out_dir)
    accepted = (
        data.workspace.table("stores")
        .overwrite(cleaning.accept_stores(data["stores"]))
        .read()
    )
    data.workspace.problems("stores").overwrite(
        cleaning.get_rejected_stores(data.raw("stores"), accepted)
    )
    DerivedTables(data).keep_current()
    return accepted


def load_store_links(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the store-zone links that reference an existing store and zone."""
    data = Data(spark, data_dir, out_dir)
    links = cleaning.accept_links(data["store_zones"], data.stores, data.clean_blocks)
    accepted = data.workspace.table("store_zones").overwrite(links).read()
    rejected = cleaning.get_rejected_links(data["store_zones"], data.stores, accepted)
    data.workspace.problems("store_zones").overwrite(rejected)
    DerivedTables(data).keep_current()
    return accepted


def load_sites(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert a batch of sites by scenario, and return the saved rows for that batch."""
    data = Data(spark, data_dir, out_dir)
    saved_sites = data.workspace.table("sites").replace(data.sites).read()
    data.workspace.problems("sites").overwrite(
        cleaning.get_rejected_sites(data.raw("sites"), data.sites)
    )
    return saved_sites.join(data.sites, "scenario_id", "left_semi").select(
        *data.sites.columns
    )


def refresh_format_list(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the list of store formats that analysts use to select competitors."""
    formats = discovery.list_store_formats(Data(spark, data_dir)["stores"])
    return Workspace(spark, out_dir).export("format_list", formats, "store_format")


def match_store_names(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Suggest the intended store for each unmatched name, so that the rows referencing it can be corrected."""
    data = Data(spark, data_dir, out_dir).open(
        "stores", "store_zones", "sites", "weights", "factors", "receipts"
    )
    market_tables = [data["store_zones"], data["receipts"]]
    scenario_tables = [data.saved("weights"), data.saved("factors")]
    unmatched_names = names.find_unmatched_names(
        data["stores"], data.site_rows(), market_tables, scenario_tables
    )
    return names.suggest_stores(unmatched_names, data.stores)
