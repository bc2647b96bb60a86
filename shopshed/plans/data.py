"""Access to a job's input tables and workspace."""

from __future__ import annotations

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from shopshed.operators import change_logs, cleaning
from shopshed.operators.market import Market
from shopshed.operators.scenarios import ScenarioInputs
from shopshed.partitioning import select_distinct_keys
from shopshed.session import run_concurrently, apply_scale_defaults
from shopshed.sources.catalog import read_bucketed
from shopshed.sources.inputs import fingerprint, nullify_invalid_values, read_raw
from shopshed.sources.saved_table import SavedTable
from shopshed.sources.schemas import SCHEMAS, column_types
from shopshed.sources.scratch import materialize
from shopshed.sources.workspace import Workspace

MODEL_TABLES = ("sites", "weights", "factors", "block_filter")
SCENARIO_TABLES = (*MODEL_TABLES, "formats")
MARKET_TABLES = ("blocks", "stores", "store_zones")
# Optional columns that a scenario table stores in addition to its input schema, when a job provides them.
EXTRA_COLUMNS = ("zone_pos", "last_request_id")


class Data:
    """Lazily loads the tables in ``data_dir``. ``data[name]`` returns a table with invalid numbers set to null.

    Market and scenario tables default to the input table of the same name. Once a table is saved in the workspace at
    ``out_dir``, that copy takes precedence, and only the loading jobs still read the input table.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, out_dir: str | None = None
    ) -> None:
        if not data_dir or not data_dir.strip():
            raise ValueError("the location of the input tables is empty")
        apply_scale_defaults(spark)
        self.spark = spark
        self.location = data_dir
        self.workspace = Workspace(spark, out_dir)
        self._is_lasting = out_dir is not None
        self._raw: dict[str, DataFrame] = {}
        self._tables: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        """Return an input table with its raw values, for quarantining rejected rows."""
        if name not in self._raw:
            self._raw[name] = read_raw(self.spark, self.location, name)
        return self._raw[name]

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = nullify_invalid_values(self.raw(name))
        return self._tables[name]

    def open(self, *names: str) -> Data:
        """Run file listing and validation for several input tables concurrently."""
        run_concurrently(
            self.spark,
            *(
                partial(self.__getitem__, name)
                for name in names
                if not self.is_saved(name)
            ),
        )
        return self

    @property
    def block_table(self) -> SavedTable:
        """The workspace's block state table, bucketed by zone."""
        return self.workspace.table("blocks")

    def afresh(self) -> Data:
        """Return a refreshed context, for a job that continues after a save. Input file listings are reused."""
        context = Data(self.spark, self.location, self.workspace.path)
        context._is_lasting, context._raw, context._tables = (
            self._is_lasting,
            self._raw,
            self._tables,
        )
        return context

    def edition(self, name: str) -> str:
        """Return a version token that changes whenever the current market or scenario table changes.

        A temporary workspace lasts for one job, so its contents cannot come from other input files.
        """
        if self.is_saved(name):
            return f"saved {self.workspace.table(name).versions.latest()}"
        return f"input {fingerprint(self.raw(name))}" if self._is_lasting else "input"

    @cached_property
    def stored_blocks(self) -> DataFrame:
        """The current blocks with their raw values, which allows predicate pushdown."""
        if not self.is_saved("blocks"):
            return self.raw("blocks")
        return change_logs.filter_active_blocks(read_bucketed(self.block_table)).select(
            change_logs.BLOCK_COLUMNS
        )

    @cached_property
    def blocks(self) -> DataFrame:
        """The current blocks: the latest workspace version, falling back to all input rows."""
        return self.stored_blocks if self.is_saved("blocks") else self["blocks"]

    @cached_property
    def clean_blocks(self) -> DataFrame:
        """The current blocks that are valid for market-wide jobs. A revision may have invalidated a saved block."""
        return (
            cleaning.filter_valid_blocks(self.blocks)
            if self.is_saved("blocks")
            else cleaning.accept_blocks(self.blocks)
        )

    @cached_property
    def stores(self) -> DataFrame:
        """The accepted stores: the latest workspace version, falling back to the cleaned input table."""
        return (
            self.saved("stores")
            if self.is_saved("stores")
            else cleaning.accept_stores(self["stores"])
        )

    @cached_property
    def links(self) -> DataFrame:
        """The current store-zone links: the latest workspace version, falling back to all input rows."""
        return self.saved("store_zones")

    @cached_property
    def sites(self) -> DataFrame:
        """The accepted sites from the input table."""
        return cleaning.accept_sites(self["sites"])

    def blocks_and_links(self) -> tuple[DataFrame, DataFrame]:
        """Materialize the accepted blocks and return them with the links validated against them."""
        blocks = materialize(self.open(*MARKET_TABLES).clean_blocks)
        return blocks, cleaning.accept_links(self.links, self.stores, blocks)

    def is_saved(self, name: str) -> bool:
        """Return whether ``name`` is a market or scenario table that exists in the workspace."""
        return (
            name in MARKET_TABLES + SCENARIO_TABLES
            and self.workspace.table(name).exists()
        )

    def saved(self, name: str) -> DataFrame:
        """Return the latest saved version of a scenario, store or link table, falling back to the input table."""
        if not self.is_saved(name):
            return self.sites if name == "sites" else self[name]
        return self.workspace.table(name).read().select(*column_types(SCHEMAS[name]))

    def site_rows(self) -> DataFrame:
        """Return the saved sites, falling back to all input rows, including conflicting ones."""
        return self.saved("sites") if self.is_saved("sites") else self["sites"]

    def site_table(self) -> DataFrame:
        """Return the current sites, including any extra columns stored in the workspace."""
        return (
            self.workspace.table("sites").read()
            if self.is_saved("sites")
            else self.sites
        )

    def scenario_table(self, name: str) -> SavedTable:
        """Return a workspace scenario table, initializing it from the input table if it does not exist."""
        table = self.workspace.table(name)
        if not table.exists():
            table.create(self.saved(name))
        return table

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the scenarios present in ``df`` in a scenario table, and return the full table."""
        table = self.workspace.table(name)
        df = df.select(
            *column_types(SCHEMAS[name]),
            *(column for column in EXTRA_COLUMNS if column in df.columns),
        )
        if not table.exists():
            unchanged = self.saved(name).join(
                select_distinct_keys(df, "scenario_id"), "scenario_id", "left_anti"
            )
            if table.create(df.unionByName(unchanged, allowMissingColumns=True)):
                return self.saved(name)
        table.replace(df)
        return self.saved(name)

    def zone_order(self) -> DataFrame:
        """Return the saved weights with ``zone_pos``, the zone's position in the analyst's sheet (null if no sheet)."""
        weights = (
            self.workspace.table("weights").read()
            if self.is_saved("weights")
            else self["weights"]
        )
        return (
            weights
            if "zone_pos" in weights.columns
            else weights.selectExpr("*", "CAST(NULL AS int) AS zone_pos")
        )

    def scenarios(self) -> ScenarioInputs:
        """Return the latest saved scenario inputs with the current blocks."""
        tables = map(self.open("blocks", "stores", *MODEL_TABLES).saved, MODEL_TABLES)
        return ScenarioInputs(
            self.blocks, self.stores, *tables, unique_blocks=self.is_saved("blocks")
        )

    def market(self) -> Market:
        """Build the market from the current blocks, stores and links."""
        self.open(*MARKET_TABLES)
        return Market(self.clean_blocks, self.stores, self.links, extent=self.blocks)
