"""Discovery jobs: find the zones and competitors around a site and export sheets for analysts to edit."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shopshed.operators import discovery, sheets, zone_index
from shopshed.operators.cleaning import drop_null_rows
from shopshed.operators.proximity import get_covering_tiles
from shopshed.operators.scenarios import filter_scenarios
from shopshed.partitioning import filter_by_keys, select_distinct_keys
from shopshed.plans import editing
from shopshed.plans.atlas import DerivedTables
from shopshed.plans.data import Data
from shopshed.session import run_concurrently, small_frame
from shopshed.sources.schemas import SCHEMAS
from shopshed.sources.scratch import materialize, materialize_all


def find_zones(
    data: Data, sites: DataFrame, blocks: DataFrame | None = None
) -> DataFrame:
    """Find each site's zones, nearest first, using the nearby ``blocks`` if given and the derived tables otherwise.

    In the latter case, centroids come from the zone index. If blocks are stored by tile, only the sites' tiles are read.
    """
    if blocks is not None:
        return discovery.trade_zones(blocks, sites)
    derived = DerivedTables(data)
    if derived.is_searchable():
        nearby_blocks = derived.block_cells().read(
            get_covering_tiles(sites, col("radius_km") * 1000.0)
        )
        reached = materialize(discovery.reached_zones(nearby_blocks, sites))
        index = filter_by_keys(derived.zone_index().read(), reached, "zone_id")
    else:
        find_reached_zones = partial(discovery.reached_zones, data.blocks, sites)
        reached, index = run_concurrently(
            data.spark, find_reached_zones, lambda: derived.zone_index().read()
        )
    return discovery.rank_zones(reached, zone_index.get_centroids(index), sites)


def _load_nearby_blocks(
    data: Data, sites: DataFrame, single_site: bool
) -> DataFrame | None:
    """Return the blocks near a single site to avoid indexing the whole market, or None if not applicable."""
    if single_site and not DerivedTables(data).is_searchable():
        return discovery.prefilter_blocks_near_sites(data.stored_blocks, sites)
    return None


def walkable_for_all(data: Data) -> DataFrame | None:
    """Compute every zone's walkable stores for reuse across scenarios, or return None if the derived tables have them."""
    return (
        None
        if DerivedTables(data).is_searchable()
        else materialize(discovery.walkable_stores(data.blocks, data.stores))
    )


class Discovery:
    """Finds, saves and exports the zones and competitors for a set of sites.

    If ``former_formats`` is given, ``changes`` holds the competitor diff between those and the saved formats.
    Multiple instances can reuse the same ``shared_walkable``, computed by ``walkable_for_all``.
    """

    def __init__(
        self,
        data: Data,
        sites: DataFrame,
        single_site: bool = False,
        former_formats: DataFrame | None = None,
        shared_walkable: DataFrame | None = None,
    ) -> None:
        self.workspace = data.workspace
        derived = DerivedTables(data.open("blocks", "stores", "store_zones", "formats"))
        if derived.is_searchable():
            self.sites, blocks = materialize(sites), data.blocks
            self.zones, store_index = run_concurrently(
                data.spark, partial(find_zones, data, self.sites), derived.zone_stores
            )
            candidates = materialize(
                filter_by_keys(store_index.read(), self.zones, "zone_id")
            )
            walkable = candidates.where("NOT is_linked").select(
                "zone_id", "store", "store_format"
            )
            self.store_zones = candidates.where("is_linked").select("store", "zone_id")
            self.stores = select_distinct_keys(
                candidates, "store", "store_format", "lon", "lat", "factor"
            )
        else:
            self.store_zones, (self.sites, self.stores) = data.links, materialize_all(
                sites, data.stores
            )
            nearby_blocks = _load_nearby_blocks(data, self.sites, single_site)
            blocks = data.blocks if nearby_blocks is None else nearby_blocks
            self.zones, walkable = run_concurrently(
                data.spark,
                partial(find_zones, data, self.sites, nearby_blocks),
                lambda: shared_walkable
                or discovery.precompute_walkable_stores(blocks, self.stores),
            )
        search_args = (
            self.zones,
            blocks,
            self.stores,
            self.store_zones,
            self.sites,
            data.saved("formats"),
        )
        if former_formats is None:
            self.competitors = discovery.competitor_stores(
                *search_args, walkable=walkable
            )
        else:
            self.changes = materialize(
                discovery.diff_competitors(*search_args, former_formats, walkable)
            )
            self.competitors = drop_null_rows(self.changes, "store_pos").drop(
                "change", "store_format"
            )

    def publish(self) -> None:
        """Save the zone and competitor lists and export the sheets."""
        run_concurrently(
            self.workspace.spark,
            self.save_lists,
            self.export_factor_sheets,
            self.export_coverage_matrices,
        )

    def save_lists(self) -> None:
        """Save the zones and competitors, and report the sites that cannot be searched."""
        save_tasks = partial(self.save, "trade_zones", self.zones), partial(
            self.save, "competitors", self.competitors
        )
        run_concurrently(self.workspace.spark, *save_tasks, self.report_unsearchable)

    def save(self, name: str, rows: DataFrame) -> None:
        """Overwrite these scenarios in a saved table, clearing any that have no new rows."""
        self.workspace.table(name).replace(rows, self.sites)

    def report_unsearchable(self) -> None:
        """Report the sites without valid coordinates or a valid radius."""
        self.workspace.problems("unsearchable_sites").replace(
            discovery.unsearchable_sites(self.sites), self.sites
        )

    def factors(self) -> DataFrame:
        """Return the competitors with their default factors."""
        return discovery.build_factor_sheet(self.competitors, self.stores)

    def export_factor_sheets(self) -> None:
        """Overwrite the factor sheets for these scenarios."""
        self.workspace.sheets("factors").replace(
            sheets.build_factor_lines(self.factors(), self.sites)
        )

    def coverage_lines(self) -> DataFrame:
        """Return the lines of the wide 0/1 matrices of known store-zone links."""
        coverage_pairs = discovery.get_coverage_pairs(
            self.zones, self.stores, self.store_zones
        )
        return sheets.coverage_lines(self.zones, self.competitors, coverage_pairs)

    def export_coverage_matrices(self) -> None:
        """Overwrite the coverage matrices for these scenarios. A scenario with no zones is left with no matrix."""
        self.workspace.sheets("coverage").replace(self.coverage_lines(), self.sites)


def _discover(
    spark: SparkSession, data_dir: str, out_dir: str | None, scenario_id: str | None
) -> Discovery:
    data = Data(spark, data_dir, out_dir)
    return Discovery(
        data,
        filter_scenarios(data.saved("sites"), scenario_id),
        single_site=scenario_id is not None,
    )


def build_site(
    spark: SparkSession,
    scenario_id: str | None,
    lon: float | None,
    lat: float | None,
    radius_km: float | None,
) -> DataFrame:
    """Build a single-row DataFrame for an unnamed site. Raises ValueError for missing or invalid arguments."""
    limits = {
        "lon": (lon, 180.0),
        "lat": (lat, 90.0),
        "radius_km": (radius_km, math.inf),
    }
    invalid_args = [] if scenario_id else ["scenario_id"]
    for name, (value, limit) in limits.items():
        if (
            not isinstance(value, int | float)
            or not math.isfinite(value)
            or abs(value) > limit
        ):
            invalid_args.append(name)
    if invalid_args:
        raise ValueError(f"missing or impossible arguments: {', '.join(invalid_args)}")
    return spark.range(1).select(
        lit(scenario_id).alias("scenario_id"),
        lit(None).cast("string").alias("store"),
        lit(float(lon)).alias("lon"),
        lit(float(lat)).alias("lat"),
        lit(None).cast("double").alias("sales_area"),
        lit(float(radius_km)).alias("radius_km"),
    )


def _resolve_sites(
    data: Data, *site_args: str | float | None
) -> tuple[DataFrame, bool]:
    """Return ``(sites, single_site)``: the site defined by the arguments, or all saved sites if none are set."""
    single_site = any(arg is not None for arg in site_args)
    return (
        build_site(data.spark, *site_args) if single_site else data.saved("sites")
    ), single_site


def _save_listed_formats(
    data: Data, scenario_id: str | None, formats: list[str]
) -> None:
    if not scenario_id or isinstance(formats, str) or not formats or not all(formats):
        raise ValueError("formats must be a list of names, and go with one site")
    data.save(
        "formats",
        small_frame(
            data.spark, [(scenario_id, name) for name in formats], SCHEMAS["formats"]
        ),
    )


def _save_sheet_formats(
    data: Data, sites: DataFrame, sheets_dir: str | None, delimiter: str
) -> None:
    """Save the formats from the sites' sheets. A missing, rejected or empty sheet leaves the saved formats unchanged."""
    lines = filter_scenarios(editing.ingest_sheets(data, sheets_dir, delimiter), sites)
    run_concurrently(
        data.spark,
        lambda: data.save(
            "formats", sheets.select_list_rows(sheets.import_lists(lines), "formats")
        ),
        lambda: editing.report_list_sheets(data.workspace, lines),
    )


def discover_sites(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    scenario_id: str | None = None,
    lon: float | None = None,
    lat: float | None = None,
    radius_km: float | None = None,
    formats: list[str] | None = None,
    sheets_dir: str | None = None,
    delimiter: str = ",",
) -> DataFrame:
    """Find and save the zones and competitors for all saved sites, or for the given site, and export the sheets.

    The given site's ``formats``, or else the format sheets in ``sheets_dir``, are saved first and apply to this run.
    Returns the coverage matrices with one row per cell.
    """
    data = Data(spark, data_dir, out_dir)
    sites, single_site = _resolve_sites(data, scenario_id, lon, lat, radius_km)
    if formats is not None:
        _save_listed_formats(data, scenario_id, formats)
    elif sheets_dir is not None:
        _save_sheet_formats(data, sites, sheets_dir, delimiter)
    result = Discovery(data, sites, single_site)
    build_cells = partial(
        discovery.coverage_cells, result.zones, result.factors(), result.store_zones
    )
    return run_concurrently(
        spark,
        build_cells,
        result.publish,
        partial(_register_site, data, result.sites, single_site),
    )[0]


def apply_format_choices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    scenario_id: str | None = None,
    lon: float | None = None,
    lat: float | None = None,
    radius_km: float | None = None,
    formats: list[str] | None = None,
    sheets_dir: str | None = None,
    delimiter: str = ",",
) -> DataFrame:
    """Save the selected formats, run discovery with them, and return a diff showing added and removed competitors.

    Processes every saved site with its format sheet, or the given site with its ``formats`` or its sheet.
    """
    data = Data(spark, data_dir, out_dir)
    sites, single_site = _resolve_sites(data, scenario_id, lon, lat, radius_km)
    former_formats = data.saved("formats")
    if formats is not None:
        _save_listed_formats(data, scenario_id, formats)
    else:
        _save_sheet_formats(data, sites, sheets_dir, delimiter)
    result = Discovery(data, sites, single_site, former_formats=former_formats)
    run_concurrently(
        spark, result.publish, partial(_register_site, data, result.sites, single_site)
    )
    return result.changes


def _register_site(data: Data, sites: DataFrame, single_site: bool) -> None:
    """Upsert a single site. For a batch, only create the table if missing, since saved sites need no rewrite."""
    if single_site:
        data.save("sites", sites)
    else:
        data.workspace.table("sites").create(sites)


def trade_zones(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    scenario_id: str | None = None,
) -> DataFrame:
    """Find and save the zones within each site's search radius, nearest first."""
    data = Data(spark, data_dir, out_dir).open("blocks", "sites")
    sites = materialize(filter_scenarios(data.saved("sites"), scenario_id))
    zones = find_zones(
        data,
        sites,
        _load_nearby_blocks(data, sites, single_site=scenario_id is not None),
    )
    data.workspace.table("trade_zones").replace(zones, sites)
    return zones


def competitor_stores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    scenario_id: str | None = None,
) -> DataFrame:
    """Find and save the stores that compete in each site's zones, nearest first."""
    result = _discover(spark, data_dir, out_dir, scenario_id)
    result.save("competitors", result.competitors)
    return result.competitors


def factor_sheet(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    scenario_id: str | None = None,
) -> DataFrame:
    """Export each scenario's competitors with their default factors, for the analyst to edit."""
    result = _discover(spark, data_dir, out_dir, scenario_id)
    result.export_factor_sheets()
    return result.factors()


def coverage_matrix(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    scenario_id: str | None = None,
) -> DataFrame:
    """Export each scenario's wide zone-by-store matrix of known links, then read back and return its lines."""
    result = _discover(spark, data_dir, out_dir, scenario_id)
    result.export_coverage_matrices()
    return result.workspace.sheets("coverage").read(result.sites)


def blocks_within_radius(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find the blocks within each site's search radius."""
    data = Data(spark, data_dir, out_dir)
    return discovery.find_blocks_within_radius(data.blocks, data.saved("sites"))


def stores_near_blocks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join each block to the stores in the same city that are within walking distance."""
    data = Data(spark, data_dir, out_dir)
    return discovery.stores_near_blocks(data.blocks, data.stores)
