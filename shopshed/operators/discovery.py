"""Find the trade zones and competitor stores around candidate sites."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_list,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from shopshed.functions.geo import (
    DEFAULT_POINT,
    SITE_POINT,
    STORE_POINT,
    centroid,
    distance_m,
    has_coordinates,
    alias_coordinates,
)
from shopshed.functions.numbers import coalesce_zero, truncate
from shopshed.functions.text import is_blank
from shopshed.operators.cleaning import (
    drop_null_rows,
    first_matching_reason,
    join_links_to_stores,
)
from shopshed.operators.joins import fan_out_join
from shopshed.operators.ordering import with_row_number
from shopshed.operators.proximity import filter_by_bounding_box, join_within_radius
from shopshed.operators.scenarios import (
    SCENARIO_STORE_KEY,
    SCENARIO_ZONE_KEY,
    SCENARIO_ZONE_STORE_KEY,
    filter_by_zones,
)
from shopshed.partitioning import (
    prepare_for_skew_join,
    broadcast_limit,
    filter_by_keys,
    estimate_input_bytes,
    select_distinct_keys,
)
from shopshed.session import run_concurrently
from shopshed.sources.inputs import nullify_invalid_values
from shopshed.sources.scratch import materialize, get_observed_metric

# Wildcard in a scenario's format list that matches every store.
ALL_FORMATS = "--todos--"
# Distance below which a store counts as walkable from a block.
WALKING_DISTANCE_M = 500.0
# Number of grid cells a store is replicated to when the cell size equals the search radius.
CELLS_PER_STORE = 9
# Maximum number of store links per zone collected into a single array.
MAX_INLINE_LINKS = 100


def filter_nonblank_formats(stores: DataFrame) -> DataFrame:
    """Return the store rows with a non-blank format."""
    return stores.where(~is_blank("store_format"))


def list_store_formats(stores: DataFrame) -> DataFrame:
    """Return the distinct non-blank store formats in their original spelling."""
    return filter_nonblank_formats(stores).select("store_format").distinct()


def unsearchable_sites(sites: DataFrame) -> DataFrame:
    """Return the sites that lack coordinates or a positive radius, with the ``reason``."""
    reason = first_matching_reason(
        no_position=~has_coordinates(),
        no_radius=isnull("radius_km") | (col("radius_km") <= 0),
    )
    return drop_null_rows(sites.select("*", reason), "reason")


def find_blocks_within_radius(blocks: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the block ids strictly within each site's radius, with the minimum distance in metres per id."""
    within_radius = _join_within_radius(
        drop_null_rows(blocks.select("block_id", "lon", "lat"), "block_id"), sites
    )
    return within_radius.groupBy("scenario_id", "block_id").agg(
        F.min("distance_m").alias("distance_m")
    )


def reached_zones(blocks: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the zones with a block within each site's radius. One block is enough to include the whole zone."""
    within_radius = _join_within_radius(
        drop_null_rows(blocks.select("zone_id", "lon", "lat"), "zone_id"), sites
    )
    return within_radius.select(*SCENARIO_ZONE_KEY).distinct()


def prefilter_blocks_near_sites(raw_blocks: DataFrame, sites: DataFrame) -> DataFrame:
    """Return all block rows in reached zones, so discovery gives the same result while reading far less data.

    The input must be raw, because a filter on validated coordinates would not be pushed down to the scan.
    """
    nearby_blocks = nullify_invalid_values(
        filter_by_bounding_box(raw_blocks, sites, col("radius_km") * 1000.0)
    )
    return filter_by_keys(
        nullify_invalid_values(raw_blocks),
        reached_zones(nearby_blocks, sites),
        "zone_id",
    )


def _join_within_radius(points: DataFrame, sites: DataFrame) -> DataFrame:
    search_areas = sites.select(
        "scenario_id", *alias_coordinates(SITE_POINT), "radius_km"
    )
    return join_within_radius(
        points, search_areas, SITE_POINT, col("radius_km") * 1000.0
    )


def compute_zone_centroids(blocks: DataFrame) -> DataFrame:
    """Compute the unweighted mean coordinates of each zone's block rows."""
    return drop_null_rows(blocks, "zone_id").groupBy("zone_id").agg(*centroid())


def _with_site_distance(rows: DataFrame, sites: DataFrame, key: list[str]) -> DataFrame:
    joined = rows.join(
        sites.select("scenario_id", *alias_coordinates(SITE_POINT)), "scenario_id"
    )
    return joined.select(
        *key, distance_m(DEFAULT_POINT, SITE_POINT).alias("distance_m")
    )


def compute_zone_distances(
    zones: DataFrame, centroids: DataFrame, sites: DataFrame
) -> DataFrame:
    """Compute the distance in metres from the site to each whole zone's centroid. It may exceed the radius."""
    return _with_site_distance(
        zones.join(prepare_for_skew_join(centroids), "zone_id"),
        sites,
        SCENARIO_ZONE_KEY,
    )


def compute_store_distances(
    names: DataFrame, stores: DataFrame, sites: DataFrame
) -> DataFrame:
    """Compute each named store's distance in metres to its scenario's site, or null if it has no coordinates."""
    return _with_site_distance(names.join(stores, "store"), sites, SCENARIO_STORE_KEY)


def rank_by_distance(rows: DataFrame, key: str, rank_col: str) -> DataFrame:
    """Rank each scenario's rows by ``distance_m``, nulls first, breaking ties by ``key``."""
    return with_row_number(rows, ["scenario_id"], ["distance_m", key], rank_col)


def trade_zones(blocks: DataFrame, sites: DataFrame) -> DataFrame:
    """Derive each site's zones directly from the blocks, ranked nearest first."""
    return rank_zones(
        reached_zones(blocks, sites), compute_zone_centroids(blocks), sites
    )


def rank_zones(zones: DataFrame, centroids: DataFrame, sites: DataFrame) -> DataFrame:
    """Rank the reached zones nearest first, with distances truncated to centimetres."""
    distances = compute_zone_distances(zones, centroids, sites).withColumn(
        "distance_m", truncate("distance_m", 2)
    )
    return rank_by_distance(distances, "zone_id", "zone_pos")


def find_walkable_pairs(
    blocks: DataFrame, stores: DataFrame, reach_m: float = WALKING_DISTANCE_M
) -> DataFrame:
    """Join block rows to same-city stores strictly within ``reach_m``, adding name, format and ``distance_m``."""
    store_locations = stores.select(
        "store", "city", "store_format", *alias_coordinates(STORE_POINT)
    )
    return join_within_radius(
        blocks, store_locations, STORE_POINT, reach_m, same=["city"]
    )


def stores_near_blocks(
    blocks: DataFrame, stores: DataFrame, reach_m: float = WALKING_DISTANCE_M
) -> DataFrame:
    """Return one row per block id and store within walking distance, with the minimum distance in metres."""
    pairs = find_walkable_pairs(drop_null_rows(blocks, "block_id"), stores, reach_m)
    return pairs.groupBy("block_id", "store").agg(
        F.min("distance_m").alias("distance_m")
    )


def filter_by_format(rows: DataFrame, formats: DataFrame) -> DataFrame:
    """Keep rows whose ``store_format`` is selected for their scenario. The wildcard also matches missing formats."""
    exploded = rows.withColumn(
        "choice", explode(array("store_format", lit(ALL_FORMATS)))
    )
    selected = select_distinct_keys(
        formats.withColumnRenamed("store_format", "choice"), "scenario_id", "choice"
    )
    return (
        exploded.join(selected, ["scenario_id", "choice"], "left_semi")
        .drop("choice")
        .distinct()
    )


def walkable_stores(
    blocks: DataFrame, stores: DataFrame, reach_m: float = WALKING_DISTANCE_M
) -> DataFrame:
    """Return the stores, with their format, within walking distance of any block in each zone."""
    return (
        find_walkable_pairs(blocks, stores, reach_m)
        .select("zone_id", "store", "store_format")
        .distinct()
    )


def precompute_walkable_stores(
    blocks: DataFrame, stores: DataFrame
) -> DataFrame | None:
    """Materialize ``walkable_stores`` for all zones, or return None if the stores are too large to broadcast.

    A broadcast join scans the blocks once either way. Without it, it is cheaper to wait until the zones are known.
    """
    if CELLS_PER_STORE * estimate_input_bytes(stores) > broadcast_limit(
        stores.sparkSession
    ):
        return None
    return materialize(walkable_stores(blocks, stores))


def find_nearby_stores(
    zones: DataFrame,
    blocks: DataFrame,
    stores: DataFrame,
    reach_m: float = WALKING_DISTANCE_M,
    walkable: DataFrame | None = None,
) -> DataFrame:
    """Return the ``walkable_stores`` for each scenario's zones, reusing the precomputed ``walkable`` if given."""
    if walkable is None:
        # Prefiltering blocks by zone is only worthwhile if the zones can be broadcast, avoiding a shuffle.
        if estimate_input_bytes(zones) <= broadcast_limit(zones.sparkSession):
            blocks = filter_by_zones(blocks, zones)
        walkable = walkable_stores(blocks, stores, reach_m)
    pairs = fan_out_join(zones.select(*SCENARIO_ZONE_KEY), walkable, ["zone_id"])
    return pairs.select(*SCENARIO_STORE_KEY, "store_format").distinct()


def get_coverage_pairs(
    zones: DataFrame, stores: DataFrame, store_zones: DataFrame
) -> DataFrame:
    """Return the known store links for each scenario's zones as ``scenario_id``, ``zone_id`` and ``store``."""
    links = join_links_to_stores(store_zones, stores).select("zone_id", "store")
    return fan_out_join(zones.select(*SCENARIO_ZONE_KEY), links, ["zone_id"]).select(
        *SCENARIO_ZONE_STORE_KEY
    )


def find_competitors(
    zones: DataFrame,
    blocks: DataFrame,
    stores: DataFrame,
    store_zones: DataFrame,
    formats: DataFrame,
    reach_m: float = WALKING_DISTANCE_M,
    walkable: DataFrame | None = None,
) -> DataFrame:
    """Return nearby stores of a selected format, plus linked stores regardless of format, city or location."""
    nearby, linked = run_concurrently(
        zones.sparkSession,
        lambda: filter_by_format(
            find_nearby_stores(zones, blocks, stores, reach_m, walkable), formats
        ),
        lambda: get_coverage_pairs(zones, stores, store_zones),
    )
    return (
        nearby.select(*SCENARIO_STORE_KEY)
        .unionByName(linked.select(*SCENARIO_STORE_KEY))
        .distinct()
    )


def competitor_stores(
    zones: DataFrame,
    blocks: DataFrame,
    stores: DataFrame,
    store_zones: DataFrame,
    sites: DataFrame,
    formats: DataFrame,
    reach_m: float = WALKING_DISTANCE_M,
    walkable: DataFrame | None = None,
) -> DataFrame:
    """Return the competitors in each site's zones, ranked by distance to the site."""
    competitors = find_competitors(
        zones, blocks, stores, store_zones, formats, reach_m, walkable
    )
    return rank_by_distance(
        compute_store_distances(competitors, stores, sites), "store", "store_pos"
    )


def diff_competitors(
    zones: DataFrame,
    blocks: DataFrame,
    stores: DataFrame,
    store_zones: DataFrame,
    sites: DataFrame,
    formats: DataFrame,
    former_formats: DataFrame,
    walkable: DataFrame | None = None,
) -> DataFrame:
    """Compare the competitors under two format selections in one search. ``change`` is added, dropped or kept.

    ``store_pos`` is the rank under the new formats, or null for a dropped store.
    """
    nearby = materialize(find_nearby_stores(zones, blocks, stores, walkable=walkable))

    def with_flags(names: DataFrame, before: bool, after: bool) -> DataFrame:
        return names.select(
            *SCENARIO_STORE_KEY, lit(before).alias("before"), lit(after).alias("after")
        )

    change = (
        when(~F.max("after"), "dropped")
        .when(F.max("before"), "kept")
        .otherwise("added")
        .alias("change")
    )
    changes = (
        with_flags(get_coverage_pairs(zones, stores, store_zones), True, True)
        .unionByName(with_flags(filter_by_format(nearby, former_formats), True, False))
        .unionByName(with_flags(filter_by_format(nearby, formats), False, True))
        .groupBy(*SCENARIO_STORE_KEY)
        .agg(change)
    )
    distances = _with_site_distance(
        changes.join(stores, "store"),
        sites,
        [*SCENARIO_STORE_KEY, "change", "store_format"],
    )
    is_dropped = col("change") == "dropped"
    ranked = with_row_number(
        distances, ["scenario_id"], [is_dropped, "distance_m", "store"], "store_pos"
    )
    return ranked.withColumn("store_pos", when(~is_dropped, col("store_pos")))


def build_factor_sheet(competitors: DataFrame, stores: DataFrame) -> DataFrame:
    """Return the competitors with their default factors, for the analyst to edit."""
    defaults = competitors.join(stores.select("store", "factor"), "store", "left")
    return defaults.select(*SCENARIO_STORE_KEY, "factor", "distance_m", "store_pos")


def coverage_cells(
    zones: DataFrame, factors: DataFrame, store_zones: DataFrame
) -> DataFrame:
    """Return every cell of each scenario's zone-by-competitor matrix. ``covered`` is 1 where a link exists.

    ``factors`` is the factor sheet. The wide sheets are built directly from the links and do not need these cells.
    Links are inlined as an array on each zone row to avoid shuffling the cells. Only a zone's links beyond
    ``MAX_INLINE_LINKS`` are joined.
    """
    links = with_row_number(
        drop_null_rows(store_zones.select("zone_id", "store")).distinct(),
        ["zone_id"],
        ["store"],
        "link",
    )
    is_inline = col("link") <= MAX_INLINE_LINKS
    inline_links = (
        links.where(is_inline)
        .groupBy("zone_id")
        .agg(collect_list("store").alias("linked"))
    )
    overflow = materialize(links.where(~is_inline))
    matrix_rows = zones.withColumnRenamed("distance_m", "zone_distance_m").join(
        prepare_for_skew_join(inline_links), "zone_id", "left"
    )
    matrix_columns = factors.withColumnRenamed("distance_m", "store_distance_m")
    is_covered = isnotnull("link") | array_contains("linked", col("store"))
    return (
        fan_out_join(materialize(matrix_rows), matrix_columns, ["scenario_id"])
        .join(
            overflow if get_observed_metric(overflow) else overflow.limit(0),
            ["store", "zone_id"],
            "left",
        )
        .select(
            *SCENARIO_ZONE_STORE_KEY,
            "zone_pos",
            "store_pos",
            "zone_distance_m",
            "store_distance_m",
            "factor",
            coalesce_zero(is_covered.cast("int")).alias("covered"),
        )
    )
