"""What takes part in each scenario: its blocks, its stores, and which store is offered to which zone.

A scenario may narrow a zone to some listed blocks. An *area* is either a whole zone, which all scenarios share,
or one scenario's part of a zone. Blocks and offers meet on the area, so blocks are not copied per scenario.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from shopshed.operators.cleaning import drop_null_rows
from shopshed.operators.joins import fan_out_join, selective_join
from shopshed.partitioning import (
    prepare_for_skew_join,
    coalesce_if_small,
    filter_by_keys,
    select_distinct_keys,
)
from shopshed.sieve import prefilter_for_join
from shopshed.sources.scratch import materialize

SCENARIO_ZONE_KEY = ["scenario_id", "zone_id"]
SCENARIO_STORE_KEY = ["scenario_id", "store"]
SCENARIO_ZONE_STORE_KEY = ["scenario_id", "zone_id", "store"]
AREA_KEY = ["zone_id", "is_partial", "narrowed_by"]


@dataclass(frozen=True)
class ScenarioInputs:
    """The inputs of the gravity model, for any number of scenarios.

    ``stores`` and ``sites`` are accepted rows. ``blocks`` may be raw; ``unique_blocks`` promises one row per
    id, which spares the search for repeats.
    """

    blocks: DataFrame
    stores: DataFrame
    sites: DataFrame
    weights: DataFrame
    factors: DataFrame
    block_filter: DataFrame
    unique_blocks: bool = False

    def only(self, chosen: DataFrame | str | None) -> ScenarioInputs:
        """Keep the scenarios that ``scenario_slice`` would, and only the blocks of their zones."""
        if chosen is None:
            return self
        names = ("sites", "weights", "factors", "block_filter")
        tables = {name: filter_scenarios(getattr(self, name), chosen) for name in names}
        return replace(
            self,
            blocks=filter_by_keys(self.blocks, tables["weights"], "zone_id"),
            **tables,
        )

    def on_clean_blocks(self, blocks: DataFrame) -> ScenarioInputs:
        """The same scenarios on a block table with one row per id."""
        return replace(
            self, blocks=blocks.select(*self.blocks.columns), unique_blocks=True
        )


def filter_scenarios(rows: DataFrame, chosen: DataFrame | str | None) -> DataFrame:
    """The rows of one scenario given by id, or of those named in a DataFrame. ``None`` keeps every row."""
    if isinstance(chosen, DataFrame):
        return rows.join(
            prepare_for_skew_join(chosen.select("scenario_id")),
            "scenario_id",
            "left_semi",
        )
    return rows if chosen is None else rows.where(col("scenario_id") == chosen)


def get_weighted_zones(weights: DataFrame) -> DataFrame:
    """The zones that each scenario's weights name. They alone set the scope of the model."""
    return drop_null_rows(weights.select(*SCENARIO_ZONE_KEY)).distinct()


def get_weighted_stores(weights: DataFrame) -> DataFrame:
    """The store names in each scenario's weights."""
    return drop_null_rows(weights.select(*SCENARIO_STORE_KEY)).distinct()


def min_weights(weights: DataFrame) -> DataFrame:
    """One weight per scenario, zone and store: the smallest given."""
    by_offer = drop_null_rows(
        coalesce_if_small(weights), *SCENARIO_ZONE_STORE_KEY
    ).groupBy(*SCENARIO_ZONE_STORE_KEY)
    return by_offer.agg(F.min("weight").alias("weight"))


def get_unambiguous_factors(factors: DataFrame) -> DataFrame:
    """The factor of each scenario and store for which exactly one value is given."""
    agreed = when(F.min("factor") == F.max("factor"), F.min("factor")).alias("factor")
    return drop_null_rows(
        drop_null_rows(coalesce_if_small(factors))
        .groupBy(*SCENARIO_STORE_KEY)
        .agg(agreed),
        "factor",
    )


def filter_by_zones(rows: DataFrame, zones: DataFrame) -> DataFrame:
    """The rows whose zone occurs in ``zones``."""
    return rows.join(select_distinct_keys(zones, "zone_id"), "zone_id", "left_semi")


def listed_blocks(blocks: DataFrame, block_filter: DataFrame) -> DataFrame:
    """The different block rows that each scenario's filter lists."""
    listed = materialize(drop_null_rows(coalesce_if_small(block_filter)).distinct())
    return selective_join(
        prefilter_for_join(blocks, listed, "block_id"), listed, ["block_id"]
    ).distinct()


def partial_zones(listed: DataFrame) -> DataFrame:
    """The zones of each scenario that hold a listed block."""
    return drop_null_rows(
        coalesce_if_small(listed).select(*SCENARIO_ZONE_KEY)
    ).distinct()


def with_area(rows: DataFrame, is_partial: Column | bool) -> DataFrame:
    """Add the area columns. Rows of whole zones need no ``scenario_id``."""
    narrowed_by = (
        lit("")
        if is_partial is False
        else when(lit(is_partial), col("scenario_id")).otherwise("")
    )
    return rows.withColumns({"is_partial": lit(is_partial), "narrowed_by": narrowed_by})


def assign_areas(rows: DataFrame, listed: DataFrame) -> DataFrame:
    """Give rows that name a scenario and a zone the area that counts there."""
    partial = partial_zones(listed).withColumn("is_partial", lit(True))
    return with_area(
        rows.join(prepare_for_skew_join(partial), SCENARIO_ZONE_KEY, "left"),
        isnotnull("is_partial"),
    )


def get_area_blocks(blocks: DataFrame, listed: DataFrame) -> DataFrame:
    """The blocks of every area: each row once for its whole zone, and once for each scenario that lists it."""
    return with_area(blocks, False).unionByName(
        with_area(listed, True).drop("scenario_id")
    )


def find_duplicate_ids(blocks: DataFrame) -> DataFrame:
    """The block ids that are on several rows, with their ``count``."""
    return (
        drop_null_rows(blocks.select("block_id"))
        .groupBy("block_id")
        .count()
        .where(col("count") > 1)
    )


def deduplicate_blocks(blocks: DataFrame, repeated: DataFrame) -> DataFrame:
    """Each different block row once, with ``shares_id``. Only the few rows without an id of their own are compared."""
    identified = drop_null_rows(blocks, "block_id")
    lone = identified.join(repeated, "block_id", "left_anti")
    others = identified.join(repeated, "block_id", "left_semi").unionByName(
        blocks.where(isnull("block_id"))
    )
    others = others.distinct().withColumn("shares_id", isnotnull("block_id"))
    return lone.withColumn("shares_id", lit(False)).unionByName(others)


def get_effective_blocks(
    blocks: DataFrame, weights: DataFrame, block_filter: DataFrame
) -> DataFrame:
    """The distinct block rows that count in each scenario's weighted zones, with ``is_partial``.

    A zone with a listed block keeps only its listed blocks; every other zone stays whole.
    """
    listed = materialize(listed_blocks(blocks, block_filter))
    kept = fan_out_join(
        get_area_blocks(blocks.distinct(), listed),
        assign_areas(get_weighted_zones(weights), listed),
        AREA_KEY,
    )
    return kept.select(
        *SCENARIO_ZONE_KEY, "block_id", "city", "lon", "lat", "spend", "is_partial"
    )


def resolve_stores(
    rows: DataFrame, stores: DataFrame, sites: DataFrame, factors: DataFrame
) -> DataFrame:
    """Look up what the ``store`` of each row means in the row's scenario.

    The candidate's name means the candidate even if an existing store has it too: that store is moving. The
    factor is the scenario's own, with no fallback on the default. An unknown name has ``is_known`` false.
    """
    place = struct("lon", "lat", "sales_area")
    return (
        rows.join(stores.select("store", place.alias("existing")), "store", "left")
        .join(
            sites.select(*SCENARIO_STORE_KEY, place.alias("planned")),
            SCENARIO_STORE_KEY,
            "left",
        )
        .join(
            prepare_for_skew_join(get_unambiguous_factors(factors)),
            SCENARIO_STORE_KEY,
            "left",
        )
        .withColumn("place", coalesce("planned", "existing"))
        .select(
            *rows.columns,
            isnotnull("place").alias("is_known"),
            isnotnull("planned").alias("is_candidate"),
            "place.*",
            when(isnotnull("place"), col("factor")).alias("factor"),
        )
    )


def scenario_stores(
    stores: DataFrame, sites: DataFrame, weights: DataFrame, factors: DataFrame
) -> DataFrame:
    """Each scenario's named candidate, and the known stores in its weights."""
    names = get_weighted_stores(
        weights.select(*SCENARIO_STORE_KEY).unionByName(
            sites.select(*SCENARIO_STORE_KEY)
        )
    )
    return (
        resolve_stores(names, stores, sites, factors).where("is_known").drop("is_known")
    )


def build_weighted_offers(inputs: ScenarioInputs) -> DataFrame:
    """One offer per scenario, zone and weighted store. An unknown store keeps its offer, with null measures."""
    offers = resolve_stores(
        min_weights(inputs.weights), inputs.stores, inputs.sites, inputs.factors
    )
    return offers.drop("is_known").withColumnsRenamed(
        {"lon": "store_lon", "lat": "store_lat"}
    )


def compute_input_digests(offers: DataFrame, block_filter: DataFrame) -> DataFrame:
    """A ``digest`` of all that the model takes from each scenario, which does not depend on the order of rows."""

    def hashed(rows: DataFrame) -> DataFrame:
        return rows.select(
            "scenario_id",
            xxhash64(to_json(struct("*"))).cast("decimal(28, 0)").alias("digest"),
        )

    both = drop_null_rows(hashed(offers).union(hashed(block_filter)))
    return both.groupBy("scenario_id").agg(xxhash64(F.sum("digest")).alias("digest"))
