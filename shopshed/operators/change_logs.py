"""Compact the change logs of site requests and block revisions into current state.

Compaction keeps the latest record per key, by timestamp and id. It aggregates rather than replays, so late arrival
and duplicates do not affect the result, a log can be applied in arbitrary batches, and a hot key costs one row per
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lead,
    lit,
    struct,
    when,
)

from shopshed.functions.text import is_non_empty, utc_month
from shopshed.operators.cleaning import drop_null_rows, first_matching_reason
from shopshed.partitioning import filter_by_keys
from shopshed.sieve import prefilter_for_join

DISCOVER, EVALUATE = "discover", "evaluate"
REQUEST_ORDER = ["requested_at", "request_id"]
REVISION_ORDER = ["revised_at", "revision_id"]
BLOCK_COLUMNS = ["block_id", "zone_id", "city", "lon", "lat", "spend"]


def latest(
    change_log: DataFrame, key_cols: list[str], order_cols: list[str]
) -> DataFrame:
    """Return the latest record per key. Nulls in ``order_cols`` sort first. Supports streaming DataFrames."""
    record = struct(
        *order_cols,
        *(name for name in change_log.columns if name not in key_cols + order_cols),
    )
    return (
        change_log.groupBy(*key_cols)
        .agg(F.max(record).alias("entry"))
        .select(*key_cols, "entry.*")
    )


def _get_request_error() -> Column:
    is_discover = col("request_kind").eqNullSafe(DISCOVER)
    is_evaluate = col("request_kind").eqNullSafe(EVALUATE)
    return first_matching_reason(
        no_scenario_id=~is_non_empty("scenario_id"),
        bad_request_kind=~is_discover & ~is_evaluate,
        bad_lon=is_discover & isnull("lon"),
        bad_lat=is_discover & isnull("lat"),
        bad_radius_km=is_discover & isnull("radius_km"),
        no_store=is_evaluate & ~is_non_empty("store"),
        bad_sales_area=is_evaluate & isnull("sales_area"),
    )


def filter_valid_requests(requests: DataFrame) -> DataFrame:
    """Return the requests that have all the required fields for their kind."""
    return requests.where(_get_request_error().isNull())


def filter_invalid_requests(requests: DataFrame) -> DataFrame:
    """Return the distinct invalid requests, with a ``reason`` identifying the missing or invalid field."""
    return drop_null_rows(
        requests.select("*", _get_request_error()), "reason"
    ).distinct()


def deciding_requests(requests: DataFrame) -> DataFrame:
    """Return the latest valid request per scenario and kind. No other request can affect the scenario's site."""
    return latest(
        filter_valid_requests(requests), ["scenario_id", "request_kind"], REQUEST_ORDER
    )


def build_site_upserts(sites: DataFrame, latest_requests: DataFrame) -> DataFrame:
    """Return the sites that ``latest_requests`` insert or update, with ``last_request_id``.

    A discover request creates or resets a site, clearing its store and sales area. An evaluate request sets those
    fields on a site that exists at the time of the request.
    """

    def select_requests(kind: str, *fields: str) -> DataFrame:
        request = struct(struct(*REQUEST_ORDER).alias("order"), *fields).alias(kind)
        return latest_requests.where(col("request_kind") == kind).select(
            "scenario_id", request
        )

    location_cols = ["lon", "lat", "radius_km"]
    has_discover = isnotnull(DISCOVER)
    evaluation = when(
        ~has_discover | (col("evaluate.order") > col("discover.order")), col(EVALUATE)
    )
    location = when(has_discover, col(DISCOVER).dropFields("order")).otherwise(
        col("saved")
    )
    return (
        select_requests(DISCOVER, *location_cols)
        .join(select_requests(EVALUATE, "store", "sales_area"), "scenario_id", "full")
        .join(
            sites.select("scenario_id", struct(*location_cols).alias("saved")),
            "scenario_id",
            "left",
        )
        .withColumns({"naming": evaluation, "placing": location})
        .where(isnotnull("placing"))
        .select(
            "scenario_id",
            "naming.store",
            "placing.lon",
            "placing.lat",
            "naming.sales_area",
            "placing.radius_km",
            coalesce("naming.order.request_id", "discover.order.request_id").alias(
                "last_request_id"
            ),
        )
    )


def to_block_states(blocks: DataFrame) -> DataFrame:
    """Convert blocks to states by adding missing revision columns as nulls, which any revision supersedes."""
    revision_types = {
        "revision_id": "bigint",
        "retired": "boolean",
        "revised_at": "timestamp",
    }
    missing_cols = {
        name: lit(None).cast(dtype)
        for name, dtype in revision_types.items()
        if name not in blocks.columns
    }
    return blocks.withColumns(missing_cols)


def filter_invalid_revisions(revisions: DataFrame) -> DataFrame:
    """Return the distinct revisions with a null ``block_id``."""
    return (
        revisions.where(isnull("block_id"))
        .distinct()
        .withColumn("reason", lit("no_block_id"))
    )


def compute_revised_states(states: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the latest state of every block in ``revisions``, with its ``former_zone_id``.

    A retired block is kept as a tombstone, so an older, late-arriving revision cannot reactivate it.
    """
    revisions = drop_null_rows(revisions, "block_id")
    previous_states = filter_by_keys(
        prefilter_for_join(states, revisions, "block_id"), revisions, "block_id"
    )
    previous_states = previous_states.withColumn(
        "former_zone_id", when(~col("retired").eqNullSafe(True), col("zone_id"))
    )
    record = struct(*REVISION_ORDER, *states.drop("block_id", *REVISION_ORDER).columns)
    return (
        previous_states.unionByName(revisions, allowMissingColumns=True)
        .groupBy("block_id")
        .agg(
            F.max(record).alias("entry"),
            F.max("former_zone_id").alias("former_zone_id"),
        )
        .select("block_id", "entry.*", "former_zone_id")
    )


def filter_active_blocks(states: DataFrame) -> DataFrame:
    """Return the states of the blocks that are not retired."""
    return states.where(~col("retired").eqNullSafe(True))


def get_affected_zones(revised_states: DataFrame) -> DataFrame:
    """Return the zones that previously contained or now contain a revised block."""
    former_zones = revised_states.select(col("former_zone_id").alias("zone_id"))
    return drop_null_rows(
        filter_active_blocks(revised_states).select("zone_id").unionByName(former_zones)
    ).distinct()


def build_block_versions(blocks: DataFrame, revisions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of month-end block states, valid from ``first_month`` to ``next_month`` (exclusive).

    A null bound is open-ended. Each window partition holds at most one row per month, however often a block is revised.
    """
    states = to_block_states(blocks).unionByName(drop_null_rows(revisions, "block_id"))
    states_with_month = states.withColumn("first_month", utc_month("revised_at"))
    month_end_states = latest(
        states_with_month, ["block_id", "first_month"], REVISION_ORDER
    )
    next_month = lead("first_month").over(
        Window.partitionBy("block_id").orderBy("first_month")
    )
    return filter_active_blocks(
        month_end_states.withColumn("next_month", next_month)
    ).select(*BLOCK_COLUMNS, "first_month", "next_month")
