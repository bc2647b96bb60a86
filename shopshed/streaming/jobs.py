"""Structured Streaming jobs.

Each job reads the Parquet files arriving in ``log_dir``, or replays the stored log if none is given. With a trigger
interval ``every`` (such as ``"1 minute"``) it runs indefinitely; otherwise it processes the available data and
returns the saved table. Rerunning with the same ``out_dir`` resumes from the checkpoint.

There are no watermarks, because late events must never be dropped. Events are ordered by their own timestamps
and IDs, so the results do not depend on micro-batch boundaries.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shopshed.operators import change_logs, receipts, what_if
from shopshed.operators.cleaning import drop_null_rows
from shopshed.operators.gravity import Allocation
from shopshed.operators.market_reports import zone_demand
from shopshed.operators.scenarios import SCENARIO_STORE_KEY, ScenarioInputs
from shopshed.plans.atlas import DerivedTables, make_zone_refresh, catch_up
from shopshed.plans.data import Data
from shopshed.plans.discovery import Discovery
from shopshed.plans.updates import IncrementalCapture, SavedBlocks, SavedSites
from shopshed.session import run_concurrently
from shopshed.sources.scratch import materialize, materialize_all
from shopshed.sources.versions import VersionedPath
from shopshed.streaming.feeds import run_foreach_batch, read_log_stream, replay_log


def _open_log_stream(
    data: Data, name: str, stream_dir: str, log_dir: str | None
) -> DataFrame:
    if log_dir:
        return read_log_stream(data.spark, name, log_dir)
    return replay_log(
        data.raw(name), name, VersionedPath(data.spark, f"{stream_dir}/replay")
    )


def _stream_block_revisions(
    data: Data,
    table_name: str,
    refresh_table: Callable[[], object],
    log_dir: str | None,
    every: str | None,
) -> None:
    """Merge each micro-batch into the workspace's blocks table, then refresh the downstream table ``table_name``."""
    stream_dir = data.workspace.stream_folder(table_name)
    blocks = SavedBlocks(data).start()

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        blocks.merge(batch_df)
        refresh_table()

    refresh_table()
    run_foreach_batch(
        _open_log_stream(data, "block_revisions", stream_dir, log_dir),
        merge_batch,
        stream_dir,
        every,
    )


def stream_site_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    log_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Merge analysts' requests into the saved sites table as they arrive."""
    data = Data(spark, data_dir, out_dir)
    stream_dir = data.workspace.stream_folder("sites")
    sites = SavedSites(data)
    run_foreach_batch(
        _open_log_stream(data, "site_requests", stream_dir, log_dir),
        lambda batch_df, _: sites.merge(batch_df),
        stream_dir,
        every,
    )
    return sites.read()


def stream_discovery(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    log_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update each scenario's saved zones and competitors from its latest discover request.

    The market search tables are built once, so each micro-batch reads only the map tiles covering its requests.
    """
    data = Data(spark, data_dir, out_dir)
    stream_dir = data.workspace.stream_folder("discovery")
    requests = _open_log_stream(data, "site_requests", stream_dir, log_dir).where(
        col("request_kind") == change_logs.DISCOVER
    )

    def run_discovery(sites: DataFrame, _batch_id: int) -> None:
        discovery = Discovery(data.afresh(), sites)
        request_ids = sites.select("scenario_id", "request_id")
        run_concurrently(
            spark,
            lambda: discovery.save(
                "trade_zones", discovery.zones.join(request_ids, "scenario_id")
            ),
            lambda: discovery.save(
                "competitors", discovery.competitors.join(request_ids, "scenario_id")
            ),
        )

    def read_list_entries(
        list_name: str, table_name: str, entry_col: str, position_col: str
    ) -> DataFrame:
        schema = f"scenario_id string, {entry_col} string, distance_m double, {position_col} int, request_id bigint"
        saved_df = drop_null_rows(
            data.workspace.table(table_name).ensure(schema).read(), "request_id"
        )
        entries_df = saved_df.withColumns(
            {
                "list_name": lit(list_name),
                "entry": col(entry_col),
                "list_pos": col(position_col),
            }
        )
        return entries_df.select(
            "scenario_id", "list_name", "entry", "distance_m", "list_pos", "request_id"
        )

    DerivedTables(data).search_tables()
    run_foreach_batch(
        change_logs.deciding_requests(requests), run_discovery, stream_dir, every
    )
    zones = read_list_entries("zones", "trade_zones", "zone_id", "zone_pos")
    return zones.unionByName(
        read_list_entries("competitors", "competitors", "store", "store_pos")
    )


def stream_zone_demand(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    log_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update each zone's spend and centroid as block revisions arrive."""
    data = Data(spark, data_dir, out_dir)
    table = data.workspace.table("zone_demand", "zone_id")
    _stream_block_revisions(
        data,
        "zone_demand",
        partial(catch_up, data, table, make_zone_refresh(data, zone_demand)),
        log_dir,
        every,
    )
    return table.read()


def stream_candidate_capture(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    log_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update each candidate's capture as block revisions arrive, recomputing only affected or edited scenarios."""
    data = Data(spark, data_dir, out_dir)

    def compute_totals(_inputs: ScenarioInputs, allocation: Allocation) -> DataFrame:
        return what_if.compute_site_totals(allocation).select(
            *SCENARIO_STORE_KEY, "zone_count", "capture", "capture_share"
        )

    capture = IncrementalCapture(data, "candidate_capture", compute_totals)
    _stream_block_revisions(data, "candidate_capture", capture.catch_up, log_dir, every)
    return capture.read()


def stream_observed_capture(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    log_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Accumulate each store's monthly takings by shopper home zone, for comparison with the model."""
    data = Data(spark, data_dir, out_dir)
    stream_dir = data.workspace.stream_folder("observed_capture")
    blocks, stores = materialize_all(
        data.clean_blocks.select("block_id", "zone_id"), data.stores.select("store")
    )
    table = data.workspace.table("observed_capture", *receipts.MONTHLY_KEY).ensure(
        receipts.TAKINGS_SCHEMA
    )
    quarantine = data.workspace.problems("receipts", "receipt_id")

    def upsert_takings(batch_df: DataFrame, batch_id: int) -> None:
        enriched_df = materialize(receipts.enrich_receipts(batch_df, blocks, stores))
        run_concurrently(
            spark,
            lambda: table.replace(
                receipts.compute_takings_updates(table.read(), enriched_df, batch_id)
            ),
            lambda: quarantine.replace(drop_null_rows(enriched_df, "reason")),
        )

    run_foreach_batch(
        _open_log_stream(data, "receipts", stream_dir, log_dir).dropDuplicates(
            ["receipt_id"]
        ),
        upsert_takings,
        stream_dir,
        every,
    )
    return table.read().withColumn("takings", F.round("takings", 2)).drop("batch_no")
