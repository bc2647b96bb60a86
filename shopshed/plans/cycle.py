"""The end-to-end planning pipeline. Each step reads what earlier steps saved in the workspace."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from shopshed.operators import what_if
from shopshed.operators.gravity import Allocation
from shopshed.plans import editing, evaluation, loading, updates
from shopshed.plans.data import Data
from shopshed.plans.discovery import Discovery
from shopshed.session import run_concurrently


def run_planning_cycle(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sheets_dir: str | None = None,
    delimiter: str = ",",
) -> DataFrame:
    """Load the market, ingest revisions, requests and sheets, then run discovery, evaluation and ranking for all sites.

    Returns one row per saved site. Every step overwrites its previous output, so an interrupted run is safe to retry.
    """
    input_data = Data(spark, data_dir, out_dir)
    lines = editing.ingest_sheets(input_data, sheets_dir, delimiter)
    run_concurrently(
        spark,
        partial(_load_market, input_data),
        partial(_save_scenario_inputs, input_data, lines),
    )

    data = Data(spark, data_dir, input_data.workspace.path)
    discovery, ranking = run_concurrently(
        spark, partial(_discover, data), partial(_evaluate, data)
    )

    def count_by_scenario(df: DataFrame, count_column: str) -> DataFrame:
        return df.groupBy("scenario_id").agg(count("*").alias(count_column))

    return (
        updates.SavedSites(data)
        .read()
        .select("scenario_id", "store", "sales_area", "last_request_id")
        .join(count_by_scenario(discovery.zones, "zone_count"), "scenario_id", "left")
        .join(
            count_by_scenario(discovery.competitors, "competitor_count"),
            "scenario_id",
            "left",
        )
        .fillna(0, ["zone_count", "competitor_count"])
        .join(
            ranking.select("scenario_id", "capture", "capture_share", "site_rank"),
            "scenario_id",
            "left",
        )
    )


def _load_market(data: Data) -> None:
    """Load the market tables. Store links are validated against the loaded blocks before revisions are merged."""
    job_args = data.spark, data.location, data.workspace.path
    run_concurrently(
        data.spark,
        partial(loading.load_blocks, *job_args),
        partial(loading.load_stores, *job_args),
    )
    loading.load_store_links(*job_args)
    updates.merge_block_revisions(*job_args)


def _save_scenario_inputs(data: Data, lines: DataFrame) -> None:
    job_args = data.spark, data.location, data.workspace.path
    loading.load_sites(*job_args)
    updates.apply_site_requests(*job_args)
    editing.save_sheets(data, lines)


def _discover(data: Data) -> Discovery:
    discovery = Discovery(data, data.saved("sites"))
    discovery.save_lists()
    return discovery


def _evaluate(data: Data) -> DataFrame:
    inputs = data.scenarios()
    allocation = Allocation.of(inputs)
    evaluation.report_failures(data.workspace, allocation)
    export_reports = partial(evaluation.export_report_sheets, data, inputs, allocation)
    return run_concurrently(
        data.spark, partial(what_if.rank_sites, allocation), export_reports
    )[0]
