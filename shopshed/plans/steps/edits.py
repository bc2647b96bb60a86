"""Intermediate steps that apply analyst requests and sheet edits to the saved tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shopshed.operators import change_logs, reports, sheets
from shopshed.operators.scenarios import SCENARIO_ZONE_STORE_KEY, filter_scenarios
from shopshed.plans.data import Data
from shopshed.plans.evaluation import compute_edited_capture
from shopshed.sources.scratch import materialize


def registered_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unnamed site registered by each scenario's latest discover request."""
    data = Data(spark, data_dir)
    discover_requests = data["site_requests"].where(
        col("request_kind") == change_logs.DISCOVER
    )
    return change_logs.build_site_upserts(
        data.sites, change_logs.deciding_requests(discover_requests)
    )


def renamed_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved sites after updating each with the candidate name from its sheet."""
    data = Data(spark, data_dir)
    candidates = sheets.get_sheet_candidates(sheets.import_weights(data["sheet_rows"]))
    return data.save("sites", sheets.update_sites(data.sites, candidates))


def replaced_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved factors after replacing each edited scenario's rows with those from its sheet."""
    data = Data(spark, data_dir)
    return data.save(
        "factors",
        sheets.select_list_rows(sheets.import_lists(data["sheet_rows"]), "factors"),
    )


def sited_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weights for scenarios that have a site."""
    data = Data(spark, data_dir)
    return filter_scenarios(data["weights"], data.sites)


def candidate_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matrix rows where the candidate is selected."""
    return sheets.filter_candidate_rows(
        sheets.get_matrix_rows(Data(spark, data_dir)["sheet_rows"])
    ).drop("cells")


def matrix_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every weight matrix cell with its raw text and parsed value."""
    sheet_rows = Data(spark, data_dir)["sheet_rows"]
    cells = sheets.unpivot_matrix(
        sheets.get_matrix_rows(sheet_rows), sheets.get_matrix_columns(sheet_rows)
    )
    return cells.select(
        "scenario_id", "row_no", "column_no", "zone_id", "store", "cell", "weight"
    )


def positive_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matrix cells with a positive weight, which make a store available to a zone."""
    return matrix_cells(spark, data_dir).where(col("weight") > 0).drop("cell")


def capture_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wide-format capture matrices for the edited scenarios without exporting them."""
    data = Data(spark, data_dir)
    return sheets.build_capture_lines(
        data["sheet_rows"], compute_edited_capture(data, data["sheet_rows"])
    )


def report_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report sort order for the edited scenarios: zones in sheet order, candidate first in each zone."""
    data = Data(spark, data_dir)
    weights = materialize(sheets.import_weights(data["sheet_rows"]))
    report = reports.build_zone_report(
        compute_edited_capture(data, data["sheet_rows"]),
        sheets.get_sheet_candidates(weights),
    )
    return reports.with_zone_order(report, weights).select(
        *SCENARIO_ZONE_STORE_KEY, "zone_pos", "row_pos"
    )


def export_stores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the validated stores to CSV as a name lookup for analysts, and return the rows read back from it."""
    data = Data(spark, data_dir, out_dir)
    return data.workspace.export("stores", data.stores, "store")
