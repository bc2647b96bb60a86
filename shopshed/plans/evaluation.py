"""Evaluation jobs: run the gravity model on saved or edited scenarios."""

from __future__ import annotations

import math
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from shopshed.operators import gravity, reports, scenarios, sheets
from shopshed.operators.cleaning import drop_null_rows
from shopshed.operators.gravity import Allocation
from shopshed.operators.scenarios import ScenarioInputs, filter_scenarios
from shopshed.plans import editing
from shopshed.plans.data import Data
from shopshed.session import run_concurrently
from shopshed.sources.scratch import materialize, materialize_all
from shopshed.sources.workspace import Workspace


def report_failures(workspace: Workspace, allocation: Allocation) -> None:
    """Report the blocks that caused scenarios to fail, and clear previous errors for scenarios that succeeded."""
    evaluated_ids = allocation.offers.select("scenario_id").distinct()
    workspace.problems("failed_scenarios").replace(allocation.failures(), evaluated_ids)


def evaluate_sites(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sheets_dir: str | None = None,
    scenario_id: str | None = None,
    sales_area: float | None = None,
    delimiter: str = ",",
) -> DataFrame:
    """Save the edited sheets, run the model on them, and export each scenario's capture matrix and zone report.

    Evaluates all scenarios with a valid weight sheet, or only ``scenario_id`` using its candidate's ``sales_area``.
    Sheets for other scenarios are left unchanged. Returns the report.
    """
    has_area = isinstance(sales_area, int | float) and math.isfinite(sales_area)
    if (scenario_id, sales_area) != (None, None) and not (scenario_id and has_area):
        raise ValueError(
            "evaluating one scenario takes both its scenario_id and a finite sales_area"
        )
    data = Data(spark, data_dir, out_dir).open(
        "blocks", "stores", "sites", "weights", "factors", "block_filter"
    )
    lines = filter_scenarios(
        editing.load_sheet_lines(data, sheets_dir, delimiter), scenario_id
    )
    weights, entries = materialize_all(
        sheets.import_weights(lines), sheets.import_lists(lines)
    )
    if scenario_id and weights.isEmpty():
        raise ValueError(
            f"no usable weight sheet was handed in for scenario {scenario_id!r}"
        )
    candidates = sheets.get_sheet_candidates(weights)
    inputs = sheets.apply_scenario_edits(data.scenarios(), weights, entries)
    if has_area:
        inputs = replace(
            inputs, sites=inputs.sites.withColumn("sales_area", lit(float(sales_area)))
        )

    def export_report(capture: DataFrame) -> DataFrame:
        report = materialize(
            reports.with_zone_order(
                reports.build_zone_report(capture, candidates), weights
            )
        )
        run_concurrently(
            spark,
            lambda: data.workspace.table("evaluations").replace(report, candidates),
            lambda: data.workspace.sheets("report").replace(
                sheets.build_report_lines(report), candidates
            ),
        )
        return report

    def export_matrices(capture: DataFrame) -> None:
        data.workspace.sheets("capture").replace(
            sheets.build_capture_lines(lines, capture), candidates
        )

    def evaluate() -> DataFrame:
        allocation = Allocation.of(inputs.only(scenario_id))
        capture = gravity.compute_demand_capture(allocation)
        export_tasks = partial(export_report, capture), partial(
            export_matrices, capture
        )
        return run_concurrently(
            spark, *export_tasks, lambda: report_failures(data.workspace, allocation)
        )[0]

    def save_list(name: str) -> None:
        data.save(
            name, filter_scenarios(sheets.select_list_rows(entries, name), candidates)
        )

    return run_concurrently(
        spark,
        evaluate,
        lambda: data.save("sites", inputs.sites),
        lambda: data.save("weights", weights),
        lambda: save_list("factors"),
        lambda: save_list("block_filter"),
        lambda: editing.report_weight_sheets(data.workspace, lines, weights),
        lambda: editing.report_list_sheets(data.workspace, lines),
        lambda: editing.report_skipped_files(data.workspace, sheets_dir),
    )[0]


def compute_edited_capture(data: Data, lines: DataFrame) -> DataFrame:
    """Compute demand capture from the edited sheets without saving them."""
    weights, entries = materialize_all(
        sheets.import_weights(lines), sheets.import_lists(lines)
    )
    return gravity.compute_demand_capture(
        Allocation.of(sheets.apply_scenario_edits(data.scenarios(), weights, entries))
    )


def capture_matrix(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sheets_dir: str | None = None,
    delimiter: str = ",",
) -> DataFrame:
    """Export each edited scenario's capture in the layout of the analyst's matrix, and return the cells."""
    data = Data(spark, data_dir, out_dir)
    lines = editing.ingest_sheets(data, sheets_dir, delimiter)
    capture = compute_edited_capture(data, lines)
    data.workspace.sheets("capture").replace(sheets.build_capture_lines(lines, capture))
    return sheets.build_capture_cells(lines, capture)


def compare_scenario_edits(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sheets_dir: str | None = None,
    delimiter: str = ",",
) -> DataFrame:
    """Compare demand capture between the saved scenarios and their unsaved sheet edits."""
    data = Data(spark, data_dir, out_dir)
    lines = editing.ingest_sheets(data, sheets_dir, delimiter)
    inputs = data.scenarios().only(lines.where("sheet = 'weights' AND row_no = 0"))
    saved_capture, edited_capture = run_concurrently(
        spark,
        lambda: gravity.compute_demand_capture(Allocation.of(inputs)),
        lambda: compute_edited_capture(data, lines),
    )
    return reports.compare_captures(saved_capture, edited_capture)


def demand_capture(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    scenario_id: str | None = None,
) -> DataFrame:
    """Compute how much of each zone's spending is captured by the candidate and by each competitor."""
    data = Data(spark, data_dir, out_dir)
    allocation = Allocation.of(data.scenarios().only(scenario_id))
    capture = gravity.compute_demand_capture(allocation)
    ordered_capture, _ = run_concurrently(
        spark,
        lambda: reports.with_capture_order(capture),
        lambda: report_failures(data.workspace, allocation),
    )
    return ordered_capture


def block_capture(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    scenario_id: str | None = None,
) -> DataFrame:
    """Allocate each block's spending across the stores that serve its zone."""
    data = Data(spark, data_dir, out_dir)
    allocation = Allocation.of(data.scenarios().only(scenario_id))
    report_failures(data.workspace, allocation)
    return gravity.block_capture(allocation)


def zone_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export each store's share of sales area and of captured spending in every scenario's zones."""
    data = Data(spark, data_dir, out_dir)
    inputs = data.scenarios()
    report = materialize(
        reports.build_zone_report(
            gravity.compute_demand_capture(Allocation.of(inputs)), inputs.sites
        )
    )
    data.workspace.export("zone_report", report, "scenario_id", "zone_id", "row_pos")
    return report


def zone_report_sheets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    scenario_id: str | None = None,
) -> DataFrame:
    """Export the zone report as one sheet per scenario with analyst-facing headers, and return its lines."""
    data = Data(spark, data_dir, out_dir)
    inputs = data.scenarios().only(scenario_id)
    return export_report_sheets(data, inputs, Allocation.of(inputs))


def export_report_sheets(
    data: Data, inputs: ScenarioInputs, allocation: Allocation
) -> DataFrame:
    """Overwrite the saved scenarios' report sheets, with zones in weight sheet order, and return the lines."""
    report = reports.build_zone_report(
        gravity.compute_demand_capture(allocation), inputs.sites
    )
    lines = materialize(
        sheets.build_report_lines(reports.with_zone_order(report, data.zone_order()))
    )
    data.workspace.sheets("report").replace(
        lines, drop_null_rows(inputs.weights.select("scenario_id")).distinct()
    )
    return lines


def effective_blocks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the blocks in each scenario's zones after applying its block filter."""
    data = Data(spark, data_dir, out_dir).open("blocks", "weights", "block_filter")
    return scenarios.get_effective_blocks(
        data.blocks, data.saved("weights"), data.saved("block_filter")
    )


def scenario_stores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each scenario's candidate and weighted competitors, and report conflicting inputs."""
    data = Data(spark, data_dir, out_dir).open("stores", "sites", "weights", "factors")
    factors = data.saved("factors")
    conflicts = reports.find_conflicting_inputs(
        data["stores"], data.site_rows(), factors
    )
    data.workspace.problems("conflicting_inputs").overwrite(conflicts)
    return scenarios.scenario_stores(
        data.stores, data.saved("sites"), data.saved("weights"), factors
    )


def validate_scenarios(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the errors that would make each saved scenario fail or lose capture, and save the offending names and IDs."""
    data = Data(spark, data_dir, out_dir)
    errors = (
        data.workspace.problems("scenarios")
        .overwrite(reports.find_scenario_errors(data.scenarios()))
        .read()
    )
    return errors.groupBy("scenario_id", "problem").agg(count("*").alias("offenders"))


def reconcile_capture(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reconcile available spending against allocated spending in each scenario's zones."""
    return reports.reconcile_capture(Data(spark, data_dir, out_dir).scenarios())
