"""Jobs that ingest sheets edited by analysts.

Sheets are read from the ``sheet_rows`` table or, if ``sheets_dir`` is given, from files parsed with ``delimiter``.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shopshed.operators import sheets
from shopshed.plans.data import Data
from shopshed.session import run_concurrently
from shopshed.sources import folders
from shopshed.sources.scratch import materialize, materialize_all
from shopshed.sources.sheet_files import (
    load_inbox_files,
    read_sheet_files,
    read_sheet_records,
    find_skipped_sheet_files,
)
from shopshed.sources.workspace import Workspace


def ingest_sheets(data: Data, sheets_dir: str | None, delimiter: str) -> DataFrame:
    """Load the lines of the edited sheets and report any skipped files."""
    lines = load_sheet_lines(data, sheets_dir, delimiter)
    report_skipped_files(data.workspace, sheets_dir)
    return lines


def load_sheet_lines(data: Data, sheets_dir: str | None, delimiter: str) -> DataFrame:
    """Load the lines of the edited sheets without writing to the workspace."""
    if sheets_dir is None:
        return data["sheet_rows"]
    return materialize(read_sheet_files(data.spark, sheets_dir, delimiter))


def report_skipped_files(
    workspace: Workspace,
    sheets_dir: str | None,
    any_sheet: bool = False,
    files: DataFrame | None = None,
) -> None:
    """Overwrite the skipped-file report for this inbox, preserving the entries for other analysts' inboxes."""
    if sheets_dir is not None:
        spark = workspace.spark
        inbox = lit(folders.qualify_path(spark, sheets_dir)).alias("inbox")
        skipped_files = find_skipped_sheet_files(
            spark, sheets_dir, any_sheet, files
        ).select("*", inbox)
        workspace.problems("sheet_files", "inbox").replace(
            skipped_files, spark.range(1).select(inbox)
        )


def report_weight_sheets(
    workspace: Workspace, lines: DataFrame, weights: DataFrame
) -> None:
    """Overwrite the reported weight sheet errors for the scenarios in ``lines``."""
    errors = sheets.find_weight_sheet_errors(lines, weights)
    workspace.problems("weight_sheets").replace(
        errors, lines.select("scenario_id").distinct()
    )


def report_list_sheets(workspace: Workspace, lines: DataFrame) -> None:
    """Overwrite the reported list sheet errors for the scenarios in ``lines``."""
    workspace.problems("list_sheets").replace(
        sheets.find_list_sheet_errors(lines), lines.select("scenario_id").distinct()
    )


def save_sheets(
    data: Data,
    lines: DataFrame,
    list_names: Iterable[str] = tuple(sheets.ENTRY_COLUMNS),
) -> None:
    """Save the weights and named lists parsed from ``lines``, and set each existing site's name from its weight sheet."""
    weights, entries = materialize_all(
        sheets.import_weights(lines), sheets.import_lists(lines)
    )
    run_concurrently(
        data.spark,
        partial(
            data.save,
            "sites",
            sheets.update_sites(
                data.site_table(), sheets.get_sheet_candidates(weights)
            ),
        ),
        partial(data.save, "weights", weights),
        *(
            partial(data.save, name, sheets.select_list_rows(entries, name))
            for name in list_names
        ),
        partial(report_weight_sheets, data.workspace, lines, weights),
        partial(report_list_sheets, data.workspace, lines),
    )


def import_desktop_sheets(
    spark: SparkSession,
    data_dir: str,
    sheets_dir: str,
    out_dir: str | None = None,
    delimiter: str = ",",
) -> DataFrame:
    """Read a directory of sheets with mixed desktop encodings, and count the known store names in each line.

    Each file's encoding is detected from its bytes. Files that cannot be decoded are reported and skipped.
    """
    data = Data(spark, data_dir, out_dir)
    files = load_inbox_files(spark, sheets_dir, any_sheet=True)
    lines, _ = run_concurrently(
        spark,
        lambda: materialize(
            read_sheet_records(
                spark, sheets_dir, delimiter, any_sheet=True, files=files
            )
        ),
        lambda: report_skipped_files(
            data.workspace, sheets_dir, any_sheet=True, files=files
        ),
    )
    return sheets.with_known_store_count(
        lines.select(*sheets.SHEET_KEY, "row_no", "encoding", "cells"), data.stores
    )


def import_weight_sheets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sheets_dir: str | None = None,
    delimiter: str = ",",
) -> DataFrame:
    """Unpivot wide zone-by-store matrices into weights, and report parse errors."""
    data = Data(spark, data_dir, out_dir)
    lines = ingest_sheets(data, sheets_dir, delimiter)
    weights = materialize(sheets.import_weights(lines))
    report_weight_sheets(data.workspace, lines, weights)
    return weights


def import_list_sheets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sheets_dir: str | None = None,
    delimiter: str = ",",
) -> DataFrame:
    """Parse factor, block filter and format sheets into typed rows, and report parse errors."""
    data = Data(spark, data_dir, out_dir)
    lines = ingest_sheets(data, sheets_dir, delimiter)
    report_list_sheets(data.workspace, lines)
    return sheets.import_lists(lines)


def replace_scenario_weights(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sheets_dir: str | None = None,
    delimiter: str = ",",
) -> DataFrame:
    """Overwrite the saved weights of each scenario whose sheet contains weights, and return the full table."""
    data = Data(spark, data_dir, out_dir)
    return data.save(
        "weights", sheets.import_weights(ingest_sheets(data, sheets_dir, delimiter))
    )


def replace_scenario_lists(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sheets_dir: str | None = None,
    delimiter: str = ",",
) -> DataFrame:
    """Overwrite saved factors, block filters and formats with the edited ones, and return the union of the three tables.

    A missing, rejected or empty sheet leaves the saved list unchanged.
    """
    data = Data(spark, data_dir, out_dir)
    entries = materialize(
        sheets.import_lists(ingest_sheets(data, sheets_dir, delimiter))
    )

    def save_list(name: str) -> DataFrame:
        table = data.save(name, sheets.select_list_rows(entries, name))
        return table.withColumnRenamed(sheets.ENTRY_COLUMNS[name], "entry").select(
            lit(name).alias("table_name"), "*"
        )

    tables = run_concurrently(
        spark, *(partial(save_list, name) for name in sheets.ENTRY_COLUMNS)
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )
