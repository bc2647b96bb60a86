"""Between the sheets that analysts edit and the long tables that the model reads.

A sheet is held as lines: ``scenario_id``, ``row_no`` (0 is the header) and ``cells``. Store names never become
column names, so any name is safe and sheets of different widths share one DataFrame.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    array_prepend,
    array_repeat,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    get,
    isnull,
    lit,
    nullif,
    posexplode,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from shopshed.functions import ColumnOrName, to_column
from shopshed.functions.numbers import coalesce_zero
from shopshed.functions.text import format_decimal, is_blank, is_non_empty, to_number
from shopshed.operators.cleaning import drop_null_rows, first_matching_reason
from shopshed.operators.joins import fan_out_join
from shopshed.operators.ordering import with_row_number
from shopshed.operators.scenarios import (
    SCENARIO_STORE_KEY,
    SCENARIO_ZONE_KEY,
    SCENARIO_ZONE_STORE_KEY,
    ScenarioInputs,
    filter_scenarios,
)
from shopshed.partitioning import (
    prepare_for_skew_join,
    coalesce_if_small,
    select_distinct_keys,
)
from shopshed.sieve import prefilter_for_join

# The headers of the list sheets: the column that holds each sheet's entries, and the column of factors.
ENTRY_HEADERS = {
    "factors": "nombre",
    "block_filter": "ID_MANZANAS",
    "formats": "Formatos",
}
FACTOR_HEADER = "factor"
# The column of the saved table that each list sheet's entries go to.
ENTRY_COLUMNS = {
    "factors": "store",
    "block_filter": "block_id",
    "formats": "store_format",
}
# The columns of the zone report, with the headers under which analysts know them.
REPORT_HEADERS = {
    "zone_label": "ZONA",
    "store": "Tiendas",
    "sales_area": "SV",
    "total_sales_area": "Total SV",
    "area_share": "% SV",
    "effective_factor": "Factor",
    "distance_km": "Dis (Km)",
    "capture": "Captura Final",
    "capture_share": "% Captura Final",
}

SHEET_KEY = ["scenario_id", "sheet"]
CANDIDATE_COLUMN_INDEX = 1
DECIMAL_COMMA_PATTERN = r"\A( *[+-]?[0-9]*),([0-9]+(?:[eE][+-]?[0-9]+)? *)\z"


def with_known_store_count(lines: DataFrame, stores: DataFrame) -> DataFrame:
    """The lines with empty text for their null cells, and the number of cells that name one of the stores exactly."""
    line = [*SHEET_KEY, "row_no"]
    lines = lines.withColumn(
        "cells", transform("cells", lambda cell: coalesce(cell, lit("")))
    )
    cells = lines.select(*line, explode("cells").alias("store"))
    names = prefilter_for_join(cells, stores, "store").join(
        stores, "store", "left_semi"
    )
    known = names.groupBy(line).agg(count("*").cast("int").alias("known_stores"))
    return lines.join(known, line, "left").fillna(0, "known_stores")


def normalize_decimal_separators(
    lines: DataFrame, has_decimal_commas: Column
) -> DataFrame:
    """Turn the decimal commas of some lines' weights and factors into points. Names and ids stay as they are."""
    factor_headers = lines.where((col("sheet") == "factors") & (col("row_no") == 0))
    headed = lines.join(
        factor_headers.select(*SHEET_KEY, col("cells").alias("header")),
        SHEET_KEY,
        "left",
    )

    def with_point(cell: Column, place: Column) -> Column:
        is_number = when(col("sheet") == "weights", place > 0).otherwise(
            get("header", place) == FACTOR_HEADER
        )
        is_affected = has_decimal_commas & (col("row_no") > 0) & is_number
        return when(
            is_affected, regexp_replace(cell, DECIMAL_COMMA_PATTERN, "$1.$2")
        ).otherwise(cell)

    return headed.withColumn("cells", transform("cells", with_point)).select(
        lines.columns
    )


def _get_matrix_headers(sheet_rows: DataFrame) -> DataFrame:
    names_candidate = is_non_empty(get("cells", CANDIDATE_COLUMN_INDEX))
    return sheet_rows.where(
        (col("sheet") == "weights") & (col("row_no") == 0) & names_candidate
    )


def get_matrix_columns(sheet_rows: DataFrame) -> DataFrame:
    """The named store columns of each weight matrix that names its candidate, which is the first of them."""
    candidate = get("cells", CANDIDATE_COLUMN_INDEX)
    return (
        _get_matrix_headers(sheet_rows)
        .select(
            "scenario_id",
            candidate.alias("candidate"),
            posexplode("cells").alias("column_no", "store"),
        )
        .where((col("column_no") > 0) & is_non_empty("store"))
        .select(
            "scenario_id",
            "column_no",
            "store",
            (col("store") == col("candidate")).alias("is_candidate"),
        )
    )


def get_matrix_rows(sheet_rows: DataFrame) -> DataFrame:
    """The lines of the weight matrices that name a zone."""
    zone_id = get("cells", 0)
    lines = sheet_rows.where(
        (col("sheet") == "weights") & (col("row_no") != 0) & is_non_empty(zone_id)
    )
    return lines.select("scenario_id", "row_no", zone_id.alias("zone_id"), "cells")


def filter_candidate_rows(rows: DataFrame) -> DataFrame:
    """The matrix rows in which the candidate is selected. The other zones drop out for every store."""
    return rows.where(to_number(get("cells", CANDIDATE_COLUMN_INDEX)) > 0)


def unpivot_matrix(rows: DataFrame, columns: DataFrame) -> DataFrame:
    """One row per cell under a named column: the ``cell`` as typed, and its ``weight`` if it is a number."""
    cells = rows.select(
        "scenario_id",
        "row_no",
        "zone_id",
        posexplode("cells").alias("column_no", "cell"),
    )
    return cells.withColumn("weight", to_number("cell")).join(
        columns, ["scenario_id", "column_no"]
    )


def import_weights(sheet_rows: DataFrame) -> DataFrame:
    """The positive weights in the zones where the candidate is selected, with ``is_candidate`` and ``zone_pos``."""
    rows = filter_candidate_rows(get_matrix_rows(sheet_rows))
    zone_order = (
        coalesce_if_small(rows)
        .groupBy(*SCENARIO_ZONE_KEY)
        .agg(F.min("row_no").alias("zone_pos"))
    )
    return (
        unpivot_matrix(rows, get_matrix_columns(sheet_rows))
        .where(col("weight") > 0)
        .groupBy(*SCENARIO_ZONE_STORE_KEY, "is_candidate")
        .agg(F.min("weight").alias("weight"))
        .join(prepare_for_skew_join(zone_order), SCENARIO_ZONE_KEY)
        .select(*SCENARIO_ZONE_STORE_KEY, "weight", "is_candidate", "zone_pos")
    )


def get_sheet_candidates(imported_weights: DataFrame) -> DataFrame:
    """The candidate of each scenario whose sheet gives weights."""
    return select_distinct_keys(
        imported_weights.where("is_candidate"), *SCENARIO_STORE_KEY
    )


def find_weight_sheet_errors(
    sheet_rows: DataFrame, imported_weights: DataFrame
) -> DataFrame:
    """Cells that hold something other than a number, and sheets that give no weights."""
    unreadable = (
        unpivot_matrix(get_matrix_rows(sheet_rows), get_matrix_columns(sheet_rows))
        .where(isnull("weight") & ~is_blank("cell"))
        .select(
            "scenario_id",
            lit("unreadable_cell").alias("reason"),
            "row_no",
            "column_no",
            "cell",
        )
    )
    sheets = (
        sheet_rows.where(col("sheet") == "weights").select("scenario_id").distinct()
    )
    fruitless = sheets.join(
        get_sheet_candidates(imported_weights), "scenario_id", "left_anti"
    )
    return unreadable.unionByName(
        fruitless.withColumn("reason", lit("no_weights")), allowMissingColumns=True
    )


def _detect_list_layouts(sheet_rows: DataFrame) -> DataFrame:
    """Where each list sheet has its entries and factors, and the ``reason`` if the sheet cannot be read."""

    def index_of(header: Column) -> Column:
        found = nullif(array_position("cells", header), lit(0)).cast("int") - 1
        return F.max(when(col("row_no") == 0, found))

    sheet = col("sheet")
    entry_header = coalesce(
        *(when(sheet == name, header) for name, header in ENTRY_HEADERS.items())
    )
    reason = first_matching_reason(
        no_header=~col("has_header"),
        missing_column=isnull("entry_at")
        | ((sheet == "factors") & isnull("factor_at")),
    )
    return (
        coalesce_if_small(sheet_rows)
        .where(sheet.isin(*ENTRY_HEADERS))
        .groupBy(*SHEET_KEY)
        .agg(
            bool_or(col("row_no") == 0).alias("has_header"),
            index_of(entry_header).alias("entry_at"),
            index_of(when(sheet == "factors", FACTOR_HEADER)).alias("factor_at"),
        )
        .select(*SHEET_KEY, "entry_at", "factor_at", reason)
    )


def _extract_list_entries(sheet_rows: DataFrame) -> DataFrame:
    return (
        sheet_rows.where(col("row_no") != 0)
        .join(
            prepare_for_skew_join(
                _detect_list_layouts(sheet_rows).where(isnull("reason"))
            ),
            SHEET_KEY,
        )
        .select(
            *SHEET_KEY,
            "row_no",
            get("cells", "entry_at").alias("entry"),
            get("cells", "factor_at").alias("cell"),
        )
        .where(is_non_empty("entry"))
        .withColumn("factor", to_number("cell"))
    )


def import_lists(sheet_rows: DataFrame) -> DataFrame:
    """The entries of the factor, block filter and format sheets. Columns are found by their header."""
    return _extract_list_entries(sheet_rows).drop("cell")


def find_list_sheet_errors(sheet_rows: DataFrame) -> DataFrame:
    """List sheets that are rejected whole, and factor cells that hold something other than a number."""
    unreadable = (
        _extract_list_entries(sheet_rows)
        .where(isnull("factor") & ~is_blank("cell"))
        .select(*SHEET_KEY, lit("unreadable_factor").alias("reason"), "row_no", "cell")
    )
    rejected = drop_null_rows(
        _detect_list_layouts(sheet_rows).select(*SHEET_KEY, "reason")
    )
    return unreadable.unionByName(rejected, allowMissingColumns=True)


def select_list_rows(imported_lists: DataFrame, sheet: str) -> DataFrame:
    """One kind of imported list, in the columns of the saved table of that name."""
    values = ["factor"] if sheet == "factors" else []
    entries = imported_lists.where(col("sheet") == sheet)
    return entries.select(
        "scenario_id", col("entry").alias(ENTRY_COLUMNS[sheet]), *values
    )


def replace_scenarios(saved: DataFrame, edited: DataFrame) -> DataFrame:
    """The saved rows, with those of every scenario in ``edited`` exchanged for the edited ones."""
    kept = saved.join(
        select_distinct_keys(edited, "scenario_id"), "scenario_id", "left_anti"
    )
    return kept.unionByName(edited.select(*saved.columns))


def update_sites(sites: DataFrame, changes: DataFrame) -> DataFrame:
    """The sites named in ``changes``, with the columns given there. A change without a site creates none."""
    changed = [name for name in changes.columns if name != "scenario_id"]
    return sites.drop(*changed).join(changes, "scenario_id").select(*sites.columns)


def apply_scenario_edits(
    saved: ScenarioInputs, imported_weights: DataFrame, imported_lists: DataFrame
) -> ScenarioInputs:
    """The scenarios whose sheet gives weights, as they would stand if all their sheets were saved."""
    candidates = get_sheet_candidates(imported_weights)
    lists = {
        name: filter_scenarios(
            replace_scenarios(
                getattr(saved, name), select_list_rows(imported_lists, name)
            ),
            candidates,
        )
        for name in ("factors", "block_filter")
    }
    weights = imported_weights.select(*saved.weights.columns)
    return replace(
        saved, sites=update_sites(saved.sites, candidates), weights=weights, **lists
    )


def build_capture_cells(sheet_rows: DataFrame, capture: DataFrame) -> DataFrame:
    """Capture on the axes of each evaluated scenario's own matrix; 0 where the pair was not evaluated."""
    rows = filter_scenarios(
        get_matrix_rows(sheet_rows), capture.select("scenario_id").distinct()
    ).drop("cells")
    amounts = capture.select(
        *SCENARIO_ZONE_STORE_KEY, "capture", lit(True).alias("evaluated")
    )
    amount = when(col("evaluated"), col("capture")).otherwise(0.0)
    return (
        fan_out_join(rows, get_matrix_columns(sheet_rows), ["scenario_id"])
        .join(amounts, SCENARIO_ZONE_STORE_KEY, "left")
        .select(
            "scenario_id",
            "row_no",
            "column_no",
            "zone_id",
            "store",
            amount.alias("capture"),
        )
    )


def _collect_line(first: ColumnOrName, position: str, cell: ColumnOrName) -> Column:
    """Aggregate: one line of a sheet. It gathers no more than that line holds."""
    placed = sort_array(collect_list(struct(position, to_column(cell).alias("cell"))))
    return concat(array(first), placed["cell"]).alias("cells")


def _densify_cells(
    places: ColumnOrName, cells: ColumnOrName, width: Column, filler: Column
) -> Column:
    """So many cells: the given ones at their ascending ``places``, counted from 1, and the filler everywhere else."""

    def gap_between(previous: Column, place: Column) -> Column:
        return array_repeat(filler, place - previous - 1)

    places = coalesce(places, array().cast("array<int>"))
    cells = coalesce(cells, array().cast("array<string>"))
    # A last cell, just beyond the line and cut off again, brings the gap after the last given one.
    gaps = zip_with(
        array_prepend(places, 0), array_append(places, width + 1), gap_between
    )
    return F.slice(
        flatten(zip_with(gaps, cells, lambda gap, cell: concat(gap, array(cell)))),
        1,
        width,
    )


def _union_header_and_body(head: DataFrame, body: DataFrame) -> DataFrame:
    """Both together. The filter drops nothing, but lets a query for the headers leave the body out of its plan."""
    return head.unionByName(body.where("row_no > 0"))


def build_factor_lines(factors: DataFrame, scenarios: DataFrame) -> DataFrame:
    """The factor sheets of the given scenarios; one without competitors gets just the header."""
    header = lit([ENTRY_HEADERS["factors"], FACTOR_HEADER])
    cells = array("store", col("factor").cast("string"))
    body = factors.select(
        "scenario_id", col("store_pos").alias("row_no"), cells.alias("cells")
    )
    return _union_header_and_body(
        scenarios.select("scenario_id", lit(0).alias("row_no"), header.alias("cells")),
        body,
    )


def coverage_lines(
    zones: DataFrame, competitors: DataFrame, covered: DataFrame
) -> DataFrame:
    """The wide 0/1 matrices, both axes nearest first. Only the ``covered`` pairs are shuffled, not the zeros."""
    corner = lit("zone_id")
    headers = competitors.groupBy("scenario_id").agg(
        _collect_line(corner, "store_pos", "store"), count("*").alias("width")
    )
    ones = (
        covered.join(competitors, SCENARIO_STORE_KEY)
        .groupBy(*SCENARIO_ZONE_KEY)
        .agg(sort_array(collect_list("store_pos")).alias("ones"))
    )
    flags = _densify_cells(
        "ones",
        transform("ones", lambda _: lit("1")),
        coalesce_zero("width").cast("int"),
        lit("0"),
    )
    body = (
        zones.join(ones, SCENARIO_ZONE_KEY, "left")
        .join(
            prepare_for_skew_join(headers.select("scenario_id", "width")),
            "scenario_id",
            "left",
        )
        .select(
            "scenario_id",
            col("zone_pos").alias("row_no"),
            concat(array("zone_id"), flags).alias("cells"),
        )
    )
    head = (
        zones.select("scenario_id")
        .distinct()
        .join(headers, "scenario_id", "left")
        .select(
            "scenario_id",
            lit(0).alias("row_no"),
            coalesce("cells", array(corner)).alias("cells"),
        )
    )
    return _union_header_and_body(head, body)


def build_capture_lines(sheet_rows: DataFrame, capture: DataFrame) -> DataFrame:
    """The ``capture_cells`` as wide sheets, in each sheet's own order. Only evaluated pairs are shuffled, not zeros."""
    stores = F.filter(
        "cells", lambda cell, column_no: (column_no > 0) & is_non_empty(cell)
    ).alias("stores")
    headers = _get_matrix_headers(sheet_rows).select("scenario_id", "row_no", stores)
    amount = struct(
        (col("pos") + 1).alias("place"), format_decimal("capture", 2).alias("cell")
    )
    amounts = (
        capture.join(
            headers.select("scenario_id", posexplode("stores").alias("pos", "store")),
            SCENARIO_STORE_KEY,
        )
        .groupBy(*SCENARIO_ZONE_KEY)
        .agg(sort_array(collect_list(amount)).alias("amounts"))
    )
    headers = filter_scenarios(headers, select_distinct_keys(capture, "scenario_id"))
    cells = _densify_cells(
        "amounts.place", "amounts.cell", col("width"), format_decimal(lit(0.0), 2)
    )
    body = (
        get_matrix_rows(sheet_rows)
        .join(
            prepare_for_skew_join(
                headers.select("scenario_id", size("stores").alias("width"))
            ),
            "scenario_id",
        )
        .join(prepare_for_skew_join(amounts), SCENARIO_ZONE_KEY, "left")
        .select("scenario_id", "row_no", concat(array("zone_id"), cells).alias("cells"))
    )
    head = headers.select(
        "scenario_id", "row_no", array_prepend("stores", "zone_id").alias("cells")
    )
    return _union_header_and_body(head, body)


def build_report_lines(report: DataFrame) -> DataFrame:
    """The zone report as sheets, zones by ``zone_pos`` and then by id. Shares are fractions with 6 decimals."""
    decimals = {"distance_km": 3, "area_share": 6, "capture_share": 6}
    numbers = {name for name, kind in report.dtypes if kind == "double"}
    cells = (
        format_decimal(name, decimals.get(name, 2)) if name in numbers else name
        for name in REPORT_HEADERS
    )
    body = with_row_number(
        report, ["scenario_id"], ["zone_pos", "zone_id", "row_pos"], "row_no"
    )
    header = lit([*REPORT_HEADERS.values()]).alias("cells")
    head = (
        body.select("scenario_id")
        .distinct()
        .select("scenario_id", lit(0).alias("row_no"), header)
    )
    return _union_header_and_body(
        head, body.select("scenario_id", "row_no", array(*cells).alias("cells"))
    )
