"""Read and write sheets as delimited text, one file per scenario, each with its own header and column count.

Spark's CSV source requires one schema for all files and provides no line numbers, so this module implements
RFC 4180 quoting and parsing itself. Each sheet file is stored in ``scenario=<id>/``, where the ID is
URL-encoded with ``~`` in place of ``%`` to make it safe on any file system. If an ID is too long for a directory
name, the full ID is stored in a sidecar JSON file, so it is preserved when the directory is copied or moved.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    desc,
    format_string,
    get_json_object,
    isnotnull,
    isnull,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sha2,
    split,
    substring,
    transform,
    translate,
    try_url_decode,
    url_encode,
    when,
)

from shopshed.functions.delimiters import (
    QUOTED_FIELD_PATTERN,
    detect_delimiter,
    strip_sep_directive,
)
from shopshed.functions.encodings import (
    decode_text,
    get_decoding_error,
    detect_encoding,
)
from shopshed.operators.sheets import normalize_decimal_separators
from shopshed.partitioning import FILTER_KEYS, get_max_parallelism
from shopshed.session import run_concurrently, small_frame
from shopshed.sources import folders
from shopshed.sources.saved_table import SavedTable
from shopshed.sources.scratch import materialize, get_observed_metric
from shopshed.sources.small_files import (
    WITHOUT_CHECKSUM_FILES,
    read_binary_files,
    write_text_files,
)

SHEETS = ("weights", "factors", "block_filter", "formats")
AUTO_DELIMITER = "auto"
MAX_FOLDER_NAME_LENGTH = 200
HASH_SEPARATOR = "~~"
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def encode_folder_name(scenario_id: Column) -> Column:
    """Encode a scenario ID as a directory name. Overlong names are truncated and suffixed with the ID's hash."""
    encoded = translate(
        F.replace(url_encode(scenario_id), lit("*"), lit("%2A")), "%", "~"
    )
    truncated = concat_ws(
        HASH_SEPARATOR,
        substring(encoded, 1, MAX_FOLDER_NAME_LENGTH - 66),
        sha2(scenario_id, 256),
    )
    return (
        when(encoded == "", "~")
        .when(length(encoded) > MAX_FOLDER_NAME_LENGTH, truncated)
        .otherwise(encoded)
    )


def _decode_folder_name(folder: Column) -> Column:
    """Decode a directory name, returning null if it was truncated."""
    decoded = coalesce(try_url_decode(translate(folder, "~", "%")), folder)
    return when(folder == "~", "").when(
        ~folder.rlike(rf"{HASH_SEPARATOR}[0-9a-f]{{64}}\z"), decoded
    )


def write_sheet_files(lines: DataFrame, path: str, delimiter: str = ",") -> None:
    """Write the lines (``scenario_id``, ``row_no``, ``cells``) in order to a new directory, one file per scenario."""
    if folders.exists(lines.sparkSession, path):
        raise FileExistsError(f"{path} exists already")
    lines = _with_partition_column(lines)
    _write_lines(lines, path, delimiter)
    _write_long_ids(lines, path)


def _with_partition_column(rows: DataFrame) -> DataFrame:
    return rows.withColumn("scenario", encode_folder_name(col("scenario_id")))


def _format_csv_line(delimiter: str) -> Column:
    """Format ``cells`` as a CSV line. Most lines need no quoting, so check the whole line before checking each cell."""
    special_chars = rf'[{re.escape(delimiter)}"\r\n{BYTE_ORDER_MARK}]'

    def quote_if_needed(cell: Column) -> Column:
        quoted = concat(lit('"'), F.replace(cell, lit('"'), lit('""')), lit('"'))
        return when((cell == "") | cell.rlike(special_chars), quoted).otherwise(cell)

    needs_quotes = array_contains("cells", "") | array_join("cells", "").rlike(
        special_chars
    )
    return array_join(
        when(needs_quotes, transform("cells", quote_if_needed)).otherwise(col("cells")),
        delimiter,
        "",
    )


def _write_lines(lines: DataFrame, path: str, delimiter: str = ",") -> None:
    text_df = lines.select(
        "scenario", "row_no", _format_csv_line(delimiter).alias("value")
    )
    sorted_df = text_df.repartition(
        get_max_parallelism(lines.sparkSession), "scenario"
    ).sortWithinPartitions("scenario", "row_no")
    write_text_files(sorted_df, path, ["scenario"])


def _write_long_ids(rows: DataFrame, path: str) -> None:
    """Write the full scenario ID to a sidecar JSON file in each directory whose name was truncated."""
    long_ids_df = rows.where(_is_truncated()).select("scenario_id", "scenario")
    if not long_ids_df.isEmpty():
        long_ids_df.distinct().write.options(**WITHOUT_CHECKSUM_FILES).partitionBy(
            "scenario"
        ).json(path, mode="append")


def _read_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Return one row per file under ``paths``: its ``file`` path, ``scenario`` directory and that directory's ``parent``.

    File contents are read only if a query uses ``encoding``, ``value`` (decoded text) or ``fault`` (decoding error).
    """
    files = read_binary_files(spark, paths)
    parent, scenario = (
        regexp_extract("path", r"([^/]+)/scenario=([^/]+)/[^/]+\z", group)
        for group in (1, 2)
    )
    content = col("content")
    encoding = col("encoding")
    return files.withColumn("encoding", detect_encoding(content)).select(
        col("path").alias("file"),
        col("modificationTime").alias("saved_at"),
        parent.alias("parent"),
        scenario.alias("scenario"),
        encoding,
        decode_text(content, encoding).alias("value"),
        get_decoding_error(content, encoding).alias("fault"),
    )


def _is_truncated() -> Column:
    return col("scenario").contains(HASH_SEPARATOR)


def _is_id_file() -> Column:
    return _is_truncated() & col("file").endswith(".json")


def _parse_csv_lines(text_df: DataFrame, delimiter: str = ",") -> DataFrame:
    """Parse ``value`` into one row per CSV record, with ``row_no`` and ``cells``. Empty unquoted cells become null.

    An auto-detected delimiter is returned in the ``delimiter`` column.
    """
    content, delimiter_col = col("value"), lit(delimiter)
    if delimiter == AUTO_DELIMITER:
        text_df = text_df.withColumns(
            {
                "delimiter": detect_delimiter(content),
                "value": strip_sep_directive(content),
            }
        )
        delimiter_col = col("delimiter")
    # Match the delimiter by code point so it needs no regex escaping.
    delimiter_pattern = r"\x{%1$x}"
    cell_pattern = rf"(?>{QUOTED_FIELD_PATTERN}(?=[{delimiter_pattern}\r\n])|[^{delimiter_pattern}\r\n]*+)"

    def extract_all(text: Column, pattern: str) -> Column:
        return regexp_extract_all(text, format_string(pattern, F.ascii(delimiter_col)))

    def unquote_cell(text: Column) -> Column:
        unescaped = F.replace(
            text.substr(lit(2), length(text) - 2), lit('""'), lit('"')
        )
        return when(
            text.startswith('"') & text.rlike(rf"\A{QUOTED_FIELD_PATTERN}\z"), unescaped
        ).when(text != "", text)

    terminated_text = when(content.endswith("\n"), content).otherwise(
        concat(content, lit("\n"))
    )
    # Fast path: most lines have no quotes, so they are matched in one step and split on every delimiter.
    lines = extract_all(
        terminated_text,
        rf'([^"\r\n]*+|(?:{cell_pattern}{delimiter_pattern})*+{cell_pattern})(?:\r\n|\n|\r)',
    )
    has_quotes = col("line").contains('"')
    simple_split = split("line", regexp_replace(delimiter_col, r"\p{Punct}", r"\\$0"))
    cells = when(
        has_quotes,
        extract_all(
            concat("line", delimiter_col), rf"({cell_pattern}){delimiter_pattern}"
        ),
    ).otherwise(simple_split)
    cleaned = when(
        has_quotes | array_contains("cells", ""), transform("cells", unquote_cell)
    )
    exploded_df = text_df.select("*", posexplode(lines).alias("row_no", "line")).drop(
        "value"
    )
    return (
        exploded_df.withColumn("cells", cells)
        .withColumn("cells", cleaned.otherwise(col("cells")))
        .drop("line")
    )


def read_sheet_files(
    spark: SparkSession, inbox: str, delimiter: str = ","
) -> DataFrame:
    """Read the four standard sheets into the ``sheet_rows`` schema. See ``read_sheet_records`` for file selection.

    Spreadsheet applications write semicolons in locales with a decimal comma. When ``auto`` detects a semicolon
    delimiter, a weight or factor of ``0,5`` is therefore read as ``0.5``.
    """
    records_df = _parse_sheet_records(
        spark, inbox, delimiter, any_sheet=False, files=None
    )
    if delimiter == AUTO_DELIMITER:
        records_df = normalize_decimal_separators(records_df, col("delimiter") == ";")
    return records_df.drop("encoding", "delimiter")


def read_sheet_records(
    spark: SparkSession,
    inbox: str,
    delimiter: str = ",",
    any_sheet: bool = False,
    files: DataFrame | None = None,
) -> DataFrame:
    """Read sheet records from ``<inbox>/<sheet>/scenario=<id>/<file>``, along with each file's ``encoding``.

    Only the standard sheets are read unless ``any_sheet`` is set. The most recently modified file in each directory is
    used, with no fallback if it cannot be decoded. ``find_skipped_sheet_files`` lists the skipped files. A ``delimiter``
    of ``auto`` detects it per file. Pass the result of ``load_inbox_files`` as ``files`` to avoid rereading the inbox.
    """
    return _parse_sheet_records(spark, inbox, delimiter, any_sheet, files).drop(
        "delimiter"
    )


def _parse_sheet_records(
    spark: SparkSession,
    inbox: str,
    delimiter: str,
    any_sheet: bool,
    files: DataFrame | None,
) -> DataFrame:
    if delimiter != AUTO_DELIMITER and (len(delimiter) != 1 or delimiter in '"\r\n'):
        raise ValueError(
            f"the delimiter must be {AUTO_DELIMITER} or one character other than a quote or a line break"
        )
    files = load_inbox_files(spark, inbox, any_sheet) if files is None else files
    selected_df = materialize(
        _classify_files(files, any_sheet).where(isnull("reason")).drop("reason")
    )
    return _parse_csv_lines(
        files.join(selected_df, "file").select(
            "scenario_id", "sheet", "encoding", "value"
        ),
        delimiter,
    )


def find_skipped_sheet_files(
    spark: SparkSession,
    inbox: str,
    any_sheet: bool = False,
    files: DataFrame | None = None,
) -> DataFrame:
    """Return the ``scenario_id``, ``sheet``, ``file`` path and ``reason`` for each skipped inbox file."""
    files = load_inbox_files(spark, inbox, any_sheet) if files is None else files
    classified_df = _classify_files(files, any_sheet).join(
        files.select("file", "fault"), "file"
    )
    reason = coalesce("reason", "fault").alias("reason")
    return classified_df.select("scenario_id", "sheet", "file", reason).where(
        isnotnull("reason")
    )


def load_inbox_files(
    spark: SparkSession, inbox: str, any_sheet: bool = False
) -> DataFrame:
    """Decode and materialize all inbox files, so later scans do not reopen each one."""
    if not any_sheet and not any(
        name.removeprefix("sheet=") in SHEETS for name in folders.children(spark, inbox)
    ):
        raise FileNotFoundError(f"{inbox} has none of the folders {', '.join(SHEETS)}")
    return materialize(_read_files(spark, inbox))


def _classify_files(files: DataFrame, any_sheet: bool) -> DataFrame:
    """Resolve each file's scenario and sheet, and set ``reason`` if the file should be skipped.

    Sheet directories may also use Hive-style partition naming, ``sheet=<name>``.
    """
    long_ids_df = (
        files.where(_is_id_file())
        .select(get_json_object("value", "$.scenario_id").alias("long_id"))
        .distinct()
    )
    sheet = coalesce(
        _decode_folder_name(regexp_replace("parent", r"\Asheet=", "")), "parent"
    )
    has_valid_path = col("parent") != "" if any_sheet else sheet.isin(*SHEETS)
    resolved_df = files.where(~_is_id_file()).join(
        long_ids_df, col("scenario") == encode_folder_name(col("long_id")), "left"
    )
    resolved_df = resolved_df.withColumns(
        {
            "scenario_id": when(
                has_valid_path,
                coalesce(_decode_folder_name(col("scenario")), "long_id"),
            ),
            "sheet": when(has_valid_path, sheet),
        }
    )
    sheet_window = Window.partitionBy("sheet", coalesce("scenario_id", "file"))
    reason = (
        when(~has_valid_path, "misplaced")
        .when(isnull("scenario_id"), "no_id_file")
        .when(
            row_number().over(sheet_window.orderBy(desc("saved_at"), desc("file"))) > 1,
            "superseded",
        )
    )
    return resolved_df.select("scenario_id", "sheet", "file", reason.alias("reason"))


@dataclass(frozen=True)
class SheetStore:
    """Storage for each scenario's current sheet of one type.

    Each export is written to its own directory. An index, committed last, maps each scenario to its current export.
    """

    spark: SparkSession
    path: str

    @property
    def _index(self) -> SavedTable:
        return SavedTable(self.spark, f"{self.path}/index")

    def replace(
        self, lines: DataFrame, scenarios: DataFrame | None = None
    ) -> SheetStore:
        """Upsert the sheets of the scenarios in ``lines``, and remove any other ``scenarios`` from the index.

        ``lines`` is written without being materialized. Only the header rows, used for the index, are computed twice.
        """
        lines = _with_partition_column(lines)
        export_id = f"export-{uuid.uuid4().hex}"
        export_dir = f"{self.path}/{export_id}"
        entries_df = lines.where("row_no = 0").select(
            "scenario_id", lit(export_id).alias("export"), "scenario"
        )
        materialize_entries = partial(
            materialize, entries_df, long_ids=count_if(_is_truncated())
        )
        _, index_updates_df = run_concurrently(
            self.spark, partial(_write_lines, lines, export_dir), materialize_entries
        )
        if get_observed_metric(index_updates_df, "long_ids"):
            _write_long_ids(index_updates_df, export_dir)
        self._index.replace(index_updates_df, scenarios)
        return self

    def locate(self, scenario_id: str) -> str | None:
        """Return the directory containing the scenario's current sheet, or None if it has no sheet."""
        entry = self._index.read().where(col("scenario_id") == scenario_id).first()
        return entry and f"{self.path}/{entry.export}/scenario={entry.scenario}"

    def read(self, scenarios: DataFrame | None = None) -> DataFrame:
        """Read the current sheet records for the given scenarios, or for all scenarios by default.

        File listing is pruned to the matching scenario directories, or else export directories, if there are few enough.
        """
        index_df = self._index.read()
        index_df = (
            index_df
            if scenarios is None
            else index_df.join(scenarios, "scenario_id", "left_semi")
        )
        scan_dirs = [
            f"{entry.export}/scenario={entry.scenario}"
            for entry in index_df.take(FILTER_KEYS + 1)
        ]
        if not scan_dirs:
            return small_frame(
                self.spark, [], "scenario_id string, row_no int, cells array<string>"
            )
        if len(scan_dirs) > FILTER_KEYS:
            exports = [
                entry.export
                for entry in index_df.select("export").distinct().take(FILTER_KEYS + 1)
            ]
            scan_dirs = exports if len(exports) <= FILTER_KEYS else ["export-*"]
        files = _read_files(
            self.spark, *(f"{self.path}/{folder}" for folder in scan_dirs)
        ).where(~_is_id_file())
        current_df = files.withColumnRenamed("parent", "export").join(
            index_df, ["export", "scenario"]
        )
        return _parse_csv_lines(current_df.select("scenario_id", "value"))
