"""Expressions for parsing spreadsheet cells, formatting labels and deriving calendar months."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    lit,
    pmod,
    trunc,
    unix_micros,
    when,
)

from shopshed.functions import ColumnOrName, to_column
from shopshed.functions.numbers import finite

# Suffix appended to a zone id when only some of the zone's blocks are included.
PARTIAL_ZONE_MARKER = '"'

DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
MICROSECONDS_PER_DAY = 86_400_000_000


def is_non_empty(text: ColumnOrName) -> Column:
    """Check whether the text is neither null nor empty."""
    return coalesce(to_column(text) != "", lit(False))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the text is null, empty or only Unicode whitespace."""
    return coalesce(~to_column(text).rlike(r"(?U)\S"), lit(True))


def to_number(cell: ColumnOrName) -> Column:
    """Parse a cell as a finite decimal number. Return null for anything else, such as ``0,5``, ``50%`` or ``NaN``."""
    cell = to_column(cell)
    return when(
        cell.rlike(rf"\A *{DECIMAL_PATTERN} *\z"), finite(cell.try_cast("double"))
    )


def format_decimal(value: ColumnOrName, digits: int) -> Column:
    """Format a number with ``digits`` decimal places, falling back to scientific notation on overflow."""
    return coalesce(
        to_column(value).try_cast(f"decimal(38, {digits})").cast("string"),
        to_column(value).cast("string"),
    )


def zone_label(
    zone_id: ColumnOrName = "zone_id", is_partial: ColumnOrName = "is_partial"
) -> Column:
    """Return the zone id, with ``PARTIAL_ZONE_MARKER`` appended if the zone is partial."""
    return when(
        to_column(is_partial), concat(zone_id, lit(PARTIAL_ZONE_MARKER))
    ).otherwise(to_column(zone_id))


def utc_month(moment: ColumnOrName) -> Column:
    """Return the first day of the timestamp's UTC month, regardless of the session time zone."""
    micros = unix_micros(moment)
    epoch_day = (
        micros - pmod(micros, lit(MICROSECONDS_PER_DAY))
    ) / MICROSECONDS_PER_DAY
    return trunc(date_from_unix_date(epoch_day.cast("int")), "month")
