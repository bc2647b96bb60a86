"""Numeric expressions for missing values, rounding, currency amounts and ratios."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, lit, rint, try_divide, when

from shopshed.functions import ColumnOrName, to_column


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null. Spark orders NaN above infinity, so one comparison covers both."""
    return when(F.abs(value) < math.inf, to_column(value))


def round_half_away(value: ColumnOrName, digits: int) -> Column:
    """Round half away from zero. A faster ``F.round`` for expressions evaluated per block-store pair.

    ``F.round`` converts every double to a decimal string, which is only necessary for values close to a tie.
    """
    scale = float(10**digits)
    scaled = to_column(value) * scale
    nearest = rint(scaled)
    is_unambiguous = F.abs(scaled - nearest) + F.abs(scaled) * 1e-15 < 0.499999
    return when(is_unambiguous, nearest / scale + 0.0).otherwise(F.round(value, digits))


def truncate(value: ColumnOrName, digits: int) -> Column:
    """Truncate a non-negative value to ``digits`` decimal places."""
    scale = float(10**digits)
    return floor(to_column(value) * scale) / scale


def to_cents(amount: ColumnOrName) -> Column:
    """Convert an amount to whole cents. As doubles, these sum exactly and avoid integer overflow on large amounts."""
    return rint(to_column(amount) * 100.0)


def coalesce_zero(value: ColumnOrName) -> Column:
    """Replace null with a zero of the column's type."""
    return coalesce(value, lit(0))


def rounded_sum(value: ColumnOrName) -> Column:
    """Return the aggregate sum rounded to 2 decimal places, or null if all values are null."""
    return F.round(F.sum(value), 2)


def rounded_sum_or_zero(value: ColumnOrName) -> Column:
    """Return the aggregate sum rounded to 2 decimal places, or 0 if all values are null."""
    return coalesce_zero(rounded_sum(value))


def share_or_null(value: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``value / total`` if the total is positive, otherwise null."""
    return when(to_column(total) > 0, try_divide(value, total))


def share_or_value(value: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``value / total`` if the total is positive, otherwise ``value``, following the zone report convention."""
    return to_column(value) / when(to_column(total) > 0, to_column(total)).otherwise(
        1.0
    )
