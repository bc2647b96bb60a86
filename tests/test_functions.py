from __future__ import annotations

import math
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, explode, lit, sin

from shopshed.functions.geo import distance_m, latitude, longitude
from shopshed.functions.numbers import (
    finite,
    share_or_value,
    round_half_away,
    share_or_null,
    truncate,
)
from shopshed.functions.text import format_decimal, is_blank, to_number, utc_month
from tests.support import frame, session_settings


def apply_to_values(spark, data_type, values, column_fn):
    return [
        row[0]
        for row in frame(spark, f"value {data_type}", zip(values))
        .select(column_fn("value"))
        .collect()
    ]


def test_distances(spark):
    cases = {
        (0.0, 0.0, 0.00449, 0.0): 499.27,
        (0.0, 60.0, 1.0, 60.0): 55_597.01,
        (179.999, 0.0, -179.999, 0.0): 222.39,
        (0.0, 89.999, 180.0, 89.999): 222.39,
        (0.0, 0.0, 180.0, 0.0): 20_015_114.44,
        (10.0, 8.0, -170.0, -8.0): 20_015_114.44,
        (3.5, 7.5, 3.5, 7.5): 0.0,
        (None, 0.0, 0.0, 0.0): None,
    }
    points_df = frame(spark, "a double, b double, c double, d double", cases)
    distances_df = points_df.select(F.round(distance_m(("a", "b"), ("c", "d")), 2))
    assert [row[0] for row in distances_df.collect()] == [*cases.values()]


@pytest.mark.parametrize("digits", [2, 3])
def test_round_half_away_matches_spark_round(spark, digits):
    step = col("id") - 100_000
    value_exprs = [
        step / 1000,
        step / 10_000,
        step * 0.335,
        step / 200 + 1e9,
        exp(step / 150),
        sin(step) * 1e4,
    ]
    values_df = spark.range(200_000).select(explode(array(*value_exprs)).alias("value"))
    assert values_df.where(
        ~round_half_away("value", digits).eqNullSafe(F.round("value", digits))
    ).isEmpty()


def test_ties_round_away_from_zero(spark):
    rounded = apply_to_values(
        spark,
        "double",
        [0.125, -0.125, 1.005, -0.001, None],
        lambda column: round_half_away(column, 2),
    )
    assert (
        rounded == [0.13, -0.13, 1.01, 0.0, None] and math.copysign(1, rounded[3]) == 1
    )


def test_truncation_does_not_round(spark):
    assert apply_to_values(
        spark, "double", [1223.1459, 0.009], lambda column: truncate(column, 2)
    ) == [1223.14, 0.0]


def test_non_finite_and_out_of_range_values_become_null(spark):
    values = [math.nan, math.inf, -math.inf, -999.0, -180.0, 90.0]
    assert apply_to_values(spark, "double", values, finite) == [
        None,
        None,
        None,
        -999.0,
        -180.0,
        90.0,
    ]
    assert apply_to_values(spark, "double", values, longitude) == [
        None,
        None,
        None,
        None,
        -180.0,
        90.0,
    ]
    assert apply_to_values(spark, "double", values, latitude) == [
        None,
        None,
        None,
        None,
        None,
        90.0,
    ]


def test_shares_handle_non_positive_totals(spark):
    totals = [4.0, 0.0, -4.0, None]
    assert apply_to_values(
        spark, "double", totals, lambda total: share_or_null(lit(2.0), total)
    ) == [0.5, None, None, None]
    assert apply_to_values(
        spark, "double", totals, lambda total: share_or_value(lit(2.0), total)
    ) == [0.5, 2.0, 2.0, 2.0]


def test_to_number_parses_only_finite_decimal_literals(spark):
    valid_cases = {
        "1": 1.0,
        " 0.5 ": 0.5,
        "+.5": 0.5,
        "-2.": -2.0,
        "1E3": 1000.0,
        "007": 7.0,
    }
    invalid_inputs = [
        "0,5",
        "NaN",
        "Infinity",
        "50%",
        "#REF!",
        "",
        " ",
        ".",
        "1e999",
        "1d",
        "0x10",
        "1\n",
        "\t1",
        "１",
        None,
    ]
    assert apply_to_values(
        spark, "string", [*valid_cases, *invalid_inputs], to_number
    ) == [*valid_cases.values()] + [None] * len(invalid_inputs)


def test_blank_text(spark):
    assert all(
        apply_to_values(
            spark, "string", [None, "", "  ", "\t", "\xa0", "\N{EM SPACE}\n"], is_blank
        )
    )
    assert not any(
        apply_to_values(spark, "string", [" a ", "\N{ZERO WIDTH SPACE}"], is_blank)
    )


def test_format_decimal_uses_fixed_point_for_monetary_values(spark):
    formatted = apply_to_values(
        spark,
        "double",
        [0.0, 12345678.9, 1e50, None],
        lambda column: format_decimal(column, 2),
    )
    assert formatted == ["0.00", "12345678.90", "1.0E50", None]


def test_utc_month_ignores_session_time_zone(spark):
    timestamps = [
        datetime(2025, 1, 31, 23, 59, 59, 999999),
        datetime(2025, 2, 1),
        datetime(1969, 12, 31, 12),
    ]
    with session_settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        months = apply_to_values(
            spark,
            "timestamp",
            [ts.replace(tzinfo=timezone.utc) for ts in timestamps],
            utc_month,
        )
    assert months == [date(2025, 1, 1), date(2025, 2, 1), date(1969, 12, 1)]
