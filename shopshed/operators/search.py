"""Solve one monotone equation per key with a k-ary search over all keys at once."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    greatest,
    lit,
    nullif,
    sequence,
    transform,
    when,
)

from shopshed.operators.cleaning import drop_null_rows
from shopshed.sources.scratch import materialize


def find_min_passing_value(
    keys: DataFrame,
    evaluate_probes: Callable[[DataFrame], DataFrame],
    low: float,
    high: float,
    tolerance: float,
    num_probes: int,
) -> DataFrame:
    """Return the smallest passing value between ``low`` and ``high`` for each key, as ``crossing``.

    The predicate must be monotone: every value above a passing one must also pass. Keys with no passing value
    are dropped. ``evaluate_probes`` receives the keys with a ``probes`` array of trial values, and returns them
    with a boolean ``passed`` array. Evaluating many values per scan takes a few scans where bisection would take dozens.
    """
    key_cols = keys.columns
    num_intervals = num_probes - 1
    brackets = keys.withColumns(
        {"low": lit(float(low)), "width": lit(float(high - low))}
    )
    step = col("width") / num_intervals
    trial_values = transform(
        sequence(lit(0), lit(num_intervals)), lambda index: col("low") + index * step
    )
    first_passed = col("first_passed")
    for iteration in range(
        math.ceil(math.log((high - low) / tolerance, num_intervals))
    ):
        evaluated = evaluate_probes(
            brackets.select(*key_cols, trial_values.alias("probes"))
        )
        # After the first iteration the upper bound is known to pass, even if rounding errors now make it fail.
        fallback_position = lit(num_probes if iteration else None)
        passing_index = (
            coalesce(nullif(array_position("passed", True), lit(0)), fallback_position)
            - 1
        )
        brackets = materialize(
            brackets.join(
                drop_null_rows(
                    evaluated.select(*key_cols, passing_index.alias("first_passed"))
                ),
                key_cols,
            ).select(
                *key_cols,
                (col("low") + greatest(first_passed - 1, lit(0)) * step).alias("low"),
                when(first_passed > 0, step).otherwise(0.0).alias("width"),
            )
        )
    return brackets.select(*key_cols, (col("low") + col("width")).alias("crossing"))
