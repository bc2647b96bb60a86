"""Row numbers and running totals that scale to groups of any size."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, struct

from shopshed.functions import ColumnOrName
from shopshed.functions.numbers import coalesce_zero
from shopshed.partitioning import estimate_input_bytes
from shopshed.sources.scratch import materialize, get_observed_metric

# A single task can comfortably sort a group up to the row limit. Tables within the byte limit skip the group count.
PLAIN_WINDOW_ROWS = 1_000_000
PLAIN_WINDOW_BYTES = 4 << 20


def with_running_totals(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[ColumnOrName],
    **values: Column,
) -> DataFrame:
    """Add the running total of each value per group, including the current row. ``order`` must have no ties.

    A window sorts each group in a single task, which does not scale to a skewed group such as the capital city, or
    to a global ranking. If any group is large, the rows are range partitioned by the sort order. Each partition runs
    its own window and adds the group's totals from preceding partitions. Null keys are treated as a regular group.
    """
    if not group_cols:
        return with_running_totals(
            rows.withColumn("_all", lit(True)), ["_all"], order, **values
        ).drop("_all")
    rows = materialize(rows)
    if _has_only_small_groups(rows, group_cols):
        return rows.withColumns(_running_sums(values, group_cols, order))
    # Range boundaries are sampled, so materialize the rows to keep the partition IDs stable for downstream steps.
    partitioned = materialize(
        rows.repartitionByRange(*group_cols, *order).withColumn(
            "_range", spark_partition_id()
        )
    )
    range_key = struct(*group_cols, "_range").alias("_piece")
    preceding = (
        Window.partitionBy(*group_cols)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*group_cols, "_range")
        .agg(*(F.sum(value).alias(name) for name, value in values.items()))
        .select(
            range_key,
            *(
                coalesce_zero(F.sum(name).over(preceding)).alias(f"_before_{name}")
                for name in values
            ),
        )
    )
    local_sums = _running_sums(values, ["_piece"], order)
    return (
        partitioned.select("*", range_key)
        .join(offsets, "_piece")
        .select(
            *rows.columns,
            *(
                (col(f"_before_{name}") + local_sums[name]).alias(name)
                for name in values
            ),
        )
    )


def with_row_number(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[ColumnOrName],
    output_col: str,
    kind: str = "int",
) -> DataFrame:
    """Add a 1-based row number per group in the given order, or a global one if ``group_cols`` is empty."""
    return with_running_totals(
        rows, group_cols, order, **{output_col: lit(1)}
    ).withColumn(output_col, col(output_col).cast(kind))


def with_row_number_materialized(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[ColumnOrName],
    output_col: str,
) -> DataFrame:
    """Add a row number per group to an already materialized table, optionally filtered or joined to lookups.

    Group sizes are checked without materializing the input again.
    """
    if _has_only_small_groups(rows, group_cols):
        return rows.withColumn(
            output_col,
            F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order)),
        )
    return with_row_number(rows, group_cols, order, output_col)


def top_n_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[ColumnOrName],
    n: int,
    output_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group with their row numbers. Spark also applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return rows.withColumn(output_col, row_number).where(col(output_col) <= n)


def _has_only_small_groups(rows: DataFrame, group_cols: Sequence[str]) -> bool:
    if (
        estimate_input_bytes(rows) <= PLAIN_WINDOW_BYTES
        or (get_observed_metric(rows) or math.inf) <= PLAIN_WINDOW_ROWS
    ):
        return True
    return (
        rows.groupBy(*group_cols)
        .count()
        .where(col("count") > PLAIN_WINDOW_ROWS)
        .isEmpty()
    )


def _running_sums(
    values: dict[str, Column], group_cols: Sequence[str], order: Sequence[ColumnOrName]
) -> dict[str, Column]:
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return {name: F.sum(value).over(window) for name, value in values.items()}
