"""Helpers for estimating input sizes and tuning Spark partitioning and joins."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Spark's minimum split size for a file scan.
BYTES_PER_CORE = 4 << 20
PARTITION_COUNT_UPPER_BOUND = 1 << 24
FILTER_KEYS = 300


def broadcast_limit(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def adaptive_broadcasts_only(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily auto-broadcast by AQE runtime sizes only, since static estimates do not account for ``explode``."""
    static_key = "spark.sql.autoBroadcastJoinThreshold"
    adaptive_key = "spark.sql.adaptive.autoBroadcastJoinThreshold"
    return _override_conf(
        spark,
        {
            adaptive_key: spark.conf.get(adaptive_key, None) or broadcast_limit(spark),
            static_key: -1,
        },
    )


def fixed_shuffle_partitions(
    spark: SparkSession, min_partitions: int
) -> AbstractContextManager[None]:
    """Temporarily pin the shuffle partition count. AQE would coalesce by a join's input size, not its output size."""
    num_partitions = max(min_partitions, spark.sparkContext.defaultParallelism)
    coalesce_key = "spark.sql.adaptive.coalescePartitions.enabled"
    return _override_conf(
        spark, {"spark.sql.shuffle.partitions": num_partitions, coalesce_key: False}
    )


@contextmanager
def _override_conf(spark: SparkSession, values: dict[str, str | int]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the DataFrame's source files. For a materialized table, this is its own size."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(index).computeStats().sizeInBytes())
        for index in range(leaves.size())
    )


def get_max_parallelism(spark: SparkSession) -> int:
    """Return the task count for a stage that is far more expensive than its input size suggests."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition across all cores if the input is too small to occupy them. Use before operations that fan out."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if estimate_input_bytes(df) < num_cores * BYTES_PER_CORE
        else df
    )


def coalesce_if_small(df: DataFrame) -> DataFrame:
    """Coalesce a simple scan smaller than one split to a single partition, so that grouping needs no shuffle."""
    is_small = estimate_input_bytes(df) < BYTES_PER_CORE and _is_simple_scan(
        df._jdf.queryExecution().analyzed()
    )
    return df.coalesce(1) if is_small else df


def _is_simple_scan(plan: JavaObject) -> bool:
    """Return whether the plan has only scans, projections, filters and unions, none of which fan out rows."""
    children = plan.children()
    child_plans = [children.apply(index) for index in range(children.size())]
    return (
        not child_plans
        or plan.nodeName() in ("Project", "Filter", "Union")
        and all(map(_is_simple_scan, child_plans))
    )


def prepare_for_skew_join(df: DataFrame) -> DataFrame:
    """Prepare an aggregate for a join with a DataFrame that may have a hot key.

    AQE splits a skewed join only if both sides come directly from a shuffle. An aggregate that is already
    partitioned by the join key does not, so the hot key would stay in one task. This coalesce merges no
    partitions, but discards the known output partitioning. A small table is still broadcast.
    """
    return df.coalesce(PARTITION_COUNT_UPPER_BOUND)


def select_distinct_keys(df: DataFrame, *key_columns: str) -> DataFrame:
    """Select the distinct keys, for use as the right side of a semi or anti join."""
    return prepare_for_skew_join(coalesce_if_small(df).select(*key_columns).distinct())


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose key occurs in ``keys_df``.

    Small key sets use an IN filter, larger ones a range filter and a semi join. Both allow data skipping on key-sorted files.
    """
    distinct_keys = select_distinct_keys(keys_df, key)
    key_values = [row[key] for row in distinct_keys.take(FILTER_KEYS + 1)]
    if len(key_values) <= FILTER_KEYS:
        return df.where(df[key].isin(key_values))
    return df.where(df[key].between(*keys_df.agg(F.min(key), F.max(key)).first())).join(
        distinct_keys, key, "left_semi"
    )
