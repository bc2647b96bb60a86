"""Intermediate tables in the cluster's shared scratch directory.

A materialized table survives executor loss, truncates the lineage of iterative jobs, and has a known size, which
joins and rankings use to choose a strategy.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, partial
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from shopshed.session import run_concurrently
from shopshed.sources import folders

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_observations: WeakKeyDictionary[DataFrame, Observation] = WeakKeyDictionary()
_scoped_paths: ContextVar[list[str] | None] = ContextVar("made_in_scope", default=None)
_local_temp_dir_lock = Lock()


@cache
def _local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="shopshed-", ignore_cleanup_errors=True)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to a temp directory."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    with _local_temp_dir_lock:
        return _local_temp_dir().name


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path, registering it for cleanup if a ``scratch_scope`` is active."""
    path = f"{get_scratch_root(spark)}/shopshed-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"
    tracked_paths = _scoped_paths.get()
    if tracked_paths is not None:
        tracked_paths.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch directories created in this scope on exit. Save anything that must persist before then."""
    tracked_paths: list[str] = []
    token = _scoped_paths.set(tracked_paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for path in tracked_paths:
            file_system, hadoop_path = folders.resolve_path(spark, path)
            file_system.delete(hadoop_path, True)


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, **measures: Column
) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, in ``spark`` if given or else in the original session.

    The write also records the row count (the ``rows`` metric) and the aggregates in ``measures``, available through
    ``get_observed_metric``. An already materialized DataFrame is returned unchanged.
    """
    if rows in _observations:
        return rows
    spark = spark or rows.sparkSession
    path = new_scratch_path(spark, "table")
    observation = Observation()
    aggregates = (
        measure.alias(name)
        for name, measure in {"rows": count("*"), **measures}.items()
    )
    rows.observe(observation, *aggregates).write.parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _observations[materialized_df] = observation
    return materialized_df


def materialize_bucketed(
    rows: DataFrame, key: Sequence[str], num_buckets: int
) -> DataFrame:
    """Materialize a scratch table bucketed by ``key``, so repeated joins on that key do not shuffle it again."""
    spark = rows.sparkSession
    table_name = f"default.s{uuid.uuid4().hex}"
    writer = (
        rows.repartition(num_buckets, *key)
        .write.bucketBy(num_buckets, *key)
        .sortBy(*key)
    )
    # bucketBy requires saveAsTable. Dropping the external table keeps its files, and existing DataFrames stay valid.
    writer.saveAsTable(
        table_name,
        "parquet",
        path=folders.qualify_path(spark, new_scratch_path(spark, "table")),
        compression="zstd",
    )
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def get_observed_metric(df: DataFrame, name: str = "rows") -> int | None:
    """Return a metric recorded by ``materialize`` without running a job, or None if ``df`` did not come from it."""
    return _observations[df].get[name] if df in _observations else None


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )
