"""Shared test helpers for building small tables and comparing results."""

from __future__ import annotations

import io
import math
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from shopshed.functions.geo import EARTH_RADIUS_M
from shopshed.jobs import JOBS
from shopshed.plans.plain_sql import plain_sql
from shopshed.sources.schemas import SCHEMAS, column_types
from shopshed.sources.scratch import scratch_scope

ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", tz="UTC"),
    "array<string>": pa.list_(pa.string()),
}
STORED_SCHEMAS = {**SCHEMAS, "blocks": f"{SCHEMAS['blocks']}, zone_polygon string"}


def sample_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows, filling missing trailing columns with nulls."""
    types = column_types(schema)
    fields = [(name, ARROW_TYPES[data_type]) for name, data_type in types.items()]
    return pa.Table.from_pylist(
        [dict(zip(types, row)) for row in rows], pa.schema(fields)
    )


def frame(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is a DDL string or the name of an input table."""
    return spark.createDataFrame(arrow_table(SCHEMAS.get(schema, schema), rows))


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write every input table as Parquet and return the directory. Unspecified tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in STORED_SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def submit_sheets(inbox: Path, scenario: str, **sheets: str) -> str:
    """Write a scenario's sheets to the inbox directory as CSV files."""
    for sheet, text in sheets.items():
        partition_dir = inbox / sheet / f"scenario={scenario}"
        partition_dir.mkdir(parents=True)
        (partition_dir / "edited.csv").write_text(text, encoding="utf-8")
    return str(inbox)


def corrupt_parquet_files(files: Iterable[Path]) -> None:
    """Corrupt the data pages of Parquet files, keeping the footers, so that a job fails if it reads their rows."""
    for file in files:
        content = file.read_bytes()
        footer_size = pq.read_metadata(file).serialized_size + 8
        file.write_bytes(
            b"\xff" * (len(content) - footer_size) + content[-footer_size:]
        )
        file.with_name(f".{file.name}.crc").write_bytes(b"")


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        return connection.sql(statement).to_arrow_table()


def _sort_key(row: Sequence) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    rounded_floats = [
        float(f"{value:.7g}") for value in row if isinstance(value, float)
    ]
    return exact_values, [value is None for value in row], rounded_floats


def sorted_tuples(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as tuples in a deterministic order, optionally selecting only the given columns."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=_sort_key)


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-7)
    return type(left) is type(right) and left == right


def diff_results(actual: pa.Table, expected: pa.Table) -> str | None:
    """Describe how two results differ, or return None. Row order is ignored and floats are compared with a tolerance."""
    if actual.column_names != expected.column_names:
        return f"columns {actual.column_names}, expected {expected.column_names}"
    mismatches = [
        pair
        for pair in zip(sorted_tuples(actual), sorted_tuples(expected))
        if not all(map(_values_equal, *pair))
    ]
    if mismatches or len(actual) != len(expected):
        return f"{len(actual)} rows, expected {len(expected)}; {len(mismatches)} differ, such as {mismatches[:2]}"
    return None


def metres(lon_a, lat_a, lon_b, lat_b):
    """Compute great-circle distance from the angle between two unit vectors, independently of the library's formula."""

    def to_unit_vector(lon, lat):
        lon, lat = np.broadcast_arrays(np.radians(lon), np.radians(lat))
        return np.stack(
            [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=-1
        )

    a = to_unit_vector(lon_a, lat_a)
    b = to_unit_vector(lon_b, lat_b)
    return (
        2
        * EARTH_RADIUS_M
        * np.arctan2(np.linalg.norm(a - b, axis=-1), np.linalg.norm(a + b, axis=-1))
    )


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def run_jobs(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, Future[pa.Table]]:
    """Run jobs concurrently, since each mostly waits on small inputs. Failures are raised by ``Future.result()``."""

    def run_job(name: str) -> pa.Table:
        with scratch_scope(spark):
            return JOBS[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_job, name) for name in names}


def run_reference_sql(data_dir: str, name: str) -> pa.Table:
    """Run the named reference SQL query in DuckDB."""
    return run_sql(data_dir, plain_sql(name))


def get_selected_jobs(request: pytest.FixtureRequest) -> list[str]:
    """Return the job names of the selected tests that use the requesting fixture."""
    return [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]


def sum_scan_metric(df: DataFrame, directory: str, metric: str = "numFiles") -> int:
    """Execute the DataFrame and sum a metric over its file scans under ``directory``."""

    def sum_metric(plan) -> int:
        node_type = plan.getClass().getSimpleName()
        if node_type == "FileSourceScanExec":
            return plan.metrics().apply(metric).value() * (
                directory in plan.relation().location().rootPaths().toString()
            )
        if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
            return sum_metric(
                plan.plan()
                if node_type.endswith("QueryStageExec")
                else plan.executedPlan()
            )
        return sum(
            sum_metric(plan.children().apply(index))
            for index in range(plan.children().size())
        )

    df.collect()
    return sum_metric(df._jdf.queryExecution().executedPlan())


def capture_parquet_writes(
    job: Callable[[], DataFrame],
) -> tuple[DataFrame, list[DataFrame]]:
    """Run the job and return its result along with the DataFrames it wrote as Parquet."""
    with patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    ) as write_spy:
        return job(), [call.args[0]._df for call in write_spy.call_args_list]


def capture_bucketed_writes(
    job: Callable[[], object],
) -> tuple[object, list[DataFrame]]:
    """Run the job and return its result along with the DataFrames it wrote as bucketed tables."""
    with patch.object(
        DataFrameWriter,
        "saveAsTable",
        autospec=True,
        side_effect=DataFrameWriter.saveAsTable,
    ) as write_spy:
        return job(), [call.args[0]._df for call in write_spy.call_args_list]


def shuffle_row_counts(*dfs: DataFrame) -> list[int]:
    """Execute the DataFrames and return the number of records written by each shuffle."""

    def collect_counts(plan) -> list[int]:
        node_type = plan.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
            return collect_counts(
                plan.plan()
                if node_type.endswith("QueryStageExec")
                else plan.executedPlan()
            )
        node_counts = (
            [plan.metrics().apply("shuffleRecordsWritten").value()]
            if node_type == "ShuffleExchangeExec"
            else []
        )
        return node_counts + [
            count
            for index in range(plan.children().size())
            for count in collect_counts(plan.children().apply(index))
        ]

    for df in dfs:
        df.collect()
    return [
        count
        for df in dfs
        for count in collect_counts(df._jdf.queryExecution().executedPlan())
    ]


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()
