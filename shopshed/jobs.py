"""Job registry for the command-line and SQL interfaces."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from shopshed.plans import (
    cycle,
    discovery,
    editing,
    evaluation,
    expansion,
    geography,
    learning,
    loading,
    market,
    sql_calls,
    teamwork,
    updates,
)
from shopshed.plans.data import Data
from shopshed.plans.steps import edits, inputs, model, search
from shopshed.streaming import jobs as streams

WORKFLOW_MODULES = (
    cycle,
    loading,
    discovery,
    sql_calls,
    editing,
    teamwork,
    evaluation,
    updates,
)
JOB_MODULES = (*WORKFLOW_MODULES, expansion, market, geography, learning, streams)
STEP_MODULES = (inputs, search, model, edits)

# A job is any public function in these modules whose first two parameters are ``spark`` and ``data_dir``.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (*JOB_MODULES, *STEP_MODULES)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}

SCENARIO_QUERIES = ("trade_zones", "competitor_stores")


def register_sql(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    names: Iterable[str] = SCENARIO_QUERIES,
    database: str | None = None,
) -> str:
    """Register the saved tables, searches and model in Spark SQL, and return the tables' database name.

    ``SELECT * FROM competitors_around(-77.06, -12.08, 2, 'north')``, like ``zones_around`` and ``demand_capture``, runs
    against the workspace state at query time. The jobs in ``names`` run immediately, and each result is registered as a
    temporary view. Results with a ``scenario_id`` also get a table function: ``SELECT * FROM trade_zones('north')``.
    """
    data = Data(spark, data_dir, out_dir)
    database = sql_calls.register_model(
        data, sql_calls.register_searches(data, database)
    )
    for name in names:
        job_kwargs = (
            {"out_dir": out_dir}
            if "out_dir" in inspect.signature(JOBS[name]).parameters
            else {}
        )
        result = JOBS[name](spark, data_dir, **job_kwargs)
        result.createOrReplaceTempView(name)
        if "scenario_id" in result.columns and not spark.catalog.functionExists(
            f"{database}_{name}"
        ):
            spark.sql(
                f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(scenario STRING) RETURNS TABLE "
                f"RETURN SELECT * FROM {name} WHERE scenario_id = scenario"
            )
    return database
