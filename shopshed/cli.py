"""Command-line interface: ``python -m shopshed <job> --data-dir <tables> --out-dir <workspace> [options]``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shopshed.jobs import JOBS, register_sql
from shopshed.session import build_session
from shopshed.sources import migrations
from shopshed.sources.scratch import scratch_scope
from shopshed.sources.workspace import Workspace

UPGRADE, SQL = "upgrade_workspace", "sql"
OUTPUT_FORMATS = ["parquet", "csv", "table"]
ARGPARSE_KWARGS_BY_TYPE = {
    "str": {},
    "int": {"type": int},
    "float": {"type": float},
    "list[str]": {"action": "append"},
}


def sql(spark: SparkSession, data_dir: str, out_dir: str, statement: str) -> DataFrame:
    """Run a SQL statement on the saved tables. It may call zones_around, competitors_around and demand_capture."""
    previous_database = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(register_sql(spark, data_dir, out_dir, names=()))
    try:
        return spark.sql(statement)
    finally:
        spark.catalog.setCurrentDatabase(previous_database)


COMMANDS = {**JOBS, SQL: sql}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing each job's extra parameters as options."""
    parser = argparse.ArgumentParser(
        prog="shopshed", description="Retail trade-area analysis on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    subparsers.add_parser(UPGRADE, help=migrations.upgrade.__doc__).add_argument(
        "--out-dir", required=True
    )
    for name, job in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        subparser.add_argument(
            "--data-dir",
            required=True,
            help="folder of Parquet tables, or catalog:<database>",
        )
        subparser.add_argument("--out-dir", required=True, help="the workspace")
        subparser.add_argument(
            "--result",
            choices=OUTPUT_FORMATS,
            default="parquet",
            help="files, or a saved table",
        )
        for option, parameter in inspect.signature(job).parameters.items():
            if option not in ("spark", "data_dir", "out_dir"):
                type_kwargs = ARGPARSE_KWARGS_BY_TYPE[
                    parameter.annotation.removesuffix(" | None")
                ]
                required = parameter.default is parameter.empty
                subparser.add_argument(
                    f"--{option.replace('_', '-')}", required=required, **type_kwargs
                )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> str:
    """Run one command, publish its result to the workspace, and return the output directory."""
    workspace = Workspace(spark, args.out_dir)
    if args.job == UPGRADE:
        migrations.upgrade(workspace)
        return workspace.path
    job = COMMANDS[args.job]
    job_params = inspect.signature(job).parameters
    options = {
        name: value
        for name, value in vars(args).items()
        if name in job_params and value is not None
    }
    with scratch_scope(spark):
        result = job(spark, **options)
        if args.result == "table":
            return workspace.table(f"{args.job}_result").overwrite(result).path
        return workspace.publish(f"results/{args.job}", result, args.result)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, then start Spark and run the command."""
    args = build_parser().parse_args(argv)
    with build_session() as spark:
        print(run(spark, args))
