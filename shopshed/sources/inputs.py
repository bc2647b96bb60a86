"""Typed access to the input tables."""

from __future__ import annotations

import uuid
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shopshed.functions.geo import latitude, longitude
from shopshed.functions.numbers import finite
from shopshed.sources import folders
from shopshed.sources.schemas import OUTLINE_SCHEMA, SCHEMAS, column_types

CATALOG_PREFIX = "catalog:"
# Maps Arrow types read from a Parquet footer to the Spark SQL types used in the declared schemas.
ARROW_TYPES = {
    pa.string(): "string",
    pa.float64(): "double",
    pa.int32(): "int",
    pa.int64(): "bigint",
    pa.bool_(): "boolean",
    pa.timestamp("us", "UTC"): "timestamp",
    pa.list_(pa.field("element", pa.string())): "array<string>",
}


class MissingColumnsError(ValueError):
    """An input table is missing declared columns, which would otherwise be read as all null."""


def read_raw(
    spark: SparkSession, location: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read a table's declared columns and cast them to their declared types, without cleaning the values.

    ``location`` is a directory containing ``<name>.parquet``, or ``catalog:<database>`` for catalog tables.
    """
    declared_types = column_types(schema or SCHEMAS[name])
    if location.startswith(CATALOG_PREFIX):
        raw_df = spark.table(f"{location.removeprefix(CATALOG_PREFIX)}.{name}")
    else:
        path = f"{location}/{name}.parquet"
        # Check a single footer to avoid Spark's schema inference job when the types already match.
        schema_matches = (
            declared_types.items() <= _read_stored_types(spark, path).items()
        )
        raw_df = (
            spark.read.schema(schema or SCHEMAS[name]) if schema_matches else spark.read
        ).parquet(path)
    missing = sorted(set(declared_types) - set(raw_df.columns))
    if missing:
        raise MissingColumnsError(
            f"table {name} in {location} lacks: {', '.join(missing)}"
        )
    return raw_df.selectExpr(
        *(
            f"CAST({field} AS {dtype}) AS {field}"
            for field, dtype in declared_types.items()
        )
    )


def _read_stored_types(spark: SparkSession, path: str) -> dict[str, str | None]:
    footer = folders.read_first_parquet_footer(spark, path)
    fields = pq.read_schema(pa.BufferReader(footer)) if footer else []
    return {field.name: ARROW_TYPES.get(field.type) for field in fields}


def nullify_invalid_values(df: DataFrame) -> DataFrame:
    """Replace NaN, infinities and out-of-range coordinates with null, since they all mean "unknown"."""
    cleaners = {"lon": longitude, "lat": latitude}
    return df.withColumns(
        {
            name: cleaners.get(name, finite)(name)
            for name, dtype in df.dtypes
            if dtype == "double"
        }
    )


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read a table as the operators expect it: declared columns only, with invalid numbers set to null."""
    return nullify_invalid_values(read_raw(spark, location, name))


def fingerprint(df: DataFrame) -> str:
    """Hash the input files' metadata to detect changes without opening them. With no files, return a random value."""
    if not (paths := [unquote(file) for file in df.inputFiles()]):
        return uuid.uuid4().hex
    files_df = df.sparkSession.read.format("binaryFile").load(paths)
    return str(
        files_df.coalesce(1)
        .selectExpr("bit_xor(xxhash64(path, length, modificationTime))")
        .first()[0]
    )


def read_outlines(spark: SparkSession, location: str) -> DataFrame:
    """Read ``zone_id`` and ``zone_polygon`` for every row of the blocks table."""
    return read_raw(spark, location, "blocks", OUTLINE_SCHEMA)
