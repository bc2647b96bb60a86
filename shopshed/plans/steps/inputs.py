"""Steps for inspecting the input tables as the jobs read them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from shopshed.functions import text
from shopshed.functions.geo import has_coordinates, latitude, longitude
from shopshed.operators import discovery
from shopshed.operators.cleaning import drop_null_rows
from shopshed.plans.data import Data

MARKET_TABLES = ("blocks", "stores", "store_zones")


def scan_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and per-column non-null counts for each market table."""
    data = Data(spark, data_dir).open(*MARKET_TABLES)

    def profile_table(name: str) -> DataFrame:
        columns = data[name].columns
        counts = data[name].agg(
            count("*").alias("row_count"),
            *(count(column).alias(column) for column in columns),
        )
        unpivoted = counts.unpivot("row_count", columns, "column_name", "known_values")
        return unpivoted.select(
            lit(name).alias("table_name"), "column_name", "row_count", "known_values"
        )

    return reduce(DataFrame.unionByName, map(profile_table, MARKET_TABLES))


def block_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the block rows without their boundary geometry, with unknown numeric values set to null."""
    return Data(spark, data_dir)["blocks"]


def store_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store row's validated coordinates and a flag for whether both are present."""
    stores = Data(spark, data_dir).raw("stores")
    validated = stores.select(
        "store", longitude("lon").alias("lon"), latitude("lat").alias("lat")
    )
    return validated.withColumn("is_placed", has_coordinates())


def complete_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store-zone links where both keys are non-null."""
    return drop_null_rows(Data(spark, data_dir)["store_zones"])


def distinct_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated store-zone links where both keys are non-null."""
    return complete_links(spark, data_dir).distinct()


def format_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the store rows per distinct ``store_format`` value and flag blank values."""
    format_counts = (
        Data(spark, data_dir)["stores"]
        .groupBy("store_format")
        .agg(count("*").alias("store_rows"))
    )
    return format_counts.withColumn("is_blank", text.is_blank("store_format"))


def nonblank_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store rows with a non-blank format."""
    return discovery.filter_nonblank_formats(Data(spark, data_dir)["stores"]).select(
        "store", "store_format"
    )


def store_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the selectable store formats without publishing them."""
    return discovery.list_store_formats(Data(spark, data_dir)["stores"])
