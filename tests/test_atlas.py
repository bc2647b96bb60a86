"""Tests for SQL searches, the SQL model and their derived tables, on a synthetic dataset of twenty identical towns."""

from __future__ import annotations

import random
from datetime import datetime, timezone

import numpy as np
import pyarrow.parquet as pq
import pytest
from pytest import approx
from shopshed.jobs import register_sql
from shopshed.operators.joins import bucketed_join
from shopshed.plans import discovery, loading
from shopshed.plans.atlas import DerivedTables
from shopshed.plans.data import Data
from shopshed.sources.schemas import SCHEMAS
from shopshed.streaming import jobs as streams
from tests.equator_town import BLOCKS, FACTORS, MARKET, SITE, WEIGHTS
from tests.support import (
    arrow_table,
    frame,
    metres,
    physical_plan,
    corrupt_parquet_files,
    session_settings,
    sorted_tuples,
    write_tables,
)

TOWN_COUNT = 20
SPECIAL_CHARS_ID = 'o\'clock / "año"'
DAY = datetime(2025, 1, 1, tzinfo=timezone.utc)
HOME_ZONES = [("Z1", 222.39, 1), ("Z2", 1223.14, 2)]


def write_multi_town_data(data_dir, **overrides):
    """Write the equator town dataset, with its blocks replicated every five degrees to the east."""
    replicated_blocks = [
        (f"{town}{block}", f"{town}{zone}", city, lon + 5 * town, lat, spend)
        for town in range(1, TOWN_COUNT)
        for block, zone, city, lon, lat, spend in BLOCKS
    ]
    scenario_tables = {"sites": [SITE], "weights": WEIGHTS, "factors": FACTORS}
    tables = {
        name: [(SPECIAL_CHARS_ID, *row) for row in rows]
        for name, rows in scenario_tables.items()
    }
    tables |= MARKET | {
        "blocks": BLOCKS + replicated_blocks,
        "formats": [("all", "--todos--")],
    }
    return write_tables(data_dir, **tables | overrides)


@pytest.fixture
def data(spark, tmp_path):
    return Data(spark, write_multi_town_data(tmp_path / "data"), str(tmp_path / "out"))


@pytest.fixture(scope="module")
def ask(spark, tmp_path_factory):
    """Return a SQL runner that expands ``@`` to the function prefix of a shared workspace that no test modifies."""
    database = register_sql(
        spark, write_multi_town_data(tmp_path_factory.mktemp("country")), names=()
    )
    return lambda statement: spark.sql(statement.replace("@", f"{database}_"))


def test_zone_join_does_not_shuffle_blocks(spark, data):
    zones_df = frame(
        spark,
        "scenario_id string, zone_id string",
        [("a", "Z1"), ("b", "Z1"), ("b", "3Z2")],
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        bucketed_join_df = bucketed_join(
            DerivedTables(data).blocks_by_zone(), zones_df, ["zone_id"]
        )
        loading.load_blocks(spark, data.location, data.workspace.path)
        for joined_df in (
            bucketed_join_df,
            data.afresh().blocks.join(zones_df, "zone_id"),
        ):
            plan = physical_plan(joined_df)
            assert plan.count("Exchange") == 1 and plan.index(
                "Bucketed: true"
            ) < plan.index("Exchange")
            assert joined_df.count() == 6


def test_skewed_zone_falls_back_to_tiled_join(spark, data, as_if_large):
    zones_df = frame(
        spark,
        "scenario_id string, zone_id string",
        [*((str(n), "Z1") for n in range(99)), ("b", "3Z2")],
    )
    joined_df = bucketed_join(
        DerivedTables(data).blocks_by_zone(), zones_df, ["zone_id"]
    )
    assert (
        "_row_slice" in physical_plan(joined_df)
        and len(set(sorted_tuples(joined_df))) == joined_df.count() == 200
    )


def test_discovery_rebuilds_zone_index_only_when_blocks_change(spark, data, tmp_path):
    def discover_zones():
        return sorted_tuples(
            discovery.trade_zones(spark, data.location, data.workspace.path).drop(
                "scenario_id"
            )
        )

    assert (
        discover_zones() == discover_zones() == HOME_ZONES
        and data.workspace.table("zone_index").versions.latest() == 1
    )
    write_multi_town_data(tmp_path / "data", blocks=BLOCKS[:1])
    assert discover_zones() == [("Z1", 111.19, 1)]


def test_single_request_batch_reads_only_one_block_tile(spark, data, tmp_path):
    job_args = spark, data.location, data.workspace.path
    (tmp_path / "log").mkdir()
    loading.load_blocks(*job_args)
    streams.stream_discovery(*job_args, str(tmp_path / "log"))
    tile_files = tmp_path.glob("out/tables/block_cells/rows/*/*/*.parquet")
    other_tile_files = [
        file
        for file in tile_files
        if "Z1" not in pq.ParquetFile(file).read()["zone_id"].to_pylist()
    ]
    corrupt_parquet_files(
        [*other_tile_files, *tmp_path.glob("out/tables/blocks/rows/*/*/*.parquet")]
    )
    request = (1, "all", "discover", DAY, 0.0, 0.0, 1.0)
    pq.write_table(
        arrow_table(SCHEMAS["site_requests"], [request]), tmp_path / "log" / "0.parquet"
    )
    entries = sorted_tuples(
        streams.stream_discovery(*job_args, str(tmp_path / "log")), "entry"
    )
    assert len(other_tile_files) == TOWN_COUNT - 1 and entries == [
        ("S1",),
        ("S2",),
        ("S4",),
        ("Z1",),
        ("Z2",),
    ]
