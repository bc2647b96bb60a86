"""Predicate pushdown limits a single-site analysis to the relevant part of the block table."""

from __future__ import annotations

import re
from datetime import datetime, timezone
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from shopshed.learning import calibration
from shopshed.operators import discovery
from shopshed.operators.joins import with_surrogate_key
from shopshed.operators.proximity import filter_by_bounding_box
from shopshed.plans import loading
from shopshed.plans.data import Data
from shopshed.sources.schemas import SCHEMAS
from shopshed.sources.scratch import materialize
from shopshed.streaming import jobs as streams
from tests.support import (
    arrow_table,
    frame,
    physical_plan,
    corrupt_parquet_files,
    session_settings,
    sorted_tuples,
    write_tables,
)


@pytest.fixture
def pushed_filters(spark):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield lambda df: " ".join(
            re.findall(r"PushedFilters: (.*?), ReadSchema", physical_plan(df))
        )


def test_bounding_box_and_zone_filters_are_pushed_down(spark, odd_dir, pushed_filters):
    blocks = Data(spark, odd_dir).raw("blocks")
    site = frame(spark, "sites", [("one", None, 0.0, 0.0, None, 0.5)])
    bbox_filters = pushed_filters(filter_by_bounding_box(blocks, site, lit(500.0)))
    assert (
        "GreaterThanOrEqual(lat,-0.004" in bbox_filters
        and "LessThanOrEqual(lon,0.004" in bbox_filters
    )
    assert "In(zone_id" in pushed_filters(
        discovery.prefilter_blocks_near_sites(blocks, site)
    )


def test_single_scenario_zone_filter_is_pushed_down(spark, odd_dir, pushed_filters):
    assert "In(zone_id" in pushed_filters(
        Data(spark, odd_dir).scenarios().only("007").blocks
    )


def test_single_block_batch_reads_only_affected_files(spark, tmp_path):
    """Row data in all other buckets is corrupted, leaving only the Parquet footers readable."""
    zones = "abcdefghijklmnop"
    blocks = [
        (f"{zone}{i:02d}", zone, "A", 0.0, 0.0, 1.0)
        for zone in zones
        for i in range(20)
    ]
    data_dir = write_tables(tmp_path / "data", blocks=blocks)
    out_dir = f"{tmp_path}/out"
    log_dir = tmp_path / "log"
    with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": "20"}):
        loading.load_blocks(spark, data_dir, out_dir)
    log_dir.mkdir()
    streams.stream_zone_demand(spark, data_dir, out_dir, str(log_dir))
    files = list(Path(out_dir).glob("tables/blocks/rows/*/*/*.parquet"))
    (affected_bucket,) = {
        file.parent
        for file in files
        if "c" in pq.ParquetFile(file).read()["zone_id"].to_pylist()
    }
    unaffected_files = [file for file in files if file.parent != affected_bucket]
    corrupt_parquet_files(unaffected_files)
    revision = (
        1,
        "c07",
        "c",
        "A",
        0.0,
        0.0,
        6.0,
        False,
        datetime(2025, 1, 1, tzinfo=timezone.utc),
    )
    pq.write_table(
        arrow_table(SCHEMAS["block_revisions"], [revision]), log_dir / "0.parquet"
    )
    spend = dict(
        sorted_tuples(
            streams.stream_zone_demand(spark, data_dir, out_dir, str(log_dir)),
            "zone_id",
            "spend",
        )
    )
    assert len(unaffected_files) >= 12 and spend == dict.fromkeys(zones, 20.0) | {
        "c": 25.0
    }


def test_calibration_step_does_not_shuffle_cached_pairs(spark, odd_dir, as_if_large):
    data = Data(spark, odd_dir)
    choices_df = materialize(
        calibration.build_choice_sets(data.market(), data["receipts"])
    )
    stores = with_surrogate_key(
        choices_df.select("store", "factor").distinct(), "store_no"
    )
    choice_sets = calibration.ChoiceSets(choices_df, stores)
    plan = physical_plan(choice_sets.expected(stores))
    choice_sets.pairs.unpersist()
    partial_agg_plan = plan[plan.index("partial_sum") : plan.index("InMemoryTableScan")]
    assert (
        "Join" in partial_agg_plan
        and "Exchange" not in partial_agg_plan
        and "Broadcast" not in plan
    )
