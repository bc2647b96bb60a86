from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from shopshed.operators import joins, ordering
from shopshed.session import build_session
from tests.odd_market import make_edge_case_tables
from tests.support import session_settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        # The tests run thousands of stages that are too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    with build_session("local[*]", settings) as session:
        session.sparkContext.setLogLevel("OFF")
        yield session


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture
def as_if_large(spark, monkeypatch) -> Iterator[None]:
    """Force the code paths for large inputs: no broadcast joins, small tiles and range-partitioned windows."""
    monkeypatch.setattr(joins, "TILE_SIDE", 8)
    monkeypatch.setattr(ordering, "PLAIN_WINDOW_BYTES", 0)
    monkeypatch.setattr(ordering, "PLAIN_WINDOW_ROWS", 0)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
