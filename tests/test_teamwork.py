"""Results that stay right while analysts edit, alone or at the same time."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import partial

import pytest

from shopshed.plans import evaluation, updates
from shopshed.plans.data import Data
from shopshed.plans.teamwork import save_analyst_edits
from shopshed.session import run_concurrently
from shopshed.streaming.jobs import stream_candidate_capture
from tests.equator_town import FACTORS, MARKET, SITE, WEIGHTS
from tests.support import frame, submit_sheets, sample_dir, sorted_tuples, write_tables


@pytest.fixture
def job(spark, tmp_path):
    study = {"sites": [SITE], "weights": WEIGHTS, "factors": FACTORS}
    tables = {
        name: [(scenario, *row) for scenario in "abc" for row in rows]
        for name, rows in study.items()
    }
    revision = (
        1,
        "b5",
        "Z3",
        "A",
        0.05,
        0.0,
        900.0,
        False,
        datetime(2025, 1, 1, tzinfo=timezone.utc),
    )
    return (
        spark,
        write_tables(tmp_path / "data", **MARKET, **tables, block_revisions=[revision]),
        str(tmp_path / "out"),
    )


def test_two_analysts_start_a_workspace_at_once_each_from_their_own_inbox(
    spark, job, tmp_path
):
    first = submit_sheets(
        tmp_path / "first",
        "a",
        weights="z,FIRST\nZ1,2\n",
        formats="Formatos\ndiscount\n",
    )
    submit_sheets(tmp_path / "first", "c", weights="z,NOT MINE\nZ1,9\n")
    second = submit_sheets(
        tmp_path / "second", "b", weights="z,SECOND\nZ2,3\n", misnamed="stray"
    )
    both = (["a"], first), (["b"], second)
    rows, _ = run_concurrently(
        spark,
        *(
            partial(save_analyst_edits, spark.newSession(), *job[1:], *own)
            for own in both
        ),
    )
    assert sorted_tuples(rows.where("table_name = 'weights'")) == [
        ("weights", "a", "Z1", "FIRST", 2.0)
    ]
    workspace = Data(*job).workspace
    assert sorted_tuples(workspace.table("sites").read(), "store") == [
        ("FIRST",),
        ("NEW",),
        ("SECOND",),
    ]
    assert sorted_tuples(
        workspace.table("weights").read().groupBy("scenario_id").count()
    ) == [("a", 1), ("b", 1), ("c", 5)]
    competitors = sorted_tuples(
        workspace.table("competitors").read(), "scenario_id", "store"
    )
    assert competitors == [
        ("a", "S1"),
        ("a", "S2"),
        ("a", "S4"),
        ("b", "S1"),
        ("b", "S4"),
    ]
    assert sorted_tuples(workspace.problems("sheet_files").read(), "reason") == [
        ("misplaced",)
    ]


def test_a_refresh_after_edits_equals_the_model(spark, job):
    assert set(sorted_tuples(updates.refresh_capture(*job), "refreshed")) == {(False,)}
    Data(*job).save(
        "weights",
        frame(
            spark, "weights", [("a", "Z3", "NEW", 1.0), ("d", "Z1", "S1", 1.0), ("c",)]
        ),
    )
    Data(*job).save("block_filter", frame(spark, "block_filter", [("b", "b1")]))
    capture = updates.refresh_capture(*job)
    columns = capture.columns[:-1]
    assert sorted_tuples(capture, *columns) == sorted_tuples(
        evaluation.demand_capture(*job), *columns
    )
    assert set(sorted_tuples(capture, "scenario_id", "refreshed")) == {
        ("a", True),
        ("b", False),
        ("d", False),
    }


def test_the_stream_takes_in_edits_that_no_revision_touches(spark, job, tmp_path):
    def captured():
        return dict(
            sorted_tuples(
                stream_candidate_capture(*job, str(tmp_path / "log")),
                "scenario_id",
                "capture",
            )
        )

    (tmp_path / "log").mkdir()
    assert captured() == dict.fromkeys("abc", 2520.13)
    Data(*job).save("factors", frame(spark, "factors", [("b", "NEW", 1.0)]))
    assert captured() == {"a": 2520.13, "b": 5000.0, "c": 2520.13}


@pytest.mark.parametrize(
    ("run", "limit"),
    [(evaluation.demand_capture, 40), (evaluation.evaluate_sites, 100)],
)
def test_an_evaluation_takes_few_spark_jobs(spark, run, limit):
    def counted():
        spark.sparkContext.setJobGroup(run.__name__, "")
        run(spark, sample_dir("sf0.1")).write.format("noop").mode("overwrite").save()
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(run.__name__))

    assert run_concurrently(spark, counted)[0] < limit
