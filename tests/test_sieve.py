"""A few keys that cannot be broadcast do not have a whole table shuffled."""

from __future__ import annotations

from shopshed import sieve
from shopshed.operators.change_logs import to_block_states, compute_revised_states
from shopshed.operators.gravity import compute_demand_capture
from shopshed.operators.scenarios import listed_blocks
from shopshed.sources.saved_table import SavedTable
from shopshed.sources.scratch import materialize
from tests.support import (
    shuffle_row_counts,
    sorted_tuples,
    capture_bucketed_writes,
    capture_parquet_writes,
)


def blocks(spark, count, spend=1.0):
    return spark.range(count).selectExpr(
        "md5(string(id)) AS block_id", "'Z' AS zone_id", f"{spend}D AS spend"
    )


def test_revising_and_replacing_shuffle_only_the_named_blocks(
    spark, tmp_path, as_if_large
):
    table = SavedTable(spark, str(tmp_path), ["block_id"]).overwrite(
        to_block_states(blocks(spark, 5_000))
    )
    revisions = blocks(spark, 20, 2.0).selectExpr(
        "*", "1L AS revision_id", "timestamp'2025-01-01' AS revised_at"
    )
    revised = compute_revised_states(
        table.read(), materialize(to_block_states(revisions))
    )
    assert max(shuffle_row_counts(revised)) < 100
    saved, stored = capture_parquet_writes(
        lambda: table.replace(revised.drop("former_zone_id")).read()
    )
    assert max(shuffle_row_counts(*stored)) < 100 and sorted_tuples(
        saved.groupBy("spend").count()
    ) == [(2.0, 20), (1.0, 4_980)]


def test_a_full_sieve_and_null_keys_give_the_plain_joins(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(sieve, "SIEVE_WORDS", 2)
    rows, keys = (
        materialize(spark.range(n).selectExpr("md5(string(nullif(id, 3))) AS key"))
        for n in (3_000, 60)
    )
    assert sorted_tuples(sieve.bloom_anti_join(rows, keys, ["key"])) == sorted_tuples(
        rows.join(keys, "key", "left_anti")
    )
    assert (
        set(sorted_tuples(keys)) - {(None,)}
        < set(sorted_tuples(sieve.prefilter_for_join(rows, keys, "key")))
        < set(sorted_tuples(rows))
    )


def test_a_block_filter_shuffles_only_the_listed_blocks(spark, as_if_large):
    block_filter = blocks(spark, 20).selectExpr("'a' AS scenario_id", "block_id")
    listed = listed_blocks(materialize(blocks(spark, 5_000)), block_filter)
    assert max(shuffle_row_counts(listed)) < 100 and listed.count() == 20


def test_kept_rows_stay_in_their_buckets_until_the_files_are_too_many(
    spark, tmp_path, as_if_large, monkeypatch
):
    def zoned(count, spend):
        return blocks(spark, count, spend).selectExpr(
            "block_id", "md5(concat(block_id, spend)) AS zone_id", "spend"
        )

    monkeypatch.setattr("shopshed.sources.saved_table.BUCKET_BYTES", 100_000)
    table = SavedTable(
        spark, str(tmp_path), ["block_id"], cluster=["zone_id"]
    ).overwrite(zoned(5_000, 1.0), 400_000)
    _, written = capture_bucketed_writes(
        lambda: table.replace(zoned(20, 2.0).selectExpr("*", "'new' AS note"))
    )
    assert max(shuffle_row_counts(*written)) < 100
    assert sorted_tuples(table.read().groupBy("spend", "note").count()) == [
        (2.0, "new", 20),
        (1.0, None, 4_980),
    ]
    buckets = table.snapshot().buckets
    assert all(
        table.read([n]).where(f"pmod(hash(zone_id), {buckets}) != {n}").isEmpty()
        for n in range(buckets)
    )
    monkeypatch.setattr("shopshed.sources.saved_table.FILES_PER_BUCKET", 2)
    saved = table.replace(zoned(10, 3.0)).read()
    assert len(saved.inputFiles()) == buckets
    assert sorted_tuples(saved.groupBy("spend").count()) == [
        (2.0, 10),
        (3.0, 10),
        (1.0, 4_980),
    ]
