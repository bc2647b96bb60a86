from __future__ import annotations

import math

import numpy as np
from pytest import approx

from shopshed.llm import jobs, neighbours
from shopshed.llm.corpus import stored
from shopshed.llm.proximity_graph import NO_NODE, ProximityGraph
from shopshed.session import small_frame
from tests.llm.support import read_sample_table, with_conflicting_columns
from tests.support import sample_dir, sorted_tuples


def vectors(spark, rows):
    return with_conflicting_columns(
        small_frame(spark, rows, "vec_id long, embedding array<double>")
    )


def brute_force_neighbours(points: np.ndarray, query_ids, k: int = 10) -> dict:
    nearest = {}
    for query_id in query_ids:
        candidates = sorted(
            (math.dist(points[query_id], point), n)
            for n, point in enumerate(points)
            if n != query_id
        )
        nearest |= {
            (query_id, rank): (n, approx(distance))
            for rank, (distance, n) in enumerate(candidates[:k], 1)
        }
    return nearest


def index_by_query_rank(df) -> dict:
    return {
        (query_id, rank): (vec_id, score)
        for query_id, rank, vec_id, score in sorted_tuples(df)
    }


def test_pruning_keeps_diverse_edges_and_higher_alpha_keeps_more():
    points = np.random.default_rng(0).permutation(200).astype(float)[:, None]
    strict, relaxed = (
        ProximityGraph.build(points, 16, 32, alpha).edges for alpha in (1.0, 2.0)
    )
    assert sorted(
        np.sign(points[strict[-1][strict[-1] != NO_NODE], 0] - points[-1])
    ) == [-1, 1]
    assert (relaxed != NO_NODE).sum() > (strict != NO_NODE).sum() and relaxed.shape == (
        200,
        16,
    )


def test_recall_across_shards_and_blocks_with_duplicate_and_clustered_vectors(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(3_000, 32))
    points[1::6], points[2::6] = points[1], points[2] + 0.01 * rng.normal(
        size=(500, 32)
    )
    vectors_df = vectors(spark, list(enumerate(points.tolist())))
    index = neighbours.build_index(vectors_df, shard_bytes=400_000)
    queries_df = vectors_df.where("vec_id % 49 = 0")
    exact_df = neighbours.find_exact_neighbours(index, queries_df)
    indexed_ids = sorted(
        vec_id
        for shard in index.shards.select("vec_ids").collect()
        for vec_id in shard.vec_ids
    )
    assert index.count == 3 and indexed_ids == list(range(3_000))
    assert index_by_query_rank(exact_df) == brute_force_neighbours(
        points, range(0, 3_000, 49)
    )
    assert (
        neighbours.recall(
            neighbours.find_nearest_neighbours(index, queries_df, block_bytes=6_800),
            exact_df,
        )
        >= 0.95
    )


def test_later_waves_emit_fewer_rows_without_shuffling_shards_or_losing_ties(
    spark, monkeypatch
):
    points = np.random.default_rng(2).integers(1, 6, size=(1_280, 4)).astype(float)
    vectors_df = vectors(spark, list(enumerate(points.tolist())))
    index = neighbours.build_index(vectors_df, shard_bytes=7_040)
    wave_stats = []

    def store_and_record_stats(df):
        stored_df = stored(df)
        plan = df._jdf.queryExecution().executedPlan().toString()
        if "MapInArrow" in plan:
            wave_stats.append((stored_df.count(), plan))
        return stored_df

    monkeypatch.setattr(neighbours, "WAVE_GROWTH", 4)
    monkeypatch.setattr(neighbours, "stored", store_and_record_stats)
    result_df = neighbours.find_nearest_neighbours(
        index, vectors_df.where("vec_id % 64 = 0")
    )
    assert index_by_query_rank(result_df) == brute_force_neighbours(
        points, range(0, 1_280, 64)
    )
    assert list(neighbours.iter_shard_waves(index.count)) == [
        range(4),
        range(4, 16),
        range(16, 32),
    ]
    (first_count, _), _, (last_count, plan) = wave_stats
    assert first_count == 20 * 10 * 4 and last_count < first_count / 2
    assert plan.count("Exchange") == plan.count("BroadcastExchange") == 1


def test_shard_sizes_follow_byte_budget_regardless_of_dimensionality(spark):
    for dimensions in (4, 400):
        points = np.random.default_rng(3).normal(size=(600, dimensions))
        index = neighbours.build_index(
            vectors(spark, list(enumerate(points.tolist()))), shard_bytes=300_000
        )
        sizes = [
            len(shard.vectors) + len(shard.edges) for shard in index.shards.collect()
        ]
        assert (
            len(sizes) == math.ceil(sum(sizes) / 300_000) and max(sizes) < 1.3 * 300_000
        )


def test_search_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (3, [1.0, 2.0]),
        (2, [1.0, -2.0]),
        (4, [1e30, 0.0]),
        (5, [1.0]),
    ]
    vectors_df = vectors(
        spark, [*enumerate(invalid_vectors, 10), (None, [1.0, 0.0]), *valid_rows]
    )
    index = neighbours.build_index(vectors_df)
    result_df = neighbours.find_nearest_neighbours(
        index, vectors_df.where("vec_id NOT IN (2, 3, 4)")
    )
    assert sorted_tuples(result_df) == [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, 1e30)]
    assert neighbours.find_nearest_neighbours(index, vectors_df.limit(0)).count() == 0
    assert (
        neighbours.find_nearest_neighbours(
            neighbours.build_index(vectors_df.limit(0)), vectors_df
        ).count()
        == 0
    )


def test_nearest_embeddings_job_approximates_brute_force_on_sample_data(spark):
    points = np.array(
        read_sample_table("embeddings").sort_by("vec_id")["embedding"].to_pylist()
    )
    expected = brute_force_neighbours(points, range(0, len(points), 100))
    actual = index_by_query_rank(jobs.nearest_embeddings(spark, sample_dir("sf0.01")))
    assert (
        actual.keys() == expected.keys()
        and np.mean([actual[key] == expected[key] for key in actual]) >= 0.9
    )
