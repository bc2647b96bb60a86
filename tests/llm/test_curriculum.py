from __future__ import annotations

import numpy as np
from pytest import approx

from shopshed.llm import curriculum, jobs
from shopshed.session import small_frame
from tests.llm.support import (
    index_by_id,
    random_text,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import physical_plan, sample_dir, sorted_tuples


def make_corpus(spark, rows):
    return with_conflicting_columns(
        small_frame(spark, rows, "doc_id long, source string, text string")
    )


def make_schedules(spark, **by_source):
    return small_frame(
        spark, list(by_source.items()), "source string, schedule array<double>"
    )


def brute_force_targets(sizes: dict) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {source: 1 + rank % 3 for rank, source in enumerate(sources)}, {}
    while True:
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[source] for source in sources if source not in capped
        )
        newly_capped = {
            source: 3 * sizes[source]
            for source in sources
            if source not in capped and scale * weights[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return {
                source: capped.get(source, scale * weights[source])
                for source in sources
            }
        capped |= newly_capped


def assert_mix_matches_targets(mix: dict, rows: list[tuple]) -> None:
    doc_sizes = {doc_id: len((text or "").encode().split()) for doc_id, _, text in rows}
    ids_by_source = {
        source: [doc_id for doc_id, doc_source, _ in rows if doc_source == source]
        for _, source, _ in rows
    }
    source_sizes = {
        source: sum(doc_sizes[doc_id] for doc_id in ids)
        for source, ids in ids_by_source.items()
    }
    assert mix.keys() == doc_sizes.keys()
    for source, target in brute_force_targets(source_sizes).items():
        source_rows = [mix[doc_id] for doc_id in ids_by_source[source]]
        for row in source_rows:
            assert (row["size"], row["source_size"]) == (
                doc_sizes[row["doc_id"]],
                source_sizes[source],
            )
            assert row["target"] == approx(target) and row["taken"] in [
                epochs * row["size"] for epochs in range(4)
            ]
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2 + 1e-6
        )


def test_mix_handles_edge_case_rows_and_capped_sources(spark, tmp_path):
    rows = [(n, "hot", random_text(n, 5 + n % 40)) for n in range(400)] + [
        (400 + n, None, random_text(n, 30)) for n in range(90)
    ]
    rows += [
        (500, "Z", "a b\vc"),
        (501, "é", None),
        (502, "é", ""),
        (503, "", random_text(0, 20_000)),
        (504, "😀", "x"),
    ]
    rows += [(505, "￿", random_text(1, 4_000))]
    make_corpus(spark, [*rows, rows[0], (None, "hot", "no id")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    mix = index_by_id(jobs.source_mix(spark, str(tmp_path)))
    assert_mix_matches_targets(mix, rows)
    reordered_plan = index_by_id(
        jobs.build_curriculum_plan(make_corpus(spark, rows[::-1]).repartition(5))
    )
    assert all(
        len(reordered_plan[doc_id]["positions"]) == row["epochs"]
        for doc_id, row in mix.items()
    )


def test_training_order_follows_source_schedules(spark):
    rows = [(n, "abcd"[n % 4], random_text(n, 5 + n % 11)) for n in range(1_600)]
    weights = {"a": [4.0, 0.0, 0.0, 2.0], "b": [0.0, 3.0], "c": [1.0, 1.0]}
    corpus_df = make_corpus(spark, rows)
    plan_df = curriculum.plan_mix(
        corpus_df, make_schedules(spark, **weights, d=[None, -1.0])
    )
    ordered_df = curriculum.apply_training_order(corpus_df, plan_df)
    assert "rangepartitioning" in physical_plan(
        ordered_df
    ) and "Python" not in physical_plan(plan_df)
    stream = ordered_df.toPandas()
    assert stream.position.is_monotonic_increasing and set(stream.source) == set(
        weights
    )
    assert (
        stream.groupby("doc_id").cumcount() + 1 == stream.epoch
    ).all() and stream.epoch.max() == 2
    word_counts = stream.text.str.split().str.len()
    progress = np.linspace(0, 1, 3_001)
    for source, schedule in weights.items():
        expected_share = (
            np.cumsum(np.interp(progress, np.linspace(0, 1, len(schedule)), schedule))
            / len(progress)
            / 3.5
        )
        for step in range(300, 3_001, 300):
            cumulative_words = word_counts[
                (stream.source == source) & (stream.position <= progress[step])
            ].sum()
            assert cumulative_words / word_counts.sum() == approx(
                expected_share[step], abs=0.002
            )


def test_plan_handles_empty_table_and_null_text(spark):
    assert jobs.build_curriculum_plan(make_corpus(spark, [])).count() == 0
    assert sorted_tuples(
        jobs.build_curriculum_plan(make_corpus(spark, [(1, None, None)]))
    ) == [(1, None, 0, 0, 0.0, [])]


def test_source_mix_job_matches_targets_on_sample_data(spark):
    rows = sorted_tuples(read_sample_table("documents"), "doc_id", "source", "text")
    assert_mix_matches_targets(
        index_by_id(jobs.source_mix(spark, sample_dir("sf0.01"))), rows
    )
