from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from shopshed.llm import jaccard, jobs
from shopshed.llm.jaccard import JaccardJoin
from shopshed.llm.minhash import LshBanding
from tests.llm.support import documents, random_text, read_sample_table
from tests.support import sort_rows, sample_dir, sorted_tuples


def brute_force_links(texts: list[str | None]) -> list[tuple[int, int, float]]:
    tokenized = [(text or "").lower().encode().split() for text in texts]
    shingles = {
        n: {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
        for n, words in enumerate(tokenized)
        if words
    }
    pairs = (
        (a, b, len(shingles[a] & shingles[b])) for a, b in combinations(shingles, 2)
    )
    links = (
        (a, b, overlap / (len(shingles[a]) + len(shingles[b]) - overlap))
        for a, b, overlap in pairs
    )
    return [link for link in links if link[2] >= 0.8]


def brute_force_classes(texts: list[str | None]) -> list[tuple[int, int, int]]:
    class_ids, degrees = list(range(len(texts))), [0] * len(texts)
    for a, b, _ in brute_force_links(texts):
        low, high = sorted((class_ids[a], class_ids[b]))
        class_ids = [low if class_id == high else class_id for class_id in class_ids]
        degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
    return sort_rows(zip(range(len(texts)), class_ids, degrees))


def brute_force_redundant(texts: list[str | None]) -> list[tuple[int, int]]:
    return [
        (doc_id, canonical_id)
        for doc_id, canonical_id, _ in brute_force_classes(texts)
        if canonical_id < doc_id
    ]


def test_lsh_banding_reaches_target_recall():
    banding = LshBanding.for_recall(0.8, 0.9, 64)
    assert (
        banding.recall(0.8)
        >= 0.9
        > LshBanding(banding.bands - 1, banding.rows).recall(0.8)
    )
    shingles = np.random.default_rng(0).integers(
        1 << 63, size=(4_000, 100), dtype=np.uint64
    )
    left, right = (
        banding.hashes(sets.ravel(), np.arange(4_001) * 90)
        for sets in (shingles[:, :90], shingles[:, 10:])
    )
    assert (left == right).any(axis=1).mean() == pytest.approx(
        banding.recall(0.8), abs=0.02
    )
    with pytest.raises(ValueError, match="cannot reach"):
        LshBanding.for_recall(0.1, 0.9999, 8)


@pytest.mark.parametrize("tile_texts", [512, 7])
def test_edge_case_rows_chains_and_large_clusters_match_brute_force(spark, tile_texts):
    words = random_text("chain", 400).split()
    texts = [
        random_text(0, 50),
        None,
        "",
        " \n",
        "two words",
        "TWO\twords",
        random_text(0, 50),
        random_text("long", 60_000),
    ]
    texts += [
        random_text("long", 55_000),
        random_text("edge", 8),
        random_text("edge", 9),
        random_text("edge", 10),
    ]
    texts += [" ".join(words[start : start + 100]) for start in range(300, 0, -10)]
    texts += [
        " ".join([*words[:i], "changed", *words[i + 1 : 70]]) for i in range(60)
    ] + [" ".join(words[:70])] * 30
    join = JaccardJoin(documents(spark, texts, odd_ids=True), tile_texts=tile_texts)
    assert sorted_tuples(join.classes()) == brute_force_classes(texts)
    assert sorted_tuples(join.redundant()) == brute_force_redundant(texts)
    canonical_ids = dict(sorted_tuples(join.membership()))
    assert canonical_ids == {
        n: texts.index(text) for n, text in enumerate(texts) if (text or "").split()
    }
    canonical_links = [
        link
        for link in brute_force_links(texts)
        if {*link[:2]} <= {*canonical_ids.values()}
    ]
    assert sorted_tuples(join.pairs()) == sort_rows(canonical_links)


def make_edited_text(seed: str, variant: int, num_edits: int) -> str:
    words = random_text(seed, 150).split()
    for i in random.Random(variant).sample(range(len(words)), num_edits):
        words[i] = f"edit{variant}"
    return " ".join(words)


def test_clusters_with_core_and_peripheral_members_match_brute_force(spark):
    texts = [
        make_edited_text(seed, variant, 3 - variant % 3)
        for seed in "ab"
        for variant in range(90)
    ]
    texts += texts[:20] + [make_edited_text("a", 0, 0)]
    assert sorted_tuples(
        JaccardJoin(documents(spark, texts), tile_texts=6).classes()
    ) == brute_force_classes(texts)


def test_dense_cluster_links_are_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    def fail_if_called(tile, threshold):
        raise AssertionError("no tile should be needed")

    monkeypatch.setattr(jaccard, "_summarise_links", fail_if_called)
    join = JaccardJoin(
        documents(spark, (make_edited_text("a", variant, 1) for variant in range(300))),
        tile_texts=16,
    )
    assert sorted_tuples(join.classes()) == sort_rows(
        (doc_id, 0, 299) for doc_id in range(300)
    )


def test_sparse_cluster_deduplication_scales_linearly(spark, monkeypatch):
    """Each text has two edits, so none is close to the cluster consensus and most pairs are not linked."""
    processed_rows = spark.sparkContext.accumulator(0)

    def with_row_counter(tile_fn):
        return lambda tile, threshold: processed_rows.add(len(tile)) or tile_fn(
            tile, threshold
        )

    for name in ("_connect_block", "_summarise_links"):
        monkeypatch.setattr(jaccard, name, with_row_counter(getattr(jaccard, name)))
    row_counts = []
    for size in (300, 1_200):
        texts, processed_rows.value = [
            make_edited_text("a", variant, 2) for variant in range(size)
        ], 0
        assert sorted_tuples(
            JaccardJoin(documents(spark, texts), tile_texts=32).redundant()
        ) == brute_force_redundant(texts)
        row_counts.append(processed_rows.value)
    assert row_counts[1] < 6 * row_counts[0]


@pytest.mark.parametrize("texts", [[], [None], ["one text", "and another"]])
def test_unlinked_documents_form_singleton_classes(spark, texts):
    assert sorted_tuples(JaccardJoin(documents(spark, texts)).classes()) == [
        (n, n, 0) for n in range(len(texts))
    ]


def test_similar_documents_job_matches_brute_force_on_sample_data(spark):
    texts = read_sample_table("documents").sort_by("doc_id")["text"].to_pylist()
    assert sorted_tuples(
        jobs.similar_documents(spark, sample_dir("sf0.01"))
    ) == brute_force_classes(texts)
