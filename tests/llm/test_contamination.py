from __future__ import annotations

import random
import re

import pytest

from shopshed.llm import jobs
from shopshed.llm.contamination import BENCHMARK_OVERLAP_SQL, compute_benchmark_overlap
from shopshed.llm.positional_index import PositionalIndex
from shopshed.session import small_frame
from tests.llm.support import (
    index_by_id,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import diff_results, run_sql, sample_dir, sorted_tuples


def words_of(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_hits(
    texts: list, items: list[tuple], window: int, slop: int
) -> set[tuple]:
    """Return ``(doc_id, item_id, position)`` for every word in a span that matches a benchmark item."""
    hits = set()
    for doc_id, words in enumerate(map(words_of, texts)):
        for item_id, item_words in (
            (item_id, words_of(text)) for item_id, text in items
        ):
            for phrase in (
                item_words[pos : pos + window]
                for pos in range(max(1, len(item_words) - window + 1))
                if item_words
            ):
                for start in (
                    pos for pos, word in enumerate(words) if word == phrase[0]
                ):
                    remaining = list(phrase)
                    for end, word in enumerate(
                        words[start : start + len(phrase) + slop], start + 1
                    ):
                        if word == remaining[0] and not (remaining := remaining[1:]):
                            hits |= {
                                (doc_id, item_id, pos) for pos in range(start, end)
                            }
                            break
    return hits


def make_benchmark(spark, items):
    return with_conflicting_columns(
        small_frame(spark, items, "item_id long, text string")
    )


def assert_hits_match_brute_force(spark, slop: int) -> None:
    rng = random.Random(slop)
    texts = [" ".join(rng.choices("aaabbcde", k=rng.randrange(25))) for _ in range(150)]
    items = [(n, " ".join(rng.choices("abcdef", k=1 + n % 7))) for n in range(30)]
    index = PositionalIndex.build(documents(spark, texts), shard_bytes=150)
    spans = sorted_tuples(
        index.search(make_benchmark(spark, items), 4, slop, block_words=40)
    )
    hits = {
        (doc_id, item_id, pos)
        for doc_id, item_id, start, end in spans
        for pos in range(start, end)
    }
    assert hits == brute_force_hits(texts, items, 4, slop)


@pytest.mark.parametrize("slop", [0, 2])
def test_phrase_and_proximity_search_across_shards_and_blocks(spark, slop):
    assert_hits_match_brute_force(spark, slop)


def test_search_with_benchmark_too_large_to_broadcast(spark, as_if_large):
    assert_hits_match_brute_force(spark, 1)


def test_edge_case_rows_match_brute_force(spark):
    leaked_words = random_text("leak", 14).split()
    texts = [
        " ".join(leaked_words),
        None,
        "",
        "?!",
        " ".join(leaked_words[:9]),
        " ".join(leaked_words[9:]),
        "_\n".join(leaked_words[2:12]),
        "X é y",
    ]
    texts += [
        "x É y",
        "unnamed",
        f"{random_text('long', 100_000)} {' '.join(leaked_words)}",
        "the " * 5_000,
    ]
    items = [
        (10, " ".join(leaked_words)),
        (10, " ".join(leaked_words)),
        (9, " ".join(leaked_words[4:])),
        (1, None),
        (2, "--"),
        (3, "x, é Y"),
    ]
    items += [(None, "Unnamed"), (4, "the " * 12)]
    index = PositionalIndex.build(documents(spark, texts, odd_ids=True))
    actual = index_by_id(compute_benchmark_overlap(index, make_benchmark(spark, items)))
    expected_hits = brute_force_hits(texts, items, 10, 0)
    assert len(actual) == len(texts)
    for doc_id, row in actual.items():
        doc_hits = [hit for hit in expected_hits if hit[0] == doc_id]
        assert row["n_words"] == len(words_of(texts[doc_id])) and row["n_hit"] == len(
            {pos for *_, pos in doc_hits}
        )
        assert row["items"] == sorted({item_id for _, item_id, _ in doc_hits} - {None})
    assert set(
        sorted_tuples(
            compute_benchmark_overlap(index, make_benchmark(spark, [])), "n_hit"
        )
    ) == {(0,)}


@pytest.mark.parametrize("texts", [[], [None]])
def test_corpus_without_words_has_no_overlap(spark, texts):
    overlap = compute_benchmark_overlap(
        PositionalIndex.build(documents(spark, texts)),
        make_benchmark(spark, [(1, "a b")]),
    )
    assert sorted_tuples(overlap) == [(0, 0, 0, [], [])] * len(texts)


def test_job_matches_reference_sql(spark):
    overlap = jobs.benchmark_contamination(spark, sample_dir("sf0.01")).toArrow()
    assert any(overlap["contaminated"].to_pylist())
    assert (
        diff_results(overlap, run_sql(sample_dir("sf0.01"), BENCHMARK_OVERLAP_SQL))
        is None
    )
