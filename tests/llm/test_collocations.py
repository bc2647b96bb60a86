from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shopshed.llm import collocations as mining
from shopshed.llm import jobs, stripes
from shopshed.llm.collocations import (
    TOP_COLLOCATIONS_SQL,
    score_collocations,
    next_word_stripes,
    top_collocations,
)
from shopshed.session import small_frame
from tests.llm.support import random_text, with_conflicting_columns
from tests.support import diff_results, sort_rows, run_sql, sample_dir, sorted_tuples


def make_corpus(spark, rows):
    return with_conflicting_columns(
        small_frame(spark, rows, "lang string, text string")
    )


def brute_force_collocations(rows, max_words, min_count):
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(
            "[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall("[^ \t]+", segment)
            for size in range(max_words + 1):
                starts = range(len(words) - max(size, 1) + 1)
                counts.update(
                    ("und" if lang is None else lang, *words[pos : pos + size])
                    for pos in starts
                )
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key) > 2 and count >= min_count
    }
    subsumed = {
        (lang, *words[start:end])
        for (lang, *words), count in candidates.items()
        for start in range(len(words))
        for end in range(start + 2, len(words) + 1)
        if end - start < len(words)
        and 100 * count >= 50 * counts[(lang, *words[start:end])]
    }
    for (lang, *words), count in candidates.items():
        split_counts = [
            (counts[(lang, *words[:split])], counts[(lang, *words[split:])])
            for split in range(1, len(words))
        ]
        left_count, right_count = min(
            split_counts, key=lambda pair: 10**6 * count * count // (pair[0] * pair[1])
        )
        if (lang, *words) not in subsumed:
            yield lang, " ".join(words), count, left_count, right_count, counts[
                (lang,)
            ], 10**6 * count * count // (left_count * right_count)


def make_edge_case_rows():
    rng = random.Random(3)
    tokens = [
        "New",
        "york",
        "CITY",
        "of",
        "the",
        "É",
        "é",
        "a\xa0b",
        "\0",
        "😀",
        ".",
        "!",
        "\n",
        "\x0b",
        "\t",
        "  ",
    ]
    languages = ["en", "en", None, "und", "", "a b\n%", "日本"]
    rows = [
        (rng.choice(languages), " ".join(rng.choices(tokens, k=rng.randrange(200))))
        for _ in range(300)
    ]
    return [
        *rows,
        *rows[:20],
        ("en", None),
        ("de", ""),
        ("fr", "?!"),
        ("en", "la " * 30),
        ("en", random_text(0, 60_000)),
    ]


@pytest.mark.parametrize(
    ("max_words", "min_count", "wide"), [(3, 10, 256), (3, 4, 3), (4, 3, 5), (2, 1, 0)]
)
def test_scores_match_brute_force_regardless_of_stripe_slicing(
    spark, monkeypatch, max_words, min_count, wide
):
    monkeypatch.setattr(stripes, "WIDE", wide)
    monkeypatch.setattr(mining, "PORTION_BYTES", 4_000)
    monkeypatch.setattr(mining, "SHARD_BYTES", 40_000)
    actual = sorted_tuples(
        score_collocations(
            make_corpus(spark, make_edge_case_rows()), max_words, min_count
        )
    )
    assert len(actual) > 100 and actual == sort_rows(
        brute_force_collocations(make_edge_case_rows(), max_words, min_count)
    )


def test_top_collocations_match_worked_example(spark):
    rows = [("en", "New York City. " * 10 + "new york, " * 11 + "new " + "city")]
    assert sorted_tuples(
        top_collocations(score_collocations(make_corpus(spark, rows)))
    ) == [
        ("en", 1, "new york", 21, 22, 21, 54, 954_545),
        ("en", 2, "new york city", 10, 21, 11, 54, 432_900),
    ]


def test_breaks_ties_by_frequency_then_byte_order(spark):
    rows = [("en", "z y. é b. a c. " * 10 + "q r. " * 12)]
    ranked = top_collocations(score_collocations(make_corpus(spark, rows)), top=3)
    assert sorted_tuples(ranked, "rank", "phrase") == [
        (1, "q r"),
        (2, "a c"),
        (3, "z y"),
    ]


def test_frequent_prefix_is_merged_in_slices(spark, monkeypatch):
    monkeypatch.setattr(mining, "SHARD_BYTES", 1_000)
    rows = [("en", ". ".join(f"the w{number}" for number in range(600)))] * 3
    slices = (
        next_word_stripes(make_corpus(spark, rows), 2, 3)
        .where("prefix = 'the'")
        .select("total", F.size("next_words"))
    )
    totals, widths = zip(*slices.collect())
    assert sum(totals) == 1_800 and sum(widths) == 600 and max(widths) < 100


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    count = 3 * 10**12
    left_count = 10**13 + 1
    right_count = 9 * 10**12
    rows = [
        ("en", "", 10**14, []),
        ("en", "a", left_count, [("b", count)]),
        ("en", "b", right_count, []),
    ]
    stripes_df = small_frame(
        spark,
        rows,
        "lang string, prefix string, total long, next_words map<string, long>",
    )
    monkeypatch.setattr(mining, "next_word_stripes", lambda *_: stripes_df)
    assert sorted_tuples(score_collocations(stripes_df), "score") == [(99_999,)]


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", ""), ("en", "one")]])
def test_corpus_without_phrases_returns_no_rows(spark, rows):
    assert top_collocations(score_collocations(make_corpus(spark, rows))).isEmpty()


def test_job_matches_reference_sql(spark):
    actual = jobs.leading_phrases(spark, sample_dir("sf0.01")).toArrow()
    assert (
        len(actual) > 100
        and diff_results(actual, run_sql(sample_dir("sf0.01"), TOP_COLLOCATIONS_SQL))
        is None
    )
