from __future__ import annotations

import hashlib
from itertools import compress, groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shopshed.llm import jobs
from shopshed.llm.arrays import TextBuffer
from shopshed.llm.repeated_substrings import remove_repeated_substrings
from shopshed.llm.suffix_arrays import (
    segment_by_anchor,
    longest_previous_factors,
    find_previous_smaller,
    extract_segment_suffixes,
)
from tests.llm.support import index_by_id, documents, random_text, read_sample_table
from tests.support import sort_rows, sample_dir, sorted_tuples


def brute_force_repeated_substrings(
    texts: list[str | None], length: int
) -> list[tuple[int, int, int, bytes]]:
    seen, results = set(), []
    for data in ((text or "").encode() for text in texts):
        keep_mask = [True] * len(data)
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                keep_mask[start : start + length] = [False] * length
            seen.add(data[start : start + length])
        span_count = sum(not is_kept for is_kept, _ in groupby(keep_mask))
        results.append(
            (
                len(data),
                keep_mask.count(False),
                span_count,
                bytes(compress(data, keep_mask)),
            )
        )
    return results


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 200), unique=True, min_size=1))
def test_previous_smaller_values(values):
    expected = [
        max((j for j in range(i) if values[j] < value), default=-1)
        for i, value in enumerate(values)
    ]
    assert find_previous_smaller(np.array(values)).tolist() == expected


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.text("a\0é", min_size=1, max_size=12).map(str.encode), min_size=1, max_size=4
    )
)
def test_longest_previous_factors(segments):
    suffixes = [
        segment[start:] for segment in segments for start in range(len(segment))
    ]
    expected = [
        max((len(commonprefix([a, b])) for b in suffixes[:i]), default=0)
        for i, a in enumerate(suffixes)
    ]
    padded = extract_segment_suffixes(TextBuffer(pa.array(segments)), 1)[2]
    assert (
        longest_previous_factors(
            padded, np.array([len(suffix) for suffix in suffixes])
        ).tolist()
        == expected
    )


def test_segments_cover_each_window_once_and_equal_windows_share_anchor():
    texts = [
        text.encode()
        for text in (
            "",
            random_text(0, 9_000),
            "x" * 99,
            "ab" * 400,
            "é" + random_text(0, 9_000),
            "y" * 100,
        )
    ]
    anchors, windows = {}, []
    for block in segment_by_anchor(TextBuffer(pa.array(texts)), 100):
        for text_index, segment_start, window_count, anchor, _ in zip(*block):
            for start in range(segment_start, segment_start + window_count):
                windows.append((text_index, start))
                assert (
                    anchors.setdefault(texts[text_index][start : start + 100], anchor)
                    == anchor
                )
    assert windows == [
        (text_index, start)
        for text_index, text in enumerate(texts)
        for start in range(len(text) - 99)
    ]


@pytest.mark.parametrize(
    ("length", "slice_segments"), [(100, 4_096), (100, 3), (11, 5)]
)
def test_edge_case_rows_and_frequent_passages_match_brute_force(
    spark, length, slice_segments
):
    passage = random_text("passage", 40)
    ascii_text = random_text("ascii", 60).encode("ascii", "ignore").decode()
    texts = [
        random_text(0, 300),
        None,
        "",
        "short",
        random_text(0, 300),
        "a" * 101,
        "\0" * 900,
        "word " * 23,
        ascii_text,
    ]
    texts += [
        f"<{ascii_text[:99]}>",
        f"[{ascii_text[120:220]}]",
        ascii_text[:60],
        ascii_text[60:120],
    ]
    texts += [
        f"{random_text(n, n)} {passage[: 50 + 6 * n]} {random_text(-n, 20)}"
        for n in range(1, 40)
    ] + [passage] * 20
    texts.append(
        random_text("long", 30_000) + random_text(0, 100) + random_text("long", 9_000)
    )
    rows_by_id = index_by_id(
        remove_repeated_substrings(
            documents(spark, texts, odd_ids=True), length, slice_segments
        )
    )
    actual = [
        (row["n_bytes"], row["n_removed"], len(row["spans"]), row["kept"])
        for _, row in sorted(rows_by_id.items())
    ]
    assert actual == brute_force_repeated_substrings(texts, length)


def test_handles_empty_input(spark):
    assert remove_repeated_substrings(documents(spark, [])).count() == 0


def test_job_matches_brute_force_on_sample_data(spark):
    sample = read_sample_table("documents").sort_by("doc_id")
    results = zip(
        sample["doc_id"].to_pylist(),
        brute_force_repeated_substrings(sample["text"].to_pylist(), 100),
    )
    expected = [
        (doc_id, *counts, hashlib.sha256(kept_bytes).hexdigest())
        for doc_id, (*counts, kept_bytes) in results
    ]
    assert sorted_tuples(
        jobs.repeated_substrings(spark, sample_dir("sf0.01"))
    ) == sort_rows(expected)
