"""Array routines for substring deduplication: anchor-based segmentation and longest previous factors."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from shopshed.llm.arrays import (
    GOLDEN_RATIO_64,
    TextBuffer,
    changes,
    sliding_uint64,
    expand_counts,
    mix64,
)

# Windows are hashed in blocks that fit in the CPU cache. The index within a block is packed into a hash's low bits.
BLOCK_BITS = 15
COMPARISONS_PER_BATCH = 2_048


class Segments(NamedTuple):
    """Runs of consecutive windows of a text that have the same anchor."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    has_anchor_twice: np.ndarray


def segment_by_anchor(texts: TextBuffer, window_size: int) -> Iterator[Segments]:
    """Assign every window of ``window_size`` bytes to exactly one segment.

    A window's anchor is the minimum hash among its substrings of about a third of its length (a minimizer: Roberts et
    al., 2004). It depends only on the window's bytes, so identical windows share an anchor regardless of position.
    """
    num_words = max(1, window_size // 24)
    num_candidates = window_size - 8 * num_words + 1
    indices = np.arange((1 << BLOCK_BITS) + num_candidates, dtype=np.uint64)
    index_mask = np.uint64((1 << len(indices).bit_length()) - 1)
    # Also split segments at the start of each text, and where its windows would overlap the next text.
    boundaries = np.unique(
        np.concatenate([texts.offsets, texts.offsets - window_size + 1])
    )
    for base in range(0, len(texts.data) - window_size + 1, 1 << BLOCK_BITS):
        hashes = _hash_substrings(
            texts.data[base : base + (1 << BLOCK_BITS) + window_size - 1], num_words
        )
        anchor_idx = (
            _sliding_minimum(
                hashes & ~index_mask | indices[: len(hashes)], num_candidates
            )
            & index_mask
        ).view(np.int64)
        anchors = hashes[anchor_idx]
        is_start = changes(anchors)
        is_start[
            boundaries[slice(*np.searchsorted(boundaries, [base, base + len(anchors)]))]
            - base
        ] = True
        run_starts = np.flatnonzero(is_start)
        # Periodic text can repeat one anchor indefinitely, so split long runs to bound the segment length.
        run_idx, chunk_idx = expand_counts(
            -(-np.diff(run_starts, append=len(anchors)) // num_candidates)
        )
        starts = run_starts[run_idx] + chunk_idx * num_candidates
        window_counts = np.diff(starts, append=len(anchors))
        text_idx = np.searchsorted(texts.offsets, base + starts, "right") - 1
        in_bounds = base + starts + window_size <= texts.offsets[text_idx + 1]
        text_idx = text_idx[in_bounds]
        starts = starts[in_bounds]
        window_counts = window_counts[in_bounds]
        has_anchor_twice = anchor_idx[starts] != anchor_idx[starts + window_counts - 1]
        yield Segments(
            text_idx,
            base + starts - texts.offsets[text_idx],
            window_counts,
            anchors[starts].view(np.int64),
            has_anchor_twice,
        )


def longest_previous_factors(suffixes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the length of the longest prefix that each suffix shares with an earlier suffix.

    ``suffixes`` has one row of bytes per suffix, in text order and zero-padded beyond its length. In the suffix
    array, the best earlier match is the nearest entry above or below with a smaller position (Crochemore and Ilie,
    "Computing Longest Previous Factor in Linear Time and Applications", 2008).
    """
    keys = pa.Array.from_buffers(
        pa.binary(suffixes.shape[1]), len(suffixes), [None, pa.py_buffer(suffixes)]
    )
    # Break ties by length, so a suffix sorts before a longer one that only adds trailing zero bytes.
    sort_keys = pa.record_batch({"key": keys, "length": lengths})
    order = pc.sort_indices(
        sort_keys, [(name, "ascending") for name in sort_keys.column_names]
    )
    suffix_array = order.to_numpy().astype(np.int32)
    factors = np.zeros(len(suffixes), np.int64)
    for positions in (suffix_array, suffix_array[::-1]):
        previous_smaller = find_previous_smaller(positions)
        ranks = np.flatnonzero(previous_smaller >= 0)
        for start in range(0, len(ranks), COMPARISONS_PER_BATCH):
            batch_ranks = ranks[start : start + COMPARISONS_PER_BATCH]
            current = positions[batch_ranks]
            previous = positions[previous_smaller[batch_ranks]]
            is_mismatch = suffixes.take(current, axis=0) != suffixes.take(
                previous, axis=0
            )
            is_mismatch[
                np.arange(len(current)), np.minimum(lengths[current], lengths[previous])
            ] = True
            factors[current] = np.maximum(factors[current], is_mismatch.argmax(axis=1))
    return factors


def extract_segment_suffixes(
    segments: TextBuffer, min_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the segment index, offset and zero-padded bytes of each suffix of at least ``min_length`` bytes."""
    width = int(segments.lengths.max()) + 1
    padded = np.zeros((len(segments.lengths), 2 * width - min_length), np.uint8)
    padded[np.arange(padded.shape[1]) < segments.lengths[:, None]] = segments.data
    segment_idx, offsets = expand_counts(segments.lengths - min_length + 1)
    return (
        segment_idx,
        offsets,
        sliding_window_view(padded, width, axis=1)[segment_idx, offsets],
    )


def find_previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of the nearest smaller value to the left of each element, or -1 if there is none.

    Values must be distinct and non-negative. Uses vectorised binary lifting over a sparse table of range minima.
    """
    sparse_table = [np.concatenate([[-1], values]).astype(values.dtype)]
    for level in range(len(values).bit_length() - 1):
        next_level = sparse_table[-1].copy()
        np.minimum(
            next_level[1 << level :],
            sparse_table[-1][: -(1 << level)],
            out=next_level[1 << level :],
        )
        sparse_table.append(next_level)
    positions = np.arange(len(values))
    for level in reversed(range(len(sparse_table))):
        positions -= (sparse_table[level][positions] > values).astype(np.int64) << level
    return positions - 1


def _hash_substrings(data: np.ndarray, num_words: int) -> np.ndarray:
    """Hash the ``8 * num_words`` bytes starting at each position."""
    word_hashes = mix64(sliding_uint64(data).copy())
    count = len(data) - 8 * num_words + 1
    hashes = word_hashes[:count].copy()
    for word_idx in range(1, num_words):
        hashes *= GOLDEN_RATIO_64
        hashes += word_hashes[8 * word_idx : 8 * word_idx + count]
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
