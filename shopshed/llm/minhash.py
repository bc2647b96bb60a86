"""Vectorized helpers for the Jaccard join: n-gram hashing, MinHash LSH bands and exact intersection sizes per tile."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shopshed.llm.arrays import (
    GOLDEN_RATIO_64,
    TextBuffer,
    changes,
    expand_counts,
    hash_slices,
    mix64,
    lengths_to_offsets,
)

IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])
# Maximum number of cells of the set-by-n-gram incidence matrix to multiply in one chunk.
MAX_MATRIX_CELLS = 1 << 22


class LshBanding(NamedTuple):
    """LSH banding parameters. Two sets are candidates if all ``rows`` MinHash values match in any of the ``bands``."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> LshBanding:
        """Choose the most rows per band (fewest false positives) that still achieves ``recall`` at ``threshold``."""
        if not 0 < threshold <= 1 or not 0 < recall < 1:
            raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at similarity {threshold}"
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that a pair with the given similarity becomes a candidate."""
        return 1 - math.pow(1 - similarity**self.rows, self.bands)

    def hashes(self, ngrams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute one row of band hashes per non-empty set. Bands are seeded separately so they do not share buckets."""
        seeds = mix64(
            np.arange(1, self.bands * self.rows + 1, dtype=np.uint64) * GOLDEN_RATIO_64
        ).reshape(self.bands, self.rows)
        # An odd multiplier permutes 32-bit values, which is enough because the n-gram hashes are already random.
        values = ngrams.astype(np.uint32)
        permuted = np.empty_like(values)
        band_hashes = np.empty((len(offsets) - 1, self.bands), np.uint64)
        for band, band_seeds in enumerate(seeds):
            combined = np.full(len(band_hashes), band_seeds[0])
            for multiplier in band_seeds.astype(np.uint32) | 1:
                np.multiply(values, multiplier, out=permuted)
                combined = combined * GOLDEN_RATIO_64 + np.minimum.reduceat(
                    permuted, offsets[:-1]
                )
            band_hashes[:, band] = combined
        return mix64(band_hashes).view(np.int64)


def hash_ngrams(column: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all lower-cased word ``n``-gram hashes and their count per text. A shorter text yields one n-gram."""
    texts = TextBuffer(pc.utf8_lower(column))
    starts, ends, offsets = texts.words(IS_WORD_BYTE)
    word_counts = np.diff(offsets)
    # Pad each text with n - 1 zeros so that a short text still forms one complete n-gram.
    padded_offsets = lengths_to_offsets(word_counts + n - 1)
    word_hashes = np.zeros(padded_offsets[-1] + n - 1, np.uint64)
    word_hashes[np.arange(len(starts)) + (n - 1) * expand_counts(word_counts)[0]] = (
        hash_slices(texts.data, starts, ends)
    )
    ngram_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for step in range(n):
        ngram_hashes = (
            ngram_hashes * GOLDEN_RATIO_64
            + word_hashes[step : step + len(ngram_hashes)]
        )
    ngram_counts = np.maximum(word_counts - n + 1, np.minimum(word_counts, 1))
    text_idx, ngram_idx = expand_counts(ngram_counts)
    return mix64(ngram_hashes[padded_offsets[text_idx] + ngram_idx]), ngram_counts


def compute_intersection_sizes(
    ngrams: np.ndarray, offsets: np.ndarray, left: slice, right: slice
) -> np.ndarray:
    """Compute pairwise intersection sizes of the ``left`` and ``right`` sets by multiplying incidence matrices."""
    num_sets = len(offsets) - 1
    order = np.argsort(ngrams, kind="stable")
    is_new = changes(ngrams[order])
    is_shared = ~(is_new & np.roll(is_new, -1))
    row_idx = np.repeat(np.arange(num_sets, dtype=np.int32), np.diff(offsets))[
        order[is_shared]
    ]
    col_idx = np.cumsum(is_new[is_shared]) - 1
    num_cols = col_idx.max(initial=-1) + 1
    chunk_width = max(1, MAX_MATRIX_CELLS // num_sets)
    intersection_sizes = np.zeros((left.stop - left.start, right.stop - right.start))
    for start in range(0, num_cols, chunk_width):
        chunk = slice(*np.searchsorted(col_idx, [start, start + chunk_width]))
        incidence = np.zeros((num_sets, min(chunk_width, num_cols - start)), np.float32)
        incidence[row_idx[chunk], col_idx[chunk] - start] = 1
        intersection_sizes += incidence[left] @ incidence[right].T
    return intersection_sizes


def find_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node in its connected component, given edges between ``src`` and ``dst``."""
    root = np.arange(num_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root != root[root]).any():
            root = root[root]
        is_unmerged = root[src] != root[dst]
        src = root[src[is_unmerged]]
        dst = root[dst[is_unmerged]]
    return root
