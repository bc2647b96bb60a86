"""Task-local n-gram counting with the stripes pattern: each prefix maps to the counts of the words that follow it.

A prefix is encoded as a newline, a language tag and its words. Every word starts with a space, so appending a word to
a prefix gives the longer prefix, and concatenated prefixes or words can be split without storing lengths. The empty
word counts occurrences not attributed to any other word, so a stripe always sums to its prefix's frequency.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shopshed.llm.arrays import (
    TextBuffer,
    to_binary_array,
    changes,
    hash_slices,
    mix64,
    lengths_to_offsets,
)

PIECE_ENDS, WORD_GAPS = b".,;:!?\n\v\f\r", b" \t"
IS_PIECE_END = np.isin(np.arange(256), list(PIECE_ENDS))
IS_WORD_BYTE = ~np.isin(np.arange(256), list(PIECE_ENDS + WORD_GAPS))
LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
PREFIX_START, NO_WORD = b"\n", b" "

# A stripe with more than WIDE words in one text batch is split into SLICES slices, each merged in a separate shard.
WIDE, SLICES = 256, 256
BLOCK_SCHEMA = "shard int, prefixes binary, widths binary, words binary, counts binary"


@dataclass(frozen=True)
class Stripes:
    """Stripe entries stored in the parallel arrays ``prefix_of``, ``word_of`` and ``counts``, sorted by prefix.

    A prefix's hash determines its shard, and ``is_sliced`` marks the stripes that are split across several shards.
    """

    prefixes: pa.Array
    hashes: np.ndarray
    is_sliced: np.ndarray
    words: pa.Array
    prefix_of: np.ndarray
    word_of: np.ndarray
    counts: np.ndarray

    def where(self, index: np.ndarray) -> Stripes:
        """Select entries by boolean mask or integer indices."""
        return replace(
            self,
            prefix_of=self.prefix_of[index],
            word_of=self.word_of[index],
            counts=self.counts[index],
        )

    def totals(self) -> np.ndarray:
        """Return the total count of each stripe."""
        return np.diff(lengths_to_offsets(self.counts)[self.offsets()])

    def offsets(self) -> np.ndarray:
        """Return each stripe's start offset in the entries, followed by the end offset of the last stripe."""
        return np.searchsorted(self.prefix_of, np.arange(len(self.prefixes) + 1))

    def folded(self, mask: np.ndarray) -> Stripes:
        """Return the stripes with the entries selected by ``mask`` aggregated under the empty word."""
        residuals = self.where(mask).totals()
        return self.where(~mask)._with_empty_word(
            np.flatnonzero(residuals), residuals[residuals > 0]
        )

    def announced(self) -> Stripes:
        """Add a zero-count empty word to each sliced stripe, marking it as sliced in the prefix's primary shard."""
        return self._with_empty_word(np.flatnonzero(self.is_sliced), 0)

    def _with_empty_word(
        self, prefix_ids: np.ndarray, counts: np.ndarray | int
    ) -> Stripes:
        positions = np.searchsorted(self.prefix_of, prefix_ids)
        return replace(
            self,
            words=pa.concat_arrays([self.words, pa.array([NO_WORD])]),
            prefix_of=np.insert(self.prefix_of, positions, prefix_ids),
            word_of=np.insert(self.word_of, positions, len(self.words)),
            counts=np.insert(self.counts, positions, counts),
        )

    def blocks(self, n_shards: int) -> pa.RecordBatch:
        """Pack the stripes into one row per shard, distributing the words of sliced stripes across shards."""
        shard = (self.hashes % n_shards).astype(np.min_scalar_type(n_shards))[
            self.prefix_of
        ]
        sliced = np.flatnonzero(self.is_sliced[self.prefix_of])
        shard[sliced] = (
            shard[sliced] + _slices(self.words.take(self.word_of[sliced]))
        ) % n_shards
        order = np.argsort(shard, kind="stable")
        sharded = self.where(order)
        is_block_start = changes(shard[order])
        stripe_starts = np.flatnonzero(is_block_start | changes(sharded.prefix_of))
        prefix_ids = sharded.prefix_of[stripe_starts]
        widths = np.diff(stripe_starts, append=len(order)) * np.where(
            self.is_sliced[prefix_ids], -1, 1
        )
        entry_offsets = np.append(np.flatnonzero(is_block_start), len(order))
        stripe_offsets = np.searchsorted(stripe_starts, entry_offsets)
        prefixes = TextBuffer(self.prefixes.take(prefix_ids))
        words = TextBuffer(self.words.take(sharded.word_of))
        return pa.record_batch(
            {
                "shard": shard[order][is_block_start].astype(np.int32),
                "prefixes": to_binary_array(
                    prefixes.data, prefixes.offsets[stripe_offsets]
                ),
                "widths": to_binary_array(
                    widths.astype("<i4").view(np.uint8), 4 * stripe_offsets
                ),
                "words": to_binary_array(words.data, words.offsets[entry_offsets]),
                "counts": to_binary_array(
                    sharded.counts.astype("<i8").view(np.uint8), 8 * entry_offsets
                ),
            }
        )


def count_stripes(
    texts: TextBuffer, tags: pa.Array, max_words: int
) -> Iterator[Stripes]:
    """Yield stripes for prefixes of 0 to ``max_words - 1`` words. Zero-word prefixes keep only their total count."""
    starts, ends, text_offsets = texts.words(IS_WORD_BYTE)
    vocabulary = _extract_spaced_words(texts, starts, ends).dictionary_encode()
    words = pa.concat_arrays([vocabulary.dictionary, pa.array([NO_WORD])])
    no_word_id = len(vocabulary.dictionary)
    word_at = np.append(vocabulary.indices.to_numpy(), np.int32(no_word_id))
    word_hashes = _hash_strings(words)
    can_extend = np.ones(len(starts) + 1, bool)
    can_extend[np.searchsorted(starts, np.flatnonzero(IS_PIECE_END[texts.data]))] = (
        can_extend[text_offsets]
    ) = False

    languages = pc.binary_join_element_wise(
        PREFIX_START, tags.cast(pa.binary()), b""
    ).dictionary_encode()
    prefixes = languages.dictionary
    hashes = _hash_strings(languages.dictionary)
    positions = np.arange(len(starts))
    prefix_at = np.repeat(
        languages.indices.to_numpy().astype(np.int64), np.diff(text_offsets)
    )
    next_word = word_at[:-1]
    for length in range(max_words):
        keys = prefix_at * len(words) + next_word
        entries, entry_at, counts = np.unique(
            keys, return_inverse=True, return_counts=True
        )
        prefix_of, word_of = np.divmod(entries, len(words))
        is_wide = (np.bincount(prefix_of, minlength=len(prefixes)) > WIDE) & (
            length > 0
        )
        stripes = Stripes(prefixes, hashes, is_wide, words, prefix_of, word_of, counts)
        yield stripes if length else stripes.folded(counts > 0)
        if length + 1 < max_words:
            prefixes = pc.binary_join_element_wise(
                prefixes.take(prefix_of), words.take(word_of), b""
            )
            hashes = mix64(hashes[prefix_of] + word_hashes[word_of])
            prefix_at = entry_at[next_word != no_word_id]
            positions = positions[next_word != no_word_id] + 1
            next_word = np.where(can_extend[positions], word_at[positions], no_word_id)


def merge_blocks(blocks: pa.Table, min_total: int) -> Stripes:
    """Sum the counts by prefix and word, dropping unsliced stripes whose total is below ``min_total``."""
    prefixes = _split_before_marker(
        blocks["prefixes"], PREFIX_START
    ).dictionary_encode()
    prefix_ids = prefixes.indices.to_numpy()
    widths = TextBuffer(blocks["widths"]).data.view("<i4")
    prefix_of = np.repeat(prefix_ids, np.abs(widths))
    counts = TextBuffer(blocks["counts"]).data.view("<i8")
    is_sliced = np.bincount(prefix_ids, widths < 0) > 0
    is_retained = is_sliced | (np.bincount(prefix_of, counts) >= min_total)
    entry_indices = np.flatnonzero(is_retained[prefix_of])
    words = (
        _split_before_marker(blocks["words"], NO_WORD)
        .take(entry_indices)
        .dictionary_encode()
    )
    keys = (np.cumsum(is_retained) - 1)[prefix_of[entry_indices]] * len(
        words.dictionary
    ) + words.indices.to_numpy()
    order = np.argsort(keys)
    group_starts = np.flatnonzero(changes(keys[order]))
    sums = np.diff(
        lengths_to_offsets(counts[entry_indices][order])[
            np.append(group_starts, len(keys))
        ]
    )
    entries = np.divmod(keys[order][group_starts], max(len(words.dictionary), 1))
    retained = prefixes.dictionary.filter(is_retained)
    return Stripes(
        retained,
        _hash_strings(retained),
        is_sliced[is_retained],
        words.dictionary,
        *entries,
        sums,
    )


def _extract_spaced_words(
    texts: TextBuffer, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    words = to_binary_array(
        LOWER_CASE[texts.data[IS_WORD_BYTE[texts.data]]],
        lengths_to_offsets(ends - starts),
    )
    return pc.binary_join_element_wise(NO_WORD, words, b"")


def _split_before_marker(column: pa.ChunkedArray, marker: bytes) -> pa.Array:
    data = TextBuffer(column).data
    return to_binary_array(
        data, np.append(np.flatnonzero(data == ord(marker)), len(data))
    )


def _hash_strings(strings: pa.Array) -> np.ndarray:
    buffer = TextBuffer(strings)
    return hash_slices(buffer.data, buffer.offsets[:-1], buffer.offsets[1:])


def _slices(words: pa.Array) -> np.ndarray:
    """Return each word's slice index. The empty word maps to slice 0, so it stays in the prefix's primary shard."""
    return np.where(
        TextBuffer(words).lengths > len(NO_WORD), _hash_strings(words) % SLICES, 0
    )
