"""A positional inverted index over a corpus, with phrase and proximity search.

The index is partitioned by document, as in search engines: each shard has its own postings for a few megabytes of
text. Posting lists stay short even for frequent terms, building needs no shuffle, and phrase matching is shard-local.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    translate,
)

from shopshed.llm.arrays import (
    TextBuffer,
    to_binary_array,
    changes,
    expand_counts,
    lengths_to_offsets,
    slice_by_weight,
    split_text_batches,
)
from shopshed.llm.corpus import select_document_texts, stored, text_or_empty
from shopshed.operators.joins import fan_out_join
from shopshed.partitioning import repartition_if_small

# Words are runs of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
LETTERS = "abcdefghijklmnopqrstuvwxyz"
IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)

# Rows with a term hold its delta-encoded positions in the shard. Rows with a null term hold a document's word range.
INDEX_SCHEMA = (
    "shard long, term binary, gaps binary, doc_id long, first_word int, n_words int"
)
MATCH_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "item": pa.int64(), "start": pa.int32(), "end": pa.int32()}
)
POSITION_BITS = 32
CANDIDATES_PER_BATCH = 1 << 20


class PositionalIndex:
    """Postings for every word in the corpus, written to shared storage and reusable across searches.

    Null text is treated as empty. Rows with a null id are dropped, and the rest are deduplicated by id.
    """

    def __init__(self, rows: DataFrame) -> None:
        self.rows = rows

    @classmethod
    def build(cls, documents: DataFrame, shard_bytes: int = 8 << 20) -> PositionalIndex:
        texts_df = repartition_if_small(select_document_texts(documents)).withColumn(
            "text", col("text").cast("binary")
        )
        return cls(
            stored(
                texts_df.mapInArrow(
                    partial(_build_inverted_index, shard_bytes), INDEX_SCHEMA
                )
            )
        )

    def documents(self) -> DataFrame:
        """Return ``doc_id`` and ``n_words`` for every indexed document."""
        return self.rows.where(col("doc_id").isNotNull()).select(
            "doc_id", col("n_words").cast("long")
        )

    def search(
        self,
        items: DataFrame,
        ngram_size: int,
        slop: int = 0,
        block_words: int = 1 << 18,
    ) -> DataFrame:
        """Return ``doc_id``, ``item_id`` and the word range ``start`` to ``end`` for each match of an item's n-grams.

        An n-gram is ``ngram_size`` consecutive words of an item's ``text``, or the whole text if it is shorter. With a
        ``slop`` of 0 it must match as an exact phrase; otherwise in order, with at most ``slop`` intervening words.
        Overlapping or adjacent matches of an item are merged into one range. Items are deduplicated.

        Items are hash-partitioned into blocks of about ``block_words`` words. Each block is cogrouped with every shard,
        using only the postings for that block's terms, so a task holds at most one shard and one block at a time.
        """
        words = regexp_extract_all(
            translate(text_or_empty(), LETTERS.upper(), LETTERS), lit(WORD_PATTERN), 0
        )
        queries_df = items.select(
            "item_id", words.cast("array<binary>").alias("words")
        ).where(size("words") > 0)
        queries_df = stored(
            queries_df.distinct().withColumn("item", monotonically_increasing_id())
        )
        num_blocks = max(
            1,
            math.ceil(
                (queries_df.agg(F.sum(size("words"))).first()[0] or 0) / block_words
            ),
        )
        query_blocks_df = queries_df.select(
            "item", "words", pmod(F.hash("item"), lit(num_blocks)).alias("block")
        )
        terms_df = stored(
            query_blocks_df.select(explode("words").alias("term"), "block").distinct()
        )
        block_ids = explode(sequence(lit(0), lit(num_blocks - 1)))
        doc_ranges_df = (
            self.rows.where(col("doc_id").isNotNull())
            .drop("term", "gaps")
            .withColumn("block", block_ids)
        )
        postings_df = self.rows.select("shard", "term", "gaps").join(terms_df, "term")
        index_rows_df = postings_df.unionByName(doc_ranges_df, allowMissingColumns=True)
        group_keys = ["shard", "block"]
        # A shard's id is its first doc_id, so this filter leaves one row per (shard, block) pair.
        shard_blocks_df = (
            doc_ranges_df.where(col("doc_id") == col("shard"))
            .select("doc_id", "block")
            .toDF(*group_keys)
        )
        cogrouped = index_rows_df.groupBy(group_keys).cogroup(
            fan_out_join(shard_blocks_df, query_blocks_df, ["block"]).groupBy(
                group_keys
            )
        )
        schema = "doc_id long, item long, start int, end int"
        matches_df = cogrouped.applyInArrow(
            lambda shard, block: _search_shard(shard, block, ngram_size, slop), schema
        )
        return matches_df.join(queries_df.select("item", "item_id"), "item").select(
            "doc_id", "item_id", "start", "end"
        )


def _build_inverted_index(
    shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build one shard per batch of about ``shard_bytes`` of text, using its first ``doc_id`` as the shard id."""
    column_types = dict(
        term=pa.binary(),
        gaps=pa.binary(),
        doc_id=pa.int64(),
        first_word=pa.int32(),
        n_words=pa.int32(),
    )

    def make_batch(
        shard_id: pa.Scalar, num_rows: int, **columns: pa.Array | np.ndarray
    ) -> pa.RecordBatch:
        null_columns = {
            name: pa.nulls(num_rows, dtype) for name, dtype in column_types.items()
        }
        return pa.record_batch(
            {"shard": pa.repeat(shard_id, num_rows), **null_columns, **columns}
        )

    for batch, texts in split_text_batches(batches, shard_bytes):
        starts, ends, offsets = texts.words(IS_WORD_BYTE)
        word_bytes = LOWER_CASE[texts.data[IS_WORD_BYTE[texts.data]]]
        words = to_binary_array(
            word_bytes, lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        term_ids = words.indices.to_numpy().astype(np.int64)
        positions = np.sort(
            term_ids << POSITION_BITS | np.arange(len(term_ids))
        ).astype("<i4")
        posting_offsets = lengths_to_offsets(np.bincount(term_ids))
        gaps = np.diff(positions, prepend=np.int32(0))
        gaps[posting_offsets[:-1]] = positions[posting_offsets[:-1]]
        doc_ids = batch["doc_id"]
        offsets = offsets.astype(np.int32)
        yield make_batch(
            doc_ids[0],
            len(doc_ids),
            doc_id=doc_ids,
            first_word=offsets[:-1],
            n_words=np.diff(offsets),
        )
        yield make_batch(
            doc_ids[0],
            len(posting_offsets) - 1,
            term=words.dictionary,
            gaps=to_binary_array(gaps.view(np.uint8), 4 * posting_offsets),
        )


def _search_shard(
    rows: pa.Table, items: pa.Table, ngram_size: int, slop: int
) -> pa.Table:
    has_postings = rows["term"].null_count < len(rows)
    matches = _Shard(rows).search(items, ngram_size, slop) if has_postings else []
    return pa.concat_tables([MATCH_SCHEMA.empty_table(), *matches])


class _Shard:
    """One shard's postings for a subset of terms, stored as a sorted array of bit-packed (term id, position) keys."""

    def __init__(self, rows: pa.Table) -> None:
        postings = rows.filter(rows["term"].is_valid())
        documents = rows.filter(pc.greater(rows["n_words"], 0)).sort_by("first_word")
        self.terms = postings["term"].combine_chunks()
        self.ids = documents["doc_id"].to_numpy()
        self.first_words = documents["first_word"].to_numpy()
        gaps = TextBuffer(postings["gaps"])
        self.lists = gaps.offsets // 4
        self.frequencies = gaps.lengths // 4
        prefix_sums = lengths_to_offsets(gaps.data.view("<i4"))
        base_keys = (np.arange(len(postings)) << POSITION_BITS) - prefix_sums[
            self.lists[:-1]
        ]
        # Append a sentinel larger than any key so that binary searches stay in bounds.
        self.keys = np.append(
            prefix_sums[1:] + np.repeat(base_keys, self.frequencies),
            np.iinfo(np.int64).max,
        )

    def search(self, items: pa.Table, ngram_size: int, slop: int) -> Iterator[pa.Table]:
        words = items["words"].combine_chunks()
        lengths = words.value_lengths().to_numpy()
        term_ids = (
            pc.index_in(words.flatten(), self.terms)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        phrase_lengths = np.minimum(lengths, ngram_size)
        for phrase_length in np.unique(phrase_lengths):
            item_idx, offset = expand_counts(
                np.where(
                    phrase_lengths == phrase_length, lengths - phrase_length + 1, 0
                )
            )
            phrases = term_ids[
                (lengths_to_offsets(lengths)[item_idx] + offset)[:, None]
                + np.arange(phrase_length)
            ]
            has_all_terms = (phrases >= 0).all(axis=1)
            item_idx = item_idx[has_all_terms]
            phrases = phrases[has_all_terms]
            for batch_slice in slice_by_weight(
                self.frequencies[phrases].min(axis=1) * (slop + 1), CANDIDATES_PER_BATCH
            ):
                phrase_idx, first, last = self._occurrences(phrases[batch_slice], slop)
                yield self._ranges(
                    items["item"].to_numpy()[item_idx[batch_slice][phrase_idx]],
                    first,
                    last,
                )

    def _next(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one, or a value above all positions if none exists."""
        base_keys = term_ids << POSITION_BITS
        return self.keys[np.searchsorted(self.keys, base_keys + positions)] - base_keys

    def _occurrences(
        self, phrases: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the phrase index, first position and last position of every match of the equal-length ``phrases``.

        Candidate starts are the rarest term's positions minus its offset in the phrase. They are then filtered against
        the posting lists of the other terms, rarest first.
        """
        rarity_order = np.argsort(self.frequencies[phrases], axis=1)
        rarest_terms = phrases[np.arange(len(phrases)), rarity_order[:, 0]]
        phrase_idx, candidate_idx = expand_counts(
            self.frequencies[rarest_terms] * (slop + 1)
        )
        posting_idx, shift = np.divmod(candidate_idx, slop + 1)
        first = (
            self.keys[self.lists[rarest_terms[phrase_idx]] + posting_idx]
            % (1 << POSITION_BITS)
            - rarity_order[phrase_idx, 0]
            - shift
        )
        phrase_idx = phrase_idx[first >= 0]
        first = first[first >= 0]
        for offsets in rarity_order.T[1:]:
            expected_pos = first + offsets[phrase_idx]
            is_within_slop = (
                self._next(phrases[phrase_idx, offsets[phrase_idx]], expected_pos)
                <= expected_pos + slop
            )
            phrase_idx = phrase_idx[is_within_slop]
            first = first[is_within_slop]
        # Terms within the slop may still be out of order, so verify the remaining candidates from left to right.
        last = first - 1
        for offset, term_ids in enumerate(phrases.T):
            last = self._next(term_ids[phrase_idx], last + 1)
            is_match = last <= first + (offset + slop if offset else 0)
            phrase_idx = phrase_idx[is_match]
            first = first[is_match]
            last = last[is_match]
        return phrase_idx, first, last

    def _ranges(
        self, item_keys: np.ndarray, first: np.ndarray, last: np.ndarray
    ) -> pa.Table:
        """Drop matches that cross a document boundary, and merge each item's overlapping or adjacent matches."""
        doc_idx = np.searchsorted(self.first_words, first, "right") - 1
        valid_idx = np.flatnonzero(
            doc_idx == np.searchsorted(self.first_words, last, "right") - 1
        )
        by_first, by_last = (
            valid_idx[np.lexsort((bound[valid_idx], item_keys[valid_idx]))]
            for bound in (first, last)
        )
        item_keys, doc_idx, first, last = (
            item_keys[by_first],
            doc_idx[by_first],
            first[by_first],
            last[by_last],
        )
        is_start = (
            changes(item_keys) | changes(doc_idx) | (first > np.roll(last, 1) + 1)
        )
        doc_offsets = self.first_words[doc_idx[is_start]]
        columns = [
            self.ids[doc_idx[is_start]],
            item_keys[is_start],
            first[is_start] - doc_offsets,
            last[np.roll(is_start, -1)] + 1 - doc_offsets,
        ]
        return pa.table(columns, schema=MATCH_SCHEMA)
