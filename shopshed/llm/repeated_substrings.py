"""Deduplicate long byte substrings across a corpus using partitioned suffix arrays.

A corpus-wide suffix array does not fit on one machine. Suffixes that share their first ``length`` bytes have the same
anchor, so each anchor's suffixes can be sorted independently. An anchor that occurs only once cannot have a match,
and its bytes are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    lit,
    pmod,
    substring,
    when,
    xxhash64,
)

from shopshed.llm.arrays import (
    TextBuffer,
    to_binary_array,
    changes,
    slice_by_weight,
    split_text_batches,
)
from shopshed.llm.corpus import select_document_texts, stored
from shopshed.llm.spans import map_span_gaps, covered_length, merge_spans, with_spans
from shopshed.llm.suffix_arrays import (
    Segments,
    segment_by_anchor,
    longest_previous_factors,
    extract_segment_suffixes,
)
from shopshed.partitioning import prepare_for_skew_join, repartition_if_small

PORTION_BYTES = 8 << 20
# Small groups are sorted together in batches of roughly this many segments.
SEGMENTS_PER_BATCH = 128
# Ranges with non-null bytes are candidates still to be checked; ranges with null bytes are confirmed duplicates.
RANGE_SCHEMA = "doc_id long, start int, end int, bytes binary"


def remove_repeated_substrings(
    documents: DataFrame, length: int = 100, slice_segments: int = 4_096
) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that also occurs earlier in the corpus.

    Earlier means a lower ``doc_id``, or a lower offset in the same document, so the first occurrence is kept. Matches
    may overlap, never cross documents, and are found by comparing bytes of the original input. Returns ``doc_id``,
    ``n_bytes``, ``n_removed``, the removed ``spans``, and the ``kept`` bytes. A span may split a multi-byte character.

    Null text is treated as empty, and texts shorter than ``length`` bytes are left unchanged. Rows with a null id are
    dropped, and rows with the same id count as one document. Empty input produces no rows.

    An anchor with more than ``slice_segments`` segments is salted into slices that are sorted separately. The first
    occurrences from each slice are then compared in a second sort keyed by their bytes, with at most one row per slice
    for each substring.
    """
    if length < 8:
        raise ValueError("length must be at least 8 bytes")
    texts = select_document_texts(documents).withColumn(
        "text", col("text").cast("binary")
    )
    segments = _attach_segment_bytes(
        _split_skewed_anchors(_find_repeated_segments(texts, length), slice_segments),
        texts,
        length,
    )
    first_pass = _find_duplicate_ranges(segments, length)
    group_key = when(col("bytes").isNull(), F.hash("doc_id")).otherwise(F.hash("bytes"))
    duplicates = _find_duplicate_ranges(
        first_pass.withColumns({"group": group_key, "is_slice": lit(False)}), length
    )
    n_bytes = F.length("text")
    # array_join only accepts strings, and casting between binary and string preserves the bytes.
    retained_parts = map_span_gaps(
        n_bytes, lambda start, count: substring("text", start, count).cast("string")
    )
    return with_spans(texts, merge_spans(duplicates)).select(
        "doc_id",
        n_bytes.cast("long").alias("n_bytes"),
        covered_length().alias("n_removed"),
        "spans",
        array_join(retained_parts, "").cast("binary").alias("kept"),
    )


def _find_repeated_segments(texts: DataFrame, length: int) -> DataFrame:
    """Return ``doc_id``, ``start``, ``windows`` and ``anchor`` for segments whose anchor occurs more than once.

    The returned anchors are hashed to 32 bits. This is safe because colliding anchors are just sorted together.
    """
    schema = "doc_id long, start int, windows int, anchor long, rank int"
    segments = repartition_if_small(texts).mapInArrow(
        partial(_split_at_anchors, length), schema
    )
    # Avoid hot keys: only an anchor's first segment per batch is keyed by anchor alone; the rest are salted by rank.
    anchor_window = Window.partitionBy("anchor", when(col("rank") > 1, col("rank")))
    with_counts = segments.withColumn("portions", F.count("*").over(anchor_window))
    repeated = with_counts.where((col("rank") > 0) | (col("portions") > 1))
    return stored(
        repeated.select("doc_id", "start", "windows", F.hash("anchor").alias("anchor"))
    )


def _split_at_anchors(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Segment texts by anchor. ``rank`` numbers segments whose anchor repeats in their batch, and is 0 otherwise."""
    for batch, texts in split_text_batches(batches, PORTION_BYTES):
        blocks = list(segment_by_anchor(texts, length))
        if not blocks:
            continue
        segments = Segments(*map(np.concatenate, zip(*blocks)))
        order = np.argsort(segments.anchor)
        is_first = changes(segments.anchor[order])
        indices = np.arange(len(order))
        rank = indices - np.maximum.accumulate(indices * is_first) + 1
        rank[is_first & np.roll(is_first, -1) & ~segments.has_anchor_twice[order]] = 0
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(segments.text[order]),
                "start": segments.start[order].astype(np.int32),
                "windows": segments.windows[order].astype(np.int32),
                "anchor": segments.anchor[order],
                "rank": rank.astype(np.int32),
            }
        )


def _split_skewed_anchors(segments: DataFrame, slice_segments: int) -> DataFrame:
    """Replace each anchor with a ``group`` partition key, salting skewed anchors into multiple slices."""
    counts = segments.groupBy("anchor").agg(
        ceil(F.count("*") / slice_segments).alias("slices")
    )
    salted_key = F.hash("anchor", pmod(xxhash64("doc_id", "start"), col("slices")))
    return segments.join(
        prepare_for_skew_join(stored(counts.where(col("slices") > 1))), "anchor", "left"
    ).select(
        "doc_id",
        "start",
        "windows",
        salted_key.alias("group"),
        col("slices").isNotNull().alias("is_slice"),
    )


def _attach_segment_bytes(
    segments: DataFrame, texts: DataFrame, length: int
) -> DataFrame:
    """Attach each segment's bytes. Spark reuses this shuffle of the texts by id for the final span removal."""
    n_bytes = col("windows") + (length - 1)
    return texts.join(segments.hint("shuffle_hash"), "doc_id").select(
        "doc_id",
        "start",
        lit(None).cast("int").alias("end"),
        substring("text", col("start") + 1, n_bytes).alias("bytes"),
        "group",
        "is_slice",
    )


def _find_duplicate_ranges(ranges: DataFrame, length: int) -> DataFrame:
    return (
        ranges.repartition("group")
        .sortWithinPartitions("group")
        .mapInArrow(partial(_find_duplicates_in_partition, length), RANGE_SCHEMA)
    )


def _find_duplicates_in_partition(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        yield batch.filter(batch["bytes"].is_null()).select(
            ["doc_id", "start", "end", "bytes"]
        )
        rows = pa.concat_batches([*pending, batch.filter(batch["bytes"].is_valid())])
        starts = np.flatnonzero(changes(rows["group"].to_numpy()))
        for groups in slice_by_weight(np.diff(starts), SEGMENTS_PER_BATCH):
            yield from _find_duplicates_in_groups(
                rows[starts[groups.start] : starts[groups.stop]], length
            )
        pending = [rows[start:] for start in starts[-1:]]
    for rows in pending:
        yield from _find_duplicates_in_groups(rows, length)


def _find_duplicates_in_groups(
    rows: pa.RecordBatch, length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate ranges within these groups, then the substrings that must be checked across slices."""
    rows = rows.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    segments = TextBuffer(rows["bytes"])
    segment, offset, suffixes = extract_segment_suffixes(segments, length)
    is_duplicate = (
        longest_previous_factors(suffixes, segments.lengths[segment] - offset) >= length
    )
    start = (rows["start"].to_numpy()[segment] + offset).astype(np.int32)

    def build_ranges(
        first: np.ndarray, last: np.ndarray, content: pa.Array
    ) -> pa.RecordBatch:
        doc_id = rows["doc_id"].take(segment[first])
        return pa.record_batch(
            {
                "doc_id": doc_id,
                "start": start[first],
                "end": start[last] + length,
                "bytes": content,
            }
        )

    is_run_start = changes(is_duplicate) | (offset == 0)
    first = np.flatnonzero(is_duplicate & is_run_start)
    last = np.flatnonzero(is_duplicate & np.roll(is_run_start, -1))
    yield build_ranges(first, last, pa.nulls(len(first), pa.binary()))
    candidates = np.flatnonzero(
        ~is_duplicate & rows["is_slice"].to_numpy(zero_copy_only=False)[segment]
    )
    if len(candidates):
        substrings = to_binary_array(
            suffixes[candidates, :length].ravel(),
            np.arange(len(candidates) + 1) * length,
        )
        yield build_ranges(candidates, candidates, substrings)
