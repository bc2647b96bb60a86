"""Pack documents into training sequences using harmonic bin packing (Lee and Lee, 1985).

A piece is in size class k if k pieces of its length fit in a sequence but k + 1 do not. A full sequence of that class
holds exactly k pieces, so a piece's rank within its class determines its sequence and workers need no coordination.

Each piece gets a slot of 1/k of the sequence, and unused space becomes padding. Documents are therefore split into
pieces that fit their slots, within the caller's padding tolerance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    floor,
    lit,
    make_valid_utf8,
    pmod,
    repeat,
    row_number,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from shopshed.llm.arrays import (
    to_binary_array,
    expand_counts,
    lengths_to_offsets,
    split_text_batches,
)
from shopshed.llm.corpus import select_document_texts, stored
from shopshed.llm.token_ids import Encoder
from shopshed.partitioning import get_max_parallelism
from shopshed.session import small_frame

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
TOKEN_ID_DTYPE = np.dtype("<u4")
# Bytes of text a task encodes per batch, and the target maximum pieces of one size class ranked per hash bucket.
PORTION_BYTES, LANE_PIECES = 4 << 20, 100_000


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    max_seq_len: int = 2_048,
    max_padding_ratio: float = 0.02,
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split it into pieces for sequences of ``max_seq_len`` tokens.

    Each piece has a ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens`` tokens, and its
    ``ids`` as little-endian uint32 values. A document is split until its padding is at most ``max_padding_ratio`` of
    its length; at 1, only documents longer than a sequence are split. ``tokenizer_path`` is a ``tokenizers`` .json file
    on the driver.

    Null or empty text yields only the EOS token, and text is never truncated. Rows with a null id are dropped, the rest
    are deduplicated by id, and empty input yields no pieces. Only the id and text columns are read.
    """
    if max_seq_len < 1 or not max_padding_ratio >= 0:
        raise ValueError("the capacity must be positive, and the padding not negative")
    # Workers reuse a broadcast value across tasks, which also preserves the encoder and its word cache.
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_bytes()}
    )
    batch_bytes = PORTION_BYTES

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if "encoder" not in tokenizer_broadcast.value:
            tokenizer_broadcast.value["encoder"] = Encoder(
                tokenizer_broadcast.value["definition"]
            )
        for batch, _ in split_text_batches(batches, batch_bytes):
            ids, offsets = tokenizer_broadcast.value["encoder"].encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_id).astype(TOKEN_ID_DTYPE, copy=False)
            doc_lengths = np.diff(offsets) + 1
            doc_idx, piece_lengths = compute_piece_lengths(
                doc_lengths, max_seq_len, max_padding_ratio
            )
            piece_offsets = lengths_to_offsets(piece_lengths)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "start": piece_offsets[:-1]
                    - lengths_to_offsets(doc_lengths)[doc_idx],
                    "length": piece_lengths,
                    "doc_tokens": doc_lengths[doc_idx],
                    "ids": to_binary_array(
                        ids.view(np.uint8), piece_offsets * TOKEN_ID_DTYPE.itemsize
                    ),
                }
            )

    return (
        select_document_texts(documents)
        .withColumn("text", make_valid_utf8("text"))
        .mapInArrow(tokenize_partition, PIECE_SCHEMA)
    )


def compute_piece_lengths(
    doc_lengths: np.ndarray, max_seq_len: int, max_padding_ratio: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and length of each piece, in document order.

    A remainder that would need too much padding is split to fill the next smaller slot.
    """
    doc_indices = [expand_counts(doc_lengths // max_seq_len)[0]]
    piece_lengths = [np.full(len(doc_indices[0]), max_seq_len)]
    pending = np.flatnonzero(doc_lengths % max_seq_len)
    remaining = doc_lengths[pending] % max_seq_len
    while len(pending):
        slots = max_seq_len // remaining
        lengths = np.where(
            max_seq_len // slots - remaining
            <= max_padding_ratio * doc_lengths[pending],
            remaining,
            max_seq_len // (slots + 1),
        )
        doc_indices.append(pending)
        piece_lengths.append(lengths)
        pending = pending[lengths < remaining]
        remaining = (remaining - lengths)[lengths < remaining]
    order = np.argsort(np.concatenate(doc_indices), kind="stable")
    return np.concatenate(doc_indices)[order], np.concatenate(piece_lengths)[order]


def pack_pieces(pieces_df: DataFrame, max_seq_len: int = 2_048) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence, both zero-based and without gaps.

    Pieces are keyed by ``doc_id`` and ``start``, and must have a ``length`` from 1 to ``max_seq_len``. Existing
    ``sequence_id`` and ``offset`` columns are replaced; all others are preserved. Pieces in a size class are assigned
    by hash, so the result is deterministic and each sequence mixes unrelated documents.
    """
    spark = pieces_df.sparkSession
    pieces_df = stored(pieces_df.drop("sequence_id", "offset"))
    slots = when(
        col("length").between(1, max_seq_len), floor(max_seq_len / col("length"))
    ).alias("slots")
    # Safe to collect: there are at most 2 * sqrt(max_seq_len) size classes.
    class_counts = dict(pieces_df.groupBy(slots).count().collect())
    if None in class_counts:
        raise ValueError(f"every piece must have a length from 1 to {max_seq_len}")
    num_buckets = max(
        get_max_parallelism(spark),
        math.ceil(max(class_counts.values(), default=0) / LANE_PIECES),
    )
    piece_hash = xxhash64("doc_id", "start")
    bucketed_df = pieces_df.select(
        struct("*").alias("piece"),
        slots,
        piece_hash.alias("draw"),
        pmod(piece_hash, num_buckets).alias("lane"),
    )

    bucket_offset = F.sum("count").over(
        Window.partitionBy("slots").orderBy("lane")
    ) - col("count")
    bucket_offsets_df = (
        bucketed_df.groupBy("slots", "lane")
        .count()
        .select("slots", "lane", bucket_offset.alias("lane_start"))
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("slots", "lane").orderBy(
            "draw", "piece.doc_id", "piece.start"
        )
    )
    layout_df = small_frame(
        spark,
        plan_size_class_layout(class_counts, max_seq_len),
        "slots long, first long, full long, last long",
    )
    sequence_idx = expr("(lane_start + in_lane - 1) div slots")
    sequence_window = Window.partitionBy("sequence_id").orderBy(
        "piece.doc_id", "piece.start"
    )
    return (
        bucketed_df.withColumn("in_lane", rank_in_bucket)
        .join(bucket_offsets_df, ["slots", "lane"])
        .join(broadcast(layout_df), "slots")
        .withColumn(
            "sequence_id",
            when(sequence_idx < col("full"), col("first") + sequence_idx).otherwise(
                col("last")
            ),
        )
        .select(
            "piece.*",
            "sequence_id",
            (F.sum("piece.length").over(sequence_window) - col("piece.length")).alias(
                "offset"
            ),
        )
    )


def plan_size_class_layout(
    class_counts: dict[int, int], max_seq_len: int
) -> list[tuple[int, int, int, int | None]]:
    """Return (size class, first sequence id, full sequence count, remainder sequence id) for each size class.

    Remainders are packed first-fit decreasing, so size classes share a sequence when their slots fit together.
    """
    full_counts = {
        slots: count // slots for slots, count in sorted(class_counts.items())
    }
    first_ids = lengths_to_offsets([*full_counts.values()]).tolist()
    remainders = sorted(
        (
            (count % slots * (max_seq_len // slots), slots)
            for slots, count in class_counts.items()
        ),
        reverse=True,
    )
    free_space = [max_seq_len] * len(remainders)
    remainder_ids = {}
    for required, slots in remainders:
        if required:
            bin_idx = next(
                i for i, available in enumerate(free_space) if available >= required
            )
            free_space[bin_idx] -= required
            remainder_ids[slots] = first_ids[-1] + bin_idx
    return [
        (slots, first_id, count, remainder_ids.get(slots))
        for (slots, count), first_id in zip(full_counts.items(), first_ids)
    ]


def build_training_sequences(
    packed_df: DataFrame, max_seq_len: int = 2_048, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with ``n_tokens``, padded ``ids``, and ``doc_ids`` with their ``offsets``.

    Sequences are padded to ``max_seq_len`` unless their length is a power of two, as those can be batched unpadded.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    pad_length = (
        when(bit_count("n_tokens") == 1, 0)
        .otherwise(max_seq_len - col("n_tokens"))
        .cast("int")
    )
    padding = unhex(
        repeat(lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes().hex()), pad_length)
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    return (
        packed_df.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces)
        .select(
            "sequence_id",
            "n_tokens",
            concat(ids, padding).alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
