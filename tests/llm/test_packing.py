from __future__ import annotations

import os
import zlib
from collections import defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shopshed.llm import jobs, packing
from shopshed.llm.packing import (
    compute_piece_lengths,
    pack_pieces,
    tokenize_into_pieces,
    build_training_sequences,
)
from shopshed.llm.token_ids import Encoder
from shopshed.session import small_frame
from tests.llm.support import documents, random_text, read_sample_table
from tests.support import sample_dir, sorted_tuples

WORDS, BYTES = (
    os.path.join(os.environ["TOKENIZER_DIR"], name)
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json")
)
TEXTS = [
    "It's 42,5%.",
    None,
    "",
    " \n",
    "same",
    "same",
    "a<|endoftext|>. B",
    ".é ΟΔΟΣ",
    random_text("long", 30_000),
]
TEXTS += [random_text(i, i * 7) for i in range(60)]
FRAGMENTS = [
    *"aZéÑßÿ×1 \t\n\xa0́.,!'|Σ😀\x0b\x1c",
    "'s",
    "word",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def reference_token_ids(path, texts):
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids + [1] for encoding in encodings]


def group_rows(rows, key_col, offset_col):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[offset_col]):
        groups[row[key_col]].append(row)
    for group in groups.values():
        assert [row[offset_col] for row in group] == [
            0,
            *accumulate(row["length"] for row in group[:-1]),
        ]
    return groups


def sequence_lengths(pieces, capacity):
    sequences = group_rows(pieces, "sequence_id", "offset")
    lengths = [
        sum(piece["length"] for piece in sequences[sequence_id])
        for sequence_id in range(len(sequences))
    ]
    assert all(0 < length <= capacity for length in lengths)
    return lengths


def test_wordwise_encoding_matches_reference_tokenizer():
    encoder = Encoder(Path(WORDS).read_bytes())
    reference_tokenizer = Tokenizer.from_file(WORDS)
    assert encoder.is_wordwise and not Encoder(Path(BYTES).read_bytes()).is_wordwise

    @settings(max_examples=500, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join)
        )
    )
    def assert_encodings_match(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == expected

    assert_encodings_match()


@pytest.mark.parametrize("path", [WORDS, BYTES])
def test_document_tokens_round_trip_through_packed_sequences(spark, monkeypatch, path):
    monkeypatch.setattr(packing, "PORTION_BYTES", 3_000)
    packed_df = pack_pieces(
        tokenize_into_pieces(documents(spark, TEXTS, odd_ids=True), path, 1, 100), 100
    )
    pieces = packed_df.toArrow().to_pylist()
    sequences = {
        row.sequence_id: row
        for row in build_training_sequences(packed_df, 100, pad_id=7).collect()
    }
    token_ids = {
        sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for sequence_id, row in sequences.items()
    }
    for sequence_id, length in enumerate(sequence_lengths(pieces, 100)):
        assert sequences[sequence_id].n_tokens == length
        assert token_ids[sequence_id][length:] == [7] * (
            0 if length.bit_count() == 1 else 100 - length
        )
    reconstructed = {
        doc_id: [
            token
            for p in doc_pieces
            for token in token_ids[p["sequence_id"]][
                p["offset"] : p["offset"] + p["length"]
            ]
        ]
        for doc_id, doc_pieces in group_rows(pieces, "doc_id", "start").items()
    }
    assert reconstructed == dict(enumerate(reference_token_ids(path, TEXTS)))
    assert all(
        piece["doc_tokens"] == len(reconstructed[piece["doc_id"]]) for piece in pieces
    )


def test_packing_fills_sequences_by_size_class_regardless_of_input_order(
    spark, monkeypatch
):
    monkeypatch.setattr(packing, "LANE_PIECES", 50)
    lengths = [30] * 1_000 + np.random.default_rng(1).integers(1, 101, 2_000).tolist()
    rows = [
        (doc_id, 0, length, "clash", "kept") for doc_id, length in enumerate(lengths)
    ]
    schema = "doc_id long, start long, length long, offset string, lane string"
    packed_df, repacked_df = (
        pack_pieces(small_frame(spark, input_rows, schema), 100)
        for input_rows in (rows, rows[::-1])
    )
    pieces = packed_df.toArrow().to_pylist()
    assert sorted_tuples(packed_df) == sorted_tuples(repacked_df) and {
        piece["lane"] for piece in pieces
    } == {"kept"}
    size_classes = [100 // length for length in lengths]
    num_full = sum(size_classes.count(slots) // slots for slots in set(size_classes))
    sequences = group_rows(pieces, "sequence_id", "offset")
    assert all(
        {100 // piece["length"] for piece in sequences[n]} == {len(sequences[n])}
        for n in range(num_full)
    )
    assert (
        num_full
        < len(sequence_lengths(pieces, 100))
        < num_full + len(set(size_classes))
    )


@pytest.mark.parametrize("max_padding", [0, 0.02, 1])
def test_splitting_respects_max_padding_per_document(max_padding):
    doc_sizes = np.arange(1, 7_000)
    doc_indices, lengths = compute_piece_lengths(doc_sizes, 2_048, max_padding)
    assert np.array_equal(np.bincount(doc_indices, lengths), doc_sizes)
    assert np.all(
        np.bincount(doc_indices, 2_048 // (2_048 // lengths) - lengths)
        <= max_padding * doc_sizes
    )
    assert max_padding < 1 or np.array_equal(
        np.bincount(doc_indices), -(-doc_sizes // 2_048)
    )


def test_packing_handles_empty_table_and_rejects_oversized_piece(spark):
    assert build_training_sequences(
        pack_pieces(tokenize_into_pieces(documents(spark, []), WORDS, 1))
    ).isEmpty()
    with pytest.raises(ValueError, match="length"):
        pack_pieces(
            small_frame(spark, [(1, 0, 2_049)], "doc_id long, start long, length long")
        )


def test_packing_plan_job_covers_all_tokens_with_low_padding(spark):
    pieces = jobs.packing_plan(spark, sample_dir("sf0.01")).toArrow().to_pylist()
    table = read_sample_table("documents")
    tokens_by_doc = dict(
        zip(
            table["doc_id"].to_pylist(),
            reference_token_ids(WORDS, table["text"].to_pylist()),
        )
    )
    for piece in pieces:
        piece_tokens = np.array(
            tokens_by_doc[piece["doc_id"]][piece["start"] :][: piece["length"]], "<u4"
        )
        assert (
            zlib.crc32(piece_tokens.tobytes()) == piece["ids_crc32"]
            and len(piece_tokens) == piece["length"]
        )
    lengths = sequence_lengths(pieces, 2_048)
    assert set(group_rows(pieces, "doc_id", "start")) == set(tokens_by_doc) and sum(
        lengths
    ) == sum(map(len, tokens_by_doc.values()))
    assert sum(lengths) > 0.98 * 2_048 * len(lengths)
