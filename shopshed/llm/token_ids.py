"""Encode full texts as token ids within a task. Where the tokenizer allows it, each distinct word is encoded once."""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Callable, Iterable
from functools import partial
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shopshed.llm.arrays import (
    TextBuffer,
    to_binary_array,
    flatten_list_array,
    to_list_array,
    lengths_to_offsets,
    slice_by_weight,
)

# Pipeline config of tokenizers that lowercase, drop whitespace and split letters from punctuation.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_NORMALISER_CONFIGS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_PRE_TOKENIZER_CONFIGS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# For a word of Latin-1 letters, that pipeline reduces to lowercasing and byte-level encoding.
PLAIN_WORD_PATTERN = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"
SPACES, STOPS = " \t\n\r", ".,;:!?"
IS_NON_WHITESPACE = ~np.isin(np.arange(256), list(SPACES.encode()))
IS_PUNCTUATION = np.isin(np.arange(256), list(STOPS.encode()))
IS_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
# In UTF-8, an accented Latin-1 letter is this lead byte followed by one continuation byte.
ACCENT_LEAD_BYTE = 0xC3
ENDS_ACCENTED_LETTER = np.array(
    [
        bytes([ACCENT_LEAD_BYTE, byte]).decode(errors="replace").isalpha()
        for byte in range(256)
    ]
)

# Bytes of text per call to the tokenizer library, and the size limit of each task's word cache.
ENCODE_BYTES, KNOWN_WORDS = 32 << 10, 1_000_000
ID_LIST_TYPE = pa.list_(pa.uint32())


class Encoder:
    """Single-threaded encoder that matches ``tokenizers`` without added special tokens, truncation or padding."""

    def __init__(self, definition: bytes) -> None:
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.is_wordwise = _splits_at_word_boundaries(json.loads(definition))
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], ID_LIST_TYPE)
        to_byte_level = ByteLevel(
            add_prefix_space=False, use_regex=False
        ).pre_tokenize_str
        self._spellings = {
            code: to_byte_level(chr(code))[0][0]
            for code in range(256)
            if chr(code).isalpha()
        }

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts, and the offsets that delimit each text."""
        if not self.is_wordwise:
            return flatten_list_array(_encode_in_batches(self._encode_texts, column))
        texts = TextBuffer(column)
        is_non_whitespace = IS_NON_WHITESPACE[texts.data]
        starts, ends, _ = texts.words(IS_NON_WHITESPACE)
        punctuation_idx = _find_punctuation_after_letters(texts)
        insert_idx = np.searchsorted(starts, punctuation_idx)
        starts = np.insert(starts, insert_idx, punctuation_idx)
        ends = np.insert(ends, insert_idx - 1, punctuation_idx)
        words = to_binary_array(
            texts.data[is_non_whitespace], lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        ids, offsets = flatten_list_array(
            self._recall(words.dictionary).take(words.indices)
        )
        return ids, offsets[np.searchsorted(starts, texts.offsets)]

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Look up the token ids of distinct words, encoding any cache misses.

        The cache keeps the first words seen, since they include the most frequent ones.
        """
        query_idx = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[query_idx[query_idx >= 0]] = np.flatnonzero(query_idx >= 0)
        miss_idx = np.flatnonzero(cache_idx < 0)
        new_words = words.take(miss_idx).cast(pa.string())
        is_plain = pc.match_substring_regex(new_words, PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        miss_idx = np.concatenate([miss_idx[is_plain], miss_idx[~is_plain]])
        cache_idx[miss_idx] = len(self._words) + np.arange(len(miss_idx))
        plain_ids = _encode_in_batches(
            self._encode_plain_words, new_words.filter(is_plain)
        )
        ids = pa.concat_arrays(
            [
                self._ids,
                plain_ids,
                _encode_in_batches(self._encode_texts, new_words.filter(~is_plain)),
            ]
        )
        if len(self._words) < KNOWN_WORDS:
            self._words, self._ids = (
                pa.concat_arrays([self._words, words.take(miss_idx)]),
                ids,
            )
        return ids.take(cache_idx)

    def _encode_texts(self, texts: list[str]) -> Iterable[Iterable[int]]:
        return (
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        )

    def _encode_plain_words(self, words: list[str]) -> Iterable[Iterable[int]]:
        """Encode Latin-1 words by calling the model directly, which takes a quarter of the full pipeline's time."""
        byte_level_words = " ".join(words).lower().translate(self._spellings).split()
        return map(
            partial(map, attrgetter("id")),
            map(self._tokenizer.model.tokenize, byte_level_words),
        )


def _encode_in_batches(
    encode: Callable[[list[str]], Iterable[Iterable[int]]], texts: pa.Array
) -> pa.ListArray:
    ids, offsets = array("I"), array("q", [0])
    for batch_slice in slice_by_weight(TextBuffer(texts).lengths + 1, ENCODE_BYTES):
        for encoded_text in encode(texts[batch_slice].to_pylist()):
            ids.extend(encoded_text)
            offsets.append(len(ids))
    return to_list_array(np.array(ids, np.uint32), np.array(offsets))


def _find_punctuation_after_letters(texts: TextBuffer) -> np.ndarray:
    """Return the byte positions of punctuation marks that directly follow a Latin-1 letter in the same text."""
    positions = np.flatnonzero(IS_PUNCTUATION[texts.data[2:]]) + 2
    lead_bytes = texts.data[positions - 2]
    prev_bytes = texts.data[positions - 1]
    follows_letter = IS_ASCII_LETTER[prev_bytes] | (
        (lead_bytes == ACCENT_LEAD_BYTE) & ENDS_ACCENTED_LETTER[prev_bytes]
    )
    return positions[follows_letter & ~np.isin(positions, texts.offsets)]


def _splits_at_word_boundaries(definition: dict) -> bool:
    """Return whether whitespace is dropped and no token spans whitespace or a letter-to-punctuation boundary."""
    added_tokens = [token["content"] for token in definition["added_tokens"]]
    return (
        (definition["normalizer"] or {}).get("normalizers") == WORD_NORMALISER_CONFIGS
        and (definition["pre_tokenizer"] or {}).get("pretokenizers")
        == WORD_PRE_TOKENIZER_CONFIGS
        and not definition["model"].get("dropout")
        and not any(
            token.isalpha() or set(token) & set(SPACES + STOPS)
            for token in added_tokens
        )
    )
