"""Cached token counting, so that each distinct text is encoded only once per tokenizer."""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator
from functools import partial
from importlib.metadata import version
from pathlib import Path
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import make_valid_utf8, octet_length, sha2, unhex

from shopshed.llm.arrays import (
    TextBuffer,
    to_binary_array,
    lengths_to_offsets,
    slice_by_weight,
    split_text_batches,
)
from shopshed.llm.corpus import stored, text_or_empty
from shopshed.partitioning import prepare_for_skew_join
from shopshed.session import small_frame
from shopshed.sources import folders

if TYPE_CHECKING:
    from tokenizers import Tokenizer

LIBRARY_BY_EXTENSION = {".json": "tokenizers", ".model": "sentencepiece"}
TOKEN_COUNT_SCHEMA = "digest binary, n_tokens long"
# Bytes of text per word-deduplication batch, and per call to the tokenizer library.
PORTION_BYTES, ENCODE_BYTES = 16 << 20, 128 << 10


def count_tokens(
    documents: DataFrame, tokenizer_path: str, cache_dir: str
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per text, without added special tokens, padding or truncation.

    ``tokenizer_path`` points to a ``tokenizers`` .json or a ``sentencepiece`` .model file on the driver.
    Counts are cached in ``cache_dir``, keyed by the SHA-256 of the normalised text and the tokenizer fingerprint.
    Only distinct cache misses are encoded and appended. It is safe for two runs to append the same text.
    Normalisation replaces null with an empty string and invalid UTF-8 with U+FFFD; anything more would change the
    counts.

    Each input row produces one output row, even if its id is null or duplicated.
    """
    spark = documents.sparkSession
    library = LIBRARY_BY_EXTENSION[Path(tokenizer_path).suffix]
    definition = Path(tokenizer_path).read_bytes()
    cache_path = f"{cache_dir}/tokenizer={fingerprint_tokenizer(library, definition)}"
    texts = documents.select("doc_id", make_valid_utf8(text_or_empty()).alias("text"))
    texts = texts.withColumn("digest", unhex(sha2("text", 256)))
    doc_digests = stored(
        texts.select(
            "doc_id", "digest", octet_length("text").cast("long").alias("n_bytes")
        )
    )
    cache_misses = stored(
        doc_digests.select("digest")
        .distinct()
        .join(_read_cached_counts(spark, cache_path), "digest", "left_anti")
    )
    if not cache_misses.isEmpty():
        broadcast_definition = spark.sparkContext.broadcast(definition)

        def count_batch_tokens(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            token_counter = None
            for batch, _ in split_text_batches(batches, PORTION_BYTES):
                token_counter = token_counter or build_token_counter(
                    library, broadcast_definition.value
                )
                yield pa.record_batch(
                    {
                        "digest": batch["digest"],
                        "n_tokens": token_counter(batch["text"]),
                    }
                )

        # Duplicates are dropped map-side. If misses are few, Spark broadcasts them and shuffles only their texts.
        uncached_texts = (
            texts.select("digest", "text")
            .dropDuplicates(["digest"])
            .join(cache_misses, "digest", "left_semi")
        )
        uncached_texts.mapInArrow(count_batch_tokens, TOKEN_COUNT_SCHEMA).write.mode(
            "append"
        ).parquet(cache_path)
    return doc_digests.join(
        prepare_for_skew_join(_read_cached_counts(spark, cache_path)), "digest"
    ).select("doc_id", "n_bytes", "n_tokens")


def fingerprint_tokenizer(library: str, definition: bytes) -> str:
    """Return a SHA-256 fingerprint of the tokenizer file's contents and its library's name and version."""
    return hashlib.sha256(
        f"{library} {version(library)}\n".encode() + definition
    ).hexdigest()


def build_token_counter(
    library: str, definition: bytes
) -> Callable[[pa.Array], np.ndarray]:
    """Build a function that counts tokens per text in an Arrow array. It uses one thread, as a task has one core."""
    if library == "sentencepiece":
        from sentencepiece import SentencePieceProcessor

        return partial(
            _count_by_full_text,
            partial(
                SentencePieceProcessor(model_proto=definition).encode, num_threads=1
            ),
        )
    from tokenizers import Tokenizer

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    count = partial(
        _count_by_full_text,
        partial(tokenizer.encode_batch_fast, add_special_tokens=False),
    )
    return partial(_count_by_words, count) if _never_spans_words(tokenizer) else count


def _read_cached_counts(spark: SparkSession, cache_path: str) -> DataFrame:
    if not folders.exists(spark, cache_path):
        return small_frame(spark, [], TOKEN_COUNT_SCHEMA)
    return (
        spark.read.schema(TOKEN_COUNT_SCHEMA)
        .parquet(cache_path)
        .groupBy("digest")
        .agg(F.max("n_tokens").alias("n_tokens"))
    )


def _count_by_full_text(
    encode: Callable[[list[str]], list], texts: pa.Array
) -> np.ndarray:
    counts = np.zeros(len(texts), np.int64)
    for batch_slice in slice_by_weight(TextBuffer(texts).lengths + 1, ENCODE_BYTES):
        counts[batch_slice] = [
            len(tokens) for tokens in encode(texts[batch_slice].to_pylist())
        ]
    return counts


def _never_spans_words(tokenizer: Tokenizer) -> bool:
    """Return whether tokens always split between a visible character and a space, as with the usual ByteLevel regex."""
    pre_tokenizer_config = (
        json.loads(tokenizer.pre_tokenizer.__getstate__())
        if tokenizer.pre_tokenizer
        else {}
    )
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and pre_tokenizer_config.get("type") == "ByteLevel"
        and pre_tokenizer_config["use_regex"]
        and not pre_tokenizer_config["add_prefix_space"]
        and not any(" " in token.content or token.rstrip for token in added_tokens)
    )


def _count_by_words(
    count: Callable[[pa.Array], np.ndarray], column: pa.Array
) -> np.ndarray:
    """Count tokens by splitting texts at guaranteed token boundaries and encoding each distinct word once."""
    texts = TextBuffer(column)
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    prev_bytes = texts.data[:-1]
    next_bytes = texts.data[1:]
    is_boundary[1:-1] = (
        (next_bytes == ord(" ")) & (prev_bytes > ord(" ")) & (prev_bytes <= ord("~"))
    )
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = to_binary_array(texts.data, boundaries).dictionary_encode()
    counts = count(words.dictionary.cast(pa.string()))[words.indices.to_numpy()]
    return np.diff(
        lengths_to_offsets(counts)[np.searchsorted(boundaries, texts.offsets)]
    )
