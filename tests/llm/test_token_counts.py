from __future__ import annotations

import os
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shopshed.llm import jobs
from shopshed.llm.token_counts import count_tokens, build_token_counter
from tests.llm.support import documents, random_text, read_sample_table
from tests.support import sort_rows, sample_dir, sorted_tuples

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "\0",
    "'",
    "s",
    "the",
    "é",
    "漢",
    "12",
    "!",
    "<|endoftext|>",
    "<|",
]


def tokenizer_path(name: str = jobs.DEFAULT_TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def library_encoder(name: str = jobs.DEFAULT_TOKENIZER_FILE):
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=tokenizer_path(name)).encode
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def word_counter():
    return build_token_counter("tokenizers", Path(tokenizer_path()).read_bytes())


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1, max_size=4
    )
)
def test_per_word_counts_match_full_text_encoding(texts):
    assert word_counter()(pa.array(texts)).tolist() == [
        len(library_encoder()(text)) for text in texts
    ]


@pytest.mark.parametrize(
    "name", [jobs.DEFAULT_TOKENIZER_FILE, "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_handles_edge_case_rows(spark, tmp_path, name):
    texts = [
        "one  two",
        None,
        "",
        "one  two",
        "a<|endoftext|> b",
        random_text(0, 60_000),
    ]
    corpus = documents(spark, texts, odd_ids=True)
    assert (
        count_tokens(corpus.limit(0), tokenizer_path(name), str(tmp_path)).count() == 0
    )
    rows = [
        (doc_id, text or "")
        for doc_id, text in [*enumerate(texts), (0, texts[0]), (None, texts[0])]
    ]
    expected = [
        (doc_id, len(text.encode()), len(library_encoder(name)(text)))
        for doc_id, text in rows
    ]
    assert sorted_tuples(
        count_tokens(corpus, tokenizer_path(name), str(tmp_path))
    ) == sort_rows(expected)


def test_cache_appends_only_distinct_misses_per_tokenizer(spark, tmp_path):
    def run_and_get_cache_size(texts, name=jobs.DEFAULT_TOKENIZER_FILE):
        counts_df = count_tokens(
            documents(spark, texts), tokenizer_path(name), str(tmp_path)
        )
        assert sorted_tuples(counts_df, "doc_id", "n_tokens") == [
            (n, len(library_encoder(name)(t))) for n, t in enumerate(texts)
        ]
        return len(pq.read_table(tmp_path))

    assert run_and_get_cache_size(["a b", "c", "a b"]) == 2
    assert run_and_get_cache_size(["c", "a b"]) == 2
    assert run_and_get_cache_size(["c", "d e f", "d e f"]) == 3
    assert run_and_get_cache_size(["c"], "piece_bpe_32k.model") == 4


def test_job_counts_tokens_on_sample_data(spark):
    rows = read_sample_table("documents", "sf0.001").to_pylist()
    counts = [len(library_encoder()(row["text"])) for row in rows]
    expected = [
        (row["doc_id"], len(row["text"].encode()), count, count > 1024)
        for row, count in zip(rows, counts)
    ]
    assert sorted_tuples(jobs.token_counts(spark, sample_dir("sf0.001"))) == sort_rows(
        expected
    )
