from __future__ import annotations

from pathlib import Path

from shopshed.llm.corpus import (
    sample_labelled_texts,
    deduplicate_by_id,
    bloom_prefilter,
    materialize_result,
    stored,
)
from shopshed.llm.spans import merge_spans
from shopshed.session import small_frame
from tests.llm.support import index_by_id, documents
from tests.support import sorted_tuples


def test_deduplicate_by_id_is_independent_of_input_order(spark):
    rows = [(1, "b"), (1, "a"), (2, None), (2, None), (None, "c")]
    for input_rows in (rows, rows[::-1]):
        assert sorted_tuples(
            deduplicate_by_id(
                small_frame(spark, input_rows, "doc_id long, text string")
            )
        ) == [(1, "a"), (2, None)]


def test_sample_respects_row_and_byte_limits_and_excludes_unlabelled_documents(spark):
    corpus_df = documents(spark, ["x" * 10] * 30)
    labels_df = small_frame(
        spark, [(n, None if n < 5 else 1) for n in range(500)], "doc_id long, mark int"
    )
    assert set(
        index_by_id(sample_labelled_texts(corpus_df, labels_df, 25, 10_000))
    ) == set(range(5, 30))
    assert sample_labelled_texts(corpus_df, labels_df, 7, 10_000).count() == 7
    assert sample_labelled_texts(corpus_df, labels_df, 25, 40).count() == 4


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    corpus_df = spark.range(-25_000, 25_000).toDF("doc_id")
    target_ids_df = corpus_df.where("doc_id % 5 = 0")
    filtered_df = bloom_prefilter(corpus_df, target_ids_df, words=1_000)
    assert filtered_df.where("doc_id % 5 = 0").count() == 10_000
    assert filtered_df.where("doc_id % 5 != 0").count() < 0.08 * 40_000
    assert bloom_prefilter(corpus_df, target_ids_df, words=1).count() == 50_000
    assert bloom_prefilter(corpus_df, target_ids_df.limit(0)).isEmpty()


def test_merges_overlapping_adjacent_and_nested_spans(spark):
    spans = [(1, 0, 9), (1, 2, 3), (1, 9, 11), (1, 12, 14), (1, 12, 14)]
    merged_df = merge_spans(
        small_frame(spark, spans, "doc_id long, start int, end int")
    )
    assert index_by_id(merged_df)[1]["spans"] == [
        {"start": 0, "end": 11},
        {"start": 12, "end": 14},
    ]


def test_materialized_result_is_readable_after_intermediate_tables_are_deleted(spark):
    intermediate_files = []

    def compute():
        intermediate_df = stored(spark.range(5))
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df.where("id > 2")

    assert sorted_tuples(materialize_result(spark, compute)) == [(3,), (4,)]
    assert intermediate_files and not any(
        Path(uri.removeprefix("file:")).exists() for uri in intermediate_files
    )
