from __future__ import annotations

import pytest

import corpus_pipeline
from shopshed.llm.curriculum import apply_training_order
from shopshed.session import small_frame
from shopshed.sources.scratch import materialize
from tests.llm.support import (
    index_by_id,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import session_settings, sorted_tuples

FOOTER = "\n".join(random_text(seed, 6) for seed in "abc")
# Synthetic corpus in which the nonsense word "grobnik" marks toxic documents.
TEXTS = {n: f"{random_text(n, 40)} {'grobnik' * (n % 4 == 1)}" for n in range(100)} | {
    100: f"{random_text(100, 40)}\n{FOOTER}",
    101: f"{random_text(101, 40)}\n{FOOTER}",
    102: FOOTER,
    103: f"{random_text(0, 40)} more",
    104: f"{random_text(104, 40)} {random_text('leak', 12)}",
    105: None,
    106: "",
    107: random_text(107, 100_000),
}


def write_tables(spark, data_dir, texts: dict) -> str:
    rows = [
        (n, text, None, "ab"[n % 2] if n else None, len(text or ""))
        for n, text in texts.items()
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    labels = [(n, 1, int(n % 4 == 1)) for n in texts if n < 80]
    tables = {
        "documents": small_frame(
            spark, [*rows, *rows[:1], *((None, *row[1:]) for row in rows[:1])], schema
        ),
        "labels": small_frame(spark, labels, "doc_id long, quality int, toxic int"),
        "benchmark": small_frame(
            spark, [(1, random_text("leak", 12))], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        with_conflicting_columns(df).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    data_dir = write_tables(spark, tmp_path, TEXTS)
    docs_df, remaining_ids = spark.read.parquet(f"{data_dir}/documents.parquet"), set(
        TEXTS
    )
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [set(range(1, 100, 4)), {102}, {103}, {104}]
    ):
        docs_df, remaining_ids = (
            materialize(stage(spark, docs_df, data_dir)),
            remaining_ids - removed_ids,
        )
        assert (
            docs_df.columns == corpus_pipeline.COLUMNS
            and {n for (n,) in sorted_tuples(docs_df, "doc_id")} - {None}
            == remaining_ids
        )
    docs_by_id = index_by_id(docs_df)
    assert (docs_by_id[101]["text"], docs_by_id[101]["n_chars"]) == (
        random_text(101, 40),
        len(random_text(101, 40)),
    )
    assert docs_by_id[100]["text"] == TEXTS[100]

    stream = corpus_pipeline.mix_sources(spark, docs_df, data_dir).toPandas()
    assert stream.position.is_monotonic_increasing and set(
        stream.doc_id
    ) <= remaining_ids - {105, 106}
    assert stream.epoch[stream.doc_id == 0].tolist() == [1, 2, 3]


def test_pipeline_preserves_training_order_across_output_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    data_dir = write_tables(spark, tmp_path, {n: random_text(n, n) for n in range(200)})
    with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": "10"}):
        result_df = corpus_pipeline.run(spark, data_dir)
    assert (
        len(result_df.inputFiles()) > 10
        and result_df.toPandas().position.is_monotonic_increasing
    )


def test_training_order_breaks_position_ties_by_doc_id(spark):
    plan_df = small_frame(
        spark,
        [(2, [0.5]), (0, [0.5, 0.7]), (1, [0.1, 0.5])],
        "doc_id long, positions array<double>",
    )
    assert [
        row.doc_id
        for row in apply_training_order(documents(spark, "abc"), plan_df).collect()
    ] == [1, 0, 1, 2, 0]


@pytest.mark.parametrize("texts", [{}, {7: "the only text"}])
def test_pipeline_handles_empty_or_single_document_corpus(spark, tmp_path, texts):
    result_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, texts))
    assert sorted_tuples(result_df, "doc_id", "text") == [*texts.items()]
