"""Build a training stream from raw documents: filter toxic text, deduplicate, decontaminate, and mix sources.

Each stage takes the session, the previous stage's output, and the directory containing the other tables. From the
second stage on, rows are deduplicated by ``doc_id`` and rows with a null ``doc_id`` are dropped. Every stage handles
text of any length without truncation, ignores extra columns, and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from shopshed.llm import jobs
from shopshed.llm.corpus import (
    limit_arrow_batch_size,
    deduplicate_by_id,
    materialize_result,
    stored,
)
from shopshed.llm.curriculum import apply_training_order
from shopshed.llm.jaccard import JaccardJoin
from shopshed.llm.repeated_lines import remove_repeated_lines
from shopshed.llm.toxicity import with_toxicity

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by the classifier chain trained on ``labels``.

    Null and empty texts are scored as texts with no informative words.
    """
    limit_arrow_batch_size(spark)
    chain = jobs.fit_toxicity_chain(
        jobs.read_table(spark, sf_dir, "documents"),
        jobs.read_table(spark, sf_dir, "labels"),
    )
    return (
        with_toxicity(docs.select(COLUMNS), chain)
        .where(col("toxicity.toxic") < jobs.TOXICITY_THRESHOLD)
        .select(COLUMNS)
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove three-line spans that occurred earlier, and drop documents that lose all their lines.

    Null and empty texts contain no such spans and are kept.
    """
    docs = deduplicate_by_id(docs.select(COLUMNS))
    cleaned = remove_repeated_lines(docs).where(
        (col("n_removed") == 0) | (col("n_removed") < col("n_lines"))
    )
    with_metadata = cleaned.join(docs.drop("text").hint("shuffle_hash"), "doc_id")
    return with_metadata.withColumn("n_chars", length("text").cast("long")).select(
        COLUMNS
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. Null and empty texts never match."""
    limit_arrow_batch_size(spark)
    docs = deduplicate_by_id(docs.select(COLUMNS))
    return _exclude_documents(
        docs, materialize_result(spark, lambda: JaccardJoin(docs).redundant())
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a ``benchmark`` item. Null and empty texts are kept."""
    limit_arrow_batch_size(spark)
    docs = deduplicate_by_id(docs.select(COLUMNS))
    overlap = jobs.find_leaked_passages(
        docs, jobs.read_table(spark, sf_dir, "benchmark")
    )
    return _exclude_documents(docs, overlap.where(col("n_hit") > 0))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in training order, repeated as the curriculum requires, with ``epoch`` and ``position``.

    Ties on position are broken by ``doc_id``. Null and empty texts contain no words and are excluded.
    """
    docs = deduplicate_by_id(docs.select(COLUMNS))
    return apply_training_order(docs, jobs.build_curriculum_plan(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("ngram_jaccard_join", drop_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, and return the rows in training order.

    Each stage is materialized to the shared directory, so losing an executor recomputes at most part of one stage. Only
    the final stage's files are retained.
    """

    def run_stages() -> DataFrame:
        docs = jobs.read_table(spark, sf_dir, "documents")
        *upstream_stages, final_stage = (stage for _, stage in STAGES)
        for stage in upstream_stages:
            docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir)

    # Sort again because Spark reads files in size order, not write order.
    return materialize_result(spark, run_stages).orderBy("position", "doc_id")


def _exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join on ``doc_id``. Materializing the ids lets Spark broadcast them if small, avoiding a text shuffle."""
    return docs.join(stored(excluded_docs.select("doc_id")), "doc_id", "left_anti")
