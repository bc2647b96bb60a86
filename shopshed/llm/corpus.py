"""Spark helpers for the corpus operators: id deduplication, intermediate tables and training samples."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    crc32,
    expr,
    lit,
    min_by,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from shopshed.sources.scratch import materialize, new_scratch_path, scratch_scope

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
SMALL_BATCH = str(4 << 20)
FILTER_WORDS, BITS_PER_ID = 1 << 21, 3


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def deduplicate_by_id(df: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Drop rows with a null id and keep one row per id, choosing the one whose JSON representation sorts first.

    In the expected case where ids are already unique, the duplicate check reads and shuffles only the id column.
    """
    df = df.where(col(id_col).isNotNull())
    if df.groupBy(id_col).count().where(col("count") > 1).count() == 0:
        return df
    keyed_df = df.select(col(id_col).alias("key"), struct("*").alias("row"))
    return materialize(
        keyed_df.groupBy("key")
        .agg(min_by("row", to_json("row")).alias("row"))
        .select("row.*")
    )


def select_document_texts(documents: DataFrame) -> DataFrame:
    """Return one row per document with non-null ``doc_id`` and ``text``."""
    return deduplicate_by_id(
        documents.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    )


def bloom_prefilter(
    documents: DataFrame, target_ids: DataFrame, words: int = FILTER_WORDS
) -> DataFrame:
    """Prefilter documents by ``target_ids`` ahead of an exact join, without shuffling the documents.

    The ids go into a blocked Bloom filter of at most ``words`` 64-bit words, which bounds the broadcast size. At ten
    ids per word, the false positive rate is about 6%. It rises as the filter fills, but there are no false negatives.
    """
    word_idx = pmod(xxhash64("doc_id"), lit(words))
    bit_mask = expr(
        " | ".join(
            f"shiftleft(1L, int(xxhash64(doc_id, {seed}) & 63))"
            for seed in range(BITS_PER_ID)
        )
    )
    bloom_filter = broadcast(
        target_ids.groupBy(word_idx.alias("filter_word")).agg(
            bit_or(bit_mask).alias("filter_bits")
        )
    )
    might_contain = (word_idx == col("filter_word")) & (
        col("filter_bits").bitwiseAND(bit_mask) == bit_mask
    )
    return documents.join(bloom_filter, might_contain, "left_semi")


def stored(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame and eagerly clean up its upstream shuffle files."""
    with setting(df.sparkSession, SHUFFLE_CLEANUP_CONF, "true"):
        return materialize(df)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark session config, restoring the previous value on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at a few megabytes for the rest of the session, unless a size is already configured.

    The executor and each idle Python worker retain the memory of their largest batch, which accumulates across stages.
    """
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, SMALL_BATCH)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` in the shared scratch directory and delete its intermediate tables."""
    path = new_scratch_path(spark, "result")
    with scratch_scope(spark):
        df = compute()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def is_held_out() -> Column:
    """Return a predicate for the holdout set: a deterministic third of documents whose labels must not be trained on."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample up to ``max_rows`` untruncated texts joined with ``labels``, stopping once the total reaches ``max_bytes``.

    Rows are sampled in ``doc_id`` hash order, so the result is deterministic. Rows with a null label are excluded.
    """
    id_hash = xxhash64("doc_id")
    valid_labels = deduplicate_by_id(labels.dropna()).join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    label_sample = broadcast(valid_labels.orderBy(id_hash, "doc_id").limit(max_rows))
    sample = deduplicate_by_id(
        materialize(
            documents.select("doc_id", text_or_empty().alias("text")).join(
                label_sample, "doc_id"
            )
        )
    )
    sizes = sorted(sample.select(id_hash, octet_length("text")).collect())
    byte_offsets = accumulate((size for _, size in sizes), initial=0)
    excluded_hashes = [
        row_hash
        for (row_hash, _), offset in zip(sizes, byte_offsets)
        if offset >= max_bytes
    ]
    return sample.where(id_hash < excluded_hashes[0]) if excluded_hashes else sample
