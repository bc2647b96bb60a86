"""Jobs that run each corpus operator on a directory of Parquet tables, using production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    get,
    length,
    lit,
    sha2,
    size,
    sort_array,
)

from shopshed.llm import curriculum, neighbours, packing
from shopshed.llm.collocations import score_collocations, top_collocations
from shopshed.llm.contamination import compute_benchmark_overlap
from shopshed.llm.corpus import is_held_out, materialize_result
from shopshed.llm.jaccard import JaccardJoin
from shopshed.llm.main_text import extract_main_text
from shopshed.llm.positional_index import PositionalIndex
from shopshed.llm.prefix_trie import PrefixTrie, hash_turns, hash_end_lists
from shopshed.llm.quality import fit_quality, score_quality
from shopshed.llm.repeated_lines import remove_repeated_lines
from shopshed.llm.repeated_substrings import remove_repeated_substrings
from shopshed.llm.token_counts import count_tokens
from shopshed.llm.toxicity import ClassifierChain, fit_toxicity, with_toxicity
from shopshed.sources.scratch import new_scratch_path

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
PACKING_TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
SOURCE_WEIGHTS = (1, 2, 3)
TOXICITY_THRESHOLD = 0.5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier on a two-thirds split of the labels, then score all documents."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_quality(
        documents, read_table(spark, data_dir, "labels").where(~is_held_out())
    )
    return score_quality(documents, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, query_every: int = 100
) -> DataFrame:
    """Index all embeddings and find the ten nearest neighbours of those whose id is a multiple of ``query_every``."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.where(col("vec_id") % query_every == 0)
    return materialize_result(
        spark,
        lambda: neighbours.find_nearest_neighbours(
            neighbours.build_index(vectors), queries
        ),
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_path: str | None = None,
    cache_dir: str | None = None,
    limit: int = 1_024,
) -> DataFrame:
    """Count tokens per document and flag documents over ``limit``. Without ``cache_dir``, the cache starts empty."""
    tokenizer_path = tokenizer_path or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE
    )
    documents = read_table(spark, data_dir, "documents")
    counts = materialize_result(
        spark,
        lambda: count_tokens(
            documents, tokenizer_path, cache_dir or new_scratch_path(spark, "tokens")
        ),
    )
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 100-byte substrings and return per-document removal stats and a hash of the remaining text."""
    documents = read_table(spark, data_dir, "documents")
    summary_columns = size("spans").cast("long").alias("n_spans"), sha2(
        "kept", 256
    ).alias("kept_sha256")
    columns = ["doc_id", "n_bytes", "n_removed", *summary_columns]
    return materialize_result(
        spark, lambda: remove_repeated_substrings(documents).select(columns)
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and count the documents it matches."""
    return materialize_result(
        spark, lambda: JaccardJoin(read_table(spark, data_dir, "documents")).classes()
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the curriculum plan and return each document's sampled word count, ordered by first position."""
    plan = materialize_result(
        spark, lambda: build_curriculum_plan(read_table(spark, data_dir, "documents"))
    )
    epochs = size("positions")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * epochs).alias("taken"),
        "source",
        epochs.alias("epochs"),
        get("positions", 0).alias("first_position"),
    ).orderBy(coalesce("first_position", lit(float("inf"))), "doc_id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labels, then score and classify every document."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = with_toxicity(
        documents, fit_toxicity_chain(documents, read_table(spark, data_dir, "labels"))
    )
    score = col("toxicity.toxic")
    return scored.select(
        "doc_id",
        score.alias("score"),
        (score >= TOXICITY_THRESHOLD).alias("toxic"),
        col("toxicity.spam").alias("spam_score"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the three-line spans that occur earlier in the corpus."""
    return remove_repeated_lines(read_table(spark, data_dir, "documents")).drop("spans")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and hash the ids of the matching items."""
    overlap = find_leaked_passages(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(
            array_join(sort_array(col("items").cast("array<string>")), ","), 256
        ).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def leading_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 2,000 bigram and trigram collocations per language."""
    return materialize_result(
        spark,
        lambda: top_collocations(
            score_collocations(read_table(spark, data_dir, "documents"))
        ),
    )


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each piece's position and token id checksum."""
    tokenizer_path = tokenizer_path or os.path.join(
        os.environ["TOKENIZER_DIR"], PACKING_TOKENIZER_FILE
    )

    def build_plan() -> DataFrame:
        pieces = packing.tokenize_into_pieces(
            read_table(spark, data_dir, "documents"), tokenizer_path, END_ID
        )
        checksum = crc32("ids").alias("ids_crc32")
        return packing.pack_pieces(
            pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
        )

    return materialize_result(spark, build_plan)


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a prefix trie of the conversations and return one row per node."""
    return materialize_result(
        spark,
        lambda: build_trie_report(
            hash_turns(read_table(spark, data_dir, "conversations"))
        ),
    )


def build_trie_report(hashed_turns: DataFrame) -> DataFrame:
    """Return the trie nodes for the hashed turns, each with a hash of the conversations that end at that node."""
    trie = PrefixTrie(hashed_turns)
    nodes = (
        trie.nodes()
        .join(hash_end_lists(trie.end_lists()), "node_id", "left")
        .drop("node_id")
    )
    return nodes.withColumn("ends_sha256", coalesce("ends_sha256", sha2(lit(""), 256)))


def build_curriculum_plan(documents: DataFrame) -> DataFrame:
    """Plan a mix with a one-epoch word budget. Source weights start equal and average 1, 2 and 3, round-robin."""
    return curriculum.plan_mix(
        documents, curriculum.build_ramp_schedules(documents, SOURCE_WEIGHTS)
    )


def fit_toxicity_chain(documents: DataFrame, labels: DataFrame) -> ClassifierChain:
    """Fit a classifier chain on the two labelled categories: spam (derived from low quality), then toxicity."""
    category_labels = labels.select(
        "doc_id", (1 - col("quality")).alias("spam"), "toxic"
    )
    return fit_toxicity(documents, category_labels, ["spam", "toxic"])


def find_leaked_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Compute the overlap with one benchmark, using a temporary positional index that is deleted afterwards."""
    return materialize_result(
        documents.sparkSession,
        lambda: compute_benchmark_overlap(PositionalIndex.build(documents), benchmark),
    )
