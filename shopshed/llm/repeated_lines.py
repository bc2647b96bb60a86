"""Deduplicate runs of lines across a corpus, such as boilerplate and quoted passages, using native Spark functions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    col,
    concat_ws,
    flatten,
    greatest,
    lit,
    posexplode,
    size,
    split,
    when,
    xxhash64,
)

from shopshed.llm.corpus import select_document_texts, stored
from shopshed.llm.spans import map_span_gaps, covered_length, merge_spans, with_spans
from shopshed.partitioning import prepare_for_skew_join, repartition_if_small

REMOVE_REPEATED_LINES_SQL = r"""
WITH texts AS (
    SELECT doc_id, CASE WHEN text <> '' THEN string_split(text, chr(10)) ELSE [] END AS lines FROM documents
), lines AS (
    SELECT doc_id, generate_subscripts(lines, 1) AS number, unnest(lines) AS line FROM texts
), windows AS (
    SELECT doc_id, number, line || chr(10) || lead(line) OVER ahead || chr(10) || lead(line, 2) OVER ahead AS content
    FROM lines WINDOW ahead AS (PARTITION BY doc_id ORDER BY number)
), later AS (
    SELECT doc_id, number FROM windows WHERE regexp_matches(content, '[^\x20\x09-\x0D]')
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, number) > 1
), kept AS (
    SELECT doc_id, string_agg(line, chr(10) ORDER BY number) AS text, count(*) AS n_kept
    FROM lines ANTI JOIN (SELECT doc_id, number + unnest([0, 1, 2]) AS number FROM later) USING (doc_id, number)
    GROUP BY doc_id
)
SELECT doc_id, coalesce(text, '') AS text, len(lines) AS n_lines, len(lines) - coalesce(n_kept, 0) AS n_removed
FROM texts LEFT JOIN kept USING (doc_id)
"""


def remove_repeated_lines(documents: DataFrame, window_size: int = 3) -> DataFrame:
    """Remove every window of ``window_size`` consecutive lines that also occurs earlier in the corpus.

    Lines are split on line feeds and matched exactly. Earlier means a lower ``doc_id``, or an earlier line of the same
    document. Windows overlap and are matched against the original input. Returns ``doc_id``, the remaining ``text``,
    ``n_lines``, ``n_removed`` and the removed ``spans`` of line numbers.

    Null or empty text has no lines. Texts shorter than the window, and windows containing only blank lines, are left
    unchanged. Rows with a null id are dropped, and rows with the same id count as one document. Empty input produces
    no rows.

    The shuffle by content carries hashes instead of text. Hot keys, such as a window shared by a third of the corpus,
    are partially aggregated to their first occurrence before the shuffle, and adaptive query execution splits the
    skewed partitions of the subsequent join.
    """
    texts = select_document_texts(documents)
    lines = when(col("text") == "", array().cast("array<string>")).otherwise(
        split("text", "\n")
    )
    hashes = stored(
        _hash_line_windows(
            repartition_if_small(texts).select("doc_id", lines.alias("lines")),
            window_size,
        )
    )
    # Pack the document id and line into one number so min() uses a hash aggregate; a struct forces a sort aggregate.
    position = col("doc_id").cast("decimal(19, 0)") * (1 << 31) + col("start")
    repeated = (
        hashes.groupBy("hash_a", "hash_b")
        .agg(F.min(position).alias("first_place"), F.count("*").alias("occurrences"))
        .where(col("occurrences") > 1)
    )
    dupes = hashes.join(prepare_for_skew_join(repeated), ["hash_a", "hash_b"]).where(
        position > col("first_place")
    )
    removed_spans = merge_spans(
        dupes.select("doc_id", "start", (col("start") + window_size).alias("end"))
    )
    retained_lines = map_span_gaps(
        size("lines"), lambda start, count: F.slice("lines", start, count)
    )
    return (
        with_spans(texts, removed_spans)
        .withColumn("lines", lines)
        .select(
            "doc_id",
            array_join(flatten(retained_lines), "\n").alias("text"),
            size("lines").cast("long").alias("n_lines"),
            covered_length().alias("n_removed"),
            "spans",
        )
    )


def _hash_line_windows(documents: DataFrame, window_size: int) -> DataFrame:
    """Return the start and a 128-bit hash of each window. A 64-bit hash would collide across billions of lines."""
    n_windows = greatest(size("lines") - window_size + 1, lit(0))
    windows = arrays_zip(
        *(
            F.slice("lines", i + 1, n_windows).alias(f"line_{i}")
            for i in range(window_size)
        )
    )
    content = concat_ws("\n", *(col("window")[f"line_{i}"] for i in range(window_size)))
    return (
        documents.select("doc_id", posexplode(windows).alias("start", "window"))
        .where(content.rlike(r"\S"))
        .select(
            "doc_id",
            "start",
            xxhash64(content).alias("hash_a"),
            xxhash64(lit(1), content).alias("hash_b"),
        )
    )
