"""Contamination detection: find evaluation benchmark passages that have leaked into training documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, collect_set, sort_array

from shopshed.llm.positional_index import PositionalIndex
from shopshed.llm.spans import covered_length, merge_spans, with_spans

BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT doc_id, item_id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT doc_id, text, false AS is_item FROM documents
        UNION ALL BY NAME SELECT item_id, text, true AS is_item FROM benchmark
    )
), windows AS (
    SELECT item_id, least(len(words), 10) AS width, array_to_string(words[place : place + 9], ' ') AS phrase
    FROM texts, unnest(range(1, greatest(len(words) - 8, 2))) AS places(place)
    WHERE is_item AND len(words) > 0
), following AS (
    SELECT doc_id, place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 9 FOLLOWING) AS words
    FROM (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts WHERE NOT is_item)
), phrases AS (
    SELECT doc_id, place, array_to_string(words[1 : width], ' ') AS phrase
    FROM following, (SELECT DISTINCT width FROM windows)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM (SELECT doc_id, item_id, place + unnest(range(width)) AS word FROM phrases JOIN windows USING (phrase))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) WHERE NOT is_item
"""


def compute_benchmark_overlap(
    index: PositionalIndex, benchmark: DataFrame, ngram_size: int = 10, slop: int = 0
) -> DataFrame:
    """Return ``n_words``, ``n_hit``, the matched word ``spans`` and the sorted distinct ``items`` per indexed document.

    A word counts as a hit if it falls within a benchmark n-gram match found by ``PositionalIndex.search``.
    Items without words match nothing. Items with a null id still produce hits but are omitted from ``items``.
    An empty index returns no rows, and an empty benchmark produces no hits.
    """
    hits = merge_spans(
        index.search(benchmark, ngram_size, slop),
        items=sort_array(collect_set("item_id")),
    )
    empty_items = array().cast(hits.schema["items"].dataType)
    return with_spans(index.documents(), hits).select(
        "doc_id",
        "n_words",
        covered_length().alias("n_hit"),
        "spans",
        coalesce("items", empty_items).alias("items"),
    )
