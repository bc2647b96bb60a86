"""Collocation extraction using the stripes pattern (Lin and Dyer, 2010).

Each task builds a stripe of next-word counts for every prefix. Stripes with the same prefix are then summed by word. A
merged stripe provides the prefix's frequency, its frequent extensions, and the highest extension count, which
determines whether the prefix is subsumed by a longer phrase.

Stripes are shuffled as packed blocks, one row per shard, and the shard count scales with the input size. The first
merge prunes rare prefixes, which are the vast majority. Stripes of common prefixes can span the whole vocabulary, so
they are partitioned into slices by next word, and a second merge computes the final counts for each slice.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    call_function,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    map_filter,
    map_values,
    octet_length,
    pmod,
    sequence,
    size,
    split,
    struct,
    substr,
    transform_keys,
    url_decode,
    url_encode,
    xxhash64,
)

from shopshed.llm.arrays import split_text_batches
from shopshed.llm.corpus import BATCH_BYTES, SMALL_BATCH, setting, stored, text_or_empty
from shopshed.llm.stripes import BLOCK_SCHEMA, count_stripes, merge_blocks
from shopshed.operators.ordering import top_n_per_group
from shopshed.partitioning import prepare_for_skew_join, get_max_parallelism

UNKNOWN_LANGUAGE = "und"
SCORE_SCALE = 1_000_000
# Bytes of input text per counting chunk and per merge shard, respectively.
PORTION_BYTES, SHARD_BYTES = 2 << 20, 2 << 20

TOP_COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
    )), '[^\x20\x09]+') AS words
    FROM documents
), counted AS (
    SELECT lang, words[start:start + size - 1] AS words, count(*) AS f
    FROM (SELECT *, unnest(range(1, len(words) + 1)) AS start FROM pieces), range(1, 4) AS sizes(size)
    WHERE start + size - 1 <= len(words)
    GROUP BY ALL
), candidates AS (
    SELECT * FROM counted WHERE len(words) > 1 AND f >= 10
), scored AS (
    SELECT c.lang, c.words, c.f AS a, head.f AS l, tail.f AS r,
           (1000000::HUGEINT * c.f * c.f // (head.f::HUGEINT * tail.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM candidates) c
    JOIN counted head ON head.lang = c.lang AND head.words = c.words[:k]
    JOIN counted tail ON tail.lang = c.lang AND tail.words = c.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1
), kept AS (
    SELECT s.*, array_to_string(s.words, ' ') AS phrase
    FROM scored s
    ANTI JOIN (SELECT lang, f, unnest([words[:2], words[2:]]) AS part FROM candidates WHERE len(words) = 3) longer
        ON longer.lang = s.lang AND longer.part = s.words AND 100 * longer.f >= 50 * s.a
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM kept JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""


def score_collocations(
    documents: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    subsuming_percent: int = 50,
) -> DataFrame:
    """Score each ``lang``'s phrases of 2 to ``max_words`` words whose count ``a`` is at least ``min_count``.

    A-Z are lower-cased, words are split on spaces and tabs, and no phrase crosses ``.,;:!?`` or a line break. Each
    split point gives two parts with counts ``l`` and ``r``, and a ``score`` of exactly floor(1,000,000 * a^2 / (l * r)).
    The lowest-scoring split is used, with ties going to the first. ``n`` is the language's total word count. A phrase
    is dropped if a longer phrase contains it and accounts for at least ``subsuming_percent`` of its occurrences.

    A null ``lang`` becomes ``und``. Null and empty texts are ignored, and empty input returns no rows. Rows are not
    deduplicated and texts are never truncated. Only ``lang`` and ``text`` are read.
    """
    if max_words < 2 or min_count < 1:
        raise ValueError("phrases have at least two words and one occurrence")
    # Larger batches would only increase memory use in both the executor and its Python worker.
    with setting(documents.sparkSession, BATCH_BYTES, SMALL_BATCH):
        stripes = stored(next_word_stripes(documents, max_words, min_count))
    max_extension_count = F.max(array_max(map_values("next_words"))).alias("longer")
    prefixes = stored(
        stripes.groupBy("lang", "prefix").agg(
            F.sum("total").alias("total"), max_extension_count
        )
    )
    extensions = stripes.select(
        "lang", "prefix", explode("next_words").alias("word", "a")
    )
    candidates = extensions.select(
        "lang", concat_ws(" ", "prefix", "word").alias("phrase"), "a"
    )
    words = split("phrase", " ")

    def select_prefix_counts(prefix_alias: str, count_alias: str) -> DataFrame:
        return prefixes.select(
            "lang", col("prefix").alias(prefix_alias), col("total").alias(count_alias)
        )

    def skip_words(num_words: Column | int) -> Column:
        return array_join(F.slice(words, lit(num_words) + 1, max_words), " ")

    extension_counts = (
        candidates.where(size(words) > 2)
        .select("lang", skip_words(1).alias("prefix"), col("a").alias("longer"))
        .unionByName(prefixes.drop("total").where(isnotnull("longer")))
        .groupBy("lang", col("prefix").alias("phrase"))
        .agg(F.max("longer").alias("longer"))
    )
    is_subsumed = _to_decimal("longer") * 100 >= _to_decimal("a") * subsuming_percent
    score = call_function(
        "div",
        _to_decimal("a") * _to_decimal("a") * SCORE_SCALE,
        _to_decimal("l") * _to_decimal("r"),
    )
    return (
        candidates.join(
            prepare_for_skew_join(extension_counts), ["lang", "phrase"], "left"
        )
        .where(isnull("longer") | ~is_subsumed)
        .withColumn("cut", explode(sequence(lit(1), size(words) - 1)))
        .withColumns(
            {
                "head": array_join(F.slice(words, 1, col("cut")), " "),
                "tail": skip_words(col("cut")),
            }
        )
        .join(select_prefix_counts("head", "l"), ["lang", "head"])
        .join(select_prefix_counts("tail", "r"), ["lang", "tail"])
        .groupBy("lang", "phrase", "a")
        .agg(F.min(struct(score.alias("score"), "cut", "l", "r")).alias("weakest"))
        .join(select_prefix_counts("prefix", "n").where(col("prefix") == ""), "lang")
        .select("lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score")
    )


def top_collocations(scored_df: DataFrame, top: int = 2_000) -> DataFrame:
    """Return the ``top`` collocations per language, with a ``rank`` by score, then count, then phrase byte order.

    A partial top-N per hash bucket avoids shuffling all of a language's phrases to a single task.
    """
    order_by = [desc("score"), desc("a"), "phrase"]
    bucketed_df = scored_df.withColumn(
        "part",
        pmod(xxhash64("phrase"), lit(get_max_parallelism(scored_df.sparkSession))),
    )
    candidates = top_n_per_group(
        bucketed_df, ["lang", "part"], order_by, top, "rank"
    ).select(scored_df.columns)
    ranked_df = top_n_per_group(candidates, ["lang"], order_by, top, "rank")
    return ranked_df.select(
        "lang", col("rank").cast("long"), *scored_df.drop("lang").columns
    )


def next_word_stripes(
    documents: DataFrame, max_words: int, min_count: int
) -> DataFrame:
    """Return ``lang``, ``prefix``, ``total`` and a ``next_words`` map for prefixes and words that reach ``min_count``.

    Prefixes have up to ``max_words - 1`` words; the empty prefix has only a total. A common prefix has one row per
    slice of its stripe, so sum ``total`` over those rows to get its count.
    """
    # URL-encode the language tag so that it cannot contain the prefix and word delimiters.
    lang_tag = url_encode(coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE)))
    texts = documents.select(lang_tag.alias("tag"), text_or_empty().alias("text"))
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_shards = max(
        get_max_parallelism(texts.sparkSession), math.ceil(text_bytes / SHARD_BYTES)
    )
    chunk_bytes = PORTION_BYTES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, text_buffer in split_text_batches(batches, chunk_bytes):
            for stripes in count_stripes(text_buffer, batch["tag"], max_words):
                yield stripes.announced().blocks(num_shards)

    def merge(blocks: pa.Table) -> pa.Table:
        stripes = merge_blocks(blocks, min_count)
        is_rare = (stripes.counts < min_count) & ~stripes.is_sliced[stripes.prefix_of]
        return pa.Table.from_batches([stripes.folded(is_rare).blocks(num_shards)])

    def finalize(blocks: pa.Table) -> pa.Table:
        stripes = merge_blocks(blocks, min_count)
        frequent = stripes.where(stripes.counts >= min_count)
        next_words = pa.MapArray.from_arrays(
            frequent.offsets(), frequent.words.take(frequent.word_of), frequent.counts
        )
        return pa.table(
            {
                "key": stripes.prefixes,
                "total": stripes.totals(),
                "next_words": next_words,
            }
        )

    merged_df = (
        texts.mapInArrow(count, BLOCK_SCHEMA)
        .repartition(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(merge, BLOCK_SCHEMA)
    )
    stripes_df = merged_df.groupBy("shard").applyInArrow(
        finalize, "key binary, total long, next_words map<binary, long>"
    )
    tag_and_prefix = split(_strip_marker(col("key")), " ", 2)
    next_words = transform_keys("next_words", lambda word, _: _strip_marker(word))
    return stripes_df.select(
        url_decode(tag_and_prefix[0]).alias("lang"),
        coalesce(get(tag_and_prefix, 1), lit("")).alias("prefix"),
        "total",
        map_filter(next_words, lambda word, _: word != "").alias("next_words"),
    )


def _strip_marker(text: Column) -> Column:
    return substr(text, lit(2)).cast("string")


def _to_decimal(col_name: str) -> Column:
    return col(col_name).cast("decimal(19, 0)")
