"""Bloom filter join helpers that prune most non-matching rows from a large table without shuffling it.

The filter is built from the join keys of a much smaller table and broadcast as a table of 64-bit words. It has no false
negatives. Its size is bounded, so beyond a few tens of millions of keys most non-matching rows are false positives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod, xxhash64

from shopshed.partitioning import (
    broadcast_limit,
    estimate_input_bytes,
    select_distinct_keys,
)

SIEVE_WORDS = 1 << 20


def prefilter_for_join(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return rows matching ``keys_df`` plus false positives, or all rows if the Bloom filter would not help."""
    return (
        _probe_bloom_filter(rows, keys_df, key).where("_may_match").drop("_may_match")
        if _should_use_bloom_filter(rows, keys_df, key)
        else rows
    )


def approx_semi_join(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Semi join ``rows`` to ``keys_df``, allowing false positives. Use only where extra rows are harmless."""
    if _should_use_bloom_filter(rows, keys_df, key):
        return prefilter_for_join(rows, keys_df, key)
    return rows.join(select_distinct_keys(keys_df, key), key, "left_semi")


def bloom_anti_join(
    rows: DataFrame, excluded_keys: DataFrame, key: list[str]
) -> DataFrame:
    """Anti join a stored table. The Bloom filter path scans it twice but shuffles only the possible matches."""
    if not _should_use_bloom_filter(rows, excluded_keys, key[0]):
        return rows.join(excluded_keys, key, "left_anti")
    definite_misses, verified_misses = split_bloom_anti_join(rows, excluded_keys, key)
    return definite_misses.unionByName(verified_misses)


def split_bloom_anti_join(
    rows: DataFrame, excluded_keys: DataFrame, key: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the anti join as (unshuffled rows, rows verified by the join). Requires ``can_use_bloom_filter``."""
    probed = _probe_bloom_filter(rows, excluded_keys, key[0])
    verified_misses = probed.where("_may_match").join(excluded_keys, key, "left_anti")
    return probed.where("NOT _may_match").drop("_may_match"), verified_misses.drop(
        "_may_match"
    )


def can_use_bloom_filter(rows: DataFrame, keys_df: DataFrame, key: str) -> bool:
    """Check that ``keys_df`` is under half the size of ``rows`` and the key types match, as hashes depend on type."""
    return (
        rows.schema[key].dataType == keys_df.schema[key].dataType
        and estimate_input_bytes(keys_df) < estimate_input_bytes(rows) / 2
    )


def _should_use_bloom_filter(rows: DataFrame, keys_df: DataFrame, key: str) -> bool:
    return broadcast_limit(rows.sparkSession) < estimate_input_bytes(
        keys_df
    ) and can_use_bloom_filter(rows, keys_df, key)


def _probe_bloom_filter(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    word_index = pmod(xxhash64(key), lit(SIEVE_WORDS))
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(xxhash64(`{key}`), {shift}) & 63))"
            for shift in (32, 40, 48)
        )
    )
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    may_match = col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask).alias("_may_match")
    return rows.join(
        broadcast(bloom_filter), word_index == col("_word"), "left"
    ).select(*rows.columns, may_match)
