"""Fuzzy matching of misspelled store names to known stores.

Names within an edit distance of two share a blocking key, so an equi-join finds every candidate. The keys of a
normal-length name are its variants with up to two characters deleted (Bocek et al., "Fast Similarity Search in Large
Dictionaries", 2007). These retain most of the name, so stores that share a brand and a town do not collide. A long
name would produce too many variants. It is split into short segments instead and keyed by the three rarest, since
two edits leave at least one of them intact.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    length,
    levenshtein,
    lit,
    lower,
    overlay,
    sequence,
    struct,
    substring,
    trim,
    when,
    xxhash64,
)

from shopshed.operators.cleaning import drop_null_rows
from shopshed.operators.joins import fan_out_join, with_group_totals
from shopshed.operators.ordering import top_n_per_group
from shopshed.operators.scenarios import SCENARIO_STORE_KEY
from shopshed.partitioning import select_distinct_keys, repartition_if_small
from shopshed.sources.scratch import materialize_all

MAX_EDIT_DISTANCE = 2
LONGEST_USUAL_NAME, PIECE = 48, 4


def find_unmatched_names(
    store_rows: DataFrame,
    site_rows: DataFrame,
    market_refs: Sequence[DataFrame],
    scenario_refs: Sequence[DataFrame],
) -> DataFrame:
    """Return each ``typed_name`` that matches no store, with its reference count as ``uses``.

    A scenario's references to its own candidate stores are excluded.
    """
    candidates = select_distinct_keys(site_rows, *SCENARIO_STORE_KEY)
    tables = [
        *market_refs,
        *(df.join(candidates, SCENARIO_STORE_KEY, "left_anti") for df in scenario_refs),
    ]
    ref_counts = (
        drop_null_rows(reduce(DataFrame.union, (df.select("store") for df in tables)))
        .groupBy("store")
        .count()
    )
    return ref_counts.join(store_rows, "store", "left_anti").toDF("typed_name", "uses")


def suggest_stores(unmatched: DataFrame, stores: DataFrame) -> DataFrame:
    """Add the closest store name as ``suggestion``, its edit distance as ``edits``, and the number of tied ``matches``.

    Names are trimmed and lowercased before comparison. Ties resolve to the lexicographically smallest name.
    """
    known = stores.select("store", _normalize_name("store").alias("known"))
    unmatched, known = materialize_all(
        unmatched.withColumn("typed", _normalize_name("typed_name")), known
    )
    typed_names = repartition_if_small(unmatched.select("typed").distinct())
    known_names = repartition_if_small(known.select("known").distinct())
    typed_length = length("typed")
    known_length = length("known")
    probe_keys = _build_deletion_keys(
        typed_names.where(typed_length <= LONGEST_USUAL_NAME + MAX_EDIT_DISTANCE),
        "typed",
    ).union(
        _build_shifted_segment_keys(
            typed_names.where(typed_length > LONGEST_USUAL_NAME - MAX_EDIT_DISTANCE),
            "typed",
        )
    )
    index_keys = _build_deletion_keys(
        known_names.where(known_length <= LONGEST_USUAL_NAME), "known"
    ).union(
        _build_rarest_segment_keys(
            known_names.where(known_length > LONGEST_USUAL_NAME), "known"
        )
    )
    nearest = (
        fan_out_join(index_keys, probe_keys, ["key"])
        .select(
            "typed",
            "known",
            levenshtein("typed", "known", MAX_EDIT_DISTANCE).alias("edits"),
        )
        .where(col("edits") >= 0)
        .distinct()
        .join(known, "known")
        .groupBy("typed", "edits")
        .agg(F.min("store").alias("suggestion"), count("*").alias("matches"))
        .groupBy("typed")
        .agg(F.min(struct("edits", "suggestion", "matches")).alias("best"))
    )
    match_count = coalesce("best.matches", lit(0)).alias("matches")
    return unmatched.join(nearest, "typed", "left").select(
        "typed_name", "uses", "best.suggestion", "best.edits", match_count
    )


def _normalize_name(name_col: str) -> Column:
    return lower(trim(name_col))


def _build_deletion_keys(names: DataFrame, name_col: str) -> DataFrame:
    """Build a blocking ``key`` for every variant of each name with zero, one or two characters deleted."""

    def delete_char(text: Column, position: Column) -> Column:
        return when(position == 0, text).otherwise(
            overlay(text, lit(""), position, lit(1))
        )

    right_pos = col("late")
    left_pos = col("early")
    return (
        names.withColumn("late", explode(sequence(lit(0), length(name_col))))
        .withColumn("early", explode(sequence(lit(0), greatest(right_pos - 1, lit(0)))))
        .select(
            name_col,
            xxhash64(
                delete_char(delete_char(col(name_col), right_pos), left_pos)
            ).alias("key"),
        )
    )


def _build_rarest_segment_keys(names: DataFrame, name_col: str) -> DataFrame:
    """Build a blocking ``key`` for each name's three least frequent segments, with frequency counted per position."""
    slots = explode(
        sequence(lit(0), floor(length(name_col) / PIECE).cast("int") - 1)
    ).alias("slot")
    segments = names.select(name_col, slots).select(
        name_col, _segment_key(name_col, lit(0))
    )
    frequencies = with_group_totals(segments, ["key"], holders=lit(1))
    return top_n_per_group(
        frequencies, [name_col], ["holders", "key"], MAX_EDIT_DISTANCE + 1, "place"
    ).select(name_col, "key")


def _build_shifted_segment_keys(names: DataFrame, name_col: str) -> DataFrame:
    """Build a blocking ``key`` for each segment of a name at every offset that up to two edits could cause."""
    return (
        names.withColumn(
            "slot",
            explode(sequence(lit(0), floor(length(name_col) / PIECE).cast("int"))),
        )
        .withColumn(
            "shift", explode(sequence(lit(-MAX_EDIT_DISTANCE), lit(MAX_EDIT_DISTANCE)))
        )
        .select(name_col, _segment_key(name_col, col("shift")))
    )


def _segment_key(name_col: str, shift: Column) -> Column:
    start = greatest(col("slot") * PIECE + shift, lit(0))
    return xxhash64("slot", substring(name_col, start + 1, lit(PIECE))).alias("key")
