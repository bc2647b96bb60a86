"""Curriculum data mixing in native Spark, with source weights that change over the course of training.

Training progress runs from 0 to 1. A source's *schedule* lists its weight at equally spaced points of progress, with
linear interpolation between them. The schedule's integral gives the source's share of the word budget, and its
cumulative integral gives the demand: the words required from the source so far. A document's position is the progress
at which that demand reaches the document's midpoint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    nanvl,
    pmod,
    posexplode,
    regexp_count,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from shopshed.llm.corpus import deduplicate_by_id, stored, text_or_empty
from shopshed.operators.ordering import with_row_number
from shopshed.partitioning import repartition_if_small

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def build_ramp_schedules(documents: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return a ``schedule`` per ``source`` for a curriculum that starts with equal weights and ramps linearly.

    Sources are sorted by code point, nulls last, and assigned their mean weight round-robin from ``weights``.
    """
    ranked_sources = with_row_number(
        documents.select("source").distinct(),
        [],
        [asc_nulls_last("source")],
        "rank",
        "long",
    )
    mean_weight = lit([float(weight) for weight in weights])[
        ((col("rank") - 1) % len(weights)).cast("int")
    ]
    initial_weight = lit(float(min(weights)))
    return ranked_sources.select(
        "source",
        array(initial_weight, 2 * mean_weight - initial_weight).alias("schedule"),
    )


def plan_mix(
    documents: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Plan how many times each document is sampled and at which positions in training.

    ``budget`` times the corpus word count is allocated to sources by weight. Each target is capped at ``max_epochs``
    times the source's word count, and the excess is redistributed. Whole documents are sampled in a different hash
    order per epoch, so the plan is deterministic and each source is within half a document of its target. Returns
    ``doc_id``, ``source``, ``size`` and ``source_size`` in words, the source's ``target``, and the ascending
    ``positions``, one per sampled copy.

    A null source is treated as its own group. Sources without a schedule of at least two weights are not sampled, and
    null or negative weights count as zero. Texts that are null or have no words have size 0 and are never sampled.
    Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    texts = repartition_if_small(
        deduplicate_by_id(documents.select("doc_id", "source", "text"))
    )
    word_count = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")
    # Wrap the source in a struct to get a null-safe join key: structs compare equal even when their field is null.
    doc_sizes = stored(
        texts.select("doc_id", struct("source").alias("key"), word_count.alias("size"))
    )
    sources = stored(
        _allocate_word_targets(
            _build_source_stats(doc_sizes, schedules), budget, max_epochs
        )
    )
    positions = (
        _assign_positions(doc_sizes, sources, seed)
        .groupBy("doc_id")
        .agg(collect_list("position").alias("positions"))
    )
    return (
        doc_sizes.join(sources, "key")
        .join(positions, "doc_id", "left")
        .select(
            "doc_id",
            "key.source",
            "size",
            "source_size",
            "target",
            coalesce(sort_array("positions"), array().cast("array<double>")).alias(
                "positions"
            ),
        )
    )


def apply_training_order(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Return one row per sampled copy of each document, globally sorted by ``position``, with a 1-based ``epoch``.

    Existing ``position`` and ``epoch`` columns are overwritten. Ties are broken by ``doc_id``.
    """
    keyed_df = deduplicate_by_id(documents).select(
        "doc_id", struct("*").dropFields("epoch", "position").alias("row")
    )
    positions = plan.select("doc_id", posexplode("positions").alias("turn", "position"))
    return (
        keyed_df.join(stored(positions).hint("shuffle_hash"), "doc_id")
        .select("row.*", (col("turn") + 1).alias("epoch"), "position")
        .orderBy("position", "doc_id")
    )


def _build_source_stats(doc_sizes: DataFrame, schedules: DataFrame) -> DataFrame:
    """Return each source's document and word counts, its schedule, and the schedule's cumulative and total integrals."""
    clean_weights = transform(
        "schedule",
        lambda weight: greatest(nanvl(weight.cast("double"), lit(0.0)), lit(0.0)),
    )
    schedules_by_source = schedules.where(size("schedule") >= 2).groupBy(
        struct("source").alias("key")
    )
    num_steps = size("schedule") - 1
    areas = zip_with(
        F.slice("schedule", 1, num_steps),
        F.slice("schedule", 2, num_steps),
        lambda a, b: (a + b) / 2 / num_steps,
    )
    cumulative_areas = aggregate(
        areas,
        array(lit(0.0)),
        lambda acc, area: array_append(acc, array_max(acc) + area),
    )
    return stored(
        doc_sizes.groupBy("key")
        .agg(count("*").alias("documents"), F.sum("size").alias("source_size"))
        .join(
            schedules_by_source.agg(F.max(clean_weights).alias("schedule")),
            "key",
            "left",
        )
        .withColumn("schedule", coalesce("schedule", lit([0.0, 0.0])))
        .withColumn("integral", cumulative_areas)
        .withColumn("weight", array_max("integral"))
    )


def _allocate_word_targets(
    sources: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Allocate by water-filling: raise the words per unit weight until sources below their cap use the remaining budget."""
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight > cap
        remaining_words = budget * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0.0)
        )
        next_words_per_weight = sources.agg(
            try_divide(remaining_words, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.withColumn("target", least(weight * words_per_weight, cap))
        words_per_weight = next_words_per_weight


def _assign_positions(doc_sizes: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Return the ``doc_id`` and ``position`` of every sampled copy.

    Each source's cumulative word count is a two-level prefix sum, within buckets and across buckets. A source with
    n documents uses sqrt(n) buckets, so no task sorts more than about sqrt(n) of its rows, even for the largest source.
    """
    sort_key = xxhash64(lit(seed), "epoch", "doc_id")
    bucket_cols = ["key", "epoch", "bucket"]
    copies = (
        doc_sizes.where(col("size") > 0)
        .join(sources.where(col("target") > 0), "key")
        .withColumn(
            "epoch", explode(sequence(lit(1), ceil(col("target") / col("source_size"))))
        )
        .select(
            "doc_id",
            "size",
            "key",
            "epoch",
            pmod(sort_key, ceil(sqrt("documents"))).alias("bucket"),
        )
    )
    source_window = (
        Window.partitionBy("key")
        .orderBy("epoch", "bucket")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    bucket_window = (
        Window.partitionBy(*bucket_cols)
        .orderBy(sort_key, "doc_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    bucket_offsets = (
        copies.groupBy(*bucket_cols)
        .agg(F.sum("size").alias("words"))
        .select(
            *bucket_cols,
            (F.sum("words").over(source_window) - col("words")).alias("bucket_start"),
        )
    )
    return (
        copies.join(bucket_offsets, bucket_cols)
        .withColumn(
            "middle",
            col("bucket_start") + F.sum("size").over(bucket_window) - col("size") / 2,
        )
        .join(sources, "key")
        .where(col("middle") < col("target"))
        .withColumn("demand", col("middle") / col("target") * col("weight"))
        .withColumn(
            "step", size(F.filter("integral", lambda area: area < col("demand"))) - 1
        )
        .select("doc_id", _invert_cumulative_demand().alias("position"))
    )


def _invert_cumulative_demand() -> Column:
    """Invert the piecewise quadratic cumulative integral, using a form of the root that also handles zero slope."""
    step = col("step")
    start_weight = col("schedule")[step]
    end_weight = col("schedule")[step + 1]
    num_steps = size("schedule") - 1
    area = (col("demand") - col("integral")[step]) * num_steps
    weight_at_position = sqrt(
        greatest(
            start_weight * start_weight + 2 * (end_weight - start_weight) * area,
            lit(0.0),
        )
    )
    return (step + 2 * area / (start_weight + weight_at_position)) / num_steps
