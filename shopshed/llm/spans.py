"""Helpers for half-open document spans, measured in lines, words or bytes. Uses only native Spark functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    sort_array,
    zip_with,
)

SPANS_TYPE = "array<struct<start: int, end: int>>"


def merge_spans(ranges: DataFrame, **aggregates: Column) -> DataFrame:
    """Merge overlapping or adjacent ``start`` to ``end`` ranges into a sorted ``spans`` array per ``doc_id``.

    With starts and ends sorted independently, a span ends exactly where the next start exceeds the current end.
    """
    bounds = ranges.groupBy("doc_id").agg(
        sort_array(collect_list("start")).alias("starts"),
        sort_array(collect_list("end")).alias("ends"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    span_starts = F.filter(
        "starts", lambda start, i: coalesce(start > get("ends", i - 1), lit(True))
    )
    span_ends = F.filter(
        "ends", lambda end, i: coalesce(get("starts", i + 1) > end, lit(True))
    )
    return bounds.select(
        "doc_id",
        arrays_zip(span_starts, span_ends).cast(SPANS_TYPE).alias("spans"),
        *aggregates,
    )


def with_spans(documents: DataFrame, merged_spans: DataFrame) -> DataFrame:
    """Attach merged spans, defaulting to an empty array. Uses a shuffle hash join to avoid sorting the documents."""
    joined = documents.join(merged_spans.hint("shuffle_hash"), "doc_id", "left")
    return joined.withColumn("spans", coalesce("spans", array().cast(SPANS_TYPE)))


def covered_length() -> Column:
    """Return the number of positions covered by ``spans``."""
    return aggregate(
        "spans",
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def map_span_gaps(length: Column, func: Callable[[Column, Column], Column]) -> Column:
    """Return an array of ``func(start, count)`` for each gap not covered by ``spans``, where ``start`` is 1-based."""
    starts = array_prepend(col("spans.end"), 0)
    ends = array_append(col("spans.start"), length)
    return zip_with(starts, ends, lambda start, end: func(start + 1, end - start))
