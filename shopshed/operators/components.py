"""Connected components by iterative graph contraction."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from shopshed.partitioning import prepare_for_skew_join
from shopshed.sources.scratch import materialize

POINTER_JUMPS = 3


def with_component(
    df: DataFrame, node_col: str, edges: DataFrame, ordered_steps: int = 0
) -> DataFrame:
    """Add a ``component`` label shared by all rows whose nodes are connected through ``edges`` (``a``, ``b``).

    Each iteration merges every node into its lowest-ranked neighbour, ranked by a newly seeded hash. This removes
    a constant fraction of the nodes regardless of topology, so the iteration count is logarithmic in the size of
    the largest component, and each iteration runs on a smaller graph (Bögeholz, Brand and Todor, ICDE 2020).
    A high-degree node costs only a partial aggregation.

    The first ``ordered_steps`` iterations rank by node id instead. This resolves a component in one iteration
    if all of its nodes are adjacent to the smallest one.
    """
    mappings: list[DataFrame] = []
    edges = materialize(_normalise_edges(edges))
    while not edges.isEmpty():
        mapping = materialize(
            _merge_into_neighbours(
                edges, None if len(mappings) < ordered_steps else len(mappings)
            )
        )
        mappings.append(mapping)
        relabelled = edges.join(mapping.toDF("a", "new_a"), "a").join(
            mapping.toDF("b", "new_b"), "b"
        )
        edges = materialize(
            _normalise_edges(
                relabelled.select(col("new_a").alias("a"), col("new_b").alias("b"))
            )
        )
    if not mappings:
        return df.withColumn("component", col(node_col))
    labels = reduce(
        lambda later, earlier: _jump_pointers(earlier, later), reversed(mappings)
    ).toDF(node_col, "component")
    return df.join(labels, node_col, "left").withColumn(
        "component", coalesce("component", node_col)
    )


def _normalise_edges(edges: DataFrame) -> DataFrame:
    without_self_loops = edges.where(col("a") != col("b"))
    return without_self_loops.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _merge_into_neighbours(edges: DataFrame, seed: int | None) -> DataFrame:
    rank_a, rank_b = (
        col(endpoint) if seed is None else xxhash64(lit(seed), endpoint)
        for endpoint in "ab"
    )
    endpoints = edges.select(
        explode(array("a", "b")).alias("node"),
        when(rank_a < rank_b, col("a")).otherwise(col("b")).alias("leader"),
        least(rank_a, rank_b).alias("rank"),
    )
    pointers = prepare_for_skew_join(
        endpoints.groupBy("node").agg(min_by("leader", "rank").alias("leader"))
    )
    return reduce(_jump_pointers, [pointers] * (POINTER_JUMPS + 1))


def _jump_pointers(pointers: DataFrame, onward: DataFrame) -> DataFrame:
    """Replace each node's ``leader`` with the one it maps to in ``onward``, if any."""
    joined = pointers.join(onward.toDF("leader", "next"), "leader", "left")
    return joined.select("node", coalesce("next", "leader").alias("leader"))
