"""Approximate nearest neighbour search by Euclidean distance, over an index of independent shards.

Vectors are hash-partitioned by id, so clustered or duplicate vectors do not skew the shards. Each shard is sized to a
memory budget, has its own proximity graph, and is stored as one row. A search avoids shuffling the shards by
broadcasting the queries to them, one size-bounded block at a time.

Shards are searched in waves of increasing size. Each query carries its current k-th best distance as an upper bound,
and a shard returns only results within it. Since every shard is a random sample, a wave returns about ``WAVE_GROWTH``
times k rows per query, regardless of its shard count. The result is the same as merging the top k of every shard.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    exists,
    forall,
    lit,
    pmod,
    size,
    struct,
    try_divide,
    xxhash64,
)

from shopshed.llm.arrays import (
    matrix_to_list_array,
    list_array_to_matrix,
    expand_counts,
    mix64,
    lengths_to_offsets,
)
from shopshed.llm.corpus import (
    BATCH_BYTES,
    SMALL_BATCH,
    deduplicate_by_id,
    setting,
    stored,
)
from shopshed.llm.proximity_graph import NO_NODE, POINTS_PER_BATCH, ProximityGraph
from shopshed.operators.ordering import top_n_per_group
from shopshed.session import small_frame

SHARD_SCHEMA = "shard int, dimensions int, vec_ids array<long>, copies array<long>, vectors binary, edges binary"
SEARCH_RESULT_SCHEMA = "query_id long, vec_id long, score double"
NUMBER_BYTES, EDGE_BYTES = 8, 4
WAVE_GROWTH = 16
# Minimum shard size when adding shards only to increase parallelism.
MIN_SHARD_BYTES = 2 << 20

CandidateGenerator = Callable[[ProximityGraph, np.ndarray], np.ndarray]


class VectorIndex(NamedTuple):
    """An index of ``count`` shards, with one row per shard and vector dimension.

    Each row holds the distinct ``vectors`` and their ``edges`` as matrices, the number of ``copies`` of each vector,
    and the ``vec_ids`` of all those copies in the same order.
    """

    shards: DataFrame
    count: int


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``vec_id`` and the double-precision ``embedding`` of each valid row.

    Drops vectors that are null, empty or all zero, or that contain a null or non-finite component. Rows with a null id
    are also dropped, and the rest are deduplicated by id.
    """
    typed_df = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    return deduplicate_by_id(typed_df, "vec_id").where(
        is_finite & exists("embedding", lambda value: value != 0)
    )


def build_index(
    vectors: DataFrame,
    shard_bytes: int = 32 << 20,
    max_degree: int = 32,
    beam_width: int = 48,
    alpha: float = 1.2,
) -> VectorIndex:
    """Index all valid vectors and write the index to shared storage. Empty input produces an empty index.

    A shard's vectors and edges take about ``shard_bytes``, or less if that size would leave cores idle. Each node has
    at most ``max_degree`` edges, selected from the nodes visited by a beam search of ``beam_width``. An ``alpha`` above
    1 relaxes pruning and keeps longer edges.
    """

    def build_shard(shard: pa.Table) -> pa.Table:
        return _build_shard_graph(shard, max_degree, beam_width, alpha)

    total_bytes = _estimate_memory_bytes(vectors, max_degree * EDGE_BYTES)
    parallelism = min(
        vectors.sparkSession.sparkContext.defaultParallelism,
        total_bytes // MIN_SHARD_BYTES,
    )
    num_shards = max(1, parallelism, math.ceil(total_bytes / shard_bytes))
    partitioned_df = _repartition_vectors(
        filter_valid_vectors(vectors), "shard", num_shards
    )
    return VectorIndex(
        stored(
            partitioned_df.groupBy("shard", "dimensions").applyInArrow(
                build_shard, SHARD_SCHEMA
            )
        ),
        num_shards,
    )


def find_nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 10,
    beam_width: int = 256,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each valid query's approximate top ``k`` neighbours.

    The score is the exact distance, with ties broken by the smaller id. A query never matches its own id and is only
    compared with vectors of the same dimension, so it may return fewer than ``k`` rows. About ``block_bytes`` of
    queries are broadcast at a time. Larger shards need a larger ``beam_width`` for the same recall.
    """
    return _search(
        index,
        queries,
        k,
        block_bytes,
        lambda graph, points: graph.search(points, max(beam_width, k + 1)),
    )


def find_exact_neighbours(
    index: VectorIndex, queries: DataFrame, k: int = 10, block_bytes: int = 16 << 20
) -> DataFrame:
    """Find the ``k`` nearest neighbours by brute force, as ground truth for measuring recall on a query sample."""

    def brute_force_search(graph: ProximityGraph, points: np.ndarray) -> np.ndarray:
        return np.argsort(
            graph.norms - 2 * (points - graph.centre) @ graph.vectors.T, axis=1
        )[:, : 4 * k]

    return _search(index, queries, k, block_bytes, brute_force_search)


def recall(approximate_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of exact neighbours that were retrieved, or 1 if there are none."""
    join_keys = ["query_id", "vec_id"]
    joined_df = exact_df.select(*join_keys).join(
        approximate_df.select(*join_keys, lit(1).alias("hit")), join_keys, "left"
    )
    return joined_df.agg(
        coalesce(try_divide(F.count("hit"), F.count("*")), lit(1.0))
    ).first()[0]


def iter_shard_waves(num_shards: int) -> Iterator[range]:
    """Yield consecutive shard ranges, each growing the total number searched by a factor of ``WAVE_GROWTH``."""
    num_visited = 0
    while num_visited < num_shards:
        wave = range(num_visited, min(num_shards, WAVE_GROWTH * max(num_visited, 1)))
        yield wave
        num_visited = wave.stop


def _estimate_memory_bytes(vectors: DataFrame, extra_bytes_per_row: int = 0) -> int:
    """Estimate the total size from each row's components, id and one additional value, plus ``extra_bytes_per_row``."""
    values_per_row = array_size("embedding").cast("long") + 2
    return (
        vectors.agg(F.sum(values_per_row * NUMBER_BYTES + extra_bytes_per_row)).first()[
            0
        ]
        or 0
    )


def _repartition_vectors(
    vectors: DataFrame, part: str, num_partitions: int
) -> DataFrame:
    """Hash-partition by id, storing the partition id in column ``part``. Each partition gets its own task and file."""
    partition_id = pmod(xxhash64("vec_id"), lit(num_partitions)).cast("int")
    return vectors.withColumns(
        {part: partition_id, "dimensions": size("embedding")}
    ).repartitionById(num_partitions, part)


def _build_shard_graph(
    shard: pa.Table, max_degree: int, beam_width: int, alpha: float
) -> pa.Table:
    shard = shard.take(np.argsort(mix64(shard["vec_id"].to_numpy().view(np.uint64))))
    ids = shard["vec_id"].to_numpy()
    vectors = list_array_to_matrix(shard["embedding"])
    _, first_idx, inverse_idx = np.unique(
        vectors, axis=0, return_index=True, return_inverse=True
    )
    unique_idx = np.sort(first_idx)
    node_ids = np.searchsorted(unique_idx, first_idx[inverse_idx.ravel()])
    vectors = vectors[unique_idx]
    return pa.table(
        {
            "shard": shard["shard"][:1],
            "dimensions": shard["dimensions"][:1],
            "vec_ids": matrix_to_list_array(ids[None, np.lexsort((ids, node_ids))]),
            "copies": matrix_to_list_array(np.bincount(node_ids)[None]),
            "vectors": [vectors.tobytes()],
            "edges": [
                ProximityGraph.build(
                    vectors, max_degree, beam_width, alpha
                ).edges.tobytes()
            ],
        }
    )


def _search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    block_bytes: int,
    get_candidates: CandidateGenerator,
) -> DataFrame:
    valid_queries_df = stored(filter_valid_vectors(queries))
    num_blocks = max(
        1, math.ceil(_estimate_memory_bytes(valid_queries_df) / block_bytes)
    )
    query_struct = struct(
        "vec_id", "embedding", coalesce("score", lit(math.inf)).alias("reach")
    )
    top_k_df = small_frame(
        queries.sparkSession, [], f"{SEARCH_RESULT_SCHEMA}, rank int"
    )
    for wave in iter_shard_waves(index.count):
        kth_score_df = top_k_df.where(col("rank") == k).select(
            col("query_id").alias("vec_id"), "score"
        )
        partitioned_df = _repartition_vectors(
            valid_queries_df.join(kth_score_df, "vec_id", "left"), "block", num_blocks
        )
        blocks_df = stored(
            partitioned_df.groupBy("block", "dimensions").agg(
                collect_list(query_struct).alias("queries")
            )
        )
        shards_df = index.shards.where(col("shard").between(wave[0], wave[-1]))
        result_dfs = (
            _search_query_block(
                blocks_df.where(col("block") == block), shards_df, k, get_candidates
            )
            for block in range(num_blocks)
        )
        candidates_df = reduce(DataFrame.unionByName, result_dfs, top_k_df.drop("rank"))
        top_k_df = stored(
            top_n_per_group(candidates_df, ["query_id"], ["score", "vec_id"], k, "rank")
        )
    return top_k_df.select("query_id", "rank", "vec_id", "score")


def _search_query_block(
    block: DataFrame, shards_df: DataFrame, k: int, get_candidates: CandidateGenerator
) -> DataFrame:
    """Search the shards for one query block, materializing eagerly so that only one block is broadcast at a time."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard_row in batch.to_struct_array():
                yield from _search_shard(shard_row, k, get_candidates)

    with setting(shards_df.sparkSession, BATCH_BYTES, SMALL_BATCH):
        return stored(
            shards_df.join(broadcast(block), "dimensions").mapInArrow(
                search_partition, SEARCH_RESULT_SCHEMA
            )
        )


def _search_shard(
    shard_row: pa.StructScalar, k: int, get_candidates: CandidateGenerator
) -> Iterator[pa.RecordBatch]:
    """Rerank one shard's candidates by exact distance and yield the top ``k`` within each query's distance bound."""
    ids, copy_counts = (
        shard_row[name].values.to_numpy() for name in ("vec_ids", "copies")
    )
    vectors = np.frombuffer(shard_row["vectors"].as_buffer(), np.float64).reshape(
        len(copy_counts), -1
    )
    edges = np.frombuffer(shard_row["edges"].as_buffer(), np.int32).reshape(
        len(copy_counts), -1
    )
    graph = ProximityGraph(vectors, edges)
    id_offsets = lengths_to_offsets(copy_counts)
    block = shard_row["queries"].values
    for start in range(0, len(block), POINTS_PER_BATCH):
        query_ids, points, max_distances = block.slice(
            start, POINTS_PER_BATCH
        ).flatten()
        query_ids, points, max_distances = (
            query_ids.to_numpy(),
            list_array_to_matrix(points),
            max_distances.to_numpy(),
        )
        candidates = get_candidates(graph, points)
        query_idx = np.nonzero(candidates != NO_NODE)[0]
        node_ids = candidates[candidates != NO_NODE]
        squared_distances = [
            np.square(vectors[nodes] - point).sum(axis=1)
            for nodes, point in zip(candidates, points)
        ]
        scores = np.sqrt(squared_distances)[candidates != NO_NODE]
        # Duplicate vectors tie, so only their k smallest ids can rank. Keep one extra in case one is the query itself.
        pair_idx, copy_idx = expand_counts(
            np.minimum(copy_counts[node_ids], k + 1)
            * (scores <= max_distances[query_idx])
        )
        vec_ids = ids[id_offsets[node_ids[pair_idx]] + copy_idx]
        is_not_self = vec_ids != query_ids[query_idx[pair_idx]]
        query_idx = query_idx[pair_idx[is_not_self]]
        scores = scores[pair_idx[is_not_self]]
        vec_ids = vec_ids[is_not_self]
        top_k = np.lexsort((vec_ids, scores, query_idx))[
            expand_counts(np.bincount(query_idx))[1] < k
        ]
        yield pa.record_batch(
            {
                "query_id": query_ids[query_idx[top_k]],
                "vec_id": vec_ids[top_k],
                "score": scores[top_k],
            }
        )
