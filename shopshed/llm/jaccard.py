"""Jaccard similarity self-join on word n-grams: MinHash LSH finds candidates, and full n-gram sets verify them.

The candidate pairs of a bucket are never materialized as rows. Identical texts are deduplicated first. Each bucket is
then keyed by its minimum doc id, its *leader*, and a text's n-grams are shuffled once to each of its few distinct
leaders. There, pairs are verified as a matrix, each only in the first band it shares, to avoid double counting. A
leader with many members is split into blocks, and each pair of blocks is processed as one *tile*.

The tile count is quadratic in the number of members, so a hot bucket first has its *core* extracted: the texts within
half the maximum distance of the bucket's consensus n-gram set. Jaccard distance is a metric, so by the triangle
inequality these all match each other and only need comparing with texts outside the core. When link counts are not
needed, any texts already known to be in the same cluster form a core, regardless of their pairwise similarity.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    make_valid_utf8,
    map_from_entries,
    map_values,
    pmod,
    posexplode,
    sequence,
    sha2,
    size,
    struct,
    unhex,
    when,
    xxhash64,
)

from shopshed.llm.arrays import (
    matrix_to_list_array,
    list_array_to_matrix,
    changes,
    flatten_list_array,
    to_list_array,
    lengths_to_offsets,
    split_text_batches,
)
from shopshed.llm.corpus import select_document_texts, bloom_prefilter, stored
from shopshed.llm.minhash import (
    LshBanding,
    hash_ngrams,
    compute_intersection_sizes,
    find_connected_components,
)
from shopshed.operators.components import with_component
from shopshed.partitioning import prepare_for_skew_join, repartition_if_small

PORTION_BYTES = 512 << 10
# Up to this many blocks, replicating each member to every block is cheaper than the extra pass to find a core.
HOT_BUCKET_BLOCKS = 8
# Rounds of random block assignment used to pre-cluster a hot bucket. With two, blocks overlap and their clusters merge.
RESHUFFLE_ROUNDS = 2


class JaccardJoin:
    """Links documents whose word ``n``-gram sets have a Jaccard similarity of at least ``threshold``.

    Words are lower-cased and split on ASCII whitespace. A text with fewer than ``n`` words yields one n-gram. Null,
    empty and whitespace-only texts have no n-grams and never match. Rows with a null id are dropped, and rows with
    the same id count as one document. Empty input returns no rows.

    A pair exactly at the threshold is found with probability ``recall``, and more similar pairs almost certainly.
    There are no false positives. Each side of a tile is capped at roughly ``tile_texts`` texts or ``tile_grams``
    n-grams.
    """

    def __init__(
        self,
        documents: DataFrame,
        n: int = 5,
        threshold: float = 0.8,
        recall: float = 0.9999,
        max_hashes: int = 128,
        tile_texts: int = 512,
        tile_grams: int = 1 << 20,
    ) -> None:
        self.n = n
        self.threshold = threshold
        self.tile_texts = tile_texts
        self.tile_grams = tile_grams
        self.banding = LshBanding.for_recall(threshold, recall, max_hashes)
        self.texts = select_document_texts(documents).withColumn(
            "text", make_valid_utf8("text")
        )
        hashed_texts = repartition_if_small(self.texts).withColumn(
            "digest", unhex(sha2("text", 256))
        )
        schema = "doc_id long, digest binary, n_grams long, bands array<long>"
        self.signatures = stored(
            hashed_texts.mapInArrow(
                partial(_compute_signatures, n, self.banding), schema
            )
        )
        self.originals = stored(
            self.signatures.groupBy("digest").agg(
                F.min("doc_id").alias("doc_id"), count("*").alias("copies")
            )
        )

    def membership(self) -> DataFrame:
        """Map each ``doc_id`` with at least one word to ``original_id``, the minimum id with identical text."""
        originals = self.originals.select("digest", col("doc_id").alias("original_id"))
        return self.signatures.join(originals, "digest").select("doc_id", "original_id")

    def pairs(self) -> DataFrame:
        """Return ``left_id``, ``right_id`` and ``similarity`` for all matching originals, with the smaller id left.

        The output is quadratic in the size of a near-duplicate cluster. Use ``classes`` to count links without
        materializing them.
        """
        candidates = _with_empty_cores(self._candidates())
        return self._over_tiles(
            candidates, _list_links, "left_id long, right_id long, similarity double"
        )

    def classes(self) -> DataFrame:
        """Return each document's ``class_id`` (its cluster's minimum id) and ``n_links``, exact duplicates included."""
        candidates = self._with_cores(self._candidates())
        tile_links = self._over_tiles(
            candidates, _summarise_links, "doc_id long, root long, links long"
        )
        core_links = candidates.where(col("core_links") > 0).selectExpr(
            "doc_id", "core AS root", "core_links AS links"
        )
        summaries = stored(tile_links.unionByName(core_links))
        link_counts = summaries.groupBy("doc_id").agg(F.sum("links").alias("links"))
        edges = summaries.selectExpr("doc_id AS a", "root AS b")
        link_counts = stored(
            with_component(link_counts, "doc_id", edges, ordered_steps=3)
        )
        class_ids = prepare_for_skew_join(
            link_counts.groupBy("component").agg(F.min("doc_id").alias("class_id"))
        )
        by_digest = self.originals.join(
            link_counts.join(class_ids, "component"), "doc_id", "left"
        ).select(
            "digest",
            coalesce("class_id", "doc_id").alias("class_id"),
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        )
        by_document = self.signatures.join(
            by_digest.where(col("n_links") > 0), "digest"
        )
        class_id = coalesce("class_id", "doc_id").alias("class_id")
        return (
            self.texts.join(by_document, "doc_id", "left")
            .select("doc_id", class_id, "n_links")
            .fillna(0, "n_links")
        )

    def redundant(self) -> DataFrame:
        """Return ``doc_id`` and ``class_id`` for all but the minimum id of each cluster, without counting links.

        Texts in a hot bucket are first compared within a few random blocks. Texts connected in that pass are not
        compared again, so the cost of a large near-duplicate cluster is linear in its size.
        """
        candidates = self._with_known_classes(self._candidates())
        tile_edges = self._over_tiles(
            candidates, _summarise_links, "doc_id long, root long, links long"
        ).drop("links")
        edges = stored(
            tile_edges.union(candidates.select("doc_id", "core").dropna()).toDF(
                "a", "b"
            )
        )
        clustered = self.originals.join(_find_component_cores(edges), "doc_id", "left")
        by_digest = clustered.where("copies > 1 OR core < doc_id").selectExpr(
            "digest", "coalesce(core, doc_id) AS class_id"
        )
        return (
            self.signatures.join(by_digest, "digest")
            .where("doc_id > class_id")
            .select("doc_id", "class_id")
        )

    def _with_known_classes(self, candidates: DataFrame) -> DataFrame:
        """Add ``core`` for texts in hot buckets: the minimum id reachable through matches within random blocks."""
        threshold = self.threshold

        def connect_block(block: pa.Table) -> pa.Table:
            return _connect_block(block, threshold)

        assignments = candidates.select(
            "doc_id", "load", explode("visits").alias("leader")
        )
        hot_buckets = assignments.groupBy("leader").agg(
            self._blocks(F.sum("load")).alias("blocks")
        )
        hot_buckets = stored(hot_buckets.where(col("blocks") > RESHUFFLE_ROUNDS))
        if hot_buckets.isEmpty():
            return _with_empty_cores(candidates)
        bucket_list = collect_list(struct("leader", "blocks")).alias("homes")
        members = self._with_grams(
            stored(
                assignments.join(hot_buckets, "leader")
                .groupBy("doc_id")
                .agg(bucket_list)
            )
        )
        edges = (
            members.select("doc_id", "grams", inline("homes"))
            .withColumn("turn", explode(lit([*range(RESHUFFLE_ROUNDS)])))
            .withColumn("block", pmod(xxhash64("doc_id", "leader", "turn"), "blocks"))
            .groupBy("leader", "turn", "block")
            .applyInArrow(connect_block, "a long, b long")
        )
        return stored(
            candidates.join(_find_component_cores(stored(edges)), "doc_id", "left")
        )

    def _candidates(self) -> DataFrame:
        """Return the originals that share an LSH bucket, with their per-band ``leaders`` and their tile ``load``."""
        originals = self.signatures.drop("digest").join(
            self.originals.drop("digest"), "doc_id"
        )
        bucket_entries = originals.select(
            "doc_id", posexplode("bands").alias("band", "bucket")
        )
        shared_buckets = (
            bucket_entries.groupBy("bucket")
            .agg(F.min("doc_id").alias("leader"), count("*").alias("members"))
            .where(col("members") > 1)
        )
        leader_by_band = map_from_entries(collect_list(struct("band", "leader"))).alias(
            "led"
        )
        members = (
            bucket_entries.join(prepare_for_skew_join(shared_buckets), "bucket")
            .groupBy("doc_id")
            .agg(leader_by_band)
        )
        # A text in a singleton bucket is its own leader.
        leaders = array(
            *(
                coalesce(col("led")[band], "doc_id")
                for band in range(self.banding.bands)
            )
        )
        return stored(
            members.join(originals, "doc_id").select(
                "doc_id",
                "copies",
                greatest("n_grams", lit(self.tile_grams // self.tile_texts)).alias(
                    "load"
                ),
                leaders.alias("leaders"),
                array_distinct(map_values("led")).alias("visits"),
            )
        )

    def _with_cores(self, candidates: DataFrame) -> DataFrame:
        """Add ``core`` (the minimum id in the text's core, if any) and ``core_links`` (its count of other documents).

        Each text is compared only with the consensus of its largest hot bucket. The consensus is sampled from one
        block of that bucket; a poor sample shrinks the core but does not affect correctness.
        """
        assignments = candidates.select(
            "doc_id", "copies", "load", explode("visits").alias("leader")
        )
        hot_buckets = assignments.groupBy("leader").agg(F.sum("load").alias("crowd"))
        num_blocks = self._blocks(col("crowd"))
        hot_buckets = stored(hot_buckets.where(num_blocks > HOT_BUCKET_BLOCKS))
        if hot_buckets.isEmpty():
            return _with_empty_cores(candidates)
        largest_bucket = F.max(struct("crowd", "leader")).alias("largest")
        primary_buckets = (
            assignments.join(hot_buckets, "leader")
            .groupBy("doc_id", "copies")
            .agg(largest_bucket)
        )
        members = stored(
            self._with_grams(
                stored(primary_buckets.select("doc_id", "copies", "largest.*"))
            )
        )
        sample_blocks = members.where(_assign_block(num_blocks) == 0).groupBy("leader")
        consensus = stored(
            sample_blocks.applyInArrow(
                _find_consensus_ngrams, "leader long, consensus array<long>"
            )
        )
        overlap = size(array_intersect("grams", "consensus"))
        is_in_core = (
            overlap / (size("grams") + size("consensus") - overlap)
            > (1 + self.threshold) / 2
        )
        core_members = stored(
            members.join(consensus, "leader")
            .where(is_in_core)
            .select("doc_id", "copies", "leader")
        )
        cores = prepare_for_skew_join(
            core_members.groupBy("leader").agg(
                F.min("doc_id").alias("core"), F.sum("copies").alias("members")
            )
        )
        core_labels = core_members.join(cores, "leader").selectExpr(
            "doc_id", "core", "members - copies AS core_links"
        )
        return stored(candidates.join(core_labels, "doc_id", "left"))

    def _routes(self, candidates: DataFrame) -> DataFrame:
        """Return ``to`` for each text: per leader, its ``block`` and ``reach``, the number of blocks to compare with.

        A leader's largest core goes in its last blocks, which are compared only with the blocks outside that core.
        """
        assignments = candidates.select(
            "doc_id", "core", "load", explode("visits").alias("leader")
        )
        load_by_core = assignments.groupBy("leader", "core").agg(
            F.sum("load").alias("load")
        )
        largest_core = F.max(when(isnotnull("core"), struct("load", "core"))).alias(
            "largest"
        )
        core_load = coalesce("largest.load", lit(0))
        bucket_sizes = load_by_core.groupBy("leader").agg(
            F.sum("load").alias("load"), largest_core
        )
        bucket_sizes = bucket_sizes.select(
            "leader",
            col("largest.core").alias("largest_core"),
            self._blocks(core_load).alias("inner"),
            self._blocks(col("load") - core_load).alias("outer"),
        )
        core_blocks = col("inner")
        other_blocks = col("outer")
        is_in_core = col("core") == col("largest_core")
        return (
            assignments.join(prepare_for_skew_join(bucket_sizes), "leader")
            .where(other_blocks > 0)
            .withColumn(
                "block",
                when(is_in_core, other_blocks + _assign_block(core_blocks)).otherwise(
                    _assign_block(other_blocks)
                ),
            )
            .withColumn(
                "reach",
                when(is_in_core, other_blocks).otherwise(other_blocks + core_blocks),
            )
            .groupBy("doc_id")
            .agg(collect_list(struct("leader", "block", "reach")).alias("to"))
        )

    def _over_tiles(
        self,
        candidates: DataFrame,
        tile_func: Callable[[pa.Table, float], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Partition each leader's members and their n-gram sets into blocks, and apply ``tile_func`` to each tile."""
        threshold = self.threshold

        def verify_tile(tile: pa.Table) -> pa.Table:
            return tile_func(tile, threshold)

        # Treat a text outside any core as a singleton core.
        members = candidates.select(
            "doc_id", "copies", "leaders", coalesce("core", "doc_id").alias("core")
        )
        block = col("block")
        other_block = col("other")
        return (
            self._with_grams(stored(members.join(self._routes(candidates), "doc_id")))
            .select(*members.columns, "grams", inline("to"))
            .withColumn("other", explode(sequence(lit(0), col("reach") - 1)))
            .withColumns(
                {"low": least(block, other_block), "high": greatest(block, other_block)}
            )
            .drop("other", "reach")
            .groupBy("leader", "low", "high")
            .applyInArrow(verify_tile, schema)
        )

    def _with_grams(self, selected_docs: DataFrame) -> DataFrame:
        """Add ``grams``, the sorted n-gram set, to a materialized DataFrame of documents."""
        n = self.n

        @arrow_udf("array<long>")
        def ngram_sets_udf(texts: pa.Array) -> pa.Array:
            return _build_ngram_sets(texts, n)

        texts = bloom_prefilter(self.texts, selected_docs).join(
            selected_docs.hint("shuffle_hash"), "doc_id"
        )
        return texts.select(
            *selected_docs.columns, ngram_sets_udf("text").alias("grams")
        )

    def _blocks(self, load: Column) -> Column:
        return ceil(load / self.tile_grams)


def _assign_block(blocks: Column) -> Column:
    return pmod(xxhash64("doc_id"), blocks)


def _with_empty_cores(candidates: DataFrame) -> DataFrame:
    return candidates.withColumns(
        {"core": lit(None).cast("long"), "core_links": lit(0).cast("long")}
    )


def _find_component_cores(edges: DataFrame) -> DataFrame:
    """Return each source vertex ``a`` as ``doc_id``, with the minimum id of its connected component as ``core``."""
    components = stored(
        with_component(
            edges.selectExpr("a AS doc_id").distinct(), "doc_id", edges, ordered_steps=3
        )
    )
    core_ids = prepare_for_skew_join(
        components.groupBy("component").agg(F.min("doc_id").alias("core"))
    )
    return components.join(core_ids, "component").select("doc_id", "core")


def _compute_signatures(
    n: int, banding: LshBanding, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, _ in split_text_batches(batches, PORTION_BYTES):
        ngrams, counts = hash_ngrams(batch["text"], n)
        non_empty = (
            batch.select(["doc_id", "digest"])
            .append_column("n_grams", pa.array(counts))
            .filter(counts > 0)
        )
        yield non_empty.append_column(
            "bands",
            matrix_to_list_array(
                banding.hashes(ngrams, lengths_to_offsets(counts[counts > 0]))
            ),
        )


def _build_ngram_sets(texts: pa.Array, n: int) -> pa.Array:
    ngram_sets = []
    for batch, _ in split_text_batches(
        [pa.record_batch({"text": texts})], PORTION_BYTES
    ):
        ngrams, counts = hash_ngrams(batch["text"], n)
        sorted_ngrams = map(
            np.sort, np.split(ngrams.view(np.int64), np.cumsum(counts)[:-1])
        )
        ngram_sets += [hashes[changes(hashes)] for hashes in sorted_ngrams]
    return to_list_array(
        np.concatenate(ngram_sets),
        lengths_to_offsets([len(hashes) for hashes in ngram_sets]),
    )


def _find_consensus_ngrams(block: pa.Table) -> pa.Table:
    """Return the n-grams that occur in more than half of the block's texts."""
    ngrams, doc_freqs = np.unique(
        flatten_list_array(block["grams"])[0], return_counts=True
    )
    return pa.table(
        {
            "leader": block["leader"][:1],
            "consensus": matrix_to_list_array(ngrams[None, 2 * doc_freqs > len(block)]),
        }
    )


def _connect_block(block: pa.Table, threshold: float) -> pa.Table:
    """Return an edge from each text to the minimum id of its connected component within the block."""
    block, all_rows = block.sort_by("doc_id"), slice(0, len(block))
    ngrams, offsets = flatten_list_array(block["grams"])
    overlaps = compute_intersection_sizes(ngrams, offsets, all_rows, all_rows)
    sizes = np.diff(offsets)
    ids = block["doc_id"].to_numpy()
    edges = np.nonzero(
        np.triu(overlaps / (sizes[:, None] + sizes - overlaps) >= threshold, 1)
    )
    return pa.table({"a": ids, "b": ids[find_connected_components(len(block), *edges)]})


def _verify_candidates(
    tile: pa.Table, threshold: float
) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]:
    """Return the tile sorted by block, plus the two row indices and the similarity of each match this tile owns."""
    tile = tile.sort_by("block")
    leader, low, high = (tile[name][0].as_py() for name in ("leader", "low", "high"))
    left = slice(0, int(np.searchsorted(tile["block"].to_numpy(), low, "right")))
    right = left if low == high else slice(left.stop, len(tile))
    ngrams, offsets = flatten_list_array(tile["grams"])
    overlaps = compute_intersection_sizes(ngrams, offsets, left, right)
    sizes = np.diff(offsets)
    similarity = overlaps / (sizes[left, None] + sizes[right] - overlaps)
    is_unassigned = (similarity >= threshold) & (
        np.arange(left.stop)[:, None] < np.arange(right.start, right.stop)
    )
    cores = tile["core"].to_numpy()
    is_unassigned &= cores[left, None] != cores[right]
    is_owned = np.zeros_like(is_unassigned)
    for band_leaders in list_array_to_matrix(tile["leaders"]).T:
        collisions = is_unassigned & (band_leaders[left, None] == band_leaders[right])
        is_owned |= collisions & (band_leaders[right] == leader)
        is_unassigned ^= collisions
        if not is_unassigned.any():
            break
    left_idx, right_idx = np.nonzero(is_owned)
    return tile, left_idx, right_idx + right.start, similarity[left_idx, right_idx]


def _list_links(tile: pa.Table, threshold: float) -> pa.Table:
    tile, left_idx, right_idx, similarity = _verify_candidates(tile, threshold)
    left_id, right_id = np.sort(
        tile["doc_id"].to_numpy()[np.stack([left_idx, right_idx])], axis=0
    )
    return pa.table(
        {"left_id": left_id, "right_id": right_id, "similarity": similarity}
    )


def _summarise_links(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each linked text's number of matching documents and its connected component root within the tile."""
    tile, left_idx, right_idx, _ = _verify_candidates(tile, threshold)
    ids = tile["doc_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    link_counts = (
        np.bincount(left_idx, copies[right_idx], len(tile))
        + np.bincount(right_idx, copies[left_idx], len(tile))
    ).astype(np.int64)
    sorted_ids, rank = np.unique(ids, return_inverse=True)
    root = sorted_ids[
        find_connected_components(len(tile), rank[left_idx], rank[right_idx])[rank]
    ]
    return pa.table({"doc_id": ids, "root": root, "links": link_counts}).filter(
        link_counts > 0
    )
