"""Build a prefix trie of conversations to measure the savings from training or caching on shared prefixes.

The trie is computed without tree traversal. Identical conversations are deduplicated into one weighted sequence, with
a list of their ids. An anti join finds the leaves: sequences that are not a proper prefix of another. Node metrics are
then aggregated over the weighted prefixes of the sequences, so a common prefix costs one row per task.

Texts are hashed on read. A node id is derived from the sum of its turns' hashes, each combined with its depth. This
is a running total, so it can be distributed across tasks even for a single very long conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    count,
    desc,
    isnotnull,
    lit,
    max_by,
    octet_length,
    regexp_count,
    sha2,
    shiftright,
    sort_array,
    struct,
    substring,
    unhex,
    when,
)

from shopshed.functions.numbers import coalesce_zero
from shopshed.llm.corpus import stored, text_or_empty
from shopshed.operators.joins import LookupJoin
from shopshed.operators.ordering import with_row_number, with_running_totals
from shopshed.partitioning import prepare_for_skew_join, select_distinct_keys

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Conversations that end at a node are grouped into blocks spanning 2**END_BLOCK_BITS consecutive ids.
END_BLOCK_BITS = 12
DIGESTS_PER_BATCH = 10_000


def hash_turns(conversations: DataFrame) -> DataFrame:
    """Return ``conv_id``, ``depth``, ``digest`` and ``n_words`` for each turn, plus a depth-0 row per conversation.

    Turns are ordered by ``turn``, nulls first, with ties broken by ``role`` and ``text``. A null role or text is
    treated as empty, and texts are never truncated. Duplicate rows count as separate turns, and rows with a null
    ``conv_id`` are dropped. No other columns are read.
    """
    content = struct(text_or_empty("role").alias("role"), text_or_empty().alias("text"))
    rows = conversations.where(isnotnull("conv_id")).select(
        struct(col("conv_id").cast("long").alias("conv_id"), "turn").alias("place"),
        content.alias("content"),
    )
    # Keep the text only for turns with a duplicate turn number, where it is needed as a tiebreaker.
    ties = stored(rows.groupBy("place").count().where(col("count") > 1))
    serialized = concat_ws(
        ":", octet_length("content.role"), "content.role", "content.text"
    )
    turns = rows.join(ties, "place", "left").select(
        "place.*",
        when(isnotnull("count"), col("content")).alias("content"),
        _digest(serialized).alias("digest"),
        regexp_count("content.text", lit(WORD_PATTERN)).cast("long").alias("n_words"),
    )
    turns = with_row_number(
        turns, ["conv_id"], ["turn", "content"], "depth", "long"
    ).drop("turn", "content")
    roots = (
        rows.select("place.conv_id")
        .distinct()
        .selectExpr("*", "X'' AS digest", "0L AS n_words", "0L AS depth")
    )
    return turns.unionByName(roots)


class PrefixTrie:
    """A trie built from the output of ``hash_turns``. A conversation with only a depth-0 row ends at the root.

    Empty input produces no nodes, not even a root.
    """

    def __init__(self, turns: DataFrame) -> None:
        paths = stored(_build_paths(turns))
        self._ends = stored(
            paths.groupBy("conv_id").agg(max_by("node_id", "depth").alias("node_id"))
        )
        sequences = self._ends.groupBy("node_id").agg(
            F.min("conv_id").alias("conv_id"), count("*").alias("weight")
        )
        proper_prefixes = select_distinct_keys(
            paths.select(col("parent_id").alias("node_id")), "node_id"
        )
        leaves = sequences.join(proper_prefixes, "node_id", "left_anti").select(
            "conv_id", lit(True).alias("is_leaf")
        )
        # Represent each distinct sequence by the path of the conversation with the lowest id.
        self._prefixes = stored(
            paths.join(
                sequences.drop("node_id").join(leaves, "conv_id", "left"), "conv_id"
            )
        )

    def nodes(self) -> DataFrame:
        """Return one row per ``node_id``, with its ``depth`` and the lowest ``conv_id`` of the node and of its parent.

        ``n_convs`` counts the conversations that pass through or end at the node, ``n_children`` its children and
        ``n_leaves`` the leaves of its subtree. ``saved_tokens`` is the number of words saved in the subtree by storing
        each node's turn once instead of once per conversation.
        """
        conv_aggregates = F.min("conv_id").alias("conv_id"), F.sum("weight").alias(
            "n_convs"
        )
        by_node = self._prefixes.groupBy("node_id", "parent_id", "depth", "n_words")
        nodes = stored(
            by_node.agg(*conv_aggregates, count("is_leaf").alias("n_leaves"))
        )
        child_counts = nodes.groupBy(col("parent_id").alias("node_id")).agg(
            count("*").alias("n_children")
        )
        # Only shared parents need a lookup: a parent with one conversation has the same conv_id as its child.
        shared = nodes.where(col("n_convs") > 1)
        parents = shared.select(
            col("node_id").alias("parent_id"), col("conv_id").alias("parent_conv_id")
        )
        # The join key can be skewed: the root or a common system prompt may have a child for every conversation.
        with_parents = LookupJoin(nodes, "parent_id").join(nodes, parents, "left")
        return (
            with_parents.join(prepare_for_skew_join(child_counts), "node_id", "left")
            .join(prepare_for_skew_join(self._savings(shared)), "node_id", "left")
            .select(
                "node_id",
                "conv_id",
                "depth",
                when(col("depth") > 0, coalesce("parent_conv_id", "conv_id")).alias(
                    "parent_conv_id"
                ),
                "n_convs",
                coalesce_zero("n_children").alias("n_children"),
                "n_leaves",
                coalesce_zero("saved_tokens").alias("saved_tokens"),
            )
        )

    def end_lists(self) -> DataFrame:
        """Return the sorted ``conv_ids`` ending at each ``node_id``, in bounded ``block``s numbered in id order."""
        block = shiftright("conv_id", END_BLOCK_BITS).alias("block")
        return self._ends.groupBy("node_id", block).agg(
            sort_array(collect_list("conv_id")).alias("conv_ids")
        )

    def _savings(self, shared: DataFrame) -> DataFrame:
        """Sum saved tokens per subtree by rolling each node's savings up the path of its lowest ``conv_id``."""
        savings = shared.select(
            "conv_id", "depth", ((col("n_convs") - 1) * col("n_words")).alias("saving")
        )
        paths = self._prefixes.join(
            select_distinct_keys(savings, "conv_id"), "conv_id", "left_semi"
        )
        path_savings = paths.select("conv_id", "depth", "node_id").join(
            savings, ["conv_id", "depth"], "left"
        )
        cumulative = with_running_totals(
            path_savings, ["conv_id"], [desc("depth")], below=coalesce_zero("saving")
        )
        return cumulative.groupBy("node_id").agg(F.sum("below").alias("saved_tokens"))


def hash_end_lists(end_lists: DataFrame) -> DataFrame:
    """Hash each ``node_id``'s comma-separated ids into ``ends_sha256``, streaming the blocks to bound memory use."""

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            row
            for batch in batches
            for row in zip(batch["node_id"].to_pylist(), batch["ids"].to_pylist())
        )
        rows = (
            {"node_id": node, "ends_sha256": _sha256(group)}
            for node, group in groupby(blocks, itemgetter(0))
        )
        while batch := list(islice(rows, DIGESTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch)

    ids = array_join(col("conv_ids").cast("array<string>"), ",").alias("ids")
    ordered = (
        end_lists.select("node_id", "block", ids)
        .repartition("node_id")
        .sortWithinPartitions("node_id", "block")
    )
    return ordered.mapInArrow(hash_partition, "node_id binary, ends_sha256 string")


def _sha256(blocks: Iterator[tuple[bytes, str]]) -> str:
    hasher = hashlib.sha256()
    for index, (_, ids) in enumerate(blocks):
        hasher.update(f"{',' if index else ''}{ids}".encode())
    return hasher.hexdigest()


def _digest(text: Column) -> Column:
    return unhex(substring(sha2(text, 256), 1, 32))


def _build_paths(turns: DataFrame) -> DataFrame:
    """Compute the ``node_id`` and ``parent_id`` of each turn."""
    salted = sha2(concat(col("depth").cast("string").cast("binary"), "digest"), 256)
    terms = {
        f"term_{part}": conv(substring(salted, 1 + 15 * part, 15), 16, 10).cast("long")
        for part in range(2)
    }
    sums = {f"sum_{name}": col(name).cast("decimal(28, 0)") for name in terms}
    cumulative = with_running_totals(
        turns.withColumns(terms).drop("digest"), ["conv_id"], ["depth"], **sums
    )
    parent_sums = (col(total) - col(term) for total, term in zip(sums, terms))
    return cumulative.select(
        "conv_id",
        "depth",
        "n_words",
        _digest(concat_ws(" ", *sums)).alias("node_id"),
        when(col("depth") > 0, _digest(concat_ws(" ", *parent_sums))).alias(
            "parent_id"
        ),
    )
