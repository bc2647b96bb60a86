"""Connected components and block clustering match a brute-force reference implementation."""

from __future__ import annotations

import random

import numpy as np
from shopshed.operators.clusters import cluster_blocks
from shopshed.operators.components import with_component
from tests.support import (
    frame,
    sort_rows,
    metres,
    session_settings,
    shuffle_row_counts,
    sorted_tuples,
    capture_parquet_writes,
)


def brute_force_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {frozenset(members) for members in components.values()}


def components_from_labels(labelled):
    return {
        frozenset(node for node, node_label in labelled if node_label == label)
        for _, label in labelled
    }


def test_connected_components_of_chains_stars_and_isolated_nodes(spark):
    randrange = random.Random(5).randrange
    edges = [(node, node + 1) for node in range(150)] + [
        (200, node) for node in range(201, 330)
    ]
    edges += [(randrange(340, 500), randrange(340, 500)) for _ in range(80)] + [
        (180, 180),
        (201, 200),
    ]
    nodes = frame(spark, "node int", zip(range(500)))
    labelled = sorted_tuples(
        with_component(nodes, "node", frame(spark, "a int, b int", edges))
    )
    assert len(labelled) == 500 and components_from_labels(
        labelled
    ) == brute_force_components(range(500), edges)


def test_dense_clusters_near_distance_threshold_match_brute_force(spark):
    """The gaps are close to the distance threshold, so a single pair of blocks decides whether two clusters merge."""
    rng = np.random.default_rng(7)
    easting_m = np.repeat(np.cumsum(rng.uniform(155, 175, 30)), 25) + rng.uniform(
        -8, 8, 750
    )
    lon = (179.98 + easting_m / 111_195 + 180) % 360 - 180
    lat = rng.uniform(-8, 8, 750) / 111_195
    blocks = [
        (f"{i:03d}", "zone", "city", *point, 1.0)
        for i, point in enumerate(zip(lon, lat))
    ]
    expected = brute_force_components(
        range(750),
        np.argwhere(metres(lon[:, None], lat[:, None], lon, lat) < 150).tolist(),
    )
    clusters = sorted_tuples(cluster_blocks(frame(spark, "blocks", blocks)))
    assert 5 < len(expected) < 25
    assert clusters == sort_rows(
        (f"{block:03d}", f"{min(group):03d}", len(group), float(len(group)))
        for group in expected
        for block in group
    )


def test_clusters_sparse_blocks_across_arrow_batches_with_bounded_shuffle(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr("shopshed.operators.joins.TILE_SIDE", 500)
    lon, lat = np.random.default_rng(3).uniform(-0.02, 0.02, (2, 1_000))
    blocks = frame(
        spark,
        "blocks",
        [(str(n), "zone", "city", *point) for n, point in enumerate(zip(lon, lat))],
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "200"}
    ):
        clusters, written_dfs = capture_parquet_writes(lambda: cluster_blocks(blocks))
    expected = brute_force_components(
        range(1_000),
        np.argwhere(metres(lon[:, None], lat[:, None], lon, lat) < 150).tolist(),
    )
    assert (
        components_from_labels(
            sorted_tuples(clusters.selectExpr("int(block_id)", "cluster_id"))
        )
        == expected
    )
    assert max(shuffle_row_counts(*written_dfs)) < 4_000
