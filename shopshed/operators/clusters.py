"""Exact distance-based clustering of blocks that avoids all-pairs comparison in dense areas.

Space is divided into cubes whose diagonal is shorter than the distance threshold, so blocks in the same cube are
connected without a distance check. Cubes are the graph's nodes, each with a bounded degree. Tasks compute local
components per district (a group of adjacent cubes), leaving only the boundary edges between local components to
the global connected components step.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    collect_set,
    cos,
    count,
    explode,
    floor,
    greatest,
    hypot,
    least,
    lit,
    pmod,
    radians,
    shiftleft,
    struct,
)

from shopshed.functions.geo import (
    AXES,
    EARTH_RADIUS_M,
    DEFAULT_POINT,
    METRES_PER_DEGREE,
    distance_m,
    to_unit_vector,
)
from shopshed.functions.numbers import rounded_sum_or_zero
from shopshed.operators.components import with_component
from shopshed.operators.joins import fan_out_join
from shopshed.operators.proximity import join_within_radius
from shopshed.partitioning import prepare_for_skew_join
from shopshed.sources.scratch import materialize

SUBCUBES_PER_EDGE = 4
# A cube's three indices are bit-packed into one long. They fit for distance thresholds down to MIN_STEP_M.
BITS_PER_AXIS = 21
MIN_STEP_M = 11.0
PATCH = ["cube", "patch"]
OTHER_PATCH = ["other_cube", "other_patch"]
# At this grid cell size, each patch (subcube) is replicated to about three cells instead of nine.
RADII_PER_CELL = 3
# Number of cubes along each edge of a district. Must be a power of two.
DISTRICT_CUBES = 64


def cluster_blocks(clean_blocks: DataFrame, step_m: float = 150.0) -> DataFrame:
    """Cluster blocks connected by hops strictly shorter than ``step_m``, and add each cluster's size and spend."""
    if step_m < MIN_STEP_M:
        raise ValueError(f"step_m must be at least {MIN_STEP_M}")
    patches_per_radius = (
        EARTH_RADIUS_M * math.sqrt(3) / (0.999 * step_m) * SUBCUBES_PER_EDGE
    )
    indices = [floor(F.col(axis) * patches_per_radius) for axis in AXES]
    cube_id = sum(
        shiftleft(floor(index / SUBCUBES_PER_EDGE), BITS_PER_AXIS * dim)
        for dim, index in enumerate(indices)
    )
    patch_id = sum(
        pmod(index, lit(SUBCUBES_PER_EDGE)) * SUBCUBES_PER_EDGE**dim
        for dim, index in enumerate(indices)
    )
    blocks = clean_blocks.select("block_id", "lon", "lat", "spend", *to_unit_vector())
    blocks = materialize(
        blocks.withColumns({"cube": cube_id, "patch": patch_id}).drop(*AXES)
    )

    local_components = materialize(
        _find_local_components(_build_cube_edges(blocks, step_m))
    )
    labels = local_components.select("cube", array_min("pieces").alias("piece"))
    boundary_edges = local_components.select(
        array_min("pieces").alias("a"), explode("pieces").alias("b")
    )
    labelled = blocks.join(labels, "cube", "left").select(
        "block_id", "spend", coalesce("piece", "cube").alias("piece")
    )
    members = materialize(
        with_component(labelled, "piece", boundary_edges).drop("piece")
    )
    cluster_stats = members.groupBy("component").agg(
        F.min("block_id").alias("cluster_id"),
        count("*").alias("cluster_blocks"),
        rounded_sum_or_zero("spend").alias("cluster_spend"),
    )
    members_with_stats = members.join(prepare_for_skew_join(cluster_stats), "component")
    return members_with_stats.select(
        "block_id", "cluster_id", "cluster_blocks", "cluster_spend"
    )


def _build_cube_edges(blocks: DataFrame, step_m: float) -> DataFrame:
    """Return the cube pairs connected by two blocks less than ``step_m`` apart.

    Each cube is divided into patches (subcubes), each represented by one anchor block. Individual blocks are
    compared only when the anchor distance exceeds ``step_m`` by less than the two patches' combined spread, and
    no other patch pair already connects the two cubes.
    """
    lat_span, lon_span = (F.max(axis) - F.min(axis) for axis in ("lat", "lon"))
    max_cos_lat = cos(radians(greatest(F.min("lat"), -F.max("lat"), lit(0.0))))
    # Cap the spread at the patch size, because a patch that crosses the antimeridian has a huge bounding box.
    spread = least(
        hypot(lat_span, lon_span * max_cos_lat) * 1.001 * METRES_PER_DEGREE,
        lit(step_m / SUBCUBES_PER_EDGE),
    )
    patches = materialize(
        blocks.groupBy(PATCH)
        .agg(F.min(struct("lon", "lat")).alias("anchor"), spread.alias("spread_m"))
        .select(*PATCH, "anchor.*", "spread_m")
    )
    other_point = ("other_lon", "other_lat")
    other_patches = patches.toDF(*(f"other_{name}" for name in patches.columns))
    radius_m = step_m * (1 + 2 / SUBCUBES_PER_EDGE)
    edge_key = ["cube", "other_cube"]
    candidates = materialize(
        join_within_radius(
            patches,
            other_patches,
            other_point,
            radius_m,
            cell_m=RADII_PER_CELL * radius_m,
        )
        .where(F.col("cube") < F.col("other_cube"))
        .where(
            F.col("distance_m") - F.col("spread_m") - F.col("other_spread_m") < step_m
        )
        .select(
            *PATCH, *OTHER_PATCH, (F.col("distance_m") < step_m).alias("is_certain")
        )
    )
    confirmed = candidates.where("is_certain").select(edge_key)
    unconfirmed = materialize(
        candidates.where("NOT is_certain").join(
            confirmed.distinct(), edge_key, "left_anti"
        )
    )
    if unconfirmed.isEmpty():
        return confirmed
    points = blocks.select(*PATCH, "lon", "lat").distinct()
    left_points = fan_out_join(points, unconfirmed, PATCH)
    pairs = fan_out_join(
        left_points, points.toDF(*OTHER_PATCH, *other_point), OTHER_PATCH
    )
    return confirmed.unionByName(
        pairs.where(distance_m(DEFAULT_POINT, other_point) < step_m)
        .select(edge_key)
        .distinct()
    )


def _find_local_components(edges: DataFrame) -> DataFrame:
    """Return each ``cube`` with its per-batch connected components (``pieces``), labelled by minimum cube id.

    Edges are partitioned by district, so only the few cubes on a district or batch boundary have several labels.
    """

    def label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cubes, endpoints = np.unique(
                np.concatenate([col.to_numpy() for col in batch.columns]),
                return_inverse=True,
            )
            parent = np.arange(len(cubes))
            endpoints = endpoints.reshape(2, -1)
            while endpoints.size:
                np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
                while (parent != parent[parent]).any():
                    parent = parent[parent]
                endpoints = parent[endpoints]
                endpoints = endpoints[:, endpoints[0] != endpoints[1]]
            yield pa.record_batch([cubes, cubes[parent]], ["cube", "piece"])

    offset_mask = sum(
        (DISTRICT_CUBES - 1) << BITS_PER_AXIS * dim for dim in range(len(AXES))
    )
    partitioned = edges.withColumn(
        "district", F.col("cube").bitwiseAND(~offset_mask)
    ).hint("rebalance", "district")
    sorted_edges = partitioned.sortWithinPartitions("district", "cube").drop("district")
    labels = sorted_edges.mapInArrow(label_components, "cube long, piece long")
    return labels.groupBy("cube").agg(collect_set("piece").alias("pieces"))
