"""Grid-based spatial joins return the same pairs as a brute-force distance comparison."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from shopshed.functions.geo import SITE_POINT
from shopshed.operators.proximity import (
    filter_by_bounding_box,
    anti_join_within_radius,
    join_within_radius,
)
from tests.support import frame, sort_rows, metres, session_settings, sorted_tuples

CLUSTER_LOCATIONS = [
    (0, 0),
    (180, 10),
    (-180, -65),
    (20, 89.995),
    (-100, -89.99),
    (77, 84),
]
EDGE_CASE_POINTS = [
    (180.0, 10.0),
    (-180.0, 10.0),
    (0.0, 90.0),
    (123.0, 90.0),
    (5.0, -90.0),
    (None, 0.0),
]


def random_points(seed, count):
    rng = np.random.default_rng(seed)
    lon, lat = np.array(CLUSTER_LOCATIONS)[
        rng.integers(len(CLUSTER_LOCATIONS), size=count)
    ].T
    lon = (
        lon + rng.normal(0, 0.006, count) / np.cos(np.radians(lat)) + 180
    ) % 360 - 180
    lat = np.clip(lat + rng.normal(0, 0.006, count), -90, 90)
    return [
        (point_id, *point)
        for point_id, point in enumerate(
            [*zip(lon.tolist(), lat.tolist()), *EDGE_CASE_POINTS]
        )
    ]


POINTS = random_points(1, 1500)
CENTRES = random_points(2, 200)
DISTANCE_MATRIX = metres(
    *np.array(POINTS, float)[:, 1:].T[:, :, None],
    *np.array(CENTRES, float)[:, 1:].T[:, None, :],
)


@pytest.fixture
def points(spark):
    return frame(spark, "point int, lon double, lat double", POINTS)


def make_centres(spark, radii):
    rows = [(*centre, radius) for centre, radius in zip(CENTRES, radii)]
    return frame(
        spark, "centre int, site_lon double, site_lat double, reach double", rows
    )


@pytest.mark.parametrize("reach", [150.0, 500.0, 3000.0])
def test_join_with_fixed_radius(spark, points, reach):
    pairs = join_within_radius(
        points, make_centres(spark, [None] * len(CENTRES)), SITE_POINT, reach
    )
    assert sorted_tuples(pairs, "point", "centre") == sort_rows(
        map(tuple, np.argwhere(DISTANCE_MATRIX < reach).tolist())
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_join_with_per_centre_radius(spark, points, broadcast_limit):
    radius_cases = [
        None,
        -5.0,
        0.0,
        60.0,
        200.0,
        900.0,
        8000.0,
        9000.0,
        7e5,
        8e6,
        1.9e7,
        1e300,
        np.inf,
    ]
    radii = [radius_cases[i % len(radius_cases)] for i in range(len(CENTRES))]
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        pairs = sorted_tuples(
            join_within_radius(
                points, make_centres(spark, radii), SITE_POINT, col("reach")
            ),
            "point",
            "centre",
        )
    assert pairs == sort_rows(
        map(tuple, np.argwhere(DISTANCE_MATRIX < np.array(radii, float)).tolist())
    )


def test_anti_join_returns_points_outside_radius(spark, points):
    unmatched_df = anti_join_within_radius(
        points, make_centres(spark, [None] * len(CENTRES)), SITE_POINT, 200.0
    )
    expected = np.argwhere(
        ~(DISTANCE_MATRIX < 200).any(axis=1) & ~np.isnan(DISTANCE_MATRIX).all(axis=1)
    ).tolist()
    assert 0 < len(expected) < len(POINTS) and sorted_tuples(
        unmatched_df, "point"
    ) == sort_rows(map(tuple, expected))


@pytest.mark.parametrize("spot", CLUSTER_LOCATIONS)
def test_bounding_box_filter_keeps_all_points_within_radius(spark, points, spot):
    in_bbox = sorted_tuples(
        filter_by_bounding_box(
            points, frame(spark, "lon double, lat double", [spot]), lit(800.0)
        ),
        "point",
    )
    in_radius = np.flatnonzero(metres(*np.array(POINTS, float)[:, 1:].T, *spot) < 800)
    assert (
        set(zip(in_radius)) <= set(in_bbox)
        and 0 < len(in_radius) <= len(in_bbox) < len(POINTS) / 4
    )
