"""Compute each scenario's spend-weighted geometric median on the sphere.

All scenarios are optimized together. Each iteration scans the demand, evaluates a few trial points per scenario
and keeps the lowest-cost one. A scenario stops iterating once its gradient is within tolerance. Each step needs
only aggregates, so no task has to hold all of a scenario's blocks. Demand is materialized once as a bucketed
table, so only the trial points are shuffled to join it.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat,
    cos,
    explode,
    floor,
    hypot,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    radians,
    sequence,
    sin,
    transform,
    try_divide,
    when,
    xxhash64,
)

from shopshed.functions import geo
from shopshed.functions.geo import AXES, EARTH_RADIUS_M, DEFAULT_POINT, SITE_POINT
from shopshed.functions.numbers import coalesce_zero
from shopshed.operators.joins import fan_out_join, with_surrogate_key
from shopshed.operators.ordering import top_n_per_group
from shopshed.partitioning import prepare_for_skew_join
from shopshed.session import run_concurrently
from shopshed.sources.saved_table import MOST_BUCKETS
from shopshed.sources.scratch import materialize, materialize_bucketed

# At gradient norm s the cost is at most (1 + s) / (1 - s) times the minimum, so this keeps it within 0.1%.
GRADIENT_TOLERANCE = 4e-4
# Blocks within this fraction of the mean distance count as coincident with the point, where the cost is not smooth.
COINCIDENCE_TOLERANCE = 1e-5
# Damping for Newton steps. Low damping helps when demand is nearly collinear and the cost is flat along that line.
DAMPING_FACTORS = (0.2, 0.02, 0.002)
# Demand spread over continents can have several local minima, so each region gets its own starting point.
# The sizes are in Earth radii.
REGION_EDGE = 0.5
REGION_DIAMETER = 0.9
MIN_START_SEPARATION = 0.05
# Target number of blocks per salted slice of a scenario, and per bucket of slices.
SLICE_BLOCKS, BUCKET_BLOCKS = 50_000, 1_000_000
SALTED_SITE_KEY = ["site_no", "slice"]


def find_optimal_positions(
    sites: DataFrame, zones: DataFrame, clean_blocks: DataFrame
) -> DataFrame:
    """Return the optimal position of each site with spend in its ``zones``, with current and optimal mean distances."""
    spark = sites.sparkSession
    blocks_with_spend = clean_blocks.where(col("spend") > 0).select(
        "zone_id", "spend", *DEFAULT_POINT
    )
    blocks, zones = run_concurrently(
        spark,
        lambda: with_surrogate_key(blocks_with_spend, "block_no"),
        lambda: materialize(zones),
    )
    zone_sizes = prepare_for_skew_join(blocks.groupBy("zone_id").count())
    scenario_sizes = (
        zones.join(zone_sizes, "zone_id")
        .groupBy("scenario_id")
        .agg(F.sum("count").alias("block_count"))
    )
    sites = with_surrogate_key(
        sites.select("scenario_id", *geo.alias_coordinates(SITE_POINT)).join(
            scenario_sizes, "scenario_id"
        ),
        "site_no",
    )
    slice_count = ceil(col("block_count") / SLICE_BLOCKS)
    salted_sites = sites.select(
        "site_no",
        *SITE_POINT,
        explode(sequence(lit(0), slice_count - 1)).alias("slice"),
    )

    site_zones = zones.join(sites, "scenario_id").select(
        "zone_id", "site_no", "block_count"
    )
    salt = pmod(xxhash64("block_no"), slice_count).alias("slice")
    site_blocks = fan_out_join(blocks, site_zones, ["zone_id"]).select(
        "site_no", salt, "spend", *DEFAULT_POINT
    )
    num_buckets = math.ceil(
        sites.agg(coalesce_zero(F.sum("block_count"))).first()[0] / BUCKET_BLOCKS
    )
    num_buckets = min(
        max(num_buckets, spark.sparkContext.defaultParallelism), MOST_BUCKETS
    )
    bucketed = materialize_bucketed(site_blocks, SALTED_SITE_KEY, num_buckets)
    demand = bucketed.select(*SALTED_SITE_KEY, "spend", *geo.to_unit_vector())

    mean_distance = (
        F.sum(col("spend") * geo.distance_m(DEFAULT_POINT, SITE_POINT)) / F.sum("spend")
    ).alias("current_cost_m")
    costs = (
        bucketed.join(salted_sites.hint("merge"), SALTED_SITE_KEY)
        .groupBy("site_no")
        .agg(mean_distance)
    )
    current_costs, best_points = run_concurrently(
        spark,
        lambda: materialize(costs),
        lambda: _minimize_cost(demand, salted_sites.select(SALTED_SITE_KEY)),
    )
    best_cost_m = col("cost") * EARTH_RADIUS_M
    is_improvement = best_cost_m < col("current_cost_m")
    return (
        sites.join(current_costs, "site_no")
        .join(best_points, "site_no")
        .select(
            "scenario_id",
            "block_count",
            "current_cost_m",
            *(
                when(is_improvement, col(coord)).otherwise(col(site_coord)).alias(coord)
                for coord, site_coord in zip(DEFAULT_POINT, SITE_POINT)
            ),
            least(best_cost_m, "current_cost_m").alias("best_cost_m"),
        )
    )


def _minimize_cost(demand: DataFrame, salted_sites: DataFrame) -> DataFrame:
    """Return the lowest-cost point found for each site: ``lon``, ``lat`` and its ``cost`` in radians."""
    aggregates = _objective_aggregates()
    next_steps = _propose_steps()
    trials = _with_local_basis(_get_initial_points(demand))
    history: list[DataFrame] = []
    while not history or not trials.isEmpty():
        evaluated = _evaluate_trials(demand, salted_sites, trials, aggregates)
        history.append(
            materialize(
                top_n_per_group(
                    evaluated, ["site_no", "start"], ["cost", "trial"], 1, "place"
                )
            )
        )
        trials = _with_local_basis(
            _filter_unconverged(history[-1]).select(
                "site_no", "start", col("cost").alias("to_beat"), next_steps
            )
        )
    return top_n_per_group(
        reduce(DataFrame.unionByName, history),
        ["site_no"],
        ["cost", *DEFAULT_POINT],
        1,
        "place",
    )


def _get_initial_points(demand: DataFrame) -> DataFrame:
    """Return each scenario's spend-weighted centroid, plus any regional centroids far from it."""
    region = xxhash64(*(floor(col(axis) / REGION_EDGE) for axis in AXES)).alias(
        "region"
    )
    weighted_sums = (F.sum(col("spend") * col(axis)).alias(axis) for axis in AXES)
    region_vector = [col(axis) for axis in AXES]
    overall_vector = [F.sum(axis).over(Window.partitionBy("site_no")) for axis in AXES]
    is_far = (
        geo.distance_m(
            geo.vector_to_lon_lat(*region_vector),
            geo.vector_to_lon_lat(*overall_vector),
        )
        > MIN_START_SEPARATION * EARTH_RADIUS_M
    )
    is_first_region = col("region") == F.min("region").over(
        Window.partitionBy("site_no")
    )
    centroids = array(
        when(is_first_region, array(*overall_vector)),
        when(is_far, array(*region_vector)),
    )
    return (
        demand.groupBy("site_no", region)
        .agg(*weighted_sums)
        .select("site_no", "region", centroids.alias("centres"))
        .select("site_no", "region", posexplode("centres").alias("trial", "towards"))
        .where(isnotnull("towards"))
        .withColumns(
            {"start": xxhash64("region", "trial"), "to_beat": lit(None).cast("double")}
        )
        .drop("region")
    )


def _with_local_basis(trials: DataFrame) -> DataFrame:
    """Convert each trial's ``towards`` vector to coordinates and add its local east-north-up (ENU) basis."""
    lon, lat = radians("lon"), radians("lat")
    position = geo.vector_to_lon_lat(
        *(col("towards")[index] for index in range(len(AXES)))
    )
    basis = {
        "up": array(*geo.to_unit_vector()),
        "east": array(-sin(lon), cos(lon), lit(0.0)),
        "north": array(-sin(lat) * cos(lon), -sin(lat) * sin(lon), cos(lat)),
    }
    return with_surrogate_key(
        trials.withColumns(dict(zip(DEFAULT_POINT, position)))
        .drop("towards")
        .withColumns(basis),
        "trial_no",
    )


def _evaluate_trials(
    demand: DataFrame,
    salted_sites: DataFrame,
    trials: DataFrame,
    aggregates: list[Column],
) -> DataFrame:
    """Add ``aggregates`` to each trial, computed over its scenario's blocks."""
    projections = (
        f"x * {direction}[0] + y * {direction}[1] + z * {direction}[2] AS {direction}ward"
        for direction in ("up", "east", "north")
    )
    is_noncoincident = (
        f"aside > 0 AND angle > coalesce(to_beat, 0) * {COINCIDENCE_TOLERANCE} + 1e-14"
    )
    pairs = (
        demand.join(trials.join(salted_sites, "site_no").hint("merge"), SALTED_SITE_KEY)
        .selectExpr("trial_no", "to_beat", "spend", *AXES, *projections)
        .selectExpr("*", "sqrt(eastward * eastward + northward * northward) AS aside")
        .selectExpr("*", "atan2(aside, upward) AS angle")
        .selectExpr("*", f"if({is_noncoincident}, spend, NULL) AS spend_apart")
    )
    return trials.join(pairs.groupBy("trial_no").agg(*aggregates), "trial_no")


def _objective_aggregates() -> list[Column]:
    """Build per-trial aggregates: cost, negative gradient and Hessian per unit of spend, and the likeliest non-smooth point."""
    unit_east = try_divide("eastward", "aside")
    unit_north = try_divide("northward", "aside")
    noncoincident_spend = col("spend_apart")
    weiszfeld_weight = try_divide("spend_apart", "angle")
    terms = {
        "cost": col("spend") * col("angle"),
        "underfoot": when(noncoincident_spend.isNull(), col("spend")),
        "pull_east": noncoincident_spend * unit_east,
        "pull_north": noncoincident_spend * unit_north,
        "bend_east": weiszfeld_weight * unit_north * unit_north,
        "bend_north": weiszfeld_weight * unit_east * unit_east,
        "bend_mixed": -weiszfeld_weight * unit_east * unit_north,
    }
    weighted_means = [
        (coalesce_zero(F.sum(term)) / F.sum("spend")).alias(name)
        for name, term in terms.items()
    ]
    return [
        *weighted_means,
        array(*(max_by(axis, weiszfeld_weight) for axis in AXES)).alias(
            "strongest_block"
        ),
    ]


def _filter_unconverged(points: DataFrame) -> DataFrame:
    """Keep unconverged points that are still improving and could lead to their scenario's global minimum."""
    min_cost = F.min("cost").over(Window.partitionBy("site_no"))
    is_improvement = isnull("to_beat") | (col("cost") < col("to_beat") * (1 - 1e-12))
    return (
        points.withColumns(
            {
                "least_cost": min_cost,
                "slope": hypot("pull_east", "pull_north") - col("underfoot"),
            }
        )
        .where((col("slope") > GRADIENT_TOLERANCE) & is_improvement)
        .where(col("cost") - REGION_DIAMETER < col("least_cost"))
    )


def _propose_steps() -> Column:
    """Generate the next trials: a Weiszfeld step (guaranteed descent), the highest-weight block and damped Newton steps."""
    descent_east = col("pull_east")
    descent_north = col("pull_north")
    hessian_mixed = col("bend_mixed")
    hessian_trace = col("bend_east") + col("bend_north")

    def apply_step(east: Column, north: Column) -> Column:
        return transform(
            "up",
            lambda up, axis: up + east * col("east")[axis] + north * col("north")[axis],
        )

    def apply_newton_step(damping: Column) -> Column:
        hessian_east = col("bend_east") + damping * hessian_trace
        hessian_north = col("bend_north") + damping * hessian_trace
        determinant = hessian_east * hessian_north - hessian_mixed * hessian_mixed
        east = hessian_north * descent_east - hessian_mixed * descent_north
        north = hessian_east * descent_north - hessian_mixed * descent_east
        return apply_step(east / determinant, north / determinant)

    step_size = col("slope") / hypot(descent_east, descent_north) / hessian_trace
    fallback_trials = array(
        apply_step(step_size * descent_east, step_size * descent_north),
        col("strongest_block"),
    )
    return posexplode(
        concat(
            fallback_trials, transform(lit(list(DAMPING_FACTORS)), apply_newton_step)
        )
    ).alias("trial", "towards")
