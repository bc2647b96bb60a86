"""Demand models: imputation of missing block spend, and market segmentation of zones."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    exp,
    isnotnull,
    lit,
    ln,
    log1p,
    stddev_pop,
    try_divide,
    when,
)

from shopshed.functions.numbers import coalesce_zero
from shopshed.learning.validation import NUM_FOLDS, assign_hash_fold
from shopshed.operators.joins import LookupJoin
from shopshed.session import run_concurrently, small_frame
from shopshed.sources.scratch import materialize

# Prior weight, in blocks, used to shrink each group's mean towards its parent group's estimate.
PRIOR_BLOCKS = {"city": 5.0, "zone_id": 1.0}
SEGMENT_MEASURES = ("block_count", "mean_spend", "store_count")
SEGMENT_SCHEMA = "segment int, measure string, log_mean double, log_spread double, scaled_mean double"
KMEANS_STARTS = 3
ZONES_PER_TASK = 100_000


def impute_spend(clean_blocks: DataFrame) -> DataFrame:
    """Predict each block's spend from out-of-fold zone, city and global means, and fill in missing values.

    The prediction is a geometric mean of positive spend, which is close to the median and robust to outliers.
    A single aggregation per level covers all folds: group sums are stored per fold, and each block adds up
    every fold except its own.
    """
    fold = assign_hash_fold("block_id", isnotnull("spend"))
    blocks = materialize(
        clean_blocks.select("block_id", "zone_id", "city", "spend", fold)
    )
    training_df = blocks.where(F.col("spend") > 0)
    fold_logs = [when(F.col("fold") == i, ln("spend")) for i in range(NUM_FOLDS)]
    fold_aggs = {
        "logs": array(*(coalesce_zero(F.sum(log)) for log in fold_logs)),
        "counts": array(*map(F.count, fold_logs)),
    }

    def sum_out_of_fold(values: Column) -> Column:
        return coalesce_zero(
            sum(
                when(F.col("fold") == i, 0).otherwise(values[i])
                for i in range(NUM_FOLDS)
            )
        )

    estimate = try_divide(
        *(
            sum_out_of_fold(lit(sums))
            for sums in training_df.agg(*fold_aggs.values()).first()
        )
    )
    joined_df = blocks
    for group_col, prior_weight in PRIOR_BLOCKS.items():
        sums = training_df.groupBy(group_col).agg(
            *(expr.alias(f"{group_col}_{name}") for name, expr in fold_aggs.items())
        )
        joined_df = LookupJoin(blocks, group_col).join(joined_df, sums, "left")
        log_sum, count = (
            sum_out_of_fold(F.col(f"{group_col}_{name}")) for name in fold_aggs
        )
        estimate = (log_sum + prior_weight * estimate) / (count + prior_weight)
    prediction = coalesce_zero(F.round(exp(estimate), 2))
    scored_df = joined_df.select(
        "block_id", "spend", "fold", prediction.alias("predicted_spend")
    )
    return scored_df.withColumn("filled_spend", coalesce("spend", "predicted_spend"))


@dataclass(frozen=True)
class Segmentation:
    """Zones with their assigned ``segment``, plus the scaling parameters and centroid per segment and measure."""

    zones: DataFrame
    segments: DataFrame


def segment_zones(
    clean_blocks: DataFrame, links: DataFrame, k: int = 5
) -> Segmentation:
    """Cluster zones with k-means on log-transformed, standardised block count, mean spend and store count."""
    spark = clean_blocks.sparkSession
    block_stats = clean_blocks.groupBy("zone_id").agg(
        F.count("*").alias("block_count"), avg("spend").alias("mean_spend")
    )
    store_counts = links.groupBy("zone_id").agg(F.count("*").alias("store_count"))
    zones = materialize(block_stats.join(store_counts, "zone_id", "left").fillna(0))

    log_cols = [log1p(name) for name in SEGMENT_MEASURES]
    moments = (
        array(avg(col), when(F.min(col) < F.max(col), stddev_pop(col)))
        for col in log_cols
    )
    zone_count, *scaling_params = zones.agg(F.count("*"), *moments).first()
    if not zone_count:
        return Segmentation(
            zones.withColumn("segment", lit(0)), small_frame(spark, [], SEGMENT_SCHEMA)
        )
    scaled_cols = [
        (col - mean) / stddev if stddev else lit(0.0)
        for col, (mean, stddev) in zip(log_cols, scaling_params)
    ]
    # K-means initialisation samples by row position, so partitioning and order must not depend on the Spark cluster's size.
    features_df = (
        zones.withColumn(
            "features",
            array_to_vector(array(*(F.round(col, 9) for col in scaled_cols))),
        )
        .repartition(max(4, math.ceil(zone_count / ZONES_PER_TASK)), "zone_id")
        .sortWithinPartitions("zone_id")
    )

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=k, seed=seed, initSteps=k, maxIter=100, tol=0.005, predictionCol="segment"
        ).fit(features_df)

    models = run_concurrently(
        spark, *(partial(fit, seed) for seed in range(KMEANS_STARTS))
    )
    best_model = min(
        models, key=lambda model: round(model.summary.trainingCost / zone_count, 9)
    )
    segment_rows = [
        (segment, name, *params, float(value))
        for segment, centroid in enumerate(best_model.clusterCenters())
        for name, params, value in zip(SEGMENT_MEASURES, scaling_params, centroid)
    ]
    return Segmentation(
        best_model.transform(features_df).drop("features"),
        small_frame(spark, segment_rows, SEGMENT_SCHEMA),
    )
