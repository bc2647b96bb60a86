"""Model training jobs. Models are saved to ``models/<name>`` and holdout metrics to the ``<name>_quality`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopshed.learning import calibration, stores, zones
from shopshed.learning.validation import FitResult, evaluate_mae, evaluate_auc
from shopshed.plans.data import Data
from shopshed.session import run_concurrently
from shopshed.sources.scratch import materialize
from shopshed.sources.workspace import Workspace


def _publish_model(
    workspace: Workspace, name: str, fit: FitResult, metrics: DataFrame
) -> None:
    run_concurrently(
        workspace.spark,
        lambda: workspace.table(f"{name}_quality").overwrite(metrics),
        lambda: fit.model and workspace.model(name).add(fit.model.save),
    )


def learn_distance_decay(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit each city's distance decay from observed purchases."""
    data = Data(spark, data_dir, out_dir)
    return calibration.fit_distance_decay(data.market(), data["receipts"])


def balance_store_factors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, steps: int = 20
) -> DataFrame:
    """Jointly calibrate all store factors so that modelled purchases approach observed purchases."""
    data = Data(spark, data_dir, out_dir)
    return calibration.calibrate_store_factors(data.market(), data["receipts"], steps)


def learn_store_factor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict attractiveness from format and sales area, to impute missing default factors and identify outliers."""
    data = Data(spark, data_dir, out_dir)
    fit = stores.fit_store_factor(data.stores)
    _publish_model(
        data.workspace,
        "store_factor",
        fit,
        evaluate_mae(fit.scored, "factor", "predicted_factor"),
    )
    return fit.scored.select("store", "factor", "fold", "predicted_factor")


def learn_store_links(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a store-zone link classifier to suggest coverage for stores with no known links."""
    data = Data(spark, data_dir, out_dir)
    blocks, links = data.blocks_and_links()
    fit = stores.fit_store_links(
        stores.build_link_candidates(data.stores, blocks), materialize(links)
    )
    _publish_model(
        data.workspace,
        "store_links",
        fit,
        evaluate_auc(fit.scored, "linked", "probability"),
    )
    return fit.scored.select(
        "store", "zone_id", "distance_m", "linked", "fold", "probability"
    )


def forecast_site_takings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Forecast candidate site revenue from existing stores' receipts, as a cross-check on the gravity model."""
    data = Data(spark, data_dir, out_dir).open("blocks", "stores", "sites", "receipts")
    fit = stores.forecast_revenue(
        data.stores, data.saved("sites"), data.clean_blocks, data["receipts"]
    )
    _publish_model(
        data.workspace,
        "takings",
        fit,
        evaluate_mae(fit.scored, "takings", "predicted_takings"),
    )
    return fit.scored.select(
        "place_kind", "place", "takings", "fold", "predicted_takings"
    )


def impute_block_spend(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute missing block spend so that those blocks are not excluded from the model."""
    data = Data(spark, data_dir, out_dir)
    scored = materialize(zones.impute_spend(data.clean_blocks))
    data.workspace.table("block_spend_quality").overwrite(
        evaluate_mae(scored, "spend", "predicted_spend")
    )
    return scored


def segment_zones(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster zones into five market segments by size, wealth and competition, and save the segment profiles."""
    data = Data(spark, data_dir, out_dir)
    segmentation = zones.segment_zones(*data.blocks_and_links())
    data.workspace.table("zone_segments").overwrite(segmentation.segments)
    return segmentation.zones
