"""Out-of-fold predictions are reproducible and free of label leakage, and saved models can be used for scoring."""

from __future__ import annotations

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, lit, when

from shopshed.learning import stores, zones
from shopshed.learning.validation import evaluate_auc
from shopshed.plans import learning
from shopshed.plans.data import Data
from shopshed.sources.scratch import materialize, materialize_all
from shopshed.sources.workspace import Workspace
from tests.guarantees import area_under_roc
from tests.support import frame, sample_dir, sorted_tuples


@pytest.fixture(scope="module")
def data(spark):
    return Data(spark, sample_dir("sf0.001"))


def triple_first_fold_labels(df, scored_df, join_key, label_col):
    with_folds = df.join(scored_df.select(join_key, "fold"), join_key)
    return with_folds.withColumn(
        label_col, col(label_col) * when(col("fold") == 0, 3).otherwise(1)
    ).drop("fold")


def assert_only_other_folds_change(before, after, *columns):
    assert (
        sorted_tuples(before.where("fold = 0"), *columns)
        == sorted_tuples(after.where("fold = 0"), *columns)
        != []
    )
    assert sorted_tuples(before.where("fold = 1"), *columns) != sorted_tuples(
        after.where("fold = 1"), *columns
    )


def test_store_factor_predictions_are_out_of_fold(data):
    before = stores.fit_store_factor(data.stores).scored
    after = stores.fit_store_factor(
        triple_first_fold_labels(data.stores, before, "store", "factor")
    ).scored
    assert_only_other_folds_change(before, after, "store", "predicted_factor")


def test_block_spend_predictions_are_out_of_fold(data):
    before = zones.impute_spend(data.clean_blocks)
    after = zones.impute_spend(
        triple_first_fold_labels(data.clean_blocks, before, "block_id", "spend")
    )
    assert_only_other_folds_change(before, after, "block_id", "predicted_spend")


def test_link_predictions_are_out_of_fold(data):
    blocks, links = data.blocks_and_links()
    candidates = materialize(stores.build_link_candidates(data.stores, blocks))
    before = stores.fit_store_links(candidates, links).scored
    synthetic_links = before.where("fold = 0 AND NOT linked").select(
        "store", "zone_id", lit(1).alias("copies")
    )
    after = stores.fit_store_links(
        candidates, links.unionByName(synthetic_links)
    ).scored
    assert_only_other_folds_change(before, after, "store", "zone_id", "probability")


def test_revenue_predictions_are_out_of_fold(data):
    inputs = materialize_all(data.stores, data.sites, data.clean_blocks)
    before = stores.forecast_revenue(*inputs, data["receipts"]).scored
    folds = before.where("place_kind = 'store'").withColumnRenamed("place", "store")
    after = stores.forecast_revenue(
        *inputs, triple_first_fold_labels(data["receipts"], folds, "store", "amount")
    ).scored
    assert_only_other_folds_change(before, after, "place", "predicted_takings")


def test_saved_link_model_scores_nearby_zones_higher(spark, tmp_path):
    learning.learn_store_links(spark, sample_dir("sf0.001"), str(tmp_path))
    model = PipelineModel.load(
        Workspace(spark, str(tmp_path)).model("store_links").current()
    )
    schema = "distance_m double, sales_area double, factor double, block_count bigint, zone_spread_m double"
    pairs = frame(
        spark,
        schema,
        [(distance_m, 900.0, 1.0, 30, 150.0) for distance_m in (100.0, 1900.0)],
    )
    (_, near), (_, far) = sorted_tuples(
        model.transform(pairs).select("distance_m", "probability")
    )
    assert far < 0.1 < 0.5 < near


def test_saved_revenue_model_reproduces_site_forecast(spark, data, tmp_path):
    forecast = learning.forecast_site_takings(
        spark, data.location, str(tmp_path)
    ).where("place_kind = 'site'")
    model = PipelineModel.load(
        Workspace(spark, str(tmp_path)).model("takings").current()
    )
    sites = data.sites.selectExpr(
        "'site' AS place_kind", "scenario_id AS place", "lon", "lat", "sales_area"
    )
    features_df = stores.add_neighbourhood_features(
        sites.dropna(subset=["lon", "lat"]), data.clean_blocks, data.stores
    )
    columns = "place", "predicted_takings"
    assert (
        sorted_tuples(model.transform(features_df).select(*columns))
        == sorted_tuples(forecast, *columns)
        != []
    )


def test_predictions_fall_back_to_defaults_without_training_labels(spark):
    fit = stores.fit_store_factor(
        frame(spark, "stores", [("labelled", "", "", 0.0, 0.0, 9.0, 2.0), ("blank",)])
    )
    assert sorted_tuples(fit.scored, "store", "predicted_factor") == [
        ("blank", pytest.approx(2.0)),
        ("labelled", 1.0),
    ]
    imputed = zones.impute_spend(
        frame(spark, "blocks", [("b1", "Z1", "A", 0.0, 0.0, None)])
    )
    assert sorted_tuples(imputed) == [("b1", None, None, 0.0, 0.0)]


def test_saved_factor_model_scores_new_stores(spark, tmp_path):
    learning.learn_store_factor(spark, sample_dir("sf0.01"), str(tmp_path))
    workspace = Workspace(spark, str(tmp_path))
    model = PipelineModel.load(workspace.model("store_factor").current())
    new_stores = frame(
        spark,
        "stores",
        [
            ("a", "", "express", 0.0, 0.0, 200.0),
            ("b", "", "hyper", 0.0, 0.0, 6000.0),
            ("c",),
        ],
    )
    small, large, unknown = (
        row[1]
        for row in sorted_tuples(
            model.transform(new_stores).select("store", "predicted_factor")
        )
    )
    assert 0.3 < small < 0.5 and 2 < large < 4 and small < unknown < large
    assert workspace.table("store_factor_quality").read().first().error_ratio < 0.4


def test_auc_gives_half_credit_to_ties(spark):
    rows = [
        (True, 0, 0.9),
        (True, 1, 0.5),
        (False, 2, 0.5),
        (False, 3, 0.1),
        (False, 4, 0.95),
        (None, None, 0.3),
    ]
    scored_df = frame(spark, "linked boolean, fold int, probability double", rows)
    expected = area_under_roc(scored_df.dropna().toArrow().to_pandas())
    assert sorted_tuples(evaluate_auc(scored_df, "linked", "probability")) == [
        (5, pytest.approx(expected))
    ]


def test_segments_are_independent_of_input_partitioning(data):
    blocks, links = data.blocks_and_links()
    baseline = zones.segment_zones(blocks, links).zones
    repartitioned = zones.segment_zones(
        blocks.repartition(5), links.repartition(3)
    ).zones
    assert sorted_tuples(baseline, "zone_id", "segment") == sorted_tuples(
        repartitioned, "zone_id", "segment"
    )
