"""Regression models for store attractiveness, store-zone links and revenue.

Predictions are rounded well below double precision so that floating-point summation order does not affect them.
"""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    lit,
    ln,
    log1p,
    stddev_pop,
    when,
)

from shopshed.functions.geo import (
    METRES_PER_DEGREE,
    SITE_POINT,
    STORE_POINT,
    centroid,
    has_coordinates,
    alias_coordinates,
)
from shopshed.functions.numbers import coalesce_zero, rounded_sum
from shopshed.learning.validation import FitResult, cross_fit, assign_round_robin_folds
from shopshed.operators.cleaning import drop_null_rows
from shopshed.operators.joins import with_surrogate_key
from shopshed.operators.proximity import join_within_radius
from shopshed.operators.receipts import purchases
from shopshed.operators.siting import ring_sums
from shopshed.partitioning import select_distinct_keys
from shopshed.session import run_concurrently
from shopshed.sources.scratch import materialize

LINK_RADIUS_M = 2000.0
NEIGHBOURHOOD_RADII_M = (500, 1000)

# Centre log area on a typical store size so that missing areas can be imputed as 0.
AREA_TERMS = {
    "log_area": "if(sales_area > 0, ln(sales_area) - ln(700), 0)",
    "no_area": "if(sales_area > 0, 0, 1)",
}


def _build_sql_transformer(feature_exprs: dict[str, str]) -> Transformer:
    columns = ", ".join(f"{expr} AS {name}" for name, expr in feature_exprs.items())
    return SQLTransformer(statement=f"SELECT *, {columns} FROM __THIS__")


def _build_feature_stages(feature_exprs: dict[str, str]) -> list[Transformer]:
    return [
        _build_sql_transformer(feature_exprs),
        VectorAssembler(inputCols=list(feature_exprs), outputCol="features"),
    ]


def fit_store_factor(stores: DataFrame) -> FitResult:
    """Model each store's factor as a power of its sales area multiplied by a per-format constant."""
    feature_exprs = {
        "log_area": AREA_TERMS["log_area"],
        "format_key": "lower(trim(coalesce(store_format, '')))",
        "format_if_no_area": "if(sales_area > 0, NULL, format_key)",
    }
    stores = materialize(stores.select("store", "store_format", "sales_area", "factor"))
    return cross_fit(
        stores.join(
            assign_round_robin_folds(stores.where(col("factor") > 0), "store"),
            "store",
            "left",
        ),
        label=ln("factor"),
        features=[
            _build_sql_transformer(feature_exprs),
            FeatureHasher(
                inputCols=list(feature_exprs), outputCol="features", numFeatures=512
            ),
        ],
        estimator=GeneralizedLinearRegression(regParam=1e-3),
        output="predicted_factor",
        formula="exp(round(least(greatest(prediction, -700), 700), 6))",
        fallback=1.0,
    )


def build_link_candidates(stores: DataFrame, clean_blocks: DataFrame) -> DataFrame:
    """Pair each store with zones whose centroid is within ``LINK_RADIUS_M``, including the link model's input columns."""
    spread = (stddev_pop("lat") * METRES_PER_DEGREE).alias("zone_spread_m")
    zones = clean_blocks.groupBy("zone_id").agg(
        *centroid(), count("*").alias("block_count"), spread
    )
    store_locations = stores.select(
        "store", *alias_coordinates(STORE_POINT), "sales_area", "factor"
    )
    return join_within_radius(
        materialize(zones), store_locations, STORE_POINT, LINK_RADIUS_M
    ).drop("lon", "lat", *STORE_POINT)


def fit_store_links(candidates: DataFrame, links: DataFrame) -> FitResult:
    """Predict whether a store serves a zone from their distance and sizes. Stores without links are unlabelled."""
    feature_exprs = {
        **AREA_TERMS,
        "log_factor": "if(factor > 0, ln(factor), 0)",
        "factor_if_no_area": "log_factor * no_area",
        "km": "distance_m / 1000",
        "log_km": "ln(km + 0.1)",
        "km_by_area": "km * log_area",
        "log_area_squared": "log_area * log_area",
        "log_blocks": "ln(block_count)",
        "log_spread": "ln(1 + zone_spread_m)",
    }
    candidates = materialize(candidates)
    labelled_stores = select_distinct_keys(candidates, "store").join(
        select_distinct_keys(links, "store"), "store"
    )
    dataset = (
        candidates.join(links, ["store", "zone_id"], "left")
        .join(assign_round_robin_folds(labelled_stores, "store"), "store", "left")
        .select(
            *candidates.columns,
            when(isnotnull("fold"), isnotnull("copies")).alias("linked"),
            "fold",
        )
    )
    return cross_fit(
        dataset,
        label=col("linked").cast("double"),
        features=_build_feature_stages(feature_exprs),
        estimator=GeneralizedLinearRegression(
            family="binomial", regParam=1e-4, maxIter=8
        ),
        output="probability",
        formula="round(prediction, 6)",
        fallback=0.5,
    )


def add_neighbourhood_features(
    places: DataFrame, clean_blocks: DataFrame, stores: DataFrame
) -> DataFrame:
    """Add block count, spend, competitor count and competitor sales area within each radius of every place.

    A place whose ``place_kind`` is ``store`` also appears in ``stores`` and is excluded from its own totals.
    """
    places = with_surrogate_key(places, "place_no")
    centres = places.select("place_no", *alias_coordinates(SITE_POINT))
    competitors = stores.withColumnRenamed("sales_area", "rival_area")
    demand, supply = run_concurrently(
        places.sparkSession,
        lambda: ring_sums(
            clean_blocks, centres, NEIGHBOURHOOD_RADII_M, "blocks", "spend"
        ),
        lambda: ring_sums(
            competitors, centres, NEIGHBOURHOOD_RADII_M, "rivals", "rival_area"
        ),
    )
    self_match_offsets = places.where(col("place_kind") == "store").select(
        "place_no",
        lit(0).alias("ring_m"),
        lit(-1).alias("rivals"),
        (-col("sales_area")).alias("rival_area"),
    )

    def sum_within_radius(name: str, radius_m: int) -> Column:
        return F.round(F.sum(when(col("ring_m") <= radius_m, col(name))), 2).alias(
            f"{name}_{radius_m}"
        )

    rings = demand.unionByName(supply, allowMissingColumns=True).unionByName(
        self_match_offsets, allowMissingColumns=True
    )
    metric_cols = rings.drop("place_no", "ring_m").columns
    totals = rings.groupBy("place_no").agg(
        *(
            sum_within_radius(name, radius_m)
            for name in metric_cols
            for radius_m in NEIGHBOURHOOD_RADII_M
        )
    )
    zero_filled_cols = {
        name: coalesce_zero(name) for name in totals.drop("place_no").columns
    }
    return (
        places.join(totals, "place_no", "left")
        .withColumns(zero_filled_cols)
        .drop("place_no")
    )


def forecast_revenue(
    stores: DataFrame, sites: DataFrame, clean_blocks: DataFrame, receipts: DataFrame
) -> FitResult:
    """Predict revenue for stores and candidate sites from the sales area and neighbourhood features common to both."""

    def to_places(
        df: DataFrame, place_kind: str, id_col: str, *extra_cols: str
    ) -> DataFrame:
        key_cols = [lit(place_kind).alias("place_kind"), col(id_col).alias("place")]
        return df.where(has_coordinates()).select(
            *key_cols, "lon", "lat", "sales_area", *extra_cols
        )

    revenue = (
        purchases(receipts).groupBy("store").agg(rounded_sum("amount").alias("takings"))
    )
    stores = materialize(stores.where(has_coordinates()).join(revenue, "store", "left"))
    folds = assign_round_robin_folds(drop_null_rows(stores, "takings"), "store")
    existing_stores = to_places(
        stores.join(folds, "store", "left"), "store", "store", "takings", "fold"
    )
    places = existing_stores.unionByName(
        to_places(sites, "site", "scenario_id"), allowMissingColumns=True
    )
    dataset = add_neighbourhood_features(places, clean_blocks, stores)
    neighbourhood_exprs = {
        f"log_{name}": f"ln(1 + greatest({name}, 0))"
        for name in dataset.drop(*places.columns).columns
    }
    return cross_fit(
        dataset,
        label=log1p("takings"),
        features=_build_feature_stages({**AREA_TERMS, **neighbourhood_exprs}),
        estimator=GeneralizedLinearRegression(regParam=1e-2),
        output="predicted_takings",
        formula="round(expm1(least(greatest(prediction, 0), 700)), 2)",
        fallback=0.0,
    )
