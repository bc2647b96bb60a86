"""Cross-validation: every labelled row is scored by a model trained on the other folds."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_if,
    expr,
    lit,
    percentile_approx,
    pmod,
    try_divide,
    when,
    xxhash64,
)

from shopshed.operators.cleaning import drop_null_rows
from shopshed.operators.ordering import with_row_number, with_running_totals
from shopshed.session import run_concurrently
from shopshed.sources.scratch import materialize

NUM_FOLDS = 5


@dataclass(frozen=True)
class FitResult:
    """Out-of-fold predictions and a model fitted on all labelled rows. ``model`` is ``None`` if there are no labels."""

    scored: DataFrame
    model: PipelineModel | None


def assign_hash_fold(key: str, is_labelled: Column) -> Column:
    """Assign each labelled row a ``fold`` by hashing its key. Folds are approximately balanced for large tables."""
    return when(is_labelled, pmod(xxhash64(key), lit(NUM_FOLDS)).cast("int")).alias(
        "fold"
    )


def assign_round_robin_folds(labelled: DataFrame, key: str) -> DataFrame:
    """Assign each key a ``fold`` round-robin in hash order, so folds stay balanced even with few keys."""
    ranked_keys = with_row_number(
        labelled.select(key).distinct(), [], [xxhash64(key), key], "turn", "bigint"
    )
    return ranked_keys.select(key, (col("turn") % NUM_FOLDS).cast("int").alias("fold"))


def cross_fit(
    df: DataFrame,
    label: Column,
    features: Sequence[Transformer],
    estimator: Estimator,
    output: str,
    formula: str,
    fallback: float,
) -> FitResult:
    """Add out-of-fold predictions as the ``output`` column. ``df`` needs a ``fold`` column, null for unlabelled rows.

    The ``features`` stages build the feature vector, and the SQL ``formula`` converts ``prediction`` to the output.
    Rows get the ``fallback`` value when no training data is available for them.
    """
    prepared = (
        PipelineModel(list(features))
        .transform(df)
        .select(*df.columns, "features", label.alias("label"))
    )
    prepared = materialize(prepared)
    folds = sorted(prepared.agg(collect_set("fold")).first()[0])
    postprocessor = SQLTransformer(
        statement=f"SELECT *, {formula} AS {output} FROM __THIS__"
    )

    def fit_and_score_fold(fold: int | None) -> FitResult:
        holdout = prepared.where(col("fold").eqNullSafe(fold))
        train_folds = [other_fold for other_fold in folds if other_fold != fold]
        if not train_folds:
            return FitResult(
                holdout.select(*df.columns, lit(fallback).alias(output)), None
            )
        model = estimator.copy().fit(prepared.where(col("fold").isin(train_folds)))
        scored = model.transform(holdout).select(
            *df.columns, expr(formula).alias(output)
        )
        return FitResult(scored, PipelineModel([*features, model, postprocessor]))

    results = run_concurrently(
        df.sparkSession, *(partial(fit_and_score_fold, fold) for fold in (None, *folds))
    )
    return FitResult(
        materialize(
            reduce(DataFrame.unionByName, (result.scored for result in results))
        ),
        results[0].model,
    )


def evaluate_mae(scored: DataFrame, label_col: str, prediction_col: str) -> DataFrame:
    """Return one row comparing the out-of-fold mean absolute error with a baseline that always predicts the median."""
    labelled = drop_null_rows(scored, "fold")
    median = lit(labelled.agg(percentile_approx(label_col, 0.5)).first()[0]).cast(
        "double"
    )
    errors = labelled.agg(
        count("*").alias("labelled_rows"),
        avg(F.abs(col(label_col) - col(prediction_col))).alias("held_out_error"),
        avg(F.abs(col(label_col) - median)).alias("baseline_error"),
    )
    return errors.withColumn(
        "error_ratio", try_divide("held_out_error", "baseline_error")
    )


def evaluate_auc(scored: DataFrame, label_col: str, probability_col: str) -> DataFrame:
    """Return one row with the out-of-fold area under the ROC curve. Tied scores get half credit."""
    counts_by_score = (
        drop_null_rows(scored, "fold")
        .groupBy(probability_col)
        .agg(
            count_if(label_col).cast("double").alias("hits"),
            count_if(~col(label_col)).alias("misses"),
        )
    )
    cumulative_counts = with_running_totals(
        counts_by_score, [], [probability_col], misses_so_far=col("misses")
    )
    concordant_pairs = F.sum(col("hits") * (col("misses_so_far") - col("misses") / 2))
    return cumulative_counts.agg(
        F.sum(col("hits") + col("misses")).cast("long").alias("labelled_rows"),
        try_divide(concordant_pairs, F.sum("hits") * F.sum("misses")).alias(
            "area_under_roc"
        ),
    )
