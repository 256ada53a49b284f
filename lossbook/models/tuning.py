"""Regularisation strength tuning with stratified cross-validation."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lossbook.models.logistic import FitRequest, fit_logistic, score_with_selected_fit
from lossbook.models.pd_model import DevelopmentSample
from lossbook.models.validation import auc_and_brier
from lossbook.operators.splits import FOLDS
from lossbook.sources.workspace import materialize

INVERSE_REGULARISATION_GRID = (0.001, 0.01, 0.1, 1.0, 10.0)


def cross_validate(
    sample: DevelopmentSample,
    loss_factors: Sequence[float] = INVERSE_REGULARISATION_GRID,
) -> DataFrame:
    """Return the mean out-of-fold AUC and Brier score for each loss factor.

    ``is_best`` flags the highest AUC, with ties broken by the lowest factor. Each fold is scored by a model whose
    scaling, class weights and coefficients are fitted on the other folds.
    """
    df = sample.prepared()
    features = sample.preparation.features()
    folds = range(FOLDS)
    requests = [
        FitRequest(set(folds) - {fold}, factor)
        for factor, fold in product(loss_factors, folds)
    ]
    fits = fit_logistic(df, features, F.col("fold"), requests)

    trials = F.posexplode(F.lit([float(factor) for factor in loss_factors])).alias(
        "trial", "loss_factor"
    )
    scored_df = score_with_selected_fit(
        df.select("*", trials), features, fits, F.col("trial") * FOLDS + F.col("fold")
    )
    scored_df = materialize(
        scored_df.select("loss_factor", "fold", "target", "pd"), "held-out-scores"
    )
    return (
        auc_and_brier(scored_df, ["loss_factor", "fold"])
        .groupBy("loss_factor")
        .agg(F.avg("auc").alias("mean_auc"), F.avg("brier").alias("mean_brier"))
        .withColumn(
            "is_best",
            F.row_number().over(Window.orderBy(F.desc("mean_auc"), "loss_factor")) == 1,
        )
    )
