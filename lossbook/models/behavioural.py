"""The default model with payment history added to the application."""

import dataclasses

from pyspark.sql import DataFrame

from lossbook.models.logistic import fit_logistic
from lossbook.models.pd_model import (
    TRAINING_FIT_REQUEST,
    DevelopmentSample,
    PdModel,
    training_cell,
)
from lossbook.models.validation import log_model_comparison
from lossbook.operators.behaviour import MODEL_FEATURES, with_model_features
from lossbook.sources.workspace import materialize


def score_with_history(sample: DevelopmentSample, panel: DataFrame) -> DataFrame:
    """Fit the behavioural model and score every client. Logs test metrics with and without payment history."""
    clients = materialize(
        with_model_features(sample.clients, panel), "behavioural-sample"
    )
    prepared = sample.preparation.apply(clients)
    features = sample.preparation.features(MODEL_FEATURES)
    baseline_request = dataclasses.replace(TRAINING_FIT_REQUEST, without=MODEL_FEATURES)
    full_fit, baseline_fit = fit_logistic(
        prepared, features, training_cell(), [TRAINING_FIT_REQUEST, baseline_request]
    )
    predictions = {
        "with payment history": full_fit.pd(features),
        "without payment history": baseline_fit.pd(features),
    }
    log_model_comparison(prepared, predictions)
    return PdModel(sample.preparation, full_fit, MODEL_FEATURES).score(clients)
