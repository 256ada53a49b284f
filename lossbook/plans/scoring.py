"""Score new applications with a datamart's stored model."""

from pyspark.sql import DataFrame

from lossbook.models.pd_model import PdModel
from lossbook.operators.feeds import VERSION_ORDER, get_latest_versions
from lossbook.plans.datamart import Datamart
from lossbook.sources.schemas import CATEGORY_INPUTS, CLIENT, NUMERIC_INPUTS


def score_feed(mart: Datamart, feed: DataFrame) -> DataFrame:
    """Score each client's latest application and publish the scores as ``application_scores``.

    Nothing is fitted on the feed. ``unknown_levels`` counts the category levels unseen during training,
    which indicates when the model needs retraining.
    """
    model = PdModel.load(mart.spark, mart.model_location)
    applications = get_latest_versions(
        feed.select(CLIENT, *VERSION_ORDER, *NUMERIC_INPUTS, *CATEGORY_INPUTS), [CLIENT]
    )
    unknown_levels = model.preparation.categories.unknown_levels().alias(
        "unknown_levels"
    )
    scores = model.score(applications).select(
        CLIENT, "message_id", unknown_levels, "pd", "score"
    )
    return mart.store("application_scores", scores)
