"""Probability of default (PD) model training and the provisioning runs that use a trained model."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossbook.models.behavioural import score_with_history
from lossbook.models.challenger import score_with_challenger
from lossbook.models.early_warning import score_loan_months
from lossbook.models.pd_model import DevelopmentSample, PdModel
from lossbook.models.segments import score_by_segment
from lossbook.models.tuning import cross_validate
from lossbook.models.woe_scorecard import WoeScorecard
from lossbook.operators.behaviour import MODEL_FEATURES
from lossbook.operators.features import select_model_inputs
from lossbook.operators.splits import SPLIT, TRAIN, systematic_split
from lossbook.plans import provisioning
from lossbook.plans.datamart import Datamart
from lossbook.plans.scoring import score_feed
from lossbook.session import run_concurrently
from lossbook.sources.inputs import InputReader
from lossbook.sources.schemas import CLIENT
from lossbook.sources.workspace import materialize

logger = logging.getLogger(__name__)


def pd_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the PD model (class-balanced, regularised logistic regression) and return its coefficients."""
    model = PdModel.train(_draw_development_sample(spark, data_dir))
    model.save(spark, Datamart.in_new_folder(spark).model_location)
    return model.coefficient_table(spark)


def pd_model_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the PD model and return each client's PD and credit score."""
    sample = _draw_development_sample(spark, data_dir)
    scored = PdModel.train(sample).score(sample.clients)
    scored = materialize(
        scored.select(CLIENT, "target", SPLIT, "pd", "score"), "scores"
    )
    ranges = scored.agg(
        F.min("pd"), F.max("pd"), F.min("score"), F.max("score")
    ).first()
    logger.info("pd runs from %.4f to %.4f, and the score from %.0f to %.0f", *ranges)
    return scored


def score_new_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the PD model, then score the feed's latest applications with the saved model."""
    mart = Datamart.in_new_folder(spark)
    PdModel.train(_draw_development_sample(spark, data_dir)).save(
        spark, mart.model_location
    )
    return score_feed(mart, InputReader(spark, data_dir).application_feed())


def pd_model_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the PD model's regularisation using stratified five-fold cross-validation."""
    return cross_validate(_draw_development_sample(spark, data_dir))


def segment_pd_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score clients with one model per income type, falling back to the pooled model for small segments."""
    return score_by_segment(_draw_development_sample(spark, data_dir)).select(
        CLIENT, SPLIT, "own_model", "pd"
    )


def behavioural_pd_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a PD model on application and payment history features, and score every client."""
    scored = score_with_history(
        _draw_development_sample(spark, data_dir),
        InputReader(spark, data_dir).loan_months(),
    )
    return scored.select(CLIENT, SPLIT, *MODEL_FEATURES, "pd")


def challenger_pd_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest on the PD model's features and score every client."""
    return score_with_challenger(_draw_development_sample(spark, data_dir))


def loan_early_warning_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a 12-month loan default model, validate it out of time, and score every loan month."""
    reader = InputReader(spark, data_dir)
    return score_loan_months(reader.loan_months(), reader.applications())


def woe_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a scorecard on monotonic weight-of-evidence (WoE) bins and return each client's points and reason code."""
    clients, scorecard = _train_woe_scorecard(spark, data_dir)
    return scorecard.score(clients).select(
        CLIENT, "target", SPLIT, "points", "pd", "main_reason"
    )


def woe_scorecard_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the weight-of-evidence (WoE) scorecard and return the WoE and points for each bin."""
    _, scorecard = _train_woe_scorecard(spark, data_dir)
    return scorecard.points_table(spark)


def key_results_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the PD model and return summary metrics for discrimination, accuracy, stability and provisions."""
    reader = InputReader(spark, data_dir)
    (_, exposures), stages = run_concurrently(
        spark,
        lambda: provisioning.train_and_score(reader.applications()),
        lambda: provisioning.materialize_stages(reader.loan_months()),
    )
    metrics = provisioning.key_results(
        provisioning.materialize_provisions(exposures, stages)
    )
    return metrics.select(
        "auc",
        "gini",
        "brier",
        "psi",
        "psi_status",
        "total_ead",
        "total_ecl",
        "coverage",
    )


def ecl_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline (CSV ingestion, training, provisioning, validation, reporting) and return the results."""
    reader = InputReader(spark, data_dir)
    mart = Datamart.in_new_folder(spark)
    run = provisioning.run_provisioning(
        mart, reader.location("application_csv"), reader.location("pos_cash_csv")
    )
    return run.results


def ecl_full_run_without_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on applications with no loan-month data available, and return the results."""
    reader = InputReader(spark, data_dir)
    mart = Datamart.in_new_folder(spark)
    run = provisioning.run_provisioning(
        mart, reader.location("application_train"), mart.path("loan_month_inbox")
    )
    return run.results


def _draw_development_sample(spark: SparkSession, data_dir: str) -> DevelopmentSample:
    return DevelopmentSample.draw(InputReader(spark, data_dir).applications())


def _train_woe_scorecard(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, WoeScorecard]:
    clients = materialize(
        systematic_split(
            select_model_inputs(InputReader(spark, data_dir).applications())
        ),
        "scorecard-sample",
    )
    return clients, WoeScorecard.train(clients.filter(F.col(SPLIT) == TRAIN))
