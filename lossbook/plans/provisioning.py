"""The provisioning pipeline: load inputs, train the model, and publish provisions, validation and reports."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossbook.models.pd_model import DevelopmentSample, PdModel
from lossbook.models.validation import validation_summary
from lossbook.operators.calibration import pd_histogram
from lossbook.operators.discrimination import compute_roc_points
from lossbook.operators.exposure import median_credit, with_exposure
from lossbook.operators.frames import collect_bounded, combine_summaries
from lossbook.operators.provisions import (
    compute_ecl_by_stage,
    compute_portfolio_totals,
    with_provisions,
)
from lossbook.operators.scorecards import CHAMPION, Scorecards
from lossbook.operators.splits import SPLIT, TEST
from lossbook.operators.staging import get_elevated_client_stages
from lossbook.operators.stress import STANDARD_SCENARIOS, run_stress_test
from lossbook.plans.datamart import Datamart
from lossbook.plans.loading import load_applications, load_loan_months
from lossbook.session import run_concurrently
from lossbook.sources.inputs import require_input
from lossbook.sources.schemas import ECL_RESULTS
from lossbook.sources.workspace import materialize

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ProvisioningRun:
    """The published outputs of a run: the model, the result table, and the summary and chart tables by name."""

    model: PdModel
    results: DataFrame
    summaries: Mapping[str, DataFrame]


def run_provisioning(
    mart: Datamart, applications_location: str, loan_months_location: str
) -> ProvisioningRun:
    """Load both inputs into the datamart, train the model, and publish all downstream outputs.

    If the loan-month input is missing, the run logs a warning, skips staging and vintages, and stages clients by
    default probability. Each table is updated atomically, and a failed run can safely be retried.
    """
    spark = mart.spark
    require_input(spark, applications_location)

    def load_and_train() -> tuple[PdModel, DataFrame]:
        return train_and_score(load_applications(mart, applications_location).rows)

    def load_and_stage() -> DataFrame | None:
        if (load_result := load_loan_months(mart, loan_months_location)) is None:
            return None
        mart.note_hot_loans(load_result.rows)
        return mart.store_stages(load_result.rows)

    (model, exposures), stages = run_concurrently(spark, load_and_train, load_and_stage)
    portfolio = materialize_provisions(exposures, stages)
    summaries = {
        "key_results": key_results(portfolio),
        "chart_roc_curve": compute_roc_points(portfolio.filter(F.col(SPLIT) == TEST)),
        "chart_pd_density": pd_histogram(portfolio),
        "chart_ecl_by_stage": compute_ecl_by_stage(portfolio),
        "chart_stress_test": run_stress_test(portfolio),
    }
    results, _, _, *stored_summaries = run_concurrently(
        spark,
        partial(mart.publish_results, portfolio, payment_history=stages is not None),
        partial(mart.publish_views, with_panel=stages is not None),
        partial(model.save, spark, mart.model_location),
        *[partial(mart.store, name, df) for name, df in summaries.items()],
    )
    run = ProvisioningRun(model, results, dict(zip(summaries, stored_summaries)))
    _log_run_summary(run)
    return run


def train_and_score(applications: DataFrame) -> tuple[PdModel, DataFrame]:
    """Return the trained model and the scored clients with their split, ``pd``, ``lgd`` and ``ead``."""
    sample = DevelopmentSample.draw(applications)
    model = PdModel.train(sample)
    return model, with_exposure(
        model.score(sample.clients), model.preparation.numeric.medians["amt_credit"]
    )


def model_exposures(applications: DataFrame, model: PdModel) -> DataFrame:
    """Add the model's ``pd``, plus ``lgd`` and ``ead``. Missing exposure is imputed with these applications' median."""
    return model.score(with_exposure(applications, median_credit(applications)))


def materialize_stages(panel: DataFrame) -> DataFrame:
    """Compute client stages eagerly so that the panel scan can overlap with model training."""
    return materialize(get_elevated_client_stages(panel), "client-stages")


def materialize_provisions(exposures: DataFrame, stages: DataFrame | None) -> DataFrame:
    """Materialize the result columns, target and split for reuse across the summaries."""
    return materialize(
        with_provisions(exposures, stages).select(*ECL_RESULTS.names, "target", SPLIT),
        "book",
    )


def key_results(portfolio: DataFrame) -> DataFrame:
    """Return one row with the model's validation metrics and the portfolio totals."""
    return combine_summaries(
        validation_summary(portfolio), compute_portfolio_totals(portfolio)
    )


def scorecard_exposures(
    applications: DataFrame, scorecard_terms: DataFrame, name: str = CHAMPION
) -> DataFrame:
    """Add a stored scorecard's ``pd``, plus ``lgd`` and ``ead``, to the applications."""
    scorecards, fallback_credit = run_concurrently(
        applications.sparkSession,
        partial(Scorecards.read, scorecard_terms),
        partial(median_credit, applications),
    )
    return with_exposure(scorecards.score(applications, name), fallback_credit)


def _log_run_summary(run: ProvisioningRun) -> None:
    for name, value in run.summaries["key_results"].first().asDict().items():
        logger.info("%s: %s", name, value)
    for row in collect_bounded(
        run.summaries["chart_stress_test"], len(STANDARD_SCENARIOS), "scenarios"
    ):
        logger.info(
            "%s (pd x %s): total ECL %s", row.scenario, row.pd_multiplier, row.total_ecl
        )
