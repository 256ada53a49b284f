"""Batch updates that apply the feeds to stored copies of the base tables."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lossbook.models.pd_model import PdModel
from lossbook.plans import month_end
from lossbook.plans.backfill import backfill
from lossbook.plans.book import Book
from lossbook.plans.datamart import Datamart
from lossbook.plans.provisioning import (
    model_exposures,
    run_provisioning,
    scorecard_exposures,
)
from lossbook.session import run_concurrently
from lossbook.sources.inputs import InputReader

# Calendar month corresponding to month 0 in the loan tables.
REPORTING_MONTH = date(2025, 12, 1)


def panel_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and corrected records from the loan feed into the stored loan-month table."""
    reader = InputReader(spark, data_dir)
    mart = Datamart.in_new_folder(spark)
    _, latest_records = run_concurrently(
        spark,
        partial(mart.loan_months.replace, reader.loan_months()),
        partial(month_end.resolve_loan_feed, reader.loan_feed()),
    )
    return month_end.merge_loan_feed(mart, latest_records)


def application_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and amended applications into the stored applications table, preserving existing target labels."""
    reader = InputReader(spark, data_dir)
    mart = Datamart.in_new_folder(spark)
    mart.applications.replace(reader.applications())
    return month_end.merge_application_feed(mart, reader.application_feed())


def incremental_restaging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stored client stages from the loan feed and return the clients whose stage changed."""
    reader = InputReader(spark, data_dir)
    mart = Datamart.in_new_folder(spark)
    _, latest_records = run_concurrently(
        spark,
        partial(mart.store_stages, reader.loan_months()),
        partial(month_end.resolve_loan_feed, reader.loan_feed()),
    )
    return month_end.restage_loans(mart, latest_records)


def ecl_monthly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the month-end refresh: merge both feeds and update every client's stage, ECL and score."""
    reader = InputReader(spark, data_dir)
    mart = Datamart.in_new_folder(spark)
    compute_exposures = partial(
        scorecard_exposures, scorecard_terms=reader.scorecard_terms()
    )
    month_end.initialize_portfolio(
        mart, reader.applications(), reader.loan_months(), compute_exposures
    )
    return month_end.run_month_end(
        mart, reader.application_feed(), reader.loan_feed(), compute_exposures
    )


def ecl_run_then_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline without loan months, then process the application feed with the saved model and tables."""
    reader = InputReader(spark, data_dir)
    mart = Datamart.in_new_folder(spark)
    run_provisioning(
        mart, reader.location("application_train"), mart.path("loan_month_inbox")
    )
    compute_exposures = partial(
        model_exposures, model=PdModel.load(spark, mart.model_location)
    )
    return month_end.run_month_end(
        mart, reader.application_feed(), None, compute_exposures
    )


def ecl_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the last 12 month-end snapshots, using only the data received as of each month end."""
    return backfill(
        Datamart.in_new_folder(spark),
        Book(spark, data_dir),
        range(-11, 1),
        REPORTING_MONTH,
    )
