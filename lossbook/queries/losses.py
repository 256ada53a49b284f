"""Exposure, expected credit loss (ECL) and management report queries using the champion scorecard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossbook.operators import exposure, provisions
from lossbook.operators.scorecards import LEGACY
from lossbook.operators.staging import (
    STAGE,
    get_opening_and_closing_stages,
    strict_and_tolerant_stages,
)
from lossbook.plans.book import Book
from lossbook.plans.datamart import Datamart
from lossbook.plans.provisioning import materialize_stages
from lossbook.session import run_concurrently
from lossbook.sources.schemas import CLIENT, ECL_RESULTS

YEAR_AGO_MONTH = -13


def exposure_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's EAD, LGD, age, job tenure and credit-to-income ratio at application time."""
    return exposure.build_exposure_view(Book(spark, data_dir).applications())


def lgd_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return client count, share and total exposure for secured and unsecured lending."""
    applications = Book(spark, data_dir).applications()
    return exposure.summarize_collateral_mix(
        exposure.with_exposure(applications, exposure.median_credit(applications))
    )


def ecl_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and publish each client's PD, LGD, EAD, ECL, score and stage."""
    return Datamart.in_new_folder(spark).publish_results(
        Book(spark, data_dir).results()
    )


def ecl_without_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute expected loss with stages from default probability alone, for a book without payment history."""
    return provisions.with_provisions(Book(spark, data_dir).exposures(), None).select(
        *ECL_RESULTS.names
    )


def ecl_rerun_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery from an interrupted run and return the published table's control totals by stage.

    Legacy scorecard results are published first. A champion run then writes its output without
    committing, and a second champion run starts from scratch.
    """
    book = Book(spark, data_dir)
    mart = Datamart.in_new_folder(spark)
    legacy_exposures, champion_exposures, stages = run_concurrently(
        spark,
        lambda: book.exposures(LEGACY),
        book.exposures,
        lambda: materialize_stages(book.loan_months()),
    )
    legacy_results = mart.publish_results(
        provisions.with_provisions(legacy_exposures, stages)
    )
    mart.stage_results(provisions.with_provisions(champion_exposures, stages))

    restarted_mart = Datamart(spark, mart.location)
    if set(restarted_mart.ecl_results.read().inputFiles()) != set(
        legacy_results.inputFiles()
    ):
        raise RuntimeError(
            "A run that never committed has changed the published results"
        )
    champion_results = restarted_mart.publish_results(
        provisions.with_provisions(champion_exposures, stages)
    )
    return champion_results.groupBy(STAGE).agg(
        F.count("*").alias("row_count"),
        F.count_distinct(CLIENT).alias("distinct_clients"),
        F.sum("ecl").alias("total_ecl"),
    )


def report_portfolio_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report client count, total EAD and ECL, mean PD and LGD, and coverage ratio by stage."""
    return _publish_and_read_report(spark, data_dir, "report_portfolio_risk")


def report_scorecard_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the scores of credit-impaired (stage 3) clients with those of all other clients."""
    return _publish_and_read_report(spark, data_dir, "report_scorecard_performance")


def report_booking_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report client count, EAD and ECL by score band and stage."""
    return _publish_and_read_report(spark, data_dir, "report_booking_profile")


def portfolio_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the portfolio's total EAD and ECL, coverage ratio, and PD and score ranges."""
    return provisions.compute_portfolio_totals(Book(spark, data_dir).results())


def ecl_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total ECL for each of the three stages, for charting."""
    return provisions.compute_ecl_by_stage(Book(spark, data_dir).results())


def ecl_segment_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate EAD and ECL by income type and stage, with subtotals and a grand total."""
    return provisions.compute_segment_subtotals(Book(spark, data_dir).results())


def ecl_top_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 clients by ECL in each stage, with their cumulative share of the stage's ECL."""
    return provisions.get_top_clients(Book(spark, data_dir).results())


def staging_method_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stages and ECL under days-past-due (DPD) staging and the PD-based fallback."""
    return provisions.compute_staging_method_agreement(Book(spark, data_dir).results())


def ecl_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the year-over-year change in ECL by stage transition."""
    book = Book(spark, data_dir)
    exposures, stages = run_concurrently(
        spark,
        book.exposures,
        lambda: get_opening_and_closing_stages(book.loan_months(), YEAR_AGO_MONTH),
    )
    return provisions.compare_stagings(exposures, stages, "opening", "closing")


def arrears_tolerance_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the impact on stages and ECL of excluding small overdue amounts from arrears."""
    book = Book(spark, data_dir)
    exposures, stages = run_concurrently(
        spark, book.exposures, lambda: strict_and_tolerant_stages(book.loan_months())
    )
    return provisions.compare_stagings(exposures, stages, "strict", "tolerant")


def _publish_and_read_report(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    ecl_results(spark, data_dir)
    return spark.table(name)
