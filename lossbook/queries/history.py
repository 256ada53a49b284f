"""Payment-history queries: staging, vintage analysis and delinquency trends."""

from pyspark.sql import DataFrame, SparkSession

from lossbook.operators import behaviour, delinquency, profiling, staging, vintage
from lossbook.sources.inputs import InputReader


def loan_month_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each monthly record a stage based on days past due and the increase since the previous record."""
    return staging.stage_loan_months(InputReader(spark, data_dir).loan_months())


def client_current_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's worst current stage across loans, maximum days past due and loan count."""
    return staging.get_current_client_stages(loan_month_staging(spark, data_dir))


def stage_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the applicants in each stage, treating those without payment history as performing."""
    inputs = InputReader(spark, data_dir)
    return staging.compute_stage_distribution(
        inputs.applications(), inputs.loan_months()
    )


def stage_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the client stage distribution as of each historical month."""
    return staging.compute_stage_mix_by_month(
        InputReader(spark, data_dir).loan_months()
    )


def vintage_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate by disbursement cohort and months on book."""
    return vintage.vintage_analysis(InputReader(spark, data_dir).loan_months())


def vintage_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cohort's cumulative default rate by months on book."""
    return vintage.compute_cumulative_vintage(
        InputReader(spark, data_dir).loan_months()
    )


def stage_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the one-month transition matrix of loans between the three stages."""
    return delinquency.stage_transitions(InputReader(spark, data_dir).loan_months())


def lifetime_pd_term_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project cumulative default probabilities for up to five years from the stage transition matrix."""
    return delinquency.pd_term_structure(stage_transitions(spark, data_dir))


def stage_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest stage 2 as an early warning, using the forward twelve-month default rate by stage and month."""
    return delinquency.stage_backtest(InputReader(spark, data_dir).loan_months())


def roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly roll rates between delinquency buckets."""
    return delinquency.roll_rates(InputReader(spark, data_dir).loan_months())


def default_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each loan's default spells with their duration, peak days past due and cure month."""
    return delinquency.default_spells(InputReader(spark, data_dir).loan_months())


def cure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cure rates and re-default counts by months in default."""
    return delinquency.cure_rates(InputReader(spark, data_dir).loan_months())


def default_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cumulative default probability by months on book, accounting for right-censored loans."""
    return delinquency.default_survival_curve(
        InputReader(spark, data_dir).loan_months()
    )


def behavioural_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each applicant's payment history into features for a behavioural score."""
    inputs = InputReader(spark, data_dir)
    return behaviour.behavioural_features(inputs.applications(), inputs.loan_months())


def approx_active_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active loans, clients and defaulted clients per month and over the trailing twelve months."""
    return profiling.estimate_active_portfolio(
        InputReader(spark, data_dir).loan_months()
    )
