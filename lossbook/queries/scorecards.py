"""Scoring and validation of the stored scorecards: discrimination, calibration, stability and strategy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossbook.functions.credit import score_points, segment_label
from lossbook.operators import calibration, discrimination, stability, strategy
from lossbook.operators.scorecards import CHALLENGER, CHAMPION
from lossbook.operators.splits import systematic_split
from lossbook.plans.book import Book
from lossbook.sources.schemas import CATEGORY_INPUTS, CLIENT


def scorecard_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PD and credit score (300 to 850) for each client and scorecard."""
    scored = Book(spark, data_dir).scored_by_all()
    return scored.select(
        CLIENT, "model_name", "pd", score_points(F.col("pd")).alias("score")
    )


def auc_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorecard's exact AUC and Gini coefficient, and assign a performance grade."""
    return discrimination.auc_gini(
        Book(spark, data_dir).scored_by_all(), ["model_name"]
    )


def auc_confidence_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% confidence interval for each scorecard's AUC, for comparison with the acceptance threshold."""
    return discrimination.compute_auc_confidence_interval(
        Book(spark, data_dir).scored_by_all(), ["model_name"]
    )


def roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the champion scorecard's exact ROC curve."""
    return discrimination.compute_roc_points(Book(spark, data_dir).scored())


def approx_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each scorecard's ROC curve with 101 points, for dashboards on very large portfolios."""
    return discrimination.compute_approx_roc_curve(
        Book(spark, data_dir).scored_by_all(), ["model_name"]
    )


def discrimination_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the champion scorecard's discrimination metrics by education, family status and income type."""
    return discrimination.compute_discrimination_by_segment(
        Book(spark, data_dir).scored(), CATEGORY_INPUTS
    )


def brier_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorecard's Brier score from predicted PDs and observed outcomes."""
    return calibration.brier_score(
        Book(spark, data_dir).scored_by_all(), ["model_name"]
    )


def calibration_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed default rates by PD decile."""
    return calibration.calibration_deciles(Book(spark, data_dir).scored())


def pd_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PD density histograms for defaulters and non-defaulters, for charting."""
    return calibration.pd_histogram(Book(spark, data_dir).scored())


def pd_level_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the odds multiplier per income type that calibrates the champion's mean PD to the observed default rate."""
    book = Book(spark, data_dir)
    applications = book.applications()
    clients = applications.select(
        segment_label(F.col("name_income_type")).alias("segment"),
        "target",
        book.scorecards().log_odds(applications).alias("log_odds"),
    )
    return calibration.level_calibration(clients).withColumnRenamed(
        "segment", "income_type"
    )


def pd_monotone_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate the champion's overestimated PDs to observed default rates with a monotonic mapping."""
    return calibration.monotone_calibration(Book(spark, data_dir).scored()).select(
        CLIENT, "pd", "calibrated_pd"
    )


def psi_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population stability index (PSI) between the train and test splits, by PD bin."""
    return stability.compute_psi_by_bin(
        systematic_split(Book(spark, data_dir).scored().select(CLIENT, "target", "pd"))
    )


def score_band_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the score band migration matrix from the champion to the challenger scorecard."""
    book = Book(spark, data_dir)
    applications = book.applications()
    scorecards = book.scorecards()
    champion_pd, challenger_pd = (
        scorecards.pd(applications, model_name) for model_name in (CHAMPION, CHALLENGER)
    )
    return strategy.compute_band_migration(applications, champion_pd, challenger_pd)


def cutoff_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approval rate, bad rate, EAD and 12-month ECL at each candidate score cutoff."""
    return strategy.evaluate_cutoffs(Book(spark, data_dir).exposures())
