"""ECL stress tests using the champion scorecard."""

from pyspark.sql import DataFrame, SparkSession

from lossbook.operators import stress
from lossbook.operators.loss_distribution import compute_loss_distribution
from lossbook.plans.book import Book


def stress_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total ECL for the baseline and for PD multipliers of 1.5, 2 and 3."""
    return stress.run_stress_test(Book(spark, data_dir).results())


def stress_scenario_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ECL by stage for each scenario in the stress scenarios table."""
    book = Book(spark, data_dir)
    return stress.run_scenario_sweep(
        book.results(), stress.read_scenarios(book.stress_scenarios())
    )


def scenario_weighted_ecl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each client's probability-weighted ECL across all scenarios."""
    book = Book(spark, data_dir)
    return stress.compute_scenario_weighted_ecl(
        book.results(), stress.read_scenarios(book.stress_scenarios())
    )


def reverse_stress_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the PD multipliers that increase ECL by 25, 50, 100 and 200 percent."""
    return stress.run_reverse_stress_test(Book(spark, data_dir).results())


def portfolio_loss_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unexpected loss using value at risk and expected shortfall under correlated defaults."""
    return compute_loss_distribution(Book(spark, data_dir).results())
