"""Queries that load source data, publish the datamart and run data quality checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossbook.operators import profiling
from lossbook.operators.frames import union_by_name
from lossbook.operators.quality import find_panel_violations
from lossbook.plans import loading
from lossbook.plans.datamart import Datamart
from lossbook.sources.csv_records import (
    APPLICATION_LAYOUT,
    LOAN_MONTH_LAYOUT,
    CsvLayout,
    validate_lines,
    reconcile_line_counts,
    get_rejected_lines,
)
from lossbook.sources.inputs import InputReader


def load_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the application CSV lines into a typed table with one row per client, quarantining invalid lines."""
    mart = Datamart.in_new_folder(spark)
    return loading.load_applications(
        mart, InputReader(spark, data_dir).location("application_csv")
    ).rows


def load_loan_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load monthly loan CSV lines into a typed table, quarantining invalid lines. Missing input yields no rows."""
    mart = Datamart.in_new_folder(spark)
    loading.load_loan_months(
        mart, InputReader(spark, data_dir).location("pos_cash_csv")
    )
    return mart.loan_months.read()


def csv_load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile header, rejected and loaded line counts per source file for load sign-off."""
    return union_by_name(
        reconcile_line_counts(validate_lines(lines, layout)).select(
            F.lit(name).alias("source_table"), "*"
        )
        for name, lines, layout in _get_csv_sources(InputReader(spark, data_dir))
    )


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the lines a load would quarantine, with the reason and failing column, so they can be fixed upstream."""
    return union_by_name(
        get_rejected_lines(validate_lines(lines, layout), layout).select(
            F.lit(name).alias("source_table"), "*"
        )
        for name, lines, layout in _get_csv_sources(InputReader(spark, data_dir))
    )


def build_datamart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the base tables, register the staging, vintage and exposure views, and return control totals."""
    inputs = InputReader(spark, data_dir)
    mart = Datamart.in_new_folder(spark)
    mart.store_base_tables(inputs.applications(), inputs.loan_months())
    mart.publish_views()
    return mart.control_totals()


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile both base tables as stored: row, column and client counts, and the observed default rate."""
    inputs = InputReader(spark, data_dir)
    source_dfs = [
        spark.read.parquet(inputs.location(name))
        for name in ("application_train", "pos_cash_balance")
    ]
    return profiling.profile_sources(*source_dfs)


def panel_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the loans that violate the staging assumptions: one row per month, one known client, no gaps."""
    inputs = InputReader(spark, data_dir)
    return find_panel_violations(inputs.applications(), inputs.loan_months())


def _get_csv_sources(inputs: InputReader) -> list[tuple[str, DataFrame, CsvLayout]]:
    return [
        ("application_csv", inputs.application_lines(), APPLICATION_LAYOUT),
        ("pos_cash_csv", inputs.loan_month_lines(), LOAN_MONTH_LAYOUT),
    ]
