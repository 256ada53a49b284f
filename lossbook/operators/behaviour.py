"""Behavioural scoring features aggregated from each client's payment history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lossbook.operators.skew import aggregate_min_max, hot_keys
from lossbook.sources.schemas import CLIENT, DPD, LOAN, MONTH

RECENT_FROM_MONTH = -12
MODEL_FEATURES = ("late_share", "log_max_dpd", "log_loans")


def behavioural_features(applications_df: DataFrame, panel_df: DataFrame) -> DataFrame:
    """Return one feature row per applicant. Without matching history, counts are 0 and other features are null."""
    return (
        applications_df.select(CLIENT)
        .join(_payment_summary(panel_df), CLIENT, "left")
        .join(_longest_late_runs(panel_df), CLIENT, "left")
        .fillna(0, ["num_loans", "loan_months", "longest_late_run"])
    )


def with_model_features(applications_df: DataFrame, panel_df: DataFrame) -> DataFrame:
    """Add the behavioural model's three payment history features, defaulting to 0 for clients without history."""
    history_df = _payment_summary(panel_df).select(
        CLIENT,
        "late_share",
        F.log1p("max_dpd").alias("log_max_dpd"),
        F.log1p("num_loans").alias("log_loans"),
    )
    return applications_df.join(history_df, CLIENT, "left").fillna(
        0.0, list(MODEL_FEATURES)
    )


def _payment_summary(panel_df: DataFrame) -> DataFrame:
    """Aggregate records by loan-month, then loan, then client. Null and negative days past due are treated as 0."""
    dpd, month = F.col("days"), F.col(MONTH)
    records_df = panel_df.select(CLIENT, LOAN, MONTH, DPD)
    loans_df = (
        aggregate_min_max(
            records_df,
            [LOAN, CLIENT],
            MONTH,
            [F.max(DPD).alias(DPD)],
            hot_keys(panel_df, LOAN),
        )
        .withColumn("days", F.greatest(DPD, F.lit(0)))
        .groupBy(CLIENT, LOAN)
        .agg(
            F.count("*").alias("months"),
            F.count_if(dpd > 0).alias("late_months"),
            F.max(dpd).alias("max_dpd"),
            F.max(F.when(month >= RECENT_FROM_MONTH, dpd)).alias("max_dpd_12m"),
            F.max(month).alias("last_month"),
            F.max(F.when(dpd > 0, month)).alias("last_late_month"),
        )
    )
    return loans_df.groupBy(CLIENT).agg(
        F.count("*").alias("num_loans"),
        F.sum("months").alias("loan_months"),
        (F.sum("late_months") / F.sum("months")).alias("late_share"),
        *[
            F.max(name).alias(name)
            for name in ("max_dpd", "max_dpd_12m", "last_month", "last_late_month")
        ],
    )


def _longest_late_runs(panel_df: DataFrame) -> DataFrame:
    late_months_df = panel_df.filter(F.col(DPD) > 0).select(CLIENT, MONTH).distinct()
    # Gaps and islands: month minus row number is constant within a run of consecutive months.
    run_id = F.col(MONTH).cast("long") - F.row_number().over(
        Window.partitionBy(CLIENT).orderBy(MONTH)
    )
    runs_df = late_months_df.withColumn("run", run_id).groupBy(CLIENT, "run").count()
    return runs_df.groupBy(CLIENT).agg(
        F.max("count").cast("int").alias("longest_late_run")
    )
