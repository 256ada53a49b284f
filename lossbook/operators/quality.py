"""Data quality checks for the table constraints that other jobs rely on."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossbook.functions.numeric import varies
from lossbook.operators.skew import hot_keys, skew_join
from lossbook.sources.schemas import CLIENT, DPD, LOAN, MONTH

INTEGRITY_CHECKS = (
    "repeated_months",
    "conflicting_months",
    "missing_months",
    "extra_clients",
    "unknown_clients",
    "bad_dpd_rows",
)


class KeyViolationError(ValueError):
    """Raised when a table that requires one row per key has a null or duplicate key."""


def require_unique(df: DataFrame, key: str, table_name: str) -> None:
    """Raise ``KeyViolationError`` with an example if any key is null or duplicated."""
    violation = (
        df.groupBy(key).count().filter((F.col("count") > 1) | F.isnull(key)).first()
    )
    if violation:
        raise KeyViolationError(
            f"{table_name} needs one row per {key}, but {violation[key]} has {violation['count']}"
        )


def find_panel_violations(applications: DataFrame, panel: DataFrame) -> DataFrame:
    """Return violation counts for loans that lack exactly one valid row per month or a single known client."""

    def has_conflicts(column: str) -> Column:
        return varies(column) | F.count(column).between(1, F.count("*") - 1)

    month_checks = (
        panel.groupBy(LOAN, MONTH)
        .agg(
            F.count("*").alias("reports"),
            F.count_if(F.col(DPD) >= 0).alias("sound_reports"),
            (has_conflicts(CLIENT) | has_conflicts(DPD)).alias("conflicting"),
        )
        .groupBy(LOAN)
        .agg(
            F.sum("reports").alias("row_count"),
            F.count_if(F.col("reports") > 1).alias("repeated_months"),
            F.count_if("conflicting").alias("conflicting_months"),
            (F.max(MONTH).cast("long") - F.min(MONTH) + 1 - F.count("*")).alias(
                "missing_months"
            ),
            F.sum(F.col("reports") - F.col("sound_reports")).alias("bad_dpd_rows"),
        )
    )
    known_clients = applications.select(CLIENT, F.lit(True).alias("known"))
    client_checks = (
        skew_join(
            panel.select(LOAN, CLIENT).distinct(),
            known_clients,
            [CLIENT],
            "left",
            hot_keys(panel, CLIENT),
        )
        .groupBy(LOAN)
        .agg(
            (F.count("*") - 1).alias("extra_clients"),
            F.count_if(F.isnull("known")).alias("unknown_clients"),
        )
    )
    return (
        month_checks.join(client_checks, LOAN)
        .filter(F.greatest(*INTEGRITY_CHECKS) > 0)
        .select(LOAN, "row_count", *INTEGRITY_CHECKS)
    )
