"""Exposure at default (EAD) and loss given default (LGD), derived from application data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossbook.functions.credit import (
    SECURED_LGD,
    UNSECURED_LGD,
    loss_given_default,
    years_since,
)
from lossbook.functions.numeric import round_half_up
from lossbook.operators.frames import create_local_df, share_of_total
from lossbook.operators.quantiles import compute_exact_medians
from lossbook.sources.schemas import CLIENT


def build_exposure_view(applications: DataFrame) -> DataFrame:
    """Build the exposure view for analysts. Values are rounded for display, but not imputed or clamped."""
    # The inner rounding removes floating-point division error, so that exact decimal ties round correctly.
    credit_income_ratio = round_half_up(
        round_half_up(F.try_divide("amt_credit", "amt_income_total"), 12), 2
    )
    return applications.select(
        CLIENT,
        F.col("amt_credit").alias("ead"),
        loss_given_default(F.col("flag_own_realty")).alias("lgd"),
        round_half_up(years_since(F.col("days_birth")), 1).alias("age"),
        round_half_up(years_since(F.col("days_employed")), 1).alias("years_employed"),
        "amt_income_total",
        credit_income_ratio.alias("credit_income_ratio"),
    )


def median_credit(applications: DataFrame) -> float | None:
    """Return the portfolio's median credit amount, used to impute missing amounts."""
    return compute_exact_medians(applications, ["amt_credit"])["amt_credit"]


def with_exposure(applications: DataFrame, fallback_credit: float | None) -> DataFrame:
    """Add ``lgd`` and ``ead`` to applications."""
    return applications.withColumns(
        {
            "lgd": loss_given_default(F.col("flag_own_realty")),
            "ead": F.coalesce("amt_credit", F.lit(fallback_credit)),
        }
    )


def summarize_collateral_mix(exposures: DataFrame) -> DataFrame:
    """Summarize client counts and exposure for secured and unsecured loans. Empty groups are zero-filled."""
    zero_rows = create_local_df(
        exposures.sparkSession,
        [(SECURED_LGD, 0, 0.0), (UNSECURED_LGD, 0, 0.0)],
        "lgd double, clients int, ead double",
    )
    return (
        exposures.select("lgd", F.lit(1).alias("clients"), "ead")
        .unionByName(zero_rows)
        .groupBy("lgd")
        .agg(F.sum("clients").alias("num_clients"), F.sum("ead").alias("total_ead"))
        .select(
            F.when(F.col("lgd") == SECURED_LGD, "secured")
            .otherwise("unsecured")
            .alias("collateral"),
            "lgd",
            "num_clients",
            F.coalesce(share_of_total("num_clients"), F.lit(0.0)).alias("share"),
            "total_ead",
        )
    )
