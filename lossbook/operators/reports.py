"""The three management reports built from the published results.

Amounts are summed as decimals, so rounded totals do not depend on how the table is partitioned.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossbook.functions.credit import IMPAIRED, score_band
from lossbook.functions.numeric import to_decimal, round_half_up
from lossbook.operators.staging import STAGE


def portfolio_risk(results: DataFrame) -> DataFrame:
    """Report client count, exposure, ECL, mean PD, mean LGD and coverage ratio by stage."""
    return (
        results.groupBy(F.col(STAGE).alias("stage"))
        .agg(
            *_rounded_totals(),
            _percent(F.avg("pd")).alias("avg_pd_pct"),
            _percent(F.avg(to_decimal(F.col("lgd")))).alias("avg_lgd_pct"),
            _percent(F.try_divide(F.sum("ecl"), F.sum("ead"))).alias(
                "ecl_coverage_ratio_pct"
            ),
        )
        .orderBy("stage")
    )


def scorecard_performance(results: DataFrame) -> DataFrame:
    """Compare scores of credit-impaired and other clients. 'Default' means stage 3 here, not the observed outcome."""
    client_group = F.when(F.col(STAGE) == IMPAIRED, "Default").otherwise("Non-Default")
    return results.groupBy(client_group.alias("client_group")).agg(
        F.count("*").alias("num_clients"),
        round_half_up(F.avg("score"), 1).alias("avg_score"),
        round_half_up(F.min("score"), 1).alias("min_score"),
        round_half_up(F.max("score"), 1).alias("max_score"),
        _percent(F.avg("pd")).alias("avg_pd_pct"),
    )


def booking_profile(results: DataFrame) -> DataFrame:
    """Report client count, exposure and ECL by score band and stage."""
    grouped = results.groupBy(
        score_band(F.col("score")).alias("score_band"), F.col(STAGE).alias("stage")
    )
    return grouped.agg(*_rounded_totals()).orderBy("score_band", "stage")


def _rounded_totals() -> list[Column]:
    totals = [
        round_half_up(F.sum(to_decimal(F.col(amount)))).alias(f"total_{amount}")
        for amount in ("ead", "ecl")
    ]
    return [F.count("*").alias("num_clients"), *totals]


def _percent(fraction: Column) -> Column:
    return round_half_up(100 * fraction, 2)
