"""Expected credit loss (ECL) per client, and analyses of its drivers.

``exposures`` are clients with ``pd``, ``lgd`` and ``ead``. ``results`` also have the ``ifrs9_stage``, ``ecl`` and
``score`` columns added by ``with_provisions``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossbook.functions.credit import (
    PERFORMING,
    STAGES,
    expected_loss,
    score_points,
    segment_label,
    stage_from_pd,
    stage_or_performing,
)
from lossbook.operators.staging import STAGE
from lossbook.sources.schemas import CLIENT

ALL_SEGMENTS = "(all)"
ALL_STAGES = 0


def with_provisions(
    exposures: DataFrame,
    client_stages: DataFrame | None,
    join_keys: Sequence[str] = (CLIENT,),
) -> DataFrame:
    """Add stage, ECL and score columns. Stages are joined on ``join_keys``.

    Clients missing from ``client_stages`` are treated as performing. Pass None for a portfolio without payment
    history to stage every client by probability of default (PD) instead.
    """
    pd = F.col("pd")
    if client_stages is None:
        staged = exposures.withColumn(STAGE, stage_from_pd(pd))
    else:
        stages = client_stages.select(
            *join_keys, F.col("current_stage").alias(STAGE)
        ).filter(F.col(STAGE) > PERFORMING)
        staged = exposures.join(stages, list(join_keys), "left").withColumn(
            STAGE, stage_or_performing(F.col(STAGE))
        )
    return staged.withColumns(
        {"ecl": expected_loss(pd, F.col(STAGE)), "score": score_points(pd)}
    )


def compute_portfolio_totals(results: DataFrame) -> DataFrame:
    """Return one summary row with client count, total exposure and ECL, coverage ratio, and PD and score ranges."""
    return results.agg(
        *_portfolio_aggregates(),
        F.try_divide(F.sum("ecl"), F.sum("ead")).alias("coverage"),
        F.min("pd").alias("min_pd"),
        F.max("pd").alias("max_pd"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
    )


def compute_ecl_by_stage(results: DataFrame) -> DataFrame:
    """Return the total ECL for each of the three stages, or 0 for a stage with no clients."""

    def build_stage_total(stage: int) -> Column:
        total = F.sum(F.when(F.col(STAGE) == stage, F.col("ecl")))
        return F.struct(
            F.lit(stage).alias("stage"),
            F.coalesce(total, F.lit(0.0)).alias("total_ecl"),
        )

    return results.agg(F.array(*map(build_stage_total, STAGES)).alias("stages")).select(
        F.inline("stages")
    )


def compute_segment_subtotals(results: DataFrame) -> DataFrame:
    """Return totals by income type and stage, with subtotals for each dimension and a grand total."""
    grouped_by = F.lit(["both", "income_type", "stage", "none"])[
        F.grouping_id().cast("int")
    ]
    return (
        results.select(
            segment_label(F.col("name_income_type")).alias("income_type"),
            STAGE,
            "ead",
            "ecl",
        )
        .cube("income_type", STAGE)
        .agg(grouped_by.alias("grouped_by"), *_portfolio_aggregates())
        .fillna({"income_type": ALL_SEGMENTS, STAGE: ALL_STAGES})
        .select(
            "grouped_by",
            "income_type",
            F.col(STAGE).alias("stage"),
            "num_clients",
            "total_ead",
            "total_ecl",
        )
    )


def get_top_clients(results: DataFrame, per_stage: int = 100) -> DataFrame:
    """Return each stage's top clients, ranked by ECL rounded to cents, with their cumulative share of stage ECL.

    Ranking runs first, as a separate step, so each task shuffles only its local top ``per_stage`` rows per stage.
    """
    rank_window = Window.partitionBy(STAGE).orderBy(F.round("ecl", 2).desc(), CLIENT)
    top_clients = results.withColumn(
        "ecl_rank", F.row_number().over(rank_window)
    ).filter(F.col("ecl_rank") <= per_stage)
    stage_totals = results.groupBy(STAGE).agg(F.sum("ecl").alias("stage_ecl"))
    share = F.try_divide(
        F.sum("ecl").over(Window.partitionBy(STAGE).orderBy("ecl_rank")),
        F.col("stage_ecl"),
    )
    return top_clients.join(F.broadcast(stage_totals), STAGE).select(
        F.col(STAGE).alias("stage"),
        "ecl_rank",
        CLIENT,
        "ead",
        "ecl",
        share.alias("cumulative_share"),
    )


def compute_staging_method_agreement(results: DataFrame) -> DataFrame:
    """Cross-tabulate clients by payment-history stage and PD-based stage, with the ECL under each method."""
    pd_stage = stage_from_pd(F.col("pd"))
    return results.groupBy(
        F.col(STAGE).alias("dpd_stage"), pd_stage.alias("pd_stage")
    ).agg(
        F.count("*").alias("num_clients"),
        F.sum("target").alias("num_defaults"),
        F.sum("ecl").alias("ecl_by_dpd"),
        F.sum(expected_loss(F.col("pd"), pd_stage)).alias("ecl_by_pd"),
    )


def compare_stagings(
    exposures: DataFrame, stages: DataFrame, *method_names: str
) -> DataFrame:
    """Compare ECL across staging methods for the same clients, with all else held equal.

    ``stages`` has a ``<name>_stage`` column for each method. A null or missing row means stage 1.
    """
    stage_cols = {
        name: stage_or_performing(F.col(f"{name}_stage")) for name in method_names
    }
    return (
        exposures.join(stages, CLIENT, "left")
        .groupBy(*[stage.alias(f"{name}_stage") for name, stage in stage_cols.items()])
        .agg(
            F.count("*").alias("num_clients"),
            F.sum("ead").alias("total_ead"),
            *[
                F.sum(expected_loss(F.col("pd"), stage)).alias(f"{name}_ecl")
                for name, stage in stage_cols.items()
            ],
        )
    )


def _portfolio_aggregates() -> list[Column]:
    return [
        F.count("*").alias("num_clients"),
        F.sum("ead").alias("total_ead"),
        F.sum("ecl").alias("total_ecl"),
    ]
