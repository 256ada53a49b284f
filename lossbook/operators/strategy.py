"""Impact analysis for lending policy changes: a different cut-off or scorecard."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossbook.functions.credit import (
    MAX_SCORE,
    MIN_SCORE,
    PERFORMING,
    expected_loss,
    score_band,
    score_points,
)
from lossbook.operators.frames import share_of_total, union_by_name


def evaluate_cutoffs(exposures: DataFrame, step: int = 10) -> DataFrame:
    """Compute approvals, bad rate, exposure and 12-month ECL when approving all clients at or above each cut-off.

    Each client is counted once, under the highest cut-off they pass, followed by running totals in descending order.
    """
    cutoffs = range(MIN_SCORE, MAX_SCORE, step)
    highest_passed = MIN_SCORE + step * F.floor(
        (score_points(F.col("pd")) - MIN_SCORE) / step
    )
    clients = exposures.select(
        F.least(highest_passed, F.lit(cutoffs[-1])).alias("cutoff"),
        F.lit(1).alias("clients"),
        "target",
        "ead",
        expected_loss(F.col("pd"), F.lit(PERFORMING)).alias("ecl"),
    )
    metrics = clients.columns[1:]
    all_cutoffs = exposures.sparkSession.range(
        cutoffs.start, cutoffs.stop, step, 1
    ).toDF("cutoff")
    return (
        union_by_name([clients, all_cutoffs])
        .groupBy(F.col("cutoff").cast("int").alias("cutoff"))
        .agg(*[F.coalesce(F.sum(metric), F.lit(0)).alias(metric) for metric in metrics])
        .withColumns(
            {
                metric: F.sum(metric).over(Window.orderBy(F.desc("cutoff")))
                for metric in metrics
            }
        )
        .select(
            "cutoff",
            F.col("clients").alias("approved_clients"),
            F.try_divide(
                F.col("clients"), F.max("clients").over(Window.partitionBy())
            ).alias("approval_rate"),
            F.try_divide("target", "clients").alias("bad_rate"),
            F.col("ead").alias("approved_ead"),
            F.col("ecl").alias("approved_ecl"),
        )
    )


def compute_band_migration(
    applications: DataFrame, champion_pd: Column, challenger_pd: Column
) -> DataFrame:
    """Compute client counts and default rates by champion and challenger score band."""
    return (
        applications.select(
            "target",
            score_points(champion_pd).alias("old"),
            score_points(challenger_pd).alias("new"),
        )
        .groupBy(
            score_band(F.col("old")).alias("champion_band"),
            score_band(F.col("new")).alias("challenger_band"),
        )
        .agg(
            F.count("*").alias("num_clients"),
            F.sum("target").alias("num_defaults"),
            F.avg("target").alias("default_rate"),
        )
        .withColumn("share_of_band", share_of_total("num_clients", "champion_band"))
    )
