"""Population stability index (PSI) for measuring score and feature drift between two populations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossbook.functions.metrics import (
    PD_BINS,
    bin_counts,
    pd_bin,
    psi,
    psi_status,
    psi_terms,
)
from lossbook.functions.numeric import array_sum
from lossbook.operators.frames import COLUMN_INDEX, column_name_from_index
from lossbook.operators.quantiles import unpivot_and_bin, compute_quantile_edges
from lossbook.operators.splits import SPLIT, TEST, TRAIN


def compute_psi_by_bin(scored_df: DataFrame, num_bins: int = PD_BINS) -> DataFrame:
    """Return the PSI of ``pd`` between the train and test sets, with one row per bin, including empty bins."""
    bin_stats = F.arrays_zip("train_count", "test_count", "psi_term")
    return (
        _summarize_train_test(scored_df, num_bins)
        .select(F.posexplode(bin_stats).alias("bin", "figures"), "psi", "psi_status")
        .select("bin", "figures.*", "psi", "psi_status")
    )


def compute_psi_summary(scored_df: DataFrame, num_bins: int = PD_BINS) -> DataFrame:
    """Return the PSI of ``pd`` between the train and test sets as a single row."""
    return _summarize_train_test(scored_df, num_bins).select("psi", "psi_status")


def count_by_pd_bin(scored_df: DataFrame, num_bins: int = PD_BINS) -> list[int]:
    """Count the clients in each PD bin, as a baseline for measuring drift in later populations."""
    return (
        scored_df.select(pd_bin("pd", num_bins).alias("bin"))
        .agg(bin_counts(F.col("bin"), num_bins))
        .first()[0]
    )


def compute_feature_drift(
    development_df: DataFrame,
    recent_df: DataFrame,
    features: Sequence[str],
    num_bins: int = 10,
) -> DataFrame:
    """Compute each feature's PSI over the development set's exact quantile bins, plus one bin for nulls."""
    combined_df = development_df.select(
        *features, F.lit(False).alias("is_recent")
    ).unionByName(recent_df.select(*features, F.lit(True).alias("is_recent")))
    is_recent = F.col("is_recent")
    expected = F.col("expected")
    actual = F.col("actual")
    return (
        unpivot_and_bin(
            combined_df,
            compute_quantile_edges(development_df, features, num_bins),
            "is_recent",
        )
        .fillna({"bin": num_bins})
        .groupBy(COLUMN_INDEX)
        .agg(
            bin_counts(F.when(~is_recent, F.col("bin")), num_bins + 1).alias(
                "expected"
            ),
            bin_counts(F.when(is_recent, F.col("bin")), num_bins + 1).alias("actual"),
        )
        .withColumn("psi", psi(expected, actual))
        .select(
            column_name_from_index(features).alias("feature"),
            "psi",
            psi_status(F.col("psi")).alias("psi_status"),
            F.try_divide(expected[num_bins], array_sum(expected)).alias(
                "development_null_share"
            ),
            F.try_divide(actual[num_bins], array_sum(actual)).alias(
                "recent_null_share"
            ),
        )
    )


def _summarize_train_test(scored_df: DataFrame, num_bins: int) -> DataFrame:
    count_exprs = [
        bin_counts(F.when(F.col(SPLIT) == split, F.col("bin")), num_bins).alias(
            f"{split}_count"
        )
        for split in (TRAIN, TEST)
    ]
    return (
        scored_df.withColumn("bin", pd_bin("pd", num_bins))
        .agg(*count_exprs)
        .withColumn("psi_term", psi_terms(F.col("train_count"), F.col("test_count")))
        .withColumn("psi", array_sum(F.col("psi_term")))
        .withColumn("psi_status", psi_status(F.col("psi")))
    )
