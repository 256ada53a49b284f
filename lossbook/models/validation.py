"""Model evaluation on held-out data."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossbook.operators.calibration import brier_score
from lossbook.operators.discrimination import auc_gini
from lossbook.operators.frames import (
    collect_bounded,
    explode_named_values,
    combine_summaries,
)
from lossbook.operators.splits import SPLIT, TEST
from lossbook.operators.stability import compute_psi_summary

logger = logging.getLogger(__name__)


def validation_summary(scored_df: DataFrame) -> DataFrame:
    """Return one row with the test AUC, Gini and Brier score, the train/test PSI, and their ratings."""
    test_df = scored_df.filter(F.col(SPLIT) == TEST)
    return combine_summaries(
        auc_gini(test_df).select("auc", "gini", F.col("grade").alias("auc_grade")),
        brier_score(test_df).select(
            "brier", F.col("acceptable").alias("brier_acceptable")
        ),
        compute_psi_summary(scored_df),
    )


def auc_and_brier(scored_df: DataFrame, groups: list[str]) -> DataFrame:
    """Compute the AUC and Brier score of ``pd`` for each group."""
    return (
        auc_gini(scored_df, groups)
        .join(brier_score(scored_df, groups), groups)
        .select(*groups, "auc", "brier")
    )


def log_model_comparison(df: DataFrame, pd_by_model: Mapping[str, Column]) -> None:
    """Log each candidate model's test AUC and Brier score, given a mapping of model names to PD expressions."""
    scored_df = df.filter(F.col(SPLIT) == TEST).select(
        "target", explode_named_values(pd_by_model, "model", "pd")
    )
    for row in sorted(
        collect_bounded(auc_and_brier(scored_df, ["model"]), len(pd_by_model), "models")
    ):
        logger.info(
            "Test split, %s: AUC %s, Brier score %s", row.model, row.auc, row.brier
        )
