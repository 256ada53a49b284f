"""Test the early-warning model's rows, labels, out-of-time performance and absence of look-ahead leakage."""

import numpy as np
import pandas
import pytest
from pyspark.sql import functions as F

from lossbook.models.early_warning import score_loan_months
from lossbook.queries.modelling import loan_early_warning_model
from lossbook.sources.inputs import InputReader
from lossbook.sources.schemas import DPD, LOAN, MONTH
from tests.support import assert_same_table, run_sql

OUTCOMES_SQL = """
WITH months AS (SELECT sk_id_prev, months_balance, max(sk_dpd) AS days_past_due FROM pos_cash_balance GROUP BY ALL),
aged AS (SELECT *, max(months_balance) OVER () - months_balance AS age FROM months)
SELECT * EXCLUDE age,
       CASE WHEN age >= 12 THEN EXISTS (
           FROM months later WHERE later.sk_id_prev = aged.sk_id_prev AND later.days_past_due > 90
           AND later.months_balance - aged.months_balance BETWEEN 1 AND 12
       )::INT END AS defaulted,
       CASE WHEN age >= 36 THEN 'train' WHEN age BETWEEN 12 AND 24 THEN 'test' ELSE 'other' END AS split_name
FROM aged WHERE days_past_due <= 90
"""


def auc_by_ranks(scores: pandas.Series, defaulted: pandas.Series) -> float:
    num_pos = defaulted.sum()
    return (
        (scores.rank()[defaulted == 1].sum() - num_pos * (num_pos + 1) / 2)
        / num_pos
        / (len(scores) - num_pos)
    )


def test_model_is_calibrated_and_outperforms_dpd_baseline(spark, large_sample_dir):
    predictions = (
        loan_early_warning_model(spark, large_sample_dir).toArrow().to_pandas()
    )
    train, test = (
        predictions[predictions.split_name == name] for name in ("train", "test")
    )
    assert predictions.pd_12m.between(0, 1).all()
    assert train.pd_12m.mean() == pytest.approx(train.defaulted.mean(), abs=1e-4)
    assert (
        auc_by_ranks(test.pd_12m, test.defaulted)
        > auc_by_ranks(test.days_past_due, test.defaulted) + 0.05
    )


def test_labels_use_12_month_horizon_and_scores_do_not_leak_future_data(
    spark, sample_dir
):
    panel = InputReader(spark, sample_dir).loan_months()
    applications = InputReader(spark, sample_dir).applications()
    scored = score_loan_months(panel, applications)
    assert_same_table(scored.drop("pd_12m"), run_sql(OUTCOMES_SQL, sample_dir))
    modified_panel = panel.withColumn(
        DPD, F.when(F.col(MONTH) >= -24, 200).otherwise(F.col(DPD))
    )
    scores_before_cutoff = [
        df.where(F.col(MONTH) < -24).toPandas().sort_values([LOAN, MONTH]).pd_12m
        for df in (scored, score_loan_months(modified_panel, applications))
    ]
    np.testing.assert_allclose(*scores_before_cutoff, rtol=1e-9)


def test_insufficient_training_history_raises_error(spark, awkward_dir):
    with pytest.raises(ValueError, match="Cannot fit"):
        loan_early_warning_model(spark, awkward_dir)
