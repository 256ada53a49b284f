"""Early-warning model: the probability that a non-defaulted loan defaults within twelve months.

Features are point-in-time: each loan month uses only data available in that month. Validation is out-of-time: the
test period starts only once the outcomes of all training months are known.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossbook.functions.credit import in_arrears, in_default
from lossbook.models.logistic import FitRequest, fit_logistic
from lossbook.models.pd_model import TRAINING_CELL, training_cell
from lossbook.models.validation import log_model_comparison
from lossbook.operators.features import Features
from lossbook.operators.skew import aggregate_min_max, hot_keys, skew_join
from lossbook.operators.splits import SPLIT, TEST, TRAIN
from lossbook.sources.schemas import CLIENT, DPD, LOAN, MONTH
from lossbook.sources.workspace import materialize

HORIZON_MONTHS = 12
UNUSED_SPLIT = "other"
# External scores range from 0 to 1; missing values are imputed with the midpoint.
OUTSIDE_SCORES = ("ext_source_1", "ext_source_2", "ext_source_3")
NEUTRAL_SCORE = 0.5


def score_loan_months(panel: DataFrame, applications: DataFrame) -> DataFrame:
    """Return ``pd_12m``, the split and the outcome (if known) for each non-defaulted loan month with known DPD.

    Logs test metrics against a days-past-due (DPD) baseline. Fails unless the training split contains both classes.
    """
    (last_month,) = panel.agg(F.max(MONTH)).first()
    months_ago = F.lit(last_month) - F.col(MONTH)
    feature_exprs = _feature_expressions()
    outcome_window = (
        Window.partitionBy(LOAN).orderBy(MONTH).rangeBetween(1, HORIZON_MONTHS)
    )
    outcome = F.when(
        months_ago >= HORIZON_MONTHS,
        in_default(F.max(DPD).over(outcome_window)).eqNullSafe(True).cast("int"),
    )
    split = F.when(months_ago >= 3 * HORIZON_MONTHS, TRAIN).when(
        months_ago.between(HORIZON_MONTHS, 2 * HORIZON_MONTHS), TEST
    )
    columns = {"target": outcome, SPLIT: split.otherwise(UNUSED_SPLIT), **feature_exprs}
    loan_months = _build_loan_months(panel, applications).withColumns(columns)
    non_defaulted = materialize(
        loan_months.filter(~in_default(F.col(DPD))), "loan-month-features"
    )

    features = Features({name: F.col(name) for name in feature_exprs})
    (fit,) = fit_logistic(
        non_defaulted,
        features,
        training_cell(),
        [FitRequest([TRAINING_CELL], balanced=False)],
    )
    log_model_comparison(
        non_defaulted,
        {"early-warning model": fit.pd(features), "days past due": F.col("days") / 100},
    )
    days_past_due = F.col(DPD).alias("days_past_due")
    defaulted = F.col("target").alias("defaulted")
    return non_defaulted.select(
        LOAN, MONTH, days_past_due, defaulted, SPLIT, fit.pd(features).alias("pd_12m")
    )


def _build_loan_months(panel: DataFrame, applications: DataFrame) -> DataFrame:
    """Aggregate by loan and month: max days past due, max remaining instalments, and min client external scores."""
    snapshots = panel.select(
        CLIENT,
        LOAN,
        MONTH,
        DPD,
        F.col("cnt_instalment_future").alias("instalments_left"),
    )
    external_scores = applications.select(CLIENT, *OUTSIDE_SCORES)
    worst_case_aggs = [
        F.max(DPD).alias(DPD),
        *[F.min(name).alias(name) for name in OUTSIDE_SCORES],
    ]
    max_remaining = F.max("instalments_left").alias("instalments_left")
    joined = skew_join(
        snapshots,
        external_scores,
        [CLIENT],
        "left",
        hot_keys(panel, CLIENT),
        bounded=True,
    )
    return aggregate_min_max(
        joined.drop(CLIENT),
        [LOAN],
        MONTH,
        [*worst_case_aggs, max_remaining],
        hot_keys(panel, LOAN),
    )


def _feature_expressions() -> dict[str, Column]:
    """Build point-in-time feature expressions with no look-ahead. Null and negative days past due are treated as 0."""
    history_window = Window.partitionBy(LOAN).orderBy(MONTH)
    days_past_due = F.greatest(DPD, F.lit(0))
    is_late = (days_past_due > 0).cast("int")
    # A loan close to maturity has less time in which to default.
    months_at_risk = F.greatest(
        F.least(
            F.last("instalments_left", True).over(history_window), F.lit(HORIZON_MONTHS)
        ),
        F.lit(0),
    )
    return {
        "days": days_past_due,
        "late": is_late,
        "in_arrears": in_arrears(days_past_due).cast("int"),
        "worst_of_quarter": F.log1p(
            F.max(days_past_due).over(history_window.rangeBetween(-2, 0))
        ),
        "worst_so_far": F.log1p(F.max(days_past_due).over(history_window)),
        "late_share": F.avg(is_late).over(history_window),
        "time_on_book": F.log1p(F.col(MONTH) - F.min(MONTH).over(history_window)),
        "months_at_risk": months_at_risk,
        "log_months_at_risk": F.log1p(months_at_risk),
        "days_by_months_at_risk": days_past_due * months_at_risk,
        **{name: F.coalesce(name, F.lit(NEUTRAL_SCORE)) for name in OUTSIDE_SCORES},
    }
