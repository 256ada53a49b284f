"""Provisioning policy: IFRS 9 staging, loss given default, expected credit loss and credit scores."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# IFRS 9 impairment stages.
PERFORMING, UNDERPERFORMING, IMPAIRED = STAGES = (1, 2, 3)

# Days past due (DPD) thresholds for stage 2 and default, and the monthly DPD increase that also triggers stage 2.
ARREARS_DAYS = 30
DEFAULT_DAYS = 90
SIGNIFICANT_DPD_INCREASE = 30

# Probability of default (PD) thresholds for stages 2 and 3, used when there is no payment history.
UNDERPERFORMING_PD = 0.2
IMPAIRED_PD = 0.5

# Loss given default (LGD) with and without real estate as collateral.
SECURED_LGD = 0.45
UNSECURED_LGD = 0.75

# The 12-month PD is approximated as one third of the lifetime PD.
LIFETIME_TO_TWELVE_MONTHS = 3

# Score range and reporting bands. Bounds are inclusive integers, so a score such as 449.5 matches no band.
MIN_SCORE = 300
MAX_SCORE = 850
SCORE_BANDS = (
    (300, 449, "300-449 (High Risk)"),
    (450, 599, "450-599 (Medium Risk)"),
    (600, 749, "600-749 (Low Risk)"),
    (750, 850, "750-850 (Very Low Risk)"),
)
OUT_OF_RANGE_BAND = "Out of Range"

DAYS_PER_YEAR = 365
MISSING_SEGMENT = "(missing)"


def in_arrears(days_past_due: Column) -> Column:
    """Return whether DPD exceeds the stage 2 threshold, or null if DPD is null."""
    return days_past_due > ARREARS_DAYS


def in_default(days_past_due: Column) -> Column:
    """Return whether DPD exceeds the threshold for default, or null if DPD is null."""
    return days_past_due > DEFAULT_DAYS


def stage_from_arrears(days_past_due: Column, days_before: Column) -> Column:
    """Derive a monthly record's stage from its current and previous DPD. Null DPD never raises the stage."""
    has_significant_increase = (
        days_past_due.cast("long") - days_before >= SIGNIFICANT_DPD_INCREASE
    )
    return (
        F.when(in_default(days_past_due), IMPAIRED)
        .when(in_arrears(days_past_due) | has_significant_increase, UNDERPERFORMING)
        .otherwise(PERFORMING)
    )


def stage_from_pd(pd: Column) -> Column:
    """The fallback stage for books without payment history."""
    return (
        F.when(pd > IMPAIRED_PD, IMPAIRED)
        .when(pd > UNDERPERFORMING_PD, UNDERPERFORMING)
        .otherwise(PERFORMING)
    )


def stage_or_performing(stage: Column) -> Column:
    """Replace a null stage with stage 1 (performing)."""
    return F.coalesce(stage, F.lit(PERFORMING))


def loss_given_default(owns_realty: Column) -> Column:
    """Return the secured LGD if the flag is exactly 'Y'. A missing or malformed flag counts as unsecured."""
    return F.when(owns_realty == "Y", SECURED_LGD).otherwise(UNSECURED_LGD)


def expected_loss(pd: Column, stage: Column) -> Column:
    """Compute expected credit loss using the ``lgd`` and ``ead`` columns: 12-month in stage 1, otherwise lifetime."""
    horizon_divisor = F.when(stage == PERFORMING, LIFETIME_TO_TWELVE_MONTHS).otherwise(
        1
    )
    return pd * F.col("lgd") * F.col("ead") / horizon_divisor


def score_points(pd: Column) -> Column:
    """Map PD linearly to a credit score, from ``MAX_SCORE`` at PD 0 to ``MIN_SCORE`` at PD 1."""
    return MIN_SCORE + (MAX_SCORE - MIN_SCORE) * (1 - pd)


def score_band(score: Column) -> Column:
    """Return the reporting band for an unrounded score."""
    return F.coalesce(
        *[F.when(score.between(low, high), band) for low, high, band in SCORE_BANDS],
        F.lit(OUT_OF_RANGE_BAND)
    )


def years_since(day_offset: Column) -> Column:
    """Convert a day offset from the application date (negative for past events) to elapsed years."""
    return (0.0 - day_offset) / DAYS_PER_YEAR


def segment_label(category: Column) -> Column:
    """Return the category as a report label, replacing nulls with ``MISSING_SEGMENT``."""
    return F.coalesce(category, F.lit(MISSING_SEGMENT))
