"""Model validation metrics and their acceptance thresholds."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lossbook.functions.numeric import array_sum, bin_number

# Acceptance thresholds: exclusive lower bounds for AUC grades, and exclusive upper bounds for Brier score and PSI.
AUC_GRADES = ((0.80, "excellent"), (0.75, "good"), (0.70, "acceptable"))
WEAK_GRADE = "weak"
BRIER_LIMIT = 0.25
PSI_STATUSES = ((0.10, "STABLE"), (0.25, "MONITOR"))
UNSTABLE_STATUS = "REVIEW NEEDED"

# The population stability index (PSI) uses ten equal-width PD bins and substitutes a small share for empty bins.
PD_BINS = 10
EMPTY_BIN_SHARE = 0.0001

TICKS_PER_UNIT = 10**10


def pd_ticks(pd: Column) -> Column:
    """Quantize a probability to integer units of 1e-10 so that floating-point noise does not break ties."""
    return F.floor(pd * float(TICKS_PER_UNIT) + 0.5)


def gini(auc: Column) -> Column:
    """Convert AUC to the Gini coefficient: 0 for random ranking and 1 for perfect ranking."""
    return 2 * auc - 1


def auc_grade(auc: Column) -> Column:
    """Map an AUC to its grade, preserving nulls."""
    grades = [F.when(auc > threshold, grade) for threshold, grade in AUC_GRADES]
    return F.coalesce(*grades, F.when(auc.isNotNull(), WEAK_GRADE))


def psi_status(index: Column) -> Column:
    """Map a PSI value to its monitoring status, preserving nulls."""
    statuses = [F.when(index < threshold, status) for threshold, status in PSI_STATUSES]
    return F.coalesce(*statuses, F.when(index.isNotNull(), UNSTABLE_STATUS))


def pd_bin(column: str, num_bins: int = PD_BINS) -> Column:
    """Assign a probability to an equal-width bin. Bins include their lower edge, and the last also includes 1."""
    return bin_number(
        column, [i / num_bins for i in range(1, num_bins)], edge_starts_bin=True
    )


def bin_counts(bin_index: Column, num_bins: int) -> Column:
    """Aggregate bin indices into an array with one count per bin, ignoring nulls."""
    return F.array(*[F.count_if(bin_index == i) for i in range(num_bins)])


def psi_terms(expected_counts: Column, actual_counts: Column) -> Column:
    """Compute each bin's contribution to the PSI. All terms are null if either population is empty."""
    return F.zip_with(
        _bin_shares(expected_counts),
        _bin_shares(actual_counts),
        lambda e, a: (a - e) * F.log(a / e),
    )


def psi(expected_counts: Column, actual_counts: Column) -> Column:
    """Compute the population stability index between two arrays of bin counts."""
    return array_sum(psi_terms(expected_counts, actual_counts))


def _bin_shares(counts: Column) -> Column:
    total = array_sum(counts)
    return F.transform(
        counts,
        lambda count: F.when(count > 0, count / total).when(total > 0, EMPTY_BIN_SHARE),
    )
