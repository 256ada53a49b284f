"""Numeric helpers shared by the scoring, reporting and binning code."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal sums are independent of row order, and retracting an amount leaves no rounding error.
AMOUNT_DECIMAL_TYPE = "decimal(38,10)"


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability. Extreme values saturate at exactly 0 or 1."""
    return 1 / (1 + F.exp(-log_odds))


def to_decimal(amount: Column) -> Column:
    """Cast an amount to decimal, for totals that are rounded or maintained incrementally."""
    return amount.cast(AMOUNT_DECIMAL_TYPE)


def round_half_up(value: Column, decimals: int = 0) -> Column:
    """Round to ``decimals`` decimal places, with ties away from zero, and cast to double."""
    return F.round(value, decimals).cast("double")


def percentage(count: Column, total: Column) -> Column:
    """Compute a percentage of two counts, rounded exactly half up to two decimals; null if ``total`` is 0 or null."""
    return round_half_up(
        F.try_divide(count.cast("decimal(19,0)") * 100, total.cast("decimal(19,0)")), 2
    )


def array_sum(values: Column) -> Column:
    """Return the sum of an array as a double, or null if any element is null."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def varies(column: str) -> Column:
    """Aggregate whether a column is non-constant. Avoids variance, which rounding can make nonzero for a constant."""
    return F.min(column) < F.max(column)


def array_literal(values: Sequence, data_type: str) -> Column:
    """Build a single literal of the given array type from a list, which may contain nested lists and dicts."""
    return F.from_json(F.lit(json.dumps(values)), data_type)


def sql_double(value: float) -> str:
    """Format a finite float as a SQL double literal without losing precision."""
    return f"({float(value)!r}D)"


def bin_number(
    column: str, edges: Sequence[float], *, edge_starts_bin: bool = False
) -> Column:
    """Return the zero-based bin index of a column's value, given ascending bin edges. Nulls are preserved.

    A value equal to an edge goes to the lower bin, or to the upper bin if ``edge_starts_bin`` is set.
    """
    operator = "<" if edge_starts_bin else "<="
    cases = [
        f"WHEN `{column}` {operator} {sql_double(edge)} THEN {index}"
        for index, edge in enumerate(edges)
    ]
    return F.expr(
        f"CASE WHEN `{column}` IS NULL THEN NULL {' '.join(cases)} ELSE {len(edges)} END"
    )
