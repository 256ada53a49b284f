"""Portfolio loss distribution and unexpected loss under the single-factor model of Vasicek (2002).

A client defaults if ``sqrt(r) * Z + sqrt(1 - r) * E`` is below the normal quantile of their default probability,
where Z is the systematic factor and E the idiosyncratic factor. Defaults are conditionally independent given Z, so
the loss distribution follows from a product of characteristic functions. The method needs no random sampling and
captures the concentration risk of large individual exposures.

A single pass aggregates clients into narrow exposure and risk buckets, whose number does not grow with portfolio
size. Tasks then compute the conditional loss distribution for each value of Z, on a grid covering its plausible losses.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossbook.functions.numeric import to_decimal

CORRELATIONS_PCT = (3, 16)
CONFIDENCES_PERMILLE = (950, 990, 999)

_SYSTEMATIC_FACTOR_GRID = np.linspace(-5.5, 5.5, 221)
_GRID_POINTS = 2048
_NEGLIGIBLE_PROBABILITY = 1e-13
_BUCKETS_PER_LOG_EXPOSURE = 32
_BUCKETS_PER_LOG_ODDS = 8


def compute_loss_distribution(
    provisions: DataFrame,
    correlations_pct: Sequence[int] = CORRELATIONS_PCT,
    confidences_permille: Sequence[int] = CONFIDENCES_PERMILLE,
) -> DataFrame:
    """Compute the portfolio's value at risk and expected shortfall for each correlation and confidence level.

    Each client's loss on default is ``lgd * ead``, with the default probability implied by an expected loss of ``ecl``.
    """
    spark = provisions.sparkSession
    buckets = _aggregate_risk_buckets(provisions)
    expected_loss = float(sum(buckets["ecl"].to_pylist()))
    scenarios = spark.range(len(_SYSTEMATIC_FACTOR_GRID)).withColumn(
        "correlation_pct", F.explode(F.lit(list(correlations_pct)))
    )
    losses = scenarios.mapInArrow(
        _make_conditional_loss_mapper(buckets),
        "correlation_pct int, loss double, chance double",
    )
    desc_window = Window.partitionBy("correlation_pct").orderBy(
        F.desc("loss"), "chance"
    )
    exceedance_prob = F.sum("chance").over(
        desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )

    def build_risk_metrics(permille: int) -> Column:
        tail_mass = F.greatest(
            F.least(1 - permille / 1000 - F.col("worse"), F.col("chance")), F.lit(0.0)
        )
        value_at_risk = F.min(F.when(tail_mass > 0, F.col("loss")))
        return F.struct(
            F.lit(permille).alias("confidence_permille"),
            F.lit(expected_loss).alias("expected_loss"),
            value_at_risk.alias("value_at_risk"),
            F.greatest(
                F.sum(tail_mass * F.col("loss")) / F.sum(tail_mass), value_at_risk
            ).alias("expected_shortfall"),
            (value_at_risk - expected_loss).alias("unexpected_loss"),
        )

    by_correlation = losses.withColumn("worse", F.zeroifnull(exceedance_prob)).groupBy(
        "correlation_pct"
    )
    metrics = by_correlation.agg(
        F.array(*map(build_risk_metrics, confidences_permille)).alias("levels")
    )
    return metrics.select("correlation_pct", F.inline("levels"))


def _aggregate_risk_buckets(provisions: DataFrame) -> pa.Table:
    """Collect the client count, total ``loss`` and total ``ecl`` for each (``size``, ``risk``) bucket."""
    loss = F.col("lgd") * F.col("ead")
    ecl = F.col("ecl")
    size_bucket = F.floor(F.asinh(loss * 1e6) * _BUCKETS_PER_LOG_EXPOSURE).alias("size")
    risk_bucket = F.floor(
        F.log(F.try_divide(ecl, loss - ecl)) * _BUCKETS_PER_LOG_ODDS
    ).alias("risk")
    totals = (
        F.count("*").alias("clients"),
        F.sum(to_decimal(loss)).alias("loss"),
        F.sum(to_decimal(ecl)).alias("ecl"),
    )
    buckets = (
        provisions.filter(to_decimal(ecl) != 0)
        .groupBy(size_bucket, risk_bucket)
        .agg(*totals)
        .toArrow()
    )
    return buckets.sort_by([("size", "ascending"), ("risk", "ascending")])


def _make_conditional_loss_mapper(
    buckets: pa.Table,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a ``mapInArrow`` function that yields each scenario's losses and their probabilities.

    The function is a closure, so it is serialized by value.
    """
    counts, losses, ecls = (
        buckets[name].cast(pa.float64()).to_numpy()
        for name in ("clients", "loss", "ecl")
    )
    _, size_idx = np.unique(buckets["size"].to_numpy(), return_inverse=True)
    thresholds = np.array(
        [NormalDist().inv_cdf(min(prob, 1 - 1e-16)) for prob in ecls / losses]
    )
    weights = (
        np.exp(-(_SYSTEMATIC_FACTOR_GRID**2) / 2)
        / np.exp(-(_SYSTEMATIC_FACTOR_GRID**2) / 2).sum()
    )
    min_loss = losses[losses < 0].sum()
    max_loss = losses[losses > 0].sum()

    def compute_conditional_pmf(
        factor: float, correlation: float
    ) -> tuple[np.ndarray, np.ndarray]:
        distances = (math.sqrt(correlation) * factor - thresholds) / math.sqrt(
            2 - 2 * correlation
        )
        conditional_pds = np.array(
            [max(math.erfc(distance) / 2, 1e-100) for distance in distances]
        )
        # Model each size bucket's defaults as one binomial, matching their mean and approximating their variance.
        defaults, sum_sq_pds = (
            np.bincount(size_idx, counts * conditional_pds**power) for power in (1, 2)
        )
        mean_losses = np.bincount(size_idx, losses * conditional_pds)
        trials = np.maximum(np.round(defaults**2 / sum_sq_pds), np.ceil(defaults))
        severities = mean_losses / defaults
        std_dev = math.sqrt(severities**2 @ np.abs(defaults - sum_sq_pds))
        half_width = 8 * std_dev + 2 * np.abs(severities[defaults > 1e-9]).max(
            initial=0
        )
        low = max(mean_losses.sum() - half_width, min_loss)
        high = min(mean_losses.sum() + half_width, max_loss)
        if high - low <= 1e-9 * abs(high):
            return np.array([mean_losses.sum()]), np.ones(1)

        # Light Gaussian smoothing suppresses ringing at point masses, and grid padding prevents FFT wraparound.
        step = (high - low) / (_GRID_POINTS - 32)
        grid = low + step * np.arange(-16, _GRID_POINTS - 16)
        frequencies = 2 * np.pi * np.fft.rfftfreq(_GRID_POINTS, step)
        trial_cfs = 1 + defaults / trials * np.expm1(
            -1j * np.outer(frequencies, severities)
        )
        transform = np.exp(
            np.log(trial_cfs) @ trials
            + 1j * frequencies * grid[0]
            - 2 * (frequencies * step) ** 2
        )
        return grid.clip(min_loss, max_loss), np.fft.irfft(transform)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for factor_idx, correlation_pct in (
            row for batch in batches for row in zip(*batch.to_pydict().values())
        ):
            grid, probs = compute_conditional_pmf(
                _SYSTEMATIC_FACTOR_GRID[factor_idx], correlation_pct / 100
            )
            probs = weights[factor_idx] * probs
            indices = np.flatnonzero(probs > _NEGLIGIBLE_PROBABILITY)
            columns = [
                np.full(len(indices), correlation_pct, np.int32),
                grid[indices].astype(float),
                probs[indices],
            ]
            yield pa.record_batch(columns, ["correlation_pct", "loss", "chance"])

    return map_batches
