"""Test value at risk and expected shortfall against a Monte Carlo simulation and the large-portfolio limit."""

from statistics import NormalDist

import numpy as np
import pytest

from lossbook.operators.frames import create_local_df
from lossbook.operators.loss_distribution import compute_loss_distribution
from tests.support import collect_sorted_rows

NORMAL = NormalDist()


def book(spark, default_probs, losses):
    rows = [(0.5, 2.0 * loss, prob * loss) for prob, loss in zip(default_probs, losses)]
    return create_local_df(spark, rows, "lgd double, ead double, ecl double")


def test_concentrated_portfolio_matches_monte_carlo(spark):
    rng = np.random.default_rng(0)
    default_probs = np.append(rng.uniform(0.002, 0.15, 40), [0.004, 0.03, 1 - 1e-9])
    losses = np.append(rng.lognormal(8, 1, 40), [400_000, 90_000, 1_000])
    thresholds = [NORMAL.inv_cdf(prob) for prob in default_probs]
    asset_returns = 0.4 * rng.normal(
        size=(400_000, 1)
    ) + 0.84**0.5 * rng.standard_normal((400_000, 43), np.float32)
    losses_desc = np.sort((asset_returns < thresholds) @ losses)[::-1]

    actual = collect_sorted_rows(
        compute_loss_distribution(book(spark, default_probs, losses), [16])
    )
    assert [row[:2] for row in actual] == [(16, 950), (16, 990), (16, 999)]
    for _, permille, expected_loss, value_at_risk, shortfall, unexpected_loss in actual:
        tail_size = 400 * (1000 - permille)
        assert (
            expected_loss == pytest.approx(default_probs @ losses)
            and unexpected_loss == value_at_risk - expected_loss
        )
        assert (
            0.98 * losses_desc[tail_size * 6 // 5]
            <= value_at_risk
            <= 1.02 * losses_desc[tail_size * 4 // 5]
        )
        assert shortfall == pytest.approx(losses_desc[:tail_size].mean(), rel=0.03)


def test_large_homogeneous_portfolio_matches_vasicek_limit(spark):
    clients_df = spark.range(2_000_000).selectExpr(
        "0.5D AS lgd", "2D AS ead", "0.02D AS ecl"
    )
    for correlation_pct, permille, _, value_at_risk, _, _ in collect_sorted_rows(
        compute_loss_distribution(clients_df)
    ):
        threshold = NORMAL.inv_cdf(0.02) + (
            correlation_pct / 100
        ) ** 0.5 * NORMAL.inv_cdf(permille / 1000)
        assert value_at_risk == pytest.approx(
            2e6 * NORMAL.cdf(threshold / (1 - correlation_pct / 100) ** 0.5), rel=0.02
        )


def test_risk_free_portfolio_has_zero_loss(spark):
    assert collect_sorted_rows(
        compute_loss_distribution(book(spark, [0.0, 0.3], [5.0, 0.0]), [3], [990])
    ) == [(3, 990, 0, 0, 0, 0)]
