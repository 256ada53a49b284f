"""Test approximate statistics against exact values, and statistics on degenerate portfolios."""

import re
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from lossbook.models.scaling import standardize
from lossbook.operators import (
    calibration,
    discrimination,
    profiling,
    provisions,
    stability,
    stress,
)
from lossbook.operators.frames import create_local_df
from lossbook.queries import features, history, scorecards
from lossbook.queries.book_sql import SCORED
from lossbook.sources.schemas import CLIENT
from tests.brute_force import auc, fit_isotonic, read_table
from tests.support import counting_work, get_physical_plan, collect_sorted_rows, run_sql


@pytest.fixture(params=["awkward_dir", "large_sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def get_reference_scores(data_dir: str):
    return run_sql(
        f"SELECT sk_id_curr, model_name, target, round(pd, 10) AS pd FROM {SCORED}",
        data_dir,
    ).to_pandas()


def scored(spark, *clients: tuple[float, int]):
    return create_local_df(spark, clients, "pd double, target int")


def results(spark, *clients: tuple[float, float]):
    """Compute provisions for clients given as (pd, ead) tuples, using PD-based staging."""
    rows = [(client_id, pd, ead, 0.75) for client_id, (pd, ead) in enumerate(clients)]
    exposures_df = create_local_df(
        spark, rows, "sk_id_curr long, pd double, ead double, lgd double"
    )
    return provisions.with_provisions(exposures_df, None)


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    applications = read_table(data_dir, "application_train")
    quantiles = collect_sorted_rows(features.approx_feature_quantiles(spark, data_dir))
    assert len(quantiles) == 13 * 7
    for feature, percentile, count, value in quantiles:
        values = applications[feature].dropna()
        min_rank = (values < value).sum() + 1
        max_rank = (values <= value).sum()
        tolerance = 0.0002 * count + 1
        assert count == len(values) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_active_portfolio_estimates_are_close_to_exact_counts(spark, data_dir):
    panel = read_table(data_dir, "pos_cash_balance")[
        ["months_balance", "sk_id_prev", CLIENT, "sk_dpd"]
    ]
    monthly_stats = collect_sorted_rows(history.approx_active_book(spark, data_dir))
    assert [month for month, *_ in monthly_stats] == sorted(
        panel.months_balance.unique()
    )
    for month, row_count, *estimates in monthly_stats:
        current_month = panel[panel.months_balance == month]
        trailing_year = panel[panel.months_balance.between(month - 11, month)]
        id_columns = (
            current_month.sk_id_prev,
            current_month[CLIENT],
            trailing_year[CLIENT],
            trailing_year[CLIENT][trailing_year.sk_dpd > 90],
        )
        assert row_count == len(current_month)
        assert estimates == pytest.approx(
            [ids.nunique() for ids in id_columns], rel=0.03, abs=1
        )


def test_approx_roc_curve_is_close_to_exact_curve(spark, data_dir):
    curves = (
        scorecards.approx_roc_curve(spark, data_dir).toPandas().sort_values("fpr_pct")
    )
    for model_name, clients in get_reference_scores(data_dir).groupby("model_name"):
        curve = curves[curves.model_name == model_name]
        class_counts = (
            clients.assign(good=1 - clients.target)
            .groupby(-clients.pd)[["good", "target"]]
            .sum()
        )
        fpr, tpr = (
            np.append(0, class_counts[column].cumsum() / class_counts[column].sum())
            for column in ("good", "target")
        )
        # fpr + tpr is strictly increasing, so interpolating on it finds the exact curve's point on the same anti-diagonal.
        expected_tpr = np.interp(curve.fpr_pct / 100 + curve.tpr, fpr + tpr, tpr)
        assert curve.tpr.to_numpy() == pytest.approx(expected_tpr, abs=1e-3)
        assert (
            curve.fpr_pct.tolist() == list(range(101))
            and curve.tpr.is_monotonic_increasing
        )
        assert curve.auc.unique() == pytest.approx(
            [auc(clients.pd, clients.target)], abs=6e-4
        )


def test_monotone_calibration_matches_isotonic_regression(large_spark, awkward_dir):
    clients = (
        get_reference_scores(awkward_dir)
        .query("model_name == 'champion'")
        .sort_values(CLIENT)
    )
    calibrated = (
        scorecards.pd_monotone_calibration(large_spark, awkward_dir)
        .toPandas()
        .sort_values(CLIENT)
    )
    assert calibrated.pd.tolist() == clients.pd.tolist()
    assert calibrated.calibrated_pd.tolist() == pytest.approx(
        fit_isotonic(clients.pd, clients.target)[clients.pd].tolist()
    )


def test_calibration_preserves_increasing_rates_without_collecting_them(spark):
    rates = sorted(
        {
            Fraction(defaults, size)
            for size in range(1, 120)
            for defaults in range(size + 1)
        }
    )
    points = [
        (i / (len(rates) - 1), *rate.as_integer_ratio()) for i, rate in enumerate(rates)
    ]
    clients_df = create_local_df(spark, points, "pd double, bads int, size int")
    clients_df = clients_df.withColumn("n", F.explode(F.sequence(F.lit(1), "size")))
    clients_df = clients_df.selectExpr(
        "pd", "int(n <= bads) AS target", "bads / size AS rate", "n AS sk_id_curr"
    )
    with counting_work(spark) as job_metrics:
        calibrated_df = calibration.monotone_calibration(clients_df)
    assert job_metrics["collected"] < 8 * len(rates)
    assert collect_sorted_rows(
        calibrated_df.groupBy(F.col("calibrated_pd") == F.col("rate")).count()
    ) == [(True, clients_df.count())]


def test_auc_counts_ties_as_half(spark):
    clients_df = scored(spark, (0.1, 0), (0.4, 0), (0.4 + 1e-14, 1), (0.9, 1))
    assert collect_sorted_rows(discrimination.auc_gini(clients_df)) == [
        (4, 2, 0.875, 0.75, "excellent")
    ]


def test_roc_curve_drops_intermediate_points_between_equal_steps(spark):
    curve_df = discrimination.compute_roc_points(
        scored(spark, (0.9, 1), (0.8, 1), (0.7, 1), (0.2, 0), (0.1, 0))
    )
    assert [point[:3] for point in collect_sorted_rows(curve_df)] == [
        (0, 0, None),
        (0, 1, 0.9),
        (0, 3, 0.7),
        (2, 3, 0.1),
    ]


def test_discrimination_is_null_without_both_classes(spark):
    clients_df = scored(spark, (0.1, 0), (0.4, 0))
    assert collect_sorted_rows(discrimination.auc_gini(clients_df)) == [
        (2, 0, None, None, None)
    ]
    assert collect_sorted_rows(
        discrimination.compute_roc_points(clients_df), "fpr", "tpr"
    ) == [(0.0, None), (0.5, None), (1.0, None)]
    assert collect_sorted_rows(discrimination.compute_approx_roc_curve(clients_df)) == [
        (fpr_pct, None, None) for fpr_pct in range(101)
    ]


def test_auc_confidence_interval_requires_two_clients_per_class(spark):
    interval_df = discrimination.compute_auc_confidence_interval(
        scored(spark, (0.1, 0), (0.4, 0), (0.3, 1))
    )
    assert collect_sorted_rows(interval_df) == [(None, None, None, None)]


def test_psi_is_null_for_empty_test_split(spark):
    bins_df = stability.compute_psi_by_bin(
        scored(spark, (1.0, 0)).withColumn("split_name", F.lit("train"))
    )
    assert collect_sorted_rows(bins_df) == [
        (bin_index, int(bin_index == 9), 0, None, None, None) for bin_index in range(10)
    ]


def test_histogram_range_is_widened_for_constant_pd(spark):
    bins = collect_sorted_rows(
        calibration.pd_histogram(scored(spark, (0.25, 1), (0.25, 1)), bins=2)
    )
    assert bins == [(1, 0, -0.25, 0.25, 0, 0.0), (1, 1, 0.25, 0.75, 2, 2.0)]


def test_constant_column_is_detected_across_partitions(spark):
    df = spark.range(0, 343, 1, 7).selectExpr(
        "double(id) AS varying", "0.1D AS same", "'train' AS split_name"
    )
    assert collect_sorted_rows(
        profiling.compute_pairwise_correlation(df, ["varying", "same"])
    ) == [("same", "varying", 343, None)]
    assert [
        value for (value,) in collect_sorted_rows(standardize(df, ["same"]), "same")
    ] == pytest.approx([0] * 343)


def test_stressed_pd_is_capped_before_twelve_month_scaling(spark):
    stressed_df = stress.run_stress_test(
        results(spark, (0.2, 400.0)), {"same": 1, "tenfold": 10}
    )
    assert collect_sorted_rows(stressed_df) == [
        ("same", 1, pytest.approx(20), 0),
        ("tenfold", 10, 100, pytest.approx(400)),
    ]


def test_reverse_stress_is_null_when_pd_cap_makes_target_unreachable(spark):
    multipliers = dict(
        collect_sorted_rows(
            stress.run_reverse_stress_test(
                results(spark, (0.25, 100.0), (0.75, 100.0), (0.0, 900.0))
            )
        )
    )
    assert multipliers == {
        25: pytest.approx(1.25),
        50: pytest.approx(2),
        100: pytest.approx(4),
        200: None,
    }


def test_reverse_stress_multiplier_is_one_for_risk_free_portfolio(spark):
    assert (
        collect_sorted_rows(
            stress.run_reverse_stress_test(results(spark, (0.0, 100.0), (0.0, 5.0))),
            "pd_multiplier",
        )
        == [(1,)] * 4
    )


def test_top_clients_limit_is_applied_before_shuffle(spark):
    top_clients_df = provisions.get_top_clients(
        results(spark, *[(0.6, 100.0 * size) for size in (1, 4, 4, 1)]), per_stage=3
    )
    expected_shares = [pytest.approx(share) for share in (0.4, 0.8, 0.9)]
    assert collect_sorted_rows(
        top_clients_df, "ecl_rank", CLIENT, "cumulative_share"
    ) == list(zip((1, 2, 3), (1, 2, 0), expected_shares))
    assert re.search("WindowGroupLimit.*Partial", get_physical_plan(top_clients_df))


def test_zero_exposure_portfolio_has_zero_ecl_and_null_ratios(spark):
    portfolio_df = results(spark, (0.3, 0.0))
    assert collect_sorted_rows(provisions.compute_ecl_by_stage(portfolio_df)) == [
        (1, 0.0),
        (2, 0.0),
        (3, 0.0),
    ]
    assert collect_sorted_rows(
        provisions.compute_portfolio_totals(portfolio_df), "coverage"
    ) == [(None,)]
    assert collect_sorted_rows(
        provisions.get_top_clients(portfolio_df), "cumulative_share"
    ) == [(None,)]
    assert set(
        collect_sorted_rows(
            stress.run_stress_test(portfolio_df), "total_ecl", "ecl_change_pct"
        )
    ) == {(0.0, None)}
