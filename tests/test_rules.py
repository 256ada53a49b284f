"""Test business rules at their boundaries against hand-calculated values."""

import math
from collections.abc import Callable
from datetime import date

import pytest
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from lossbook.functions import credit, instants, metrics, numeric
from lossbook.operators.exposure import build_exposure_view
from lossbook.operators.frames import create_local_df
from lossbook.sources.schemas import APPLICATIONS
from tests.support import day, make_df, collect_sorted_rows


def evaluate_rule(
    spark: SparkSession, rule: Callable[..., Column], schema: str, cases: list[tuple]
) -> list[tuple]:
    """Apply the rule to column ``x`` (and ``y``, if present) and return each case with its last element set to the result."""
    input_df = create_local_df(spark, [case[:-1] for case in cases], schema)
    results = input_df.select(
        rule(*[F.col(name) for name in ("x", "y") if name in input_df.columns])
    ).collect()
    return [(*case[:-1], result) for case, (result,) in zip(cases, results)]


def test_stage_depends_on_dpd_and_dpd_increase(spark):
    cases = [
        (30, 1, 1),
        (31, 31, 2),
        (90, 0, 2),
        (91, 200, 3),
        (30, 0, 2),
        (29, 0, 1),
        (0, -30, 2),
    ]
    cases += [(None, 100, 1), (30, None, 1), (5, -(2**31), 2)]
    assert (
        evaluate_rule(spark, credit.stage_from_arrears, "x int, y int", cases) == cases
    )


def test_pd_at_threshold_gets_lower_stage(spark):
    cases = [(0.2, 1), (0.2001, 2), (0.5, 2), (0.5001, 3)]
    assert evaluate_rule(spark, credit.stage_from_pd, "x double", cases) == cases


def test_secured_lgd_requires_exact_collateral_flag(spark):
    cases = [("Y", 0.45), ("N", 0.75), ("y", 0.75), ("Y ", 0.75), (None, 0.75)]
    assert evaluate_rule(spark, credit.loss_given_default, "x string", cases) == cases


def test_stage_one_ecl_is_one_third_of_lifetime_ecl(spark):
    cases = [
        (0.5, 1, 0.75, 800.0, 100.0),
        (0.5, 2, 0.75, 800.0, 300.0),
        (0.5, 3, 0.75, 800.0, 300.0),
    ]
    assert (
        evaluate_rule(
            spark,
            credit.expected_loss,
            "x double, y int, lgd double, ead double",
            cases,
        )
        == cases
    )


def test_extreme_log_odds_map_to_score_bounds(spark):
    cases = [(-1e6, 850.0), (0.0, 575.0), (1e6, 300.0)]
    assert (
        evaluate_rule(
            spark, lambda x: credit.score_points(numeric.sigmoid(x)), "x double", cases
        )
        == cases
    )


def test_scores_between_two_bands_are_out_of_range(spark):
    cases = [
        (300.0, "300-449 (High Risk)"),
        (599.0, "450-599 (Medium Risk)"),
        (600.0, "600-749 (Low Risk)"),
    ]
    cases += [
        (850.0, "750-850 (Very Low Risk)"),
        *[(score, "Out of Range") for score in (449.5, 599.5, 749.5)],
    ]
    assert evaluate_rule(spark, credit.score_band, "x double", cases) == cases


def test_pd_bins_include_lower_edge(spark):
    cases = [
        (0.0, 0),
        (0.2999, 2),
        (0.3, 3),
        (0.6, 6),
        (0.7, 7),
        (1.0, 9),
        (None, None),
    ]
    assert (
        evaluate_rule(spark, lambda _: metrics.pd_bin("x"), "x double", cases) == cases
    )


def test_auc_grade_and_psi_status_at_thresholds(spark):
    grade_cases = [
        (0.7, "weak"),
        (0.75, "acceptable"),
        (0.8, "good"),
        (0.81, "excellent"),
        (None, None),
    ]
    status_cases = [
        (0.099, "STABLE"),
        (0.1, "MONITOR"),
        (0.25, "REVIEW NEEDED"),
        (None, None),
    ]
    assert (
        evaluate_rule(spark, metrics.auc_grade, "x double", grade_cases) == grade_cases
    )
    assert (
        evaluate_rule(spark, metrics.psi_status, "x double", status_cases)
        == status_cases
    )


def test_psi_handles_empty_bins_and_populations(spark):
    empty_bin_psi = pytest.approx(
        0.5 * math.log(2) + (0.0001 - 0.5) * math.log(0.0001 / 0.5)
    )
    cases = [
        ([1, 3, 0], [2, 6, 0], 0.0),
        ([5, 5], [4, 0], empty_bin_psi),
        ([5, 5], [0, 0], None),
    ]
    assert (
        evaluate_rule(spark, metrics.psi, "x array<long>, y array<long>", cases)
        == cases
    )


def test_percentages_round_half_up(spark):
    cases = [(1, 32, 3.13), (23, 160, 14.38), (3, 2, 150.0), (1, 0, None)]
    assert evaluate_rule(spark, numeric.percentage, "x long, y long", cases) == cases


def test_utc_date_ignores_session_time_zone(large_spark):
    cases = [
        (day(0), date(2025, 1, 1)),
        (day(-1e-9), date(2024, 12, 31)),
        (day(-20089.5), date(1969, 12, 31)),
    ]
    assert evaluate_rule(large_spark, instants.utc_date, "x timestamp", cases) == cases


def test_exposure_view_does_not_impute_or_clamp(spark):
    applications = [
        {
            "sk_id_curr": 1,
            "amt_credit": 1005.0,
            "amt_income_total": 1000.0,
            "days_employed": 365243,
        },
        {
            "sk_id_curr": 2,
            "amt_credit": 5.0,
            "amt_income_total": 0.0,
            "days_birth": -7483,
            "flag_own_realty": "Y",
        },
        {"sk_id_curr": 3},
    ]
    assert collect_sorted_rows(
        build_exposure_view(make_df(spark, APPLICATIONS, applications))
    ) == [
        (1, 1005.0, 0.75, None, -1000.7, 1000.0, 1.01),
        (2, 5.0, 0.45, 20.5, None, 0.0, None),
        (3, None, 0.75, None, None, None, None),
    ]
