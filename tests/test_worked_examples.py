"""Tests that check analyses of a small loan book against hand-calculated results."""

import math

import pytest

from lossbook.operators import calibration, delinquency, provisions, staging
from lossbook.operators.frames import create_local_df
from lossbook.sources.schemas import CLIENT, DPD, LOAN, LOAN_MONTHS, MONTH
from tests.support import assert_close_rows, make_df, panel, collect_sorted_rows

# Days past due by loan, client and month. Loan 1 cures and re-defaults, loan 2 has a gap, and loan 3 ends early.
LOAN_HISTORIES = {
    (1, 7): {-5: 0, -4: 45, -3: 100, -2: 10, -1: 120},
    (2, 7): {-5: 0, -4: 0, -2: None, -1: 40},
    (3, 8): {-5: 5, -4: 35},
    (4, 9): {-3: 95, -2: 125, -1: 0},
}


@pytest.fixture(scope="module")
def reports(spark):
    return panel(
        spark,
        [
            (*ids, *report)
            for ids, history in LOAN_HISTORIES.items()
            for report in history.items()
        ],
    )


@pytest.fixture(scope="module")
def exposures(spark):
    rows = [
        (7, 0.3, 0.75, 400.0),
        (8, 0.6, 0.45, 100.0),
        (9, 0.1, 0.75, 40.0),
        (10, 0.2, 0.75, 20.0),
    ]
    return create_local_df(
        spark, rows, f"{CLIENT} long, pd double, lgd double, ead double"
    )


def test_default_spells(reports):
    expected = [
        (1, 1, -3, -3, 1, 100, -2),
        (1, 2, -1, -1, 1, 120, None),
        (4, 1, -3, -2, 2, 125, -1),
    ]
    assert collect_sorted_rows(delinquency.default_spells(reports)) == expected


def test_cure_rates(reports):
    assert collect_sorted_rows(delinquency.cure_rates(reports)) == [
        (1, 3, 1, 1, 1 / 3),
        (2, 1, 1, 0, 1.0),
    ]


def test_null_dpd_ends_default_spell_but_does_not_count_as_cure(spark):
    reports = panel(spark, [(1, 7, -3, 120), (1, 7, -2, None), (1, 7, -1, 150)])
    assert collect_sorted_rows(
        delinquency.default_spells(reports), "spell_no", "cure_month"
    ) == [(1, -2), (2, None)]
    assert collect_sorted_rows(delinquency.cure_rates(reports)) == [(2, 1, 0, 0, 0.0)]


def test_roll_rates(reports):
    assert collect_sorted_rows(delinquency.roll_rates(reports)) == [
        (-5, "1-30", "31-60", 1, 1.0),
        (-5, "current", "31-60", 1, 0.5),
        (-5, "current", "current", 1, 0.5),
        (-4, "31-60", "ended", 1, 0.5),
        (-4, "31-60", "over 90", 1, 0.5),
        (-4, "current", "gap", 1, 1.0),
        (-3, "over 90", "1-30", 1, 0.5),
        (-3, "over 90", "over 90", 1, 0.5),
        (-2, "1-30", "over 90", 1, 1.0),
        (-2, "over 90", "current", 1, 1.0),
        (-2, "unknown", "31-60", 1, 1.0),
    ]


def test_stage_transitions_and_pd_term_structure(reports):
    transitions_df = delinquency.stage_transitions(reports)
    assert [row[2] for row in collect_sorted_rows(transitions_df)] == [
        1,
        3,
        1,
        0,
        0,
        1,
        2,
        0,
        1,
    ]
    from_stage_1 = [(1, 1, 0.2), (1, 2, 0.2 + 0.2 * 0.2 + 0.6)]
    assert_close_rows(
        collect_sorted_rows(delinquency.pd_term_structure(transitions_df, 2)),
        [*from_stage_1, (2, 1, 1.0), (2, 2, 1.0)],
    )


def test_backtest_counts_defaults_and_exits_within_horizon(reports):
    assert collect_sorted_rows(delinquency.stage_backtest(reports, months=2)) == [
        (-5, 1, 3, 1, 1, 1 / 3),
        (-4, 1, 1, 0, 0, 0.0),
        (-4, 2, 2, 1, 1, 0.5),
    ]


def test_survival_curve(reports):
    expected = [
        (0, 4, 1, 0, 0.25, 0.25),
        (1, 3, 0, 1, 0.0, 0.25),
        (2, 2, 1, 0, 0.5, 0.625),
        (4, 1, 0, 1, 0.0, 0.625),
    ]
    assert collect_sorted_rows(delinquency.default_survival_curve(reports)) == expected


def test_stage_mix_forward_fills_stage_across_gaps_and_after_loan_ends(reports):
    assert collect_sorted_rows(
        staging.compute_stage_mix_by_month(reports),
        "as_of_month",
        "stage",
        "num_clients",
    ) == [
        (-5, 1, 2),
        (-4, 2, 2),
        *[(-3, 2, 1), (-3, 3, 2)],
        *[(-2, 1, 1), (-2, 2, 1), (-2, 3, 1)],
        *[(-1, 1, 1), (-1, 2, 1), (-1, 3, 1)],
    ]


def test_movement_between_opening_and_closing_stages(reports, exposures):
    stages_df = staging.get_opening_and_closing_stages(reports, opening_month=-2)
    assert_close_rows(
        collect_sorted_rows(
            provisions.compare_stagings(exposures, stages_df, "opening", "closing")
        ),
        [
            (1, 1, 1, 20.0, 1.0, 1.0),
            (1, 3, 1, 400.0, 30.0, 90.0),
            (2, 2, 1, 100.0, 27.0, 27.0),
            (3, 1, 1, 40.0, 3.0, 1.0),
        ],
    )


def test_tolerance_can_lower_stage_or_raise_it_via_larger_dpd_increase(
    spark, exposures
):
    reports = [
        (1, 7, -1, 100, 0),
        (2, 8, -2, 20, 0),
        (2, 8, -1, 30, 30),
        (3, 9, -2, 200, 200),
        (3, 9, -1, 0, 0),
    ]
    reports_df = make_df(
        spark,
        LOAN_MONTHS,
        [dict(zip((LOAN, CLIENT, MONTH, DPD, "sk_dpd_def"), row)) for row in reports],
    )
    assert_close_rows(
        collect_sorted_rows(
            provisions.compare_stagings(
                exposures,
                staging.strict_and_tolerant_stages(reports_df),
                "strict",
                "tolerant",
            )
        ),
        [
            (1, 1, 2, 60.0, 2.0, 2.0),
            (1, 2, 1, 100.0, 9.0, 27.0),
            (3, 1, 1, 400.0, 90.0, 30.0),
        ],
    )


def test_level_calibration_finds_odds_scaling_factor(spark):
    # Odds of 1 and 3, divided by 3, give probabilities of 1/4 and 1/2, whose mean is the observed 3/8.
    segment_a_rows = [("a", math.log(3) * (i % 2), int(i < 3)) for i in range(8)]
    clients_df = create_local_df(
        spark,
        [*segment_a_rows, ("b", 0.0, 0)],
        "segment string, log_odds double, target int",
    )
    assert_close_rows(
        collect_sorted_rows(calibration.level_calibration(clients_df)),
        [("a", 8, 0.375, 0.625, 1 / 3), ("b", 1, 0.0, 0.5, None)],
    )
