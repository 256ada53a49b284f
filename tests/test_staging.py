"""Test IFRS 9 staging and vintage analysis against hand-calculated results, and check their physical plans."""

import pytest

from lossbook.operators import skew, staging
from lossbook.operators.delinquency import worst_stage_per_month
from lossbook.operators.vintage import vintage_analysis
from lossbook.queries import history
from lossbook.sources.inputs import InputReader
from lossbook.sources.schemas import CLIENT, DPD, LOAN, MONTH
from tests.support import counting_work, panel, get_physical_plan, collect_sorted_rows


@pytest.fixture(params=["ordinary loans", "hot loans"])
def session(request, spark):
    session = spark.newSession()
    if request.param == "hot loans":
        session.conf.set(skew.HOT_KEY_ROWS_SETTING, "1")
    return session


def test_staging_compares_each_record_with_previous_record(session):
    records = [
        (1, 7, -9, 30),
        (1, 7, -8, None),
        (1, 7, -7, 30),
        (1, 7, -6, 0),
        (1, 8, -2, 30),
        (1, 7, -2, 30),
    ]
    staged_df = staging.stage_loan_months(panel(session, [*records, (1, 7, -2, 30)]))
    assert collect_sorted_rows(
        staged_df,
        MONTH,
        CLIENT,
        DPD,
        staging.PREV_MONTH_DPD,
        staging.STAGE,
        "latest_month",
    ) == [
        (-9, 7, 30, 0, 2, -2),
        (-8, 7, None, 30, 1, -2),
        (-7, 7, 30, None, 1, -2),
        (-6, 7, 0, 30, 1, -2),
        (-2, 7, 30, 0, 2, -2),
        (-2, 7, 30, 30, 1, -2),
        (-2, 8, 30, 30, 1, -2),
    ]


def test_month_gets_worst_stage_regardless_of_record_position(session):
    worst_first = [(1, 7, -3, 30), (1, 7, -3, 30), (1, 8, -3, 30)]
    worst_last = [(1, 7, -2, None), (1, 7, -2, 91)]
    null_dpd = [(1, 7, -1, None), (1, 7, -1, None)]
    worst_middle = [(2, 7, -1, -20), (2, 7, -1, 10), (2, 7, -1, 25)]
    monthly_df = worst_stage_per_month(
        panel(session, worst_first + worst_last + null_dpd + worst_middle)
    )
    assert collect_sorted_rows(monthly_df) == [
        (1, -3, 2),
        (1, -2, 3),
        (1, -1, 1),
        (2, -1, 2),
    ]


def test_client_gets_worst_stage_across_latest_loan_records(session):
    cured = [(1, 7, -2, 120), (1, 7, -1, 0)]
    inactive = [(2, 7, -60, 45)]
    transferred = [(3, 8, -2, 200), (3, 9, -1, None)]
    shared = [(4, 7, -1, 5), (4, 10, -1, 95)]
    loans_df = staging.get_current_loan_stages(
        panel(session, cured + inactive + transferred + shared)
    )
    assert collect_sorted_rows(staging.client_stages(loans_df)) == [
        (7, 2, 45, 3),
        (9, 1, None, 1),
        (10, 3, 95, 1),
    ]


def test_loans_are_restaged_incrementally(session):
    records = [
        (loan_id, 7, month, dpd)
        for loan_id in range(1, 6)
        for month, dpd in ((-9, 99), (-4, 0), (-1, 30))
    ]
    previous_month = (1, 7, -4, 5)
    gap_month = (2, 7, -2, None)
    old_month = (3, 7, -9, 10)
    new_month = (4, 8, 0, 30)
    stages_df = staging.get_current_loan_stages(panel(session, records))
    restaged_df = staging.restaged_loans(
        stages_df, panel(session, [previous_month, gap_month, old_month, new_month])
    )
    assert collect_sorted_rows(restaged_df, LOAN, CLIENT, "current_stage") == [
        (1, 7, 1),
        (2, 7, 1),
        (3, 7, 2),
        (4, 8, 1),
    ]


def test_vintage_is_sorted_non_cumulative_and_counts_loan_once_per_client(session):
    records = [(1, 7, -3, 91), (1, 7, -3, 91), (1, 8, -2, 0), (2, 9, -3, None)]
    assert vintage_analysis(panel(session, records)).collect() == [
        (-3, 0, 2, 2, 100.0),
        (-3, 1, 1, 0, 0.0),
        (-2, -1, 1, 2, 200.0),
        (-2, 0, 1, 0, 0.0),
    ]


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (history.loan_month_staging, 1),
        (history.client_current_stage, 2),
        (history.default_spells, 2),
    ],
)
def test_panel_is_scanned_once_with_column_pruning(spark, sample_dir, query, shuffles):
    plan = get_physical_plan(query(spark, sample_dir))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, shuffles)
    assert "name_contract_status" not in plan and "collect_set" not in plan


@pytest.mark.parametrize(
    ("analysis", "probes"),
    [(vintage_analysis, 0), (staging.strict_and_tolerant_stages, 1)],
)
def test_panel_is_read_and_shuffled_once_and_skew_detection_is_not_repeated(
    spark, sample_dir, tmp_path, analysis, probes
):
    InputReader(spark, sample_dir).loan_months().write.parquet(
        f"{tmp_path}/pos_cash_balance.parquet"
    )
    row_count = InputReader(spark, sample_dir).loan_months().count()
    for expected_scans in (1 + probes, 1):
        with counting_work(spark) as job_metrics:
            result = analysis(InputReader(spark, str(tmp_path)).loan_months()).collect()
        assert job_metrics["read"] == expected_scans * row_count
        assert job_metrics["shuffled"] <= row_count + 2 * len(result)
