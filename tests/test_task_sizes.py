"""Tests that larger loan books use more tasks of bounded size, without affecting results. All data is synthetic."""

import random
import re
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from lossbook.queries import history, history_sql, losses, losses_sql, modelling
from lossbook.sources import files
from lossbook.sources.schemas import CLIENT, DPD, LOAN, MONTH
from tests import awkward_book
from tests.support import (
    assert_same_table,
    create_large_book_session,
    get_physical_plan,
    run_sql,
    write_tables,
)

LOANS, MONTHS, LOANS_PER_CLIENT = 600, 50, 3


@pytest.fixture(scope="module")
def book_dir(tmp_path_factory) -> str:
    """Write the edge-case loan book plus many long loan histories, every tenth of which ends in default."""
    tables = awkward_book.tables()
    rng = random.Random(0)
    client_ids = [application[CLIENT] for application in tables["application_train"]]
    reports = list(tables["pos_cash_balance"])
    for loan_index in range(LOANS):
        ids = {
            LOAN: 7_000_000 + loan_index,
            CLIENT: client_ids[loan_index // LOANS_PER_CLIENT % len(client_ids)],
        }
        last_paid_month = 0 if loan_index % 10 else -rng.randint(5, MONTHS)
        for month in range(-MONTHS, 0):
            dpd = 30 * max(month - last_paid_month, 0)
            reports.append({**ids, MONTH: month, DPD: dpd, "sk_dpd_def": dpd // 2})
    return write_tables(
        tmp_path_factory.mktemp("long-histories"),
        **tables | {"pos_cash_balance": reports},
    )


@pytest.fixture
def divided_spark(spark, book_dir) -> SparkSession:
    """Return a session that sizes tasks at 1/16 of the loan book and treats only edge-case loans as hot keys."""
    total_bytes = sum(
        file.stat().st_size
        for file in Path(book_dir, "pos_cash_balance.parquet").iterdir()
    )
    session = create_large_book_session(spark)
    session.conf.set("spark.lossbook.taskBytes", str(total_bytes // 16 + 1))
    session.conf.set("spark.lossbook.hotKeyRows", str(2 * MONTHS))
    return session


def run_in_small_tasks(query: Callable, spark: SparkSession, data_dir: str):
    """Return the query result, asserting that each task's shuffle read is under a fifth of the loan book's rows."""
    context = spark.sparkContext._jsc.sc()
    first_job_id = context.dagScheduler().numTotalJobs()
    result = query(spark, data_dir).toArrow()
    context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    job_ids = range(first_job_id, context.dagScheduler().numTotalJobs())
    shuffle_read_counts = []
    for stage_id in {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        tasks = context.statusStore().taskList(stage_id, 0, 1_000)
        task_metrics = (tasks.apply(i).taskMetrics() for i in range(tasks.size()))
        shuffle_read_counts += [
            metrics.get().shuffleReadMetrics().recordsRead()
            for metrics in task_metrics
            if metrics.isDefined()
        ]
    assert 0 < max(shuffle_read_counts) < LOANS * MONTHS / 5
    return result


def test_stage_backtest(divided_spark, book_dir):
    actual = run_in_small_tasks(history.stage_backtest, divided_spark, book_dir)
    assert_same_table(actual, run_sql(history_sql.STAGE_BACKTEST, book_dir))


def test_non_skewed_loans_are_shuffled_once(divided_spark, book_dir):
    divided_spark.conf.unset("spark.lossbook.hotKeyRows")
    assert (
        get_physical_plan(history.stage_backtest(divided_spark, book_dir)).count(
            f"hashpartitioning({LOAN}"
        )
        == 1
    )


def test_lifetime_pd_term_structure(divided_spark, book_dir):
    actual = run_in_small_tasks(
        history.lifetime_pd_term_structure, divided_spark, book_dir
    )
    assert_same_table(actual, run_sql(history_sql.LIFETIME_PD_TERM_STRUCTURE, book_dir))


def test_highly_compressed_book_is_partitioned_by_row_count(
    divided_spark, book_dir, tmp_path
):
    compressed_dir = write_tables(tmp_path)
    reports = pq.read_table(f"{book_dir}/pos_cash_balance.parquet").sort_by(LOAN)
    pq.write_table(
        reports,
        f"{compressed_dir}/pos_cash_balance.parquet/by loan.parquet",
        compression="zstd",
    )
    divided_spark.conf.unset("spark.lossbook.taskBytes")
    divided_spark.conf.set("spark.lossbook.taskRows", str(len(reports) // 16))
    actual = run_in_small_tasks(
        history.lifetime_pd_term_structure, divided_spark, compressed_dir
    )
    assert_same_table(actual, run_sql(history_sql.LIFETIME_PD_TERM_STRUCTURE, book_dir))


def test_rows_are_estimated_for_parquet_files_only(spark, tmp_path):
    for i in range(20):
        pq.write_table(pa.table({LOAN: range(500)}), tmp_path / f"{i}.parquet")
    (tmp_path / "loans.csv").write_text("1\n" * 500)
    reader = spark.read.schema(f"{LOAN} long")
    parquet_df = reader.parquet(f"{tmp_path}/*.parquet")
    assert files.estimate_source_bytes(parquet_df) * files.estimate_rows_per_byte(
        parquet_df
    ) == pytest.approx(10_000)
    assert (
        files.estimate_rows_per_byte(reader.csv(f"{tmp_path}/loans.csv"))
        == files.estimate_rows_per_byte(spark.range(500))
        == 0
    )


def test_stage_transitions(divided_spark, book_dir):
    actual = run_in_small_tasks(history.stage_transitions, divided_spark, book_dir)
    assert_same_table(actual, run_sql(history_sql.STAGE_TRANSITIONS, book_dir))


def test_stage_transitions_buffer_reports_once_per_task(divided_spark, book_dir):
    divided_spark.conf.unset("spark.lossbook.hotKeyRows")
    plan = get_physical_plan(history.stage_transitions(divided_spark, book_dir))
    assert re.findall(rf"(Sort|HashAggregate)(?: |\(keys=)\[{LOAN}", plan) == ["Sort"]


def test_skewed_loan_month_is_deduplicated_in_small_tasks(divided_spark, tmp_path):
    duplicate_reports = [
        {LOAN: 1, CLIENT: client_id, MONTH: -2, DPD: 30}
        for client_id in range(LOANS * MONTHS // 4)
    ]
    skewed_dir = write_tables(
        tmp_path,
        pos_cash_balance=[*duplicate_reports, {LOAN: 1, CLIENT: 0, MONTH: -1, DPD: 95}],
    )
    actual = run_in_small_tasks(history.stage_transitions, divided_spark, skewed_dir)
    assert_same_table(actual, run_sql(history_sql.STAGE_TRANSITIONS, skewed_dir))


def test_stage_mix_by_month(divided_spark, book_dir):
    actual = run_in_small_tasks(history.stage_mix_by_month, divided_spark, book_dir)
    assert_same_table(actual, run_sql(history_sql.STAGE_MIX_BY_MONTH, book_dir))


def test_behavioural_features(divided_spark, book_dir):
    actual = run_in_small_tasks(history.behavioural_features, divided_spark, book_dir)
    assert_same_table(actual, run_sql(history_sql.BEHAVIOURAL_FEATURES, book_dir))


def test_behavioural_pd_model(spark, divided_spark, book_dir):
    actual = run_in_small_tasks(modelling.behavioural_pd_model, divided_spark, book_dir)
    assert_same_table(actual, modelling.behavioural_pd_model(spark, book_dir).toArrow())


def test_arrears_tolerance_impact(divided_spark, book_dir):
    actual = run_in_small_tasks(
        losses.arrears_tolerance_impact, divided_spark, book_dir
    )
    assert_same_table(actual, run_sql(losses_sql.ARREARS_TOLERANCE_IMPACT, book_dir))


def test_loan_early_warning_model(spark, divided_spark, book_dir):
    actual = run_in_small_tasks(
        modelling.loan_early_warning_model, divided_spark, book_dir
    )
    assert_same_table(
        actual, modelling.loan_early_warning_model(spark, book_dir).toArrow()
    )
