"""End-to-end tests for the batch jobs: published outputs, failure recovery and idempotency."""

import logging
from functools import partial

import numpy as np
import pandas
import pytest

from lossbook.operators.frames import create_local_df
from lossbook.operators.quality import KeyViolationError
from lossbook.operators.staging import client_stages, get_current_loan_stages
from lossbook.plans import month_end
from lossbook.plans.backfill import backfill
from lossbook.plans.book import Book
from lossbook.plans.datamart import PANEL_VIEWS, Datamart
from lossbook.plans.provisioning import (
    model_exposures,
    run_provisioning,
    scorecard_exposures,
)
from lossbook.queries import history_sql, losses_sql, modelling, updates, updates_sql
from lossbook.sources.csv_records import (
    APPLICATION_LAYOUT,
    LOAN_MONTH_LAYOUT,
    CsvLayout,
)
from lossbook.sources.schemas import CLIENT, ECL_RESULTS
from tests.brute_force import (
    ReferenceLogisticRegression,
    auc,
    judge_lines,
    build_feature_matrix,
    read_table,
    fit_predict_pd,
    with_folds,
)
from tests.support import (
    Stop,
    assert_same_table,
    counting_work,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
    stopping_before,
    write_tables,
)


def expected_results(data_dir: str, with_panel: bool = True) -> pandas.DataFrame:
    """Return the clients in ``data_dir`` with ECL result columns computed from the trained reference model."""
    clients = with_folds(read_table(data_dir, "application_train"))
    pd = fit_predict_pd(clients)
    ead = clients.amt_credit.fillna(clients.amt_credit.median())
    lgd = np.where(clients.flag_own_realty == "Y", 0.45, 0.75)
    history_stages = (
        run_sql(history_sql.CLIENT_CURRENT_STAGE, data_dir)
        .to_pandas()
        .set_index(CLIENT)
        .current_stage
    )
    stage = (
        history_stages.reindex(clients.index, fill_value=1)
        if with_panel
        else 1 + (pd > 0.2) + (pd > 0.5)
    )
    ecl = pd * lgd * ead / np.where(stage == 1, 3, 1)
    return clients.assign(
        pd=pd, lgd=lgd, ead=ead, ecl=ecl, score=850 - 550 * pd, ifrs9_stage=stage
    ).reset_index()


def assert_results(published, expected: pandas.DataFrame) -> None:
    assert published.schema == ECL_RESULTS
    actual = published.toPandas().sort_values(CLIENT, ignore_index=True)
    assert actual[CLIENT].equals(expected[CLIENT])
    pandas.testing.assert_frame_equal(
        actual, expected[ECL_RESULTS.names], check_dtype=False, rtol=1e-4
    )


def test_full_run_from_csv_lines(spark, awkward_dir, tmp_path, caplog):
    def load_valid_records(name: str, layout: CsvLayout) -> list[dict]:
        lines = judge_lines(read_table(awkward_dir, name), layout).query(
            "verdict == 'loaded'"
        )
        return [dict(zip(layout.schema.names, values)) for values in lines["values"]]

    caplog.set_level(logging.INFO, "lossbook")
    typed_dir = write_tables(
        tmp_path,
        application_train=load_valid_records("application_csv", APPLICATION_LAYOUT),
        pos_cash_balance=load_valid_records("pos_cash_csv", LOAN_MONTH_LAYOUT),
    )
    expected = expected_results(typed_dir)
    assert_results(modelling.ecl_full_run(spark, awkward_dir), expected)
    report = spark.sql("SELECT stage, num_clients FROM report_portfolio_risk").collect()
    assert report == sorted(expected.ifrs9_stage.value_counts().items())
    assert_same_table(
        spark.table("v_ifrs9_staging"),
        run_sql(history_sql.LOAN_MONTH_STAGING, typed_dir),
    )
    assert all(
        label in caplog.text
        for label in (
            "default rate",
            "auc:",
            "gini:",
            "brier:",
            "psi:",
            "Severe Stress",
        )
    )


def test_run_without_loan_months_stages_by_pd(spark, awkward_dir, caplog):
    published = modelling.ecl_full_run_without_panel(spark, awkward_dir)
    assert_results(published, expected_results(awkward_dir, with_panel=False))
    assert "going on without payment history" in caplog.text
    assert spark.catalog.tableExists("v_exposure") and not spark.catalog.tableExists(
        "v_vintage_analysis"
    )


def test_book_without_payment_history_keeps_staging_and_omits_stale_panel_views(
    spark, mart, awkward_dir
):
    book = Book(spark, awkward_dir)
    scorecard_fn = partial(scorecard_exposures, scorecard_terms=book.scorecard_terms())
    month_end.initialize_portfolio(
        mart, book.applications(), book.loan_months(), scorecard_fn
    )
    run = run_provisioning(
        mart, book.location("application_train"), mart.path("no_loan_months")
    )
    exposure_fn = partial(model_exposures, model=run.model)
    empty_applications = book.application_feed().limit(0)
    for loan_feed in (book.loan_feed().limit(0), book.loan_feed()):
        assert collect_sorted_rows(
            month_end.run_month_end(mart, empty_applications, loan_feed, exposure_fn)
        ) == collect_sorted_rows(run.results)
    reopened_mart = Datamart.open(spark.newSession(), mart.location)
    reopened_mart.publish_all()
    assert not any(map(reopened_mart.spark.catalog.tableExists, PANEL_VIEWS))


def test_month_end_uses_stored_model_and_post_merge_median(spark, sample_dir):
    clients = with_folds(read_table(sample_dir, "application_train"))
    model = ReferenceLogisticRegression(
        build_feature_matrix(clients, clients)[clients.fold != 0],
        clients.target[clients.fold != 0],
    )
    merged = (
        run_sql(updates_sql.APPLICATION_UPSERT, sample_dir)
        .to_pandas()
        .sort_values(CLIENT, ignore_index=True)
    )
    pd = model.pd(build_feature_matrix(merged, clients))
    ead = merged.amt_credit.fillna(merged.amt_credit.median())
    lgd = np.where(merged.flag_own_realty == "Y", 0.45, 0.75)
    stage = 1 + (pd > 0.2) + (pd > 0.5)
    ecl = pd * lgd * ead / np.where(stage == 1, 3, 1)
    expected = merged.assign(
        pd=pd, lgd=lgd, ead=ead, ecl=ecl, score=850 - 550 * pd, ifrs9_stage=stage
    )
    assert merged.amt_credit.median() != clients.amt_credit.median()
    assert_results(updates.ecl_run_then_month_end(spark, sample_dir), expected)


def test_publishing_views_triggers_no_spark_jobs(large_spark, awkward_dir, tmp_path):
    book = Book(large_spark, awkward_dir)
    mart = Datamart(large_spark, str(tmp_path))
    mart.store_base_tables(book.applications(), book.loan_months())
    mart.store("terms", book.scorecard_terms())
    with counting_work(large_spark) as metrics:
        mart.publish_all()
    assert not metrics
    assert "hot_key" in get_physical_plan(large_spark.table("v_ifrs9_staging"))


def test_summary_metrics_use_the_same_model(spark, awkward_dir):
    book = expected_results(awkward_dir)
    test = book[book.fold == 0]
    train = book[book.fold != 0]
    bin_counts = [
        np.bincount((10 * split.pd).astype(int), minlength=10)
        for split in (train, test)
    ]
    train_dist, test_dist = (
        np.where(counts > 0, counts / counts.sum(), 0.0001) for counts in bin_counts
    )
    test_auc = auc(test.pd.round(10), test.target)
    psi = (test_dist - train_dist) @ np.log(test_dist / train_dist)
    expected = {
        "auc": test_auc,
        "gini": 2 * test_auc - 1,
        "brier": ((test.pd - test.target) ** 2).mean(),
        "psi": psi,
        "total_ead": book.ead.sum(),
        "total_ecl": book.ecl.sum(),
        "coverage": book.ecl.sum() / book.ead.sum(),
    }
    (summary,) = modelling.key_results_summary(spark, awkward_dir).collect()
    assert {name: summary[name] for name in expected} == pytest.approx(
        expected, rel=1e-5
    )
    assert (
        summary.psi_status
        == ["STABLE", "MONITOR", "REVIEW NEEDED"][np.digitize(psi, [0.1, 0.25])]
    )


def test_datamart_build_is_idempotent(spark, mart, awkward_dir):
    book = Book(spark, awkward_dir)
    for _ in range(2):
        mart.store_base_tables(book.applications(), book.loan_months())
        mart.publish_views()
    statements = {
        "v_ifrs9_staging": history_sql.LOAN_MONTH_STAGING,
        "v_client_current_stage": history_sql.CLIENT_CURRENT_STAGE,
        "v_vintage_analysis": history_sql.VINTAGE_ANALYSIS,
        "v_exposure": losses_sql.EXPOSURE_VIEW,
    }
    for name, statement in statements.items():
        assert_same_table(
            spark.sql(f"SELECT * FROM {name}"), run_sql(statement, awkward_dir)
        )


def test_results_with_duplicate_client_are_not_published(spark, mart):
    row = (1, 0.3, 0.75, 100.0, 7.5, 685.0, 1)
    mart.publish_results(create_local_df(spark, [row], ECL_RESULTS))
    with pytest.raises(KeyViolationError):
        mart.publish_results(create_local_df(spark, [row, row], ECL_RESULTS))
    assert (
        collect_sorted_rows(mart.ecl_results.read())
        == collect_sorted_rows(spark.table("ecl_results"))
        == [row]
    )


def test_month_end_recovers_from_failure_and_is_idempotent(spark, mart, awkward_dir):
    book = Book(spark, awkward_dir)
    exposure_fn = partial(scorecard_exposures, scorecard_terms=book.scorecard_terms())
    run_job = partial(
        month_end.run_month_end,
        mart,
        book.application_feed(),
        book.loan_feed(),
        exposure_fn,
    )
    month_end.initialize_portfolio(
        mart, book.applications(), book.loan_months(), exposure_fn
    )
    with stopping_before(mart.loan_stages), pytest.raises(Stop):
        run_job()
    assert_same_table(
        mart.ecl_results.read(), run_sql(losses_sql.ECL_RESULTS, awkward_dir)
    )

    for _ in range(2):
        assert_same_table(
            run_job(), run_sql(updates_sql.ECL_MONTHLY_REFRESH, awkward_dir)
        )
        for table, statement in (
            (mart.applications, updates_sql.APPLICATION_UPSERT),
            (mart.loan_months, updates_sql.PANEL_UPSERT),
        ):
            assert_same_table(
                table.read(),
                run_sql(statement, awkward_dir).drop_columns("merge_action"),
            )


def test_incremental_staging_matches_full_recomputation(spark, mart, awkward_dir):
    book = Book(spark, awkward_dir)
    mart.loan_months.replace(book.loan_months())
    mart.store_stages(book.loan_months())
    for batch_id in range(2):
        latest_records = month_end.resolve_loan_feed(
            book.loan_feed().where(f"message_id % 2 = {batch_id}")
        )
        month_end.merge_loan_feed(mart, latest_records)
        month_end.restage_loans(mart, latest_records)
    assert collect_sorted_rows(mart.client_stages.read()) == collect_sorted_rows(
        client_stages(get_current_loan_stages(mart.loan_months.read()))
    )


def test_backfilling_one_month_preserves_other_months(
    spark, mart, awkward_dir, sample_dir
):
    before = collect_sorted_rows(
        backfill(mart, Book(spark, awkward_dir), [-6, 0], updates.REPORTING_MONTH)
    )
    after = collect_sorted_rows(
        backfill(mart, Book(spark, sample_dir), [0], updates.REPORTING_MONTH)
    )
    assert [row for row in after if row[0] == -6] == [
        row for row in before if row[0] == -6
    ]
    feed = read_table(sample_dir, "application_feed")
    clients = {
        *read_table(sample_dir, "application_train")[CLIENT],
        *feed[CLIENT][feed.received_at.dt.year < 2026],
    }
    assert [client for month, client, *_ in after if month == 0] == sorted(clients)
