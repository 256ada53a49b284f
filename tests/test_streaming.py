"""Tests for intermediate output and failure recovery of streaming jobs. Final tables are validated against SQL."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from lossbook.plans.book import Book
from lossbook.queries import streams_sql
from lossbook.sources.schemas import APPLICATION_FEED, LOAN_FEED
from lossbook.streaming.alerts import LOAN_BUCKETS, DefaultAlerts, EarlyArrears
from lossbook.streaming.applications import DecisionLog, DriftMonitor
from lossbook.streaming.arrears import CHANGELOG_CONFIG_KEY, ArrearsWindows
from lossbook.streaming.job import StreamJob, get_state_store_config
from lossbook.streaming.panel import PanelIngest, VintageTable
from lossbook.streaming.replay import replay
from lossbook.streaming.stages import ClientStages, StageProvisions
from tests.support import (
    assert_same_table,
    counting_work,
    day,
    make_df,
    make_loan_message,
    collect_sorted_rows,
    run_sql,
    stopping_before,
)


def process_batches(job: StreamJob, *batches) -> list[StreamingQuery]:
    """Append one batch (a DataFrame or list of messages) per feed, then run the job on all available input."""
    input_dirs = [f"{job.location}/inbox-{i}" for i in range(len(batches))]
    for batch, feed, input_dir in zip(batches, job.feeds, input_dirs):
        batch_df = make_df(job.spark, feed, batch) if isinstance(batch, list) else batch
        batch_df.coalesce(1).write.mode("append").parquet(input_dir)
    return job.watch(*input_dirs)


def process_half(job: StreamJob, book: Book, parity: int) -> None:
    feed_dfs = [
        book.application_feed() if feed == APPLICATION_FEED else book.loan_feed()
        for feed in job.feeds
    ]
    process_batches(
        job,
        *[
            df.filter(f"message_id % 2 = {parity} OR message_id % 7 = 0")
            for df in feed_dfs
        ],
    )


def application(message_id: int, sent_day: float, client_id: int) -> dict:
    return {
        "message_id": message_id,
        "sent_at": day(sent_day),
        "received_at": day(300),
        "sk_id_curr": client_id,
    }


def count_state_writes(query: StreamingQuery) -> int:
    """Return the number of state rows updated by the query's last micro-batch."""
    return sum(
        operator.numRowsUpdated for operator in query.lastProgress.stateOperators
    )


def test_late_month_restages_loan_and_reassignment_removes_client_without_loans(
    spark, tmp_path
):
    job = ClientStages(spark, str(tmp_path))
    process_batches(
        job,
        [make_loan_message(1, 9, 1, 7, 0, 30), make_loan_message(2, 9, 2, 8, 0, 95)],
    )
    assert collect_sorted_rows(job.result()) == [(7, 2, 30, 1), (8, 3, 95, 1)]
    process_batches(
        job,
        [
            make_loan_message(3, 1, 1, 7, -1, 10),
            make_loan_message(4, 10, 2, 7, 0, 0),
            make_loan_message(5, 2, 1, 9, 0, 99),
        ],
    )
    assert collect_sorted_rows(job.result()) == [(7, 1, 30, 2)]


def test_late_first_month_moves_a_loan_to_an_earlier_cohort(spark, tmp_path):
    job = VintageTable(spark, str(tmp_path))
    process_batches(job, [make_loan_message(1, 9, 1, 7, 0, 91)])
    assert collect_sorted_rows(job.result()) == [(0, 0, 1, 1, 100.0)]
    process_batches(job, [make_loan_message(2, 1, 1, 7, -2, 0)])
    assert collect_sorted_rows(job.result()) == [
        (-2, 0, 1, 0, 0.0),
        (-2, 2, 1, 1, 100.0),
    ]


def test_correction_withdraws_alert_regardless_of_arrival_order(spark, tmp_path):
    job = DefaultAlerts(spark, str(tmp_path))
    process_batches(
        job,
        [make_loan_message(1, 1, 1, 7, 0, 91), make_loan_message(4, 2, 2, 8, 0, None)],
    )
    assert collect_sorted_rows(job.result(), "message_id", "withdrawn") == [(1, False)]
    process_batches(
        job,
        [make_loan_message(2, 2, 1, 7, 0, 90), make_loan_message(3, 1, 2, 8, 0, 120)],
    )
    assert collect_sorted_rows(job.result(), "message_id", "withdrawn") == [
        (1, True),
        (3, True),
    ]


def test_earlier_application_retracts_early_arrears_flag(spark, awkward_dir, tmp_path):
    job = EarlyArrears.for_book(Book(spark, awkward_dir), str(tmp_path))
    reports = [
        make_loan_message(client_id, 200, client_id, client_id, 0, 31)
        for client_id in (7, 8)
    ]
    process_batches(job, [application(1, 100, 7), application(2, 200, 8)], reports)
    assert collect_sorted_rows(job.result(), "sk_id_curr", "applied_at") == [
        (7, day(100)),
        (8, day(200)),
    ]
    process_batches(job, [application(3, 19.999, 7), application(4, 20, 8)], [])
    assert collect_sorted_rows(job.result(), "sk_id_curr", "applied_at") == [
        (8, day(20))
    ]


def test_clients_in_arrears_share_state_rows_but_hot_client_spans_buckets(
    spark, awkward_dir, tmp_path
):
    job = EarlyArrears.for_book(Book(spark, awkward_dir), str(tmp_path))
    num_loans = 6_000
    _, slices_query = process_batches(
        job,
        [],
        [
            make_loan_message(loan_id, 9, loan_id, loan_id, 0, 31)
            for loan_id in range(num_loans)
        ],
    )
    assert count_state_writes(slices_query) <= LOAN_BUCKETS
    hot_client_reports = [
        make_loan_message(loan_id, 9, loan_id, 7, 0, 31)
        for loan_id in range(num_loans, 2 * num_loans)
    ]
    _, slices_query = process_batches(
        job, [application(1, 1, 7), application(2, 1, 8)], hot_client_reports
    )
    assert count_state_writes(slices_query) > LOAN_BUCKETS / 2
    assert collect_sorted_rows(job.result(), "sk_id_curr", "hit_loans") == [
        (7, num_loans + 1),
        (8, 1),
    ]


def test_hits_are_tracked_per_client_when_loan_and_state_row_are_shared(
    spark, awkward_dir, tmp_path
):
    job = EarlyArrears.for_book(Book(spark, awkward_dir), str(tmp_path))
    min_long = -(2**63)
    max_long = 2**63 - 1
    dpd_by_client = {
        min_long: 31,
        -1: 32,
        0: None,
        1: 30,
        300: 33,
        5_000: 34,
        max_long: 35,
    }
    reports = [
        make_loan_message(i, 9, 1, client_id, 0, dpd_by_client[client_id])
        for i, client_id in enumerate(dpd_by_client)
    ]
    applications = [
        application(i, 1, client_id)
        for i, client_id in enumerate(dpd_by_client)
        if client_id != 300
    ]
    process_batches(job, [], [])
    process_batches(job, [], reports * 2)
    assert collect_sorted_rows(job.result()) == []
    process_batches(job, applications * 2, reports[:2])
    hits = collect_sorted_rows(job.result(), "sk_id_curr", "hit_loans", "max_dpd")
    assert hits == [(min_long, 1, 31), (-1, 1, 32), (5_000, 1, 34), (max_long, 1, 35)]


def test_early_arrears_rejects_incompatible_state_key_schema(
    spark, awkward_dir, tmp_path, monkeypatch
):
    job = EarlyArrears.for_book(Book(spark, awkward_dir), str(tmp_path))
    with monkeypatch.context() as patched:
        patched.setattr("lossbook.streaming.alerts._slice_neighbours", lambda: None)
        process_batches(job, [application(1, 1, 7)], [])
    with pytest.raises(
        StreamingQueryException, match="STATE_STORE_KEY_SCHEMA_NOT_COMPATIBLE"
    ):
        process_batches(job, [], [make_loan_message(1, 9, 1, 7, 0, 31)])


def test_window_state_key_starts_with_day(spark, tmp_path, capsys):
    (query,) = process_batches(
        ArrearsWindows(spark, str(tmp_path)), [make_loan_message(1, 9, 1, 7, 0, 0)]
    )
    query.explain()
    assert "StreamingDeduplicate [last_start#" in capsys.readouterr().out


def test_windows_skip_changelog_checkpointing_unless_enabled_in_session(
    spark, tmp_path
):
    session = spark.newSession()
    job = ArrearsWindows(session, str(tmp_path))
    process_batches(job, [make_loan_message(1, 9, 1, 7, 0, 0)])
    assert (
        not list(tmp_path.rglob("*.changelog"))
        and session.conf.get(CHANGELOG_CONFIG_KEY, None) is None
    )
    session.conf.set(CHANGELOG_CONFIG_KEY, "true")
    process_batches(
        job, [make_loan_message(message_id, 9, 1, 7, 0, 0) for message_id in (1, 2)]
    )
    assert list(tmp_path.rglob("*.changelog"))
    assert (
        collect_sorted_rows(job.result(), "num_messages", "num_loans") == [(2, 1)] * 7
    )


def test_window_counts_ignore_duplicates_null_ids_and_null_dpd(spark, tmp_path):
    job = ArrearsWindows(spark, str(tmp_path))
    null_dpd_message = make_loan_message(1, 12, 1, 7, 0, None)
    null_id_message = make_loan_message(None, 12, None, 7, 0, 95)
    late_message = make_loan_message(2, 9, 1, 7, 0, 91) | {"received_at": day(30)}
    process_batches(job, [null_dpd_message, null_dpd_message, null_id_message])
    process_batches(job, [late_message, null_dpd_message, null_id_message])
    expected_counts = (
        [(1, 1, 1, 1, 1)] * 3 + [(2, 1, 1, 1, 1)] * 4 + [(1, 0, 1, 0, 0)] * 3
    )
    assert collect_sorted_rows(job.result()) == [
        (day(start).date(), *counts) for start, counts in enumerate(expected_counts, 3)
    ]


@pytest.mark.parametrize(
    ("job_type", "last_table", "statement"),
    [
        (VintageTable, "vintage", streams_sql.STREAM_VINTAGE),
        (StageProvisions, "totals", streams_sql.STREAM_ECL_BY_STAGE),
        (ArrearsWindows, "windows", streams_sql.STREAM_ARREARS_WINDOWS),
        (EarlyArrears, "hits", streams_sql.STREAM_EARLY_ARREARS),
        (DriftMonitor, "months", streams_sql.STREAM_PSI_MONITOR),
    ],
    ids=["vintage", "provisions", "arrears windows", "early arrears", "drift"],
)
def test_batch_is_applied_exactly_once_after_failure_before_last_table(
    spark, awkward_dir, tmp_path, job_type, last_table, statement
):
    book = Book(spark, awkward_dir)
    job = job_type.for_book(book, str(tmp_path))
    process_half(job, book, 0)
    with stopping_before(getattr(job, last_table)), pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        process_half(job, book, 1)
    process_batches(job, *[[] for _ in job.feeds])
    assert_same_table(job.result(), run_sql(statement, awkward_dir))


@pytest.mark.parametrize(
    ("job_type", "statement"),
    [
        (PanelIngest, streams_sql.STREAM_PANEL_INGEST),
        (DecisionLog, streams_sql.STREAM_APPLICATION_SCORING),
    ],
    ids=["panel", "decisions"],
)
def test_batch_replay_after_lost_checkpoint_commit_is_idempotent(
    spark, awkward_dir, tmp_path, job_type, statement
):
    book = Book(spark, awkward_dir)
    job = job_type.for_book(book, str(tmp_path))
    for parity in range(2):
        process_half(job, book, parity)
    commits_dir = Path(job.location, "progress", "commits")
    for commit_file in [*commits_dir.glob("1*"), *commits_dir.glob(".1*")]:
        commit_file.unlink()
    job.watch(f"{job.location}/inbox-0")
    assert (commits_dir / "1").exists()
    assert_same_table(job.result(), run_sql(statement, awkward_dir))


def test_client_stages_match_sql_after_many_batches(spark, awkward_dir, tmp_path):
    stages_df = replay(
        ClientStages(spark, str(tmp_path)),
        Book(spark, awkward_dir).loan_feed(),
        deliveries=6,
    )
    assert_same_table(stages_df, run_sql(streams_sql.STREAM_CLIENT_STAGE, awkward_dir))


def test_empty_feed_gives_an_empty_table(spark, tmp_path):
    assert (
        collect_sorted_rows(
            replay(ArrearsWindows(spark, str(tmp_path)), make_df(spark, LOAN_FEED, []))
        )
        == []
    )


@pytest.mark.parametrize(
    "job_type",
    [
        VintageTable,
        ClientStages,
        StageProvisions,
        DefaultAlerts,
        EarlyArrears,
        ArrearsWindows,
    ],
)
def test_single_message_batch_does_not_read_or_shuffle_history(
    spark, awkward_dir, tmp_path, job_type
):
    job = job_type.for_book(Book(spark, awkward_dir), str(tmp_path))
    history = [make_loan_message(i, 9, i, i // 2, 0, 95) for i in range(600)]
    process_batches(job, *[history for _ in job.feeds])
    with counting_work(spark) as metrics:
        queries = process_batches(
            job, *[[make_loan_message(600, 10, 7, 3, 0, 40)] for _ in job.feeds]
        )
    assert 0 < metrics["read"] < 20 and metrics["shuffled"] < 40
    assert (
        0
        < sum(
            operator.numRowsUpdated
            for query in queries
            for operator in query.lastProgress.stateOperators
        )
        < 20
    )


def test_job_with_two_queries_runs_until_one_is_stopped(spark, tmp_path):
    session = spark.newSession()
    job = ClientStages(session, str(tmp_path))
    input_dir = f"{tmp_path}/inbox"
    make_df(session, LOAN_FEED, [make_loan_message(1, 9, 1, 7, 0, 95)]).write.parquet(
        input_dir
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job.watch, input_dir, every="200 milliseconds")
        while not future.done() and not collect_sorted_rows(job.result()):
            time.sleep(0.2)
        session.streams.active[0].stop()
        assert not any(query.isActive for query in future.result())
    assert collect_sorted_rows(job.result()) == [(7, 3, 95, 1)]


def test_state_partition_count_is_not_overridden_on_cluster(spark, monkeypatch):
    assert get_state_store_config(spark)["spark.sql.shuffle.partitions"] == "4"
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    assert "spark.sql.shuffle.partitions" not in get_state_store_config(spark)


def test_state_store_does_not_preallocate_disk_space(spark, tmp_path):
    local_dir = Path(
        spark._jvm.org.apache.spark.util.Utils.getLocalDir(
            spark.sparkContext._jsc.sc().conf()
        )
    )
    manifest_pattern = "StateStoreId*/*/MANIFEST-*"
    existing_manifests = set(local_dir.glob(manifest_pattern))
    process_batches(
        ArrearsWindows(spark, str(tmp_path)), [make_loan_message(1, 9, 1, 7, 0, 95)]
    )
    allocated_bytes = [
        512 * manifest.stat().st_blocks
        for manifest in set(local_dir.glob(manifest_pattern)) - existing_manifests
    ]
    assert allocated_bytes and max(allocated_bytes) < 1 << 20
