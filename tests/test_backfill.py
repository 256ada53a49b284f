"""Test the month-end history backfill, including out-of-order feeds and read and shuffle volumes."""

from random import Random

import pyarrow.compute as pc
import pytest

from lossbook.operators.frames import union_by_name
from lossbook.operators.provisions import with_provisions
from lossbook.operators.quality import KeyViolationError
from lossbook.plans.backfill import backfill
from lossbook.plans.book import Book
from lossbook.plans.datamart import Datamart
from lossbook.queries.updates import REPORTING_MONTH
from lossbook.queries.updates_sql import ECL_HISTORY_BACKFILL
from lossbook.sources.schemas import CLIENT, DPD, LOAN, MONTH
from tests.support import (
    assert_same_table,
    counting_work,
    day,
    make_loan_message,
    collect_sorted_rows,
    run_sql,
    write_tables,
)

YEAR = range(-11, 1)
# The scorecard, clients and loans in this module are synthetic test data.
TERMS = [
    {
        "term_id": 1,
        "model_name": "champion",
        "feature": "ext_source_1",
        "weight": -2.0,
        "fill_value": 0.5,
    }
]


@pytest.fixture(scope="module")
def tangled_dir(tmp_path_factory) -> str:
    """Write a loan book with gaps, duplicates, nulls and messages arriving early, late or after their corrections."""
    rng = Random(7)
    dpd_values = [None, -20, 0, 0, 10, 29, 30, 30, 31, 91]

    def make_application(client: int) -> dict:
        credit = rng.choice([None, float(rng.randrange(100))])
        return {
            CLIENT: client,
            "target": 0,
            "amt_credit": credit,
            "ext_source_1": rng.choice([None, 0.1, 0.9]),
        }

    def make_loan_month(loan: int) -> dict:
        client = loan + rng.choice([0, 0, 0, 1])
        return {
            LOAN: loan,
            CLIENT: client,
            MONTH: rng.randint(-14, 1),
            DPD: rng.choice(dpd_values),
        }

    def make_envelope(message_id: int) -> dict:
        return {
            "message_id": message_id,
            "sent_at": day(rng.randrange(5)),
            "received_at": day(rng.randint(-40, 400)),
        }

    def make_feed(records: list[dict]) -> list[dict]:
        messages = [
            make_envelope(message_id) | record
            for message_id, record in enumerate(records)
        ]
        return messages + messages[::5]

    return write_tables(
        tmp_path_factory.mktemp("tangled"),
        scorecard_terms=TERMS,
        application_train=[make_application(client) for client in range(180)],
        application_feed=make_feed(
            [make_application(rng.randrange(120, 220)) for _ in range(300)]
        ),
        pos_cash_balance=[
            make_loan_month(loan)
            for loan in range(200)
            for _ in range(rng.choice([0, 1, 4, 12, 30]))
        ],
        pos_cash_feed=make_feed(
            [
                make_loan_month(loan)
                for loan in range(200)
                for _ in range(rng.choice([0, 1, 3, 10, 30]))
            ]
        ),
    )


@pytest.mark.parametrize(
    ("session", "months"),
    [("spark", YEAR), ("spark", [-9, -8, -3]), ("large_spark", YEAR)],
)
def test_each_month_matches_full_recomputation(
    request, tangled_dir, tmp_path, session, months
):
    spark = request.getfixturevalue(session)
    history = backfill(
        Datamart(spark, str(tmp_path)),
        Book(spark, tangled_dir),
        months,
        REPORTING_MONTH,
    )
    expected = run_sql(ECL_HISTORY_BACKFILL, tangled_dir)
    assert_same_table(history, expected.filter(pc.field("as_of_month").isin(months)))


def test_duplicate_and_null_client_ids_produce_one_row_per_month(spark, mart, tmp_path):
    clients = [
        {CLIENT: client, "amt_credit": credit}
        for client, credit in [(7, 1.0), (7, 2.0), (None, None)] * 2
    ]
    book = Book(
        spark, write_tables(tmp_path, scorecard_terms=TERMS, application_train=clients)
    )
    history = backfill(mart, book, [-1, 0], REPORTING_MONTH)
    assert collect_sorted_rows(history, "as_of_month", CLIENT, "ead") == [
        (m, client, 2.0) for m in (-1, 0) for client in (None, 7)
    ]


def test_empty_book_has_an_empty_history(spark, mart, tmp_path):
    book = Book(spark, write_tables(tmp_path, scorecard_terms=TERMS))
    assert collect_sorted_rows(backfill(mart, book, YEAR, REPORTING_MONTH)) == []


def test_loan_messages_do_not_fan_out_to_every_later_month(spark, mart, tmp_path):
    loan_months = [(loan, month) for loan in range(50) for month in YEAR]
    feed = [
        make_loan_message(i, 31 * (month + 11), loan, loan, month, 0)
        for i, (loan, month) in enumerate(loan_months)
    ]
    book = Book(
        spark, write_tables(tmp_path, scorecard_terms=TERMS, pos_cash_feed=feed)
    )
    with counting_work(spark) as metrics:
        backfill(mart, book, YEAR, REPORTING_MONTH)
    assert metrics["read"] < 7 * len(feed) and metrics["shuffled"] < 7 * len(feed)


def test_results_are_read_back_only_for_validation(spark, mart, tmp_path):
    clients = [{CLIENT: client, "amt_credit": 1.0} for client in range(100)]
    book = Book(
        spark, write_tables(tmp_path, scorecard_terms=TERMS, application_train=clients)
    )
    with counting_work(spark) as metrics:
        history = backfill(mart, book, YEAR, REPORTING_MONTH)
    assert (
        history.count()
        == len(YEAR) * len(clients)
        < metrics["read"]
        < 2 * history.count()
    )


def test_month_with_duplicate_client_is_not_published(
    spark, mart, tmp_path, monkeypatch
):
    book = Book(
        spark,
        write_tables(tmp_path, scorecard_terms=TERMS, application_train=[{CLIENT: 7}]),
    )
    before = collect_sorted_rows(backfill(mart, book, [0], REPORTING_MONTH))
    monkeypatch.setattr(
        "lossbook.plans.backfill.with_provisions",
        lambda *args: union_by_name([with_provisions(*args)] * 2),
    )
    with pytest.raises(KeyViolationError):
        backfill(mart, book, [-1, 0], REPORTING_MONTH)
    assert collect_sorted_rows(mart.ecl_history.read()) == before
