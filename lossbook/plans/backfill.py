"""Point-in-time backfill of each client's month-end provision for audit, using only the data received by then.

All requested months are computed together, so the panel is staged only once. Each record version is kept as
a single row with a validity interval and is exploded by month as late as possible.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossbook.functions.credit import loss_given_default
from lossbook.functions.instants import utc_date
from lossbook.operators.feeds import (
    HOLDS_FROM,
    VERSION_ORDER,
    get_latest_versions,
    get_effective_versions,
)
from lossbook.operators.frames import union_by_name
from lossbook.operators.provisions import with_provisions
from lossbook.operators.quality import require_unique
from lossbook.operators.quantiles import compute_exact_medians
from lossbook.operators.staging import (
    AS_OF,
    is_effective_in,
    explode_intervals_by_month,
    get_elevated_stages_as_of,
)
from lossbook.plans.book import Book
from lossbook.plans.datamart import Datamart
from lossbook.session import run_concurrently
from lossbook.sources.schemas import CLIENT, DPD, ECL_HISTORY, LOAN_MONTH_KEY, MONTH
from lossbook.sources.workspace import materialize


def backfill(
    mart: Datamart, book: Book, months: Sequence[int], reference_date: date
) -> DataFrame:
    """Overwrite only the given month partitions of the provision history and return the full table.

    Months are offsets from the month of ``reference_date``. Each uses the base tables and the messages received
    before its end (UTC), excluding later loan months. Clients are scored with the champion scorecard.
    """
    months, arrival_month = sorted(set(months)), _month_offset(
        "received_at", reference_date
    )
    exposures, stages = run_concurrently(
        book.spark,
        lambda: _get_monthly_exposures(book, months, arrival_month),
        lambda: _get_monthly_stages(book, months, arrival_month),
    )
    results = with_provisions(exposures, stages, [AS_OF, CLIENT]).select(
        *ECL_HISTORY.names
    )
    mart.ecl_history.replace_partitions(
        months, results, check=_require_one_row_per_client
    )
    return mart.ecl_history.read()


def _require_one_row_per_client(history: DataFrame) -> None:
    require_unique(
        history.select(F.struct(AS_OF, CLIENT).alias("client_month")),
        "client_month",
        "ecl_history",
    )


def _month_offset(timestamp_col: str, reference_date: date) -> Column:
    event_date = utc_date(F.col(timestamp_col))
    return (
        12 * (F.year(event_date) - reference_date.year)
        + F.month(event_date)
        - reference_date.month
    )


def _get_monthly_exposures(
    book: Book, months: Sequence[int], arrival_month: Column
) -> DataFrame:
    """Return each month's clients with ``pd``, ``lgd`` and ``ead``."""
    applications = book.applications()
    updates = get_latest_versions(
        book.application_feed().withColumn("arrived", arrival_month),
        [CLIENT, "arrived"],
    )
    versions = union_by_name(
        [
            applications,
            updates.join(applications.select(CLIENT, "target"), CLIENT, "left"),
        ]
    )
    versions = (
        book.scorecards()
        .score(versions)
        .withColumn("lgd", loss_given_default(F.col("flag_own_realty")))
    )
    valid_from = F.coalesce("arrived", F.lit(min(months))).alias(HOLDS_FROM)
    versions = versions.select(
        CLIENT, valid_from, *VERSION_ORDER, "pd", "lgd", "amt_credit"
    )
    effective_versions = materialize(
        get_effective_versions(versions, [CLIENT], max(months)), "application-spans"
    )

    month_columns = {month: f"month_{index}" for index, month in enumerate(months)}
    credit_amounts = [
        F.when(is_effective_in(F.lit(month)), F.col("amt_credit")).alias(name)
        for month, name in month_columns.items()
    ]
    medians = compute_exact_medians(
        effective_versions.select(*credit_amounts), list(month_columns.values())
    )
    fallbacks = [
        F.when(F.col(AS_OF) == month, medians[name])
        for month, name in month_columns.items()
    ]
    return explode_intervals_by_month(effective_versions, months).withColumn(
        "ead", F.coalesce("amt_credit", *fallbacks)
    )


def _get_monthly_stages(
    book: Book, months: Sequence[int], arrival_month: Column
) -> DataFrame:
    messages = book.loan_feed().filter(F.greatest(arrival_month, MONTH) <= max(months))
    valid_from = F.greatest(arrival_month, MONTH, F.lit(min(months))).alias(HOLDS_FROM)
    versions = messages.select(
        valid_from, *LOAN_MONTH_KEY, "sent_at", "message_id", CLIENT, DPD
    )
    effective_versions = get_effective_versions(
        get_latest_versions(versions, [*LOAN_MONTH_KEY, HOLDS_FROM]),
        LOAN_MONTH_KEY,
        max(months),
    )
    return get_elevated_stages_as_of(book.loan_months(), effective_versions, months)
