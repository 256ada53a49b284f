"""Incrementally update a stored portfolio from the application and loan feeds.

Every step is idempotent and writes only the data affected by the feeds, so a failed month-end run can be retried
with the same feeds. The latest version in a feed always overwrites the stored record. If messages can arrive in a
later run than the ones that supersede them, overlap the feeds by that delay.
"""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossbook.operators.feeds import (
    ACTION,
    KEPT,
    get_application_changes,
    get_latest_versions,
    merge_loan_months,
)
from lossbook.operators.provisions import with_provisions
from lossbook.operators.quality import require_unique
from lossbook.operators.staging import get_restaged_clients, restaged_loans
from lossbook.plans.datamart import Datamart
from lossbook.session import run_concurrently
from lossbook.sources.schemas import CLIENT, ECL_RESULTS, LOAN_MONTH_KEY, LOAN_MONTHS
from lossbook.sources.workspace import materialize

logger = logging.getLogger(__name__)

# Adds ``pd``, ``lgd`` and ``ead`` to applications using a scorecard or a trained model.
ExposureTransform = Callable[[DataFrame], DataFrame]


def merge_application_feed(mart: Datamart, feed: DataFrame) -> DataFrame:
    """Upsert new and amended applications. Returns the full table with each row's ``merge_action``."""
    table = mart.applications
    changes = table.upsert(
        get_application_changes(table.read(), get_latest_versions(feed, [CLIENT]))
    )
    merged = table.read()
    require_unique(merged, CLIENT, "application_train")
    return merged.join(changes.select(CLIENT, ACTION), CLIENT, "left").fillna(
        {ACTION: KEPT}
    )


def resolve_loan_feed(feed: DataFrame) -> DataFrame:
    """Deduplicate the feed to the latest record per loan and month, and materialize it for downstream steps."""
    return materialize(
        get_latest_versions(feed, LOAN_MONTH_KEY).select(*LOAN_MONTHS.names),
        "loan-feed",
    )


def merge_loan_feed(mart: Datamart, winners: DataFrame) -> DataFrame:
    """Merge new and corrected loan months. Returns the full table with each row's ``merge_action``.

    Only the reporting-year partitions present in the feed are read and rewritten.
    """
    table = mart.loan_months
    years = [year for (year,) in winners.select(table.partition).distinct().collect()]
    affected_rows, unaffected_rows = table.read_split(years)
    rewritten_rows = table.replace_partitions(
        years, merge_loan_months(affected_rows, winners)
    )
    return rewritten_rows.unionByName(unaffected_rows.withColumn(ACTION, F.lit(KEPT)))


def restage_loans(mart: Datamart, winners: DataFrame) -> DataFrame:
    """Update the stored stages for new and corrected loan months without reading the loan-month table.

    Returns the clients whose stage changed, with ``old_stage`` and ``new_stage``.
    """
    restaged = materialize(
        restaged_loans(mart.loan_stages.read(), winners), "restaged-loans"
    )
    # Upsert clients first: until the loans are written, a retry can still find a reassigned loan's previous client.
    changes = get_restaged_clients(mart.loan_stages.read(), restaged)
    changes = mart.client_stages.upsert(changes, removed=F.col("num_loans") == 0)
    mart.loan_stages.upsert(restaged)
    transitions = changes.select(
        CLIENT, "old_stage", F.col("current_stage").alias("new_stage")
    )
    return transitions.filter(F.col("old_stage") != F.col("new_stage"))


def initialize_portfolio(
    mart: Datamart, applications: DataFrame, panel: DataFrame, assess: ExposureTransform
) -> None:
    """Write the initial base tables, stages and provisions that month-end runs update."""
    exposures, stages, _ = run_concurrently(
        mart.spark,
        partial(assess, applications),
        partial(mart.store_stages, panel),
        partial(mart.store_base_tables, applications, panel),
    )
    mart.publish_results(with_provisions(exposures, stages))


def run_month_end(
    mart: Datamart,
    application_feed: DataFrame,
    loan_feed: DataFrame | None,
    assess: ExposureTransform,
) -> DataFrame:
    """Merge both feeds, restage the reported loans, upsert the results that changed, and refresh the reports.

    All clients are reassessed because new applications shift the median exposure. This takes one pass over the
    applications table; in the much larger panel, only the year partitions present in the feed are processed.

    A portfolio without payment history remains staged by default probability. Its loan feed is skipped with a
    warning, since staging on a few recent months would misclassify every older loan as performing.
    """
    has_payment_history = mart.has_payment_history()

    def process_application_feed() -> DataFrame:
        merge_application_feed(mart, application_feed)
        return assess(mart.applications.read())

    def process_loan_feed() -> None:
        if loan_feed is None:
            return
        if not has_payment_history:
            logger.warning(
                "The book has no payment history; leaving the loan feed aside until a run loads one"
            )
            return
        updates = resolve_loan_feed(loan_feed)
        run_concurrently(
            mart.spark,
            partial(merge_loan_feed, mart, updates),
            partial(restage_loans, mart, updates),
        )

    exposures, _ = run_concurrently(
        mart.spark, process_application_feed, process_loan_feed
    )
    stages = mart.client_stages.read() if has_payment_history else None
    results = with_provisions(exposures, stages).select(*ECL_RESULTS.names)
    published = mart.ecl_results.read().select(
        F.col(CLIENT).alias("client"), F.struct("*").alias("figures")
    )
    joined = results.join(published, F.col(CLIENT) == F.col("client"), "left")
    changed_rows = joined.filter(
        ~F.col("figures").eqNullSafe(F.struct(*ECL_RESULTS.names))
    )
    mart.ecl_results.upsert(changed_rows.select(*ECL_RESULTS.names))
    return mart.publish_reports()
