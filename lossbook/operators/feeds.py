"""Deduplicate message feeds and upsert the resulting records into existing tables.

A record's latest version is chosen by ``sent_at``, with ties broken by the highest ``message_id``. This uses an
aggregation, so duplicates and frequently updated keys are reduced before the shuffle and arrival order is irrelevant.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossbook.operators.skew import hot_keys, skew_join
from lossbook.sources.schemas import APPLICATIONS, CLIENT, LOAN, LOAN_MONTH_KEY

ACTION = "merge_action"
KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"
VERSION_ORDER = ("sent_at", "message_id")
# A row's validity interval in months, inclusive at both ends.
HOLDS_FROM, HOLDS_UNTIL = SPAN = ("holds_from", "holds_until")


def version_struct(*columns: str) -> Column:
    """Pack the given columns into a struct that sorts messages from oldest to latest."""
    return F.struct(
        *VERSION_ORDER, *[column for column in columns if column not in VERSION_ORDER]
    )


def get_latest_versions(
    messages: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the latest message for each key, with any extra aggregates over all of that key's messages."""
    payload = [column for column in messages.columns if column not in keys]
    grouped = messages.groupBy(*keys).agg(
        F.max(version_struct(*payload)).alias("winner"), *extra_aggs
    )
    return grouped.select(*keys, "winner.*", *grouped.columns[len(keys) + 1 :])


def get_effective_versions(
    versions: DataFrame, keys: Sequence[str], last_month: int
) -> DataFrame:
    """Return the versions in effect in any month up to ``last_month``, each with its validity interval.

    A version is valid from its ``holds_from`` until a later version supersedes it. All versions of a key are
    processed in one task, so deduplicate them per month with ``get_latest_versions`` first.
    """
    payload = [
        column
        for column in versions.columns
        if column not in (*keys, HOLDS_FROM, *VERSION_ORDER)
    ]
    desc_window = Window.partitionBy(*keys).orderBy(
        *map(F.desc, [*VERSION_ORDER, *payload])
    )
    next_start = F.min(HOLDS_FROM).over(
        desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = versions.select(
        *keys,
        *payload,
        HOLDS_FROM,
        F.least(next_start - 1, F.lit(last_month)).alias(HOLDS_UNTIL)
    )
    return spans.filter(F.col(HOLDS_FROM) <= F.col(HOLDS_UNTIL))


def merge_loan_months(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert by loan and month, replacing all matching existing rows, and tag each row with its merge action."""
    keys = list(LOAN_MONTH_KEY)
    unchanged = skew_join(
        existing, updates, keys, "anti", hot_keys(existing, LOAN)
    ).withColumn(ACTION, F.lit(KEPT))
    existing_keys = existing.select(*keys).distinct().withColumn(ACTION, F.lit(UPDATED))
    upserts = (
        updates.select(*existing.columns)
        .join(existing_keys, keys, "left")
        .fillna({ACTION: INSERTED})
    )
    return unchanged.unionByName(upserts).select(*existing.columns, ACTION)


def get_application_changes(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the rows to upsert into the client table. Messages have no ``target``, so any existing value is kept."""
    existing_targets = existing.select(CLIENT, "target", F.lit(UPDATED).alias(ACTION))
    return (
        updates.join(existing_targets, CLIENT, "left")
        .fillna({ACTION: INSERTED})
        .select(*APPLICATIONS.names, ACTION)
    )
