"""Streaming alerts for collections: loan defaults and clients who enter arrears soon after applying."""

from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lossbook.functions.credit import in_arrears
from lossbook.functions.instants import add_days
from lossbook.operators.frames import union_by_name
from lossbook.operators.scorecards import Scorecards
from lossbook.plans.book import Book
from lossbook.sources.schemas import (
    APPLICATION_FEED,
    CLIENT,
    DPD,
    LOAN,
    LOAN_FEED,
    MONTH,
)
from lossbook.streaming.job import StreamJob, build_upsert_writer
from lossbook.streaming.state import (
    prepare_loan_reports,
    preaggregate_batches,
    apply_stateful_transition,
)
from lossbook.streaming.transitions import (
    application_notices,
    default_alert,
    early_hits,
)

EARLY_ARREARS_DAYS = 180
# Number of hash buckets (``slice``) for each client's loans. Checkpointed state depends on this value.
LOAN_BUCKETS = 4096
# Few clients are in arrears, so each state value is sized for this many IDs. Checkpointed state also depends on it.
CLIENTS_PER_STATE_VALUE = 1024


class DefaultAlerts(StreamJob):
    """Emits one alert per loan for its first default message, marked withdrawn if a correction reverses that month."""

    feeds = (LOAN_FEED,)

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        columns = f"{LOAN} long, message_id long, sent_at timestamp, {CLIENT} long, {MONTH} int, {DPD} int"
        self.alerts = self._keyed_table(
            "alerts", f"{columns}, withdrawn boolean", [LOAN]
        )

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        schema = "loan long, message_id long, sent long, client long, month int, days int, withdrawn boolean"
        alerts = apply_stateful_transition(
            prepare_loan_reports(messages), ["loan"], default_alert, schema
        )
        alerts = alerts.withColumn("sent", F.timestamp_micros("sent")).toDF(
            *self.alerts.schema.names
        )
        return build_upsert_writer(alerts, self.alerts)

    def result(self) -> DataFrame:
        return self.alerts.read()


class EarlyArrears(StreamJob):
    """Flags clients reported more than 30 days past due within 180 days of their first application.

    A stream-stream join would match every application version with every report, and could not retract a match
    when an earlier application arrives late. Instead, reports are keyed by client and loan bucket, which spreads hot
    keys such as dealers across all tasks. The first step fans out a client's first application to its active buckets.
    """

    feeds = (APPLICATION_FEED, LOAN_FEED)

    def __init__(
        self, spark: SparkSession, location: str, scorecards: Scorecards
    ) -> None:
        super().__init__(spark, location)
        self.scorecards = scorecards
        metric_columns = "applied_at timestamp, pd double, first_hit_at timestamp, hit_loans long, max_dpd int"
        self.hits = self._keyed_table(
            "early_hits",
            f"{CLIENT} long, slice int, {metric_columns}",
            [CLIENT, "slice"],
        )

    @classmethod
    def for_book(cls, book: Book, location: str) -> Self:
        return cls(book.spark, location, book.scorecards())

    def first_step(self, applications: DataFrame, reports: DataFrame) -> DataFrame:
        scored = self.scorecards.score(applications).select(
            F.col(CLIENT).alias("client"),
            F.unix_micros("sent_at").alias("sent"),
            F.unix_micros(add_days(F.col("sent_at"), EARLY_ARREARS_DAYS)).alias(
                "deadline"
            ),
            "message_id",
            "pd",
        )
        events = preaggregate_batches(
            union_by_name(
                [scored, _select_arrears_reports(reports).select("client", "slice")]
            )
        )
        schema = "client long, slice int, sent long, deadline long, message_id long, pd double"
        return apply_stateful_transition(
            events, ["client"], application_notices, schema
        )

    def writer(
        self, _: DataFrame, reports: DataFrame, application_updates: DataFrame
    ) -> DataStreamWriter:
        events = preaggregate_batches(
            union_by_name([_select_arrears_reports(reports), application_updates])
        )
        schema = "client long, slice int, applied long, pd double, first_hit long, hit_loans long, max_dpd int"
        hits = apply_stateful_transition(
            events,
            ["client", "slice"],
            early_hits,
            schema,
            shared_by=_slice_neighbours(),
        )
        hits = hits.withColumns(
            {name: F.timestamp_micros(name) for name in ("applied", "first_hit")}
        )
        return build_upsert_writer(
            hits.toDF(*self.hits.schema.names),
            self.hits,
            removed=F.col("hit_loans") == 0,
        )

    def result(self) -> DataFrame:
        by_client = self.hits.read().groupBy(CLIENT, "applied_at", "pd")
        aggregations = {"first_hit_at": F.min, "hit_loans": F.sum, "max_dpd": F.max}
        return by_client.agg(
            *[agg_func(name).alias(name) for name, agg_func in aggregations.items()]
        )


def _slice_neighbours() -> Column:
    """Build a state key from a client ID range and loan bucket. Ranges whose hashes collide safely share a value.

    A bucket holds only a fraction of each client's loans, so the range size is scaled by the number of buckets.
    """
    return F.hash(
        F.expr(f"client DIV {CLIENTS_PER_STATE_VALUE * LOAN_BUCKETS}"), "slice"
    )


def _select_arrears_reports(reports: DataFrame) -> DataFrame:
    return reports.filter(in_arrears(F.col(DPD))).select(
        F.col(CLIENT).alias("client"),
        F.pmod(F.hash(LOAN), F.lit(LOAN_BUCKETS)).alias("slice"),
        F.col(LOAN).alias("loan"),
        F.unix_micros("sent_at").alias("sent"),
        F.col(DPD).alias("days"),
    )
