"""Streaming jobs that incrementally update the loan-month and vintage tables from the loan feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lossbook.operators.feeds import get_latest_versions
from lossbook.operators.vintage import with_default_rate
from lossbook.sources.schemas import LOAN_FEED, LOAN_MONTH_KEY, LOAN_MONTHS
from lossbook.streaming.job import (
    StreamJob,
    build_running_totals_writer,
    build_upsert_writer,
)
from lossbook.streaming.state import (
    prepare_loan_reports,
    apply_stateful_transition,
    deduplicate_stream,
)
from lossbook.streaming.transitions import vintage_changes

_VINTAGE_CELL_SCHEMA = "cohort int, mob int, total_loans long, default_count long"


class PanelIngest(StreamJob):
    """Maintain the latest message and the distinct message count for each loan and month.

    The latest versions are held in the state store, so a batch emits and writes only the loan months it affects.
    """

    feeds = (LOAN_FEED,)

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        schema = (
            f"{LOAN_MONTHS.toDDL()}, message_id long, sent_at timestamp, versions long"
        )
        self.loan_months = self._keyed_table("loan_months", schema, LOAN_MONTH_KEY)

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        deduplicated = deduplicate_stream(messages.drop("received_at"), ["message_id"])
        latest_versions = get_latest_versions(
            deduplicated, LOAN_MONTH_KEY, F.count("*").alias("versions")
        )
        return build_upsert_writer(latest_versions, self.loan_months).outputMode(
            "update"
        )

    def result(self) -> DataFrame:
        return self.loan_months.read()


class VintageTable(StreamJob):
    """Maintain loan and default counts by cohort and months on book.

    The state store holds each loan's latest report per month. A batch retracts its loans' previous contributions and
    adds their current ones. This also moves a loan to an earlier cohort when its first month arrives late.
    """

    feeds = (LOAN_FEED,)

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        self.vintage = self._table(
            "vintage", f"{_VINTAGE_CELL_SCHEMA}, default_rate_pct double"
        )

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        deltas = apply_stateful_transition(
            prepare_loan_reports(messages),
            ["loan"],
            vintage_changes,
            _VINTAGE_CELL_SCHEMA,
        )
        return build_running_totals_writer(
            deltas, self.vintage, ["cohort", "mob"], with_default_rate
        )

    def result(self) -> DataFrame:
        return self.vintage.read()
