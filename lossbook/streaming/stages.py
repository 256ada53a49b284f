"""Streaming jobs that incrementally update client stages and provisions per stage from the loan feed."""

from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lossbook.functions.credit import (
    expected_loss,
    stage_from_arrears,
    stage_or_performing,
)
from lossbook.functions.numeric import AMOUNT_DECIMAL_TYPE, to_decimal
from lossbook.operators.frames import union_by_name
from lossbook.plans.book import Book
from lossbook.sources.schemas import CLIENT, CLIENT_STAGES, LOAN_FEED
from lossbook.streaming.job import (
    StreamJob,
    build_running_totals_writer,
    build_upsert_writer,
)
from lossbook.streaming.state import (
    prepare_loan_reports,
    preaggregate_batches,
    apply_stateful_transition,
)
from lossbook.streaming.transitions import (
    client_figures,
    provision_moves,
    standing_changes,
)


class _StagingJob(StreamJob):
    """Base job that emits loan count deltas by status for subclasses to aggregate per client.

    A loan's status (client, stage and days past due) depends only on its two latest months, so only those are stored.
    A client's state is one count per status, which stays small even for a dealer with millions of loans.
    """

    feeds = (LOAN_FEED,)

    def first_step(self, messages: DataFrame) -> DataFrame:
        schema = "client long, days int, days_before int, loans long"
        deltas = apply_stateful_transition(
            prepare_loan_reports(messages), ["loan"], standing_changes, schema
        )
        stage = stage_from_arrears(F.col("days"), F.col("days_before"))
        return deltas.select("client", stage.alias("stage"), "days", "loans")


class ClientStages(_StagingJob):
    """Maintain each borrower's worst current stage, maximum days past due and loan count."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        self.client_stages = self._keyed_table(
            "client_stages", CLIENT_STAGES.toDDL(), [CLIENT]
        )

    def writer(self, _: DataFrame, deltas: DataFrame) -> DataStreamWriter:
        schema = "client long, current_stage int, max_dpd int, num_loans long"
        clients = apply_stateful_transition(
            preaggregate_batches(deltas, summed="loans"),
            ["client"],
            client_figures,
            schema,
        )
        return build_upsert_writer(
            clients.toDF(*CLIENT_STAGES.names),
            self.client_stages,
            removed=F.col("num_loans") == 0,
        )

    def result(self) -> DataFrame:
        return self.client_stages.read()


class StageProvisions(_StagingJob):
    """Maintain the client count, exposure and provision per stage, given each client's ``pd``, ``lgd`` and ``ead``.

    Exposures are saved on the first run and streamed into the client state once. Later batches only transfer amounts
    between stages for clients whose stage changed. Amounts are decimals, so the totals have no floating-point drift.
    """

    def __init__(
        self, spark: SparkSession, location: str, exposures: DataFrame
    ) -> None:
        super().__init__(spark, location)
        self.exposures = exposures
        self.book = self._table(
            "book", "client long, exposure struct<pd: double, lgd: double, ead: double>"
        )
        amounts_ddl = (
            f"total_ead {AMOUNT_DECIMAL_TYPE}, total_ecl {AMOUNT_DECIMAL_TYPE}"
        )
        self.totals = self._table(
            "totals", f"stage int, num_clients long, {amounts_ddl}"
        )

    @classmethod
    def for_book(cls, book: Book, location: str) -> Self:
        return cls(book.spark, location, book.exposures())

    def writer(self, _: DataFrame, deltas: DataFrame) -> DataStreamWriter:
        if not self.book.exists():
            self.book.replace(
                self.exposures.selectExpr(
                    f"{CLIENT} AS client", "struct(pd, lgd, ead) AS exposure"
                )
            )
        events = union_by_name(
            [preaggregate_batches(deltas, summed="loans"), self.book.read_as_stream()]
        )
        schema = "stage int, sign int, pd double, lgd double, ead double"
        transfers = apply_stateful_transition(
            events, ["client"], provision_moves, schema
        )
        return build_running_totals_writer(
            transfers.select(*_stage_total_deltas()), self.totals, ["stage"]
        )

    def result(self) -> DataFrame:
        return self.totals.read().withColumns(
            {name: F.col(name).cast("double") for name in ("total_ead", "total_ecl")}
        )


def _stage_total_deltas() -> list[Column]:
    """Return the columns for a client's signed contribution to a stage's totals."""
    stage = stage_or_performing(F.col("stage"))
    sign = F.col("sign")
    return [
        stage.alias("stage"),
        sign.alias("num_clients"),
        to_decimal(sign * F.col("ead")).alias("total_ead"),
        to_decimal(sign * expected_loss(F.col("pd"), stage)).alias("total_ecl"),
    ]
