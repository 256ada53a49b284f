"""Streaming jobs that score incoming applications and monitor score drift."""

from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from lossbook.functions.instants import utc_date
from lossbook.functions.metrics import bin_counts, pd_bin, psi, psi_status
from lossbook.operators.exposure import median_credit, with_exposure
from lossbook.operators.provisions import with_provisions
from lossbook.operators.scorecards import Scorecards
from lossbook.operators.stability import count_by_pd_bin
from lossbook.plans.book import Book
from lossbook.sources.schemas import APPLICATION_FEED, CLIENT
from lossbook.streaming.job import StreamJob, build_overwrite_writer
from lossbook.streaming.state import deduplicate_stream


class DecisionLog(StreamJob):
    """Logs one row per application message with its probability of default, IFRS 9 stage and expected credit loss.

    Amendments are logged as separate rows. ``fallback_credit`` is the exposure used when the amount is missing.
    """

    feeds = (APPLICATION_FEED,)

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        scorecards: Scorecards,
        fallback_credit: float | None,
    ) -> None:
        super().__init__(spark, location)
        self.scorecards = scorecards
        self.fallback_credit = fallback_credit
        self.log_location = f"{location}/decisions"
        self.log_schema = StructType.fromDDL(
            f"message_id long, {CLIENT} long, sent_at timestamp, pd double, score double, ifrs9_stage int, "
            "lgd double, ead double, ecl double"
        )

    @classmethod
    def for_book(cls, book: Book, location: str) -> Self:
        return cls(
            book.spark, location, book.scorecards(), median_credit(book.applications())
        )

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        decisions = with_provisions(
            with_exposure(self.scorecards.score(messages), self.fallback_credit), None
        )
        deduplicated = deduplicate_stream(
            decisions.select(*self.log_schema.names), ["message_id"]
        )
        return deduplicated.writeStream.format("parquet").option(
            "path", self.log_location
        )

    def result(self) -> DataFrame:
        return self.spark.read.schema(self.log_schema).parquet(self.log_location)


class DriftMonitor(StreamJob):
    """Tracks the monthly population stability index (PSI) of application scores against baseline bin counts."""

    feeds = (APPLICATION_FEED,)

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        scorecards: Scorecards,
        baseline: Sequence[int],
    ) -> None:
        super().__init__(spark, location)
        self.scorecards = scorecards
        self.baseline = list(baseline)
        self.months = self._table(
            "monthly_drift",
            "month_start date, num_messages long, avg_pd double, psi double, psi_status string",
        )

    @classmethod
    def for_book(cls, book: Book, location: str) -> Self:
        scorecards = book.scorecards()
        return cls(
            book.spark,
            location,
            scorecards,
            count_by_pd_bin(scorecards.score(book.applications())),
        )

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        month = F.trunc(utc_date(F.col("sent_at")), "month")
        scored = self.scorecards.score(messages).select(
            "message_id", month.alias("month_start"), "pd"
        )
        num_bins = len(self.baseline)
        monthly_metrics = (
            deduplicate_stream(scored, ["message_id"])
            .withColumn("bin", pd_bin("pd", num_bins))
            .groupBy("month_start")
            .agg(
                F.count("*").alias("num_messages"),
                F.avg("pd").alias("avg_pd"),
                bin_counts(F.col("bin"), num_bins).alias("counts"),
            )
            .withColumn("psi", psi(F.lit(self.baseline), F.col("counts")))
            .withColumn("psi_status", psi_status(F.col("psi")))
        )
        return build_overwrite_writer(monthly_metrics, self.months)

    def result(self) -> DataFrame:
        return self.months.read()
