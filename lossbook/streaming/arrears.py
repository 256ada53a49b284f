"""Arrears and late-message metrics for the loan feed, over sliding windows of days."""

from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lossbook.functions.credit import in_arrears, in_default
from lossbook.functions.instants import add_days, utc_date
from lossbook.session import session_settings
from lossbook.sources.schemas import DPD, LOAN, LOAN_FEED
from lossbook.streaming.job import StreamJob, build_overwrite_writer
from lossbook.streaming.state import deduplicate_stream

WINDOW_DAYS = 7
METRICS = (
    "num_messages",
    "late_messages",
    "num_loans",
    "loans_over_30",
    "loans_over_90",
)
CHANGELOG_CONFIG_KEY = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)


class ArrearsWindows(StreamJob):
    """Count messages, late messages and distinct loans in seven-day windows that start at every UTC midnight.

    Every metric is an exact distinct count of entities (messages or loans), which streaming aggregations do not
    support. The stream is therefore deduplicated by entity, metric and window before counting.
    """

    feeds = (LOAN_FEED,)

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        metrics_ddl = ", ".join(f"{metric} long" for metric in METRICS)
        self.windows = self._table(
            "arrears_windows", f"window_start date, {metrics_ddl}"
        )

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        # The state store is sorted by key and a batch's messages share dates, so a date prefix improves locality.
        deduplicated = deduplicate_stream(
            _explode_metric_entities(messages), ["last_start", "figure", "subject"]
        )
        window_starts = F.sequence(
            F.date_sub("last_start", F.col("windows") - 1), F.col("last_start")
        )
        counts = [
            F.count_if(F.col("figure") == index).alias(metric)
            for index, metric in enumerate(METRICS)
        ]
        by_window = deduplicated.withColumn(
            "window_start", F.explode(window_starts)
        ).groupBy("window_start")
        return build_overwrite_writer(by_window.agg(*counts), self.windows)

    def result(self) -> DataFrame:
        return self.windows.read()

    def _start(
        self, writer: DataStreamWriter, checkpoint: str, trigger: dict[str, Any]
    ) -> StreamingQuery:
        """Start the query with changelog checkpointing disabled, unless the session enables it.

        This job stores several keys per message, and every restart would replay a changelog one key at a time.
        """
        with session_settings(
            self.spark,
            {CHANGELOG_CONFIG_KEY: self.spark.conf.get(CHANGELOG_CONFIG_KEY, "false")},
        ):
            return super()._start(writer, checkpoint, trigger)


def _explode_metric_entities(messages: DataFrame) -> DataFrame:
    """Explode each message into the entity IDs to count for each metric.

    A row covers ``windows`` consecutive windows, the last of which starts at ``last_start``. A message always falls
    in the same seven windows, so one row covers them all. A loan needs one row per window.
    """
    message_id = F.col("message_id")
    loan_id = F.col(LOAN)
    dpd = F.col(DPD)
    specs: dict[str, tuple[Column, int]] = {
        "num_messages": (message_id, WINDOW_DAYS),
        "late_messages": (
            F.when(F.col("received_at") > add_days(F.col("sent_at"), 1), message_id),
            WINDOW_DAYS,
        ),
        "num_loans": (loan_id, 1),
        "loans_over_30": (F.when(in_arrears(dpd), loan_id), 1),
        "loans_over_90": (F.when(in_default(dpd), loan_id), 1),
    }
    structs = [
        F.struct(
            specs[name][0].alias("subject"), F.lit(specs[name][1]).alias("windows")
        )
        for name in METRICS
    ]
    return (
        messages.withColumn("day", utc_date(F.col("sent_at")))
        .select("day", F.posexplode(F.array(*structs)).alias("figure", "offer"))
        .select("day", "figure", "offer.*")
        .filter(F.isnotnull("subject"))
        .withColumn(
            "back", F.explode(F.sequence(F.lit(0), WINDOW_DAYS - F.col("windows")))
        )
        .select(
            "figure",
            "subject",
            F.date_sub("day", F.col("back")).alias("last_start"),
            "windows",
        )
    )
