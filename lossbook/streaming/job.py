"""Base class and helpers for streaming jobs: query startup, checkpointing and output writers."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from typing import Any, ClassVar, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from lossbook.plans.book import Book
from lossbook.session import session_settings
from lossbook.sources.tables import KeyedTable, Table
from lossbook.sources.workspace import is_local_mode

# State grows with the feed, so store it off-heap in RocksDB and checkpoint only each batch's changes.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Otherwise every job start preallocates 4 MB of local disk per state partition, regardless of its size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

_POLL_INTERVAL_SECONDS = 1


class StreamJob(ABC):
    """Base class for a streaming job that stores its tables and checkpoints under ``location``."""

    feeds: ClassVar[Sequence[StructType]]

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark, self.location = spark, location

    @classmethod
    def for_book(cls, book: Book, location: str) -> Self:
        """Create the job with any inputs it needs from a loan book, such as scorecards."""
        return cls(book.spark, location)

    def first_step(self, *streams: DataFrame) -> DataFrame | None:
        """Return an optional intermediate stream for ``writer``.

        It runs as a separate query because Spark allows only one arbitrary stateful operator per query.
        """
        return None

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the job's writer from one stream per feed, followed by the ``first_step`` output, if any."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def run(
        self, *streams: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start or resume the job on streams from any source, and return its queries once they terminate.

        By default, the job stops after processing all available data. If ``every`` sets a trigger interval, such as
        '1 hour', it runs until one of its queries stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        queries = []
        with ExitStack() as stack:

            def start_query(writer: DataStreamWriter, checkpoint: str) -> None:
                queries.append(self._start(writer, checkpoint, trigger))
                stack.callback(queries[-1].stop)
                if not every:
                    queries[-1].awaitTermination()

            if (staging_df := self.first_step(*streams)) is not None:
                staging_dir = f"{self.location}/handover"
                start_query(
                    staging_df.writeStream.format("parquet").option(
                        "path", staging_dir
                    ),
                    "first-step-progress",
                )
                streams = (
                    *streams,
                    self.spark.readStream.schema(staging_df.schema).parquet(
                        staging_dir
                    ),
                )
            start_query(self.writer(*streams), "progress")
            while not any(
                query.awaitTermination(_POLL_INTERVAL_SECONDS) for query in queries
            ):
                pass
        return queries

    def watch(self, *input_dirs: str, every: str | None = None) -> list[StreamingQuery]:
        """Call ``run`` with one Parquet source directory per feed."""
        sources = zip(self.feeds, input_dirs, strict=True)
        return self.run(
            *[
                self.spark.readStream.schema(schema).parquet(path)
                for schema, path in sources
            ],
            every=every,
        )

    def _start(
        self, writer: DataStreamWriter, checkpoint: str, trigger: dict[str, Any]
    ) -> StreamingQuery:
        """Start a query with defaults for any unset state store settings. Spark fixes them on the first run."""
        settings = get_state_store_config(self.spark)
        defaults = {
            name: value
            for name, value in settings.items()
            if self.spark.conf.get(name, None) is None
        }
        with session_settings(self.spark, defaults):
            return (
                writer.option("checkpointLocation", f"{self.location}/{checkpoint}")
                .trigger(**trigger)
                .start()
            )

    def _table(self, name: str, schema_ddl: str) -> Table:
        return Table(
            self.spark, f"{self.location}/{name}", StructType.fromDDL(schema_ddl)
        )

    def _keyed_table(
        self, name: str, schema_ddl: str, key_cols: Sequence[str]
    ) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.location}/{name}",
            StructType.fromDDL(schema_ddl),
            key_cols,
        )


def get_state_store_config(spark: SparkSession) -> dict[str, str]:
    """Return the state store settings, with one state partition per core in local mode.

    A cluster keeps Spark's default partition count because some executors may not have registered yet.
    """
    if not is_local_mode(spark):
        return STATE_STORE_CONFIG
    return STATE_STORE_CONFIG | {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }


def build_overwrite_writer(aggregated: DataFrame, table: Table) -> DataStreamWriter:
    """Build a writer that overwrites ``table`` with the complete output of a small aggregation after each batch."""
    writer = aggregated.writeStream.outputMode("complete")
    return writer.foreachBatch(
        lambda df, batch_id: table.for_batch(batch_id).replace(df)
    )


def build_upsert_writer(
    changes: DataFrame, table: KeyedTable, removed: Column | None = None
) -> DataStreamWriter:
    """Build a writer that upserts each batch into ``table`` without reading the table."""
    return changes.writeStream.foreachBatch(
        lambda df, batch_id: table.for_batch(batch_id).upsert(df, removed)
    )


def build_running_totals_writer(
    deltas: DataFrame,
    table: Table,
    key_cols: Sequence[str],
    finalise: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataStreamWriter:
    """Build a writer that adds signed deltas to a small totals table, dropping rows whose first total reaches 0."""
    sum_cols = [name for name in deltas.columns if name not in key_cols]

    def update_totals(df: DataFrame, batch_id: int) -> None:
        grouped = table.read().select(*df.columns).union(df).groupBy(*key_cols)
        totals = grouped.agg(*[F.sum(name).alias(name) for name in sum_cols]).filter(
            F.col(sum_cols[0]) != 0
        )
        table.for_batch(batch_id).replace(finalise(totals))

    return deltas.writeStream.foreachBatch(update_totals)
