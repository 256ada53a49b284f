"""Read CSV files as numbered text lines so that rejected lines can be traced back to their source."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from lossbook.sources.workspace import materialize

_BLOCK_KEY = ["file_name", "block_start"]


def read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read a CSV file, directory or glob pattern into ``line_text`` rows. Large files are read in parallel blocks."""
    return spark.read.text(location).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("line_text"),
    )


def read_header(lines: DataFrame) -> str | None:
    """Return the first line of one of the files, or None if all files are empty."""
    first_row = lines.filter(F.col("block_start") == 0).first()
    return first_row.line_text if first_row else None


def with_line_numbers(lines: DataFrame, predicate: Column | None = None) -> DataFrame:
    """Add ``line_no`` and ``line_id`` to the output of ``read_lines``, optionally filtered by ``predicate``.

    Lines are indexed within each block, then shifted by a per-block offset. ``line_id`` is sequential across
    files, ordered by file name. Raises ValueError if the files have different headers.
    """
    indexed = lines.withColumns(
        {"counter": F.monotonically_increasing_id(), "length": F.lit(1)}
    )
    if predicate is not None:
        # Collapse each block's filtered-out lines into one row with null text that preserves their count.
        indexed = (
            indexed.groupBy(
                *_BLOCK_KEY,
                F.when(predicate, F.struct("counter", "line_text")).alias("wanted"),
            )
            .agg(F.min("counter").alias("counter"), F.count("*").alias("length"))
            .select(*_BLOCK_KEY, "wanted.line_text", "counter", "length")
        )
    # The counter depends on how blocks are assigned to tasks, so materialize it to keep both join sides consistent.
    indexed = materialize(indexed, "csv-lines")
    numbered = indexed.join(
        materialize(_compute_block_offsets(indexed), "csv-blocks"), _BLOCK_KEY
    ).select(
        (F.col("counter") + F.col("id_offset")).alias("line_id"),
        "file_name",
        (F.col("counter") + F.col("number_offset")).cast("int").alias("line_no"),
        "line_text",
        "block_start",
    )
    headers = (
        numbered.filter("block_start = 0 AND line_no = 1")
        .groupBy("line_text")
        .agg(F.min("file_name"))
        .take(2)
    )
    if len(headers) > 1:
        raise ValueError(
            f"{' and '.join(name for _, name in headers)} have different headers"
        )
    return numbered.filter(F.isnotnull("line_text")).drop("block_start")


def _compute_block_offsets(indexed: DataFrame) -> DataFrame:
    preceding_blocks = Window.orderBy(*_BLOCK_KEY).rowsBetween(
        Window.unboundedPreceding, -1
    )

    def compute_offset(window: WindowSpec) -> Column:
        return (
            F.coalesce(F.sum("length").over(window), F.lit(0))
            + 1
            - F.col("first_counter")
        )

    return (
        indexed.groupBy(*_BLOCK_KEY)
        .agg(F.sum("length").alias("length"), F.min("counter").alias("first_counter"))
        .select(
            *_BLOCK_KEY,
            compute_offset(preceding_blocks).alias("id_offset"),
            compute_offset(preceding_blocks.partitionBy("file_name")).alias(
                "number_offset"
            ),
        )
    )
