"""Exact row numbers and running totals over windows too large for one task.

A window over a whole table, or over a few large groups, runs in only one task per group. This module
range-partitions the rows into shards, sorts each shard independently and offsets it by the totals of the
preceding shards. Shard assignment depends only on a row's values, so task retries are deterministic.
"""

import math
from collections import Counter
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lossbook.functions.numeric import array_literal
from lossbook.operators.skew import get_parallelism

SHARD = "shard"
MAX_SHARDS = 20_000

_SHARDS_PER_TASK = 8
_SAMPLE_ROWS_PER_SHARD = 100


def with_shards(
    df: DataFrame, column: str, tie_breaker: str | None = None
) -> DataFrame:
    """Add a ``shard`` id that splits a non-null numeric column into ranges with roughly equal row counts.

    With a ``tie_breaker``, a value frequent enough to span several ranges is split into that many shards by the
    tie-breaker column. ``column`` must then be exactly representable as a double.
    """
    if not tie_breaker:
        return _with_range_index(
            df, column, *_estimate_range_edges(df, [column]), SHARD
        )
    edges, tie_edges = _estimate_range_edges(df, [column, tie_breaker])
    edge_counts = Counter(edges)
    starts = sorted({*edges, *[math.nextafter(edge, math.inf) for edge in edges]})
    num_subshards = F.get(
        array_literal([0, *[edge_counts[start] for start in starts]], "array<int>"),
        F.col("major").cast("int"),
    )
    subshard = F.floor(F.col("minor") * num_subshards / (len(tie_edges) + 1))
    bucketed_df = _with_range_index(
        _with_range_index(df, column, starts, "major"), tie_breaker, tie_edges, "minor"
    )
    return bucketed_df.withColumn(
        SHARD, F.col("major") * MAX_SHARDS + F.coalesce(subshard, F.lit(0))
    ).drop("major", "minor")


def with_running_totals(
    sharded_df: DataFrame,
    order_cols: Sequence[str],
    amount_cols: Sequence[str],
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add running totals by ``order_cols`` within non-null groups. ``shard`` must be non-decreasing in that order.

    Three columns are added per amount: ``<amount>_through`` (running total including the current row),
    ``<amount>_total`` (group total) and ``<amount>_previous`` (previous row's amount, null for the first row).
    """
    shard_keys = [*groups, SHARD]
    across_shards = Window.partitionBy(*groups).orderBy(SHARD)
    all_shards = across_shards.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_shards = across_shards.rowsBetween(Window.unboundedPreceding, -1)
    within_shard = Window.partitionBy(*shard_keys).orderBy(*order_cols)
    running_window = within_shard.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    shard_aggs, offset_cols, output_cols = [], [], {}
    for amount in amount_cols:
        last_col = f"{amount}_last"
        start_col = f"{amount}_start"
        previous_col = f"{amount}_previous"
        shard_aggs += [
            F.sum(amount).alias(amount),
            F.max_by(amount, F.struct(*order_cols)).alias(last_col),
        ]
        offset_cols += [
            F.sum(amount).over(all_shards).alias(f"{amount}_total"),
            F.coalesce(F.sum(amount).over(preceding_shards), F.lit(0)).alias(start_col),
            F.lag(last_col).over(across_shards).alias(previous_col),
        ]
        output_cols[f"{amount}_through"] = F.col(start_col) + F.sum(amount).over(
            running_window
        )
        output_cols[previous_col] = F.coalesce(
            F.lag(amount).over(within_shard), F.col(previous_col)
        )

    offsets_df = (
        sharded_df.groupBy(*shard_keys)
        .agg(*shard_aggs)
        .select(*shard_keys, *offset_cols)
    )
    # Hint the join because the planner's size estimates cannot identify the smaller side.
    joined_df = sharded_df.join(offsets_df.hint("shuffle_hash"), shard_keys)
    return joined_df.withColumns(output_cols).drop(
        SHARD, *[f"{amount}_start" for amount in amount_cols]
    )


def with_positions(
    df: DataFrame,
    column: str,
    tie_breaker: str | None = None,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group, and the ``group_size``. The sort key must be unique."""
    order_cols = [column, tie_breaker] if tie_breaker else [column]
    sharded_df = with_shards(df, column, tie_breaker).withColumn("one", F.lit(1))
    numbered_df = with_running_totals(sharded_df, order_cols, ["one"], groups).drop(
        "one", "one_previous"
    )
    return numbered_df.withColumnsRenamed(
        {"one_through": "position", "one_total": "group_size"}
    )


def _estimate_range_edges(df: DataFrame, columns: Sequence[str]) -> list[list[float]]:
    """Estimate each column's quantiles from a bounded sample. They affect only shard balance, not results."""
    num_shards = min(get_parallelism(df.sparkSession) * _SHARDS_PER_TASK, MAX_SHARDS)
    sample_size = num_shards * _SAMPLE_ROWS_PER_SHARD
    sample_df = df.select(*columns).sample(
        sample_size / max(df.count(), sample_size), seed=0
    )
    fractions = array_literal(
        [index / num_shards for index in range(1, num_shards)], "array<double>"
    )
    sketches = [
        F.percentile_approx(F.col(column).cast("double"), fractions, 4 * num_shards)
        for column in columns
    ]
    return [edges or [] for edges in sample_df.agg(*sketches).first()]


def _with_range_index(
    df: DataFrame, column: str, edges: Sequence[float], output_col: str
) -> DataFrame:
    splits = [-math.inf, *sorted(set(edges) or {0.0}), math.inf]
    bucketed_df = Bucketizer(
        splits=splits, inputCol=column, outputCol=output_col
    ).transform(df)
    # Make the index non-nullable so that a join on it does not recompute it in an inferred null filter.
    return bucketed_df.withColumn(
        output_col, F.coalesce(F.col(output_col).cast("long"), F.lit(0))
    )
