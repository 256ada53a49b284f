"""Exact medians and quantile bins for columns of any size.

Spark's exact ``percentile`` gathers all distinct values of a column in one task. This module uses histograms to narrow
each target rank to a range with one distinct value or few enough values to sort. All columns and ranks share the
same passes: two for millions of rows, three for hundreds of billions. Only histograms and results are collected to
the driver, and their size is independent of the row count.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossbook.functions.numeric import array_literal
from lossbook.operators.frames import COLUMN_INDEX, unpivot_numeric

MAX_SORTED_VALUES = 1_000_000

# The value range is unknown on the first pass, so the first histogram uses equal-width buckets on a log scale.
_BUCKETS_PER_LOG_UNIT = 64
_BUCKETS_PER_RANGE = 4096


class _ValueRange(NamedTuple):
    """An inclusive range of one column's values, with the number of values in it."""

    column_no: int
    low: float
    high: float
    size: int

    @property
    def varies(self) -> bool:
        return self.low < self.high


class _RankInRange(NamedTuple):
    """The position of a target value, as a 1-based rank within a range."""

    within: _ValueRange
    rank: int


def compute_exact_medians(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, float | None]:
    """Return each column's median (the mean of the two middle values), ignoring nulls; None if it has no values."""
    middle_values = get_values_at_ranks(
        df, columns, lambda count: [(count + 1) // 2, count // 2 + 1]
    )
    return {
        column: pair[0] / 2 + pair[1] / 2 if pair else None
        for column, pair in middle_values.items()
    }


def compute_quantile_edges(
    df: DataFrame, columns: Sequence[str], num_bins: int
) -> dict[str, list[float]]:
    """Return the upper edges of each column's equal-frequency bins, except the last. Ties produce duplicate edges."""
    return get_values_at_ranks(
        df,
        columns,
        lambda count: [
            (i * count + num_bins - 1) // num_bins for i in range(1, num_bins)
        ],
    )


def unpivot_and_bin(
    df: DataFrame, edges: Mapping[str, Sequence[float]], *id_cols: str
) -> DataFrame:
    """Apply ``unpivot_numeric`` and add ``bin``, the number of the column's edges strictly below each value."""
    max_edges = max(1, *map(len, edges.values()))
    padded_edges = [
        [*column_edges, *[math.inf] * (max_edges - len(column_edges))]
        for column_edges in edges.values()
    ]
    return (
        unpivot_numeric(df, list(edges), *id_cols)
        .withColumn(
            "edges",
            array_literal(padded_edges, "array<array<double>>")[F.col(COLUMN_INDEX)],
        )
        .withColumn(
            "bin",
            F.expr(
                " + ".join(f"int(value > edges[{index}])" for index in range(max_edges))
            ),
        )
        .drop("edges")
    )


def get_values_at_ranks(
    df: DataFrame,
    columns: Sequence[str],
    ranks_fn: Callable[[int], Sequence[int]],
    max_sorted: int = MAX_SORTED_VALUES,
) -> dict[str, list[float]]:
    """Return each column's non-null values at the 1-based ranks that ``ranks_fn`` derives from its non-null count."""
    values_df = unpivot_numeric(df, columns).filter(F.isnotnull("value"))
    log_bucket = F.floor(F.log(F.abs("value")) * _BUCKETS_PER_LOG_UNIT)
    positions = [
        _locate_rank(buckets, rank)
        for buckets in _build_histograms(
            values_df, COLUMN_INDEX, F.signum("value"), log_bucket
        )
        for rank in ranks_fn(sum(bucket.size for bucket in buckets))
    ]
    while oversized := sorted(
        {
            bucket
            for bucket, _ in positions
            if bucket.varies and bucket.size > max_sorted
        }
    ):
        sub_bucket = F.width_bucket("value", "low", "high", _BUCKETS_PER_RANGE)
        histograms = dict(
            zip(
                oversized,
                _build_histograms(
                    _filter_to_ranges(values_df, oversized), "range_no", sub_bucket
                ),
                strict=True,
            )
        )
        positions = [
            _locate_rank(histograms.get(bucket, [bucket]), rank)
            for bucket, rank in positions
        ]

    resolved = _collect_values_at_positions(
        values_df, [position for position in positions if position.within.varies]
    )
    return {
        column: [
            resolved.get(position, position.within.low)
            for position in positions
            if position.within.column_no == index
        ]
        for index, column in enumerate(columns)
    }


def _build_histograms(
    values_df: DataFrame, group_col: str, *bucket_exprs: Column
) -> list[list[_ValueRange]]:
    """Return the non-empty buckets for each ``group_col`` value, with groups and buckets in ascending order."""
    bucket_stats = (
        values_df.groupBy(
            F.col(group_col).alias("subject"), COLUMN_INDEX, *bucket_exprs
        )
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.count("*").alias("size"),
        )
        .select("subject", *_ValueRange._fields)
    )
    records = sorted(zip(*bucket_stats.toArrow().to_pydict().values()))
    return [
        [_ValueRange(*record[1:]) for record in group]
        for _, group in groupby(records, key=lambda record: record[0])
    ]


def _locate_rank(buckets: Sequence[_ValueRange], rank: int) -> _RankInRange:
    for bucket in buckets:
        if rank <= bucket.size:
            return _RankInRange(bucket, rank)
        rank -= bucket.size
    raise RuntimeError("The table has changed between two passes over it")


def _filter_to_ranges(values_df: DataFrame, ranges: Sequence[_ValueRange]) -> DataFrame:
    """Keep values that fall in one of ``ranges``, adding the matching range's index as ``range_no``."""
    ranges_by_column = [
        [] for _ in range(1 + max(value_range.column_no for value_range in ranges))
    ]
    for index, value_range in enumerate(ranges):
        ranges_by_column[value_range.column_no].append(
            {"range_no": index, "low": value_range.low, "high": value_range.high}
        )
    range_lookup = array_literal(
        ranges_by_column,
        "array<array<struct<range_no: int, low: double, high: double>>>",
    )
    return values_df.select("*", F.inline(F.get(range_lookup, COLUMN_INDEX))).filter(
        "value BETWEEN low AND high"
    )


def _collect_values_at_positions(
    values_df: DataFrame, positions: Sequence[_RankInRange]
) -> dict[_RankInRange, float]:
    if not positions:
        return {}
    ranges = sorted({position.within for position in positions})
    target_ranks = [
        [rank for bucket, rank in positions if bucket == value_range]
        for value_range in ranges
    ]
    matched_df = (
        _filter_to_ranges(values_df, ranges)
        .groupBy("range_no", "value")
        .count()
        .withColumn(
            "reached",
            F.sum("count").over(Window.partitionBy("range_no").orderBy("value")),
        )
        .withColumn(
            "rank",
            F.explode(
                array_literal(target_ranks, "array<array<bigint>>")[F.col("range_no")]
            ),
        )
        .filter("rank > reached - count AND rank <= reached")
        .select("range_no", "rank", "value")
    )
    return {
        _RankInRange(ranges[range_no], rank): value
        for range_no, rank, value in matched_df.collect()
    }
