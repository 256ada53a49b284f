"""An interpretable weight of evidence (WoE) scorecard that a credit officer can apply by hand.

Each feature is binned so that risk is monotonic across its bins. A logistic regression on the WoE values then
assigns integer points to each bin, and a client's score is their sum. Spark aggregates class counts per fine bin;
only those counts, a few thousand rows at most, are collected to the driver for merging.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lossbook.functions.numeric import array_sum, bin_number, array_literal, sigmoid
from lossbook.models.logistic import FitRequest, fit_logistic
from lossbook.operators.evidence import NULL_BIN, SMOOTHING, count_classes_by_bin
from lossbook.operators.features import Features
from lossbook.operators.frames import create_local_df
from lossbook.operators.quantiles import compute_quantile_edges
from lossbook.session import run_concurrently
from lossbook.sources.schemas import CATEGORY_INPUTS, NUMERIC_INPUTS

FINE_BINS = 20
MIN_BIN_SHARE = 0.05
MIN_INFORMATION_VALUE = 0.02
# Levels below this frequency have unreliable default rates, so they are binned with unknown levels.
MIN_LEVEL_SHARE = 0.001

# A positive days_employed value is a sentinel for unemployed clients, not an actual tenure.
TENURE, NO_JOB = "days_employed", "no job"

# Score scaling: 600 points correspond to good:bad odds of 50:1, and the odds double every 40 points.
ANCHOR_POINTS = 600
ANCHOR_ODDS = 50
POINTS_TO_DOUBLE_ODDS = 40

_POINTS_PER_LOG_ODDS = POINTS_TO_DOUBLE_ODDS / math.log(2)
_POINTS_AT_EVEN_ODDS = ANCHOR_POINTS - _POINTS_PER_LOG_ODDS * math.log(ANCHOR_ODDS)


class Bin(NamedTuple):
    """Class counts for a bin. ``members`` holds its category levels or the upper bounds of its fine bins."""

    members: tuple
    goods: int
    bads: int

    def joined(self, other: "Bin") -> "Bin":
        """Return this bin merged with the next one."""
        return Bin(
            self.members + other.members,
            self.goods + other.goods,
            self.bads + other.bads,
        )

    @property
    def size(self) -> int:
        return self.goods + self.bads

    @property
    def odds(self) -> float:
        return (self.goods + SMOOTHING) / (self.bads + SMOOTHING)


@dataclass(frozen=True)
class Characteristic:
    """A binned scorecard feature. The first bin holds nulls and rare or unknown levels; the rest are ordered.

    Job tenure has an extra trailing bin for unemployed clients, which is exempt from that ordering.
    """

    name: str
    is_numeric: bool
    bins: Sequence[Bin]
    points: Sequence[int] = ()

    @classmethod
    def from_fine_bins(
        cls,
        name: str,
        is_numeric: bool,
        missing: Bin,
        bins: Sequence[Bin],
        *special: Bin,
    ) -> Self:
        """Merge fine bins into monotonic bins, choosing the direction with the higher information value."""
        min_size = MIN_BIN_SHARE * sum(b.size for b in (missing, *bins, *special))
        candidates = [
            cls(
                name,
                is_numeric,
                [missing, *_merge_monotonic_bins(bins, sign, min_size), *special],
            )
            for sign in (1, -1)
        ]
        return max(candidates, key=cls.information_value)

    def weights(self) -> list[float]:
        """Return each bin's WoE. Bins below the minimum size get a neutral WoE of 0."""
        goods, bads = self._class_sizes()
        min_size = MIN_BIN_SHARE * (goods + bads)
        return [
            math.log(b.odds * bads / goods) if b.size >= min_size else 0.0
            for b in self.bins
        ]

    def information_value(self) -> float:
        """Return the information value (IV), which measures how well the bins separate goods from bads."""
        goods, bads = self._class_sizes()
        return sum(
            (b.goods / goods - b.bads / bads) * woe
            for b, woe in zip(self.bins, self.weights())
        )

    def labels(self) -> list[str]:
        """Return a human-readable label for each bin."""
        if not self.is_numeric:
            return [
                "missing, rare or unknown",
                *[" | ".join(b.members) for b in self.bins[1:]],
            ]
        edges = [-math.inf, *self._edges(), 0.0 if self.name == TENURE else math.inf]
        ranges = [f"over {low} up to {high}" for low, high in zip(edges, edges[1:])]
        return (
            ["missing", *ranges, NO_JOB]
            if self.name == TENURE
            else ["missing", *ranges]
        )

    def look_up(self, bin_values: Sequence[float]) -> Column:
        """Return an expression that maps each row to its bin's entry in ``bin_values``."""
        if self.name == TENURE:
            index_exprs = [
                F.when(_is_unemployed(), len(self.bins) - 1),
                bin_number(self.name, self._edges()) + 1,
            ]
        elif self.is_numeric:
            index_exprs = [bin_number(self.name, self._edges()) + 1]
        else:
            index_exprs = [
                F.when(F.col(self.name).isin(*b.members), i)
                for i, b in enumerate(self.bins)
                if i
            ]
        return F.get(
            array_literal(bin_values, "array<double>"),
            F.coalesce(*index_exprs, F.lit(NULL_BIN)),
        )

    def _edges(self) -> list[float]:
        return [b.members[-1] for b in self.bins[1 : -2 if self.name == TENURE else -1]]

    def _class_sizes(self) -> tuple[int, int]:
        goods = sum(b.goods for b in self.bins)
        bads = sum(b.bads for b in self.bins)
        if not goods or not bads:
            raise ValueError(
                "Cannot build a scorecard: the training clients lack an outcome class"
            )
        return goods, bads


@dataclass(frozen=True)
class WoeScorecard:
    """An additive scorecard of base points plus points per characteristic. Higher scores mean lower risk."""

    base_points: int
    characteristics: Sequence[Characteristic]

    @classmethod
    def train(cls, train_df: DataFrame) -> Self:
        """Bin the features, drop those with low information value, and fit the points.

        A feature whose coefficient reverses the sign of its WoE is redundant with other features. It is dropped
        and the model refitted, so that every characteristic's points are consistent with its observed risk.
        """
        numeric, categorical = run_concurrently(
            train_df.sparkSession,
            lambda: _numeric_characteristics(train_df),
            lambda: _category_characteristics(train_df),
        )
        selected = [
            c
            for c in (*numeric, *categorical)
            if c.information_value() >= MIN_INFORMATION_VALUE
        ]
        while selected:
            woe_features = Features({c.name: c.look_up(c.weights()) for c in selected})
            (fit,) = fit_logistic(
                train_df, woe_features, F.lit(0), [FitRequest([0], balanced=False)]
            )
            intercept, slopes = fit.unscaled()
            if max(slopes) < 0:
                scaled = [
                    replace(
                        c,
                        points=[
                            round(-_POINTS_PER_LOG_ODDS * slope * woe)
                            for woe in c.weights()
                        ],
                    )
                    for c, slope in zip(selected, slopes)
                ]
                return cls(
                    round(_POINTS_AT_EVEN_ODDS - _POINTS_PER_LOG_ODDS * intercept),
                    scaled,
                )
            selected = [c for c, slope in zip(selected, slopes) if slope < 0]
        raise ValueError(
            "Cannot build a scorecard: no input says anything about default"
        )

    def score(self, applications_df: DataFrame) -> DataFrame:
        """Add ``points``, the implied ``pd``, and ``main_reason``, the feature with the largest points deduction."""
        max_score = self.base_points + sum(max(c.points) for c in self.characteristics)
        deductions = [
            c.look_up([max(c.points) - points for points in c.points])
            for c in self.characteristics
        ]
        names = array_literal([c.name for c in self.characteristics], "array<string>")
        points_lost = F.col("points_lost")
        max_lost = F.array_max("points_lost")
        return (
            applications_df.withColumn("points_lost", F.array(*deductions))
            .withColumn("points", (max_score - array_sum(points_lost)).cast("int"))
            .withColumn(
                "pd",
                sigmoid(
                    (_POINTS_AT_EVEN_ODDS - F.col("points")) / _POINTS_PER_LOG_ODDS
                ),
            )
            .withColumn(
                "main_reason",
                F.when(
                    max_lost > 0, names[F.array_position(points_lost, max_lost) - 1]
                ),
            )
            .drop("points_lost")
        )

    def points_table(self, spark: SparkSession) -> DataFrame:
        """Return the scorecard as a table: a base points row followed by one row per bin."""
        rows = [("(base)", 0, "every client", None, None, None, self.base_points)]
        for c in self.characteristics:
            bin_details = enumerate(zip(c.labels(), c.bins, c.weights(), c.points))
            rows += [
                (c.name, i, label, b.goods, b.bads, woe, points)
                for i, (label, b, woe, points) in bin_details
            ]
        schema = "feature string, bin int, bin_label string, goods long, bads long, woe double, points int"
        return create_local_df(spark, rows, schema)


def _merge_monotonic_bins(
    fine_bins: Sequence[Bin], sign: int, min_size: float
) -> list[Bin]:
    """Merge adjacent bins until all reach ``min_size`` and the odds are strictly monotonic in direction ``sign``."""
    merged: list[Bin] = []
    for position, current in enumerate(fine_bins, start=1):
        while merged and (
            merged[-1].size < min_size
            or sign * current.odds <= sign * merged[-1].odds
            or (position == len(fine_bins) and current.size < min_size)
        ):
            current = merged.pop().joined(current)
        merged.append(current)
    return merged


def _is_unemployed() -> Column:
    return F.col(TENURE) > 0


def _numeric_characteristics(train_df: DataFrame) -> list[Characteristic]:
    df = train_df.withColumns(
        {
            TENURE: F.when(~_is_unemployed(), F.col(TENURE)),
            NO_JOB: F.when(_is_unemployed(), 1),
        }
    )
    counts_df = count_classes_by_bin(
        df, compute_quantile_edges(df, NUMERIC_INPUTS, FINE_BINS) | {NO_JOB: []}
    )
    fine_bins = _collect_bins(counts_df.withColumnRenamed("max_value", "member"))
    _, (unemployed,) = fine_bins.pop(NO_JOB, (None, [Bin((), 0, 0)]))
    if TENURE in fine_bins:
        nulls, ranges = fine_bins[TENURE]
        fine_bins[TENURE] = (
            Bin((), nulls.goods - unemployed.goods, nulls.bads - unemployed.bads),
            ranges,
            unemployed,
        )
    return [
        Characteristic.from_fine_bins(name, True, *bins)
        for name, bins in fine_bins.items()
    ]


def _category_characteristics(train_df: DataFrame) -> list[Characteristic]:
    is_frequent = F.col("goods") + F.col("bads") >= MIN_LEVEL_SHARE * train_df.count()
    counts_df = (
        train_df.unpivot("target", list(CATEGORY_INPUTS), "feature", "level")
        .groupBy("feature", "level")
        .agg(
            F.count_if(F.col("target") == 0).alias("goods"),
            F.count_if(F.col("target") == 1).alias("bads"),
        )
        .groupBy("feature", F.when(is_frequent, F.col("level")).alias("member"))
        .agg(F.sum("goods").alias("goods"), F.sum("bads").alias("bads"))
    )
    return [
        Characteristic.from_fine_bins(
            name, False, missing, sorted(bins, key=lambda b: b.odds)
        )
        for name, (missing, bins) in _collect_bins(counts_df).items()
    ]


def _collect_bins(counts_df: DataFrame) -> dict[str, tuple]:
    """Map each feature with non-null values to its null bin and its remaining bins, sorted by member."""
    rows = counts_df.collect()
    null_bins = {
        row.feature: Bin((), row.goods, row.bads) for row in rows if row.member is None
    }
    bins_by_feature: dict[str, tuple[Bin, list[Bin]]] = {}
    for row in sorted(
        (row for row in rows if row.member is not None),
        key=lambda row: (row.feature, row.member),
    ):
        _, bins = bins_by_feature.setdefault(
            row.feature, (null_bins.get(row.feature, Bin((), 0, 0)), [])
        )
        bins.append(Bin((row.member,), row.goods, row.bads))
    return bins_by_feature
