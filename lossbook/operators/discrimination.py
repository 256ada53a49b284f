"""Discrimination metrics: how well PDs rank defaulters (bads, ``target`` 1) above other clients (goods).

All exact metrics are derived from one table of class counts and running totals per distinct PD.
Ties are aggregated to one row before the shuffle, and no pairwise comparison of clients is needed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossbook.functions.credit import score_points, segment_label
from lossbook.functions.metrics import TICKS_PER_UNIT, auc_grade, gini, pd_ticks
from lossbook.functions.numeric import array_literal
from lossbook.operators.frames import MAX_MERGED_PARTITIONS, explode_named_values
from lossbook.operators.ranking import SHARD, with_running_totals

NORMAL_QUANTILE_95 = 1.96

# With 1e10 possible ticks, this shard width bounds both the shards per group and the rows per shard.
_TICKS_PER_SHARD = 10**7

_SKETCH_POINTS = 2_000
_SKETCH_ACCURACY = 20_000


def cumulative_score_counts(
    scored: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count ``goods`` and ``bads`` per group and distinct PD ``tick``, with running totals in ascending PD order."""
    counts = scored.groupBy(*group_cols, pd_ticks(F.col("pd")).alias("tick")).agg(
        F.sum(1 - F.col("target")).alias("goods"), F.sum("target").alias("bads")
    )
    sharded = counts.withColumn(
        SHARD, F.expr(f"coalesce(tick div {_TICKS_PER_SHARD}, -1)")
    )
    return with_running_totals(sharded, ["tick"], ["goods", "bads"], group_cols)


def auc_gini(scored: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ROC AUC, Gini coefficient and grade; null if a class is absent."""
    summary = (
        cumulative_score_counts(scored, group_cols)
        .groupBy(*group_cols)
        .agg(*_class_sizes(), _auc().alias("auc"))
    )
    return summary.withColumns(
        {"gini": gini(F.col("auc")), "grade": auc_grade(F.col("auc"))}
    )


def compute_auc_confidence_interval(
    scored: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the AUC, its standard error and 95% confidence interval; null if a class has fewer than two clients.

    The standard error follows DeLong, DeLong and Clarke-Pearson (1988), using the variance of the clients'
    placement values relative to the other class. It needs no resampling and is deterministic.
    """

    def variance_of_mean(label: str, other: str) -> Column:
        n = F.sum(label).cast("double")
        placement = F.try_divide(_count_ranked_below(other), F.col(f"{other}_total"))
        mean, mean_square = (
            F.try_divide(F.sum(F.col(label) * placement**power), n) for power in (1, 2)
        )
        return F.try_divide(F.abs(mean_square - mean * mean), n - 1)

    se = F.sqrt(variance_of_mean("bads", "goods") + variance_of_mean("goods", "bads"))
    summary = (
        cumulative_score_counts(scored, group_cols)
        .groupBy(*group_cols)
        .agg(_auc().alias("auc"), se.alias("std_error"))
    )
    has_se = F.isnotnull("std_error")
    auc = F.col("auc")
    margin = NORMAL_QUANTILE_95 * F.col("std_error")
    return summary.withColumns(
        {
            "auc": F.when(has_se, auc),
            "auc_low": F.when(has_se, F.greatest(auc - margin, F.lit(0.0))),
            "auc_high": F.when(has_se, F.least(auc + margin, F.lit(1.0))),
        }
    )


def compute_discrimination_by_segment(
    scored: DataFrame, segment_cols: Sequence[str]
) -> DataFrame:
    """Compute the AUC, Kolmogorov-Smirnov statistic and good/bad mean score gap for each value of each column."""
    group_cols = ["segment_column", "segment"]
    segments = {column: segment_label(F.col(column)) for column in segment_cols}
    score = score_points(F.col("tick") / TICKS_PER_UNIT)
    good_cdf, bad_cdf = (
        F.try_divide(f"{label}_through", f"{label}_total")
        for label in ("goods", "bads")
    )
    good_score, bad_score = (
        F.try_divide(F.sum(F.col(label) * score), F.sum(label))
        for label in ("goods", "bads")
    )
    return (
        cumulative_score_counts(
            scored.select("pd", "target", explode_named_values(segments, *group_cols)),
            group_cols,
        )
        .groupBy(*group_cols)
        .agg(
            *_class_sizes(),
            _auc().alias("auc"),
            F.max(F.abs(good_cdf - bad_cdf)).alias("ks"),
            (good_score - bad_score).alias("score_gap"),
        )
    )


def compute_roc_points(scored: DataFrame) -> DataFrame:
    """Compute the exact ROC curve starting at (0, 0), dropping intermediate points between two equal steps."""
    goods, bads = F.col("goods"), F.col("bads")
    is_max_pd = F.col("goods_through") + F.col("bads_through") == F.col(
        "goods_total"
    ) + F.col("bads_total")
    is_same_step = goods.eqNullSafe(F.col("goods_previous")) & bads.eqNullSafe(
        F.col("bads_previous")
    )

    def make_point(
        false_positives: Column, true_positives: Column, threshold: Column
    ) -> Column:
        return F.struct(
            false_positives.alias("false_positives"),
            true_positives.alias("true_positives"),
            threshold.alias("threshold"),
        )

    origin = make_point(F.lit(0), F.lit(0), F.lit(None).cast("double"))
    point = make_point(
        F.col("goods_total") - F.col("goods_through") + goods,
        F.col("bads_total") - F.col("bads_through") + bads,
        F.col("tick") / TICKS_PER_UNIT,
    )
    return (
        cumulative_score_counts(scored)
        .filter(is_max_pd | ~is_same_step)
        .select(
            "goods_total",
            "bads_total",
            F.inline(
                F.when(is_max_pd, F.array(origin, point)).otherwise(F.array(point))
            ),
        )
        .withColumns(
            {
                "fpr": F.try_divide("false_positives", "goods_total"),
                "tpr": F.try_divide("true_positives", "bads_total"),
            }
        )
        .drop("goods_total", "bads_total")
    )


def compute_approx_roc_curve(
    scored: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Approximate the AUC and the true positive rate at each 1% step of false positive rate, without a global sort.

    A single pass sketches each class as 2,000 equally weighted quantiles, from which the curve is interpolated.
    The error is at most 0.0003 at any point of a class's CDF, and at most twice that for the AUC.
    """
    percentiles = array_literal(
        [(i + 0.5) / _SKETCH_POINTS for i in range(_SKETCH_POINTS)], "array<double>"
    )
    sketch = F.percentile_approx(pd_ticks(F.col("pd")), percentiles, _SKETCH_ACCURACY)
    desc_window = Window.partitionBy(*group_cols).orderBy(F.desc("tick"))
    full_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    goods = F.col("goods")
    bads = F.col("bads")
    x = F.col("x")
    y = F.col("y")
    auc = F.try_divide(
        F.sum(goods * (y - bads / 2)).over(full_window), F.max(x * y).over(full_window)
    )
    roc_steps = (
        scored.coalesce(MAX_MERGED_PARTITIONS)
        .groupBy(*group_cols, "target")
        .agg(sketch.alias("ticks"))
        .select(*group_cols, "target", F.explode("ticks").alias("tick"))
        .groupBy(*group_cols, "tick")
        .agg(F.sum(1 - F.col("target")).alias("goods"), F.sum("target").alias("bads"))
        .withColumns(
            {"x": F.sum(goods).over(desc_window), "y": F.sum(bads).over(desc_window)}
        )
        .withColumn("auc", auc)
    )
    grid_x = F.col("fpr_pct") * (_SKETCH_POINTS // 100)
    grid_y = F.when(x <= grid_x, y).when(
        x - goods <= grid_x, y - bads * F.try_divide(x - grid_x, goods)
    )
    return (
        roc_steps.withColumn("fpr_pct", F.explode(F.sequence(F.lit(0), F.lit(100))))
        .groupBy(*group_cols, "fpr_pct")
        .agg(
            F.max(F.when(F.isnotnull("auc"), grid_y / _SKETCH_POINTS)).alias("tpr"),
            F.max("auc").alias("auc"),
        )
    )


def _class_sizes() -> list[Column]:
    return [
        (F.sum("goods") + F.sum("bads")).alias("num_clients"),
        F.sum("bads").alias("num_defaults"),
    ]


def _count_ranked_below(label: str) -> Column:
    """Count the clients in a class with a lower PD than the current row. Ties count as half."""
    return F.col(f"{label}_through") - F.col(label) / 2


def _auc() -> Column:
    # Reading both class sizes from the running totals lets the two plan branches share one scan and shuffle.
    num_pairs = F.max("bads_total").cast("double") * F.max("goods_total")
    return F.try_divide(F.sum(F.col("bads") * _count_ranked_below("goods")), num_pairs)
