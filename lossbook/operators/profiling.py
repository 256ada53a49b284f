"""Descriptive statistics of the input tables, for portfolio exploration and checks before model training."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossbook.functions.credit import in_default
from lossbook.functions.numeric import array_literal, varies
from lossbook.operators.frames import (
    COLUMN_INDEX,
    MAX_MERGED_PARTITIONS,
    column_name_from_index,
    unpivot_numeric,
    union_by_name,
)
from lossbook.operators.quantiles import compute_exact_medians
from lossbook.sources.schemas import CLIENT, DPD, LOAN, MONTH

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# The quantile sketch's relative rank error is at most 1 / accuracy.
_SKETCH_ACCURACY = 10_000
# 2 ** 15 registers give distinct counts a standard error of about 0.6%.
_SKETCH_BITS = 15


def profile_sources(applications: DataFrame, panel: DataFrame) -> DataFrame:
    """Return row, column and client counts for both source tables, plus their client overlap and the default rate."""
    client_stats = (
        union_by_name(
            [
                applications.select(CLIENT, "target", F.lit(1).alias("applied")),
                panel.select(CLIENT),
            ]
        )
        .groupBy(CLIENT)
        .agg(
            F.count("applied").alias("applications"),
            F.count_if(F.isnull("applied")).alias("reports"),
            F.count("target").alias("outcomes"),
            F.sum("target").alias("defaults"),
        )
    )

    def build_profile(
        table_name: str, df: DataFrame, count_col: str, default_rate: Column
    ) -> Column:
        return F.struct(
            F.lit(table_name).alias("table_name"),
            F.coalesce(F.sum(count_col), F.lit(0)).alias("row_count"),
            F.lit(len(df.columns)).alias("column_count"),
            F.count_if(F.col(count_col) > 0).alias("distinct_clients"),
            F.count_if(F.least("applications", "reports") > 0).alias("shared_clients"),
            default_rate.alias("default_rate"),
        )

    profiles = F.array(
        build_profile(
            "application_train",
            applications,
            "applications",
            F.try_divide(F.sum("defaults"), F.sum("outcomes")),
        ),
        build_profile("pos_cash_balance", panel, "reports", F.lit(None).cast("double")),
    )
    return client_stats.agg(profiles.alias("profiles")).select(F.inline("profiles"))


def profile_inputs(applications: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each feature's null count, exact distinct count, min, max, mean, population stddev and exact median."""
    medians = array_literal(
        list(compute_exact_medians(applications, features).values()), "array<double>"
    )
    return (
        unpivot_numeric(applications, features)
        .groupBy(COLUMN_INDEX)
        .agg(
            column_name_from_index(features).alias("feature"),
            F.count_if(F.isnull("value")).alias("null_count"),
            F.count_distinct("value").alias("distinct_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.avg("value").alias("mean_value"),
            F.stddev_pop("value").alias("std_value"),
            medians[F.col(COLUMN_INDEX)].alias("median_value"),
        )
        .drop(COLUMN_INDEX)
    )


def approx_quantiles(
    applications: DataFrame,
    features: Sequence[str],
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Estimate feature percentiles in one pass. Each is an observed value with a rank error of at most 0.01%."""
    sketch = F.percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], _SKETCH_ACCURACY
    )
    return (
        unpivot_numeric(applications.coalesce(MAX_MERGED_PARTITIONS), features)
        .groupBy(COLUMN_INDEX)
        .agg(
            column_name_from_index(features).alias("feature"),
            F.count("value").alias("num_values"),
            sketch.alias("quantiles"),
        )
        .select(
            "*", F.posexplode(F.lit(list(percentiles))).alias("place", "percentile")
        )
        .select(
            "feature",
            "percentile",
            "num_values",
            F.col("quantiles")[F.col("place")].alias("quantile_value"),
        )
    )


def compute_pairwise_correlation(
    applications: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute each column pair's Pearson correlation over pairwise-complete rows; null if either is constant in them.

    Each task pre-aggregates its rows to one set of moments per pair, so only the moments are shuffled.
    """
    pairs = list(combinations(sorted(columns), 2))
    stack_args = ", ".join(
        f"{index}, double(`{a}`), double(`{b}`)" for index, (a, b) in enumerate(pairs)
    )
    pair_names = array_literal(pairs, "array<array<string>>")[F.col("pair")]
    denominator = F.when(
        varies("x") & varies("y"),
        F.sqrt(F.regr_sxx("y", "x")) * F.sqrt(F.regr_syy("y", "x")),
    )
    return (
        applications.selectExpr(f"stack({len(pairs)}, {stack_args}) AS (pair, x, y)")
        .selectExpr(
            "pair", "if(y IS NULL, NULL, x) AS x", "if(x IS NULL, NULL, y) AS y"
        )
        .groupBy("pair")
        .agg(
            F.regr_count("y", "x").alias("num_pairs"),
            F.try_divide(F.regr_sxy("y", "x"), denominator).alias("correlation"),
        )
        .select(
            pair_names[0].alias("feature_a"),
            pair_names[1].alias("feature_b"),
            "num_pairs",
            "correlation",
        )
    )


def estimate_active_portfolio(panel: DataFrame, trailing_months: int = 12) -> DataFrame:
    """Estimate distinct loans and clients per month, and distinct and defaulted clients over a trailing window.

    Monthly HyperLogLog sketches are built in one pass. Trailing counts merge the sketches instead of rescanning rows.
    """
    by_month = panel.coalesce(MAX_MERGED_PARTITIONS).groupBy(
        F.col(MONTH).alias("reported")
    )
    monthly_sketches = by_month.agg(
        F.count("*").alias("reports"),
        F.hll_sketch_agg(LOAN, _SKETCH_BITS).alias("loans"),
        F.hll_sketch_agg(CLIENT, _SKETCH_BITS).alias("clients"),
        F.hll_sketch_agg(
            F.when(in_default(F.col(DPD)), F.col(CLIENT)), _SKETCH_BITS
        ).alias("defaulted"),
    )

    def get_current_month_value(metric: Column) -> Column:
        return F.max(F.when(F.col("reported") == F.col(MONTH), metric))

    return (
        monthly_sketches.withColumn(
            MONTH,
            F.explode(
                F.sequence("reported", F.col("reported") + (trailing_months - 1))
            ),
        )
        .groupBy(MONTH)
        .agg(
            get_current_month_value(F.col("reports")).alias("row_count"),
            get_current_month_value(F.hll_sketch_estimate("loans")).alias(
                "active_loans"
            ),
            get_current_month_value(F.hll_sketch_estimate("clients")).alias(
                "active_clients"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("clients")).alias(
                f"clients_{trailing_months}m"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("defaulted")).alias(
                f"defaulted_clients_{trailing_months}m"
            ),
        )
        .filter(F.col("row_count").isNotNull())
    )
