"""Calibration metrics and recalibration methods for predicted default probabilities."""

from collections.abc import Callable, Sequence

import numpy as np
import pandas
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lossbook.functions.metrics import BRIER_LIMIT, TICKS_PER_UNIT, pd_ticks
from lossbook.functions.numeric import sigmoid
from lossbook.operators.ranking import with_positions
from lossbook.operators.skew import salted_left_join
from lossbook.sources.schemas import CLIENT
from lossbook.sources.workspace import materialize

# Bin resolution and clipping limit for log-odds. Beyond the limit, a probability is exactly 0 or 1 as a double.
_BINS_PER_LOG_ODDS = 1024
_LOG_ODDS_LIMIT = 1_000.0

# Shard width in PD ticks at each merge level. Shards are pooled independently; the last width covers all ticks.
_SHARD_TICKS = (10**7, 32 * 10**7, 1024 * 10**7)


def brier_score(scored_df: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Compute the Brier score (mean squared error), mean PD and observed default rate for each group."""
    brier = F.avg((F.col("pd") - F.col("target")) ** 2)
    return scored_df.groupBy(*groups).agg(
        F.count("*").alias("num_clients"),
        brier.alias("brier"),
        (brier < BRIER_LIMIT).alias("acceptable"),
        F.avg("pd").alias("avg_pd"),
        F.avg("target").alias("default_rate"),
    )


def calibration_deciles(scored_df: DataFrame) -> DataFrame:
    """Compute predicted and observed default rates by PD decile, riskiest first. Ties are broken by client ID."""
    clients_df = scored_df.select(
        CLIENT, "target", (-pd_ticks(F.col("pd"))).alias("safety")
    )
    pd = -F.col("safety") / TICKS_PER_UNIT
    defaults = F.sum("num_defaults")
    return (
        with_positions(clients_df, "safety", tie_breaker=CLIENT)
        .groupBy(F.expr("int(1 + 10 * (position - 1) div group_size)").alias("decile"))
        .agg(
            F.count("*").alias("num_clients"),
            F.sum("target").alias("num_defaults"),
            F.min(pd).alias("min_pd"),
            F.max(pd).alias("max_pd"),
            F.avg(pd).alias("avg_pd"),
            F.avg("target").alias("default_rate"),
        )
        .withColumn(
            "captured_share",
            F.try_divide(
                defaults.over(Window.orderBy("decile")),
                defaults.over(Window.partitionBy()),
            ),
        )
    )


def pd_histogram(scored_df: DataFrame, bins: int = 50) -> DataFrame:
    """Compute a PD density histogram for each target class, using equal-width bins over that class's range."""
    low = F.col("low")
    high = F.col("high")
    bin_index = F.col("bin")
    width = (high - low) / bins
    padding = F.when(F.min("pd") == F.max("pd"), 0.5).otherwise(0.0)
    ranges_df = scored_df.groupBy("target").agg(
        (F.min("pd") - padding).alias("low"),
        (F.max("pd") + padding).alias("high"),
        (padding > 0).alias("all_equal"),
        F.count("*").alias("class_size"),
    )
    assigned_bin = F.when(F.col("all_equal"), bins // 2).otherwise(
        F.floor((F.col("pd") - low) / (high - low) * bins)
    )
    # The target is binary, so the broadcast table has at most two rows.
    counts_df = (
        scored_df.join(F.broadcast(ranges_df), "target")
        .groupBy(
            "target",
            "low",
            "high",
            "class_size",
            F.least(assigned_bin, F.lit(bins - 1)).alias("bin"),
        )
        .count()
        .groupBy("target", "low", "high", "class_size")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias("counts")
        )
    )
    n_clients = F.coalesce(F.try_element_at("counts", bin_index.cast("long")), F.lit(0))
    return counts_df.withColumn(
        "bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
    ).select(
        "target",
        "bin",
        (low + bin_index * width).alias("lower_edge"),
        F.when(bin_index == bins - 1, high)
        .otherwise(low + (bin_index + 1) * width)
        .alias("upper_edge"),
        n_clients.alias("num_clients"),
        F.try_divide(n_clients, F.col("class_size") * width).alias("density"),
    )


def level_calibration(clients_df: DataFrame) -> DataFrame:
    """Compute the odds multiplier that matches each ``segment``'s mean PD to its observed default rate.

    A single pass aggregates each segment's ``log_odds`` into narrow bins with a mean and variance. These approximate
    the mean PD under any shift to about ten digits, so the bisection search never rescans the input.
    """

    def solve_odds_factor(bins: pandas.DataFrame) -> pandas.DataFrame:
        n_clients = bins["clients"].sum()
        default_rate = bins["defaults"].sum() / n_clients
        weights, means, variances = (
            bins[name].to_numpy() for name in ("clients", "centre", "variance")
        )
        low = -2 * _LOG_ODDS_LIMIT
        high = 2 * _LOG_ODDS_LIMIT
        for _ in range(60):
            shift = (low + high) / 2
            pd = np.exp(-np.logaddexp(0, -(means + shift)))
            mean_pd = (
                weights
                @ (pd + variances / 2 * pd * (1 - pd) * (1 - 2 * pd))
                / n_clients
            )
            low, high = (shift, high) if mean_pd < default_rate else (low, shift)
        factor = np.exp(shift) if 0 < default_rate < 1 else None
        return pandas.DataFrame(
            [
                (
                    bins["segment"].iloc[0],
                    n_clients,
                    default_rate,
                    bins["pd"].sum() / n_clients,
                    factor,
                )
            ]
        )

    output_schema = "segment string, num_clients long, default_rate double, avg_pd double, odds_factor double"
    log_odds = F.greatest(
        F.least("log_odds", F.lit(_LOG_ODDS_LIMIT)), F.lit(-_LOG_ODDS_LIMIT)
    )
    return (
        clients_df.groupBy(
            "segment", F.floor(log_odds * _BINS_PER_LOG_ODDS).alias("bin")
        )
        .agg(
            F.count("*").alias("clients"),
            F.sum("target").alias("defaults"),
            F.sum(sigmoid(log_odds)).alias("pd"),
            F.avg(log_odds).alias("centre"),
            F.var_pop(log_odds).alias("variance"),
        )
        .groupBy("segment")
        .applyInPandas(solve_odds_factor, output_schema)
    )


def monotone_calibration(scored_df: DataFrame) -> DataFrame:
    """Add ``calibrated_pd``, the isotonic regression of ``target`` on ``pd``.

    Adjacent scores with non-increasing default rates are pooled. The result is independent of pooling order, so
    narrow shards are pooled first and their blocks are merged in progressively wider shards. Blocks in a shard have
    distinct rates, and n clients can form at most about n ** (2/3) distinct fractions, so each level reduces its
    input. The block rates are joined back to the clients; nothing is collected to the driver.
    """
    df = scored_df.withColumn("tick", pd_ticks(F.col("pd"))).withColumn(
        "pd", F.col("tick") / TICKS_PER_UNIT
    )
    ticks_df = df.groupBy("tick").agg(
        F.count("*").alias("clients"), F.sum("target").alias("defaults")
    )
    blocks_df = ticks_df = materialize(ticks_df.dropna(), "score-counts")
    for width in _SHARD_TICKS:
        blocks_df = blocks_df.groupBy(
            F.expr(f"tick div {width}").alias("shard")
        ).applyInArrow(_make_pava_function(), ticks_df.schema)

    # Replicate each block's start row to every shard it overlaps, so rates can be forward-filled within a shard.
    width = _SHARD_TICKS[0]
    block_end = F.lead("tick", default=TICKS_PER_UNIT + 1).over(Window.orderBy("tick"))
    spanned_shards = F.explode(
        F.expr(f"sequence(tick div {width}, (block_end - 1) div {width})")
    ).alias("shard")
    rate = (F.col("defaults") / F.col("clients")).alias("rate")
    block_starts_df = blocks_df.withColumn("block_end", block_end).select(
        "tick", spanned_shards, rate
    )
    unfilled_df = ticks_df.selectExpr(
        "tick", f"tick div {width} AS shard", "double(NULL) AS rate"
    )
    filled_rate = F.last("rate", ignorenulls=True).over(
        Window.partitionBy("shard").orderBy("tick", F.isnull("rate"))
    )
    rates_df = (
        block_starts_df.union(unfilled_df)
        .withColumn("calibrated_pd", filled_rate)
        .where(F.isnull("rate"))
    )
    return salted_left_join(
        df, rates_df.select("tick", "calibrated_pd"), "tick", CLIENT
    ).drop("tick")


def _make_pava_function() -> Callable[[pa.Table], pa.Table]:
    """Build the per-shard pool-adjacent-violators (PAVA) function as a closure, so executors receive it by value."""

    def pool_adjacent_violators(shard: pa.Table) -> pa.Table:
        shard = shard.select(["tick", "clients", "defaults"]).sort_by("tick")
        blocks = []
        for tick, n_clients, n_defaults in zip(*shard.to_pydict().values()):
            while blocks and blocks[-1][2] * n_clients >= n_defaults * blocks[-1][1]:
                tick, prev_clients, prev_defaults = blocks.pop()
                n_clients = n_clients + prev_clients
                n_defaults = n_defaults + prev_defaults
            blocks.append((tick, n_clients, n_defaults))
        return pa.table(list(zip(*blocks)), shard.schema)

    return pool_adjacent_violators
