"""Stress tests that scale every probability of default (PD) by a multiplier, capped at 1. Stages are unchanged.

Clients are never cross joined with scenarios. With multipliers in ascending order, a client's PD is uncapped for
the first k scenarios and capped for the rest, so k alone determines whether the cap applies in any scenario.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossbook.functions.credit import expected_loss
from lossbook.functions.numeric import array_literal, sql_double
from lossbook.operators.ranking import SHARD, with_running_totals, with_shards
from lossbook.operators.staging import STAGE
from lossbook.sources.schemas import CLIENT
from lossbook.sources.workspace import materialize

# Standard stress test scenarios, mapped to their PD multipliers.
STANDARD_SCENARIOS = {
    "Baseline": 1.0,
    "Mild Stress": 1.5,
    "Moderate Stress": 2.0,
    "Severe Stress": 3.0,
}
REVERSE_STRESS_RISES_PCT = (25, 50, 100, 200)


class Scenario(NamedTuple):
    """An economic scenario and its relative weight."""

    scenario_id: int
    pd_multiplier: float
    likelihood: float


def read_scenarios(stress_scenarios: DataFrame) -> list[Scenario]:
    """Collect the scenarios to the driver. The list is maintained manually and does not grow with the portfolio."""
    rows = stress_scenarios.select(*Scenario._fields).collect()
    if not rows:
        raise ValueError("The scenario list is empty")
    return [Scenario(*row) for row in rows]


def run_stress_test(
    results: DataFrame, scenarios: Mapping[str, float] = STANDARD_SCENARIOS
) -> DataFrame:
    """Compute total ECL and its percentage change for a few named multipliers in a single aggregation."""

    def sum_ecl(multiplier: float) -> Column:
        stressed_pd = F.least(F.col("pd") * multiplier, F.lit(1.0))
        return F.sum(expected_loss(stressed_pd, F.col(STAGE)))

    outcomes = [
        F.struct(
            F.lit(name).alias("scenario"),
            F.lit(float(multiplier)).alias("pd_multiplier"),
            sum_ecl(multiplier).alias("total_ecl"),
            (100 * (F.try_divide(sum_ecl(multiplier), sum_ecl(1.0)) - 1)).alias(
                "ecl_change_pct"
            ),
        )
        for name, multiplier in scenarios.items()
    ]
    return results.agg(F.array(*outcomes).alias("outcomes")).select(
        F.inline("outcomes")
    )


def run_scenario_sweep(results: DataFrame, scenarios: Sequence[Scenario]) -> DataFrame:
    """Compute the ECL and the number of clients with a capped PD for each scenario and stage."""
    scenarios = _sort_by_severity(scenarios)
    buckets = results.groupBy(
        F.col(STAGE).alias("stage"),
        _count_uncapped_scenarios(scenarios).alias("uncapped"),
    ).agg(
        F.count("*").alias("clients"),
        F.sum("ecl").alias("ecl"),
        F.sum(_ecl_at_max_pd()).alias("capped_ecl"),
    )
    scenario_array = array_literal(
        [s._asdict() for s in scenarios],
        "array<struct<scenario_id: bigint, pd_multiplier: double>>",
    )
    is_capped = F.col("place") >= F.col("uncapped")
    total_ecl = F.sum(
        F.when(is_capped, F.col("capped_ecl")).otherwise(
            F.col("ecl") * F.col("scenario.pd_multiplier")
        )
    )
    return (
        buckets.select("*", F.posexplode(scenario_array).alias("place", "scenario"))
        .groupBy("scenario.scenario_id", "stage")
        .agg(
            total_ecl.alias("total_ecl"),
            F.sum(F.when(is_capped, F.col("clients")).otherwise(0)).alias(
                "capped_clients"
            ),
            F.try_divide(total_ecl, F.sum("ecl")).alias("ecl_ratio"),
        )
    )


def compute_scenario_weighted_ecl(
    results: DataFrame, scenarios: Sequence[Scenario]
) -> DataFrame:
    """Return each client's probability-weighted ECL across scenarios, alongside the unstressed ECL."""
    scenarios = _sort_by_severity(scenarios)
    total_weight = sum(s.likelihood for s in scenarios)
    # Entry k holds the weighted sum of the k lowest multipliers, and the total weight of the remaining scenarios.
    slopes = accumulate(
        (s.likelihood * s.pd_multiplier / total_weight for s in scenarios), initial=0.0
    )
    capped_weights = reversed(
        list(
            accumulate(
                (s.likelihood / total_weight for s in reversed(scenarios)), initial=0.0
            )
        )
    )
    slope, capped_weight = (
        array_literal(list(entries), "array<double>")[F.col("uncapped")]
        for entries in (slopes, capped_weights)
    )
    weighted_ecl = expected_loss(F.col("pd") * slope + capped_weight, F.col(STAGE))
    return results.withColumn("uncapped", _count_uncapped_scenarios(scenarios)).select(
        CLIENT, F.col(STAGE).alias("stage"), "ecl", weighted_ecl.alias("weighted_ecl")
    )


def run_reverse_stress_test(
    results: DataFrame, increases_pct: Sequence[int] = REVERSE_STRESS_RISES_PCT
) -> DataFrame:
    """Find the smallest multiplier that increases ECL by each percentage, or null if the cap makes it unreachable.

    ECL is piecewise linear in the multiplier, with a breakpoint at 1 / pd for every distinct pd. Running totals
    give its value at each breakpoint, and the solution lies on the segment ending at the first breakpoint that
    reaches the target. The result is exact and avoids the repeated scans of an iterative search.
    """
    pd = F.col("pd")
    clients = materialize(
        results.filter(pd > 0).select(pd, "ecl", _ecl_at_max_pd().alias("loss")),
        "stress-clients",
    )
    totals_by_pd = (
        with_shards(clients, "pd")
        .groupBy(SHARD, pd)
        .agg(F.sum("ecl").alias("ecl"), F.sum("loss").alias("loss"))
    )
    breakpoints = with_running_totals(totals_by_pd, ["pd"], ["ecl", "loss"])
    capped_loss = F.col("loss_total") - F.col("loss_through")
    slope = F.col("ecl_through")

    def solve_multiplier(increase_pct: int) -> Column:
        target_ecl = F.col("ecl_total") * (1 + increase_pct / 100)
        # The floating-point tolerance lets a target equal to the maximum possible ECL count as reached.
        reaches_target = capped_loss + slope / pd >= target_ecl * (1 - 1e-12)
        multiplier = F.max_by(
            F.try_divide(target_ecl - capped_loss, slope), F.when(reaches_target, pd)
        )
        min_multiplier = F.when(F.zeroifnull(F.max("ecl_total")) <= 0, 1.0).otherwise(
            multiplier
        )
        return F.struct(
            F.lit(increase_pct).alias("ecl_rise_pct"),
            min_multiplier.alias("pd_multiplier"),
        )

    return breakpoints.agg(
        F.array(*map(solve_multiplier, increases_pct)).alias("solutions")
    ).select(F.inline("solutions"))


def _ecl_at_max_pd() -> Column:
    return expected_loss(F.lit(1.0), F.col(STAGE))


def _sort_by_severity(scenarios: Sequence[Scenario]) -> list[Scenario]:
    return sorted(
        scenarios, key=lambda scenario: (scenario.pd_multiplier, scenario.scenario_id)
    )


def _count_uncapped_scenarios(sorted_scenarios: Sequence[Scenario]) -> Column:
    """Count scenarios that keep a row's ``pd`` at or below 1, using a SQL binary search over ascending multipliers."""

    def build_search_expr(low: int, high: int) -> str:
        if low == high:
            return str(low)
        mid = (low + high) // 2
        is_capped = f"pd * {sql_double(sorted_scenarios[mid].pd_multiplier)} > 1"
        return f"if({is_capped}, {build_search_expr(low, mid)}, {build_search_expr(mid + 1, high)})"

    return F.expr(build_search_expr(0, len(sorted_scenarios)))
