"""DuckDB reference SQL for the stress test queries."""

from lossbook.queries.book_sql import RESULTS, loss

_STRESSED_ECL = loss("least(pd * pd_multiplier, 1)")

STRESS_TEST = f"""
SELECT scenario, pd_multiplier::DOUBLE AS pd_multiplier, sum({_STRESSED_ECL}) AS total_ecl,
       100 * (total_ecl / nullif(sum(ecl), 0) - 1) AS ecl_change_pct
FROM {RESULTS},
     (VALUES ('Baseline', 1), ('Mild Stress', 1.5), ('Moderate Stress', 2), ('Severe Stress', 3))
         t(scenario, pd_multiplier)
GROUP BY scenario, t.pd_multiplier
"""

STRESS_SCENARIO_SWEEP = f"""
SELECT scenario_id, ifrs9_stage AS stage, sum({_STRESSED_ECL}) AS total_ecl,
       count(*) FILTER (pd * pd_multiplier > 1) AS capped_clients, total_ecl / nullif(sum(ecl), 0) AS ecl_ratio
FROM {RESULTS}, stress_scenarios GROUP BY scenario_id, ifrs9_stage
"""

SCENARIO_WEIGHTED_ECL = f"""
SELECT sk_id_curr, ifrs9_stage AS stage, ecl, sum(likelihood * {_STRESSED_ECL}) / sum(likelihood) AS weighted_ecl
FROM {RESULTS}, stress_scenarios GROUP BY ALL
"""

# Bisection on log(multiplier). An unchanged upper bound means that no multiplier reaches the target ECL.
REVERSE_STRESS_TEST = f"""
WITH RECURSIVE clients AS MATERIALIZED (SELECT pd, lgd, ead, ecl, ifrs9_stage FROM {RESULTS}),
search(ecl_rise_pct, step, low, high) AS (
    SELECT unnest([25, 50, 100, 200]), 0, 0::DOUBLE, 700::DOUBLE
    UNION ALL
    SELECT ecl_rise_pct, step + 1, if(enough, low, (low + high) / 2), if(enough, (low + high) / 2, high)
    FROM (
        SELECT ecl_rise_pct, step, low, high,
               sum({loss("least(pd * exp((low + high) / 2), 1)")}) >= sum(ecl) * (1 + ecl_rise_pct / 100) AS enough
        FROM search, clients WHERE step < 60 GROUP BY ecl_rise_pct, step, low, high
    )
)
SELECT ecl_rise_pct, CASE WHEN high < 700 THEN exp(high) END AS pd_multiplier FROM search WHERE step = 60
"""
