"""DuckDB reference SQL for the payment-history queries."""

from lossbook.queries.book_sql import DEFAULT_RATE_PCT, STAGED, client_stages

_LOAN_MONTHS = "(SELECT sk_id_prev, months_balance, max(sk_dpd) AS days FROM pos_cash_balance GROUP BY ALL)"
_LOANS = """(
    SELECT sk_id_prev, min(months_balance) AS cohort, max(months_balance) AS last_month,
           min(months_balance) FILTER (sk_dpd > 90) AS default_month
    FROM pos_cash_balance GROUP BY ALL
)"""

LOAN_MONTH_STAGING = f"FROM {STAGED}"

CLIENT_CURRENT_STAGE = f"FROM {client_stages('pos_cash_balance')}"

STAGE_DISTRIBUTION = f"""
SELECT coalesce(current_stage, 1) AS stage, count(*) AS num_clients, count(*) / sum(count(*)) OVER () AS share,
       count(*) FILTER (sk_id_curr NOT IN (SELECT sk_id_curr FROM pos_cash_balance)) AS without_history
FROM application_train LEFT JOIN ({CLIENT_CURRENT_STAGE}) USING (sk_id_curr)
GROUP BY 1
"""

STAGE_MIX_BY_MONTH = f"""
WITH visible AS (
    FROM {STAGED}
    JOIN (SELECT DISTINCT months_balance AS as_of_month FROM pos_cash_balance) ON months_balance <= as_of_month
    QUALIFY months_balance = max(months_balance) OVER (PARTITION BY as_of_month, sk_id_prev)
), clients AS (SELECT as_of_month, sk_id_curr, max(ifrs9_stage) AS stage FROM visible GROUP BY ALL)
SELECT as_of_month, stage, count(*) AS num_clients, count(*) / sum(count(*)) OVER (PARTITION BY as_of_month) AS share
FROM clients GROUP BY as_of_month, stage
"""

VINTAGE_ANALYSIS = f"""
SELECT cohort, months_balance - cohort AS mob, count(DISTINCT sk_id_prev) AS total_loans,
       count(*) FILTER (sk_dpd > 90) AS default_count, {DEFAULT_RATE_PCT} AS default_rate_pct
FROM pos_cash_balance
JOIN (SELECT sk_id_prev, min(months_balance) AS cohort FROM pos_cash_balance GROUP BY sk_id_prev, sk_id_curr)
    USING (sk_id_prev)
GROUP BY 1, 2
"""

VINTAGE_CUMULATIVE = f"""
WITH loans AS {_LOANS},
cells AS (SELECT DISTINCT cohort, months_balance - cohort AS mob FROM pos_cash_balance JOIN loans USING (sk_id_prev))
SELECT cohort, mob, count(*) AS cohort_loans, count(*) FILTER (default_month - cohort <= mob) AS cumulative_defaults,
       cumulative_defaults / cohort_loans AS cumulative_default_rate
FROM cells JOIN loans USING (cohort) GROUP BY cohort, mob
"""

STAGE_TRANSITIONS = f"""
WITH months AS (SELECT sk_id_prev, months_balance, max(ifrs9_stage) AS stage FROM {STAGED} GROUP BY ALL),
moves AS (
    SELECT a.sk_id_prev, a.stage AS from_stage, b.stage AS to_stage
    FROM months a JOIN months b ON a.sk_id_prev = b.sk_id_prev AND b.months_balance = a.months_balance + 1
), cells AS (SELECT (1 + n // 3)::INT AS from_stage, (1 + n % 3)::INT AS to_stage FROM range(9) t(n))
SELECT from_stage, to_stage, count(sk_id_prev) AS transitions,
       count(sk_id_prev) / nullif(sum(count(sk_id_prev)) OVER (PARTITION BY from_stage), 0) AS probability
FROM cells LEFT JOIN moves USING (from_stage, to_stage) GROUP BY from_stage, to_stage
"""

LIFETIME_PD_TERM_STRUCTURE = f"""
WITH RECURSIVE matrix AS MATERIALIZED (
    SELECT from_stage, to_stage,
           coalesce(CASE WHEN from_stage < 3 THEN probability END, (from_stage = to_stage)::DOUBLE) AS chance
    FROM ({STAGE_TRANSITIONS})
), walk(start_stage, horizon_months, stage, mass) AS (
    SELECT s, 0, s, 1::DOUBLE FROM (VALUES (1), (2)) t(s)
    UNION ALL
    SELECT start_stage, horizon_months + 1, to_stage, sum(mass * chance)
    FROM walk JOIN matrix ON stage = from_stage WHERE horizon_months < 60 GROUP BY ALL
)
SELECT start_stage, horizon_months, mass AS cumulative_pd FROM walk WHERE stage = 3
"""

STAGE_BACKTEST = f"""
WITH months AS (SELECT sk_id_prev, months_balance, max(ifrs9_stage) AS stage FROM {STAGED} GROUP BY ALL),
outcomes AS (
    SELECT *, EXISTS (
        FROM pos_cash_balance later
        WHERE later.sk_id_prev = m.sk_id_prev AND later.months_balance - m.months_balance BETWEEN 1 AND 12
          AND later.sk_dpd > 90
    ) AS defaulted, NOT EXISTS (
        FROM pos_cash_balance later
        WHERE later.sk_id_prev = m.sk_id_prev AND later.months_balance - m.months_balance >= 12
    ) AS ended
    FROM months m WHERE stage < 3 AND months_balance + 12 <= (SELECT max(months_balance) FROM pos_cash_balance)
)
SELECT months_balance, stage, count(*) AS num_loans, count(*) FILTER (defaulted) AS num_defaults,
       count(*) FILTER (ended AND NOT defaulted) AS num_exits, num_defaults / num_loans AS default_rate
FROM outcomes GROUP BY months_balance, stage
"""

ROLL_RATES = f"""
WITH months AS (
    SELECT *, max(months_balance) OVER (PARTITION BY sk_id_prev) AS last_month,
           CASE WHEN days > 90 THEN 'over 90' WHEN days > 60 THEN '61-90' WHEN days > 30 THEN '31-60'
                WHEN days > 0 THEN '1-30' WHEN days <= 0 THEN 'current' ELSE 'unknown' END AS bucket
    FROM {_LOAN_MONTHS}
), rolls AS (
    SELECT a.months_balance, a.bucket AS from_bucket,
           coalesce(b.bucket, if(a.months_balance < a.last_month, 'gap', 'ended')) AS to_bucket, count(*) AS num_loans
    FROM months a LEFT JOIN months b ON a.sk_id_prev = b.sk_id_prev AND b.months_balance = a.months_balance + 1
    WHERE a.months_balance < (SELECT max(months_balance) FROM pos_cash_balance) GROUP BY ALL
)
SELECT *, num_loans / sum(num_loans) OVER (PARTITION BY months_balance, from_bucket) AS roll_rate FROM rolls
"""

DEFAULT_SPELLS = f"""
WITH months AS (
    SELECT *, count(*) FILTER (days IS NULL OR days <= 90) OVER (PARTITION BY sk_id_prev ORDER BY months_balance)
              AS sound_months
    FROM {_LOAN_MONTHS}
), spells AS (
    SELECT sk_id_prev, min(months_balance) AS start_month, max(months_balance) AS end_month,
           count(*)::INT AS months_in_default, max(days) AS peak_dpd
    FROM months WHERE days > 90 GROUP BY sk_id_prev, sound_months
)
SELECT sk_id_prev, (rank() OVER (PARTITION BY sk_id_prev ORDER BY start_month))::INT AS spell_no,
       start_month, end_month, months_in_default, peak_dpd,
       (SELECT min(months_balance) FROM months m WHERE m.sk_id_prev = s.sk_id_prev AND months_balance > end_month)
           AS cure_month
FROM spells s
"""

CURE_RATES = f"""
WITH known AS (FROM pos_cash_balance WHERE sk_dpd IS NOT NULL),
spells AS ({DEFAULT_SPELLS.replace("pos_cash_balance", "known")}),
lengths AS (
    SELECT s.months_in_default,
           (SELECT count(*) FROM spells longer WHERE longer.months_in_default >= s.months_in_default) AS at_risk,
           count(s.cure_month) AS cures, count(again.spell_no) AS relapses
    FROM spells s LEFT JOIN spells again ON again.sk_id_prev = s.sk_id_prev AND again.spell_no = s.spell_no + 1
    GROUP BY s.months_in_default
)
SELECT *, cures / at_risk AS cure_rate FROM lengths
"""

DEFAULT_SURVIVAL_CURVE = f"""
WITH exits AS (SELECT coalesce(default_month, last_month) - cohort AS mob, default_month FROM {_LOANS}),
steps AS (
    SELECT mob, (SELECT count(*) FROM exits later WHERE later.mob >= e.mob) AS at_risk,
           count(default_month) AS defaults, count(*) - count(default_month) AS censored
    FROM exits e GROUP BY mob
)
SELECT *, defaults / at_risk AS hazard, 1 - product(1 - defaults / at_risk) OVER (ORDER BY mob) AS cumulative_pd
FROM steps
"""

BEHAVIOURAL_FEATURES = """
WITH months AS (
    SELECT sk_id_curr, sk_id_prev, months_balance, greatest(coalesce(max(sk_dpd), 0), 0) AS days
    FROM pos_cash_balance GROUP BY ALL
), late AS (
    SELECT DISTINCT sk_id_curr, months_balance,
           months_balance - dense_rank() OVER (PARTITION BY sk_id_curr ORDER BY months_balance) AS run
    FROM months WHERE days > 0
), runs AS (
    SELECT sk_id_curr, max(length) AS longest FROM (SELECT sk_id_curr, run, count(*) AS length FROM late GROUP BY ALL)
    GROUP BY ALL
)
SELECT sk_id_curr, count(DISTINCT sk_id_prev) AS num_loans, count(days) AS loan_months,
       avg((days > 0)::INT) AS late_share, max(days) AS max_dpd,
       max(days) FILTER (months_balance >= -12) AS max_dpd_12m, max(months_balance) AS last_month,
       max(months_balance) FILTER (days > 0) AS last_late_month, coalesce(max(longest), 0)::INT AS longest_late_run
FROM application_train LEFT JOIN months USING (sk_id_curr) LEFT JOIN runs USING (sk_id_curr)
GROUP BY sk_id_curr
"""
