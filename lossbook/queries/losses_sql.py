"""DuckDB reference SQL for the expected credit loss (ECL) queries."""

from lossbook.queries.book_sql import (
    EXPOSURES,
    RESULT_COLUMNS,
    RESULTS,
    score_band,
    client_stages,
    loss,
)

_ROUNDED_TOTALS = """count(*) AS num_clients, round(sum(ead::DECIMAL(38, 6)))::DOUBLE AS total_ead,
    round(sum(ecl)) AS total_ecl"""

EXPOSURE_VIEW = """
SELECT sk_id_curr, amt_credit AS ead, if(flag_own_realty = 'Y', 0.45, 0.75)::DOUBLE AS lgd,
       round(days_birth / -365, 1) AS age, round(days_employed / -365, 1) + 0 AS years_employed, amt_income_total,
       round((amt_credit / nullif(amt_income_total, 0))::DECIMAL(38, 12), 2)::DOUBLE AS credit_income_ratio
FROM application_train
"""

LGD_DISTRIBUTION = f"""
SELECT collateral, lgd, count(sk_id_curr) AS num_clients,
       count(sk_id_curr) / greatest((SELECT count(*) FROM application_train), 1) AS share,
       coalesce(sum(ead), 0) AS total_ead
FROM (VALUES ('secured', 0.45::DOUBLE), ('unsecured', 0.75::DOUBLE)) t(collateral, lgd)
LEFT JOIN {EXPOSURES} USING (lgd)
GROUP BY collateral, lgd
"""

ECL_RESULTS = f"SELECT {RESULT_COLUMNS} FROM {RESULTS}"

ECL_WITHOUT_PANEL = f"""
SELECT {RESULT_COLUMNS} FROM (SELECT *, pd_stage AS ifrs9_stage, {loss(stage="pd_stage")} AS ecl FROM {EXPOSURES})
"""

ECL_RERUN_AFTER_STOP = f"""
SELECT ifrs9_stage, count(*) AS row_count, count(DISTINCT sk_id_curr) AS distinct_clients, sum(ecl) AS total_ecl
FROM {RESULTS} GROUP BY ALL
"""

REPORT_PORTFOLIO_RISK = f"""
SELECT ifrs9_stage AS stage, {_ROUNDED_TOTALS}, round(100 * avg(pd), 2) AS avg_pd_pct,
       round((100 * avg(lgd))::DECIMAL(18, 9), 2)::DOUBLE AS avg_lgd_pct,
       round(100 * sum(ecl) / nullif(sum(ead), 0), 2) AS ecl_coverage_ratio_pct
FROM {RESULTS} GROUP BY ALL
"""

REPORT_SCORECARD_PERFORMANCE = f"""
SELECT if(ifrs9_stage = 3, 'Default', 'Non-Default') AS client_group, count(*) AS num_clients,
       round(avg(score), 1) AS avg_score, round(min(score), 1) AS min_score, round(max(score), 1) AS max_score,
       round(100 * avg(pd), 2) AS avg_pd_pct
FROM {RESULTS} GROUP BY ALL
"""

REPORT_BOOKING_PROFILE = f"""
SELECT {score_band("score")} AS score_band, ifrs9_stage AS stage, {_ROUNDED_TOTALS} FROM {RESULTS} GROUP BY ALL
"""

PORTFOLIO_TOTALS = f"""
SELECT count(*) AS num_clients, sum(ead) AS total_ead, sum(ecl) AS total_ecl,
       total_ecl / nullif(total_ead, 0) AS coverage, min(pd) AS min_pd, max(pd) AS max_pd,
       min(score) AS min_score, max(score) AS max_score
FROM {RESULTS}
"""

ECL_BY_STAGE = f"""
SELECT stage, coalesce(sum(ecl), 0) AS total_ecl
FROM (VALUES (1), (2), (3)) t(stage) LEFT JOIN {RESULTS} ON ifrs9_stage = stage GROUP BY ALL
"""

ECL_SEGMENT_SUBTOTALS = f"""
SELECT grouped_by,
       if(grouped_by IN ('both', 'income_type'), coalesce(name_income_type, '(missing)'), '(all)') AS income_type,
       if(grouped_by IN ('both', 'stage'), ifrs9_stage, 0) AS stage,
       count(*) AS num_clients, sum(ead) AS total_ead, sum(ecl) AS total_ecl
FROM (SELECT *, unnest(['both', 'income_type', 'stage', 'none']) AS grouped_by FROM {RESULTS}) GROUP BY ALL
"""

ECL_TOP_CLIENTS = f"""
SELECT ifrs9_stage AS stage, (row_number() OVER largest_first)::INT AS ecl_rank, sk_id_curr, ead, ecl,
       sum(ecl) OVER largest_first / nullif(sum(ecl) OVER (PARTITION BY ifrs9_stage), 0) AS cumulative_share
FROM {RESULTS}
WINDOW largest_first AS (PARTITION BY ifrs9_stage ORDER BY round(ecl, 2) DESC, sk_id_curr)
QUALIFY ecl_rank <= 100
"""

STAGING_METHOD_AGREEMENT = f"""
SELECT ifrs9_stage AS dpd_stage, pd_stage, count(*) AS num_clients, sum(target)::BIGINT AS num_defaults,
       sum(ecl) AS ecl_by_dpd, sum({loss(stage="pd_stage")}) AS ecl_by_pd
FROM {RESULTS} GROUP BY ALL
"""

ECL_MOVEMENT = f"""
WITH clients AS (
    SELECT r.*, coalesce(year_ago.current_stage, 1) AS opening_stage
    FROM {RESULTS} r
    LEFT JOIN {client_stages("(FROM pos_cash_balance WHERE months_balance <= -13)")} year_ago USING (sk_id_curr)
)
SELECT opening_stage, ifrs9_stage AS closing_stage, count(*) AS num_clients, sum(ead) AS total_ead,
       sum({loss(stage="opening_stage")}) AS opening_ecl, sum(ecl) AS closing_ecl
FROM clients GROUP BY ALL
"""

ARREARS_TOLERANCE_IMPACT = f"""
WITH tolerant_panel AS (SELECT * REPLACE (sk_dpd_def AS sk_dpd) FROM pos_cash_balance),
clients AS (
    SELECT r.*, coalesce(tolerant.current_stage, 1) AS tolerant_stage
    FROM {RESULTS} r LEFT JOIN {client_stages("tolerant_panel")} tolerant USING (sk_id_curr)
)
SELECT ifrs9_stage AS strict_stage, tolerant_stage, count(*) AS num_clients, sum(ead) AS total_ead,
       sum(ecl) AS strict_ecl, sum({loss(stage="tolerant_stage")}) AS tolerant_ecl
FROM clients GROUP BY ALL
"""
