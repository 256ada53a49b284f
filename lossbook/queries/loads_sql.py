"""DuckDB reference SQL for the datamart and profiling queries."""

from lossbook.queries.history_sql import (
    CLIENT_CURRENT_STAGE,
    LOAN_MONTH_STAGING,
    VINTAGE_ANALYSIS,
)

BUILD_DATAMART = f"""
SELECT 'v_ifrs9_staging' AS relation_name, count(*) AS row_count, sum(ifrs9_stage)::DOUBLE AS control_total
FROM ({LOAN_MONTH_STAGING})
UNION ALL SELECT 'v_client_current_stage', count(*), sum(current_stage) FROM ({CLIENT_CURRENT_STAGE})
UNION ALL SELECT 'v_vintage_analysis', count(*), sum(default_count) FROM ({VINTAGE_ANALYSIS})
UNION ALL SELECT 'v_exposure', count(*), sum(amt_credit) FROM application_train
"""

SOURCE_PROFILE = """
WITH shared AS (SELECT sk_id_curr FROM application_train INTERSECT SELECT sk_id_curr FROM pos_cash_balance)
SELECT 'application_train' AS table_name, count(*) AS row_count,
       (SELECT count(*) FROM (DESCRIBE application_train))::INT AS column_count,
       count(DISTINCT sk_id_curr) AS distinct_clients, (SELECT count(*) FROM shared) AS shared_clients,
       avg(target) AS default_rate
FROM application_train
UNION ALL
SELECT 'pos_cash_balance', count(*), (SELECT count(*) FROM (DESCRIBE pos_cash_balance))::INT,
       count(DISTINCT sk_id_curr), (SELECT count(*) FROM shared), NULL
FROM pos_cash_balance
"""

PANEL_INTEGRITY_CHECK = """
WITH months AS (
    SELECT sk_id_prev, count(*) AS reports, count(DISTINCT (sk_id_curr, sk_dpd)) AS variants
    FROM pos_cash_balance GROUP BY sk_id_prev, months_balance
), repeats AS (
    SELECT sk_id_prev, sum(reports)::BIGINT AS row_count, count(*) FILTER (reports > 1) AS repeated_months,
           count(*) FILTER (variants > 1) AS conflicting_months
    FROM months GROUP BY ALL
), loans AS (
    SELECT sk_id_prev, max(months_balance) - min(months_balance) + 1 - count(DISTINCT months_balance) AS missing_months,
           count(DISTINCT sk_id_curr) - 1 AS extra_clients,
           count(DISTINCT sk_id_curr) FILTER (target IS NULL) AS unknown_clients,
           count(*) FILTER (sk_dpd IS NULL OR sk_dpd < 0) AS bad_dpd_rows
    FROM pos_cash_balance LEFT JOIN application_train USING (sk_id_curr) GROUP BY ALL
)
FROM repeats JOIN loans USING (sk_id_prev)
WHERE repeated_months + conflicting_months + missing_months + extra_clients + unknown_clients + bad_dpd_rows > 0
"""
