"""DuckDB reference SQL for the streaming jobs' final tables, computed in batch over the full feeds."""

from lossbook.queries.book_sql import (
    DEFAULT_RATE_PCT,
    EXPOSURES,
    LATEST_LOAN_MESSAGES,
    PSI_STATUS,
    client_stages,
    exposures,
    loss,
    results,
    share,
)

_MESSAGES = "(SELECT DISTINCT *, NULL AS target FROM application_feed)"
_SCORED_MESSAGES = exposures(_MESSAGES, "message_id", "application_train")
_SENT_ON = "make_timestamp(epoch_us(sent_at))::DATE"

STREAM_PANEL_INGEST = f"""
SELECT w.* EXCLUDE (message_id, sent_at, received_at), message_id, sent_at, versions
FROM {LATEST_LOAN_MESSAGES} w
JOIN (SELECT sk_id_prev, months_balance, count(DISTINCT message_id) AS versions FROM pos_cash_feed GROUP BY ALL)
    USING (sk_id_prev, months_balance)
"""

STREAM_VINTAGE = f"""
SELECT cohort, months_balance - cohort AS mob, count(*) AS total_loans,
       count(*) FILTER (sk_dpd > 90) AS default_count, {DEFAULT_RATE_PCT} AS default_rate_pct
FROM (SELECT *, min(months_balance) OVER (PARTITION BY sk_id_prev) AS cohort FROM {LATEST_LOAN_MESSAGES}) GROUP BY 1, 2
"""

STREAM_CLIENT_STAGE = f"FROM {client_stages(LATEST_LOAN_MESSAGES)}"

STREAM_ECL_BY_STAGE = f"""
SELECT ifrs9_stage AS stage, count(*) AS num_clients, sum(ead) AS total_ead, sum(ecl) AS total_ecl
FROM {results("application_train", LATEST_LOAN_MESSAGES)} GROUP BY ALL
"""

STREAM_DEFAULT_ALERTS = f"""
SELECT sk_id_prev, a.message_id, a.sent_at, a.sk_id_curr, months_balance, a.sk_dpd,
       coalesce(w.sk_dpd <= 90, true) AS withdrawn
FROM pos_cash_feed a JOIN {LATEST_LOAN_MESSAGES} w USING (sk_id_prev, months_balance)
WHERE a.sk_dpd > 90 QUALIFY row_number() OVER (PARTITION BY sk_id_prev ORDER BY a.sent_at, a.message_id) = 1
"""

STREAM_ARREARS_WINDOWS = f"""
SELECT window_start, count(DISTINCT message_id) AS num_messages,
       count(DISTINCT message_id) FILTER (epoch_us(received_at) - epoch_us(sent_at) > 86400000000) AS late_messages,
       count(DISTINCT sk_id_prev) AS num_loans, count(DISTINCT sk_id_prev) FILTER (sk_dpd > 30) AS loans_over_30,
       count(DISTINCT sk_id_prev) FILTER (sk_dpd > 90) AS loans_over_90
FROM (SELECT *, {_SENT_ON} - unnest(range(7))::INT AS window_start FROM pos_cash_feed) GROUP BY ALL
"""

STREAM_EARLY_ARREARS = f"""
WITH applications AS (
    SELECT sk_id_curr, sent_at AS applied_at, pd FROM {_SCORED_MESSAGES}
    QUALIFY row_number() OVER (PARTITION BY sk_id_curr ORDER BY sent_at, message_id) = 1
)
SELECT sk_id_curr, applied_at, pd, min(sent_at) AS first_hit_at, count(DISTINCT sk_id_prev) AS hit_loans,
       max(sk_dpd) AS max_dpd
FROM applications JOIN pos_cash_feed USING (sk_id_curr)
WHERE sk_dpd > 30 AND epoch_us(sent_at) - epoch_us(applied_at) BETWEEN 0 AND 180 * 86400000000 GROUP BY ALL
"""

STREAM_APPLICATION_SCORING = f"""
SELECT message_id, sk_id_curr, sent_at, pd, score, pd_stage AS ifrs9_stage, lgd, ead, {loss(stage="pd_stage")} AS ecl
FROM {_SCORED_MESSAGES}
"""

STREAM_PSI_MONITOR = f"""
WITH baseline AS (SELECT histogram(least(floor(10 * pd), 9)::BIGINT) AS clients, count(*) AS size FROM {EXPOSURES}),
months AS (
    SELECT date_trunc('month', {_SENT_ON})::DATE AS month_start, count(*) AS num_messages, avg(pd) AS avg_pd,
           histogram(least(floor(10 * pd), 9)::BIGINT) AS messages
    FROM {_SCORED_MESSAGES} GROUP BY ALL
), shares AS (
    SELECT *, {share("coalesce(clients[bin], 0)", "size")} AS e,
           {share("coalesce(messages[bin], 0)", "num_messages")} AS a
    FROM months, baseline, range(10) t(bin)
)
SELECT month_start, num_messages, avg_pd, sum((a - e) * ln(a / e)) AS psi, {PSI_STATUS} AS psi_status
FROM shares GROUP BY month_start, num_messages, avg_pd
"""
