"""DuckDB reference SQL for the batch updates, written as full recomputations."""

from lossbook.queries.book_sql import (
    LATEST_APPLICATION_MESSAGES,
    LATEST_LOAN_MESSAGES,
    RESULT_COLUMNS,
    client_stages,
    results,
)

PANEL_UPSERT = f"""
WITH winners AS (SELECT * EXCLUDE (message_id, sent_at, received_at) FROM {LATEST_LOAN_MESSAGES})
SELECT *, 'kept' AS merge_action FROM pos_cash_balance ANTI JOIN winners USING (sk_id_prev, months_balance)
UNION ALL SELECT *, 'updated' FROM winners SEMI JOIN pos_cash_balance USING (sk_id_prev, months_balance)
UNION ALL SELECT *, 'inserted' FROM winners ANTI JOIN pos_cash_balance USING (sk_id_prev, months_balance)
"""

APPLICATION_UPSERT = f"""
WITH winners AS (SELECT * EXCLUDE (message_id, sent_at, received_at) FROM {LATEST_APPLICATION_MESSAGES})
SELECT *, 'kept' AS merge_action FROM application_train ANTI JOIN winners USING (sk_id_curr)
UNION ALL BY NAME
SELECT winners.*, target, if(target IS NULL, 'inserted', 'updated') AS merge_action
FROM winners LEFT JOIN application_train USING (sk_id_curr)
"""

INCREMENTAL_RESTAGING = f"""
SELECT sk_id_curr, coalesce(old.current_stage, 1) AS old_stage, coalesce(new.current_stage, 1) AS new_stage
FROM {client_stages("pos_cash_balance")} old FULL JOIN {client_stages(f"({PANEL_UPSERT})")} new USING (sk_id_curr)
WHERE old_stage <> new_stage
"""

ECL_MONTHLY_REFRESH = f"""
WITH merged_applications AS ({APPLICATION_UPSERT}), merged_panel AS ({PANEL_UPSERT})
SELECT {RESULT_COLUMNS} FROM {results("merged_applications", "merged_panel")}
"""


def _month_end_sql(month: int) -> str:
    received_filter = (
        f"received_at < TIMESTAMPTZ '2026-01-01 00:00:00+00' + INTERVAL ({month}) MONTH"
    )
    as_of_filters = {
        "application_feed": received_filter,
        "pos_cash_feed": f"{received_filter} AND months_balance <= {month}",
        "pos_cash_balance": f"months_balance <= {month}",
    }
    ctes = ", ".join(
        f"{table} AS (FROM main.{table} WHERE {condition})"
        for table, condition in as_of_filters.items()
    )
    return (
        f"(WITH {ctes} SELECT {month} AS as_of_month, * FROM ({ECL_MONTHLY_REFRESH}))"
    )


ECL_HISTORY_BACKFILL = " UNION ALL ".join(map(_month_end_sql, range(-11, 1)))
