"""Shared SQL fragments for the DuckDB reference queries.

The reference queries use the simplest implementation, with whole-table windows and exact medians, and share no
code or constants with the Spark implementation. They expect each input table as a view with the same name.
"""

NUMERIC_INPUTS = """ext_source_1, ext_source_2, ext_source_3, amt_income_total, amt_credit, amt_annuity, days_birth,
    days_employed, cnt_children, region_rating_client, obs_30_cnt_social_circle, def_30_cnt_social_circle,
    amt_req_credit_bureau_year"""

_NUMERIC_COLUMNS = f"""{NUMERIC_INPUTS}, sk_id_curr, target, amt_goods_price, days_registration, days_id_publish,
    cnt_fam_members, obs_60_cnt_social_circle, def_60_cnt_social_circle"""
_FEATURE_VALUE = " ".join(
    f"WHEN '{name}' THEN a.{name}::DOUBLE"
    for name in _NUMERIC_COLUMNS.replace(",", "").split()
)


def scored(applications: str, key: str = "sk_id_curr") -> str:
    """Return SQL for one row per application and scorecard, with ``model_name``, log-odds ``z`` and ``pd``."""
    return f"""(
        SELECT a.*, model_name, z, 1 / (1 + exp(least(-z, 709))) AS pd
        FROM {applications} a
        JOIN (
            SELECT a.{key}, model_name,
                   sum(weight * coalesce(CASE feature {_FEATURE_VALUE} END, fill_value) ORDER BY term_id) AS z
            FROM {applications} a, scorecard_terms
            GROUP BY ALL
        ) USING ({key})
    )"""


def staged_panel(panel: str) -> str:
    """Return SQL that assigns an IFRS 9 stage to each monthly record."""
    return f"""(
        SELECT sk_id_curr, sk_id_prev, months_balance, sk_dpd,
               lag(sk_dpd, 1, 0) OVER (
                   PARTITION BY sk_id_prev ORDER BY months_balance, sk_dpd NULLS FIRST, sk_id_curr
               ) AS sk_dpd_prev_month,
               CASE WHEN sk_dpd > 90 THEN 3 WHEN sk_dpd > 30 OR sk_dpd::BIGINT - sk_dpd_prev_month >= 30 THEN 2
                    ELSE 1 END AS ifrs9_stage,
               max(months_balance) OVER (PARTITION BY sk_id_prev) AS latest_month
        FROM {panel}
    )"""


def client_stages(panel: str) -> str:
    """Return SQL for each client's current stage."""
    return f"""(
        SELECT sk_id_curr, max(ifrs9_stage) AS current_stage, max(sk_dpd) AS max_dpd,
               count(DISTINCT sk_id_prev) AS num_loans
        FROM {staged_panel(panel)} WHERE months_balance = latest_month GROUP BY ALL
    )"""


def exposures(
    applications: str, key: str = "sk_id_curr", median_source: str | None = None
) -> str:
    """Return SQL for champion-scored applications with ``lgd``, ``ead``, ``score`` and the PD-based stage."""
    return f"""(
        SELECT *, if(flag_own_realty = 'Y', 0.45, 0.75)::DOUBLE AS lgd,
               coalesce(amt_credit, (SELECT median(amt_credit) FROM {median_source or applications})) AS ead,
               300 + 550 * (1 - pd) AS score, 1 + (pd > 0.2)::INT + (pd > 0.5)::INT AS pd_stage
        FROM {scored(applications, key)} WHERE model_name = 'champion'
    )"""


def loss(pd: str = "pd", stage: str = "ifrs9_stage") -> str:
    """Return the SQL expression for a row's expected credit loss."""
    return f"({pd} * lgd * ead / if({stage} = 1, 3, 1))"


def results(applications: str, panel: str) -> str:
    """Return SQL for exposures with ``ifrs9_stage`` and ``ecl``."""
    return f"""(
        SELECT *, coalesce(current_stage, 1) AS ifrs9_stage, {loss()} AS ecl
        FROM {exposures(applications)} LEFT JOIN {client_stages(panel)} USING (sk_id_curr)
    )"""


def latest_messages(feed: str, key: str) -> str:
    """Return SQL that deduplicates a feed to the most recently sent message per key."""
    return f"(FROM {feed} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY sent_at DESC, message_id DESC) = 1)"


def unpivoted_inputs(applications: str) -> str:
    """Return SQL that unpivots each application's numeric inputs into ``feature`` and ``value`` columns."""
    return f"(FROM {applications} UNPIVOT INCLUDE NULLS (value FOR feature IN ({NUMERIC_INPUTS})))"


def score_band(score: str) -> str:
    """Return the SQL expression that maps a score to its reporting band."""
    return f"""CASE WHEN {score} >= 750 THEN '750-850 (Very Low Risk)' WHEN {score} > 749 THEN 'Out of Range'
        WHEN {score} >= 600 THEN '600-749 (Low Risk)' WHEN {score} > 599 THEN 'Out of Range'
        WHEN {score} >= 450 THEN '450-599 (Medium Risk)' WHEN {score} > 449 THEN 'Out of Range'
        ELSE '300-449 (High Risk)' END"""


def share(bin_count: str, total_count: str) -> str:
    """Return the SQL expression for a bin's population share in the PSI, using 0.0001 for empty bins."""
    return f"CASE WHEN {total_count} > 0 THEN if({bin_count} = 0, 0.0001, {bin_count} / {total_count}) END"


PSI_STATUS = """CASE WHEN psi < 0.10 THEN 'STABLE' WHEN psi < 0.25 THEN 'MONITOR'
    WHEN psi >= 0.25 THEN 'REVIEW NEEDED' END"""
DEFAULT_RATE_PCT = "((20000 * default_count + total_loans) // (2 * total_loans)) / 100"
RESULT_COLUMNS = "sk_id_curr, pd, lgd, ead, ecl, score, ifrs9_stage"
SPLIT_NAME = "if(row_number() OVER (PARTITION BY target ORDER BY sk_id_curr) % 5 = 0, 'test', 'train')"

SCORED = scored("application_train")
EXPOSURES = exposures("application_train")
STAGED = staged_panel("pos_cash_balance")
RESULTS = results("application_train", "pos_cash_balance")
LATEST_LOAN_MESSAGES = latest_messages("pos_cash_feed", "sk_id_prev, months_balance")
LATEST_APPLICATION_MESSAGES = latest_messages("application_feed", "sk_id_curr")
