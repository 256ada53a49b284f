"""DuckDB reference SQL for the feature queries."""

from lossbook.queries.book_sql import (
    LATEST_APPLICATION_MESSAGES,
    NUMERIC_INPUTS,
    PSI_STATUS,
    SPLIT_NAME,
    unpivoted_inputs,
    share,
)

_VALUES = unpivoted_inputs("application_train")
_SCALED_COLUMNS = """COLUMNS(['ext_source_1', 'ext_source_2', 'ext_source_3', 'amt_income_total', 'amt_annuity',
    'cnt_children', 'region_rating_client', 'obs_30_cnt_social_circle', 'def_30_cnt_social_circle',
    'amt_req_credit_bureau_year', 'credit_income_ratio', 'age_years', 'years_employed'])"""
_IMPUTED_COLUMNS = ", ".join(
    f"coalesce({name}, median({name}) OVER ())::DOUBLE AS {name}"
    for name in NUMERIC_INPUTS.replace(",", "").split()
)

MODEL_INPUT_PROFILE = f"""
SELECT feature, count(*) - count(value) AS null_count, count(DISTINCT value) AS distinct_count,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value, stddev_pop(value) AS std_value,
       median(value) AS median_value
FROM {_VALUES} GROUP BY ALL
"""

FEATURE_CORRELATION = f"""
WITH cells AS (
    SELECT sk_id_curr, feature, value FROM {_VALUES}
    UNION ALL SELECT sk_id_curr, 'target', target FROM application_train
)
SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.value + b.value) AS num_pairs,
       nullif(corr(a.value, b.value), 'NaN'::DOUBLE) AS correlation
FROM cells a JOIN cells b ON a.sk_id_curr = b.sk_id_curr AND a.feature < b.feature GROUP BY ALL
"""

WOE_INFORMATION_VALUE = f"""
WITH binned AS (
    SELECT feature, value, target,
           if(value IS NULL, 0, 1 + 10 * (rank() OVER (PARTITION BY feature ORDER BY value NULLS LAST) - 1)
                                    // count(value) OVER (PARTITION BY feature))::INT AS bin
    FROM {_VALUES}
), bins AS (
    SELECT feature, bin, min(value) AS min_value, max(value) AS max_value,
           count(*) FILTER (target = 0) AS goods, count(*) FILTER (target = 1) AS bads,
           (goods + 0.5) / (SELECT nullif(sum(1 - target), 0) FROM application_train) AS g,
           (bads + 0.5) / (SELECT nullif(sum(target), 0) FROM application_train) AS b
    FROM binned GROUP BY feature, bin
)
SELECT * EXCLUDE (g, b), ln(g / b) AS woe, sum((g - b) * ln(g / b)) OVER (PARTITION BY feature) AS information_value
FROM bins
"""

FEATURE_DRIFT = f"""
WITH ordered AS (
    SELECT feature, list(value ORDER BY value) FILTER (value IS NOT NULL) AS v FROM {_VALUES} GROUP BY ALL
), edges AS (SELECT feature, [v[(k * len(v) + 9) // 10] FOR k IN range(1, 10)] AS edges FROM ordered),
both_sets AS (
    SELECT feature, value, false AS is_recent FROM {_VALUES}
    UNION ALL SELECT feature, value, true FROM {unpivoted_inputs(LATEST_APPLICATION_MESSAGES)}
), bins AS (
    SELECT feature, if(value IS NULL, 10, len([edge FOR edge IN edges IF edge < value])) AS bin,
           count(*) FILTER (NOT is_recent) AS old, count(*) FILTER (is_recent) AS new
    FROM both_sets JOIN edges USING (feature) GROUP BY ALL
), shares AS (
    SELECT *, {share("old", "sum(old) OVER same")} AS e, {share("new", "sum(new) OVER same")} AS a
    FROM bins WINDOW same AS (PARTITION BY feature)
)
SELECT feature, sum((a - e) * ln(a / e)) AS psi, {PSI_STATUS} AS psi_status,
       sum(if(bin = 10, old, 0)) / nullif(sum(old), 0) AS development_null_share,
       sum(if(bin = 10, new, 0)) / nullif(sum(new), 0) AS recent_null_share
FROM shares GROUP BY feature
"""

IMPUTE_MEDIAN = f"""
SELECT sk_id_curr, target, flag_own_realty, {_IMPUTED_COLUMNS}, name_education_type, name_family_status, name_income_type
FROM application_train
"""

PREPARED_CLIENTS = f"""
SELECT *, coalesce(ratio, median(ratio) OVER ()) AS credit_income_ratio, -days_birth / 365 AS age_years,
       if(days_employed >= 0, 0, -days_employed / 365) AS years_employed, {SPLIT_NAME} AS split_name
FROM (SELECT *, amt_credit / nullif(amt_income_total, 0) AS ratio FROM ({IMPUTE_MEDIAN}))
"""

FEATURE_ENGINEERING = f"SELECT sk_id_curr, credit_income_ratio, age_years, years_employed FROM ({PREPARED_CLIENTS})"

STANDARD_SCALING = f"""
SELECT sk_id_curr, split_name,
       ({_SCALED_COLUMNS} - avg(if(split_name = 'train', {_SCALED_COLUMNS}, NULL)) OVER ())
           / coalesce(nullif(stddev_pop(if(split_name = 'train', {_SCALED_COLUMNS}, NULL)) OVER (), 0), 1)
FROM ({PREPARED_CLIENTS})
"""

ONE_HOT_ENCODING = """
WITH cells AS (
    SELECT sk_id_curr, category, level FROM application_train
    UNPIVOT INCLUDE NULLS (level FOR category IN (name_education_type, name_family_status, name_income_type))
), kept AS (
    FROM (SELECT DISTINCT category, level FROM cells WHERE level IS NOT NULL)
    QUALIFY level > min(level) OVER (PARTITION BY category)
), numbered AS (SELECT *, (row_number() OVER (ORDER BY category, level) - 1)::INT AS feature_index FROM kept)
SELECT sk_id_curr, category || '_' || numbered.level AS feature, feature_index,
       (cells.level IS NOT DISTINCT FROM numbered.level)::INT AS indicator
FROM cells JOIN numbered USING (category)
"""

CLASS_WEIGHTS = f"""
WITH classes AS (
    SELECT target, count(*) AS num_clients, count(*) FILTER (split_name = 'train') AS train_clients
    FROM (SELECT target, {SPLIT_NAME} AS split_name FROM application_train) GROUP BY ALL
)
SELECT target, num_clients, num_clients / sum(num_clients) OVER () AS share, train_clients,
       sum(train_clients) OVER () / (count(*) OVER () * train_clients) AS class_weight
FROM classes
"""
