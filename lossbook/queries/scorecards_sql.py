"""DuckDB reference SQL for the scorecard queries."""

from lossbook.queries.book_sql import (
    EXPOSURES,
    PSI_STATUS,
    SCORED,
    SPLIT_NAME,
    score_band,
    share,
)

_ROUNDED_SCORES = f"(SELECT * REPLACE (round(pd, 10) AS pd) FROM {SCORED})"
_CHAMPION = f"(FROM {_ROUNDED_SCORES} WHERE model_name = 'champion')"


def with_placement(relation: str, keys: str) -> str:
    """Return SQL adding ``placement``: the share of the group's opposite class with a lower PD (ties count as 0.5)."""
    return f"""(
        SELECT *, (rank() OVER (PARTITION BY {keys} ORDER BY pd) + count(*) OVER (PARTITION BY {keys}, pd) / 2
                   - rank() OVER (PARTITION BY {keys}, target ORDER BY pd)
                   - count(*) OVER (PARTITION BY {keys}, target, pd) / 2)
                  / nullif(count(*) OVER (PARTITION BY {keys}) - count(*) OVER (PARTITION BY {keys}, target), 0)
                  AS placement
        FROM {relation}
    )"""


SCORECARD_POINTS = (
    f"SELECT sk_id_curr, model_name, pd, 300 + 550 * (1 - pd) AS score FROM {SCORED}"
)

AUC_GINI = f"""
SELECT model_name, count(*) AS num_clients, sum(target)::BIGINT AS num_defaults,
       avg(placement) FILTER (target = 1) AS auc, 2 * auc - 1 AS gini,
       CASE WHEN auc > 0.80 THEN 'excellent' WHEN auc > 0.75 THEN 'good' WHEN auc > 0.70 THEN 'acceptable'
            WHEN auc >= 0 THEN 'weak' END AS grade
FROM {with_placement(_ROUNDED_SCORES, "model_name")} GROUP BY model_name
"""

AUC_CONFIDENCE_INTERVAL = f"""
WITH classes AS (
    SELECT model_name, target, avg(placement) AS mean, var_samp(placement) / count(*) AS variance
    FROM {with_placement(_ROUNDED_SCORES, "model_name")} GROUP BY ALL
), estimates AS (
    SELECT model_name, arg_max(mean, target) AS auc, sqrt(sum(variance)) AS std_error,
           greatest(auc - 1.96 * std_error, 0) AS auc_low, least(auc + 1.96 * std_error, 1) AS auc_high
    FROM classes GROUP BY model_name HAVING count(variance) = 2
)
FROM (SELECT DISTINCT model_name FROM classes) LEFT JOIN estimates USING (model_name)
"""

ROC_POINTS = f"""
WITH steps AS (SELECT pd AS threshold, sum(1 - target) AS goods, sum(target) AS bads FROM {_CHAMPION} GROUP BY ALL),
points AS (
    SELECT sum(goods) OVER down AS fp, sum(bads) OVER down AS tp, threshold
    FROM steps WINDOW down AS (ORDER BY threshold DESC)
    QUALIFY row_number() OVER down = 1 OR [goods, bads] IS DISTINCT FROM lead([goods, bads]) OVER down
    UNION ALL SELECT 0, 0, NULL
)
SELECT fp::BIGINT AS false_positives, tp::BIGINT AS true_positives, threshold,
       fp / nullif(max(fp) OVER (), 0) AS fpr, tp / nullif(max(tp) OVER (), 0) AS tpr
FROM points
"""

DISCRIMINATION_BY_SEGMENT = f"""
WITH members AS (
    SELECT segment_column, coalesce(level, '(missing)') AS segment, pd, target FROM {_CHAMPION}
    UNPIVOT INCLUDE NULLS (level FOR segment_column IN (name_education_type, name_family_status, name_income_type))
), gaps AS (
    SELECT *, abs(sum(target) OVER so_far / nullif(sum(target) OVER whole, 0)
                  - sum(1 - target) OVER so_far / nullif(sum(1 - target) OVER whole, 0)) AS gap
    FROM {with_placement("members", "segment_column, segment")}
    WINDOW whole AS (PARTITION BY segment_column, segment), so_far AS (PARTITION BY segment_column, segment ORDER BY pd)
)
SELECT segment_column, segment, count(*) AS num_clients, sum(target)::BIGINT AS num_defaults,
       avg(placement) FILTER (target = 1) AS auc, max(gap) AS ks,
       550 * (avg(pd) FILTER (target = 1) - avg(pd) FILTER (target = 0)) AS score_gap
FROM gaps GROUP BY ALL
"""

BRIER_SCORE = f"""
SELECT model_name, count(*) AS num_clients, avg((pd - target) ** 2) AS brier, brier < 0.25 AS acceptable,
       avg(pd) AS avg_pd, avg(target) AS default_rate
FROM {SCORED} GROUP BY model_name
"""

CALIBRATION_DECILES = f"""
WITH clients AS (
    SELECT pd, target, 1 + 10 * (row_number() OVER (ORDER BY pd DESC, sk_id_curr) - 1) // count(*) OVER () AS tenth
    FROM {_CHAMPION}
)
SELECT tenth::INT AS decile, count(*) AS num_clients, sum(target)::BIGINT AS num_defaults,
       min(pd) AS min_pd, max(pd) AS max_pd, avg(pd) AS avg_pd, avg(target) AS default_rate,
       sum(sum(target)) OVER (ORDER BY tenth) / nullif(sum(sum(target)) OVER (), 0) AS captured_share
FROM clients GROUP BY tenth
"""

PD_HISTOGRAM = f"""
WITH clients AS {EXPOSURES},
classes AS (
    SELECT target, count(*) AS size, min(pd) = max(pd) AS flat, min(pd) - if(flat, 0.5, 0) AS low,
           if(flat, 1, max(pd) - min(pd)) / 50 AS width
    FROM clients GROUP BY target
), bins AS (
    SELECT *, low + bin * width AS lower_edge, low + (bin + 1) * width AS upper_edge
    FROM (SELECT *, unnest(range(50))::INT AS bin FROM classes)
)
SELECT bins.target, bin, lower_edge, upper_edge, count(pd) AS num_clients, count(pd) / (size * width) AS density
FROM bins LEFT JOIN clients
    ON bins.target = clients.target AND if(flat, bin = 25, pd >= lower_edge AND (pd < upper_edge OR bin = 49))
GROUP BY bins.target, bin, lower_edge, upper_edge, size, width
"""

PD_LEVEL_CALIBRATION = f"""
WITH RECURSIVE clients AS MATERIALIZED (
    SELECT coalesce(name_income_type, '(missing)') AS income_type, z, pd, target FROM {EXPOSURES}
), search(income_type, step, shift) AS (
    SELECT DISTINCT income_type, 0, 0::DOUBLE FROM clients
    UNION ALL
    SELECT income_type, step + 1,
           shift + if(avg(1 / (1 + exp(least(-z - shift, 709)))) < avg(target), 256, -256) / 2 ** step
    FROM search JOIN clients USING (income_type) WHERE step < 60 GROUP BY income_type, step, shift
)
SELECT income_type, count(*) AS num_clients, avg(target) AS default_rate, avg(pd) AS avg_pd,
       CASE WHEN min(target) < max(target) THEN exp(any_value(shift)) END AS odds_factor
FROM clients JOIN search USING (income_type) WHERE step = 60 GROUP BY income_type
"""

PSI_TRAIN_TEST = f"""
WITH clients AS (SELECT least(floor(10 * pd), 9) AS bin, {SPLIT_NAME} AS split_name FROM {EXPOSURES}),
counts AS (
    SELECT bin::INT AS bin, count(*) FILTER (split_name = 'train') AS train_count,
           count(*) FILTER (split_name = 'test') AS test_count
    FROM range(10) t(bin) LEFT JOIN clients USING (bin) GROUP BY ALL
), terms AS (
    SELECT *, {share("train_count", "sum(train_count) OVER ()")} AS e,
           {share("test_count", "sum(test_count) OVER ()")} AS a, (a - e) * ln(a / e) AS psi_term
    FROM counts
)
SELECT * EXCLUDE (e, a), sum(psi_term) OVER () AS psi, {PSI_STATUS} AS psi_status FROM terms
"""

SCORE_BAND_MIGRATION = f"""
WITH bands AS (SELECT sk_id_curr, model_name, {score_band("score")} AS band FROM ({SCORECARD_POINTS}))
SELECT old.band AS champion_band, new.band AS challenger_band, count(*) AS num_clients,
       sum(target)::BIGINT AS num_defaults, avg(target) AS default_rate,
       count(*) / sum(count(*)) OVER (PARTITION BY old.band) AS share_of_band
FROM application_train JOIN bands old USING (sk_id_curr) JOIN bands new USING (sk_id_curr)
WHERE old.model_name = 'champion' AND new.model_name = 'challenger' GROUP BY old.band, new.band
"""

CUTOFF_STRATEGY = f"""
SELECT cutoff::INT AS cutoff, count(score) AS approved_clients,
       count(score) / (SELECT nullif(count(*), 0) FROM application_train) AS approval_rate, avg(target) AS bad_rate,
       coalesce(sum(ead), 0) AS approved_ead, coalesce(sum(pd * lgd * ead / 3), 0) AS approved_ecl
FROM range(300, 850, 10) t(cutoff) LEFT JOIN {EXPOSURES} ON score >= cutoff GROUP BY t.cutoff
"""
