"""DuckDB reference SQL for ``queries.evaluation``, excluding the approximate and bootstrap queries."""

from shelfmark.queries.shared_sql import (
    HDA_SCORES_CTE,
    LOGGED_PREDICTIONS_CTE,
    QUALITY_CTE,
)

_WITH_SCORED_LOG = f"WITH RECURSIVE {LOGGED_PREDICTIONS_CTE}, {HDA_SCORES_CTE}"

MATCH_DETAILS = f"""
{_WITH_SCORED_LOG}
SELECT prediction_id, hash_id, cat_id, predicted_cat_id,
       CASE WHEN hit = 1 THEN 'exact' WHEN lca_id IS NULL THEN 'none' ELSE 'partial' END AS match_kind,
       level_diff, score
FROM graded
"""

HDA_REPORT = f"""
SELECT coalesce(avg(score), 0) AS hda_score, count(*) FILTER (match_kind = 'exact') AS exact_matches,
       count(*) FILTER (match_kind = 'partial') AS partial_matches, count(*) FILTER (match_kind = 'none') AS no_matches,
       exact_matches / nullif(count(*), 0) AS exact_match_rate,
       partial_matches / nullif(count(*), 0) AS partial_match_rate, no_matches / nullif(count(*), 0) AS no_match_rate,
       avg(level_diff) AS mean_level_diff, coalesce(max(level_diff), 0) AS max_level_diff
FROM ({MATCH_DETAILS})
"""

LOWEST_COMMON_ANCESTORS = f"""
{_WITH_SCORED_LOG}
SELECT cat_id, predicted_cat_id, count(*) AS row_count, lca_id, level_diff, score FROM graded GROUP BY ALL
"""

EVALUATE_PREDICTIONS = f"""
WITH RECURSIVE answers AS (
    SELECT *, unnest([[deployment, 'marketplace', marketplace], [deployment, 'all', NULL]]) AS part
    FROM prediction_log WHERE cat_id IS NOT NULL AND predicted_cat_id IS NOT NULL
), {HDA_SCORES_CTE}, {QUALITY_CTE}
SELECT part[1] AS deployment, part[2] AS scope, part[3] AS marketplace, * EXCLUDE (part) FROM quality
"""

PER_CLASS_F1 = f"""
WITH {LOGGED_PREDICTIONS_CTE},
tallies AS (
    SELECT deployment, class_id, count(*) FILTER (cat_id = class_id) AS true_rows,
           count(*) FILTER (predicted_cat_id = class_id) AS predicted_rows,
           count(*) FILTER (cat_id = predicted_cat_id) AS hits
    FROM (SELECT *, unnest(list_distinct([cat_id, predicted_cat_id])) AS class_id FROM answers) GROUP BY ALL
)
SELECT * RENAME (class_id AS cat_id), hits / nullif(predicted_rows, 0) AS precision_score,
       hits / nullif(true_rows, 0) AS recall_score, 2 * hits / (true_rows + predicted_rows) AS f1_score,
       avg(f1_score) OVER (PARTITION BY deployment) AS macro_f1
FROM tallies
"""

COMPARE_DEPLOYMENTS = f"""
{_WITH_SCORED_LOG},
latest AS (FROM graded QUALIFY row_number() OVER (PARTITION BY deployment, hash_id ORDER BY prediction_id DESC) = 1)
SELECT o.deployment, count(*) AS products, avg(o.hit) AS accuracy, avg(l.hit) AS live_accuracy,
       avg(o.score) AS hda_score, avg(l.score) AS live_hda_score, count(*) FILTER (o.score > l.score) AS wins,
       count(*) FILTER (o.score < l.score) AS losses, count(*) FILTER (o.score = l.score) AS draws
FROM latest o JOIN latest l USING (hash_id) WHERE o.deployment <> 'live' AND l.deployment = 'live'
GROUP BY o.deployment
"""

ACCURACY_BY_LEVEL = f"""
{_WITH_SCORED_LOG}
SELECT deployment, level, count(*) AS row_count,
       count(*) FILTER (true_path[-1 - level] = predicted_path[-1 - level]) AS correct_rows,
       correct_rows / row_count AS accuracy
FROM (SELECT *, unnest(range(len(true_path)))::INT AS level FROM graded) GROUP BY deployment, level
"""

HDA_BY_SUBTREE = f"""
{_WITH_SCORED_LOG}
SELECT deployment, node_id, count(*) AS row_count, avg(hit) AS accuracy, avg(score) AS hda_score,
       avg(list_contains(predicted_path, node_id)::INT) AS inside_rate
FROM (SELECT *, unnest(true_path) AS node_id FROM graded) GROUP BY ALL
"""

TOP_CONFUSIONS = f"""
WITH pairs AS (
    SELECT cat_id, predicted_cat_id, row_count, row_count * (1 - score) AS lost_credit,
           row_count / sum(row_count) OVER (PARTITION BY cat_id) AS class_share
    FROM ({LOWEST_COMMON_ANCESTORS})
)
SELECT cat_id, (row_number() OVER costliest)::INT AS confusion_rank, * EXCLUDE (cat_id)
FROM pairs WHERE cat_id <> predicted_cat_id
WINDOW costliest AS (PARTITION BY cat_id ORDER BY lost_credit DESC, predicted_cat_id)
QUALIFY confusion_rank <= 3
"""

QUALITY_BY_CLASS_SIZE = f"""
{_WITH_SCORED_LOG}
SELECT deployment,
       CASE WHEN n > 1000 THEN '1001+' WHEN n >= 100 THEN '100-1000' WHEN n >= 10 THEN '10-99'
            WHEN n >= 2 THEN '2-9' WHEN n = 1 THEN '1' ELSE '0' END AS size_band,
       count(DISTINCT cat_id) AS category_count, count(*) AS row_count, avg(hit) AS accuracy, avg(score) AS hda_score
FROM graded LEFT JOIN (SELECT cat_id, count(*) AS n FROM labeled_products GROUP BY cat_id) USING (cat_id)
GROUP BY ALL
"""

CONFIDENCE_CALIBRATION = f"""
WITH {LOGGED_PREDICTIONS_CTE},
bins AS (
    SELECT deployment, least(floor(confidence * 10), 9)::INT AS bin_no, count(*) AS row_count,
           avg(confidence) AS mean_confidence, avg((cat_id = predicted_cat_id)::INT) AS accuracy
    FROM answers WHERE confidence BETWEEN 0 AND 1 GROUP BY ALL
)
SELECT *, sum(row_count * abs(accuracy - mean_confidence)) OVER (PARTITION BY deployment)
          / sum(row_count) OVER (PARTITION BY deployment) AS calibration_error
FROM bins
"""

CONFIDENCE_THRESHOLD_CURVE = f"""
{_WITH_SCORED_LOG}
SELECT deployment, confidence AS threshold, (sum(count(*)) OVER accepted)::BIGINT AS accepted_rows,
       accepted_rows / sum(count(*)) OVER (PARTITION BY deployment) AS coverage,
       sum(sum(hit)) OVER accepted / accepted_rows AS accuracy,
       sum(sum(score)) OVER accepted / accepted_rows AS hda_score
FROM graded WHERE confidence BETWEEN 0 AND 1 GROUP BY deployment, confidence
WINDOW accepted AS (PARTITION BY deployment ORDER BY confidence DESC)
"""
