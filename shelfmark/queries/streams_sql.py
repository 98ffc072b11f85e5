"""Batch DuckDB SQL equivalents of the final ``queries.streams`` outputs, except for the random per-class sample."""

from shelfmark.queries.shared_sql import (
    EPOCH_SCORES_CTE,
    HDA_SCORES_CTE,
    PREDICTIONS_CTE,
)

STREAM_SCORE_PRODUCTS = f"""
WITH RECURSIVE
products AS (SELECT DISTINCT event_id, hash_id, source_name FROM product_feed WHERE is_deleted IS NOT TRUE),
{PREDICTIONS_CTE}
SELECT * EXCLUDE (source_name) FROM predicted
"""

STREAM_CATALOG_UPSERT = """
WITH changes AS (
    SELECT hash_id, last(e ORDER BY changed_at, event_id) AS latest,
           last(cat_id ORDER BY changed_at, event_id) FILTER (cat_id IS NOT NULL) AS last_label
    FROM product_feed e WHERE hash_id IS NOT NULL AND changed_at IS NOT NULL GROUP BY hash_id
)
SELECT hash_id, latest.source_name, latest.attributes, coalesce(last_label, cat_id) AS cat_id,
       latest.event_id AS last_event_id
FROM changes LEFT JOIN labeled_products USING (hash_id) WHERE latest.is_deleted IS NOT TRUE
UNION ALL
SELECT *, NULL FROM labeled_products ANTI JOIN changes USING (hash_id)
"""

STREAM_DAILY_QUALITY = f"""
WITH RECURSIVE answers AS (
    SELECT DISTINCT * FROM prediction_log
    WHERE scored_at IS NOT NULL AND cat_id IS NOT NULL AND predicted_cat_id IS NOT NULL
), {HDA_SCORES_CTE}
SELECT deployment, make_timestamp(epoch_us(scored_at))::DATE AS scored_date, count(*) AS row_count,
       avg(hit) AS accuracy, avg(score) AS hda_score, avg((lca_id IS NULL)::INT) AS no_match_rate
FROM graded GROUP BY ALL
"""

STREAM_UNSEEN_CATEGORIES = """
SELECT cat_id, count(DISTINCT event_id) AS event_count, count(DISTINCT hash_id) AS product_count,
       count(DISTINCT marketplace) AS marketplace_count, min(changed_at)::TIMESTAMP AS first_seen,
       max(changed_at)::TIMESTAMP AS last_seen, cat_id IN (SELECT cat_id FROM category_tree) AS in_tree
FROM product_feed
WHERE is_deleted IS NOT TRUE AND cat_id NOT IN (SELECT cat_id FROM classifier_heads WHERE model_name = 'version_7')
GROUP BY cat_id
"""

STREAM_LABEL_FEEDBACK = f"""
WITH RECURSIVE answers AS (
    SELECT DISTINCT prediction_id, event_id, hash_id, e.cat_id, predicted_cat_id
    FROM prediction_log p JOIN product_feed e USING (hash_id)
    WHERE deployment = 'live' AND predicted_cat_id IS NOT NULL AND e.cat_id IS NOT NULL AND is_deleted IS NOT TRUE
          AND changed_at BETWEEN scored_at AND scored_at + INTERVAL 168 HOUR
), {HDA_SCORES_CTE}
SELECT prediction_id, event_id, hash_id, cat_id, predicted_cat_id, score FROM graded
"""

STREAM_RUN_MONITOR = f"""
WITH {EPOCH_SCORES_CTE},
stale AS (
    SELECT run_id, count(*) AS n FROM epoch_scores JOIN run_bests USING (run_id) WHERE epoch > best_epoch GROUP BY ALL
)
SELECT run_id, call_count, best_epoch, best_val_f1, coalesce(n, 0) AS stale_epochs, stale_epochs >= 3 AS should_stop,
       run_id IN (SELECT run_id FROM entries WHERE metric IN ('train_loss', 'val_loss') AND NOT isfinite(num_value))
           AS diverged
FROM (SELECT run_id, count(DISTINCT call_id) AS call_count FROM metric_log GROUP BY run_id)
LEFT JOIN run_bests USING (run_id) LEFT JOIN stale USING (run_id)
"""
