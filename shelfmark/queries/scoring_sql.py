"""DuckDB SQL equivalents of ``queries.scoring``, except for the sample-based quality estimate."""

from shelfmark.queries.shared_sql import (
    CACHED_VECTORS_CTE,
    CLASS_SCORES_CTE,
    HDA_SCORES_CTE,
    PATHS_CTE,
    PREDICTIONS_CTE,
    QUALITY_CTE,
    TITLE_VECTORS_CTE,
)

_CURRENT_CLASSES = "SELECT cat_id FROM classifier_heads WHERE model_name = 'version_7'"

INFER_LABELED_PRODUCTS = f"""
WITH RECURSIVE products AS (FROM holdout_products WHERE cat_id IS NULL OR cat_id IN ({_CURRENT_CLASSES})), {PREDICTIONS_CTE}
SELECT * FROM predicted
"""

INFER_UNLABELED_PRODUCTS = f"WITH RECURSIVE products AS (FROM unlabeled_products), {PREDICTIONS_CTE} SELECT * FROM predicted"

EVALUATE_CHECKPOINTS = f"""
WITH RECURSIVE products AS (FROM holdout_products), {TITLE_VECTORS_CTE}, {CLASS_SCORES_CTE},
answers AS (
    SELECT h.model_name AS part, p.cat_id, c.cat_id AS predicted_cat_id
    FROM products p JOIN classifier_heads h ON h.cat_id = p.cat_id
    JOIN classes c ON c.item = coalesce(source_name, '') AND c.model_name = h.model_name AND place = 1
), {HDA_SCORES_CTE}, {QUALITY_CTE}
SELECT model_name, coalesce(row_count, 0) AS evaluated_rows,
       (SELECT count(cat_id) FROM products) - coalesce(row_count, 0) AS dropped_rows, accuracy, f1_score,
       coalesce(hda_score, 0) AS hda_score, exact_match_rate, partial_match_rate, mean_level_diff
FROM (SELECT DISTINCT model_name FROM classifier_heads) LEFT JOIN quality ON part = model_name
"""

CHECKPOINT_CHANGE_REPORT = f"""
WITH RECURSIVE products AS (FROM unlabeled_products), {TITLE_VECTORS_CTE}, {CLASS_SCORES_CTE},
choices AS (
    SELECT item, max(cat_id) FILTER (model_name = 'version_6') AS cat_id,
           max(cat_id) FILTER (model_name = 'version_7') AS predicted_cat_id
    FROM classes WHERE place = 1 GROUP BY item
),
answers AS (FROM products JOIN choices ON item = coalesce(source_name, '')), {HDA_SCORES_CTE}
SELECT cat_id AS old_cat_id, predicted_cat_id AS new_cat_id, count(*) AS row_count,
       CASE WHEN hit = 1 THEN 'same' WHEN list_contains(predicted_path, cat_id) THEN 'deeper'
            WHEN list_contains(true_path, predicted_cat_id) THEN 'shallower'
            WHEN true_path[-1] = predicted_path[-1] THEN 'same_root' ELSE 'other_root' END AS relation
FROM graded GROUP BY ALL
"""

PREDICTED_CATEGORY_MIX = f"""
WITH labels AS (SELECT cat_id, count(*) AS n FROM labeled_products WHERE cat_id IS NOT NULL GROUP BY cat_id),
choices AS (
    SELECT predicted_label AS cat_id, count(*) AS m, avg(prediction_confidence) AS mean_confidence
    FROM ({INFER_UNLABELED_PRODUCTS}) GROUP BY ALL
)
SELECT cat_id, cat_id IN ({_CURRENT_CLASSES}) AS in_model, coalesce(n, 0) AS labeled_rows,
       coalesce(m, 0) AS predicted_rows, labeled_rows / sum(n) OVER () AS labeled_share,
       predicted_rows / sum(m) OVER () AS predicted_share, mean_confidence
FROM ({_CURRENT_CLASSES} UNION SELECT cat_id FROM labels)
LEFT JOIN labels USING (cat_id) LEFT JOIN choices USING (cat_id)
"""

RESCORE_CHANGED_PRODUCTS = f"""
WITH RECURSIVE latest AS (
    FROM product_feed WHERE hash_id IS NOT NULL AND changed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY hash_id ORDER BY changed_at DESC, event_id DESC) = 1
),
products AS (
    SELECT coalesce(h.hash_id, e.hash_id) AS hash_id,
           CASE WHEN event_id IS NULL THEN h.source_name ELSE e.source_name END AS source_name,
           CASE WHEN h.hash_id IS NULL THEN 'inserted'
                WHEN event_id IS NOT NULL AND e.source_name IS DISTINCT FROM h.source_name THEN 'rescored'
                ELSE 'kept' END AS action
    FROM holdout_products h FULL JOIN latest e ON e.hash_id = h.hash_id WHERE is_deleted IS NOT TRUE
), {PREDICTIONS_CTE}
SELECT hash_id, source_name, predicted_label, prediction_confidence, action FROM predicted
"""

LINEAR_LOGITS = f"""
WITH {CACHED_VECTORS_CTE}, {CLASS_SCORES_CTE},
lists AS (
    SELECT item, list(logit ORDER BY label_index) AS logits FROM logits WHERE model_name = 'version_7' GROUP BY item
)
SELECT hash_id, logits FROM product_vectors LEFT JOIN lists ON item = hash_id
"""

SCORE_CACHED_VECTORS = f"""
WITH {CACHED_VECTORS_CTE}, {CLASS_SCORES_CTE}
SELECT model_name, item AS hash_id, cat_id AS predicted_label, probability AS prediction_confidence
FROM classes WHERE place = 1
"""

CONFIDENT_ANCESTOR = f"""
WITH RECURSIVE {CACHED_VECTORS_CTE}, {CLASS_SCORES_CTE}, {PATHS_CTE},
masses AS (
    SELECT item, node AS cat_id, sum(probability) AS mass
    FROM (SELECT item, probability, unnest(coalesce(path, [cat_id])) AS node
          FROM classes LEFT JOIN paths USING (cat_id) WHERE model_name = 'version_7')
    GROUP BY ALL HAVING mass >= 0.8
),
deepest AS (
    SELECT item, cat_id, coalesce(len(path) - 1, 0)::INT AS level, mass FROM masses LEFT JOIN paths USING (cat_id)
    QUALIFY level = max(level) OVER (PARTITION BY item)
)
SELECT item AS hash_id, cat_id, level, mass FROM vectors LEFT JOIN deepest USING (item)
"""

BEST_EXPECTED_HDA_CLASS = f"""
WITH RECURSIVE {CACHED_VECTORS_CTE}, {CLASS_SCORES_CTE},
answers AS (
    SELECT model_name, t.label_index, t.cat_id, p.cat_id AS predicted_cat_id
    FROM classifier_heads t JOIN classifier_heads p USING (model_name) WHERE model_name = 'version_7'
), {HDA_SCORES_CTE},
expectations AS (
    SELECT item, predicted_cat_id, list_dot_product(probabilities, credits) AS credit
    FROM (SELECT item, model_name, list(probability ORDER BY label_index) AS probabilities FROM classes GROUP BY ALL)
    JOIN (SELECT predicted_cat_id, model_name, list(score ORDER BY label_index) AS credits FROM graded GROUP BY ALL)
    USING (model_name)
)
SELECT item AS hash_id, first(predicted_cat_id ORDER BY credit DESC, predicted_cat_id) AS predicted_label,
       max(credit) AS expected_credit
FROM expectations GROUP BY item
"""
