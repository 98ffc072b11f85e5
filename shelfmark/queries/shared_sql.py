"""Common table expressions shared by the DuckDB queries. They favor readability over performance."""

# paths(cat_id, path): the path from each category up to its root.
PATHS_CTE = """
walks(cat_id, path, next_id) AS (
    SELECT cat_id, [cat_id], parent_id FROM category_tree
    UNION ALL
    SELECT w.cat_id, list_append(w.path, w.next_id), t.parent_id
    FROM walks w LEFT JOIN category_tree t ON t.cat_id = w.next_id
    WHERE w.next_id IS NOT NULL
),
paths AS (SELECT cat_id, path FROM walks WHERE next_id IS NULL)
"""

# graded: the rows of `answers` with their HDA score. Requires cat_id (the true label) and predicted_cat_id.
HDA_SCORES_CTE = f"""
{PATHS_CTE},
located AS (
    SELECT a.*, coalesce(t.path, [a.cat_id]) AS true_path, coalesce(p.path, [a.predicted_cat_id]) AS predicted_path
    FROM answers a LEFT JOIN paths t ON t.cat_id = a.cat_id LEFT JOIN paths p ON p.cat_id = a.predicted_cat_id
),
met AS (SELECT *, [x FOR x IN true_path IF list_contains(predicted_path, x)][1] AS lca_id FROM located),
graded AS (
    SELECT *, coalesce(list_position(true_path, lca_id) - 1, 0)::INT AS level_diff,
           CASE WHEN lca_id IS NULL THEN 0 ELSE exp(-level_diff) END AS score,
           (cat_id = predicted_cat_id)::INT AS hit
    FROM met
)
"""

LOGGED_PREDICTIONS_CTE = """
answers AS (SELECT * FROM prediction_log WHERE cat_id IS NOT NULL AND predicted_cat_id IS NOT NULL)
"""

# quality: the six evaluation metrics computed from `graded`, grouped by `part`.
QUALITY_CTE = """
class_f1 AS (
    SELECT part, sum(hit) / count(*) AS f1
    FROM (SELECT part, hit, unnest([cat_id, predicted_cat_id]) AS class_id FROM graded)
    GROUP BY part, class_id
),
quality AS (
    SELECT part, count(*) AS row_count, avg(hit) AS accuracy, any_value(f1_score) AS f1_score,
           avg(score) AS hda_score, avg(hit) AS exact_match_rate,
           avg((hit = 0 AND lca_id IS NOT NULL)::INT) AS partial_match_rate, avg(level_diff) AS mean_level_diff
    FROM graded JOIN (SELECT part AS f1_part, avg(f1) AS f1_score FROM class_f1 GROUP BY part)
         ON part IS NOT DISTINCT FROM f1_part
    GROUP BY part
)
"""

# title_pieces(title, pieces) and title_tokens(title, tokens) for each distinct title in `products`.
TOKENS_CTE = r"""
titles AS (SELECT DISTINCT coalesce(source_name, '') AS title FROM products),
special AS (
    SELECT max(token_id) FILTER (token = '[PAD]') AS pad, max(token_id) FILTER (token = '[UNK]') AS unk,
           max(token_id) FILTER (token = '[CLS]') AS cls, max(token_id) FILTER (token = '[SEP]') AS sep
    FROM encoder_vocab
),
title_words AS (
    SELECT title, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT title, regexp_extract_all(regexp_replace(title, '([\p{P}[:punct:]])', ' \1 ', 'g'),
                                           '[^\p{Z}\t-\r\x{85}]+') AS words FROM titles)
),
cutting(word, done, pieces) AS (
    SELECT DISTINCT word, 0::BIGINT, []::BIGINT[] FROM title_words WHERE length(word) <= 100
    UNION ALL
    SELECT word, done + max(size), list_append(pieces, arg_max(token_id, size))
    FROM (SELECT *, unnest(range(1, length(word) - done + 1)) AS size FROM cutting)
    JOIN encoder_vocab ON token = CASE WHEN done > 0 THEN '##' ELSE '' END || substr(word, done + 1, size)
    GROUP BY word, done, pieces
),
title_pieces AS (
    SELECT title, flatten(list(CASE WHEN word IS NULL THEN [] ELSE coalesce(pieces, [(SELECT unk FROM special)]) END
                               ORDER BY place)) AS pieces
    FROM titles LEFT JOIN title_words USING (title)
    LEFT JOIN (SELECT word, pieces FROM cutting WHERE done = length(word)) USING (word)
    GROUP BY title
),
title_tokens AS (
    SELECT title, [(SELECT cls FROM special)] || pieces[:254] || [(SELECT sep FROM special)] AS tokens
    FROM title_pieces
)
"""

# vectors(item, vector): the mean token embedding for each distinct title in `products`, keyed by title.
TITLE_VECTORS_CTE = f"""
{TOKENS_CTE},
components AS (
    SELECT title, place, avg(value::DOUBLE) AS value
    FROM (SELECT title, unnest(embedding) AS value, generate_subscripts(embedding, 1) AS place
          FROM (SELECT title, unnest(tokens) AS token_id FROM title_tokens) JOIN encoder_vocab USING (token_id))
    GROUP BY title, place
),
vectors AS (SELECT title AS item, list(value ORDER BY place) AS vector FROM components GROUP BY title)
"""

# vectors(item, vector): the usable cached vectors, keyed by product ID.
CACHED_VECTORS_CTE = """
vectors AS MATERIALIZED (
    SELECT hash_id AS item, embedding::DOUBLE[] AS vector FROM product_vectors
    WHERE len(embedding) = 32 AND len([x FOR x IN embedding IF isfinite(x)]) = 32
)
"""

# classes: the logit, probability and rank (`place`) of each stored model's classes for each item in `vectors`.
CLASS_SCORES_CTE = """
logits AS (
    SELECT item, model_name, label_index, cat_id, list_dot_product(weights::DOUBLE[], vector) + bias::DOUBLE AS logit
    FROM (SELECT *, unnest((SELECT list(DISTINCT model_name) FROM classifier_heads)) AS model_name FROM vectors)
    JOIN classifier_heads USING (model_name)
),
classes AS (
    SELECT *, weight / sum(weight) OVER (PARTITION BY item, model_name) AS probability,
           row_number() OVER (PARTITION BY item, model_name ORDER BY logit DESC, label_index) AS place
    FROM (SELECT *, exp(logit - max(logit) OVER (PARTITION BY item, model_name)) AS weight FROM logits)
)
"""

# The eight prediction columns, aggregated from rows with `place` (rank), `cat_id` and `probability`.
TOP_THREE_COLUMNS = """
max(cat_id) FILTER (place = 1) AS predicted_label, max(probability) FILTER (place = 1) AS prediction_confidence,
max(cat_id) FILTER (place = 1) AS top_1_prediction, max(probability) FILTER (place = 1) AS top_1_confidence,
max(cat_id) FILTER (place = 2) AS top_2_prediction, max(probability) FILTER (place = 2) AS top_2_confidence,
max(cat_id) FILTER (place = 3) AS top_3_prediction, max(probability) FILTER (place = 3) AS top_3_confidence
"""

# predicted: the rows of `products` with the current model's prediction columns.
PREDICTIONS_CTE = f"""
{TITLE_VECTORS_CTE}, {CLASS_SCORES_CTE},
predicted AS (
    SELECT * EXCLUDE (item)
    FROM products JOIN (SELECT item, {TOP_THREE_COLUMNS} FROM classes WHERE model_name = 'version_7' GROUP BY item)
         ON item = coalesce(source_name, '')
)
"""

# entries: one row per logged value. epoch_scores(run_id, epoch, score): each epoch's validation F1.
EPOCH_SCORES_CTE = """
entries AS (
    SELECT * EXCLUDE (metrics), unnest(metrics, recursive := true), generate_subscripts(metrics, 1) AS place
    FROM metric_log
),
epoch_scores AS (
    SELECT run_id, epoch, last(num_value ORDER BY call_id, place) AS score FROM entries
    WHERE metric = 'val_f1' AND epoch IS NOT NULL AND NOT isnan(num_value)
    GROUP BY run_id, epoch
),
run_bests AS (
    SELECT run_id, first(epoch ORDER BY score DESC, epoch) AS best_epoch, max(score) AS best_val_f1
    FROM epoch_scores GROUP BY run_id
)
"""
