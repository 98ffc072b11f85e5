"""DuckDB reference SQL for ``queries.products``."""

from shelfmark.queries.shared_sql import TITLE_VECTORS_CTE, TOKENS_CTE

_ALL_PRODUCTS_CTE = """
products AS (
    SELECT 'labeled_products' AS dataset, hash_id, source_name, cat_id FROM labeled_products
    UNION ALL SELECT 'holdout_products', hash_id, source_name, cat_id FROM holdout_products
    UNION ALL SELECT 'unlabeled_products', hash_id, source_name, NULL FROM unlabeled_products
)
"""

STAGE_DATASETS = """
SELECT 'category_tree' AS dataset, 'skipped' AS action, count(*) AS row_count, count(cat_id) AS rows_with_category
FROM category_tree
UNION ALL SELECT 'labeled_products', 'skipped', count(*), count(cat_id) FROM labeled_products
UNION ALL SELECT 'unlabeled_products', 'copied', count(*), 0 FROM unlabeled_products
UNION ALL SELECT 'holdout_products', 'copied', count(*), count(cat_id) FROM holdout_products
"""

LOAD_PRODUCT_FILES = f"""
WITH {_ALL_PRODUCTS_CTE},
files(dataset, has_labels) AS (
    VALUES ('labeled_products', true), ('holdout_products', true), ('unlabeled_products', false)
)
SELECT dataset, has_labels, count(copies) AS row_count, row_count - count(hash_id) AS null_ids,
       count(DISTINCT hash_id) FILTER (copies > 1) AS repeated_ids,
       row_count - count(*) FILTER (source_name <> '') AS missing_names,
       row_count - count(cat_id) AS unlabeled_rows, count(DISTINCT cat_id) AS category_count
FROM files LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY dataset, hash_id) AS copies FROM products) USING (dataset)
GROUP BY dataset, has_labels
"""

WRITE_PREDICTIONS_CSV = """
WITH latest AS (
    SELECT hash_id, predicted_cat_id, confidence FROM prediction_log WHERE deployment = 'live'
    QUALIFY row_number() OVER (PARTITION BY hash_id ORDER BY prediction_id DESC) = 1
)
SELECT nullif(hash_id, '') AS hash_id, nullif(source_name, '') AS source_name, nullif(attributes, '') AS attributes,
       cat_id, predicted_cat_id AS predicted_label, if(isnan(confidence), NULL, confidence) AS prediction_confidence
FROM holdout_products LEFT JOIN latest USING (hash_id)
"""

MODEL_TEXT = """
SELECT hash_id, coalesce(source_name, '') AS name_text,
       coalesce(source_name || ' ' || attributes, source_name, attributes, '') AS full_text
FROM labeled_products
"""

TOKENIZE_NAMES = f"""
WITH RECURSIVE products AS (FROM labeled_products), {TOKENS_CTE}
SELECT hash_id, list_resize(tokens, 256, (SELECT pad FROM special)) AS input_ids,
       list_resize([1 FOR token IN tokens], 256, 0) AS attention_mask
FROM products JOIN title_tokens ON title = coalesce(source_name, '')
"""

ENCODE_NAMES = f"""
WITH RECURSIVE products AS (FROM labeled_products), {TITLE_VECTORS_CTE}
SELECT hash_id, len(tokens)::INT AS token_count, vector AS embedding
FROM products JOIN title_tokens ON title = coalesce(source_name, '') JOIN vectors ON item = title
"""

TOKEN_LENGTH_PROFILE = f"""
WITH RECURSIVE {_ALL_PRODUCTS_CTE}, {TOKENS_CTE},
lengths AS (
    SELECT dataset, len(pieces)::INT + 2 AS token_count, len([x FOR x IN pieces IF x = unk]) AS unknowns
    FROM (SELECT *, (SELECT unk FROM special) AS unk FROM products)
    JOIN title_pieces ON title = coalesce(source_name, '')
)
SELECT dataset, token_count, count(*) AS row_count, count(*) FILTER (unknowns > 0) AS rows_with_unknown,
       sum(unknowns)::BIGINT AS unknown_tokens, token_count > 256 AS is_truncated,
       sum(count(*)) OVER (PARTITION BY dataset ORDER BY token_count)
           / sum(count(*)) OVER (PARTITION BY dataset) AS cumulative_share
FROM lengths GROUP BY dataset, token_count
"""
