"""DuckDB reference SQL for ``queries.preparation``, excluding queries with randomized results."""

_COUNTS_CTE = "counts AS (SELECT cat_id, count(*) AS n FROM labeled_products WHERE cat_id IS NOT NULL GROUP BY cat_id)"

LABEL_DICTIONARY = f"""
WITH {_COUNTS_CTE}
SELECT cat_id, (row_number() OVER (ORDER BY cat_id) - 1)::INT AS label, (count(*) OVER ())::INT AS num_classes
FROM counts
"""

ENCODE_LABELS = f"""
SELECT hash_id, h.cat_id, label, d.cat_id AS decoded_cat_id
FROM holdout_products h LEFT JOIN ({LABEL_DICTIONARY}) d ON d.cat_id = h.cat_id
"""

EXTEND_LABEL_DICTIONARY = """
WITH known AS (SELECT cat_id, label_index AS label FROM classifier_heads WHERE model_name = 'version_7'),
added AS (
    (SELECT cat_id FROM labeled_products UNION SELECT cat_id FROM product_feed) EXCEPT SELECT cat_id FROM known
)
SELECT cat_id, label, false AS is_new FROM known
UNION ALL
SELECT cat_id, ((SELECT count(*) FROM known) + row_number() OVER (ORDER BY cat_id) - 1)::INT, true
FROM added WHERE cat_id IS NOT NULL
"""

CLASS_COUNTS = f"WITH {_COUNTS_CTE} SELECT cat_id, n AS row_count, n / sum(n) OVER () AS share FROM counts"

DROP_RARE_CLASSES = """
SELECT * FROM labeled_products WHERE cat_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY cat_id) >= 2
"""

CATEGORY_OVERLAP = f"""
WITH {_COUNTS_CTE},
held AS (SELECT cat_id, count(*) AS m FROM holdout_products WHERE cat_id IS NOT NULL GROUP BY cat_id)
SELECT cat_id, coalesce(n, 0) AS train_rows, coalesce(m, 0) AS test_rows,
       CASE WHEN m IS NULL THEN 'train_only' WHEN n IS NULL THEN 'test_only' ELSE 'both' END AS presence,
       count(n) OVER () AS train_categories, count(m) OVER () AS test_categories,
       count(n + m) OVER () AS common_categories
FROM counts FULL JOIN held USING (cat_id)
"""

KEEP_KNOWN_CATEGORIES = """
SELECT * FROM holdout_products WHERE cat_id IS NULL OR cat_id IN (SELECT cat_id FROM labeled_products)
"""

CAP_REPORT = f"""
WITH {_COUNTS_CTE}
SELECT cat_id, n AS total_rows, least(n, 1000) AS kept_rows, n > 1000 AS is_capped,
       cat_id IN (SELECT cat_id FROM counts WHERE n > 1000 ORDER BY cat_id LIMIT 5) AS is_example,
       count(*) FILTER (n > 1000) OVER () AS capped_categories, count(*) OVER () AS total_categories
FROM counts
"""

PREPARATION_FUNNEL = f"""
WITH {_COUNTS_CTE},
frequent AS (SELECT *, sum(n) OVER () AS total, total // 10 AS places FROM counts WHERE n >= 2),
sampled AS (
    SELECT n * places // total + (row_number() OVER (ORDER BY n * places % total DESC, cat_id)
                                  <= places - sum(n * places // total) OVER ())::INT AS n
    FROM frequent
),
kept AS (SELECT coalesce(sum(least(n, 1000)), 0) AS size, count(*) FILTER (n > 0) AS classes FROM sampled),
splits AS (SELECT size, (size + 4) // 5 AS test, (size - test + 7) // 8 AS val FROM kept),
stages(stage, row_count, category_count) AS (
    SELECT 'input', count(*), count(DISTINCT cat_id) FROM labeled_products
    UNION ALL SELECT 'labeled', sum(n), count(*) FROM counts
    UNION ALL SELECT 'frequent', sum(n), count(*) FROM frequent
    UNION ALL SELECT 'sampled', sum(n), count(*) FILTER (n > 0) FROM sampled
    UNION ALL SELECT 'capped', size, classes FROM kept
    UNION ALL SELECT 'test', test, NULL FROM splits
    UNION ALL SELECT 'val', val, NULL FROM splits
    UNION ALL SELECT 'train', size - test - val, NULL FROM splits
)
SELECT stage, coalesce(row_count, 0)::BIGINT AS row_count, category_count FROM stages
"""
