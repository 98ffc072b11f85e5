"""DuckDB reference SQL for ``queries.training``, covering only the columns that do not depend on the optimizer."""

LARGE_MODEL_COUNTS = r"""
WITH
products AS (
    SELECT true AS trains, * FROM labeled_products WHERE cat_id IS NOT NULL
    UNION ALL
    SELECT false, * FROM holdout_products
),
texts AS (
    SELECT trains, hash_id, regexp_extract_all(unnest([source_name, attributes]), '[\pL\pN]+') AS words FROM products
),
terms AS (
    SELECT DISTINCT trains, hash_id,
           unnest(words || [words[n] || ' ' || words[n + 1] FOR n IN range(1, len(words))]) AS term
    FROM texts
),
vocabulary AS (SELECT DISTINCT term FROM terms WHERE trains),
known AS (SELECT hash_id, count(*) AS terms FROM terms JOIN vocabulary USING (term) WHERE NOT trains GROUP BY hash_id)
SELECT hash_id, cat_id,
       (SELECT count(*) FROM vocabulary) AS model_terms,
       (SELECT count(DISTINCT cat_id) FROM labeled_products) AS model_classes,
       coalesce(known.terms, 0) AS known_terms
FROM holdout_products LEFT JOIN known USING (hash_id)
"""
