"""DuckDB SQL equivalents of ``queries.taxonomy``."""

from shelfmark.queries.shared_sql import (
    HDA_SCORES_CTE,
    LOGGED_PREDICTIONS_CTE,
    PATHS_CTE,
)

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'

_PARSED_CTE = rf"""
matched AS (
    SELECT *, regexp_full_match(line_text, '{_FIELD_PATTERN},{_FIELD_PATTERN},{_FIELD_PATTERN}') AS well_formed,
           regexp_extract(line_text, '^{_FIELD_PATTERN},{_FIELD_PATTERN},{_FIELD_PATTERN}$', ['a', 'b', 'c']) AS raw
    FROM category_csv_lines
),
unquoted AS (
    SELECT *, [CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END
               FOR x IN [raw.a, raw.b, raw.c]] AS fields
    FROM matched
),
typed AS (
    SELECT *, [CASE WHEN regexp_full_match(x, ' *-?[0-9]+(\.0+)? *')
                    THEN TRY_CAST(split_part(trim(x, ' '), '.', 1) AS BIGINT) END FOR x IN fields] AS ids
    FROM unquoted
),
parsed AS (
    SELECT line_no,
           CASE WHEN line_text = '' THEN 'blank' WHEN line_text = 'cat_id,parent_id,cat_name' THEN 'header'
                WHEN NOT well_formed THEN 'malformed' WHEN ids[1] IS NULL THEN 'bad_id'
                WHEN ids[2] IS NULL AND trim(fields[2], ' ') <> '' THEN 'bad_parent' ELSE 'ok' END AS status,
           CASE WHEN status = 'ok' THEN ids[1] END AS cat_id, CASE WHEN status = 'ok' THEN ids[2] END AS parent_id,
           CASE WHEN status = 'ok' THEN nullif(fields[3], '') END AS cat_name
    FROM typed
)
"""

_VALIDATION_CTE = f"""
{_PARSED_CTE},
nodes AS (
    SELECT cat_id, count(DISTINCT coalesce(parent_id::VARCHAR, 'root')) > 1 AS clash, count(*) AS line_count,
           CASE WHEN NOT clash THEN min(parent_id) END AS parent, last(cat_name ORDER BY line_no) AS new_name
    FROM parsed WHERE status = 'ok' GROUP BY cat_id
),
visits(cat_id, here, seen) AS (
    SELECT cat_id, cat_id, []::BIGINT[] FROM nodes
    UNION ALL
    SELECT v.cat_id, parent, list_append(seen, here) FROM visits v JOIN nodes n ON n.cat_id = here
    WHERE parent IS NOT NULL AND NOT list_contains(seen, here)
),
ends AS (FROM visits QUALIFY len(seen) = max(len(seen)) OVER (PARTITION BY cat_id)),
verdicts AS (
    SELECT n.cat_id, n.parent, n.line_count, n.new_name,
           CASE WHEN n.clash THEN 'conflict' WHEN here = n.cat_id AND len(seen) > 0 THEN 'cycle'
                WHEN top.clash OR list_contains(seen, here) THEN 'below_broken'
                WHEN top.cat_id IS NULL THEN 'missing_parent' WHEN len(seen) > 4 THEN 'too_deep' ELSE 'ok'
           END AS status,
           CASE WHEN status IN ('missing_parent', 'too_deep', 'ok') THEN len(seen)::INT END AS level
    FROM nodes n JOIN ends e ON e.cat_id = n.cat_id LEFT JOIN nodes top ON top.cat_id = here
)
"""

LOAD_CATEGORY_CSV = f"WITH {_PARSED_CTE} SELECT * FROM parsed"

VALIDATE_CATEGORY_TREE = f"""
WITH RECURSIVE {_VALIDATION_CTE} SELECT cat_id, parent AS parent_id, line_count, level, status FROM verdicts
"""

MERGE_CATEGORY_RELEASE = f"""
WITH RECURSIVE {_VALIDATION_CTE}
SELECT v.cat_id, parent AS parent_id, new_name AS cat_name,
       CASE WHEN t.cat_id IS NULL THEN 'added' WHEN parent IS DISTINCT FROM t.parent_id THEN 'moved'
            WHEN new_name IS DISTINCT FROM t.cat_name THEN 'renamed' ELSE 'unchanged' END AS change_kind
FROM verdicts v LEFT JOIN category_tree t ON t.cat_id = v.cat_id WHERE level IS NOT NULL
UNION ALL
SELECT t.*, CASE WHEN v.cat_id IS NULL THEN 'absent' ELSE 'held' END
FROM category_tree t LEFT JOIN verdicts v ON t.cat_id = v.cat_id WHERE level IS NULL
"""

_HDA_SCORES_SQL = f"WITH RECURSIVE {LOGGED_PREDICTIONS_CTE}, {HDA_SCORES_CTE} SELECT prediction_id, deployment, score FROM graded"

RELEASE_HDA_IMPACT = f"""
WITH merged AS ({MERGE_CATEGORY_RELEASE}), before AS ({_HDA_SCORES_SQL}),
after AS (WITH category_tree AS (FROM merged) SELECT DISTINCT prediction_id, score FROM ({_HDA_SCORES_SQL}))
SELECT deployment, count(*) AS row_count, avg(b.score) AS old_hda_score, avg(a.score) AS new_hda_score,
       count(*) FILTER (a.score > b.score) AS raised_rows, count(*) FILTER (a.score < b.score) AS lowered_rows
FROM before b JOIN after a USING (prediction_id) GROUP BY deployment
"""

CATEGORY_PATHS = f"""
WITH RECURSIVE {PATHS_CTE} SELECT cat_id, path, path[-1] AS root_id, len(path)::INT - 1 AS level FROM paths
"""

LEVEL_DISTRIBUTION = (
    f"SELECT level, count(*) AS category_count FROM ({CATEGORY_PATHS}) GROUP BY level"
)

SUBTREE_PRODUCT_COUNTS = f"""
WITH RECURSIVE {PATHS_CTE},
ids(id) AS (
    SELECT cat_id FROM category_tree UNION SELECT parent_id FROM category_tree UNION SELECT cat_id FROM labeled_products
),
members AS (
    SELECT cat_id AS own, unnest(coalesce(path, [cat_id])) AS id FROM labeled_products LEFT JOIN paths USING (cat_id)
),
sums AS (
    SELECT id, count(*) FILTER (own = id) AS direct, count(*) AS below, count(DISTINCT own) AS classes
    FROM members GROUP BY id
)
SELECT id AS cat_id, path IS NOT NULL AS in_tree, coalesce(len(path) - 1, 0)::INT AS level,
       coalesce(direct, 0) AS direct_products, coalesce(below, 0) AS subtree_products,
       coalesce(classes, 0) AS subtree_classes
FROM ids LEFT JOIN sums USING (id) LEFT JOIN paths ON paths.cat_id = id WHERE id IS NOT NULL
"""

PRODUCT_CATEGORY_LEVELS = f"""
WITH RECURSIVE {PATHS_CTE}
SELECT hash_id, cat_id, down[1] AS level_0_id, down[2] AS level_1_id, down[3] AS level_2_id,
       down[4] AS level_3_id, down[5] AS level_4_id,
       CASE WHEN cat_id IS NULL THEN 'unlabeled' WHEN path IS NULL THEN 'not_in_tree'
            WHEN cat_id IN (SELECT parent_id FROM category_tree) THEN 'inner' ELSE 'leaf' END AS label_kind
FROM (SELECT *, list_reverse(coalesce(path, [cat_id])) AS down FROM labeled_products LEFT JOIN paths USING (cat_id))
"""
