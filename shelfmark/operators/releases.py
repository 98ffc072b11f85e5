"""Parse, validate and merge new category tree releases from raw CSV lines.

Lines are matched against the CSV grammar here because Spark's CSV reader silently repairs malformed quoting.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, regexp_extract

from shelfmark.functions.sql import columns
from shelfmark.functions.text import category_id
from shelfmark.operators.taxonomy import traverse_to_roots, tree_nodes

HEADER = "cat_id,parent_id,cat_name"
MAX_TREE_LEVEL = 4

_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN},{_FIELD_PATTERN},{_FIELD_PATTERN}\z"


def parse_release(lines_df: DataFrame) -> DataFrame:
    """Add a ``status`` to each ``(line_no, line_text)`` row, plus the typed fields where the status is 'ok'.

    The other statuses are 'blank', 'header', 'malformed', 'bad_id' and 'bad_parent'. Lines with an invalid parent
    id are rejected, because parsing it as null would create a spurious root.
    """
    fields = ("id_text", "parent_text", "name_text")
    unquote_template = """IF(startswith({0}, '"'), replace(substr({0}, 2, length({0}) - 2), '""', '"'), {0})"""
    status_sql = f"""CASE WHEN line_text = '' THEN 'blank'
                      WHEN line_text = '{HEADER}' THEN 'header'
                      WHEN NOT well_formed THEN 'malformed'
                      WHEN cat_id IS NULL THEN 'bad_id'
                      WHEN parent_id IS NULL AND trim(parent_text) <> '' THEN 'bad_parent'
                      ELSE 'ok' END"""
    return (
        lines_df.select(
            "line_no",
            "line_text",
            col("line_text").rlike(_RECORD_PATTERN).alias("well_formed"),
            *(
                regexp_extract("line_text", _RECORD_PATTERN, n).alias(name)
                for n, name in enumerate(fields, 1)
            ),
        )
        .withColumns({name: expr(unquote_template.format(name)) for name in fields})
        .withColumns(
            {"cat_id": category_id("id_text"), "parent_id": category_id("parent_text")}
        )
        .selectExpr(
            "line_no",
            "line_text",
            f"{status_sql} AS status",
            "IF(status = 'ok', cat_id, NULL) AS cat_id",
            "IF(status = 'ok', parent_id, NULL) AS parent_id",
            "IF(status = 'ok', nullif(name_text, ''), NULL) AS cat_name",
        )
    )


def filter_accepted_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the typed rows for lines with status 'ok'."""
    return parsed_df.filter("status = 'ok'").select(
        "line_no", "cat_id", "parent_id", "cat_name"
    )


def validate_release(
    accepted_df: DataFrame, max_level: int = MAX_TREE_LEVEL
) -> DataFrame:
    """Assign a ``status`` to each category in the accepted lines by traversing its ancestors.

    'conflict', 'cycle' and 'below_broken' nodes have a null ``level``. All others are valid: 'missing_parent' (the
    traversal ends at an id that no accepted line defines), 'too_deep' or 'ok'.
    """
    initial_state_sql = "named_struct('steps', 0, 'at_conflict', conflict, 'at_missing', line_count = 0) AS ending"
    traversal_df = traverse_to_roots(
        tree_nodes(accepted_df).selectExpr(
            "*", "parent_id AS next_id", initial_state_sql
        ),
        trail="ending",
        extended="struct(ending.steps + 1 + rest.steps AS steps, rest.at_conflict, rest.at_missing)",
        find_cycles=True,
    )
    cycle_nodes_df = (
        traversal_df.filter("next_id IS NOT NULL")
        .selectExpr("next_id AS cat_id", "true AS on_cycle")
        .distinct()
    )
    return (
        traversal_df.filter("line_count > 0")
        .join(cycle_nodes_df, "cat_id", "left")
        .selectExpr(
            "cat_id",
            "parent_id",
            "line_count",
            "IF(next_id IS NULL AND NOT ending.at_conflict, ending.steps, NULL) AS level",
            f"""CASE WHEN conflict THEN 'conflict'
                     WHEN on_cycle THEN 'cycle'
                     WHEN level IS NULL THEN 'below_broken'
                     WHEN ending.at_missing THEN 'missing_parent'
                     WHEN level > {max_level} THEN 'too_deep'
                     ELSE 'ok' END AS status""",
        )
    )


def merge_release(
    tree: DataFrame, accepted_df: DataFrame, validation_df: DataFrame
) -> DataFrame:
    """Upsert a release's valid nodes into ``tree`` and add each category's ``change_kind``.

    Nothing is deleted, so old labels stay valid: existing nodes are 'held' if invalid in the release, 'absent' if omitted.
    """
    names_df = accepted_df.groupBy("cat_id").agg(
        *columns("max_by(cat_name, line_no) AS new_name")
    )
    release_df = validation_df.selectExpr(
        "cat_id", "parent_id AS new_parent", "level IS NOT NULL AS sound"
    )
    return (
        tree.selectExpr("cat_id", "parent_id", "cat_name", "true AS stored")
        .join(release_df.join(names_df, "cat_id"), "cat_id", "full")
        .filter("stored OR sound")
        .selectExpr(
            "cat_id",
            "IF(sound, new_parent, parent_id) AS parent_id",
            "IF(sound, new_name, cat_name) AS cat_name",
            """CASE WHEN sound IS NULL THEN 'absent'
                    WHEN NOT sound THEN 'held'
                    WHEN stored IS NULL THEN 'added'
                    WHEN new_parent IS DISTINCT FROM parent_id THEN 'moved'
                    WHEN new_name IS DISTINCT FROM cat_name THEN 'renamed'
                    ELSE 'unchanged' END AS change_kind""",
        )
    )
