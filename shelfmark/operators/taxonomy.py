"""Category tree operators: root paths, levels and rollups.

``index_tree`` traverses the tree once; downstream operators join against its result. Multiple roots and arbitrary
depth are supported. Any parent, label or predicted id that has no row in the tree is treated as a root.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfmark.functions.sql import columns, quoted
from shelfmark.operators.lookups import gathered, lookup, materialize

# Each pass multiplies the traversed path length by this factor. One pass covers a tree with this many levels.
_GROWTH_PER_PASS = 5


class InvalidTreeError(ValueError):
    """Raised when the tree contains a cycle or a category with conflicting parents."""


def parent_edges(tree: DataFrame) -> DataFrame:
    """Return the distinct ``(cat_id, parent_id)`` edges. Roots have no parent edge."""
    return (
        tree.filter("cat_id IS NOT NULL AND parent_id IS NOT NULL")
        .select("cat_id", "parent_id")
        .distinct()
    )


def tree_nodes(tree: DataFrame) -> DataFrame:
    """Return one row per id that appears in ``tree`` as a category or a parent.

    ``line_count`` is the number of rows with that ``cat_id``. ``conflict`` is true if those rows have different
    parents, counting null as a distinct value; ``parent_id`` is null in that case.
    """
    node_refs = tree.filter("cat_id IS NOT NULL").selectExpr(
        "stack(2, cat_id, parent_id, true, parent_id, NULL, false) AS (cat_id, parent, listed)"
    )
    conflict_sql = "count(parent) > 0 AND (min(parent) < max(parent) OR count(parent) < count_if(listed))"
    return (
        node_refs.filter("cat_id IS NOT NULL")
        .groupBy("cat_id")
        .agg(
            *columns(
                f"IF({conflict_sql}, NULL, min(parent)) AS parent_id",
                "count_if(listed) AS line_count",
                "bool_or(NOT listed) AS has_children",
                f"{conflict_sql} AS conflict",
            )
        )
    )


def traverse_to_roots(
    nodes: DataFrame,
    trail: str,
    extended: str,
    step_bytes: int = 0,
    find_cycles: bool = False,
) -> DataFrame:
    """Traverse from every node to its root using pointer jumping, in O(log depth) passes.

    ``nodes`` has one row per node: ``cat_id``, the ``next_id`` to visit, and an accumulator column, named by
    ``trail``, that summarizes the nodes visited so far. ``extended`` is a SQL expression that combines it with
    ``rest``, the accumulator of ``next_id``. ``step_bytes`` is the accumulator's growth in bytes per node.

    In the materialized result ``next_id`` is null unless the path reaches a cycle. With ``find_cycles``, traversal
    continues until the remaining ``next_id`` values are exactly the nodes on cycles.
    """
    nodes = materialize(nodes)
    passthrough_cols = [
        name for name in nodes.columns if name not in ("next_id", trail)
    ]
    progress_exprs = (
        ["count(next_id)", "count(DISTINCT next_id)"]
        if find_cycles
        else ["count(next_id)"]
    )
    path_length, previous_counts = 1, None
    while True:
        jump_table = lookup(
            nodes, "cat_id AS next_id", "next_id AS onward", f"{trail} AS rest"
        )
        for _ in range(_GROWTH_PER_PASS - 1):
            nodes = nodes.join(jump_table, "next_id", "left").selectExpr(
                *passthrough_cols,
                f"IF(next_id IS NULL, {trail}, {extended}) AS {trail}",
                "onward AS next_id",
            )
        path_length *= _GROWTH_PER_PASS
        nodes = materialize(nodes, row_bytes=64 + step_bytes * path_length)
        if nodes.filter("next_id IS NOT NULL").isEmpty():
            return nodes
        current_counts = gathered(nodes).selectExpr(*progress_exprs).first()
        if current_counts == previous_counts:
            return nodes
        previous_counts = current_counts


def index_tree(tree: DataFrame) -> DataFrame:
    """Return the materialized ``tree_nodes`` with the ``path`` from each node to its root.

    Raises ``InvalidTreeError`` on conflicting parents and on cycles.
    """
    nodes = tree_nodes(tree).selectExpr(
        "*", "parent_id AS next_id", "array(cat_id) AS path"
    )
    index = traverse_to_roots(nodes, "path", "concat(path, rest)", step_bytes=8)
    invalid_nodes = index.filter("conflict OR next_id IS NOT NULL")
    if not invalid_nodes.isEmpty():
        node = invalid_nodes.select("cat_id", "conflict").orderBy("cat_id").first()
        reason = (
            "has conflicting parents" if node.conflict else "lies on or below a cycle"
        )
        raise InvalidTreeError(f"category {node.cat_id} {reason}")
    return index


def with_path(
    df: DataFrame, index: DataFrame, category_col: str = "cat_id", name: str = "path"
) -> DataFrame:
    """Add a column ``name`` with the path from the category in ``category_col`` to its root."""
    paths = lookup(index, f"cat_id AS {category_col}", f"path AS {name}")
    return df.join(paths, category_col, "left").withColumn(
        name, expr(f"coalesce({name}, array({category_col}))")
    )


def explode_ancestors(
    df: DataFrame, index: DataFrame, category_col: str = "cat_id"
) -> DataFrame:
    """Explode each row into one row per ``node_id`` on its category's path. Aggregate by category first."""
    return with_path(df, index, category_col).selectExpr(
        "* EXCEPT (path)", "explode(path) AS node_id"
    )


def category_paths(index: DataFrame) -> DataFrame:
    """Return the path, root and level of every category that has a row in the tree. Roots are at level 0."""
    return index.filter("line_count > 0").selectExpr(
        "cat_id", "path", "element_at(path, -1) AS root_id", "size(path) - 1 AS level"
    )


def level_distribution(index: DataFrame) -> DataFrame:
    """Count the categories at each level."""
    return (
        category_paths(index).groupBy("level").agg(expr("count(*) AS category_count"))
    )


def subtree_counts(counts: DataFrame, index: DataFrame) -> DataFrame:
    """Roll up ``(cat_id, row_count)`` by subtree, including empty branches and labels missing from the tree."""
    nodes = index.selectExpr("cat_id", "0L AS row_count", "line_count > 0 AS in_tree")
    entries = with_path(
        nodes.unionByName(counts.selectExpr("cat_id", "row_count", "false AS in_tree")),
        index,
    )
    return (
        entries.selectExpr(
            "row_count",
            "in_tree",
            "size(path) AS length",
            "posexplode(path) AS (steps, cat_id)",
        )
        .groupBy("cat_id")
        .agg(
            *columns(
                "bool_or(in_tree AND steps = 0) AS in_tree",
                "min(length - 1 - steps) AS level",
                "sum(IF(steps = 0, row_count, 0)) AS direct_products",
                "sum(row_count) AS subtree_products",
                "count_if(row_count > 0) AS subtree_classes",
            )
        )
    )


def with_category_levels(
    products: DataFrame, index: DataFrame, levels: int = 5
) -> DataFrame:
    """Add the label's ancestor at each of the top ``levels`` levels, and its node type as ``label_kind``."""
    nodes = lookup(index, "cat_id", "path", "line_count", "has_children")
    return products.join(nodes, "cat_id", "left").selectExpr(
        *map(quoted, products.columns),
        *(
            f"try_element_at(coalesce(path, array(cat_id)), {-1 - n}) AS level_{n}_id"
            for n in range(levels)
        ),
        """CASE WHEN cat_id IS NULL THEN 'unlabeled'
                WHEN coalesce(line_count, 0) = 0 THEN 'not_in_tree'
                WHEN has_children THEN 'inner'
                ELSE 'leaf' END AS label_kind""",
    )
