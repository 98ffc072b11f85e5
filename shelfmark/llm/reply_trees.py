"""Convert reply trees into conversations by selecting the highest-scoring root-to-leaf paths.

Paths are built and ranked using only ids, scores and digests. Message text is joined last and never materialized.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    desc,
    expr,
    lit,
    map_from_entries,
    md5,
    nanvl,
    octet_length,
    row_number,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
)

from shelfmark.llm.chat_template import DEFAULT_TEMPLATE, ChatTemplate
from shelfmark.llm.corpus import coalesce_empty, with_fields
from shelfmark.llm.workspace import (
    Workspace,
    broadcast_if_small,
    materialize_result,
    workspace,
)

# A tree within both limits is small enough to collect its messages into a single row.
SMALL_TREE_ROWS, SMALL_TREE_BYTES = 256, 4 << 20


def link_turns(turns: DataFrame) -> DataFrame:
    """Convert flat transcripts (``conv_id``, ``turn``, ``role``, ``text``) to messages linked to the previous turn.

    All rows are kept, including duplicates. Null turn numbers sort last, and ties are broken by role and then text.
    """
    turns = turns.select(
        "conv_id",
        "turn",
        coalesce_empty("role").alias("role"),
        coalesce_empty().alias("text"),
    )
    position = row_number().over(
        Window.partitionBy("conv_id").orderBy(asc_nulls_last("turn"), "role", "text")
    )
    return turns.withColumn("message_id", position).selectExpr(
        "conv_id",
        "message_id",
        "nullif(message_id - 1, 0) AS parent_id",
        "role",
        "text",
        "double(NULL) AS score",
    )


def format_best_paths(
    messages: DataFrame,
    branches: int | None = 1,
    template: ChatTemplate = DEFAULT_TEMPLATE,
) -> DataFrame:
    """Format the top ``branches`` root-to-leaf paths of each tree, or all paths if ``branches`` is None.

    ``messages`` has ``conv_id``, which identifies the tree, ``message_id``, ``parent_id``, ``role``, ``text`` and
    ``score``. The result has ``conv_id``, ``branch`` (1 is the best), ``leaf_id``, ``path_score``, and the
    ``formatted`` text and ``loss_spans`` from ``ChatTemplate.render``.

    A path's score is the mean of its message scores, ignoring null and NaN. Unscored paths rank last, and ties are
    broken by longer path and then lower leaf id. A message whose parent is null or missing is a root; messages in a
    cycle and their descendants have no root and are excluded. Rows are deduplicated on ``conv_id`` and ``message_id``,
    keeping the highest score. Null is a valid id, and a null role or text is treated as an empty string. Empty input
    gives empty output.
    """
    role = coalesce_empty("role")
    text = coalesce_empty()
    parent_id = col("parent_id").cast(messages.schema["message_id"].dataType)
    rows = messages.select(
        struct("conv_id").alias("tree"),
        _node_key(col("message_id")).alias("node"),
        when(parent_id.isNotNull(), _node_key(parent_id)).alias("parent"),
        nanvl(col("score").cast("double"), lit(None)).alias("score"),
        unhex(md5(concat_ws(":", octet_length(role), role, text))).alias("digest"),
        struct(role.alias("role"), text.alias("text")).alias("turn"),
    )
    with workspace(messages.sparkSession, "reply-trees") as work:
        nodes = work.store(_deduplicate_nodes(rows))
        jump_tables, path_totals = _build_jump_tables(work, nodes)
        steps = _expand_paths(
            work.store(_rank_paths(path_totals, branches)), jump_tables
        )
        path_steps = materialize_result(
            steps.join(nodes.select("node", "tree", "digest"), "node").drop("node"),
            "paths",
        )
        large_trees = materialize_result(_find_large_trees(nodes), "large-trees")

    paths = _with_turns(path_steps, rows.select("tree", "digest", "turn"), large_trees)
    paths = paths.selectExpr(
        "leaf.conv_id", "branch", "leaf.message_id AS leaf_id", "path_score", "turns"
    )
    return with_fields(paths, template.render(col("turns"))).drop("turns")


def _node_key(message_id: Column) -> Column:
    return struct("conv_id", message_id.alias("message_id"))


def _deduplicate_nodes(rows: DataFrame) -> DataFrame:
    """Keep the highest-scoring row per ``node``, without its text, plus row and byte counts over all its versions."""
    best = F.max(struct("score", "parent", "digest")).alias("best")
    n_bytes = F.sum(octet_length("turn.role") + octet_length("turn.text")).alias(
        "n_bytes"
    )
    nodes = rows.groupBy("tree", "node").agg(best, count("*").alias("n_rows"), n_bytes)
    return nodes.select("tree", "node", "best.*", "n_rows", "n_bytes")


def _find_large_trees(nodes: DataFrame) -> DataFrame:
    is_large = (F.sum("n_rows") > SMALL_TREE_ROWS) | (
        F.sum("n_bytes") > SMALL_TREE_BYTES
    )
    return (
        nodes.groupBy("tree")
        .agg(is_large.alias("is_large"))
        .filter("is_large")
        .select("tree")
    )


def _build_jump_tables(
    work: Workspace, nodes: DataFrame
) -> tuple[list[DataFrame], DataFrame]:
    """Return binary lifting tables (each node's ancestor 1, 2, 4, ... levels up) and the path totals per ``leaf``.

    Each row aggregates the path segment from ``node`` up to, but excluding, ``ancestor``. Self-joins double the
    segments until they reach a root, so depth d takes log2(d) joins, each producing at most one row per message.
    """
    # Decimal sums are independent of row order, so equally scored paths tie exactly.
    score = "CAST(CASE WHEN score > 1e15 THEN 1e15 WHEN score < -1e15 THEN -1e15 ELSE nvl(score, 0) END AS DEC(36, 12))"
    linked = nodes.join(
        nodes.selectExpr("node AS parent", "node AS ancestor"), "parent", "left"
    )
    initial_totals = (
        f"{score} AS total",
        "bigint(score IS NOT NULL) AS scored",
        "1L AS length",
    )
    segments = work.store(linked.selectExpr("node", "ancestor", *initial_totals))
    jump_tables = []
    resolved = segments.filter("ancestor IS NULL")
    prev_n_pending = None
    # Without cycles, every iteration reduces the number of pending segments. If it stalls, the rest lead into a cycle.
    while (
        n_pending := (pending := segments.filter("ancestor IS NOT NULL")).count()
    ) not in (0, prev_n_pending):
        jump_tables.append(pending.select("node", "ancestor"))
        ancestor_segments = resolved.union(pending).selectExpr(
            "node AS ancestor", "struct(*) AS above"
        )
        sums = (
            f"CAST({name} + above.{name} AS {dtype}) AS {name}"
            for name, dtype in segments.dtypes[2:]
        )
        segments = work.store(
            pending.join(ancestor_segments, "ancestor").selectExpr(
                "node", "above.ancestor", *sums
            )
        )
        resolved = resolved.union(segments.filter("ancestor IS NULL"))
        prev_n_pending = n_pending
    parents = nodes.selectExpr("parent AS node").distinct()
    return jump_tables, resolved.join(parents, "node", "left_anti").withColumnRenamed(
        "node", "leaf"
    )


def _expand_paths(paths: DataFrame, jump_tables: list[DataFrame]) -> DataFrame:
    """Expand ``paths`` into one row per ``node`` on each path, with the node's ``height`` above the leaf.

    Each height has a unique binary representation, so taking or skipping each jump visits every ancestor exactly once.
    """
    steps = paths.selectExpr("*", "leaf AS node", "0L AS height")
    for level, jump_table in reversed(list(enumerate(jump_tables))):
        stack_expr = (
            f"stack(2, node, height, ancestor, height + {1 << level}) AS (node, height)"
        )
        steps = (
            steps.join(jump_table, "node", "left")
            .selectExpr(*paths.columns, stack_expr)
            .filter("node IS NOT NULL")
        )
    return steps


def _rank_paths(path_totals: DataFrame, branches: int | None) -> DataFrame:
    paths = path_totals.withColumn(
        "path_score", expr("double(try_divide(total, CAST(scored AS DEC(12, 0))))")
    )
    rank_window = Window.partitionBy("leaf.conv_id").orderBy(
        desc("path_score"), desc("length"), "leaf.message_id"
    )
    ranked = paths.select(
        "leaf", "path_score", row_number().over(rank_window).alias("branch")
    )
    return ranked if branches is None else ranked.filter(col("branch") <= branches)


def _with_turns(
    steps: DataFrame, texts: DataFrame, large_trees: DataFrame
) -> DataFrame:
    """Return one row per path in ``steps``, with its ``turns`` in root-to-leaf order.

    A small tree's texts are shuffled once into a lookup map shared by its paths. To avoid skew, a large tree is
    partitioned by digest instead, and its texts are only collected per path.
    """
    large_trees = broadcast_if_small(large_trees, octet_length(to_json("tree")) + 32)
    small_steps, small_texts = (
        df.join(large_trees, "tree", "left_anti") for df in (steps, texts)
    )
    large_steps, large_texts = (
        df.join(large_trees, "tree", "left_semi") for df in (steps, texts)
    )

    turns_by_digest = map_from_entries(collect_set(struct("digest", "turn"))).alias(
        "by_digest"
    )
    small = _collect_path_values(small_steps, "digest").hint("shuffle_hash")
    small = small.join(small_texts.groupBy("tree").agg(turns_by_digest), "tree")
    small = small.selectExpr(
        "* EXCEPT (digests, by_digest)",
        "transform(digests, own -> by_digest[own]) AS turns",
    )
    large = large_steps.join(large_texts.distinct(), ["tree", "digest"])
    return small.unionByName(_collect_path_values(large, "turn"))


def _collect_path_values(steps: DataFrame, name: str) -> DataFrame:
    """Collect column ``name`` into one ``{name}s`` array per path, in root-to-leaf order."""
    ordered_values = sort_array(collect_list(struct("height", name)), asc=False)[name]
    return steps.groupBy("tree", "leaf", "branch", "path_score").agg(
        ordered_values.alias(f"{name}s")
    )
