"""A Merkle manifest: a root digest that commits to every row of a corpus, with a short inclusion proof per row.

The documents of each language form a Merkle tree, and the roots of those trees (subroots) form the corpus tree. Both
are stored in aligned blocks. A block holds a fixed span of consecutive nodes and their ancestors up to a single digest,
which is a node of the next tier. A task therefore needs only one block at a time. No Python runs on executors.
"""

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    first,
    flatten,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from shelfmark.llm.workspace import scalar, workspace
from shelfmark.operators.ranking import with_rank
from shelfmark.sources import storage
from shelfmark.sources.versions import write_table

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
MAX_BLOCK_NODES = 1 << 15

_LEAF_SCHEMA = "doc_id bigint, lang string, position bigint, leaf string"
_SUBROOT_SCHEMA = "language struct<lang: string>, position bigint, subroot string"
_BLOCK_SCHEMA = "tree struct<lang: string>, block bigint, size int, levels array<array<string>>, digest string"


@dataclass(frozen=True)
class TreeShape:
    """Merkle tree layout: ``fan_out`` consecutive nodes per parent and ``block_height`` levels per stored block.

    The fan-out affects the digests; the block height only affects how the work is partitioned.
    """

    fan_out: int = 8
    block_height: int = 3

    def __post_init__(self):
        if self.fan_out < 2 or self.block_height < 1 or self.span > MAX_BLOCK_NODES:
            raise ValueError(
                f"a node needs two children, and a block from one level up to {MAX_BLOCK_NODES:,} nodes"
            )

    @property
    def span(self) -> int:
        return self.fan_out**self.block_height

    def block(self) -> Column:
        """Return the index of the block containing the node at ``position``."""
        return expr(f"position DIV {self.span}")

    def siblings(self, level: int) -> Column:
        """Return the sibling digests ``before`` and ``after`` the ancestor of ``position`` at a block's ``level``."""
        nodes = f"get(levels, {level})"
        node_index = f"int(position % {self.span} DIV {self.fan_out**level})"
        child_index = f"{node_index} % {self.fan_out}"
        left_siblings = (
            f"slice({nodes}, {node_index} - {child_index} + 1, {child_index})"
        )
        right_siblings = (
            f"slice({nodes}, {node_index} + 2, {self.fan_out - 1} - {child_index})"
        )
        return expr(f"struct({left_siblings} AS before, {right_siblings} AS after)")


DEFAULT_SHAPE = TreeShape()


@dataclass(frozen=True)
class Manifest:
    """A stored manifest. ``leaves`` has ``doc_id``, ``lang``, the ``position`` within the language, and ``leaf``.

    ``language_tiers`` are the blocks from the leaves up to the ``subroots``, ``corpus_tiers`` those up to the ``root``.
    """

    root: str
    shape: TreeShape
    leaves: DataFrame
    subroots: DataFrame
    language_tiers: list[DataFrame]
    corpus_tiers: list[DataFrame]


def leaf_digest() -> Column:
    """Return the SHA-256 of the ``LEAF_FIELDS``, each encoded as ``<byte length>:<text>``, or ``-`` if null."""
    values = (col(name).cast("string") for name in LEAF_FIELDS)
    fields = (
        concat(octet_length(value).cast("string"), lit(":"), value) for value in values
    )
    return sha2(concat(*(coalesce(field, lit("-")) for field in fields)), 256)


def parent_digest(digest: Column, siblings: Column) -> Column:
    return sha2(concat_ws("", siblings["before"], digest, siblings["after"]), 256)


def corpus_tree_key() -> Column:
    """Return the constant key of the corpus tree, whose leaves are the subroots."""
    return expr("struct(string(NULL) AS lang) AS tree")


def build_manifest(
    documents: DataFrame, folder: str, shape: TreeShape = DEFAULT_SHAPE
) -> Manifest:
    """Write the manifest of ``documents`` to a new ``folder``. Texts are read once and never shuffled.

    Within a language, leaves are sorted by ``doc_id``. Each group of ``fan_out`` consecutive nodes, including a final
    partial group, is reduced to the SHA-256 of their hex digests until one node remains. Subroots are sorted bytewise
    by language, nulls first, and reduced in the same way. The root is independent of row order and partitioning.

    Null and empty fields hash differently. Every row is a leaf, including duplicates; null ids sort last, and ties
    are broken by digest. Only ``LEAF_FIELDS`` are covered. The root of an empty corpus is the empty string's digest.
    """
    spark = documents.sparkSession
    digests = documents.select(
        col("doc_id").cast("bigint"), "lang", leaf_digest().alias("leaf")
    )
    with workspace(spark, "manifest") as work:
        # A unique tiebreaker avoids skew by spreading the ranking of many identical rows across tasks.
        digests = work.store(digests.withColumn("copy", monotonically_increasing_id()))
        leaves = with_rank(
            digests, "place", [asc_nulls_last("doc_id"), "leaf", "copy"], ["lang"]
        ).drop("copy")
        leaves = write_table(_with_positions(leaves), f"{folder}/leaves")
    nodes = leaves.selectExpr(
        "struct(lang) AS tree", "position", "width", "leaf AS digest"
    )
    language_roots, n_language_tiers = _write_tiers(
        nodes, shape, f"{folder}/language_tiers"
    )

    subroots = with_rank(
        language_roots.selectExpr("tree AS language", "digest AS subroot"),
        "place",
        ["language"],
    )
    subroots = write_table(_with_positions(subroots), f"{folder}/subroots")
    nodes = subroots.select(
        corpus_tree_key(), "position", "width", col("subroot").alias("digest")
    )
    corpus_root, n_corpus_tiers = _write_tiers(nodes, shape, f"{folder}/corpus_tiers")

    root_digest = scalar(corpus_root, coalesce(first("digest"), sha2(lit(""), 256)))
    tier_counts = {"language_tiers": n_language_tiers, "corpus_tiers": n_corpus_tiers}
    storage.write_json(
        spark,
        f"{folder}/manifest.json",
        {"root": root_digest, "shape": asdict(shape), "tiers": tier_counts},
    )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> Manifest:
    """Load a completed manifest that ``build_manifest`` wrote to ``folder``."""

    def read_table(name: str, schema: str) -> DataFrame:
        return spark.read.schema(schema).parquet(f"{folder}/{name}")

    metadata = storage.read_json(spark, f"{folder}/manifest.json")
    tiers = {
        name: [read_table(f"{name}/{n}", _BLOCK_SCHEMA) for n in range(count)]
        for name, count in metadata["tiers"].items()
    }
    tables = read_table("leaves", _LEAF_SCHEMA), read_table("subroots", _SUBROOT_SCHEMA)
    return Manifest(metadata["root"], TreeShape(**metadata["shape"]), *tables, **tiers)


def _with_positions(ranked: DataFrame) -> DataFrame:
    return ranked.selectExpr(
        "* EXCEPT (place, place_total)", "place - 1 AS position", "place_total AS width"
    )


def _write_tiers(
    nodes: DataFrame, shape: TreeShape, folder: str
) -> tuple[DataFrame, int]:
    """Write the tiers that reduce each tree of ``width`` nodes to its root. Return the roots and the tier count."""
    max_width = scalar(nodes, F.max("width")) or 1
    n_tiers = 0
    while shape.span**n_tiers < max_width:
        blocks = write_table(_build_blocks(nodes, shape), f"{folder}/{n_tiers}")
        nodes = blocks.selectExpr(
            "tree",
            "block AS position",
            f"(width - 1) DIV {shape.span} + 1 AS width",
            "digest",
        )
        n_tiers += 1
    return nodes, n_tiers


def _build_blocks(nodes: DataFrame, shape: TreeShape) -> DataFrame:
    """Group nodes into aligned blocks with bottom-up ``levels``, omitting levels where the tree has only one node."""
    sorted_digests = sort_array(collect_list(struct("position", "digest")))["digest"]
    blocks = nodes.groupBy("tree", "width", shape.block().alias("block")).agg(
        sorted_digests.alias("top")
    )
    blocks = blocks.selectExpr(
        "*", "size(top) AS size", "CAST(array() AS array<array<string>>) AS levels"
    )
    parent_digest_sql = f"sha2(array_join(slice(top, first, {shape.fan_out}), ''), 256)"
    for level in range(shape.block_height):
        has_multiple_nodes = f"width > {shape.fan_out**level}"
        blocks = blocks.selectExpr(
            "* EXCEPT (top, levels)",
            f"IF({has_multiple_nodes}, concat(levels, array(top)), levels) AS levels",
            f"IF({has_multiple_nodes}, transform(sequence(1, size(top), {shape.fan_out}), first -> {parent_digest_sql}), top) AS top",
        )
    return blocks.selectExpr("* EXCEPT (top)", "top[0] AS digest")


def with_proofs(leaves: DataFrame, manifest: Manifest) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to rows that identify manifest leaves by ``lang`` and ``position``.

    For each level from the leaf to the root, ``proof`` holds the sibling digests ``before`` and ``after`` the leaf's
    ancestor. The upper part of a proof is computed once per block and propagated to its descendants.
    """
    shape = manifest.shape
    root = lit(manifest.root).alias("root")
    empty_proof = (
        array()
        .cast("array<struct<before: array<string>, after: array<string>>>")
        .alias("proof")
    )
    subroots = manifest.subroots.select("*", empty_proof)
    if tiers := manifest.corpus_tiers:
        subroots = _extend_proofs(
            tiers[-1].select("tree", empty_proof),
            tiers,
            manifest.subroots.select("*", corpus_tree_key()),
            shape,
        )
    language_roots = subroots.selectExpr("language AS tree", "subroot", "proof")
    target_leaves = leaves.select(
        struct("*").alias("row"), struct("lang").alias("tree"), "position"
    )
    return _extend_proofs(
        language_roots, manifest.language_tiers, target_leaves, shape
    ).select("row.*", "subroot", root, "proof")


def _extend_proofs(
    roots: DataFrame, tiers: list[DataFrame], target_leaves: DataFrame, shape: TreeShape
) -> DataFrame:
    """Join ``target_leaves`` to the columns of their tree's root, extending its ``proof`` down to each leaf."""
    block_proof = F.slice(
        array(*map(shape.siblings, range(shape.block_height))), 1, size("levels")
    )
    upper_proofs = roots.withColumn("block", lit(0).cast("bigint"))
    for tier in reversed(tiers[1:]):
        positions = expr(
            f"explode(sequence(block * {shape.span}, block * {shape.span} + size - 1))"
        )
        nodes = tier.join(upper_proofs, ["tree", "block"]).withColumn(
            "position", positions
        )
        nodes = nodes.withColumns(
            {"proof": concat(block_proof, "proof"), "block": col("position")}
        )
        upper_proofs = nodes.select(*upper_proofs.columns)
    target_leaves = target_leaves.withColumn("block", shape.block())
    if not tiers:
        return target_leaves.join(upper_proofs, ["tree", "block"])
    leaf_blocks = tiers[0].join(upper_proofs, ["tree", "block"])
    return target_leaves.join(leaf_blocks.hint("merge"), ["tree", "block"]).withColumn(
        "proof", concat(block_proof, "proof")
    )


def root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf and its proof. Only the published root is needed to verify the result."""
    return aggregate(proof, leaf, parent_digest)


def proof_digest(proof: Column) -> Column:
    """Return the SHA-256 of all digests in a proof, concatenated level by level and from left to right."""
    siblings = flatten(
        transform(proof, lambda level: concat(level["before"], level["after"]))
    )
    return sha2(array_join(siblings, ""), 256)
