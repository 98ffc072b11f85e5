"""Persistent versions of a manifest by path copying (Driscoll et al., 1989), and the audit that builds on them.

Updating a leaf never mutates the stored tree. It creates a version with new copies of the leaf's ancestors, one per
level, that shares every other node. Each version is a row that joins the one block it needs on each tier, so versions
stay distributed across the cluster even though all their paths converge at the root.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    element_at,
    expr,
    octet_length,
    size,
    struct,
    to_json,
    when,
)

from shelfmark.llm.manifest import (
    Manifest,
    TreeShape,
    corpus_tree_key,
    root_from_proof,
    leaf_digest,
    parent_digest,
    with_proofs,
)
from shelfmark.llm.workspace import broadcast_if_small, materialize_result, workspace

_NODE_BYTES = 96


def copy_paths(manifest: Manifest, changes: DataFrame) -> DataFrame:
    """Create one version per row of ``changes``, which holds a leaf's ``lang``, ``position`` and ``new_leaf`` digest.

    Adds ``copies``, the version's copied nodes from the new leaf up to its root, and that root as ``version_root``.
    Versions are independent of each other, even when they update the same leaf.
    """
    version_columns = (
        struct("*").alias("change"),
        struct("lang").alias("tree"),
        "position",
        array("new_leaf").alias("copies"),
    )
    versions = _copy_ancestors(
        changes.select(*version_columns), manifest.language_tiers, manifest.shape
    )
    subroots = broadcast_if_small(
        manifest.subroots, octet_length(to_json("language")) + _NODE_BYTES
    )
    versions = versions.selectExpr("change", "copies", "tree AS language").join(
        subroots, "language"
    )
    versions = _copy_ancestors(
        versions.select("*", corpus_tree_key()), manifest.corpus_tiers, manifest.shape
    )
    return versions.select(
        "change.*", "copies", element_at("copies", -1).alias("version_root")
    )


def _copy_ancestors(
    versions: DataFrame, tiers: list[DataFrame], shape: TreeShape
) -> DataFrame:
    """Append each version's recomputed ancestor digests to ``copies``, working up through one block per tier."""
    path = col("copies")
    for tier in tiers:
        blocks = broadcast_if_small(
            tier, col("size") * _NODE_BYTES + octet_length(to_json("tree"))
        )
        versions = versions.withColumn("block", shape.block()).join(
            blocks, ["tree", "block"]
        )
        for level in range(shape.block_height):
            extended_path = concat(
                path, array(parent_digest(element_at(path, -1), shape.siblings(level)))
            )
            versions = versions.withColumn(
                "copies", when(size("levels") > level, extended_path).otherwise(path)
            )
        versions = versions.selectExpr("change", "tree", "block AS position", "copies")
    return versions


def audit(manifest: Manifest, documents: DataFrame) -> DataFrame:
    """Verify the current ``documents`` against a manifest. Return its leaves with their proofs and audit status.

    ``status`` is 'intact' if any row still has the leaf's digest. Otherwise it is 'changed' if a row with the same
    ``doc_id`` is not in the manifest (the lowest such digest is the replacement), or else 'missing', which is treated
    as a change to the empty string's digest. ``folded_root`` is the root of the version with only that change or, for
    an intact leaf, the root recomputed from its proof. ``verified`` is true if it equals the manifest's root.

    Ids are compared null-safely. One row satisfies all leaves with its digest, so a change in the number of duplicates
    shows only in a new manifest's root. If ``documents`` is empty, every leaf is missing. Use
    ``find_new_or_changed_rows`` to detect added rows.
    """
    expected = manifest.leaves.withColumn("id", struct("doc_id"))
    current = documents.select(
        expr("struct(bigint(doc_id) AS doc_id) AS id"), leaf_digest().alias("leaf")
    )
    with workspace(documents.sparkSession, "audit") as work:
        current = work.store(current.distinct())
        unmatched = current.join(
            expected.select("leaf").distinct(), "leaf", "left_anti"
        )
        replacements = work.store(
            unmatched.groupBy("id").agg(F.min("leaf").alias("found"))
        )
        changes = expected.join(current, "leaf", "left_anti").join(
            replacements, "id", "left"
        )
        change_exprs = (
            "IF(found IS NULL, 'missing', 'changed') AS status",
            "coalesce(found, sha2('', 256)) AS new_leaf",
        )
        versions = materialize_result(
            copy_paths(manifest, changes.selectExpr("lang", "position", *change_exprs)),
            "versions",
        )

    leaf_key = struct("lang", "position").alias("place")
    audited = manifest.leaves.select("*", leaf_key).join(
        versions.select(leaf_key, "status", "version_root"), "place", "left"
    )
    audited = with_proofs(audited.drop("place").fillna({"status": "intact"}), manifest)
    audited = audited.withColumn(
        "folded_root",
        coalesce("version_root", root_from_proof(col("leaf"), col("proof"))),
    )
    return audited.selectExpr(
        "* EXCEPT (version_root)", "folded_root = root AS verified"
    )


def find_new_or_changed_rows(manifest: Manifest, documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``leaf`` for each row that is not in the manifest because it is new or has changed."""
    digests = documents.select("doc_id", leaf_digest().alias("leaf"))
    return digests.join(
        manifest.leaves.select("leaf").distinct(), "leaf", "left_anti"
    ).select("doc_id", "leaf")
