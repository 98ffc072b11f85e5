"""Tests for Merkle manifests. The tampered texts are synthetic."""

import hashlib
from itertools import groupby

import pytest
from pyspark.sql.functions import col

from shelfmark.llm.manifest import (
    TreeShape,
    build_manifest,
    root_from_proof,
    proof_digest,
    read_manifest,
    with_proofs,
)
from shelfmark.llm.manifest_versions import audit, copy_paths, find_new_or_changed_rows
from tests.llm.support import (
    add_conflicting_columns,
    corpus,
    make_edge_case_documents,
    make_invalid_utf8_document,
)
from tests.support import rows, make_df

SMALL_TREE_SHAPE = TreeShape(fan_out=2, block_height=2)
LANGUAGE_SIZES = {"en": 65, "de": 16, "Zz": 1, "": 2, "é": 5, "😀": 9, "\uffff": 3}
DOCUMENTS = make_edge_case_documents() + [
    (1000 + 7 * n + k, f"Text {n}", lang, "web", n)
    for k, (lang, size) in enumerate(LANGUAGE_SIZES.items())
    for n in range(size)
]


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def compute_leaf_hash(doc_id, text, lang, source, n_chars=None):
    values = doc_id, source, lang, n_chars, text
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def build_tree_levels(nodes, fan_out):
    levels = [nodes]
    while len(nodes) > 1:
        levels.append(
            nodes := [
                digest(*nodes[start : start + fan_out])
                for start in range(0, len(nodes), fan_out)
            ]
        )
    return levels


def compute_leaves_by_language(documents):
    def sort_key(row):
        return (
            row[2] is not None,
            (row[2] or "").encode(),
            row[0] is None,
            row[0] or 0,
            compute_leaf_hash(*row),
        )

    language_groups = groupby(sorted(documents, key=sort_key), lambda row: row[2])
    return {
        lang: [compute_leaf_hash(*row) for row in group]
        for lang, group in language_groups
    }


def brute_force_merkle_path(leaves, lang, position, fan_out):
    """Build the tree from scratch and return the leaf-to-root path, the language subroot and the inclusion proof."""
    trees = {
        language: build_tree_levels(hashes, fan_out)
        for language, hashes in leaves.items()
    }
    corpus_levels = build_tree_levels(
        [levels[-1][0] for levels in trees.values()], fan_out
    )
    path, proof = [leaves[lang][position]], []
    for levels, index in (
        (trees[lang], position),
        (corpus_levels, list(trees).index(lang)),
    ):
        for nodes, parents in zip(levels, levels[1:]):
            group_start = index - index % fan_out
            proof.append(
                {
                    "before": nodes[group_start:index],
                    "after": nodes[index + 1 : group_start + fan_out],
                }
            )
            path.append(parents[index := index // fan_out])
    return path, trees[lang][-1][0], proof


@pytest.fixture(scope="module")
def manifest(spark, tmp_path_factory):
    manifest_dir = f"{tmp_path_factory.mktemp('manifest')}/stored"
    build_manifest(
        add_conflicting_columns(corpus(spark, DOCUMENTS)),
        manifest_dir,
        SMALL_TREE_SHAPE,
    )
    return read_manifest(spark, manifest_dir)


def check_proofs(manifest, documents):
    proofs_df = with_proofs(manifest.leaves, manifest)
    proofs_df = proofs_df.select(
        "*", root_from_proof(col("leaf"), col("proof")), proof_digest(col("proof"))
    )
    leaves = compute_leaves_by_language(documents)
    proof_rows = rows(proofs_df)
    assert len({row[1:3] for row in proof_rows}) == len(proof_rows) == len(documents)
    for _, lang, position, *actual in proof_rows:
        path, subroot, proof = brute_force_merkle_path(
            leaves, lang, position, manifest.shape.fan_out
        )
        siblings = (
            node for level in proof for node in level["before"] + level["after"]
        )
        assert actual == [
            path[0],
            subroot,
            path[-1],
            proof,
            path[-1],
            digest(*siblings),
        ]


def test_multi_tier_proofs_match_brute_force(manifest):
    assert (len(manifest.language_tiers), len(manifest.corpus_tiers)) == (4, 2)
    check_proofs(manifest, DOCUMENTS)


@pytest.mark.parametrize(
    "documents", [DOCUMENTS[::-1], DOCUMENTS[:1], DOCUMENTS[:2], DOCUMENTS[:1] * 600]
)
def test_default_tree_shape_handles_single_and_duplicate_leaves(
    spark, tmp_path, documents
):
    default_manifest = build_manifest(corpus(spark, documents), f"{tmp_path}/manifest")
    check_proofs(default_manifest, documents)
    assert set(
        rows(audit(default_manifest, corpus(spark, documents)), "status", "verified")
    ) == {("intact", True)}


def test_copy_paths_matches_changed_path_in_rebuilt_tree(spark, manifest, either_size):
    leaves = compute_leaves_by_language(DOCUMENTS)
    changes = [
        (lang, pos, digest(f"{lang} {pos}"))
        for lang, hashes in leaves.items()
        for pos in range(len(hashes))
    ]
    changes.append(("en", 0, digest("a second version of one leaf")))
    versions = rows(
        copy_paths(
            manifest,
            make_df(spark, "lang string, position bigint, new_leaf string", changes),
        )
    )
    assert len(versions) == len(changes)
    for lang, pos, new_leaf, copied_path, root in versions:
        updated_leaves = leaves | {
            lang: [*leaves[lang][:pos], new_leaf, *leaves[lang][pos + 1 :]]
        }
        assert (
            copied_path
            == brute_force_merkle_path(
                updated_leaves, lang, pos, SMALL_TREE_SHAPE.fan_out
            )[0]
        )
        assert root == copied_path[-1] != manifest.root


def test_audit_detects_changed_missing_and_added_rows(
    spark, manifest, assert_no_python
):
    edits = {
        900: (900, "", "en", "web"),
        903: (903, "One", "en", "web"),
        None: (None, "other", "en", "web"),
    }
    current_docs = [edits.get(row[0], row) for row in DOCUMENTS if row[0] != 906] + [
        (5, "new", "en", "web")
    ]
    documents_df = add_conflicting_columns(corpus(spark, current_docs))
    audit_df = audit(manifest, documents_df)
    leaves = compute_leaves_by_language(DOCUMENTS)
    audit_rows = rows(
        audit_df, "doc_id", "lang", "position", "status", "folded_root", "verified"
    )
    assert len(audit_rows) == len(DOCUMENTS)
    for doc_id, lang, pos, status, folded_root, verified in audit_rows:
        assert status == (
            "changed" if doc_id in edits else "missing" if doc_id == 906 else "intact"
        )
        new_leaf = (
            compute_leaf_hash(*edits[doc_id])
            if doc_id in edits
            else digest() if doc_id == 906 else leaves[lang][pos]
        )
        updated_leaves = leaves | {
            lang: [*leaves[lang][:pos], new_leaf, *leaves[lang][pos + 1 :]]
        }
        assert (
            folded_root
            == brute_force_merkle_path(
                updated_leaves, lang, pos, SMALL_TREE_SHAPE.fan_out
            )[0][-1]
        )
        assert verified == (status == "intact")
    assert rows(find_new_or_changed_rows(manifest, documents_df), "doc_id") == [
        (5,),
        (900,),
        (903,),
        (None,),
    ]
    assert_no_python(audit_df)


def test_leaf_hash_uses_raw_text_bytes(spark, tmp_path):
    documents_df = make_invalid_utf8_document(spark, "a").selectExpr(
        "*", "'en' AS lang", "NULL AS source", "NULL AS n_chars"
    )
    assert (
        build_manifest(documents_df, f"{tmp_path}/manifest").root
        == hashlib.sha256(b"1:1-2:en-2:\xffa").hexdigest()
    )


def test_empty_corpora(spark, manifest, tmp_path):
    empty_manifest = build_manifest(corpus(spark, []), f"{tmp_path}/manifest")
    assert (
        empty_manifest.root == digest()
        and audit(empty_manifest, corpus(spark, DOCUMENTS[:2])).count() == 0
    )
    assert set(rows(audit(manifest, corpus(spark, [])), "status", "verified")) == {
        ("missing", False)
    }
