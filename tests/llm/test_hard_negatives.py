from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from shelfmark.llm import cover_tree
from shelfmark.llm.corpus import SCHEMAS
from shelfmark.llm.cover_tree import CoverTree, covering_radius
from shelfmark.llm.hard_negatives import MiningConfig, mine_hard_negatives
from tests.llm.support import add_conflicting_columns
from tests.support import rows, make_df

UNBOUNDED_SCORE_RANGE = -(2**62), 2**62


def make_clustered_vectors(rng, count, dim, centers=12, spread=6):
    """Generate integer vectors with widely varying norms, clustered around random centers."""
    centroids = rng.normal(size=(centers, dim)) * rng.uniform(20, 200, (centers, 1))
    return np.floor(
        centroids[rng.integers(centers, size=count)]
        + rng.normal(0, spread, (count, dim))
    ).astype(np.int64)


def brute_force_triples(records, is_anchor, config):
    valid_by_id = {}
    for vec_id, vector, label in records:
        if None not in (vec_id, vector, label) and all(
            x is not None and np.isfinite(x) for x in vector
        ):
            entry = label, [
                int(np.floor(config.scale * float(np.float32(x)))) for x in vector
            ]
            valid_by_id[vec_id] = min(entry, valid_by_id.get(vec_id, entry))
    triples = []
    for anchor in filter(is_anchor, valid_by_id):
        label, vector = valid_by_id[anchor]
        scores = {
            other: sum(x * y for x, y in zip(vector, valid_by_id[other][1]))
            for other in valid_by_id
            if other != anchor
        }
        ranked = sorted(scores, key=lambda other: (-scores[other], other))
        for positive in [other for other in ranked if valid_by_id[other][0] == label][
            : config.positives
        ]:
            low, high = (
                config.min_percent * scores[positive],
                config.max_percent * scores[positive],
            )
            candidates = [
                other
                for other in ranked
                if valid_by_id[other][0] != label and low <= 100 * scores[other] <= high
            ]
            for rank, negative in enumerate(candidates[: config.negatives], 1):
                triples.append(
                    (
                        anchor,
                        positive,
                        rank,
                        negative,
                        scores[positive],
                        scores[negative],
                    )
                )
    return sorted(triples)


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants(monkeypatch):
    monkeypatch.setattr(cover_tree, "LEAF_ROWS", 4)
    vectors = make_clustered_vectors(np.random.default_rng(0), 600, 5)
    tree = CoverTree(
        np.vstack([vectors, vectors[:1].repeat(50, axis=0), np.zeros((9, 5), np.int64)])
    )
    np.testing.assert_allclose(np.linalg.norm(tree.points, axis=1), 1)
    nodes, leaf_rows = [tree.root], []
    for node in nodes:
        nodes += node.children
        leaf_rows += [] if node.children else node.rows.tolist()
        cosines = tree.points[node.rows] @ tree.points[node.center]
        assert np.arccos(cosines.clip(-1, 1)).max() <= covering_radius(node.level)
        if node.children:
            level = min(child.level for child in node.children)
            assert node.children[0].center == node.center and level > node.level
            for left, right in combinations(node.children, 2):
                assert tree.points[left.center] @ tree.points[right.center] < np.cos(
                    covering_radius(level) - 2e-6
                )
    assert sorted(leaf_rows) == list(range(659))


@pytest.mark.parametrize(
    "draw",
    [
        lambda rng: make_clustered_vectors(rng, 900, 6),
        lambda rng: rng.integers(-2, 3, (900, 3)),
        lambda rng: rng.integers(-99, 99, (900, 64)),
        lambda rng: 2**29 + rng.integers(-3, 3, (900, 4)),
    ],
    ids=["clustered", "tied", "uniform", "beyond doubles"],
)
def test_search_matches_brute_force(monkeypatch, draw):
    monkeypatch.setattr(cover_tree, "LEAF_ROWS", 8)
    rng = np.random.default_rng(1)
    vectors = draw(rng)
    queries = np.vstack([vectors[:40], -vectors[:3], 0 * vectors[:1]])
    scores = queries @ vectors.T
    low, high = np.take_along_axis(
        scores[None], rng.integers(900, size=(2, 44, 4)), axis=2
    )
    low[:, 0], high[:, 0] = UNBOUNDED_SCORE_RANGE
    result = CoverTree(vectors).search(
        queries, low, high, 3, lambda query, row: (query + row) % 3 > 0
    )

    expected = []
    for (query, window), min_score in np.ndenumerate(low):
        query_scores = scores[query]
        candidates = [
            row
            for row in range(900)
            if (query + row) % 3
            and min_score <= query_scores[row] <= high[query, window]
        ]
        expected += [
            (query, window, row, query_scores[row])
            for row in sorted(candidates, key=lambda row: -query_scores[row])[:3]
        ]
    assert list(zip(*result[:4])) == expected


def test_search_prunes_nodes_outside_score_windows(monkeypatch):
    monkeypatch.setattr(cover_tree, "LEAF_ROWS", 32)
    vectors = make_clustered_vectors(np.random.default_rng(2), 6000, 16, centers=40)
    tree, queries = CoverTree(vectors), vectors[:100]
    median_scores = np.median(queries @ vectors.T, axis=1, keepdims=True).astype(
        np.int64
    )
    for low, high in (UNBOUNDED_SCORE_RANGE, (median_scores - 500, median_scores)):
        result = tree.search(
            queries, 0 * median_scores + low, 0 * median_scores + high, 3, np.not_equal
        )
        assert len(result.row) > 200 and result.scored_pairs < 0.35 * 100 * 6000


@pytest.mark.parametrize(
    "mining",
    [MiningConfig(), MiningConfig(2, 4, 10, 100, scale=3, tile_numbers=16 * 40)],
)
def test_triples_match_brute_force_on_edge_cases(spark, mining):
    rng = np.random.default_rng(3)
    records = [
        (i, (x / 256).tolist(), i % 4)
        for i, x in enumerate(make_clustered_vectors(rng, 200, 6, spread=40))
    ]
    records += (
        [(200 + i, records[0][1], i % 2) for i in range(100)]
        + records[:5]
        + [(3, [9.0] * 6, 7)]
    )
    records += [
        (300, None, 1),
        (303, [1.0] * 6, None),
        (None, [9.0] * 6, 1),
        (306, [], 2),
        (-309, [0.5, -0.25], 2),
    ]
    records += [
        (312 + i, [9.0, invalid] * 3, 1)
        for i, invalid in enumerate([None, float("nan"), float("inf"), -float("inf")])
    ]
    records += [
        (318, [0.0] * 6, 3),
        (321, [0.1] * 40, 0),
        (324, [0.3] * 6, 99),
        (327, [1.0], 98),
        (328, [-1.0], 98),
    ]
    embeddings = (
        add_conflicting_columns(make_df(spark, SCHEMAS["embeddings"], records))
        .withColumn("vector", lit(1))
        .repartition(3)
    )
    result_df = mine_hard_negatives(embeddings, col("vec_id") % 3 == 0, mining)
    assert (
        rows(result_df)
        == brute_force_triples(records, lambda vec_id: vec_id % 3 == 0, mining)
        != []
    )


@pytest.mark.parametrize(
    "values", [[], [(1, [1.0], 1), (3, [0.7], 2)], [(0, [1.0], 1)], [(0, None, None)]]
)
def test_returns_no_triples_without_anchors_or_positives(spark, values):
    assert (
        mine_hard_negatives(
            make_df(spark, SCHEMAS["embeddings"], values), col("vec_id") == 0
        ).count()
        == 0
    )


def test_rejects_vectors_whose_scores_could_overflow():
    with pytest.raises(ValueError, match="64 bits"):
        CoverTree(np.array([[2**40, 1]]))
