import random
from collections import Counter
from itertools import combinations
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql.functions import array, avg, col, inline

from shelfmark.llm import queries
from shelfmark.llm.corpus import load, coalesce_empty
from shelfmark.llm.quality_rules import apply_quality_rules
from shelfmark.llm.robust_covariance import (
    MinimumCovarianceDeterminant,
    chi_square_quantile,
)
from shelfmark.llm.text_statistics import text_statistics
from shelfmark.llm.workspace import workspace
from tests.llm.support import (
    collect_by_doc_id,
    add_conflicting_columns,
    corpus,
    make_edge_case_documents,
    prose,
    words,
)
from tests.support import assert_rows, rows, make_df


def brute_force_quality_stats(text):
    text = text or ""
    tokens = words(text)
    lines = [line for line in text.split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    symbol_count, uppercase_count = sum(map(text.count, "#*$%&|<>")), sum(
        map(str.isupper, text)
    )
    base_stats = (
        len(tokens),
        len("".join(tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return *base_stats, len(lines), len(set(tokens)), uppercase_count


def test_text_statistics_match_brute_force(spark):
    rng = random.Random(5)
    fragments = ["a ", "a ", "a\n", "B# ", "\n \n"]
    texts = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(45)))) for n in range(300)
    ]
    documents = (
        texts
        + make_edge_case_documents()
        + [(920, "again " * 50_000), (921, "x " * 8), (922, "x " * 9)]
    )
    stats_df = corpus(spark, documents).select(
        "doc_id", inline(array(text_statistics(coalesce_empty())))
    )
    assert_rows(
        stats_df, [(row[0], *brute_force_quality_stats(row[1])) for row in documents]
    )


def test_chi_square_quantiles_match_reference_values():
    assert [
        chi_square_quantile(0.975, 2),
        chi_square_quantile(0.999, 6),
    ] == pytest.approx([7.378, 22.458], abs=1e-3)


def test_mcd_is_robust_to_20_percent_outliers_per_group(spark):
    rng = np.random.default_rng(6)
    true_params = {
        1: ([0, 0], [[400, 320], [320, 400]]),
        2: ([500, -80], [[900, -300], [-300, 400]]),
    }
    points = []
    for group, (mean, covariance) in true_params.items():
        outliers = rng.normal(np.add(mean, [120, -220]), 5, (400, 2))
        points += [
            (group, *point)
            for point in np.vstack(
                [rng.multivariate_normal(mean, covariance, 1600), outliers]
            )
        ]
    with workspace(spark, "test") as ws:
        points_df = make_df(spark, "group int, x0 double, x1 double", points)
        estimator = MinimumCovarianceDeterminant(2)
        models = estimator.inverted(estimator.fit(ws, points_df)).collect()
    assert len(models) == 2
    for model in models:
        mean, covariance = true_params[model.group]
        estimated_covariance = np.linalg.inv(
            [[model.p0_0, model.p0_1], [model.p0_1, model.p1_1]]
        )
        assert [model.m0, model.m1] == pytest.approx(mean, abs=3)
        assert estimated_covariance == pytest.approx(np.array(covariance), rel=0.25)
        assert model.log_det == pytest.approx(
            np.log(np.linalg.det(estimated_covariance))
        )


def test_mcd_subset_matches_exhaustive_search(spark):
    rng = np.random.default_rng(7)
    estimator = MinimumCovarianceDeterminant(2, ridge=1e-9, tolerance=1e-9)
    inliers = rng.multivariate_normal([0, 0], [[0.04, 0.03], [0.03, 0.04]], (12, 9))
    groups = np.hstack([inliers, rng.normal([1, -1], 0.5, (12, 3, 2))])
    df = make_df(
        spark,
        "group int, x0 double, x1 double",
        [(n, *x) for n, group in enumerate(groups) for x in group],
    )
    with workspace(spark, "test") as ws:
        estimates = rows(
            estimator.best_subsets(ws, df), "group", "m0", "m1", "p0_0", "p0_1", "p1_1"
        )
    for points, (_, *mean, p00, p01, p11) in zip(groups, estimates, strict=True):
        subset = min(
            map(np.array, combinations(points, 9)),
            key=lambda candidate: np.linalg.det(np.cov(candidate.T)),
        )
        product = np.cov(subset.T) @ [[p00, p01], [p01, p11]]
        assert mean == pytest.approx(subset.mean(axis=0))
        assert product / product[0, 0] == pytest.approx(np.eye(2), abs=1e-5)


def test_rejects_document_that_only_violates_group_correlation(spark):
    def make_text(seed, word_length, sqrt_upper_ratio):
        rng = random.Random(seed)
        tokens = (
            "".join(rng.choices(ascii_lowercase, k=int(word_length + rng.random())))
            for _ in range(400)
        )
        return "".join(
            char.upper() if rng.random() < sqrt_upper_ratio**2 else char
            for char in " ".join(tokens)
        )

    # The uppercase ratio increases with word length in the first source, but not in the second.
    steps = np.linspace(0, 1, 300)
    documents = [
        (n, make_text(n, 6 * 3**t, 0.2 + 0.6 * t), "en", "coupled")
        for n, t in enumerate(steps)
    ]
    documents += [
        (300 + n, make_text(n, 6 * 3**t, 0.2 + 0.1 * (n % 7)), "de", "free")
        for n, t in enumerate(steps)
    ]
    documents += [
        (600 + n, make_text(n, 6 * 3**0.25, 0.65), *documents[300 * n][2:])
        for n in range(2)
    ]
    assert rows(
        apply_quality_rules(corpus(spark, documents)).filter("NOT kept"), "doc_id"
    ) == [(600,)]


def test_distances_vary_smoothly_with_group_size(spark):
    sizes = range(44, 56)
    documents = [(0, prose(n, 200), "en", "large") for n in range(600)]
    documents += [
        (size * (n == 0), prose(n, 60), "en", str(size))
        for size in sizes
        for n in range(size)
    ]
    distances = [
        dist
        for _, dist in rows(
            apply_quality_rules(corpus(spark, documents)), "doc_id", "distance"
        )[-12:]
    ]
    assert np.abs(np.diff(np.log(distances))).max() < 0.15


def test_scores_documents_by_group_with_fallback_to_parent_group(
    spark, assert_no_python
):
    def make_upper_text(seed):
        return prose(seed, 120).upper()

    documents = [(n, prose(n, 120), "en", "web") for n in range(200)]
    documents += [(n, make_upper_text(n), "en", None) for n in range(200, 255)]
    cases = [
        (300, make_upper_text(1), "en", "web"),
        (301, prose(1, 120), "en", None),
        (302, make_upper_text(2), "en", "tiny"),
    ]
    cases += [
        (303, prose(2, 120), "xx", "tiny"),
        (304, prose(3, 60).replace(" ", " | "), None, "tiny"),
    ]
    result_df = apply_quality_rules(
        add_conflicting_columns(
            corpus(spark, documents + cases + make_edge_case_documents())
        )
    )
    results = collect_by_doc_id(result_df)
    assert result_df.count() == len(documents + cases + make_edge_case_documents())
    assert all(results[n]["kept"] for n in range(255))
    assert [results[n]["kept"] for n in range(300, 305)] == [
        False,
        False,
        False,
        True,
        False,
    ]
    assert not any(results[n]["base_failed"] for n in range(300, 305))
    assert {
        (results[n]["base_failed"], results[n]["kept"], results[n]["distance"])
        for n in range(900, 905)
    } == {(True, False, None)}
    assert_no_python(result_df)


def test_single_document_is_not_an_outlier(spark):
    result_df = apply_quality_rules(
        corpus(spark, [(1, prose(1, 20).upper()), (2, prose(2, 19))])
    )
    assert rows(result_df, "doc_id", "kept", "distance") == [
        (1, True, 0),
        (2, False, None),
    ]
    assert apply_quality_rules(corpus(spark, [])).count() == 0


def test_quality_outliers_query_keeps_good_documents_and_rejects_bad_ones(
    spark, data_dir
):
    scored_df = queries.quality_outliers(spark, data_dir).filter("NOT base_failed")
    scored_df = scored_df.join(load(spark, data_dir, "labels"), "doc_id")
    pass_rates = dict(
        rows(scored_df.groupBy("quality").agg(avg(col("kept").cast("int"))))
    )
    assert pass_rates[1] >= 0.97 and pass_rates[0] <= 0.1
