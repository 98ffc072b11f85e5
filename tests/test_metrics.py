import math
import random
from collections import defaultdict

import numpy as np
import pytest

from shelfmark.operators import confidence, diagnostics, metrics
from shelfmark.plans.evaluation import run_hda_report
from shelfmark.queries import evaluation
from shelfmark.queries.shared_sql import (
    HDA_SCORES_CTE,
    LOGGED_PREDICTIONS_CTE,
    PATHS_CTE,
)
from shelfmark.sources.versions import VersionStore
from tests.support import (
    PARENTS,
    accuracy,
    assert_rows,
    credit,
    query_duckdb_rows,
    macro_f1,
    rows,
    make_df,
)

PAIRS_SCHEMA = "cat_id bigint, predicted_cat_id bigint"

# True label, predicted label, lowest common ancestor, level difference, match kind.
CASES = [
    (100, 100, 100, 0, "exact"),
    (100, 101, 10, 1, "partial"),
    (100, 10, 10, 1, "partial"),
    (10, 1000, 10, 0, "partial"),
    (100, 110, 1, 2, "partial"),
    (10000, 11, 1, 4, "partial"),
    (100, 20, None, 0, "none"),
    (999, 999, 999, 0, "exact"),
    (999, 100, None, 0, "none"),
    (71, 72, 70, 1, "partial"),
]


@pytest.fixture
def predictions(spark):
    return make_df(
        spark, PAIRS_SCHEMA, [*CASES, (None, 100), (100, None), (None, None)]
    )


def test_scores_pairs_by_lowest_common_ancestor(predictions, index):
    scored_df = metrics.with_hda_scores(metrics.answered(predictions), index)
    assert_rows(
        scored_df.select(
            "cat_id", "predicted_cat_id", "lca_id", "level_diff", "match_kind", "score"
        ),
        [(*case, 0.0 if case[2] is None else math.exp(-case[3])) for case in CASES],
    )


def test_report_job_writes_null_predictions_separately(
    spark, predictions, tree, tmp_path
):
    predictions.write.parquet(f"{tmp_path}/log")
    tree.write.parquet(f"{tmp_path}/tree")
    (report,) = rows(
        run_hda_report(spark, f"{tmp_path}/log", f"{tmp_path}/tree", f"{tmp_path}/out")
    )
    assert report == pytest.approx((0.425729, 2, 6, 2, 0.2, 0.6, 0.2, 0.9, 4), abs=1e-6)
    version_dir = VersionStore(spark, f"{tmp_path}/out").latest()
    assert rows(spark.read.parquet(f"{version_dir}/unanswered")) == [(100, None)]


def test_computes_all_quality_metrics(predictions, index):
    (report,) = rows(
        metrics.evaluate(predictions, index), "row_count", *metrics.QUALITY_METRICS
    )
    assert report == pytest.approx(
        (10, 0.2, 0.086580, 0.425729, 0.2, 0.6, 0.9), abs=1e-6
    )


def test_no_labeled_rows_yield_zero_hda_and_null_rates(spark, index):
    unlabeled_df = make_df(spark, PAIRS_SCHEMA, [(None, 1)])
    assert rows(
        metrics.hda_report(metrics.scored_confusion_counts(unlabeled_df, index))
    ) == [(0.0, 0, 0, 0, None, None, None, None, 0)]
    assert rows(metrics.evaluate(unlabeled_df, index)) == [
        (0, None, None, 0.0, None, None, None)
    ]


@pytest.fixture(scope="module")
def random_log():
    rng = random.Random(7)
    cat_ids = [*PARENTS, 70, 999]
    confidences = [
        0.0,
        -0.0,
        1.0,
        0.3,
        0.3,
        55.0,
        -0.1,
        math.nan,
        None,
        *(1 - n * 1e-12 for n in range(40)),
    ]
    return [
        (
            rng.choice(["a", "a", "A", None]),
            *rng.choices(cat_ids, k=2),
            rng.choice(confidences),
        )
        for _ in range(600)
    ]


@pytest.fixture
def log(spark, random_log):
    return make_df(
        spark, f"deployment string, {PAIRS_SCHEMA}, confidence double", random_log
    )


def test_macro_f1_per_group_matches_brute_force(log, random_log, either_size):
    groups = defaultdict(list)
    for deployment, label, prediction, _ in random_log:
        groups[deployment].append((label, prediction))
    quality_df = metrics.quality(
        metrics.confusion_counts(log, ["deployment"]), ["deployment"]
    )
    assert_rows(
        quality_df,
        [
            (name, len(pairs), accuracy(pairs), macro_f1(pairs))
            for name, pairs in groups.items()
        ],
    )
    macro_f1_df = (
        metrics.per_class_f1(log, ["deployment"])
        .select("deployment", "macro_f1")
        .distinct()
    )
    assert_rows(
        macro_f1_df, [(name, macro_f1(pairs)) for name, pairs in groups.items()]
    )


def test_threshold_curve_matches_brute_force(log, random_log, index):
    valid_rows = [row for row in random_log if row[3] is not None and 0 <= row[3] <= 1]
    expected = []
    for deployment, threshold in {(row[0], abs(row[3])) for row in valid_rows}:
        deployment_rows = [row for row in valid_rows if row[0] == deployment]
        pairs = [row[1:3] for row in deployment_rows if row[3] >= threshold]
        hda = sum(credit(*pair) for pair in pairs) / len(pairs)
        expected.append(
            (
                deployment,
                len(pairs),
                threshold,
                len(pairs) / len(deployment_rows),
                accuracy(pairs),
                hda,
            )
        )
    curve_df = confidence.threshold_curve(log, index, ["deployment"])
    assert_rows(
        curve_df.select(
            "deployment",
            "accepted_rows",
            "threshold",
            "coverage",
            "accuracy",
            "hda_score",
        ),
        expected,
    )


def test_confidence_of_one_falls_into_last_bin(spark):
    values = [(1, 1, 1.0), (1, 2, 0.9), (1, 2, 0.0), (1, 1, math.nan), (1, 1, 90.0)]
    log_df = make_df(spark, f"{PAIRS_SCHEMA}, confidence double", values)
    assert_rows(
        confidence.calibration(log_df), [(0, 1, 0.0, 0.0, 0.3), (9, 2, 0.95, 0.5, 0.3)]
    )


def test_compares_deployments_on_latest_predictions_for_shared_products(spark, index):
    log_df = make_df(
        spark,
        f"prediction_id bigint, deployment string, hash_id string, {PAIRS_SCHEMA}",
        [
            *[(1, "live", "a", 100, 100), (3, "live", "a", 100, None)],
            *[(2, "live", "a", 100, 20)] * 2,
            *[
                (4, "new", "a", 10, 100),
                (5, "new", "b", 10, 10),
                (6, None, "a", 10, 10),
                (7, "apart", "b", 10, 10),
            ],
            *[(8, "live", None, 10, 10), (9, "new", None, 10, 10)],
        ],
    )
    assert rows(diagnostics.compare_deployments(log_df, index)) == [
        ("new", 1, 0.0, 0.0, 1.0, 0.0, 1, 0, 0)
    ]


def test_bootstrap_interval_has_zero_width_for_identical_scores(spark, index):
    values = [("a", 10, 10)] * 3 + [(None, 10, 20), ("b", 10, 10), ("b", 10, 20)]
    log_df = make_df(spark, f"deployment string, {PAIRS_SCHEMA}", values)
    intervals_df = diagnostics.hda_bootstrap_interval(log_df, index, ["deployment"])
    assert rows(intervals_df) == [
        ("a", 3, 1.0, 1.0, 1.0),
        ("b", 2, 0.5, 0.0, 1.0),
        (None, 1, 0.0, 0.0, 0.0),
    ]


def test_bootstrap_interval_is_deterministic_and_close_to_normal_approximation(
    spark, data_dir
):
    moments_sql = "SELECT deployment, count(*), avg(score), stddev_pop(score) / sqrt(count(*)) FROM graded GROUP BY ALL"
    expected = query_duckdb_rows(
        data_dir,
        f"WITH RECURSIVE {LOGGED_PREDICTIONS_CTE}, {HDA_SCORES_CTE} {moments_sql}",
    )
    intervals_df = evaluation.hda_bootstrap_interval(spark, data_dir)
    actual = rows(intervals_df)
    for (*summary, low, high), (deployment, count, mean, std_error) in zip(
        actual, expected, strict=True
    ):
        assert summary == [deployment, count, pytest.approx(mean)]
        if count >= 200:
            assert (low, high) == pytest.approx(
                (mean - 1.96 * std_error, mean + 1.96 * std_error), abs=0.25 * std_error
            )
    assert [row[3:] for row in rows(intervals_df)] == [row[3:] for row in actual]


def test_approximate_quantiles_have_at_most_one_percent_rank_error(spark, data_dir):
    expected = query_duckdb_rows(
        data_dir,
        """SELECT deployment, predicted_cat_id, list(confidence) FROM prediction_log
           WHERE predicted_cat_id IS NOT NULL AND confidence BETWEEN 0 AND 1 GROUP BY ALL""",
    )
    estimates = rows(evaluation.approx_confidence_quantiles(spark, data_dir))
    for actual_row, (*key, values) in zip(estimates, expected, strict=True):
        assert actual_row[:3] == (*key, len(values))
        for probability, quantile in zip((0.1, 0.5, 0.9), actual_row[3:]):
            assert quantile in values
            assert (
                np.less(values, quantile).mean() <= probability + 0.01
                and np.less_equal(values, quantile).mean() >= probability - 0.01
            )


def test_product_in_two_child_categories_is_counted_once(spark, index):
    values = [("", 71), ("", 72), ("", 72), ("a", 72), (None, 71), ("b", None)]
    log_df = make_df(spark, "hash_id string, predicted_cat_id bigint", values)
    assert rows(diagnostics.approx_subtree_products(log_df, index)) == [
        (70, 4, 2),
        (71, 1, 1),
        (72, 3, 2),
    ]


def test_approximate_product_counts_are_close_to_exact_counts(spark, data_dir):
    expected = query_duckdb_rows(
        data_dir,
        f"""WITH RECURSIVE {PATHS_CTE}
            SELECT node, count(*), count(DISTINCT hash_id)
            FROM (SELECT hash_id, unnest(coalesce(path, [predicted_cat_id])) AS node
                  FROM prediction_log LEFT JOIN paths ON paths.cat_id = predicted_cat_id)
            WHERE hash_id IS NOT NULL AND node IS NOT NULL GROUP BY node""",
    )
    for actual_row, expected_row in zip(
        rows(evaluation.approx_subtree_products(spark, data_dir)), expected, strict=True
    ):
        assert actual_row == (
            *expected_row[:2],
            pytest.approx(expected_row[2], rel=0.03, abs=1),
        )
