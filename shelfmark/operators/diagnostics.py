"""Error analysis reports for logged predictions, by level, subtree, class size and deployment."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from shelfmark.functions.sql import columns
from shelfmark.operators.metrics import (
    with_hda_scores,
    scored_confusion_counts,
    answered,
    weighted_mean_sql,
)
from shelfmark.operators.taxonomy import explode_ancestors
from shelfmark.settings import DEFAULT_SEED

_QUALITY_AGGREGATES = (
    "sum(row_count) AS row_count",
    f"{weighted_mean_sql('cat_id = predicted_cat_id')} AS accuracy",
    f"{weighted_mean_sql('score')} AS hda_score",
)

_CLASS_SIZE_BUCKET = """CASE WHEN class_size IS NULL THEN '0'
                     WHEN class_size = 1 THEN '1'
                     WHEN class_size < 10 THEN '2-9'
                     WHEN class_size < 100 THEN '10-99'
                     WHEN class_size <= 1000 THEN '100-1000'
                     ELSE '1001+' END"""


def accuracy_by_level(
    predictions: DataFrame, index: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute how often the predicted path matches the true path at each level, down to the true category."""
    return (
        scored_confusion_counts(predictions, index, by)
        .selectExpr("*", "explode(sequence(0, size(true_path) - 1)) AS level")
        .groupBy(*by, "level")
        .agg(
            *columns(
                "sum(row_count) AS row_count",
                "sum(IF(level < shared_levels, row_count, 0)) AS correct_rows",
                f"{weighted_mean_sql('level < shared_levels')} AS accuracy",
            )
        )
    )


def hda_by_subtree(
    predictions: DataFrame, index: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute accuracy and HDA for the rows labeled within each subtree, and the fraction predicted within it."""
    return (
        scored_confusion_counts(predictions, index, by)
        .selectExpr("*", "posexplode(true_path) AS (steps, node_id)")
        .groupBy(*by, "node_id")
        .agg(
            *columns(
                *_QUALITY_AGGREGATES,
                f"{weighted_mean_sql('lca_id IS NOT NULL AND steps >= level_diff')} AS inside_rate",
            )
        )
    )


def top_confusions(predictions: DataFrame, index: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` misclassifications for each true category, ranked by lost credit."""
    return (
        scored_confusion_counts(predictions, index)
        .selectExpr(
            "cat_id",
            "predicted_cat_id",
            "row_count",
            "row_count * (1 - score) AS lost_credit",
            "row_count / sum(row_count) OVER (PARTITION BY cat_id) AS class_share",
        )
        .filter("cat_id <> predicted_cat_id")
        .selectExpr(
            "cat_id",
            "row_number() OVER (PARTITION BY cat_id ORDER BY lost_credit DESC, predicted_cat_id) AS confusion_rank",
            "* EXCEPT (cat_id)",
        )
        .filter(f"confusion_rank <= {k}")
    )


def quality_by_class_size(
    predictions: DataFrame,
    training_counts: DataFrame,
    index: DataFrame,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute accuracy and HDA, bucketed by the true category's training row count."""
    return (
        scored_confusion_counts(predictions, index, by)
        .join(
            training_counts.selectExpr("cat_id", "row_count AS class_size"),
            "cat_id",
            "left",
        )
        .groupBy(*by, expr(f"{_CLASS_SIZE_BUCKET} AS size_band"))
        .agg(*columns("count(DISTINCT cat_id) AS category_count", *_QUALITY_AGGREGATES))
    )


def compare_deployments(
    predictions: DataFrame, index: DataFrame, baseline: str = "live"
) -> DataFrame:
    """Compare each deployment with ``baseline``, using the latest predictions for products scored by both."""
    valid_df = answered(predictions).filter("hash_id IS NOT NULL")
    is_baseline = col("deployment") == baseline
    latest = columns(
        *(
            f"max_by({name}, prediction_id) AS {name}"
            for name in ("cat_id", "predicted_cat_id")
        )
    )
    candidate_df = with_hda_scores(
        valid_df.filter(~is_baseline).groupBy("deployment", "hash_id").agg(*latest),
        index,
    )
    baseline_df = with_hda_scores(
        valid_df.filter(is_baseline).groupBy("hash_id").agg(*latest), index
    )
    return (
        candidate_df.join(
            baseline_df.selectExpr(
                "hash_id",
                "cat_id = predicted_cat_id AS live_hit",
                "score AS live_score",
            ),
            "hash_id",
        )
        .groupBy("deployment")
        .agg(
            *columns(
                "count(*) AS products",
                "avg(int(cat_id = predicted_cat_id)) AS accuracy",
                "avg(int(live_hit)) AS live_accuracy",
                "avg(score) AS hda_score",
                "avg(live_score) AS live_hda_score",
                "count_if(score > live_score) AS wins",
                "count_if(score < live_score) AS losses",
                "count_if(score = live_score) AS draws",
            )
        )
    )


def compare_trees(
    predictions: DataFrame,
    old_index: DataFrame,
    new_index: DataFrame,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute HDA for the same predictions under two tree indexes, to separate taxonomy changes from model changes."""
    old_scores = scored_confusion_counts(predictions, old_index, by).selectExpr(
        *by, "cat_id", "predicted_cat_id", "row_count", "score AS old_score"
    )
    return (
        with_hda_scores(old_scores, new_index)
        .groupBy(*by)
        .agg(
            *columns(
                "sum(row_count) AS row_count",
                f"{weighted_mean_sql('old_score')} AS old_hda_score",
                f"{weighted_mean_sql('score')} AS new_hda_score",
                "sum(IF(score > old_score, row_count, 0)) AS raised_rows",
                "sum(IF(score < old_score, row_count, 0)) AS lowered_rows",
            )
        )
    )


def hda_bootstrap_interval(
    predictions: DataFrame,
    index: DataFrame,
    by: Sequence[str],
    confidence_level: float = 0.95,
    num_resamples: int = 10_000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute each group's HDA with a percentile bootstrap confidence interval.

    Credit takes one value per tree level, or 0, so resampling rows is equivalent to a multinomial draw
    over those few values. This gives a true bootstrap whose cost does not grow with the row count.
    """

    @arrow_udf("array<double>")
    def compute_interval(histograms: pa.Array) -> pa.Array:
        bounds = []
        for histogram in histograms:
            credits, counts = (
                column.to_numpy() for column in histogram.values.flatten()
            )
            total = counts.sum()
            means = (
                np.random.default_rng(seed).multinomial(
                    total, counts / total, num_resamples
                )
                @ credits
                / total
            )
            bounds.append(
                np.quantile(
                    means, [(1 - confidence_level) / 2, (1 + confidence_level) / 2]
                )
            )
        return pa.array(bounds, pa.list_(pa.float64()))

    return (
        scored_confusion_counts(predictions, index, by)
        .groupBy(*by, "score")
        .agg(*columns("sum(row_count) AS row_count"))
        .groupBy(*by)
        .agg(
            *columns(
                "sum(row_count) AS row_count",
                f"{weighted_mean_sql('score')} AS hda_score",
                "sort_array(collect_list(struct(score, row_count))) AS histogram",
            )
        )
        .withColumn("bounds", compute_interval("histogram"))
        .selectExpr(
            *by,
            "row_count",
            "hda_score",
            "bounds[0] AS hda_low",
            "bounds[1] AS hda_high",
        )
    )


def approx_subtree_products(
    predictions: DataFrame, index: DataFrame, sketch_bits: int = 15
) -> DataFrame:
    """Return the row count and approximate distinct product count predicted under each node.

    Per-category HyperLogLog sketches are merged up the tree, which avoids shuffling product ids.
    The standard error is about ``1.04 / sqrt(2 ** sketch_bits)``, or 0.6% by default.
    """
    # Hash the id first because HLL sketches ignore empty strings.
    per_category = (
        predictions.filter("hash_id IS NOT NULL AND predicted_cat_id IS NOT NULL")
        .groupBy("predicted_cat_id")
        .agg(
            *columns(
                "count(*) AS row_count",
                f"hll_sketch_agg(xxhash64(hash_id), {sketch_bits}) AS sketch",
            )
        )
    )
    return (
        explode_ancestors(per_category, index, "predicted_cat_id")
        .groupBy("node_id")
        .agg(
            *columns(
                "sum(row_count) AS row_count",
                "hll_sketch_estimate(hll_union_agg(sketch)) AS distinct_products",
            )
        )
    )
