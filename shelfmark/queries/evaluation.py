"""Evaluation metrics for logged predictions, mostly per deployment. The log is not deduplicated on load."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.operators import confidence, diagnostics, metrics
from shelfmark.operators.labels import class_counts
from shelfmark.plans.evaluation import run_hda_report
from shelfmark.queries.inputs import LIVE_DEPLOYMENT, load_tree_index
from shelfmark.sources.storage import new_scratch_path
from shelfmark.sources.tables import load, table_path

_DEPLOYMENT_KEYS = ("deployment",)


def _load_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "prediction_log")


def hda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hierarchical distance accuracy (HDA) and match statistics over the whole log."""
    log_path = table_path(data_dir, "prediction_log")
    tree_path = table_path(data_dir, "category_tree")
    return run_hda_report(spark, log_path, tree_path, new_scratch_path(spark, "hda"))


def lowest_common_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest common ancestor, level difference and HDA score per (true, predicted) category pair."""
    pairs = metrics.scored_confusion_counts(
        _load_prediction_log(spark, data_dir), load_tree_index(spark, data_dir)
    )
    return pairs.select(
        "cat_id", "predicted_cat_id", "row_count", "lca_id", "level_diff", "score"
    )


def match_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each prediction as an exact match, a partial match or no match."""
    scored = metrics.with_hda_scores(
        metrics.answered(_load_prediction_log(spark, data_dir)),
        load_tree_index(spark, data_dir),
    )
    return scored.select(
        "prediction_id",
        "hash_id",
        "cat_id",
        "predicted_cat_id",
        "match_kind",
        "level_diff",
        "score",
    )


def evaluate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six evaluation metrics, overall and per marketplace."""
    tree_index = load_tree_index(spark, data_dir)
    return metrics.evaluate_with_breakdown(
        _load_prediction_log(spark, data_dir),
        tree_index,
        _DEPLOYMENT_KEYS,
        "marketplace",
    )


def per_class_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per category, along with macro F1."""
    return metrics.per_class_f1(_load_prediction_log(spark, data_dir), _DEPLOYMENT_KEYS)


def compare_deployments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each non-live deployment with the live one on the products both have scored."""
    return diagnostics.compare_deployments(
        _load_prediction_log(spark, data_dir),
        load_tree_index(spark, data_dir),
        LIVE_DEPLOYMENT,
    )


def accuracy_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy at each level of the category tree."""
    return diagnostics.accuracy_by_level(
        _load_prediction_log(spark, data_dir),
        load_tree_index(spark, data_dir),
        _DEPLOYMENT_KEYS,
    )


def hda_by_subtree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and HDA per subtree to identify underperforming branches."""
    return diagnostics.hda_by_subtree(
        _load_prediction_log(spark, data_dir),
        load_tree_index(spark, data_dir),
        _DEPLOYMENT_KEYS,
    )


def top_confusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each true category's top three misclassifications by lost HDA score, across all deployments."""
    return diagnostics.top_confusions(
        _load_prediction_log(spark, data_dir), load_tree_index(spark, data_dir)
    )


def quality_by_class_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and HDA with categories bucketed by training row count."""
    train_counts = class_counts(load(spark, data_dir, "labeled_products"))
    tree_index = load_tree_index(spark, data_dir)
    return diagnostics.quality_by_class_size(
        _load_prediction_log(spark, data_dir),
        train_counts,
        tree_index,
        _DEPLOYMENT_KEYS,
    )


def hda_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute HDA with a 95% bootstrap confidence interval to distinguish real differences from noise."""
    return diagnostics.hda_bootstrap_interval(
        _load_prediction_log(spark, data_dir),
        load_tree_index(spark, data_dir),
        _DEPLOYMENT_KEYS,
    )


def approx_subtree_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct products predicted in each subtree, across all deployments."""
    return diagnostics.approx_subtree_products(
        _load_prediction_log(spark, data_dir), load_tree_index(spark, data_dir)
    )


def confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare prediction confidence with observed accuracy in ten bins."""
    return confidence.calibration(
        _load_prediction_log(spark, data_dir), _DEPLOYMENT_KEYS
    )


def confidence_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the coverage, accuracy and HDA of automatic categorization at each confidence threshold."""
    return confidence.threshold_curve(
        _load_prediction_log(spark, data_dir),
        load_tree_index(spark, data_dir),
        _DEPLOYMENT_KEYS,
    )


def approx_confidence_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate confidence quantiles per predicted category."""
    return confidence.approx_quantiles(
        _load_prediction_log(spark, data_dir), _DEPLOYMENT_KEYS
    )
