"""Queries over the current category tree and its next release."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.operators import taxonomy
from shelfmark.operators.diagnostics import compare_trees
from shelfmark.operators.labels import class_counts
from shelfmark.operators.releases import (
    filter_accepted_lines,
    merge_release,
    parse_release,
    validate_release,
)
from shelfmark.plans import releases
from shelfmark.queries.inputs import load_tree_index
from shelfmark.sources.storage import new_scratch_path
from shelfmark.sources.tables import load


def _load_accepted_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_accepted_lines(
        parse_release(load(spark, data_dir, "category_csv_lines"))
    )


def load_category_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the release, write accepted rows and rejected lines separately, and return each line's status."""
    return releases.load_release(
        load(spark, data_dir, "category_csv_lines"), new_scratch_path(spark, "release")
    )


def validate_category_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the release's conflicting parents, cycles, missing parents and excess depth."""
    return releases.check_release(
        _load_accepted_lines(spark, data_dir), new_scratch_path(spark, "release-check")
    )


def merge_category_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the release's valid nodes into the tree, publish it, and return each category's change type."""
    tree_df = load(spark, data_dir, "category_tree")
    return releases.apply_release(
        tree_df, _load_accepted_lines(spark, data_dir), new_scratch_path(spark, "tree")
    )


def release_hda_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each deployment's HDA before and after merging the release, holding predictions fixed."""
    accepted_df = _load_accepted_lines(spark, data_dir)
    merged_tree_df = merge_release(
        load(spark, data_dir, "category_tree"),
        accepted_df,
        validate_release(accepted_df),
    )
    predictions_df = load(spark, data_dir, "prediction_log")
    return compare_trees(
        predictions_df,
        load_tree_index(spark, data_dir),
        taxonomy.index_tree(merged_tree_df),
        ["deployment"],
    )


def category_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's path to the root, root ID and level."""
    return taxonomy.category_paths(load_tree_index(spark, data_dir))


def level_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the categories at each tree level."""
    return taxonomy.level_distribution(load_tree_index(spark, data_dir))


def subtree_product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return direct and subtree counts of training products for each node."""
    class_counts_df = class_counts(load(spark, data_dir, "labeled_products"))
    return taxonomy.subtree_counts(class_counts_df, load_tree_index(spark, data_dir))


def product_category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training product's category at each of the five tree levels."""
    products_df = load(spark, data_dir, "labeled_products").select("hash_id", "cat_id")
    return taxonomy.with_category_levels(products_df, load_tree_index(spark, data_dir))
