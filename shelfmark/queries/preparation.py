"""Queries for label encoding, sampling and splitting of the training data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfmark.operators import labels, sampling
from shelfmark.operators.lookups import materialize
from shelfmark.operators.preparation import TrainingSet
from shelfmark.plans import preparation
from shelfmark.queries.inputs import CURRENT_MODEL
from shelfmark.sources.storage import new_scratch_path
from shelfmark.sources.tables import load, table_path
from shelfmark.sources.versions import publish_table


def label_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish a dictionary mapping each training category to a dense class index."""
    dictionary = labels.label_dictionary(load(spark, data_dir, "labeled_products"))
    return publish_table(dictionary, new_scratch_path(spark, "dictionary"))


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode holdout categories as class indexes using the training label dictionary, then decode them."""
    dictionary = materialize(
        labels.label_dictionary(load(spark, data_dir, "labeled_products"))
    )
    holdout = load(spark, data_dir, "holdout_products").select("hash_id", "cat_id")
    return labels.decode_labels(labels.encode_labels(holdout, dictionary), dictionary)


def extend_label_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the current model's label dictionary, then merge in new categories from the training data and feed."""
    heads = load(spark, data_dir, "classifier_heads")
    dictionary = heads.filter(col("model_name") == CURRENT_MODEL).selectExpr(
        "cat_id", "label_index AS label"
    )
    train_df, feed_df = (
        load(spark, data_dir, name).select("cat_id")
        for name in ("labeled_products", "product_feed")
    )
    dictionary_path = new_scratch_path(spark, "dictionary")
    publish_table(dictionary, dictionary_path)
    return preparation.extend_stored_dictionary(
        dictionary_path, train_df.union(feed_df)
    )


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's training row count and share of the total."""
    return labels.class_shares(load(spark, data_dir, "labeled_products"))


def drop_rare_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training products whose category has at least two rows."""
    return labels.drop_rare_classes(load(spark, data_dir, "labeled_products"))


def category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the category overlap between the training and holdout datasets."""
    return labels.category_overlap(
        load(spark, data_dir, "labeled_products"),
        load(spark, data_dir, "holdout_products"),
    )


def keep_known_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout products that are unlabeled or have a category seen in training, and save the counts."""
    holdout = load(spark, data_dir, "holdout_products")
    known_categories = labels.categories(load(spark, data_dir, "labeled_products"))
    return preparation.filter_known_categories(
        holdout, known_categories, new_scratch_path(spark, "known-categories")
    )


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample exactly 10% of the labeled products, stratified by category."""
    return sampling.stratified_sample(load(spark, data_dir, "labeled_products"))


def cap_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly downsample each category to at most 1,000 products."""
    return sampling.cap_per_class(load(spark, data_dir, "labeled_products"))


def cap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each category's row count before and after a 1,000-row cap."""
    return sampling.cap_report(load(spark, data_dir, "labeled_products"))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a stratified 70/10/20 train/val/test split, excluding categories with fewer than two rows."""
    products = load(spark, data_dir, "labeled_products").select("hash_id", "cat_id")
    return sampling.stratified_split(
        products, counts=labels.class_counts(products).filter("row_count >= 2")
    )


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign an unstratified 70/10/20 train/val/test split to all labeled products."""
    return sampling.random_split(
        labels.labeled(load(spark, data_dir, "labeled_products")).select(
            "hash_id", "cat_id"
        )
    )


def preparation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and categories remaining after each preparation stage."""
    return TrainingSet(load(spark, data_dir, "labeled_products")).funnel()


def prepare_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the default training set and return its rows."""
    products_path = table_path(data_dir, "labeled_products")
    prepared = preparation.prepare_dataset(
        spark, products_path, new_scratch_path(spark, "prepared")
    )
    return prepared.rows.select(
        "hash_id", "source_name", "cat_id", "label", "split", "split_method"
    )


def export_training_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the default training set in batches of 64, reshuffled for each of ten epochs."""
    products_path = table_path(data_dir, "labeled_products")
    exported = preparation.export_training_batches(
        spark, products_path, new_scratch_path(spark, "batches")
    )
    return exported.rows.select(
        "split", "epoch", "batch_no", "slot", "hash_id", "label"
    )
