"""Shared constants and loaders for the query inputs in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.models.classifier import Classifier, Head
from shelfmark.operators.taxonomy import index_tree
from shelfmark.sources import model_store
from shelfmark.sources.tables import load

PRODUCT_TABLES = ("labeled_products", "holdout_products", "unlabeled_products")
CURRENT_MODEL = "version_7"
PREVIOUS_MODEL = "version_6"
LIVE_DEPLOYMENT = "live"
CACHED_VECTOR_WIDTH = 32


def load_tree_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return index_tree(load(spark, data_dir, "category_tree"))


def vocabulary(spark: SparkSession, data_dir: str) -> model_store.Vocabulary:
    return model_store.read_vocabulary(load(spark, data_dir, "encoder_vocab"))


def load_heads(spark: SparkSession, data_dir: str) -> dict[str, Head]:
    return model_store.read_heads(load(spark, data_dir, "classifier_heads"))


def load_title_model(spark: SparkSession, data_dir: str) -> Classifier:
    """Load the current model for scoring product titles."""
    return model_store.load_model(spark, data_dir, CURRENT_MODEL)


def load_vector_model(spark: SparkSession, data_dir: str) -> Classifier:
    """Load the current model for scoring cached embeddings."""
    head = model_store.read_head(
        load(spark, data_dir, "classifier_heads"), CURRENT_MODEL
    )
    return model_store.build_cached_vector_classifier(head)
