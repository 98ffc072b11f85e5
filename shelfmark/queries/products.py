"""Queries for staging, validating, encoding and exporting product datasets."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.functions import text
from shelfmark.operators import encoding, products
from shelfmark.plans import staging
from shelfmark.queries.inputs import LIVE_DEPLOYMENT, PRODUCT_TABLES, vocabulary
from shelfmark.sources.csv_files import publish_csv, read_csv
from shelfmark.sources.storage import new_scratch_path
from shelfmark.sources.tables import (
    load,
    read_products,
    read_training_products,
    table_path,
)


def stage_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the training inputs, then all four datasets, and report the second run's actions and staged row counts."""
    staging_dir = new_scratch_path(spark, "data")
    files = {
        "category_tree": "category_tree.csv",
        "labeled_products": "labeled_products.parquet",
        "unlabeled_products": "unlabeled_products.parquet",
        "holdout_products": "holdout_products.parquet",
    }
    for datasets in (("category_tree", "labeled_products"), files):
        actions = staging.stage_datasets(
            spark,
            {files[name]: table_path(data_dir, name) for name in datasets},
            staging_dir,
        )
    return products.union_datasets(
        {
            name: staging.summarize_staged_dataset(
                spark, staging_dir, file, actions[file]
            )
            for name, file in files.items()
        }
    )


def load_product_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the three product datasets and profile each for data quality issues that affect training or scoring."""
    readers = dict.fromkeys(PRODUCT_TABLES, read_products) | {
        "labeled_products": read_training_products
    }
    return products.union_datasets(
        {
            name: products.profile_products(reader(spark, table_path(data_dir, name)))
            for name, reader in readers.items()
        }
    )


def write_predictions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the holdout products with their latest live prediction as CSV, and read the export back."""
    predictions = products.with_latest_prediction(
        load(spark, data_dir, "holdout_products"),
        load(spark, data_dir, "prediction_log"),
        LIVE_DEPLOYMENT,
    )
    return read_csv(
        spark,
        publish_csv(
            predictions, f"{new_scratch_path(spark, 'export')}/predictions.csv"
        ),
        predictions.schema,
    )


def model_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each training product's model input text, from the title alone and from title plus attributes."""
    return load(spark, data_dir, "labeled_products").select(
        "hash_id",
        text.model_text("source_name").alias("name_text"),
        text.model_text("source_name", "attributes").alias("full_text"),
    )


def tokenize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each training title into a fixed-length sequence of subword IDs with an attention mask."""
    encoder, token_ids = vocabulary(spark, data_dir)
    tokenized = encoding.tokenize(
        load(spark, data_dir, "labeled_products"), encoder.tokenizer, token_ids
    )
    return tokenized.select("hash_id", "input_ids", "attention_mask")


def encode_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each training title by mean pooling its token embeddings."""
    encoded = encoding.encode_text(
        load(spark, data_dir, "labeled_products"), vocabulary(spark, data_dir).encoder
    )
    return encoded.select("hash_id", "token_count", "embedding")


def token_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile title lengths in tokens and unknown token counts for each product dataset."""
    datasets = {
        name: load(spark, data_dir, name).select("source_name")
        for name in PRODUCT_TABLES
    }
    titles = products.union_datasets(datasets)
    return encoding.token_length_profile(
        titles, vocabulary(spark, data_dir).encoder.tokenizer, ["dataset"]
    )
