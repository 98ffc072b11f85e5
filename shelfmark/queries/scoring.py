"""Batch scoring queries that apply stored models to product titles and cached vectors."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.models.classifier import Classifier
from shelfmark.models.encoders import CachedVectors
from shelfmark.models.tokenizers import MAX_TOKENS
from shelfmark.operators import decoding, model_comparison, scoring
from shelfmark.plans import rescoring
from shelfmark.plans.inference import run_inference
from shelfmark.queries import inputs
from shelfmark.sources.model_store import load_model, publish_model, with_text_settings
from shelfmark.sources.storage import new_scratch_path
from shelfmark.sources.tables import load, table_path
from shelfmark.sources.versions import publish_table


def _infer(spark: SparkSession, data_dir: str, products: str) -> DataFrame:
    return run_inference(
        spark,
        table_path(data_dir, products),
        model_path=data_dir,
        output=new_scratch_path(spark, "inference"),
        model_name=inputs.CURRENT_MODEL,
        tree_path=table_path(data_dir, "category_tree"),
    ).predictions


def _load_usable_vectors(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Classifier]:
    model = inputs.load_vector_model(spark, data_dir)
    return (
        load(spark, data_dir, "product_vectors").filter(model.encoder.usable()),
        model,
    )


def infer_labeled_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and evaluate the holdout products whose category is in the current model's label set."""
    return _infer(spark, data_dir, "holdout_products")


def infer_unlabeled_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the top three categories for each unlabeled product."""
    return _infer(spark, data_dir, "unlabeled_products")


def evaluate_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute flat and hierarchical metrics for each stored model on the holdout set."""
    return model_comparison.evaluate_heads(
        load(spark, data_dir, "holdout_products"),
        inputs.vocabulary(spark, data_dir).encoder,
        inputs.load_heads(spark, data_dir),
        inputs.load_tree_index(spark, data_dir),
    )


def estimate_checkpoint_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each stored model's accuracy and HDA to within 0.02 from a sample of the training set."""
    return model_comparison.estimate_head_quality(
        load(spark, data_dir, "labeled_products"),
        inputs.vocabulary(spark, data_dir).encoder,
        inputs.load_heads(spark, data_dir),
        inputs.load_tree_index(spark, data_dir),
    )


def checkpoint_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize prediction changes for unlabeled products between the previous and current models."""
    heads = inputs.load_heads(spark, data_dir)
    return model_comparison.prediction_changes(
        load(spark, data_dir, "unlabeled_products"),
        inputs.vocabulary(spark, data_dir).encoder,
        heads[inputs.PREVIOUS_MODEL],
        heads[inputs.CURRENT_MODEL],
        inputs.load_tree_index(spark, data_dir),
    )


def predicted_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the predicted category distribution of unlabeled products with the training labels to detect drift."""
    return model_comparison.category_mix(
        load(spark, data_dir, "unlabeled_products"),
        load(spark, data_dir, "labeled_products"),
        inputs.load_title_model(spark, data_dir),
    )


def compare_text_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the current model with three token limits, cased and uncased, and evaluate each on the holdout set."""
    settings = [
        (max_length, uncased)
        for max_length in (16, MAX_TOKENS, 512)
        for uncased in (False, True)
    ]
    model = inputs.load_title_model(spark, data_dir)
    registry_path = new_scratch_path(spark, "models")
    variants = [
        load_model(
            spark,
            publish_model(spark, with_text_settings(model, *setting), registry_path),
        )
        for setting in settings
    ]
    holdout_df = load(spark, data_dir, "holdout_products")
    tree_index = inputs.load_tree_index(spark, data_dir)
    summary_df = model_comparison.compare_text_settings(
        holdout_df, variants, settings.index((MAX_TOKENS, False)), tree_index
    )
    return publish_table(summary_df, new_scratch_path(spark, "text-settings"))


def rescore_changed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write predictions for the holdout products, then update them incrementally from the product feed."""
    model = inputs.load_title_model(spark, data_dir)
    predictions_path = new_scratch_path(spark, "predictions")
    rescoring.create_predictions(
        load(spark, data_dir, "holdout_products"), model, predictions_path
    )
    rescoring.apply_feed(load(spark, data_dir, "product_feed"), model, predictions_path)
    return rescoring.read_predictions(spark, predictions_path)


def linear_logits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current model's logits for each cached vector."""
    logits = scoring.linear_logits(inputs.load_vector_model(spark, data_dir))
    return load(spark, data_dir, "product_vectors").select(
        "hash_id", logits.alias("logits")
    )


def score_cached_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each usable cached vector with every stored model."""
    encoder = CachedVectors(width=inputs.CACHED_VECTOR_WIDTH)
    vectors_df = load(spark, data_dir, "product_vectors").filter(encoder.usable())
    predictions_df = scoring.predict_with_each(
        vectors_df, encoder, inputs.load_heads(spark, data_dir)
    )
    return predictions_df.select(
        "model_name", "hash_id", "predicted_label", "prediction_confidence"
    )


def confident_ancestor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each product to the deepest node with at least 80% probability mass under the current model."""
    predictions_df = decoding.predict_confident_ancestor(
        *_load_usable_vectors(spark, data_dir), inputs.load_tree_index(spark, data_dir)
    )
    return predictions_df.selectExpr("hash_id", "node_id AS cat_id", "level", "mass")


def best_expected_hda_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the class with the highest expected HDA score rather than the highest probability."""
    predictions_df = decoding.predict_max_expected_credit(
        *_load_usable_vectors(spark, data_dir), inputs.load_tree_index(spark, data_dir)
    )
    return predictions_df.select("hash_id", "predicted_label", "expected_credit")
