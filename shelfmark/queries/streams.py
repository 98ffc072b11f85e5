"""Streaming jobs backfilled from the stored feed and logs. Each query returns its job's final output table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfmark.operators.scoring import model_dictionary
from shelfmark.queries import inputs
from shelfmark.sources.storage import new_scratch_path
from shelfmark.sources.tables import load
from shelfmark.streaming import catalog, feedback, monitors, scoring
from shelfmark.streaming.replay import replay


def stream_score_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each feed event exactly once, returning the current model's top three categories."""
    output_path = new_scratch_path(spark, "scored-events")
    job = partial(
        scoring.start_scoring,
        model=inputs.load_title_model(spark, data_dir),
        output=output_path,
    )
    replay([load(spark, data_dir, "product_feed").drop("attributes")], job)
    return scoring.read_scored_events(spark, output_path)


def stream_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed's inserts, text and label updates, and deletes into the training set."""
    output_path = new_scratch_path(spark, "catalog")
    job = partial(
        catalog.start_catalog_upsert,
        products=load(spark, data_dir, "labeled_products"),
        output=output_path,
    )
    replay([load(spark, data_dir, "product_feed")], job)
    return catalog.read_catalog(spark, output_path)


def stream_cap_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a sample of at most 1,000 products per category while streaming the training set."""
    output_path = new_scratch_path(spark, "capped-set")
    job = partial(catalog.start_capped_set, output=output_path)
    replay([load(spark, data_dir, "labeled_products").drop("attributes")], job)
    return catalog.read_capped_set(spark, output_path)


def stream_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily accuracy and HDA for each deployment."""
    output_path = new_scratch_path(spark, "daily-quality")
    job = partial(
        monitors.start_daily_quality,
        index=inputs.load_tree_index(spark, data_dir),
        output=output_path,
    )
    replay(
        [
            load(spark, data_dir, "prediction_log").drop(
                "hash_id", "marketplace", "confidence"
            )
        ],
        job,
    )
    return monitors.read_daily_quality(spark, output_path)


def stream_unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categories in the feed that are missing from the current model's label set."""
    output_path = new_scratch_path(spark, "unseen-categories")
    known_labels_df = model_dictionary(
        spark, inputs.load_vector_model(spark, data_dir).head
    )
    tree_df = load(spark, data_dir, "category_tree")
    job = partial(
        monitors.start_unseen_categories,
        known=known_labels_df,
        tree=tree_df,
        output=output_path,
    )
    replay(
        [load(spark, data_dir, "product_feed").drop("source_name", "attributes")], job
    )
    return monitors.read_unseen_categories(spark, output_path)


def stream_label_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate live predictions against labels that appear in the feed within a week of scoring."""
    output_path = new_scratch_path(spark, "feedback")
    tree_index = inputs.load_tree_index(spark, data_dir)
    predictions_df = load(spark, data_dir, "prediction_log").drop(
        "marketplace", "cat_id", "confidence"
    )
    feed_df = load(spark, data_dir, "product_feed").drop(
        "marketplace", "source_name", "attributes"
    )
    job = partial(
        feedback.start_label_feedback,
        index=tree_index,
        output=output_path,
        deployment=inputs.LIVE_DEPLOYMENT,
    )
    replay([predictions_df, feed_df], job)
    return feedback.read_feedback(spark, output_path)


def stream_run_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each training run's best epoch and whether it should stop early or has diverged."""
    output_path = new_scratch_path(spark, "run-states")
    replay(
        [load(spark, data_dir, "metric_log")],
        partial(monitors.start_run_monitor, output=output_path),
    )
    return monitors.read_run_states(spark, output_path)
