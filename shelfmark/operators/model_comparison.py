"""Comparison reports for stored heads that share an encoder. Each scans and encodes the products once for all heads."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from shelfmark.functions.sql import columns
from shelfmark.models.arrays import from_matrix, sizes
from shelfmark.models.classifier import Classifier, Head
from shelfmark.models.encoders import Encoder
from shelfmark.operators.draws import random_sort_key
from shelfmark.operators.encoding import map_batches, to_struct_array, with_model_output
from shelfmark.operators.labels import class_counts, filter_categories, labeled
from shelfmark.operators.lookups import lookup, materialize, materialize_rows
from shelfmark.operators.metrics import (
    QUALITY_METRICS,
    confusion_counts,
    with_hda_scores,
    quality,
)
from shelfmark.operators.ranking import with_totals
from shelfmark.operators.scoring import best_categories, model_dictionary, predict
from shelfmark.settings import DEFAULT_SEED
from shelfmark.sources.storage import checkpoint


def _model_classes(spark: SparkSession, heads: dict[str, Head]) -> DataFrame:
    """Build a materialized ``(model_name, model_no, cat_id)`` table; ``model_no`` is the head's index in ``heads``."""
    model_indices = np.repeat(
        np.arange(len(heads), dtype=np.int32),
        [len(head.categories) for head in heads.values()],
    )
    categories = np.concatenate([head.categories for head in heads.values()])
    model_names = pa.array(list(heads)).take(model_indices)
    return materialize_rows(
        spark,
        pa.table(
            {"model_name": model_names, "model_no": model_indices, "cat_id": categories}
        ),
    )


def _count_eligible_rows(products: DataFrame, classes_df: DataFrame) -> DataFrame:
    """Count the labeled products inside (``eligible_rows``) and outside (``dropped_rows``) each model's classes."""
    counts_df = class_counts(products)
    return (
        classes_df.join(counts_df, "cat_id", "left")
        .groupBy("model_name", "model_no")
        .agg(*columns("coalesce(sum(row_count), 0) AS eligible_rows"))
        .withColumn(
            "dropped_rows",
            counts_df.selectExpr("coalesce(sum(row_count), 0)").scalar()
            - col("eligible_rows"),
        )
    )


def _predict_per_model(
    products: DataFrame, encoder: Encoder, heads: dict[str, Head], classes_df: DataFrame
) -> DataFrame:
    """Return one row with a ``predicted_cat_id`` per product and model whose classes include its category."""
    return (
        with_model_output(
            labeled(products), "_best", best_categories(encoder, list(heads.values()))
        )
        .join(lookup(classes_df), "cat_id")
        .withColumn("predicted_cat_id", expr("_best[model_no]"))
    )


def _with_quality_metrics(
    models_df: DataFrame, predictions_df: DataFrame, index: DataFrame
) -> DataFrame:
    metrics_df = quality(
        with_hda_scores(confusion_counts(predictions_df, ["model_no"]), index),
        ["model_no"],
    )
    return models_df.join(metrics_df, "model_no", "left").fillna(
        {"row_count": 0, "hda_score": 0.0}
    )


def evaluate_heads(
    products: DataFrame, encoder: Encoder, heads: dict[str, Head], index: DataFrame
) -> DataFrame:
    """Compute the six quality metrics for each head, over the products in one of its classes."""
    classes_df = _model_classes(products.sparkSession, heads)
    report_df = _with_quality_metrics(
        _count_eligible_rows(products, classes_df),
        _predict_per_model(products, encoder, heads, classes_df),
        index,
    )
    return report_df.selectExpr(
        "model_name", "row_count AS evaluated_rows", "dropped_rows", *QUALITY_METRICS
    )


def estimate_head_quality(
    products: DataFrame,
    encoder: Encoder,
    heads: dict[str, Head],
    index: DataFrame,
    max_error: float = 0.02,
    alpha: float = 1e-4,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate each head's accuracy and HDA from a random sample, each within ``max_error`` at confidence ``1 - alpha``.

    Hoeffding's inequality sets the sample size, which does not grow with the table. Every head has its own
    sampling rate, so one that covers only rare categories is measured as precisely as the others.
    """
    sample_size = math.ceil(math.log(2 / alpha) / (2 * max_error**2))
    classes_df = _model_classes(products.sparkSession, heads)
    models_df = materialize(
        _count_eligible_rows(products, classes_df).drop("dropped_rows")
    )
    rates_df = materialize(
        classes_df.join(
            lookup(
                models_df,
                "model_no",
                f"try_divide({sample_size}, eligible_rows) AS rate",
            ),
            "model_no",
        )
    )
    max_rates_df = materialize(
        rates_df.groupBy("cat_id").agg(*columns("max(rate) AS highest_rate"))
    )
    sample_df = (
        products.withColumn(
            "_chance", random_sort_key("estimate", seed) / 2.0**64 + 0.5
        )
        .join(lookup(max_rates_df), "cat_id")
        .filter("_chance <= highest_rate")
    )
    predictions_df = _predict_per_model(sample_df, encoder, heads, rates_df).filter(
        "_chance <= rate"
    )
    return _with_quality_metrics(models_df, predictions_df, index).selectExpr(
        "model_name",
        "eligible_rows",
        "row_count AS scored_rows",
        "accuracy",
        "hda_score",
    )


def prediction_changes(
    products: DataFrame,
    encoder: Encoder,
    old_head: Head,
    new_head: Head,
    index: DataFrame,
) -> DataFrame:
    """Count products per pair of old and new predicted category, with the pair's relation in the taxonomy."""
    predictions_df = with_model_output(
        products, "best", best_categories(encoder, [old_head, new_head])
    )
    transitions_df = confusion_counts(
        predictions_df.selectExpr("best[0] AS cat_id", "best[1] AS predicted_cat_id")
    )
    return with_hda_scores(transitions_df, index).selectExpr(
        "cat_id AS old_cat_id",
        "predicted_cat_id AS new_cat_id",
        "row_count",
        """CASE WHEN cat_id = predicted_cat_id THEN 'same'
                WHEN lca_id = cat_id THEN 'deeper'
                WHEN lca_id = predicted_cat_id THEN 'shallower'
                WHEN lca_id IS NOT NULL THEN 'same_root'
                ELSE 'other_root' END AS relation""",
    )


def compare_text_settings(
    products: DataFrame,
    models: Sequence[Classifier],
    baseline_index: int,
    index: DataFrame,
) -> DataFrame:
    """Compare token counts, predictions and quality of subword models that differ only in their text settings.

    Returns one row per model, over the products in one of its classes. ``changed_rows`` counts the predictions
    that differ from those of ``models[baseline_index]``.
    """
    spark = products.sparkSession
    output_fields = (
        "predicted_cat_id",
        "truncated_rows",
        "total_tokens",
        "unknown_tokens",
    )

    def score_batch(texts: pa.Array, *models: Classifier) -> pa.Array:
        results = np.empty((len(output_fields), len(texts), len(models)), np.int64)
        for model_index, model in enumerate(models):
            tokenizer = model.encoder.tokenizer
            tokens = tokenizer.frame(pieces := tokenizer.pieces(texts))
            predicted_cat_ids = model.head.best(model.encoder.encode(tokens))
            results[..., model_index] = (
                predicted_cat_ids,
                sizes(pieces) + 2 > sizes(tokens),
                sizes(tokens),
                tokenizer.count_unknown(tokens),
            )
        return to_struct_array(**dict(zip(output_fields, map(from_matrix, results))))

    return_type = ", ".join(f"{name} array<bigint>" for name in output_fields)
    eligible_df = filter_categories(
        products, model_dictionary(spark, models[baseline_index].head)
    )
    scored_df = with_model_output(
        eligible_df,
        "_each",
        map_batches(
            score_batch, models[baseline_index].encoder.input(), return_type, *models
        ),
    )
    predictions_df = scored_df.selectExpr(
        "cat_id", "_each", f"explode(sequence(0, {len(models) - 1})) AS model_no"
    ).selectExpr(
        "cat_id",
        "model_no",
        *(f"_each.{name}[model_no] AS {name}" for name in output_fields),
        f"bigint(predicted_cat_id != _each.predicted_cat_id[{baseline_index}]) AS changed_rows",
    )
    count_columns = (*output_fields[1:], "changed_rows")
    sum_exprs = [F.sum(name).alias(name) for name in count_columns]
    pairs = predictions_df.groupBy("model_no", "cat_id", "predicted_cat_id")
    pairs = checkpoint(pairs.agg(count("*").alias("row_count"), *sum_exprs))
    settings = [
        (i, model.encoder.tokenizer.max_length, model.encoder.tokenizer.uncased)
        for i, model in enumerate(models)
    ]
    report_df = spark.createDataFrame(
        settings, "model_no int, max_length int, uncased boolean"
    )
    report_df = report_df.join(
        pairs.groupBy("model_no").agg(*sum_exprs), "model_no", "left"
    )
    report_df = report_df.join(
        quality(with_hda_scores(pairs, index), ["model_no"]), "model_no", "left"
    )
    return report_df.fillna(0, ["row_count", "hda_score", *count_columns]).selectExpr(
        "max_length",
        "uncased",
        "row_count AS evaluated_rows",
        *count_columns,
        "accuracy",
        "f1_score",
        "hda_score",
    )


def category_mix(
    products: DataFrame, training_products: DataFrame, model: Classifier
) -> DataFrame:
    """Compare the distribution of predicted categories for ``products`` with that of the training labels."""
    combined_df = (
        predict(products, model, k=1)
        .selectExpr(
            "predicted_label AS cat_id",
            "prediction_confidence",
            "false AS is_label",
            "false AS is_class",
        )
        .union(labeled(training_products).selectExpr("cat_id", "NULL", "true", "false"))
        .union(
            model_dictionary(products.sparkSession, model.head).selectExpr(
                "cat_id", "NULL", "false", "true"
            )
        )
    )
    counts_df = combined_df.groupBy("cat_id").agg(
        *columns(
            "bool_or(is_class) AS in_model",
            "count_if(is_label) AS labeled_rows",
            "count(prediction_confidence) AS predicted_rows",
            "avg(prediction_confidence) AS mean_confidence",
        )
    )
    total_exprs = {"labels": "sum(labeled_rows)", "predictions": "sum(predicted_rows)"}
    return with_totals(checkpoint(counts_df), total_exprs).selectExpr(
        "cat_id",
        "in_model",
        "labeled_rows",
        "predicted_rows",
        "try_divide(labeled_rows, labels) AS labeled_share",
        "try_divide(predicted_rows, predictions) AS predicted_share",
        "mean_confidence",
    )
