"""Batch inference job that scores a product file with a saved model and publishes predictions and metrics."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfmark.models.encoders import TextEncoder
from shelfmark.models.partitioned import PartitionedModel
from shelfmark.operators import partitioned
from shelfmark.operators.classifiers import get_label_dictionary, input_columns
from shelfmark.operators.labels import category_coverage, keep_known_categories
from shelfmark.operators.metrics import confusion_counts, evaluate, quality
from shelfmark.operators.products import has_labels
from shelfmark.operators.scoring import predict
from shelfmark.operators.taxonomy import index_tree
from shelfmark.sources import storage
from shelfmark.sources.csv_files import publish_csv
from shelfmark.sources.model_store import load_any_model, with_text_settings
from shelfmark.sources.tables import read_category_tree, read_products
from shelfmark.sources.versions import VersionStore, write_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class InferenceResult:
    """The version ``folder``, stored ``predictions`` and ``report`` of a published inference run."""

    folder: str
    predictions: DataFrame
    report: dict


def run_inference(
    spark: SparkSession,
    products_path: str,
    model_path: str,
    output: str,
    model_name: str | None = None,
    tree_path: str | None = None,
    top_k: int = 3,
    compute_metrics: bool = True,
    export_csv: bool = True,
    max_length: int | None = None,
    uncased: bool | None = None,
    keep_unknown: bool = False,
    vector_column: str | None = None,
) -> InferenceResult:
    """Score a labeled or unlabeled file of titles or cached vectors, and publish a new version of ``output``.

    ``model_path`` and ``model_name`` are passed to ``load_any_model``; the file only needs the model's input columns.
    ``max_length`` and ``uncased`` override a subword model's text settings.

    The version contains ``predictions.parquet`` and ``report.json``. The predictions include all input columns, the
    prediction columns and, if ``vector_column`` is set, the encoder output. With ``export_csv``, a CSV export without
    the vectors replaces the ``predictions.csv`` folder directly under ``output`` once the version is complete.

    The report counts ``unusable_rows``, which the model cannot encode and whose predictions are null. If the file has
    labels, products in categories unknown to the model are dropped unless ``keep_unknown`` is set, and the report
    includes their count and the quality metrics. Hierarchical metrics require ``tree_path``. For a partitioned model,
    the report also includes ``model_terms``, ``model_classes`` and ``mean_loss``.
    """
    model = with_text_settings(
        load_any_model(spark, model_path, model_name), max_length, uncased
    )
    is_partitioned = isinstance(model, PartitionedModel)
    products = read_products(spark, products_path, input_columns(model))
    should_evaluate = compute_metrics and has_labels(products)
    index = (
        index_tree(read_category_tree(spark, tree_path))
        if should_evaluate and tree_path
        else None
    )
    report = {
        "products_path": products_path,
        "model_path": model_path,
        "model_name": model_name,
    }

    if has_labels(products):
        label_dictionary = get_label_dictionary(spark, model)
        report["categories"] = (
            category_coverage(products, label_dictionary).first().asDict()
        )
        products = (
            products
            if keep_unknown
            else keep_known_categories(products, label_dictionary)
        )

    predict_fn = partial(
        partitioned.predict if is_partitioned else predict, vector_column=vector_column
    )
    with VersionStore(spark, output).new() as folder:
        predictions = write_table(
            predict_fn(products, model, top_k), f"{folder}/predictions.parquet"
        )
        has_text_input = is_partitioned or isinstance(model.encoder, TextEncoder)
        report["unusable_rows"] = (
            0
            if has_text_input
            else predictions.filter("predicted_label IS NULL").count()
        )
        if is_partitioned:
            report |= {
                "model_terms": model.terms.count(),
                "model_classes": model.classes.count(),
            }
            report["mean_loss"] = predictions.selectExpr("avg(loss)").first()[0]
        if should_evaluate:
            label_pairs = predictions.selectExpr(
                "cat_id", "predicted_label AS predicted_cat_id"
            )
            metrics = (
                quality(confusion_counts(label_pairs))
                if index is None
                else evaluate(label_pairs, index)
            )
            report["metrics"] = metrics.first().asDict()
        storage.write_json(spark, f"{folder}/report.json", report)
    if export_csv:
        publish_csv(
            predictions.drop(vector_column) if vector_column else predictions,
            f"{output}/predictions.csv",
        )
    log.info("published %s: %s", folder, report)
    return InferenceResult(folder, predictions, report)
