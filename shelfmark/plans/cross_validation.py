"""Cross-validate the title classifier to measure metric stability and flag suspect labels for manual review."""

import logging
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from shelfmark.functions.sql import columns
from shelfmark.functions.text import model_text
from shelfmark.operators.classifiers import score_labels, fit_on_titles
from shelfmark.operators.fitting import hash_words
from shelfmark.operators.labels import labeled
from shelfmark.operators.metrics import evaluate, with_hda_scores
from shelfmark.session import get_shuffle_partitions, run_concurrently
from shelfmark.settings import PartitioningConfig, TrainingConfig, require
from shelfmark.sources import storage
from shelfmark.sources.versions import VersionStore, write_table

log = logging.getLogger(__name__)

_METRICS = ("accuracy", "f1_score", "hda_score")
_PREDICTION_TYPES = {
    "predicted_label": "bigint",
    "prediction_confidence": "double",
    "label_probability": "double",
}


class CrossValidationResult(NamedTuple):
    """The version ``folder``, out-of-fold ``predictions`` and ``report`` of a published cross-validation run."""

    folder: str
    predictions: DataFrame
    report: dict


def cross_validate(
    products: DataFrame,
    index: DataFrame,
    output: str,
    folds: int = 5,
    min_confidence: float = 0.9,
    training: TrainingConfig = TrainingConfig(),
    partitioning: PartitioningConfig | None = None,
) -> CrossValidationResult:
    """Compute out-of-fold predictions for all labeled products and publish them as a version of ``output``.

    Folds are assigned by title rather than by row, so duplicate titles cannot leak between training and test sets.
    A product is flagged ``is_suspect`` if its model predicts another category with at least ``min_confidence``. Labels
    are never modified. If all titles fall into one fold, there is no training data and the predictions are null.
    Pass ``partitioning`` to train partitioned models.

    The version contains ``predictions``, ``suspects`` with their titles and suggested categories, per-fold metrics in
    ``folds``, and ``report.json`` with each metric's mean and sample standard deviation.
    """
    require(
        folds >= 2 and 0 < min_confidence <= 1,
        "there must be two folds, and a confidence above 0 up to 1",
    )
    spark = products.sparkSession
    fold = pmod(
        xxhash64(lit(f"{training.seed}:folds"), model_text("source_name")), lit(folds)
    ).cast("int")
    examples = labeled(products).select(
        "hash_id", "source_name", "cat_id", fold.alias("fold")
    )
    # Feature hashing is stateless, so all folds can share the result without leakage.
    features_col = None if partitioning else "_slots"
    if features_col:
        examples = examples.repartition(
            get_shuffle_partitions(spark), "hash_id"
        ).withColumn(features_col, hash_words())
    examples = storage.checkpoint(examples)

    def predict_fold(fold_id: int) -> DataFrame:
        test_df = examples.filter(f"fold = {fold_id}")
        train_df = examples.filter(f"fold != {fold_id}")
        if test_df.isEmpty() or train_df.isEmpty():
            return test_df.withColumns(
                {
                    name: lit(None).cast(dtype)
                    for name, dtype in _PREDICTION_TYPES.items()
                }
            )
        return score_labels(
            test_df,
            fit_on_titles(train_df, training, partitioning, features_col),
            features_col,
        )

    out_of_fold = reduce(
        DataFrame.union,
        run_concurrently(
            spark, (partial(predict_fold, n) for n in range(folds)), at_once=5
        ),
    )
    scored = with_hda_scores(
        out_of_fold.withColumn("predicted_cat_id", col("predicted_label")), index
    ).selectExpr(
        *out_of_fold.drop("_slots").columns,
        "IF(predicted_label IS NULL, NULL, score) AS credit",
        f"(predicted_label != cat_id AND prediction_confidence >= {min_confidence}D) IS TRUE AS is_suspect",
    )

    with VersionStore(spark, output).new() as folder:
        predictions = write_table(scored, f"{folder}/predictions")
        review_cols = (
            "hash_id",
            "source_name",
            "cat_id",
            "predicted_label AS suggested_cat_id",
            "prediction_confidence",
        )
        suspects = write_table(
            predictions.filter("is_suspect").selectExpr(*review_cols),
            f"{folder}/suspects",
        )
        fold_metrics = evaluate(
            predictions.withColumnRenamed("predicted_label", "predicted_cat_id"),
            index,
            ["fold"],
        )
        fold_metrics = write_table(
            fold_metrics.select("fold", "row_count", *_METRICS), f"{folder}/folds"
        )
        aggs = columns(
            *(
                f"struct(avg({name}) AS mean, stddev({name}) AS spread) AS {name}"
                for name in _METRICS
            )
        )
        report = {
            "folds": folds,
            "min_confidence": min_confidence,
            "suspects": suspects.count(),
        }
        report |= fold_metrics.agg(*aggs).first().asDict(recursive=True)
        storage.write_json(spark, f"{folder}/report.json", report)
    log.info("published %s: %s", folder, report)
    return CrossValidationResult(folder, predictions, report)
