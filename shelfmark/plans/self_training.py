"""Self-training: add a baseline model's high-confidence predictions to the training set as pseudo-labels and retrain."""

import logging
from dataclasses import asdict
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from shelfmark.functions.sql import columns
from shelfmark.operators.classifiers import fit_on_titles, predict
from shelfmark.operators.labels import labeled
from shelfmark.operators.metrics import evaluate
from shelfmark.operators.products import union_datasets, with_optional_columns
from shelfmark.operators.ranking import with_rank
from shelfmark.settings import PartitioningConfig, TrainingConfig, require
from shelfmark.sources import storage
from shelfmark.sources.model_store import publish_model
from shelfmark.sources.versions import VersionStore, write_table

log = logging.getLogger(__name__)

UNLABELED = "unlabeled_products"
HOLDOUT = "holdout_products"

_TITLE_COLUMNS = ("hash_id", "source_name", "cat_id")
_BASELINE_RENAMES = {
    "predicted_label": "baseline_label",
    "prediction_confidence": "baseline_confidence",
}


class SelfTrainingResult(NamedTuple):
    """The version ``folder``, both models' ``predictions`` and the ``report`` of a published self-training run."""

    folder: str
    predictions: DataFrame
    report: dict


def self_train(
    products: DataFrame,
    unlabeled: DataFrame,
    holdout: DataFrame,
    index: DataFrame,
    registry: str,
    output: str,
    min_confidence: float = 0.9,
    training: TrainingConfig = TrainingConfig(),
    partitioning: PartitioningConfig | None = None,
) -> SelfTrainingResult:
    """Publish a self-trained title classifier to ``registry`` and a baseline comparison as a version of ``output``.

    The baseline is trained on the labeled ``products``. A row of ``unlabeled`` is pseudo-labeled (``adopted``) if the
    baseline predicts a category with at least ``min_confidence``. Its id may be null or duplicated. ``holdout`` is used
    only for evaluation. Pass ``partitioning`` to train both as partitioned models.

    The version contains the ``adopted`` rows, always stored separately from human labels, their counts in
    ``adopted_by_category``, both models' ``predictions`` for every unlabeled and holdout row, and ``report.json``.
    """
    require(0 < min_confidence <= 1, "min_confidence must be above 0 and at most 1")
    spark = products.sparkSession
    labeled_products = labeled(products).select(*_TITLE_COLUMNS)
    baseline = fit_on_titles(labeled_products, training, partitioning)
    inputs = {UNLABELED: unlabeled.drop("cat_id"), HOLDOUT: holdout}
    combined = union_datasets(
        {
            name: with_optional_columns(df).select(*_TITLE_COLUMNS)
            for name, df in inputs.items()
        }
    )
    baseline_predictions = predict(combined, baseline, k=1).withColumnsRenamed(
        _BASELINE_RENAMES
    )
    is_pseudo_labeled = (col("dataset") == UNLABELED) & (
        col("baseline_confidence") >= min_confidence
    )
    baseline_predictions = storage.checkpoint(
        baseline_predictions.withColumn("adopted", is_pseudo_labeled)
    )

    with VersionStore(spark, output).new() as folder:
        pseudo_labeled = baseline_predictions.filter("adopted").select(
            "hash_id", "source_name", *_BASELINE_RENAMES.values()
        )
        pseudo_labeled = write_table(pseudo_labeled, f"{folder}/adopted")
        aggs = columns(
            "count(*) AS adopted_rows", "avg(baseline_confidence) AS mean_confidence"
        )
        write_table(
            pseudo_labeled.groupBy(expr("baseline_label AS cat_id")).agg(*aggs),
            f"{folder}/adopted_by_category",
        )

        train_df = storage.checkpoint(
            labeled_products.union(_to_training_examples(pseudo_labeled))
        )
        model = fit_on_titles(train_df, training, partitioning)
        predictions = write_table(
            predict(baseline_predictions, model, k=1), f"{folder}/predictions"
        )
        report = {
            "min_confidence": min_confidence,
            "adopted_rows": pseudo_labeled.count(),
            "train_rows": train_df.count(),
        }
        report |= _compare_models(predictions.filter(col("dataset") == HOLDOUT), index)
        report["model"] = publish_model(
            spark, model, registry, report | {"training": asdict(training)}
        )
        storage.write_json(spark, f"{folder}/report.json", report)
    log.info("published %s: %s", folder, report)
    return SelfTrainingResult(folder, predictions, report)


def _to_training_examples(pseudo_labeled: DataFrame) -> DataFrame:
    """Build training examples with the required unique ids, ranking by title so order and partitioning don't matter."""
    indexed = storage.checkpoint(
        pseudo_labeled.withColumn("copy", monotonically_increasing_id())
    )
    ranked = with_rank(indexed, "place", ["source_name", "copy"])
    return ranked.selectExpr(
        "concat('adopted:', place) AS hash_id",
        "source_name",
        "baseline_label AS cat_id",
    )


def _compare_models(holdout: DataFrame, index: DataFrame) -> dict:
    unpivot_sql = "stack(2, 'baseline', baseline_label, 'self_trained', predicted_label) AS (model, predicted_cat_id)"
    metrics_df = evaluate(holdout.selectExpr("cat_id", unpivot_sql), index, ["model"])
    metrics = metrics_df.selectExpr(
        "model", "struct(accuracy, f1_score, hda_score)"
    ).collect()
    return dict.fromkeys(("baseline", "self_trained")) | {
        model: values.asDict() for model, values in metrics
    }
