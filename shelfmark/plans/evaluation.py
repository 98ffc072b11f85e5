"""Batch job that computes the hierarchical HDA metric from a file of true and predicted categories."""

import logging

from pyspark.sql import DataFrame, SparkSession

from shelfmark.operators.metrics import scored_confusion_counts, hda_report
from shelfmark.operators.taxonomy import index_tree
from shelfmark.sources.tables import read_category_tree, read_table
from shelfmark.sources.versions import VersionStore, write_table

log = logging.getLogger(__name__)


def run_hda_report(
    spark: SparkSession, predictions_path: str, tree_path: str, output: str
) -> DataFrame:
    """Publish the HDA ``report`` as a version of ``output`` and return it. An invalid tree fails the job.

    Labeled rows without a prediction cannot be evaluated and are written to ``unanswered`` instead.
    """
    predictions = read_table(
        spark,
        predictions_path,
        "cat_id bigint, predicted_cat_id bigint",
        ["cat_id", "predicted_cat_id"],
    )
    index = index_tree(read_category_tree(spark, tree_path))
    with VersionStore(spark, output).new() as folder:
        missing_predictions = predictions.filter(
            "cat_id IS NOT NULL AND predicted_cat_id IS NULL"
        ).hint("rebalance")
        if count := write_table(missing_predictions, f"{folder}/unanswered").count():
            log.warning(
                "%d rows have a truth but no prediction; they are in %s/unanswered",
                count,
                folder,
            )
        return write_table(
            hda_report(scored_confusion_counts(predictions, index)), f"{folder}/report"
        )
