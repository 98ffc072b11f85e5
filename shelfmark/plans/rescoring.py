"""Incrementally update a predictions table from the product change feed, scoring only new and renamed products."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from shelfmark.operators.classifiers import predict
from shelfmark.operators.products import get_latest_events
from shelfmark.sources.merged_table import MergedTable
from shelfmark.sources.model_store import Model

# Each row tracks its last applied event, and deletes leave tombstones, so an older event cannot overwrite newer state.
_SCHEMA = """
    hash_id string, source_name string, predicted_label bigint, prediction_confidence double, action string,
    changed_at timestamp, event_id bigint
"""
_ACTION_SQL = """CASE WHEN is_deleted THEN 'deleted'
                  WHEN stored IS NULL OR stored.action = 'deleted' THEN 'inserted'
                  WHEN source_name IS DISTINCT FROM stored.source_name THEN 'rescored'
                  ELSE 'kept' END"""


def _predictions_table(spark: SparkSession, root: str) -> MergedTable:
    return MergedTable(spark, root, _SCHEMA, ["hash_id"])


def create_predictions(products: DataFrame, model: Model, root: str) -> None:
    """Initialize the table at ``root`` with predictions for all product titles, unless it already exists."""
    scored = predict(products.select("hash_id", "source_name"), model, k=1)
    _predictions_table(products.sparkSession, root).initialize(
        scored.withColumn("action", lit("kept"))
    )


def apply_feed(feed: DataFrame, model: Model, root: str) -> None:
    """Merge each product's latest event into the table, ignoring stale and already applied events."""
    table = _predictions_table(feed.sparkSession, root)
    changes = (
        get_latest_events(feed, "is_deleted", "source_name")
        .join(
            table.read().selectExpr("hash_id", "struct(* EXCEPT (hash_id)) AS stored"),
            "hash_id",
            "left",
        )
        .filter(
            "stored.event_id IS NULL OR (changed_at, event_id) > (stored.changed_at, stored.event_id)"
        )
        .withColumn("action", expr(_ACTION_SQL))
    )
    table.merge(
        predict(
            changes, model, k=1, only=expr("action IN ('inserted', 'rescored')")
        ).selectExpr(
            "hash_id",
            "source_name",
            "IF(action = 'kept', stored.predicted_label, predicted_label) AS predicted_label",
            "IF(action = 'kept', stored.prediction_confidence, prediction_confidence) AS prediction_confidence",
            "action",
            "changed_at",
            "event_id",
        )
    )


def read_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Read the non-deleted products with their predictions and the ``action`` taken for their latest event."""
    return (
        _predictions_table(spark, root)
        .read()
        .filter("action <> 'deleted'")
        .drop("changed_at", "event_id")
    )
