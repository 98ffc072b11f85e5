"""Evaluate a deployment's predictions against labels assigned to the same product shortly afterwards.

Either side may arrive arbitrarily late, so a stream-stream join would keep both in state indefinitely, with each
product in a single task. Instead, both are stored partitioned by record type and period. Each micro-batch reads only
the partitions that can contain matches, and shuffles only the stored rows for its own products.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from shelfmark.operators.joins import tiled_join
from shelfmark.operators.metrics import with_hda_scores
from shelfmark.sources.merged_table import MergedTable
from shelfmark.sources.storage import checkpoint
from shelfmark.streaming.runner import deduplicate_stream, for_each_batch

_ARRIVALS_SCHEMA = "is_label boolean, id bigint, hash_id string, micros bigint, category bigint, batch bigint"
_PARTITION_EXPR = "2 * ({period}) + int(is_label)"
_PAIRS_SCHEMA = "prediction_id bigint, event_id bigint, hash_id string, cat_id bigint, predicted_cat_id bigint, score double"


def start_label_feedback(
    log: DataFrame,
    feed: DataFrame,
    index: DataFrame,
    output: str,
    deployment: str = "live",
    horizon: timedelta = timedelta(weeks=1),
    every: str | None = None,
) -> StreamingQuery:
    """Join predictions to labels assigned at most ``horizon`` later, and append each pair once with its HDA score."""
    horizon_micros = horizon // timedelta(microseconds=1)
    partition_expr = _PARTITION_EXPR.format(period=f"micros div {horizon_micros}")
    arrivals_table = MergedTable(
        log.sparkSession,
        f"{output}/arrivals",
        _ARRIVALS_SCHEMA,
        partition=partition_expr,
    )
    predictions_df = log.filter(col("deployment") == deployment).selectExpr(
        "false AS is_label",
        "prediction_id AS id",
        "hash_id",
        "unix_micros(scored_at) AS micros",
        "predicted_cat_id AS category",
    )
    labels_df = feed.filter("is_deleted IS NOT TRUE").selectExpr(
        "true AS is_label",
        "event_id AS id",
        "hash_id",
        "unix_micros(changed_at) AS micros",
        "cat_id AS category",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = arrivals_table.merge(
            batch_df.selectExpr("*", f"{batch_id}L AS batch"), batch_id
        )
        pairs_df = _join_predictions_and_labels(
            new_df, arrivals_table, batch_id, horizon_micros
        )
        _pairs(log.sparkSession, output).merge(
            with_hda_scores(pairs_df, index).select(*pairs_df.columns, "score"),
            batch_id,
        )

    return for_each_batch(
        deduplicate_stream(predictions_df.union(labels_df).dropna(), "is_label", "id"),
        process_batch,
        output,
        every,
    )


def read_feedback(spark: SparkSession, output: str) -> DataFrame:
    """Return all prediction-label pairs so far. ``cat_id`` is the event's label and ``score`` is the HDA score."""
    return _pairs(spark, output).read()


def _pairs(spark: SparkSession, output: str) -> MergedTable:
    return MergedTable(spark, f"{output}/pairs", _PAIRS_SCHEMA)


def _join_predictions_and_labels(
    new_df: DataFrame, arrivals_table: MergedTable, batch_id: int, horizon_micros: int
) -> DataFrame:
    """Join new predictions to stored labels, and new labels to stored predictions, for the same product."""
    # Matches fall within one horizon after `earliest`, so they are in that period or the next.
    new_df = new_df.selectExpr(
        "*", f"IF(is_label, micros - {horizon_micros}, micros) AS earliest"
    )
    probe_df = new_df.selectExpr(
        "hash_id",
        "NOT is_label AS is_label",
        f"explode(sequence(earliest div {horizon_micros}, (earliest + {horizon_micros}) div {horizon_micros})) AS period",
        "struct(id, micros, category) AS new",
    )
    partitions = {
        partition
        for (partition,) in probe_df.selectExpr(_PARTITION_EXPR.format(period="period"))
        .distinct()
        .collect()
    }
    # When both sides arrive in the same batch, match only from the prediction side to avoid duplicate pairs.
    candidates_df = arrivals_table.read(new_df.select("hash_id"), partitions).filter(
        f"is_label OR batch < {batch_id}"
    )
    stored_df = checkpoint(candidates_df).selectExpr(
        "hash_id",
        "is_label",
        f"micros div {horizon_micros} AS period",
        "struct(id, micros, category) AS old",
    )
    return (
        tiled_join(probe_df, stored_df, ["hash_id", "is_label", "period"])
        .selectExpr(
            "hash_id",
            "IF(is_label, new, old) AS prediction",
            "IF(is_label, old, new) AS label",
        )
        .filter(f"label.micros - prediction.micros BETWEEN 0 AND {horizon_micros}")
        .selectExpr(
            "prediction.id AS prediction_id",
            "label.id AS event_id",
            "hash_id",
            "label.category AS cat_id",
            "prediction.category AS predicted_cat_id",
        )
    )
