"""Streaming category prediction for the marketplace product feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfmark.functions.predictions import prediction_names, prediction_schema
from shelfmark.models.partitioned import PartitionedModel
from shelfmark.operators import partitioned
from shelfmark.operators.scoring import predict
from shelfmark.settings import require
from shelfmark.sources import storage
from shelfmark.sources.model_store import Model
from shelfmark.sources.versions import VersionStore, publish_table, read_folders
from shelfmark.streaming.runner import deduplicate_stream, for_each_batch, start


def start_scoring(
    feed: DataFrame, model: Model, output: str, k: int = 3, every: str | None = None
) -> StreamingQuery:
    """Append the top ``k`` predicted categories for each non-delete event, exactly once per ``event_id``.

    A partitioned model is joined to each micro-batch, which scans all its weights, so prefer a long trigger interval.
    Partitioned and unpartitioned models cannot share an ``output`` because their batches are committed differently.
    """
    spark = feed.sparkSession
    is_partitioned = isinstance(model, PartitionedModel)
    has_output_conflict = storage.exists(
        spark, f"{output}/{'predictions' if is_partitioned else 'batches'}"
    )
    require(
        not has_output_conflict,
        f"{output} was filled by a {'whole' if is_partitioned else 'partitioned'} model",
    )
    text_columns = model.text_columns if is_partitioned else model.encoder.text_columns
    events = feed.filter("is_deleted IS NOT TRUE").select(
        "event_id", "hash_id", *text_columns
    )
    events = deduplicate_stream(events, "event_id")

    def score_and_publish(batch_df: DataFrame, batch_number: int) -> None:
        scored_df = partitioned.predict(batch_df, model, k).select(
            "event_id", "hash_id", *prediction_names(k)
        )
        publish_table(scored_df, f"{output}/batches", batch_number)

    if is_partitioned:
        return for_each_batch(events, score_and_publish, output, every)
    writer = predict(events, model, k).drop(*text_columns).writeStream.format("parquet")
    return start(spark, writer.option("path", f"{output}/predictions"), output, every)


def read_scored_events(spark: SparkSession, output: str, k: int = 3) -> DataFrame:
    """Return the predictions from all committed batches."""
    schema = f"event_id bigint, hash_id string, {prediction_schema(k)}"
    if storage.exists(spark, f"{output}/predictions"):
        return spark.read.schema(schema).parquet(f"{output}/predictions")
    return read_folders(
        spark,
        list(VersionStore(spark, f"{output}/batches").complete().values()),
        schema,
    )
