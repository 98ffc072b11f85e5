"""Shared streaming utilities: file sources, checkpoints stored with the output, and numbered micro-batches.

Late data is never dropped, so no job sets a watermark. To deduplicate redelivered rows, a job keeps every ID it
has seen on disk in RocksDB. Aggregates and other results are persisted in tables, not in the state store.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, bytes_per_batch: int = 64 << 30
) -> DataFrame:
    """Read Parquet files under ``path`` recursively as a stream."""
    # By default Spark would skip a late file whose timestamp is a week older than the newest file's.
    options = {
        "recursiveFileLookup": True,
        "maxBytesPerTrigger": bytes_per_batch,
        "maxFileAge": "36500d",
    }
    return spark.readStream.schema(schema).options(**options).parquet(path)


def deduplicate_within_batches(df: DataFrame, *key_cols: str) -> DataFrame:
    """Keep one row per key within each Arrow batch, without a shuffle. Only ``key_cols`` are sent to Python."""

    @arrow_udf("boolean")
    def is_first(keys: pa.Array) -> pa.Array:
        indices = np.arange(len(keys))
        groups = (
            pa.Table.from_struct_array(keys)
            .append_column("place", [indices])
            .group_by(key_cols, use_threads=False)
        )
        return pa.array(
            np.isin(indices, groups.aggregate([("place", "min")])["place_min"])
        )

    return df.filter(is_first.asNondeterministic()(struct(*key_cols)))


def deduplicate_stream(stream: DataFrame, *key_cols: str) -> DataFrame:
    """Deduplicate by ``key_cols`` across all micro-batches. Rows with the same key must be identical.

    Streaming ``dropDuplicates`` shuffles every row, so deduplicate locally first to limit skew from hot keys.
    """
    return deduplicate_within_batches(stream, *key_cols).dropDuplicates(list(key_cols))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A streaming query retains the settings it was started with."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def start(
    spark: SparkSession, writer: DataStreamWriter, output: str, every: str | None
) -> StreamingQuery:
    """Start or resume a query with trigger interval ``every``. If unset, process the available data and stop."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    defaults = {
        key: value
        for key, value in _ROCKSDB_STATE_STORE_CONF.items()
        if spark.conf.get(key, None) is None
    }
    with session_settings(spark, defaults):
        return (
            writer.option("checkpointLocation", f"{output}/progress")
            .trigger(**trigger)
            .start()
        )


def for_each_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    output: str,
    every: str | None,
) -> StreamingQuery:
    """Call ``process_batch(batch_df, batch_number)`` per micro-batch. Numbers start at 1 and are reused on retry."""
    writer = stream.writeStream.foreachBatch(
        lambda batch_df, batch_id: process_batch(batch_df, batch_id + 1)
    )
    return start(stream.sparkSession, writer, output, every)
