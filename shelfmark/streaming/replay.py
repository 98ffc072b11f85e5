"""Backfill a streaming job from stored tables."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfmark.session import get_shuffle_partitions
from shelfmark.sources import storage
from shelfmark.streaming.runner import read_parquet_stream, session_settings

_MIN_PARTITION_BYTES = 1 << 20
_MAX_PARTITION_BYTES = 64 << 20


def replay(
    tables: Sequence[DataFrame],
    start_job: Callable[..., StreamingQuery],
    num_chunks: int = 3,
) -> None:
    """Replay all rows of ``tables`` through a streaming job in ``num_chunks`` chunks, simulating scheduled runs.

    ``tables`` must be Parquet file scans, and ``start_job`` takes one stream per table. After each chunk the job
    resumes, processes the available data and stops. Rows are assigned to chunks by hashing their file name and row
    index, so even a single large file is split evenly, and duplicate rows may arrive in different chunks.
    """
    spark = tables[0].sparkSession
    staging_dir = storage.new_scratch_path(spark, "replay")
    chunk_expr = (
        f"pmod(xxhash64(_metadata.file_name, _metadata.row_index), {num_chunks})"
    )
    for chunk_id in range(num_chunks):
        for i, table in enumerate(tables):
            table.filter(f"{chunk_expr} = {chunk_id}").write.parquet(
                f"{staging_dir}/{i}/{chunk_id}"
            )
        if chunk_id == 0:
            streams = [
                read_parquet_stream(spark, f"{staging_dir}/{i}", table.schema)
                for i, table in enumerate(tables)
            ]
            num_partitions = _estimate_partition_count(
                spark, num_chunks * storage.get_size_in_bytes(spark, staging_dir)
            )
        with session_settings(
            spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
        ):
            query = start_job(*streams)
        query.awaitTermination()


def _estimate_partition_count(spark: SparkSession, input_bytes: int) -> int:
    """Target one partition per core, within size limits. A stream's count is fixed, and each needs a state store."""
    usable_cores = min(
        spark.sparkContext.defaultParallelism,
        math.ceil(input_bytes / _MIN_PARTITION_BYTES),
    )
    return min(
        get_shuffle_partitions(spark),
        max(2, usable_cores, math.ceil(input_bytes / _MAX_PARTITION_BYTES)),
    )
