"""Materialize intermediate tables in shared storage to truncate lineage and survive executor loss."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit

from shelfmark.operators import lookups
from shelfmark.sources import storage
from shelfmark.sources.versions import write_table

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class _ShuffleCleanup:
    """While any thread is writing a table, make Spark delete shuffle files at query end instead of waiting for GC.

    A session that already sets ``_SHUFFLE_CLEANUP_KEY`` is left unchanged. Otherwise the last writer unsets it.
    """

    def __init__(self):
        self._lock, self._writers = Lock(), Counter()

    @contextmanager
    def __call__(self, spark: SparkSession) -> Iterator[None]:
        with self._lock:
            if (
                manages_conf := spark in self._writers
                or spark.conf.get(_SHUFFLE_CLEANUP_KEY, None) is None
            ):
                self._writers[spark] += 1
                spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
        try:
            yield
        finally:
            with self._lock:
                self._writers -= Counter({spark: manages_conf})
                if manages_conf and spark not in self._writers:
                    spark.conf.unset(_SHUFFLE_CLEANUP_KEY)


_shuffle_cleanup = _ShuffleCleanup()


def _write(df: DataFrame, path: str) -> DataFrame:
    with _shuffle_cleanup(df.sparkSession):
        return write_table(df, path)


def materialize_result(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame that must remain readable after the calling operator returns."""
    return _write(df, storage.new_scratch_path(df.sparkSession, purpose))


class Workspace:
    """Temporary storage for tables that are needed only while an operator runs.

    Materializing an aggregate before joining it back to its source rows also helps with skew: adaptive query
    execution splits skewed join partitions only if both sides come directly from a shuffle.
    """

    def __init__(self, folder: str):
        self._paths = (f"{folder}/{index}" for index in count())

    def store(self, df: DataFrame) -> DataFrame:
        return _write(df, next(self._paths))


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Workspace]:
    """Yield a workspace in a new temporary folder that is deleted on exit."""
    with storage.temporary_folder(spark, purpose) as folder:
        yield Workspace(folder)


def broadcast_if_small(df: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if the sum of ``row_bytes`` is within the small-table limit."""
    total_bytes = scalar(df, F.sum(lit(row_bytes))) or 0
    return broadcast(df) if total_bytes <= lookups.SMALL_TABLE_BYTES else df


def scalar(df: DataFrame, agg_expr: Column):
    return df.agg(agg_expr).first()[0]
