"""Size-aware broadcasting of lookup tables joined to products: trees, dictionaries and per-class plans.

These have one row per category and are nearly always tiny, but Spark cannot estimate that for the result of an
aggregation. It would shuffle the large side on a skewed key that may hold a third of the rows. ``materialize``
measures the table, and ``lookup`` broadcasts it only if it is small. A larger table stays distributed and uses a
shuffle join, where adaptive query execution handles the skew.
"""

from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from shelfmark.sources.bounded import collect_within_limits
from shelfmark.sources.storage import checkpoint

SMALL_TABLE_BYTES = 16 << 20

_known_large_tables: WeakSet[DataFrame] = WeakSet()


def materialize(df: DataFrame, row_bytes: int = 64) -> DataFrame:
    """Materialize ``df`` for reuse: as a local relation if it is small, otherwise as a reliable checkpoint.

    ``row_bytes`` is the maximum expected row size; it limits how many rows the size check may collect.
    ``isLocal()`` on the result tells whether it is known to be small. Materializing the result again is a no-op.
    """
    if df in _known_large_tables or df.isLocal():
        return df
    rows = collect_within_limits(df, SMALL_TABLE_BYTES // row_bytes, SMALL_TABLE_BYTES)
    return (
        _checkpoint(df)
        if rows is None
        else df.sparkSession.createDataFrame(rows, df.schema)
    )


def materialize_rows(spark: SparkSession, rows: pa.Table) -> DataFrame:
    """Create a materialized DataFrame from in-memory rows, such as a model's classes."""
    df = spark.createDataFrame(rows)
    return df if rows.nbytes <= SMALL_TABLE_BYTES else _checkpoint(df)


def _checkpoint(df: DataFrame) -> DataFrame:
    _known_large_tables.add(checkpointed_df := checkpoint(df))
    return checkpointed_df


def lookup(materialized_df: DataFrame, *expressions: str) -> DataFrame:
    """Prepare a materialized table for a join: select ``expressions``, if any, and broadcast it if it is small."""
    lookup_df = (
        materialized_df.selectExpr(*expressions) if expressions else materialized_df
    )
    return broadcast(lookup_df) if materialized_df.isLocal() else lookup_df


def gathered(materialized_df: DataFrame) -> DataFrame:
    """Coalesce a small materialized table to one partition, so it is aggregated or written without a shuffle."""
    return materialized_df.coalesce(1) if materialized_df.isLocal() else materialized_df
