"""Co-partition rows from several DataFrames into bundles, which a task streams one section at a time.

A cogroup loads a whole group at once. Here a task can keep a bundle's first section, such as its term vectors,
in memory while streaming any number of further sections.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, expr, isnull
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from shelfmark.session import get_task_count

_TASK_BYTES = 32 << 20
_BATCH_ROWS = 1 << 14

Tables = Iterator[pa.Table]


def estimate_task_count(
    spark: SparkSession, bundle_count: int, total_bytes: int
) -> int:
    """Estimate the task count. Small bundles share tasks; large ones get one each to avoid spilling during the sort."""
    return max(
        1,
        get_task_count(spark, bundle_count),
        min(bundle_count, math.ceil(total_bytes / _TASK_BYTES)),
    )


def partition_by_bundle(dfs: Iterable[DataFrame], partition_count: int) -> DataFrame:
    """Union ``dfs``, repartition by ``bundle``, and sort each partition by ``bundle`` and ``section``."""
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )
    # Sorting on one packed key is much faster than sorting on two columns.
    sort_key = expr("shiftleft(bigint(bundle), 32) + section")
    return union_df.repartitionById(partition_count, "bundle").sortWithinPartitions(
        sort_key
    )


def map_sections(
    sorted_df: DataFrame, func: Callable[[Tables], Tables], schema: str
) -> DataFrame:
    """Apply ``func`` to the sections of each bundle in the output of ``partition_by_bundle``."""
    # Spark takes quadratic time to convert consecutive null arrays to Arrow, so send empty arrays with a null flag.
    null_flags = {
        field.name: f"_no_{field.name}"
        for field in sorted_df.schema
        if isinstance(field.dataType, ArrayType)
    }
    sorted_df = sorted_df.withColumns(
        {flag: isnull(name) for name, flag in null_flags.items()}
    )
    sorted_df = sorted_df.withColumns(
        {name: coalesce(name, array()) for name in null_flags}
    )

    def restore_nulls(batch: pa.RecordBatch) -> pa.RecordBatch:
        arrays = dict(zip(batch.schema.names, batch.columns))
        for name, flag in null_flags.items():
            arrays[name] = pa.ListArray.from_arrays(
                arrays[name].offsets.to_numpy(),
                arrays[name].values,
                mask=arrays.pop(flag),
            )
        return pa.record_batch(arrays)

    def split_by_section(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(restore_nulls, batches):
            bundle_diff, section_diff = (
                np.diff(batch[name].to_numpy(), prepend=-1)
                for name in ("bundle", "section")
            )
            starts = np.flatnonzero(bundle_diff | section_diff).tolist()
            yield from (
                batch[start:stop] for start, stop in pairwise([*starts, len(batch)])
            )

    def process_bundles(batches: Iterator[pa.RecordBatch]) -> Tables:
        for _, bundle in groupby(
            split_by_section(batches), lambda batch: batch["bundle"][0].as_py()
        ):
            sections = groupby(bundle, lambda batch: batch["section"][0].as_py())
            yield from func(
                pa.Table.from_batches(section_batches)
                for _, section_batches in sections
            )

    return map_to_tables(sorted_df, process_bundles, schema)


def map_to_tables(
    df: DataFrame, func: Callable[[Iterator[pa.RecordBatch]], Tables], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a ``func`` that yields Arrow tables, filling missing ``schema`` columns with nulls."""
    arrow_schema = to_arrow_schema(
        spark_schema := StructType.fromDDL(schema).toNullable()
    )

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in filter(len, func(batches)):
            arrays = dict(zip(table.schema.names, table.columns))
            columns = [
                (
                    arrays[field.name]
                    if field.name in arrays
                    else pa.nulls(len(table), field.type)
                )
                for field in arrow_schema
            ]
            yield from pa.table(columns, schema=arrow_schema).to_batches(_BATCH_ROWS)

    return df.mapInArrow(map_partition, spark_schema)


def select_non_null(
    section: pa.Table, required_column: str, *other_columns: str
) -> pa.Table:
    """Select the given columns from rows where ``required_column`` is not null."""
    return section.select([required_column, *other_columns]).filter(
        pc.is_valid(section[required_column])
    )
