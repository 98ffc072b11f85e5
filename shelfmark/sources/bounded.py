"""Collect a DataFrame only if it fits within size limits, bounding the data sent to the driver during the check."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from shelfmark.functions.sql import quoted

_FIXED_WIDTH_BYTES = 8


def collect_within_limits(
    df: DataFrame, max_rows: int, max_bytes: int
) -> pa.Table | None:
    """Collect ``df`` as an Arrow table, or return None if it exceeds ``max_rows`` or ``max_bytes``.

    Never fetches much more than ``max_bytes``: rows over the per-row byte budget initially return only their size.
    Collection takes one job if no row is oversized. Otherwise a second job runs once the total is known to fit.
    """
    size_exprs = {
        field.name: expr
        for field in df.schema
        if (expr := _estimate_size_sql(quoted(field.name), field.dataType))
    }
    limited_df = df.limit(max_rows + 1)
    if not size_exprs:
        table = limited_df.toArrow()
        return (
            table if table.num_rows <= max_rows and table.nbytes <= max_bytes else None
        )

    max_row_bytes = max_bytes // max(max_rows, 1)
    within_limit = col("_bytes") <= max_row_bytes
    nullable_schema = df.schema.toNullable()
    masked_columns = {
        name: when(within_limit, col(quoted(name))).cast(nullable_schema[name].dataType)
        for name in size_exprs
    }
    sized_df = df.withColumn(
        "_bytes", F.expr(" + ".join(size_exprs.values()))
    ).withColumns(masked_columns)
    table = sized_df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows or (pc.sum(table["_bytes"]).as_py() or 0) > max_bytes:
        return None
    is_complete = (pc.max(table["_bytes"]).as_py() or 0) <= max_row_bytes
    table = table.drop_columns("_bytes") if is_complete else limited_df.toArrow()
    return table if table.nbytes <= max_bytes else None


def _estimate_size_sql(expr: str, dtype: DataType) -> str | None:
    """Return a SQL expression estimating the size of ``expr`` in bytes, or None for fixed-width types."""
    if isinstance(dtype, StringType | BinaryType):
        return f"bigint(coalesce(octet_length({expr}), 0))"
    if isinstance(dtype, ArrayType):
        size_expr = f"{_FIXED_WIDTH_BYTES}L * array_size({expr})"
        if element_size_expr := _estimate_size_sql("item", dtype.elementType):
            size_expr = f"aggregate({expr}, {size_expr}, (total, item) -> total + {element_size_expr})"
        return f"coalesce({size_expr}, 0)"
    if isinstance(dtype, MapType):
        entry_type = (
            StructType().add("key", dtype.keyType).add("value", dtype.valueType)
        )
        return _estimate_size_sql(f"map_entries({expr})", ArrayType(entry_type))
    if isinstance(dtype, StructType):
        field_size_exprs = (
            _estimate_size_sql(f"{expr}.{quoted(field.name)}", field.dataType)
            for field in dtype
        )
        return " + ".join(filter(None, field_size_exprs)) or None
    return None
