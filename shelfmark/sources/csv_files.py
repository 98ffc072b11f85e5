"""Read and write RFC 4180 CSV, overriding Spark's defaults of trimming whitespace and escaping with backslashes."""

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, to_json
from pyspark.sql.types import StructType

from shelfmark.functions.sql import quoted
from shelfmark.sources import storage

_EXPORT_MARKER = "_EXPORT"
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new directory of CSV files, each with a header.

    Null and NaN become empty fields, empty strings become ``""``, and nested values are serialized as JSON.
    """
    converted_columns = {}
    for name, dtype in df.dtypes:
        if dtype in ("float", "double"):
            converted_columns[name] = expr(
                f"IF(isnan({quoted(name)}), NULL, {quoted(name)})"
            )
        elif dtype.startswith(("array", "map", "struct")):
            converted_columns[name] = to_json(quoted(name))
    df.withColumns(converted_columns).write.options(**_CSV_OPTIONS).csv(
        path, lineSep="\n"
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    keep_empty: bool = False,
) -> DataFrame:
    """Read CSV with a header, allowing multiline fields. Without a schema, all columns are strings.

    Empty fields are read as null. With ``keep_empty``, a quoted empty field (``""``) is read as an empty string.
    """
    # Spark reads a quoted empty field as null unless nullValue is overridden, so use a sentinel that never occurs.
    null_value = uuid.uuid4().hex if keep_empty else ""
    return spark.read.options(**_CSV_OPTIONS).csv(
        path, schema, multiLine=True, mode="FAILFAST", nullValue=null_value
    )


def publish_csv(df: DataFrame, path: str) -> str:
    """Export ``df`` as CSV so that any reader of ``path`` sees only this export's files, and return ``path``.

    Files are written to a staging directory and swapped in once complete. The previous export is archived under
    ``<path>.history``. Raises FileExistsError if ``path`` holds something other than an export. Any swap left
    unfinished by an earlier job is completed first, so the directory is restored even if this export fails.
    """
    spark, path = df.sparkSession, path.rstrip("/")
    recover_interrupted_export(spark, path)
    if any(storage.glob(spark, f"{path}/*")) and not storage.exists(
        spark, f"{path}/{_EXPORT_MARKER}"
    ):
        raise FileExistsError(f"{path} holds something other than an earlier export")
    attempt_prefix = (
        f"{path}.history/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
    )
    write_csv(df, f"{attempt_prefix}-pending")
    storage.write_bytes(spark, f"{attempt_prefix}-pending/{_EXPORT_MARKER}", b"")
    if storage.exists(spark, path):
        storage.rename(spark, path, f"{attempt_prefix}-replaced")
    storage.rename(spark, f"{attempt_prefix}-pending", path)
    return path


def recover_interrupted_export(spark: SparkSession, path: str) -> None:
    """Commit a fully staged export whose job was interrupted right after archiving the previous export."""
    if storage.exists(spark, path):
        return
    for marker_path in storage.glob(
        spark, f"{path}.history/*-pending/{_EXPORT_MARKER}"
    ):
        attempt_prefix = marker_path.removesuffix(f"-pending/{_EXPORT_MARKER}")
        if storage.exists(spark, f"{attempt_prefix}-replaced"):
            return storage.rename(spark, f"{attempt_prefix}-pending", path)
