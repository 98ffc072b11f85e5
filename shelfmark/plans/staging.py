"""Idempotent staging of source datasets into a data directory, safe to rerun after an interruption."""

import logging
import uuid
from collections.abc import Mapping
from time import sleep

from pyspark.sql import DataFrame, SparkSession

from shelfmark.operators.products import with_optional_columns
from shelfmark.sources import storage
from shelfmark.sources.csv_files import read_csv, write_csv
from shelfmark.sources.versions import COMPLETE_MARKER

log = logging.getLogger(__name__)


def read_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Read ``path`` as CSV if it ends in ``.csv``, otherwise as Parquet."""
    return (
        read_csv(spark, path, keep_empty=True)
        if path.endswith(".csv")
        else spark.read.parquet(path)
    )


def stage_datasets(
    spark: SparkSession,
    sources: Mapping[str, str],
    data_dir: str,
    max_attempts: int = 3,
    initial_backoff: float = 1.0,
) -> dict[str, str]:
    """Copy each source to ``data_dir/<name>`` and return the action per name: 'copied', 'skipped' or 'failed'.

    Names ending in ``.csv`` are written as CSV, all others as Parquet. Datasets marked complete are skipped.
    Each copy is tried up to ``max_attempts`` times, with exponential backoff starting at ``initial_backoff``
    seconds. A failed copy does not stop the others.
    """
    return {
        name: _stage_dataset(
            spark, source, data_dir, name, max_attempts, initial_backoff
        )
        for name, source in sources.items()
    }


def summarize_staged_dataset(
    spark: SparkSession, data_dir: str, name: str, action: str
) -> DataFrame:
    """Return one row with the staging ``action`` and the staged dataset's total and labeled row counts."""
    if action == "failed":
        return spark.sql(
            "SELECT 'failed' AS action, 0L AS row_count, 0L AS rows_with_category"
        )
    return with_optional_columns(read_dataset(spark, f"{data_dir}/{name}")).selectExpr(
        f"'{action}' AS action",
        "count(*) AS row_count",
        "count(cat_id) AS rows_with_category",
    )


def _stage_dataset(
    spark: SparkSession,
    source: str,
    data_dir: str,
    name: str,
    max_attempts: int,
    initial_backoff: float,
) -> str:
    if storage.exists(spark, f"{data_dir}/{name}/{COMPLETE_MARKER}"):
        log.info("%s is already in %s", name, data_dir)
        return "skipped"
    for attempt in range(max_attempts):
        if attempt:
            sleep(initial_backoff * 2 ** (attempt - 1))
        try:
            _copy_dataset(spark, source, data_dir, name)
            return "copied"
        except Exception as error:
            log.warning(
                "attempt %d of %d to copy %s failed: %s",
                attempt + 1,
                max_attempts,
                source,
                error,
            )
    log.error("could not copy %s", source)
    return "failed"


def _copy_dataset(spark: SparkSession, source: str, data_dir: str, name: str) -> None:
    """Write the dataset to a hidden temporary path, then rename it to the target path.

    The completion marker is written last because renames are not atomic on every file system.
    """
    attempt_id = uuid.uuid4().hex[:12]
    temp_path = f"{data_dir}/_pending-{attempt_id}-{name}"
    target_path = f"{data_dir}/{name}"
    df = read_dataset(spark, source)
    if name.endswith(".csv"):
        write_csv(df, temp_path)
    else:
        df.write.parquet(temp_path)
    if storage.exists(spark, target_path):
        backup_path = f"{data_dir}/_incomplete-{attempt_id}-{name}"
        log.warning(
            "%s is not marked complete; it is kept as %s", target_path, backup_path
        )
        storage.rename(spark, target_path, backup_path)
    storage.rename(spark, temp_path, target_path)
    storage.write_bytes(spark, f"{target_path}/{COMPLETE_MARKER}", b"")
