"""Load raw logging calls into a history table with one value per run, step and metric."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from shelfmark.operators.history import latest_entries, metric_history
from shelfmark.sources.merged_table import MergedTable

_SCHEMA = """
    run_id string, step bigint, metric string,
    entry struct<call_id: bigint, position: int, metric_value: double, epoch: int, logged_at: timestamp>
"""


def _history_table(spark: SparkSession, root: str) -> MergedTable:
    return MergedTable(
        spark, root, _SCHEMA, ["run_id", "step", "metric"], {"entry": "max(entry)"}
    )


def load_metric_history(calls: DataFrame, root: str) -> DataFrame:
    """Upsert and return entries that are new or more recent than the stored ones. The load is idempotent."""
    table = _history_table(calls.sparkSession, root)
    keys_match = (
        "new.run_id = old.run_id AND new.step <=> old.step AND new.metric = old.metric"
    )
    is_up_to_date = expr(f"{keys_match} AND new.entry <= old.entry")
    return table.merge(
        latest_entries(calls)
        .alias("new")
        .join(table.read().alias("old"), is_up_to_date, "left_anti")
    )


def read_metric_history(spark: SparkSession, root: str) -> DataFrame:
    """Read the stored metric values, each with the epoch and timestamp of its logging call."""
    return metric_history(_history_table(spark, root).read())
