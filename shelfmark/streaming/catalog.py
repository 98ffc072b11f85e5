"""Incrementally update the labeled catalog and a capped training set as products and labels arrive."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfmark.functions.sql import columns
from shelfmark.operators.labels import labeled
from shelfmark.operators.products import IS_VALID_EVENT
from shelfmark.operators.sampling import extend_capped_sample
from shelfmark.settings import DEFAULT_SEED
from shelfmark.sources import schemas
from shelfmark.sources.merged_table import MergedTable
from shelfmark.sources.versions import VersionStore, publish_table, read_folders
from shelfmark.streaming.runner import for_each_batch

# Both structs start with the event time and id, so max() selects the latest event and merges are
# order-independent. Initial rows have null timestamps, which sort first. Deletes are kept as
# tombstones so that an older event cannot restore the product.
_CATALOG_SCHEMA = """
    hash_id string,
    content struct<changed_at: timestamp, event_id: bigint,
                   is_deleted: boolean, source_name: string, attributes: string>,
    label struct<changed_at: timestamp, event_id: bigint, cat_id: bigint>
"""
_CONTENT_EXPR = "struct(changed_at, event_id, is_deleted, source_name, attributes)"
_LABEL_EXPR = "IF(cat_id IS NULL, NULL, struct(changed_at, event_id, cat_id))"

_CAPPED_SET_SCHEMA = "hash_id string, source_name string, cat_id bigint"


def _get_catalog_table(spark: SparkSession, output: str) -> MergedTable:
    merge_exprs = {"content": "max(content)", "label": "max(label)"}
    return MergedTable(
        spark, f"{output}/catalog", _CATALOG_SCHEMA, ["hash_id"], merge_exprs
    )


def _get_quarantine_table(spark: SparkSession, output: str) -> MergedTable:
    return MergedTable(spark, f"{output}/quarantine", schemas.PRODUCT_FEED)


def start_catalog_upsert(
    feed: DataFrame, products: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Upsert the feed into a catalog initialized from ``products``. Quarantine events missing an id or timestamp."""
    catalog = _get_catalog_table(feed.sparkSession, output)
    event_defaults = (
        "timestamp(NULL) AS changed_at",
        "bigint(NULL) AS event_id",
        "false AS is_deleted",
    )
    initial_df = products.selectExpr("*", *event_defaults)
    catalog.initialize(
        initial_df.selectExpr(
            "hash_id", f"{_CONTENT_EXPR} AS content", f"{_LABEL_EXPR} AS label"
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _get_quarantine_table(feed.sparkSession, output).merge(
            batch_df.filter(f"NOT ({IS_VALID_EVENT})"), batch_id
        )
        latest_exprs = columns(
            f"max({_CONTENT_EXPR}) AS content", f"max({_LABEL_EXPR}) AS label"
        )
        catalog.merge(
            batch_df.filter(IS_VALID_EVENT).groupBy("hash_id").agg(*latest_exprs),
            batch_id,
        )

    return for_each_batch(feed, process_batch, output, every)


def read_catalog(spark: SparkSession, output: str) -> DataFrame:
    """Return each non-deleted product with the text from its latest event and its latest non-null label."""
    return (
        _get_catalog_table(spark, output)
        .read()
        .filter("content.is_deleted IS NOT TRUE")
        .selectExpr(
            "hash_id",
            "content.source_name",
            "content.attributes",
            "label.cat_id",
            "content.event_id AS last_event_id",
        )
    )


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """Return the quarantined invalid events, including duplicate deliveries."""
    return _get_quarantine_table(spark, output).read()


def start_capped_set(
    products: DataFrame,
    output: str,
    cap: int = 1000,
    seed: int = DEFAULT_SEED,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the sample ``cap_per_class`` would select from all input so far. New rows may evict existing ones."""
    spark = products.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_sample_df = read_capped_set(spark, output, batch_id - 1)
        publish_table(
            extend_capped_sample(previous_sample_df, batch_df, cap, seed),
            f"{output}/kept",
            batch_id,
        )

    return for_each_batch(
        labeled(products).select("hash_id", "source_name", "cat_id"),
        process_batch,
        output,
        every,
    )


def read_capped_set(
    spark: SparkSession, output: str, after_batch: float = math.inf
) -> DataFrame:
    """Return the sampled products as of the given batch, defaulting to the latest."""
    version = VersionStore(spark, f"{output}/kept").newest(up_to=after_batch)
    return read_folders(spark, [version.folder] if version else [], _CAPPED_SET_SCHEMA)
