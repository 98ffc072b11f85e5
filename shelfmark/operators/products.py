"""Profile product files and look up each product's latest state in a change feed or prediction log."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from shelfmark.functions.sql import columns

# An event can only be applied if it has both a product id and a change timestamp.
IS_VALID_EVENT = "hash_id IS NOT NULL AND changed_at IS NOT NULL"


def has_labels(products: DataFrame) -> bool:
    return "cat_id" in products.columns


def with_optional_columns(products: DataFrame) -> DataFrame:
    """Add any missing optional product columns as nulls. A missing label never defaults to category 0."""
    optional_types = {"hash_id": "string", "attributes": "string", "cat_id": "bigint"}
    return products.selectExpr(
        "*",
        *(
            f"CAST(NULL AS {dtype}) AS {name}"
            for name, dtype in optional_types.items()
            if name not in products.columns
        ),
    )


def union_datasets(datasets: dict[str, DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns, adding each one's name as the ``dataset`` column."""
    return reduce(
        DataFrame.unionByName,
        (df.select(lit(name).alias("dataset"), "*") for name, df in datasets.items()),
    )


def profile_products(products: DataFrame) -> DataFrame:
    """Return one row of data quality counts for training and scoring: null or duplicate ids, missing titles and labels."""
    df = with_optional_columns(products)
    duplicate_ids_df = (
        df.filter("hash_id IS NOT NULL").groupBy("hash_id").count().filter("count > 1")
    )
    return df.agg(
        *columns(
            f"{has_labels(products)} AS has_labels",
            "count(*) AS row_count",
            "count_if(hash_id IS NULL) AS null_ids",
            "count_if(coalesce(source_name, '') = '') AS missing_names",
            "count_if(cat_id IS NULL) AS unlabeled_rows",
            "count(DISTINCT cat_id) AS category_count",
        )
    ).select(
        "has_labels",
        "row_count",
        "null_ids",
        duplicate_ids_df.selectExpr("count(*)").scalar().alias("repeated_ids"),
        "missing_names",
        "unlabeled_rows",
        "category_count",
    )


def get_latest_events(events_df: DataFrame, *column_names: str) -> DataFrame:
    """Return ``column_names`` from each product's latest valid event, ordered by ``changed_at``, then ``event_id``."""
    latest_event = F.max(struct("changed_at", "event_id", *column_names)).alias("event")
    return (
        events_df.filter(IS_VALID_EVENT)
        .groupBy("hash_id")
        .agg(latest_event)
        .select("hash_id", "event.*")
    )


def with_latest_prediction(
    products: DataFrame, log_df: DataFrame, deployment: str
) -> DataFrame:
    """Add the deployment's latest logged prediction for each product, or nulls if there is none."""
    latest_df = (
        log_df.filter(col("deployment") == deployment)
        .groupBy("hash_id")
        .agg(
            *columns(
                "max_by(predicted_cat_id, prediction_id) AS predicted_label",
                "max_by(confidence, prediction_id) AS prediction_confidence",
            )
        )
    )
    return products.join(latest_df, "hash_id", "left")
