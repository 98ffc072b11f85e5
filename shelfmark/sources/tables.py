"""Readers for product files, category trees and the tables in a data directory."""

from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit
from pyspark.sql.types import IntegralType, LongType, StructType

from shelfmark.functions.text import category_id
from shelfmark.sources import schemas
from shelfmark.sources.bounded import collect_within_limits
from shelfmark.sources.csv_files import read_csv

MAX_MODEL_BYTES = 512 << 20


class SchemaError(ValueError):
    """Raised when an input column is missing or has the wrong type."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def collect_model_table(df: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect a model table to the driver, failing if it is too large to broadcast."""
    rows = collect_within_limits(df, max_rows, MAX_MODEL_BYTES)
    if rows is None:
        limits = f"{max_rows:,} rows or {MAX_MODEL_BYTES:,} bytes"
        raise ValueError(
            f"{description} has more than {limits}, too many to send to every task"
        )
    return rows


def enforce_schema(
    df: DataFrame, schema: str, required_columns: Collection[str], source: str
) -> DataFrame:
    """Validate ``df`` against ``schema`` without scanning any data, and widen narrow integers to bigint.

    Columns not in ``schema`` pass through unchanged. ``source`` identifies the input in error messages.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = [
        f"column {name} is missing"
        for name in required_columns
        if name not in actual_types
    ]
    casts = {}
    for field in StructType.fromDDL(schema):
        actual_type = actual_types.get(field.name, field.dataType)
        if actual_type.simpleString() == field.dataType.simpleString():
            continue
        if isinstance(actual_type, IntegralType) and isinstance(
            field.dataType, LongType
        ):
            casts[field.name] = col(field.name).cast("bigint")
        else:
            errors.append(
                f"column {field.name} is {actual_type.simpleString()}, expected {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaError(f"{source}: {'; '.join(errors)}")
    return df.withColumns(casts) if casts else df


def read_table(
    spark: SparkSession, path: str, schema: str, required_columns: Collection[str]
) -> DataFrame:
    """Read Parquet, failing fast if it does not match ``schema`` or lacks any of the ``required_columns``."""
    return enforce_schema(spark.read.parquet(path), schema, required_columns, path)


def read_products(
    spark: SparkSession, path: str, model_input: Collection[str] = ("source_name",)
) -> DataFrame:
    """Read products for scoring. Only the ``model_input`` columns are required; ids and labels are optional."""
    schema = (
        f"{schemas.PRODUCT_VECTORS}, cat_id bigint"
        if "embedding" in model_input
        else schemas.PRODUCTS
    )
    return read_table(spark, path, schema, model_input)


def read_training_products(
    spark: SparkSession, path: str, text_columns: Collection[str] = ("source_name",)
) -> DataFrame:
    """Read products for training. They must have labels, and unique ids to make sampling reproducible."""
    return read_table(
        spark, path, schemas.PRODUCTS, ["hash_id", *text_columns, "cat_id"]
    )


def read_category_tree(spark: SparkSession, path: str) -> DataFrame:
    """Read an already validated category tree, as CSV if the path ends in ``.csv`` and as Parquet otherwise.

    Without a ``parent_id`` column every category is a root. CSV ids may be formatted as ``12.0``; unparseable
    ids fail the job instead of creating a spurious root. Use ``operators.releases`` for unvalidated releases.
    """
    if path.rstrip("/").endswith(".csv"):
        tree_df = read_csv(spark, path)
        tree_df = tree_df.withColumns(
            {
                name: _parse_id_or_fail(name)
                for name in tree_df.columns
                if name in ("cat_id", "parent_id")
            }
        )
    else:
        tree_df = spark.read.parquet(path)
    tree_df = enforce_schema(tree_df, schemas.CATEGORY_TREE, ["cat_id"], path)
    optional_types = {"parent_id": "bigint", "cat_name": "string"}
    return tree_df.withColumns(
        {
            name: lit(None).cast(optional_types[name])
            for name in optional_types
            if name not in tree_df.columns
        }
    )


def _parse_id_or_fail(column: str) -> Column:
    error_expr = expr(
        f"IF(trim({column}) <> '', raise_error(concat('{column} is not a category id: ', {column})), NULL)"
    )
    return coalesce(category_id(column), error_expr)
