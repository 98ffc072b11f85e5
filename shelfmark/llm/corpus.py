"""Corpus table schemas and column expressions shared by several operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    lit,
    struct,
    transform,
    translate,
)

from shelfmark.sources.tables import table_path

WORD = r"[^\x20\x09-\x0D]+"

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def coalesce_empty(name: str = "text") -> Column:
    return coalesce(name, lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only. Unlike full case folding, this is independent of locale and language."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def document_key() -> Column:
    """Build a non-null key that orders documents by id and distinguishes them even if ids are null or duplicated."""
    return struct(
        coalesce("doc_id", lit(2**63 - 1)).alias("id"),
        F.hash(coalesce_empty()).alias("text_hash"),
    )


def keyed_rows(documents: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select the document key as ``doc`` and nest the input columns in a ``row`` struct to avoid name collisions."""
    return documents.select(
        document_key().alias("doc"), struct("*").alias("row"), *extra_columns
    )


def unpack_rows(df: DataFrame, results: dict[str, Column]) -> DataFrame:
    """Flatten the ``row`` struct into columns. ``results`` replace columns of the same name or are appended."""
    names = df.schema["row"].dataType.names
    row_columns = [
        results.get(name.lower(), col("row")[name]).alias(name) for name in names
    ]
    existing_names = {name.lower() for name in names}
    return df.select(
        *row_columns,
        *(
            column.alias(name)
            for name, column in results.items()
            if name not in existing_names
        )
    )


def with_fields(df: DataFrame, result: Column) -> DataFrame:
    """Add the fields of the ``result`` struct to ``df`` as columns."""
    nested_df = df.select(struct("*").alias("row"), result.alias("result"))
    return unpack_rows(
        nested_df,
        {
            name: col("result")[name]
            for name in nested_df.schema["result"].dataType.names
        },
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the id string modulo ``num_folds`` equals ``fold``. A null id is in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, computing ``value`` once. Used directly in a lambda, it is recomputed per element."""
    return transform(array(value), lambda bound: body(bound))[0]
