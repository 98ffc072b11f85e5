"""Distributed tokenization and encoding. Only the text is sent to Python, in Arrow batches, with no shuffle."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, explode, expr

from shelfmark.functions.sql import columns
from shelfmark.functions.text import model_text
from shelfmark.models.arrays import from_matrix, sizes, to_lists
from shelfmark.models.encoders import Encoder, TokenAverage
from shelfmark.models.tokenizers import PAD, WordPieceTokenizer
from shelfmark.operators.shipping import broadcast_once


def map_batches(
    func: Callable[..., pa.Array], column: Column, return_type: str, *models: object
) -> Column:
    """Call ``func(values, *models)`` on Arrow batches of the non-null values.

    The ``models`` are broadcast, so ``func`` should not capture them in its closure. Duplicate texts are
    processed once per batch.
    """
    handles = [broadcast_once(model) for model in models]

    @arrow_udf(return_type)
    def apply(values: pa.Array) -> pa.Array:
        local_models = [handle.get() for handle in handles]
        if not pa.types.is_nested(values.type):
            dict_encoded = values.dictionary_encode()
            return func(dict_encoded.dictionary, *local_models).take(
                dict_encoded.indices
            )
        if not values.null_count:
            return func(values, *local_models)
        null_mask = values.is_null().to_numpy(zero_copy_only=False)
        return func(values.drop_null(), *local_models).take(
            pa.array(np.cumsum(~null_mask) - 1, mask=null_mask)
        )

    return apply(column)


def with_model_output(df: DataFrame, name: str, result: Column) -> DataFrame:
    """Add a model's ``result`` as a column that is evaluated once, after any filters on the input columns.

    With a plain column, the optimizer would inline the model call into every filter on its result. Wrapping it
    in a single-row generator prevents that while still allowing predicate pushdown for other filters.
    """
    return df.withColumn(name, explode(array(result)))


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine several result columns into one struct array to return from an Arrow UDF."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def tokenize(
    products: DataFrame,
    tokenizer: WordPieceTokenizer,
    token_ids: np.ndarray | None = None,
    text_columns: Sequence[str] = ("source_name",),
) -> DataFrame:
    """Add ``input_ids`` and ``attention_mask``, both padded to the tokenizer's ``max_length``.

    ``token_ids`` maps vocabulary indices to token ids, if they differ. Padding is added in the JVM.
    """
    token_ids = np.arange(len(tokenizer.tokens)) if token_ids is None else token_ids

    def to_ids(texts: pa.Array, tokenizer: WordPieceTokenizer) -> pa.Array:
        tokens = tokenizer(texts)
        return to_lists(token_ids[tokens.flatten().to_numpy()], sizes(tokens))

    pad_length_sql = f"{tokenizer.max_length} - size(_ids)"
    ids = map_batches(to_ids, model_text(*text_columns), "array<bigint>", tokenizer)
    return with_model_output(products, "_ids", ids).selectExpr(
        "* EXCEPT (_ids)",
        f"concat(_ids, array_repeat({token_ids[tokenizer.tokens.index(PAD)]}L, {pad_length_sql})) AS input_ids",
        f"concat(array_repeat(1, size(_ids)), array_repeat(0, {pad_length_sql})) AS attention_mask",
    )


def encode_text(products: DataFrame, encoder: TokenAverage) -> DataFrame:
    """Add the ``token_count`` of each product's text and its ``embedding`` in double precision."""

    def encode(texts: pa.Array, encoder: TokenAverage) -> pa.Array:
        tokens = encoder.features(texts)
        return to_struct_array(
            token_count=sizes(tokens),
            embedding=from_matrix(np.asarray(encoder.encode(tokens), float)),
        )

    encoded = map_batches(
        encode, encoder.input(), "token_count int, embedding array<double>", encoder
    )
    return with_model_output(products, "_encoded", encoded).selectExpr(
        "* EXCEPT (_encoded)", "_encoded.*"
    )


def embedding(encoder: Encoder) -> Column:
    """Return a column of product embeddings in single precision, the format used for caching."""

    def encode(inputs: pa.Array, encoder: Encoder) -> pa.Array:
        return from_matrix(np.asarray(encoder.vectors(inputs), np.float32))

    return map_batches(encode, encoder.input(), "array<float>", encoder)


def token_length_profile(
    products: DataFrame, tokenizer: WordPieceTokenizer, by: Sequence[str] = ()
) -> DataFrame:
    """Build a histogram of untruncated title token counts, with unknown-token counts and a truncation flag."""

    def count_tokens(texts: pa.Array, tokenizer: WordPieceTokenizer) -> pa.Array:
        pieces = tokenizer.pieces(texts)
        return to_struct_array(
            pieces=sizes(pieces), unknown=tokenizer.count_unknown(pieces)
        )

    token_counts = map_batches(
        count_tokens, model_text("source_name"), "pieces int, unknown bigint", tokenizer
    )
    window = Window.partitionBy(*by)
    return (
        with_model_output(products, "_size", token_counts)
        .groupBy(*by, expr("_size.pieces + 2 AS token_count"))
        .agg(
            *columns(
                "count(*) AS row_count",
                "count_if(_size.unknown > 0) AS rows_with_unknown",
                "sum(_size.unknown) AS unknown_tokens",
            )
        )
        .withColumns(
            {
                "is_truncated": expr(f"token_count > {tokenizer.max_length}"),
                "cumulative_share": F.sum("row_count").over(
                    window.orderBy("token_count")
                )
                / F.sum("row_count").over(window),
            }
        )
    )
