"""Apply classifiers to products.

The model is broadcast as a few arrays. Each Arrow batch is scored by matrix multiplication and immediately reduced
to its predictions. There is no shuffle, and the full product-by-class table is never materialized.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode, struct, when

from shelfmark.functions.predictions import prediction_columns, prediction_names
from shelfmark.models.arrays import from_matrix
from shelfmark.models.classifier import Classifier, Head, softmax
from shelfmark.models.encoders import Encoder
from shelfmark.operators.encoding import map_batches, to_struct_array, with_model_output
from shelfmark.operators.lookups import materialize_rows

_CANDIDATES_SCHEMA = "categories array<bigint>, confidences array<double>"


def model_dictionary(spark: SparkSession, head: Head) -> DataFrame:
    """Return the head's label dictionary as a materialized ``(cat_id, label)`` DataFrame."""
    labels = np.arange(len(head.categories), dtype=np.int32)
    return materialize_rows(
        spark, pa.table({"cat_id": head.categories, "label": labels})
    )


def linear_logits(model: Classifier) -> Column:
    """Return the logits of all classes in label order, or null for products that the model cannot encode."""
    return map_batches(
        lambda inputs, model: from_matrix(
            model.head.logits(model.encoder.vectors(inputs))
        ),
        model.encoder.input(),
        "array<double>",
        model,
    )


def best_categories(encoder: Encoder, heads: list[Head]) -> Column:
    """Return an array of each head's top category. Products are encoded once for all heads."""

    def predict_batch(inputs: pa.Array, encoder: Encoder, *heads: Head) -> pa.Array:
        vectors = encoder.vectors(inputs)
        return from_matrix(np.column_stack([head.best(vectors) for head in heads]))

    return map_batches(predict_batch, encoder.input(), "array<bigint>", encoder, *heads)


def best_category(model: Classifier) -> Column:
    """Return only the top category, which avoids computing probabilities."""
    return best_categories(model.encoder, [model.head])[0]


def predict(
    products: DataFrame,
    model: Classifier,
    k: int = 3,
    only: Column | None = None,
    vector_column: str | None = None,
) -> DataFrame:
    """Add ``predicted_label`` and ``prediction_confidence`` and, if ``k`` > 1, the top ``k`` with confidences.

    Predictions are ``cat_id`` values, with ties broken by lowest label. They are null for ranks beyond the model's
    class count, for products that it cannot encode, and for rows that do not match ``only``. If given,
    ``vector_column`` holds the encoder's output. Existing predictions in ``products`` are replaced.
    """

    def predict_batch(inputs: pa.Array, model: Classifier) -> pa.Array:
        categories, confidences = model.head.top(
            vectors := model.encoder.vectors(inputs), k
        )
        extra_fields = (
            {"vector": from_matrix(vectors.astype(np.float64))} if vector_column else {}
        )
        return to_struct_array(
            categories=from_matrix(categories),
            confidences=from_matrix(confidences),
            **extra_fields,
        )

    inputs = (
        model.encoder.input() if only is None else when(only, model.encoder.input())
    )
    top_k = map_batches(
        predict_batch,
        inputs,
        _CANDIDATES_SCHEMA + (", vector array<double>" if vector_column else ""),
        model,
    )
    scored_df = with_model_output(products, "_top", top_k).drop(*prediction_names(k))
    if vector_column:
        scored_df = scored_df.withColumn(vector_column, col("_top.vector"))
    prediction_exprs = prediction_columns(
        "get(_top.categories, {rank})", "get(_top.confidences, {rank})", k
    )
    return scored_df.selectExpr("* EXCEPT (_top)", *prediction_exprs)


def check_labels(
    products: DataFrame, model: Classifier, input_column: str | None = None
) -> DataFrame:
    """Predict each labeled product's top class and add ``label_probability``, the probability of its own ``cat_id``.

    The probability is 0 for categories not in the model. ``input_column`` names a column of precomputed encoder input.
    """

    def score_batch(batch: pa.StructArray, model: Classifier) -> pa.Array:
        labels = (
            pc.index_in(batch.field("cat_id"), pa.array(model.head.categories))
            .fill_null(-1)
            .to_numpy()
        )
        predicted = np.empty(len(batch), np.int64)
        probabilities = np.empty((2, len(batch)))
        for block, logits in model.head.logit_blocks(
            model.encoder.vectors(batch.field("input"))
        ):
            predicted[block] = logits.argmax(axis=1)
            probabilities[:, block] = softmax(logits)[
                np.arange(len(logits)), [predicted[block], labels[block]]
            ]
        predictions = {
            "predicted_label": model.head.categories[predicted],
            "prediction_confidence": probabilities[0],
        }
        return to_struct_array(
            **predictions, label_probability=np.where(labels < 0, 0, probabilities[1])
        )

    schema = (
        "predicted_label bigint, prediction_confidence double, label_probability double"
    )
    inputs = col(input_column) if input_column else model.encoder.input()
    scores = map_batches(
        score_batch, struct(inputs.alias("input"), "cat_id"), schema, model
    )
    return with_model_output(products, "_checked", scores).selectExpr(
        "* EXCEPT (_checked)", "_checked.*"
    )


def predict_with_each(
    products: DataFrame, encoder: Encoder, heads: dict[str, Head]
) -> DataFrame:
    """Return one row per product and head, with ``model_name``, ``predicted_label`` and ``prediction_confidence``."""

    def predict_batch(inputs: pa.Array, encoder: Encoder, *heads: Head) -> pa.Array:
        vectors = encoder.vectors(inputs)
        categories, confidences = map(
            np.hstack, zip(*(head.top(vectors, 1) for head in heads))
        )
        return to_struct_array(
            categories=from_matrix(categories), confidences=from_matrix(confidences)
        )

    return (
        with_model_output(
            products,
            "_best",
            map_batches(
                predict_batch,
                encoder.input(),
                _CANDIDATES_SCHEMA,
                encoder,
                *heads.values(),
            ),
        )
        .select("*", posexplode(lit(list(heads))).alias("_model", "model_name"))
        .selectExpr(
            "* EXCEPT (_best, _model)",
            *prediction_columns(
                "_best.categories[_model]", "_best.confidences[_model]", 1
            ),
        )
    )
