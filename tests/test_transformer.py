"""Tests for the transformer encoder, using a stub ONNX model in which each hidden state is the sum of the token embeddings."""

import json
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from shelfmark.models.classifier import Classifier
from shelfmark.operators import fitting
from shelfmark.operators.scoring import predict
from shelfmark.plans.embedding import embed_products
from shelfmark.queries import transformer as queries
from shelfmark.settings import TrainingConfig
from shelfmark.sources import model_store, schemas
from shelfmark.sources.pretrained import load_transformer
from tests.support import accuracy, assert_gradients, query_duckdb_rows, rows, make_df

pytest.importorskip("onnxruntime")

TOKENS = ["[PAD]", "[UNK]", "[CLS]", "[SEP]", "чай", "##ник", "lamp"]
VECTORS, POOLER, BIAS = (
    np.random.default_rng(0).normal(0, 0.3, shape).astype("<f4")
    for shape in ((7, 5), (4, 5), 4)
)


def encode_varint(number):
    return (
        bytes([number])
        if number < 128
        else bytes([number & 127 | 128]) + encode_varint(number >> 7)
    )


def message(*fields):
    """Serialize (field number, value) pairs as a protobuf message. Values must be integers or bytes."""
    return b"".join(
        (
            encode_varint(tag << 3) + encode_varint(value)
            if isinstance(value, int)
            else encode_varint(tag << 3 | 2) + encode_varint(len(value)) + value
        )
        for tag, value in fields
    )


def make_onnx_model():
    def make_value_info(name, element_type):
        return message((1, name), (2, message((1, message((1, element_type))))))

    cast_to_float_attr = message((1, b"to"), (3, 1), (20, 2))
    einsum_equation_attr = message((1, b"equation"), (4, b"bs,bth->bsh"), (20, 3))
    graph = message(
        (1, message((1, b"words"), (1, b"input_ids"), (2, b"tokens"), (4, b"Gather"))),
        (
            1,
            message(
                (1, b"attention_mask"),
                (2, b"mask"),
                (4, b"Cast"),
                (5, cast_to_float_attr),
            ),
        ),
        (
            1,
            message(
                (1, b"mask"),
                (1, b"tokens"),
                (2, b"states"),
                (4, b"Einsum"),
                (5, einsum_equation_attr),
            ),
        ),
        (2, b"sum"),
        (5, message((1, 7), (1, 5), (2, 1), (8, b"words"), (9, VECTORS.tobytes()))),
        (11, make_value_info(b"input_ids", 7)),
        (11, make_value_info(b"attention_mask", 7)),
        (12, make_value_info(b"states", 1)),
    )
    return message((1, 9), (7, graph), (8, message((2, 17))))


@pytest.fixture
def encoder(spark, tmp_path):
    header = {
        "bert.pooler.dense.weight": {
            "dtype": "F32",
            "shape": [4, 5],
            "data_offsets": [0, 80],
        },
        "bert.pooler.dense.bias": {
            "dtype": "F32",
            "shape": [4],
            "data_offsets": [80, 96],
        },
    }
    header_bytes = json.dumps(header).encode()
    safetensors_bytes = (
        len(header_bytes).to_bytes(8, "little")
        + header_bytes
        + POOLER.tobytes()
        + BIAS.tobytes()
    )
    (tmp_path / "model.safetensors").write_bytes(safetensors_bytes)
    (tmp_path / "model.onnx").write_bytes(make_onnx_model())
    (tmp_path / "vocab.txt").write_text("\n".join(TOKENS) + "\n", encoding="utf-8")
    (tmp_path / "tokenizer_config.json").write_text(
        '{"do_lower_case": false, "model_max_length": 512}'
    )
    return load_transformer(spark, str(tmp_path), max_length=6)


def test_applies_tokenizer_config_and_rejects_unsupported_settings(
    spark, encoder, tmp_path
):
    titles = pa.array(["LÁMP lamp"])
    config_path = tmp_path / "tokenizer_config.json"
    assert encoder.tokenizer(titles).to_pylist() == [[2, 1, 6, 3]]
    with pytest.raises(ValueError, match="at most 512 tokens"):
        load_transformer(spark, str(tmp_path), max_length=513)
    config_path.write_text('{"do_lower_case": true}')
    assert load_transformer(spark, str(tmp_path)).tokenizer(titles).to_pylist() == [
        [2, 6, 6, 3]
    ]
    invalid_configs = {
        "{}": "looks uncased",
        '{"do_lower_case": true, "strip_accents": false}': "accents",
    }
    for config_json, expected_error in invalid_configs.items():
        config_path.write_text(config_json)
        with pytest.raises(ValueError, match=expected_error):
            load_transformer(spark, str(tmp_path))


def test_queries_run_with_custom_model_directory(spark, encoder, odd_dir, tmp_path):
    embeddings_df = queries.encode_with_transformer(
        spark, odd_dir, str(tmp_path)
    ).filter("size(embedding) = 4")
    expected_ids_sql = "SELECT hash_id FROM labeled_products UNION ALL SELECT hash_id FROM unlabeled_products"
    assert rows(embeddings_df, "hash_id") == query_duckdb_rows(
        odd_dir, expected_ids_sql
    )
    predictions = rows(
        queries.tune_transformer_pooler(spark, odd_dir, str(tmp_path)),
        "split",
        "prediction_confidence",
    )
    assert {split for split, _ in predictions} == {"train", "val", "test"} and all(
        0 < confidence <= 1 for _, confidence in predictions
    )


def test_computes_pooled_embedding_for_every_product(spark, encoder, tmp_path):
    token_ids_by_title = {
        None: [],
        "чайник": [4, 5],
        "lamp ?": [6, 1],
        "lamp " * 9: [6] * 4,
        " ": [],
    }
    input_rows = [(f"p{n}", title) for n, title in enumerate(token_ids_by_title)]
    make_df(spark, "hash_id string, source_name string", input_rows).write.parquet(
        f"{tmp_path}/in"
    )
    output_rows = rows(
        embed_products(spark, {"new": f"{tmp_path}/in"}, encoder, f"{tmp_path}/out")
    )
    expected = [
        np.tanh(POOLER @ VECTORS[[2, *token_ids, 3]].sum(axis=0) + BIAS)
        for token_ids in token_ids_by_title.values()
    ]
    np.testing.assert_allclose([row[2] for row in output_rows], expected, atol=1e-6)


def test_pooler_gradients_match_finite_differences(encoder):
    float64_encoder = replace(
        encoder,
        parameters={
            name: values.astype(float) for name, values in encoder.parameters.items()
        },
    )
    model = Classifier(
        float64_encoder, fitting.init_head(np.arange(3), encoder.width, spread=1.0)
    )
    assert_gradients(model, pa.array(["чайник", "", "lamp чай"]), np.array([0, 1, 2]))


@pytest.mark.parametrize("frozen", [(), ("pooler",)])
def test_finetuning_respects_frozen_layers_and_saved_model_is_self_contained(
    spark, encoder, tmp_path, frozen
):
    products_df = make_df(
        spark,
        schemas.PRODUCTS,
        [(f"p{n}", ("чайник", "lamp")[n % 2], None, n % 2) for n in range(400)],
    )
    initial_model = Classifier(encoder, fitting.init_head(np.arange(2), encoder.width))
    finetuned_model = fitting.fit(
        initial_model, products_df, TrainingConfig(max_epochs=2, frozen=frozen)
    )
    loaded_model = model_store.load_model(
        spark, model_store.publish_model(spark, finetuned_model, f"{tmp_path}/models")
    )
    assert (loaded_model.encoder.parameters["pooler.weights"] == POOLER).all() == bool(
        frozen
    )
    assert (
        accuracy(rows(predict(products_df, loaded_model), "cat_id", "predicted_label"))
        == 1
    )
