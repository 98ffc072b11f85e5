"""Load a pretrained transformer from a tensor table or from model hub files."""

import json
import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from shelfmark.models.bert import WORDS, Bert, tensor_shapes
from shelfmark.models.tokenizers import MAX_TOKENS, WordPieceTokenizer
from shelfmark.models.transformer import Transformer
from shelfmark.settings import require
from shelfmark.sources import storage
from shelfmark.sources.model_store import read_vocabulary
from shelfmark.sources.tables import MAX_MODEL_BYTES, collect_model_table

MAX_TENSORS = 10_000

_CONFIG = "tokenizer_config.json"

# Pooler tensor names in a BERT checkpoint.
_POOLER = {"pooler.weights": "pooler.dense.weight", "pooler.bias": "pooler.dense.bias"}
_SAFETENSORS_DTYPES = {"F16": "<f2", "F32": "<f4", "F64": "<f8"}


def read_bert(
    tensors_df: DataFrame,
    vocab_df: DataFrame,
    num_layers: int,
    num_heads: int,
    max_length: int = MAX_TOKENS,
) -> Bert:
    """Build a BERT encoder from a ``(tensor_name, shape, weights)`` table, with tokens and embeddings from ``vocab_df``.

    ``weights`` is flattened in row-major order. A missing, duplicate or wrongly shaped tensor raises an error naming it.
    """
    required_df = tensors_df.filter(
        tensors_df["tensor_name"].isin(*tensor_shapes(num_layers).keys() - {WORDS})
    )
    rows = collect_model_table(
        required_df.select("tensor_name", "shape", "weights"),
        MAX_TENSORS,
        "the table of tensors",
    )
    vocab_encoder = read_vocabulary(vocab_df, max_length).encoder
    parameters = {WORDS: vocab_encoder.parameters["embeddings"].astype(np.float32)}
    for name, shape, weights in zip(*rows.sort_by("tensor_name").columns):
        name, shape = name.as_py(), shape.as_py()
        require(name not in parameters, f"the tensor {name} is given twice")
        matches_shape = (
            shape
            and all(shape)
            and weights.is_valid
            and len(weights) == math.prod(shape)
        )
        require(
            matches_shape,
            f"the numbers of the tensor {name} do not fill the shape {shape}",
        )
        parameters[name] = np.array(weights.values, np.float32).reshape(shape)
    return Bert(
        tokenizer=vocab_encoder.tokenizer,
        parameters=parameters,
        layers=num_layers,
        heads=num_heads,
    )


def load_transformer(
    spark: SparkSession,
    folder: str,
    max_length: int = MAX_TOKENS,
    uncased: bool | None = None,
) -> Bert | Transformer:
    """Load ``vocab.txt``, ``config.json`` and ``model.safetensors`` as an encoder that can be fine-tuned throughout.

    If the folder has a ``model.onnx``, that is run as a frozen body instead, and only the pooler's tensors are read.
    Unless ``uncased`` is given, ``tokenizer_config.json`` says whether the model is. Without that file, only a
    vocabulary that has capitals is taken to be cased, and any other is refused.
    """

    def read_file(name: str) -> bytes:
        path = f"{folder}/{name}"
        require(
            storage.get_size_in_bytes(spark, path) <= MAX_MODEL_BYTES,
            f"{path} is too large to send to every task",
        )
        return storage.read_bytes(spark, path)

    tokens = (
        read_file("vocab.txt")
        .decode()
        .replace("\r\n", "\n")
        .removesuffix("\n")
        .split("\n")
    )
    tokenizer_config = (
        json.loads(read_file(_CONFIG))
        if storage.exists(spark, f"{folder}/{_CONFIG}")
        else {}
    )
    model_max_length = tokenizer_config.get("model_max_length", max_length)
    require(
        max_length <= model_max_length,
        f"the model takes at most {model_max_length} tokens",
    )
    tokenizer = WordPieceTokenizer(
        tokens,
        max_length,
        _is_uncased(tokenizer_config, tokens) if uncased is None else uncased,
    )
    weights = read_file("model.safetensors")
    if storage.exists(spark, f"{folder}/model.onnx"):
        parameters = {
            name: _read_tensor(weights, suffix) for name, suffix in _POOLER.items()
        }
        return Transformer(
            tokenizer=tokenizer, graph=read_file("model.onnx"), parameters=parameters
        )
    model_config = json.loads(read_file("config.json"))
    for setting, supported in {
        "hidden_act": "gelu",
        "position_embedding_type": "absolute",
    }.items():
        require(
            model_config.get(setting, supported) == supported,
            f"without model.onnx, {setting} must be {supported}",
        )
    num_layers = model_config["num_hidden_layers"]
    num_heads = model_config["num_attention_heads"]
    parameters = {
        name: _read_tensor(weights, name) for name in tensor_shapes(num_layers)
    }
    epsilon = model_config.get("layer_norm_eps", Bert.epsilon)
    return Bert(
        tokenizer=tokenizer,
        parameters=parameters,
        layers=num_layers,
        heads=num_heads,
        epsilon=epsilon,
    )


def _is_uncased(config: dict, tokens: list[str]) -> bool:
    has_uppercase = any(
        token != token.lower() for token in tokens if not token.startswith("[")
    )
    require(
        "do_lower_case" in config or has_uppercase,
        f"the vocabulary looks uncased, but no {_CONFIG} confirms it",
    )
    uncased = config.get("do_lower_case", False)
    require(
        config.get("strip_accents") in (None, uncased),
        "lower case and stripped accents only come together",
    )
    return uncased


def _read_tensor(content: bytes, suffix: str) -> np.ndarray:
    """Read the tensor whose name ends in ``suffix``. The safetensors layout is header size, JSON header, then data."""
    data_start = 8 + int.from_bytes(content[:8], "little")
    entries = [
        entry
        for name, entry in json.loads(content[8:data_start]).items()
        if name.endswith(suffix)
    ]
    require(
        len(entries) == 1, f"the checkpoint must have exactly one tensor named {suffix}"
    )
    (entry,) = entries
    require(
        entry["dtype"] in _SAFETENSORS_DTYPES,
        f"{suffix} holds {entry['dtype']} numbers, which cannot be read",
    )
    start, end = (data_start + offset for offset in entry["data_offsets"])
    return (
        np.frombuffer(content[start:end], _SAFETENSORS_DTYPES[entry["dtype"]])
        .reshape(entry["shape"])
        .astype(np.float32)
    )
