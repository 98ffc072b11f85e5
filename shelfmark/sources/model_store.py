"""Model persistence: self-contained model folders, and the shared vocabulary and head tables in a data directory."""

from dataclasses import fields, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfmark.models.arrays import from_matrix, to_matrix
from shelfmark.models.bert import Bert
from shelfmark.models.classifier import Classifier, Head
from shelfmark.models.encoders import CachedVectors, TextEncoder, TokenAverage
from shelfmark.models.partitioned import CLASS_SCHEMA, TERM_SCHEMA, PartitionedModel
from shelfmark.models.tokenizers import (
    MAX_TOKENS,
    HashingTokenizer,
    WordPieceTokenizer,
    WordTokenizer,
)
from shelfmark.models.transformer import Transformer
from shelfmark.settings import require
from shelfmark.sources import storage
from shelfmark.sources.tables import collect_model_table, load
from shelfmark.sources.versions import Version, VersionStore

MAX_MODEL_ROWS = 1_000_000

Model = Classifier | PartitionedModel

_MANIFEST = "model.json"
_PROMOTION = "promotion.json"
_SEPARATELY_STORED_FIELDS = (
    "parameters",
    "tokenizer",
    "tokens",
    "graph",
    "terms",
    "classes",
)
_ENCODERS = {
    encoder.kind: encoder
    for encoder in (Bert, CachedVectors, TokenAverage, Transformer)
}
_TOKENIZERS = {
    tokenizer.kind: tokenizer
    for tokenizer in (HashingTokenizer, WordPieceTokenizer, WordTokenizer)
}


class Vocabulary(NamedTuple):
    """A stored text encoder, and the ``token_id`` of each position in its vocabulary."""

    encoder: TokenAverage
    token_ids: np.ndarray


def _column_to_matrix(column: pa.ChunkedArray) -> np.ndarray:
    return to_matrix(column.combine_chunks(), len(column[0])).astype(np.float64)


def read_vocabulary(vocab_df: DataFrame, max_length: int = MAX_TOKENS) -> Vocabulary:
    """Build a frozen text encoder from a ``(token_id, token, embedding)`` table."""
    rows = collect_model_table(vocab_df, MAX_MODEL_ROWS, "the vocabulary").sort_by(
        "token_id"
    )
    tokenizer = WordPieceTokenizer(rows["token"].to_pylist(), max_length)
    encoder = TokenAverage(
        tokenizer=tokenizer,
        parameters={"embeddings": _column_to_matrix(rows["embedding"])},
    )
    return Vocabulary(encoder, rows["token_id"].to_numpy())


def read_heads(heads_df: DataFrame) -> dict[str, Head]:
    """Return classifier heads keyed by model name, from a table with one row per model and class."""
    rows = collect_model_table(heads_df, MAX_MODEL_ROWS, "the table of heads").sort_by(
        "label_index"
    )
    heads = {}
    for name in sorted(rows["model_name"].unique().to_pylist()):
        head_rows = rows.filter(pc.field("model_name") == name)
        require(
            np.array_equal(head_rows["label_index"], np.arange(len(head_rows))),
            f"the labels of {name} have gaps or repeats",
        )
        heads[name] = Head(
            head_rows["cat_id"].to_numpy(),
            _column_to_matrix(head_rows["weights"]),
            head_rows["bias"].to_numpy().astype(np.float64),
        )
    return heads


def read_head(heads_df: DataFrame, name: str) -> Head:
    heads = read_heads(heads_df.filter(col("model_name") == name))
    require(name in heads, f"there is no stored model named {name!r}")
    return heads[name]


def build_cached_vector_classifier(head: Head) -> Classifier:
    """Build a classifier that applies ``head`` to the ``embedding`` column."""
    return Classifier(CachedVectors(width=head.weights.shape[1]), head)


def with_text_settings(
    model: Model, max_length: int | None = None, uncased: bool | None = None
) -> Model:
    """Override a subword model's token limit or case handling. Omitted settings are left unchanged."""
    settings = {"max_length": max_length, "uncased": uncased}
    overrides = {name: value for name, value in settings.items() if value is not None}
    if not overrides:
        return model
    tokenizer = isinstance(model, Classifier) and getattr(
        model.encoder, "tokenizer", None
    )
    require(
        isinstance(tokenizer, WordPieceTokenizer),
        "only subword models have a token limit and a case setting",
    )
    return replace(
        model, encoder=replace(model.encoder, tokenizer=replace(tokenizer, **overrides))
    )


def _serialize_settings(component: object) -> dict:
    field_names = (
        field.name
        for field in fields(component)
        if field.name not in _SEPARATELY_STORED_FIELDS
    )
    return {
        "kind": component.kind,
        **{name: getattr(component, name) for name in field_names},
    }


def save_model(
    spark: SparkSession, model: Model, folder: str, metadata: dict | None = None
) -> None:
    """Write all artifacts needed for scoring to a new folder.

    ``head.parquet`` holds the label mapping with each class's weights and bias. Text models add
    ``vocabulary.parquet`` and ``encoder.parquet``, and a transformer also adds ``model.onnx``. ``model.json`` holds the
    settings and ``metadata``. For a partitioned model, executors write the ``terms`` and ``classes`` folders instead.
    """
    if isinstance(model, PartitionedModel):
        return _save_partitioned_model(spark, model, folder, metadata or {})
    head, encoder = model.head, model.encoder
    manifest = {"encoder": _serialize_settings(encoder), "notes": metadata or {}}
    tables = {
        "head": {
            "label": np.arange(len(head.categories), dtype=np.int32),
            "cat_id": head.categories,
            "weights": from_matrix(head.weights),
            "bias": head.bias,
        }
    }
    if isinstance(encoder, TextEncoder):
        manifest["tokenizer"] = _serialize_settings(encoder.tokenizer)
        tables["vocabulary"] = {
            "token": pa.array(encoder.tokenizer.tokens, encoder.tokenizer.token_type)
        }
        tables["encoder"] = {
            "name": list(encoder.parameters),
            "type": [tensor.dtype.str for tensor in encoder.parameters.values()],
            "shape": [tensor.shape for tensor in encoder.parameters.values()],
            "data": [tensor.tobytes() for tensor in encoder.parameters.values()],
        }
    if isinstance(encoder, Transformer):
        storage.write_bytes(spark, f"{folder}/model.onnx", encoder.graph)
    for name, content in tables.items():
        storage.write_small_table(spark, f"{folder}/{name}.parquet", pa.table(content))
    storage.write_json(spark, f"{folder}/{_MANIFEST}", manifest)


def _save_partitioned_model(
    spark: SparkSession, model: PartitionedModel, folder: str, metadata: dict
) -> None:
    for name, partition_key in (("terms", "term"), ("classes", "label")):
        df = getattr(model, name)
        partitioned_df = df.repartition(
            model.parts(df.count()), partition_key
        ).sortWithinPartitions(partition_key)
        partitioned_df.write.option("maxRecordsPerFile", model.part_rows).parquet(
            f"{folder}/{name}"
        )
    storage.write_json(
        spark,
        f"{folder}/{_MANIFEST}",
        {"encoder": _serialize_settings(model), "notes": metadata},
    )


def publish_model(
    spark: SparkSession, model: Model, registry: str, metadata: dict | None = None
) -> str:
    """Save ``model`` as the next version under ``registry`` and return its folder. Earlier versions are retained."""
    with VersionStore(spark, registry).new() as folder:
        save_model(spark, model, folder, metadata)
    return folder


def read_model_metadata(spark: SparkSession, folder: str) -> dict:
    """Return the metadata saved with the model in ``folder``, such as its run and metrics."""
    return storage.read_json(spark, f"{folder}/{_MANIFEST}")["notes"]


def promote(spark: SparkSession, registry: str, version: int) -> None:
    """Promote a complete version to production and append it to the registry's promotion history."""
    require(
        version in VersionStore(spark, registry).complete(after=version - 1),
        f"{registry} has no version {version}",
    )
    with _get_promotion_history(spark, registry).new() as folder:
        storage.write_json(spark, f"{folder}/{_PROMOTION}", {"version": version})


def list_promoted_versions(spark: SparkSession, registry: str) -> list[int]:
    """Return the version numbers promoted to production, in promotion order."""
    promotion_folders = _get_promotion_history(spark, registry).complete().values()
    return [
        storage.read_json(spark, f"{folder}/{_PROMOTION}")["version"]
        for folder in promotion_folders
    ]


def get_production_version(spark: SparkSession, registry: str) -> Version:
    """Return the most recently promoted version, or the latest version if none has been promoted."""
    promoted_versions = list_promoted_versions(spark, registry)
    version = VersionStore(spark, registry).newest(*promoted_versions[-1:])
    if version is None:
        raise FileNotFoundError(f"{registry} holds no complete version")
    return version


def _get_promotion_history(spark: SparkSession, registry: str) -> VersionStore:
    return VersionStore(spark, f"{registry}/production")


def load_model(
    spark: SparkSession, path: str, head_name: str | None = None
) -> Classifier:
    """Load a model with ``load_any_model``, rejecting partitioned models because they cannot be broadcast."""
    model = load_any_model(spark, path, head_name)
    require(
        isinstance(model, Classifier),
        f"{path} holds a partitioned model, which cannot be sent whole to tasks",
    )
    return model


def load_any_model(
    spark: SparkSession, path: str, head_name: str | None = None
) -> Model:
    """Load a saved model, or the production version if ``path`` is a registry. Partitioned models are read lazily.

    If ``head_name`` is given, ``path`` is a data directory and the model is that head on top of its text encoder.
    """
    if head_name is not None:
        head = read_head(load(spark, path, "classifier_heads"), head_name)
        return Classifier(
            read_vocabulary(load(spark, path, "encoder_vocab")).encoder, head
        )

    folder = (
        path
        if storage.exists(spark, f"{path}/{_MANIFEST}")
        else get_production_version(spark, path).folder
    )
    manifest = storage.read_json(spark, f"{folder}/{_MANIFEST}")
    encoder_kwargs = {
        key: tuple(value) if isinstance(value, list) else value
        for key, value in manifest["encoder"].items()
    }
    if (kind := encoder_kwargs.pop("kind")) == PartitionedModel.kind:
        terms_df = spark.read.schema(TERM_SCHEMA).parquet(f"{folder}/terms")
        return PartitionedModel(
            terms_df,
            spark.read.schema(CLASS_SCHEMA).parquet(f"{folder}/classes"),
            **encoder_kwargs,
        )
    if tokenizer_kwargs := manifest.get("tokenizer"):
        tokens = storage.read_small_table(spark, f"{folder}/vocabulary.parquet")[
            "token"
        ].to_pylist()
        encoder_kwargs["tokenizer"] = _TOKENIZERS[tokenizer_kwargs.pop("kind")](
            tokens, **tokenizer_kwargs
        )
        encoder_kwargs["parameters"] = {
            row["name"]: np.frombuffer(row["data"], row["type"]).reshape(row["shape"])
            for row in storage.read_small_table(
                spark, f"{folder}/encoder.parquet"
            ).to_pylist()
        }
    if kind == Transformer.kind:
        encoder_kwargs["graph"] = storage.read_bytes(spark, f"{folder}/model.onnx")
    head_rows = storage.read_small_table(spark, f"{folder}/head.parquet")
    head = Head(
        head_rows["cat_id"].to_numpy(),
        _column_to_matrix(head_rows["weights"]),
        head_rows["bias"].to_numpy(),
    )
    return Classifier(_ENCODERS[kind](**encoder_kwargs), head)
