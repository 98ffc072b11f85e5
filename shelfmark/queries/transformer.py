"""Jobs that use a pretrained transformer, loaded from the ``transformer_weights`` table or from ``model_dir``."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from shelfmark.functions.predictions import prediction_names
from shelfmark.models.bert import WORDS
from shelfmark.models.classifier import Classifier
from shelfmark.models.encoders import TextEncoder
from shelfmark.plans.embedding import embed_products
from shelfmark.plans.inference import run_inference
from shelfmark.plans.training import train
from shelfmark.queries import inputs
from shelfmark.settings import TrainingConfig
from shelfmark.sources.model_store import publish_model
from shelfmark.sources.pretrained import load_transformer, read_bert
from shelfmark.sources.storage import new_scratch_path
from shelfmark.sources.tables import load, table_path

_LAYERS, _HEADS = 2, 4

# The new head and sparsely updated word embeddings need higher learning rates than the weights shared by all tokens.
_LEARNING_RATE_FACTORS = {
    "head.weights": 8.0,
    "head.bias": 1.0,
    WORDS: 0.05,
    "": 0.0001,
}
_FINETUNE_CONFIG = TrainingConfig(
    learning_rate=1.0, dropout=0.0, rate_factors=_LEARNING_RATE_FACTORS
)


def _load_encoder(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> TextEncoder:
    if model_dir:
        return load_transformer(spark, model_dir)
    tables = (
        load(spark, data_dir, name) for name in ("transformer_weights", "encoder_vocab")
    )
    return read_bert(*tables, _LAYERS, _HEADS)


def _finetune_and_predict(
    spark: SparkSession, data_dir: str, encoder: TextEncoder, frozen: tuple[str, ...]
) -> DataFrame:
    paths = table_path(data_dir, "labeled_products"), table_path(
        data_dir, "category_tree"
    )
    settings = replace(_FINETUNE_CONFIG, frozen=frozen)
    return train(
        spark,
        *paths,
        new_scratch_path(spark, "run"),
        training=settings,
        encoder=encoder,
    ).predictions()


def encode_with_transformer(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute, store and return the pooled embedding of every labeled and unlabeled product."""
    paths = {
        name: table_path(data_dir, name)
        for name in ("labeled_products", "unlabeled_products")
    }
    return embed_products(
        spark,
        paths,
        _load_encoder(spark, data_dir, model_dir),
        new_scratch_path(spark, "vectors"),
    )


def infer_with_transformer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the transformer and the current head as one model, then run the inference job on the holdout set."""
    registry = new_scratch_path(spark, "models")
    encoder = _load_encoder(spark, data_dir)
    model = Classifier(encoder, inputs.load_vector_model(spark, data_dir).head)
    publish_model(spark, model, registry, {"head": inputs.CURRENT_MODEL})
    holdout_path = table_path(data_dir, "holdout_products")
    tree_path = table_path(data_dir, "category_tree")
    output_path = new_scratch_path(spark, "inference")
    inference = run_inference(
        spark,
        holdout_path,
        registry,
        output_path,
        tree_path=tree_path,
        vector_column="pooled_vector",
    )
    return inference.predictions.select(
        "hash_id", "cat_id", "pooled_vector", *prediction_names(3)
    )


def finetune_transformer(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    frozen_layers: int = 1,
) -> DataFrame:
    """Fine-tune the transformer with a new head, freezing the lowest ``frozen_layers`` layers.

    Returns the best checkpoint's predictions for the prepared products.
    """
    frozen = tuple(
        f"encoder.layer.{layer_index}." for layer_index in range(frozen_layers)
    )
    return _finetune_and_predict(
        spark, data_dir, _load_encoder(spark, data_dir, model_dir), frozen
    )


def tune_transformer_pooler(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Fine-tune only the pooler and head, then score the prepared products with the best checkpoint."""
    encoder = _load_encoder(spark, data_dir, model_dir)
    return _finetune_and_predict(
        spark,
        data_dir,
        encoder,
        tuple(name for name in encoder.parameters if not name.startswith("pooler")),
    )
