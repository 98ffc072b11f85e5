"""Common interface for fitting and applying broadcast and partitioned classifiers.

Jobs that use these functions keep working when a catalog no longer fits on a single machine.
"""

from pyspark.sql import Column, DataFrame, SparkSession

from shelfmark.functions.sql import quoted
from shelfmark.models.partitioned import PartitionedModel
from shelfmark.operators import fitting, partitioned, scoring
from shelfmark.settings import PartitioningConfig, TrainingConfig
from shelfmark.sources.model_store import Model


def fit_on_titles(
    products: DataFrame,
    training: TrainingConfig,
    partitioning: PartitioningConfig | None = None,
    hashes_col: str | None = None,
) -> Model:
    """Fit a new classifier on the labeled ``products``. The model is partitioned if ``partitioning`` is set.

    An unpartitioned model can read the titles' precomputed ``fitting.hash_words`` output from ``hashes_col``.
    """
    if partitioning is None:
        return fitting.fit_text_classifier(products, training, slots=hashes_col)
    initial_model = partitioned.init_model(
        products, ["source_name"], partitioning, training.seed
    )
    return partitioned.fit(initial_model, products, training)


def get_label_dictionary(spark: SparkSession, model: Model) -> DataFrame:
    """Return the model's label dictionary as a ``(cat_id, label)`` DataFrame."""
    if isinstance(model, PartitionedModel):
        return partitioned.dictionary_of(model)
    return scoring.model_dictionary(spark, model.head)


def predict(
    products: DataFrame, model: Model, k: int = 3, only: Column | None = None
) -> DataFrame:
    """Add the top ``k`` predictions, using the ``scoring.predict`` output schema for both model types."""
    if isinstance(model, PartitionedModel):
        return partitioned.with_predictions(
            products, model, partitioned.top_k_expressions(k), k, only
        )
    return scoring.predict(products, model, k, only)


def with_best_category(products: DataFrame, output_col: str, model: Model) -> DataFrame:
    """Add the most likely category as ``output_col``."""
    if isinstance(model, PartitionedModel):
        return partitioned.with_predictions(
            products, model, [f"categories[0] AS {quoted(output_col)}"]
        )
    return products.withColumn(output_col, scoring.best_category(model))


def score_labels(
    products: DataFrame, model: Model, hashes_col: str | None = None
) -> DataFrame:
    """Score the existing labels, using the ``scoring.check_labels`` output schema for both model types.

    See ``fit_on_titles`` for ``hashes_col``.
    """
    if isinstance(model, PartitionedModel):
        label_probability = "coalesce(exp(-loss), 0) AS label_probability"
        return partitioned.with_predictions(
            products, model, [*partitioned.top_k_expressions(1), label_probability]
        )
    return scoring.check_labels(products, model, hashes_col)


def input_columns(model: Model) -> tuple[str, ...]:
    """Return the names of the product columns that the model reads."""
    return tuple(
        model.text_columns
        if isinstance(model, PartitionedModel)
        else model.encoder.input_columns
    )
