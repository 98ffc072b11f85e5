"""Classifier training queries. Holdout products are never used to update model weights."""

from contextlib import suppress
from dataclasses import asdict, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, expr, get, lit, posexplode

from shelfmark.functions.predictions import prediction_names
from shelfmark.models.classifier import Classifier
from shelfmark.models.encoders import CachedVectors
from shelfmark.operators import fitting
from shelfmark.operators.history import logged_value
from shelfmark.operators.labels import encode_labels, filter_categories, labeled
from shelfmark.operators.lookups import lookup
from shelfmark.operators.scoring import (
    best_categories,
    best_category,
    model_dictionary,
    predict,
)
from shelfmark.plans import promotion, training
from shelfmark.plans.cross_validation import cross_validate
from shelfmark.plans.inference import run_inference
from shelfmark.plans.recording import examine_run, steps_by_product
from shelfmark.plans.self_training import self_train
from shelfmark.plans.sweep import sweep_preparations
from shelfmark.queries import inputs, streams
from shelfmark.session import run_concurrently
from shelfmark.settings import (
    PartitioningConfig,
    PreparationConfig,
    TrackingConfig,
    TrainingConfig,
)
from shelfmark.sources.model_store import load_model, publish_model
from shelfmark.sources.run_store import Run, Stopped, read_metric_log
from shelfmark.sources.storage import checkpoint, new_scratch_path
from shelfmark.sources.tables import load, table_path

# Token embeddings converge within a few epochs. Head-only training uses a higher learning rate and needs no dropout.
_WORD_MODEL_SETTINGS = TrainingConfig(max_epochs=3, batch_size=256)
_LONG_TEXT_SETTINGS = TrainingConfig(max_epochs=3)
_TERM_MODEL_SETTINGS = TrainingConfig(max_epochs=3, learning_rate=0.8)
_FINE_TUNING_SETTINGS = TrainingConfig(max_epochs=2)
_VALIDATED_HEAD_SETTINGS = TrainingConfig(learning_rate=2.0, dropout=0.0)
_NEW_HEAD_SETTINGS = TrainingConfig(max_epochs=4, learning_rate=2.0, dropout=0.0)
_EXTENDED_HEAD_SETTINGS = TrainingConfig(max_epochs=3, learning_rate=0.6, dropout=0.0)

_FULL_DATASET_PREPARATION = PreparationConfig(
    min_class_rows=1, fraction=1, class_cap=None
)
_PREDICTION_COLUMNS = ("predicted_label", "prediction_confidence")


def _train(
    spark: SparkSession, data_dir: str, run: str | None = None, **settings
) -> training.Trained:
    products_path = table_path(data_dir, "labeled_products")
    tree_path = table_path(data_dir, "category_tree")
    run = run or new_scratch_path(spark, "run")
    return training.train(spark, products_path, tree_path, run, **settings)


def train_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job with default settings and score the prepared products with the best model."""
    return _train(spark, data_dir).predictions()


def train_publish_and_infer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and publish a model, then score the holdout set using only the published artifacts."""
    registry = new_scratch_path(spark, "models")
    _train(spark, data_dir, registry=registry)
    holdout_path = table_path(data_dir, "holdout_products")
    tree_path = table_path(data_dir, "category_tree")
    inference = run_inference(
        spark,
        holdout_path,
        registry,
        new_scratch_path(spark, "inference"),
        tree_path=tree_path,
    )
    return inference.predictions.drop("source_name", "attributes")


def train_tracked_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the full labeled dataset, logging every 50th batch and keeping the top three and latest checkpoints.

    Returns the products from the run's score dumps along with their logged metrics.
    """
    run = Run(spark, new_scratch_path(spark, "run"))
    tags = {"task": "product categorization", "input": "titles"}
    tracking = TrackingConfig(log_every=50, dump_scores=True, keep_best=3, tags=tags)
    _train(
        spark,
        data_dir,
        run.root,
        preparation=_FULL_DATASET_PREPARATION,
        tracking=tracking,
    )
    return examine_run(run)


def resume_training_run(
    spark: SparkSession,
    data_dir: str,
    settings: TrainingConfig = TrainingConfig(),
    tracking: TrackingConfig = TrackingConfig(log_every=50, keep_best=1),
    stop_after: int = 2,
) -> DataFrame:
    """Train twice on the full labeled dataset: once uninterrupted, and once stopped and resumed with fewer tasks.

    Returns both runs' predictions for every product, plus metadata from the resumed run's directory: the training
    steps that used the product, the epochs with retained checkpoints, and the number of logged batches.
    """
    run = Run(spark, new_scratch_path(spark, "run"))
    train = partial(
        _train,
        spark,
        data_dir,
        preparation=_FULL_DATASET_PREPARATION,
        training=settings,
        tracking=tracking,
    )

    def stop_and_resume() -> training.Trained:
        train_with_step_log = partial(
            train, run.root, tracking=replace(tracking, record_steps=True)
        )
        with suppress(Stopped):
            train_with_step_log(stop_after=stop_after)
        return train_with_step_log(
            training=replace(
                settings, tasks=spark.sparkContext.defaultParallelism // 2 + 1
            )
        )

    uninterrupted, resumed = run_concurrently(spark, [train, stop_and_resume])
    logged_steps = (
        read_metric_log(spark, run.root)
        .filter(logged_value("train_loss").isNotNull())
        .count()
    )
    alias_exprs = (
        "predicted_label AS unbroken_label",
        "prediction_confidence AS unbroken_confidence",
    )
    joined_df = resumed.predictions().join(
        uninterrupted.predictions().selectExpr("hash_id", *alias_exprs), "hash_id"
    )
    return joined_df.join(steps_by_product(run), "hash_id", "left").select(
        "hash_id",
        "cat_id",
        "split",
        coalesce("train_steps", array()).alias("train_steps"),
        "best_epoch",
        "last_epoch",
        lit(run.checkpoint_epochs()).alias("kept_epochs"),
        lit(logged_steps).cast("bigint").alias("logged_steps"),
        *_PREDICTION_COLUMNS,
        "unbroken_label",
        "unbroken_confidence",
    )


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on the upserted catalog and score the holdout set with the better of the current and candidate models."""
    registry = new_scratch_path(spark, "models")
    publish_model(
        spark,
        inputs.load_title_model(spark, data_dir),
        registry,
        {"name": inputs.CURRENT_MODEL},
    )
    predictions, report = promotion.retrain_and_promote(
        streams.stream_catalog_upsert(spark, data_dir),
        load(spark, data_dir, "holdout_products"),
        inputs.load_tree_index(spark, data_dir),
        registry,
        new_scratch_path(spark, "cycle"),
        _WORD_MODEL_SETTINGS,
    )
    metrics = ("current_f1", "candidate_f1", "current_hda", "candidate_hda")
    column_types = (
        {"train_rows": "bigint"}
        | dict.fromkeys(metrics, "double")
        | {"promoted": "boolean"}
    )
    served_df = predictions.withColumn(
        "served_label", best_category(load_model(spark, registry))
    ).drop("source_name")
    return served_df.withColumns(
        {name: lit(report[name]).cast(dtype) for name, dtype in column_types.items()}
    )


def _fit_on_text(
    spark: SparkSession, data_dir: str, settings: TrainingConfig, *text_columns: str
) -> DataFrame:
    model = fitting.fit_text_classifier(
        labeled(load(spark, data_dir, "labeled_products")), settings, text_columns
    )
    return predict(load(spark, data_dir, "holdout_products"), model, k=1).select(
        "hash_id", "cat_id", *_PREDICTION_COLUMNS
    )


def fit_name_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a classifier on all labeled titles and score the holdout set."""
    return _fit_on_text(spark, data_dir, _WORD_MODEL_SETTINGS, "source_name")


def fit_name_attribute_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on titles and attributes and score the holdout set. Attributes are tokenized, so any format works."""
    return _fit_on_text(
        spark, data_dir, _LONG_TEXT_SETTINGS, "source_name", "attributes"
    )


def train_and_serve_large_model(
    spark: SparkSession,
    data_dir: str,
    partitioning: PartitioningConfig = PartitioningConfig(),
) -> DataFrame:
    """Train embeddings for all unigrams and bigrams, publish the partitioned model, and score the holdout set."""
    registry = new_scratch_path(spark, "models")
    output_path = new_scratch_path(spark, "inference")
    training.train_large_model(
        spark,
        table_path(data_dir, "labeled_products"),
        registry,
        _TERM_MODEL_SETTINGS,
        partitioning,
    )
    holdout_path = table_path(data_dir, "holdout_products")
    inference = run_inference(
        spark, holdout_path, registry, output_path, export_csv=False, keep_unknown=True
    )
    size_exprs = (
        f"{inference.report[name]}L AS {name}"
        for name in ("model_terms", "model_classes")
    )
    top_k_columns = (
        name for name in prediction_names(3) if name not in _PREDICTION_COLUMNS
    )
    return inference.predictions.selectExpr(
        "hash_id", "cat_id", *size_exprs, "known_terms", *top_k_columns, "loss"
    )


def train_validated_large_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a partitioned model on the full labeled dataset and score all rows with the best checkpoint."""
    settings = {
        "preparation": _FULL_DATASET_PREPARATION,
        "training": _TERM_MODEL_SETTINGS,
        "tracking": TrackingConfig(keep_best=1),
    }
    return _train(
        spark, data_dir, partitioning=PartitioningConfig(), **settings
    ).predictions()


def cross_validate_labels(
    spark: SparkSession, data_dir: str, folds: int = 5, min_confidence: float = 0.9
) -> DataFrame:
    """Compute out-of-fold predictions for all labeled products and flag labels a confident prediction contradicts."""
    products_df = load(spark, data_dir, "labeled_products")
    tree_index = inputs.load_tree_index(spark, data_dir)
    output_path = new_scratch_path(spark, "cross-validation")
    return cross_validate(
        products_df,
        tree_index,
        output_path,
        folds,
        min_confidence,
        _WORD_MODEL_SETTINGS,
    ).predictions.drop("source_name")


def self_train_on_unlabeled(
    spark: SparkSession, data_dir: str, min_confidence: float = 0.9
) -> DataFrame:
    """Retrain with a baseline model's confident predictions as pseudo-labels and return both models' predictions."""
    datasets = (
        load(spark, data_dir, f"{name}_products")
        for name in ("labeled", "unlabeled", "holdout")
    )
    paths = new_scratch_path(spark, "models"), new_scratch_path(spark, "self-training")
    result = self_train(
        *datasets,
        inputs.load_tree_index(spark, data_dir),
        *paths,
        min_confidence,
        _WORD_MODEL_SETTINGS,
    )
    columns = (
        "dataset",
        "hash_id",
        "source_name",
        "cat_id",
        "baseline_label",
        "baseline_confidence",
        "adopted",
    )
    return result.predictions.selectExpr(
        *columns, f"{result.report['train_rows']}L AS train_rows", *_PREDICTION_COLUMNS
    )


def _load_products_with_vectors(
    spark: SparkSession, data_dir: str, encoder: CachedVectors
) -> tuple[DataFrame, DataFrame]:
    """Return the labeled training products (checkpointed for reuse) and holdout products that have usable vectors."""
    vectors_df = load(spark, data_dir, "product_vectors").filter(encoder.usable())
    train_df, holdout_df = (
        load(spark, data_dir, name)
        .select("hash_id", "cat_id")
        .join(vectors_df, "hash_id")
        for name in ("labeled_products", "holdout_products")
    )
    return checkpoint(labeled(train_df)), holdout_df


def _publish_vector_head(
    spark: SparkSession, data_dir: str, registry: str
) -> tuple[Classifier, DataFrame]:
    """Fit and publish a new head on cached vectors; return the model and the holdout products it can score."""
    encoder = CachedVectors(width=inputs.CACHED_VECTOR_WIDTH)
    train_df, holdout_df = _load_products_with_vectors(spark, data_dir, encoder)
    initial_model = Classifier(
        encoder, fitting.init_head(fitting.collect_classes(train_df), encoder.width)
    )
    model = fitting.fit(initial_model, train_df, _NEW_HEAD_SETTINGS)
    publish_model(spark, model, registry, {"training": asdict(_NEW_HEAD_SETTINGS)})
    return model, holdout_df


def fit_head_on_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and publish a linear head on cached vectors, then score the holdout set."""
    model, holdout_df = _publish_vector_head(
        spark, data_dir, new_scratch_path(spark, "models")
    )
    return predict(holdout_df, model, k=1).drop("embedding")


def publish_and_infer_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a head trained on cached vectors, then run the inference job on all product vectors, without titles."""
    registry = new_scratch_path(spark, "models")
    vectors_path = new_scratch_path(spark, "vectors")
    _publish_vector_head(spark, data_dir, registry)
    labels_df = load(spark, data_dir, "holdout_products").select("hash_id", "cat_id")
    load(spark, data_dir, "product_vectors").join(
        labels_df, "hash_id", "left"
    ).write.parquet(vectors_path)
    output_path = new_scratch_path(spark, "inference")
    tree_path = table_path(data_dir, "category_tree")
    return run_inference(
        spark, vectors_path, registry, output_path, tree_path=tree_path
    ).predictions.drop("embedding")


def fit_with_early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a head on cached vectors, validating on the holdout set, and return the predictions for each epoch."""
    encoder = CachedVectors(width=inputs.CACHED_VECTOR_WIDTH)
    train_df, holdout_df = _load_products_with_vectors(spark, data_dir, encoder)
    initial_model = Classifier(
        encoder, fitting.init_head(fitting.collect_classes(train_df), encoder.width)
    )
    validation_df = checkpoint(
        filter_categories(holdout_df, model_dictionary(spark, initial_model.head))
    )
    run = Run(spark, new_scratch_path(spark, "run"))
    history = training.fit_with_validation(
        initial_model, train_df, validation_df, run, _VALIDATED_HEAD_SETTINGS
    )

    epoch_predictions = best_categories(
        encoder, [run.model(epoch).head for epoch in range(len(history))]
    )
    return validation_df.select(
        "*", posexplode(epoch_predictions).alias("epoch", "predicted_label")
    ).select(
        "epoch",
        "hash_id",
        "cat_id",
        "predicted_label",
        *(
            get(lit([metrics[name] for metrics in history]), "epoch")
            .cast("double")
            .alias(name)
            for name in ("train_loss", "val_f1")
        ),
        expr(
            f"epoch = {training.best_epoch(history, _VALIDATED_HEAD_SETTINGS)} AS is_best"
        ),
    )


def finetune_token_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-tune and publish the current model's token embeddings and head; compare both models on the holdout set."""
    baseline = inputs.load_title_model(spark, data_dir)
    tuned_model = fitting.fit(
        baseline, load(spark, data_dir, "labeled_products"), _FINE_TUNING_SETTINGS
    )
    publish_model(
        spark,
        tuned_model,
        new_scratch_path(spark, "models"),
        {"tuned_from": inputs.CURRENT_MODEL},
    )
    holdout_df = filter_categories(
        load(spark, data_dir, "holdout_products"),
        model_dictionary(spark, tuned_model.head),
    )
    comparison_df = predict(holdout_df, tuned_model, k=1).withColumn(
        "baseline_label", best_category(baseline)
    )
    return comparison_df.select(
        "hash_id", "cat_id", "baseline_label", *_PREDICTION_COLUMNS
    )


def warm_start_new_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the current model with new categories, retrain and publish it; compare both models on the holdout set."""
    baseline = inputs.load_vector_model(spark, data_dir)
    train_df, holdout_df = _load_products_with_vectors(
        spark, data_dir, baseline.encoder
    )
    head = fitting.extend_head(baseline.head, fitting.collect_classes(train_df))
    extended_model = fitting.fit(
        Classifier(baseline.encoder, head), train_df, _EXTENDED_HEAD_SETTINGS
    )
    publish_model(
        spark,
        extended_model,
        new_scratch_path(spark, "models"),
        {"extended_from": inputs.CURRENT_MODEL},
    )
    category_kind_sql = f"""CASE WHEN cat_id IS NULL THEN 'unlabeled'
                    WHEN label IS NULL THEN 'unseen'
                    WHEN label < {len(baseline.head.categories)} THEN 'old'
                    ELSE 'new' END AS category_kind"""
    return encode_labels(holdout_df, model_dictionary(spark, head)).select(
        "hash_id",
        "cat_id",
        expr(category_kind_sql),
        best_category(baseline).alias("baseline_label"),
        best_category(extended_model).alias("predicted_label"),
    )


def preparation_settings_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sample fractions of 10% and 100% and class caps of 1,000 and 5,000 by macro F1 on the holdout set."""
    sweep = sweep_preparations(
        load(spark, data_dir, "labeled_products"),
        load(spark, data_dir, "holdout_products"),
        [
            PreparationConfig(fraction=fraction, class_cap=cap)
            for fraction in (0.1, 1.0)
            for cap in (1000, 5000)
        ],
        new_scratch_path(spark, "sweep"),
        _WORD_MODEL_SETTINGS,
    )
    return sweep.predictions.join(lookup(sweep.summary), "setting").selectExpr(
        "int(rint(fraction * 100)) AS sample_percent",
        "class_cap",
        "hash_id",
        "cat_id",
        "predicted_cat_id AS predicted_label",
        "train_rows",
        "f1_score",
        "is_best",
    )
