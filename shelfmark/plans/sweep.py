"""Hyperparameter sweep over the sample fraction and class cap, training one title classifier per config."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, desc, posexplode

from shelfmark.models.classifier import Classifier
from shelfmark.operators import fitting
from shelfmark.operators.labels import labeled
from shelfmark.operators.lookups import materialize
from shelfmark.operators.metrics import confusion_counts, quality
from shelfmark.operators.preparation import TrainingSet
from shelfmark.operators.ranking import with_rank
from shelfmark.operators.scoring import best_category
from shelfmark.session import run_concurrently
from shelfmark.settings import PreparationConfig, TrainingConfig
from shelfmark.sources.versions import VersionStore, write_table


class SweepResult(NamedTuple):
    """The materialized ``summary``, with one row per ``setting``, and each setting's holdout ``predictions``."""

    summary: DataFrame
    predictions: DataFrame


def sweep_preparations(
    products: DataFrame,
    holdout: DataFrame,
    candidates: Sequence[PreparationConfig],
    output: str,
    training: TrainingConfig = TrainingConfig(),
    parallelism: int = 4,
) -> SweepResult:
    """Train on each candidate's train split, and publish ``summary`` and ``predictions`` as a version of ``output``.

    The best candidate has the highest macro F1 on the labeled ``holdout`` products; ties go to the earlier one.
    Up to ``parallelism`` candidates train concurrently, and all models score ``holdout`` in a single scan.
    """
    spark = products.sparkSession
    titles = products.select("hash_id", "source_name", "cat_id")

    def fit_candidate(config: PreparationConfig) -> tuple[Classifier, int]:
        training_set = TrainingSet(titles, config)
        train_df = training_set.rows.filter("split = 'train'")
        model = fitting.init_text_classifier(
            train_df, fitting.collect_classes(training_set.plan), seed=training.seed
        )
        return fitting.fit(model, train_df, training), train_df.count()

    models, train_counts = zip(
        *run_concurrently(
            spark,
            (partial(fit_candidate, config) for config in candidates),
            parallelism,
        )
    )

    prediction_expr = posexplode(array(*map(best_category, models))).alias(
        "setting", "predicted_cat_id"
    )
    settings_df = spark.createDataFrame(
        [
            (i, float(config.fraction), config.class_cap, count)
            for i, (config, count) in enumerate(zip(candidates, train_counts))
        ],
        "setting int, fraction double, class_cap int, train_rows bigint",
    )
    with VersionStore(spark, output).new() as version_dir:
        predictions = write_table(
            labeled(holdout).select("hash_id", "cat_id", prediction_expr),
            f"{version_dir}/predictions",
        )
        metrics_df = quality(
            confusion_counts(predictions, ["setting"]), ["setting"]
        ).drop("row_count")
        ranked = with_rank(
            materialize(settings_df.join(metrics_df, "setting", "left")),
            "place",
            [desc("f1_score"), "setting"],
        )
        summary = materialize(
            ranked.selectExpr("* EXCEPT (place, place_total)", "place = 1 AS is_best")
        )
        write_table(summary, f"{version_dir}/summary")
    return SweepResult(summary, predictions)
