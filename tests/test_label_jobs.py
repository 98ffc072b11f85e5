"""Tests for cross-validation and self-training. The mislabeled rows are synthetic."""

import statistics
from collections import Counter

import numpy as np
import pytest

from shelfmark.operators import fitting
from shelfmark.operators.labels import labeled
from shelfmark.operators.scoring import predict
from shelfmark.plans.cross_validation import cross_validate
from shelfmark.plans.self_training import self_train
from shelfmark.queries import training as queries
from shelfmark.settings import TrainingConfig
from shelfmark.sources import model_store, schemas
from tests.support import (
    NOUNS,
    accuracy,
    assert_rows,
    assert_same_model,
    credit,
    macro_f1,
    rows,
    make_df,
)

FAST_TRAINING_CONFIG = TrainingConfig(max_epochs=1, shards=2, batch_size=8)


def compute_metrics(pairs):
    hda = statistics.mean(credit(*pair) for pair in pairs)
    return {"accuracy": accuracy(pairs), "f1_score": macro_f1(pairs), "hda_score": hda}


def test_each_fold_is_scored_by_model_trained_on_other_folds(
    spark, products, index, tmp_path
):
    mislabeled_rows = [
        ("wrong", "lamp новый", None, 101),
        ("alone", "стул стул", None, 999),
    ]
    catalog_df = products.union(make_df(spark, schemas.PRODUCTS, mislabeled_rows))
    result = cross_validate(
        catalog_df.repartition(3),
        index,
        str(tmp_path),
        folds=3,
        min_confidence=0.8,
        training=FAST_TRAINING_CONFIG,
    )
    predictions_by_id = {
        row["hash_id"]: row for row in result.predictions.toArrow().to_pylist()
    }
    assert rows(result.predictions, "hash_id", "cat_id") == rows(
        labeled(catalog_df), "hash_id", "cat_id"
    )
    title_folds = {
        (row["source_name"] or "", row["fold"]) for row in predictions_by_id.values()
    }
    assert len(title_folds) == len(dict(title_folds)) and set(
        dict(title_folds).values()
    ) == {0, 1, 2}
    assert (
        predictions_by_id["wrong"]["is_suspect"]
        and predictions_by_id["alone"]["label_probability"] == 0
    )

    folds_df = result.predictions.select("hash_id", "source_name", "cat_id", "fold")
    model = fitting.fit_text_classifier(
        folds_df.filter("fold != 1"), FAST_TRAINING_CONFIG
    )
    for hash_id, _, cat_id, _, label, confidence, *top_k in rows(
        predict(folds_df.filter("fold = 1"), model, k=5)
    ):
        label_probability = dict(zip(top_k[::2], top_k[1::2])).get(cat_id, 0)
        expected = [
            label,
            confidence,
            label_probability,
            credit(cat_id, label),
            label != cat_id and confidence >= 0.8,
        ]
        assert list(predictions_by_id[hash_id].values())[4:] == pytest.approx(expected)

    predictions = rows(result.predictions, "fold", "cat_id", "predicted_label")
    fold_metrics = [
        compute_metrics([row[1:] for row in predictions if row[0] == fold])
        for fold in range(3)
    ]
    for name in fold_metrics[0]:
        values = [metrics[name] for metrics in fold_metrics]
        assert result.report[name] == pytest.approx(
            {"mean": np.mean(values), "spread": statistics.stdev(values)}
        )
    review_columns = (
        "hash_id",
        "source_name",
        "cat_id",
        "predicted_label",
        "prediction_confidence",
    )
    assert rows(spark.read.parquet(f"{result.folder}/suspects")) == rows(
        result.predictions.filter("is_suspect"), *review_columns
    )


@pytest.mark.parametrize("count", [0, 3])
def test_predictions_are_null_without_training_folds(spark, index, tmp_path, count):
    catalog_df = make_df(
        spark,
        schemas.PRODUCTS,
        [(f"p{n}", [None, ""][n % 2], None, n) for n in range(count)],
    )
    result = cross_validate(catalog_df, index, str(tmp_path))
    assert [row[4:] for row in rows(result.predictions)] == [
        (None, None, None, None, False)
    ] * count
    assert result.report["accuracy"] == {"mean": None, "spread": None}


def test_self_training_learns_new_words_regardless_of_row_ids(
    spark, products, index, tmp_path
):
    titles = [
        (None, f"{noun} {noun} brand{cat_id}") for cat_id, noun in NOUNS.items()
    ] * 30
    titles += [("p1", None), ("p1", "unheard of")]
    holdout_df = make_df(
        spark,
        schemas.PRODUCTS,
        [(f"h{cat_id}", f"brand{cat_id}", None, cat_id) for cat_id in [*NOUNS, None]],
    )

    def run_self_training(values, run_name):
        unlabeled_df = make_df(spark, schemas.UNLABELED_PRODUCTS, values)
        return self_train(
            products,
            unlabeled_df,
            holdout_df,
            index,
            f"{tmp_path}/models",
            f"{tmp_path}/{run_name}",
            0.8,
            FAST_TRAINING_CONFIG,
        )

    result = run_self_training(titles, "first")
    assert (result.report["adopted_rows"], result.report["train_rows"]) == (
        120,
        245 + 120,
    )
    flags = rows(result.predictions, "dataset", "baseline_confidence", "adopted")
    assert all(
        adopted == (dataset == "unlabeled_products" and confidence >= 0.8)
        for dataset, confidence, adopted in flags
    )
    assert (
        len(flags) == len(titles) + 5
        and spark.read.parquet(f"{result.folder}/adopted").count() == 120
    )
    category_counts_df = spark.read.parquet(
        f"{result.folder}/adopted_by_category"
    ).select("cat_id", "adopted_rows")
    assert_rows(category_counts_df, [(cat_id, 30) for cat_id in NOUNS])
    labeled_df = result.predictions.filter("cat_id IS NOT NULL")
    for model_name, column in {
        "baseline": "baseline_label",
        "self_trained": "predicted_label",
    }.items():
        assert result.report[model_name] == pytest.approx(
            compute_metrics(rows(labeled_df, "cat_id", column))
        )
    assert (
        result.report["baseline"]["accuracy"],
        result.report["self_trained"]["accuracy"],
    ) == (0.25, 1)
    models = (
        model_store.load_model(spark, run.report["model"])
        for run in (result, run_self_training(titles[::-1], "second"))
    )
    assert_same_model(*models)


def test_cross_validation_accuracy_on_stored_products(spark, data_dir):
    predictions = rows(
        queries.cross_validate_labels(spark, data_dir),
        "fold",
        "cat_id",
        "predicted_label",
    )
    assert min(Counter(row[0] for row in predictions).values()) > len(predictions) / 6
    assert accuracy([row[1:] for row in predictions]) >= 0.65


def test_baseline_and_self_trained_models_are_accurate_on_holdout(spark, data_dir):
    predictions = rows(
        queries.self_train_on_unlabeled(spark, data_dir),
        "baseline_label",
        "cat_id",
        "predicted_label",
    )
    assert (
        min(
            accuracy([row[1:] for row in predictions]),
            accuracy([row[1::-1] for row in predictions]),
        )
        >= 0.65
    )
