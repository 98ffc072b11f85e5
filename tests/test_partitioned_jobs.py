"""Tests for retraining, cross-validation, self-training and rescoring with partitioned models.

The mislabeled rows and change feed events are synthetic.
"""

from datetime import datetime

import pytest
from pyspark.sql.functions import col

from shelfmark.operators import classifiers, partitioned
from shelfmark.operators.labels import labeled
from shelfmark.plans import rescoring
from shelfmark.plans.cross_validation import cross_validate
from shelfmark.plans.promotion import retrain_and_promote
from shelfmark.plans.self_training import self_train
from shelfmark.settings import PartitioningConfig, TrainingConfig
from shelfmark.sources import model_store, schemas
from tests.support import NOUNS, assert_rows, macro_f1, rows, make_df

FAST_TRAINING_CONFIG = TrainingConfig(
    max_epochs=1, learning_rate=1, shards=2, batch_size=8
)
PARTITIONING_CONFIG = PartitioningConfig(width=8, part_rows=1024)


@pytest.fixture(scope="module")
def model(products):
    return classifiers.fit_on_titles(
        labeled(products), FAST_TRAINING_CONFIG, PARTITIONING_CONFIG
    )


def test_both_model_types_return_same_schema_and_skip_same_rows(
    spark, model, untrained
):
    values = [
        (0, "lamp", "own", True),
        (1, "lamp", "own", False),
        (2, None, None, True),
        (3, "стул", None, None),
    ]
    titles_df = make_df(
        spark, "n int, source_name string, loss string, wanted boolean", values
    )
    in_memory_df, partitioned_df = (
        classifiers.predict(titles_df, classifier, 2, col("wanted"))
        for classifier in (untrained, model)
    )
    assert partitioned_df.dtypes == in_memory_df.dtypes
    actual = rows(partitioned_df)
    assert [row[:4] for row in actual] == values and actual[0][4] == 20
    assert (
        [row[4:].count(None) for row in actual]
        == [row[4:].count(None) for row in rows(in_memory_df)]
        == [0, 6, 0, 6]
    )
    dictionaries = [
        rows(classifiers.get_label_dictionary(spark, classifier), "cat_id", "label")
        for classifier in (untrained, model)
    ]
    assert dictionaries[0] == dictionaries[1]


def test_promotes_better_partitioned_model(spark, products, untrained, index, tmp_path):
    registry = f"{tmp_path}/models"
    holdout_df = products.filter("hash_id LIKE 'p1_' OR cat_id IS NULL")
    model_store.publish_model(spark, untrained, registry)
    args = (
        products,
        holdout_df,
        index,
        registry,
        f"{tmp_path}/cycle",
        FAST_TRAINING_CONFIG,
        PARTITIONING_CONFIG,
    )
    predictions_df, report = retrain_and_promote(*args)
    assert report["promoted"] and retrain_and_promote(*args).report == report
    for role in ("current", "candidate"):
        assert report[f"{role}_f1"] == pytest.approx(
            macro_f1(rows(predictions_df, "cat_id", f"{role}_label"))
        )
    served_df = partitioned.predict(
        labeled(holdout_df), model_store.load_any_model(spark, registry)
    )
    assert rows(served_df, "hash_id", "predicted_label") == rows(
        predictions_df, "hash_id", "candidate_label"
    )


def test_production_model_is_evaluated_with_its_attribute_features_and_retained(
    spark, index, tmp_path
):
    values = [
        (f"p{n}-{cat_id}", "item", noun, cat_id)
        for n in range(30)
        for cat_id, noun in NOUNS.items()
    ]
    catalog_df = make_df(spark, schemas.PRODUCTS, values)
    holdout_df = make_df(spark, schemas.PRODUCTS, values[:8])
    current_model = partitioned.fit(
        partitioned.init_model(catalog_df, partitioning=PARTITIONING_CONFIG),
        catalog_df,
        FAST_TRAINING_CONFIG,
    )
    model_store.publish_model(spark, current_model, f"{tmp_path}/models")
    predictions_df, report = retrain_and_promote(
        catalog_df,
        holdout_df,
        index,
        f"{tmp_path}/models",
        f"{tmp_path}/cycle",
        FAST_TRAINING_CONFIG,
    )
    assert predictions_df.columns == [
        "hash_id",
        "source_name",
        "cat_id",
        "current_label",
        "candidate_label",
    ]
    assert report["current_f1"] == 1 > report["candidate_f1"] and not report["promoted"]


def test_cross_validation_returns_out_of_fold_label_probabilities(
    spark, products, index, tmp_path
):
    mislabeled_rows = [
        ("wrong", "lamp новый", None, 101),
        ("alone", "стул стул", None, 999),
    ]
    catalog_df = products.union(make_df(spark, schemas.PRODUCTS, mislabeled_rows))
    predictions_df = cross_validate(
        catalog_df,
        index,
        str(tmp_path),
        2,
        0.8,
        FAST_TRAINING_CONFIG,
        PARTITIONING_CONFIG,
    ).predictions
    singleton_row, mislabeled_row = rows(
        predictions_df.filter("hash_id IN ('alone', 'wrong')"),
        "hash_id",
        "is_suspect",
        "label_probability",
    )
    assert singleton_row == ("alone", True, 0) and mislabeled_row[1]

    fold_model = classifiers.fit_on_titles(
        predictions_df.filter("fold = 0"), FAST_TRAINING_CONFIG, PARTITIONING_CONFIG
    )
    top_k_df = classifiers.predict(
        predictions_df.filter("fold = 1").select("hash_id", "source_name", "cat_id"),
        fold_model,
        k=5,
    )
    expected = [
        (
            hash_id,
            label,
            confidence,
            dict(zip(top_k[::2], top_k[1::2])).get(cat_id, 0.0),
        )
        for hash_id, _, cat_id, label, confidence, *top_k in rows(top_k_df)
    ]
    columns = "hash_id", "predicted_label", "prediction_confidence", "label_probability"
    assert_rows(predictions_df.filter("fold = 1").select(*columns), expected)


def test_self_training_adds_terms_from_pseudo_labeled_rows(
    spark, products, index, tmp_path
):
    titles = [
        (None, f"{noun} brand{cat_id}") for cat_id, noun in NOUNS.items()
    ] * 30 + [("p1", None)]
    unlabeled_df = make_df(spark, schemas.UNLABELED_PRODUCTS, titles)
    holdout_df = make_df(
        spark,
        schemas.PRODUCTS,
        [(f"h{cat_id}", f"brand{cat_id}", None, cat_id) for cat_id in NOUNS],
    )
    paths = f"{tmp_path}/models", f"{tmp_path}/output"
    report = self_train(
        products,
        unlabeled_df,
        holdout_df,
        index,
        *paths,
        0.8,
        FAST_TRAINING_CONFIG,
        PARTITIONING_CONFIG,
    ).report
    assert report["adopted_rows"] == 120
    assert (report["baseline"]["accuracy"], report["self_trained"]["accuracy"]) == (
        0.25,
        1,
    )
    assert (
        model_store.load_any_model(spark, report["model"])
        .terms.filter("term = 'brand20'")
        .count()
        == 1
    )


def test_rescoring_applies_change_feed_idempotently(spark, model, tmp_path):
    products_df = make_df(
        spark,
        "hash_id string, source_name string",
        [(hash_id, "lamp") for hash_id in "abcd"],
    )
    changes = [
        ("b", False, "стул"),
        ("c", True, None),
        ("d", None, "lamp"),
        ("e", False, "чехол"),
    ]
    schema = "event_id bigint, changed_at timestamp, hash_id string, is_deleted boolean, source_name string"
    feed_df = make_df(
        spark,
        schema,
        [(n, datetime(2025, 3, 1), *change) for n, change in enumerate(changes)],
    )
    rescoring.create_predictions(products_df, model, str(tmp_path))
    for _ in range(2):
        rescoring.apply_feed(feed_df, model, str(tmp_path))
        actual = rows(
            rescoring.read_predictions(spark, str(tmp_path)),
            "hash_id",
            "action",
            "predicted_label",
        )
        assert actual == [
            ("a", "kept", 20),
            ("b", "rescored", 2**40),
            ("d", "kept", 20),
            ("e", "inserted", 100),
        ]
