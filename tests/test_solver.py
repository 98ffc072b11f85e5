"""Tests for training data sharding and sampled softmax."""

import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from shelfmark.models.arrays import from_matrix, sum_rows
from shelfmark.models.classifier import Classifier
from shelfmark.models.descent import ClassPool, AdagradOptimizer
from shelfmark.models.encoders import CachedVectors
from shelfmark.operators import fitting
from shelfmark.operators.dealing import Deal
from shelfmark.operators.labels import labeled
from shelfmark.operators.scoring import predict
from shelfmark.settings import TrackingConfig, TrainingConfig
from shelfmark.sources.tables import load
from shelfmark.streaming.runner import session_settings
from tests.support import accuracy, assert_same_model, rows


def test_weights_are_independent_of_task_count(spark, products, untrained):
    settings = TrainingConfig(max_epochs=2, shards=16, batch_size=4, sampled_classes=2)
    baseline = fitting.fit(untrained, products, replace(settings, tasks=4))
    spark_conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with session_settings(spark, spark_conf):
        for tasks in (1, 16):
            assert_same_model(
                fitting.fit(
                    untrained, products.repartition(5), replace(settings, tasks=tasks)
                ),
                baseline,
            )


def test_shards_scale_with_row_count_and_tasks_with_parallelism(spark):
    plans = [
        Deal.of(spark, count, TrainingConfig(shards=4, shard_rows=100), 0)
        for count in (1, 400, 401, 10**6)
    ]
    assert [plan.shards for plan in plans] == [4, 4, 5, 10_000]
    assert plans[0].tasks == 4 and plans[-1].tasks == max(
        8, spark.sparkContext.defaultParallelism
    )


def test_each_epoch_reshuffles_the_full_dataset(spark, untrained):
    train = spark.range(6400).selectExpr(
        "string(id) AS hash_id", "'lamp' AS source_name", "20L AS cat_id"
    )
    examples = fitting.Examples.of(train, untrained)
    tracking = TrackingConfig(record_steps=True)
    steps = 0
    epochs = []
    for epoch in range(2):
        result = fitting.train_tracked_epoch(
            untrained, examples, TrainingConfig(), epoch, tracking, steps
        )
        epochs.append([step for _, step in rows(result.batches, "hash_id", "step")])
        assert len(epochs[-1]) == 6400 and set(epochs[-1]) == set(
            range(steps, steps := result.steps)
        )
    # Two products in the same batch have a 1% chance of sharing a batch in the next epoch (8% with fixed shards).
    pairs, repeated_pairs = (
        sum(math.comb(size, 2) for size in Counter(key).values())
        for key in (epochs[0], zip(*epochs))
    )
    assert repeated_pairs / pairs == pytest.approx(0.01, rel=0.15)


def test_steps_are_stored_per_batch_and_returned_per_product(
    spark, untrained, tmp_path
):
    train = spark.range(20_000).selectExpr(
        "string(id) AS hash_id", "'lamp' AS source_name", "20L AS cat_id"
    )
    examples = fitting.Examples.of(train, untrained)
    settings = TrainingConfig(shards=2)
    tracking = TrackingConfig(log_every=50, record_steps=True)
    epoch_dir = f"{tmp_path}/epoch"
    result = fitting.train_tracked_epoch(
        untrained, examples, settings, 0, tracking, 0, epoch_dir
    )
    assert spark.read.parquet(epoch_dir).count() < 1000
    ids, steps, losses = zip(*rows(result.batches, "hash_id", "step", "loss"))
    assert sorted(map(int, ids)) == list(range(20_000))
    assert set(steps) == set(range(result.steps)) and max(Counter(steps).values()) == 64
    assert all(
        (loss is not None) == (step % 50 == 49) for step, loss in zip(steps, losses)
    )
    assert_same_model(
        result.model, fitting.train_epoch(untrained, examples, settings, 0)
    )


@pytest.mark.parametrize("width", [1, 8])
def test_sum_rows_adds_vectors_in_order_in_a_single_pass(width):
    class CountingArray(np.ndarray):
        passes = 0

        def take(self, *args, **kwargs):
            CountingArray.passes += 1
            return np.asarray(self).take(*args, **kwargs)

    rng = np.random.default_rng(2)
    lengths = np.arange(64) % 12
    vectors = rng.normal(size=(50, width)).astype(np.float32)
    tokens = rng.integers(50, size=lengths.sum())
    expected = [
        sum(vectors[ids], np.zeros(width, np.float32))
        for ids in np.split(tokens, lengths.cumsum()[:-1])
    ]
    np.testing.assert_array_equal(
        sum_rows(vectors.view(CountingArray), tokens, lengths), expected
    )
    assert CountingArray.passes == 1


def test_sampled_softmax_estimates_the_full_normalizer():
    rng = np.random.default_rng(0)
    labels = np.array([7, 3, 7])
    scores = rng.normal(size=500)
    pool = ClassPool(np.arange(500), 500)
    sums = []
    for _ in range(2000):
        classes = pool.candidates(labels, 20, rng)
        assert (classes.rows[classes.truth] == labels).all() and len(
            set(classes.rows)
        ) == len(classes.rows)
        sums.append(np.exp(scores[classes.rows] + classes.offsets).sum())
    assert np.mean(sums) == pytest.approx(np.exp(scores).sum(), rel=0.02)


@pytest.mark.parametrize("classes", [2000, 200_000])
def test_classes_updated_per_step_are_bounded_regardless_of_class_count(classes):
    rng = np.random.default_rng(1)
    initial_model = Classifier(
        CachedVectors(width=8), fitting.init_head(np.arange(classes), 8, spread=0.1)
    )
    optimizer = AdagradOptimizer(
        initial_model, TrainingConfig(sampled_classes=100), rng
    )
    optimizer.step(from_matrix(rng.normal(size=(16, 8))), np.arange(16))
    assert all(100 <= len(changed) <= 116 for _, changed, _ in optimizer.changes())


@pytest.mark.parametrize(
    "change", [{"shards": 8}, {"shards": 256}, {"sampled_classes": 32}], ids=str
)
def test_holdout_accuracy_is_robust_to_many_shards_and_few_sampled_classes(
    spark, data_dir, change
):
    settings = TrainingConfig(max_epochs=3, batch_size=256, **change)
    model = fitting.fit_text_classifier(
        labeled(load(spark, data_dir, "labeled_products")), settings
    )
    predictions = rows(
        predict(load(spark, data_dir, "holdout_products"), model),
        "cat_id",
        "predicted_label",
    )
    assert accuracy(predictions) >= 0.65
