from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext

from shelfmark.models.arrays import from_matrix
from shelfmark.models.classifier import Classifier
from shelfmark.models.descent import AdagradOptimizer
from shelfmark.models.encoders import CachedVectors, TokenAverage
from shelfmark.models.tokenizers import WordTokenizer
from shelfmark.operators import averaging, fitting
from shelfmark.operators.scoring import predict
from shelfmark.plans import promotion
from shelfmark.plans.sweep import sweep_preparations
from shelfmark.queries import training as queries
from shelfmark.queries.shared_sql import CACHED_VECTORS_CTE
from shelfmark.settings import PreparationConfig, TrackingConfig, TrainingConfig
from shelfmark.sources import model_store, schemas
from shelfmark.sources.versions import VersionStore
from shelfmark.streaming.runner import session_settings
from tests.odd_tables import MODELS
from tests.support import (
    NOUNS,
    accuracy,
    assert_gradients,
    assert_rows,
    assert_same_model,
    credit,
    query_duckdb_rows,
    macro_f1,
    rows,
    make_df,
)


def test_gradients_match_finite_differences():
    parameters = {"embeddings": np.random.default_rng(0).normal(size=(4, 3))}
    encoder = TokenAverage(
        tokenizer=WordTokenizer(["a", "b", "c", "unused"]), parameters=parameters
    )
    model = Classifier(encoder, fitting.init_head(np.arange(3), 3, spread=1.0))
    assert_gradients(model, pa.array(["a a b", "", "c a", "b"]), np.array([0, 1, 2, 1]))


def test_fit_is_independent_of_partitioning_and_model_round_trips(
    spark, products, untrained, tmp_path
):
    model = fitting.fit(untrained, products, TrainingConfig(max_epochs=2))
    assert_same_model(
        model,
        fitting.fit(untrained, products.repartition(5), TrainingConfig(max_epochs=2)),
    )

    first_version_path = model_store.publish_model(spark, untrained, str(tmp_path))
    model_store.publish_model(spark, model, str(tmp_path))
    titles = [(f"{noun.upper()}, unseen", cat_id) for cat_id, noun in NOUNS.items()]
    unseen_df = make_df(spark, "source_name string, cat_id bigint", titles)
    predictions = rows(predict(unseen_df, model))
    assert accuracy([row[1:3] for row in predictions]) == 1
    assert (
        rows(predict(unseen_df, model_store.load_model(spark, str(tmp_path))))
        == predictions
    )
    assert_same_model(model_store.load_model(spark, first_version_path), untrained)


def test_parameter_averaging_is_independent_of_block_size(
    products, untrained, monkeypatch
):
    examples = fitting.Examples.of(products, untrained)
    single_block_model = fitting.train_epoch(untrained, examples, TrainingConfig(), 0)
    monkeypatch.setattr(averaging, "BLOCK_NUMBERS", 24)
    assert_same_model(
        fitting.train_epoch(untrained, examples, TrainingConfig(), 0),
        single_block_model,
    )


def test_task_retry_after_partial_output_does_not_change_model(
    products, untrained, monkeypatch
):
    examples = fitting.Examples.of(products, untrained)
    original_train_shards = fitting._train_shards
    expected_model = fitting.train_epoch(untrained, examples, TrainingConfig(), 0)

    def fail_on_first_attempt(*args):
        for update in original_train_shards(*args):
            yield update
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("a failure made up for this test")

    monkeypatch.setattr(fitting, "_train_shards", fail_on_first_attempt)
    assert_same_model(
        fitting.train_epoch(untrained, examples, TrainingConfig(), 0), expected_model
    )


def test_training_is_invariant_to_constant_vector_offset():
    rng = np.random.default_rng(0)
    labels = rng.integers(3, size=64)
    vectors = np.eye(3)[labels] + rng.normal(0, 0.1, (64, 3))
    logits = []
    for features in (vectors, vectors + 5):
        initial_model = Classifier(
            CachedVectors(width=3), fitting.init_head(np.arange(3), 3)
        )
        optimizer = AdagradOptimizer(initial_model, TrainingConfig(dropout=0), rng)
        for _ in range(5):
            optimizer.step(from_matrix(features), labels)
        logits.append(optimizer.model.head.logits(features))
    np.testing.assert_allclose(*logits, atol=1e-3)


def test_frozen_parameters_do_not_change(products, untrained):
    model = fitting.fit(
        untrained, products, TrainingConfig(max_epochs=1, frozen=("head",))
    )
    assert (
        model.head.weights == untrained.head.weights
    ).all() and model.encoder.parameters["embeddings"].any()


def test_rejects_unknown_frozen_parameter_name(products, untrained):
    with pytest.raises(ValueError, match="embedings"):
        fitting.fit(untrained, products, TrainingConfig(frozen=("head", "embedings")))


def test_learns_rare_cyrillic_words_in_vocabulary_dominated_by_latin_codes(spark):
    latin_codes_df = spark.range(13_000).selectExpr(
        "concat('c', id) AS hash_id",
        "array_join(transform(sequence(0, 19), n -> concat('a', 20 * id + n)), ' ') AS source_name",
        "0L AS cat_id",
    )
    word_expr = "translate(string(1000 + id), '0123456789', 'абвгдежзик')"
    rare_words_df = spark.range(200).selectExpr(
        "concat('r', id) AS hash_id",
        f"{word_expr} AS source_name",
        "1 + id % 4 AS cat_id",
    )
    train_df = latin_codes_df.union(rare_words_df)
    initial_model = fitting.init_text_classifier(
        train_df, fitting.collect_classes(train_df), width=16
    )
    assert len(initial_model.encoder.tokenizer.tokens) > 220_000
    model = fitting.fit(initial_model, train_df, TrainingConfig(max_epochs=3))
    assert (
        accuracy(rows(predict(rare_words_df, model), "cat_id", "predicted_label"))
        >= 0.98
    )


def test_uses_mini_batches_regardless_of_row_count(spark, untrained):
    config = TrainingConfig(shards=3, batch_size=50)
    for row_count in (10_000, 10_001):
        train_df = spark.range(row_count).selectExpr(
            "string(id) AS hash_id", "'lamp' AS source_name", "20L AS cat_id"
        )
        examples = fitting.Examples.of(train_df, untrained)
        with session_settings(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "777"}
        ):
            _, scores_df, total_steps = fitting.train_tracked_epoch(
                untrained, examples, config, 0, TrackingConfig(log_every=1)
            )
        steps, batch_sizes = zip(*rows(scores_df.groupBy("step").count()))
        assert steps == tuple(range(total_steps))
        assert max(batch_sizes) == 50 and batch_sizes.count(50) >= len(batch_sizes) - 3
        assert (
            sum(batch_sizes)
            == scores_df.select("hash_id").distinct().count()
            == row_count
        )


def test_model_trained_on_null_titles_predicts_majority_class(spark):
    null_titles_df = make_df(
        spark, schemas.PRODUCTS, [(f"p{n}", None, None, min(n, 1)) for n in range(20)]
    )
    model = fitting.fit(
        fitting.init_text_classifier(
            null_titles_df, fitting.collect_classes(null_titles_df)
        ),
        null_titles_df,
        TrainingConfig(max_epochs=1),
    )
    assert set(rows(predict(null_titles_df, model), "predicted_label")) == {(1,)}


def test_extend_head_preserves_existing_labels():
    head = fitting.init_head(np.array([5, 9]), 3, spread=1.0)
    extended = fitting.extend_head(head, np.array([1, 7, 9]))
    assert (
        extended.categories.tolist() == [5, 9, 1, 7]
        and (extended.weights[:2] == head.weights).all()
    )
    with pytest.raises(ValueError, match="at least one category"):
        Classifier(CachedVectors(width=3), fitting.init_head(np.array([]), 3))


@pytest.mark.parametrize(
    ("query", "scored_products"),
    [
        (queries.fit_name_attribute_classifier, "true"),
        (queries.fit_head_on_vectors, "hash_id IN (SELECT item FROM vectors)"),
        (queries.warm_start_new_categories, "hash_id IN (SELECT item FROM vectors)"),
        (queries.finetune_token_vectors, f"cat_id IN {MODELS['version_7']}"),
    ],
)
def test_edge_case_rows_are_scored_and_do_not_degrade_model(
    spark, odd_dir, query, scored_products
):
    predictions = rows(query(spark, odd_dir), "hash_id", "cat_id", "predicted_label")
    expected_sql = f"WITH {CACHED_VECTORS_CTE} SELECT hash_id, cat_id FROM holdout_products WHERE {scored_products}"
    assert [row[:2] for row in predictions if row[2] is not None] == query_duckdb_rows(
        odd_dir, expected_sql
    )
    assert accuracy([row[1:] for row in predictions]) >= 0.75


def test_promotion_requires_better_candidate_and_is_idempotent(
    spark, products, untrained, index, tmp_path, monkeypatch
):
    registry_path = f"{tmp_path}/models"
    holdout_df = products.filter("hash_id LIKE 'p1_' OR cat_id IS NULL")
    model_store.publish_model(spark, untrained, registry_path)

    def run_retraining(run_name):
        return promotion.retrain_and_promote(
            products,
            holdout_df,
            index,
            registry_path,
            f"{tmp_path}/{run_name}",
            TrainingConfig(2),
        )

    def raise_interrupt(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(promotion, "evaluate", raise_interrupt)
        run_retraining("first")
    assert_same_model(model_store.load_model(spark, registry_path), untrained)
    predictions_df, report = run_retraining("first")
    assert run_retraining("first").report == report
    assert (report["train_rows"], report["held_out_rows"], report["promoted"]) == (
        235,
        10,
        True,
    )
    for role in ("current", "candidate"):
        assert report[f"{role}_f1"] == pytest.approx(
            macro_f1(rows(predictions_df, "cat_id", f"{role}_label"))
        )
    assert (
        list(VersionStore(spark, registry_path).complete())
        == model_store.list_promoted_versions(spark, registry_path)
        == [1, 2]
    )

    tied_report = run_retraining("second").report
    assert (
        tied_report["candidate_f1"] == tied_report["current_f1"]
        and not tied_report["promoted"]
        and tied_report["candidate_version"] == 3
    )
    assert model_store.get_production_version(spark, registry_path).number == 2
    with pytest.raises(ValueError, match="no version 4"):
        model_store.promote(spark, registry_path, 4)


def test_sweep_selects_first_config_on_tie(products, tmp_path):
    candidates = [PreparationConfig(fraction=1, class_cap=cap) for cap in (1000, None)]
    sweep = sweep_preparations(
        products, products, candidates, str(tmp_path), TrainingConfig(max_epochs=1)
    )
    label_pairs = rows(
        sweep.predictions.filter("setting = 1"), "cat_id", "predicted_cat_id"
    )
    assert len(label_pairs) == 245 and accuracy(label_pairs) > 0.9
    assert_rows(
        sweep.summary.select("setting", "train_rows", "f1_score", "is_best"),
        [(0, 171, macro_f1(label_pairs), True), (1, 171, macro_f1(label_pairs), False)],
    )


class TestHeldOutAccuracy:
    @pytest.mark.parametrize(
        ("query", "least"),
        [
            (queries.fit_name_classifier, 0.65),
            (queries.fit_name_attribute_classifier, 0.72),
            (queries.fit_head_on_vectors, 0.45),
        ],
    )
    def test_classifiers_meet_minimum_accuracy(self, spark, data_dir, query, least):
        predictions = rows(
            query(spark, data_dir), "cat_id", "predicted_label", "prediction_confidence"
        )
        assert all(
            label is not None and 0 < confidence <= 1
            for _, label, confidence in predictions
        )
        assert accuracy([row[:2] for row in predictions]) >= least

    def test_training_job(self, spark, data_dir):
        predictions_df = queries.train_category_model(spark, data_dir)
        predictions = rows(
            predictions_df,
            "split",
            "cat_id",
            "predicted_label",
            "best_epoch",
            "last_epoch",
        )
        ((best_epoch, last_epoch),) = {row[3:] for row in predictions}
        assert last_epoch == min(best_epoch + 3, 9)
        assert accuracy([row[1:3] for row in predictions if row[0] == "test"]) >= 0.35

    def test_published_model(self, spark, data_dir):
        predictions = rows(queries.train_publish_and_infer(spark, data_dir))
        for row in predictions:
            assert row[2:4] == row[4:6] and len(set(row[4::2])) == 3
            assert row[5] >= row[7] >= row[9] and sum(row[5::2]) <= 1
        assert accuracy([row[1:3] for row in predictions]) >= 0.35

    def test_published_vector_head(self, spark, data_dir):
        predictions = rows(
            queries.publish_and_infer_vectors(spark, data_dir).filter(
                "predicted_label IS NOT NULL"
            )
        )
        assert all(
            row[2:4] == row[4:6] and row[5] >= row[7] >= row[9] for row in predictions
        )
        assert accuracy([row[1:3] for row in predictions]) >= 0.45

    def test_retrained_candidate(self, spark, data_dir):
        predictions = queries.retrain_and_promote(spark, data_dir).collect()
        assert all(
            row.served_label
            == (row.candidate_label if row.promoted else row.current_label)
            for row in predictions
        )
        assert (
            accuracy([(row.cat_id, row.candidate_label) for row in predictions]) >= 0.65
        )

    def test_early_stopping(self, spark, data_dir):
        pairs_by_epoch = defaultdict(list)
        for epoch, _, true_label, predicted_label, *summary in rows(
            queries.fit_with_early_stopping(spark, data_dir)
        ):
            pairs_by_epoch[epoch, *summary].append((true_label, predicted_label))
        epochs, losses, f1_scores, is_best_flags = zip(*pairs_by_epoch)
        best_epoch = f1_scores.index(max(f1_scores))
        assert epochs == tuple(
            range(min(best_epoch + 3, 9) + 1)
        ) and is_best_flags == tuple(n == best_epoch for n in epochs)
        assert list(f1_scores) == pytest.approx(
            [macro_f1(pairs) for pairs in pairs_by_epoch.values()]
        )
        assert (
            losses[-1] < losses[0]
            and accuracy(list(pairs_by_epoch.values())[best_epoch]) >= 0.4
        )

    def test_finetuned_token_vectors_outperform_baseline(self, spark, data_dir):
        predictions = rows(
            queries.finetune_token_vectors(spark, data_dir),
            "baseline_label",
            "cat_id",
            "predicted_label",
        )
        assert (
            accuracy([row[1:] for row in predictions])
            >= accuracy([row[:2] for row in predictions]) + 0.01
        )

    def test_warm_start_learns_new_categories_and_keeps_old_ones(
        self, spark, large_data_dir
    ):
        predictions_df = queries.warm_start_new_categories(spark, large_data_dir)
        predictions = rows(
            predictions_df,
            "category_kind",
            "baseline_label",
            "cat_id",
            "predicted_label",
        )
        old_category_rows, new_category_rows = (
            [row[1:] for row in predictions if row[0] == kind]
            for kind in ("old", "new")
        )
        assert (
            accuracy([row[1:] for row in old_category_rows])
            >= accuracy([row[:2] for row in old_category_rows]) - 0.08
        )
        assert accuracy([row[1:] for row in new_category_rows]) >= 0.25

    def test_sweep_selects_best_config(self, spark, data_dir):
        pairs_by_config = defaultdict(list)
        for percent, cap, _, true_label, predicted_label, *summary in rows(
            queries.preparation_settings_sweep(spark, data_dir)
        ):
            pairs_by_config[percent, cap, *summary].append(
                (true_label, predicted_label)
            )
        percents, caps, train_row_counts, f1_scores, is_best_flags = zip(
            *pairs_by_config
        )
        assert (percents, caps) == ((10, 10, 100, 100), (1000, 5000, 1000, 5000))
        assert list(train_row_counts) == sorted(train_row_counts)
        assert list(f1_scores) == pytest.approx(
            [macro_f1(pairs) for pairs in pairs_by_config.values()]
        )
        assert (
            Counter(is_best_flags)[True] == 1
            and is_best_flags[f1_scores.index(max(f1_scores))]
        )
        assert min(map(accuracy, pairs_by_config.values())) >= 0.35
