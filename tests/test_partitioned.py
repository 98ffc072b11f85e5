"""Tests that compare partitioned models with their in-memory equivalents."""

import re
from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest

from shelfmark.functions.predictions import prediction_names
from shelfmark.functions.text import term_set
from shelfmark.models.classifier import Classifier, Head
from shelfmark.models.encoders import TokenAverage
from shelfmark.models.partitioned import CLASS_SCHEMA, TERM_SCHEMA, PartitionedModel
from shelfmark.models.tokenizers import WordTokenizer
from shelfmark.operators import fitting, partitioned
from shelfmark.operators.class_blocks import BlockedHead
from shelfmark.operators.labels import labeled
from shelfmark.operators.scoring import predict
from shelfmark.plans.inference import run_inference
from shelfmark.queries.training import train_and_serve_large_model
from shelfmark.queries.training_sql import LARGE_MODEL_COUNTS
from shelfmark.settings import TrainingConfig
from shelfmark.sources import model_store
from tests.support import accuracy, assert_agrees_with_sql, rows, make_df

# One word per column produces no bigrams, so a unigram vocabulary defines an equivalent in-memory model.
COLUMNS = ("first", "second")
WORDS = [f"w{n}" for n in range(40)]


@pytest.fixture(scope="module")
def catalog(spark):
    values = [
        (f"p{n}", WORDS[n % 9], WORDS[9 + n % 25], 10 * (n % 9)) for n in range(200)
    ]
    values += [
        ("blank", None, "", 0),
        ("unlabeled", "w1", "unheard", None),
        ("unknown", "w2", None, 5),
    ]
    return make_df(
        spark, "hash_id string, first string, second string, cat_id bigint", values
    )


@pytest.fixture(scope="module")
def whole():
    """Return an in-memory classifier whose labels 0, 4 and 8 have equal weights and tie on every product."""
    rng = np.random.default_rng(0)
    embeddings, weights, bias = (
        rng.normal(size=shape).astype(np.float32) for shape in ((40, 6), (9, 6), 9)
    )
    weights[::4], bias[::4] = weights[0], 1
    encoder = TokenAverage(
        tokenizer=WordTokenizer(WORDS),
        text_columns=COLUMNS,
        parameters={"embeddings": embeddings},
    )
    return Classifier(
        encoder, Head(10 * np.arange(9), weights.astype(float), bias.astype(float))
    )


def to_partitioned_model(spark, model, part_rows):
    head = model.head
    embeddings = model.encoder.parameters["embeddings"].tolist()
    classes = zip(range(9), head.categories, head.weights.tolist(), head.bias)
    tables = make_df(spark, TERM_SCHEMA, zip(WORDS, embeddings)), make_df(
        spark, CLASS_SCHEMA, classes
    )
    return PartitionedModel(*tables, 6, 9, COLUMNS, part_rows)


def test_term_set_extracts_unigrams_and_bigrams_per_column(spark):
    texts = [("Чай, чай-Чай 5½", "áb"), (None, "_"), ("x y", "x y\nz")]
    assert rows(
        make_df(spark, "a string, `b.c` string", texts).select(term_set("a", "b.c"))
    ) == [
        ([],),
        (["5½", "a", "a b", "b", "Чай", "Чай 5½", "Чай чай", "чай", "чай Чай"],),
        (["x", "x y", "y", "y z", "z"],),
    ]


@pytest.mark.parametrize("part_rows", [1, 1000])
def test_predictions_match_in_memory_model_including_ties(
    spark, catalog, whole, part_rows
):
    columns = "hash_id", *prediction_names(10)
    actual = partitioned.predict(
        catalog, to_partitioned_model(spark, whole, part_rows), 10
    )
    expected = predict(catalog, whole, 10)
    actual = rows(actual, *columns, "cat_id", "first", "second", "known_terms", "loss")
    for (*actual_row, cat_id, first, second, known_terms, loss), expected_row in zip(
        actual, rows(expected, *columns), strict=True
    ):
        assert actual_row[1::2] == list(expected_row[1::2]) and actual_row[
            2:-2:2
        ] == pytest.approx(expected_row[2:-2:2], rel=1e-9)
        probabilities = dict(zip(expected_row[1:-2:2], expected_row[2:-2:2]))
        assert loss == (
            pytest.approx(-np.log(probabilities[cat_id]))
            if cat_id in probabilities
            else None
        )
        assert known_terms == len({first, second} & set(WORDS))


def test_scoring_does_not_shuffle_mean_embeddings_or_block_scores(
    spark, catalog, whole, capsys
):
    partitioned.predict(catalog, to_partitioned_model(spark, whole, 8)).explain(
        "formatted"
    )
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert shuffle_inputs and not re.search(
        r"\b(embedding|costs|terms)#", "".join(shuffle_inputs)
    )


@pytest.mark.parametrize("text", [None, "unheard"])
def test_products_without_known_terms_are_scored_by_bias(spark, whole, text):
    products_df = make_df(spark, "first string, second string", [(text, None)])
    predictions_df = partitioned.predict(
        products_df, to_partitioned_model(spark, whole, 8), vector_column="vector"
    )
    assert rows(predictions_df, "predicted_label", "known_terms", "vector") == [
        (10 * whole.head.bias.argmax(), 0, [0] * 6)
    ]


def test_logits_are_independent_of_block_size(spark):
    rng = np.random.default_rng(1)
    embeddings, weights, bias = (
        rng.normal(size=shape).astype(np.float32)
        for shape in ((70, 33), (300, 33), 300)
    )
    classes_df = make_df(
        spark, CLASS_SCHEMA, zip(range(300), range(300), weights.tolist(), bias)
    )
    embeddings_df = make_df(
        spark, "row bigint, embedding array<float>", enumerate(embeddings.tolist())
    )
    small_blocks, large_blocks = (
        rows(BlockedHead(classes_df, 300, size).logits(embeddings_df))
        for size in (7, 300)
    )
    assert [score for *_, block in small_blocks for score in block] == [
        score for *_, block in large_blocks for score in block
    ]
    np.testing.assert_allclose(
        [block for *_, block in large_blocks],
        embeddings.astype(float) @ weights.T + bias,
        atol=1e-12,
    )


def test_trained_weights_match_in_memory_model(spark, catalog, whole):
    config = TrainingConfig(max_epochs=2, shards=3, batch_size=16, sampled_classes=4)
    expected = fitting.fit(whole, catalog, config)
    actual = partitioned.fit(
        to_partitioned_model(spark, whole, 1000), catalog, replace(config, tasks=2)
    )
    embeddings = dict(rows(actual.terms))
    np.testing.assert_allclose(
        [embeddings.pop(word) for word in WORDS],
        expected.parameters["embeddings"],
        atol=1e-4,
    )
    _, _, weights, bias = zip(*rows(actual.classes))
    np.testing.assert_allclose(weights, expected.head.weights, atol=1e-4)
    np.testing.assert_allclose(bias, expected.head.bias, atol=1e-4)
    assert not embeddings


def test_shards_share_fetched_embeddings_without_changing_weights(
    spark, catalog, whole, monkeypatch
):
    original_fetch = partitioned._fetch_terms
    fetched_dfs = []
    monkeypatch.setattr(
        partitioned,
        "_fetch_terms",
        lambda *args: fetched_dfs.append(original_fetch(*args)) or fetched_dfs[-1],
    )
    initial_model = to_partitioned_model(spark, whole, 1000)
    config = TrainingConfig(max_epochs=1, shards=16, batch_size=4)
    bundled, unbundled = (
        partitioned.fit(initial_model, catalog, replace(config, tasks=tasks))
        for tasks in (4, 16)
    )
    assert fetched_dfs[0].count() <= 4 * len(WORDS) < fetched_dfs[1].count()
    assert rows(bundled.terms) == rows(unbundled.terms) and rows(
        bundled.classes
    ) == rows(unbundled.classes)


def test_bundles_shrink_when_terms_exceed_partition_size(spark, whole):
    products_df = spark.range(400).selectExpr(
        "string(id) AS hash_id", "'w1' AS first", "id AS second", "0L AS cat_id"
    )
    examples = partitioned.Examples.of(
        products_df, to_partitioned_model(spark, whole, 30)
    )
    assert (examples.count, examples.load, examples.bundles) == (400, 1200, 16)
    assert rows(examples.vocabulary, "id") == [(n,) for n in range(401)]


def test_publishing_is_atomic_and_preserves_predictions(
    spark, catalog, whole, tmp_path
):
    model = to_partitioned_model(spark, whole, 8)
    model_store.publish_model(spark, model, str(tmp_path))
    failing_df = model.classes.selectExpr(
        "* EXCEPT (bias)", "float(raise_error('made up')) AS bias"
    )
    with pytest.raises(Exception, match="made up"):
        model_store.publish_model(
            spark, replace(model, classes=failing_df), str(tmp_path)
        )
    loaded_model = model_store.load_any_model(spark, str(tmp_path))
    titles_df = catalog.drop("cat_id")
    assert rows(partitioned.predict(titles_df, loaded_model)) == rows(
        partitioned.predict(titles_df, model)
    )
    assert partitioned.predict(titles_df.limit(0), loaded_model).count() == 0


def test_init_model_rejects_input_without_labels(products):
    with pytest.raises(ValueError, match="at least one category"):
        partitioned.init_model(labeled(products).limit(0))


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_query_matches_sql_counts_and_is_accurate(spark, request, folder):
    predictions_df = train_and_serve_large_model(
        spark, folder := request.getfixturevalue(folder)
    )
    assert_agrees_with_sql(
        predictions_df.select(predictions_df.columns[:5]), folder, LARGE_MODEL_COUNTS
    )
    assert accuracy(rows(predictions_df, "cat_id", "top_1_prediction")) >= 0.7
