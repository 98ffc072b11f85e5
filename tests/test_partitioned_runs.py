"""Tests for training and streaming with partitioned models: validation, early stopping, resuming and scoring."""

from dataclasses import replace

import numpy as np
import pytest

from shelfmark.functions.predictions import prediction_names
from shelfmark.operators import partitioned
from shelfmark.queries.training import train_validated_large_model
from shelfmark.settings import PartitioningConfig, TrainingConfig
from shelfmark.sources import schemas
from shelfmark.sources.tables import load
from shelfmark.streaming import scoring
from shelfmark.streaming.runner import read_parquet_stream
from tests.support import accuracy, rows, make_df

TRAINING_CONFIG = TrainingConfig(max_epochs=2, learning_rate=1, shards=2, batch_size=16)
PARTITIONING_CONFIG = PartitioningConfig(width=8, part_rows=256)


@pytest.fixture(scope="module")
def catalog(spark):
    values = [(f"p{n}", f"kind{n % 6} size{n % 5}", None, n % 6) for n in range(120)]
    return make_df(
        spark,
        schemas.PRODUCTS,
        [*values, ("blank", None, None, 0), ("unlabeled", "kind1", None, None)],
    )


@pytest.fixture(scope="module")
def start(catalog):
    return partitioned.init_model(catalog, ["source_name"], PARTITIONING_CONFIG)


@pytest.fixture(scope="module")
def fitted(catalog, start):
    return partitioned.fit(start, catalog, TRAINING_CONFIG)


def test_query_scores_all_labeled_products_and_is_accurate_on_test_split(
    spark, data_dir
):
    predictions = rows(
        train_validated_large_model(spark, data_dir),
        "hash_id",
        "cat_id",
        "predicted_label",
        "split",
    )
    labeled_df = load(spark, data_dir, "labeled_products").filter("cat_id IS NOT NULL")
    assert [row[:2] for row in predictions] == rows(labeled_df, "hash_id", "cat_id")
    assert accuracy([row[1:3] for row in predictions if row[3] == "test"]) >= 0.7


def test_predictions_can_include_mean_embedding_of_known_terms(spark, fitted):
    titles_df = make_df(
        spark,
        "n int, source_name string, vector string",
        [(0, "kind1 new size2", "old"), (1, None, None)],
    )
    embeddings = dict(rows(fitted.terms))
    (_, mean_embedding), (_, null_title_embedding) = rows(
        partitioned.predict(titles_df, fitted, vector_column="vector"), "n", "vector"
    )
    np.testing.assert_allclose(
        mean_embedding,
        np.mean([embeddings["kind1"], embeddings["size2"]], axis=0),
        atol=1e-6,
    )
    assert null_title_embedding == [0] * 8


def test_stream_scores_events_exactly_once_after_failure(
    spark, fitted, untrained, tmp_path, monkeypatch
):
    schema = "event_id bigint, hash_id string, is_deleted boolean, source_name string"
    events = [
        (n, f"p{n}", n == 3 or None, f"kind{n % 6}" if n else None) for n in range(12)
    ]
    feed_path = f"{tmp_path}/feed"
    output_path = f"{tmp_path}/out"
    original_publish = scoring.publish_table

    def append_and_score(values, model=fitted):
        make_df(spark, schema, values).write.mode("append").parquet(feed_path)
        scoring.start_scoring(
            read_parquet_stream(spark, feed_path, schema), model, output_path
        ).awaitTermination()

    def publish_and_fail(*args):
        original_publish(*args)
        raise RuntimeError("made up")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="made up"):
        patch.setattr(scoring, "publish_table", publish_and_fail)
        append_and_score(events[:8] + events[:2])
    append_and_score(events[6:])
    expected_df = partitioned.predict(
        make_df(spark, schema, events).filter("is_deleted IS NULL"), fitted
    )
    scored_df = scoring.read_scored_events(spark, output_path)
    assert rows(scored_df) == rows(
        expected_df, "event_id", "hash_id", *prediction_names(3)
    )
    with pytest.raises(ValueError, match="filled by a partitioned model"):
        append_and_score([], untrained)
