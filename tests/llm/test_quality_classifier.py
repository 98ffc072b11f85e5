"""Tests for the attention-based quality classifier. The corrupted texts are synthetic."""

import re
import tracemalloc
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql.functions import col, lit, make_valid_utf8, repeat, when

from shelfmark.llm import quality_classifier, queries
from shelfmark.llm.corpus import in_fold, load
from shelfmark.llm.gated_attention import TrainingConfig, fit_attention
from shelfmark.llm.passages import NUM_FEATURES, extract_passage_features
from shelfmark.llm.quality_classifier import (
    drop_low_quality,
    fit_quality_classifier,
    score_quality,
)
from tests.llm.support import (
    collect_by_doc_id,
    add_conflicting_columns,
    corpus,
    make_edge_case_documents,
    prose,
    make_invalid_utf8_document,
)
from tests.support import accuracy, rows, make_df

LABELS_SCHEMA = "doc_id bigint, label int"


def make_prose_with_junk_suffix(seed):
    """Generate ordinary prose followed by one low-quality passage."""
    return prose(seed, 600) + " " + prose(f"junk {seed}", 50).replace(" ", "$$$ ")


def brute_force_passages(text):
    content = (text or "").encode()
    patterns = [
        b" ",
        b"[\t-\r]",
        b"[a-z]",
        b"[A-Z]",
        b"[0-9]",
        b"[.,;:]",
        b"[!?]",
        b"['\"()-]",
        b"[\0-\x7f]",
        b".",
    ]
    byte_classes = [
        next(
            n for n, pattern in enumerate(patterns) if re.match(pattern, bytes([byte]))
        )
        for byte in range(256)
    ]
    class_bigrams = [
        10 * byte_classes[prev_byte] + byte_classes[byte]
        for prev_byte, byte in pairwise(b" " + content)
    ]
    word_matches = list(re.finditer(rb"[^ \t-\r]+", content.lower()))
    n_passages = max(1, -(-len(content) // 512))
    for start, end in pairwise(
        len(content) * n // n_passages for n in range(n_passages + 1)
    ):
        words = [match[0] for match in word_matches if start <= match.start() < end]
        buckets = [xxhash.xxh3_64_intdigest(word) % 64 for word in words]
        lengths = [min(len(word.decode()), 16) - 1 for word in words]
        features = []
        for values, n_bins in (
            (class_bigrams[start:end], 100),
            (buckets, 64),
            (lengths, 16),
        ):
            features += [
                values.count(value) / max(len(values), 1) for value in range(n_bins)
            ]
        for ngrams in (
            list(zip(*(words[offset:] for offset in range(order))))
            for order in (1, 2, 4)
        ):
            features.append((len(ngrams) - len(set(ngrams))) / max(len(ngrams), 1))
        yield np.sqrt([*features, (end - start) / 512])


def brute_force_score(model, text):
    params = model.parameters
    encodings = []
    weights = []
    for passage in brute_force_passages(text):
        encodings.append(
            h := np.tanh(
                (passage - model.center) / model.spread @ params["encoder"]
                + params["encoder_bias"]
            )
        )
        weights.append(
            np.exp(
                np.tanh(h @ params["relevance"])
                / (1 + np.exp(-h @ params["gate"]))
                @ params["energy"]
            )
        )
    logit = (
        np.average(encodings, axis=0, weights=weights) @ params["head"]
        + params["head_bias"][0]
    )
    return 1 / (1 + np.exp(-logit)), len(weights), max(weights) / sum(weights)


def test_features_attention_and_scores_match_brute_force_including_invalid_utf8(spark):
    invalid_utf8_df = spark.sql(
        "SELECT 1L AS doc_id, concat('one ', string(X'80'), ' byte') AS text"
    )
    documents_df = corpus(
        spark,
        [
            (2, make_prose_with_junk_suffix(2)),
            (3, "It's 9; (Go!)"),
            *make_edge_case_documents(900),
        ],
    ).select(*invalid_utf8_df.columns)
    documents_df = documents_df.union(invalid_utf8_df).union(
        make_invalid_utf8_document(spark, "x")
    )
    model = fit_quality_classifier(
        documents_df,
        make_df(spark, LABELS_SCHEMA, [(1, 1), (2, 0)]),
        learning=TrainingConfig(steps=3),
    )
    scored_df = score_quality(documents_df, model).withColumn(
        "text", make_valid_utf8("text")
    )
    for text, *actual in rows(
        scored_df, "text", "score", "n_passages", "top_attention"
    ):
        assert actual == pytest.approx(brute_force_score(model, text), abs=1e-4)
    assert (
        drop_low_quality(documents_df, model, threshold=0).count()
        == documents_df.count()
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(7)
    instances = rng.normal(size=(9, 5))
    bag_sizes = np.array([1, 5, 3])
    labels = np.array([1.0, 0.0, 1.0])
    model = fit_attention(
        instances, bag_sizes, labels, TrainingConfig(hidden=4, attention=3, steps=5)
    )

    def compute_loss(name, delta):
        perturbed_model = replace(
            model, parameters=model.parameters | {name: model.parameters[name] + delta}
        )
        scores = perturbed_model.predict(instances, bag_sizes)[0]
        return -np.mean(labels * np.log(scores) + (1 - labels) * np.log(1 - scores))

    for name, gradient in model.gradients(instances, bag_sizes, labels).items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        assert 2 * (gradient * step).sum() == pytest.approx(
            compute_loss(name, step) - compute_loss(name, -step), rel=1e-4, abs=1e-14
        )


def test_passages_cover_full_text_regardless_of_batching():
    texts = [row[1] or "" for row in make_edge_case_documents(2000)]
    batch_features, counts = extract_passage_features(pa.array(texts))
    assert counts.tolist() == [max(1, -(-len(text.encode()) // 512)) for text in texts]
    assert batch_features.shape == (counts.sum(), NUM_FEATURES)
    assert np.array_equal(
        batch_features,
        np.vstack([extract_passage_features(pa.array([text]))[0] for text in texts]),
    )


def test_attention_identifies_low_quality_passage(spark):
    train_docs = [
        (n, prose(n, 690) if n % 2 else make_prose_with_junk_suffix(n))
        for n in range(160)
    ]
    labels = [(n, n % 2) for n in range(160)] + [
        (1, 1),
        (900, None),
        (901, 7),
        (None, 1),
        (5000, 0),
        (906, 1),
    ]
    train_df = add_conflicting_columns(
        corpus(spark, train_docs + make_edge_case_documents())
    )
    model = fit_quality_classifier(train_df, make_df(spark, LABELS_SCHEMA, labels))

    eval_docs = [
        (n, prose(n, 690) if n % 2 else make_prose_with_junk_suffix(n))
        for n in range(200, 240)
    ]
    eval_df = add_conflicting_columns(
        corpus(spark, eval_docs + make_edge_case_documents())
    )
    scored_df = score_quality(eval_df, model)
    rows_by_id = collect_by_doc_id(scored_df)
    assert scored_df.count() == eval_df.count() and all(
        0 <= row["score"] <= 1 for row in rows_by_id.values()
    )
    assert rows_by_id[900]["score"] == pytest.approx(rows_by_id[901]["score"])
    assert [rows_by_id[doc_id]["score"] >= 0.7 for doc_id, _ in eval_docs] == [
        doc_id % 2 == 1 for doc_id, _ in eval_docs
    ]
    for row in (rows_by_id[doc_id] for doc_id, _ in eval_docs[::2]):
        assert (
            row["top_passage"] == row["n_passages"] - 1
            and row["top_attention"] > 2 / row["n_passages"]
        )

    filtered_df = drop_low_quality(eval_df, model, 0.7)
    assert filtered_df.columns == eval_df.columns
    assert rows(filtered_df, "doc_id") == rows(
        scored_df.filter("score >= 0.7"), "doc_id"
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(spark, monkeypatch):
    samples = []
    monkeypatch.setattr(
        quality_classifier, "fit_attention", lambda *args: samples.append(args)
    )
    documents_df = corpus(
        spark, [(n, prose(n, 300)[:1000]) for n in range(50)] + [(50, "x" * 20_000)]
    )
    labels_df = make_df(spark, LABELS_SCHEMA, [(n, n % 2) for n in range(51)])
    fit_quality_classifier(documents_df, labels_df, max_documents=7, max_bytes=10_000)
    fit_quality_classifier(documents_df, labels_df, max_bytes=10_000)
    fit_quality_classifier(documents_df.repartition(5), labels_df, max_bytes=10_000)
    assert len(samples[0][2]) <= 7 and len(samples[1][2]) == 10
    assert np.array_equal(samples[1][0], samples[2][0])


def test_driver_holds_single_copy_of_sampled_passages(spark, monkeypatch):
    def measure_peak_memory_ratio(instances, *_):
        # tracemalloc does not track memory-mapped buffers, so add 1 for the array itself.
        return 1 + tracemalloc.get_traced_memory()[1] / instances.nbytes

    monkeypatch.setattr(quality_classifier, "fit_attention", measure_peak_memory_ratio)
    documents_df = spark.range(200).select(
        col("id").alias("doc_id"), repeat(lit(prose(1, 100)), 100).alias("text")
    )
    labels_df = documents_df.selectExpr("doc_id", "int(doc_id % 2) AS label")
    # Warm up first so that lazy imports do not count toward peak memory.
    fit_quality_classifier(documents_df, labels_df, max_documents=1)
    tracemalloc.start()
    try:
        assert fit_quality_classifier(documents_df, labels_df) < 1.3
    finally:
        tracemalloc.stop()


def test_scores_default_to_one_half_without_labels(spark):
    model = fit_quality_classifier(corpus(spark, []), make_df(spark, LABELS_SCHEMA, []))
    assert rows(
        score_quality(corpus(spark, [(1, "text"), (2, None)]), model), "score"
    ) == [(0.5,), (0.5,)]
    assert score_quality(corpus(spark, []), model).count() == 0


def test_query_is_accurate_on_held_out_fold_without_label_leakage(
    spark, data_dir, tmp_path
):
    labels_df = load(spark, data_dir, "labels")
    load(spark, data_dir, "documents").write.parquet(f"{tmp_path}/documents.parquet")
    flipped_label = when(in_fold(4, 2), 1 - col("quality")).otherwise(col("quality"))
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    held_out_df = (
        queries.quality_scores(spark, str(tmp_path))
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    assert accuracy(rows(held_out_df, "quality", "predicted")) >= 0.97
