import math
from bisect import bisect_left
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, expr

from shelfmark.llm import queries
from shelfmark.llm.corpus import document_key, load
from shelfmark.llm.mixing import MixtureConfig, mix_sources
from tests.llm.support import (
    add_conflicting_columns,
    corpus,
    make_edge_case_documents,
    prose,
    words,
)
from tests.support import assert_rows, rows

SOURCE_SIZES = {"hot": 400, "middle": 80, None: 30, "rare": 6}


def make_skewed_documents():
    sources = [source for source, size in SOURCE_SIZES.items() for _ in range(size)]
    return [(n, prose(n, 5 + n % 20), "en", source) for n, source in enumerate(sources)]


def check_streams(mixed_df, documents):
    """Check each source's stream against its weight; return the normalized weight entropy and maximum epoch count."""
    streams = defaultdict(list)
    source_tokens = Counter()
    for row in mixed_df.orderBy("token_offset").toArrow().to_pylist():
        streams[row["source"]].append(row)
    for _, text, _, source, *_ in documents:
        source_tokens[source] += len(words(text))
    (exponent,) = {stream[0]["exponent"] for stream in streams.values()}
    total = sum(size**exponent for size in source_tokens.values())
    weights = {source: size**exponent / total for source, size in source_tokens.items()}
    for source, weight in weights.items():
        stream, budget = streams[source], round(weight * source_tokens.total())
        doc_tokens = {
            row[0]: len(words(row[1])) for row in documents if row[3] == source
        }
        end_offsets = [
            row["token_offset"] + doc_tokens[row["doc_id"]] for row in stream
        ]
        assert stream[0]["weight"] == pytest.approx(weight)
        assert [row["token_offset"] for row in stream] == [0, *end_offsets[:-1]]
        assert [row["token_offset"] + row["tokens_taken"] for row in stream] == [
            *end_offsets[:-1],
            budget,
        ]
        assert stream[-1]["token_offset"] < budget <= end_offsets[-1]
        assert all(
            0 <= row["position"] < 1
            and row["epoch"] == row["token_offset"] // source_tokens[source]
            for row in stream
        )
        sample_counts = Counter(row["doc_id"] for row in stream)
        assert {sample_counts[doc_id] for doc_id in doc_tokens} <= {
            budget // source_tokens[source],
            budget // source_tokens[source] + 1,
        }
    entropy = -sum(weight * math.log(weight) for weight in weights.values()) / math.log(
        len(weights)
    )
    return entropy, max(
        weights[source] * source_tokens.total() / size
        for source, size in source_tokens.items()
    )


def test_exponent_meets_target_entropy_regardless_of_partitioning(
    spark, assert_no_python
):
    documents = make_skewed_documents()
    config = MixtureConfig(target_entropy=0.9, max_epochs=100, block_tokens=100)
    mixed_df = mix_sources(add_conflicting_columns(corpus(spark, documents)), config)
    assert check_streams(mixed_df, documents)[0] == pytest.approx(0.9, abs=1e-6)
    assert_no_python(mixed_df)
    rerun_df = mix_sources(corpus(spark, documents[::-1]).repartition(5), config)
    assert rows(rerun_df, "doc_id", "token_offset") == rows(
        mixed_df, "doc_id", "token_offset"
    )
    epoch_rows = [
        rows(
            mixed_df.filter(f"source IS NULL AND epoch = {epoch}"),
            "token_offset",
            "doc_id",
        )
        for epoch in (0, 1)
    ]
    assert [doc_id for _, doc_id in epoch_rows[0]] != [
        doc_id for _, doc_id in epoch_rows[1]
    ]


def test_max_epochs_overrides_target_entropy_without_broadcasts(
    spark, nothing_is_small
):
    documents = make_skewed_documents()
    mixed_df = mix_sources(
        corpus(spark, documents),
        MixtureConfig(target_entropy=1, max_epochs=3, block_tokens=100),
    )
    entropy, epochs = check_streams(mixed_df, documents)
    assert entropy < 0.9 and epochs == pytest.approx(3, abs=1e-6) and epochs <= 3


def test_single_long_document_is_truncated_to_source_budget(spark):
    documents = [(n, prose(n, 100), "en", f"small {n % 3}") for n in range(150)] + [
        (999, "a " * 50_000, "en", "book")
    ]
    mixed_df = mix_sources(corpus(spark, documents))
    check_streams(mixed_df, documents)
    ((weight, tokens_taken),) = rows(
        mixed_df.filter("source = 'book'"), "weight", "tokens_taken"
    )
    assert tokens_taken == round(weight * 65_000) < 50_000


def test_stream_matches_python_reference(spark):
    documents = make_skewed_documents()
    source_tokens = Counter()
    doc_tokens = {doc_id: len(words(text)) for doc_id, text, *_ in documents}
    for doc_id, *_, source in documents:
        source_tokens[source] += doc_tokens[doc_id]

    def compute_weights(exponent):
        return {
            source: size**exponent / sum(n**exponent for n in source_tokens.values())
            for source, size in source_tokens.items()
        }

    def is_entropy_at_most_target(step):
        return -sum(
            weight * math.log(weight)
            for weight in compute_weights(step / 2**30).values()
        ) <= 0.9 * math.log(4)

    # Only the hashes come from Spark.
    exponent = bisect_left(range(2**30), True, key=is_entropy_at_most_target) / 2**30
    hashed_df = corpus(
        spark, [(*row, -(-source_tokens[row[3]] // 100)) for row in documents]
    )
    hashed_df = hashed_df.select(
        "*", document_key().alias("doc"), expr("explode(sequence(0, 19)) AS epoch")
    )
    hashed_df = hashed_df.selectExpr("*", "pmod(xxhash64(doc, 0), n_chars) AS block")
    hashed_df = hashed_df.selectExpr(
        "*",
        "xxhash64(struct(source), block, epoch, 0) AS lot",
        "xxhash64(doc, lot) AS place",
    )
    expected, offsets = [], Counter()
    for epoch, *_, doc_id, source in rows(
        hashed_df, "epoch", "lot", "place", "doc_id", "source"
    ):
        if tokens_taken := min(
            doc_tokens[doc_id],
            round(compute_weights(exponent)[source] * source_tokens.total())
            - offsets[source],
        ):
            expected.append((doc_id, epoch, offsets[source], tokens_taken, exponent))
            offsets[source] += tokens_taken
    mixed_df = mix_sources(
        corpus(spark, documents),
        MixtureConfig(target_entropy=0.9, max_epochs=20, block_tokens=100),
    )
    assert_rows(
        mixed_df.select("doc_id", "epoch", "token_offset", "tokens_taken", "exponent"),
        expected,
    )


def test_proportional_weights_sample_each_row_with_tokens_once(spark):
    documents = make_edge_case_documents()
    mixed_df = mix_sources(corpus(spark, documents), MixtureConfig(target_entropy=0))
    assert_rows(
        mixed_df.select("doc_id", "text"),
        [row[:2] for row in documents if words(row[1])],
    )


def test_custom_budget_and_token_column(spark):
    documents_df = corpus(
        spark,
        [(1, None, "en", "a", 10), (2, None, "en", "a", 10), (3, "x", "en", "a", None)],
    )
    mixed_df = mix_sources(
        documents_df, MixtureConfig(budget_tokens=55), tokens=col("n_chars")
    )
    assert rows(mixed_df, "token_offset", "epoch") == [
        (0, 0),
        (10, 0),
        (20, 1),
        (30, 1),
        (40, 2),
        (50, 2),
    ]
    assert rows(
        mixed_df.filter("tokens_taken < n_tokens"), "token_offset", "tokens_taken"
    ) == [(50, 5)]
    with pytest.raises(ValueError, match="epochs"):
        mix_sources(
            documents_df, MixtureConfig(budget_tokens=81), tokens=col("n_chars")
        )


@pytest.mark.parametrize("documents", [[], [(1, None), (2, " ")]])
def test_corpus_without_tokens_returns_empty_mixture(spark, documents):
    assert mix_sources(corpus(spark, documents)).count() == 0


def test_query_mixes_stored_documents(spark, small_data_dir):
    documents = rows(load(spark, small_data_dir, "documents"))
    entropy, epochs = check_streams(
        queries.source_mixture(spark, small_data_dir), documents
    )
    assert entropy >= 0.95 - 1e-6 or epochs == pytest.approx(4)
