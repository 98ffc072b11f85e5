import os
import random

import pytest
import sentencepiece
from pyspark.sql.functions import lit, lower
from tokenizers import Tokenizer

from shelfmark.llm import queries
from shelfmark.llm.corpus import load
from shelfmark.llm.token_counts import count_tokens
from tests.llm.support import add_conflicting_columns, corpus, make_edge_case_documents
from tests.support import assert_rows, rows


def get_tokenizer_path(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def make_reference_token_counter(path):
    if path.endswith(".model"):
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda text: len(processor.encode(text))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_counts_match_reference_tokenizer_on_edge_cases(spark, tmp_path, name):
    rng = random.Random(1)
    fragments = [*"  \n\ta7éж\u00a0\u2003😀.", "  ", "The", "'s", "<|endoftext|>"]
    random_documents = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(14)))) for n in range(800)
    ]
    documents = make_edge_case_documents() + random_documents
    token_counter = make_reference_token_counter(get_tokenizer_path(name))
    result_df = count_tokens(
        add_conflicting_columns(corpus(spark, documents)),
        get_tokenizer_path(name),
        str(tmp_path / "cache"),
    )
    assert_rows(
        result_df,
        [
            (row[0], len((row[1] or "").encode()), token_counter(row[1] or ""), False)
            for row in documents
        ],
    )


def test_cache_appends_only_distinct_misses_and_isolates_tokenizers(spark, tmp_path):
    cache_path = str(tmp_path / "cache")
    count_tokens(
        corpus(spark, [(1, "same text"), (2, "same text"), (3, None), (4, "")]),
        get_tokenizer_path(),
        cache_path,
    )
    assert spark.read.parquet(cache_path).count() == 2

    second_batch_df = corpus(spark, [(5, "SAME TEXT"), (6, "new"), (6, "newer")])
    result_df = count_tokens(
        second_batch_df, get_tokenizer_path(), cache_path, normalize=lower
    )
    assert rows(result_df, "doc_id", "n_bytes", "cached") == [
        (5, 9, True),
        (6, 3, False),
        (6, 5, False),
    ]
    assert spark.read.parquet(cache_path).count() == 4

    other_tokenizer_df = count_tokens(
        corpus(spark, [(7, "new")]),
        get_tokenizer_path("piece_bpe_32k.model"),
        cache_path,
    )
    assert rows(other_tokenizer_df, "cached") == [(False,)]


def test_cache_hit_skips_encoding_and_tolerates_duplicate_entries(spark, tmp_path):
    documents_df = corpus(spark, [(1, "some text")])
    cache_path = str(tmp_path / "first")
    altered_cache_path = str(tmp_path / "altered")
    count_tokens(documents_df, get_tokenizer_path(), cache_path)
    entries_df = spark.read.parquet(cache_path).withColumn(
        "n_tokens", lit(99).cast("bigint")
    )
    entries_df.union(entries_df).write.partitionBy("tokenizer_digest").parquet(
        altered_cache_path
    )
    assert rows(
        count_tokens(documents_df, get_tokenizer_path(), altered_cache_path)
    ) == [(1, 9, 99, True)]


def test_empty_input_does_not_write_cache(spark, tmp_path):
    assert (
        count_tokens(
            corpus(spark, []), get_tokenizer_path(), str(tmp_path / "cache")
        ).count()
        == 0
    )
    assert not (tmp_path / "cache").exists()
    with pytest.raises(ValueError, match="neither"):
        count_tokens(
            corpus(spark, []),
            get_tokenizer_path("byte_bpe_50k.tiktoken"),
            str(tmp_path / "cache"),
        )


def test_token_counts_query_covers_all_stored_documents(spark, data_dir):
    token_counter = make_reference_token_counter(get_tokenizer_path())
    documents = rows(load(spark, data_dir, "documents"), "doc_id", "text")
    expected_counts = [
        (doc_id, len(text.encode()), token_counter(text)) for doc_id, text in documents
    ]
    assert_rows(
        queries.token_counts(spark, data_dir),
        [(*row, row[2] > 1024) for row in expected_counts],
    )
