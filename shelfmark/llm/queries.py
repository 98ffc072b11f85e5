"""Queries that run each corpus operator with its production settings, given a Spark session and a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    col,
    concat_ws,
    lit,
    sha2,
    size,
    transform,
)

from shelfmark.llm import (
    decontamination,
    jaccard_join,
    kneser_ney,
    quality_classifier,
    secret_scan,
)
from shelfmark.llm.chat_template import DEFAULT_TEMPLATE, loss_text
from shelfmark.llm.corpus import in_fold, load
from shelfmark.llm.gated_attention import AttentionModel
from shelfmark.llm.line_dedup import dedup_lines
from shelfmark.llm.mixing import mix_sources
from shelfmark.llm.ngram_counts import count_ngrams
from shelfmark.llm.quality_rules import apply_quality_rules
from shelfmark.llm.reply_trees import format_best_paths, link_turns
from shelfmark.llm.shingle_sets import SimilarityConfig
from shelfmark.llm.token_counts import count_tokens
from shelfmark.sources.storage import new_scratch_path

CONTEXT_TOKENS = 1024
QUALITY_THRESHOLD = 0.7


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and byte-level BPE tokens per document and flag those over the context limit. Uses a cold cache."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    counts = count_tokens(
        load(spark, data_dir, "documents"),
        tokenizer_path,
        new_scratch_path(spark, "token-cache"),
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format transcripts, then hash the turns and the loss-span text extracted from the formatted output."""
    formatted = col("formatted")
    chats = format_best_paths(link_turns(turns)).withColumns(
        {
            "turns": DEFAULT_TEMPLATE.parse(formatted),
            "loss": loss_text(formatted, col("loss_spans")),
        }
    )
    return chats.selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        r"sha2(array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), ''), 256) AS turns_sha256",
        "bigint(length(loss)) AS loss_chars",
        "sha2(loss, 256) AS loss_sha256",
        "bigint(length(formatted)) AS formatted_chars",
        "formatted",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a trigram model trained on 90% of them; ``held_out`` flags the other 10%."""
    documents = load(spark, data_dir, "documents").select(
        "doc_id", in_fold(10, 0).alias("held_out"), "text"
    )
    model = count_ngrams(
        documents.filter("NOT held_out"),
        new_scratch_path(spark, "language-model"),
        order=3,
    )
    train_tokens = lit(model.vocabulary.total).cast("bigint").alias("train_tokens")
    scores = kneser_ney.score_documents(documents, model)
    return scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingle sets have a Jaccard similarity of at least 85%."""
    return jaccard_join.similarity_classes(
        load(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=4, percent=85),
    )


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document against two base rules and detect outliers within each language and source."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    results = apply_quality_rules(load(spark, data_dir, "documents"))
    return results.select("doc_id", *count_columns, "base_failed", "kept", "distance")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document and list the leaks as ``item_id:start:end:edits``."""
    results = decontamination.find_leaks(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )
    leaks = _format_structs(col("leaks"), "item_id", "start", "end", "edits").alias(
        "leaks"
    )
    return results.select(
        "doc_id", "contaminated", size("leaks").cast("bigint").alias("n_items"), leaks
    )


def quality_model(spark: SparkSession, data_dir: str) -> AttentionModel:
    """Train the quality classifier on the labelled documents in ``data_dir``, excluding the 25% holdout set."""
    labels = (
        load(spark, data_dir, "labels")
        .filter(~_quality_held_out())
        .selectExpr("doc_id", "quality AS label")
    )
    return quality_classifier.fit_quality_classifier(
        load(spark, data_dir, "documents"), labels
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality; ``held_out`` flags the 25% whose labels were excluded from training."""
    scores = quality_classifier.score_quality(
        load(spark, data_dir, "documents"), quality_model(spark, data_dir)
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    attention_columns = "n_passages", "top_passage", "top_attention"
    return scores.select(
        "doc_id",
        _quality_held_out().alias("held_out"),
        "score",
        predicted,
        *attention_columns,
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line, allowing one edit for 20+ characters and two edits for 40+."""
    return dedup_lines(load(spark, data_dir, "documents"), max_edits=2)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a hash of the pattern-only matches."""
    documents = load(spark, data_dir, "documents")
    scanned = secret_scan.scan_secrets(documents, secret_scan.word_ranks(documents))

    def count_secrets(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    pattern_matches = F.filter("secrets", lambda span: span["kind"] != "credential")
    return scanned.select(
        "doc_id",
        *map(count_secrets, ("assign", "access", "hex")),
        sha2(_format_structs(pattern_matches, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_structs(col("secrets"), "kind", "start", "end").alias("spans"),
        count_secrets("credential"),
        array_max("secrets.log10_guesses").alias("max_log10_guesses"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus so that no source dominates, targeting the same total word count."""
    return mix_sources(load(spark, data_dir, "documents"))


def _quality_held_out() -> Column:
    return in_fold(4, 2)


def _format_structs(structs: Column, *fields: str) -> Column:
    return array_join(
        transform(
            structs, lambda item: concat_ws(":", *(item[name] for name in fields))
        ),
        ",",
    )
