"""Build a training mixture from raw documents in five stages, materializing each before the next one reads it.

Every stage returns an empty DataFrame for empty input. The four filters pass extra input columns through unchanged,
whatever their names, and treat duplicate rows identically, except that near-duplicate removal keeps only one of them.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from shelfmark.llm import queries
from shelfmark.llm.corpus import load
from shelfmark.llm.decontamination import contaminated_ids, drop_contaminated
from shelfmark.llm.jaccard_join import drop_near_duplicates, similarity_classes
from shelfmark.llm.line_dedup import get_original_texts, drop_repeated_lines
from shelfmark.llm.mixing import mix_sources
from shelfmark.llm.quality_classifier import drop_low_quality
from shelfmark.llm.workspace import broadcast_if_small, materialize_result, workspace
from shelfmark.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the labeled documents in ``sf_dir``.

    Null texts are scored as empty. ``docs`` need not be labeled. If ``sf_dir`` has no labels, nothing is dropped.
    """
    return drop_low_quality(
        docs, queries.quality_model(spark, sf_dir), queries.QUALITY_THRESHOLD
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines and drop documents left with no words as a result. Null and blank texts pass through."""
    return drop_repeated_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster of near-duplicates (80% Jaccard similarity on five-word shingles).

    Line deduplication reduces a near-duplicate to the lines that differ, so documents are compared on both their
    current text and their original text in ``sf_dir``. Texts without words are always kept.
    """
    with workspace(spark, "collected") as work:
        clusters = similarity_classes(
            work.store(get_original_texts(docs, load(spark, sf_dir, "documents")))
        )
    return _exclude_documents(
        drop_near_duplicates(docs), clusters.filter("component_id < doc_id")
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item or a passage of one, before or after line deduplication.

    Null and blank texts are kept.
    """
    benchmark = load(spark, sf_dir, "benchmark")
    original_docs = get_original_texts(docs, load(spark, sf_dir, "documents")).filter(
        "shortened"
    )
    return _exclude_documents(
        drop_contaminated(docs, benchmark), contaminated_ids(original_docs, benchmark)
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample non-blank documents by temperature-scaled source weights; return one row per sample with its position.

    Duplicate rows count as separate documents, and the columns that ``mix_sources`` adds replace any of the same name.
    """
    return mix_sources(docs)


def _exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    ids = broadcast_if_small(
        materialize_result(excluded_docs.select("doc_id").distinct(), "dropped-ids"), 32
    )
    return docs.join(ids, docs["doc_id"] == ids["doc_id"], "left_anti")


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the documents in ``sf_dir``. Each stage writes Parquet under ``spark.checkpoint.dir``."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_result(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the mixture")
    options = parser.parse_args()
    run(build_session(), options.data_dir).write.parquet(options.output)


if __name__ == "__main__":
    main()
