"""Tests for the corpus pipeline. The injected low-quality texts, duplicates and benchmark leaks are synthetic."""

import corpus_pipeline
from shelfmark.llm.corpus import SCHEMAS, load
from shelfmark.llm.workspace import materialize_result
from tests.llm.support import (
    add_conflicting_columns,
    corpus,
    make_edge_case_documents,
    prose,
    make_invalid_utf8_document,
    words,
)
from tests.support import rows, make_df


def write_tables(spark, output_dir, **tables):
    for name, records in tables.items():
        make_df(spark, SCHEMAS[name], records).write.parquet(
            f"{output_dir}/{name}.parquet"
        )


def test_each_stage_drops_targeted_documents_and_keeps_clean_ones(spark, tmp_path):
    benchmark_text = prose("item", 40)
    footer = prose("footer", 60)
    clean_docs = [
        (n, prose(n, 150) + f"\n{footer}" * (n % 2), "en", "web" if n % 5 else "books")
        for n in range(80)
    ]
    junk_docs = [
        (n, prose(n, 150).upper().replace(" ", "!! "), "en", "web")
        for n in range(100, 140)
    ]
    expected_drops = {
        "quality_classifier": junk_docs,
        "line_dedup": [
            (200, clean_docs[0][1], "en", "web"),
            (201, clean_docs[2][1] + ".", "en", "web"),
        ],
        "ngram_jaccard_join": [(202, clean_docs[4][1] + " na pe ri", "en", "web")],
        "benchmark_decontamination": [
            (203, f"{prose(203, 90)} {benchmark_text}", "en", "web")
        ],
    }
    labels = [(row[0], 1) for row in clean_docs] + [(row[0], 0) for row in junk_docs]
    write_tables(
        spark,
        tmp_path,
        documents=clean_docs + junk_docs,
        labels=labels,
        benchmark=[(1, benchmark_text)],
    )
    documents_df = add_conflicting_columns(
        corpus(
            spark,
            clean_docs
            + make_edge_case_documents(5000)
            + [row for stage_rows in expected_drops.values() for row in stage_rows],
        )
    )
    columns = documents_df.columns
    expected_ids = {row[0] for row in clean_docs} | {
        row[0] for stage_rows in expected_drops.values() for row in stage_rows
    }

    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        stage(spark, documents_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        documents_df = spark.read.parquet(f"{tmp_path}/{name}")
        expected_ids -= {row[0] for row in expected_drops[name]}
        assert documents_df.columns == columns
        assert {
            doc_id
            for (doc_id,) in rows(
                documents_df.filter("doc_id BETWEEN 0 AND 899"), "doc_id"
            )
        } == expected_ids, name

    texts = rows(documents_df, "doc_id", "text")
    assert [doc_id for doc_id, text in texts if footer in (text or "")] == [1]
    sampled_tokens = dict(
        rows(
            mix_stage(spark, documents_df, str(tmp_path))
            .groupBy("source")
            .sum("tokens_taken")
        )
    )
    assert sampled_tokens["books"] > 2 * 16 * 150 and sum(
        sampled_tokens.values()
    ) == sum(len(words(text)) for _, text in texts)


def test_detects_leaks_and_near_duplicates_after_line_dedup_and_tolerates_invalid_utf8(
    spark, tmp_path
):
    benchmark_lines = [prose(f"item {n}", 9) for n in range(3)]
    page = "\n".join(prose(f"line {n}", 30) for n in range(20))
    texts = [
        f"{prose(1, 50)}\n{benchmark_lines[1]}",
        "\n".join([prose(2, 50), *benchmark_lines]),
        page,
        f"{page}\n{prose(3, 10)}",
    ]
    write_tables(
        spark,
        tmp_path,
        documents=enumerate(texts, 2),
        labels=[(2, 1)],
        benchmark=[(1, "\n".join(benchmark_lines))],
    )
    documents_df = load(spark, str(tmp_path), "documents").unionByName(
        make_invalid_utf8_document(spark, " ba ke"), allowMissingColumns=True
    )
    for name, stage in corpus_pipeline.STAGES:
        documents_df = materialize_result(
            stage(spark, documents_df, str(tmp_path)), name
        )
    assert set(rows(documents_df, "doc_id")) - {(1,)} == {(2,), (4,)}


def test_quality_stage_filters_new_documents_with_model_trained_on_stored_documents(
    spark, tmp_path
):
    def make_text(seed, is_clean):
        return (
            prose(seed, 150)
            if is_clean
            else prose(seed, 150).upper().replace(" ", "!! ")
        )

    labels = [(n, n % 2) for n in range(80)]
    write_tables(
        spark,
        tmp_path,
        documents=[(n, make_text(n, is_clean)) for n, is_clean in labels],
        labels=labels,
    )
    documents_df = corpus(spark, [(n, make_text(n, n % 2)) for n in range(500, 510)])
    filtered_df = corpus_pipeline.filter_quality(spark, documents_df, str(tmp_path))
    assert rows(filtered_df, "doc_id") == [(n,) for n in range(501, 510, 2)]


def test_quality_stage_keeps_all_documents_when_labels_are_empty(
    spark, tmp_path, caplog
):
    write_tables(spark, tmp_path, documents=[], labels=[])
    documents_df = corpus(spark, [(1, prose(1, 150)), (2, None)])
    assert rows(
        corpus_pipeline.filter_quality(spark, documents_df, str(tmp_path)), "doc_id"
    ) == [(1,), (2,)]
    assert "no labelled document" in caplog.text


def test_empty_tables_pass_through_every_stage(spark, tmp_path):
    write_tables(spark, tmp_path, documents=[], labels=[], benchmark=[])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
