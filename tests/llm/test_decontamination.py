"""Tests for benchmark leak detection. All benchmark items and their perturbations are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from shelfmark.llm import decontamination, passage_filter, qgram_filter, queries
from shelfmark.llm.corpus import SCHEMAS, load
from shelfmark.llm.decontamination import drop_contaminated, find_leaks
from shelfmark.llm.passage_filter import PassageIndex, Spans
from shelfmark.llm.qgram_filter import PatternIndex, fold, normalization_table
from tests.llm.support import (
    collect_by_doc_id,
    add_conflicting_columns,
    corpus,
    edit_distance,
    edited,
    make_edge_case_documents,
    prose,
    make_invalid_utf8_document,
)
from tests.support import rows, make_df


@pytest.mark.parametrize(("q", "hits_at_once"), [(2, 1 << 20), (3, 50), (5, 1 << 20)])
def test_qgram_filter_matches_brute_force_alignment(monkeypatch, q, hits_at_once):
    monkeypatch.setattr(qgram_filter, "MAX_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(q)
    norm_table = normalization_table()

    def random_text(length_limit):
        return "".join(rng.choices("abcé", k=rng.randrange(length_limit)))

    patterns = [random_text(50) + "abcéabcéba" for _ in range(12)] + ["a" * 24]
    variants = [
        edited(rng.choice(patterns), rng.randrange(8), rng, "abc") for _ in range(90)
    ]
    texts = [random_text(15) + variant + random_text(15) for variant in variants]
    texts += ["", "a" * 70]
    items = fold(pa.array(patterns), norm_table)
    lengths = np.diff(items.bounds)
    max_edits = np.minimum(lengths // 7, lengths // q - 1)
    matches = PatternIndex(
        items.codes, items.bounds[:-1], lengths, max_edits, q
    ).search(fold(pa.array(texts), norm_table))

    actual = {}
    for text_idx, pattern_idx, edits, start, end in zip(*matches):
        assert edit_distance(patterns[pattern_idx], texts[text_idx][start:end]) <= edits
        actual[text_idx, pattern_idx] = min(
            edits, actual.get((text_idx, pattern_idx), edits)
        )
    distances = {
        (t, p): edit_distance(patterns[p], texts[t], True)
        for t in range(len(texts))
        for p in range(13)
    }
    assert actual == {
        pair: edits for pair, edits in distances.items() if edits <= max_edits[pair[1]]
    }


@pytest.mark.parametrize(("q", "at_once"), [(2, 1 << 20), (3, 20), (5, 3)])
def test_sliding_window_matches_brute_force_passage_alignment(monkeypatch, q, at_once):
    monkeypatch.setattr(qgram_filter, "MAX_HITS_AT_ONCE", at_once)
    monkeypatch.setattr(passage_filter, "MAX_PASSAGES_AT_ONCE", 10 * at_once)
    rng = random.Random(q)
    norm_table = normalization_table()

    def random_text(length):
        return "".join(rng.choices("abcé", k=length))

    patterns = [random_text(40), random_text(40), "ab" * 20]
    concatenated = "".join(patterns)
    excerpts = [
        concatenated[pos : pos + rng.randrange(14, 26)] for pos in range(0, 105, 2)
    ]
    texts = [
        random_text(i % 5) + edited(excerpt, i % 4, rng, "abc") + random_text(i % 3)
        for i, excerpt in enumerate(excerpts)
    ] + [""]
    passages = [
        (pos, size, size // 7)
        for pos in range(120)
        for size in [16 + pos % 7]
        if pos % 40 + size <= 40
    ]
    pattern_spans = Spans(np.arange(3) * 40, np.full(3, 40), np.zeros(3, np.int64))
    index = PassageIndex(
        fold(pa.array(patterns), norm_table).codes,
        pattern_spans,
        Spans(*np.array(passages).T),
        q,
    )
    matches = index.search(fold(pa.array(texts), norm_table))
    assert set(zip(matches.text, matches.pattern)) == {
        (i, pos // 40)
        for i, text in enumerate(texts)
        for pos, size, max_edits in passages
        if edit_distance(concatenated[pos : pos + size], text, True) <= max_edits
    }


def test_detects_passages_at_every_offset(spark):
    item = prose("quoted", 80)
    unspaced = prose("unspaced", 80).replace(" ", "")
    words, rng = item.split(), random.Random(2)
    excerpts = [
        " ".join(words[pos : pos + size])
        for size in (13, 20)
        for pos in range(len(words) - size + 1)
    ]
    excerpts += [
        text[pos : pos + n]
        for text in (item, unspaced)
        for n in (128, 150)
        for pos in range(len(text) - n + 1)
    ]
    perturbed = [
        edited(excerpt, min(len(excerpt), 128) // 16, rng) for excerpt in excerpts
    ]
    too_short = [" ".join(words[pos : pos + 8]) for pos in range(len(words) - 7)]
    texts = [
        f"0{'0' * (n % 29)}{excerpt}{'0' * (n % 17)}"
        for n, excerpt in enumerate(excerpts + perturbed + too_short)
    ]
    benchmark = make_df(spark, SCHEMAS["benchmark"], [(1, item), (2, unspaced)])
    rows_by_id = collect_by_doc_id(
        find_leaks(corpus(spark, list(enumerate(texts))), benchmark)
    )
    assert {n for n, row in rows_by_id.items() if row["contaminated"]} == set(
        range(2 * len(excerpts))
    )
    for n, excerpt in enumerate(excerpts):
        leak = {
            "item_id": 1 if excerpt in item else 2,
            "start": 1 + n % 29,
            "end": 1 + n % 29 + len(excerpt),
            "edits": 0,
        }
        assert rows_by_id[n]["leaks"] == [leak]


@pytest.mark.parametrize("blocks_per_scan", [1, decontamination.BLOCKS_PER_SCAN])
def test_detects_edited_reformatted_and_partial_leaks_across_blocks(
    spark, monkeypatch, blocks_per_scan
):
    search_calls = []
    original_search = decontamination._search
    monkeypatch.setattr(
        decontamination,
        "_search",
        lambda *args: search_calls.append(args) or original_search(*args),
    )
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 100)
    monkeypatch.setattr(decontamination, "BLOCKS_PER_SCAN", blocks_per_scan)
    first_item = prose("first", 40)
    second_item = prose("second", 60)
    long_item = prose("long item", 600)
    items = [
        (1, first_item),
        (1, first_item),
        (2, second_item),
        (None, long_item),
        (4, None),
        (5, " .. "),
        (6, "no such"),
    ]
    contaminated_rows = [
        (1, f"😀 Intro: {first_item}. Outro"),
        (2, first_item.upper().replace(" ", " ,\n")),
        (
            3,
            prose(3, 50_000)
            + " "
            + edited(second_item, len(second_item) // 11, random.Random(1)),
        ),
        (4, f"{prose(4, 30)} {long_item[1000:1200]} {prose(5, 30)}"),
        (5, f"{second_item} {first_item}"),
        (5, f"{second_item} {first_item}"),
    ]
    clean_rows = [
        (10, first_item[:60]),
        (11, " ".join(sorted(second_item.split()))),
        *make_edge_case_documents(),
    ]
    documents = add_conflicting_columns(corpus(spark, contaminated_rows + clean_rows))
    benchmark = add_conflicting_columns(make_df(spark, SCHEMAS["benchmark"], items))
    result_df = find_leaks(documents, benchmark)
    rows_by_id = collect_by_doc_id(result_df)
    assert result_df.count() == len(contaminated_rows + clean_rows) and (
        len(search_calls) == 1
    ) == (blocks_per_scan > 1)
    assert rows_by_id[1]["leaks"] == [
        {"item_id": 1, "start": 9, "end": 9 + len(first_item), "edits": 0}
    ]
    leaked_ids = {
        doc_id: [leak["item_id"] for leak in row["leaks"]]
        for doc_id, row in rows_by_id.items()
        if row["contaminated"]
    }
    assert leaked_ids == {1: [1], 2: [1], 3: [2], 4: [None], 5: [1, 2]}

    clean_df = drop_contaminated(documents, benchmark)
    assert clean_df.columns == documents.columns
    assert rows(clean_df, "doc_id") == rows(corpus(spark, clean_rows), "doc_id")


def test_matches_full_items_of_any_length(spark):
    long_item = prose("long question", 1500)[:5000].strip()
    items = ["What is 17 * 23 + 5?", "中国的首都是哪里？北京", "Ж", "7 x 8", long_item]
    texts = [
        "Quiz: what is 17*23+5",
        "请问中国的首都是哪里? 北京。",
        "aжa",
        "17 X 88",
        edited(long_item, 200, random.Random(3)),
    ]
    documents = corpus(
        spark, list(enumerate([*texts, "What is 17 * 23 + 6?", "7 x", " 8"]))
    ).select("doc_id", "text")
    documents = documents.union(
        make_invalid_utf8_document(spark, "7 x 8").withColumn("doc_id", lit(8))
    ).coalesce(1)
    rows_by_id = collect_by_doc_id(
        find_leaks(documents, make_df(spark, SCHEMAS["benchmark"], enumerate(items)))
    )
    leaked_ids = [
        [leak["item_id"] for leak in rows_by_id[doc_id]["leaks"]] for doc_id in range(9)
    ]
    assert leaked_ids == [[0], [1], [2], [3], [4], [], [], [], [3]]
    assert rows_by_id[3]["leaks"] == [{"item_id": 3, "start": 1, "end": 6, "edits": 0}]
    (full_match,) = rows_by_id[4]["leaks"]
    assert (full_match["start"], full_match["end"]) == (
        0,
        len(texts[4]),
    ) and 150 < full_match["edits"] <= 200


@pytest.mark.parametrize("items", [[], [(1, " ?! "), (2, None), (3, "")]])
def test_benchmark_without_valid_items_has_no_leaks(spark, items):
    benchmark = make_df(spark, SCHEMAS["benchmark"], items)
    result_df = find_leaks(corpus(spark, [(1, "a short text"), (2, None)]), benchmark)
    assert rows(result_df) == [(1, False, []), (2, False, [])]


def test_empty_corpus_has_no_leaks(spark):
    assert (
        find_leaks(
            corpus(spark, []), make_df(spark, SCHEMAS["benchmark"], [(1, prose(1, 30))])
        ).count()
        == 0
    )


def test_benchmark_leaks_query_flags_documents_containing_an_item(spark, data_dir):
    items = [text for _, text in rows(load(spark, data_dir, "benchmark"))]
    documents = rows(load(spark, data_dir, "documents"), "doc_id", "text")
    expected_ids = {
        doc_id for doc_id, text in documents if any(item in text for item in items)
    }
    flagged_ids = {
        doc_id
        for (doc_id,) in rows(
            queries.benchmark_leaks(spark, data_dir).filter("contaminated"), "doc_id"
        )
    }
    assert (
        expected_ids
        and expected_ids <= flagged_ids
        and len(flagged_ids - expected_ids) <= len(expected_ids) // 5
    )
