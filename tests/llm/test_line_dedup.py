import os
import random

import pytest
from pyspark.sql.functions import col, expr

from shelfmark.llm import line_dedup, queries, workspace
from shelfmark.llm.corpus import load
from shelfmark.llm.line_dedup import dedup_lines
from tests.llm.support import (
    add_conflicting_columns,
    corpus,
    edit_distance,
    edited,
    make_edge_case_documents,
    prose,
    words,
)
from tests.support import assert_rows, rows, make_df

RESULT_COLUMNS = "doc_id", "text", "n_exact_lines", "n_near_lines"


def is_within_edit_distance(left, right, edits):
    if left == right or not edits or abs(len(left) - len(right)) > edits:
        return left == right
    prefix_len = len(os.path.commonprefix([left, right]))
    return any(
        is_within_edit_distance(
            left[prefix_len + a :], right[prefix_len + b :], edits - 1
        )
        for a, b in ((1, 1), (1, 0), (0, 1))
    )


def brute_force_line_dedup(documents, max_edits=1, chars_per_edit=20):
    def is_near_duplicate(left, right):
        edit_budget = (
            min(len(left), len(right)) // chars_per_edit
            if chars_per_edit
            else max_edits
        )
        return is_within_edit_distance(left, right, min(edit_budget, max_edits))

    seen, results = set(), {}
    for doc_id, text in sorted(
        {row[:2] for row in documents}, key=lambda row: (row[0] is None, row[0])
    ):
        kept_lines, n_exact, n_near = [], 0, 0
        for line in (text or "").split("\n"):
            if line in seen:
                n_exact += 1
            elif (
                max_edits
                and words(line)
                and any(is_near_duplicate(line, seen_line) for seen_line in seen)
            ):
                n_near += 1
            else:
                kept_lines.append(line)
            seen |= {line} if words(line) else set()
        results[doc_id, text] = (
            doc_id,
            text and "\n".join(kept_lines),
            n_exact,
            n_near,
        )
    return [results[row[:2]] for row in documents]


def make_near_duplicate_documents():
    """Build documents from short lines over a small alphabet and edited copies of longer lines."""
    rng = random.Random(8)
    lines = ["".join(rng.choices("ab😀 ", k=rng.randrange(9))) for _ in range(300)]
    lines += [
        edited(prose(n % 25, 4 + 3 * (n % 25)), rng.randrange(4), rng)
        for n in range(400)
    ]
    rng.shuffle(lines)
    return [(n, "\n".join(lines[n::70])) for n in rng.sample(range(70), 70)]


def make_reworded_lines(count):
    """Build synthetic variants of a line with one or two words replaced, adding a misspelled copy of every tenth."""
    rng = random.Random(9)
    template = prose(7, 60).split()
    lines = []
    for n in range(count):
        replacements = {
            pos: prose(rng.random(), 1)
            for pos in rng.sample(range(len(template)), 1 + n % 2)
        }
        lines.append(
            " ".join(replacements.get(pos, word) for pos, word in enumerate(template))
        )
        lines += [] if n % 10 else [edited(lines[-1], 2, rng)]
    return list(enumerate(lines))


def test_reference_threshold_check_matches_full_edit_distance():
    lines = ["", "a", "b", "aa", "ab", "ba", "aba", "abb", "bab", "abab"]
    assert all(
        is_within_edit_distance(a, b, k) == (edit_distance(a, b) <= k)
        for a in lines
        for b in lines
        for k in range(4)
    )


@pytest.mark.parametrize("bound", [(0, 20), (1, 0), (1, 20), (2, 20), (3, 20)])
def test_dedup_lines_matches_brute_force(spark, assert_no_python, bound):
    documents = make_near_duplicate_documents() + make_edge_case_documents()
    documents_df = add_conflicting_columns(corpus(spark, documents))
    deduped_df = dedup_lines(documents_df, *bound)
    assert deduped_df.columns == [*documents_df.columns, "n_exact_lines"]
    assert_rows(
        deduped_df.select(*RESULT_COLUMNS), brute_force_line_dedup(documents, *bound)
    )
    assert_no_python(deduped_df)


@pytest.mark.parametrize("max_edits", [2, 3])
def test_larger_edit_thresholds_match_brute_force(spark, assert_no_python, max_edits):
    # The lines and their corrupted copies are synthetic.
    rng = random.Random(max_edits)
    lines = ["".join(rng.choices("abc😀", k=rng.randrange(1, 12))) for _ in range(60)]
    lines += [
        edited(prose(n % 10, 3 + n % 10), rng.randrange(5), rng) for n in range(70)
    ]
    lines = list(dict.fromkeys(lines + ["=" * length for length in (40, 42, 45, 49)]))
    rng.shuffle(lines)
    is_duplicate = [
        any(
            abs(len(line) - len(other)) <= max_edits
            and edit_distance(line, other) <= max_edits
            for other in lines[:n]
        )
        for n, line in enumerate(lines)
    ]
    deduped_df = dedup_lines(
        corpus(spark, list(enumerate(lines))), max_edits, chars_per_edit=0
    )
    assert_rows(
        deduped_df.select(*RESULT_COLUMNS),
        [
            (n, "" if is_duplicate[n] else line, 0, int(is_duplicate[n]))
            for n, line in enumerate(lines)
        ],
    )
    assert_no_python(deduped_df)


def test_finds_matches_after_many_false_positive_candidates(spark):
    # Synthetic cluster of corrupted copies. The first lines share their wider gaps with the later ones.
    rng, base = random.Random(5), prose(3, 30)[:110]

    def make_variant(first, second):
        return base[:20] + first + base[20:80] + second + base[80:]

    def random_digits(length):
        return "".join(rng.choices("0123456789", k=length))

    lines = [make_variant(random_digits(5), random_digits(5)) for _ in range(40)]
    lines += [
        make_variant(random_digits(rng.randrange(5)), random_digits(rng.randrange(5)))
        for _ in range(120)
    ]
    lines += [edited(line, rng.randrange(1, 4), rng) for line in lines[20:]]
    expected = brute_force_line_dedup(list(enumerate(lines)), max_edits=2)
    assert 50 < sum(n_near for *_, n_near in expected) < 200
    assert_rows(
        dedup_lines(corpus(spark, list(enumerate(lines))), max_edits=2).select(
            *RESULT_COLUMNS
        ),
        expected,
    )


@pytest.mark.parametrize("members", [40, 160])
def test_key_count_scales_linearly_with_near_duplicate_cluster_size(
    spark, monkeypatch, members
):
    # Synthetic cluster of corrupted copies. Every pair is at most two edits apart.
    base = prose(4, 60)[:160]
    original_split_gaps = line_dedup._split_gaps
    key_counts = []
    lines = [base] + [
        f"{base[:n]}#{base[n + 1 :]}" for n in range(0, 160, 160 // members)
    ]

    def spy_split_gaps(*args):
        key_counts.append((gaps_df := original_split_gaps(*args)).count())
        return gaps_df

    monkeypatch.setattr(line_dedup, "_split_gaps", spy_split_gaps)
    deduped_df = dedup_lines(corpus(spark, list(enumerate(lines))), max_edits=2)
    assert_rows(
        deduped_df.select(*RESULT_COLUMNS),
        brute_force_line_dedup(list(enumerate(lines)), max_edits=2),
    )
    assert sum(key_counts) <= 24 * len(lines)


def test_intermediate_rows_scale_subquadratically_for_cluster_beyond_edit_threshold(
    spark, monkeypatch
):
    # Synthetic cluster of corrupted copies. Only the last lines, with one typo each, have any matches.
    base = prose(4, 200)[:480]
    original_write_table = workspace.write_table
    row_counts = []

    def spy_write_table(*args):
        row_counts[-1] += (written_df := original_write_table(*args)).count()
        return written_df

    monkeypatch.setattr(workspace, "write_table", spy_write_table)
    for spacing in (16, 4):
        lines = [
            base[:n] + marker + base[n + len(marker) :]
            for marker in ("###", "!")
            for n in range(0, 480, spacing)
        ]
        row_counts.append(0)
        deduped_df = dedup_lines(corpus(spark, list(enumerate(lines))), max_edits=2)
        assert_rows(
            deduped_df.select(*RESULT_COLUMNS),
            brute_force_line_dedup(list(enumerate(lines)), max_edits=2),
        )
    # With 4x the lines, quadratic growth would produce 16x the rows.
    assert row_counts[1] <= 7 * row_counts[0]


@pytest.mark.parametrize("members", [150, 600])
def test_keys_of_reworded_lines_are_pruned_after_first_split(
    spark, monkeypatch, members
):
    lines = make_reworded_lines(members)
    original_split_gaps = line_dedup._split_gaps
    key_counts = []

    def spy_split_gaps(*args):
        key_counts.append((gaps_df := original_split_gaps(*args)).count())
        return gaps_df

    monkeypatch.setattr(line_dedup, "_split_gaps", spy_split_gaps)
    deduped_df = dedup_lines(corpus(spark, lines), max_edits=2)
    assert_rows(
        deduped_df.select(*RESULT_COLUMNS), brute_force_line_dedup(lines, max_edits=2)
    )
    assert sum(key_counts[1:]) <= 6 * len(lines)


@pytest.mark.parametrize(
    "limit", [("_LISTED_ROWS", 0), ("_LISTED_ROWS", 12), ("_PAIRS_PER_ROW", 0)]
)
def test_finds_all_matches_when_keys_exceed_pair_enumeration_limits(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(line_dedup, *limit)
    lines = make_reworded_lines(200)
    assert_rows(
        dedup_lines(corpus(spark, lines), max_edits=2).select(*RESULT_COLUMNS),
        brute_force_line_dedup(lines, max_edits=2),
    )


@pytest.mark.parametrize("edits", [2, 3, 4])
def test_signature_filter_keeps_pairs_with_common_deletion_variant(spark, edits):
    # Synthetic pairs: both lines come from the same text, with characters inserted at the same positions.
    rng = random.Random(edits)
    alphabet = "abcdefgh é😀"
    pairs = []
    for n in range(4000):
        common = rng.choices(alphabet, k=1 + n % 40)
        left, right = list(common), list(common)
        for pos in sorted(rng.choices(range(len(common) + 1), k=edits), reverse=True):
            for side in (left, right):
                side[pos:pos] = rng.choices(alphabet, k=rng.randrange(2))
        pairs.append(("".join(left), "".join(right), len(common)))
    pairs.append((prose(1, 40)[:80], prose(2, 40)[:80], 80 - edits))
    pairs_df = make_df(spark, "one string, other string, size int", pairs)
    for side in ("one", "other"):
        pairs_df = pairs_df.withColumn("line", col(side)).withColumn(
            "signature", line_dedup._qgram_signature()
        )
        pairs_df = pairs_df.withColumn(
            side, expr("struct(signature.*, length(line) - size AS cuts)")
        )
    assert rows(
        pairs_df.filter(f"NOT ({line_dedup._signature_filter_sql(edits)})"), "line"
    ) == [(pairs[-1][1],)]


def test_finds_widely_spaced_edits_when_earliest_lines_have_no_match(
    spark, assert_no_python
):
    # Synthetic corrupted copies. The first lines of each length are many edits away from all the others.
    rng = random.Random(6)
    base = prose(5, 20)[:30] + "=" * 12 + "é😀" + prose(6, 30)[:46]
    lines = [
        f"{'#' * n}{base[7:pos]}%%%%{base[pos + 4 :]}"
        for n in range(3, 12)
        for pos in (44, 75)
    ]
    lines += [f"{base[:40]}{'#' * n}{base[47:75]}%%%%{base[79:]}" for n in range(3, 12)]
    lines += [edited(base, edits, rng, "x=") for edits in (3, 2, 1) for _ in range(90)]
    lines += [edited(line, 2, rng, "x=") for line in lines[27::2]]
    deduped_df = dedup_lines(corpus(spark, list(enumerate(lines))), max_edits=2)
    assert_rows(
        deduped_df.select(*RESULT_COLUMNS),
        brute_force_line_dedup(list(enumerate(lines)), max_edits=2),
    )
    assert_no_python(deduped_df)


@pytest.mark.parametrize("edits", [2, 3, 4])
def test_lines_within_edit_threshold_share_a_segment_key(spark, edits):
    # The lines and their corrupted copies are synthetic.
    rng = random.Random(edits)
    lines = [prose(n, 40)[: 5 + n % 90] for n in range(3000)]
    pairs = [
        (n, text)
        for n, line in enumerate(lines)
        for text in (line, edited(line, edits, rng))
    ]
    lines_df = corpus(spark, pairs).selectExpr(
        "doc_id", "text AS line", "length(text) AS length"
    )
    keys = [
        set(line_keys)
        for _, line_keys in rows(
            lines_df.select("doc_id", line_dedup._segment_keys(edits))
        )
    ]
    assert all(left & right for left, right in zip(keys[::2], keys[1::2]))
    assert not keys[2 * 80] & keys[2 * 170]


@pytest.mark.parametrize("edits", [2, 3, 4])
def test_trimming_common_prefix_and_suffix_preserves_edit_distance(spark, edits):
    rng = random.Random(edits)
    lines = ["".join(rng.choices("aéĩ😀😁", k=rng.randrange(9))) for _ in range(6000)]
    pairs = list(zip(lines, lines[1:]))
    result_df = make_df(spark, "line string, other string", pairs).withColumn(
        "close", line_dedup._is_within_edit_distance(edits)
    )
    assert_rows(result_df, [(*pair, edit_distance(*pair) <= edits) for pair in pairs])


def test_edit_threshold_scales_with_line_length(spark):
    code = '{\n"a": 1\n}\nx = 1\ny = 1\nz = 1'
    short = prose(1, 20)[:25]
    long = prose(2, 20)[:45]
    texts = [
        code,
        short,
        long,
        f"#{short}#",
        f"#{long}#",
        short[:9] + short[10:],
        long[:40],
        long[:39],
    ]
    deduped_df = dedup_lines(corpus(spark, list(enumerate(texts))), max_edits=2)
    assert rows(deduped_df, "doc_id", "text") == list(
        enumerate([*texts[:4], "", "", long[:40], ""])
    )


def test_get_original_texts_matches_documents_to_source_rows(spark):
    original_df = corpus(
        spark,
        [(1, "a\nb\nc"), (2, "d"), (3, "e"), (4, "gone"), (5, None), (1, "other")],
    )
    documents_df = add_conflicting_columns(
        corpus(
            spark,
            [
                (1, "a\nc"),
                (1, "a\nc"),
                (2, "d"),
                (3, "rewritten"),
                (5, None),
                (6, "new"),
            ],
        )
    )
    assert rows(line_dedup.get_original_texts(documents_df, original_df)) == [
        (1, "a\nb\nc", True),
        (2, "d", False),
    ]


def test_detects_edit_at_any_position_in_very_long_lines(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "GAP_FAN_OUT", 64)
    long = prose(1, 30_000)
    repeated_chars = "=" * 150_000
    middle = len(long) // 2
    variants = [
        long[1:],
        long + "!",
        long[:middle] + "#" + long[middle + 1 :],
        repeated_chars + "=",
        "#" + long + "#",
    ]
    deduped_df = dedup_lines(
        corpus(spark, list(enumerate([long, repeated_chars, *variants])))
    )
    assert rows(deduped_df, "doc_id", "n_near_lines") == list(
        enumerate([0, 0, 1, 1, 1, 1, 0])
    )


def test_different_texts_with_same_id_are_separate_documents(spark):
    deduped_df = dedup_lines(
        corpus(spark, [(1, "first line\nshared"), (1, "shared\nsecond line")]),
        max_edits=0,
    )
    lines = [line for (text,) in rows(deduped_df, "text") for line in text.split("\n")]
    assert sorted(lines) == ["first line", "second line", "shared"]


def test_handles_empty_input_and_rejects_negative_max_edits(spark):
    assert dedup_lines(corpus(spark, [])).count() == 0
    assert dedup_lines(corpus(spark, []), max_edits=2).count() == 0
    with pytest.raises(ValueError):
        dedup_lines(corpus(spark, []), max_edits=-1)


def test_query_deduplicates_lines_in_stored_documents(spark, small_data_dir):
    deduped_df = queries.deduplicated_lines(spark, small_data_dir)
    expected = brute_force_line_dedup(
        rows(load(spark, small_data_dir, "documents")), max_edits=2
    )
    assert_rows(
        deduped_df.select(*RESULT_COLUMNS, "n_chars"),
        [(*row, len(row[1])) for row in expected],
    )
