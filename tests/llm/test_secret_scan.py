"""Tests for secret scanning. All passwords, keys and tokens are synthetic test data."""

import hashlib
import math
import random
import re
from functools import cache
from itertools import groupby, pairwise

import pytest
from pyspark.sql.functions import (
    explode,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
)

from shelfmark.llm import queries, workspace
from shelfmark.llm.corpus import load
from shelfmark.llm.guess_cost import COMMON_WORDS, GuessCostEstimator, character_cost
from shelfmark.llm.secret_scan import _CREDENTIAL_PATTERN, scan_secrets, word_ranks
from tests.llm.support import (
    collect_by_doc_id,
    add_conflicting_columns,
    corpus,
    make_edge_case_documents,
    make_invalid_utf8_document,
)
from tests.support import assert_rows, rows, make_df

SECRET_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]


def find_pattern_matches(text):
    spans = [
        (*match.span(), priority, kind)
        for priority, (kind, pattern, group, min_length) in enumerate(SECRET_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [
        (kind, start, end)
        for start, end, _, kind in sorted(spans, key=lambda span: (span[0], span[2]))
    ]


@pytest.mark.parametrize(
    ("value", "kinds"),
    [
        ("P@ssw0rd", ["word"]),
        ("1987-06-24", ["date"]),
        ("xq7xq7xq7xq7", ["repeat"]),
        ("zxcvbnm,./", ["walk"]),
        ("k9#Tz", ["brute"]),
        ("Marmalade24061987poiuytzzzzzzzz", ["word", "date", "walk", "repeat"]),
        ("adminnnnnnnnnn", ["word", "repeat"]),
        ("", []),
    ],
)
def test_segments_values_by_pattern(value, kinds):
    assert [
        segment.kind
        for segment in GuessCostEstimator({"marmalade": 1}).segment(value)[1]
    ] == kinds


WORD_RANKS = {
    word: rank for rank, word in enumerate([*COMMON_WORDS, "ass", "word", "nana"], 1)
}
KEYBOARD_ROWS = ["1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./"]


def estimate_segment_guesses(segment):
    """Yield the estimated guess count for each way of matching ``segment`` as a single pattern."""
    yield 10 ** sum(map(character_cost, segment))
    for word in (
        segment.lower(),
        segment.lower().translate(str.maketrans("013457@$", "oieastas")),
    ):
        case_bits = (
            1
            if segment.istitle() or segment.isupper()
            else sum(map(str.isupper, segment))
        )
        yield WORD_RANKS.get(word, math.inf) * 2 ** (
            case_bits + sum(a != b for a, b in zip(word, segment.lower()))
        )
    if repeat := re.fullmatch(r"(.+?)\1+", segment):
        yield 10 ** cheapest(repeat[1]) * len(segment) / len(repeat[1])
    day = "(0[1-9]|[12][0-9]|3[01])"
    month = "(0[1-9]|1[0-2])"
    year = "(19|20)?[0-9][0-9]"
    if re.fullmatch(f"{year}{month}{day}|({day}{month}|{month}{day}){year}", segment):
        yield 3 * 366 * 200
    if re.fullmatch("(19|20)[0-9][0-9]", segment):
        yield 200
    keys = [
        complex(row.index(key), n)
        for key in segment.lower()
        for n, row in enumerate(KEYBOARD_ROWS)
        if key in row
    ]
    steps = [current - previous for previous, current in pairwise(keys)]
    if len(keys) == len(segment) >= 3 and set(steps) <= {
        1,
        -1,
        1j,
        -1j,
        1 - 1j,
        1j - 1,
    }:
        yield 45 * len(segment) * 6 ** len(list(groupby(steps)))


@cache
def cheapest(value):
    split_costs = (
        cheapest(value[:i]) + math.log10(5 * min(estimate_segment_guesses(value[i:])))
        for i in range(1, len(value))
    )
    return min([math.log10(min(estimate_segment_guesses(value))), *split_costs])


def test_segmentation_minimizes_guess_cost():
    rng = random.Random(9)
    estimator = GuessCostEstimator({"ass": 1, "word": 2, "nana": 3})
    fragments = [
        "pass",
        "W0rd",
        "admin",
        "asd",
        "fgtre",
        "ws",
        "19",
        "99",
        "0101",
        "a",
        "n",
        "na",
        "s",
        "Q",
        "é",
    ]
    for _ in range(400):
        value = "".join(
            fragment * rng.choice([1, 1, 1, 2, 5])
            for fragment in rng.choices(fragments, k=3)
        )
        value = (value * rng.choice([1, 1, 3]))[rng.randrange(2) : 45]
        cost, segments = estimator.segment(value)
        assert cost == pytest.approx(cheapest(value)), value
        assert (
            "".join(value[segment.start : segment.end] for segment in segments) == value
        )


@pytest.mark.parametrize(("period", "count"), [(1, 20_000), (24, 4), (25, 4), (150, 4)])
def test_repeat_cost_is_unit_cost_plus_log_count(period, count):
    unit = "".join(random.Random(period).choices("AJqz4!%", k=period))
    assert GuessCostEstimator().segment(unit * count)[0] == pytest.approx(
        GuessCostEstimator().segment(unit)[0] + math.log10(count)
    )


def test_pattern_spans_match_brute_force_on_edge_cases(spark):
    rng = random.Random(10)
    fragments = [
        "ToKen",
        "api_key",
        "ſecret",
        "passwd",
        " ",
        "=",
        ":",
        '"',
        "AKIA",
        "A1B2C3D",
        "0a1b2c3d",
        "😀",
        "\n",
        "=",
    ]
    documents = [
        (n, "".join(rng.choices(fragments, k=40))) for n in range(800)
    ] + make_edge_case_documents()
    input_df = add_conflicting_columns(corpus(spark, documents))
    result_df = scan_secrets(input_df)
    assert result_df.columns == input_df.columns and result_df.count() == len(documents)
    seen_kinds = set()
    for row in collect_by_doc_id(result_df).values():
        spans = [
            (span["kind"], span["start"], span["end"])
            for span in row["secrets"]
            if span["kind"] != "credential"
        ]
        assert spans == find_pattern_matches(row["text"])
        seen_kinds |= {kind for kind, *_ in spans}
    assert seen_kinds == {"assign", "access", "hex"}


def test_assignment_span_includes_name_but_min_length_applies_to_value(spark):
    texts = [
        "😀 token = '0a1b2c3d4e5f6a7b'",
        "password=xxxxxxxxxxx",
        "password=xxxxxxxxxxxx",
    ]
    result_df = scan_secrets(corpus(spark, list(enumerate(texts))))
    assert rows(
        result_df, "doc_id", "secrets.kind", "secrets.start", "secrets.end"
    ) == [
        (0, ["assign", "hex", "credential"], [2, 11, 11], [27, 27, 27]),
        (1, [], [], []),
        (2, ["assign"], [0], [21]),
    ]


def test_flags_hard_to_guess_credentials_and_ignores_placeholders(spark):
    long_secret = "".join(random.Random(11).choices("ghijkXYZ+/", k=30_000))
    cases = {
        "😀 pwd: k9#Tz!q4 end": ["k9#Tz!q4"],
        'the passphrase is "vex 7 oblong Quay"': ["vex 7 oblong Quay"],
        "postgres://app:u8Lq$2mZ@db.example/main": ["u8Lq$2mZ"],
        "Authorization: Bearer Zk3v9QpL0xWm": ["Zk3v9QpL0xWm"],
        f"secret={long_secret}": [long_secret],
        "password=changeme token: xxxxxxxxxxx pwd=qwerty123 secret=${DB_SECRET} passcode=<code>": [],
        "password: Marmalade pwd=adminnnnnnnnnn pwd=pneumonoultramicroscopicsilico": [],
        "k9#Tz!q4 without a context": [],
    }
    ranks_df = make_df(
        spark,
        "word string, rank bigint",
        [("marmalade", 1), ("pneumonoultramicroscopicsilico", 400_000)],
    )
    results = collect_by_doc_id(
        scan_secrets(corpus(spark, list(enumerate(cases))), ranks_df)
    )
    for doc_id, (text, expected) in enumerate(cases.items()):
        credential_spans = [
            span for span in results[doc_id]["secrets"] if span["kind"] == "credential"
        ]
        assert [
            text[span["start"] : span["end"]] for span in credential_spans
        ] == expected
        assert all(
            span["log10_guesses"] >= 6 and span["segments"] for span in credential_spans
        )


def test_invalid_utf8_byte_counts_as_one_character(spark):
    assert rows(
        scan_secrets(make_invalid_utf8_document(spark, "0" * 16)),
        "secrets.start",
        "secrets.end",
    ) == [([1], [17])]


def test_word_ranks_use_corpus_frequency(spark):
    documents_df = corpus(
        spark, [(1, "Pear pear, plum fig"), (2, None), (3, "plum PEAR fig once of of")]
    )
    assert rows(word_ranks(documents_df)) == [("fig", 3), ("pear", 1), ("plum", 3)]
    assert word_ranks(corpus(spark, [])).count() == 0
    assert scan_secrets(corpus(spark, [])).count() == 0


def test_word_ranks_deduplicate_texts(spark):
    texts = ["pear plum plum plum"] + ["pear quince"] * 20
    assert rows(word_ranks(corpus(spark, list(enumerate(texts))))) == [
        ("pear", 2),
        ("plum", 1),
    ]


def make_credential_texts():
    """Return each credential context with a synthetic value, in lower, upper and title case."""
    names = [
        "password",
        "passwd",
        "passphrase",
        "passcode",
        "pwd",
        "secret",
        "token",
        "credential",
        "credentials",
    ]
    names += [
        f"{prefix}{sep}key"
        for prefix in ("api", "access", "secret", "private", "auth")
        for sep in ("", *"-_ ")
    ]
    texts = [f"see {name}: qzvhtrkwpxn" for name in names] + [
        "bearer qzvhtrkwpxn",
        "ftp://app:qzvhtrkwpxn@host",
    ]
    return [
        convert_case(text)
        for text in texts
        for convert_case in (str.lower, str.upper, str.title)
    ]


def test_word_ranks_match_unconditional_masking(spark):
    rng = random.Random(12)
    # Synthetic data: credential fragments, Unicode lowercasing edge cases and, below, invalid UTF-8 bytes.
    fragments = [
        "ToKen",
        "to\u212aen",
        "APİ",
        "api",
        "key",
        "Bearer ",
        "://",
        "@",
        ":",
        "'",
        " is ",
        "\n",
        "ΟΔΟΣ",
        "plum",
    ]
    texts = make_credential_texts() + [
        "".join(rng.choices(fragments, k=6)) for _ in range(3000)
    ]
    documents_df = corpus(
        spark, list(enumerate(texts)) + make_edge_case_documents()
    ).select("doc_id", "text")
    documents_df = documents_df.union(
        make_invalid_utf8_document(spark, "plum pwd=plum")
    ).union(make_invalid_utf8_document(spark, "PLUM"))
    masked_text = lower(regexp_replace("text", f"(?i){_CREDENTIAL_PATTERN}", "$1$5$7 "))
    words = explode(regexp_extract_all(masked_text, lit(r"\p{L}{3,}"), 0)).alias("word")
    counts = dict(
        rows(
            documents_df.select("text")
            .distinct()
            .select(words)
            .groupBy("word")
            .count()
            .filter("count > 1")
        )
    )
    expected = {
        word: sum(other >= count for other in counts.values())
        for word, count in counts.items()
    }
    assert dict(rows(word_ranks(documents_df))) == expected
    assert "plum" in expected and "qzvhtrkwpxn" not in expected


def test_word_ranks_mask_only_texts_matching_prefilter(spark, monkeypatch):
    written_dfs = []
    original_write = workspace.write_table
    monkeypatch.setattr(
        workspace,
        "write_table",
        lambda df, path: written_dfs.append(df) or original_write(df, path),
    )
    word_ranks(corpus(spark, [(1, "plum plum")]))
    plans = "".join(
        df._jdf.queryExecution().executedPlan().toString() for df in written_dfs
    )
    guarded_calls = re.findall(
        r"WHEN \(*Contains\(lowered#.*? THEN lower\(regexp_replace", plans
    )
    assert len(guarded_calls) == plans.count("regexp_replace") > 0


def test_detects_secret_regardless_of_leak_frequency(spark):
    secret = "qzvhtrkwpxnmbd"  # Synthetic test value.
    templates = [
        "passphrase: {}",
        "PWD is '{}'",
        'token = "{}"',
        "éBearer {}",
        "ftp://app:{}@host",
    ]
    leaks = [templates[0].format(secret)] * 20 + [
        f"{n} {tmpl.format(secret)}" for tmpl in templates for n in range(3)
    ]
    documents_df = corpus(
        spark,
        list(enumerate([*leaks, "password: marmalade", "marmalade on marmalade"])),
    )
    rank_by_word = dict(rows(ranks_df := word_ranks(documents_df)))
    assert secret not in rank_by_word and {"passphrase", "app", "marmalade"} <= set(
        rank_by_word
    )
    for row in collect_by_doc_id(scan_secrets(documents_df, ranks_df)).values():
        values = [
            row["text"][span["start"] : span["end"]]
            for span in row["secrets"]
            if span["kind"] == "credential"
        ]
        assert values == [secret] * (row["doc_id"] < len(leaks))


def test_secret_spans_query_matches_reference_counts_and_hashes(spark, data_dir):
    expected = []
    for doc_id, text in rows(load(spark, data_dir, "documents"), "doc_id", "text"):
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in find_pattern_matches(text)
        )
        counts = (serialized_spans.count(kind) for kind, *_ in SECRET_PATTERNS)
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest())
        )
    result_df = queries.secret_spans(spark, data_dir)
    assert_rows(
        result_df.select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256"),
        expected,
    )
