"""Tests for reply trees and the chat template. All turns are synthetic."""

import hashlib
import random
from statistics import mean

import pytest
from pyspark.sql.functions import array_join, col, expr

from shelfmark.llm import reply_trees, workspace
from shelfmark.llm.chat_template import DEFAULT_TEMPLATE, ChatTemplate, loss_text
from shelfmark.llm.corpus import SCHEMAS
from shelfmark.llm.queries import chat_digests
from shelfmark.llm.reply_trees import format_best_paths, link_turns
from tests.llm.support import add_conflicting_columns
from tests.support import assert_rows, rows, make_df

MESSAGES_SCHEMA = "conv_id bigint, message_id bigint, parent_id bigint, role string, text string, score double"


def select_paths(df):
    path_text = array_join(DEFAULT_TEMPLATE.parse(col("formatted"))["text"], " ")
    return df.select("conv_id", "branch", "leaf_id", "path_score", path_text)


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(params=[reply_trees.SMALL_TREE_ROWS, 1], ids=["gathered", "spread"])
def any_tree_size(request, monkeypatch):
    monkeypatch.setattr(reply_trees, "SMALL_TREE_ROWS", request.param)


def test_path_ranking_matches_brute_force_on_random_trees(spark, any_tree_size):
    rng, messages, expected = random.Random(2), [], []
    for conv_id, size in enumerate([1, 2, 9, 60]):
        parents = [None] + [rng.randrange(max(0, i - 3), i) for i in range(1, size)]
        scores = [float(rng.randrange(3)) for _ in parents]
        messages += [
            (conv_id, i, parents[i], "user", f"m{i}", scores[i]) for i in range(size)
        ]
        paths = [[leaf] for leaf in range(size) if leaf not in parents]
        for path in paths:
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
        paths.sort(
            key=lambda path: (-mean(scores[i] for i in path), -len(path), path[-1])
        )
        for branch, path in enumerate(paths, 1):
            expected.append(
                (
                    conv_id,
                    branch,
                    path[-1],
                    mean(scores[i] for i in path),
                    " ".join(f"m{i}" for i in path),
                )
            )
    assert_rows(
        select_paths(
            format_best_paths(make_df(spark, MESSAGES_SCHEMA, messages), branches=None)
        ),
        expected,
    )


def test_best_paths_handle_malformed_trees(spark, any_tree_size):
    messages = [
        (1, 1, None, "user", "ask", None),
        (1, 2, 1, "assistant", "worse", 0.2),
        (1, 3, 1, "assistant", "old", 0.1),
        (1, 3, 1, "assistant", "better", 0.9),
        (1, 4, 1, "assistant", "unscored", float("nan")),
        (2, 5, 77, "user", "orphan", None),
        (2, 5, 77, "user", "orphan", None),
        (3, 1, 2, "user", "chicken", 1.0),
        (3, 2, 1, "user", "egg", 1.0),
        (3, 3, 2, "user", "below the cycle", 1.0),
        (3, 4, 4, "user", "own parent", 1.0),
        (None, 1, None, None, "top", None),
        (None, None, 1, None, None, float("inf")),
    ]
    result_df = format_best_paths(
        add_conflicting_columns(make_df(spark, MESSAGES_SCHEMA, messages)), branches=2
    )
    expected = [
        (1, 1, 3, 0.9, "ask better"),
        (1, 2, 2, 0.2, "ask worse"),
        (2, 1, 5, None, "orphan"),
    ]
    assert_rows(select_paths(result_df), [*expected, (None, 1, None, 1e15, "top ")])


def test_best_paths_do_not_materialize_text_or_renumber_turns(spark, monkeypatch):
    written_dfs = []
    original_write = workspace.write_table
    monkeypatch.setattr(
        workspace,
        "write_table",
        lambda df, path: written_dfs.append(df) or original_write(df, path),
    )
    turns = make_df(
        spark,
        SCHEMAS["conversations"],
        [(1, 0, "user", "hi"), (1, 1, "assistant", "hello")],
    )
    result_df = format_best_paths(link_turns(turns))
    assert written_dfs and not any(
        "string" in df.schema.simpleString() for df in written_dfs
    )
    assert "Window" not in result_df._jdf.queryExecution().optimizedPlan().toString()
    assert_rows(select_paths(result_df), [(1, 1, 2, None, "hi hello")])


def test_intermediate_row_counts_are_bounded_by_message_count(spark, monkeypatch):
    row_counts = []
    original_write = workspace.write_table

    def write_and_count(df, path):
        row_counts.append((written_df := original_write(df, path)).count())
        return written_df

    monkeypatch.setattr(workspace, "write_table", write_and_count)
    messages = [
        (1, i, i - 2 + i % 2 if i else None, "user", "m", None) for i in range(2000)
    ]
    assert rows(
        format_best_paths(make_df(spark, MESSAGES_SCHEMA, messages)), "leaf_id"
    ) == [(1999,)]
    assert max(row_counts) == 2000


def test_loss_spans_are_correct_for_long_conversations(spark):
    turns = expr(
        "transform(sequence(1, 100000), n -> struct('assistant' AS role, string(id + n % 10) AS text))"
    )
    (chat,) = spark.range(1).select(DEFAULT_TEMPLATE.render(turns)).first()
    assert (
        "".join(chat.formatted[start:end] for start, end in chat.loss_spans)
        == "1234567890" * 10_000
    )


def test_empty_input_returns_no_conversations(spark):
    assert chat_digests(make_df(spark, SCHEMAS["conversations"], [])).count() == 0


@pytest.mark.parametrize(
    "template",
    [DEFAULT_TEMPLATE, ChatTemplate("<|start|>", "<|end|>", ("assistant", "tool"))],
)
def test_template_round_trips_arbitrary_text_without_turn_injection(spark, template):
    rng = random.Random(3)
    fragments = [
        template.opening,
        template.closing,
        "#",
        "\\",
        "<",
        "\n",
        ": ",
        ":",
        " ",
        "a",
        "😀",
        "$1",
        "assistant",
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    chats = [
        [
            {
                "role": rng.choice(["assistant", "tool", random_text()]),
                "text": random_text(),
            }
            for _ in range(rng.randrange(5))
        ]
        for _ in range(400)
    ]
    df = make_df(
        spark,
        "n int, turns array<struct<role: string, text: string>>",
        enumerate(chats),
    )
    df = df.select("n", template.render(col("turns")).alias("chat"))
    formatted = col("chat.formatted")
    parsed_df = df.select(
        "n",
        formatted,
        template.parse(formatted),
        loss_text(formatted, col("chat.loss_spans")),
    )
    for i, text, turns, target_text in rows(parsed_df):
        assert turns == chats[i]
        assert (
            text.count(template.opening) == text.count(template.closing) == len(turns)
        )
        assert target_text == "".join(
            turn["text"] for turn in turns if turn["role"] in template.trained_roles
        )


def test_template_rejects_invalid_delimiters():
    with pytest.raises(ValueError):
        ChatTemplate(opening="#")


def test_transcripts_keep_every_row_in_turn_order(spark):
    turns_by_conv = {
        1: [
            (0, "user", "hi"),
            (0, "user", "hi"),
            (4, None, "x"),
            (4, "assistant", None),
            (None, "assistant", "bye"),
        ],
        None: [(0, "assistant", "é" * 300_000)],
        2: [(i, ("user", "assistant")[i % 2], f"turn {i}") for i in range(37)],
    }
    turns = [
        (conv_id, *turn)
        for conv_id, conv_turns in turns_by_conv.items()
        for turn in reversed(conv_turns)
    ]
    result_df = chat_digests(
        add_conflicting_columns(make_df(spark, SCHEMAS["conversations"], turns))
    )
    expected = []
    for conv_id, conv_turns in turns_by_conv.items():
        pairs = [(role or "", text or "") for _, role, text in conv_turns]
        target_text = "".join(text for role, text in pairs if role == "assistant")
        formatted = "".join(f"### {role}: {text}</turn>\n" for role, text in pairs)
        transcript = "".join(f"{role}\n{text}\n" for role, text in pairs)
        expected.append(
            (
                conv_id,
                len(conv_turns),
                digest(transcript),
                len(target_text),
                digest(target_text),
                len(formatted),
                formatted,
            )
        )
    assert_rows(result_df, expected)
