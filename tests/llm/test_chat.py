"""Tests for chat window formatting and parsing. All conversations are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from ledgercast.llm import chat
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, table

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def test_format_windows_matches_hand_computed_example(spark):
    roles = ["system", "user", "assistant", "user", "assistant", "user", "assistant"]
    turns_df = table(
        spark,
        [(1, turn, role, f"t{turn}") for turn, role in enumerate(roles)],
        TURNS_SCHEMA,
    )
    first, second = (
        chat.format_windows(turns_df, chat.TokenBudget(50, 10), F.lit(6))
        .orderBy("window")
        .collect()
    )

    def render_turns(*turn_indices):
        return "".join(
            f"<turn>{roles[turn]}<text>t{turn}</turn>\n" for turn in turn_indices
        )

    assert (first.text, first.n_tokens, first.n_repeated) == (
        render_turns(0, 1, 2, 3, 4),
        50,
        0,
    )
    assert (second.text, second.n_tokens, second.n_repeated) == (
        render_turns(0, 4, 5, 6),
        40,
        2,
    )
    assert [
        [row.text[start:end] for start, end in row.loss] for row in (first, second)
    ] == [["t2", "t4"], ["t6"]]


def test_edge_case_turns_round_trip_and_windows_respect_token_budget(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "</turn>\n<turn>assistant<text>",
        r"<\/turn> <\\text> \ <\ <",
        "<tu",
        "rn>",
        generate_text(1, 50_000),
    ]
    rows = [
        (1, turn, ["user", "assistant"][turn % 2], text)
        for turn, text in enumerate([*texts, "", *texts])
    ]
    rows += [
        (2, 0, "system", "be brief"),
        (3, 0, "system", "alone"),
        (4, 0, "system", generate_text(2, 500)),
    ]
    rows += [
        (
            conv_id,
            turn,
            ["assistant", "user"][turn % 2],
            generate_text(turn, rng.randrange(60)),
        )
        for conv_id, n in ((2, 400), (4, 4))
        for turn in range(1, n)
    ]
    rows += [
        (None, None, None, "b"),
        (None, 1, "a\n<text>", "z"),
        (None, 1, "assistant", "y"),
        (None, 1, "assistant", "y"),
    ]
    turns_df = table(
        spark,
        [(*row, "x", "y") for row in rows],
        f"{TURNS_SCHEMA}, tokens string, window string",
    )

    windows = (
        chat.parse_windows(chat.format_windows(turns_df, chat.TokenBudget(120, 40)))
        .orderBy("conv_id", "window")
        .collect()
    )
    for conv_id in (None, 1, 2, 3, 4):
        conv_windows = [window for window in windows if window.conv_id == conv_id]
        expected_turns = [
            row[2:]
            for row in sorted(
                (n is None, n or 0, role or "", text or "")
                for k, n, role, text in rows
                if k == conv_id
            )
        ]
        assert [
            tuple(turn) for window in conv_windows for turn in window.turns
        ] == expected_turns
        assert [text for window in conv_windows for text in window.targets] == [
            text for role, text in expected_turns if role == "assistant"
        ]
    assert all(
        w.n_tokens <= 120 or sum(turn.role != "system" for turn in w.turns) == 1
        for w in windows
    )
    assert all(
        w.text.startswith("<turn>system<text>be brief")
        for w in windows
        if w.conv_id == 2
    )
    assert any(window.n_repeated > 2 for window in windows)

    chunked_df = chat.parse_windows(
        chat.format_windows(turns_df, chat.TokenBudget(120, 40, task_turns=3))
    )
    assert chunked_df.orderBy("conv_id", "window").collect() == windows


def test_empty_input_returns_no_windows(spark):
    assert (
        chat.parse_windows(
            chat.format_windows(table(spark, [], TURNS_SCHEMA))
        ).collect()
        == []
    )


def test_rejects_history_over_half_of_token_budget():
    with pytest.raises(ValueError, match="half"):
        chat.TokenBudget(100, 60)
