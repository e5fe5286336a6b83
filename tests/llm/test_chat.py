"""Tests for chat formatting and parsing. All chat turns are synthetic."""

from __future__ import annotations

import random
from itertools import groupby

import pyarrow as pa
import pytest

from hoopmart.llm.chat import ChatTemplate, format_conversations, parse_conversations
from hoopmart.llm.corpus import read_table
from hoopmart.llm.queries import chat_digests
from tests.llm.corpora import assert_matches_sql, assert_no_python_udfs, table


def make_conversations(spark, rows):
    return table(
        spark,
        rows,
        conv_id=pa.int64(),
        turn=pa.int64(),
        role=pa.string(),
        text=pa.string(),
    )


def test_merges_consecutive_same_role_turns_and_limits_loss_spans_to_assistant_text(
    spark,
):
    rows = [
        (1, 3, "assistant", "😀 C:\\x"),
        (1, 1, "user", "hi</s>"),
        (1, 2, "assistant", "[INST]"),
    ]
    formatted_df = format_conversations(
        make_conversations(spark, [*rows, (1, 4, "user", None)])
    )
    assert_no_python_udfs(formatted_df)
    (row,) = formatted_df.collect()
    assert row.formatted == (
        "<|im_start|>user<|im_sep|>hi<\\/s><|im_end|>"
        "<|im_start|>assistant<|im_sep|>[\\INST]<|im_next|>😀 C:\\x<|im_end|>"
        "<|im_start|>user<|im_sep|><|im_end|>"
    )
    assert [
        row.formatted[start : start + length] for start, length in row.loss_spans
    ] == ["[\\INST]", "😀 C:\\x"]


@pytest.mark.parametrize("max_turns", [1_000, 7])
def test_arbitrary_turns_round_trip(spark, small_windows, max_turns):
    rng, template = random.Random(1), ChatTemplate()
    fragments = [
        *template.controls,
        "<",
        "\\",
        "\\\\",
        "|im_end|>",
        "/s>",
        "[",
        "INST]",
        "\n",
        "$1",
        "é😀",
        " ok ",
    ]
    roles = ["user", "assistant", "assistant", None, "tool<|im_sep|>\n"]
    texts = ["".join(rng.choices(fragments, k=i % 7)) for i in range(300)]
    rows = [
        (
            rng.choice([1, 2, 3, None]),
            rng.choice([*range(40), None]),
            rng.choice(roles),
            text,
        )
        for text in texts
    ]
    rows += [rows[0], (4, 0, "assistant", "long " * 200_000), (5, 0, "assistant", None)]
    formatted_df = format_conversations(
        make_conversations(spark, rows), max_turns=max_turns
    )
    parts = parse_conversations(formatted_df).orderBy("part").collect()
    assert max(len(part.turns) for part in parts) <= max_turns
    assert not any(
        token in part.formatted for part in parts for token in template.reserved
    )
    for conv_id in (1, 2, 3, 4, 5, None):
        expected = sorted(
            (turn is None, turn, role or "", text or "")
            for c, turn, role, text in rows
            if c == conv_id
        )
        conv_parts = [part for part in parts if part.conv_id == conv_id]
        assert [tuple(turn) for part in conv_parts for turn in part.turns] == [
            entry[2:] for entry in expected
        ]
        assert "".join(part.loss_text for part in conv_parts) == "".join(
            entry[3] for entry in expected if entry[2] == "assistant"
        )


def test_concatenated_parts_of_long_conversations_match_reference_formatter(spark):
    rng = random.Random(2)
    roles = ["user", *["assistant"] * 3]
    rows = [
        (size, turn, rng.choice(roles), f"é{turn}")
        for size in (999, 1_000, 1_001, 5_000)
        for turn in range(size)
    ]
    parts = (
        format_conversations(make_conversations(spark, rows)).orderBy("part").collect()
    )
    assert {part.open_role for part in parts if part.part} >= {None, "assistant"}
    for conv_id, conv_rows in groupby(rows, key=lambda row: row[0]):
        conv_rows, conv_parts = list(conv_rows), [
            part for part in parts if part.conv_id == conv_id
        ]
        blocks = (
            (role, "<|im_next|>".join(row[3] for row in group))
            for role, group in groupby(conv_rows, lambda row: row[2])
        )
        expected = "".join(
            f"<|im_start|>{role}<|im_sep|>{texts}<|im_end|>" for role, texts in blocks
        )
        assert "".join(part.formatted for part in conv_parts) == expected
        loss_texts = [
            part.formatted[start : start + length]
            for part in conv_parts
            for start, length in part.loss_spans
        ]
        assert loss_texts == [
            text for _, _, role, text in conv_rows if role == "assistant"
        ]


def test_empty_input(spark):
    assert chat_digests(make_conversations(spark, [])).count() == 0


def test_rejects_delimiters_vulnerable_to_injection():
    with pytest.raises(ValueError, match="control strings"):
        ChatTemplate(between="##")


def test_digests_match_reference_sql(spark, data_dir):
    assert_matches_sql(
        chat_digests(read_table(spark, data_dir, "conversations")),
        "chat_digests",
        data_dir,
    )
