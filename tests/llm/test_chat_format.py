"""Formatting conversations and reading them back. All chat turns here are made up for the tests."""

from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import create_df, read_table_rows
from turnsmith.llm.chat_format import format_conversations
from turnsmith.llm.chat_grammar import ChatTemplate, Turn, unescape
from turnsmith.llm.queries import TABLES, load_table

TEMPLATE = ChatTemplate()

# The closing delimiters are self-overlapping, so trailing content can form a false match with the real delimiter.
EDGE_CASE_TEMPLATE = ChatTemplate(
    "^", {"user": ("<u", "||"), "assistant": ("<a", "|/|")}, ("<o", "::", "|.")
)


def turns_strategy(template):
    fragments = [
        *template.control_strings,
        *"".join(template.control_strings),
        "&#60;",
        "&#",
        "38;",
        "\n",
        "\\",
    ]
    texts = st.lists(st.sampled_from(fragments), max_size=6).map("".join)
    return st.lists(
        st.builds(
            Turn, st.sampled_from(["user", "assistant", "system"]) | texts, texts
        ),
        max_size=4,
    )


@pytest.mark.parametrize("template", [TEMPLATE, EDGE_CASE_TEMPLATE])
@settings(max_examples=500, deadline=None, database=None)
@given(data=st.data())
def test_arbitrary_turns_round_trip(template, data):
    turns = data.draw(turns_strategy(template))
    text, loss_spans, _ = template.render(turns)
    assert template.parse(text) == turns
    assert [unescape(text[a:b]) for a, b in loss_spans] == [
        turn.text for turn in turns if turn.role == "assistant"
    ]


def test_only_conflicting_content_is_escaped():
    rendered = TEMPLATE.render(
        [Turn("user", "a < b & [c] \\n"), Turn("assistant", "</s>[INST] <ok>")]
    )
    assert (
        rendered.text
        == "<s>[INST]a < b & [c] \\n[/INST][REPLY]&#60;/s>&#91;INST] <ok></s>"
    )
    assert rendered.n_escaped == 1


@pytest.mark.parametrize(
    "text", ["x<s>", "<s>[INST]a", "<s>[INST]a</s>", "[INST]a[/INST]b", "<s><s>"]
)
def test_parser_rejects_malformed_text(text):
    assert TEMPLATE.parse(text) is None


def test_rejects_template_conflicting_with_escape_syntax():
    with pytest.raises(ValueError):
        ChatTemplate(begin="&start;")


def test_stored_conversations_round_trip(spark, sample_dir):
    grouped = groupby(
        sorted(read_table_rows(sample_dir, "conversations")), lambda row: row[0]
    )
    formatted = format_conversations(
        load_table(spark, sample_dir, "conversations")
    ).collect()
    assert all(row.is_whole for row in formatted)
    assert {r.conv_id: TEMPLATE.parse(r.text) for r in formatted} == {
        key: [r[2:] for r in rows] for key, rows in grouped
    }


def test_handles_edge_case_rows(spark):
    long_text = "</s> " * 300_000
    rows = [
        (1, None, "user", "last"),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
        (1, 1, "user", "a"),
        (1, 0, None, None),
        (None, 0, "tool", long_text),
        (None, 1, "assistant", ""),
    ]
    conflicting_cols = dict.fromkeys(
        ["section", "part", "conversation", "first"], F.lit("other")
    )
    formatted = format_conversations(
        create_df(spark, rows, TABLES["conversations"]).withColumns(conflicting_cols)
    ).collect()
    assert {row.conv_id: TEMPLATE.parse(row.text) for row in formatted} == {
        1: [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "last")],
        None: [("tool", long_text), ("assistant", "")],
    }


def test_splits_oversized_conversation_losslessly(spark):
    turns = [Turn(("user", "assistant")[n % 2], f"turn {n:03} <s>") for n in range(300)]
    rows = [(7, min(10 * n, 2500), *turn) for n, turn in enumerate(turns)] + [
        (8, 10**9, "user", "hi")
    ]
    df = create_df(spark, rows, TABLES["conversations"]).repartition(3)
    *parts, short_conversation = sorted(
        format_conversations(df, max_turns=20).collect()
    )
    assert short_conversation.is_whole and not any(part.is_whole for part in parts)
    assert len({part.section for part in parts}) == 15
    assert max(len(TEMPLATE.parse(part.text)) for part in parts) == 20
    sorted_turns = [Turn(*row[2:]) for row in sorted(rows)[:-1]]
    assert "".join(part.text for part in parts) == TEMPLATE.render(sorted_turns).text


def test_handles_empty_input(spark):
    assert (
        format_conversations(create_df(spark, [], TABLES["conversations"])).collect()
        == []
    )
