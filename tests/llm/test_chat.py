"""Formatted conversations read back exactly. All turns are made up for the tests."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salesstrata.llm import chat

PARTS = ["\\", "### ", "### User: ", "Assistant", ": ", "</turn>", "\n", "</tu", "rn>", "\\41;", "É", " "]
TEXT = st.lists(st.sampled_from(PARTS), max_size=8).map("".join)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.sampled_from(["user", "assistant", "User", ""]), TEXT), TEXT), max_size=4))
def test_any_conversation_is_recovered(source):
    whole, turns = chat.render(source)
    assert [t[:2] for t in turns] == source
    assert [chat.unescape(whole[t.start : t.end]) for t in turns] == [text for _, text in source]


def test_only_conflicting_texts_change():
    assert chat.render([("user", "a \\ b # c")])[0] == "### User: a \\ b # c\n</turn>\n"
    assert chat.render([("user", "\\</turn>")])[0] == "### User: \\\\</turn>\n</turn>\n"


@pytest.mark.parametrize("broken", ["x", "### User: a", "### User: a</turn>\n", "### User: ### User: a\n</turn>\n", "### User: a\n</turn>\nb"])
def test_broken_grammar_is_refused(broken):
    assert chat.parse(broken) is None


def test_conversation_tables(spark):
    rows = [
        (1, 1, "assistant", "two </turn>"), (1, 0, "user", "one"), (1, 2, None, None), (1, 3, "assistant", "four"), (1, 3, "assistant", "four"),
        (2, None, "user", "\\" * 100_000 + "</turn>"), (None, 0, "assistant", ""),
    ]
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id bigint, turn bigint, role string, text string, loss string")
    formatted = chat.format_conversations(table)
    found = {r.conv_id: r for r in chat.recover_conversations(formatted).collect()}
    assert [tuple(t) for t in found[1].turns] == [("user", "one"), ("assistant", "two </turn>"), ("", ""), ("assistant", "four"), ("assistant", "four")]
    assert found[1].learned == "two </turn>fourfour" and found[None].learned == "" == found[2].learned
    assert found[2].turns[0].text == rows[5][3] and len(found) == 3
    assert chat.recover_conversations(chat.format_conversations(table.limit(0))).count() == 0
