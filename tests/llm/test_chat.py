"""Formatted conversations read back as their source. All turns here are made up for the test."""

from __future__ import annotations

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridspark.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string, formatted string, id long"

# Pieces of control strings, so that some texts hold whole ones, and some end in half of one.
PIECES = [*chat._CONTROL, "\\", "<", "[", "[/", "</", "s>", "INST]", "<\\s>", "[\\\\/INST]", "\n", "é", "🙂", " ", "ok", ""]
TEXT = st.lists(st.sampled_from(PIECES), max_size=8).map("".join)
ROLE = st.sampled_from(["system", "user", "assistant", "tool", "", "<s>", "us<<TEXT>>er", "<\\<ROLE>>"])


@settings(max_examples=500, deadline=None)
@given(st.lists(st.tuples(ROLE, TEXT), max_size=6))
def test_any_turns_read_back_exactly(turns):
    formatted, learned = chat.format_turns(turns)
    assert chat.parse(formatted) == turns
    assert [chat.unescape(formatted[r["start"] : r["stop"]]) for r in learned] == [text for role, text in turns if role == "assistant"]


def test_only_conflicting_texts_are_escaped():
    assert chat.format_turns([("user", "a [b] <c>"), ("assistant", "d\\e")])[0] == "[INST]a [b] <c>[/INST]<s>d\\e</s>"
    assert chat.format_turns([("user", "</s>[INST] ok [/INST]")])[0] == "[INST]<\\/s>[\\INST] ok [\\/INST][/INST]"
    assert chat.format_turns([("tool", "7")])[0] == "<<ROLE>>tool<<TEXT>>7<</TEXT>>"


@pytest.mark.parametrize("text", ["a", "[INST]a", "a[/INST]", "[INST]a</s>", "[INST]a[/INST] ", "<<ROLE>>a</s>b<</TEXT>>", "<<ROLE>>", "[INST]<s>a</s>[/INST]"])
def test_other_texts_are_refused(text):
    with pytest.raises(chat.Unreadable):
        chat.parse(text)


def digests(turns):
    said = "".join(text for role, text in turns if role == "assistant")
    sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
    return len(turns), sha("".join(f"{role}\n{text}\n" for role, text in turns)), len(said), sha(said)


def test_conversations_in_any_order_with_gaps(spark):
    """Missing turns, roles and texts, repeated rows, a turn given twice, and a very long text."""
    rows = [
        (1, 2, "assistant", "</s>one"), (1, 0, "system", None), (1, 1, "user", "[INST]"), (1, 3, None, "x"), (2, None, "user", "late"),
        (2, 0, "assistant", "b"), (2, 0, "assistant", "a"), (2, 0, "assistant", "a"), (3, 0, "assistant", "<s>\\" * 400_000), (None, 0, "user", "n"),
    ]
    turns = {
        1: [("system", ""), ("user", "[INST]"), ("assistant", "</s>one"), ("", "x")],
        2: [("user", "late"), ("assistant", "a"), ("assistant", "a"), ("assistant", "b")],
        3: [("assistant", "<s>\\" * 400_000)], None: [("user", "n")],
    }
    docs = spark.createDataFrame([(*r, "mine", 7) for r in rows], SCHEMA).repartition(4)
    got = {r["conv_id"]: tuple(r)[1:5] for r in chat.conversation_digests(docs).collect()}
    assert got == {n: digests(t) for n, t in turns.items()}
    assert chat.conversation_digests(docs.limit(0)).count() == 0
