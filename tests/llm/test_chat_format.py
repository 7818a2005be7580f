"""Formatted conversations read back exactly, with the right text under the loss mask."""

from __future__ import annotations

import hashlib

import pytest

from tillstar.llm.chat_format import ChatTemplate, conversation_digests, format_conversations

ROWS = "conv_id long, turn long, role string, text string, place string"


def test_escapes_are_reversible():
    t = ChatTemplate()
    # Texts made up for the test, to be mistaken for control strings.
    for text in ["", "<|end|>", "<\\|end|>", "<\\\\|end|>", "<<|start|>", "<|en", "\\", "<|text|><|end|>"]:
        assert t.unescaped(t.escaped(text)) == text
        marked = t.start + "user" + t.middle + t.escaped(text) + t.end
        assert list(t.turns(marked)) == [("user", text)]
    with pytest.raises(ValueError):
        ChatTemplate(start="<a<")


def test_digests(spark):
    # Chat turns made up for the test.
    rows = [(1, 1, "assistant", "<|end|> é", "x"), (1, 0, "user", "hi", None), (1, 2, "user", None, None),
            (2, 0, "assistant", "a", None), (2, 0, "assistant", "a", None), (3, 0, None, "b", None),
            (4, None, "user", "u", None), (4, 5, "assistant", "v\n", None), (None, 1, "user", "z", None)]
    df = spark.createDataFrame(rows, ROWS)
    out = {r.conv_id: r for r in conversation_digests(df).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert set(out) == {1, 2, 3, 4, None}
    assert (out[1].n_turns, out[1].turns_sha256) == (3, sha("user\nhi\nassistant\n<|end|> é\nuser\n\n"))
    assert (out[1].loss_chars, out[1].loss_sha256) == (9, sha("<|end|> é"))
    assert (out[2].loss_chars, out[2].loss_sha256) == (2, sha("aa"))
    assert out[3].turns_sha256 == sha("\nb\n") and out[3].loss_sha256 == sha("")
    assert {k: r.complete for k, r in out.items()} == {1: False, 2: False, 3: False, 4: True, None: False}
    valid = {(r.conv_id, r.place): r.valid for r in format_conversations(df).collect()}
    assert valid[1, 2] and valid[4, 1] and not valid[2, 0] and not valid[3, 0]


def test_empty_table(spark):
    assert conversation_digests(spark.createDataFrame([], ROWS)).count() == 0
