"""Conversations as training text with a loss mask.

A template says in plain data how a turn is marked, which roles may follow
each other and whose text is learned.  A finite-state machine walks through
the turns of each conversation, judges their order, and emits text segments
with a loss flag each.  Control strings inside a turn's text are escaped, so
the formatted text can always be read back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from tillstar.llm.staging import staged


@dataclass(frozen=True)
class ChatTemplate:
    """Marks around a turn, allowed next roles by state, and the roles whose text is learned.

    A turn reads ``start role middle text end``.  The first character of a
    mark may stand nowhere else in the marks, so that marks never overlap.
    """

    start: str = "<|start|>"
    middle: str = "<|text|>"
    end: str = "<|end|>"
    escape: str = "\\"
    # The state is the role of the turn before; None is the beginning.
    follows: dict = field(default_factory=lambda: {
        None: {"system", "user"}, "system": {"user"}, "user": {"assistant"}, "assistant": {"user"}})
    final: frozenset = frozenset({"assistant"})
    learned: frozenset = frozenset({"assistant"})

    def __post_init__(self):
        marks = (self.start, self.middle, self.end)
        if any(m[0] in n[1:] for m in marks for n in marks) or self.escape in "".join(marks):
            raise ValueError("marks may not overlap or hold the escape character")

    def _places(self, escapes: str) -> str:
        """Matches ``escapes`` after a mark's first character, before more of them and its rest."""
        more = f"{re.escape(self.escape)}*"
        return "|".join(f"(?<={re.escape(m[0])}){escapes}(?={more}{re.escape(m[1:])})"
                        for m in (self.start, self.middle, self.end))

    def escaped(self, text: str) -> str:
        """Put one more escape character into everything that reads as a mark, escaped or not."""
        return re.sub(self._places(""), lambda _: self.escape, text)

    def unescaped(self, text: str) -> str:
        """Take one escape character out of every escaped mark."""
        return re.sub(self._places(re.escape(self.escape)), "", text)

    def turns(self, text: str) -> Iterator[tuple[str, str]]:
        """Role and text of each turn of a formatted text."""
        one = re.escape(self.start) + "(.*?)" + re.escape(self.middle) + "(.*?)" + re.escape(self.end)
        for m in re.finditer(one, text, re.S):
            yield self.unescaped(m[1]), self.unescaped(m[2])


SEGMENTS = "conv_id long, place long, segments array<struct<text: string, loss: boolean>>, valid boolean"


def _format(batches: Iterator[pa.RecordBatch], template: ChatTemplate) -> Iterator[pa.RecordBatch]:
    """Rows arrive sorted by conversation; a turn leaves as soon as it is formatted."""
    schema = pa.schema([
        ("conv_id", pa.int64()), ("place", pa.int64()),
        ("segments", pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())]))),
        ("valid", pa.bool_())])
    conv, place, state, good = object(), 0, None, True
    for batch in batches:
        out = []
        for c, role, text in zip(*(batch.column(k).to_pylist() for k in ("conv_id", "role", "text"))):
            if c != conv:
                conv, place, state, good = c, 0, None, True
            good = good and role in template.follows.get(state, ())
            out.append({"conv_id": c, "place": place, "valid": good, "segments": [
                {"text": template.start + template.escaped(role or "") + template.middle, "loss": False},
                {"text": template.escaped(text or ""), "loss": role in template.learned},
                {"text": template.end, "loss": False}]})
            place, state = place + 1, role
        yield pa.RecordBatch.from_pylist(out, schema)


def format_conversations(conversations: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per turn: ``(conv_id, place, segments, valid)``.

    Turns are ordered by ``turn``, equal ones by role and text, and null
    comes first.  ``valid`` is false from the first turn that the template
    does not allow there, null roles included; the text is formatted anyway.
    Null roles and texts count as empty.  A conversation streams through one
    task, which holds one batch of its turns at a time, however long it is.
    """
    order = ["conv_id", "turn", "role", "text"]
    return (conversations.select(order).repartition("conv_id").sortWithinPartitions(order)
            .mapInArrow(partial(_format, template=template), SEGMENTS))


def _digest(batches: Iterator[pa.RecordBatch], template: ChatTemplate) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()),
                        ("formatted_chars", pa.int64()), ("complete", pa.bool_())])
    conv, sums = object(), None

    def row():
        n, turns, chars, loss, size, complete = sums
        return {"conv_id": conv, "n_turns": n, "turns_sha256": turns.hexdigest(), "loss_chars": chars,
                "loss_sha256": loss.hexdigest(), "formatted_chars": size, "complete": complete}

    for batch in batches:
        out = []
        for r in batch.to_pylist():
            if r["conv_id"] != conv:
                if sums:
                    out.append(row())
                conv, sums = r["conv_id"], [0, hashlib.sha256(), 0, hashlib.sha256(), 0, False]
            text = "".join(s["text"] for s in r["segments"])
            for role, said in template.turns(text):
                sums[0] += 1
                sums[1].update(f"{role}\n{said}\n".encode())
                sums[5] = r["valid"] and role in template.final
            learned = "".join(template.unescaped(s["text"]) for s in r["segments"] if s["loss"])
            sums[2] += len(learned)
            sums[3].update(learned.encode())
            sums[4] += len(text)
        yield pa.RecordBatch.from_pylist(out, schema)
    if sums:
        yield pa.RecordBatch.from_pylist([row()], schema)


def conversation_digests(conversations: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Format all ``conversations``, write them, and sum up each one as read back.

    ``complete`` tells whether the turn order is allowed and ends in a final role.
    """
    written = staged(format_conversations(conversations, template), "chat")
    return (written.repartition("conv_id").sortWithinPartitions("conv_id", "place")
            .mapInArrow(partial(_digest, template=template),
                        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                        "loss_sha256 string, formatted_chars long, complete boolean"))
