"""Fill-in-the-middle training texts.

A document is cut at two places, and the piece between them moves to the end,
so that a model learns to write what stands between two known parts.  Cuts
count words or characters, but texts are held as UTF-8 bytes.  Only the
places of characters with more than one byte are recorded, each with its
excess bytes; a binary search among them turns byte cuts into character cuts
and back, and text of single bytes needs no table at all.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.staging import read

_BATCH_BYTES = 16 << 20
_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True

TEXTS = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


@dataclass(frozen=True)
class Marks:
    """The strings before each piece, and how often each form is used.

    Of 100 texts, ``cut`` are cut at all; of 100 of those, ``suffix_first``
    begin with the suffix (spm), the others with the prefix (psm).  No mark
    may begin as another one ends: the pieces are found again by the marks.
    """

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"
    cut: int = 90
    suffix_first: int = 20

    def __post_init__(self):
        for a in self.all:
            for b in self.all:
                if any(a.endswith(b[:k]) for k in range(1, len(b))) or a != b and b in a or not a:
                    raise ValueError(f"marks {a!r} and {b!r} can overlap")

    @property
    def all(self) -> tuple[str, str, str]:
        return self.prefix, self.suffix, self.middle


class WideCharacters:
    """The characters of a UTF-8 text that take more than one byte: places and excess bytes."""

    def __init__(self, data: np.ndarray):
        self.bytes = np.flatnonzero(data >= 0xC0)
        lead = data[self.bytes]
        excess = 1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0)
        self.excess = np.concatenate([[0], np.cumsum(excess)])
        self.characters = self.bytes - self.excess[:-1]

    def to_characters(self, cuts: np.ndarray) -> np.ndarray:
        """Characters before each byte cut."""
        return cuts - self.excess[np.searchsorted(self.bytes, cuts)]

    def to_bytes(self, cuts: np.ndarray) -> np.ndarray:
        """Bytes before each character cut."""
        return cuts + self.excess[np.searchsorted(self.characters, cuts)]


def word_starts(data: np.ndarray) -> np.ndarray:
    """First byte of each run of letters A to Z and of each other character."""
    letter = _LETTER[data]
    begins = (data & 0xC0) != 0x80
    begins[1:] &= ~(letter[1:] & letter[:-1])
    return np.flatnonzero(begins)


def cut_text(text: bytes, draws: list[int], marks: Marks, by_word: bool) -> tuple:
    """``(n, form, prefix_chars, middle_chars, output)`` of one text."""
    data = np.frombuffer(text, np.uint8)
    wide = WideCharacters(data)
    starts = np.append(word_starts(data), len(data)) if by_word else None
    n = len(starts) - 1 if by_word else len(data) - int(wide.excess[-1])
    if not text or draws[2] % 100 >= marks.cut or any(m.encode() in text for m in marks.all):
        return n, "plain", None, None, text
    cuts = np.sort([draws[0] % (n + 1), draws[1] % (n + 1)])
    cuts = starts[cuts] if by_word else wide.to_bytes(cuts)
    before, until = (int(c) for c in wide.to_characters(cuts))
    p, s, m = (mark.encode() for mark in marks.all)
    prefix, middle, suffix = text[:cuts[0]], text[cuts[0]:cuts[1]], text[cuts[1]:]
    if draws[3] % 100 < marks.suffix_first:
        return n, "spm", before, until - before, b"".join([s, suffix, p, prefix, m, middle])
    return n, "psm", before, until - before, b"".join([p, prefix, s, suffix, m, middle])


def _cut_batches(batches: Iterator[pa.RecordBatch], marks: Marks,
                 by_word: bool) -> Iterator[pa.RecordBatch]:
    types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
    names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]

    def out(ids: pa.Array, rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [ids, *(pa.array(c, t) for c, t in zip(zip(*rows), types))], names)

    for batch in batches:
        ids, draws = batch.column("doc_id"), batch.column("draws")
        begin, rows, size = 0, [], 0
        for i, text in enumerate(batch.column("text").cast(pa.large_binary())):
            rows.append(cut_text(text.as_py() or b"", draws[i].as_py(), marks, by_word))
            size += len(rows[-1][-1])
            if size >= _BATCH_BYTES:
                yield out(ids[begin:i + 1], rows)
                begin, rows, size = i + 1, [], 0
        if rows:
            yield out(ids[begin:], rows)


def draws(seed: int, doc_id: Column) -> Column:
    """Four numbers below 2**32 that depend on ``seed`` and ``doc_id`` alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return F.array(*[F.conv(F.substring(digest, i, 8), 16, 10).cast("long") for i in (1, 9, 17, 25)])


def fill_in_middle(documents: DataFrame, seed: int = 1, marks: Marks = Marks(),
                   by_word: bool = True) -> DataFrame:
    """One training text per row of ``documents`` (doc_id, text).

    Returns ``(doc_id, n, form, prefix_chars, middle_chars, output)``: ``n``
    counts words (or characters), ``form`` is plain, psm or spm, and the
    lengths of the pieces are in characters.  Plain texts are left as they
    are: empty and null ones, those that hold a mark, and the share that
    ``marks`` leaves whole.  Rows with the same doc_id are cut by the same
    draws, as are all rows without one.  Texts are handled whole.
    """
    return documents.select("doc_id", "text", draws(seed, F.col("doc_id")).alias("draws")).mapInArrow(
        partial(_cut_batches, marks=marks, by_word=by_word), TEXTS)


def restored(output: Column, form: Column, marks: Marks = Marks()) -> Column:
    """The text that an output of the given form was made from."""
    pieces = F.split(output, "|".join(rf"\Q{m}\E" for m in marks.all))
    order = {"psm": (1, 3, 2), "spm": (2, 3, 1)}
    joined = {f: F.concat(*[F.get(pieces, F.lit(i)) for i in places]) for f, places in order.items()}
    return F.when(form == "psm", joined["psm"]).when(form == "spm", joined["spm"]).otherwise(output)


def document_middles(spark: SparkSession, root: str) -> DataFrame:
    """Cut every document of the corpus; digests of each output and of the text restored from it."""
    return fill_in_middle(read(spark, root, "documents")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
