"""Words and character n-grams of many texts at once, as numpy arrays over their bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_PRIME = 0x9E3779B1


def lowered(text: Column) -> Column:
    """The text as ``ByteWords`` wants it: lower-cased, null as empty, closed by a line end."""
    return F.concat(F.lower(F.coalesce(text, F.lit(""))), F.lit("\n"))


def held_out(doc_id: Column) -> Column:
    """One document in four, chosen by its id, is kept out of all training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def bounded_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """About ``most`` rows, or all if there are fewer, chosen by a hash of ``key``."""
    n = rows.count()
    if n <= most:
        return rows
    return rows.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < int(most / n * (1 << 30)))


@dataclass
class ByteWords:
    """Bytes of texts, the span of each word, and ``first``: each text's first word, then the end."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def grams(self, size: int, bits: int) -> np.ndarray:
        """A number below ``2 ** bits`` for the n-gram at each byte, cut where its word ends."""
        ink = ~_BLANK[self.data]
        total, alive = self.data.astype(np.uint32), ink
        for k in range(1, size):
            alive = alive[:-1] & ink[k:]
            total[:-k] = total[:-k] * np.uint32(_PRIME) + self.data[k:] * alive
        total *= np.uint32(_PRIME)
        total ^= total >> np.uint32(15)
        total *= np.uint32(0x85EBCA77)
        return total >> np.uint32(32 - bits)

    def whole(self, bits: int) -> np.ndarray:
        """A number below ``2 ** bits`` for each word."""
        if not len(self.starts):
            return np.zeros(0, np.uint32)
        # Weights by place in the word make the sum depend on the order of its bytes.
        data, starts = self.data[self.starts[0]:], self.starts - self.starts[0]
        place = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
        mixed = (data + np.uint32(1)) * ((2 * place + 1).astype(np.uint32) * np.uint32(_PRIME))
        mixed ^= mixed >> np.uint32(13)
        mixed *= ~_BLANK[data]
        total = np.add.reduceat(mixed, starts, dtype=np.uint32) * np.uint32(0x85EBCA77)
        total ^= total >> np.uint32(15)
        return (total * np.uint32(_PRIME)) >> np.uint32(32 - bits)


def text_slices(column: pa.Array, most: int) -> Iterator[tuple[int, int, ByteWords]]:
    """Runs of whole texts of about ``most`` bytes: first row, row after the last, and words.

    The texts must come from ``lowered``.
    """
    if not len(column):
        return
    column = column.cast(pa.large_binary())
    _, places, data = column.buffers()
    places = np.frombuffer(places, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)
    lo = 0
    while lo < len(column):
        hi = max(lo + 1, int(np.searchsorted(places, places[lo] + most, "right")) - 1)
        part = data[places[lo]:places[hi]]
        ink = np.concatenate([[False], ~_BLANK[part]])
        starts = np.flatnonzero(ink[1:] & ~ink[:-1])
        ends = np.flatnonzero(ink[:-1] & ~ink[1:])
        yield lo, hi, ByteWords(part, starts, ends, np.searchsorted(starts, places[lo:hi + 1] - places[lo]))
        lo = hi
