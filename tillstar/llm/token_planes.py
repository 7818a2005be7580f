"""Token ids in compressed planes.

Documents are tokenised and their ids written in order of doc_id, each
document closed by an end id.  The id stream of a part is cut into blocks of
fixed size.  A block is transposed into planes, all lowest bytes (or bits)
first, then the next ones, and each plane is compressed with zstandard by
itself: upper planes hardly vary and shrink to almost nothing.

A written corpus is a folder with two tables.  ``blocks`` holds the planes,
and in each block the ids and lengths of the documents that end in it.
``index`` says where each block starts in the whole stream and which
documents it covers, so that a reader can fetch any stretch alone.  Spark
writes both, so a repeated or lost task leaves no half-written file.
"""

from __future__ import annotations

import json
import os
import re
from collections import ChainMap
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.llm.staging import broadcast_if_small, read
from tillstar.sources.tables import new_run_dir

BLOCK_IDS = 1 << 16
END_ID = 2
# Words whose ids a worker remembers; beyond that it starts anew.
_REMEMBERED = 1_000_000
_LONGEST_REMEMBERED = 64
_WORDS_AT_ONCE = 256
# Runs of Latin letters, and of ASCII signs and digits; the rest of a word whole from where an
# apostrophe or another character follows, which may join with what stands before it.
_PARTS = re.compile(rb"(?:(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])++|[^A-Za-z'\s\x80-\xff]++)"
                    rb"(?![\x80-\xff'])|\S+")

BLOCKS = ("part long, block long, before long, n_ids long, planes array<binary>, "
          "documents array<struct<doc_id: long, n_tokens: long>>")


class WordEncoder:
    """Encodes a text word by word and remembers the words.

    For tokenizers that drop white space and never join characters across it,
    the ids of a text are those of its blank-separated words in a row.  What
    else holds is tried out first: whether case matters, and whether letters
    and signs are always apart, so that a word's ids are those of its parts.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.known: dict[bytes, bytes] = {}
        upper, lower, whole, *parts = self._ids(["ABC Def", "abc def", "ab1,cd!", "ab", "1,", "cd", "!"])
        self.folds, self.apart = upper == lower, whole == list(chain.from_iterable(parts))
        # Words of letters alone need no rules for other text, which saves half the time.
        rules = json.loads(tokenizer_json)
        blanks = {"type": "Split", "pattern": {"String": " "}, "behavior": "Removed", "invert": False}
        self.plain = Tokenizer.from_str(json.dumps(rules | {"normalizer": None, "pre_tokenizer": blanks}))
        # Control strings have ids of their own, as written and only whole.
        self.control = [t["content"].encode() for t in rules.get("added_tokens") or ()]
        suffix = rules["model"].get("end_of_word_suffix")
        vocabulary = self.tokenizer.get_vocab()
        # Whether an id ends a word, where the tokenizer marks that.
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool) if suffix else None
        for token, i in vocabulary.items() if suffix else ():
            self.ends[i] = token.endswith(suffix)

    def _ids(self, texts: list[str], plain: bool = False) -> list[list[int]]:
        tokenizer = self.plain if plain else self.tokenizer
        return [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _has_control(self, text: bytes) -> bool:
        return any(c in text for c in self.control)

    def _words(self, text: bytes) -> list[bytes]:
        folded = text.lower() if self.folds else text
        return (text if folded is not text and self._has_control(folded) else folded).split()

    def _learn(self, words: list[bytes]) -> dict[bytes, bytes]:
        """The ids of each word; those of letters alone are encoded many at once, which is faster."""
        out, rest, plain, letters = {}, [], [], []
        for w in words:
            if self.ends is None or not w.decode().isalpha():
                rest.append(w)
            else:
                (plain if w.isascii() and w.islower() else letters).append(w)
        for some, is_plain in ((plain, True), (letters, False)):
            groups = [some[i:i + _WORDS_AT_ONCE] for i in range(0, len(some), _WORDS_AT_ONCE)]
            joined = [b" ".join(g).decode() for g in groups]
            found = self._ids(joined, is_plain)
            if is_plain and groups and found[0] != self._ids(joined[:1])[0]:
                found = self._ids(joined)
            for group, ids in zip(groups, found):
                row = np.array(ids, "<u4")
                stops = (4 * np.flatnonzero(self.ends[row]) + 4).tolist()
                # Each word has an end at least; as many ends as words means one each.
                if len(stops) == len(group):
                    data = row.tobytes()
                    out.update(zip(group, (data[i:k] for i, k in zip([0, *stops], stops))))
                else:
                    rest += group
        found = self._ids([w.decode() for w in rest])
        data = np.fromiter(chain.from_iterable(found), "<u4").tobytes()
        stops = list(accumulate(4 * len(ids) for ids in found))
        out.update(zip(rest, (data[i:k] for i, k in zip([0, *stops], stops))))
        return out

    def _learn_parts(self, words: set[bytes]) -> dict[bytes, bytes]:
        """The ids of new words, put together from those of their parts."""
        if not self.apart:
            return self._learn(list(words))
        parts = {w: [w] if self._has_control(w) else _PARTS.findall(w) for w in words if not w.isalpha()}
        new = {w for w in words if w not in parts}
        new.update(p for ps in parts.values() for p in ps if p not in self.known)
        out = self._learn(list(new))
        known = ChainMap(out, self.known)
        out.update([(w, b"".join([known[p] for p in ps])) for w, ps in parts.items() if w not in out])
        return out

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.known) > _REMEMBERED:
            self.known = {}
        known = self.known
        split = [self._words(t) for t in texts]
        found = [list(map(known.get, words)) for words in split]
        gaps = [(words, row, [i for i, ids in enumerate(row) if ids is None])
                for words, row in zip(split, found) if None in row]
        learned = self._learn_parts({words[i] for words, _, places in gaps for i in places})
        for words, row, places in gaps:
            for i in places:
                row[i] = learned[words[i]]
        known.update((w, ids) for w, ids in learned.items() if len(w) <= _LONGEST_REMEMBERED)
        return [b"".join(row) for row in found]


_encoder = lru_cache(maxsize=1)(WordEncoder)


def to_planes(ids: bytes, bits: bool = False) -> list[bytes]:
    """Compressed planes of a block of 32-bit ids, lowest first."""
    rows = np.frombuffer(ids, np.uint8).reshape(-1, 4)
    if bits:
        rows = np.unpackbits(rows, axis=1, bitorder="little")
        planes = [np.packbits(p, bitorder="little").tobytes() for p in rows.T]
    else:
        planes = [np.ascontiguousarray(p).tobytes() for p in rows.T]
    packer = zstandard.ZstdCompressor(level=3)
    return [packer.compress(p) for p in planes]


def from_planes(planes: list[bytes], n_ids: int) -> bytes:
    """The block of ids that ``to_planes`` was given."""
    unpacker = zstandard.ZstdDecompressor()
    rows = [np.frombuffer(unpacker.decompress(p), np.uint8) for p in planes]
    if len(rows) == 32:
        table = np.stack([np.unpackbits(r, count=n_ids, bitorder="little") for r in rows], axis=1)
        return np.packbits(table, axis=1, bitorder="little").tobytes()
    return np.stack(rows, axis=1).tobytes()


def _slices(column: pa.Array, most: int = 1 << 20) -> Iterator[tuple[int, list[bytes]]]:
    """The texts in runs of about ``most`` bytes, null as empty, with the place of the first."""
    begin, run, size = 0, [], 0
    for i, value in enumerate(column.cast(pa.large_binary())):
        run.append(value.as_py() or b"")
        size += len(run[-1])
        if size >= most:
            yield begin, run
            begin, run, size = i + 1, [], 0
    if run:
        yield begin, run


def _write_blocks(batches: Iterator[pa.RecordBatch], tokenizer_json: str, end_id: int,
                  block_ids: int, bits: bool) -> Iterator[pa.RecordBatch]:
    encoder, part = _encoder(tokenizer_json), TaskContext.get().partitionId()
    end, full = np.array([end_id], "<u4").tobytes(), 4 * block_ids
    held, closed, block, before = bytearray(), [], 0, 0
    schema = pa.schema([
        ("part", pa.int64()), ("block", pa.int64()), ("before", pa.int64()), ("n_ids", pa.int64()),
        ("planes", pa.list_(pa.binary())),
        ("documents", pa.list_(pa.struct([("doc_id", pa.int64()), ("n_tokens", pa.int64())])))])

    def row(size: int) -> pa.RecordBatch:
        nonlocal block, before, closed
        data = bytes(held[:size])
        del held[:size]
        out = pa.RecordBatch.from_pylist([{
            "part": part, "block": block, "before": before, "n_ids": size // 4,
            "planes": to_planes(data, bits), "documents": closed}], schema)
        block, before, closed = block + 1, before + size // 4, []
        return out

    for batch in batches:
        names = batch.column("doc_id").to_pylist()
        for begin, texts in _slices(batch.column("text")):
            for k, ids in enumerate(encoder.encode(texts), begin):
                held += ids + end
                while len(held) > full:
                    yield row(full)
                closed.append({"doc_id": names[k], "n_tokens": len(ids) // 4 + 1})
                if len(held) == full:
                    yield row(full)
    if held:
        yield row(len(held))


def write_tokens(documents: DataFrame, tokenizer_file: str, path: str, end_id: int = END_ID,
                 block_ids: int = BLOCK_IDS, bits: bool = False) -> None:
    """Write the ids of all ``documents`` (doc_id, text) in order of doc_id under ``path``.

    A null text counts as empty and gives the end id alone.  Rows with equal
    doc_id follow a hash of their text; rows without doc_id come first.  The
    tokenizer must drop white space.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    spark = documents.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Spark samples the range keys on the driver, so they are numbers, not texts.
    blocks = (documents.select("doc_id", "text").repartitionByRange(
        parts, "doc_id", F.xxhash64("text"))
              .sortWithinPartitions("doc_id", F.xxhash64("text"), "text")
              .mapInArrow(partial(_write_blocks, tokenizer_json=tokenizer_json, end_id=end_id,
                                  block_ids=block_ids, bits=bits), BLOCKS))
    # Planes are compressed already.
    blocks.write.option("compression", "none").parquet(f"{path}/blocks")
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    known = blocks.select("part", "block", "before", "n_ids", F.get("documents.doc_id", F.lit(0))
                          .alias("first_doc_id"), F.size("documents").alias("n_documents"))
    totals = known.groupBy("part").agg(F.sum("n_ids").alias("n"))
    # One row for each part: as many as there were tasks.
    ahead = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("part", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("ahead"))
    known.join(broadcast_if_small(starts, F.lit(16)), "part").withColumn(
        "start", F.col("ahead") + F.col("before")).drop("before", "ahead").write.parquet(
        f"{path}/index")


def _read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks arrive sorted by part and number; a document may span several."""
    part, held, at = None, bytearray(), 0
    for batch in batches:
        for i in range(batch.num_rows):
            r = {k: v[0].as_py() for k, v in zip(batch.schema.names, batch.slice(i, 1).columns)}
            if r["part"] != part:
                part, held, at = r["part"], bytearray(), r["start"]
            held += from_planes(r["planes"], r["n_ids"])
            ids, starts, begin = [], [], 0
            for d in r["documents"]:
                ids.append(bytes(held[begin:begin + 4 * d["n_tokens"]]))
                starts.append(at)
                begin += 4 * d["n_tokens"]
                at += d["n_tokens"]
            del held[:begin]
            yield pa.RecordBatch.from_arrays([
                pa.array([d["doc_id"] for d in r["documents"]], pa.int64()),
                pa.array(starts, pa.int64()),
                pa.array([d["n_tokens"] for d in r["documents"]], pa.int64()),
                pa.array(ids, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of each written document.

    ``start`` counts the ids of all documents before it and ``ids`` holds its
    own as little-endian unsigned 32-bit integers, end id included.
    """
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks").drop("before")
    starts = spark.read.parquet(f"{path}/index").where("block = 0").select("part", "start")
    return (blocks.join(broadcast_if_small(starts, F.lit(16)), "part")
            .repartition("part").sortWithinPartitions("part", "block")
            .mapInArrow(_read_documents, "doc_id long, start long, n_tokens long, ids binary"))


def token_digests(documents: DataFrame, tokenizer_file: str, path: str | None = None) -> DataFrame:
    """Write ``documents`` and sum up each one's ids as read back, with their CRC-32."""
    spark = documents.sparkSession
    path = path or new_run_dir(spark, "tokens")
    write_tokens(documents, tokenizer_file, path)
    return read_tokens(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def word_tokenizer() -> str:
    """The word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write the whole corpus as token ids and sum up each document as read back."""
    return token_digests(read(spark, root, "documents"), word_tokenizer())
