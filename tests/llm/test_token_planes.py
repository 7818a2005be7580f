"""Written ids equal those of whole texts encoded at once, in order and position."""

from __future__ import annotations

import random
import zlib
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from tillstar.llm import token_planes
from tillstar.llm.token_planes import WordEncoder, word_tokenizer
from tillstar.sources.tables import new_run_dir

DOCS = "doc_id long, text string, ids string"


@pytest.mark.parametrize("bits", [False, True])
def test_round_trip(spark, bits):
    rng = random.Random(4)
    # Odd texts made up for the test: control strings, combining marks and all kinds of blanks.
    pieces = ["The", "ÉTÉ", "é", "́x", "it's", "'s", "42nd", "<|endoftext|>", "a<|startoftext|>b",
              "日本語", " ", " ", "ΣΑΣ", "İ", "--", "\x00", "\x1f", "😀"]
    texts = [None, "", " \n", "x" * 3000] + [
        "".join(rng.choice(pieces) + rng.choice([" ", "\n", "\t\r", "", "\x0b", "\x85"])
                for _ in range(rng.randrange(300))) for _ in range(40)]
    rows = [(i * 7 % 101, t, "x") for i, t in enumerate(texts)]
    path = new_run_dir(spark, "tokens")
    token_planes.write_tokens(spark.createDataFrame(rows, DOCS).repartition(5),
                              token_planes.word_tokenizer(), path, block_ids=500, bits=bits)
    out = sorted(token_planes.read_tokens(spark, path).collect())
    whole = Tokenizer.from_file(token_planes.word_tokenizer())
    start = 0
    for r, (i, t, _) in zip(out, sorted(rows), strict=True):
        ids = [*whole.encode(t or "", add_special_tokens=False).ids, 2]
        assert (r.doc_id, r.start, r.n_tokens) == (i, start, len(ids))
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        start += len(ids)
    index = spark.read.parquet(f"{path}/index").orderBy("start").collect()
    assert sum(r.n_ids for r in index) == start and index[0].start == 0
    assert all(a.start + a.n_ids == b.start for a, b in zip(index, index[1:]))


def test_digest_repeated_ids_and_empty_table(spark):
    rows = [(1, "a", None), (1, "a", None), (None, "b", None)]
    out = token_planes.token_digests(spark.createDataFrame(rows, DOCS), token_planes.word_tokenizer())
    got = out.orderBy("start").collect()
    assert [r.doc_id for r in got] == [None, 1, 1]
    assert got[1].ids_crc32 == got[2].ids_crc32 != zlib.crc32(b"")
    none = spark.createDataFrame([], DOCS)
    assert token_planes.token_digests(none, token_planes.word_tokenizer()).count() == 0


def test_words_alone_encode_as_whole_texts():
    """Signs, accents and apostrophes side by side, where parts of a word could join.

    The control strings are put there by the test.
    """
    tokenizer_json = Path(word_tokenizer()).read_text(encoding="utf-8")
    encoder, whole = WordEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)
    rng = random.Random(1)
    pieces = ["a", "B", "é", "É", "'s", "'T", "'", "!", "“", "1", "=", "̸", "́", "ß", "İ", "Σ",
              " ", " ", "\n", " ", "th", ",", "ÿ", "×", "\x01", "_", "🙂", "ﬁ", "K",
              "<|endoftext|>", "<|ENDOFTEXT|>"]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(1, 14))) for _ in range(5000)]
    for text, ids in zip(texts, encoder.encode([t.encode() for t in texts])):
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids
