"""Language of text, word by word.

The script of a word narrows the languages it may belong to.  Character
n-grams score it for each of these, and a Viterbi path with a penalty for
switching labels the words, so that mixed text falls into spans of one
language each.  The scores are learned from a bounded sample of documents
whose language is known.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.byte_words import ByteWords, bounded_sample, held_out, lowered, text_slices
from tillstar.llm.staging import read

# Documents learned from; their whole texts pass through the driver.
SAMPLE_ROWS = 3000
GRAM = 4
GRAM_BITS = 16
SWITCH_PENALTY = 6.0
UNKNOWN = "und"
# First bytes of UTF-8 letters by script; 0 is no letter.
SCRIPTS = [(0x61, 0x7A, 1), (0x41, 0x5A, 1), (0xC3, 0xCA, 1), (0xCD, 0xCF, 2), (0xD0, 0xD4, 3),
           (0xD5, 0xD5, 4), (0xD6, 0xD7, 5), (0xD8, 0xDF, 6), (0xE0, 0xE0, 7), (0xE1, 0xE1, 8),
           (0xE3, 0xE9, 9), (0xEA, 0xED, 10), (0xEF, 0xF0, 11)]
N_SCRIPTS = 12
_SCRIPT = np.zeros(256, np.uint8)
for _lo, _hi, _script in SCRIPTS:
    _SCRIPT[_lo:_hi + 1] = _script


@dataclass
class LanguageModel:
    """Score of each n-gram, and whether a language is written in a script, by language."""

    names: list[str]
    grams: np.ndarray
    writes: np.ndarray


def word_scripts(words: ByteWords) -> np.ndarray:
    """The highest script number among each word's bytes; 0 for words without letters."""
    return np.maximum.reduceat(_SCRIPT[words.data], words.starts) if len(words.starts) else (
        np.zeros(0, np.uint8))


def learn_languages(texts: pa.Table) -> LanguageModel:
    """Count n-grams and scripts of ``text`` by ``lang``."""
    names = sorted(set(texts["lang"].to_pylist()))
    grams = np.full((len(names), 1 << GRAM_BITS), 0.5)
    scripts = np.zeros((len(names), N_SCRIPTS))
    for batch in texts.to_batches():
        langs = np.searchsorted(names, batch.column("lang").to_pylist()) if names else []
        for lo, hi, words in text_slices(batch.column("text"), 4 << 20):
            ends = np.append(words.starts, len(words.data))[words.first]
            ends[0] = 0
            codes, kinds = words.grams(GRAM, GRAM_BITS), word_scripts(words)
            for i in range(lo, hi):
                k = i - lo
                grams[langs[i]] += np.bincount(codes[ends[k]:ends[k + 1]], minlength=1 << GRAM_BITS)
                scripts[langs[i]] += np.bincount(
                    kinds[words.first[k]:words.first[k + 1]], minlength=N_SCRIPTS)
    scores = np.log(grams / grams.sum(axis=1, keepdims=True)) if names else grams
    scores = scores - scores.mean(axis=0) if names else scores
    # A language writes in a script that holds a hundredth of its words with letters.
    writes = scripts >= 0.01 * scripts[:, 1:].sum(axis=1, keepdims=True).clip(1)
    return LanguageModel(names, scores.astype(np.float32), writes)


def word_scores(words: ByteWords, model: LanguageModel) -> np.ndarray:
    """Score of each word for each language: [word, language]."""
    kinds, codes = word_scripts(words), words.grams(GRAM, GRAM_BITS)
    codes[_SCRIPT[words.data] == 0] = 0
    letters = (_SCRIPT[words.data] > 0).astype(np.float32)
    out = np.stack([np.add.reduceat(table[codes] * letters, words.starts)
                    for table in model.grams], axis=1)
    open_ = model.writes[:, kinds].T
    # A script that no known language writes in excludes none.
    open_ |= ~open_.any(axis=1, keepdims=True) | (kinds == 0)[:, None]
    out[kinds == 0] = 0
    return np.where(open_, out, np.float32(-50))


def viterbi(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """The best label of each word, with ``penalty`` for each change inside a text.

    All texts advance together, the longest first, so one step is one numpy
    operation over all texts that still have a word there.
    """
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    begin, lengths = first[:-1][order], lengths[order]
    longest = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(longest), "left")
    label_type = np.min_scalar_type(scores.shape[1])
    came = np.zeros(scores.shape, label_type)
    labels = np.zeros(len(scores), label_type)
    total = np.zeros((len(order), scores.shape[1]), np.float32)
    stay = np.arange(scores.shape[1], dtype=label_type)
    for t in range(longest):
        n = active[t]
        rows = begin[:n] + t
        now = total[:n]
        best = now.argmax(axis=1)
        switched = now[np.arange(n), best][:, None] - penalty
        came[rows] = np.where(now >= switched, stay, best[:, None])
        np.maximum(now, switched, out=now)
        now += scores[rows]
    label = total.argmax(axis=1)
    for t in range(longest - 1, -1, -1):
        n = active[t]
        rows = begin[:n] + t
        labels[rows] = label[:n]
        label[:n] = came[rows, label[:n]]
    return labels


SPANS = ("doc_id long, has_letter boolean, lang string, score double, "
         "spans array<struct<lang: string, first_word: int, n_words: int>>")


def _spans(batches: Iterator[pa.RecordBatch], model: LanguageModel, penalty: float) -> Iterator[pa.RecordBatch]:
    span = pa.list_(pa.struct([("lang", pa.string()), ("first_word", pa.int32()), ("n_words", pa.int32())]))
    names = pa.array([*model.names, UNKNOWN], pa.string())
    # Scores take a number for each word and language.
    slice_bytes = (48 << 20) // max(4, len(model.names))
    for batch in batches:
        for lo, hi, words in text_slices(batch.column("text"), slice_bytes):
            n, texts = len(words.starts), hi - lo
            if n and model.names:
                scores = word_scores(words, model)
                labels = viterbi(scores, words.first, penalty)
                lettered = word_scripts(words) > 0
            else:
                labels, lettered = np.full(n, len(model.names)), np.ones(n, bool)
            owner = np.repeat(np.arange(texts), np.diff(words.first))
            votes = np.bincount(owner[lettered] * len(names) + labels[lettered],
                                minlength=texts * len(names)).reshape(texts, -1)
            lang, most = votes.argmax(axis=1), votes.max(axis=1)
            lang[most == 0] = len(names) - 1
            new = np.ones(n, bool)
            new[1:] = (labels[1:] != labels[:-1]) | (owner[1:] != owner[:-1])
            begin = np.flatnonzero(new)
            offsets = np.append(0, np.cumsum(np.bincount(owner[begin], minlength=texts)))
            items = pa.StructArray.from_arrays([
                names.take(pa.array(labels[begin].astype(np.int64))),
                pa.array((begin - words.first[owner[begin]]).astype(np.int32)),
                pa.array(np.diff(np.append(begin, n)).astype(np.int32))], fields=list(span.value_type))
            part = batch.slice(lo, texts)
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), part.column("has_letter"), names.take(pa.array(lang)),
                pa.array(most / votes.sum(axis=1).clip(1)),
                pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)],
                ["doc_id", "has_letter", "lang", "score", "spans"])


def language_spans(documents: DataFrame, known: DataFrame, sample_rows: int = SAMPLE_ROWS,
                   penalty: float = SWITCH_PENALTY) -> DataFrame:
    """Label the words of every text, learning from ``known`` (doc_id, text, lang).

    Columns: doc_id, lang (of most words with letters), score (their share),
    and spans of words by language.  A null text or one without a letter gets
    ``und`` and score 0.
    """
    sample = bounded_sample(known.where("lang is not null and text is not null"), "doc_id", sample_rows)
    model = learn_languages(sample.select("lang", lowered(F.col("text")).alias("text")).toArrow())
    rows = documents.select("doc_id", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
                            .alias("has_letter"), lowered(F.col("text")).alias("text"))
    found = rows.mapInArrow(partial(_spans, model=model, penalty=penalty), SPANS)
    # A letter of a script outside the table has no votes; the first language stands in.
    first = F.lit(model.names[0] if model.names else UNKNOWN)
    lang = F.when(~F.col("has_letter"), UNKNOWN).when(F.col("lang") == UNKNOWN, first).otherwise(F.col("lang"))
    return found.select("doc_id", lang.alias("lang"), F.when(
        F.col("has_letter"), F.col("score")).otherwise(0.0).alias("score"), "spans")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    docs = read(spark, root, "documents")
    spans = language_spans(docs, docs.where(~held_out(F.col("doc_id"))))
    return spans.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        F.col("lang").alias("lang_pred"), "score", F.size("spans").alias("n_spans"))
