"""Toxicity of text by a small recurrent network over words and characters.

Each word enters as how much more often it, and its most telling character
n-gram, occurs in toxic documents than in others.  A bidirectional gated
recurrent unit reads windows of words, attention pools its states, and the
highest score of a text's overlapping windows is the text's.  Everything is
trained in numpy on a bounded sample of labelled documents: one half gives
the word and n-gram weights, the other trains the network, which so sees them
as they will be on new text.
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
from tillstar.llm.staging import broadcast_if_small, read, staged

# Labelled documents learned from; their whole texts pass through the driver.
SAMPLE_ROWS = 9000
THRESHOLD = 0.3
WINDOW, STRIDE = 32, 24
GRAM, BITS = 5, 18
HIDDEN = 6
INPUTS = 3
STEPS, BATCH, RATE = 250, 256, 0.02
# Documents that a count must outweigh before a word or n-gram tells much.
PRIOR = 6.0
_WINDOWS_AT_ONCE = 1 << 13


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class WindowNetwork:
    """Bidirectional GRU with attention pooling; scores windows given as [step, window, input]."""

    def __init__(self, inputs: int = INPUTS, hidden: int = HIDDEN, seed: int = 1, kind=np.float32):
        rng = np.random.default_rng(seed)
        self.hidden = hidden
        self.p = {f"{n}{d}": rng.normal(0, 0.4, shape) for d in "fb" for n, shape in (
            ("in", (inputs, 3 * hidden)), ("gate", (hidden, 2 * hidden)), ("cand", (hidden, hidden)),
            ("bias", (3 * hidden,)))}
        self.p |= {"look": rng.normal(0, 0.4, 2 * hidden), "out": rng.normal(0, 0.4, 2 * hidden),
                   "shift": np.zeros(1)}
        self.p = {k: v.astype(kind) for k, v in self.p.items()}

    def _run(self, x: np.ndarray, there: np.ndarray, way: str, keep: list | None) -> np.ndarray:
        p, size = self.p, self.hidden
        steps = range(len(x)) if way == "f" else range(len(x) - 1, -1, -1)
        states = np.empty((*x.shape[:2], size), x.dtype)
        h = np.zeros((x.shape[1], size), x.dtype)
        fed = x @ p["in" + way] + p["bias" + way]
        for t in steps:
            gates = _sigmoid(fed[t, :, :2 * size] + h @ p["gate" + way])
            update, reset = gates[:, :size] * there[t][:, None], gates[:, size:]
            cand = np.tanh(fed[t, :, 2 * size:] + (reset * h) @ p["cand" + way])
            if keep is not None:
                keep.append((t, h, gates, update, reset, cand))
            h = h + update * (cand - h)
            states[t] = h
        return states

    def forward(self, x: np.ndarray, there: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Log-odds of each window; ``there`` [step, window] is 0 past a text's end."""
        tapes = {w: [] if keep is not None else None for w in "fb"}
        states = np.concatenate([self._run(x, there, w, tapes[w]) for w in "fb"], axis=2)
        looks = states @ self.p["look"] + (there - 1) * 1e4
        looks = np.exp(looks - looks.max(axis=0))
        looks /= looks.sum(axis=0)
        pooled = np.einsum("tn,tnh->nh", looks, states)
        if keep is not None:
            keep.update(tapes=tapes, states=states, looks=looks, pooled=pooled)
        return pooled @ self.p["out"] + self.p["shift"]

    def gradients(self, x: np.ndarray, there: np.ndarray, label: np.ndarray) -> dict:
        """Gradients of the mean cross-entropy, by walking the steps backwards."""
        keep: dict = {}
        error = (_sigmoid(self.forward(x, there, keep)) - label) / len(label)
        p, size, states, looks = self.p, self.hidden, keep["states"], keep["looks"]
        g = {"out": keep["pooled"].T @ error, "shift": error.sum(keepdims=True)}
        pooled = error[:, None] * p["out"]
        d = np.einsum("tnh,nh->tn", states, pooled)
        d = looks * (d - (looks * d).sum(axis=0))
        g["look"] = np.einsum("tn,tnh->h", d, states)
        into = looks[:, :, None] * pooled + d[:, :, None] * p["look"]
        for way, part in (("f", into[:, :, :size]), ("b", into[:, :, size:])):
            for n in ("in", "gate", "cand", "bias"):
                g[n + way] = np.zeros_like(p[n + way])
            dh = np.zeros_like(part[0])
            for t, h, gates, update, reset, cand in reversed(keep["tapes"][way]):
                dh = dh + part[t]
                dc = dh * update * (1 - cand ** 2)
                du = dh * (cand - h) * there[t][:, None]
                back = dc @ p["cand" + way].T
                dg = np.concatenate([du, back * h], axis=1) * gates * (1 - gates)
                fed = np.concatenate([dg, dc], axis=1)
                g["in" + way] += x[t].T @ fed
                g["bias" + way] += fed.sum(axis=0)
                g["gate" + way] += h.T @ dg
                g["cand" + way] += (reset * h).T @ dc
                dh = dh * (1 - update) + back * reset + dg @ p["gate" + way].T
        return g

    def train(self, x: np.ndarray, there: np.ndarray, label: np.ndarray, steps: int = STEPS) -> None:
        """Adam over random batches with as many toxic as other windows."""
        rng = np.random.default_rng(2)
        sides = [np.flatnonzero(label == k) for k in (0, 1)]
        mean = {k: np.zeros_like(v) for k, v in self.p.items()}
        square = {k: np.zeros_like(v) for k, v in self.p.items()}
        for n in range(1, steps + 1):
            rows = np.concatenate([rng.choice(s, BATCH // 2) for s in sides])
            for k, g in self.gradients(x[:, rows], there[:, rows], label[rows]).items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                self.p[k] -= (RATE * mean[k] / (1 - 0.9 ** n) / (np.sqrt(square[k] / (1 - 0.99 ** n)) + 1e-6)
                              ).astype(self.p[k].dtype)


@dataclass
class ToxicityModel:
    """Weights of words and n-grams, the network, and how a text's highest log-odds calibrate."""

    words: np.ndarray
    grams: np.ndarray
    network: WindowNetwork
    slope: float
    offset: float


def word_inputs(words: ByteWords, word_weights: np.ndarray, gram_weights: np.ndarray) -> np.ndarray:
    """Per word: its own weight, its highest n-gram weight and their mean over its bytes."""
    if not len(words.starts):
        return np.zeros((0, INPUTS), np.float32)
    grams = gram_weights[words.grams(GRAM, BITS)]
    length = (words.ends - words.starts).astype(np.float32)
    return np.stack([word_weights[words.whole(BITS)], np.maximum.reduceat(grams, words.starts),
                     np.add.reduceat(grams, words.starts) / length], axis=1)


def windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start word and text of all overlapping windows; together they cover every word."""
    n = np.maximum(1, -(-(np.diff(first) - (WINDOW - STRIDE)) // STRIDE))
    owner = np.repeat(np.arange(len(n)), n)
    turn = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
    return first[owner] + turn * STRIDE, owner


def cut(inputs: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The inputs of windows as [step, window, input], and which steps lie inside the text."""
    rows = begin + np.arange(WINDOW)[:, None]
    there = rows < end
    x = np.vstack([inputs, np.zeros((1, INPUTS), np.float32)])[np.where(there, rows, len(inputs))]
    return x, there.astype(np.float32)


def highest_odds(words: ByteWords, model: ToxicityModel) -> np.ndarray:
    """The highest log-odds among each text's windows."""
    inputs = word_inputs(words, model.words, model.grams)
    begin, owner = windows(words.first)
    odds = np.concatenate([model.network.forward(*cut(inputs, begin[k:k + _WINDOWS_AT_ONCE], words.first[
        owner[k:k + _WINDOWS_AT_ONCE] + 1])) for k in range(0, len(begin), _WINDOWS_AT_ONCE)])
    return np.maximum.reduceat(odds, np.searchsorted(owner, np.arange(len(words.first) - 1)))


def _weights(texts: list, codes, total: np.ndarray) -> np.ndarray:
    """Log-odds of a label by the documents that hold each code, drawn to 0 where they are few."""
    counts = np.zeros((2, 1 << BITS))
    for words, labels in texts:
        owner, code = codes(words)
        once = np.unique(owner.astype(np.int64) << BITS | code.astype(np.int64))
        counts += [np.bincount(once[labels[once >> BITS] == k] & (1 << BITS) - 1, minlength=1 << BITS)
                   for k in (0, 1)]
    share = total[1] / total.sum()
    return np.log((counts[1] + PRIOR * share) / share / (counts[0] + PRIOR * (1 - share)) * (1 - share)
                  ).astype(np.float32)


def _calibrate(odds: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Logistic regression of the labels on one number, drawn slightly to a small slope."""
    a, b = 0.0, 0.0
    center, scale = odds.mean(), odds.std() + 1e-6
    x = np.stack([(odds - center) / scale, np.ones_like(odds)], axis=1).astype(np.float64)
    for _ in range(30):
        p = _sigmoid(x @ [a, b])
        hess = (x * (p * (1 - p))[:, None]).T @ x + np.diag([0.5, 1e-3])
        a, b = np.array([a, b]) + np.linalg.solve(hess, x.T @ (label - p) - np.array([0.5 * a, 1e-3 * b]))
    return float(a / scale), float(b - a * center / scale)


def learn_toxicity(texts: pa.Table) -> ToxicityModel | float:
    """Train on ``text`` and ``toxic``; without both labels in each half, the constant share of 1."""
    halves: list[list] = [[], []]
    for batch in texts.combine_chunks().to_batches():
        labels = batch.column("toxic").to_numpy(zero_copy_only=False).astype(np.int64)
        for k, (lo, hi, words) in enumerate(text_slices(batch.column("text"), max(
                1, min(1 << 20, batch.nbytes // 8)))):
            halves[k % 2].append((words, labels[lo:hi]))
    totals = [np.bincount(np.concatenate([y for _, y in h] or [np.zeros(0, int)]), minlength=2) for h in halves]
    if not min(map(min, totals)):
        return float(sum(t[1] for t in totals) / max(1, sum(map(sum, totals))))

    def by_word(w: ByteWords):
        return np.repeat(np.arange(len(w.first) - 1), np.diff(w.first)), w.whole(BITS)

    def by_gram(w: ByteWords):
        ends = np.append(w.starts, len(w.data))[w.first]
        ends[0] = 0
        return np.repeat(np.arange(len(ends) - 1), np.diff(ends)), w.grams(GRAM, BITS)

    model = ToxicityModel(_weights(halves[0], by_word, totals[0]), _weights(halves[0], by_gram, totals[0]),
                          WindowNetwork(), 1.0, 0.0)
    # A document's label holds for its most telling window; the others of toxic texts are left out.
    xs, theres, labels = [], [], []
    for words, label in halves[1]:
        inputs = word_inputs(words, model.words, model.grams)
        begin, owner = windows(words.first)
        x, there = cut(inputs, begin, words.first[owner + 1])
        tells = (x[:, :, 0] + x[:, :, 1]).max(axis=0)
        order = np.lexsort((-tells, owner))
        top = order[np.searchsorted(owner, np.arange(len(label)))]
        some = np.flatnonzero((label[owner] == 0) & (np.arange(len(owner)) % 5 == 0))
        for rows in (top, some):
            xs.append(x[:, rows])
            theres.append(there[:, rows])
            labels.append(label[owner[rows]])
    # Windows without a word, so that empty texts score as harmless.
    empty = 1 + sum(map(len, labels)) // 20
    xs.append(np.zeros((WINDOW, empty, INPUTS), np.float32))
    theres.append(np.zeros((WINDOW, empty), np.float32))
    labels.append(np.zeros(empty, np.int64))
    model.network.train(np.concatenate(xs, axis=1), np.concatenate(theres, axis=1),
                        np.concatenate(labels).astype(np.float32))
    odds = np.concatenate([highest_odds(w, model) for w, _ in halves[1]])
    model.slope, model.offset = _calibrate(odds, np.concatenate([y for _, y in halves[1]]))
    return model


def _score(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo, hi, words in text_slices(batch.column("text"), 2 << 20):
            score = _sigmoid(model.slope * highest_odds(words, model).astype(np.float64) + model.offset)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(lo, hi - lo), pa.array(score)], ["doc_id", "score"])


def toxicity_scores(documents: DataFrame, labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``(doc_id, score)`` of every text, learning from ``labelled`` (doc_id, text, toxic).

    Of more than ``sample_rows`` labelled texts, about as many are learned from.
    Scores lie between 0 and 1.  Null texts are scored as empty ones.  Where
    the labels hold no toxic or no other document, all texts get one score.
    """
    sample = bounded_sample(labelled.where("toxic in (0, 1)"), "doc_id", sample_rows).select("toxic", lowered(F.col("text")).alias("text"))
    model = learn_toxicity(sample.toArrow())
    if isinstance(model, float):
        return documents.select("doc_id", F.lit(model).alias("score"))
    return documents.select("doc_id", lowered(F.col("text")).alias("text")).mapInArrow(
        partial(_score, model=model), "doc_id long, score double")


def labelled_sample(documents: DataFrame, labels: DataFrame, most: int = SAMPLE_ROWS) -> DataFrame:
    """Texts of about ``most`` labelled documents that are not held out."""
    known = labels.where("toxic is not null").where(~held_out(F.col("doc_id"))).groupBy("doc_id").agg(
        F.max("toxic").alias("toxic"))
    # ``most`` rows of two numbers: small whatever the size of the labels.
    return documents.select("doc_id", "text").join(F.broadcast(bounded_sample(known, "doc_id", most)), "doc_id")


def without_toxic(documents: DataFrame, labelled: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``documents`` that score below ``threshold``; rows without doc_id stay."""
    bad = staged(toxicity_scores(documents, labelled).where(F.col("score") >= threshold)
                 .select("doc_id").distinct(), "toxic")
    return documents.join(broadcast_if_small(bad, F.lit(16)), "doc_id", "left_anti").select(documents.columns)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones."""
    docs = read(spark, root, "documents")
    scores = toxicity_scores(docs, labelled_sample(docs, read(spark, root, "labels")))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
