"""Gradients against differences, and accuracy on documents kept out of training."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from tillstar.llm import toxicity
from tillstar.llm.byte_words import text_slices

DOCS = "doc_id long, text string, score string"


def test_gradients_match_differences():
    rng = np.random.default_rng(5)
    net = toxicity.WindowNetwork(inputs=3, hidden=2, kind=np.float64)
    x, label = rng.normal(size=(5, 4, 3)), np.array([0, 1, 1, 0.0])
    there = (np.arange(5)[:, None] < [5, 3, 1, 4]).astype(float)

    def loss():
        odds = net.forward(x, there)
        return np.mean(np.log1p(np.exp(odds)) - label * odds)

    for name, g in net.gradients(x, there, label).items():
        flat, size = net.p[name].reshape(-1), 1e-5
        for i in range(len(flat)):
            kept = flat[i]
            flat[i] = kept + size
            up = loss()
            flat[i] = kept - size
            down = loss()
            flat[i] = kept
            assert abs((up - down) / (2 * size) - g.reshape(-1)[i]) < 1e-6, name


def test_windows_cover_every_word():
    first = np.array([0, 0, 5, 37, 69, 400])
    begin, owner = toxicity.windows(first)
    seen = {w for b, o in zip(begin, owner) for w in range(b, min(b + toxicity.WINDOW, first[o + 1]))}
    assert seen == set(range(400)) and set(owner) == set(range(5))


def test_a_score_is_that_of_its_worst_window():
    """Each window scored alone by a plain loop over its words."""
    rng = np.random.default_rng(9)
    net = toxicity.WindowNetwork()
    net.p = {k: rng.normal(size=v.shape) for k, v in net.p.items()}
    model = toxicity.ToxicityModel(rng.normal(size=1 << toxicity.BITS), rng.normal(size=1 << toxicity.BITS), net, 1, 0)
    texts = ["", "one", " ".join(f"w{i}" for i in range(77)), "a bb ccc"]
    (_, _, words), = text_slices(pa.array([t + "\n" for t in texts]), 1 << 20)
    inputs, p = toxicity.word_inputs(words, model.words, model.grams), net.p
    sigmoid = lambda x: 1 / (1 + np.exp(-x))

    def states(xs, way):
        h, out = np.zeros(net.hidden), []
        for x in xs:
            fed = x @ p["in" + way] + p["bias" + way]
            update, reset = np.split(sigmoid(fed[:2 * net.hidden] + h @ p["gate" + way]), 2)
            h = h + update * (np.tanh(fed[2 * net.hidden:] + (reset * h) @ p["cand" + way]) - h)
            out.append(h)
        return np.array(out)

    found = toxicity.highest_odds(words, model)
    for i in range(1, len(texts)):
        own, odds = inputs[words.first[i]:words.first[i + 1]], []
        for begin in range(0, max(1, len(own) - (toxicity.WINDOW - toxicity.STRIDE)), toxicity.STRIDE):
            xs = own[begin:begin + toxicity.WINDOW]
            h = np.hstack([states(xs, "f"), states(xs[::-1], "b")[::-1]])
            looks = np.exp(h @ p["look"])
            odds.append(looks / looks.sum() @ h @ p["out"] + p["shift"][0])
        assert abs(found[i] - max(odds)) < 1e-4


def test_one_bad_word_in_a_long_text(spark):
    rng = random.Random(8)

    def text(n, bad):
        words = ["".join(rng.choices("abcdefg", k=4)) for _ in range(n)]
        for _ in range(bad):
            # A made-up insult with varying endings.
            words[rng.randrange(n)] = "zorkul" + rng.choice(["", "an", "ich", "er"])
        return " ".join(words)

    known = [(i, text(rng.randrange(5, 150), 2 * (i % 4 == 0)), int(i % 4 == 0)) for i in range(600)]
    rows = [(1, None, None), (2, "", None), (3, text(9000, 0), None), (4, text(3000, 0) + " zorkuler " + text(3000, 0), "x"),
            (5, "Zorkulan", None), (6, text(50, 0), None), (6, text(50, 0), None)]
    labelled = spark.createDataFrame(known, "doc_id long, text string, toxic int")
    df = spark.createDataFrame(rows, DOCS)
    out = sorted((r.doc_id, r.score >= 0.3) for r in toxicity.toxicity_scores(df, labelled).collect())
    assert out == [(1, False), (2, False), (3, False), (4, True), (5, True), (6, False), (6, False)]
    kept = toxicity.without_toxic(df, labelled)
    assert kept.columns == df.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 6, 6]


def test_no_labels_and_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string, toxic int")
    df = spark.createDataFrame([(1, "a", None)], DOCS)
    assert toxicity.toxicity_scores(df, none).first().score == 0
    assert toxicity.toxicity_scores(df.limit(0), none).count() == 0
