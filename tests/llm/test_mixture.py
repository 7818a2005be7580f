"""Targets against hand-worked shares; taken words come near them and reruns agree."""

from __future__ import annotations

import itertools
import random

from tillstar.llm import mixture

DOCS = "doc_id long, text string, source string, copies string"


def test_flight_keeps_counts_and_sizes():
    rng = random.Random(1)
    sizes = [rng.randrange(1, 500) for _ in range(400)]
    chances = [rng.choice([0.0, 0.3, 0.3, 0.7, 1.0]) for _ in sizes]
    out = mixture.flight(sizes, chances, rng)
    assert sum(0 < p < 1 for p in out) <= 2
    assert abs(sum(out) - sum(chances)) < 1e-6
    assert abs(sum(p * s for p, s in zip(out, sizes)) - sum(
        p * s for p, s in zip(chances, sizes))) < 1e-3
    assert set(mixture.land(sizes, out)) <= {0.0, 1.0}


def test_landing_is_the_nearest_of_all_subsets():
    rng = random.Random(6)
    for _ in range(200):
        sizes = [rng.randrange(1, 60) for _ in range(6)]
        chances = [rng.choice([0.0, 1.0, 0.2, 0.5, 0.9]) for _ in sizes]
        want = sum(p * s for p, s in zip(chances, sizes))
        out = mixture.land(sizes, chances)
        assert all(o == p for o, p in zip(out, chances) if p in (0, 1))
        nearest = min(abs(sum(s for s, t in zip(sizes, take) if t) - want)
                      for take in itertools.product((0, 1), repeat=6)
                      if all(t == p for t, p in zip(take, chances) if p in (0, 1)))
        assert abs(abs(sum(p * s for p, s in zip(out, sizes)) - want) - nearest) < 1e-9


def test_targets_reshare_what_a_source_cannot_give(spark):
    # Weights 1, 2, 3, 1 over 700 words; b is held to 3 times 10 words.
    rows = [("a", 300), ("b", 10), ("é", 300), (None, 90)]
    df = spark.createDataFrame(rows, "source string, source_size long")
    got = {r.source: r.target for r in mixture.source_targets(df).collect()}
    level = (700 - 30) / 5
    assert {k: round(v, 6) for k, v in got.items()} == {
        "a": level, "b": 30.0, "é": 3 * level, None: level}


def test_words_taken(spark):
    rng = random.Random(2)
    rows = [(i, " ".join("w" * rng.randrange(1, 200)), rng.choice("aaaaabc") if i % 9 else None, "x")
            for i in range(3000)]
    rows += [(5000, None, "a", None), (5001, "", "z", None), (5002, " \t", None, None)]
    df = spark.createDataFrame(rows, DOCS)
    out = mixture.mix_sources(df).collect()
    assert sorted(r.doc_id for r in out) == sorted(r[0] for r in rows)
    again = mixture.mix_sources(df.repartition(7)).collect()
    assert {r.doc_id: r.taken for r in out} == {r.doc_id: r.taken for r in again}
    assert all(r.taken <= 3 * r.size and r.taken == r.copies * r.size for r in out)
    for s in {r.source for r in out}:
        mine = [r for r in out if r.source == s]
        assert sum(r.size for r in mine) == mine[0].source_size
        assert abs(sum(r.taken for r in mine) - mine[0].target) <= 200
    docs = mixture.mixed_documents(df)
    assert docs.columns == df.columns and docs.count() == sum(r.copies for r in out)


def test_large_sources_take_several_flights(spark):
    rows = [(1, i, 1 + i % 50, 0.25) for i in range(1000)]
    df = spark.createDataFrame(rows, "place long, doc_id long, size long, chance double")
    out = mixture.settle_chances(df, flight_rows=100).collect()
    assert len(out) == 1000 and {r.chance for r in out} <= {0.0, 1.0}
    assert abs(sum(r.size * r.chance for r in out) - sum(r[2] for r in rows) / 4) < 50


def test_empty_table(spark):
    assert mixture.mix_sources(spark.createDataFrame([], DOCS)).count() == 0
