"""Benchmark passages are found with changed words, and clean texts stay."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tillstar.llm.spaced_seeds import benchmark_overlaps, longest_stretch, without_benchmark

DOCS = "doc_id long, text string, item_id string"


def words(rng, n):
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


def test_exact_and_changed_passages(spark):
    rng = random.Random(3)
    items = [words(rng, 20) for _ in range(8)]
    bench = [(i, " ".join(w)) for i, w in enumerate(items)] + [(90, None), (91, ""), (92, "too short")]
    bench.append((93, bench[0][1]))
    changed = list(items[1])
    changed[6] = changed[13] = "other"
    docs = [
        (1, " ".join(words(rng, 30) + items[0] + words(rng, 30)), "x"),
        (2, "“" + " ".join(changed).upper() + "!”", None),
        (3, " ".join(items[2][8:] + words(rng, 4000)), None),
        (4, " ".join(words(rng, 5000)), None), (5, None, None), (6, "", None),
        (7, " ".join(items[3][:6] + words(rng, 20)), None),
    ]
    df, b = spark.createDataFrame(docs, DOCS), spark.createDataFrame(bench, "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in benchmark_overlaps(df, b).collect()}
    assert set(found) == {(1, 0), (1, 93), (2, 1), (3, 2)}
    r = found[1, 0]
    assert (r.first_word, r.n_words, r.item_word, r.equal_words) == (30, 20, 0, 20)
    assert (found[2, 1].n_words, found[2, 1].equal_words) == (20, 18)
    assert (found[3, 2].n_words, found[3, 2].item_word) == (12, 8)
    kept = without_benchmark(df, b)
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect()) == [4, 5, 6, 7]


def test_blocks_of_the_benchmark_find_the_same(spark):
    rng = random.Random(4)
    items = [words(rng, 15) for _ in range(12)]
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] * 2 + [
        (None, " ".join(items[0]))], "item_id long, text string")
    docs = spark.createDataFrame([(i, " ".join(words(rng, 9) + w), None) for i, w in enumerate(items)], DOCS)
    whole = benchmark_overlaps(docs, bench).collect()
    assert {(r.doc_id, r.item_id) for r in whole} == {(i, i) for i in range(12)} | {(0, None)}
    assert set(whole) == set(benchmark_overlaps(docs, bench, block_bytes=10_000).collect())


def test_scattered_changes_leave_a_passage(spark):
    rng = random.Random(5)
    items = [words(rng, 15) for _ in range(40)]
    docs = []
    for i, item in enumerate(items):
        copy = list(item)
        for at in (4, 10) if i == 0 else rng.sample(range(15), 3):
            copy[at] = "other"
        docs.append((i, " ".join(words(rng, 20) + copy + words(rng, 20)), None))
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    found = {r.doc_id: r for r in benchmark_overlaps(spark.createDataFrame(docs, DOCS), bench).collect()}
    assert (found[0].first_word, found[0].n_words, found[0].item_word, found[0].equal_words) == (20, 15, 0, 13)
    for i, text, _ in docs[1:]:
        near = text.split()[20:35]
        # A seed needs six words in a row of which only the third or fourth may differ.
        same = [a == b for a, b in zip(near, items[i])]
        seeded = any(all(same[k + j] for j in range(6) if j != gap) for k in range(10) for gap in (2, 3))
        assert (i in found) == seeded
        assert not seeded or (found[i].n_words, found[i].equal_words) == (15, 12)


def test_longest_stretch_against_all_stretches(spark):
    rng = random.Random(6)
    rows = [[rng.random() < 0.75 for _ in range(rng.randrange(1, 40))] for _ in range(300)]
    df = spark.createDataFrame([(i, [k for k, e in enumerate(r) if not e], len(r)) for i, r in enumerate(rows)],
                               "i int, changed array<int>, n int")
    for i, best in df.select("i", longest_stretch(F.col("changed"), F.col("n"), 0.8)).collect():
        r = rows[i]
        assert tuple(best) == max([(b - a, -a, sum(r[a:b])) for a in range(len(r)) for b in range(a + 1, len(r) + 1)
                                   if 5 * sum(r[a:b]) >= 4 * (b - a)], default=(0, 0, 0))


def test_short_items_match_as_exact_copies(spark):
    bench = spark.createDataFrame([(1, "Red, green; blue?"), (2, "one two three four five six seven")],
                                  "item_id long, text string")
    docs = spark.createDataFrame([
        (1, "a red green blue b", None), (2, "red green b blue", None), (3, "red green", None),
        (4, "one two three four five six seven", None), (5, "one two three 4 five six seven", None)], DOCS)
    found = {tuple(r) for r in benchmark_overlaps(docs, bench).collect()}
    assert found == {(1, 1, 1, 3, 0, 3), (4, 2, 0, 7, 0, 7)}


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    bench = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_overlaps(none, bench).count() == 0
    one = spark.createDataFrame([(1, "a b c", None)], DOCS)
    assert without_benchmark(one, bench).count() == 1
