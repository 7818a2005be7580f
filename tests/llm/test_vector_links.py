"""Links and groups of vectors against a comparison of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tillstar.llm.vector_links import Collisions, near_duplicate_vectors

ROWS = "vec_id long, embedding array<double>, label string, n int, node string"


def plain_links(rows):
    """Links per row and smallest id reachable, from every pair."""
    def usable(r):
        return r[1] and r[2] is not None and all(x is not None and math.isfinite(x) for x in r[1]) and any(r[1])

    scaled = [np.array(r[1]) / max(map(abs, r[1])) if usable(r) else None for r in rows]
    unit = [None if v is None else v / np.linalg.norm(v) for v in scaled]
    linked = [[j for j, o in enumerate(rows) if j != i and unit[i] is not None and unit[j] is not None
               and r[2] == o[2] and len(r[1]) == len(o[1]) and unit[i] @ unit[j] >= 0.98]
              for i, r in enumerate(rows)]
    group = [r[0] for r in rows]
    for _ in rows:
        now = [min([group[i], *(group[j] for j in linked[i])]) for i in range(len(rows))]
        if now == group:
            break
        group = now
    return sorted((r[0], len(linked[i]), group[i], r[0] == group[i]) for i, r in enumerate(rows))


@pytest.mark.parametrize("slice_rows", [2048, 40, 6])
def test_links_match_all_pairs(spark, slice_rows):
    rng = np.random.default_rng(4)
    rows = []
    for label in ("a", "b"):
        for copies in [1] * 60 + [2] * 20 + [5] * 4 + [60]:
            middle = rng.standard_normal(16)
            middle /= np.linalg.norm(middle)
            for _ in range(copies):
                near = middle + rng.standard_normal(16) * 0.025
                rows.append((len(rows), (near * rng.uniform(0.1, 9)).tolist(), label))
    rows += [(len(rows) + i, rows[7][1], "a") for i in range(9)]
    odd = [(None, "a"), ([], "a"), ([0.0] * 16, "a"), ([1.0, None], "a"), ([1.0, math.nan], "a"),
           ([1.0, math.inf], "a"), (rows[7][1], None), ([1.0], "a"), ([2.0], "a"), ([-2.0], "a"),
           ([1e300] * 2, "b"), ([1e-300] * 2, "b"), ([1.0, 0.0], "b"), ([0.98, math.sqrt(1 - 0.97)], "b")]
    rows += [(5000 + i, v, l) for i, (v, l) in enumerate(odd)]
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], ROWS).repartition(3)
    out = near_duplicate_vectors(df, slice_rows=slice_rows).collect()
    assert sorted(map(tuple, out)) == plain_links(rows)


def test_count_follows_recall():
    assert [Collisions(recall=r).misses for r in (0.5, 0.99, 0.9999)] == [0, 1, 2]


def test_repeated_and_missing_ids(spark):
    rows = [(1, [1.0, 0.0], "a", 1, "x"), (1, [1.0, 0.0], "a", 1, "x"), (None, [1.0, 0.0], "a", 1, "x"),
            (2, [0.0, 1.0], "a", 1, "x"), (1, [0.0, 1.0], "b", 1, "x")]
    out = near_duplicate_vectors(spark.createDataFrame(rows, ROWS)).collect()
    assert sorted(map(tuple, out), key=repr) == [
        (1, 0, 1, True), (1, 1, 1, True), (1, 1, 1, True), (2, 0, 2, True), (None, 0, None, True)]


def test_empty_table(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], ROWS)).count() == 0
