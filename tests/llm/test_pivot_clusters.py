"""Clusters against plain k-means in Python's own whole numbers."""

from __future__ import annotations

import hashlib
import math
import random

from tillstar.llm.pivot_clusters import clustered

ROWS = "vec_id long, embedding array<double>, cluster string"


def plain_clusters(rows, k, rounds, width):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)]
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    centers = [v for _, v in sorted(kept, key=lambda r: (r[0] is None, sha(f"1:{r[0]}"), r[1]))[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centers))

    for _ in range(rounds):
        groups = [[] for _ in centers]
        for _, v in kept:
            groups[nearest(v)[1]].append(v)
        centers = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centers)]
    found = [(i, *nearest(v)) for i, v in kept]
    total = sum(d for _, d, _ in found)
    return sorted(((i, j, d, sum(e for _, e, g in found if g == j), total, sha(",".join(map(str, centers[j]))))
                   for i, d, j in found), key=repr)


def test_clusters_match_plain_ones(spark):
    rng = random.Random(5)
    middles = [[rng.gauss(0, 3) for _ in range(4)] for _ in range(6)]
    rows = [(i, [x + rng.gauss(0, 1) for x in rng.choice(middles)]) for i in range(400)]
    # Grid points give ties; the rest is odd on purpose.
    rows += [(1000 + i, [float(i % 3), float(i % 2), 0.0, 0.0]) for i in range(60)]
    rows += [(2000, None), (2001, []), (2002, [1.0] * 5), (2003, [1.0, None, 0.0, 0.0]),
             (2004, [math.nan, 0.0, 0.0, 0.0]), (2005, [math.inf, 0.0, 0.0, 0.0]),
             (2006, [-1e5, 1e5, 0.0, -0.0]), (3, rows[3][1]), (3, [9.0] * 4), (None, [1.0] * 4)]
    df = spark.createDataFrame([(i, v, "x") for i, v in rows], ROWS).repartition(5)
    for k, rounds in ((7, 3), (1, 1), (1000, 1)):
        out = clustered(df, clusters=k, rounds=rounds, width=4, pivots=3)
        assert sorted(map(tuple, out.collect()), key=repr) == plain_clusters(rows, k, rounds, 4)


def test_too_large_and_empty(spark):
    assert clustered(spark.createDataFrame([(1, [1e300] * 64, "x")], ROWS)).count() == 0
    assert clustered(spark.createDataFrame([], ROWS)).columns[-1] == "centroid_sha256"
