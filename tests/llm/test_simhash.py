"""Fingerprints against a plain count, groups against a search over all pairs."""

from __future__ import annotations

import random
import re

import xxhash

from tillstar.llm import simhash

DOCS = "doc_id long, text string, component_id string"


def plain_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(
        rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    if not words:
        return 0
    n = max(1, len(words) - 2)
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(n)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > n)


def plain_groups(prints):
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3)
    return group


def test_groups_match_all_pairs(spark):
    rng = random.Random(7)
    base = [[f"W{rng.randrange(10**6)}" for _ in range(300)] for _ in range(6)]
    texts = [None, "", " \n", "one", "ONE", "one two", "Ärger ärger"]
    for words in base:
        for changes in (0, 0, 1, 2, 4, 40):
            w = list(words)
            for _ in range(changes):
                w[rng.randrange(300)] = "x"
            texts.append(" ".join(w))
    rows = [(i + 10, t, "x") for i, t in enumerate(texts)]
    out = simhash.near_duplicate_groups(spark.createDataFrame(rows, DOCS)).collect()
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    assert {r.doc_id: int(r.fingerprint, 16) for r in out} == prints
    groups = plain_groups(prints)
    assert {r.doc_id: r.component_id for r in out} == groups
    kept = simhash.first_of_each_group(spark.createDataFrame(rows, DOCS))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(groups.values()))


def test_chains_in_sliced_shards_stay_connected(spark):
    rng = random.Random(9)
    chain = [rng.getrandbits(62)]
    for i in range(80):
        chain.append(chain[-1] ^ 7 << 3 * (i % 20))
    values = sorted(set(chain) | {rng.getrandbits(62) for _ in range(50)})
    df = spark.createDataFrame([(v,) for v in values], "print long")
    links = simhash.fingerprint_links(df, slice_rows=4)
    roots = {r.node: r.root for r in simhash.connected_components(links).collect()}
    expected = plain_groups({v: v for v in values})
    assert {v: roots.get(v, v) for v in values} == expected


def test_one_row_of_a_repeated_id_stays(spark):
    text = " ".join(f"w{i}" for i in range(50))
    other = " ".join(f"v{i}" for i in range(50))
    rows = [(1, text, "a"), (1, text, "a"), (2, text, None), (3, other, "b"), (None, other, "c")]
    kept = simhash.first_of_each_group(spark.createDataFrame(rows, DOCS))
    assert kept.columns == ["doc_id", "text", "component_id"]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [(1, text, "a"), (3, other, "b"), (None, other, "c")], key=str)


def test_empty_table(spark):
    assert simhash.near_duplicate_groups(spark.createDataFrame([], DOCS)).count() == 0
