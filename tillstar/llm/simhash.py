"""SimHash near-duplicates, searched with BK-trees.

Each text becomes a 64-bit fingerprint, in which similar texts differ by few
bits.  Fingerprints within the allowed distance must agree on some blocks of
their bits, so each combination of agreeing blocks splits all fingerprints
into shards that hold every link between them.  In each shard a BK-tree (its
children keyed by their Hamming distance to the parent) finds the neighbours
along edges within the radius only.  Equal fingerprints meet once, as one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.components import connected_components
from tillstar.llm.staging import broadcast_if_small, read, staged

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
# Blocks of the 64 bits. With 3 differing bits, 2 of 5 blocks agree: shards share 25 bits or more.
BLOCKS = 5
# A shard with more fingerprints is dealt out to cells that each see two slices of it.
SLICE_ROWS = 4096
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text as a signed 64-bit number; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(width))) if len(words) >= width else [words]
    ones, n = np.zeros(64, np.int64), 0
    hashes = (xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles)
    while len(part := np.fromiter((h for h, _ in zip(hashes, range(_HASHES_AT_ONCE))), np.uint64)):
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
        n += len(part)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = [fingerprint(t.as_py(), width) for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(prints, pa.int64())], ["doc_id", "print"])


def shard_keys(value: Column, max_bits: int, blocks: int) -> Column:
    """One key for each choice of the blocks that must agree within ``max_bits`` differences."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(edges, edges[1:])]
    chosen = [sum(c) for c in combinations(masks, blocks - max_bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in chosen]
    return F.array(*[F.xxhash64(F.lit(i), value.bitwiseAND(F.lit(m)))
                     for i, m in enumerate(signed)])


class BKTree:
    """Numbers under Hamming distance; each child hangs at its distance to the parent."""

    def __init__(self):
        self.root = None

    def neighbours_then_add(self, value: int, radius: int) -> list[int]:
        """The numbers added before that lie within ``radius`` of ``value``."""
        if self.root is None:
            self.root = (value, {})
            return []
        found, todo = [], [self.root]
        while todo:
            other, children = todo.pop()
            d = (value ^ other).bit_count()
            if d <= radius:
                found.append(other)
            todo += [children[k] for k in range(d - radius, d + radius + 1) if k in children]
        node = self.root
        while (d := (value ^ node[0]).bit_count()) in node[1]:
            node = node[1][d]
        node[1][d] = (value, {})
        return found


def shard_links(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that connect the same numbers as all links within ``radius`` do, fewer than numbers."""
    tree, parent, links = BKTree(), {}, []

    def top(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for v in values:
        parent[v] = v
        for other in tree.neighbours_then_add(v & (1 << 64) - 1, radius):
            other = other - (1 << 64) if other >> 63 else other
            if (a := top(other)) != (b := top(v)):
                parent[a] = b
                links.append((v, other))
    return links


def _shard_links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Rows arrive sorted by shard and cell; only one cell is held at a time."""
    def out(links):
        a, b = zip(*links) if links else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())],
                                          ["a", "b"])

    cell, held = None, []
    for batch in batches:
        links = []
        keys = np.stack([batch.column(c).to_numpy() for c in ("shard", "cell")], axis=1)
        values = batch.column("print").to_numpy()
        if not len(values):
            continue
        cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for lo, hi in zip([0, *cuts], [*cuts, len(values)]):
            if (now := tuple(keys[lo])) != cell:
                if len(held) > 1:
                    links += shard_links(held, radius)
                cell, held = now, []
            held += values[lo:hi].tolist()
        yield out(links)
    if len(held) > 1:
        yield out(shard_links(held, radius))


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS, blocks: int = BLOCKS,
                      slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within ``max_bits`` bits.

    A shard of more than ``slice_rows`` fingerprints is cut into slices, and
    every pair of slices meets in a cell of its own, so no task holds more
    than two slices and no link is lost.
    """
    rows = prints.select("print", F.explode(shard_keys(F.col("print"), max_bits, blocks))
                         .alias("shard"))
    sizes = rows.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    # Fingerprints alone in their shard have no link there; the join drops them.
    rows = rows.join(sizes, "shard").withColumn("slices", F.ceil(F.col("n") / slice_rows))
    own = F.pmod(F.xxhash64("print"), F.col("slices"))
    rows = rows.withColumn("own", own).select("shard", "print", "own", "slices", F.explode(
        F.sequence(F.lit(0).cast("bigint"), F.col("slices") - 1)).alias("other"))
    cell = F.greatest("own", "other") * F.col("slices") + F.least("own", "other")
    # In a cell of one slice with itself, and only there, each number comes once by itself.
    rows = rows.select("shard", cell.alias("cell"), "print")
    return (rows.repartition("shard", "cell").sortWithinPartitions("shard", "cell", "print")
            .mapInArrow(partial(_shard_links, radius=max_bits), "a long, b long"))


def near_duplicate_groups(documents: DataFrame, width: int = SHINGLE_WORDS,
                          max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` per row of ``documents``.

    ``component_id`` is the smallest doc_id reachable over links of at most
    ``max_bits`` differing bits.  Null and empty texts have fingerprint zero
    and are linked like any other; a row without doc_id gets the component of
    the rows it resembles, or null where none has an id.
    """
    found = staged(documents.select("doc_id", "text").mapInArrow(
        partial(_fingerprints, width=width), "doc_id long, print long"), "fingerprints")
    first = staged(found.groupBy("print").agg(F.min("doc_id").alias("first")), "fingerprints")
    roots = connected_components(fingerprint_links(first.select("print"), max_bits))
    rooted = staged(first.join(roots, first["print"] == roots.node, "left").select(
        "print", "first", F.coalesce("root", "print").alias("root")), "fingerprints")
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = rooted.join(least, "root").select("print", "component_id")
    return found.join(groups, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def first_of_each_group(documents: DataFrame, width: int = SHINGLE_WORDS,
                        max_bits: int = MAX_BITS) -> DataFrame:
    """``documents`` without the near-duplicates of a document with a smaller doc_id.

    Of rows with the same doc_id one stays, chosen by a hash of its columns;
    rows without doc_id all stay.
    """
    ids = staged(near_duplicate_groups(documents, width, max_bits).where("doc_id is not null")
                 .groupBy("doc_id").agg(F.min("component_id").alias("component_id"),
                                        F.count(F.lit(1)).alias("n")), "groups")
    copies = ids.where("doc_id <> component_id").select("doc_id")
    repeated = ids.where("doc_id = component_id and n > 1").select("doc_id")
    if repeated.isEmpty():
        return _without(documents, copies)
    again = documents.join(broadcast_if_small(repeated, F.lit(16)), "doc_id", "left_semi").select(
        "doc_id", F.struct(*documents.columns).alias("document"))
    one = again.groupBy("doc_id").agg(F.min_by("document", F.xxhash64("document")).alias("document"))
    return _without(documents, copies.union(repeated)).union(one.select("document.*"))


def _without(documents: DataFrame, ids: DataFrame) -> DataFrame:
    return documents.join(broadcast_if_small(ids, F.lit(16)), "doc_id", "left_anti").select(
        documents.columns)


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document of the corpus."""
    return near_duplicate_groups(read(spark, root, "documents"))
