"""Near-duplicate vectors, found by counting collisions in many projections.

Vectors are projected on many random lines.  Two vectors collide on a line
when one lies in a window of fixed width centred on the other; windows are
read off the sorted projections.  Vectors of the wanted cosine collide on
almost all lines, others on few.  So only pairs with enough collisions are
compared exactly.  That count follows from the recall wanted.

Vectors of one label meet in blocks of bounded size.  In a large label most
blocks are spared: its lines are dealt into more groups than a pair may have
misses, so that a pair with enough collisions misses none in some group.  In
each group a vector is stored in one cell, by the sides of the first lines it
lies on, and asks in the cells that its windows reach.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.components import connected_components
from tillstar.llm.staging import broadcast_if_small, read, staged

MIN_COSINE = 0.98
RECALL = 0.9999
LINES = 30
# Half a window, in standard deviations of the projected difference of a pair at the least cosine.
WINDOW = 3.0
SEED = 12
# Vectors of a block that are stored, and that ask.
SLICE_ROWS = 2048
# Lines of which every pair is counted before most pairs are dropped.
_FIRST_LINES = 8
_ASKING_AT_ONCE = 256
_PAIRS_AT_ONCE = 1 << 15


@dataclass(frozen=True)
class Collisions:
    """How often, of ``lines`` windows, a pair may miss and still reach ``recall``."""

    min_cosine: float = MIN_COSINE
    recall: float = RECALL
    lines: int = LINES
    window: float = WINDOW

    @property
    def half_width(self) -> float:
        return self.window * math.sqrt(2 - 2 * self.min_cosine)

    @property
    def misses(self) -> int:
        miss = math.erfc(self.window / math.sqrt(2))
        reached, k = (1 - miss) ** self.lines, 0
        while reached < self.recall:
            k += 1
            reached += math.comb(self.lines, k) * miss ** k * (1 - miss) ** (self.lines - k)
        return k

    @property
    def group_lines(self) -> int:
        return self.lines // (self.misses + 1)

    def project(self, vectors: np.ndarray) -> np.ndarray:
        directions = np.random.default_rng(SEED).standard_normal((vectors.shape[1], self.lines))
        return vectors / np.linalg.norm(vectors, axis=1)[:, None] @ directions

    def reached(self, asking: np.ndarray, above: np.ndarray) -> np.ndarray:
        """Whether a window around ``asking`` reaches the side of zero that ``above`` names."""
        return np.where(above, asking >= -self.half_width, asking < self.half_width)


def _vectors(column: pa.Array) -> np.ndarray:
    """Vectors of one length, each scaled by a power of two so that its squares can't overflow."""
    rows = column.flatten().cast(pa.float64()).to_numpy().reshape(len(column), -1)
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1))[1][:, None])


def _placed(batches: Iterator[pa.RecordBatch], rule: Collisions) -> Iterator[pa.RecordBatch]:
    """Each vector once per group in the cell that stores it, and in each cell where it asks.

    A cell's number holds the number of lines that cut the label, the group and the sides.
    """
    for batch in batches:
        shape = np.stack([batch.column(c).to_numpy() for c in ("width", "cuts")], axis=1)
        for width, cuts in np.unique(shape, axis=0):
            rows = np.flatnonzero((shape == (width, cuts)).all(axis=1))
            lines = rule.project(_vectors(batch.column("embedding").take(pa.array(rows))))
            for group in range(rule.misses + 1 if cuts else 1):
                stored, asks = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
                who = np.arange(len(rows))
                for line in range(group * rule.group_lines, group * rule.group_lines + cuts):
                    stored = 2 * stored + (lines[:, line] >= 0)
                    sides = [rule.reached(lines[who, line], np.bool_(side)) for side in (False, True)]
                    asks = np.concatenate([2 * asks[s] + i for i, s in enumerate(sides)])
                    who = np.concatenate([who[s] for s in sides])
                for asking, places, cell in ((False, np.arange(len(rows)), stored), (True, who, asks)):
                    out = batch.select(["node", "n", "kind", "embedding"]).take(pa.array(rows[places]))
                    yield pa.RecordBatch.from_arrays(
                        [*out.columns, pa.array(cell | int(cuts) << 40 | group << 32),
                         pa.array(np.full(len(places), asking))], [*out.schema.names, "cell", "asks"])


def colliding_pairs(stored: np.ndarray, asking: np.ndarray, rule: Collisions) -> tuple[np.ndarray, np.ndarray]:
    """Places ``(asking, stored)`` of the pairs that collide on enough lines."""
    order = stored.argsort(axis=0)
    rank = np.empty(order.shape, np.uint16)
    np.put_along_axis(rank, order, np.arange(len(order), dtype=np.uint16)[:, None], axis=0)
    begin, size = np.empty(asking.shape, np.uint16), np.empty(asking.shape, np.uint16)
    for line in range(rule.lines):
        sides = np.searchsorted(stored[order[:, line], line],
                                asking[:, line] + [[-rule.half_width], [rule.half_width]])
        begin[:, line], size[:, line] = sides[0], sides[1] - sides[0]
    # A place before the window wraps around to a large number.
    missed = np.zeros((len(asking), len(stored)), np.uint8)
    for line in range(min(_FIRST_LINES, rule.lines)):
        missed += rank[:, line] - begin[:, line, None] >= size[:, line, None]
    a, s = np.nonzero(missed <= rule.misses)
    missed = missed[a, s]
    for line in range(_FIRST_LINES, rule.lines):
        missed += rank[s, line] - begin[a, line] >= size[a, line]
        near = missed <= rule.misses
        a, s, missed = a[near], s[near], missed[near]
    return a, s


def _cosines(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", x, y) / np.sqrt(
        np.einsum("ij,ij->i", x, x) * np.einsum("ij,ij->i", y, y))


def _first_meeting(asking: np.ndarray, stored: np.ndarray, cell: int, rule: Collisions) -> np.ndarray:
    """Whether pairs of projected vectors meet in no group before that of ``cell``."""
    cuts, group = cell >> 40, cell >> 32 & 0xFF
    first = np.ones(len(asking), bool)
    for g in range(group):
        lines = slice(g * rule.group_lines, g * rule.group_lines + cuts)
        first &= ~rule.reached(asking[:, lines], stored[:, lines] >= 0).all(axis=1)
    return first


def _joined(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root`` after its trees that hold ``a`` and ``b`` are joined, pair by pair."""
    while len(a):
        lo, hi = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = lo < hi
        a, b = a[apart], b[apart]
        root[hi[apart]] = lo[apart]
        while (root[root] != root).any():
            root = root[root]
    return root


def block_links(nodes: np.ndarray, copies: np.ndarray, vectors: np.ndarray, asks: np.ndarray,
                cell: int, rule: Collisions) -> pa.RecordBatch:
    """Links of one block: ``(node, other, n)``.

    ``n`` counts the stored vectors linked with an asking ``node``, and
    ``other`` is one vector that all those it is connected with share.
    """
    lines = rule.project(vectors)
    stored, asking = np.flatnonzero(~asks), np.flatnonzero(asks)
    names, place = np.unique(nodes, return_inverse=True)
    found, root = np.zeros(len(names), np.int64), np.arange(len(names))
    for begin in range(0, len(asking) if len(stored) else 0, _ASKING_AT_ONCE):
        part = asking[begin:begin + _ASKING_AT_ONCE]
        a, s = colliding_pairs(lines[stored], lines[part], rule)
        a, s = part[a], stored[s]
        for k in range(0, len(a), _PAIRS_AT_ONCE):
            x, y = a[k:k + _PAIRS_AT_ONCE], s[k:k + _PAIRS_AT_ONCE]
            near = (_cosines(vectors[x], vectors[y]) >= rule.min_cosine) & (nodes[x] != nodes[y])
            x, y = x[near], y[near]
            near = _first_meeting(lines[x], lines[y], cell, rule)
            x, y = x[near], y[near]
            found += np.bincount(place[x], copies[y], len(names)).astype(np.int64)
            root = _joined(root, place[x], place[y])
    live = (found > 0) | (root != np.arange(len(names)))
    return pa.RecordBatch.from_arrays([pa.array(c[live]) for c in (names, names[root], found)],
                                      ["node", "other", "n"])


def _blocks(batches: Iterator[pa.RecordBatch], rule: Collisions) -> Iterator[pa.RecordBatch]:
    """Rows arrive sorted by block; only one block is held at a time."""
    block, held = None, []

    def links() -> pa.RecordBatch:
        rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        nodes, copies, asks = (rows.column(c).to_numpy(zero_copy_only=False) for c in ("node", "n", "asks"))
        return block_links(nodes, copies, _vectors(rows.column("embedding")), asks, block[1], rule)

    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(c).to_numpy() for c in ("kind", "cell", "piece")], axis=1)
        cuts = [0, *np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1, len(keys)]
        for lo, hi in zip(cuts, cuts[1:]):
            if (now := tuple(keys[lo].tolist())) != block:
                if held:
                    yield links()
                block, held = now, []
            held.append(batch.slice(lo, hi - lo))
    if held:
        yield links()


def vector_links(vectors: DataFrame, rule: Collisions = Collisions(),
                 slice_rows: int = SLICE_ROWS) -> DataFrame:
    """``(node, other, n)``: links of different ``vectors`` (node, n, label, embedding) of one label.

    The sum of ``n`` over a node counts its linked vectors, each as often as
    its own ``n`` says.  The pairs ``(node, other)`` connect what links connect.
    """
    width = F.size("embedding").alias("width")
    sizes = vectors.groupBy("label", width).agg(F.count(F.lit(1)).alias("total"))
    # Fewer cuts than this cost more in repeated rows than they spare.
    cuts = F.when(F.col("total") > 16 * slice_rows, F.least(
        F.lit(rule.group_lines), F.ceil(F.log2(F.col("total") / slice_rows)))).otherwise(0)
    sizes = sizes.select("label", "width", cuts.cast("long").alias("cuts"))
    sized = vectors.withColumn("width", width).join(
        broadcast_if_small(sizes, F.lit(64)), ["label", "width"]).select(
        "node", "n", F.xxhash64("label", "width").alias("kind"), "width", "cuts", "embedding")
    kind = vectors.schema["embedding"].dataType.simpleString()
    placed = sized.mapInArrow(partial(_placed, rule=rule), f"node long, n long, kind long, "
                              f"embedding {kind}, cell long, asks boolean")
    slices = lambda asks: F.ceil(F.count(F.when(F.col("asks") == asks, 1)) / slice_rows)
    counts = staged(placed.groupBy("kind", "cell").agg(
        slices(False).alias("stored"), slices(True).alias("asking")).where("stored * asking > 0"), "cells")
    rows = placed.join(broadcast_if_small(counts, F.lit(32)), ["kind", "cell"])
    own, others = (F.when(F.col("asks"), F.col(a)).otherwise(F.col(b))
                   for a, b in (("asking", "stored"), ("stored", "asking")))
    rows = rows.withColumn("own", F.pmod(F.xxhash64("node"), own)).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), others - 1)))
    piece = F.when(F.col("asks"), F.col("own") * F.col("stored") + F.col("other")).otherwise(
        F.col("other") * F.col("stored") + F.col("own"))
    block = ["kind", "cell", "piece"]
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # A fixed number of tasks: blocks are small, but the work on them is not.
    return (rows.select(*block[:2], piece.alias("piece"), "asks", "node", "n", "embedding")
            .repartition(parts, *block).sortWithinPartitions(*block)
            .mapInArrow(partial(_blocks, rule=rule), "node long, other long, n long"))


def _usable(embedding: Column) -> Column:
    odd = F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == math.inf))
    return ~odd & F.exists(embedding, lambda x: x != 0)


def near_duplicate_vectors(embeddings: DataFrame, rule: Collisions = Collisions(),
                           slice_rows: int = SLICE_ROWS) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` per row of ``embeddings`` (vec_id, embedding, label).

    Vectors are linked when their labels and lengths are equal and their
    cosine is at least ``rule.min_cosine``.  Vectors that are null, empty,
    zero or hold null or non-finite components, and those without label or
    vec_id, link with nothing and are their own component.  Equal vectors are
    compared as one and counted each.  Rows that repeat a vec_id count as
    vectors of their own; if they differ, each has the links of them all.
    """
    rows = embeddings.select("vec_id", "label", "embedding")
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & _usable(F.col("embedding")))
    vectors = staged(usable.groupBy("label", "embedding").agg(
        F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("n")), "vectors")
    links = staged(vector_links(vectors, rule, slice_rows), "links")
    roots = connected_components(links.select("node", "other"))
    counts = links.groupBy("node").agg(F.sum("n").alias("linked"))
    known = staged(counts.join(roots, "node", "full").select("node", "linked", "root"), "known")
    copied = vectors.where("n > 1").select("label", "embedding", "node", (F.col("n") - 1).alias("copies"))
    size = F.size("embedding") * 8 + 32
    found = (usable.join(broadcast_if_small(copied, size), ["label", "embedding"], "left")
             .select("vec_id", F.coalesce("node", "vec_id").alias("node"), "copies")
             .join(broadcast_if_small(known, F.lit(48)), "node", "left"))
    none = rows.where(~F.coalesce(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & _usable(
        F.col("embedding")), F.lit(False))).select("vec_id", F.lit(0).cast("long"), "vec_id")
    every = found.select(
        "vec_id", (F.coalesce("linked", F.lit(0)) + F.coalesce("copies", F.lit(0))).alias("n_links"),
        F.coalesce("root", "node").alias("component_id")).union(none)
    return every.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_links(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicates among all embeddings of the corpus."""
    return near_duplicate_vectors(read(spark, root, "embeddings"))
