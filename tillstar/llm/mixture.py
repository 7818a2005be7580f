"""Mixing sources to target weights by balanced sampling.

Each source gets a share of all words by its weight, but no more than a
multiple of what it has.  A source's documents are then taken whole, as often
as the share divided by the source's size says: the whole part for every
document, and the rest as an inclusion probability.  The cube method settles
these probabilities.  It moves three at a time along the direction that
changes neither the expected number of documents nor of words, until one of
them is 0 or 1.  At most two documents of a source stay open at the end; the
landing takes those that bring its words nearest to the target.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.llm.line_quality import split_words
from tillstar.llm.staging import broadcast_if_small, read, staged

WEIGHTS = (1.0, 2.0, 3.0)
MAX_REPEATS = 3
# Documents that one flight of the cube method runs over; a larger source takes several.
FLIGHT_ROWS = 2_000
_SURE = 1e-9


def source_targets(sources: DataFrame, weights=WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target``: each source's words in a mix as large as all sources together.

    ``sources`` has one row per ``source`` with its ``source_size``.  Sources
    in order of their code points, null last, take the weights in turn.  What
    a source cannot give goes to the others by weight, until none is above
    ``max_repeats`` times its size.  Each pass is one sum over the sources.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = staged(sources.withColumn("weight", F.get(
        F.array(*map(F.lit, weights)), F.pmod(place, F.lit(len(weights))))), "sources")
    cap = max_repeats * F.col("source_size")
    level, capped = 0.0, -1
    while True:
        full = F.col("weight") * level > cap
        now = sources.agg(
            F.sum("source_size").alias("total"), F.count_if(full).alias("capped"),
            F.sum(F.when(full, cap).otherwise(0)).alias("given"),
            F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).alias("open")).first()
        if now.capped == capped or not now.open:
            break
        capped, level = now.capped, (now.total - now.given) / now.open
    return sources.withColumn("target", F.least(F.col("weight") * level, cap.cast("double"))).drop(
        "weight")


def flight(sizes: list[int], chances: list[float], rng: random.Random) -> list[float]:
    """Move inclusion probabilities to 0 or 1, keeping their sum and that of the expected sizes.

    At most two probabilities stay in between.
    """
    out, open_ = list(chances), []
    for k, p in enumerate(chances):
        if _SURE < p < 1 - _SURE:
            open_.append(k)
        else:
            out[k] = float(round(p))
        if len(open_) < 3:
            continue
        a, b, c = (sizes[i] for i in open_)
        step = (c - b, a - c, b - a) if not a == b == c else (1, -1, 0)
        up = min((1 - out[i]) / s if s > 0 else out[i] / -s for i, s in zip(open_, step) if s)
        down = min(out[i] / s if s > 0 else (1 - out[i]) / -s for i, s in zip(open_, step) if s)
        move = up if rng.random() * (up + down) < down else -down
        for i, s in zip(open_, step):
            out[i] = min(1.0, max(0.0, out[i] + move * s))
            if not _SURE < out[i] < 1 - _SURE:
                out[i] = float(round(out[i]))
        open_ = [i for i in open_ if 0 < out[i] < 1]
    return out


def land(sizes: list[int], chances: list[float]) -> list[float]:
    """Settle the few open probabilities so that the words taken come nearest to those expected."""
    open_ = [i for i, p in enumerate(chances) if 0 < p < 1]
    want = sum(sizes[i] * chances[i] for i in open_)
    best = min(range(1 << len(open_)), key=lambda m: (
        abs(sum(sizes[i] for k, i in enumerate(open_) if m >> k & 1) - want), m))
    out = list(chances)
    for k, i in enumerate(open_):
        out[i] = float(best >> k & 1)
    return out


def _settle(frames: Iterator[pd.DataFrame], turn: int) -> Iterator[pd.DataFrame]:
    """Run the flight over each cell; rows arrive sorted by cell and doc_id."""
    held: list[pd.DataFrame] = []

    def done() -> pd.DataFrame:
        rows = pd.concat(held, ignore_index=True)
        sizes, key = rows["size"].tolist(), (int(rows["place"][0]), int(rows["cell"][0]), turn)
        chance = flight(sizes, rows["chance"].tolist(), random.Random(repr(key)))
        rows["chance"] = land(sizes, chance) if rows["cells"][0] == 1 else chance
        return rows

    for frame in frames:
        for _, part in frame.groupby(["place", "cell"], sort=False):
            if held and tuple(held[0].iloc[0][["place", "cell"]]) != tuple(
                    part.iloc[0][["place", "cell"]]):
                yield done()
                held = []
            held.append(part)
    if held:
        yield done()


def settle_chances(rows: DataFrame, flight_rows: int = FLIGHT_ROWS) -> DataFrame:
    """Make every ``chance`` 0 or 1; needs ``place`` (number of the source), ``doc_id``, ``size``.

    A large source is dealt into cells by a hash of the id.  Each cell leaves
    at most two open documents, which meet in the next, far smaller turn.
    Neither the cells nor the draws depend on how Spark partitions the rows.
    """
    names, turn, parts = ["place", "doc_id", "size", "chance"], 0, []
    schema = "place long, doc_id long, size long, chance double, cells long, cell long"
    while True:
        counts = rows.groupBy("place").agg(
            F.ceil(F.count(F.lit(1)) / flight_rows).alias("cells"))
        dealt = rows.join(counts, "place").withColumn(
            "cell", F.pmod(F.xxhash64("doc_id", F.lit(turn)), "cells")).select(*names, "cells", "cell")
        done = staged(dealt.repartition("place", "cell").sortWithinPartitions(
            "place", "cell", "doc_id").mapInPandas(partial(_settle, turn=turn), schema), "mixture")
        rows = done.where("chance > 0 and chance < 1").select(names)
        parts.append(done.where("chance = 0 or chance = 1").select(names))
        if rows.isEmpty():
            break
        turn += 1
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out


def mix_sources(documents: DataFrame, weights=WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """How often the mix takes each document: one row per doc_id.

    Columns: doc_id, source, size (words), source_size, target (words of its
    source in the mix), copies and taken (size times copies).  A repeated
    doc_id counts once, with its least source and size.  Null texts have no
    words and are never taken; rows without doc_id are left out.
    """
    text = F.coalesce("text", F.lit(""))
    docs = documents.select("doc_id", "source", F.size(split_words(text)).cast("long").alias("size"))
    docs = staged(docs.where("doc_id is not null").groupBy("doc_id").agg(
        F.min(F.struct("source", "size")).alias("d")).select("doc_id", "d.*"), "mixture")
    sources = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = staged(source_targets(sources, weights, max_repeats).withColumn(
        "place", F.xxhash64(F.coalesce("source", F.lit("")), F.col("source").isNull())), "sources")
    docs = docs.withColumn("place", F.xxhash64(
        F.coalesce("source", F.lit("")), F.col("source").isNull()))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    small = broadcast_if_small(sources.withColumn("rate", rate).drop("source"), F.lit(64))
    known = docs.join(small, "place")
    chances = known.where("size > 0").select(
        "place", "doc_id", "size", (F.col("rate") - F.floor("rate")).alias("chance"))
    extra = settle_chances(chances).select("doc_id", F.col("chance").cast("long").alias("extra"))
    copies = F.when(F.col("size") > 0, F.floor("rate") + F.coalesce("extra", F.lit(0))).otherwise(0)
    return known.join(extra, "doc_id", "left").withColumn("copies", copies.cast("long")).select(
        "doc_id", "source", "size", "source_size", "target", "copies",
        (F.col("size") * F.col("copies")).alias("taken"))


def mixed_documents(documents: DataFrame, weights=WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``documents`` as the mix takes them: each row as often as its copies say."""
    copies = staged(mix_sources(documents, weights, max_repeats).where("copies > 0").select(
        "doc_id", "copies"), "mixture")
    # All columns travel in one struct, so none can clash with ``copies``.
    taken = documents.select("doc_id", F.struct("*").alias("document")).join(
        broadcast_if_small(copies, F.lit(24)), "doc_id")
    return taken.select("document", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast(
        "int")))).select("document.*")


def document_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How often the mix takes each document of the corpus, with its source's target."""
    return mix_sources(read(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")
