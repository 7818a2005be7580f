"""Benchmark decontamination that tolerates changed words.

A spaced seed hashes the words under the ones of a fixed mask and ignores
those under the zeros, so a copied passage still meets the benchmark item
after single words were replaced.  Hashes at every word of every document are
looked up among the benchmark's; around each hit the item is laid over the
document, and the longest aligned stretch with enough equal words decides.  Only DataFrame functions are
used.  The texts are never shuffled: the benchmark is sent to them, in as many
blocks of bounded size as it fills.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.staging import BROADCAST_BYTES, broadcast_if_small, read, staged

# Five words under each mask; the replaced word may stand under either zero.
MASKS = ("110111", "111011")
# Shortest aligned stretch that counts, in words, and the share of them that must be equal.
MIN_OVERLAP = 10
MIN_EQUAL = 0.8


def plain_words(text: Column) -> Column:
    """Lower-cased runs of letters and digits; an empty one where other characters lead or end."""
    return F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")


def seed_hits(texts: DataFrame, position: str, masks=MASKS) -> DataFrame:
    """Rows of ``texts`` (with ``words``) once per word position and mask, with ``seed``.

    Shifted copies of the word array are zipped, so that each exploded row
    holds the words under the masks side by side.
    """
    offsets = sorted({i for m in masks for i, c in enumerate(m) if c == "1"})
    shifted = F.arrays_zip(*[
        (F.col("words") if i == 0 else F.slice("words", i + 1, F.greatest(
            F.size("words") - i, F.lit(0)))).alias(f"w{i}") for i in offsets])
    rows = texts.select("*", F.posexplode(shifted).alias(position, "under"))
    seeds = F.array(*[
        F.when(F.col(f"under.w{len(m) - 1}").isNotNull(), F.xxhash64(
            F.lit(k), *[F.col(f"under.w{i}") for i, c in enumerate(m) if c == "1"]))
        for k, m in enumerate(masks)])
    return rows.withColumn("seed", F.explode(seeds)).drop("under").where("seed is not null")


def longest_stretch(changed: Column, n_words: Column, min_equal: float) -> Column:
    """The longest stretch of aligned words with at least ``min_equal`` of them equal.

    ``changed`` holds the places (from 0) of the words that differ, in order.
    A longest stretch reaches from one of them, or an end, to another, and a
    prefix sum at each edge (a gain for every word, a cost for every change)
    tells which pairs hold enough equal words: the sum at the last edge is not
    below that at the first.  Sorted by the sums, each last edge meets all its
    first ones before it.  Returns a struct of ``n_words``, ``minus_first``
    and ``equal_words``; the earliest of equally long stretches wins.
    """
    share = Fraction(str(min_equal))
    gain, cost = share.denominator - share.numerator, share.denominator

    def edges(places: Column, is_last: bool) -> Column:
        return F.transform(places, lambda at, k: F.struct(
            (at.cast("bigint") * gain - k * cost).alias("sum"), F.lit(is_last).alias("is_last"),
            at.alias("at"), k.alias("changes")))

    firsts = F.concat(F.array(F.lit(0)), F.transform(changed, lambda c: c + 1))
    ordered = F.sort_array(F.concat(edges(firsts, False), edges(F.concat(changed, F.array(n_words)), True)))
    zero = F.struct(
        F.struct(F.lit((1 << 31) - 1).alias("at"), F.lit(0).alias("changes")).alias("first"),
        F.struct(F.lit(0).alias("n_words"), F.lit(0).alias("minus_first"), F.lit(0).alias("equal_words"))
        .alias("best"))

    def step(a: Column, x: Column) -> Column:
        length = x.at - a.first.at
        here = F.struct(length.alias("n_words"), (-a.first.at).alias("minus_first"),
                        (length - x.changes + a.first.changes).alias("equal_words"))
        first = F.struct(x.at.alias("at"), x.changes.alias("changes"))
        return F.struct(
            F.when(x.is_last | (x.at > a.first.at), a.first).otherwise(first).alias("first"),
            F.when(x.is_last & (here > a.best), here).otherwise(a.best).alias("best"))

    return F.aggregate(ordered, zero, step, lambda a: a.best)


def benchmark_overlaps(documents: DataFrame, benchmark: DataFrame, masks=MASKS,
                       min_overlap: int = MIN_OVERLAP, min_equal: float = MIN_EQUAL,
                       block_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Passages of benchmark items in documents: one row per document and item.

    Columns: doc_id, item_id, first_word and n_words of the longest stretch in
    the document (counted as ``plain_words`` splits it, from 0), item_word (where it
    starts in the item) and equal_words.  Items shorter than ``min_overlap``
    words match where all their words follow each other; null texts and items
    without words match nothing; a text under several item_ids is reported for each.  The documents are read once for every ``block_bytes``
    that the benchmark's words and hashes take.
    """
    items = benchmark.select("item_id", F.array_remove(plain_words(F.col("text")), "").alias("words"))
    short = items.where(F.size("words").between(1, min_overlap - 1)).distinct()
    items = items.where(F.size("words") >= min_overlap).distinct().withColumn(
        "item", F.xxhash64("item_id", "words"))
    # Each word has a row of four numbers for each mask, and its own letters.
    row_bytes = (64 * len(masks) + 16) * F.size("words") + F.octet_length(F.array_join("words", ""))
    blocks = -(-(items.agg(F.sum(row_bytes).alias("b")).first().b or 1) // block_bytes)
    docs = documents.select("doc_id", plain_words(F.col("text")).alias("words"))
    found = [_stretches(docs, items.where(F.pmod("item", F.lit(blocks)) == k), masks, min_overlap, min_equal)
             for k in range(blocks)]
    lengths = sorted(r.n for r in short.select(F.size("words").alias("n")).distinct().collect())
    if lengths:
        found.append(_exact_copies(docs, short, lengths))
    return reduce(DataFrame.union, found).groupBy("doc_id", "item_id").agg(
        F.max("stretch").alias("s")).select(
        "doc_id", "item_id", (-F.col("s.minus_first")).alias("first_word"),
        F.col("s.n_words").alias("n_words"), F.col("s.item_word").alias("item_word"),
        F.col("s.equal_words").alias("equal_words"))


def _stretches(docs: DataFrame, items: DataFrame, masks, min_overlap: int, min_equal: float) -> DataFrame:
    """``(doc_id, item_id, stretch)`` around every hit of one block of the benchmark."""
    keys = seed_hits(items, "item_at", masks).select("seed", "item", "item_at")
    hits = seed_hits(docs, "at", masks).join(F.broadcast(keys), "seed").join(
        F.broadcast(items.withColumnRenamed("words", "item_words")), "item")
    # The item's word i lies over the document's word i + shift.
    shift = (F.col("at") - F.col("item_at")).alias("shift")
    begin, skipped = F.greatest(shift, F.lit(0)), F.greatest(-shift, F.lit(0))
    laid = hits.select(
        "doc_id", "item_id", shift, "item_words",
        skipped.alias("skipped"),
        F.slice("words", begin + 1, F.size("item_words") - skipped).alias("near"))
    places = F.transform("near", lambda w, i: F.when(
        ~w.eqNullSafe(F.get(F.col("item_words"), i + F.col("skipped"))), i))
    laid = laid.select("doc_id", "item_id", "shift", "skipped", F.size("near").alias("n_near"),
                       F.filter(places, lambda i: i.isNotNull()).alias("changed"))
    # Exploding the stretches that are long enough keeps this test behind the
    # join: as a filter it would move into the join and run for every lookup.
    found = laid.select("doc_id", "item_id", "shift", "skipped", F.explode(F.filter(
        F.array(longest_stretch(F.col("changed"), F.col("n_near"), min_equal)),
        lambda b: b.n_words >= min_overlap)).alias("best"))
    return found.select(
        "doc_id", "item_id", F.struct(
            F.col("best.n_words").alias("n_words"),
            (F.col("best.minus_first") - F.greatest("shift", F.lit(0))).alias("minus_first"),
            (F.col("skipped") - F.col("best.minus_first")).alias("item_word"),
            F.col("best.equal_words").alias("equal_words")).alias("stretch"))


def _exact_copies(docs: DataFrame, items: DataFrame, lengths: list[int]) -> DataFrame:
    """``(doc_id, item_id, stretch)`` wherever all words of an item stand in a row.

    ``lengths`` are the numbers of words that items have.
    """
    keys = items.select("item_id", F.col("words").alias("item_words"), F.xxhash64("words").alias("key"))
    n_words = F.size("item_words")
    runs = docs.select("doc_id", "words", F.posexplode("words").alias("at", "word")).select(
        "doc_id", "at", F.explode(F.array(*[
            F.slice("words", F.col("at") + 1, n) for n in lengths])).alias("run"))
    keys = broadcast_if_small(keys, 32 + F.octet_length(F.array_join("item_words", " ")))
    return runs.withColumn("key", F.xxhash64("run")).join(keys, "key").where("run = item_words").select(
        "doc_id", "item_id", F.struct(
            n_words.alias("n_words"), (-F.col("at")).alias("minus_first"),
            F.lit(0).alias("item_word"), n_words.alias("equal_words")).alias("stretch"))


def without_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with all their columns, that hold no passage of the benchmark.

    Rows without doc_id stay.
    """
    found = staged(benchmark_overlaps(documents, benchmark).select("doc_id").distinct(), "overlaps")
    return documents.join(broadcast_if_small(found, F.lit(16)), "doc_id", "left_anti").select(
        documents.columns)


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark passage found in the corpus, by document and item."""
    return benchmark_overlaps(read(spark, root, "documents"), read(spark, root, "benchmark"))
