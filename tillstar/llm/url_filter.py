"""Allow and block verdicts for URLs by host rules and the words in them.

Rules settle the URLs that they fit.  All others are judged by multinomial
naive Bayes over the words of their host and path, learned from the URLs that
rules settle.  Host names run words together, so a Viterbi search splits each
into its likeliest words, by how often the corpus uses a word alone.  The
tables of words and of their weights stay in Spark whole, whatever their size.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.staging import broadcast_if_small, read, staged

RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block",
         "com/fr/": "allow", "com/de/": "block"}
# Longer words are not looked up: a name that holds one is split as if it were unknown.
LONGEST_WORD = 24
# Letters of a name whose parts are listed in one row.
_PIECE = 1000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_TOKEN = re.compile(r"[^\W\d_]+|\d+")


def host_of(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """From the end of the host to the next ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_of(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits: its host or a subdomain, and a path that starts with its path."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        name, slash, start = rule.partition("/")
        fits.append(F.when(((host == name) | host.endswith("." + name)) & path.startswith(slash + start), rule))
    return F.coalesce(*fits, F.lit(None).cast("string"))


class WordSplitter:
    """Splits run-together names into their likeliest words under a unigram model."""

    def __init__(self, counts: dict[str, int], total: int | None = None):
        """``total`` is the sum of all counts, where ``counts`` holds only those that names need."""
        total = (sum(counts.values()) if total is None else total) + 1
        self.cost = {w: math.log(total / n) for w, n in counts.items()}
        # An unknown word costs more for each character, so known words win where they fit.
        self.unknown = math.log(total) + 1.0

    def split(self, name: str) -> tuple[str, ...]:
        best: list[tuple[float, int]] = [(0.0, 0)]
        for end in range(1, len(name) + 1):
            best.append(min(
                (best[begin][0] + self.cost.get(name[begin:end], self.unknown + 2.5 * (end - begin)), begin)
                for begin in range(max(0, end - LONGEST_WORD), end)))
        words, end = [], len(name)
        while end:
            words.append(name[best[end][1]:end])
            end = best[end][1]
        return tuple(reversed(words))


def _names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The names of each URL, marked by host or path; numbers count by their length, as zeros."""
    def marked(kind: str, text: str) -> list[str]:
        return [kind + ("0" * len(x) if x.isdigit() else x) for x in _TOKEN.findall(text)]

    for batch in batches:
        names = [marked("h:", h) + marked("p:", p.lower()) for h, p in zip(
            batch.column("host").to_pylist(), batch.column("path").to_pylist())]
        yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("verdict"), pa.array(
            names, pa.list_(pa.string()))], ["row", "verdict", "names"])


def _split(batches: Iterator[pa.RecordBatch], total: int) -> Iterator[pa.RecordBatch]:
    """Each row brings a name and the known words in it; split the name."""
    for batch in batches:
        names = batch.column("name").to_pylist()
        splitter = WordSplitter({x["w"]: x["n"] for known in batch.column("known").to_pylist() for x in known}, total)
        words = [[f"#{len(w)}" if w.isdigit() else w for w in splitter.split(name)] for name in names]
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string()), pa.array(words, pa.list_(pa.string()))], ["name", "words"])


def split_names(names: DataFrame, words: DataFrame) -> DataFrame:
    """``(name, words)`` for distinct names, by the counts ``(w, n)`` of all words."""
    total = words.agg(F.sum("n").alias("n")).first().n or 0
    names = staged(names.select("name", F.monotonically_increasing_id().alias("number")), "url-split-names")
    # Pieces overlap by a word, so that a long name costs no more for each letter than a short one.
    pieces = names.select("number", F.explode(F.transform(
        F.sequence(F.lit(0), F.floor((F.length("name") - 1) / _PIECE).cast("int")),
        lambda i: F.col("name").substr(i * _PIECE + 1, F.lit(_PIECE + LONGEST_WORD - 1)))).alias("piece"))
    parts = pieces.select("number", F.explode(F.flatten(F.transform(
        F.sequence(F.lit(1), F.least(F.lit(_PIECE), F.length("piece"))),
        lambda begin: F.transform(
            F.sequence(F.lit(1), F.least(F.lit(LONGEST_WORD), F.length("piece") - begin + 1)),
            lambda n: F.col("piece").substr(begin, n))))).alias("w"))
    known = parts.join(broadcast_if_small(words, 16 + F.octet_length("w")), "w").groupBy("number").agg(
        F.collect_set(F.struct("w", "n")).alias("known"))
    none = F.array().cast("array<struct<w: string, n: bigint>>")
    return names.join(known, "number", "left").select("name", F.coalesce("known", none).alias("known")).mapInArrow(
        partial(_split, total=total), "name string, words array<string>")


def name_odds(names: DataFrame, words: DataFrame) -> DataFrame:
    """``(name, odds)``: what each marked name adds to the log-odds of block.

    ``names`` has a row for each distinct name of all URLs, with its uses in
    blocked (``b``) and allowed (``a``) URLs that rules settle.  The weight of
    a token comes from its uses in all names.
    """
    plain = F.substring("name", 3, (1 << 31) - 1)
    split = staged(split_names(names.select(plain.alias("name")).distinct(), words), "url-words")
    tokens = staged(names.select(F.col("name").alias("marked"), plain.alias("name"), "b", "a").join(
        broadcast_if_small(split, 16 + F.octet_length(F.array_join("words", " "))), "name").select(
        "marked", "b", "a", F.posexplode("words").alias("at", "word")).select(
        "marked", "at", "b", "a", F.concat(F.substring("marked", 1, 2), "word").alias("token")), "url-tokens")
    uses = staged(tokens.groupBy("token").agg(F.sum("b").alias("b"), F.sum("a").alias("a")), "url-token-uses")
    total = uses.agg(F.sum("b").alias("b"), F.sum("a").alias("a"), F.count_if(F.col("a") + F.col("b") > 0)
                     .alias("n")).first()
    unseen = math.log(((total.a or 0) + total.n + 1) / ((total.b or 0) + total.n + 1))
    weights = uses.select("token", (F.log((F.col("b") + 1) / (F.col("a") + 1)) + unseen).alias("weight"))
    return tokens.select("marked", "at", "token").join(
        broadcast_if_small(weights, 16 + F.octet_length("token")), "token").groupBy("marked").agg(
        in_order(F.struct("at", "weight")).alias("odds")).withColumnRenamed("marked", "name")


def in_order(numbered: Column) -> Column:
    """The sum of the weights of ``(at, weight)`` in the order of ``at``, so that it is the same in each run."""
    return F.aggregate(F.sort_array(F.collect_list(numbered)), F.lit(0.0), lambda a, x: a + x.weight)


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """``(page_id, host, path, rule, verdict, block_score)`` for every row of ``pages``.

    ``rule`` is null where none fits, and the classifier decides.  A null URL
    or one without ``://`` has an empty host and path and gets the verdict
    that is more common.  Without rules that fit any URL, all are allowed.
    """
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    rule = rule_of(F.col("host"), F.col("path"), rules)
    verdicts = F.coalesce(*[F.when(F.col("rule") == r, v) for r, v in rules.items()], F.lit(None).cast("string"))
    # Numbers of rows stay as they are once written.
    urls = staged(urls.withColumn("rule", rule).withColumn("verdict", verdicts).withColumn(
        "row", F.monotonically_increasing_id()), "urls")
    # Words as hyphens and paths separate them. A host's part without a hyphen may be several
    # words run together, so it teaches none; each other part counts once, not for every page.
    parts = urls.select("host").distinct().select(F.explode(F.split("host", r"\.")).alias("name"))
    names = parts.where(F.col("name").contains("-")).distinct().union(urls.select(F.lower("path")))
    alone = names.select(F.explode(F.split("name", r"[^\p{L}]+")).alias("w"))
    words = staged(alone.where(F.length("w").between(2, LONGEST_WORD)).groupBy("w").agg(
        F.count(F.lit(1)).alias("n")), "url-vocabulary")
    names = staged(urls.select("row", "verdict", "host", "path").mapInArrow(
        _names, "row long, verdict string, names array<string>").select(
        "row", "verdict", F.posexplode("names").alias("at", "name")), "url-names")
    block, allow = F.col("verdict") == "block", F.col("verdict") == "allow"
    odds = staged(name_odds(names.groupBy("name").agg(
        F.count_if(block).alias("b"), F.count_if(allow).alias("a")), words), "url-odds")
    ruled = urls.agg(F.count_if(block).alias("b"), F.count_if(allow).alias("a")).first()
    prior = math.log((ruled.b + 1) / (ruled.a + 1))
    scores = names.join(broadcast_if_small(odds, 16 + F.octet_length("name")), "name").groupBy("row").agg(
        in_order(F.struct("at", F.col("odds").alias("weight"))).alias("odds"))
    total = F.coalesce("odds", F.lit(0.0)) + prior
    scored = urls.join(scores, "row", "left").withColumn(
        "block_score", 1 / (1 + F.exp(-F.greatest(F.lit(-500.0), F.least(F.lit(500.0), total)))))
    learned = F.when(F.col("block_score") > 0.5, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", "rule", F.coalesce("verdict", learned).alias("verdict"),
                         "block_score")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Judge the URL of every page."""
    return judge_urls(read(spark, root, "pages").select("page_id", "url"))
