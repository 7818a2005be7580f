"""Rules by hand-worked URLs, splitting of names, and verdicts learned from ruled URLs."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tillstar.llm import url_filter

PAGES = "page_id long, url string, host string, rule string"


def test_names_split_into_known_words():
    split = url_filter.WordSplitter({"cheap": 50, "pills": 30, "pill": 5, "s": 1, "news": 9}).split
    assert split("cheappills") == ("cheap", "pills")
    assert split("newsxyz") == ("news", "xyz")
    assert split("") == ()


def test_rules_and_odd_urls(spark):
    urls = {
        "https://A.Example.ORG/es/1?x=/en/": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/17#t": ("example.org", "/en/17", "example.org/en/1", "block"),
        "http://example.org/en/27": ("example.org", "/en/27", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://org": ("org", "", None, "allow"),
        "x://y.com/de/://z": ("y.com", "/de/://z", "com/de/", "block"),
        "http://a.com/FR/": ("a.com", "/FR/", None, "allow"),
        "http://a.com?/fr/": ("a.com", "", None, "allow"),
        "a.com/fr/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    df = spark.createDataFrame([(i, u, "x", None) for i, u in enumerate(urls)], PAGES)
    out = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(df).collect()}
    for i, (u, expected) in enumerate(urls.items()):
        assert out[i][:3] == expected[:3], u
        assert out[i][3] == expected[3] or expected[2] is None


def test_learned_verdicts(spark):
    # Made-up hosts: names with the words of blocked hosts are blocked elsewhere too.
    rows = [(i, f"http://{'cheap-pills' if i % 2 else 'daily-news'}{i % 5}.com/{'de' if i % 2 else 'fr'}/", None, None)
            for i in range(60)]
    rows += [(100, "http://cheappills.net/x", None, None), (101, "http://dailynews.net/x", None, None)]
    out = {r.page_id: r for r in url_filter.judge_urls(spark.createDataFrame(rows, PAGES)).collect()}
    assert (out[100].verdict, out[100].rule) == ("block", None)
    assert (out[101].verdict, out[101].rule) == ("allow", None)


def test_rare_words_keep_their_weight(spark):
    # Made-up hosts: 110,000 words that each stand in three URLs, and one pair that stands in a single URL each.
    many = spark.range(330_000).selectExpr("id % 110000 as i", "id").select(
        F.col("id").alias("page_id"), F.concat(F.lit("http://a.com/"), F.when(F.col("id") % 2 == 0, "de/").otherwise(
            "fr/"), *[F.chr(97 + F.floor(F.col("i") / 26**k) % 26) for k in range(4)]).alias("url"))
    rare = [(-1, "http://x-zzzzgood.com/fr/zzzzgood/zzzzgood"), (-2, "http://x-zzzzevil.com/de/zzzzevil/zzzzevil"),
            (-3, "http://b.net/zzzzgood"), (-4, "http://b.net/zzzzevil")]
    out = url_filter.judge_urls(many.union(spark.createDataFrame(rare, "page_id long, url string")))
    found = {r.page_id: r for r in out.where("page_id < 0").collect()}
    assert (found[-3].verdict, found[-4].verdict) == ("allow", "block")
    assert found[-3].block_score < found[-4].block_score


def test_empty_table(spark):
    assert url_filter.judge_urls(spark.createDataFrame([], PAGES)).count() == 0


def test_scores_match_a_plain_classifier(spark):
    # Made-up URLs; some words stand run together in the hosts.
    rng = random.Random(5)
    words = ["red", "tea", "loan", "win", "news", "cash", "garden"]
    urls = [f"http://{''.join(rng.choices(words, k=2))}.{rng.choice(['com', 'net'])}/"
            f"{rng.choice(['de', 'fr', 'x'])}/{'-'.join(rng.choices(words, k=3))}{rng.randrange(40)}" for _ in range(80)]
    out = {r.page_id: r for r in url_filter.judge_urls(
        spark.createDataFrame([(i, u, "x", None) for i, u in enumerate(urls)], PAGES)).collect()}
    counts, names = Counter(), {}
    for i, u in enumerate(urls):
        host, path = re.fullmatch(r"http://([^/]*)(.*)", u).groups()
        counts.update(w for w in re.findall(r"[a-z]+", path) if len(w) > 1)
        names[i] = [(k, "0" * len(n) if n.isdigit() else n) for k, text in (("h:", host), ("p:", path))
                    for n in re.findall(r"[a-z]+|\d+", text)]
    split = url_filter.WordSplitter(counts).split
    tokens = {i: [k + (f"#{len(w)}" if w.isdigit() else w) for k, n in row for w in split(n)] for i, row in names.items()}
    label = {i: "block" if ".com/de/" in u else "allow" if ".com/fr/" in u else None for i, u in enumerate(urls)}
    uses = {v: Counter(t for i in tokens if label[i] == v for t in tokens[i]) for v in ("block", "allow")}
    b, a = uses["block"], uses["allow"]
    n = len(set(b) | set(a))
    unseen = math.log((a.total() + n + 1) / (b.total() + n + 1))
    ruled = Counter(label.values())
    for i in tokens:
        odds = math.log((ruled["block"] + 1) / (ruled["allow"] + 1)) + sum(
            math.log((b[t] + 1) / (a[t] + 1)) + unseen for t in tokens[i])
        assert abs(out[i].block_score - 1 / (1 + math.exp(-odds))) < 1e-9
        assert out[i].verdict == (label[i] or ("block" if odds > 0 else "allow"))


def test_long_names_split_like_short_ones(spark):
    words = spark.createDataFrame([("garden", 5), ("news", 3), ("en", 1)], "w string, n bigint")
    names = ["gardennews" * 400, "q" * 2500, "news", ""]
    out = {r.name: tuple(r.words) for r in url_filter.split_names(
        spark.createDataFrame([(n,) for n in names], "name string"), words).collect()}
    split = url_filter.WordSplitter({"garden": 5, "news": 3, "en": 1}).split
    assert out == {n: split(n) for n in names} and len(out[names[0]]) == 800
