"""Connected components of a large graph, by alternating star contraction.

Each round points every node's larger neighbours, then its smaller ones, at
the smallest node it knows, until every component is a star around its
smallest node.  Minima combine before the shuffle and the joins are plain, so
that Spark can split a node with very many links.  No component is ever
gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.staging import staged


def _larger_to_smallest(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _smaller_to_smallest(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b <> m").select(
        F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least)


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every linked node but the roots; a root is its component's least node.

    ``links`` has two columns of the same ordered type.
    """
    links = links.toDF("a", "b").where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = staged(links.distinct(), "links")
    before = None
    while True:
        mark = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark == before or not mark[0]:
            return links.toDF("node", "root")
        before = mark
        links = staged(_smaller_to_smallest(_larger_to_smallest(links).distinct()).distinct(),
                       "links")
