"""Shared DataFrame steps: collapsing copies and joining lines to receipts.

Stored lines may appear twice as exact copies, tills may re-send a basket and
edits may be logged twice.  Baskets and edits are collapsed by an aggregate on
their full key, which Spark runs map-side first: every task keeps one row per
key before the shuffle.  Lines, by far the most rows, are shuffled first and
collapsed in many small partitions, whose number follows the size of the
input.  A receipt's lines share a partition, so that sums per receipt and joins
to receipts need no further shuffle; they pass through it row by row, and spill
where a receipt has very many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions import keys


def by_line(items: DataFrame, *key: str) -> DataFrame:
    """``items`` shuffled by the key of a line, for steps that compare copies.

    Nearly all lines are single: collapsing copies before the shuffle would hold
    every line of a file split in memory and remove next to none.  The number of
    partitions is given, as Spark would otherwise join them to a few large ones.
    """
    return items.repartition(keys.default_buckets(items), *key)


def distinct_lines(items: DataFrame) -> DataFrame:
    """One row per ``receipt_item_id`` (copies are identical), partitioned by receipt."""
    return by_line(items, "receipt_id").dropDuplicates(["receipt_id", "receipt_item_id"])


def distinct_baskets(basket: DataFrame) -> DataFrame:
    """One row per ``request_id`` (re-sent copies are identical), partitioned by request.

    The per-basket steps that follow (exploding items, broadcast lookups,
    re-aggregating per request) keep this partitioning and shuffle no more.
    """
    return basket.dropDuplicates(["request_id"])


def distinct_edits(edits: DataFrame) -> DataFrame:
    """One row per ``edit_id`` (copies are identical)."""
    return edits.dropDuplicates(["receipt_id", "edit_id"])


def lines_on_receipts(items: DataFrame, receipt: DataFrame, *receipt_cols: str) -> DataFrame:
    """Distinct lines of existing receipts, with the chosen receipt columns."""
    header = receipt.select("receipt_id", *receipt_cols)
    return distinct_lines(items).join(header, "receipt_id")


def line_net(items: DataFrame) -> DataFrame:
    """Add ``net``: the line's discounted amount, else its gross."""
    return items.withColumn(
        "net", F.coalesce(F.col("new_total_price"), F.col("total_price").cast("decimal(24,9)"))
    )
