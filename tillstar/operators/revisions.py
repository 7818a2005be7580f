"""How each month's takings still change after the month has ended."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions import money
from tillstar.operators.edits import DELETED


def takings_revisions(receipt: DataFrame, steps: DataFrame, sales: DataFrame) -> DataFrame:
    """Sales booked and removed per month of sale and month of booking.

    Receipts are booked when sold, and ``sales`` (date_time, received_at,
    total_price) when they arrived.  ``steps`` (receipt_id, edited_at,
    outcome) says when receipts were deleted.  Sales without a time are left
    out.  ``takings`` is what the books showed for the month of sale at the
    end of the month of booking.
    """
    def month(c: str):
        return F.trunc(F.col(c).cast("date"), "month")

    def booked(df: DataFrame, when: str, sign: int) -> DataFrame:
        # One row per pair of months and task reaches the shuffle.
        total = F.coalesce(F.sum(F.col("total_price").cast(money.SUM_MONEY)), F.lit(0)) * sign
        return df.where("date_time is not null").groupBy(
            month("date_time").alias("sale_month"), month(when).alias("booked_month")).agg(
            F.count(F.lit(1)).alias("n"), total.cast(money.SUM_MONEY).alias("change")).select(
            "sale_month", "booked_month", F.col("n") * int(sign > 0), F.col("n") * int(sign < 0), "change").toDF(
            "sale_month", "booked_month", "added", "removed", "change")

    deleted = steps.where(F.col("outcome") == DELETED).select("receipt_id", F.col("edited_at").alias("removed_at"))
    gone = receipt.select("receipt_id", "date_time", "total_price").join(deleted, "receipt_id")
    moves = booked(receipt, "date_time", 1).union(booked(sales, "received_at", 1)).union(
        booked(gone, "removed_at", -1))
    # A handful of rows per month of sale.
    so_far = Window.partitionBy("sale_month").orderBy("booked_month").rowsBetween(Window.unboundedPreceding, 0)
    return moves.groupBy("sale_month", "booked_month").agg(
        F.sum("added").alias("added"), F.sum("removed").alias("removed"),
        F.sum("change").cast(money.SUM_MONEY).alias("change")).withColumn(
        "takings", F.sum("change").over(so_far).cast(money.SUM_MONEY))
