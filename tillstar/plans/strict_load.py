"""Loading the warehouse under its declared text widths.

A dimension row with a value too long for its column is refused whole, and
with it every fact that points at it.  What is refused is written apart, so
that the names can be shortened and the sales loaded later.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions import money
from tillstar.plans.runs import Run
from tillstar.sources import schemas

# Natural and surrogate key of each dimension with text.
_KEYS = {"dim_store": "store_id", "dim_cashier": "cashier_id", "dim_product": "product_id",
         "dim_promotion": "promotion_id", "dim_payment": "payment_id"}


def too_long(dimension: DataFrame, widths: dict[str, int]) -> DataFrame:
    """``dimension`` with the names of its over-long columns, in alphabetical order."""
    names = F.array(*[F.when(F.length(c) > widths[c], F.lit(c)) for c in sorted(widths)])
    return dimension.withColumn("too_long", F.array_compact(names))


def strict_warehouse_load(tables: dict[str, DataFrame], run: Run, small: bool = False,
                          widths: dict[str, dict[str, int]] | None = None) -> DataFrame:
    """Write the eight ``tables`` without refused rows, and the refused rows apart.

    Returns one row per refused dimension row with the sales that it takes
    along.  A fact that points at several refused rows counts at each.
    """
    widths = widths or schemas.WAREHOUSE_TEXT_WIDTHS
    refused = []
    for name, own in widths.items():
        judged = run.write(too_long(tables[name], own), f"judged_{name}")
        run.write(judged.where("size(too_long) = 0").drop("too_long"), name)
        bad = run.write(judged.where("size(too_long) > 0"), f"refused_{name}")
        refused.append(bad.select(F.lit(name).alias("table_name"), F.col(_KEYS[name]).alias("key_value"),
                                  "too_long", F.col(f"{name}_id").alias("_key")))
    run.write(tables["dim_date"], "dim_date")
    refused = run.write(reduce(DataFrame.unionByName, refused), "refused_dimension")

    def hits(fact: str, *measures) -> DataFrame:
        """Facts per refused row; the facts are written on the way."""
        pointers, marked = [], tables[fact]
        for name in widths:
            if f"{name}_id" not in marked.columns:
                continue
            # Rows of a master table, sent to all executors only where those were proven small.
            keys = refused.where(F.col("table_name") == name).select(
                F.col("_key").alias(f"{name}_id"), F.lit(name).alias(f"_{name}"))
            marked = marked.join(F.broadcast(keys) if small else keys, f"{name}_id", "left")
            pointers.append(F.when(F.col(f"_{name}").isNotNull(), F.struct(
                F.lit(name).alias("table_name"), F.col(f"{name}_id").alias("_key"))))
        marked = run.write(marked.select(*tables[fact].columns, F.array_compact(F.array(*pointers)).alias("_at")),
                           f"judged_{fact}")
        run.write(marked.where("size(_at) = 0").drop("_at"), fact)
        bad = run.write(marked.where("size(_at) > 0"), f"refused_{fact}")
        return bad.withColumn("_p", F.explode("_at")).groupBy("_p.table_name", "_p._key").agg(*measures)

    lines = hits("fact_receipt_item", F.count(F.lit(1)).alias("lines"), F.sum("final_price").alias("amount"))
    receipts = hits("fact_receipt", F.count(F.lit(1)).alias("receipts"))
    report = run.write(refused.join(lines, ["table_name", "_key"], "left").join(
        receipts, ["table_name", "_key"], "left").select(
        "table_name", "key_value", "too_long", F.coalesce("lines", F.lit(0)).alias("lines"),
        F.coalesce("receipts", F.lit(0)).alias("receipts"),
        F.coalesce("amount", F.lit(0)).cast(money.SUM_MONEY).alias("amount")), "refusal_report")
    run.publish()
    return report
