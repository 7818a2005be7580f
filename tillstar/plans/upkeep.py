"""Jobs on the current tables: bulk corrections as one run, and moving old sales to an archive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions import keys, money
from tillstar.operators import corrections as fix
from tillstar.operators import warehouse
from tillstar.operators.common import distinct_lines
from tillstar.plans.current import CurrentTables
from tillstar.plans.runs import Run
from tillstar.sources.tables import SalesData

CUTOFF = dt.datetime(2024, 1, 1)


def changed_values(old: DataFrame, new: DataFrame, table_name: str) -> DataFrame:
    """One row per value that differs between two states of a table, ``last_updated`` aside.

    The first column is the key; copies of a row count once.
    """
    key, *columns = [c for c in old.columns if c not in ("date_time", "last_updated")]
    number = "decimal(38,9)"
    # Nearly all rows are single, so they are shuffled before copies collapse, both tables alike.
    partitions = keys.default_buckets(old)
    was, now = (df.repartition(partitions, key).dropDuplicates([key]).select(key, F.struct(*columns).alias(side))
                for df, side in ((old, "was"), (new, "now")))
    value = F.explode(F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.col(f"was.{c}").cast(number).alias("old_value"),
        F.col(f"now.{c}").cast(number).alias("new_value")) for c in columns])).alias("v")
    both = was.join(now, key).where(~F.col("was").eqNullSafe(F.col("now")))
    return both.select(F.lit(table_name).alias("table_name"), F.col(key).alias("key_value"), value).select(
        "table_name", "key_value", "v.*").where(~F.col("old_value").eqNullSafe(F.col("new_value")))


def run_bulk_corrections(current: CurrentTables, employee: DataFrame,
                         as_of: dt.datetime | None = None) -> DataFrame:
    """Correct the stored sales in order, each step on what the last one left.

    Publishes both tables together, with the cashier changes that were
    refused, and returns every value that ends up changed.
    """
    run = Run(current.spark, name="corrections")
    receipt, items = current.read("receipt"), current.read("receipt_item")
    # Written once: the lines, the receipts and the refusals below all start from these totals.
    new = run.write(fix.assign_payments(fix.recompute_totals(receipt, items, as_of), as_of=as_of), "totals")
    lines = fix.sync_line_timestamps(fix.default_promotion(items, as_of=as_of), new)
    lines = fix.backfill_discounts(fix.assign_promotions(lines, as_of=as_of), as_of=as_of)
    lines = fix.remap_promotion(lines, as_of=as_of)
    new, refused = fix.reassign_cashiers(new, employee, as_of=as_of)
    tables = {"receipt": current.written(new.select(receipt.columns), "receipt"),
              "receipt_item": current.written(lines.select(items.columns), "receipt_item"),
              "refused_receipt": current.written(refused, "refused_receipt")}
    written = {n: current.rows(tables[n]) for n in ("receipt", "receipt_item")}
    changes = run.write(changed_values(receipt, written["receipt"], "receipt").unionByName(
        changed_values(items, written["receipt_item"], "receipt_item")), "changed_value")
    current.publish(tables)
    return changes


def loaded_whole(receipt: DataFrame, lines: DataFrame, fact_receipt: DataFrame,
                 fact_item: DataFrame) -> DataFrame:
    """Receipts that the warehouse holds with each of their distinct lines, and how many those are.

    ``lines`` come from ``distinct_lines``; the facts are shuffled into as many partitions.
    """
    partitions = keys.default_buckets(lines)
    offered = lines.groupBy("receipt_id").agg(F.count(F.lit(1)).alias("lines"))
    loaded = fact_item.repartition(partitions, "receipt_id").groupBy("receipt_id").agg(
        F.count(F.lit(1)).alias("facts"))
    heads = fact_receipt.select("receipt_id").repartition(partitions, "receipt_id")
    return receipt.select("receipt_id").join(heads, "receipt_id", "left_semi").join(
        offered, "receipt_id").join(loaded, "receipt_id").where("lines = facts").select("receipt_id", "lines")


def archive_loaded_sales(current: CurrentTables, data: SalesData, dims: warehouse.Dimensions,
                         cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Move receipts sold before ``cutoff`` to the archive once the warehouse holds them whole.

    Receipts, lines and facts that move appear in ``archived_receipt``,
    ``archived_receipt_item`` and the two ``archived_fact_`` tables at the
    moment they leave the operational ones.  Only id ranges with a moved
    receipt are rewritten.  Returns due and moved receipts per month of sale.
    """
    run = Run(current.spark, name="archive")
    receipt, items = current.read("receipt"), current.read("receipt_item")
    due = receipt.where(F.col("date_time") < F.lit(cutoff))
    # Lines meet the due receipts in the one shuffle that also collapses their copies.
    facts = {"fact_receipt": run.write(warehouse.measure_receipts(items, due, dims), "fact_receipt"),
             "fact_receipt_item": run.write(warehouse.measure_receipt_items(items, due, dims), "fact_receipt_item")}
    whole = run.write(loaded_whole(due, distinct_lines(items), facts["fact_receipt"],
                                   facts["fact_receipt_item"]), "moved")
    ranges = current.ranges(whole)
    # Joins take over these partitions, whose number follows the size of the lines.
    whole = whole.repartition(keys.default_buckets(items), "receipt_id")
    moved = whole.select("receipt_id")
    replaced, added = {}, {}
    for name in ("receipt", "receipt_item") if ranges else ():
        rows = current.read(name, ranges)
        replaced[name] = current.written(rows.join(moved, "receipt_id", "left_anti").select(rows.columns), name)
        added[f"archived_{name}"] = current.written(
            rows.join(moved, "receipt_id", "left_semi").select(rows.columns), f"archived_{name}")
    for name, rows in facts.items() if ranges else ():
        added[f"archived_{name}"] = current.written(rows.join(moved, "receipt_id", "left_semi"), f"archived_{name}")
    gone = F.col("lines").isNotNull()
    report = run.write(due.join(whole, "receipt_id", "left").groupBy(F.trunc(F.col("date_time").cast("date"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("due"), F.count_if(gone).alias("moved"),
        F.coalesce(F.sum("lines"), F.lit(0)).alias("lines"),
        F.coalesce(F.sum(F.when(gone, F.col("total_price"))), F.lit(0)).cast(money.SUM_MONEY).alias("amount")),
        "archive_report")
    if ranges:
        current.publish(replaced, added, {name: ranges for name in replaced})
    return report
