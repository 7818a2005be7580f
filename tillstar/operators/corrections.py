"""Bulk corrections of stored receipts and lines.

Parquet tables cannot be updated in place, so every correction returns the
complete new table as a DataFrame for the caller to write to a new folder.
Rule lists are small parameters and become one ``CASE`` chain per column,
evaluated against the old row in a single projection; later rules override
earlier ones.  Every row a correction matches gets ``last_updated = as_of``,
changed or not, as an update trigger would stamp it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions import calendar, money
from tillstar.operators.common import distinct_lines

# Default rules, as the back office ran them.
PAYMENT_RULES = ((1, 10, 1), (11, 20, 2), (21, 30, 3), (31, 40, 4), (41, 50, 5),
                 (51, 60, 6), (59, 69, 7))
PROMOTION_BY_PRODUCT = {1: 1, 2: 2, 3: 2}
DISCOUNT_BY_PRODUCT = {1: 50, 2: 15, 3: 15}
PROMOTION_REMAP = {3: 2}
CASHIER_RULES = tuple(
    rule for s in range(1, 6) for rule in ((s, 1, 35, 2 * s - 1), (s, 36, 67, 2 * s))
)


def _stamp(df: DataFrame, matched: Column, changes: dict[str, Column],
           as_of: dt.datetime | None) -> DataFrame:
    """Apply ``changes`` and the audit stamp to rows where ``matched`` is true."""
    assignments = {c: F.when(matched, v).otherwise(F.col(c)) for c, v in changes.items()}
    assignments["last_updated"] = F.when(matched, calendar.as_of_literal(as_of)).otherwise(
        F.col("last_updated")
    )
    return df.withColumns(assignments)


def recompute_totals(receipt: DataFrame, items: DataFrame,
                     as_of: dt.datetime | None = None) -> DataFrame:
    """Reset each receipt's total to the gross sum of its lines."""
    sums = distinct_lines(items).groupBy("receipt_id").agg(
        F.sum("total_price").alias("_gross"), F.lit(True).alias("_has_lines")
    )
    joined = receipt.join(sums, "receipt_id", "left")
    matched = F.col("_has_lines").isNotNull()
    out = _stamp(joined, matched, {"total_price": F.col("_gross").cast(money.MONEY)}, as_of)
    return out.select(*receipt.columns)


RECOMPUTE_TOTALS_SQL = """
with ri as (select distinct * from receipt_item),
s as (select receipt_id, sum(total_price) as gross from ri group by receipt_id)
select r.receipt_id, r.store_id, r.employee_id, r.date_time, r.payment_id,
       case when s.receipt_id is not null then cast(s.gross as decimal(24,9))
            else r.total_price end as total_price,
       case when s.receipt_id is not null then timestamp '2025-01-01 00:00:00'
            else r.last_updated end as last_updated
from receipt r left join s on r.receipt_id = s.receipt_id
"""


def default_promotion(items: DataFrame, none_id: int = 10,
                      as_of: dt.datetime | None = None) -> DataFrame:
    """Fill missing line promotions with the no-promotion id."""
    return _stamp(items, F.col("promotion_id").isNull(),
                  {"promotion_id": F.lit(none_id).cast("bigint")}, as_of)


DEFAULT_PROMOTION_SQL = """
select receipt_item_id, receipt_id, product_id, quantity, total_price,
       coalesce(promotion_id, 10) as promotion_id, new_total_price,
       case when promotion_id is null then timestamp '2025-01-01 00:00:00'
            else last_updated end as last_updated
from receipt_item
"""


def assign_payments(receipt: DataFrame, rules=PAYMENT_RULES,
                    as_of: dt.datetime | None = None) -> DataFrame:
    """Set payment methods by receipt id ranges; the last matching rule wins."""
    rid = F.col("receipt_id")
    new = F.col("payment_id")
    matched = F.lit(False)
    for lo, hi, payment_id in rules:
        hit = rid.between(lo, hi)
        new = F.when(hit, F.lit(payment_id).cast("bigint")).otherwise(new)
        matched = matched | hit
    return _stamp(receipt, matched, {"payment_id": new}, as_of)


ASSIGN_PAYMENTS_SQL = """
select receipt_id, store_id, employee_id, date_time,
       case when receipt_id between 59 and 69 then 7
            when receipt_id between 51 and 60 then 6
            when receipt_id between 41 and 50 then 5
            when receipt_id between 31 and 40 then 4
            when receipt_id between 21 and 30 then 3
            when receipt_id between 11 and 20 then 2
            when receipt_id between 1 and 10 then 1
            else payment_id end as payment_id,
       total_price,
       case when receipt_id between 1 and 69 then timestamp '2025-01-01 00:00:00'
            else last_updated end as last_updated
from receipt
"""


def sync_line_timestamps(items: DataFrame, receipt: DataFrame, lo: int | None = None,
                         hi: int | None = None) -> DataFrame:
    """Copy each receipt's sale time into its lines' last_updated (no audit stamp)."""
    in_range = F.lit(True)
    if lo is not None:
        in_range = in_range & (F.col("receipt_id") >= lo)
    if hi is not None:
        in_range = in_range & (F.col("receipt_id") <= hi)
    times = receipt.select("receipt_id", F.col("date_time").alias("_sale"))
    if lo is not None or hi is not None:
        times = times.filter(in_range)
    joined = items.join(times, "receipt_id", "left")
    return joined.withColumn(
        "last_updated",
        F.when(in_range & F.col("receipt_id").isNotNull(), F.col("_sale"))
        .otherwise(F.col("last_updated")),
    ).select(*items.columns)


SYNC_LINE_TIMESTAMPS_SQL = """
select ri.receipt_item_id, ri.receipt_id, ri.product_id, ri.quantity, ri.total_price,
       ri.promotion_id, ri.new_total_price,
       case when ri.receipt_id is not null then r.date_time else ri.last_updated end
         as last_updated
from receipt_item ri left join receipt r on ri.receipt_id = r.receipt_id
"""


def _map_case(key: Column, mapping: dict, default: Column, cast: str) -> tuple[Column, Column]:
    new = default
    matched = F.lit(False)
    for k, v in mapping.items():
        hit = key == F.lit(k)
        new = F.when(hit, F.lit(v).cast(cast)).otherwise(new)
        matched = matched | hit
    return new, F.coalesce(matched, F.lit(False))


def assign_promotions(items: DataFrame, mapping=None,
                      as_of: dt.datetime | None = None) -> DataFrame:
    """Point lines of chosen products at a given promotion."""
    mapping = PROMOTION_BY_PRODUCT if mapping is None else mapping
    new, matched = _map_case(F.col("product_id"), mapping, F.col("promotion_id"), "bigint")
    return _stamp(items, matched, {"promotion_id": new}, as_of)


ASSIGN_PROMOTIONS_SQL = """
select receipt_item_id, receipt_id, product_id, quantity, total_price,
       case when product_id = 1 then 1 when product_id in (2, 3) then 2
            else promotion_id end as promotion_id,
       new_total_price,
       case when product_id in (1, 2, 3) then timestamp '2025-01-01 00:00:00'
            else last_updated end as last_updated
from receipt_item
"""


def backfill_discounts(items: DataFrame, mapping=None,
                       as_of: dt.datetime | None = None) -> DataFrame:
    """Fill missing net amounts of chosen products from stored gross and a percent."""
    mapping = DISCOUNT_BY_PRODUCT if mapping is None else mapping
    pct, known = _map_case(F.col("product_id"), mapping, F.lit(None).cast("decimal(5,2)"),
                           "decimal(5,2)")
    matched = known & F.col("new_total_price").isNull()
    return _stamp(items, matched,
                  {"new_total_price": money.less_percent(F.col("total_price"), pct)}, as_of)


BACKFILL_DISCOUNTS_SQL = """
select receipt_item_id, receipt_id, product_id, quantity, total_price, promotion_id,
       case when product_id in (1, 2, 3) and new_total_price is null
            then cast(total_price - total_price
                      * (case when product_id = 1 then 50 else 15 end) * 0.01
                      as decimal(24,9))
            else new_total_price end as new_total_price,
       case when product_id in (1, 2, 3) and new_total_price is null
            then timestamp '2025-01-01 00:00:00' else last_updated end as last_updated
from receipt_item
"""


def remap_promotion(items: DataFrame, mapping=None,
                    as_of: dt.datetime | None = None) -> DataFrame:
    """Move lines from duplicate promotions to the promotion they duplicate (one pass)."""
    mapping = PROMOTION_REMAP if mapping is None else mapping
    new, matched = _map_case(F.col("promotion_id"), mapping, F.col("promotion_id"), "bigint")
    return _stamp(items, matched, {"promotion_id": new}, as_of)


REMAP_PROMOTION_SQL = """
select receipt_item_id, receipt_id, product_id, quantity, total_price,
       case when promotion_id = 3 then 2 else promotion_id end as promotion_id,
       new_total_price,
       case when promotion_id = 3 then timestamp '2025-01-01 00:00:00'
            else last_updated end as last_updated
from receipt_item
"""


def reassign_cashiers(receipt: DataFrame, employee: DataFrame, rules=CASHIER_RULES,
                      as_of: dt.datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """Set cashiers by store and receipt id range, refusing cashiers of another store.

    Returns the new receipt table and the refused receipts with a reason.
    """
    target = F.lit(None).cast("bigint")
    for store_id, lo, hi, employee_id in rules:
        hit = (F.col("store_id") == store_id) & F.col("receipt_id").between(lo, hi)
        target = F.when(hit, F.lit(employee_id).cast("bigint")).otherwise(target)
    staff = employee.select(
        F.col("employee_id").alias("_target"), F.col("store_id").alias("_target_store"),
        F.lit(True).alias("_known"),
    )
    r = receipt.withColumn("_target", target).join(staff, "_target", "left")
    refusal = (
        F.when(F.col("_target").isNull(), F.lit(None))
        .when(F.col("_known").isNull(), "UNKNOWN_EMPLOYEE")
        .when(
            F.col("_target_store").isNotNull()
            & ~F.col("_target_store").eqNullSafe(F.col("store_id")),
            "WRONG_STORE",
        )
    )
    r = r.withColumn("_refusal", refusal)
    ok = F.col("_target").isNotNull() & F.col("_refusal").isNull()
    out = _stamp(r, ok, {"employee_id": F.col("_target")}, as_of).select(*receipt.columns)
    refused = r.filter(F.col("_refusal").isNotNull()).select(
        "receipt_id", F.col("_target").alias("employee_id"), F.col("_refusal").alias("reason")
    )
    return out, refused


def touch_updated(receipt: DataFrame, store_id: int = 1, payment_id: int = 1,
                  as_of: dt.datetime | None = None) -> DataFrame:
    """Set the payment of one store's receipts, stamping every matched row."""
    matched = F.coalesce(F.col("store_id") == store_id, F.lit(False))
    return _stamp(receipt, matched, {"payment_id": F.lit(payment_id).cast("bigint")}, as_of)


TOUCH_UPDATED_SQL = """
select receipt_id, store_id, employee_id, date_time,
       case when store_id = 1 then 1 else payment_id end as payment_id, total_price,
       case when store_id = 1 then timestamp '2025-01-01 00:00:00' else last_updated end
         as last_updated
from receipt
"""


def backfill_audit_column(table: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Stamp every row with the audit time, adding ``last_updated`` where it is missing."""
    return table.withColumn("last_updated", calendar.as_of_literal(as_of))


def deleted_receipt_ids(edits: DataFrame) -> DataFrame:
    """Receipts named by at least one delete edit."""
    return (
        edits.filter(F.lower(F.trim(F.col("action"))) == "delete")
        .select("receipt_id")
        .distinct()
    )


def delete_receipts(receipt: DataFrame, items: DataFrame,
                    edits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Remove receipts named by delete edits, and all of their lines."""
    gone = deleted_receipt_ids(edits)
    return (
        receipt.join(gone, "receipt_id", "left_anti").select(*receipt.columns),
        items.join(gone, "receipt_id", "left_anti").select(*items.columns),
    )


DELETE_RECEIPTS_SQL = """
select * from receipt_item ri
where not exists (select 1 from receipt_edit e
                  where e.receipt_id = ri.receipt_id
                    and lower(trim(e.action)) = 'delete')
"""
