"""Replaying stored sales: baskets for tills, the till journal, and collapsed copies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions import keys, text
from tillstar.operators.common import by_line, distinct_lines


def rebuild_baskets(receipt: DataFrame, items: DataFrame) -> DataFrame:
    """One basket per receipt, its lines in ``receipt_item_id`` order, for replays.

    A receipt's lines are gathered in its own partition after the shuffle by
    ``receipt_id`` that also collapses copies; receipts hold at most a few
    hundred lines.
    """
    per = distinct_lines(items).groupBy("receipt_id").agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    "receipt_item_id",
                    F.col("product_id").alias("product_id"),
                    # A quantity beyond decimal(10,3) cannot be sent by a till: NULL.
                    F.col("quantity").try_cast("decimal(10,3)").alias("quantity"),
                )
            )
        ).alias("_lines")
    )
    items_col = F.transform(
        F.coalesce(F.col("_lines"), F.array().cast(
            "array<struct<receipt_item_id:bigint,product_id:bigint,quantity:decimal(10,3)>>")),
        lambda x: F.struct(x["product_id"].alias("product_id"), x["quantity"].alias("quantity")),
    )
    return receipt.join(per, "receipt_id", "left").select(
        F.col("receipt_id").alias("request_id"), "store_id", "employee_id", "payment_id",
        "date_time", items_col.alias("items"),
    )


def dedupe_receipt_items(items: DataFrame) -> DataFrame:
    """One row per line id with its columns and the number of copies stored."""
    cols = [c for c in items.columns if c != "receipt_item_id"]
    return (
        by_line(items, "receipt_item_id").groupBy("receipt_item_id")
        .agg(*[F.first(c).alias(c) for c in cols], F.count(F.lit(1)).alias("copies"))
        .select("receipt_item_id", *cols, "copies")
    )


DEDUPE_RECEIPT_ITEMS_SQL = """
select receipt_item_id, receipt_id, product_id, quantity, total_price, promotion_id,
       new_total_price, last_updated, cast(count(*) as bigint) as copies
from receipt_item
group by all
"""


def receipt_journal(receipt: DataFrame, items: DataFrame, product: DataFrame) -> DataFrame:
    """The till journal: one message per stored line and one per receipt total.

    Lines are numbered within their receipt in ``receipt_item_id`` order by
    ``keys.number_within``, which spreads a receipt with very many lines over
    several tasks instead of holding it in one window.
    """
    stored = distinct_lines(items).join(receipt.select("receipt_id"), "receipt_id").select(
        "receipt_id", "receipt_item_id", "product_id", "quantity", "total_price", "new_total_price")
    # Names come last, so that no shuffle of the lines carries them.
    lines = keys.number_within(stored, "receipt_id", "receipt_item_id", "line_no").join(
        product.select("product_id", "product_name"), "product_id", "left")
    amount = F.coalesce(F.col("new_total_price"), F.col("total_price").cast("decimal(24,9)"))
    discounted = F.col("new_total_price").isNotNull()
    shown = text.decimal_text(amount)
    line_rows = lines.select(
        "receipt_id",
        "line_no",
        "product_name",
        "quantity",
        amount.alias("amount"),
        discounted.alias("discounted"),
        F.concat_ws(
            "",
            F.lit("Product "), F.coalesce(F.col("product_name"), F.lit("(unknown)")),
            F.lit(", quantity "), F.coalesce(F.col("quantity").cast("string"), F.lit("?")),
            F.when(discounted, F.lit(", price with discount: ")).otherwise(F.lit(", price: ")),
            F.coalesce(shown, F.lit("?")),
        ).alias("message"),
    )
    totals = receipt.select(
        "receipt_id",
        F.lit(0).alias("line_no"),
        F.lit(None).cast("string").alias("product_name"),
        F.lit(None).cast("bigint").alias("quantity"),
        F.col("total_price").cast("decimal(24,9)").alias("amount"),
        F.lit(None).cast("boolean").alias("discounted"),
        F.concat_ws("", F.lit("Total of receipt "), F.col("receipt_id").cast("string"),
                    F.lit(": "), F.coalesce(text.decimal_text(F.col("total_price")),
                                            F.lit("(none)"))).alias("message"),
    )
    return line_rows.unionByName(totals)


def till_messages(receipt: DataFrame, items: DataFrame, product: DataFrame) -> DataFrame:
    """The till journal in the tills' own (Serbian) wording, numbers without trailing zeros."""
    def shown(c: str):
        return F.coalesce(text.decimal_text(F.col(c)), F.lit(""))

    rows = receipt_journal(receipt, items, product)
    line = F.concat(
        F.lit("Uspesno ste uneli proizvod "), F.coalesce("product_name", F.lit("")),
        F.lit(", kolicina "), F.coalesce(F.col("quantity").cast("string"), F.lit("")),
        F.when(F.col("discounted"), ", ukupna cena sa popustom: ").otherwise(", ukupna cena: "),
        shown("amount"), F.lit(" dinara."))
    total = F.concat(F.lit("Ukupan iznos racuna broj "), F.col("receipt_id").cast("string"),
                     F.lit(" je "), shown("amount"), F.lit(" dinara."))
    return rows.select("receipt_id", "line_no",
                       F.when(F.col("line_no") == 0, total).otherwise(line).alias("message"))


RECEIPT_JOURNAL_SQL = """
with ri as (select distinct * from receipt_item)
select ri.receipt_id,
       cast(row_number() over (partition by ri.receipt_id order by ri.receipt_item_id) as int)
         as line_no,
       p.product_name, ri.quantity,
       cast(coalesce(ri.new_total_price, ri.total_price) as decimal(24,9)) as amount,
       ri.new_total_price is not null as discounted
from ri join receipt r on ri.receipt_id = r.receipt_id
left join product p on ri.product_id = p.product_id
union all
select receipt_id, 0, null, null, total_price, null from receipt
"""

REBUILD_BASKETS_SQL = """
with ri as (select distinct * from receipt_item)
select r.receipt_id as request_id, r.store_id, r.employee_id, r.payment_id, r.date_time,
       coalesce(list({'product_id': ri.product_id,
                      'quantity': try_cast(ri.quantity as decimal(10,3))}
                     order by ri.receipt_item_id)
                  filter (where ri.receipt_item_id is not null), []) as items
from receipt r left join ri on ri.receipt_id = r.receipt_id
group by r.receipt_id, r.store_id, r.employee_id, r.payment_id, r.date_time
"""
