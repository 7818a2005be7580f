"""Repair of stored sales, and warehouse facts dated by the day of sale."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions import calendar, keys, money
from tillstar.operators.common import by_line, distinct_lines, line_net

NO_PROMOTION = 10


def _in_force(start: str, end: str) -> Column:
    return F.coalesce(F.col("_sale").between(F.col(start), F.col(end)), F.lit(False))


def repair_lines(items: DataFrame, receipt: DataFrame, product: DataFrame, promotion: DataFrame,
                 as_of: dt.datetime | None = None) -> DataFrame:
    """One row per stored line with missing promotions and discounted amounts filled.

    A line without a promotion gets its product's, if that was in force at the
    sale, else the no-promotion id.  A line without a discounted amount gets it
    from the promotion in force.  ``promotion_filled`` and ``amount_filled``
    mark what changed.  Lines of absent receipts stay as they are.
    """
    offers = promotion.select(
        F.col("promotion_id").alias("_offer"), F.col("start_date").alias("_offer_start"),
        F.col("end_date").alias("_offer_end"))
    products = product.select("product_id", F.col("promotion_id").alias("_offer"))
    terms = promotion.select("promotion_id", F.col("discount_percentage").alias("_percent"),
                             F.col("start_date").alias("_start"), F.col("end_date").alias("_end"))
    sales = receipt.select("receipt_id", F.col("date_time").alias("_sale"), F.lit(True).alias("_sold"))
    # One master table at a time: joined to each other first, they would no longer count as small,
    # and all lines would be shuffled by product.
    lines = distinct_lines(items).join(sales, "receipt_id", "left").join(products, "product_id", "left").join(
        offers, "_offer", "left")
    lines = lines.withColumn("promotion_filled", F.col("_sold").isNotNull() & F.col("promotion_id").isNull())
    lines = lines.withColumn("promotion_id", F.when(
        F.col("promotion_filled"), F.when(_in_force("_offer_start", "_offer_end"), F.col("_offer"))
        .otherwise(NO_PROMOTION)).otherwise(F.col("promotion_id"))).join(terms, "promotion_id", "left")
    lines = lines.withColumn("amount_filled", (
        F.col("_sold").isNotNull() & F.col("new_total_price").isNull() & F.col("total_price").isNotNull()
        & _in_force("_start", "_end") & F.col("_percent").isNotNull()))
    return lines.withColumns({
        "new_total_price": F.when(F.col("amount_filled"), money.less_percent(
            F.col("total_price"), F.col("_percent"))).otherwise(F.col("new_total_price")),
        "last_updated": F.when(F.col("promotion_filled") | F.col("amount_filled"),
                               calendar.as_of_literal(as_of)).otherwise(F.col("last_updated")),
    }).select(*items.columns, "promotion_filled", "amount_filled")


def repaired_totals(receipt: DataFrame, lines: DataFrame) -> DataFrame:
    """Per receipt: its lines, how many were filled, and its total before and after.

    ``lines`` come from ``repair_lines``.  The new total is the net sum of the
    lines, unknown if any line's amount is; a receipt without lines keeps its own.
    """
    net = by_line(line_net(lines), "receipt_id").groupBy("receipt_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("promotion_filled").alias("promotions_filled"),
        F.count_if("amount_filled").alias("amounts_filled"),
        F.when(F.count("net") == F.count(F.lit(1)), F.sum("net")).alias("_net"))
    return receipt.select("receipt_id", F.col("total_price").alias("old_total")).join(
        net, "receipt_id", "left").select(
        "receipt_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in (
            "lines", "promotions_filled", "amounts_filled")], "old_total",
        F.when(F.col("lines").isNull(), F.col("old_total")).otherwise(F.col("_net"))
        .cast(money.SUM_MONEY).alias("new_total"))


REPAIR_STORED_SALES_SQL = """
with ri as (select distinct * from receipt_item),
sold as (
  select ri.*, r.date_time,
         case when ri.promotion_id is not null then ri.promotion_id
              when r.date_time between o.start_date and o.end_date then o.promotion_id
              else 10 end as promo
  from ri join receipt r on ri.receipt_id = r.receipt_id
  left join product p on ri.product_id = p.product_id
  left join promotion o on p.promotion_id = o.promotion_id),
priced as (
  select s.receipt_id, s.promotion_id is null as filled, s.new_total_price, s.total_price,
         case when s.new_total_price is null and s.date_time between o.start_date and o.end_date
              then cast(s.total_price - s.total_price * o.discount_percentage * 0.01
                        as decimal(24,9)) end as given
  from sold s left join promotion o on s.promo = o.promotion_id),
sums as (
  select receipt_id, count(*) as lines, count_if(filled) as promotions, count(given) as amounts,
         case when count(coalesce(new_total_price, given, total_price)) = count(*)
              then sum(coalesce(new_total_price, given, total_price)) end as net
  from priced group by receipt_id)
select r.receipt_id, coalesce(s.lines, 0) as lines, coalesce(s.promotions, 0) as promotions_filled,
       coalesce(s.amounts, 0) as amounts_filled, r.total_price as old_total,
       case when s.lines is null then r.total_price else s.net end as new_total
from receipt r left join sums s on r.receipt_id = s.receipt_id
"""


def with_new_totals(receipt: DataFrame, totals: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """``receipt`` with the totals of ``repaired_totals``; only changed rows are stamped."""
    changed = totals.where(~F.col("old_total").eqNullSafe(F.col("new_total"))).select(
        "receipt_id", "new_total", F.lit(True).alias("_changed")).repartition(
        keys.default_buckets(receipt), "receipt_id")
    hit = F.col("_changed").isNotNull()
    return receipt.join(changed, "receipt_id", "left").withColumns({
        "total_price": F.when(hit, F.col("new_total").cast(money.MONEY)).otherwise(F.col("total_price")),
        "last_updated": F.when(hit, calendar.as_of_literal(as_of)).otherwise(F.col("last_updated")),
    }).select(*receipt.columns)


def with_sale_day(facts: DataFrame, receipt: DataFrame) -> DataFrame:
    """Date either fact table by its receipts' day of sale; ``booked_id`` keeps the day before.

    ``date_id`` is null where the time of sale is unknown.  Facts that are not
    numbered yet have a ``receipt_id``, by which they find their receipts sooner.
    """
    number = F.col("receipt_id").cast("string").alias("receipt_number")
    key = "receipt_id" if "receipt_id" in facts.columns else "receipt_number"
    sales = receipt.select(key if key == "receipt_id" else number,
                           calendar.date_id(F.col("date_time")).alias("_sale_id"))
    return facts.withColumnRenamed("date_id", "booked_id").join(sales, key).withColumnRenamed(
        "_sale_id", "date_id").select(*facts.columns, "booked_id")


def moved_amounts(facts: DataFrame) -> DataFrame:
    """Per day, what was booked and what was sold, and what of either belongs to another day.

    ``facts`` are line facts from ``with_sale_day``.  Amounts are summed by pair
    of days first, so few rows are left to lay out by day.
    """
    def day(c: str) -> Column:
        return F.to_date(F.col(c).cast("string"), "yyyyMMdd")

    pairs = facts.groupBy("booked_id", "date_id").agg(
        F.coalesce(F.sum("final_price"), F.lit(0)).cast(money.SUM_MONEY).alias("amount"))
    none = F.lit(0).cast(money.SUM_MONEY)
    moved = F.when(F.col("booked_id").eqNullSafe(F.col("date_id")), none).otherwise(F.col("amount"))

    def side(c: str, booked: Column, sold: Column, moved_in: Column, moved_out: Column) -> Column:
        return F.struct(day(c).alias("day"), booked.alias("booked"), sold.alias("sold"),
                        moved_in.alias("moved_in"), moved_out.alias("moved_out"))

    amount = F.col("amount")
    return pairs.select(F.inline(F.array(
        side("booked_id", amount, none, moved, none), side("date_id", none, amount, none, moved),
    ))).where("day is not null").groupBy("day").agg(
        *[F.sum(c).cast(money.SUM_MONEY).alias(c) for c in ("booked", "sold", "moved_in", "moved_out")])
