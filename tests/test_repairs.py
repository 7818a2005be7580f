"""Repair of stored sales and facts by day of sale, on rows made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from tillstar import catalog
from tillstar.operators import analytics, repairs
from tillstar.sources import schemas


def at(day):
    return dt.datetime(2024, 5, day, 10)


def test_repair_fills_once_and_resets_totals(spark):
    promotion = spark.createDataFrame([
        (10, "None", None, at(1), at(30), None), (4, "May", D("20.00"), at(1), at(10), None),
        (5, "Late", D("50.00"), at(20), at(30), None)], schemas.PROMOTION)
    product = spark.createDataFrame([(1, "P", "C", None, 4, None), (2, "P", "C", None, 5, None),
                                     (3, "P", "C", None, None, None)], schemas.PRODUCT)
    receipt = spark.createDataFrame([
        (1, 1, 1, at(10), 1, D("7"), at(10)), (2, 1, 1, at(10), 1, D("3"), at(10)),
        (3, 1, 1, None, 1, D("6"), at(10)), (4, 1, 1, at(10), 1, D("6"), at(10))], schemas.RECEIPT)
    lines = [
        (1, 1, 1, 1, D("10"), None, None), (1, 1, 1, 1, D("10"), None, None),  # a copy
        (2, 1, 2, 1, D("10"), None, None), (3, 1, 2, 1, D("10"), 4, None), (4, 1, 3, 1, D("1"), 4, D("1")),
        (5, 3, 1, 1, D("6"), None, None), (6, 4, 1, 1, None, 4, None), (7, 99, 1, 1, D("5"), None, None)]
    items = spark.createDataFrame([(*x, at(11)) for x in lines], schemas.RECEIPT_ITEM)
    fixed = repairs.repair_lines(items, receipt, product, promotion)
    got = {r.receipt_item_id: (r.promotion_id, r.new_total_price, r.last_updated == at(11)) for r in fixed.collect()}
    assert got == {1: (4, D(8), False), 2: (10, None, False), 3: (4, D(8), False), 4: (4, D(1), True),
                   5: (10, None, False), 6: (4, None, True), 7: (None, None, True)}
    totals = repairs.repaired_totals(receipt, fixed)
    assert {tuple(r) for r in totals.collect()} == {
        (1, 4, 2, 2, D(7), D(27)), (2, 0, 0, 0, D(3), D(3)), (3, 1, 1, 0, D(6), D(6)), (4, 1, 0, 0, D(6), None)}
    heads = repairs.with_new_totals(receipt, totals)
    assert {(r.receipt_id, r.total_price, r.last_updated == at(10)) for r in heads.collect()} == {
        (1, D(27), False), (2, D(3), True), (3, D(6), True), (4, None, False)}
    again = repairs.repaired_totals(heads, repairs.repair_lines(
        fixed.select(*items.columns), heads, product, promotion))
    assert all(r.promotions_filled == r.amounts_filled == 0 and r.old_total == r.new_total for r in again.collect())


def test_amounts_that_change_day(spark):
    facts = spark.createDataFrame([
        (20240501, 20240501, D(5)), (20240502, 20240501, D(3)), (20240502, None, D(2)), (20240503, 20240502, None)],
        "booked_id int, date_id int, final_price decimal(24,9)")
    got = {r.day.day: tuple(map(int, r[1:])) for r in repairs.moved_amounts(facts).collect()}
    assert got == {1: (5, 8, 0, 3), 2: (5, 0, 5, 0), 3: (0, 0, 0, 0)}


def test_facts_find_their_day_before_they_are_numbered(spark):
    receipt = spark.createDataFrame([(1, at(1)), (2, None)], "receipt_id long, date_time timestamp_ntz")
    facts = spark.createDataFrame([(1, 20240503), (2, 20240503), (3, 20240503)], "receipt_id long, date_id long")
    assert {tuple(r) for r in repairs.with_sale_day(facts, receipt).collect()} == {
        (1, 20240501, 20240503), (2, None, 20240503)}


def test_jobs_keep_their_balances(spark, data_root):
    root = f"{data_root}/sf0.001"
    days = catalog.restate_facts_by_sale_day(spark, root).collect()
    assert days and all(r.booked - r.moved_in == r.sold - r.moved_out for r in days)
    facts = catalog.build_fact_receipt_item(spark, root)
    assert sum(r.booked for r in days) == facts.selectExpr("sum(final_price)").first()[0]
    repaired = catalog.repair_stored_sales(spark, root)
    assert repaired.count() == spark.read.parquet(f"{root}/receipt.parquet").count()


def test_categories_that_differ_in_case_stay_apart(spark):
    product = spark.createDataFrame([(1, "P", "Food", None, 10, None), (2, "P", "food", None, 10, None)],
                                    schemas.PRODUCT)
    store = spark.createDataFrame([(1, "S", "C", "A", None), (2, "S", "C", "A", None)], schemas.STORE)
    receipt = spark.createDataFrame([(i, i, 1, at(1), 1, None, None) for i in (1, 2)], schemas.RECEIPT)
    items = spark.createDataFrame([(i, i, i, 1, D(4), 10, None, None) for i in (1, 2)], schemas.RECEIPT_ITEM)
    got = analytics.cluster_stores_by_mix(items, receipt, product, store, k=2).collect()
    assert {(r.store_id, r.top_category, r.top_share) for r in got} == {(1, "Food", 1.0), (2, "food", 1.0)}
