"""Jobs that change or publish whole tables: nothing lost, nothing done twice."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tests.conftest import assert_same_rows
from tillstar.plans import named_tables, strict_load
from tillstar.plans.runs import Run, file_names
from tillstar.sources.tables import SalesData


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data(spark, data_root, request):
    return SalesData(spark, f"{data_root}/{request.param}")


def test_tables_that_a_run_holds_are_published_where_they_are(spark, data):
    run = Run(spark, name="held")
    tables = {n: run.write(data.table(n), n) for n in ("receipt", "store", "payment")}
    files = file_names(spark, run.table_path("receipt"))
    named_tables.publish_tables(spark, tables, "held_test", run, written=["receipt", "store", "payment"])
    assert file_names(spark, run.table_path("receipt")) == files
    assert_same_rows(spark.table("held_test.receipt").collect(), data.table("receipt").collect())


def test_rows_with_long_names_take_their_sales_along(spark):
    day = dt.datetime(2024, 5, 6)
    make = spark.createDataFrame
    tables = {
        "dim_date": make([(1, day)], "date_id int, date timestamp_ntz"),
        "dim_store": make([(1, 71, "é" * 30, None), (2, 72, "x" * 31, "Town")],
                          "dim_store_id bigint, store_id bigint, name string, city string"),
        "dim_product": make([(1, 81, "x" * 26, "y" * 16), (2, 82, "Tea", "Tea"), (3, 83, "z" * 99, None)],
                            "dim_product_id bigint, product_id bigint, name string, category string"),
        "fact_receipt_item": make([(1, 1, 1, Decimal(5)), (2, 2, 1, None), (3, 1, 2, Decimal(9)), (4, 2, 2, Decimal(1))],
                                  "fact_receipt_item_id bigint, dim_store_id bigint, dim_product_id bigint, "
                                  "final_price decimal(24,9)"),
        "fact_receipt": make([(1, 1), (2, 2), (3, 2)], "fact_receipt_id bigint, dim_store_id bigint"),
    }
    widths = {"dim_store": {"name": 30, "city": 20}, "dim_product": {"name": 25, "category": 15}}
    run = Run(spark, name="strict")
    out = strict_load.strict_warehouse_load(tables, run, widths=widths).collect()
    assert sorted(tuple(r)[:5] + (int(r.amount),) for r in out) == [
        ("dim_product", 81, ["category", "name"], 2, 0, 5), ("dim_product", 83, ["name"], 0, 0, 0),
        ("dim_store", 72, ["name"], 2, 2, 1)]
    left = {n: [r[0] for r in run.read(n).collect()] for n in tables}
    assert left == {"dim_date": [1], "dim_store": [1], "dim_product": [2], "fact_receipt_item": [3], "fact_receipt": [1]}
    assert sorted(r[0] for r in run.read("refused_fact_receipt_item").collect()) == [1, 2, 4]
