"""Streams over inputs split into several files equal their batch counterparts."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from tests.retail_fixtures import Masters, basket_row
from tillstar.sources.tables import SalesData
from tillstar.streaming import windows as stream_windows


@pytest.fixture(scope="module")
def data(spark, data_root):
    return SalesData(spark, f"{data_root}/sf0.001")


def _split(df, order_col, parts, folder):
    """Write ``df`` as ``parts`` files in ``order_col`` order, oldest first."""
    # Test inputs are small; one ordered window splits them.
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    for p in range(1, parts + 1):
        ranked.filter(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append") \
            .parquet(folder)
    return folder


def _dirs():
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return f"{root}/in", f"{root}/sink", f"{root}/checkpoint"


def test_window_counts_and_reject_counts_equal_batch(spark, data):
    src, sink, cp = _dirs()
    basket = data.table("basket")
    _split(basket, "received_at", 4, src)
    stream_windows.start_store_sales_windows(spark, src, sink, cp,
                                             max_files_per_trigger=1).awaitTermination()
    emitted = stream_windows.BatchSink(spark, sink).read("windows")
    assert emitted.select("batch_id").distinct().count() > 1
    for _ in range(2):
        stream_windows.close_open_windows(spark, sink)
    # Each window stands in the sink once.
    got = stream_windows.window_counts(spark, sink).collect()
    assert_same_rows(got, stream_windows.store_sales_windows(basket).collect())

    src2, sink2, cp2 = _dirs()
    _split(basket, "received_at", 3, src2)
    stream_windows.start_reject_counts(data, src2, sink2, cp2,
                                       max_files_per_trigger=1).awaitTermination()
    got = stream_windows.reject_counts(spark, sink2).collect()
    expect = stream_windows.reject_counts_batch(
        basket, data.store, data.employee, data.payment, data.product).collect()
    assert_same_rows(got, expect)


def test_very_late_baskets_are_not_counted(spark, data):
    m = Masters(spark)
    sale = dt.datetime(2024, 6, 26, 12, 30)
    rows = [
        basket_row(1, 1, 1, 1, sale, [(1, 1)], sale + dt.timedelta(minutes=1)),
        basket_row(2, 1, 1, 1, sale, [(1, 1), (2, 1)], dt.datetime(2024, 6, 27, 13)),
        basket_row(3, 1, 1, 1, sale, [(1, 1)], dt.datetime(2024, 6, 27, 13, 0, 1)),
        basket_row(4, 1, 1, 1, None, [(1, 1)], sale),
        basket_row(5, 2, 1, 1, sale, None, sale),
    ]
    got = {(r.store_id, r.baskets, r.items) for r in
           stream_windows.store_sales_windows(m.baskets(spark, rows)).collect()}
    assert got == {(1, 2, 3), (2, 1, 0)}


def test_a_till_clock_running_ahead_costs_no_other_basket(spark):
    m = Masters(spark)
    src, sink, cp = _dirs()
    sale = dt.datetime(2024, 6, 26, 12, 30)
    rows = [basket_row(i, 1, 1, 1, sale + dt.timedelta(hours=i), [(1, 1)]) for i in range(9)]
    rows.append(basket_row(99, 1, 1, 1, dt.datetime(2030, 1, 1), [(1, 1)], sale))
    basket = m.baskets(spark, rows)
    _split(basket, "received_at", 3, src)
    stream_windows.start_store_sales_windows(spark, src, sink, cp, max_files_per_trigger=1).awaitTermination()
    stream_windows.close_open_windows(spark, sink)
    # More baskets after all, one of them for a window that was open.
    more = m.baskets(spark, [basket_row(200 + i, 1, 1, 1, sale + dt.timedelta(hours=8 + 30 * i), [(1, 1)])
                             for i in range(3)] + rows[:1])
    more.coalesce(1).write.mode("append").parquet(src)
    basket = basket.union(more)
    stream_windows.start_store_sales_windows(spark, src, sink, cp, max_files_per_trigger=1).awaitTermination()
    stream_windows.close_open_windows(spark, sink)
    got = stream_windows.window_counts(spark, sink).collect()
    assert len(got) == 12
    assert_same_rows(got, stream_windows.store_sales_windows(basket).collect())
