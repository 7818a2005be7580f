"""Reports by name and analytics at their limits, on rows worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tillstar.operators import analytics
from tillstar.sources import schemas

DAY = dt.datetime(2031, 5, 5, 10)  # a Monday, years after the other test data


@pytest.fixture(scope="module")
def shops(spark):
    """Two shops share a name, two have none; keys point nowhere where marked."""
    store = [(1, "Corner"), (2, "Corner"), (3, None), (4, None), (5, "corner ")]
    payment = [(1, "Blue Card"), (2, "Cash"), (3, "Cash Card"), (4, None), (5, "QR Sken")]
    promotion = [(10, "NO PROMOTION"), (1, "Tea days"), (2, "Tea days"), (3, None)]
    # receipt, store, payment; store 9 and payment 9 are unknown.
    receipt = [(1, 1, 1), (2, 2, 2), (3, 3, 3), (4, 4, 4), (5, 5, 5), (6, 9, 1), (7, 1, 9), (8, None, 1), (9, 1, None)]
    # line, receipt, product, quantity, promotion; receipt 99, product 77 and promotion 8 are unknown.
    lines = [(1, 1, 2, 3, 1), (1, 1, 2, 3, 1), (2, 1, 3, -1, 2), (3, 2, 2, 5, 1), (4, 3, 2, None, 3), (5, 4, 2, None, 3),
             (6, 1, 77, 4, 10), (7, 99, 2, 50, 1), (8, 6, 2, 50, 1), (9, 1, 2, 50, 8), (10, 1, 2, 50, None),
             (11, 9, 2, None, 10)]
    make = spark.createDataFrame
    return {
        "store": make([(i, n, "Town", None, DAY) for i, n in store], schemas.STORE),
        "payment": make([(i, n, DAY) for i, n in payment], schemas.PAYMENT),
        "promotion": make([(i, n, None, DAY, DAY, DAY) for i, n in promotion], schemas.PROMOTION),
        "product": make([(i, f"p{i}", c, Decimal(1), 10, DAY) for i, c in ((2, "Tea"), (3, None))], schemas.PRODUCT),
        "receipt": make([(i, s, None, DAY, p, None, DAY) for i, s, p in receipt], schemas.RECEIPT),
        "items": make([(i, r, p, q, Decimal(q or 0), m, None, DAY) for i, r, p, q, m in lines], schemas.RECEIPT_ITEM),
    }


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_clusters_of_few_stores(spark, shops):
    s = shops
    args = s["receipt"], s["product"], s["store"]
    # Store 1 sells and takes back for the same amount; store 2 sells tea alone.
    lines = [(1, 1, 2, 1, Decimal(5), 10, None, DAY), (2, 1, 3, -1, Decimal(-5), 10, None, DAY)]
    more = [(3, 2, 2, 1, Decimal(5), 10, None, DAY)]
    two = analytics.cluster_stores_by_mix(spark.createDataFrame(lines + more, schemas.RECEIPT_ITEM), *args).collect()
    assert {r.store_id: r.top_share for r in two} == {1: 0.0, 2: 1.0} and len({r.cluster for r in two}) == 2
    one = analytics.cluster_stores_by_mix(spark.createDataFrame(more, schemas.RECEIPT_ITEM), *args)
    assert rows(one) == [(2, 0, "Tea", 1.0)]
    assert analytics.cluster_stores_by_mix(spark.createDataFrame([], schemas.RECEIPT_ITEM), *args).count() == 0


def test_forecast_starts_after_the_last_sale(spark, shops):
    s = shops
    out = analytics.forecast_daily_units(s["items"], s["receipt"], s["product"]).collect()
    assert {r.day for r in out} == {DAY.date() + dt.timedelta(days=i) for i in range(1, 29)}
    mondays = {(r.product_category, r.store_id): r.forecast_units for r in out if r.day.weekday() == 0}
    # Store 1 sold 3 + 50 + 50 units of tea and took back one of the product without a category.
    assert mondays[("Tea", 1)] == 103 / 8 and mondays[(None, 1)] == -1 / 8
    assert all(r.forecast_units == 0 for r in out if r.day.weekday() != 0)
    # A series that paused is still forecast.
    late = analytics.forecast_daily_units(s["items"], s["receipt"], s["product"], as_of=dt.date(2032, 1, 1)).collect()
    assert len(late) == len(out) and {r.forecast_units for r in late} == {0.0}
    assert analytics.forecast_daily_units(s["items"], s["receipt"].limit(0), s["product"]).count() == 0
