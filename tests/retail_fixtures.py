"""A made-up chain of five shops with its staff, products, promotions and two baskets.

Everything here was invented for the tests.  Only shops named ``Mega...`` or
``Veliki...`` trade at weekends; each shop has two cashiers.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tillstar.sources import schemas

OPENED = dt.datetime(2024, 3, 4)  # a Monday


def store_rows():
    names = ["Harbour Corner", "Mega Riverside", "Veliki Orchard", "Station Corner", "Mega Hilltop"]
    return [(i, n, "Lakeside" if i < 4 else "Pinewood", f"{i} Test Lane", OPENED)
            for i, n in enumerate(names, start=1)]


def employee_rows():
    return [(e, f"First{e}", f"Last{e}", (e + 1) // 2, None, OPENED) for e in range(1, 11)]


def payment_rows():
    names = ["Cash", "Blue Card", "Green Card", "Gift Voucher", "Phone Sken", "Red Card"]
    return [(i, n, OPENED) for i, n in enumerate(names, start=1)]


def promotion_rows():
    def march(day, *time):
        return dt.datetime(2024, 3, day, *time)

    return [
        (1, "Tea fortnight", Decimal("25.00"), OPENED, march(14), OPENED),
        (2, "Bakery week", Decimal("10.00"), march(5), march(9, 23, 59), OPENED),
        (3, "Honey days", Decimal("40.00"), march(6), march(20), OPENED),
        (10, "NO PROMOTION", None, dt.datetime(2020, 1, 1), dt.datetime(2040, 1, 1), OPENED),
    ]


def product_rows(household: bool = True):
    rows = [
        (1, "Green tea", "Tea", Decimal("240.00"), 1, OPENED),
        (2, "Rye bread", "Bakery", Decimal("90.00"), 2, OPENED),
        (3, "Honey jar", "Pantry", Decimal("500.00"), 3, OPENED),
        (4, "Apple juice", "Drinks", Decimal("130.00"), 10, OPENED),
        (5, "Oat rolls", "Bakery", Decimal("60.00"), 2, OPENED),
    ]
    if household:
        rows += [(6, "Soap", "Household", Decimal("85.00"), 10, OPENED),
                 (7, "Candle", "Household", Decimal("45.00"), None, OPENED)]
    return rows


BREAKFAST = [(1, 2), (2, 3), (4, 1)]
PARTY = [(3, 1), (5, 10), (6, 2), (7, 4), (2, 1)]


def items(pairs):
    if pairs is None:
        return None
    return [
        {"product_id": p, "quantity": None if q is None else Decimal(str(q))} for p, q in pairs
    ]


def basket_row(request_id, store_id, employee_id, payment_id, when, pairs, received=None):
    return (request_id, store_id, employee_id, payment_id, when, received or when, items(pairs))


class Masters:
    """DataFrames of the made-up master tables."""

    def __init__(self, spark, household: bool = True, extra_products=(), extra_stores=(),
                 extra_employees=(), extra_promotions=()):
        self.store = spark.createDataFrame(store_rows() + list(extra_stores), schemas.STORE)
        self.employee = spark.createDataFrame(employee_rows() + list(extra_employees),
                                              schemas.EMPLOYEE)
        self.payment = spark.createDataFrame(payment_rows(), schemas.PAYMENT)
        self.promotion = spark.createDataFrame(promotion_rows() + list(extra_promotions),
                                               schemas.PROMOTION)
        self.product = spark.createDataFrame(product_rows(household) + list(extra_products),
                                             schemas.PRODUCT)

    def baskets(self, spark, rows):
        return spark.createDataFrame(rows, schemas.BASKET)
