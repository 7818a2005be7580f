"""Sales classes, price periods, spellings and till messages on made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from tillstar.operators import replay
from tillstar.sources import schemas


def at(day):
    return dt.datetime(2024, 5, day, 10)


def test_till_messages(spark):
    receipt = spark.createDataFrame([(3, 1, 1, at(1), 1, D("127.5"), None)], schemas.RECEIPT)
    items = spark.createDataFrame([(1, 3, 1, 2, D("150.00"), 1, D("127.5"), None),
                                   (2, 3, 99, None, D("0.50"), 1, None, None)], schemas.RECEIPT_ITEM)
    product = spark.createDataFrame([(1, " Tea", "T", None, None, None)], schemas.PRODUCT)
    got = {r.line_no: r.message for r in replay.till_messages(receipt, items, product).collect()}
    assert got == {
        0: "Ukupan iznos racuna broj 3 je 127.5 dinara.",
        1: "Uspesno ste uneli proizvod  Tea, kolicina 2, ukupna cena sa popustom: 127.5 dinara.",
        2: "Uspesno ste uneli proizvod , kolicina , ukupna cena: 0.5 dinara."}
