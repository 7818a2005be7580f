"""Each query against its DuckDB statement, on the small folder and the odd copy.

The odd copy carries NULLs, repeated rows and repeated keys in every table.
"""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, duck
from tillstar import catalog
from tillstar.operators import (
    replay,
)
from tillstar.streaming import windows


def test_payment_mix_is_sorted(spark, data_root):
    rows = catalog.store_payment_mix(spark, f"{data_root}/sf0.001").collect()
    keys = [(r.card, r.cash, r.scan) for r in rows]
    assert keys == sorted(keys, reverse=True)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_receipt_journal_matches_sql(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    rows = catalog.receipt_journal(spark, root).drop("message").collect()
    assert_same_rows(rows, duck(root).execute(replay.RECEIPT_JOURNAL_SQL).fetchall())
