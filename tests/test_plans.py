"""Jobs that write tables: refresh, incremental loads, the nightly close, maintenance."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from tillstar.plans import maintenance, nightly
from tillstar.plans.runs import Run, file_names
from tillstar.plans.warehouse_refresh import refresh_warehouse
from tillstar.sources import schemas
from tillstar.sources.tables import SalesData


@pytest.fixture(scope="module")
def data(spark, data_root):
    return SalesData(spark, f"{data_root}/sf0.001")


def _run(spark, name):
    return Run(spark, f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/{name}")


def _tables(data):
    return {n: data.table(n) for n in schemas.OPERATIONAL_TABLES}


def test_refresh_writes_checked_tables_and_publishes(spark, data):
    run = _run(spark, "wh")
    report = {r.table_name: (r.source_rows, r.loaded_rows) for r in refresh_warehouse(
        *[data.table(n) for n in ("store", "employee", "payment", "promotion", "product",
                                  "receipt", "receipt_item")], run).collect()}
    assert run.published()
    assert report["dim_store"] == (60, 60) and report["dim_date"][0] == report["dim_date"][1]
    facts = run.read("fact_receipt_item")
    assert facts.count() == report["fact_receipt_item"][1]
    assert facts.select("fact_receipt_item_id").distinct().count() == facts.count()
    ids = sorted(r[0] for r in facts.select("fact_receipt_item_id").collect())
    assert ids == list(range(1, len(ids) + 1))


def test_nightly_close_counts_and_restart(spark, data):
    run = _run(spark, "close")
    first = {r.stage: r.rows for r in nightly.nightly_close(data, run).collect()}
    assert run.published()
    distinct = data.table("basket").select("request_id").distinct().count()
    assert first["accepted"] + first["rejected"] == distinct
    assert first["fact_receipt_item"] == run.read("fact_receipt_item").count()
    # Old and new lines are written together once, after the edits.
    assert {n for n in file_names(spark, run.root) if n.endswith("receipt_item.parquet")} == {
        "new_receipt_item.parquet", "receipt_item.parquet", "fact_receipt_item.parquet"}
    again = {r.stage: r.rows for r in nightly.nightly_close(data, run).collect()}
    assert again == first


def test_copy_round_trip_and_schema_checks(spark, data, data_root):
    target = _run(spark, "copy")
    counts = {r.table_name: r.rows for r in
              maintenance.copy_operational_tables(spark, f"{data_root}/sf0.001", target).collect()}
    for name in schemas.OPERATIONAL_TABLES:
        source = data.table(name)
        copied = target.read(name)
        assert counts[name] == source.count()
        assert copied.exceptAll(source).count() == 0 and source.exceptAll(copied).count() == 0

    old = _run(spark, "old")
    for name, schema in schemas.OPERATIONAL_TABLES.items():
        df = data.table(name)
        if name == "payment":
            df = df.drop("last_updated")  # an older file without the audit column
        old.write(df, name)
    report = {r.table_name: (r.rows, r.null_keys)
              for r in maintenance.read_operational_tables(spark, old.root).collect()}
    assert report["payment"] == (11, 0)
    stamped = maintenance.backfill_audit_columns(spark, old.root, _run(spark, "stamped"),
                                                 dt.datetime(2025, 1, 1))
    assert stamped["payment"].filter(F.col("last_updated").isNull()).count() == 0

    bad = _run(spark, "bad")
    for name in schemas.OPERATIONAL_TABLES:
        df = data.table(name)
        if name == "store":
            df = df.withColumn("store_id", F.col("store_id").cast("string"))
        bad.write(df, name)
    with pytest.raises(TypeError, match="store"):
        maintenance.read_operational_tables(spark, bad.root)


def test_a_second_night_records_no_sale_and_no_edit_twice(spark, data):
    first, second = _run(spark, "one"), _run(spark, "two")
    before = {r.stage: r.rows for r in nightly.nightly_close(data, first).collect()}
    after = {r.stage: r.rows for r in nightly.nightly_close(data, second, previous=first).collect()}
    assert before["accepted"] > 0 and after["accepted"] == after["rejected"] == 0
    assert {k: v for k, v in after.items() if k not in ("accepted", "rejected")} == {
        k: v for k, v in before.items() if k not in ("accepted", "rejected")}
    assert_same_rows(second.read("receipt").collect(), first.read("receipt").collect())
