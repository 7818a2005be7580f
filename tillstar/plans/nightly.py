"""The day's close: ingest baskets, apply edits, reload the warehouse.

Stages run in order inside one run folder and each is marked when done, so
a stopped close restarts from the last completed stage.  The run is
published only after the warehouse is written and checked; the same inputs
give the same outputs, because every key is a function of the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.common import distinct_lines
from tillstar.plans import jobs
from tillstar.plans.runs import Run
from tillstar.plans.warehouse_refresh import refresh_warehouse
from tillstar.sources import schemas
from tillstar.sources.tables import SalesData


def nightly_close(data: SalesData, run: Run | None = None,
                  as_of: dt.datetime | None = None, previous: Run | None = None) -> DataFrame:
    """Run the close and return rows per stage.

    ``previous`` is the run of the night before.  Its receipts and lines are
    the starting point, and what it decided on baskets and edits stands.
    """
    run = run or Run(data.spark, name="close")
    receipt, items = data.table("receipt"), data.table("receipt_item")
    if previous:
        receipt = previous.read("receipt", schemas.RECEIPT)
        items = previous.read("receipt_item", schemas.RECEIPT_ITEM)
    ingested = jobs.run_ingest(data, run, receipt=receipt, receipt_item=items, as_of=as_of,
                               previous=previous)
    edited = jobs.run_receipt_edits(
        receipt.unionByName(ingested.receipt.select(*schemas.RECEIPT.fieldNames())),
        items.unionByName(ingested.receipt_item.select(*schemas.RECEIPT_ITEM.fieldNames())),
        data.table("receipt_edit"), data.master("employee"), run,
        previous.read("processed_edit") if previous else None,
    )
    small = all(data.is_small(t) for t in schemas.MASTER_TABLES)
    refresh_warehouse(
        data.master("store"), data.master("employee"), data.master("payment"),
        data.master("promotion"), data.master("product"), edited.receipt, edited.receipt_item,
        run, small_masters=small, publish=False,
    )
    counts = [
        ("accepted", ingested.accepted.count()),
        ("rejected", ingested.rejects.count()),
        ("receipt", edited.receipt.count()),
        ("receipt_item", distinct_lines(edited.receipt_item).count()),
        ("fact_receipt_item", run.read("fact_receipt_item").count()),
        ("fact_receipt", run.read("fact_receipt").count()),
    ]
    report = run.write(
        data.spark.createDataFrame(counts, "stage string, rows bigint"), "close_report"
    )
    run.publish()
    return report.select("stage", F.col("rows").cast("bigint"))
