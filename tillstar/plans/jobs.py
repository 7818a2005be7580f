"""Jobs that write operational tables: ingestion, edits, deletions, quarantine.

Each job reads its inputs, writes every output table into a run folder and
returns the written tables read back.  Inputs are never modified; the run
folder becomes the new version of the tables once it is published.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators import baskets, corrections, edits, quality
from tillstar.plans.runs import Run
from tillstar.sources import schemas
from tillstar.sources.tables import SalesData


@dataclass
class IngestRun:
    accepted: DataFrame
    receipt: DataFrame
    receipt_item: DataFrame
    rejects: DataFrame
    run: Run


def run_ingest(data: SalesData, run: Run | None = None, basket: DataFrame | None = None,
               receipt: DataFrame | None = None, receipt_item: DataFrame | None = None,
               as_of: dt.datetime | None = None, previous: Run | None = None) -> IngestRun:
    """Ingest baskets and write new headers, new lines, rejects and the accepted list.

    A restarted run skips the stage once it is marked done.  ``previous`` is
    the run before this one: requests that it or its predecessors decided are
    left out, so a till's request is recorded once however often it is read.
    """
    run = run or Run(data.spark, name="ingest")
    receipt = receipt if receipt is not None else data.table("receipt")
    receipt_item = receipt_item if receipt_item is not None else data.table("receipt_item")
    basket = basket if basket is not None else data.table("basket")
    if not run.done("ingest"):
        decided = previous.read("processed_request") if previous else None
        if decided is not None:
            basket = basket.join(decided, "request_id", "left_anti").select(basket.columns)
        first_receipt, first_line = baskets.next_ids(receipt, receipt_item)
        out = baskets.ingest_receipts(
            basket, data.master("store"), data.master("employee"), data.master("payment"),
            data.master("product"), data.master("promotion"),
            first_receipt_id=first_receipt, first_line_id=first_line, as_of=as_of,
            stage=lambda df, name: run.write(df, name),
        )
        run.write(out.accepted, "accepted")
        run.write(out.receipts, "new_receipt")
        run.write(out.lines, "new_receipt_item")
        run.write(out.rejects, "rejects")
        now = run.read("accepted").select("request_id").union(
            run.read("rejects").select("request_id"))
        run.write(now if decided is None else now.union(decided), "processed_request")
        run.mark("ingest")
    return IngestRun(run.read("accepted"), run.read("new_receipt"),
                     run.read("new_receipt_item"), run.read("rejects"), run)


@dataclass
class EditRun:
    receipt: DataFrame
    receipt_item: DataFrame
    outcomes: DataFrame
    run: Run


def run_receipt_edits(receipt: DataFrame, receipt_item: DataFrame, receipt_edit: DataFrame,
                      employee: DataFrame, run: Run,
                      already_applied: DataFrame | None = None) -> EditRun:
    """Apply edits, drop lines of deleted receipts, and write both tables and outcomes.

    ``processed_edit`` lists every edit decided so far; the next run passes it
    as ``already_applied``, so that no edit is applied twice.
    """
    if not run.done("edits"):
        result = edits.apply_receipt_edits(receipt, receipt_edit, employee, already_applied,
                                           stage=lambda df, name: run.write(df, name))
        run.write(result.deleted, "deleted_receipt")
        deleted = run.read("deleted_receipt")
        run.write(result.receipts, "receipt")
        run.write(receipt_item.join(deleted, "receipt_id", "left_anti")
                  .select(*receipt_item.columns), "receipt_item")
        run.write(result.outcomes, "edit_outcome")
        seen = run.read("edit_outcome").select("edit_id")
        if already_applied is not None:
            seen = seen.union(already_applied.select("edit_id")).distinct()
        run.write(seen, "processed_edit")
        run.mark("edits")
    return EditRun(run.read("receipt", schemas.RECEIPT),
                   run.read("receipt_item", schemas.RECEIPT_ITEM),
                   run.read("edit_outcome"), run)


def run_delete_receipts(data: SalesData, run: Run | None = None) -> tuple[DataFrame, DataFrame]:
    """Write receipts without deleted ones and lines without their lines."""
    run = run or Run(data.spark, name="delete")
    receipt, items = corrections.delete_receipts(
        data.table("receipt"), data.table("receipt_item"), data.table("receipt_edit")
    )
    r = run.write(receipt, "receipt")
    i = run.write(items, "receipt_item")
    run.publish()
    return r, i


def run_quarantine(data: SalesData, run: Run | None = None) -> tuple[DataFrame, DataFrame]:
    """Write clean lines (one per id) and quarantined lines with their reason."""
    run = run or Run(data.spark, name="quarantine")
    classified = run.write(
        quality.classify_lines(data.table("receipt_item"), data.table("receipt"),
                               data.master("product")),
        "classified_lines",
    )
    clean = run.write(
        classified.filter(F.col("reason").isNull()).select(*schemas.RECEIPT_ITEM.fieldNames()),
        "receipt_item",
    )
    bad = run.write(classified.filter(F.col("reason").isNotNull()), "quarantined_receipt_item")
    run.publish()
    return clean, bad
