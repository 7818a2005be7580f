"""Continuous merging of receipt edits.

Edits are read as a stream and appended to an edit log, one folder per
micro-batch.  Because an edit may arrive after a later edit of the same
receipt, each batch recomputes only the receipts it touches, from the stored
receipt and every logged edit of those receipts, with the batch merge of
``operators.edits``; the result is written as that batch's version of those
receipts.  The current table is the stored receipts with every changed
receipt replaced by its latest version (deleted ones dropped).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstar.operators import edits
from tillstar.plans.runs import Run
from tillstar.sources import schemas
from tillstar.streaming.batches import BatchSink, start_batches, stream_path

_RECEIPT_COLS = schemas.RECEIPT.fieldNames()


class EditBatches:
    """The ``foreachBatch`` function of the edit stream."""

    def __init__(self, receipt: DataFrame, employee: DataFrame, sink: BatchSink):
        self.receipt = receipt
        self.employee = employee
        self.sink = sink

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.sink.write(batch, "edit_log", batch_id)
        log = self.sink.read("edit_log", upto=batch_id).drop("batch_id")
        touched = (
            self.sink.read("edit_log", upto=batch_id)
            .filter(F.col("batch_id") == batch_id).select("receipt_id").distinct()
        )
        base = self.receipt.join(touched, "receipt_id", "left_semi")
        result = edits.apply_receipt_edits(base, log.join(touched, "receipt_id", "left_semi"),
                                           self.employee)
        alive = result.receipts.select(*_RECEIPT_COLS, F.lit(False).alias("deleted"))
        gone = result.deleted.select(
            "receipt_id", *[F.lit(None).cast(f.dataType).alias(f.name)
                            for f in schemas.RECEIPT.fields[1:]],
            F.lit(True).alias("deleted"),
        )
        self.sink.write(alive.unionByName(gone), "versions", batch_id)
        self.sink.write(result.outcomes, "outcomes", batch_id)


def start_edit_stream(receipt: DataFrame, employee: DataFrame, source: str, sink_root: str,
                      checkpoint: str, max_files_per_trigger: int | None = None,
                      available_now: bool = True) -> StreamingQuery:
    spark = receipt.sparkSession
    reader = spark.readStream.schema(schemas.RECEIPT_EDIT)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(stream_path(spark, source))
    return start_batches(stream, EditBatches(receipt, employee, BatchSink(spark, sink_root)),
                         checkpoint, available_now)


def _latest(sink: BatchSink) -> DataFrame | None:
    versions = sink.read("versions")
    if versions is None:
        return None
    # One row per receipt and batch that touched it: a receipt's window is small.
    w = Window.partitionBy("receipt_id").orderBy(F.desc("batch_id"))
    return versions.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") == 1).drop(
        "_n", "batch_id")


def current_receipts(receipt: DataFrame, sink_root: str) -> DataFrame:
    """The receipt table with every edit received so far applied."""
    latest = _latest(BatchSink(receipt.sparkSession, sink_root))
    if latest is None:
        return receipt.select(*_RECEIPT_COLS)
    untouched = receipt.join(latest.select("receipt_id"), "receipt_id", "left_anti")
    return untouched.select(*_RECEIPT_COLS).unionByName(
        latest.filter(~F.col("deleted")).select(*_RECEIPT_COLS)
    )


def current_lines(items: DataFrame, sink_root: str) -> DataFrame:
    """Receipt lines without the lines of receipts deleted so far."""
    latest = _latest(BatchSink(items.sparkSession, sink_root))
    if latest is None:
        return items
    gone = latest.filter(F.col("deleted")).select("receipt_id")
    return items.join(gone, "receipt_id", "left_anti").select(*items.columns)


def write_current(receipt: DataFrame, items: DataFrame, sink_root: str, run: Run) -> DataFrame:
    """Publish both tables as the edits so far leave them: deleted receipts go with their lines."""
    receipts = run.write(current_receipts(receipt, sink_root), "receipt")
    run.write(current_lines(items, sink_root), "receipt_item")
    run.publish()
    return receipts
